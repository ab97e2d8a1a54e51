"""Test that every job with an exactly defined result matches its reference SQL query."""

import importlib
import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from catchment.cli import discover_jobs
from catchment.sources.tables import SCHEMAS
from tests.support import assert_matches_sql, get_physical_plan, write_tables

FORBIDDEN_PLAN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)

# These jobs have no single correct result; the approximation and model tests cover them.
JOBS_WITHOUT_SQL = {
    "approx_area_devices",
    "approx_arrival_delay",
    "approx_audience_overlap",
    "approx_heavy_addresses",
    "approx_rolling_reach",
    "audience_holdout_split",
    "device_household_resolution",
    "footfall_forecast",
    "household_resolution_accuracy",
    "location_traffic_clusters",
    "lookalike_scoring",
    "parcel_lookup_preview",
    "visit_propensity",
}
# These jobs default to today's date; their reference SQL belongs to the wrapper jobs that run them for a date in 2020.
DATED_JOBS = {
    "audience_export_csv",
    "campaign_audience_handover",
    "list_reprocessing",
    "monthly_performance_report",
}


def get_reference_sql(job):
    package = job.__module__.rpartition(".")[0]
    return getattr(
        importlib.import_module(f"{package}.duckdb_sql"), job.__name__.upper(), None
    )


JOBS_WITH_SQL = [
    pytest.param(job, id=name)
    for name, job in discover_jobs().items()
    if get_reference_sql(job)
]


@pytest.fixture(scope="module")
def data_dirs(sample_dir, edge_dir, tmp_path_factory):
    # New household IDs start above the existing maximum, so even the empty dataset needs one link.
    empty_tables = dict.fromkeys(SCHEMAS, ()) | {
        "household_links": [("key", 1, "primary")]
    }
    return {
        "sample": sample_dir,
        "edges": edge_dir,
        "empty": write_tables(tmp_path_factory.mktemp("empty"), **empty_tables),
    }


@pytest.fixture(scope="module")
def runs(request, spark, data_dirs):
    """Run the selected test cases in a thread pool, since jobs this small mostly wait on Spark's scheduler."""

    def run_job(job, data):
        result_df = job(spark, data_dirs[data])
        return result_df, result_df.toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {(case["job"], case["data"]): pool.submit(run_job, **case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
@pytest.mark.parametrize("data", ["sample", "edges", "empty"])
def test_job_matches_reference_sql(runs, data_dirs, job, data, capsys):
    result_df, arrow_table = runs[job, data].result()
    assert_matches_sql(arrow_table, get_reference_sql(job), data_dirs[data])
    plan = get_physical_plan(result_df, capsys)
    assert not [operator for operator in FORBIDDEN_PLAN_NODES if operator in plan]


def test_data_dir_jobs_have_reference_sql_unless_exempt():
    jobs = [
        job
        for job in discover_jobs().values()
        if "data_dir" in inspect.signature(job).parameters
    ]
    assert {
        job.__name__ for job in jobs if not get_reference_sql(job)
    } == JOBS_WITHOUT_SQL | DATED_JOBS
