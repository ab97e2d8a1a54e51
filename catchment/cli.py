"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from catchment import plans, streaming
from catchment.functions.sql import register_sql_functions
from catchment.plans.households.parcel_sql import register_parcel_lookups
from catchment.plans.households.parcels import register_parcel_view
from catchment.session import create_session_builder
from catchment.sources.catalog import register_stored_views
from catchment.sources.days import today
from catchment.sources.parquet import replace_table
from catchment.sources.paths import SharedPath
from catchment.sources.tables import Tables

Job = Callable[..., DataFrame]

JOB_PACKAGES = (plans, streaming)

log = logging.getLogger("catchment")


def discover_jobs(packages: Sequence[ModuleType] = JOB_PACKAGES) -> dict[str, Job]:
    """Find the public functions in the given packages or modules whose first parameter is ``spark``."""
    jobs = {}
    for package in packages:
        submodules = pkgutil.walk_packages(
            getattr(package, "__path__", []), f"{package.__name__}."
        )
        for module in [
            package,
            *(importlib.import_module(info.name) for info in submodules),
        ]:
            for name, function in inspect.getmembers(module, inspect.isfunction):
                is_public = (
                    function.__module__ == module.__name__ and not name.startswith("_")
                )
                if (
                    is_public
                    and next(iter(inspect.signature(function).parameters), None)
                    == "spark"
                ):
                    jobs[name] = function
    return jobs


def build_parser(
    packages: Sequence[ModuleType] = JOB_PACKAGES,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="catchment", description="Run a job. Dates are yyyy-mm-dd or 'today'."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in sorted(discover_jobs(packages).items()):
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(command, parameter)
        command.add_argument(
            "--views",
            metavar="DATA_DIR",
            help="offer these tables and the SQL functions to queries",
        )
        command.add_argument(
            "--stored",
            metavar="OUTPUT_DIR",
            help="offer the tables stored there to queries",
        )
        command.add_argument(
            "--save",
            metavar="PATH",
            help="write the result there as Parquet instead of showing it",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, packages: Sequence[ModuleType] = JOB_PACKAGES
) -> None:
    """Run the job named on the command line, and show or save its result."""
    options = vars(build_parser(packages).parse_args(argv))
    job, data_dir, stored_dir, save_path = (
        options.pop(name) for name in ("job", "views", "stored", "save")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    log.info(
        "starting %s with %s",
        job.__name__,
        ", ".join(f"{name}={value}" for name, value in options.items()),
    )

    spark = create_session_builder(f"catchment {job.__name__}").getOrCreate()
    if data_dir:
        _register_sql_lookups(Tables(spark, data_dir))
    if stored_dir:
        register_stored_views(SharedPath(spark, stored_dir))
    result_df = job(spark, **options)
    if save_path:
        replace_table(result_df, SharedPath(spark, save_path))
    else:
        result_df.show(truncate=False)
    log.info("finished %s", job.__name__)


def _register_sql_lookups(tables: Tables) -> None:
    tables.register_views()
    register_sql_functions(tables.spark)
    register_parcel_view(tables)
    if tables.path("parcels").exists():
        register_parcel_lookups(tables["parcels"])


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    # Always require output_dir: with a new directory per run, a scheduled job could never skip, resume or append.
    is_required = parameter.default is parameter.empty or parameter.name == "output_dir"
    command.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=_get_arg_converter(parameter.annotation),
        required=is_required,
        default=parameter.default,
        help=(
            None if is_required or parameter.default is None else "default: %(default)s"
        ),
    )


def _get_arg_converter(annotation: type) -> Callable[[str], object]:
    arg_types = typing.get_args(annotation) or (annotation,)
    if date in arg_types:
        return _day
    return str if str in arg_types else getattr(arg_types[0], "parse", arg_types[0])


def _day(text: str) -> date:
    return today() if text == "today" else date.fromisoformat(text)
