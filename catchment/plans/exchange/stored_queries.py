"""Run SQL queries against job output tables stored by this or an earlier session."""

from pyspark.sql import DataFrame, SparkSession

from catchment.sources.catalog import register_stored_views
from catchment.sources.paths import SharedPath
from catchment.sources.tables import Tables

REPORTED_CAMPAIGNS_QUERY = """
    SELECT campaign_id, reports, first_report_date, total_impressions, list_id, location_lists.status AS list_status
    FROM (
        SELECT campaign_id, count(*) AS reports, min(report_date) AS first_report_date,
            max_by(total_impressions, report_date) AS total_impressions
        FROM monthly_performance
        GROUP BY campaign_id)
    LEFT JOIN campaigns USING (campaign_id)
    LEFT JOIN location_lists USING (list_id)
"""


def query_stored_results(
    spark: SparkSession, query: str, stored_dir: str, input_dir: str | None = None
) -> DataFrame:
    """Run a SQL query against the current rows of the tables in ``stored_dir``.

    No pipeline job is run and nothing is written. The query may also reference the input tables in ``input_dir``;
    stored tables take precedence on a name collision.
    """
    if input_dir:
        Tables(spark, input_dir).register_views()
    register_stored_views(SharedPath(spark, stored_dir))
    return spark.sql(query)


def reported_campaigns(
    spark: SparkSession, stored_dir: str, input_dir: str
) -> DataFrame:
    """List the campaigns in the stored monthly reports with their latest impression count and stored list status."""
    return query_stored_results(spark, REPORTED_CAMPAIGNS_QUERY, stored_dir, input_dir)
