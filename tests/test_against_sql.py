"""Test every query that has reference SQL against DuckDB's result for that SQL."""

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from quotelab.queries.catalog import get_all_queries, get_sql_statements
from tests.helpers import assert_same_rows, run_sql, settings

QUERIES = get_all_queries()
STATEMENTS = get_sql_statements()

# Queries that switch execution strategy when a group or lookup table is large.
SIZE_DEPENDENT_QUERIES = [
    "close_stats",
    "close_outliers",
    "describe_columns",
    "yearly_box_stats",
    "security_close_outliers",
    "yearly_rank_changes",
    "upsert_quotes",
    "stream_outlier_alerts",
]
MANY_TASKS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Queries that convert timestamps or cast strings.
CONFIG_SENSITIVE_QUERIES = [
    "stream_feed_quality",
    "fill_session_dates",
    "coerce_csv_numbers",
    "export_sorted_quotes",
]


def assert_query_matches_sql(spark, name, data_dir):
    result = QUERIES[name](spark, data_dir)
    expected = run_sql(STATEMENTS[name], data_dir)
    assert (
        result.schema.simpleString()
        == from_arrow_schema(expected.schema, prefer_timestamp_ntz=True).simpleString()
    )
    assert_same_rows(result, expected)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_reference_sql(spark, name, data_dir):
    assert_query_matches_sql(spark, name, data_dir)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_reference_sql_on_empty_tables(spark, name, empty_dir):
    assert_query_matches_sql(spark, name, empty_dir)


@pytest.mark.parametrize("name", CONFIG_SENSITIVE_QUERIES)
def test_results_do_not_depend_on_time_zone_or_ansi_mode(spark, name, awkward_dir):
    with settings(
        spark,
        {
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.ansi.enabled": "false",
        },
    ):
        assert_query_matches_sql(spark, name, awkward_dir)
