"""Check the named queries against their reference SQL."""

import sys

import pytest

from tests.comparison import assert_same_rows, run_sql
from tillroll.plans import ingestion, live, processing
from tillroll.plans.catalog import named_queries

QUERIES = named_queries()

# These queries add a processing-time column that their reference SQL omits.
TIMESTAMPED_QUERIES = {
    "enrich_orders": (ingestion.ENRICHED_ORDERS_UNSTAMPED_SQL, "processed_at"),
    "process_orders": (processing.PROCESSED_ORDERS_UNSTAMPED_SQL, "processed_at"),
    "dead_letters": (processing.DEAD_LETTERS_UNSTAMPED_SQL, "failed_at"),
    "stream_vip_alerts": (live.VIP_ALERTS_UNSTAMPED_SQL, "detected_at"),
}
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := vars(sys.modules[query.__module__]).get(
            f"{name.removesuffix('_sql').upper()}_SQL"
        )
    )
}


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_same_rows(
        QUERIES[name](spark, data_dir), run_sql(SQL_STATEMENTS[name], data_dir)
    )


@pytest.mark.parametrize("name", TIMESTAMPED_QUERIES)
def test_timestamped_query_matches_reference_sql_except_processing_time(
    spark, data_dir, name
):
    statement, timestamp_col = TIMESTAMPED_QUERIES[name]
    result_df = QUERIES[name](spark, data_dir)
    assert_same_rows(result_df.drop(timestamp_col), run_sql(statement, data_dir))
    assert result_df.filter(
        f"not coalesce(timestamp({timestamp_col}) between now() - interval 1 hour and now(), false)"
    ).isEmpty()


@pytest.mark.parametrize(
    "name", sorted(QUERIES.keys() - SQL_STATEMENTS.keys() - TIMESTAMPED_QUERIES.keys())
)
def test_query_without_reference_sql_returns_rows(spark, data_dir, name):
    assert QUERIES[name](spark, data_dir).toArrow().num_rows > 0
