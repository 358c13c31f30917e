"""Pull queries: one-shot SQL against the current state of materialized tables."""

from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.spend import alert_message
from tillroll.session import written_out
from tillroll.sources.workspace import Workspace
from tillroll.streaming import declared, vip, windows
from tillroll.streaming.runner import Job


def run_pull_query(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Register `tables` as temp views and run `sql`. A failed query raises rather than returning an empty result."""
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    return spark.sql(sql)


def poll_until_caught_up(
    sql: str, space: Workspace, jobs: Sequence[Job]
) -> Iterator[DataFrame]:
    """Yield the result of `sql` whenever either materialized table changes, until `jobs` have processed all input.

    Each result is materialized eagerly while the jobs keep running. Nothing is yielded until both tables have
    committed their first micro-batch.
    """
    tables = (
        declared.lifetime_totals_table(space),
        windows.category_revenue_table(space),
    )
    last_versions = None
    with ThreadPoolExecutor() as pool:
        pending = [pool.submit(job.processAllAvailable) for job in jobs]
        while pending:
            done, pending = wait(pending, timeout=0.2)
            for future in done:
                future.result()
            versions = [table.next_number() for table in tables]
            if all(versions) and versions != last_versions:
                last_versions = versions
                yield written_out(
                    run_pull_query(space.spark, sql, **read_live_tables(space))
                )


def read_live_tables(space: Workspace) -> dict[str, DataFrame]:
    """Return each analytics stream's output as of its last committed micro-batch, keyed by SQL view name.

    Safe to call while the streams are writing, because committed data is immutable. Outputs that have never been
    written are omitted so that queries against them fail.
    """
    category_revenue = windows.category_revenue_table(space)
    outputs = {
        "user_lifetime_stats": (
            declared.lifetime_totals_table(space),
            declared.read_lifetime_stats,
        ),
        "category_revenue": (category_revenue, lambda _: category_revenue.read()),
        "high_value_orders": (
            declared.high_value_log(space),
            declared.read_high_value_orders,
        ),
        "order_alerts": (vip.alert_log(space), _read_alerts_with_message),
    } | {
        name.replace("-", "_"): (
            windows.user_window_log(space, name),
            partial(windows.read_user_windows, name=name),
        )
        for name in windows.USER_WINDOW_SCHEMAS
    }
    return {
        name: read(space)
        for name, (table, read) in outputs.items()
        if not table.is_new()
    }


def _read_alerts_with_message(space: Workspace) -> DataFrame:
    return vip.read_alerts(space).select(
        *vip.ALERT_SCHEMA, alert_message().alias("message")
    )
