"""Load and reprice the typed order archive, which is partitioned by day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import is_positive
from tillroll.functions.times import utc_day
from tillroll.operators.enrichment import PROCESSOR_VERSION, apply_discounts
from tillroll.operators.logs import once_whole
from tillroll.schemas import ARCHIVED_ORDER, ENVELOPE, NET, POSITION
from tillroll.sources.tables import INITIAL_BATCH_ID, DailyTable, Table
from tillroll.sources.workspace import Workspace

_PRICE_COLUMNS = ("discount", NET, "processor_version")


def archive_table(workspace: Workspace) -> DailyTable:
    """Return the archive table, with one row per processed order. `from_log` is false for the initial load."""
    schema = ARCHIVED_ORDER | {"archive_day": "date", "from_log": "boolean"}
    return DailyTable(
        workspace.spark, workspace.output_path("order-archive"), schema, "archive_day"
    )


def load_archive(orders: DataFrame, workspace: Workspace) -> DailyTable:
    """Create the archive from typed orders if it does not already exist."""
    archive = archive_table(workspace)
    if archive.is_new():
        initial_orders = once_whole(orders).withColumns(
            {"archive_day": utc_day("msg_time"), "from_log": F.lit(False)}
        )
        archive.replace(initial_orders, INITIAL_BATCH_ID)
    return archive


def repricing_log(workspace: Workspace) -> Table:
    """Return the audit table of each repriced order's previous discount and net amount."""
    schema = ENVELOPE | {"old_discount": "double", "old_net": "double"}
    return Table(workspace.spark, workspace.output_path("repricings"), schema)


def reprice_old_versions(discounts: DataFrame, workspace: Workspace) -> int:
    """Reprice archived orders from other processor versions using the current rules, and return their count.

    Only the affected daily partitions are rewritten, and the old values are logged first.
    """
    archive = archive_table(workspace)
    is_stale = ~F.col("processor_version").eqNullSafe(PROCESSOR_VERSION) & is_positive(
        "amount"
    ).eqNullSafe(True)
    stale_counts_by_day = dict(
        archive.read().filter(is_stale).groupBy("archive_day").count().collect()
    )

    def reprice_stale_orders(orders: DataFrame) -> DataFrame:
        repriced = apply_discounts(
            orders.withColumns(
                {"_stale": is_stale, "_former": F.struct(*_PRICE_COLUMNS)}
            ),
            discounts,
        )
        return repriced.withColumns(
            {
                name: F.expr(f"if(_stale, {name}, _former.{name})")
                for name in _PRICE_COLUMNS
            }
        )

    if stale_counts_by_day:
        stale_orders = archive.read_days(stale_counts_by_day).filter(is_stale)
        old_prices = stale_orders.withColumnsRenamed(
            {"discount": "old_discount", NET: "old_net"}
        )
        repricing_log(workspace).append_missing(old_prices, POSITION)
        archive.rewrite_days(stale_counts_by_day, reprice_stale_orders)
    return sum(stale_counts_by_day.values())


def read_repricings(workspace: Workspace) -> DataFrame:
    """Return each repriced order with its old values and its current values in the archive."""
    current_prices = archive_table(workspace).read().select(*POSITION, "discount", NET)
    return (
        repricing_log(workspace)
        .read()
        .drop("msg_time")
        .join(current_prices, list(POSITION))
        .withColumn("net_changed", ~F.col("old_net").eqNullSafe(F.col(NET)))
    )
