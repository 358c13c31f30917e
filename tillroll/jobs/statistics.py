"""Customer statistics, bootstrapped from the archive and updated incrementally from the log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators import customers
from tillroll.operators.logs import after_bounds, offset_bounds, within_bounds
from tillroll.operators.messages import decode_declared_orders
from tillroll.schemas import BOUNDS, CUSTOMER, ENVELOPE, PARTITION
from tillroll.sources.tables import INITIAL_BATCH_ID, KeyedTable, Table
from tillroll.sources.workspace import Workspace


class StatisticsStore:
    """Lifetime totals per customer, with a checkpoint of the offsets they cover."""

    def __init__(self, space: Workspace):
        self.totals = KeyedTable(
            space.spark,
            space.output_path("customer-totals"),
            customers.TOTALS,
            CUSTOMER,
        )
        self.covered = Table(
            space.spark, space.output_path("customer-totals-offsets"), BOUNDS
        )

    def build(self, archive: DataFrame) -> None:
        """Compute the initial totals from the archive. No-op if they have already been built."""
        self.totals.replace(customers.lifetime_totals(archive), INITIAL_BATCH_ID)
        self.covered.replace(offset_bounds(archive), INITIAL_BATCH_ID)

    def merge(self, messages: DataFrame) -> None:
        """Merge processed-log orders past the checkpointed offsets into the totals.

        The new offsets are committed first and define the range to merge. If a run fails before writing the totals,
        the next run completes that merge before starting its own.
        """
        if self.covered.is_new():
            raise ValueError(
                "the statistics must be built before orders can be merged into them"
            )
        batch_id = self.covered.next_number()
        if batch_id > 0 and not self.totals.has(batch_id - 1):
            self._add_orders(messages, batch_id - 1)
        new_messages = after_bounds(messages, self.covered.read())
        if not new_messages.isEmpty():
            bound_aggs = [
                F.min("low_offset").alias("low_offset"),
                F.max("high_offset").alias("high_offset"),
            ]
            bounds = (
                self.covered.read()
                .unionByName(offset_bounds(new_messages))
                .groupBy(*PARTITION)
                .agg(*bound_aggs)
            )
            self.covered.replace(bounds, batch_id)
            self._add_orders(messages, batch_id)

    def read(self) -> DataFrame:
        return customers.statistics(self.totals.read())

    def read_with_changes(self) -> DataFrame:
        """Return the statistics with a `merge_result`: inserted, updated or unchanged since the initial build."""
        baseline = self.totals.read(before=0).select(
            *CUSTOMER, F.col("total_orders").alias("built_orders")
        )
        merge_result = (
            F.when(F.col("built_orders").isNull(), "inserted")
            .when(F.col("built_orders") < F.col("total_orders"), "updated")
            .otherwise("unchanged")
        )
        joined = self.read().join(baseline, list(CUSTOMER), "left")
        return joined.select(*customers.STATISTICS, merge_result.alias("merge_result"))

    def _add_orders(self, messages: DataFrame, batch_id: int) -> None:
        batch = within_bounds(
            after_bounds(messages, self.covered.read(before=batch_id)),
            self.covered.read(before=batch_id + 1),
        )
        batch_totals = customers.lifetime_totals(
            decode_declared_orders(batch, *CUSTOMER)
        )
        self.totals.accumulate(batch_totals, batch_id, customers.FOLD_TOTALS)


def rebuild_changelog(archive: DataFrame, space: Workspace) -> Table:
    """Write a changelog of the running statistics after each order. `msg_key` is the JSON-encoded customer key."""
    schema = ENVELOPE | {"msg_key": "binary"} | customers.STATISTICS
    changelog = Table(
        space.spark, space.output_path("user-lifetime-stats-changelog"), schema
    )
    changes = customers.statistics_after_each_order(archive)
    changelog.overwrite(changes.withColumn("msg_key", F.to_json(F.struct(*CUSTOMER))))
    return changelog
