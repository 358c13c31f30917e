"""Skew-tolerant running aggregates over ordered sequences of any length.

A plain window sorts all rows of a key in one task, and one hot key (the walk-in account, a log partition) can hold a
third of the data. Long sequences are therefore range-partitioned into slices, using split points from a small sample.
Each slice is windowed separately, then combined with the prefix aggregate of the preceding slices. Split points only
affect how the work is distributed, never the result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import ColumnOrName, to_column

# Target number of rows per slice. Can be overridden in the session config.
SLICE_ROWS_SETTING = "spark.tillroll.sliceRows"
SLICE_ROWS = 32_768

# Oversampling and splitting at every eighth sampled row keeps the slices roughly equal in size.
_SAMPLES_PER_SLICE = 8

# The sample is capped per group so that no task processes all of it. If that leaves too few split points, slices grow.
_SAMPLE_GROUPS, _SAMPLES_PER_GROUP = 256, 1000
MAX_SPLIT_POINTS = _SAMPLE_GROUPS * _SAMPLES_PER_GROUP // _SAMPLES_PER_SLICE


@dataclass(frozen=True, eq=False)
class Running:
    """A cumulative aggregate of `value` from the start of a sequence through the current row. Nulls are ignored."""

    value: Column
    fold: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    depends_on_order: bool = False
    last_row: int = Window.currentRow

    @classmethod
    def sum(cls, value: ColumnOrName) -> "Running":
        return cls(to_column(value), F.sum, lambda acc, x: F.coalesce(acc + x, acc, x))

    @classmethod
    def count(cls, condition: Column | None = None) -> "Running":
        return cls.sum(
            F.lit(1) if condition is None else F.when(condition, 1).otherwise(0)
        )

    @classmethod
    def min(cls, value: ColumnOrName) -> "Running":
        return cls(to_column(value), F.min, F.least)

    @classmethod
    def max(cls, value: ColumnOrName) -> "Running":
        return cls(to_column(value), F.max, F.greatest)

    @classmethod
    def last(cls, value: ColumnOrName) -> "Running":
        return cls(
            to_column(value),
            lambda values: F.last(values, ignorenulls=True),
            lambda acc, x: F.coalesce(x, acc),
            depends_on_order=True,
        )

    def before(self) -> "Running":
        """Return the same aggregate excluding the current row. Its value is null on the first row."""
        return replace(self, last_row=-1)


class Sequences:
    """Rows grouped by `keys` and sorted by `order`, ascending. Null keys form a group like any other.

    The constructor samples `rows` once. `running` then works for any DataFrame with these columns and a similar
    distribution. Rows that tie on `keys` and `order` cannot be split across slices, so deduplicate before `running`.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self.keys, self.order = list(keys), list(order)
        split_points = self._sample_cuts(
            rows, int(rows.sparkSession.conf.get(SLICE_ROWS_SETTING, str(SLICE_ROWS)))
        )
        arrow_table = split_points.toArrow()
        self._most_cuts = (
            pc.max(pc.list_value_length(arrow_table["_cuts"])).as_py() or 0
        )
        self._cuts = (
            rows.sparkSession.createDataFrame(arrow_table, split_points.schema)
            if self._most_cuts
            else split_points.limit(0)
        )

    def running(
        self,
        rows: DataFrame,
        source_rows: DataFrame | None = None,
        /,
        **aggregates: Running,
    ) -> DataFrame:
        """Add a column to `rows` for each of the running `aggregates`.

        Per-slice aggregates are computed in a separate pass. Use `source_rows` to restrict that pass to the rows and
        columns that contribute to them.
        """
        if not self._most_cuts:
            return rows.withColumns(self._within(self.keys, aggregates))
        prefix_aggregates = self._carried_in(
            rows if source_rows is None else source_rows, aggregates
        )
        join_condition = (F.col("_slice") == F.col("_carried_slice")) & (
            F.struct(*self.keys) == F.col("_carried_key")
        )
        totals = {
            name: spec.combine(F.col(f"_carried_{name}"), F.col(name))
            for name, spec in aggregates.items()
        }
        return (
            self.sliced(rows)
            .withColumns(self._within([*self.keys, "_slice"], aggregates))
            .join(F.broadcast(prefix_aggregates), join_condition, "left")
            .withColumns(totals)
            .drop("_slice", "_slices", *prefix_aggregates.columns)
        )

    def sliced(self, rows: DataFrame, how: str = "left") -> DataFrame:
        """Add each row's slice index (`_slice`) and its key's slice count (`_slices`), both null for unsplit keys."""
        rows = rows.join(
            F.broadcast(self._cuts), F.xxhash64(*self.keys) == F.col("_key_hash"), how
        )
        is_split = F.col("_cuts").isNotNull()
        initial_cols = {
            "_slice": F.when(is_split, 0),
            "_slices": F.when(is_split, F.size("_cuts") + 1),
        }
        rows = rows.withColumns(initial_cols | {"_place": F.struct(*self.order)})
        # Binary search, one step per projection. `get` returns null past the last split point. Never filter on the
        # result: predicate pushdown would double the size of the filter expression at each step.
        for step in (2**bit for bit in reversed(range(self._most_cuts.bit_length()))):
            at_or_after_split = f"get(_cuts, _slice + {step - 1}) <= _place"
            rows = rows.withColumn(
                "_slice", F.expr(f"_slice + if({at_or_after_split}, {step}, 0)")
            )
        return rows.drop("_key_hash", "_cuts", "_place")

    def _sample_cuts(self, rows: DataFrame, rows_per_slice: int) -> DataFrame:
        """Sample sorted split points for each long sequence, at most MAX_SPLIT_POINTS in total."""
        sample_hash = F.col("draw")
        sample_window = Window.partitionBy(
            F.pmod(sample_hash, F.lit(_SAMPLE_GROUPS))
        ).orderBy(sample_hash)
        split_points = F.expr(
            f"filter(sort_array(collect_set(place)), (place, i) -> (i + 1) % {_SAMPLES_PER_SLICE} = 0)"
        )
        return (
            rows.select(
                F.xxhash64(*self.keys).alias("_key_hash"),
                F.struct(*self.order).alias("place"),
                F.xxhash64(*self.keys, *self.order).alias("draw"),
            )
            .filter(sample_hash / 2.0**64 + 0.5 <= _SAMPLES_PER_SLICE / rows_per_slice)
            .withColumn("rank", F.row_number().over(sample_window))
            .filter(F.col("rank") <= _SAMPLES_PER_GROUP)
            .groupBy("_key_hash")
            .agg(split_points.alias("_cuts"))
            .filter(F.size("_cuts") > 0)
        )

    def _within(
        self, partition_cols: Sequence[str], aggregates: dict[str, Running]
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        return {
            name: spec.fold(spec.value).over(
                window.rowsBetween(Window.unboundedPreceding, spec.last_row)
            )
            for name, spec in aggregates.items()
        }

    def _carried_in(
        self, source_rows: DataFrame, aggregates: dict[str, Running]
    ) -> DataFrame:
        """For each slice of a split sequence, aggregate all preceding slices (at most 2 * MAX_SPLIT_POINTS rows)."""

        def aggregate_slice(spec: Running) -> Column:
            if spec.depends_on_order:
                return F.max_by(
                    spec.value, F.when(spec.value.isNotNull(), F.struct(*self.order))
                )
            return spec.fold(spec.value)

        cumulative_window = Window.partitionBy(*self.keys).orderBy("_slice")
        target_slices = F.sequence(
            F.col("_slice") + 1,
            F.coalesce(F.lead("_slice").over(cumulative_window), "_slices"),
        )
        return (
            self.sliced(source_rows, "inner")
            .groupBy(*self.keys, "_slice", "_slices")
            .agg(
                *(
                    aggregate_slice(spec).alias(name)
                    for name, spec in aggregates.items()
                )
            )
            .select(
                F.struct(*self.keys).alias("_carried_key"),
                target_slices.alias("_carried_slice"),
                *(
                    spec.fold(F.col(name))
                    .over(cumulative_window)
                    .alias(f"_carried_{name}")
                    for name, spec in aggregates.items()
                ),
            )
            .withColumn("_carried_slice", F.explode("_carried_slice"))
        )


def running(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], /, **aggregates: Running
) -> DataFrame:
    """Add running `aggregates` to `rows`, partitioned by `keys` and sorted by `order`."""
    return Sequences(rows, keys, order).running(rows, **aggregates)


def as_of(
    rows: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tiebreakers: Sequence[str] = (),
    **aggregates: Running,
) -> DataFrame:
    """As-of join: add to each row the `aggregates` over its key's `changes` at or before its `time_col`.

    Both DataFrames must have `keys` and `time_col`. `tiebreakers` are columns from either side that order rows with
    equal timestamps. The inputs are unioned into one sequence, which avoids joining rows to individual changes.
    """
    unioned = rows.withColumn("_asks", F.lit(True)).unionByName(
        changes.withColumn("_asks", F.lit(False)), allowMissingColumns=True
    )
    aggregated = Sequences(unioned, keys, [time_col, "_asks", *tiebreakers]).running(
        unioned, unioned.filter("not _asks"), **aggregates
    )
    return aggregated.filter("_asks").select(*rows.columns, *aggregates)
