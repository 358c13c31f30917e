"""Generic operations on partitioned logs, independent of the message payload."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import ColumnOrName
from tillroll.functions.times import DAY_MS
from tillroll.operators.joins import join_aggregates
from tillroll.schemas import PARTITION, POSITION

DEAD_LETTER_RETENTION_MS = 7 * DAY_MS
WORD_BITS = 64


def deduplicate_messages(log: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select the position and `columns` of each message and drop duplicate deliveries.

    Duplicates match in every column, so this is a hash aggregate that removes most of them before the shuffle.
    """
    return log.select(*POSITION, *columns).distinct()


def once_whole(rows: DataFrame) -> DataFrame:
    """Deduplicate rows that have a position or an id, preserving their values bit for bit.

    `distinct` would normalize -0.0 to 0.0, and `dropDuplicates` on the position alone would sort all rows twice.
    """
    return rows.dropDuplicates(
        [name for name, dtype in rows.dtypes if dtype != "double"]
    )


def union_logs(logs: Sequence[DataFrame], *columns: str) -> DataFrame:
    """Union several logs, keeping only the position and `columns`."""
    return reduce(
        DataFrame.unionByName, (log.select(*POSITION, *columns) for log in logs)
    )


def latest_by_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key.

    Partial aggregation emits one row per key from each task, even for skewed keys.
    """
    value_cols = [name for name in rows.columns if name not in (*keys, *order_by)]
    latest = rows.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *value_cols)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*rows.columns)


def is_retained(log: DataFrame, retention_ms: int) -> Column:
    """Check whether a message is at most `retention_ms` older than the latest message in `log`."""
    cutoff = F.timestamp_micros(F.unix_micros(F.max("msg_time")) - retention_ms * 1000)
    return F.col("msg_time") >= log.select(cutoff).scalar()


def offset_bounds(log: DataFrame) -> DataFrame:
    """Return each partition's earliest offset and the next offset to be written."""
    return log.groupBy(*PARTITION).agg(
        F.min("msg_offset").alias("low_offset"),
        (F.max("msg_offset") + 1).alias("high_offset"),
    )


def after_bounds(log: DataFrame, bounds: DataFrame) -> DataFrame:
    """Return messages written after `bounds` was captured, including all those in partitions missing from it."""
    end_offsets = bounds.select(*PARTITION, "high_offset")
    is_new = F.col("high_offset").isNull() | (
        F.col("msg_offset") >= F.col("high_offset")
    )
    return (
        join_aggregates(log, end_offsets, PARTITION).filter(is_new).drop("high_offset")
    )


def within_bounds(log: DataFrame, bounds: DataFrame) -> DataFrame:
    """Return messages written before `bounds` was captured."""
    end_offsets = bounds.select(*PARTITION, "high_offset")
    return (
        join_aggregates(log, end_offsets, PARTITION, "inner")
        .filter("msg_offset < high_offset")
        .drop("high_offset")
    )


def word_index(offset: ColumnOrName) -> Column:
    return F.shiftright(offset, WORD_BITS.bit_length() - 1)


def bit_index(offset: ColumnOrName) -> Column:
    return F.pmod(offset, F.lit(WORD_BITS)).cast("int")


def highest_bit(bits: ColumnOrName) -> Column:
    return F.length(F.bin(bits)) - 1


def build_offset_bitmap(log: DataFrame) -> DataFrame:
    """Encode each partition's offsets as a bitmap, where bit b of `bits` represents offset 64 * `word` + b.

    Duplicates set the same bit, and each shuffled row covers up to 64 messages.
    """
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), bit_index("msg_offset")
    )
    return log.groupBy(*PARTITION, word_index("msg_offset").alias("word")).agg(
        F.bit_or(mask).alias("bits")
    )
