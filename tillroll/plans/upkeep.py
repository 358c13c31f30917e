"""Log maintenance: retention, rekeying and erasure of deleted customers' data."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import to_hex
from tillroll.functions.times import DAY_MS
from tillroll.jobs import erasure, housekeeping, publish
from tillroll.schemas import ORIGINAL_POSITION, POSITION
from tillroll.session import written_out
from tillroll.sources.inputs import read_table, stream_table
from tillroll.sources.workspace import Workspace
from tillroll.streaming import apps, processor, windows
from tillroll.streaming.runner import await_all


def expire_live_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the DLQ and one-minute windows, then return the messages retained 0 and 5 days after the last order."""
    space = Workspace.scratch(spark)
    lookup_dfs = (
        read_table(spark, data_dir, name)
        for name in ("user_profiles", "tier_discounts")
    )
    await_all(
        processor.start_processor(
            stream_table(spark, data_dir, "order_log"), *lookup_dfs, space
        )
    )
    await_all(windows.start_user_windows(apps.read_processed_stream(space), space))
    last_order_us = (
        read_table(spark, data_dir, "order_log")
        .select(F.unix_micros(F.max("msg_time")))
        .first()[0]
        or 0
    )
    retained_dfs = []
    for sweep, days_later in enumerate((0, 5), 1):
        housekeeping.expire_live_logs(space, last_order_us + days_later * DAY_MS * 1000)
        retained_dfs.append(
            written_out(_live_messages(space).select(F.lit(sweep).alias("sweep"), "*"))
        )
    return reduce(DataFrame.union, retained_dfs)


def rekey_processed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rekey the processed log by user in timestamp order and return each message's old and new partition and offset."""
    rekeyed = publish.rekey_by_user(
        read_table(spark, data_dir, "processed_log"), Workspace.scratch(spark)
    )
    return rekeyed.read().select(
        *(
            F.col(original).alias(name)
            for original, name in zip(ORIGINAL_POSITION, POSITION)
        ),
        "msg_time",
        to_hex("msg_key").alias("key_hex"),
        F.col("partition_id").alias("new_partition"),
        F.col("msg_offset").alias("new_offset"),
        F.sha2("msg_value", 256).alias("value_sha256"),
    )


def erase_deleted_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the logs, archive and profiles, excluding deleted customers, and return an erasure report."""
    tables = {name: read_table(spark, data_dir, name) for name in erasure.TABLES}
    return erasure.erase_deleted_users(tables, Workspace.scratch(spark))


def _live_messages(space: Workspace) -> DataFrame:
    window_dfs = [
        windows.read_user_windows(space, name).selectExpr(
            f"'{name}' as output_topic",
            "timestamp_millis(window_end) as msg_time",
            "user_id",
            f"double({measure}) as measure",
        )
        for name, measure in zip(windows.USER_WINDOWS, ("order_count", "total_revenue"))
    ]
    dlq_df = processor.read_dead_letters(space).selectExpr(
        f"'{processor.DLQ_NAME}' as output_topic",
        "msg_time",
        *ORIGINAL_POSITION,
        "original_key",
        "substring_index(error_message, ':', 1) as cause",
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), [*window_dfs, dlq_df]
    )
