"""Streaming jobs match their reference SQL even with incremental input and mid-run failures."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import DataStreamWriter

from tests.comparison import assert_same_rows, run_sql
from tests.rows import Feed, with_read_counter, json_message, values
from tillroll.plans import processing, sql_parts
from tillroll.schemas import POSITION, TIME_ORDER
from tillroll.sources.files import HadoopFileSystem
from tillroll.sources.inputs import read_table
from tillroll.streaming import apps, deliveries, visits, windows
from tillroll.streaming.profiles import start_profile_upserts
from tillroll.streaming.runner import await_all, stopping

OFFSET_SORT_KEYS = ("msg_offset", "partition_id")
OUT_OF_ORDER_SORT_KEYS = ("msg_key", "msg_offset")


class StreamingJobSpec(NamedTuple):
    """A job under test. `start` takes a stream of `table` sorted by `order`, the `lookups` tables, and a workspace."""

    table: str
    order: Sequence[str]
    start: Callable
    read: Callable
    sql: str
    lookups: Sequence[str] = ()


def split_into_overlapping_batches(data_dir, table, sort_keys):
    """Split the sorted table into three batches, each redelivering some rows from earlier batches."""
    rows = (
        pq.read_table(f"{data_dir}/{table}.parquet")
        .sort_by([(name, "ascending") for name in sort_keys])
        .to_pylist()
    )
    size = len(rows) // 3 + 1
    return [
        rows[:start:10] + rows[max(start - 3, 0) : start + size]
        for start in range(0, len(rows), size)
    ]


@pytest.fixture
def crashes(monkeypatch):
    """Crash a job once, after its second micro-batch is written but before its offsets are committed."""
    crashed_batch_ids = []
    original_foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch_with_crash(writer, write_batch):
        def write_then_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if batch_id == 1 and not crashed_batch_ids:
                crashed_batch_ids.append(batch_id)
                raise RuntimeError("power cut")

        return original_foreach_batch(writer, write_then_crash)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_crash)
    return crashed_batch_ids


def test_closed_open_and_late_counts_sum_to_paid_orders(
    spark, space, tmp_path, data_root
):
    data_dir = str(data_root / "sf0.01")
    feed = Feed(spark, tmp_path, "processed_log")
    query = windows.start_user_windows(
        feed.stream(), replace(space, interval="100 milliseconds")
    )
    with stopping(query):
        for rows in split_into_overlapping_batches(
            data_dir, "processed_log", OFFSET_SORT_KEYS
        ):
            feed.send(*rows)
            query.processAllAvailable()
    closed_df = windows.read_user_windows(space, windows.ORDER_COUNTS)
    counts = [
        sum(values(df, "order_count"))
        for df in (closed_df, windows.read_open_windows(space))
    ]
    counts.append(sum(values(windows.read_late_orders(space), "order_count")))
    assert (
        all(counts)
        and sum(counts)
        == run_sql(
            f"FROM {sql_parts.filter_paid_orders(sql_parts.LIVE_ORDERS)}", data_dir
        ).num_rows
    )


def test_window_is_emitted_once_after_crash_before_state_commit(
    spark, space, tmp_path, monkeypatch
):
    feed = Feed(spark, tmp_path, "processed_log").send(
        json_message(0, 1, 0), json_message(1, 2, 60)
    )
    original_publish = HadoopFileSystem.publish

    def fail_on_state_snapshot(fs, staged, target):
        if target.endswith("snapshot"):
            raise OSError("disk full")
        original_publish(fs, staged, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(HadoopFileSystem, "publish", fail_on_state_snapshot)
        await_all(windows.start_user_windows(feed.stream(), space))
    await_all(
        windows.start_user_windows(feed.send(json_message(2, 4, 120)).stream(), space)
    )
    assert values(
        windows.read_user_windows(space, windows.ORDER_REVENUE), "total_revenue"
    ) == [1, 2]


def test_micro_batch_is_read_once_for_offset_tracking_and_once_for_processing(
    spark, space, tmp_path
):
    feed = Feed(spark, tmp_path, "processed_log")
    read_count = spark.sparkContext.accumulator(0)
    batches = [[0, 1, 1], [1, 2, 63, 64], [0, 63], [], [500, None]]
    for offsets in batches:
        feed.send(*(json_message(offset, seconds=0) for offset in offsets))
    await_all(
        deliveries.start_deduplication(
            with_read_counter(feed.stream(), read_count), space
        )
    )
    assert values(deliveries.deduplicated_log(space).read(), "msg_offset") == [
        None,
        0,
        1,
        2,
        63,
        64,
        500,
    ]
    state_table = deliveries.processed_positions(space, "deduplication").table
    bit_counts = [
        values(state_table.read_parts([part]), "word", "bit_count(bits)")
        for part in state_table.current()
    ]
    assert bit_counts == [[(0, 2)], [(0, 2), (1, 1)], [], [], [(None, None), (7, 1)]]
    assert read_count.value == 2 * sum(map(len, batches))


def test_end_to_end_pipeline_resumes_after_restart(spark, space, tmp_path, data_root):
    data_dir = str(data_root / "sf0.001")
    feed = Feed(spark, tmp_path, "order_log")
    lookup_dfs = [
        read_table(spark, data_dir, table)
        for table in ("user_profiles", "tier_discounts")
    ]
    first, second, third = split_into_overlapping_batches(
        data_dir, "order_log", TIME_ORDER
    )
    for rows in (first + second, third):
        apps.run_end_to_end(feed.send(*rows).stream(), *lookup_dfs, space)
    assert_same_rows(
        apps.output_totals(space), run_sql(processing.ORDERS_END_TO_END_SQL, data_dir)
    )
