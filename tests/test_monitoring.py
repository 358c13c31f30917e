import random
from pathlib import Path

from tests.rows import (
    Feed,
    at,
    avro_message,
    make_envelope,
    make_df,
    make_pricing_dfs,
    values,
)
from tillroll.streaming import apps, processor, windows
from tillroll.streaming.deliveries import processed_positions
from tillroll.streaming.runner import await_all
from tillroll.streaming.watch import HealthMonitor, RunningTotal


def make_consumer_groups_df(spark, *topics):
    return make_df(
        spark,
        "consumer_groups",
        ({"group_id": "readers", "topic": topic} for topic in topics or ["log"]),
    )


def make_commits_df(spark, *rows):
    """Build offset commits from (second, offset) or (second, offset, partition) tuples, duplicating each row."""

    def make_commit(second, offset, partition=0):
        position = {
            "topic": "log",
            "partition_id": partition,
            "committed_offset": offset,
        }
        return {"group_id": "readers", "committed_at": at(second)} | position

    return make_df(spark, "offset_commits", [make_commit(*row) for row in rows] * 2)


def make_partition_bounds_df(spark, *rows):
    def make_bounds_row(second, low, high, partition=0, topic="log"):
        bounds = {"low_offset": low, "high_offset": high}
        return {
            "topic": topic,
            "partition_id": partition,
            "polled_at": at(second),
        } | bounds

    return make_df(spark, "partition_bounds", (make_bounds_row(*row) for row in rows))


def make_order_log_df(spark, offsets):
    return make_df(
        spark, "order_log", [make_envelope(offset, 0) for offset in offsets] * 2
    )


def test_monitor_reports_consumer_lag_and_recovery(spark, space, tmp_path):
    feed = Feed(spark, tmp_path, "order_log").send(
        *map(avro_message, range(500, 650)), avro_message(650, item="")
    )
    monitor = HealthMonitor(space, {"orders": feed.stream()}, {processor.JOB: "orders"})
    monitor.catch_up()
    monitor.poll()
    monitor.run(
        [processor.start_processor(feed.stream(), *make_pricing_dfs(spark), space)],
        every_seconds=600,
    )
    feed.send(avro_message(649), avro_message(651), avro_message(900))
    monitor.run(monitor.catch_up())
    assert values(
        monitor.reports.read().filter("section != 'top_users'"),
        "section",
        "poll_no",
        "messages",
        "status",
    ) == [
        *(("dlq", poll, depth, None) for poll, depth in enumerate([0, 1, 1])),
        ("lag", 0, 151, "WARN"),
        ("lag", 1, 0, "OK"),
        ("lag", 2, 2, "OK"),
    ]


def test_monitor_reports_stalled_window_job_and_isolates_check_failures(
    spark, space, tmp_path, monkeypatch
):
    feed = Feed(spark, tmp_path, "order_log").send(*map(avro_message, range(120)))
    await_all(processor.start_processor(feed.stream(), *make_pricing_dfs(spark), space))
    monitor = apps.create_health_monitor(
        feed.stream(), apps.read_processed_stream(space), space
    )
    queries = apps.start_analytics(
        space, apps.ANALYTIC_JOBS.keys() - {windows.ORDER_COUNTS}
    )
    report_df = monitor.reports.read_since(
        monitor.run([*monitor.catch_up(), *queries], every_seconds=600)
    )
    assert values(report_df.filter("status != 'OK'"), "job", "messages", "status") == [
        ("order-counts", 120, "WARN")
    ]
    assert report_df.filter("status = 'OK'").count() == 6

    monkeypatch.setattr(RunningTotal, "current", lambda _: 1 / 0)
    report_df = monitor.reports.read_since(monitor.poll())
    assert (
        values(report_df.filter("user_id is null"), "messages", "status")
        == [(None, "CRITICAL")] * 8
    )
    assert values(
        report_df.filter("section = 'top_users'"), "user_id", "lifetime_spend"
    ) == [("ana", 324.0)]


def test_corrupt_offsets_affect_only_their_own_jobs_lag_report(spark, space, tmp_path):
    feed = Feed(spark, tmp_path, "order_log").send(*map(avro_message, range(3)))
    monitor = HealthMonitor(
        space, {"orders": feed.stream()}, {"broken": "orders", "sound": "orders"}
    )
    for job in monitor.jobs:
        processed_positions(space, job).add(make_order_log_df(spark, [0]), 0)
    # Simulate a corrupt Parquet file.
    Path(
        processed_positions(space, "broken").table.path, "batch=0", "torn.parquet"
    ).write_text("not a Parquet file")
    report_df = monitor.reports.read_since(monitor.run(monitor.catch_up())).filter(
        "section = 'lag'"
    )
    assert values(report_df, "job", "messages", "status") == [
        ("broken", None, "CRITICAL"),
        ("sound", 2, "OK"),
    ]
