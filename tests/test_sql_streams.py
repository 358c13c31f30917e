import json
from dataclasses import replace

import pytest

from tests.rows import Feed, json_message, values
from tillroll.jobs.pull import read_live_tables, run_pull_query, poll_until_caught_up
from tillroll.streaming import apps
from tillroll.streaming.deliveries import processed_positions
from tillroll.streaming.runner import await_all, stopping


@pytest.fixture
def feed(spark, tmp_path):
    return Feed(spark, tmp_path, "processed_log")


def test_pull_query_returns_results_during_ingestion(space, feed):
    space = replace(space, interval="100 milliseconds")
    for offset in range(4):
        feed.send(json_message(offset))
    streams = apps.start_tables(feed.stream(), space)
    with stopping(*streams):
        results = poll_until_caught_up(
            "SELECT total_orders FROM user_lifetime_stats", space, streams
        )
        first, *_, last = map(values, results)
    assert first < last == [4]


def test_pull_query_reads_point_in_time_snapshot_while_streams_run(spark, space, feed):
    space = replace(space, interval="100 milliseconds")
    results = []
    streams = apps.start_tables(feed.stream(), space)
    with stopping(*streams):
        for offset in range(2):
            feed.send(json_message(offset, 2.5))
            for stream in streams:
                stream.processAllAvailable()
            results.append(
                run_pull_query(
                    spark,
                    "SELECT lifetime_spend FROM user_lifetime_stats",
                    **read_live_tables(space)
                )
            )
        assert [values(result_df) for result_df in results] == [[2.5], [5.0]]


def test_starting_stream_does_not_modify_session_config(spark, space, feed):
    original_conf = spark.conf.getAll
    await_all(*apps.start_tables(feed.send(json_message(0)).stream(), space))
    assert spark.conf.getAll == original_conf
