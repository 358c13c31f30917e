"""Tests for jobs that propagate profile changes and rewrite stored logs."""

import os
from collections import defaultdict
from dataclasses import replace
from functools import partial

from tests.rows import (
    PROFILES,
    Feed,
    archived,
    avro_message,
    with_read_counter,
    make_envelope,
    make_df,
    json_message,
    make_dead_letter,
    make_pricing_dfs,
    make_profile_change,
    values,
)
from tillroll.jobs import erasure, publish
from tillroll.schemas import NET
from tillroll.streaming import processor, profiles
from tillroll.streaming.profile_join import (
    processed_log_with_source,
    start_processor_with_changes,
)
from tillroll.streaming.runner import await_all, stopping


def test_running_processor_picks_up_profile_changes(spark, space, tmp_path):
    orders = Feed(spark, tmp_path, "order_log")
    changes = Feed(spark, tmp_path, "profile_log")
    snapshot_df, discounts_df = make_pricing_dfs(spark)
    load_profiles = partial(
        profiles.profiles_at, spark, profiles.profile_table(space).path
    )
    live_space = replace(space, interval="100 milliseconds")
    query = processor.start_processor(
        orders.stream(), load_profiles, discounts_df, live_space
    )
    with stopping(query):
        for offset, tier in enumerate(["PLATINUM", None]):
            await_all(
                profiles.start_profile_upserts(
                    changes.send(make_profile_change(offset, tier)).stream(),
                    snapshot_df,
                    space,
                )
            )
            orders.send(avro_message(offset))
            query.processAllAvailable()
    assert values(processor.processed_log(space).read(), "customer_tier", NET) == [
        ("PLATINUM", 2.4),
        ("UNKNOWN", 3.0),
    ]


def test_orders_wait_for_profile_changes_with_earlier_timestamps(
    spark, space, tmp_path
):
    orders = Feed(spark, tmp_path, "order_log")
    changes = Feed(spark, tmp_path, "profile_log")

    def run(**options):
        await_all(
            start_processor_with_changes(
                orders.stream(),
                changes.stream(),
                *make_pricing_dfs(spark),
                space,
                **options,
            )
        )
        return values(
            processed_log_with_source(space).read(),
            "msg_offset",
            "profile_source",
            "customer_tier",
            NET,
        )

    orders.send(
        *map(avro_message, (1, 5, 5, 8, 20)),
        avro_message(9, user_id="new"),
        avro_message(10, amount=0.0),
    )
    changes.send(make_profile_change(1, "PLATINUM", 5))
    assert run() == [(1, "snapshot", "GOLD", 2.7)]
    changes.send(
        make_profile_change(0, "outdated", 7),
        make_profile_change(2, None, 15),
        make_profile_change(3, "GOLD", 21),
    )
    orders.send(avro_message(1), avro_message(30))
    assert run(max_wait_ms=0)[1:] == [
        (5, "change", "PLATINUM", 2.4),
        (8, "change", "PLATINUM", 2.4),
        (9, "none", "UNKNOWN", 3.0),
        (20, "deleted", "UNKNOWN", 3.0),
        (30, "change", "GOLD", 2.7),
    ]
    assert values(
        processor.read_dead_letters(space), "original_topic", "original_offset"
    ) == [("log", 10)]


def test_erasure_removes_all_records_matching_by_id_key_or_payload(spark, space):
    changes = [
        make_profile_change(0, "GOLD"),
        make_profile_change(1, None),
        make_profile_change(2, None, user_id="cy"),
    ]
    changes += [
        make_profile_change(3, None, user_id="bo"),
        make_profile_change(4, "GOLD", user_id="bo"),
    ]
    orders = [
        avro_message(0, b"cy"),
        avro_message(1, b"ana", user_id="bo"),
        avro_message(2, None, user_id="bo"),
    ]
    rows_by_table = {
        "profile_log": changes * 2,
        "user_profiles": PROFILES,
        "order_log": orders,
        "processed_log": [json_message(0), json_message(1, amount="unreadable")],
        "order_history": [
            archived(0),
            archived(0),
            archived(1, user_id=None),
            archived(2, user_id="Ana"),
        ],
        "dead_letter_log": [
            make_dead_letter(0, 0) | {"original_key": "cy"},
            make_dead_letter(1, 0),
        ],
    }
    report_df = erasure.erase_deleted_users(
        {name: make_df(spark, name, rows_by_table[name]) for name in erasure.TABLES},
        space,
    )
    expected = [
        ("dead_letter_log", 1, 1, 1),
        ("order_history", 1, 1, 2),
        ("order_log", 2, 2, 1),
        ("processed_log", 1, 1, 1),
        ("profile_log", 1, 1, 4),
        ("user_profiles", 2, 2, 1),
    ]
    assert values(report_df) == expected
    rerun_report_df = erasure.erase_deleted_users(
        {
            name: erasure.erasure_output_table(space, name).read()
            for name in rows_by_table
        },
        space,
    )
    assert values(rerun_report_df) == [
        (name, 0, 0, retained_count) for name, _, _, retained_count in expected
    ]


def run_erasure(spark, space, **rows_by_table):
    tables = {
        name: make_df(spark, name, rows_by_table.get(name, []))
        for name in erasure.TABLES
    }
    return {
        name: tuple(counts)
        for name, *counts in values(erasure.erase_deleted_users(tables, space))
    }


def test_erasure_reads_each_input_once_and_caches_only_profile_log(
    spark, space, monkeypatch
):
    rows_by_table = {
        "profile_log": [make_profile_change(0, "GOLD"), make_profile_change(1, None)],
        "user_profiles": PROFILES,
        "order_log": [avro_message(0), avro_message(1, user_id="bo")],
        "processed_log": [json_message(0), json_message(1, user_id="bo")],
        "order_history": [archived(0), archived(1, user_id="bo")],
        "dead_letter_log": [make_dead_letter(0, 0)],
    }
    read_counters = {name: spark.sparkContext.accumulator(0) for name in rows_by_table}
    tables = {
        name: with_read_counter(
            make_df(spark, name, rows_by_table[name]), read_counters[name]
        )
        for name in rows_by_table
    }
    df_class = type(spark.range(0))
    persisted_columns = []
    original_persist = df_class.persist
    monkeypatch.setattr(
        df_class,
        "persist",
        lambda df: persisted_columns.append(df.columns) or original_persist(df),
    )
    values(erasure.erase_deleted_users(tables, space))
    assert {name: counter.value for name, counter in read_counters.items()} == {
        name: len(rows_by_table[name]) for name in rows_by_table
    }
    assert persisted_columns == [tables["profile_log"].columns]


def test_erasure_preserves_edge_case_records_and_reports_empty_tables(spark, space):
    changes = [
        make_profile_change(0, None),
        make_profile_change(1, None, user_id=""),
        make_profile_change(2, None, user_id=None),
    ]
    changes.append(make_profile_change(3, None, user_id="bo") | {"profile": {}})
    # The malformed bytes are synthetic test data.
    retained_orders = [
        make_envelope(0) | {"msg_key": b"\xff", "msg_value": b"ana"},
        make_envelope(1),
        avro_message(2, user_id="bo"),
    ]
    orders = [*retained_orders, avro_message(3, b""), avro_message(4, b"ana")]
    history = [archived(0, -0.0, user_id=None), archived(1)]
    report = run_erasure(
        spark,
        space,
        profile_log=changes,
        user_profiles=PROFILES[:1],
        order_log=orders * 2,
        order_history=history * 2,
    )
    assert report == {
        "profile_log": (0, 0, 4),
        "user_profiles": (1, 1, 0),
        "order_log": (2, 2, 3),
        "processed_log": (0, 0, 0),
        "order_history": (1, 1, 1),
        "dead_letter_log": (0, 0, 0),
    }
    for name, expected_rows in (
        ("profile_log", changes),
        ("order_log", retained_orders),
        ("order_history", history[:1]),
    ):
        output_df = spark.read.parquet(
            erasure.erasure_output_table(space, name).path
        ).drop("batch")
        assert repr(values(output_df)) == repr(
            values(make_df(spark, name, expected_rows))
        )
    assert os.listdir(space.output) == ["erased"]


def test_erasure_on_previous_output_keeps_only_new_version(spark, space):
    run_erasure(spark, space, order_history=[archived(0), archived(1, user_id="bo")])
    previous_outputs = {
        name: erasure.erasure_output_table(space, name).read()
        for name in erasure.TABLES
    }
    erasure.erase_deleted_users(
        previous_outputs
        | {
            "profile_log": make_df(spark, "profile_log", [make_profile_change(0, None)])
        },
        space,
    )
    assert values(
        spark.read.parquet(erasure.erasure_output_table(space, "order_history").path),
        "user_id",
    ) == ["bo"]


def test_rekeying_partitions_orders_by_user_in_timestamp_order(
    spark, space, short_slices
):
    messages = [
        json_message(offset, 1, -offset // 2, user_id=f"user-{offset % 20}")
        | {"partition_id": 5 + offset % 3}
        for offset in range(200)
    ]
    messages += [
        make_envelope(900, 1, 5) | {"msg_key": b"old"},
        make_envelope(901, 2, 5),
    ]
    for _ in range(2):
        rekeyed_log = publish.rekey_by_user(
            make_df(spark, "processed_log", messages * 2), space
        )
    output_rows = values(
        spark.read.parquet(rekeyed_log.path),
        "partition_id",
        "msg_offset",
        "msg_time",
        "msg_key",
        "original_offset",
    )
    timestamps_by_partition = defaultdict(list)
    partitions_by_key = defaultdict(set)
    for partition, offset, msg_time, key, original_offset in output_rows:
        assert offset == len(timestamps_by_partition[partition])
        assert key == {900: b"old", 901: None}.get(
            original_offset, b"user-%d" % (original_offset % 20)
        )
        timestamps_by_partition[partition].append(msg_time)
        partitions_by_key[key].add(partition)
    assert len(output_rows) == 202 and timestamps_by_partition.keys() == {0, 1, 2}
    assert all(
        timestamps == sorted(timestamps)
        for timestamps in timestamps_by_partition.values()
    )
    assert all(len(partitions) == 1 for partitions in partitions_by_key.values())
