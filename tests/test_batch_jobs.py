import math
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from tests.rows import (
    DAY,
    DISCOUNTS,
    START_MS,
    Feed,
    archived,
    at,
    make_envelope,
    make_df,
    json_message,
    make_dead_letter,
    make_profile_change,
    values,
)
from tillroll.jobs import archive, backfill, housekeeping, ingest
from tillroll.jobs.statistics import StatisticsStore
from tillroll.schemas import NET
from tillroll.sources.files import HadoopFileSystem
from tillroll.sources.tables import KeyedTable
from tillroll.streaming.archiver import start_archiver
from tillroll.streaming.runner import await_all

# Synthetic test data: a truncated JSON message.
MALFORMED_MESSAGE = make_envelope(9) | {"msg_key": b"key", "msg_value": b'{"item": '}


def make_history_df(spark, *orders):
    return make_df(spark, "order_history", orders * 2)


def test_ingest_preserves_raw_bytes_of_malformed_messages(spark, space):
    for _ in range(2):
        ingest.ingest_json(
            make_df(spark, "processed_log", [json_message(0), MALFORMED_MESSAGE] * 2),
            space,
        )
    assert values(ingest.typed_orders_table(space).read(), "msg_offset", "item") == [
        (0, "tea")
    ]
    assert values(ingest.malformed_log(space).read()) == [
        tuple(MALFORMED_MESSAGE.values())
    ]


def test_archiver_writes_no_duplicates_after_checkpoint_loss(spark, space, tmp_path):
    feed = Feed(spark, tmp_path, "processed_log").send(
        json_message(0, 99), json_message(1, 2, -DAY), MALFORMED_MESSAGE
    )
    for checkpoint in ("first", "second"):
        archive_table = archive.load_archive(
            make_history_df(spark, archived(0, 1)), space
        )
        await_all(
            start_archiver(
                feed.stream(), replace(space, checkpoint=str(tmp_path / checkpoint))
            )
        )
    assert values(archive_table.read(), "archive_day", NET) == [
        (at(-DAY).date(), 2.0),
        (at(0).date(), 1.0),
    ]
    assert values(ingest.malformed_log(space).read(), "msg_value") == [
        MALFORMED_MESSAGE["msg_value"]
    ]


def test_archiver_recovers_from_write_failure_between_day_partitions(
    spark, space, tmp_path, monkeypatch
):
    archive_table = archive.load_archive(make_history_df(spark, archived(0)), space)
    original_publish = HadoopFileSystem.publish
    feed = Feed(spark, tmp_path, "processed_log").send(
        json_message(1), json_message(2, 1, DAY)
    )

    def fail_on_second_partition(fs, staging_path, target_path):
        if f"day={at(DAY).date()}" in target_path:
            raise OSError("disk full")
        original_publish(fs, staging_path, target_path)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(HadoopFileSystem, "publish", fail_on_second_partition)
        await_all(start_archiver(feed.stream(), space))
    assert values(archive_table.read(), "msg_offset") == [0, 1]
    await_all(
        start_archiver(
            feed.send(json_message(2, 1, DAY), json_message(3)).stream(), space
        )
    )
    assert values(archive_table.read(), "msg_offset") == [0, 1, 2, 3]


def test_repricing_is_idempotent_and_updates_only_valid_old_version_orders(
    spark, space
):
    old_version = {"processor_version": "processor-v0"}
    orders = [
        archived(0, 1.0, amount=1.15, **old_version),
        archived(1, math.nan, customer_tier=None, processor_version=None),
        archived(2, 2.7, **old_version),
        archived(3, -3.0, amount=-3.0, **old_version),
        archived(4, 7.0),
        archived(5, 7.0, DAY),
    ]
    archive_table = archive.load_archive(make_history_df(spark, *orders), space)
    discounts_df = make_df(spark, "tier_discounts", DISCOUNTS)
    assert [archive.reprice_old_versions(discounts_df, space) for _ in range(2)] == [
        3,
        0,
    ]
    assert dict(values(archive_table.read(), "msg_offset", NET)) == {
        0: 1.03,
        1: 3.0,
        2: 2.7,
        3: -3.0,
        4: 7.0,
        5: 7.0,
    }
    assert values(archive.read_repricings(space), "msg_offset", "net_changed") == [
        (0, True),
        (1, True),
        (2, False),
    ]
    assert [part.number for part in archive_table.parts()] == [-1, 0]
    assert values(spark.read.parquet(archive_table.path), "msg_offset", NET) == values(
        archive_table.read(), "msg_offset", NET
    )


def test_failed_merge_recovers_without_double_counting(spark, space, monkeypatch):
    store = StatisticsStore(space)
    store.build(
        make_history_df(
            spark, archived(0, None), archived(1, 4), archived(2, 1, user_id="cy")
        )
    )
    messages = [
        json_message(1, 4),
        json_message(3, 2),
        json_message(4, 8, user_id="bo"),
    ]

    def raise_disk_full(*_):
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(KeyedTable, "accumulate", raise_disk_full)
        store.merge(make_df(spark, "processed_log", messages[:2]))
    for _ in range(2):
        store.merge(make_df(spark, "processed_log", messages * 2))
    assert values(
        store.read_with_changes(),
        "user_id",
        "total_orders",
        "avg_order_value",
        "merge_result",
    ) == [
        ("ana", 3, 3.0, "updated"),
        ("bo", 1, 8.0, "inserted"),
        ("cy", 1, 1.0, "unchanged"),
    ]


def test_backfill_overwrites_only_requested_days(spark, space):
    backfill.backfill_user_windows(
        make_history_df(spark, *(archived(day, 1, day * DAY) for day in range(3))),
        space,
    )
    corrected_df = make_history_df(spark, archived(0, 5, 0), archived(1, 5, DAY))
    table = backfill.backfill_user_windows(
        corrected_df, space, [at(DAY).date(), at(2 * DAY).date()]
    )
    assert values(table.read(), "window_day", "total_revenue") == [
        (at(0).date(), 1.0),
        (at(DAY).date(), 5.0),
    ]


def test_window_expires_one_day_after_window_end(spark, space):
    seconds = [0, 2 * DAY - 61, 2 * DAY - 1, 3 * DAY]
    orders_df = make_history_df(
        spark, *(archived(offset, 1, second) for offset, second in enumerate(seconds))
    )
    now_ms = backfill.get_latest_paid_order_ms(orders_df)
    table = backfill.store_closed_windows(orders_df, space, now_ms)
    assert backfill.expire_user_windows(space, now_ms) == [at(0).date(), at(DAY).date()]
    assert backfill.expire_user_windows(space, now_ms) == []
    assert values(table.read(), "window_end") == [START_MS + 2 * DAY * 1000]
    assert spark.read.parquet(table.path).count() == 1 and table.set_aside() == []


def test_retention_keeps_dead_letter_exactly_at_cutoff(spark, space):
    dead_letters = [
        make_dead_letter(0, 0, 0),
        make_dead_letter(1, 0, 7 * DAY),
        make_dead_letter(2, 0, -0.000001),
    ]
    retained_df = housekeeping.enforce_retention(
        make_df(spark, "dead_letter_log", dead_letters * 2), space
    ).read()
    assert values(retained_df, "msg_offset") == [0, 1]
    assert values(housekeeping.enforce_retention(retained_df, space).read()) == values(
        retained_df
    )


def test_compaction_keeps_latest_offset_and_applies_tombstones(spark, space):
    tiers_by_user = {
        "changed": ["A", "B"],
        "deleted": ["A", None],
        "back": ["A", None, "C"],
    }
    updates = [
        (user_id, tier) for user_id, tiers in tiers_by_user.items() for tier in tiers
    ]
    changes = [
        make_profile_change(offset, tier, -offset, user_id)
        for offset, (user_id, tier) in enumerate(updates)
    ]
    empty_profile = make_envelope(9) | {"user_id": "blank", "profile": {}}
    compacted_df = housekeeping.compact_profiles(
        make_df(spark, "profile_log", [*changes, empty_profile] * 2), space
    ).read()
    actual = values(compacted_df, "user_id", "profile.tier", "msg_offset")
    assert actual == [("back", "C", 6), ("blank", None, 9), ("changed", "B", 1)]


def test_profile_version_is_valid_until_changed_or_deleted(spark, space):
    updates = [
        (0, None),
        (1, "A"),
        (2, "B"),
        (2, "A"),
        (3, None),
        (4, None),
        (5, "A"),
        (6, "B"),
        (7, "B"),
    ]
    log_df = make_df(
        spark,
        "profile_log",
        [
            make_profile_change(i, tier, second)
            for i, (second, tier) in enumerate(updates)
        ]
        * 2,
    )
    versions_df = housekeeping.write_profile_history(log_df, space).read()
    actual = values(versions_df, "version_no", "tier", "valid_from", "valid_to")
    assert actual == [
        (1, "A", at(1), at(3)),
        (2, "A", at(5), at(6)),
        (3, "B", at(6), None),
    ]
