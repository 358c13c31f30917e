import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.rows import make_envelope, make_df, values
from tillroll import session
from tillroll.schemas import ENVELOPE
from tillroll.sources import files, kafka
from tillroll.sources.inputs import read_location, stream_location
from tillroll.sources.tables import DailyTable, KeyedTable, Table, route_to_tables
from tillroll.streaming.deliveries import POSITION_COUNT_EXPR, PositionSet

KEY_VALUE_SCHEMA = {"key": "string", "value": "bigint"}
DATED_SCHEMA = {"sold_on": "date", "value": "bigint"}
MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)


def make_key_value_df(spark, **rows):
    return make_df(
        spark,
        KEY_VALUE_SCHEMA,
        ({"key": key, "value": value} for key, value in rows.items()),
    )


def make_dated_df(spark, *rows):
    return make_df(spark, DATED_SCHEMA, (dict(zip(DATED_SCHEMA, row)) for row in rows))


def test_batch_writes_are_idempotent(spark, space):
    table = Table(spark, space.output_path("log"), KEY_VALUE_SCHEMA)
    assert values(table.read()) == []
    table.append(make_key_value_df(spark, a=1), 0)
    table.append(make_key_value_df(spark, a=2), 0)
    table.append_missing(make_key_value_df(spark, a=3, b=4), ["key"])
    assert values(table.read()) == [("a", 1), ("b", 4)]


def test_reader_keeps_its_snapshot_when_table_is_replaced(spark, space):
    table = Table(spark, space.output_path("result"), KEY_VALUE_SCHEMA)
    table.replace(make_key_value_df(spark, a=1))
    snapshot_df = table.read()
    table.replace(make_key_value_df(spark, b=2))
    assert values(snapshot_df) == [("a", 1)]
    assert (
        values(table.read())
        == values(read_location(spark, table.path, KEY_VALUE_SCHEMA))
        == [("b", 2)]
    )
    assert [os.path.basename(path) for path in table.superseded()] == [
        "batch=0_snapshot"
    ]


def test_failed_write_leaves_no_partial_output(spark, space):
    table = Table(spark, space.output_path("log"), KEY_VALUE_SCHEMA)
    failing_df = spark.range(8).selectExpr(
        "string(id) as key", "if(id = 7, raise_error('lost'), id) as value"
    )
    with pytest.raises(Exception, match="lost"):
        table.append(failing_df.coalesce(1))
    assert table.is_new() and os.listdir(space.output) == []


def test_appending_context_commits_only_on_success(spark, space):
    table = Table(spark, space.output_path("log"), KEY_VALUE_SCHEMA)
    with pytest.raises(RuntimeError), table.appending(make_key_value_df(spark, a=1), 0):
        raise RuntimeError
    assert os.listdir(space.output) == []
    with table.appending(make_key_value_df(spark, a=2), 0):
        assert table.is_new()
    with table.appending(make_key_value_df(spark, a=3), 0):
        pass
    assert values(table.read()) == [("a", 2)]


def test_greatest_returns_table_max_and_snapshot_max(spark, space):
    table = Table(spark, space.output_path("log"), KEY_VALUE_SCHEMA)
    assert table.greatest("value") == (None, None)
    table.append(make_key_value_df(spark, a=9))
    assert table.greatest("value") == (9, None)
    table.replace(make_key_value_df(spark, a=1, b=2))
    table.append(make_key_value_df(spark, c=3))
    assert table.greatest("value") == (3, 2)


def test_route_to_tables_completes_partially_written_batch(spark, space):
    tables = {
        name: Table(spark, space.output_path(name), {"value": "bigint"})
        for name in "abc"
    }
    tables["a"].append(make_key_value_df(spark, a=1), 0)
    route_to_tables(make_key_value_df(spark, a=2, b=3), "key", tables, 0)
    assert [values(table.read()) for table in tables.values()] == [[1], [3], []]


def test_keyed_table_aggregates_changes_across_snapshots(spark, space):
    table = KeyedTable(
        spark, space.output_path("totals"), KEY_VALUE_SCHEMA, ["key"], snapshot_every=3
    )
    for batch_id in range(6):
        table.accumulate(
            make_key_value_df(
                spark, every=1, **{"odd" if batch_id % 2 else "even": batch_id}
            ),
            batch_id,
            {"value": F.sum},
        )
    table.accumulate(make_key_value_df(spark, every=1, odd=5), 5, {"value": F.sum})
    assert values(table.read()) == [("even", 6), ("every", 6), ("odd", 9)]
    assert values(table.read(before=3)) == [("even", 2), ("every", 3), ("odd", 1)]
    assert values(table.changelog().filter("key = 'odd'"), "batch", "value") == [
        (1, 1),
        (3, 4),
        (5, 9),
    ]
    assert table.superseded()


@pytest.mark.parametrize(
    ("keeps_changes", "batches"), [(True, [0, 1, 2, 3]), (False, [3])]
)
def test_old_snapshots_are_pruned(spark, space, keeps_changes, batches):
    table = KeyedTable(
        spark,
        space.output_path("totals"),
        KEY_VALUE_SCHEMA,
        ["key"],
        snapshot_every=1,
        keeps_changes=keeps_changes,
    )
    for batch_id in (0, 1, 2, 3, 3):
        table.upsert(
            make_key_value_df(spark, **{"every": batch_id, f"only{batch_id}": 1}),
            batch_id,
        )
    assert [part.number for part in table.parts() if part.kind == "snapshot"] == [2, 3]
    assert [part.number for part in table.parts() if part.kind == "batch"] == batches
    assert values(table.read(before=3), "value") == [1, 1, 1, 2]
    assert values(table.read(), "value") == [1, 1, 1, 1, 3]


def test_lookup_returns_latest_rows_without_shuffling_table(
    spark, space, configure, capsys
):
    table = KeyedTable(spark, space.output_path("totals"), KEY_VALUE_SCHEMA, ["key"])
    table.replace(spark.range(50_000).selectExpr("string(id) as key", "id as value"), 0)
    table.upsert(make_key_value_df(spark, **{"1": -1}), 1)
    configure("spark.sql.autoBroadcastJoinThreshold", "10k")
    keys_df = spark.range(10**6).selectExpr("string(id % 3 - 1) as key").distinct()
    with table.lookup(keys_df, before=2) as matched_df:
        matched_df.explain()
        assert "SortMergeJoin" not in capsys.readouterr().out
        assert values(matched_df) == [("0", 0), ("1", -1)]


def test_position_set_tracks_offsets_across_snapshots(spark, space):
    def make_log_df(offsets):
        return make_df(
            spark, ENVELOPE, (make_envelope(2**33 + offset, 0) for offset in offsets)
        )

    positions = PositionSet(spark, space.checkpoint_path("seen"), snapshot_every=2)
    for batch_id in range(4):
        positions.add(make_log_df(range(batch_id, 200, 5)), batch_id)
    for before, remainders in ((None, [4]), (3, [3, 4]), (2, [2, 3, 4])):
        with positions.unseen(make_log_df(range(200)), before) as unseen_df:
            assert values(unseen_df, f"msg_offset - {2**33}") == [
                i for i in range(200) if i % 5 in remainders
            ]
    assert values(positions.table.read(), POSITION_COUNT_EXPR) == [160]


def test_daily_table_modifies_only_written_partitions(spark, space):
    table = DailyTable(spark, space.output_path("days"), DATED_SCHEMA, "sold_on")
    table.replace(make_dated_df(spark, (MONDAY, 1), (TUESDAY, 2)))
    table.replace(make_dated_df(spark, (TUESDAY, 3)))
    table.append(make_dated_df(spark, (MONDAY, 4)))
    assert values(read_location(spark, table.path, DATED_SCHEMA)) == [
        (MONDAY, 1),
        (MONDAY, 4),
        (TUESDAY, 3),
    ]
    table.rewrite_days([MONDAY, TUESDAY], lambda df: df.filter("value > 3"))
    assert values(table.read()) == [(MONDAY, 4)]
    assert table.days() == [MONDAY]
    table.append(make_dated_df(spark, (MONDAY, 5)))
    assert values(spark.read.parquet(table.path), *DATED_SCHEMA) == [
        (MONDAY, 4),
        (MONDAY, 5),
    ]


def test_overwrite_deletes_only_files_from_current_run(spark, space, monkeypatch):
    table = Table(spark, space.output_path("result"), KEY_VALUE_SCHEMA)
    table.overwrite(make_key_value_df(spark, earlier=1))
    monkeypatch.setattr(files, "_made_here", set())
    for value in (2, 3):
        table.overwrite(make_key_value_df(spark, now=value))
    assert values(spark.read.parquet(table.path), *KEY_VALUE_SCHEMA) == [("now", 3)]
    assert values(spark.read.parquet(*table.set_aside())) == [("earlier", 1)]


def test_expire_rewrites_only_partially_expired_parts_and_is_replay_safe(spark, space):
    table = Table(spark, space.output_path("log"), KEY_VALUE_SCHEMA)
    for rows in ({"a": 1}, {"b": 8}, {"c": 2, "d": 6}):
        table.append(make_key_value_df(spark, **rows))
    assert [table.expire(F.col("value") > 5) for _ in range(2)] == [2, 0]
    table.append(make_key_value_df(spark, c=2, d=6), 2)
    assert (
        values(table.read())
        == values(spark.read.parquet(table.path), *KEY_VALUE_SCHEMA)
        == [("b", 8), ("d", 6)]
    )
    assert [os.path.basename(part.path) for part in table.current()] == [
        "batch=1",
        "batch=2_rev1",
    ]
    assert table.expire(F.lit(False)) == 2 and table.next_number() == 3
    assert spark.read.parquet(table.path).count() == 0


def count_scanned_rows(plan):
    if "Adaptive" in plan.nodeName() or "QueryStage" in plan.nodeName():
        return count_scanned_rows(
            plan.executedPlan() if "Adaptive" in plan.nodeName() else plan.plan()
        )
    if plan.nodeName().startswith("Scan parquet"):
        return plan.metrics().apply("numOutputRows").value()
    return sum(
        count_scanned_rows(plan.children().apply(i))
        for i in range(plan.children().size())
    )


def test_selective_lookup_avoids_full_table_scan(spark, space):
    table = KeyedTable(spark, space.output_path("totals"), KEY_VALUE_SCHEMA, ["key"])
    table.replace(
        spark.range(500_000).selectExpr("string(id) as key", "id as value"), 0
    )
    with table.lookup(
        make_key_value_df(spark, **{"7": 0, "123456": 0}), before=1
    ) as matched_df:
        assert sorted(matched_df.collect()) == [("123456", 123456), ("7", 7)]
        assert (
            0
            < count_scanned_rows(matched_df._jdf.queryExecution().executedPlan())
            < 50_000
        )


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    stored_df = session.written_out(spark.range(3))
    assert all(
        session.get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in stored_df.inputFiles()
    )
    assert values(stored_df) == values(session.materialize(spark.range(3))) == [0, 1, 2]


def test_cluster_requires_configured_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.get_checkpoint_dir(spark)


def test_kafka_address_requires_brokers_and_topic():
    assert kafka.parse_address("kafka://a:1,b:2/orders") == ("a:1,b:2", "orders")
    for address in ("kafka://a:1", "kafka:///orders", "/data/orders"):
        with pytest.raises(ValueError):
            kafka.parse_address(address)


def test_producer_defaults_can_be_overridden():
    options = kafka.sink_options("kafka://a:1/orders", {"linger.ms": "50"})
    assert (
        options.items()
        >= {
            "kafka.linger.ms": "50",
            "kafka.compression.type": "snappy",
            "topic": "orders",
        }.items()
    )


def test_input_with_missing_columns_is_rejected(spark, space):
    table = Table(spark, space.output_path("log"), KEY_VALUE_SCHEMA)
    table.append(make_key_value_df(spark, a=1))
    for read in (read_location, stream_location):
        with pytest.raises(ValueError, match="lacks the columns sold_on"):
            read(spark, table.path, DATED_SCHEMA)


def test_kafka_record_conversion_round_trips(spark):
    schema = {
        "key": "binary",
        "value": "binary",
        "topic": "string",
        "partition": "int",
        "offset": "bigint",
    }
    record = {
        "key": b"k",
        "value": b"v",
        "topic": "orders",
        "partition": 2,
        "offset": 2**40,
    }
    messages_df = kafka.from_kafka_records(
        make_df(spark, schema | {"timestamp": "timestamp"}, [record])
    )
    assert values(messages_df) == [("orders", 2, 2**40, None, b"k", b"v")]
    assert values(kafka.to_kafka_records(messages_df), "key", "value") == [(b"k", b"v")]
