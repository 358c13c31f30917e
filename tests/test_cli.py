import json

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.rows import (
    DAY,
    DISCOUNTS,
    PROFILES,
    START_MS,
    archived,
    make_arrow_table,
    at,
    make_dead_letter,
    make_profile_change,
    make_request,
    values,
)
from tillroll import cli
from tillroll.schemas import INPUT_TABLES

TABLES = {
    "order_requests": [
        make_request(1, amount=60.0),
        make_request(2, amount=-1.0),
        make_request(3, item=None),
        make_request(99),
    ],
    "user_profiles": PROFILES,
    "tier_discounts": DISCOUNTS,
    "order_history": [archived(0, 1.0, -3 * DAY, processor_version="processor-v0")],
    "dead_letter_log": [make_dead_letter(0, about=0)],
    "profile_log": [make_profile_change(0, "PLATINUM")],
    "consumer_groups": [{"group_id": "readers", "topic": "orders"}],
    "partition_bounds": [
        {"topic": "orders", "partition_id": 0, "polled_at": at(0), "high_offset": 150}
    ],
    "offset_commits": [],
}
OUTPUTS = "orders processed-orders order-archive profiles orders-dlq user-lifetime-stats category-revenue".split()


@pytest.fixture
def run(spark, space, tmp_path, capsys):
    """Provide a function that runs a CLI job and returns its stdout. Input table and output names resolve to paths."""
    for name, rows in TABLES.items():
        pq.write_table(
            make_arrow_table(INPUT_TABLES[name], rows), tmp_path / f"{name}.parquet"
        )
    paths = {name: tmp_path / f"{name}.parquet" for name in TABLES}
    paths |= {name: space.output_path(name) for name in OUTPUTS}

    def run_job(job, **options):
        options = {"output": space.output, "checkpoint": space.checkpoint} | options
        arguments = [
            f"--{name.replace('_', '-')}={paths.get(value, value)}"
            for name, value in options.items()
        ]
        cli.run(spark, cli.build_parser().parse_args([job, *arguments]))
        return capsys.readouterr().out

    return run_job


@pytest.fixture
def processed(run):
    assert run("publish", requests="order_requests") == "produced=3 refused=1\n"
    stdout = run(
        "process", orders="orders", profiles="user_profiles", discounts="tier_discounts"
    )
    assert stdout == "processed=2 dead_letters=1\n"
    return "processed-orders"


def test_streaming_jobs_end_to_end(run, space, processed):
    with pytest.raises(AnalysisException):
        run("pull", sql="SELECT * FROM category_revenue")
    run("warm-start", history="order_history")
    run("stream-app", processed=processed)
    run("sql-app", processed=processed)
    run("watch", orders="orders", processed=processed)

    alerts = run(
        "pull",
        sql="SELECT message, order_count FROM order_alerts JOIN order_counts USING (user_id)",
    )
    assert "|VIP ALERT: Ana reached £55.0 lifetime spend|1|" in alerts
    assert pq.read_table(space.output_path("health-reports"))[
        "messages"
    ].to_pylist() == [0, 0, 0, 0, 0, 1, None]
    assert "|ana|56.7|" in run(
        "pull", sql="SELECT user_id, lifetime_spend FROM user_lifetime_stats LIMIT 5"
    )
    report = run(
        "monitor",
        groups="consumer_groups",
        polls="partition_bounds",
        commits="offset_commits",
    )
    assert "|readers|orders|150|WARN|" in report and "|ana|Ana|GOLD|2|56.7|" in report


def test_archive_jobs_end_to_end(run, space, processed):
    run("archive", history="order_history", processed=processed)
    assert run("reprice", discounts="tier_discounts") == "repriced=1\n"
    assert space.spark.read.parquet(space.output_path("order-archive")).count() == 3
    run("backfill-windows", history="order-archive")
    assert f"day={at(-3 * DAY).date()}" in run("expire-windows", now_ms=START_MS)
    run("merge-statistics", history="order_history", processed=processed)
    assert pq.read_table(space.output_path("customer-totals/batch=0"))[
        "total_orders"
    ].to_pylist() == [3]
    run("replay", orders="orders", profiles="user_profiles", discounts="tier_discounts")
    assert pq.read_table(space.output_path("unrecovered-orders"))[
        "outcome"
    ].to_pylist() == ["invalid"]


def test_housekeeping_jobs_write_outputs(run, space):
    run("upsert-profiles", changes="profile_log", profiles="user_profiles")
    run("compact-profiles", changes="profile_log")
    run("retain-letters", letters="dead_letter_log")
    for output in (
        "profiles/batch=0",
        "compacted-profiles",
        "profile-history",
        "retained-log",
    ):
        assert pq.read_table(space.output_path(output)).num_rows == 1


def test_downstream_jobs_consume_upserted_profiles_and_dead_letters(run, space):
    run("publish", requests="order_requests")
    run("upsert-profiles", changes="profile_log", profiles="user_profiles")
    inputs = {"orders": "orders", "profiles": "profiles", "discounts": "tier_discounts"}
    assert run("process", **inputs) == "processed=2 dead_letters=1\n"
    run("retain-letters", letters="orders-dlq")
    run("replay", letters="orders-dlq", **inputs)

    def read_output(output, *columns):
        return values(space.spark.read.parquet(space.output_path(output)), *columns)

    priced_orders = read_output(
        "processed-orders", "customer_tier", "amount_after_discount"
    )
    assert priced_orders == [("PLATINUM", 2.4), ("PLATINUM", 48.0)]
    assert read_output("retained-log", "original_offset", "error_message") == [
        (1, "Invalid amount: -1.0")
    ]
    assert read_output("unrecovered-orders", "msg_offset", "outcome") == [
        (1, "invalid")
    ]
    assert "orders-dlq expired=0" in run(
        "expire-logs", now_ms=START_MS + (7 * DAY + 2) * 1000
    )
    assert "orders-dlq expired=1" in run(
        "expire-logs", now_ms=START_MS + (7 * DAY + 2) * 1000 + 1
    )
    assert read_output("orders-dlq", "msg_offset") == []


def test_changelogs_are_forwarded_as_keyed_json(run, processed, monkeypatch):
    sent_records = []
    monkeypatch.setattr(
        cli.kafka,
        "send",
        lambda records, options: sent_records.extend(records.collect()),
    )
    run("sql-app", processed=processed)
    for changelog in ("user-lifetime-stats", "category-revenue"):
        run("forward", messages=changelog, to=f"kafka://nowhere:1/{changelog}")
    stats_record, *revenue_records = (
        (json.loads(key), json.loads(value)) for key, value in sent_records
    )
    assert stats_record == (
        {"user_id": "ana", "customer_name": "Ana", "customer_tier": "GOLD"},
        {
            "total_orders": 2,
            "lifetime_spend": 56.7,
            "avg_order_value": 28.35,
            "largest_order": 54.0,
        },
    )
    first_window = {
        "orders": 1,
        "revenue": 54.0,
        "window_start": START_MS,
        "window_end": START_MS + 60_000,
    }
    assert (
        len(revenue_records) == 2
        and ({"category": "drinks", "window_start": START_MS}, first_window)
        in revenue_records
    )


def test_process_with_changes_then_rekey_and_erase(run, space):
    run("publish", requests="order_requests")
    inputs = {"orders": "orders", "changes": "profile_log", "profiles": "user_profiles"}
    run("process-with-changes", discounts="tier_discounts", max_wait_ms=0, **inputs)
    run("rekey", processed="processed-orders")
    assert pq.read_table(space.output_path("rekeyed-orders"))[
        "msg_offset"
    ].to_pylist() == [0, 1]
    erasure_report = run(
        "erase",
        processed="processed-orders",
        history="order_history",
        letters="orders-dlq",
        **inputs,
    )
    assert {
        "|order_log|0|0|3|",
        "|processed_log|0|0|2|",
        "|dead_letter_log|0|0|1|",
    } < set(erasure_report.split())


def test_pull_query_prints_all_rows(run):
    assert run("pull", sql="SELECT * FROM range(1000)").split() == [
        "|id|",
        *(f"|{i}|" for i in range(1000)),
    ]


def test_named_query_result_is_saved(spark, run, tmp_path):
    output_path = tmp_path / "saved"
    cli.run(
        spark,
        cli.build_parser().parse_args(
            ["query", "top_spenders", f"--data={tmp_path}", f"--save={output_path}"]
        ),
    )
    assert pq.read_table(output_path)["user_id"].to_pylist() == ["ana"]
