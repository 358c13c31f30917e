"""Test named queries on small inputs against hand-computed results."""

import pyarrow.parquet as pq
import pytest

from tests.rows import (
    DAY,
    DISCOUNTS,
    HOUR,
    ORDER,
    PROFILES,
    START_MS,
    archived,
    make_arrow_table,
    at,
    avro_frame,
    avro_message,
    make_envelope,
    json_message,
    make_dead_letter,
    make_request,
    values,
)
from tillroll.plans.catalog import named_queries
from tillroll.schemas import INPUT_TABLES, NET

MONDAY = at(0).date()
SALES = [
    (0, 5.0, 0, {"amount": 5.0}),
    (
        1,
        5.01,
        70,
        {
            "amount": 5.01,
            "user_id": "new",
            "customer_tier": None,
            "item": "pie",
            "category": "food",
        },
    ),
    (2, 9.0, 70, {"amount": 10.0, "discount": 0.1, "category": None}),
    (3, -2.0, 70, {"amount": -2.0}),
]


def make_commit(topic, offset, seconds):
    position = {"topic": topic, "partition_id": 0, "committed_offset": offset}
    return {"group_id": "readers", "committed_at": at(seconds)} | position


LOG_TABLES = {
    "order_history": [archived(*sale, **fields) for *sale, fields in SALES],
    "processed_log": [json_message(*sale, **fields) for *sale, fields in SALES],
    "order_log": [
        avro_message(0),
        avro_message(1, amount=0.0, item=""),
        avro_message(2, b"other", item=""),
        make_envelope(3) | {"msg_value": avro_frame(ORDER, 7)},
        make_envelope(1004, 4) | {"msg_value": avro_frame(ORDER, 9)},
    ],
    "dead_letter_log": [
        make_dead_letter(0, 0, -1),
        make_dead_letter(5, 1, 0)
        | {"error_message": "Invalid amount: 0.0", "original_key": "ana"},
        make_dead_letter(6, 1, 1)
        | {"error_message": "Invalid amount: 0.0", "original_key": "ana"},
        make_dead_letter(7, 2, 2) | {"error_message": "Invalid amount: -1.0"},
        make_dead_letter(9, 3, 3) | {"error_message": "Missing item field"},
        make_dead_letter(40, 4, 7 * DAY) | {"partition_id": 1},
    ],
    "order_requests": [
        *(
            make_request(request_id, amount=-1.0 if request_id < 2 else 1.0)
            for request_id in range(8)
        ),
        *(
            make_request(request_id, source="few", item="")
            for request_id in range(10, 14)
        ),
        *(
            make_request(
                request_id, source="fine", item=None if request_id == 20 else "tea"
            )
            for request_id in range(20, 25)
        ),
        *(make_request(request_id, HOUR, item="") for request_id in range(30, 35)),
    ],
    "offset_commits": [
        make_commit("log", 900, 1),
        make_commit("log", 5, 2),
        make_commit("letters", -1, 1),
    ],
}
OTHER_TABLES = {
    "user_profiles": PROFILES,
    "tier_discounts": DISCOUNTS,
    "consumer_groups": [
        {"group_id": "readers", "topic": topic}
        for topic in ("log", "letters", "missing")
    ],
    "menu_prices": [
        {"item": item, "list_price": 1.0, "category": "all"}
        for item in ("tea", "pie", "bun")
    ],
    "customer": [{"c_custkey": 0, "c_name": "Ana"}, {"c_custkey": 149, "c_name": "BO"}],
}

WINDOW_MINUTE_EXPR = f"(window_start - {START_MS}) div 60000"
EXPECTED = {
    "dlq_depth": (
        "partition_id, depth, retained_messages, total_depth",
        [(0, 5, 4, 6), (1, 1, 1, 6)],
    ),
    "consumer_lag": (
        "topic, total_lag, worst_lag, partition_count, status",
        [
            ("letters", 51, 41, 2, "OK"),
            ("log", 1000, 1000, 1, "CRITICAL"),
            ("missing", 0, None, 0, "OK"),
        ],
    ),
    "dead_letter_causes": (
        "cause, letters, failed_messages, users, day_share, top_message",
        [
            ("invalid_amount", 3, 2, 1, 0.75, "Invalid amount: 0.0"),
            ("missing_item", 1, 1, 0, 0.25, "Missing item field"),
            *[("other", 1, 1, 0, 1.0, "timed out")] * 2,
        ],
    ),
    "partition_skew": (
        "messages, keyless, distinct_keys, top_key_hex, top_key_messages",
        [(5, 2, 2, b"key".hex(), 2)],
    ),
    "outcome_counts": (
        "deliveries, messages, processed, dlq, undecodable, invalid_amount, missing_item",
        [(10, 5, 2, 3, 1, 1, 1)],
    ),
    "schema_version_usage": (
        "schema_id, is_known, messages, decoded, senders",
        [(1, True, 3, 3, 2), (7, True, 1, 1, 0), (9, False, 1, 0, 0)],
    ),
    "revenue_rollup": (
        "grain, category, orders, users, revenue, high_value_orders",
        [
            *((grain, "ALL", 4, 2, 17.01, 2) for grain in (0, 1)),
            *(
                (grain, *row)
                for grain in (2, 3)
                for row in (
                    ("UNKNOWN", 1, 1, 9.0, 1),
                    ("drinks", 2, 1, 3.0, 0),
                    ("food", 1, 1, 5.01, 1),
                )
            ),
        ],
    ),
    "revenue_reconciliation": (
        "order_day, user_revenue, category_revenue, only_in_user, only_in_category",
        [(MONDAY, 19.01, 8.01, 9.0, -2.0)],
    ),
    "discount_cost_by_tier": (
        "week_start, customer_tier, orders, gross, revenue, discount_cost, off_rate_orders",
        [
            (MONDAY, "GOLD", 2, 15.0, 14.0, 1.0, 1),
            (MONDAY, "UNKNOWN", 1, 5.01, 5.01, 0.0, 0),
        ],
    ),
    "menu_item_ranking": (
        "place, item, orders, buyers, revenue",
        [(1, "tea", 2, 1, 14.0), (2, "pie", 1, 1, 5.01), (3, "bun", 0, 0, 0.0)],
    ),
    "unknown_users": (
        "user_id, orders, spend, first_order_at",
        [("new", 1, 5.01, at(70))],
    ),
    "profile_dimension": (
        "user_id, email",
        [("user-01", "ana@example.com"), ("user-150", "bo@example.com")],
    ),
    "stream_high_value_orders": (NET, [5.01, 9.0]),
    "high_value_orders_backfill": (NET, [5.01, 9.0]),
    "stream_reject_rate_alerts": (
        "source, hour_start, orders, rejected, reject_rate",
        [("till", at(0), 8, 2, 0.25)],
    ),
    "stream_hopping_revenue": (
        f"category, {WINDOW_MINUTE_EXPR}, orders, revenue",
        [
            ("drinks", -4, 1, 5.0),
            *(("drinks", minute, 2, 3.0) for minute in range(-3, 1)),
            ("drinks", 1, 1, -2.0),
            *(("food", minute, 1, 5.01) for minute in range(-3, 2)),
        ],
    ),
    "expire_live_logs": (
        "sweep, original_offset, cause",
        [
            (sweep, *failure)
            for sweep in (1, 2)
            for failure in (
                (1, "Invalid amount"),
                (2, "Missing item field"),
                (1004, "Undecodable message"),
            )
        ],
    ),
    "publish_table_changelogs": (
        f"output_topic, user_id, lifetime_spend, category, {WINDOW_MINUTE_EXPR}, revenue",
        [
            ("category-revenue", None, None, "drinks", 0, 5.0),
            ("category-revenue", None, None, "drinks", 1, -2.0),
            ("category-revenue", None, None, "food", 1, 5.01),
            ("user-lifetime-stats", "ana", 12.0, None, None, None),
        ],
    ),
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write the input tables as Parquet, duplicating every log row to simulate redelivery."""
    input_dir = tmp_path_factory.mktemp("by-hand")
    for name, rows in (
        {name: rows * 2 for name, rows in LOG_TABLES.items()} | OTHER_TABLES
    ).items():
        pq.write_table(
            make_arrow_table(INPUT_TABLES[name], rows), input_dir / f"{name}.parquet"
        )
    return str(input_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, data_dir, name):
    columns, expected_rows = EXPECTED[name]
    assert (
        values(named_queries()[name](spark, data_dir), *columns.split(", "))
        == expected_rows
    )
