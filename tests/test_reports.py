import math
import random
from collections import Counter
from itertools import combinations

import pytest

from tests.rows import archived, make_envelope, make_df, json_message, values
from tillroll.operators import audits, baskets
from tillroll.operators.components import LINKS_PER_TASK_SETTING, connected_components
from tillroll.operators.households import assign_households
from tillroll.operators.messages import decode_declared_orders


def test_order_counts_as_reprocessed_only_if_all_fields_match(spark, short_slices):
    edge_case_fields = {"amount": math.nan, "source": None}
    duplicates = [
        archived(offset, 2, 100 - offset, **edge_case_fields) for offset in range(60)
    ]
    history_df = make_df(
        spark, "order_history", [*duplicates, archived(60), archived(61, source="")] * 2
    )
    actual = values(
        audits.reprocessed_orders(history_df),
        "copy_no",
        "msg_offset",
        "first_offset",
        "delay_ms",
    )
    assert actual == [
        (copy_no, 60 - copy_no, 59, (copy_no - 1) * 1000) for copy_no in range(2, 61)
    ]


def test_latency_percentiles_use_nearest_rank(spark, short_slices):
    rng = random.Random(6)
    latencies = sorted(rng.randrange(3600) for _ in range(201))
    timestamps = [
        f"2025-01-06T00:{seconds // 60:02}:{seconds % 60:02}Z" for seconds in latencies
    ] + ["never", None]
    history_df = make_df(
        spark,
        "order_history",
        (archived(i, processed_at=ts) for i, ts in enumerate(timestamps)),
    )
    actual = values(audits.processing_latency(history_df).drop("hour_start", "source"))
    assert actual == [
        (201, 2, latencies[100], latencies[190], latencies[198], latencies[200])
    ]


def test_reports_message_keys_that_do_not_match_user_id(spark):
    keys = [b"ana", None, b"", b"\xff", b"ANA"]
    log_df = make_df(
        spark,
        "processed_log",
        [json_message(i) | {"msg_key": key} for i, key in enumerate(keys)] * 2,
    )
    actual = values(
        audits.key_mismatches(decode_declared_orders(log_df)),
        "problem",
        "orders",
        "revenue",
    )
    assert actual == [("no_key", 2, 6.0), ("not_text", 1, 3.0), ("other_user", 1, 3.0)]


def test_frequent_item_sets_match_brute_force_enumeration(spark):
    rng = random.Random(7)
    menu = ["bun", "Tea", "tea", "é", "pie", "roll", "soup", "unsold"]
    transactions = [
        sorted(rng.sample(menu[:-1], rng.choice([1, 1, 2, 3, 5]))) for _ in range(80)
    ] + [sorted(menu[:-1])]
    counts = Counter(
        items
        for basket in transactions
        for size in range(1, 5)
        for items in combinations(basket, size)
    )
    expected = {
        items: count
        / len(transactions)
        / math.prod(counts[item,] / len(transactions) for item in items)
        for items, count in counts.items()
        if len(items) > 1 and count * 20 >= len(transactions)
    }

    sales = [
        (minute, item)
        for minute, basket in enumerate(transactions)
        for item in (*basket, basket[0], "off the menu")
    ]
    orders_df = make_df(
        spark,
        "order_history",
        (archived(i, 1, 60 * m, item=item) for i, (m, item) in enumerate(sales)),
    )
    result_df = baskets.frequent_item_sets(
        orders_df, make_df(spark, "menu_prices", ({"item": i} for i in menu)), one_in=20
    )
    assert {len(items) for items in expected} == {2, 3, 4}
    assert {
        tuple(items): lift for items, lift in values(result_df, "item_set", "lift")
    } == pytest.approx(expected)


def test_connected_components_merge_across_partitions(spark, configure):
    configure(LINKS_PER_TASK_SETTING, 50)
    rng = random.Random(8)
    chain = [f"c{i}" for i in rng.sample(range(1000), 1000)]
    star = [f"s{i}" for i in range(500)]
    singleton = ["l"]
    edges = [*zip(chain, chain[1:]), *((star[0], node) for node in star), ("l", "l")]
    rows = ({"a": a, "b": b} for a, b in rng.sample(edges, len(edges)))
    labels = dict(
        values(
            connected_components(make_df(spark, {"a": "string", "b": "string"}, rows)),
            "node",
            "component",
        )
    )
    assert len(labels) == 1501
    for nodes in (chain, star, singleton):
        [label] = {labels[node] for node in nodes}
        assert label in nodes


def test_households_link_accounts_by_current_and_historical_emails(spark):
    # Synthetic email addresses.
    current_emails = {
        "a": " One@Mail.example ",
        "c": "two@mail.example",
        "d": "",
        "e": " ",
        "f": "É@mail.example",
        "g": None,
    }
    past_emails = [
        ("b", "one@mail.example"),
        ("b", "two@mail.example"),
        ("h", "é@mail.example"),
    ]
    changes = [
        make_envelope(i) | {"user_id": user, "profile": {"email": email}}
        for i, (user, email) in enumerate(past_emails)
    ]
    orders = [
        archived(0, 2, user_id="a"),
        archived(1, 3, user_id="c"),
        archived(2, -9, user_id="b"),
    ]
    households_df = assign_households(
        make_df(
            spark,
            "user_profiles",
            (
                {"user_id": user, "email": email}
                for user, email in current_emails.items()
            ),
        ),
        make_df(spark, "profile_log", changes),
        make_df(spark, "order_history", orders * 2),
    )
    assert values(households_df) == [(user, "a", 3, 5.0) for user in "abc"] + [
        (user, user, 1, 0.0) for user in "defgh"
    ]
