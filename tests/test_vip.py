import math

import pytest

from tests.rows import Feed, archived, with_read_counter, make_df, json_message, values
from tillroll.operators import spend
from tillroll.sources.tables import Table
from tillroll.streaming import vip
from tillroll.streaming.runner import await_all

NET_AMOUNTS_BY_USER = {
    "at the threshold": [25, 25],
    "a cent above": [25, 25, 0.01, 100],
    "at once": [60, 60],
    "in this order": [5, 40, 20],
    "no drift": [4.95] * 10 + [0.5],
    "no refunds": [45, -45, 0.004, 7.5],
}
EXPECTED_ALERTS = {
    "a cent above": 50.01,
    "at once": 60.0,
    "in this order": 65.0,
    "no refunds": 52.5,
}


def interleave_orders(make_order):
    """Build orders round-robin: each user's first order, then each user's second, and so on."""
    interleaved = sorted(
        (index, user, net)
        for user, amounts in NET_AMOUNTS_BY_USER.items()
        for index, net in enumerate(amounts)
    )
    return [
        make_order(offset, net, user_id=user)
        for offset, (_, user, net) in enumerate(interleaved)
    ]


def test_order_history_produces_one_alert_per_user(spark):
    invalid_orders = [
        archived(90, math.inf),
        archived(91, math.nan),
        archived(92, 99, user_id=None),
    ]
    orders_df = make_df(
        spark, "order_history", (interleave_orders(archived) + invalid_orders) * 2
    )
    assert (
        dict(values(spend.vip_alerts(orders_df), "user_id", "lifetime"))
        == EXPECTED_ALERTS
    )


def test_alert_message_uses_customer_name_from_threshold_crossing_order(spark):
    orders_df = make_df(
        spark,
        "order_history",
        [archived(0, 22.5, 9, customer_name=None), archived(1, 30, 5)],
    )
    alerts = values(spend.vip_alerts(orders_df), "orders_needed", "message")
    assert alerts == [(2, "VIP ALERT: None reached £52.5 lifetime spend")]


def test_streaming_alerts_match_batch_and_are_keyed_by_user(spark, space, tmp_path):
    messages = interleave_orders(json_message)
    feed = Feed(spark, tmp_path, "processed_log")
    await_all(
        vip.start_vip_alerts(
            feed.send(*messages[:10]).send(*messages[5:]).stream(), space
        )
    )
    assert values(vip.read_alerts(space), "string(msg_key)", "lifetime") == sorted(
        EXPECTED_ALERTS.items()
    )


def test_pending_orders_are_summed_once_and_joined_once(
    spark, space, tmp_path, short_slices, monkeypatch
):
    read_count = spark.sparkContext.accumulator(0)
    original_read = Table.read

    def counting_read(table, before=None):
        return (
            with_read_counter(original_read(table, before), read_count)
            if table.path.endswith("/pending")
            else original_read(table, before)
        )

    monkeypatch.setattr(Table, "read", counting_read)
    paid = [json_message(offset, 0.5) for offset in range(200)]
    paid.append(json_message(200, 60, user_id="", customer_name=None))
    unpaid = [json_message(201, 60, user_id=None), json_message(202, None)]
    await_all(
        vip.start_vip_alerts(
            Feed(spark, tmp_path, "processed_log").send(*paid, *unpaid, *paid).stream(),
            space,
        )
    )
    alerts = values(vip.read_alerts(space), "user_id", "name", "msg_offset", "lifetime")
    assert alerts == [("", None, 200, 60.0), ("ana", "Ana", 100, 50.5)]
    assert read_count.value == 2 * len(paid)


def test_bootstrap_counts_order_history_once(spark, space, tmp_path):
    history_df = make_df(
        spark, "order_history", [archived(0, 60, user_id="old vip"), archived(1, 30)]
    )
    feed = Feed(spark, tmp_path, "processed_log")
    for messages in (
        [json_message(1, 30), json_message(2, 60, user_id="old vip")],
        [json_message(3, 21)],
    ):
        vip.bootstrap_spend_totals(history_df, space)
        await_all(vip.start_vip_alerts(feed.send(*messages).stream(), space))
    assert values(vip.read_alerts(space), "user_id", "lifetime") == [("ana", 51.0)]


def test_bootstrap_is_rejected_after_stream_has_run(spark, space, tmp_path):
    await_all(
        vip.start_vip_alerts(
            Feed(spark, tmp_path, "processed_log").send(json_message(0)).stream(), space
        )
    )
    with pytest.raises(ValueError, match="before"):
        vip.bootstrap_spend_totals(
            make_df(spark, "order_history", [archived(0)]), space
        )
