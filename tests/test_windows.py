from datetime import timedelta

import pytest

from tests.rows import (
    DAY,
    START_MS,
    Feed,
    archived,
    at,
    make_envelope,
    make_df,
    json_message,
    make_dead_letter,
    values,
)
from tillroll.operators import windows as stored_windows
from tillroll.streaming import out_of_order, payloads, visits, windows
from tillroll.streaming.runner import await_all

WINDOW_SECOND_EXPR = f"(window_start - {START_MS}) div 1000"


@pytest.fixture
def feed(spark, tmp_path):
    return Feed(spark, tmp_path, "processed_log")


def test_user_window_is_emitted_once_when_global_watermark_reaches_window_end(
    space, feed
):
    feed.send(json_message(0, 1, 59.999999), json_message(1, 0, 600))
    feed.send(json_message(2, 2, 0), json_message(3, 4, 60, user_id="bo"))
    await_all(windows.start_user_windows(feed.stream(), space))
    await_all(
        windows.start_user_windows(feed.send(json_message(4, 8, 30)).stream(), space)
    )

    counts_df, revenue_df = (
        windows.read_user_windows(space, name) for name in windows.USER_WINDOW_SCHEMAS
    )
    assert values(counts_df, "user_id", WINDOW_SECOND_EXPR, "order_count") == [
        ("ana", 0, 2)
    ]
    assert values(revenue_df, "user_id", WINDOW_SECOND_EXPR, "total_revenue") == [
        ("ana", 0, 3.0)
    ]
    assert values(
        windows.read_open_windows(space), "user_id", WINDOW_SECOND_EXPR, "order_count"
    ) == [("bo", 60, 1)]
    assert values(
        windows.read_late_orders(space),
        "user_id",
        WINDOW_SECOND_EXPR,
        "order_count",
        "cents",
    ) == [("ana", 0, 1, 800)]


def test_timestamps_at_and_before_epoch_are_included(space, feed):
    epoch = -START_MS // 1000
    pre_epoch_message = json_message(0, 1) | {
        "msg_time": at(epoch) - timedelta(milliseconds=1)
    }
    feed.send(
        pre_epoch_message,
        json_message(1, 2, epoch, user_id="bo"),
        json_message(2, 4, 0),
    )
    start_fns = (
        windows.start_user_windows,
        windows.start_category_revenue,
        visits.start_visits,
    )
    await_all(*(start_fn(feed.stream(), space) for start_fn in start_fns))
    closed_windows = [(-60_000, 1.0), (0, 2.0)]
    assert (
        values(
            windows.read_user_windows(space, windows.ORDER_REVENUE),
            "window_start",
            "total_revenue",
        )
        == closed_windows
    )
    assert values(
        windows.category_revenue_table(space).read(), "window_start", "revenue"
    ) == [*closed_windows, (START_MS, 4.0)]
    assert values(visits.read_visits(space), "spend") == [1.0, 2.0]


def test_visits_close_with_far_future_timestamps(space, feed):
    feed.send(
        *(json_message(hour, 1, 300 * 365 * DAY + hour * 3600) for hour in range(3))
    )
    await_all(visits.start_visits(feed.stream(), space))
    assert values(visits.read_visits(space), "orders") == [1, 1]


def test_category_window_updates_incrementally(space, feed):
    feed.send(
        json_message(0, None, 0),
        json_message(1, 5, 3600),
        json_message(2, category=None),
    )
    await_all(
        windows.start_category_revenue(
            feed.send(json_message(3, -1.5, 30)).stream(), space
        )
    )
    table = windows.category_revenue_table(space)
    changes = values(
        table.changelog(), "batch", WINDOW_SECOND_EXPR, "orders", "revenue"
    )
    assert changes == [(0, 0, 1, None), (0, 3600, 1, 5.0), (1, 0, 2, -1.5)]
    assert values(table.read(), WINDOW_SECOND_EXPR, "orders") == [(0, 2), (3600, 1)]


def test_session_gap_of_exactly_five_minutes_does_not_close_visit(space, feed):
    feed.send(json_message(0, 1, 0), json_message(1, 1, 300, user_id="bo"))
    await_all(visits.start_visits(feed.stream(), space))
    assert values(visits.read_visits(space)) == []
    feed.send(json_message(2, 2, 300), json_message(3, 4, 600.000001))
    await_all(visits.start_visits(feed.stream(), space))
    assert values(visits.read_visits(space)) == [
        ("ana", at(0), at(300), 2, 3.0),
        ("bo", at(300), at(300), 1, 1.0),
    ]


def test_payload_join_buffers_both_sides_across_restart(spark, space, tmp_path):
    dead_letters = Feed(spark, tmp_path, "dead_letter_log")
    orders = Feed(spark, tmp_path, "order_log")
    dead_letters.send(make_dead_letter(0, about=2, seconds=0))
    orders.send(make_envelope(0, 0) | {"msg_value": b"first"}, make_envelope(1, 0))
    await_all(
        payloads.start_payload_join(dead_letters.stream(), orders.stream(), space)
    )
    dead_letters.send(
        make_dead_letter(0, 2, 0),
        make_dead_letter(1, 0, DAY),
        make_dead_letter(2, 1, DAY + 0.001),
        make_dead_letter(3, 0, 5),
    )
    orders.send(make_envelope(2, DAY) | {"msg_value": b"second"})
    await_all(
        payloads.start_payload_join(dead_letters.stream(), orders.stream(), space)
    )
    matches = values(
        payloads.read_dead_letters_with_payload(space), "msg_offset", "payload"
    )
    assert matches == [(0, b"second"), (1, b"first"), (3, b"first")]


# Event times, in seconds, of the orders in a single partition, listed in offset order.
OUT_OF_ORDER_SECONDS = [30, 59.999, 10, 60, 20, DAY + 59.999, 40, DAY + 60, 50, 60]


def test_lateness_is_measured_from_window_end(spark):
    orders = [
        archived(offset, 1, second)
        for offset, second in enumerate(OUT_OF_ORDER_SECONDS)
    ]
    history_df = make_df(
        spark,
        "order_history",
        [*orders, *orders, archived(99, 1, 0) | {"partition_id": 1}],
    )
    assert values(
        stored_windows.late_orders(history_df), "msg_offset", "late_ms", "past_grace"
    ) == [
        (4, 0, False),
        (6, 86_399_999, False),
        (8, 86_400_000, True),
        (9, 86_340_000, False),
    ]


def test_dropped_orders_depend_on_window_type_and_grace_period(spark):
    orders = [
        archived(offset, 1, second)
        for offset, second in enumerate(OUT_OF_ORDER_SECONDS)
    ]
    orders += [archived(20, 10, 0, user_id="bo"), archived(21, 100, 0, category=None)]
    losses_df = stored_windows.losses_by_grace(
        make_df(spark, "order_history", orders * 2), [0, 86_400_000, 10**9]
    )
    assert values(losses_df) == [
        ("category", 0, 5, 14.0),
        ("category", 86_400_000, 2, 11.0),
        ("category", 10**9, 0, 0.0),
        ("user", 0, 5, 104.0),
        ("user", 86_400_000, 2, 101.0),
        ("user", 10**9, 0, 0.0),
    ]


@pytest.mark.parametrize("first_batch", [5, 8])
def test_order_past_grace_period_is_routed_to_late_log(
    spark, space, tmp_path, first_batch
):
    orders = [
        archived(offset, 1, second)
        for offset, second in enumerate(OUT_OF_ORDER_SECONDS)
    ]
    feed = (
        Feed(spark, tmp_path, "order_history").send(*orders[:first_batch]).send(*orders)
    )
    await_all(out_of_order.start_revenue_with_grace(feed.stream(), space))
    counts = values(
        out_of_order.read_revenue_with_grace(space), WINDOW_SECOND_EXPR, "orders"
    )
    assert counts == [(0, 5), (60, 2), (DAY, 1), (DAY + 60, 1)]
    assert values(out_of_order.late_orders_log(space).read(), "msg_offset") == [8]


def test_strict_window_closes_only_on_order_from_same_user(spark, space, tmp_path):
    feed = Feed(spark, tmp_path, "order_history")
    feed.send(archived(0, 1, 10), archived(1, 1, 500, user_id="bo"), archived(2, 2, 5))
    feed.send(archived(3, 4, 20), archived(4, 8, 60), archived(5, 16, 59))
    await_all(out_of_order.start_strict_windows(feed.stream(), space))
    assert values(
        out_of_order.read_strict_windows(space),
        "user_id",
        WINDOW_SECOND_EXPR,
        "total_revenue",
    ) == [("ana", 0, 7.0)]
    assert out_of_order.count_dropped_orders(space) == 1
