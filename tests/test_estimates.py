import math
import random
from collections import defaultdict

from tests.rows import DAY, archived, at, make_envelope, make_df, values
from tillroll.jobs.backfill import store_user_sketches
from tillroll.operators import sketches


def test_active_user_estimates_are_within_five_percent(spark, space):
    rng = random.Random(9)
    users_by_day = defaultdict(set)
    for day, num_users in {0: 1, 1: 4000, 3: 40, 7: 6000, 8: 3, 20: 2}.items():
        users_by_day[day] = {
            "",
            *(f"user-{rng.randrange(9000)}" for _ in range(num_users - 1)),
        }
    visits = [
        (day, user) for day, users in users_by_day.items() for user in (*users, None)
    ]
    orders = [
        archived(i, math.nan, day * DAY, user_id=user)
        for i, (day, user) in enumerate(visits)
    ]

    sketch_table = store_user_sketches(make_df(spark, "order_history", orders), space)
    actual = values(
        sketches.active_users(sketch_table.read()),
        "order_day",
        "daily_users",
        "weekly_users",
    )
    assert [day for day, *_ in actual] == [at(day * DAY).date() for day in users_by_day]
    for day, (_, daily, weekly) in zip(list(users_by_day), actual):
        weekly_users = set().union(
            *(users_by_day[window_day] for window_day in range(day - 6, day + 1))
        )
        for estimate, exact in (
            (daily, len(users_by_day[day])),
            (weekly, len(weekly_users)),
        ):
            assert estimate >= 1 and abs(estimate - exact) <= 0.05 * exact


def test_quantiles_are_observed_values_within_half_percent_rank_error(spark):
    rng = random.Random(10)
    net_amounts = {
        "busy": sorted(rng.lognormvariate(1, 1) for _ in range(20_000)),
        "quiet": [2.5],
    }
    sales = [
        (category, net)
        for category, nets in net_amounts.items()
        for net in (*nets, math.inf, math.nan, 0.0, None)
    ]
    orders = [
        archived(i, net, category=category) for i, (category, net) in enumerate(sales)
    ]
    actual = values(
        sketches.order_value_quantiles(
            make_df(spark, "order_history", orders + orders[:500])
        )
    )
    assert [(category, count) for category, _, count, *_ in actual] == [
        ("busy", 20_000),
        ("quiet", 1),
    ]
    for category, _, count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            rank = net_amounts[category].index(estimate) + 1
            assert (
                math.floor((quantile - 0.005) * count)
                <= rank
                <= math.ceil((quantile + 0.005) * count)
            )


def test_hot_keys_finds_all_keys_with_at_least_one_percent_of_messages(spark):
    keys = (
        [b"walk-in"] * 3000
        + [b"\xff"] * 100
        + [b"almost"] * 99
        + [b"%d" % i for i in range(6801)]
        + [b"", None]
    )
    random.Random(11).shuffle(keys)
    log_df = make_df(
        spark,
        "order_log",
        (make_envelope(i) | {"msg_key": key} for i, key in enumerate(keys)),
    )
    assert values(sketches.hot_keys(log_df)) == [
        (b"walk-in".hex(), 3000, 10_000),
        ("ff", 100, 10_000),
    ]
    assert values(sketches.hot_keys(log_df.filter("msg_key is null"))) == []
