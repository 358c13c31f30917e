import math
import random
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.rows import DAY, HOUR, archived, make_df, values
from tillroll.models import anomalies, demand, propensity, recommendations, segments
from tillroll.models.holdout import epoch_day, first_held_out_day
from tillroll.operators.baskets import frequent_item_sets
from tillroll.operators.logs import deduplicate_messages
from tillroll.sources.inputs import read_table

EDGE_CASE_ORDERS = [
    archived(10_001, math.nan, 0, amount=math.nan),
    archived(10_002, math.inf, 0, item=None, category=None),
    archived(10_003, -2.0, 0, amount=-2.0, user_id=None),
]


@pytest.fixture(scope="module")
def history(spark, data_root):
    return read_table(spark, str(data_root / "sf0.1"), "order_history")


@pytest.fixture(scope="module")
def menu(spark, data_root):
    return read_table(spark, str(data_root / "sf0.1"), "menu_prices")


@pytest.fixture(scope="module")
def cut(history):
    return first_held_out_day(history)


@pytest.fixture(scope="module")
def other_future(history, cut):
    """Return the history repartitioned, with all training orders and half of the holdout orders."""
    return history.where(
        (epoch_day() < cut) | (F.col("msg_offset") % 2 == 0)
    ).repartition(3)


def make_menu_df(spark, **list_prices):
    return make_df(
        spark,
        "menu_prices",
        ({"item": item, "list_price": price} for item, price in list_prices.items()),
    )


def test_forecast_halves_mean_baseline_error_without_leakage(
    history, cut, other_future
):
    forecast_df = demand.forecast_held_out_week(history)
    train_df = deduplicate_messages(
        history.where((epoch_day() < cut) & F.col("category").isNotNull()),
        "category",
        "msg_time",
    )
    train_hours = (cut - train_df.select(F.min(epoch_day())).first()[0]) * 24
    hourly_mean = {
        category: count / train_hours
        for category, count in values(train_df.groupBy("category").count())
    }
    rows = values(forecast_df, "category", "actual_orders", "predicted_orders")
    assert len(rows) == 168 * len(hourly_mean)
    squared_error = sum((actual - predicted) ** 2 for _, actual, predicted in rows)
    assert (
        squared_error
        <= sum((actual - hourly_mean[category]) ** 2 for category, actual, _ in rows)
        / 2
    )

    columns = ("category", "hour_start", "predicted_orders")
    assert values(demand.forecast_held_out_week(other_future), *columns) == values(
        forecast_df, *columns
    )


def test_forecast_is_exact_for_constant_daily_seasonality(spark):
    order_times = [
        day * DAY + hour * HOUR for day in range(21) for hour in (8, 8, 8, 15)
    ]
    orders = [archived(i, None, second) for i, second in enumerate(order_times)] + [
        archived(999, 1, 0, category=None)
    ]
    forecast_df = demand.forecast_held_out_week(
        make_df(spark, "order_history", orders * 2)
    )
    actual, predicted = zip(*values(forecast_df, "actual_orders", "predicted_orders"))
    assert sum(actual) == 28 and predicted == pytest.approx(actual)


def test_vip_propensity_meets_auc_threshold_without_leakage(history, other_future):
    scores_df = propensity.vip_propensity(history)
    pdf = scores_df.toPandas()
    positives = pdf.became_vip.sum()
    negatives = (~pdf.became_vip).sum()
    auc = (pdf.score.rank()[pdf.became_vip].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )
    assert (
        auc >= 0.72 and pdf.score.between(0, 1).all() and (pdf.spend_at_cut <= 50).all()
    )
    assert values(
        propensity.vip_propensity(other_future), "user_id", "score"
    ) == values(scores_df, "user_id", "score")


def test_vip_propensity_scores_only_paying_non_vips_at_cutoff(spark):
    sales = [
        ("at 50", 50, 0),
        ("at 50", 0.01, 9),
        ("vip", 51, 0),
        ("new", 60, 9),
        ("small", 1, 2),
        ("small", 49, 3),
    ]
    orders = [
        archived(i, net, day * DAY, user_id=user)
        for i, (user, net, day) in enumerate(sales)
    ]
    scores_df = propensity.vip_propensity(
        make_df(spark, "order_history", (orders + EDGE_CASE_ORDERS) * 2)
    )
    assert values(scores_df) == [("at 50", 50.0, True, 0.5), ("small", 1.0, False, 0.5)]


def test_segments_explain_most_variance_and_are_deterministic(history):
    segments_df = segments.customer_segments(history)
    pdf = segments_df.toPandas()
    features = np.log1p(pdf[list(segments.FEATURES)].to_numpy(float))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    assert ((features - centroids[pdf.segment]) ** 2).sum() <= 0.3 * (features**2).sum()
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == pdf.segment
    ).mean() >= 0.95
    assert values(segments.customer_segments(history.repartition(3))) == values(
        segments_df
    )


def test_customers_with_identical_features_share_a_segment(spark):
    orders = [
        archived(i, net, 0, user_id=f"user-{i}") for i, net in enumerate([2, 2, 90])
    ]
    segments_df = segments.customer_segments(
        make_df(spark, "order_history", (orders + EDGE_CASE_ORDERS) * 2)
    )
    assert values(segments_df) == [
        ("user-0", 1, 2.0, 0, 0),
        ("user-1", 1, 2.0, 0, 0),
        ("user-2", 1, 90.0, 0, 1),
    ]


def test_recommendations_beat_popularity_baseline_without_leakage(
    history, menu, cut, other_future
):
    menu_orders_df = history.where("user_id is not null").join(
        menu, "item", "left_semi"
    )
    train = defaultdict(set)
    holdout = defaultdict(set)
    for user, item, is_train in values(
        menu_orders_df.select(
            "user_id", "item", (epoch_day() < cut).alias("past")
        ).distinct()
    ):
        (train if is_train else holdout)[user].add(item)
    buyer_counts = Counter(item for items in train.values() for item in items)
    best_sellers = sorted(values(menu, "item"), key=lambda item: -buyer_counts[item])
    baseline = {
        user: [item for item in best_sellers if item not in items][:5]
        for user, items in train.items()
    }

    actual = values(recommendations.recommend_for_held_out_week(history, menu))
    assert Counter(user for user, *_ in actual) == +Counter(
        {user: len(items) for user, items in baseline.items()}
    )
    assert all(
        item not in train[user] and hit == (item in holdout[user])
        for user, _, item, hit in actual
    )
    assert sum(hit for *_, hit in actual) >= 1.15 * sum(
        len(holdout[user] & set(items)) for user, items in baseline.items()
    )
    rerun = values(
        recommendations.recommend_for_held_out_week(other_future, menu),
        "user_id",
        "place",
        "item",
    )
    assert rerun == [row[:3] for row in actual]


def test_recommendations_exclude_previously_purchased_items(spark):
    sales = [
        ("all", "tea", 0),
        ("all", "bun", 0),
        ("all", "pie", 0),
        ("ana", "pie", 0),
        ("ana", "bun", 9),
    ]
    orders = [
        archived(i, 1, day * DAY, user_id=user, item=item)
        for i, (user, item, day) in enumerate(sales)
    ]
    history_df = make_df(spark, "order_history", orders + EDGE_CASE_ORDERS)
    result_df = recommendations.recommend_for_held_out_week(
        history_df, make_menu_df(spark, tea=3, bun=2, pie=4)
    )
    assert values(result_df) == [("ana", 1, "bun", True)]


def test_recommendations_and_item_sets_scale_to_ten_thousand_items(spark):
    menu_df = spark.range(10_000).selectExpr("string(id) as item")
    sales = [(f"user-{item}", str(item)) for item in range(9000)] + [("new", "9998")]
    sales += [(f"fan-{i}", item) for i in range(10) for item in ("9998", "9999")]
    orders = [
        archived(offset, 1, 0, user_id=user, item=item)
        for offset, (user, item) in enumerate(sales)
    ]
    history_df = make_df(
        spark,
        "order_history",
        [*orders, archived(-1, 1, 9 * DAY, user_id="new", item="9999")],
    )
    result_df = recommendations.recommend_for_held_out_week(history_df, menu_df)
    assert values(result_df.where("user_id = 'new' and place = 1"), "item", "hit") == [
        ("9999", True)
    ]
    assert values(frequent_item_sets(history_df, menu_df), "item_set", "baskets") == [
        (["9998", "9999"], 10)
    ]


def test_only_injected_anomalies_are_flagged(spark):
    rng = random.Random(12)
    list_prices = {"tea": 3.0, "cake": 6.0}

    def make_order(offset, second, user):
        item, price = rng.choice(list(list_prices.items()))
        return archived(offset, price, second, user_id=user, item=item, amount=price)

    orders = [make_order(i, i * 600, f"user-{i % 40}") for i in range(1200)]
    orders += [make_order(2000 + i, i * 2, "walk-in") for i in range(900)]
    # Synthetic anomalies: a misplaced decimal point, an excessive discount, and a burst of 30 orders in one minute.
    anomalous_orders = [
        archived(5000, 300, user_id="user-1", amount=300),
        archived(5001, 0.3, user_id="user-2"),
    ]
    anomalous_orders += [make_order(6000 + i, 100, "user-3") for i in range(30)]

    history_df = make_df(
        spark, "order_history", (orders + anomalous_orders + EDGE_CASE_ORDERS) * 2
    )
    scores_df = anomalies.anomaly_scores(history_df, make_menu_df(spark, **list_prices))
    assert values(scores_df.where("score between 0 and 1000"), "count(*)") == [
        len(orders + anomalous_orders)
    ]
    flagged = dict(values(scores_df.where("is_suspect"), "msg_offset", "reason"))
    assert flagged == {5000: "item_price", 5001: "discount"} | dict.fromkeys(
        range(6000, 6030), "burst"
    )


def test_cooccurrences_are_counted_across_chunks_of_a_large_basket(spark):
    baskets = {"walk-in": range(129), "ana": range(64), "ben": (3, 128), "cy": (5,)}
    rows = [(user, str(item)) for user, items in baskets.items() for item in items]
    result_df = recommendations.count_item_cooccurrences(
        spark.createDataFrame(rows, "user_id string, item string")
    )
    expected = Counter(
        pair for items in baskets.values() for pair in permutations(map(str, items), 2)
    )
    assert {
        (source_item, item): count for source_item, item, count in result_df.collect()
    } == expected


def make_two_segment_orders(spark, num_users):
    """Build baskets, purchases and a menu for two user segments.

    Each segment's users buy three items from its half of the menu. The last ten menu items are never purchased.
    """
    rng = random.Random(5)
    baskets = {
        f"user-{i}": [str(100 * (i % 2) + item) for item in rng.sample(range(100), 3)]
        for i in range(num_users)
    }
    baskets |= {"walk-in": list(map(str, range(200))), "loner": ["200"]}
    rows = [(user, item) for user, items in baskets.items() for item in items]
    menu_df = spark.range(211).selectExpr("string(id) as item")
    return baskets, spark.createDataFrame(rows, "user_id string, item string"), menu_df


def count_shuffled_rows(plan):
    """Return the total number of shuffle records written by an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    records_written = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
    return child_total + (
        records_written.get().value() if records_written.isDefined() else 0
    )


def test_recommend_does_not_shuffle_per_user_candidates(spark):
    baskets, purchases_df, menu_df = make_two_segment_orders(spark, 4000)
    result_df = recommendations.recommend(purchases_df, menu_df)
    assert len(result_df.collect()) == 5 * len(baskets)
    assert (
        0
        < count_shuffled_rows(result_df._jdf.queryExecution().executedPlan())
        < 15 * len(baskets)
    )


@pytest.mark.parametrize(
    "sizes", [{}, {"_SHARD_USERS": 70, "_SECTION_AFFINITIES": 900}]
)
def test_sharded_recommendations_match_brute_force_top_k(spark, monkeypatch, sizes):
    baskets, purchases_df, menu_df = make_two_segment_orders(spark, 300)
    buyer_counts = Counter(item for items in baskets.values() for item in items)
    cooccurrences = Counter(
        pair for items in baskets.values() for pair in permutations(items, 2)
    )
    marginals = Counter(source_item for source_item, _ in cooccurrences.elements())
    total = cooccurrences.total()

    def affinity(source_item, item):
        expected_count = marginals[source_item] / total * marginals[item]
        return max(
            0,
            int(
                1e9
                * math.log(
                    (cooccurrences[source_item, item] + 20) / (expected_count + 20)
                )
            ),
        )

    def rank_top_items(basket):
        candidates = set(map(str, range(211))) - set(basket)
        scores = {
            item: math.log(buyer_counts[item] + 1)
            + sum(affinity(seen, item) for seen in basket) / 1e9
            for item in candidates
        }
        return enumerate(
            sorted(candidates, key=lambda item: (-scores[item], item))[:5], 1
        )

    for name, size in sizes.items():
        monkeypatch.setattr(recommendations, name, size)
    expected = sorted(
        (user, *ranked_item)
        for user, items in baskets.items()
        for ranked_item in rank_top_items(items)
    )
    assert (
        sorted(recommendations.recommend(purchases_df, menu_df).collect()) == expected
    )
