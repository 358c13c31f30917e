"""Recommend menu items that a customer has not ordered yet but is likely to.

An item's score is the log of its buyer count, plus its affinity to each item the customer has ordered. Affinity is
the log of the ratio of observed to expected co-occurrences, and is stored as a sparse table.

Customers are hash-partitioned into shards and menu items into sections. Each task receives one shard's baskets and a
single copy of the affinities from their items to one section. It emits only the top items per customer, so the
individual score terms are never shuffled. Nothing is collected or broadcast, so the menu can be of any size.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.models.holdout import epoch_day, first_held_out_day
from tillroll.operators.baskets import filter_menu_orders
from tillroll.operators.sequences import Running, running
from tillroll.session import written_out

# Additive smoothing for observed and expected co-occurrences, so that a few chance ones do not inflate an affinity.
_PRIOR_BUYERS = 20
_ITEMS_PER_BLOCK = 64
_SHARD_USERS = 5_000
_SECTION_AFFINITIES = 1_000_000


def recommend_for_held_out_week(
    orders: DataFrame, menu: DataFrame, count: int = 5
) -> DataFrame:
    """Recommend `count` new items per user as of the holdout cutoff, and flag those the user ordered afterwards."""
    is_known = (epoch_day() < first_held_out_day(orders)).alias("is_known")
    purchases = written_out(
        filter_menu_orders(orders.select("user_id", "item", is_known), menu)
    )
    train, test = (
        purchases.filter(condition).select("user_id", "item")
        for condition in ("is_known", "not is_known")
    )
    hits = recommend(train, menu, count).join(
        test.withColumn("hit", F.lit(True)), ["user_id", "item"], "left"
    )
    return hits.select(
        "user_id", "place", "item", F.col("hit").isNotNull().alias("hit")
    )


def recommend(purchases: DataFrame, menu: DataFrame, count: int = 5) -> DataFrame:
    """Return the top `count` new menu items per user, ranked by `place`, given distinct (user, item) `purchases`."""
    buyer_counts = (
        menu.select("item")
        .join(purchases.groupBy("item").count(), "item", "left")
        .fillna(0)
    )
    popularity = buyer_counts.selectExpr(
        "item", "ln(count + 1) as popularity", "-count as fewer", "0 as everything"
    )
    popularity = written_out(
        running(popularity, ["everything"], ["fewer", "item"], rank=Running.count())
    )

    affinities = _compute_affinities(purchases)
    baskets = written_out(
        purchases.groupBy("user_id").agg(F.collect_list("item").alias("items"))
    )
    num_shards = baskets.count() // _SHARD_USERS + 1
    num_sections = affinities.count() // _SECTION_AFFINITIES + 1
    shard = F.pmod(F.hash("user_id"), num_shards).alias("shard")
    section = F.pmod(F.hash("item"), num_sections).alias("section")

    def score_group(group_baskets: pa.Table, group_candidates: pa.Table) -> pa.Table:
        return _top_untried_items(group_baskets, group_candidates, count)

    replicated = baskets.select(
        shard, F.expr(f"explode(sequence(0, {num_sections - 1})) as section"), "*"
    )
    candidates = _generate_candidates(
        baskets.select(shard, "items"), affinities, popularity, count
    ).withColumn("section", section)
    num_partitions = max(
        num_shards * num_sections,
        purchases.sparkSession.sparkContext.defaultParallelism,
    )
    left, right = (
        df.repartition(num_partitions, "shard", "section").groupBy("shard", "section")
        for df in (replicated, candidates)
    )
    scored = left.cogroup(right).applyInArrow(
        score_group, purchases.selectExpr("user_id", "item", "0D as score").schema
    )
    by_score = Window.partitionBy("user_id").orderBy(F.desc("score"), "item")
    return scored.select(
        "user_id", F.row_number().over(by_score).alias("place"), "item"
    ).filter(F.col("place") <= count)


def count_item_cooccurrences(purchases: DataFrame) -> DataFrame:
    """Count the users who ordered both items of each (`known`, `item`) pair.

    A user's item count is bounded by the menu size, but the pair count is quadratic. Baskets are split into blocks
    and repartitioned, so that a user who has ordered everything does not skew a single task.
    """
    baskets = purchases.groupBy("user_id").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    blocks = baskets.selectExpr(
        "items", f"explode(sequence(1, size(items), {_ITEMS_PER_BLOCK})) as first"
    )
    repartitioned = blocks.repartition(
        int(purchases.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    known_items = repartitioned.selectExpr(
        "items", f"explode(slice(items, first, {_ITEMS_PER_BLOCK})) as known"
    )
    pairs = known_items.selectExpr("known", "explode(items) as item").filter(
        "known != item"
    )
    return pairs.groupBy("known", "item").agg(F.count("*").alias("shared"))


def _compute_affinities(purchases: DataFrame) -> DataFrame:
    """Return the (`known`, `item`) pairs that have a positive `affinity`.

    Affinities are scaled by 1e9 and stored as integers, so that their sums do not depend on row order.
    """
    pairs = written_out(count_item_cooccurrences(purchases))
    marginals = written_out(pairs.groupBy("item").agg(F.sum("shared").alias("margin")))
    total = marginals.agg(F.sum("margin")).first()[0] or 1
    expected = F.col("known_margin") / total * F.col("margin")
    affinity = F.log((F.col("shared") + _PRIOR_BUYERS) / (expected + _PRIOR_BUYERS))
    scored = pairs.join(marginals, "item").join(
        marginals.toDF("known", "known_margin"), "known"
    )
    scored = scored.select(
        "known", "item", (affinity * 1e9).cast("bigint").alias("affinity")
    )
    return written_out(scored.filter("affinity > 0"))


def _generate_candidates(
    baskets: DataFrame, affinities: DataFrame, popularity: DataFrame, count: int
) -> DataFrame:
    """Return each shard's candidates: items related to its baskets, plus best sellers with a null `known`."""
    related = (
        baskets.selectExpr("shard", "explode(items) as known")
        .distinct()
        .join(affinities, "known")
    )
    # An item with no affinity can only be recommended if it is among the top sellers the user has not ordered.
    max_sizes = baskets.groupBy("shard").agg(F.max(F.size("items")).alias("size"))
    ranks = max_sizes.selectExpr(
        "shard", f"explode(sequence(1, size + {count})) as rank"
    )
    candidates = related.join(popularity, "item").unionByName(
        ranks.join(popularity, "rank"), allowMissingColumns=True
    )
    return candidates.select("shard", "known", "item", "affinity", "popularity", "rank")


def _top_untried_items(baskets: pa.Table, candidates: pa.Table, count: int) -> pa.Table:
    """Return the top `count` candidates not in each basket, with their `score`. Item ids follow name order."""
    basket_items = pc.list_flatten(baskets["items"])
    item_names = pc.unique(
        pa.chunked_array(
            basket_items.chunks + candidates["item"].chunks, basket_items.type
        )
    ).sort()

    def encode_items(items: pa.ChunkedArray) -> np.ndarray:
        return pc.index_in(items, item_names).to_numpy()

    candidates = candidates.sort_by([("known", "ascending"), ("rank", "ascending")])
    item_ids = encode_items(candidates["item"])
    popularity = candidates["popularity"].to_numpy()
    affinity = candidates["affinity"].fill_null(0).to_numpy()
    known_ends = np.searchsorted(
        encode_items(candidates["known"].drop_null()),
        np.arange(len(item_names)),
        "right",
    )
    *related, best_sellers = np.split(np.arange(len(candidates)), known_ends)

    user_indices, top_item_ids, scores = [], [], []
    basket_ends = pc.list_value_length(baskets["items"]).to_numpy().cumsum()
    for user_index, basket in enumerate(
        np.split(encode_items(basket_items), basket_ends)[:-1]
    ):
        rows = np.concatenate(
            [
                best_sellers[: len(basket) + count],
                *(related[known_id] for known_id in basket),
            ]
        )
        rows = rows[~np.isin(item_ids[rows], basket)]
        rows = rows[np.argsort(item_ids[rows])]
        item_starts = np.flatnonzero(np.diff(item_ids[rows], prepend=-1))
        item_scores = (
            popularity[rows[item_starts]]
            + np.add.reduceat(affinity[rows], item_starts) / 1e9
        )
        top_indices = np.argsort(-item_scores, kind="stable")[:count]
        user_indices += [user_index] * len(top_indices)
        top_item_ids += item_ids[rows[item_starts[top_indices]]].tolist()
        scores += item_scores[top_indices].tolist()
    users = baskets["user_id"].take(np.array(user_indices, int))
    items = item_names.take(np.array(top_item_ids, int))
    return pa.table({"user_id": users, "item": items, "score": np.array(scores)})
