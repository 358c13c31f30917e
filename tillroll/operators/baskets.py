"""Frequent item set mining: which menu items are bought together.

Item sets are counted level by level. Each row pairs a frequent set in a basket with the basket's subsequent items
that could extend it. Only frequent subsets and their next candidates are enumerated, and the rows of a very large
basket are spread across tasks. Nothing is collected, so the menu can be of any size.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.times import window_start
from tillroll.session import written_out


def filter_menu_orders(orders: DataFrame, menu: DataFrame) -> DataFrame:
    """Return the distinct rows of `orders` that have a non-null user and an item on the menu."""
    return (
        orders.filter(F.col("user_id").isNotNull())
        .distinct()
        .join(menu, "item", "left_semi")
    )


def frequent_item_sets(
    orders: DataFrame, menu: DataFrame, max_size: int = 4, one_in: int = 1000
) -> DataFrame:
    """Find sets of 2 to `max_size` items that occur in at least two baskets, with support of at least 1 / `one_in`.

    A basket is the set of menu items that one user ordered in a one-minute window.
    """
    purchases = filter_menu_orders(
        orders.select("user_id", window_start("msg_time").alias("minute"), "item"), menu
    )
    baskets = purchases.groupBy("user_id", "minute").agg(
        F.sort_array(F.collect_list("item")).alias("later")
    )
    prefixes = written_out(
        _merge_identical_baskets(
            baskets.selectExpr("slice(later, 1, 0) as chosen", "later", "1 as baskets")
        )
    )
    num_baskets = prefixes.agg(F.sum("baskets")).first()[0] or 1
    min_count = max(2, -(-num_baskets // one_in))

    levels = []
    for size in range(1, max_size + 1):
        counts = _merge_identical_baskets(
            prefixes.select("chosen", F.explode("later").alias("item"), "baskets")
        )
        levels.append(written_out(counts.filter(F.col("baskets") >= min_count)))
        if size < max_size:
            prefixes = written_out(_extend_item_sets(prefixes, levels[-1]))

    item_sets = reduce(DataFrame.union, levels).select(
        F.array_append("chosen", F.col("item")).alias("item_set"), "baskets"
    )
    item_supports = levels[0].select(
        "item", (F.col("baskets") / num_baskets).alias("item_support")
    )
    support = F.col("baskets") / num_baskets
    return (
        item_sets.filter(F.size("item_set") > 1)
        .select("*", F.explode("item_set").alias("item"))
        .join(item_supports, "item")
        .groupBy("item_set", F.size("item_set").alias("set_size"), "baskets")
        .agg(
            support.alias("support"),
            (support / F.product("item_support")).alias("lift"),
        )
    )


def _merge_identical_baskets(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.drop("baskets").columns).agg(
        F.sum("baskets").alias("baskets")
    )


def _extend_item_sets(prefixes: DataFrame, frequent_sets: DataFrame) -> DataFrame:
    """Extend each `chosen` prefix by every `later` item that keeps it frequent, if another such item follows."""
    extensions = written_out(
        frequent_sets.groupBy("chosen").agg(F.collect_list("item").alias("extensions"))
    )
    pruned = prefixes.join(extensions, "chosen").withColumn(
        "later", F.array_intersect("later", "extensions")
    )
    exploded = pruned.selectExpr("*", "posexplode(later) as (place, item)").filter(
        "place + 1 < size(later)"
    )
    extension_exprs = (
        "array_append(chosen, item) as chosen",
        "slice(later, place + 2, size(later)) as later",
    )
    return _merge_identical_baskets(exploded.selectExpr(*extension_exprs, "baskets"))
