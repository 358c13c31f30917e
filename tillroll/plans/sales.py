"""Sales reports on items, customers and revenue."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs.backfill import backfill_high_value_orders, store_user_sketches
from tillroll.operators import baskets, revenue, sketches
from tillroll.plans import sql_parts as sql
from tillroll.sources.inputs import read_table
from tillroll.sources.workspace import Workspace


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily per-user and per-category revenue totals and break down the difference."""
    return revenue.reconcile_revenue(read_table(spark, data_dir, "order_history"))


REVENUE_RECONCILIATION_SQL = f"""
SELECT msg_time::DATE AS order_day, count(*) AS orders,
       coalesce(sum(net) FILTER (user_id IS NOT NULL AND net > 0), 0)::DOUBLE AS user_revenue,
       coalesce(sum(net) FILTER (category IS NOT NULL), 0)::DOUBLE AS category_revenue,
       coalesce(sum(net) FILTER (user_id IS NOT NULL AND net > 0 AND category IS NULL), 0)::DOUBLE AS only_in_user,
       coalesce(sum(net) FILTER (category IS NOT NULL AND (user_id IS NULL OR net <= 0)), 0)::DOUBLE AS only_in_category
FROM {sql.HISTORY} GROUP BY ALL"""


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up orders, users and revenue by day, category and tier, with subtotals and a grand total."""
    return revenue.rollup(read_table(spark, data_dir, "order_history"))


REVENUE_ROLLUP_SQL = f"""
SELECT (3 - bit_count(grouping(day, kind, tier)))::INT AS grain, coalesce(day, 'ALL') AS order_day,
       coalesce(kind, 'ALL') AS category, coalesce(tier, 'ALL') AS customer_tier, count(*) AS orders,
       count(DISTINCT user_id) AS users, coalesce(sum(net), 0)::DOUBLE AS revenue,
       count(*) FILTER (net > 5) AS high_value_orders
FROM (SELECT strftime(msg_time, '%Y-%m-%d') AS day, coalesce(category, 'UNKNOWN') AS kind,
             coalesce(customer_tier, 'UNKNOWN') AS tier, user_id, net
      FROM {sql.HISTORY})
GROUP BY ROLLUP (day, kind, tier) HAVING count(*) > 0"""


def high_value_orders_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the high-value feed from archived orders with a net amount above 5."""
    return backfill_high_value_orders(
        read_table(spark, data_dir, "order_history"), Workspace.scratch(spark)
    ).read()


HIGH_VALUE_ORDERS_BACKFILL_SQL = f"""
SELECT {sql.POSITION}, msg_time, {sql.DECLARED_FIELDS} FROM {sql.HISTORY}
WHERE net IS NOT NULL AND amount_after_discount > 5"""


def discount_cost_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly discount cost per tier and count orders with an incorrect discount rate."""
    orders = read_table(spark, data_dir, "order_history")
    discounts = read_table(spark, data_dir, "tier_discounts")
    return revenue.discount_cost(orders, discounts)


DISCOUNT_COST_BY_TIER_SQL = f"""
SELECT date_trunc('week', msg_time)::DATE AS week_start, coalesce(customer_tier, 'UNKNOWN') AS customer_tier,
       coalesce(d.discount, 0) AS tier_rate, count(*) AS orders, fsum(amount) AS gross,
       fsum(amount_after_discount) AS revenue,
       coalesce(fsum(amount - amount_after_discount) FILTER (isfinite(h.discount) AND h.discount > 0), 0)
           AS discount_cost,
       count(*) FILTER (h.discount IS DISTINCT FROM coalesce(d.discount, 0)) AS off_rate_orders
FROM {sql.HISTORY} h LEFT JOIN tier_discounts d ON tier = coalesce(customer_tier, 'UNKNOWN')
WHERE isfinite(amount) AND amount > 0 AND net IS NOT NULL GROUP BY ALL"""


def menu_item_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank menu items by revenue within each category, including items with no sales."""
    orders = read_table(spark, data_dir, "order_history")
    menu = read_table(spark, data_dir, "menu_prices")
    return revenue.menu_ranking(orders, menu)


MENU_ITEM_RANKING_SQL = f"""
SELECT item, m.category, list_price, count(net) AS orders, count(DISTINCT user_id) AS buyers,
       coalesce(sum(net), 0)::DOUBLE AS revenue,
       (row_number() OVER (PARTITION BY m.category ORDER BY coalesce(sum(net), 0) DESC, item))::INT AS place,
       revenue / nullif(sum(sum(net)) OVER (PARTITION BY m.category), 0)::DOUBLE AS category_share
FROM menu_prices m LEFT JOIN (FROM {sql.HISTORY} WHERE net IS NOT NULL AND amount_after_discount > 0) USING (item)
GROUP BY item, m.category, list_price"""


def frequent_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four menu items ordered by a user within the same minute."""
    orders = read_table(spark, data_dir, "order_history")
    menu = read_table(spark, data_dir, "menu_prices")
    return baskets.frequent_item_sets(orders, menu)


FREQUENT_ITEM_SETS_SQL = f"""
WITH RECURSIVE contents AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY user_id, {sql.minute()}) AS basket, item
    FROM {sql.HISTORY} SEMI JOIN menu_prices USING (item) WHERE user_id IS NOT NULL),
items AS (SELECT *, max(basket) OVER () AS total, count(*) OVER (PARTITION BY item) / total AS share FROM contents),
subsets AS (
    SELECT basket, total, [item] AS item_set, share AS expected FROM items
    UNION ALL
    SELECT s.basket, s.total, list_append(item_set, item), expected * share
    FROM subsets s JOIN items i ON i.basket = s.basket AND item > item_set[-1] WHERE len(item_set) < 4)
SELECT item_set, len(item_set)::INT AS set_size, count(*) AS baskets, count(*) / total AS support,
       count(*) / total / any_value(expected) AS lift
FROM subsets WHERE len(item_set) > 1 GROUP BY item_set, total HAVING count(*) >= 2 AND 1000 * count(*) >= total"""


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing seven-day active users per category from stored daily sketches."""
    sketch_table = store_user_sketches(
        read_table(spark, data_dir, "order_history"), Workspace.scratch(spark)
    )
    return sketches.active_users(sketch_table.read())


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate net amount percentiles per category and tier, for comparison with the high-value threshold."""
    return sketches.order_value_quantiles(read_table(spark, data_dir, "order_history"))
