"""Customer analytics queries over the order archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.jobs.pull import run_pull_query
from tillroll.jobs.statistics import StatisticsStore, rebuild_changelog
from tillroll.operators import customers, spend
from tillroll.operators.households import assign_households
from tillroll.plans import sql_parts as sql
from tillroll.schemas import POSITION
from tillroll.sources.inputs import read_table
from tillroll.sources.workspace import Workspace


def user_lifetime_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's order count, total spend, and average and largest order over the whole archive."""
    return customers.statistics(
        customers.lifetime_totals(read_table(spark, data_dir, "order_history"))
    )


USER_LIFETIME_STATS_SQL = f"SELECT * FROM {sql.statistics(sql.HISTORY)}"


def lifetime_stats_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the changelog of the statistics table, with one change record per order."""
    changelog = rebuild_changelog(
        read_table(spark, data_dir, "order_history"), Workspace.scratch(spark)
    )
    return changelog.read().select(*POSITION, *customers.STATISTICS)


LIFETIME_STATS_CHANGELOG_SQL = f"""
SELECT {sql.POSITION}, {sql.CUSTOMER}, count(*) OVER so_far AS total_orders,
       (sum(net) OVER so_far)::DOUBLE AS lifetime_spend, lifetime_spend / count(net) OVER so_far AS avg_order_value,
       (max(net) OVER so_far)::DOUBLE AS largest_order
FROM {sql.HISTORY} WHERE {sql.IS_CUSTOMER}
WINDOW so_far AS (PARTITION BY {sql.CUSTOMER} ORDER BY {sql.TIME_ORDER})"""


def lifetime_stats_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the statistics from the archive, then merge in unarchived orders from the live log."""
    stats_store = StatisticsStore(Workspace.scratch(spark))
    stats_store.build(read_table(spark, data_dir, "order_history"))
    stats_store.merge(read_table(spark, data_dir, "processed_log"))
    return stats_store.read_with_changes()


LIFETIME_STATS_MERGE_SQL = f"""
WITH merged AS (SELECT {sql.CUSTOMER}, net, false AS is_new FROM {sql.HISTORY}
                UNION ALL SELECT {sql.CUSTOMER}, net, true FROM {sql.UNARCHIVED_ORDERS})
SELECT * FROM {sql.statistics("merged")}
JOIN (SELECT {sql.CUSTOMER}, CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
                                  ELSE 'unchanged' END AS merge_result
      FROM merged GROUP BY ALL) USING ({sql.CUSTOMER})"""

ORDERING_USER_STATS_QUERY = """
SELECT user_id, customer_name, customer_tier, total_orders, lifetime_spend
FROM user_lifetime_stats
WHERE user_id IN (SELECT DISTINCT user_id FROM order_requests)"""


def pull_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the statistics and query them with SQL for every customer who has an incoming request."""
    stats_store = StatisticsStore(Workspace.scratch(spark))
    stats_store.build(read_table(spark, data_dir, "order_history"))
    requests = read_table(spark, data_dir, "order_requests")
    return run_pull_query(
        spark,
        ORDERING_USER_STATS_QUERY,
        user_lifetime_stats=stats_store.read(),
        order_requests=requests,
    )


PULL_QUERY_SQL = f"WITH user_lifetime_stats AS {sql.statistics(sql.HISTORY)} {ORDERING_USER_STATS_QUERY}"


def top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five customers by lifetime spend."""
    return customers.top_spenders(user_lifetime_stats(spark, data_dir))


TOP_SPENDERS_SQL = f"SELECT * FROM {sql.top_five(sql.statistics(sql.HISTORY))}"


def running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paid order with the user's cumulative spend and VIP status as of that order."""
    return spend.running_spend(read_table(spark, data_dir, "order_history"))


RUNNING_SPEND_SQL = f"""
SELECT {sql.POSITION}, user_id, net::DOUBLE AS net, total::DOUBLE AS lifetime_spend, total > 50 AS is_vip
FROM {sql.running_totals(sql.HISTORY)}"""


def vip_alerts_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill VIP alerts from the archive, at most one per user."""
    alerts = spend.vip_alerts(read_table(spark, data_dir, "order_history"))
    crossed_at = F.col("msg_time").alias("crossed_at")
    return alerts.select(
        "alert_type",
        "user_id",
        "name",
        "lifetime",
        crossed_at,
        "orders_needed",
        "message",
    )


VIP_ALERTS_BACKFILL_SQL = f"""
SELECT 'VIP_THRESHOLD' AS alert_type, user_id, customer_name AS name, total::DOUBLE AS lifetime,
       msg_time AS crossed_at, orders_so_far AS orders_needed,
       'VIP ALERT: ' || coalesce(customer_name, 'None') || ' reached £' || regexp_replace(total::VARCHAR, '0$', '')
           || ' lifetime spend' AS message
FROM {sql.threshold_crossings(sql.HISTORY)}"""


def unknown_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users who have orders but no profile, and therefore never receive a discount."""
    orders = read_table(spark, data_dir, "order_history")
    profiles = read_table(spark, data_dir, "user_profiles")
    return customers.without_profile(orders, profiles)


UNKNOWN_USERS_SQL = f"""
SELECT user_id, count(*) AS orders, coalesce(sum(net), 0)::DOUBLE AS spend,
       min(msg_time) AS first_order_at, max(msg_time) AS last_order_at
FROM {sql.HISTORY} ANTI JOIN user_profiles USING (user_id) WHERE user_id IS NOT NULL GROUP BY ALL"""


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that have ever shared an email address into households, with their combined spend."""
    table_names = ("user_profiles", "profile_log", "order_history")
    return assign_households(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


LINKED_ACCOUNTS_SQL = f"""
WITH RECURSIVE addresses AS (
    SELECT DISTINCT user_id, nullif(translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                              'abcdefghijklmnopqrstuvwxyz'), '') AS address
    FROM (SELECT user_id, email FROM user_profiles UNION SELECT user_id, profile.email FROM profile_log)),
stars AS (SELECT user_id AS a, min(user_id) OVER (PARTITION BY address) AS b FROM addresses WHERE address IS NOT NULL),
links AS (SELECT a, b FROM stars UNION SELECT b, a FROM stars),
reached(user_id, other) AS (
    SELECT DISTINCT user_id, user_id FROM addresses
    UNION SELECT b, other FROM reached JOIN links ON a = user_id WHERE other < b),
members AS (SELECT user_id, min(other) AS household_id FROM reached GROUP BY ALL)
SELECT user_id, household_id, count(*) OVER household AS accounts,
       coalesce(sum(spent) OVER household, 0)::DOUBLE AS household_spend
FROM members LEFT JOIN (SELECT user_id, sum(net) AS spent FROM {sql.filter_paid_orders(sql.HISTORY)} GROUP BY ALL) USING (user_id)
WINDOW household AS (PARTITION BY household_id)"""
