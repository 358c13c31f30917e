"""Streaming analytics on processed orders."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import from_cents
from tillroll.jobs.pull import poll_until_caught_up
from tillroll.plans import sql_parts as sql
from tillroll.schemas import DECLARED_ORDER, WINDOW
from tillroll.sources.inputs import read_table, stream_table
from tillroll.sources.workspace import Workspace
from tillroll.streaming import apps, declared, vip, visits, windows
from tillroll.streaming.runner import await_all, read_file_sink, stopping


def declared_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the JSON log as the ten-column `processed_orders` stream and select all rows with SQL."""
    workspace = Workspace.scratch(spark)
    await_all(
        declared.declare_stream(
            stream_table(spark, data_dir, "processed_log"), workspace
        )
    )
    await_all(
        declared.start_sql("SELECT * FROM processed_orders", workspace, "all-orders")
    )
    return read_file_sink(workspace, "all-orders", DECLARED_ORDER)


DECLARED_STREAM_SQL = f"SELECT {sql.DECLARED_FIELDS} FROM {sql.LIVE_ORDERS}"


def run_stream_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming app and return the union of its alerts, windowed counts and windowed revenue."""
    workspace = Workspace.scratch(spark)
    await_all(
        apps.start_stream_app(stream_table(spark, data_dir, "processed_log"), workspace)
    )
    result = vip.read_alerts(workspace).selectExpr(
        "'order-alerts' as output_topic",
        "user_id",
        "unix_millis(msg_time) as at_ms",
        "lifetime as measure",
    )
    for topic, measure in (
        (windows.ORDER_COUNTS, "order_count"),
        (windows.ORDER_REVENUE, "total_revenue"),
    ):
        windows_df = windows.read_user_windows(workspace, topic)
        result = result.union(
            windows_df.select(
                F.lit(topic), "user_id", "window_start", F.col(measure).cast("double")
            )
        )
    return result


RUN_STREAM_APP_SQL = f"""
WITH live AS {sql.LIVE_ORDERS}, closed AS {sql.closed_user_windows("live")}
SELECT 'order-alerts' AS output_topic, user_id, epoch_ms(msg_time) AS at_ms, total::DOUBLE AS measure
FROM {sql.threshold_crossings("live")}
UNION ALL SELECT 'order-counts', user_id, window_start, order_count FROM closed
UNION ALL SELECT 'order-revenue', user_id, window_start, total_revenue FROM closed"""


def stream_vip_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per user when their cumulative spend on the stream exceeds 50."""
    workspace = Workspace.scratch(spark)
    await_all(
        vip.start_vip_alerts(stream_table(spark, data_dir, "processed_log"), workspace)
    )
    return vip.read_alerts(workspace).select(*vip.ALERT_SCHEMA)


# Excludes `detected_at`, which is a wall-clock timestamp.
VIP_ALERTS_UNSTAMPED_SQL = f"""
SELECT 'VIP_THRESHOLD' AS alert_type, user_id, customer_name AS name, total::DOUBLE AS lifetime
FROM {sql.threshold_crossings(sql.LIVE_ORDERS)}"""


def stream_running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the VIP stream's per-user state: cumulative spend and whether an alert has been emitted."""
    workspace = Workspace.scratch(spark)
    await_all(
        vip.start_vip_alerts(stream_table(spark, data_dir, "processed_log"), workspace)
    )
    spend = from_cents("spent_cents").alias("lifetime_spend")
    return vip.spend_totals_table(workspace).read().select("user_id", spend, "alerted")


STREAM_RUNNING_SPEND_SQL = f"""
SELECT user_id, sum(net)::DOUBLE AS lifetime_spend, sum(net) > 50 AS alerted
FROM {sql.filter_paid_orders(sql.LIVE_ORDERS)} GROUP BY user_id"""


def vip_alerts_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run VIP alerts with spend totals bootstrapped from the archive, without re-alerting on existing VIPs."""
    workspace = Workspace.scratch(spark)
    vip.bootstrap_spend_totals(read_table(spark, data_dir, "order_history"), workspace)
    await_all(
        vip.start_vip_alerts(stream_table(spark, data_dir, "processed_log"), workspace)
    )
    alerts = vip.read_alerts(workspace).join(
        vip.spend_totals_table(workspace).read(before=0), "user_id", "left"
    )
    opening_spend = from_cents(F.coalesce("spent_cents", F.lit(0.0))).alias(
        "opening_spend"
    )
    return alerts.select(
        "user_id",
        "name",
        opening_spend,
        "lifetime",
        F.col("msg_time").alias("crossed_at"),
    )


VIP_ALERTS_WARM_START_SQL = f"""
SELECT user_id, customer_name AS name, opening::DOUBLE AS opening_spend, (opening + total)::DOUBLE AS lifetime,
       msg_time AS crossed_at
FROM (SELECT *, coalesce(archived, 0) AS opening FROM {sql.running_totals(sql.UNARCHIVED_ORDERS)}
      LEFT JOIN (SELECT user_id, sum(net) AS archived FROM {sql.filter_paid_orders(sql.HISTORY)} GROUP BY ALL) USING (user_id))
WHERE opening + total > 50 AND opening + total - net <= 50"""


def stream_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count paid orders per user in one-minute tumbling windows, emitting each window once when it closes."""
    return _run_user_windows(spark, data_dir, windows.ORDER_COUNTS)


STREAM_ORDER_COUNTS_SQL = f"""
SELECT user_id, window_start, window_end, order_count FROM {sql.closed_user_windows(sql.LIVE_ORDERS)}"""


def stream_order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue per user in one-minute tumbling windows, emitting each window once when it closes."""
    return _run_user_windows(spark, data_dir, windows.ORDER_REVENUE)


STREAM_ORDER_REVENUE_SQL = f"""
SELECT user_id, window_start, window_end, total_revenue FROM {sql.closed_user_windows(sql.LIVE_ORDERS)}"""


def stream_user_lifetime_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the per-customer lifetime statistics table and return its final state."""
    workspace = Workspace.scratch(spark)
    await_all(
        declared.start_lifetime_stats(
            stream_table(spark, data_dir, "processed_log"), workspace
        )
    )
    return declared.read_lifetime_stats(workspace)


STREAM_USER_LIFETIME_STATS_SQL = f"SELECT * FROM {sql.statistics(sql.LIVE_ORDERS)}"


def stream_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain order counts and revenue per category in one-minute windows, including the open window."""
    workspace = Workspace.scratch(spark)
    await_all(
        windows.start_category_revenue(
            stream_table(spark, data_dir, "processed_log"), workspace
        )
    )
    return windows.category_revenue_table(workspace).read()


STREAM_CATEGORY_REVENUE_SQL = f"SELECT * FROM {sql.category_windows(sql.LIVE_ORDERS)}"


def publish_table_changelogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish keyed JSON changelogs for lifetime stats and category revenue, then rebuild both tables from them."""
    workspace = Workspace.scratch(spark)
    await_all(
        *apps.start_tables(stream_table(spark, data_dir, "processed_log"), workspace)
    )
    changelogs = declared.lifetime_stats_changelog(
        workspace
    ), windows.category_revenue_changelog(workspace)
    statistics, revenue = (
        log.rebuild().select(F.lit(log.name).alias("output_topic"), "*")
        for log in changelogs
    )
    revenue = revenue.select(
        "output_topic", "msg_key", "msg_value", "category", *WINDOW, "orders", "revenue"
    )
    return statistics.unionByName(revenue, allowMissingColumns=True)


def stream_hopping_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain order counts and revenue per category in five-minute windows that slide every minute."""
    workspace = Workspace.scratch(spark)
    await_all(
        windows.start_moving_revenue(
            stream_table(spark, data_dir, "processed_log"), workspace
        )
    )
    table = windows.category_revenue_table(workspace, windows.MOVING_REVENUE)
    return table.read().select("category", *WINDOW, "orders", "revenue")


STREAM_HOPPING_REVENUE_SQL = f"""
SELECT category, window_start, window_start + 300000 AS window_end, count(*) AS orders, sum(net)::DOUBLE AS revenue
FROM (SELECT *, {sql.minute()} - 60000 * unnest(range(5)) AS window_start FROM {sql.LIVE_ORDERS})
WHERE category IS NOT NULL GROUP BY ALL"""


def stream_high_value_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream orders with a net amount above 5 to a dedicated log."""
    workspace = Workspace.scratch(spark)
    await_all(
        declared.start_high_value_orders(
            stream_table(spark, data_dir, "processed_log"), workspace
        )
    )
    return declared.read_high_value_orders(workspace)


STREAM_HIGH_VALUE_ORDERS_SQL = f"SELECT {sql.DECLARED_FIELDS} FROM {sql.LIVE_ORDERS} WHERE amount_after_discount > 5"


def stream_user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's orders with a five-minute inactivity gap and return the closed sessions (visits)."""
    workspace = Workspace.scratch(spark)
    await_all(
        visits.start_visits(stream_table(spark, data_dir, "processed_log"), workspace)
    )
    return visits.read_visits(workspace)


STREAM_USER_VISITS_SQL = f"""
WITH live AS {sql.LIVE_ORDERS}
SELECT * FROM {sql.visits("live")}
WHERE last_order_at + INTERVAL 300 SECONDS < (SELECT max(msg_time) FROM {sql.filter_paid_orders("live")})"""

TIER_AND_CATEGORY_SUMMARY = """
SELECT 'tier' AS dimension, customer_tier AS value, sum(total_orders) AS orders,
       round(sum(lifetime_spend), 2) AS revenue
FROM user_lifetime_stats GROUP BY customer_tier
UNION ALL
SELECT 'category', category, sum(orders), round(sum(revenue), 2) FROM category_revenue GROUP BY category"""


def adhoc_pull_sql(
    spark: SparkSession, data_dir: str, statement: str = TIER_AND_CATEGORY_SUMMARY
) -> DataFrame:
    """Answer a Spark SQL `statement` on `user_lifetime_stats` and `category_revenue` while their streams run.

    It is asked again after every change until the log is worked off. `pull_no` numbers the answers.
    """
    workspace = Workspace.scratch(spark, interval="100 milliseconds")
    queries = apps.start_tables(
        stream_table(spark, data_dir, "processed_log"), workspace
    )
    with stopping(*queries):
        results = enumerate(poll_until_caught_up(statement, workspace, queries), 1)
        return reduce(
            DataFrame.union,
            [df.selectExpr(f"{pull_no} as pull_no", "*") for pull_no, df in results],
        )


# Assumes the log fits in a single micro-batch.
ADHOC_PULL_SQL = f"""
WITH live AS {sql.LIVE_ORDERS},
     user_lifetime_stats AS {sql.statistics("live")},
     category_revenue AS {sql.category_windows("live")}
SELECT 1 AS pull_no, * REPLACE (orders::BIGINT AS orders) FROM ({TIER_AND_CATEGORY_SUMMARY})"""


def _run_user_windows(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    workspace = Workspace.scratch(spark)
    await_all(
        windows.start_user_windows(
            stream_table(spark, data_dir, "processed_log"), workspace, [output]
        )
    )
    return windows.read_user_windows(workspace, output)
