"""Model outputs for the order archive. Predictions are returned alongside the actual outcomes."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.models import anomalies, demand, propensity, recommendations, segments
from tillroll.sources.inputs import read_table


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly orders per category for the archive's last week, training on the preceding weeks."""
    return demand.forecast_held_out_week(read_table(spark, data_dir, "order_history"))


def vip_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each non-VIP customer's probability of crossing the VIP threshold in the archive's last week."""
    return propensity.vip_propensity(read_table(spark, data_dir, "order_history"))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and spend, for comparison with the fixed tiers."""
    return segments.customer_segments(read_table(spark, data_dir, "order_history"))


def item_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five menu items each customer has not yet ordered and flag those ordered in the archive's last week."""
    orders = read_table(spark, data_dir, "order_history")
    menu = read_table(spark, data_dir, "menu_prices")
    return recommendations.recommend_for_held_out_week(orders, menu)


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score and reason for each valid order, relative to its item and customer."""
    orders = read_table(spark, data_dir, "order_history")
    menu = read_table(spark, data_dir, "menu_prices")
    return anomalies.anomaly_scores(orders, menu)
