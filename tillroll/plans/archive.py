"""Queries that maintain and audit the order archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import to_cents, sum_pounds_or_zero
from tillroll.jobs import archive
from tillroll.operators import audits
from tillroll.operators.messages import decode_declared_orders
from tillroll.plans import sql_parts as sql
from tillroll.plans.ingestion import LOG_SCAN_SQL
from tillroll.schemas import DECLARED_ORDER, NET
from tillroll.sources.inputs import read_table, stream_table
from tillroll.sources.workspace import Workspace
from tillroll.streaming.archiver import start_archiver
from tillroll.streaming.runner import await_all


def archive_processed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the live log into the archive and return daily totals for the result."""
    workspace = Workspace.scratch(spark)
    archive_table = archive.load_archive(
        read_table(spark, data_dir, "order_history"), workspace
    )
    await_all(start_archiver(stream_table(spark, data_dir, "processed_log"), workspace))
    orders_by_day = archive_table.read().groupBy("archive_day")
    return orders_by_day.agg(
        F.count("*").alias("records"),
        F.count_if("from_log").alias("inserted"),
        F.count_distinct("user_id").alias("users"),
        sum_pounds_or_zero(to_cents(NET)).alias("revenue"),
    )


ARCHIVE_PROCESSED_LOG_SQL = f"""
SELECT msg_time::DATE AS archive_day, count(*) AS records, count(*) FILTER (from_log) AS inserted,
       count(DISTINCT user_id) AS users, coalesce(sum(net), 0)::DOUBLE AS revenue
FROM (SELECT msg_time, user_id, net, false AS from_log FROM {sql.HISTORY}
      UNION ALL
      SELECT msg_time, user_id, net, true FROM {sql.LIVE_ORDERS} ANTI JOIN order_history USING ({sql.POSITION}))
GROUP BY ALL"""


def reprice_old_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprice orders written by older processor versions in a copy of the archive, and return the changes."""
    workspace = Workspace.scratch(spark)
    archive.load_archive(read_table(spark, data_dir, "order_history"), workspace)
    archive.reprice_old_versions(
        read_table(spark, data_dir, "tier_discounts"), workspace
    )
    return archive.read_repricings(workspace)


REPRICE_OLD_VERSIONS_SQL = f"""
WITH stale AS (
    SELECT {sql.POSITION}, h.discount AS old_discount, amount_after_discount AS old_net,
           coalesce(d.discount, 0) AS rate, printf('%.2f', amount * (1 - rate))::DOUBLE AS new_net
    FROM {sql.HISTORY} h LEFT JOIN tier_discounts d ON tier = customer_tier
    WHERE processor_version IS DISTINCT FROM 'processor-v1' AND isfinite(amount) AND amount > 0)
SELECT {sql.POSITION}, old_discount, old_net, rate AS discount, new_net AS amount_after_discount,
       old_net IS DISTINCT FROM new_net AS net_changed
FROM stale"""


def reprocessed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that were reprocessed after a restart, and the amount by which they overstate revenue."""
    return audits.reprocessed_orders(read_table(spark, data_dir, "order_history"))


REPROCESSED_ORDERS_SQL = f"""
SELECT {sql.POSITION}, order_id, user_id, row_number() OVER copies AS copy_no,
       first(partition_id) OVER copies AS first_partition_id, first(msg_offset) OVER copies AS first_offset,
       epoch_ms(msg_time) - epoch_ms(first(msg_time) OVER copies) AS delay_ms,
       CASE WHEN isfinite(amount_after_discount) THEN amount_after_discount END AS overstated
FROM {sql.HISTORY} WINDOW copies AS (PARTITION BY {sql.ORDER_FIELDS} ORDER BY {sql.TIME_ORDER}) QUALIFY copy_no > 1"""


def dead_letter_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize dead letters by day and cause, with the number of affected messages and customers."""
    return audits.dead_letter_causes(read_table(spark, data_dir, "dead_letter_log"))


DEAD_LETTER_CAUSES_SQL = f"""
WITH classified AS (
    SELECT *, msg_time::DATE AS failure_day,
           CASE WHEN starts_with(error_message, 'Invalid amount: ') THEN 'invalid_amount'
                WHEN error_message = 'Missing item field' THEN 'missing_item' ELSE 'other' END AS cause,
           count(*) OVER (PARTITION BY msg_time::DATE, original_topic, error_message) AS alike
    FROM {sql.DEAD_LETTERS})
SELECT failure_day, original_topic, cause, count(*) AS letters,
       count(DISTINCT (original_partition, original_offset)) AS failed_messages, count(DISTINCT original_key) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY failure_day, original_topic) AS day_share,
       first(error_message ORDER BY alike DESC, error_message) AS top_message
FROM classified GROUP BY failure_day, original_topic, cause"""


def json_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in the processed log: every observed field and type, and when it was first seen."""
    return audits.profile_json_fields(read_table(spark, data_dir, "processed_log"))


JSON_FIELD_CENSUS_SQL = f"""
SELECT key AS field_name,
       CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(type)
            ELSE 'number' END AS json_type,
       CASE WHEN key IN {tuple(DECLARED_ORDER)} THEN 'declared'
            WHEN key IN ('created_at', 'source', 'processor_version') THEN 'undeclared' ELSE 'unknown' END AS standing,
       count(*) AS messages, min(msg_time) AS first_seen, max(msg_time) AS last_seen
FROM {sql.JSON_FIELDS} WHERE key IS NOT NULL GROUP BY ALL"""


def schema_version_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily messages and users per Avro schema id, to assess the impact of retiring an old schema version."""
    return audits.schema_usage(read_table(spark, data_dir, "order_log"))


SCHEMA_VERSION_USAGE_SQL = f"""
SELECT msg_time::DATE AS sent_day, schema_id, schema_id IN (1, 7) AS is_known, count(*) AS messages,
       count(order_id) AS decoded, count(DISTINCT key_text) AS senders
FROM (SELECT DISTINCT * FROM ({LOG_SCAN_SQL})) LEFT JOIN {sql.AVRO_ORDERS} USING ({sql.POSITION}, msg_time)
WHERE schema_id IS NOT NULL GROUP BY ALL"""


def key_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the orders and revenue a consumer would attribute to the wrong user if it stored state by message key."""
    return audits.key_mismatches(
        decode_declared_orders(read_table(spark, data_dir, "processed_log"), "user_id")
    )


KEY_MISMATCHES_SQL = f"""
SELECT msg_time::DATE AS order_day,
       CASE WHEN coalesce(octet_length(msg_key), 0) = 0 THEN 'no_key'
            WHEN try(decode(msg_key)) IS NULL THEN 'not_text' ELSE 'other_user' END AS problem,
       count(*) AS orders, count(DISTINCT user_id) AS users, sum(net)::DOUBLE AS revenue
FROM {sql.filter_paid_orders(sql.LIVE_ORDERS)} JOIN {sql.PROCESSED_LOG} USING ({sql.POSITION}, msg_time)
WHERE nullif(try(decode(msg_key)), '') IS DISTINCT FROM user_id GROUP BY ALL"""


def processing_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of the latency from order creation to processing, per hour and source."""
    return audits.processing_latency(read_table(spark, data_dir, "order_history"))


PROCESSING_LATENCY_SQL = f"""
WITH timed AS (
    SELECT date_trunc('hour', msg_time) AS hour_start, coalesce(source, 'UNKNOWN') AS source,
           (epoch_ms({sql.parse_iso_timestamp("processed_at")}) - epoch_ms({sql.parse_iso_timestamp("created_at")})) // 1000 AS latency
    FROM {sql.HISTORY}),
sorted AS (
    SELECT hour_start, source, count(latency) AS measured, count(*) - count(latency) AS unmeasured,
           list(latency ORDER BY latency NULLS LAST) AS latencies
    FROM timed GROUP BY ALL)
SELECT * EXCLUDE (latencies), latencies[(50 * measured + 99) // 100] AS p50_seconds,
       latencies[(95 * measured + 99) // 100] AS p95_seconds, latencies[(99 * measured + 99) // 100] AS p99_seconds,
       latencies[measured] AS max_seconds
FROM sorted"""
