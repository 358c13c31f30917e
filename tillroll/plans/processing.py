"""Order processing, dead-letter queue (DLQ) handling and replay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import to_hex
from tillroll.jobs import replay
from tillroll.operators.messages import written_records
from tillroll.plans import sql_parts as sql
from tillroll.schemas import (
    DEAD_LETTER,
    ENVELOPE,
    NET,
    ORIGINAL_POSITION,
    POSITION,
    PROCESSED_ORDER,
)
from tillroll.sources.inputs import read_table, stream_table
from tillroll.sources.workspace import Workspace
from tillroll.streaming import apps, deliveries, payloads, processor, windows
from tillroll.streaming.runner import await_all

_FAILURES = f"""(
    SELECT *, CASE WHEN order_id IS NULL THEN 'Undecodable message' ELSE {sql.RULE_MESSAGE} END AS error_message
    FROM {sql.ORDER_LOG} LEFT JOIN {sql.AVRO_ORDERS} USING ({sql.POSITION}, msg_time))"""


def process_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the processor on the order log and return the processed orders."""
    workspace = Workspace.scratch(spark)
    processor.run_processor(
        stream_table(spark, data_dir, "order_log"),
        *_read_pricing_tables(spark, data_dir),
        workspace,
    )
    return processor.processed_log(workspace).read().select(*POSITION, *PROCESSED_ORDER)


# Excludes `processed_at`, which is a wall-clock timestamp.
PROCESSED_ORDERS_UNSTAMPED_SQL = f"""
SELECT {sql.POSITION}, {sql.ORDER_FIELDS}, {sql.PRICE_FIELDS}, 'processor-v1' AS processor_version
FROM {sql.enriched(sql.AVRO_ORDERS)}"""


def dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the topic, partition, offset and error of each failed order message to the DLQ."""
    workspace = Workspace.scratch(spark)
    await_all(
        processor.start_dead_letters(
            stream_table(spark, data_dir, "order_log"), workspace
        )
    )
    return processor.read_dead_letters(workspace).select(*DEAD_LETTER)


# Excludes `failed_at`, which is a wall-clock timestamp.
DEAD_LETTERS_UNSTAMPED_SQL = f"""
SELECT topic AS original_topic, partition_id AS original_partition, msg_offset AS original_offset,
       nullif(try(decode(msg_key)), '') AS original_key, 'PersistentError' AS error_type, error_message
FROM {_FAILURES} WHERE error_message IS NOT NULL"""


def outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the order stream's total deliveries and its distinct messages by outcome."""
    workspace = Workspace.scratch(spark)
    await_all(
        processor.start_outcome_counters(
            stream_table(spark, data_dir, "order_log"), workspace
        )
    )
    return processor.outcome_counts(workspace)


OUTCOME_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM order_log) AS deliveries, count(*) AS messages,
       count(*) - count(error_message) AS processed, count(error_message) AS dlq,
       count(*) FILTER (error_message = 'Undecodable message') AS undecodable,
       count(*) FILTER (starts_with(error_message, 'Invalid amount')) AS invalid_amount,
       count(*) FILTER (error_message = 'Missing item field') AS missing_item
FROM {_FAILURES}"""


def dedup_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redeliveries in the processed stream, returning keys as hex and values as SHA-256 digests."""
    workspace = Workspace.scratch(spark)
    await_all(
        deliveries.start_deduplication(
            stream_table(spark, data_dir, "processed_log"), workspace
        )
    )
    log = deliveries.deduplicated_log(workspace).read()
    return log.select(
        *ENVELOPE,
        to_hex("msg_key").alias("key_hex"),
        F.sha2("msg_value", 256).alias("value_sha256"),
    )


DEDUP_REDELIVERIES_SQL = f"""
SELECT {sql.POSITION}, msg_time, lower(hex(msg_key)) AS key_hex, sha256(msg_value) AS value_sha256
FROM {sql.PROCESSED_LOG}"""


def replay_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess the original message for each DLQ record and report which orders were recovered."""
    workspace = Workspace.scratch(spark)
    dlq_df = read_table(spark, data_dir, "dead_letter_log")
    order_log = read_table(spark, data_dir, "order_log")
    replay.replay_dead_letters(
        dlq_df, order_log, *_read_pricing_tables(spark, data_dir), workspace
    )
    return (
        written_records(replay.recovered_log(workspace).read(), PROCESSED_ORDER)
        .withColumn("outcome", F.lit("recovered"))
        .unionByName(
            replay.unrecovered_table(workspace).read(), allowMissingColumns=True
        )
        .withColumnsRenamed(dict(zip(POSITION, ORIGINAL_POSITION)))
        .select(
            *ORIGINAL_POSITION,
            "letters",
            "outcome",
            "order_id",
            "user_id",
            "customer_tier",
            NET,
        )
    )


REPLAY_DEAD_LETTERS_SQL = f"""
WITH wanted AS (
    SELECT original_topic AS topic, original_partition AS partition_id, original_offset AS msg_offset,
           count(*) AS letters
    FROM {sql.DEAD_LETTERS} GROUP BY original_topic, original_partition, original_offset),
decoded AS {sql.AVRO_ORDERS}
SELECT topic AS original_topic, partition_id AS original_partition, msg_offset AS original_offset, letters,
       CASE WHEN m.msg_time IS NULL THEN 'expired' WHEN d.order_id IS NULL THEN 'undecodable'
            WHEN r.order_id IS NULL THEN 'invalid' ELSE 'recovered' END AS outcome,
       r.order_id, r.user_id, r.customer_tier, r.amount_after_discount
FROM wanted
LEFT JOIN {sql.ORDER_LOG} m USING ({sql.POSITION})
LEFT JOIN decoded d USING ({sql.POSITION})
LEFT JOIN {sql.enriched("decoded")} r USING ({sql.POSITION})"""


def stream_attach_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the DLQ stream with the order stream to attach the original payload to each DLQ record."""
    workspace = Workspace.scratch(spark)
    dlq_df = stream_table(spark, data_dir, "dead_letter_log")
    orders = stream_table(spark, data_dir, "order_log")
    await_all(payloads.start_payload_join(dlq_df, orders, workspace))
    return payloads.read_dead_letters_with_payload(workspace).select(
        *POSITION,
        *ORIGINAL_POSITION,
        "error_message",
        to_hex("payload").alias("payload_hex"),
        (F.unix_millis("msg_time") - F.unix_millis("order_msg_time")).alias("delay_ms"),
    )


STREAM_ATTACH_PAYLOADS_SQL = f"""
SELECT l.topic, l.partition_id, l.msg_offset, original_topic, original_partition, original_offset, error_message,
       lower(hex(msg_value)) AS payload_hex, epoch_ms(l.msg_time) - epoch_ms(m.msg_time) AS delay_ms
FROM {sql.DEAD_LETTERS} l JOIN {sql.ORDER_LOG} m
  ON m.topic = original_topic AND m.partition_id = original_partition AND m.msg_offset = original_offset
WHERE abs(epoch_us(l.msg_time) - epoch_us(m.msg_time)) <= 86400000000"""


def stream_reject_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each hour in which at least 25% of a channel's requests were invalid."""
    workspace = Workspace.scratch(spark)
    await_all(
        windows.start_reject_rate_alerts(
            stream_table(spark, data_dir, "order_requests"), workspace
        )
    )
    return windows.read_reject_rate_alerts(workspace)


STREAM_REJECT_RATE_ALERTS_SQL = f"""
SELECT *, rejected / orders AS reject_rate
FROM (SELECT coalesce(source, 'UNKNOWN') AS source, date_trunc('hour', received_at) AS hour_start,
             count(*) AS orders, count(*) FILTER (NOT {sql.IS_VALID}) AS rejected
      FROM {sql.REQUESTS} GROUP BY ALL)
WHERE orders >= 5 AND 4 * rejected >= orders
  AND hour_start + INTERVAL 1 HOUR <= (SELECT max(received_at) FROM {sql.REQUESTS})"""


def orders_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the processor and all six downstream analytics jobs, then return row counts and totals per output."""
    workspace = Workspace.scratch(spark)
    apps.run_end_to_end(
        stream_table(spark, data_dir, "order_log"),
        *_read_pricing_tables(spark, data_dir),
        workspace,
    )
    return apps.output_totals(workspace)


ORDERS_END_TO_END_SQL = f"""
WITH processed AS {sql.with_net(sql.enriched(sql.AVRO_ORDERS))}
SELECT 'processed-orders' AS output_topic, count(*) AS records, coalesce(sum(net), 0)::DOUBLE AS total FROM processed
UNION ALL SELECT 'orders-dlq', count(*) - (SELECT count(*) FROM processed), NULL FROM {sql.ORDER_LOG}
UNION ALL SELECT 'order-alerts', count(*), coalesce(sum(total), 0) FROM {sql.threshold_crossings("processed")}
UNION ALL SELECT 'order-counts', count(*), coalesce(sum(order_count), 0) FROM {sql.closed_user_windows("processed")}
UNION ALL SELECT 'order-revenue', count(*), coalesce(sum({sql.money("total_revenue")}), 0)
          FROM {sql.closed_user_windows("processed")}
UNION ALL SELECT 'user-lifetime-stats', count(*), coalesce(sum({sql.money("lifetime_spend")}), 0)
          FROM {sql.statistics("processed")}
UNION ALL SELECT 'category-revenue', count(*), coalesce(sum({sql.money("revenue")}), 0)
          FROM {sql.category_windows("processed")}
UNION ALL SELECT 'high-value-orders', count(*), coalesce(sum(net), 0) FROM processed WHERE net > 5"""


def _read_pricing_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "user_profiles"), read_table(
        spark, data_dir, "tier_discounts"
    )
