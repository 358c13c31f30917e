"""Health monitoring for the logs and their consumer groups."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs import housekeeping
from tillroll.operators import lag, log_health, sketches
from tillroll.operators.logs import offset_bounds, union_logs
from tillroll.plans import live
from tillroll.plans import sql_parts as sql
from tillroll.sources.inputs import read_table, stream_table
from tillroll.sources.workspace import Workspace
from tillroll.streaming import apps, processor, windows
from tillroll.streaming.watch import REPORT_ENTRY_SCHEMA, HealthMonitor

_LIVE_LOGS = ("order_log", "processed_log", "dead_letter_log")

_LATEST_COMMITS = """(
    SELECT group_id, topic, partition_id, greatest(committed_offset, 0) AS committed FROM offset_commits
    QUALIFY row_number() OVER (
        PARTITION BY group_id, topic, partition_id ORDER BY committed_at DESC, committed_offset DESC) = 1)"""


def health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lag and status per monitored consumer group, DLQ depth, and the top five users in the lifetime stats."""
    tables = _read(
        spark, data_dir, "consumer_groups", "partition_bounds", "offset_commits"
    )
    return log_health.health_report(
        *tables, live.stream_user_lifetime_stats(spark, data_dir)
    )


HEALTH_REPORT_SQL = f"""
WITH bounds AS (FROM partition_bounds QUALIFY polled_at = max(polled_at) OVER (PARTITION BY topic, partition_id))
SELECT 'lag' AS section, (row_number() OVER (ORDER BY group_id, topic))::INT AS entry_no, group_id, topic,
       sum(high_offset - coalesce(committed, 0))::BIGINT AS messages, {sql.lag_status("messages")} AS status
FROM consumer_groups LEFT JOIN bounds USING (topic) LEFT JOIN {_LATEST_COMMITS} USING (group_id, topic, partition_id)
GROUP BY group_id, topic
UNION ALL BY NAME
SELECT 'dlq' AS section, 1 AS entry_no, 'orders-dlq' AS topic,
       coalesce(sum(high_offset - low_offset), 0)::BIGINT AS messages
FROM bounds WHERE bounds.topic = 'orders-dlq'
UNION ALL BY NAME
SELECT 'top_users' AS section, place AS entry_no, * EXCLUDE (place)
FROM {sql.top_five(sql.statistics(sql.LIVE_ORDERS))}"""


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each monitored consumer group's lag from its latest commits and the log end offsets."""
    groups, commits = _read(spark, data_dir, "consumer_groups", "offset_commits")
    bounds = offset_bounds(union_logs(_read(spark, data_dir, *_LIVE_LOGS)))
    lag_df = lag.current_lag(groups, bounds, commits).fillna(0, ["total_lag"])
    return lag_df.withColumn("status", lag.lag_status("total_lag"))


CONSUMER_LAG_SQL = f"""
SELECT group_id, topic, coalesce(sum(high - coalesce(committed, 0)), 0)::BIGINT AS total_lag,
       max(high - coalesce(committed, 0)) AS worst_lag, count(high) AS partition_count,
       {sql.lag_status("total_lag")} AS status
FROM consumer_groups
LEFT JOIN (SELECT topic, partition_id, max(msg_offset) + 1 AS high FROM {sql.positions(*_LIVE_LOGS)} GROUP BY ALL)
    USING (topic)
LEFT JOIN {_LATEST_COMMITS} USING (group_id, topic, partition_id)
GROUP BY group_id, topic"""


def lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each monitored consumer group's lag and status as of every poll."""
    return lag.lag_history(
        *_read(spark, data_dir, "consumer_groups", "partition_bounds", "offset_commits")
    )


LAG_HISTORY_SQL = f"""
SELECT p.group_id, p.topic, polled_at, count(*) AS partition_count,
       sum(high_offset - greatest(committed, 0))::BIGINT AS total_lag, {sql.lag_status("total_lag")} AS status,
       sum(CASE WHEN committed >= 0 THEN greatest(low_offset - committed, 0) ELSE 0 END)::BIGINT AS expired_unread
FROM (FROM consumer_groups JOIN {sql.POLLS} USING (topic)) p
ASOF LEFT JOIN (SELECT * EXCLUDE (committed_offset), max(committed_offset) AS committed
                FROM {sql.COMMITS} GROUP BY ALL) c
  ON p.group_id = c.group_id AND p.topic = c.topic AND p.partition_id = c.partition_id AND polled_at >= committed_at
GROUP BY p.group_id, p.topic, polled_at"""


def lag_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of unhealthy lag per consumer group, with their peak lag and recovery time."""
    return lag.lag_incidents(lag_history(spark, data_dir))


LAG_INCIDENTS_SQL = f"""
WITH polls AS (
    SELECT *, count(*) FILTER (total_lag < 100) OVER timeline AS healthy_before,
           lead(polled_at) OVER timeline AS next_at
    FROM ({LAG_HISTORY_SQL}) WINDOW timeline AS (PARTITION BY group_id, topic ORDER BY polled_at))
SELECT group_id, topic, min(polled_at) AS started_at, last(next_at ORDER BY polled_at) AS recovered_at,
       count(*) AS polls, max(total_lag) AS peak_lag, first(polled_at ORDER BY total_lag DESC, polled_at) AS peak_at,
       {sql.lag_status("peak_lag")} AS worst_status
FROM polls WHERE total_lag >= 100 GROUP BY group_id, topic, healthy_before"""


def lag_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each monitored consumer group's lag trend over the last hour and estimate its catch-up time."""
    return lag.lag_outlook(
        *_read(spark, data_dir, "consumer_groups", "partition_bounds", "offset_commits")
    )


LAG_OUTLOOK_SQL = f"""
WITH moments AS (
    SELECT unnest([date_trunc('millisecond', max(polled_at)) - INTERVAL 1 HOUR, 'infinity'::TIMESTAMP]) AS moment
    FROM {sql.POLLS}),
ends AS (
    SELECT moment, topic, partition_id, max_by(high_offset, polled_at) AS high
    FROM moments JOIN {sql.POLLS} ON polled_at <= moment GROUP BY ALL),
reads AS (
    SELECT moment, group_id, topic, partition_id, max_by(committed_offset, (committed_at, committed_offset)) AS read
    FROM moments JOIN {sql.COMMITS} ON committed_at <= moment GROUP BY ALL),
lags AS (
    SELECT group_id, topic, (sum(high - greatest(read, 0)) FILTER (isinf(moment)))::BIGINT AS total_lag,
           (sum(high - greatest(read, 0)) FILTER (isfinite(moment)))::BIGINT AS lag_before
    FROM consumer_groups JOIN ends USING (topic) LEFT JOIN reads USING (moment, group_id, topic, partition_id)
    GROUP BY ALL)
SELECT *, {sql.lag_status("total_lag")} AS status,
       CASE WHEN total_lag <= 0 THEN 0
            WHEN lag_before > total_lag THEN ceil(total_lag / (lag_before - total_lag) * 3600000)::BIGINT
       END AS catch_up_ms
FROM consumer_groups LEFT JOIN lags USING (group_id, topic)"""


def commit_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute produce-to-commit latency per monitored consumer group, by the hour messages were produced."""
    groups, commits, *logs = _read(
        spark,
        data_dir,
        "consumer_groups",
        "offset_commits",
        "order_log",
        "processed_log",
    )
    return lag.commit_latency(groups, commits, logs)


COMMIT_LATENCY_SQL = f"""
WITH messages AS (
    SELECT {sql.POSITION}, min(msg_time) AS msg_time
    FROM (FROM {sql.ORDER_LOG} UNION ALL FROM {sql.PROCESSED_LOG}) GROUP BY ALL),
waits AS (
    SELECT g.group_id, g.topic, msg_time, epoch_ms(min(committed_at)) - epoch_ms(msg_time) AS wait_ms
    FROM messages m JOIN consumer_groups g ON g.topic = m.topic
    LEFT JOIN {sql.COMMITS} c ON c.group_id = g.group_id AND c.topic = m.topic AND c.partition_id = m.partition_id
                             AND committed_offset > msg_offset
    GROUP BY g.group_id, g.topic, m.partition_id, msg_offset, msg_time)
SELECT group_id, topic, date_trunc('hour', msg_time) AS hour_start, count(*) AS messages,
       count(*) - count(wait_ms) AS pending, avg(wait_ms) AS avg_wait_ms, max(wait_ms) AS max_wait_ms
FROM waits GROUP BY ALL"""


def commit_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consumer group offset rewinds and count the messages reprocessed after each one."""
    commits, *logs = _read(spark, data_dir, "offset_commits", *_LIVE_LOGS)
    return lag.commit_rewinds(commits, logs)


COMMIT_REWINDS_SQL = f"""
WITH rewinds AS (
    SELECT group_id, topic, partition_id, committed_at AS rewound_at,
           lag(committed_offset) OVER (
               PARTITION BY group_id, topic, partition_id ORDER BY committed_at, committed_offset) AS from_offset,
           committed_offset AS to_offset
    FROM {sql.COMMITS} WHERE committed_offset >= 0 QUALIFY to_offset < from_offset)
SELECT r.*, count(msg_offset) AS messages_reread
FROM rewinds r LEFT JOIN {sql.positions(*_LIVE_LOGS)} m
  ON m.topic = r.topic AND m.partition_id = r.partition_id AND msg_offset >= to_offset AND msg_offset < from_offset
GROUP BY ALL"""


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges missing from both the live logs and the archive."""
    return log_health.offset_gaps(_read(spark, data_dir, "order_history", *_LIVE_LOGS))


OFFSET_GAPS_SQL = f"""
SELECT topic, partition_id,
       lag(msg_offset) OVER (PARTITION BY topic, partition_id ORDER BY msg_offset) + 1 AS first_missing,
       msg_offset - 1 AS last_missing, last_missing - first_missing + 1 AS missing
FROM {sql.positions("order_history", *_LIVE_LOGS)} QUALIFY missing > 0"""


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure partition skew in the order log, which is keyed by user."""
    return log_health.partition_skew(read_table(spark, data_dir, "order_log"))


PARTITION_SKEW_SQL = f"""
WITH keys AS (
    SELECT topic, partition_id, key, count(*) AS n, count(*) OVER (PARTITION BY topic, key) AS partitions
    FROM (SELECT *, nullif(lower(hex(msg_key)), '') AS key FROM {sql.ORDER_LOG}) GROUP BY topic, partition_id, key)
SELECT topic, partition_id, sum(n)::BIGINT AS messages, sum(n) / avg(sum(n)) OVER (PARTITION BY topic) AS load_ratio,
       coalesce(sum(n) FILTER (key IS NULL), 0)::BIGINT AS keyless, count(key) AS distinct_keys,
       count(key) FILTER (partitions > 1) AS stray_keys,
       first(key ORDER BY n DESC, key) FILTER (key IS NOT NULL) AS top_key_hex,
       coalesce(max(n) FILTER (key IS NOT NULL), 0) AS top_key_messages
FROM keys GROUP BY topic, partition_id"""


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys with at least 1% of order log deliveries, using a sketch instead of per-user counts."""
    return sketches.hot_keys(read_table(spark, data_dir, "order_log"))


APPROX_HOT_KEYS_SQL = """
SELECT lower(hex(msg_key)) AS key_hex, count(*) AS estimated_deliveries, (sum(count(*)) OVER ())::BIGINT AS deliveries
FROM order_log WHERE octet_length(msg_key) > 0 GROUP BY msg_key QUALIFY 100 * estimated_deliveries >= deliveries"""


def dlq_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute DLQ depth as the offset span within the seven-day retention period."""
    return log_health.retained_depth(read_table(spark, data_dir, "dead_letter_log"))


_IS_RETAINED = "msg_time >= max(msg_time) OVER () - INTERVAL 7 DAYS"

DLQ_DEPTH_SQL = f"""
SELECT *, (sum(depth) OVER (PARTITION BY topic))::BIGINT AS total_depth
FROM (SELECT topic, partition_id, coalesce(max(kept) + 1 - min(kept), 0) AS depth, count(kept) AS retained_messages
      FROM (SELECT *, CASE WHEN {_IS_RETAINED} THEN msg_offset END AS kept FROM {sql.DEAD_LETTERS}) GROUP BY ALL)"""


def enforce_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the DLQ, dropping records more than seven days older than its latest record."""
    dlq_df = read_table(spark, data_dir, "dead_letter_log")
    return housekeeping.enforce_retention(dlq_df, Workspace.scratch(spark)).read()


ENFORCE_RETENTION_SQL = f"SELECT * FROM {sql.DEAD_LETTERS} QUALIFY {_IS_RETAINED}"


def live_lag_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the processor and the streaming app, reporting their lag every ten seconds from startup to completion."""
    workspace = Workspace.scratch(spark)
    orders = stream_table(spark, data_dir, "order_log")
    processed = stream_table(spark, data_dir, "processed_log")
    job_sources = {processor.JOB: "orders", apps.STREAM_APP: "processed"}
    monitor = HealthMonitor(
        workspace, {"orders": orders, "processed": processed}, job_sources
    )
    monitor_queries = monitor.catch_up()
    monitor.poll()
    query = processor.start_processor(
        orders, *_read(spark, data_dir, "user_profiles", "tier_discounts"), workspace
    )
    monitor.run([*monitor_queries, query, apps.start_stream_app(processed, workspace)])
    reports = monitor.reports.read()
    lags = reports.filter("section = 'lag'").selectExpr(
        "poll_no", "polled_at", "job", "messages as lag", "status"
    )
    return lags.join(
        reports.filter("section = 'dlq'").selectExpr(
            "poll_no", "messages as dead_letter_depth"
        ),
        "poll_no",
    )


def monitor_running_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report end-to-end pipeline health before the two per-user window jobs start and after they catch up."""
    workspace = Workspace.scratch(spark)
    orders = stream_table(spark, data_dir, "order_log")
    monitor = apps.create_health_monitor(
        orders, apps.read_processed_stream(workspace), workspace
    )
    pricing_tables = _read(spark, data_dir, "user_profiles", "tier_discounts")
    monitor.run(
        [
            *monitor.catch_up(),
            processor.start_processor(orders, *pricing_tables, workspace),
        ]
    )
    other_jobs = [job for job in apps.ANALYTIC_JOBS if job not in windows.USER_WINDOWS]
    lagging_poll_no = monitor.run(
        [*monitor.catch_up(), *apps.start_analytics(workspace, other_jobs)]
    )
    final_poll_no = monitor.run(apps.start_analytics(workspace, windows.USER_WINDOWS))
    reports = monitor.reports.read().filter(
        f"poll_no in ({lagging_poll_no}, {final_poll_no})"
    )
    return reports.selectExpr(
        f"if(poll_no = {lagging_poll_no}, 1, 2) as report_no", *REPORT_ENTRY_SCHEMA
    )


def _read(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]
