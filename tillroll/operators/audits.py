"""Data quality reports on the processor's output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import avro
from tillroll.functions.columns import evaluate_once
from tillroll.functions.json_values import validate_fields, json_type, parse_fields
from tillroll.functions.money import is_finite, sum_pounds_or_zero
from tillroll.functions.text import key_text, coalesce_unknown, decode_utf8
from tillroll.functions.times import iso_seconds, utc_day, utc_hour
from tillroll.operators.joins import join_aggregates
from tillroll.operators.logs import deduplicate_messages
from tillroll.operators.messages import decode_avro
from tillroll.operators.sequences import Running, running
from tillroll.operators.spend import filter_paid_orders
from tillroll.operators.validation import INVALID_AMOUNT, MISSING_ITEM
from tillroll.schemas import (
    DECLARED_ORDER,
    NET,
    ORDER,
    ORIGINAL_POSITION,
    POSITION,
    PROCESSED_ORDER,
    TIME_ORDER,
)
from tillroll.session import materialize, written_out


def reprocessed_orders(orders: DataFrame) -> DataFrame:
    """Return messages that duplicate all seven order fields of an earlier message at a different position.

    Hash fingerprints filter out unique orders first, so only the few remaining ones are sorted and compared in full.
    """
    messages = deduplicate_messages(
        orders,
        "msg_time",
        *ORDER,
        F.when(is_finite(NET), F.col(NET)).alias("overstated"),
    )
    hashed = written_out(messages.withColumn("fingerprint", F.xxhash64(*ORDER)))
    duplicate_hashes = written_out(
        hashed.groupBy("fingerprint")
        .count()
        .filter(F.col("count") > 1)
        .select("fingerprint")
    )
    candidates = materialize(hashed.join(duplicate_hashes, "fingerprint", "left_semi"))
    ranked = running(
        candidates,
        ORDER,
        TIME_ORDER,
        copy_no=Running.count(),
        first=Running.min(F.struct(*TIME_ORDER)),
    )
    return ranked.filter(F.col("copy_no") > 1).select(
        *POSITION,
        "order_id",
        "user_id",
        "copy_no",
        F.col("first.partition_id").alias("first_partition_id"),
        F.col("first.msg_offset").alias("first_offset"),
        (F.unix_millis("msg_time") - F.unix_millis("first.msg_time")).alias("delay_ms"),
        "overstated",
    )


def dead_letter_causes(dead_letters: DataFrame) -> DataFrame:
    """Count dead letters, and the messages and users affected, per day, source topic and cause."""
    error = F.col("error_message")
    cause = (
        F.when(error.startswith(INVALID_AMOUNT), "invalid_amount")
        .when(error == MISSING_ITEM, "missing_item")
        .otherwise("other")
    )
    group_keys = ["failure_day", "original_topic", "cause"]
    classified = deduplicate_messages(
        dead_letters,
        utc_day("msg_time").alias("failure_day"),
        *ORIGINAL_POSITION,
        "original_key",
        error,
    )
    classified = classified.withColumn("cause", cause)
    affected_counts = classified.groupBy(*group_keys).agg(
        F.count_distinct("original_partition", "original_offset").alias(
            "failed_messages"
        ),
        F.count_distinct("original_key").alias("users"),
    )
    error_stats = (
        classified.groupBy(*group_keys, error)
        .count()
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("letters"),
            F.min_by(error, F.struct(-F.col("count"), error)).alias("top_message"),
        )
    )
    day_share = F.col("letters") / F.sum("letters").over(
        Window.partitionBy("failure_day", "original_topic")
    )
    return error_stats.join(affected_counts, group_keys).select(
        *group_keys,
        "letters",
        "failed_messages",
        "users",
        day_share.alias("day_share"),
        "top_message",
    )


def profile_json_fields(messages: DataFrame) -> DataFrame:
    """Report the message count and first and last seen times for each top-level JSON field and type."""
    text = F.col("text")
    objects = (
        deduplicate_messages(messages, "msg_time", "msg_value")
        .select("msg_time", decode_utf8("msg_value").alias("text"))
        .withColumn("parsed", evaluate_once(parse_fields(text)))
        .select(
            "msg_time",
            evaluate_once(validate_fields(text, F.col("parsed"))).alias("fields"),
        )
        .selectExpr("*", "map_keys(fields) as names")
        .selectExpr("*", "size(array_distinct(names)) < size(names) as repeats")
    )
    fields = objects.select(
        "*", F.posexplode("fields").alias("place", "marked_name", "value")
    ).filter(
        "not repeats or not array_contains(slice(names, place + 2, size(names)), marked_name)"
    )
    field_name = F.col("field_name")
    field_status = (
        F.when(field_name.isin(*DECLARED_ORDER), "declared")
        .when(field_name.isin(*PROCESSED_ORDER), "undeclared")
        .otherwise("unknown")
    )
    return (
        fields.withColumn("field_name", F.expr("substring(marked_name, 2)"))
        .groupBy(field_name, json_type("value").alias("json_type"))
        .agg(
            field_status.alias("standing"),
            F.count("*").alias("messages"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
    )


def schema_usage(messages: DataFrame) -> DataFrame:
    """Count messages, decodable messages and distinct keys per day and schema id in the frame header."""
    framed = decode_avro(messages.filter(avro.schema_id("msg_value").isNotNull()))
    group_cols = [
        utc_day("msg_time").alias("sent_day"),
        avro.schema_id("msg_value").alias("schema_id"),
    ]
    return (
        deduplicate_messages(
            framed, *group_cols, "is_decoded", key_text("msg_key").alias("sender")
        )
        .groupBy("sent_day", "schema_id")
        .agg(
            F.col("schema_id").isin(*avro.WRITER_SCHEMAS).alias("is_known"),
            F.count("*").alias("messages"),
            F.count_if("is_decoded").alias("decoded"),
            F.count_distinct("sender").alias("senders"),
        )
    )


def key_mismatches(orders: DataFrame) -> DataFrame:
    """Summarize paid orders whose message key does not match their `user_id`, per day and `problem`."""
    key = key_text("msg_key")
    problem = (
        F.when(F.coalesce(F.length("msg_key"), F.lit(0)) == 0, "no_key")
        .when(key.isNull(), "not_text")
        .otherwise("other_user")
    )
    mismatched = filter_paid_orders(orders).filter(~key.eqNullSafe(F.col("user_id")))
    return (
        deduplicate_messages(
            mismatched,
            utc_day("msg_time").alias("order_day"),
            problem.alias("problem"),
            "user_id",
            "cents",
        )
        .groupBy("order_day", "problem")
        .agg(
            F.count("*").alias("orders"),
            F.count_distinct("user_id").alias("users"),
            sum_pounds_or_zero("cents").alias("revenue"),
        )
    )


def processing_latency(
    orders: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute exact nearest-rank percentiles of creation-to-processing latency in seconds, per hour and source.

    Percentiles come from a cumulative histogram, so no task has to hold all the latencies of a busy hour.
    """
    group_keys = ["hour_start", "source"]
    latency, count = F.col("latency"), F.col("count")
    latencies = deduplicate_messages(
        orders,
        utc_hour("msg_time").alias("hour_start"),
        coalesce_unknown("source").alias("source"),
        (iso_seconds("processed_at") - iso_seconds("created_at")).alias("latency"),
    )
    histogram = materialize(latencies.groupBy(*group_keys, latency).count())
    measured = F.when(latency.isNotNull(), count).otherwise(0)
    sizes = histogram.groupBy(*group_keys).agg(F.sum(measured).alias("size"))
    cumulative = join_aggregates(
        running(histogram, group_keys, ["latency"], reached=Running.sum(measured)),
        sizes,
        group_keys,
    )
    return cumulative.groupBy(*group_keys).agg(
        F.sum(measured).alias("measured"),
        F.sum(count - measured).alias("unmeasured"),
        *(
            F.min(
                F.when(F.col("reached") * 100 >= F.col("size") * percentile, latency)
            ).alias(f"p{percentile}_seconds")
            for percentile in percentiles
        ),
        F.max(latency).alias("max_seconds"),
    )
