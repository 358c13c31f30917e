"""Read and write Kafka topics, addressed as kafka://host:port[,host:port]/topic.

Requires the Spark Kafka connector on the classpath.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

SCHEME = "kafka://"

# Kafka producer config: acks from all in-sync replicas, idempotent retries and compressed batches.
PRODUCER_SETTINGS = {
    "acks": "all",
    "enable.idempotence": "true",
    "retries": "10",
    "retry.backoff.ms": "200",
    "compression.type": "snappy",
    "linger.ms": "5",
}


def parse_address(address: str) -> tuple[str, str]:
    """Parse a Kafka address into its brokers and topic."""
    brokers, _, topic = address.removeprefix(SCHEME).partition("/")
    if not (address.startswith(SCHEME) and brokers and topic):
        raise ValueError(f"expected {SCHEME}brokers/topic, got {address!r}")
    return brokers, topic


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the message schema shared by all logs."""
    return records.select(
        "topic",
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_time"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert a micro-batch to key/value records, partitioned so one task sends a key's messages in timestamp order."""
    partition_key = F.coalesce(
        F.nullif(F.col("msg_key"), F.lit(b"")), F.col("msg_value")
    )
    sorted_df = messages.repartition(partition_key).sortWithinPartitions("msg_time")
    return sorted_df.select(
        F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
    )


def read_topic(
    reader: DataFrameReader | DataStreamReader, spark: SparkSession, address: str
) -> DataFrame:
    """Read a topic from the earliest offsets, using all cores even if it has few partitions."""
    brokers, topic = parse_address(address)
    options = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "startingOffsets": "earliest",
    }
    options["minPartitions"] = str(spark.sparkContext.defaultParallelism)
    return from_kafka_records(reader.format("kafka").options(**options).load())


def sink_options(
    address: str, overrides: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Build the Kafka sink options for a topic, applying `overrides` on top of PRODUCER_SETTINGS."""
    brokers, topic = parse_address(address)
    producer_config = (
        PRODUCER_SETTINGS | dict(overrides or {}) | {"bootstrap.servers": brokers}
    )
    return {f"kafka.{name}": value for name, value in producer_config.items()} | {
        "topic": topic
    }


def send(records: DataFrame, options: Mapping[str, str]) -> None:
    records.write.format("kafka").options(**options).save()
