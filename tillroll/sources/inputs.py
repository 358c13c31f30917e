"""Batch and streaming readers that apply the declared input schemas."""

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillroll.schemas import INPUT_TABLES, MESSAGE, Schema, to_ddl
from tillroll.sources import kafka
from tillroll.sources.files import HadoopFileSystem
from tillroll.sources.tables import current_parts, find_parts

# Micro-batch size limits for file and Kafka sources. Each defaults to its per-core value times the cluster's cores.
BATCH_BYTES_SETTING = "spark.tillroll.batchBytes"
_BYTES_PER_CORE = 256 << 20
BATCH_OFFSETS_SETTING = "spark.tillroll.batchOffsets"
_OFFSETS_PER_CORE = 2_000_000

_validated_tables: set[str] = set()


def stored_columns(spark: SparkSession, location: str) -> list[str] | None:
    """Return the column names at `location`, or None if it has no files yet."""
    if location.startswith(kafka.SCHEME):
        return list(MESSAGE)
    try:
        return spark.read.parquet(location).columns
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return None


def read_location(spark: SparkSession, location: str, schema: Schema) -> DataFrame:
    """Batch-read a Parquet file or directory, a job's output table, or a Kafka topic."""
    _require_columns(spark, location, schema)
    if location.startswith(kafka.SCHEME):
        return kafka.read_topic(spark.read, spark, location)
    fs = HadoopFileSystem(spark, location)
    parts = current_parts(
        find_parts(fs, location) or find_parts(fs, f"{location}/day=*")
    )
    return (
        spark.read.schema(to_ddl(schema))
        .parquet(*([part.path for part in parts] or [location]))
        .select(*schema)
    )


def stream_location(
    spark: SparkSession, location: str, schema: Schema, max_files: int | None = None
) -> DataFrame:
    """Stream a Parquet file, an append-only directory or a Kafka topic from the beginning.

    Files are processed in write order. Micro-batches are limited by `max_files` if set, otherwise by size.
    """
    _require_columns(spark, location, schema)
    return _read_parquet_stream(spark, location, schema, max_files)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table `name` from `<data_dir>/<name>.parquet`."""
    schema = INPUT_TABLES[name]
    return (
        spark.read.schema(to_ddl(schema))
        .parquet(_validate_input_table(spark, data_dir, name))
        .selectExpr(*schema)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return _read_parquet_stream(
        spark, _validate_input_table(spark, data_dir, name), INPUT_TABLES[name], None
    )


def _read_parquet_stream(
    spark: SparkSession, location: str, schema: Schema, max_files: int | None
) -> DataFrame:
    def get_limit(config_key: str, default_per_core: int) -> str:
        return spark.conf.get(
            config_key, str(default_per_core * spark.sparkContext.defaultParallelism)
        )

    if location.startswith(kafka.SCHEME):
        reader = spark.readStream.option(
            "maxOffsetsPerTrigger", get_limit(BATCH_OFFSETS_SETTING, _OFFSETS_PER_CORE)
        )
        return kafka.read_topic(reader, spark, location)
    if HadoopFileSystem(spark, location).is_file(location):
        # The streaming file source accepts a directory or glob pattern, but not a single file path.
        parent_dir, filename = posixpath.split(location)
        location = posixpath.join(parent_dir, f"{{{filename}}}")
    reader = spark.readStream.schema(to_ddl(schema)).option("recursiveFileLookup", True)
    if max_files is None:
        return reader.option(
            "maxBytesPerTrigger", get_limit(BATCH_BYTES_SETTING, _BYTES_PER_CORE)
        ).parquet(location)
    return reader.option("maxFilesPerTrigger", max_files).parquet(location)


def _validate_input_table(spark: SparkSession, data_dir: str, name: str) -> str:
    location = f"{data_dir}/{name}.parquet"
    if location not in _validated_tables:
        _require_columns(spark, location, INPUT_TABLES[name])
        _validated_tables.add(location)
    return location


def _require_columns(spark: SparkSession, location: str, schema: Schema) -> None:
    """Raise ValueError for missing columns, which Spark would silently read as nulls with an explicit schema."""
    actual_columns = {
        name.lower() for name in stored_columns(spark, location) or schema
    }
    if missing := [name for name in schema if name not in actual_columns]:
        raise ValueError(f"{location} lacks the columns {', '.join(missing)}")
