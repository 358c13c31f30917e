"""Spark utilities for the corpus operators: model broadcasts, size-based join hints and partition sizing."""

import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import Broadcast, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import session
from tillroll.sources.files import HadoopFileSystem

BROADCAST_ROWS_CONF_KEY = "spark.tillroll.broadcastRows"
_DEFAULT_MAX_BROADCAST_ROWS = 1_000_000
_PARTITIONS_PER_LONG_TASK = 8


class _Pickled:
    def __init__(self, data: bytes):
        self.data = data

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.data,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a fixed-size model with its classes. Each Python worker loads it once and caches it across tasks."""
    return spark.sparkContext.broadcast(_Pickled(cloudpickle.dumps(model)))


def build_and_broadcast_model(
    spark: SparkSession, build_model: Callable[[], object]
) -> Broadcast:
    """Like `broadcast_model`, but build the model on an executor.

    Use this for models that need much more memory to build than to broadcast.
    """

    def build_on_executor(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"model": [cloudpickle.dumps(build_model())]})

    ((data,),) = (
        spark.range(1, numPartitions=1)
        .mapInArrow(build_on_executor, "model binary")
        .collect()
    )
    return spark.sparkContext.broadcast(_Pickled(bytes(data)))


def broadcast_if_small(rows: DataFrame, count: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it is within the row threshold (one million by default).

    Larger inputs use a shuffle join. `count` is a known upper bound on the row count or, for rows that contain arrays,
    on the total number of elements.
    """
    max_rows = int(
        rows.sparkSession.conf.get(
            BROADCAST_ROWS_CONF_KEY, str(_DEFAULT_MAX_BROADCAST_ROWS)
        )
    )
    return (
        F.broadcast(rows)
        if (rows.count() if count is None else count) <= max_rows
        else rows
    )


def written_out(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the shared scratch directory, then release the disk and memory used to compute them."""
    materialized = session.written_out(rows)
    trigger_jvm_cleanup(rows.sparkSession)
    return materialized


@contextmanager
def written_out_briefly(rows: DataFrame, **options: str) -> Iterator[DataFrame]:
    """Materialize `rows` in a temporary subdirectory of the shared scratch directory, and delete it on exit."""
    spark = rows.sparkSession
    scratch_path = session.new_scratch_path(rows.sparkSession)
    with HadoopFileSystem(spark, scratch_path).staging(scratch_path) as staging_dir:
        rows.write.options(**options).parquet(f"{staging_dir}/rows")
        yield spark.read.schema(rows.schema).parquet(f"{staging_dir}/rows")


@contextmanager
def cached_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` on executor disks, which is cheaper than Parquet for arrays. Lost partitions are recomputed."""
    try:
        yield rows.persist(StorageLevel.DISK_ONLY)
    finally:
        rows.unpersist()


def coalesce_to_cores(rows: DataFrame) -> DataFrame:
    """Coalesce `rows` to one partition per core without a shuffle. Jobs with many shuffle partitions keep more."""
    spark = rows.sparkSession
    min_partitions = (
        int(spark.conf.get("spark.sql.shuffle.partitions")) // _PARTITIONS_PER_LONG_TASK
    )
    return rows.coalesce(max(spark.sparkContext.defaultParallelism, min_partitions))


def trigger_jvm_cleanup(spark: SparkSession) -> None:
    """Trigger JVM garbage collection so that a multi-step job uses no more resources than its largest step.

    Spark only cleans up the shuffle files and broadcasts of a finished step when the JVM collects garbage.
    """
    spark._jvm.System.gc()
    with suppress(Py4JJavaError):  # Older Java releases lack the command.
        trim_native_heap(spark)


def trim_native_heap(spark: SparkSession) -> str:
    """Run `jcmd System.trim_native_heap` to release memory malloc retains after plan compilation. Return its output."""
    java = spark._jvm.java
    javax = spark._jvm.javax
    new_array = spark.sparkContext._gateway.new_array
    # The MBeanServer implementation class is not public, so look up the method on the interface.
    param_types = new_array(java.lang.Class, 4)
    args = new_array(java.lang.Object, 4)
    class_names = (
        "javax.management.ObjectName",
        "java.lang.String",
        "[Ljava.lang.Object;",
        "[Ljava.lang.String;",
    )
    param_types[:] = [java.lang.Class.forName(name) for name in class_names]
    args[:2] = (
        javax.management.ObjectName("com.sun.management:type=DiagnosticCommand"),
        "systemTrimNativeHeap",
    )
    invoke_method = java.lang.Class.forName("javax.management.MBeanServer").getMethod(
        "invoke", param_types
    )
    return invoke_method.invoke(
        java.lang.management.ManagementFactory.getPlatformMBeanServer(), args
    )


def compute_num_partitions(total_size: int, partition_size: int) -> int:
    """Return the number of partitions needed to keep their average size at or below `partition_size`."""
    return max(1, -(-total_size // partition_size))
