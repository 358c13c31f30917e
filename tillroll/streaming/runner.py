"""Helpers for starting streaming jobs in a workspace and awaiting their termination."""

import threading
import zlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillroll.schemas import Schema, to_ddl
from tillroll.session import configured
from tillroll.sources.files import HadoopFileSystem
from tillroll.sources.tables import Table
from tillroll.sources.workspace import Workspace

# The next three groups of settings are defaults; values set on the session take precedence.
_LOW_LATENCY_CONF = {
    # A per-query class loader makes startup much slower, and these queries have no artifacts to isolate.
    "spark.sql.artifact.isolation.enabled": "false",
    # Otherwise a cached result has a task for every shuffle partition, however small the micro-batch.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

# On a local file system the default manager spawns a shell process for each rename.
_CHECKPOINT_MANAGER_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

# Built-in jobs keep their state in tables, but state in user-defined streaming SQL must be able to spill to disk.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_starting = threading.Lock()


class Job(Protocol):
    """Common interface for a running streaming query and a job that runs several queries in sequence."""

    def awaitTermination(self, timeout: float) -> bool: ...

    def processAllAvailable(self) -> None: ...

    def stop(self) -> None: ...


def start(writer: DataStreamWriter, space: Workspace, job_name: str) -> StreamingQuery:
    """Start `writer` using the checkpoint location for `job_name`."""
    checkpoint = space.checkpoint_path(job_name, "query")
    trigger = (
        {"processingTime": space.interval} if space.interval else {"availableNow": True}
    )
    writer = writer.queryName(
        f"{job_name}-{zlib.crc32(checkpoint.encode()):08x}"
    ).trigger(**trigger)
    with _temporary_session_conf(
        space.spark, _get_default_conf(space.spark, checkpoint)
    ):
        return writer.option("checkpointLocation", checkpoint).start()


def has_started(space: Workspace, job_name: str) -> bool:
    checkpoint = space.checkpoint_path(job_name, "query")
    return HadoopFileSystem(space.spark, checkpoint).exists(checkpoint)


def start_foreach_batch(
    stream: DataFrame,
    space: Workspace,
    job_name: str,
    write_batch: Callable[[DataFrame, int], None],
    outputs: Sequence[Table] = (),
) -> StreamingQuery:
    """Call `write_batch` with each micro-batch and its batch ID. `outputs` are the tables it writes under that ID.

    Source offsets are committed only after `write_batch` returns.
    """
    if not has_started(space, job_name):
        for table in outputs:
            if table.next_number() > 0:
                raise ValueError(
                    f"{table.path} was written under another checkpoint than {space.checkpoint_path(job_name)}"
                )
    return start(stream.writeStream.foreachBatch(write_batch), space, job_name)


def start_file_sink(stream: DataFrame, space: Workspace, name: str) -> StreamingQuery:
    """Append `stream` exactly once to the output `name`, using Spark's built-in Parquet sink."""
    return start(
        stream.writeStream.format("parquet").option("path", space.output_path(name)),
        space,
        name,
    )


def read_file_sink(space: Workspace, name: str, schema: Schema) -> DataFrame:
    return space.spark.read.schema(to_ddl(schema)).parquet(space.output_path(name))


def await_all(*queries: Job) -> None:
    """Wait for all `queries` to terminate. If one fails, stop the others and raise its error."""
    with stopping(*queries):
        active = list(queries)
        while active:
            active = [query for query in active if not query.awaitTermination(1)]


@contextmanager
def stopping(*queries: Job) -> Iterator[None]:
    try:
        yield
    finally:
        for query in queries:
            query.stop()


def _get_default_conf(spark: SparkSession, checkpoint: str) -> dict[str, str]:
    defaults = (
        _LOW_LATENCY_CONF
        | _ROCKSDB_STATE_STORE_CONF
        | (
            _CHECKPOINT_MANAGER_CONF
            if HadoopFileSystem(spark, checkpoint).is_local
            else {}
        )
    )
    return {key: spark.conf.get(key, value) for key, value in defaults.items()}


@contextmanager
def _temporary_session_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply `settings` temporarily. A query copies the session conf at startup, so it can be restored right after."""
    with _starting, configured(spark, settings):
        yield
