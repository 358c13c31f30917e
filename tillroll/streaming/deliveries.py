"""Deduplicate redelivered messages, however late they arrive.

`dropDuplicates` without a watermark would keep a state row for every message ever seen, and stateful queries cannot
use adaptive query execution to handle skew. Offsets are dense, so each job stores one bit per message instead.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.joins import join_aggregates
from tillroll.operators.logs import (
    bit_index,
    build_offset_bitmap,
    deduplicate_messages,
    word_index,
)
from tillroll.schemas import MESSAGE, PARTITION, PAYLOAD
from tillroll.session import cached, sized
from tillroll.sources.tables import INITIAL_BATCH_ID, SNAPSHOT_INTERVAL, Table
from tillroll.sources.workspace import Workspace
from tillroll.streaming.runner import start_foreach_batch

_BITMAP_SCHEMA = {
    "topic": "string",
    "partition_id": "bigint",
    "word": "bigint",
    "bits": "bigint",
}
_BITMAP_KEY = [*PARTITION, "word"]

# SQL expression that counts the positions in a bitmap table. Assumes no position appears in more than one batch.
POSITION_COUNT_EXPR = "sum(bit_count(bits))"


class MicroBatch(NamedTuple):
    """`unseen` is `deliveries` minus the messages seen in earlier batches. Duplicates within the batch remain."""

    number: int
    deliveries: DataFrame
    unseen: DataFrame


class PositionSet:
    """An append-only set of message positions, written in batches to a table of bitmaps."""

    def __init__(
        self, spark: SparkSession, path: str, snapshot_every: int = SNAPSHOT_INTERVAL
    ):
        self.table = Table(spark, path, _BITMAP_SCHEMA, snapshot_every)

    def add(self, messages: DataFrame, batch_id: int) -> None:
        """Add the positions of `messages`, unless `batch_id` has already been written."""
        self.table.append(build_offset_bitmap(messages), batch_id)
        self.table.snapshot_if_due(batch_id, _union_bitmaps)

    @contextmanager
    def adding(self, words: DataFrame, batch_id: int) -> Iterator[None]:
        """Write the bitmap `words` while the `with` block runs. Commit its positions only after the block succeeds."""
        with self.table.appending(words, batch_id):
            yield
        self.table.snapshot_if_due(batch_id, _union_bitmaps)

    def catch_up(self, log: Table) -> None:
        """Add the positions from the parts of `log` written since the last call."""
        if not log.is_new():
            start_batch_id = (
                INITIAL_BATCH_ID if self.table.is_new() else self.table.next_number()
            )
            self.add(log.read_since(start_batch_id), log.next_number() - 1)

    @contextmanager
    def unseen(
        self, messages: DataFrame, before: int | None = None, add: bool = False
    ) -> Iterator[DataFrame]:
        """Yield the messages not in the set, or not in it before batch ID `before` if given.

        If `add` is true, record their positions under that batch ID.
        """
        with self._sifted(messages, before) as (unseen_df, words), (
            self.adding(words, before) if add else nullcontext()
        ):
            yield unseen_df

    @contextmanager
    def _sifted(
        self, messages: DataFrame, before: int | None
    ) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Yield the unseen messages and their bitmap, derived from the full input's bitmap to avoid a second pass."""
        words = build_offset_bitmap(messages)
        if self.table.is_new(before):
            yield messages, words
            return
        with cached(words):
            min_word, max_word = words.select(F.min("word"), F.max("word")).first()
            candidate_words = self.table.read(before).filter(
                F.col("word").between(min_word, max_word)
            )
            seen_words = _union_bitmaps(
                candidate_words.join(words, _BITMAP_KEY, "left_semi")
            )
            with sized(seen_words) as overlap_count:
                yield (
                    (
                        _exclude_seen_deliveries(messages, seen_words),
                        _subtract_bitmaps(words, seen_words),
                    )
                    if overlap_count
                    else (messages, words)
                )


def processed_positions(workspace: Workspace, job_name: str) -> PositionSet:
    """Return the set of positions a job has processed. Each batch holds the new positions from one micro-batch."""
    return PositionSet(workspace.spark, workspace.checkpoint_path(job_name, "seen"))


def start_deduplicated_batches(
    messages: DataFrame,
    workspace: Workspace,
    job_name: str,
    handler: Callable[[MicroBatch], None],
    outputs: Sequence[Table],
) -> StreamingQuery:
    """Start a query that calls `handler` with each micro-batch and its previously unseen messages."""
    seen_positions = processed_positions(workspace, job_name)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with seen_positions.unseen(batch_df, before=batch_id, add=True) as unseen_df:
            handler(MicroBatch(batch_id, batch_df, unseen_df))

    return start_foreach_batch(messages, workspace, job_name, process_batch, outputs)


def union_streams(**streams: DataFrame) -> DataFrame:
    """Union streams, adding each one's name as `side` and as a topic prefix so that positions do not collide."""
    tagged_streams = (
        stream.withColumns(
            {"side": F.lit(side), "topic": F.concat(F.lit(f"{side}/"), "topic")}
        )
        for side, stream in streams.items()
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_streams
    )


def with_own_topic(messages: DataFrame) -> DataFrame:
    """Restore the original topic by stripping the prefix added by `union_streams`."""
    return messages.withColumn("topic", F.expr("substring(topic, length(side) + 2)"))


def deduplicated_log(workspace: Workspace) -> Table:
    return Table(workspace.spark, workspace.output_path("deduplicated"), MESSAGE)


def start_deduplication(messages: DataFrame, workspace: Workspace) -> StreamingQuery:
    """Deduplicate an at-least-once log into a table that holds each message exactly once."""
    log = deduplicated_log(workspace)

    def process_batch(batch: MicroBatch) -> None:
        log.append(
            deduplicate_messages(batch.unseen, "msg_time", *PAYLOAD), batch.number
        )

    return start_deduplicated_batches(
        messages, workspace, "deduplication", process_batch, [log]
    )


def _union_bitmaps(words: DataFrame) -> DataFrame:
    return words.groupBy(*_BITMAP_KEY).agg(F.bit_or("bits").alias("bits"))


def _subtract_bitmaps(words: DataFrame, other_words: DataFrame) -> DataFrame:
    joined_df = words.join(
        other_words.withColumnRenamed("bits", "other_bits"), _BITMAP_KEY, "left"
    )
    remaining_bits = F.expr("bits & ~coalesce(other_bits, 0L)")
    return joined_df.filter(~remaining_bits.eqNullSafe(0)).select(
        *_BITMAP_KEY, remaining_bits.alias("bits")
    )


def _exclude_seen_deliveries(messages: DataFrame, words: DataFrame) -> DataFrame:
    joined_df = join_aggregates(
        messages.withColumn("word", word_index("msg_offset")), words, _BITMAP_KEY
    )
    is_unseen = F.col("bits").isNull() | (
        F.getbit("bits", bit_index("msg_offset")) == 0
    )
    return joined_df.filter(is_unseen).select(*messages.columns)
