"""Jobs whose results are final once written, such as a closed window or a one-time user alert.

A backlog is read in bounded micro-batches, in file or offset order rather than event-time order. A Spark watermark
would close windows before most of the backlog had been read, so these jobs run in cycles. Each cycle consumes all input
available when it starts, and each micro-batch only appends partial results to a pending table. Once every partition is
fully read, the pending rows are finalized. Neither batch sizes nor crashes affect the result.
"""

import threading
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.schemas import Schema
from tillroll.session import cached
from tillroll.sources.tables import SNAPSHOT, Table, route_to_tables
from tillroll.sources.workspace import Workspace
from tillroll.streaming.deliveries import MicroBatch, start_deduplicated_batches

OPEN, LATE = "open", "late"

Transformation = Callable[[DataFrame], DataFrame]


class CycleStage(NamedTuple):
    """A processing stage in a cycle. `summarize` computes the rows that each micro-batch appends to `pending`.

    `settle` finalizes the cycle. It receives the last micro-batch ID, writes to `outputs` under that ID, and as its
    last step snapshots the rows that are still pending.
    """

    pending: Table
    outputs: Sequence[Table]
    summarize: Transformation
    settle: Callable[[int], None]


class CycleRunner:
    """Run one cycle, or repeat at the workspace's interval if set. Stop and await it like a streaming query."""

    def __init__(
        self,
        space: Workspace,
        start_query: Callable[[Workspace], StreamingQuery],
        finalize: Callable[[], None],
    ):
        self._read = lambda: start_query(replace(space, interval=None))
        self._settle = finalize
        self._pause = space.interval_seconds()
        self._stopped = threading.Event()
        self._starting = threading.Lock()
        self._finished, self._error = 0, None
        self._query = self._read()
        self._thread = threading.Thread(target=self._run, daemon=True)
        self._thread.start()

    def awaitTermination(self, timeout: float | None = None) -> bool:
        self._thread.join(timeout)
        is_terminated = not self._thread.is_alive()
        if self._error:
            raise self._error
        return is_terminated

    def processAllAvailable(self) -> None:
        """Wait for two cycles to finish, since the current one may have started before the latest input arrived."""
        target_cycle_count = self._finished + 2
        while self._finished < target_cycle_count and not self.awaitTermination(0.05):
            pass

    def stop(self) -> None:
        with self._starting:
            self._stopped.set()
            self._query.stop()
        self._thread.join()

    def _run(self) -> None:
        try:
            while True:
                self._query.awaitTermination()
                if self._stopped.is_set():
                    return
                self._settle()
                self._finished += 1
                if self._pause is None or self._stopped.wait(self._pause):
                    return
                with self._starting:
                    if not self._stopped.is_set():
                        self._query = self._read()
        except Exception as error:
            self._error = error


def pending_table(space: Workspace, name: str, schema: Schema) -> Table:
    return Table(space.spark, space.checkpoint_path(name, "pending"), schema)


def late_records_log(space: Workspace, name: str, schema: Schema) -> Table:
    """Return the table of late records for the output `name`."""
    return Table(space.spark, space.output_path(f"{name}-late"), schema)


def start_in_cycles(
    messages: DataFrame,
    space: Workspace,
    job_name: str,
    preprocess: Transformation,
    *stages: CycleStage,
) -> CycleRunner:
    """Start a job that applies `preprocess` to each micro-batch's unseen messages and feeds the result to `stages`."""

    def process_batch(batch: MicroBatch) -> None:
        preprocessed_df = preprocess(batch.unseen)
        with cached(preprocessed_df) if len(stages) > 1 else nullcontext():
            for pending, _, summarize, _ in stages:
                pending.append(summarize(preprocessed_df), batch.number)

    def start_query(cycle_workspace: Workspace) -> StreamingQuery:
        tables = [
            table for stage in stages for table in (stage.pending, *stage.outputs)
        ]
        return start_deduplicated_batches(
            messages, cycle_workspace, job_name, process_batch, tables
        )

    def finalize_stages() -> None:
        with ThreadPoolExecutor() as pool:
            list(pool.map(_settle, stages))

    # Complete any finalization interrupted by a crash before new input can change its results.
    for stage in stages:
        if any(table.has(stage.pending.next_number() - 1) for table in stage.outputs):
            _settle(stage)
    return CycleRunner(space, start_query, finalize_stages)


def build_watermarked_aggregation(
    space: Workspace,
    name: str,
    schema: Schema,
    summarize: Transformation,
    merge: Transformation,
    outputs: Mapping[str, Table],
    add_output_columns: Transformation,
    grace_ms: int = 0,
) -> CycleStage:
    """Build a stage whose aggregates close when the watermark (max event time minus `grace_ms`) reaches `due_us`.

    `summarize` returns partial aggregates matching `schema`, including `newest_us`. `merge` combines them and adds
    `due_us`. Each closed aggregate is exploded to one row per table in `outputs`, named in the `output` column, before
    `add_output_columns` is applied. Aggregates already due in an earlier cycle go to the late records log, so every
    message is accounted for as closed, open or late.
    """
    pending = pending_table(space, name, schema)
    late_log = late_records_log(space, name, schema)

    def finalize(batch_id: int) -> None:
        pending_df = pending.read()
        route = F.array(F.lit(OPEN))
        for max_event_time_us, labels in zip(
            pending.greatest("newest_us"), (list(outputs), [LATE])
        ):
            if max_event_time_us is not None:
                route = F.when(
                    F.col("due_us") <= max_event_time_us - grace_ms * 1000,
                    F.lit(labels),
                ).otherwise(route)
        routed_df = add_output_columns(
            merge(pending_df).withColumn("output", F.explode(route))
        )
        route_to_tables(
            routed_df,
            "output",
            {**outputs, LATE: late_log, OPEN: pending},
            batch_id,
            snapshots=[OPEN],
        )

    return CycleStage(pending, [*outputs.values(), late_log], summarize, finalize)


def _settle(settlement: CycleStage) -> None:
    parts = settlement.pending.parts()
    if parts and parts[-1].kind != SNAPSHOT:
        settlement.settle(parts[-1].number)
        settlement.pending.vacuum()
