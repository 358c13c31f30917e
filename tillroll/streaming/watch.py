"""Live health reports for running jobs: consumer lag, dead-letter queue depth and top customers.

A lightweight stream per log tracks the set of positions in that log, just as each job tracks those it has processed.
The sizes of these sets and of the dead-letter log are running totals, so a report reads only the parts written since
the previous one. The top customers are re-ranked only when their table has changed.
"""

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.customers import top_spenders
from tillroll.operators.lag import lag_status
from tillroll.schemas import CUSTOMER, POSITION, Schema
from tillroll.sources.tables import Part, Table
from tillroll.sources.workspace import Workspace
from tillroll.streaming.declared import lifetime_totals_table, read_lifetime_stats
from tillroll.streaming.deliveries import (
    POSITION_COUNT_EXPR,
    processed_positions,
    start_deduplicated_batches,
)
from tillroll.streaming.processor import dead_letter_log
from tillroll.streaming.runner import Job, await_all, stopping

log = logging.getLogger(__name__)

REPORT_ENTRY_SCHEMA: Schema = {
    "section": "string",
    "entry_no": "int",
    "job": "string",
    "messages": "bigint",
    "status": "string",
    **dict.fromkeys(CUSTOMER, "string"),
    "total_orders": "bigint",
    "lifetime_spend": "double",
}
REPORT_SCHEMA = {"poll_no": "int", "polled_at": "timestamp"} | REPORT_ENTRY_SCHEMA

Figure = TypeVar("Figure")


class RunningTotal:
    """An incremental sum over a table's rows. Parts are immutable, so only removing one forces a full rescan."""

    def __init__(self, table: Table, total: str):
        self._table, self._expression = table, total
        self._counted: set[Part] = set()
        self._total = 0

    def current(self) -> int:
        self.update([self])
        return self._total

    @staticmethod
    def update(totals: Sequence["RunningTotal"]) -> None:
        """Add the new parts to all `totals` in one query. Their tables must have the same columns."""
        stale_totals = [
            (total, parts) for total in totals if (parts := total._uncounted())
        ]
        if not stale_totals:
            return
        new_dfs = (
            total._table.read_parts(parts).withColumn("_of", F.lit(i))
            for i, (total, parts) in enumerate(stale_totals)
        )
        agg_exprs = (
            f"{total._expression} filter (where _of = {i})"
            for i, (total, _) in enumerate(stale_totals)
        )
        for (total, parts), increment in zip(
            stale_totals,
            reduce(DataFrame.union, new_dfs).selectExpr(*agg_exprs).first(),
        ):
            total._total += increment or 0
            total._counted.update(parts)

    def _uncounted(self) -> list[Part]:
        parts = set(self._table.current())
        if not self._counted <= parts:
            self._counted, self._total = set(), 0
        return sorted(parts - self._counted)


class HealthMonitor:
    """Reports on job health. `logs` maps log names to streams, and `jobs` maps job names to their input log names."""

    def __init__(
        self, space: Workspace, logs: Mapping[str, DataFrame], jobs: Mapping[str, str]
    ):
        self.space = space
        self.logs = logs
        self.jobs = jobs
        self.reports = Table(
            space.spark, space.output_path("health-reports"), REPORT_SCHEMA
        )
        self._depth = RunningTotal(dead_letter_log(space), "count(*)")
        self._handled = {
            job_name: RunningTotal(
                processed_positions(space, job_name).table, POSITION_COUNT_EXPR
            )
            for job_name in (*jobs, *map(_monitor_job_name, logs))
        }
        self._ranked_parts: list[Part] = []
        self._top: list[dict] = []

    def catch_up(self) -> list[StreamingQuery]:
        """Start a position-tracking query per log, and return the queries once all available data is processed."""
        queries = [
            start_deduplicated_batches(
                stream.select(*POSITION),
                self.space,
                _monitor_job_name(name),
                lambda batch: None,
                [],
            )
            for name, stream in self.logs.items()
        ]
        if self.space.interval is None:
            await_all(*queries)
        for query in queries:
            query.processAllAvailable()
        return queries

    def poll(self) -> int:
        """Append a report to `reports` and return its poll number. A job that has not started lags by its entire log.

        A metric that cannot be computed is reported as null and critical, without affecting the other metrics.
        """
        # If this combined update fails, each lag check still counts its own two position sets.
        _try_check(
            "all positions at once",
            lambda: RunningTotal.update(list(self._handled.values())),
        )
        entries = [
            {
                "section": "lag",
                "entry_no": entry_no,
                "job": job_name,
                "messages": _try_check(job_name, self._lag, job_name),
            }
            for entry_no, job_name in enumerate(sorted(self.jobs), 1)
        ]
        entries.append(
            {
                "section": "dlq",
                "entry_no": 1,
                "messages": _try_check("dead letters", self._depth.current),
            }
        )
        top_customers = _try_check("top customers", self._top_customers)
        entries += (
            [{"section": "top_users", "entry_no": 1}]
            if top_customers is None
            else top_customers
        )
        for entry in entries:
            log.info(" ".join(f"{name}={value}" for name, value in entry.items()))

        poll_no = self.reports.next_number()
        report = self.space.spark.createDataFrame(
            pa.table(
                {
                    name: [row.get(name) for row in entries]
                    for name in REPORT_ENTRY_SCHEMA
                }
            )
        )
        has_failed = F.col("messages").isNull() & F.col("user_id").isNull()
        status = F.when(
            (F.col("section") == "lag") | has_failed, lag_status("messages")
        )
        poll_columns = {
            "poll_no": F.lit(poll_no),
            "polled_at": F.current_timestamp(),
            "status": status,
        }
        return self.reports.append(
            report.withColumns(poll_columns).coalesce(1), poll_no
        )

    def run(self, jobs: Sequence[Job], every_seconds: float = 10) -> int:
        """Poll every `every_seconds` until all `jobs` terminate, then once more. Return the final poll number."""
        with stopping(*jobs):
            while True:
                deadline = time.monotonic() + every_seconds
                terminated = [
                    job.awaitTermination(max(deadline - time.monotonic(), 0.01))
                    for job in jobs
                ]
                poll_no = self.poll()
                if all(terminated):
                    return poll_no

    def _lag(self, job_name: str) -> int:
        # Clamp to zero because the job may briefly be ahead of the position-tracking query.
        return max(
            self._handled[_monitor_job_name(self.jobs[job_name])].current()
            - self._handled[job_name].current(),
            0,
        )

    def _top_customers(self) -> list[dict]:
        parts = lifetime_totals_table(self.space).current()
        if parts != self._ranked_parts:
            top_customers = top_spenders(
                read_lifetime_stats(self.space)
            ).withColumnRenamed("place", "entry_no")
            self._top = [
                {"section": "top_users"} | row.asDict()
                for row in top_customers.collect()
            ]
            self._ranked_parts = parts
        return self._top


def _monitor_job_name(log_name: str) -> str:
    return f"watch-{log_name}"


def _try_check(
    check_name: str, check: Callable[..., Figure], *args: str
) -> Figure | None:
    try:
        return check(*args)
    except Exception:
        log.exception("could not check %s", check_name)
        return None
