"""Run one of the order platform's jobs.

Inputs are Parquet files or folders, outputs of other jobs, or kafka://brokers/topic. Every output is a folder in
--output. A streaming job processes the available data and stops, unless it is given an --interval.
"""

import argparse
import inspect
import logging
import time
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.times import MINUTE_MS
from tillroll.jobs import (
    archive,
    backfill,
    erasure,
    housekeeping,
    publish,
    pull,
    replay,
)
from tillroll.jobs.statistics import StatisticsStore
from tillroll.operators import log_health
from tillroll.plans.catalog import named_queries
from tillroll.schemas import INPUT_TABLES, RESULT_MESSAGE
from tillroll.session import build_session
from tillroll.sources import kafka
from tillroll.sources.inputs import read_location, stream_location
from tillroll.sources.workspace import Workspace
from tillroll.streaming import apps, archiver, declared, processor, runner, vip
from tillroll.streaming.profile_join import start_processor_with_changes
from tillroll.streaming.profiles import profiles_at, start_profile_upserts

INPUTS = {
    "requests": (INPUT_TABLES["order_requests"], "incoming orders"),
    "orders": (INPUT_TABLES["order_log"], "the log of Avro orders"),
    "processed": (INPUT_TABLES["processed_log"], "the log of processed orders"),
    "history": (INPUT_TABLES["order_history"], "typed processed orders"),
    "letters": (
        INPUT_TABLES["dead_letter_log"],
        "dead letters, typed or as JSON messages",
    ),
    "changes": (INPUT_TABLES["profile_log"], "the log of profile changes"),
    "profiles": (
        INPUT_TABLES["user_profiles"],
        "one profile per user, or the table that upsert-profiles keeps",
    ),
    "discounts": (INPUT_TABLES["tier_discounts"], "one rate per tier"),
    "groups": (INPUT_TABLES["consumer_groups"], "the watched consumer groups"),
    "polls": (INPUT_TABLES["partition_bounds"], "the polled bounds of each partition"),
    "commits": (INPUT_TABLES["offset_commits"], "the commits of the consumer groups"),
    "messages": (RESULT_MESSAGE, "any log of keyed messages"),
}

# Custom readers for inputs that other jobs store in a different format.
_READERS = {"profiles": profiles_at, "letters": processor.letters_at}

_SAVE_OPTION = {
    "metavar": "FOLDER",
    "help": "write the result to this new folder instead of printing it",
}
_NOW_OPTION = {"type": int, "help": "epoch milliseconds; default: the clock"}


class Command(NamedTuple):
    """A CLI subcommand. `run` receives a workspace, `tables` and `streams` as DataFrames, and the other `options`.

    `lookups` are passed as functions that read the table's current state on each call.
    """

    run: Callable[..., None]
    tables: Sequence[str]
    streams: Sequence[str]
    lookups: Sequence[str]
    options: dict[str, dict[str, Any]]


COMMANDS: dict[str, Command] = {}


def command(
    name: str,
    tables: Sequence[str] = (),
    streams: Sequence[str] = (),
    lookups: Sequence[str] = (),
    **options: dict[str, Any],
):
    def register(handler: Callable[..., None]) -> Callable[..., None]:
        COMMANDS[name] = Command(handler, tables, streams, lookups, options)
        return handler

    return register


@command(
    "publish",
    tables=["requests"],
    partitions={"type": int, "default": publish.DEFAULT_PARTITIONS},
)
def _publish(space: Workspace, requests: DataFrame, partitions: int) -> None:
    """Publish incoming orders as Avro messages, each exactly once."""
    print(
        "produced={} refused={}".format(
            *publish.publish_orders(requests, space, partitions)
        )
    )


@command("process", streams=["orders"], lookups=["profiles", "discounts"])
def _process(
    space: Workspace,
    orders: DataFrame,
    profiles: processor.Lookup,
    discounts: processor.Lookup,
) -> None:
    """Decode, validate and price orders; write processed orders and dead letters."""
    print(
        "processed={} dead_letters={}".format(
            *processor.run_processor(orders, profiles, discounts, space)
        )
    )


@command(
    "process-with-changes",
    tables=["profiles", "discounts"],
    streams=["orders", "changes"],
    max_wait_ms={
        "type": int,
        "default": MINUTE_MS,
        "help": "how long an order waits for changes; 0 for complete logs",
    },
)
def _process_with_changes(
    space: Workspace,
    orders: DataFrame,
    changes: DataFrame,
    profiles: DataFrame,
    discounts: DataFrame,
    max_wait_ms: int,
) -> None:
    """Like process, but join each order to the customer's profile as of the time it was sent."""
    runner.await_all(
        start_processor_with_changes(
            orders, changes, profiles, discounts, space, max_wait_ms
        )
    )


@command("stream-app", streams=["processed"])
def _stream_app(space: Workspace, processed: DataFrame) -> None:
    """Write VIP alerts, and counts and revenue per user and minute."""
    runner.await_all(apps.start_stream_app(processed, space))


@command("sql-app", streams=["processed"])
def _sql_app(space: Workspace, processed: DataFrame) -> None:
    """Maintain lifetime statistics and category revenue, and emit high-value orders."""
    runner.await_all(
        *apps.start_tables(processed, space),
        declared.start_high_value_orders(processed, space),
    )


@command("end-to-end", streams=["orders"], lookups=["profiles", "discounts"])
def _end_to_end(
    space: Workspace,
    orders: DataFrame,
    profiles: processor.Lookup,
    discounts: processor.Lookup,
) -> None:
    """Run the processor and all six analytic jobs, and print totals for each output."""
    apps.run_end_to_end(orders, profiles, discounts, space)
    _print_rows(apps.output_totals(space))


@command(
    "pull",
    sql={"required": True, "help": "Spark SQL; an output's name has _ in place of -"},
    save=_SAVE_OPTION,
)
def _pull(space: Workspace, sql: str, save: str | None) -> None:
    """Run one SQL query on the current state of the six analytic outputs."""
    _write_or_print(
        pull.run_pull_query(space.spark, sql, **pull.read_live_tables(space)), save
    )


@command(
    "monitor",
    **{
        name: {"required": True, "help": INPUTS[name][1]}
        for name in ("groups", "polls", "commits")
    },
    every={"type": float, "metavar": "SECONDS", "help": "report again and again"},
)
def _monitor(space: Workspace, every: float | None, **locations: str) -> None:
    """Report lag per consumer group, dead-letter depth and the top customers."""
    while True:
        tables = {
            name: _read_input(space.spark, name, path)
            for name, path in locations.items()
        }
        report = log_health.health_report(
            **tables, stats=declared.read_lifetime_stats(space)
        )
        _print_rows(report.orderBy("section", "entry_no"))
        if every is None:
            return
        time.sleep(every)


@command(
    "watch",
    streams=["orders", "processed"],
    every={"type": float, "metavar": "SECONDS", "default": 10},
)
def _watch(
    space: Workspace, orders: DataFrame, processed: DataFrame, every: float
) -> None:
    """Report the lag of each job that uses the same --checkpoint, the dead-letter depth and the top customers."""
    monitor = apps.create_health_monitor(orders, processed, space)
    monitor.run(monitor.catch_up(), every)


@command(
    "replay",
    tables=["orders", "profiles", "discounts"],
    letters={"help": "default: the processor's own"},
)
def _replay(
    space: Workspace, letters: str | None, orders: DataFrame, **prices: DataFrame
) -> None:
    """Reprocess the original message of each dead letter."""
    dead_letters = (
        processor.letters_at(space.spark, letters)
        if letters
        else processor.read_dead_letters(space)
    )
    replay.replay_dead_letters(dead_letters, orders, **prices, space=space)


@command("warm-start", tables=["history"])
def _warm_start(space: Workspace, history: DataFrame) -> None:
    """Load archived spend into the --checkpoint of a stream application that has not run yet."""
    vip.bootstrap_spend_totals(history, space)


@command("upsert-profiles", tables=["profiles"], streams=["changes"])
def _upsert_profiles(space: Workspace, changes: DataFrame, profiles: DataFrame) -> None:
    """Merge profile changes into a copy of the profile table."""
    runner.await_all(start_profile_upserts(changes, profiles, space))


@command("compact-profiles", tables=["changes"])
def _compact_profiles(space: Workspace, changes: DataFrame) -> None:
    """Compact the profile log to one message per user, and write the history that compaction drops."""
    housekeeping.compact_profiles(changes, space)
    housekeeping.write_profile_history(changes, space)


@command("retain-letters", tables=["letters"])
def _retain_letters(space: Workspace, letters: DataFrame) -> None:
    """Write the dead letters within the seven-day retention period."""
    housekeeping.enforce_retention(letters, space)


@command("archive", tables=["history"], streams=["processed"])
def _archive(space: Workspace, processed: DataFrame, history: DataFrame) -> None:
    """Merge the processed log into the archive, which is initialized from --history."""
    archive.load_archive(history, space)
    runner.await_all(archiver.start_archiver(processed, space))


@command("reprice", tables=["discounts"])
def _reprice(space: Workspace, discounts: DataFrame) -> None:
    """Correct the prices that older processor versions wrote to the archive."""
    print(f"repriced={archive.reprice_old_versions(discounts, space)}")


@command("merge-statistics", tables=["history", "processed"])
def _merge_statistics(
    space: Workspace, history: DataFrame, processed: DataFrame
) -> None:
    """Update the customer statistics incrementally. Only the first run reads --history."""
    store = StatisticsStore(space)
    store.build(history)
    store.merge(processed)


@command(
    "backfill-windows",
    tables=["history"],
    days={"type": date.fromisoformat, "nargs": "+", "default": ()},
)
def _backfill_windows(
    space: Workspace, history: DataFrame, days: Sequence[date]
) -> None:
    """Rebuild the per-user minute windows for the given --days, or for all days by default."""
    backfill.backfill_user_windows(history, space, days)


@command("expire-windows", now_ms=_NOW_OPTION)
def _expire_windows(space: Workspace, now_ms: int | None) -> None:
    """Delete backfilled per-user windows that ended over a day ago, and list the affected days."""
    for day in backfill.expire_user_windows(space, _resolve_now_ms(now_ms)):
        print(f"day={day}")


@command("expire-logs", now_ms=_NOW_OPTION)
def _expire_logs(space: Workspace, now_ms: int | None) -> None:
    """Expire dead letters after seven days, and per-minute counts and revenue after one day."""
    for name, expired in housekeeping.expire_live_logs(
        space, _resolve_now_ms(now_ms) * 1000
    ).items():
        print(f"{name} expired={expired}")


@command("rekey", tables=["processed"])
def _rekey(space: Workspace, processed: DataFrame) -> None:
    """Rewrite the processed log, partitioned by user and sorted by time."""
    publish.rekey_by_user(processed, space)


@command(
    "erase", tables=["changes", "profiles", "orders", "processed", "history", "letters"]
)
def _erase(space: Workspace, **tables: DataFrame) -> None:
    """Copy the six inputs without the records of deleted customers."""
    _print_rows(
        erasure.erase_deleted_users(dict(zip(erasure.TABLES, tables.values())), space)
    )


@command(
    "forward",
    streams=["messages"],
    to={"required": True, "metavar": f"{kafka.SCHEME}BROKERS/TOPIC"},
    producer={
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a setting such as linger.ms=50",
    },
)
def _forward(
    space: Workspace, messages: DataFrame, to: str, producer: Sequence[str]
) -> None:
    """Forward a job's output log to a Kafka topic with at-least-once delivery."""
    options = kafka.sink_options(
        to, dict(setting.split("=", 1) for setting in producer)
    )

    def send_batch(batch_df: DataFrame, _: int) -> None:
        kafka.send(kafka.to_kafka_records(batch_df), options)

    runner.await_all(
        runner.start_foreach_batch(
            messages, space, f"forward-{options['topic']}", send_batch
        )
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, spec in COMMANDS.items():
        job = subparsers.add_parser(
            name, help=inspect.getdoc(spec.run), description=inspect.getdoc(spec.run)
        )
        for source in (*spec.streams, *spec.tables, *spec.lookups):
            job.add_argument(
                f"--{source}", required=True, metavar="LOCATION", help=INPUTS[source][1]
            )
        for option, settings in spec.options.items():
            job.add_argument(f"--{option.replace('_', '-')}", **settings)
        job.add_argument(
            "--output",
            required=True,
            metavar="FOLDER",
            help="holds a folder for each output",
        )
        job.add_argument(
            "--checkpoint",
            required=bool(spec.streams),
            metavar="FOLDER",
            help="holds the progress",
        )
        if spec.streams:
            job.add_argument(
                "--interval", help='keep running, with a micro-batch every "10 seconds"'
            )
            job.add_argument(
                "--max-files",
                type=int,
                help="input files to a micro-batch, oldest first",
            )

    query = subparsers.add_parser(
        "query", help="Run a named query on a folder of input tables."
    )
    query.add_argument(
        "name",
        choices=sorted(named_queries()),
        metavar="NAME",
        help="one of %(choices)s",
    )
    query.add_argument(
        "--data",
        required=True,
        metavar="FOLDER",
        help="holds each table as <name>.parquet",
    )
    query.add_argument("--save", **_SAVE_OPTION)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.job == "query":
        _write_or_print(named_queries()[args.name](spark, args.data), args.save)
        return
    spec, opts = COMMANDS[args.job], vars(args)
    tables = {name: _read_input(spark, name, opts[name]) for name in spec.tables}
    lookups = {
        name: partial(_read_input, spark, name, opts[name]) for name in spec.lookups
    }
    streams = {
        name: stream_location(spark, opts[name], INPUTS[name][0], opts["max_files"])
        for name in spec.streams
    }
    workspace = Workspace(
        spark, args.output, args.checkpoint, opts.get("interval"), opts.get("max_files")
    )
    spec.run(
        workspace,
        **tables,
        **lookups,
        **streams,
        **{name: opts[name] for name in spec.options},
    )


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    run(build_session(f"tillroll {args.job}"), args)


def _read_input(spark: SparkSession, name: str, location: str) -> DataFrame:
    return (
        _READERS[name](spark, location)
        if name in _READERS
        else read_location(spark, location, INPUTS[name][0])
    )


def _resolve_now_ms(now_ms: int | None) -> int:
    return int(time.time() * 1000) if now_ms is None else now_ms


def _write_or_print(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        _print_rows(df)


def _print_rows(df: DataFrame) -> None:
    """Print all rows, fetching one partition at a time."""
    print("", *df.columns, "", sep="|")
    renamed_df = df.toDF(*(f"c{i}" for i in range(len(df.columns))))
    text_cols = (
        F.hex(name) if dtype == "binary" else F.col(name).cast("string")
        for name, dtype in renamed_df.dtypes
    )
    for row in renamed_df.select(*text_cols).toLocalIterator():
        print("", *("NULL" if text is None else text for text in row), "", sep="|")
