"""Parquet tables that are safe to write under replays and reruns.

A table is a directory of numbered parts, each written to a staging path and then renamed into place:

    batch=7             appends rows
    batch=9_snapshot    supersedes all parts up to and including batch 9
    batch=7_rev1        supersedes batch=7, after some of its rows have expired

The current contents are the latest snapshot plus the batches after it. Streaming jobs number parts by micro-batch ID,
so replaying a written batch is a no-op. Parts are immutable, so readers need no locks. A table supports one writer
at a time. After `vacuum`, a plain Parquet read of the directory returns exactly the current contents.
"""

import posixpath
import re
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.logs import latest_by_key
from tillroll.schemas import Schema, to_ddl
from tillroll.session import cached
from tillroll.sources.files import HadoopFileSystem

BATCH, SNAPSHOT = "batch", "snapshot"

# Batch ID for data loaded before a stream's first micro-batch.
INITIAL_BATCH_ID = -1

SNAPSHOT_INTERVAL = 20

# Estimated cost of opening a part, expressed in bytes read.
_PART_OPEN_COST_BYTES = 4 << 20

_HASH_BUCKETS, _MOST_BUCKETS_ASKED = 1 << 20, 1000
_PART_NAME = re.compile(rf"{BATCH}=(-?\d+)(_{SNAPSHOT})?(?:_rev(\d+))?")


class Part(NamedTuple):
    number: int
    kind: str
    revision: int
    path: str


def find_parts(fs: HadoopFileSystem, dir_pattern: str) -> list[Part]:
    """List the parts in the directories matching `dir_pattern`, oldest first."""
    matches = (
        (path, _PART_NAME.fullmatch(posixpath.basename(path)))
        for path in fs.glob(f"{dir_pattern}/{BATCH}=*")
    )
    return sorted(
        Part(int(m[1]), SNAPSHOT if m[2] else BATCH, int(m[3] or 0), path)
        for path, m in matches
        if m
    )


def current_parts(parts: Iterable[Part]) -> list[Part]:
    """Return the parts not superseded by a snapshot or revision in their directory. `parts` must be oldest first."""
    parts_by_dir = defaultdict(dict)
    for part in parts:
        dir_parts = parts_by_dir[posixpath.dirname(part.path)]
        if part.kind == SNAPSHOT:
            dir_parts.clear()
        dir_parts[part.number] = part
    return [part for dir_parts in parts_by_dir.values() for part in dir_parts.values()]


class Table:
    """A Parquet table that is either appended to in batches or overwritten on each run."""

    keeps_changes = False

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        snapshot_every: int = SNAPSHOT_INTERVAL,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.snapshot_every = snapshot_every
        self.files = HadoopFileSystem(spark, path)

    def parts(self) -> list[Part]:
        return find_parts(self.files, self.path)

    def superseded(self) -> list[str]:
        """Return the paths of superseded parts. They are retained for active readers until `vacuum`."""
        parts = self.parts()
        return sorted(part.path for part in set(parts) - set(current_parts(parts)))

    def vacuum(self) -> None:
        """Delete the superseded parts written by this run, and move older ones out of the table (see `set_aside`)."""
        for part_path in self.superseded():
            self.files.discard(part_path, self._aside())

    def set_aside(self) -> list[str]:
        """List the parts from earlier runs that were moved out of the table. Their owner may delete them."""
        return self.files.glob(f"{self._aside()}/*")

    def next_number(self) -> int:
        return max((part.number for part in self.parts()), default=INITIAL_BATCH_ID) + 1

    def has(self, batch_id: int, kind: str = BATCH) -> bool:
        return self.files.exists(self._part_path(kind, batch_id))

    def is_new(self, before: int | None = None) -> bool:
        """Return True if the table has no parts, optionally counting only those before batch ID `before`."""
        return not self.current(before)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current contents, or the contents as they were before batch ID `before`."""
        return self.read_parts(self.current(before))

    def read_since(self, batch_id: int) -> DataFrame:
        """Read the current parts from `batch_id` onwards, inclusive."""
        return self.read_parts(
            [part for part in self.current() if part.number >= batch_id]
        )

    def greatest(self, name: str) -> tuple:
        """Return a column's maximum over the current contents and over the snapshot alone. Either may be None."""
        snapshot_value = F.when(F.col(BATCH).contains(SNAPSHOT), F.col(name))
        return tuple(
            self._labelled(self.current())
            .agg(F.max(name), F.max(snapshot_value))
            .first()
        )

    def append(self, df: DataFrame, batch_id: int | None = None) -> int:
        """Append `df` as `batch_id` (default: the next ID) unless that batch exists. Return the batch ID."""
        batch_id = self.next_number() if batch_id is None else batch_id
        self._write(df, BATCH, batch_id)
        return batch_id

    @contextmanager
    def appending(self, df: DataFrame, batch_id: int) -> Iterator[None]:
        """Append `df` in the background while the `with` block runs. Commit only after the block succeeds."""
        if self.has(batch_id):
            yield
            return
        write = inheritable_thread_target(df.sparkSession)(
            _cast_to_schema(df, self.schema).write.parquet
        )
        with self.files.staging(self.path) as staging_path, ThreadPoolExecutor(
            1
        ) as pool:
            write_future = pool.submit(write, staging_path)
            yield
            write_future.result()
            self.files.publish(staging_path, self._part_path(BATCH, batch_id))

    def append_missing(self, df: DataFrame, keys: Sequence[str]) -> int:
        """Append the rows whose `keys` are not in the table yet."""
        return self.append(df.join(self.read(), list(keys), "left_anti"))

    def replace(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Replace the contents with `df` as snapshot `batch_id` (default: the next ID) unless that snapshot exists."""
        self._write(df, SNAPSHOT, self.next_number() if batch_id is None else batch_id)

    def overwrite(self, df: DataFrame, rejects: "Table | None" = None) -> None:
        """Replace the contents with `df`, then vacuum unless `df` reads from this table.

        If `rejects` is given, rows where `is_rejected` is true replace that table's contents instead, in the same pass.
        """
        part_path_fragment = f"/{posixpath.basename(self.path)}/{BATCH}="
        reads_from_self = not self.is_new() and any(
            part_path_fragment in path for path in df.inputFiles()
        )
        if rejects is None:
            self.replace(df)
        else:
            tables = {"false": self, "true": rejects}
            route_to_tables(
                df,
                "is_rejected",
                tables,
                max(self.next_number(), rejects.next_number()),
                snapshots=tables,
            )
        if not reads_from_self:
            self.vacuum()

    def clear(self, batch_id: int) -> None:
        """Truncate the table by writing an empty snapshot at `batch_id`."""
        self._publish(None, self._part_path(SNAPSHOT, batch_id))

    def expire(self, keep_condition: Column) -> int:
        """Remove rows not matching `keep_condition` and return their count. Safe to run alongside the appending job.

        Only parts containing both retained and expired rows have their data rewritten.
        """
        self.vacuum()
        parts = self.current()
        counts = (
            self._labelled(parts)
            .groupBy(BATCH)
            .agg(F.count_if(keep_condition), F.count("*"))
            .collect()
        )
        counts = {
            label: (retained_count, total_count - retained_count)
            for label, retained_count, total_count in counts
        }
        for part in parts:
            retained_count, expired_count = counts.get(
                _format_part_label(*part[:3]), (0, 0)
            )
            if not retained_count and part != parts[-1]:
                self.files.discard(part.path, self._aside())
            elif expired_count:
                revision_path = self._part_path(
                    part.kind, part.number, part.revision + 1
                )
                self._publish(
                    self.read_parts([part]).filter(keep_condition), revision_path
                )
        self.vacuum()
        if parts:
            # The last batch may still be replayed, so its original path must exist for the write to be skipped.
            self._publish(None, self._part_path(parts[-1].kind, parts[-1].number))
        return sum(expired_count for _, expired_count in counts.values())

    def snapshot_if_due(
        self, batch_id: int, compact: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Compact the parts up to `batch_id` into a snapshot once enough batches accumulate, to keep reads fast.

        The batches must also cost at least a quarter as much to read as the oldest part, so large tables are rewritten
        less often. Superseded parts are retained until the next snapshot, for active readers and replays. Older ones
        are discarded so that directory listings and table copies stay bounded in long-running jobs.
        """
        parts = self.current(before=batch_id + 1)
        if len(parts) > 1 and (len(parts) - 1) % self.snapshot_every == 0:
            base_size, *batch_sizes = (self.files.size(part.path) for part in parts)
            if (
                4 * (sum(batch_sizes) + _PART_OPEN_COST_BYTES * len(batch_sizes))
                >= base_size
            ):
                self.replace(compact(self.read(before=batch_id + 1)), batch_id)
                for part in self.parts():
                    if part < parts[0] and (
                        part.kind == SNAPSHOT or not self.keeps_changes
                    ):
                        self.files.discard(part.path, self._aside())

    def current(self, before: int | None = None) -> list[Part]:
        return current_parts(
            part for part in self.parts() if before is None or part.number < before
        )

    def read_parts(self, parts: Sequence[Part]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], to_ddl(self.schema)).limit(0)
        return self.spark.read.schema(to_ddl(self.schema)).parquet(
            *(part.path for part in parts)
        )

    def _labelled(self, parts: Sequence[Part]) -> DataFrame:
        """Read `parts`, including the `batch` partition column as a string."""
        if not parts:
            return self.read_parts(parts).withColumn(BATCH, F.lit(None).cast("string"))
        reader = self.spark.read.schema(to_ddl(self.schema | {BATCH: "string"})).option(
            "basePath", self.path
        )
        return reader.parquet(*(part.path for part in parts))

    def _part_path(self, kind: str, batch_id: int, revision: int = 0) -> str:
        return f"{self.path}/{BATCH}={_format_part_label(batch_id, kind, revision)}"

    def _aside(self) -> str:
        return "{}/_superseded/{}".format(*posixpath.split(self.path))

    def _write(self, df: DataFrame, kind: str, batch_id: int) -> None:
        self._publish(_cast_to_schema(df, self.schema), self._part_path(kind, batch_id))

    def _publish(self, df: DataFrame | None, part_path: str) -> None:
        """Write a part unless it already exists. If `df` is None, the part is an empty directory."""
        if not self.files.exists(part_path):
            with self.files.staging(self.path) as staging_path:
                if df is None:
                    self.files.make_folder(staging_path)
                else:
                    df.write.parquet(staging_path)
                self.files.publish(staging_path, part_path)


def route_to_tables(
    df: DataFrame,
    route_column: str,
    tables: Mapping[str, Table],
    batch_id: int,
    snapshots: Collection[str] = (),
) -> None:
    """Write each row to the table named in its `route_column`, evaluating `df` only once.

    Parts are committed in the order of `tables`. Tables listed in `snapshots` are replaced rather than appended to.
    """
    kinds = {label: SNAPSHOT if label in snapshots else BATCH for label in tables}
    unwritten_tables = {
        label: table
        for label, table in tables.items()
        if not table.has(batch_id, kinds[label])
    }
    if not unwritten_tables:
        return
    first_table = next(iter(unwritten_tables.values()))
    merged_schema = {
        name: type_name
        for table in unwritten_tables.values()
        for name, type_name in table.schema.items()
    }
    with first_table.files.staging(first_table.path) as staging_path:
        _cast_to_schema(df, merged_schema | {route_column: "string"}).write.partitionBy(
            route_column
        ).parquet(staging_path)
        for label, table in unwritten_tables.items():
            first_table.files.make_folder(f"{staging_path}/{route_column}={label}")
            first_table.files.publish(
                f"{staging_path}/{route_column}={label}",
                table._part_path(kinds[label], batch_id),
            )


class KeyedTable(Table):
    """A table with one current row per key. Batches hold upserts, and periodic snapshots keep reads fast.

    Snapshots are sorted by `bucket`, a number derived from the key (by default its hash), so lookups can use Parquet
    statistics to skip unrelated buckets. If `keeps_changes` is false, the changelog retains only recent changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Sequence[str],
        snapshot_every: int = SNAPSHOT_INTERVAL,
        bucket: Column | None = None,
        keeps_changes: bool = True,
    ):
        super().__init__(spark, path, schema, snapshot_every)
        self.keys = list(keys)
        self.keeps_changes = keeps_changes
        self._bucket = (
            F.pmod(F.xxhash64(*keys), F.lit(_HASH_BUCKETS))
            if bucket is None
            else bucket
        )

    def read(self, before: int | None = None) -> DataFrame:
        parts = self.current(before)
        if len(parts) < 2:
            return self.read_parts(parts)
        # The oldest part is usually by far the largest. The anti join avoids shuffling it while the changes are small.
        changes_df = self._with_batch_numbers(parts[1:])
        unchanged_df = self.read_parts(parts[:1]).join(
            changes_df, self.keys, "left_anti"
        )
        latest_changes_df = (
            latest_by_key(changes_df, self.keys, [BATCH])
            if len(parts) > 2
            else changes_df
        )
        return unchanged_df.unionByName(latest_changes_df.drop(BATCH)).select(
            *self.schema
        )

    @contextmanager
    def lookup(self, keys_df: DataFrame, before: int) -> Iterator[DataFrame]:
        """Yield the stored rows for the keys in `keys_df`. A small key set avoids a full table scan and shuffle."""
        parts = self.current(before)
        if not parts:
            yield self.read_parts(parts)
            return
        with cached(keys_df):
            buckets = [
                bucket
                for (bucket,) in keys_df.select(self._bucket)
                .distinct()
                .take(_MOST_BUCKETS_ASKED + 1)
            ]
            base_df = self.read_parts(parts[:1])
            if parts[0].kind == SNAPSHOT and len(buckets) <= _MOST_BUCKETS_ASKED:
                bucketed_df = self.spark.read.schema(
                    to_ddl(self.schema | {"bucket": "bigint"})
                ).parquet(parts[0].path)
                base_df = bucketed_df.filter(F.col("bucket").isin(buckets)).drop(
                    "bucket"
                )
            # The oldest part gets a null batch ID, which sorts first.
            versions_df = base_df.unionByName(
                self._with_batch_numbers(parts[1:]), allowMissingColumns=True
            )
            matched_df = versions_df.join(keys_df, self.keys, "left_semi")
            yield (
                latest_by_key(matched_df, self.keys, [BATCH])
                if len(parts) > 1
                else matched_df
            ).drop(BATCH)

    def changes(self, batch_id: int) -> DataFrame:
        """Return the rows upserted by batch `batch_id`."""
        return self.read_parts(
            [Part(batch_id, BATCH, 0, self._part_path(BATCH, batch_id))]
        )

    def changelog(self) -> DataFrame:
        """Return all retained changes with their batch IDs."""
        return self._with_batch_numbers(
            [part for part in self.parts() if part.kind == BATCH]
        )

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert `df`, which must have at most one row per key and no null keys."""
        self.append(df, batch_id)
        self.snapshot_if_due(batch_id)

    def accumulate(
        self,
        df: DataFrame,
        batch_id: int,
        agg_funcs: Mapping[str, Callable[[str], Column]],
    ) -> None:
        """Merge partial aggregates with each key's stored values using `agg_funcs`, and upsert the result."""
        if self.is_new(before=batch_id):
            self.upsert(df, batch_id)
            return
        with self.lookup(df, before=batch_id) as stored_df:
            agg_exprs = [
                agg_func(name).alias(name) for name, agg_func in agg_funcs.items()
            ]
            self.upsert(
                stored_df.unionByName(df).groupBy(*self.keys).agg(*agg_exprs), batch_id
            )

    def _with_batch_numbers(self, batches: Sequence[Part]) -> DataFrame:
        return self._labelled(batches).withColumn(BATCH, F.col(BATCH).cast("bigint"))

    def _write(self, df: DataFrame, kind: str, batch_id: int) -> None:
        df = _cast_to_schema(df, self.schema)
        if kind == SNAPSHOT:
            df = df.withColumn("bucket", self._bucket).orderBy("bucket")
        self._publish(df, self._part_path(kind, batch_id))


class DailyTable(Table):
    """A table partitioned by the date in `day_column`. Writes affect only the partitions present in the input."""

    def __init__(self, spark: SparkSession, path: str, schema: Schema, day_column: str):
        super().__init__(spark, path, schema)
        self.day_column = day_column

    def parts(self) -> list[Part]:
        return find_parts(self.files, f"{self.path}/day=*")

    def days(self) -> list[date]:
        """Return the dates of the non-empty partitions."""
        return sorted(
            {
                _parse_partition_date(part)
                for part in self.current()
                if self.files.glob(f"{part.path}/*.parquet")
            }
        )

    def read_days(self, days: Iterable[date]) -> DataFrame:
        requested_days = set(days)
        return self.read_parts(
            [
                part
                for part in self.current()
                if _parse_partition_date(part) in requested_days
            ]
        )

    def replace_days(self, df: DataFrame, days: Iterable[date]) -> None:
        """Overwrite the partitions present in `df`, and truncate any of `days` for which it has no rows."""
        batch_id = self.next_number()
        self.replace(df, batch_id)
        self.empty_days(days, batch_id)

    def empty_days(self, days: Iterable[date], batch_id: int | None = None) -> None:
        batch_id = self.next_number() if batch_id is None else batch_id
        for day in days:
            self._publish(
                None,
                f"{self.path}/day={day}/{BATCH}={_format_part_label(batch_id, SNAPSHOT)}",
            )
        self.vacuum()

    def rewrite_days(
        self, days: Iterable[date], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions for `days` using `transform`. Rows stay in their partition and are not shuffled."""
        days, batch_id = list(days), self.next_number()
        self._write_days(transform(self.read_days(days)), SNAPSHOT, batch_id)
        self.empty_days(days, batch_id)

    def _write(self, df: DataFrame, kind: str, batch_id: int) -> None:
        # Rebalance so that a small partition gets one file and a large one is split across many tasks.
        self._write_days(
            _cast_to_schema(df, self.schema).hint("rebalance", self.day_column),
            kind,
            batch_id,
        )

    def _write_days(self, df: DataFrame, kind: str, batch_id: int) -> None:
        label = _format_part_label(batch_id, kind)
        output_df = _cast_to_schema(df, self.schema).withColumns(
            {"day": F.col(self.day_column), BATCH: F.lit(label)}
        )
        with self.files.staging(self.path) as staging_path:
            output_df.write.partitionBy("day", BATCH).parquet(staging_path)
            if not self.files.exists(self.path):
                self.files.publish(staging_path, self.path)
                return
            for part in find_parts(self.files, f"{staging_path}/day=*"):
                self.files.publish(
                    part.path,
                    f"{self.path}/day={_parse_partition_date(part)}/{BATCH}={label}",
                )


def _format_part_label(batch_id: int, kind: str, revision: int = 0) -> str:
    return (
        str(batch_id)
        + (f"_{SNAPSHOT}" if kind == SNAPSHOT else "")
        + (f"_rev{revision}" if revision else "")
    )


def _parse_partition_date(part: Part) -> date:
    return date.fromisoformat(posixpath.dirname(part.path).rpartition("=")[2])


def _cast_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    return df.selectExpr(
        *(
            f"cast({name} as {type_name}) as {name}"
            for name, type_name in schema.items()
        )
    )
