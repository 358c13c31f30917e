"""Propagate profile deletes to all other stored customer data."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import decode_utf8
from tillroll.operators.logs import once_whole
from tillroll.operators.messages import decode_avro, decode_json
from tillroll.operators.profiles import latest_changes
from tillroll.schemas import ENVELOPE, INPUT_TABLES, POSITION
from tillroll.session import cached, configured, written_out
from tillroll.sources.files import HadoopFileSystem
from tillroll.sources.tables import Table
from tillroll.sources.workspace import Workspace

_LOW_MEMORY_CONF = {
    # Each task writes two files, and sorts all its rows first unless more than two concurrent writers are allowed.
    "spark.sql.maxConcurrentOutputFileWriters": "3",
    # Each task holds full records to deduplicate them, so coalescing partitions would multiply its memory usage.
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# Only the DataSource V2 Parquet reader can compute a count from the file footers.
_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def _with_avro_user_ids(messages: DataFrame) -> DataFrame:
    return decode_avro(messages).select(
        *messages.columns, "user_id", decode_utf8("msg_key").alias("key_text")
    )


def _with_json_user_ids(messages: DataFrame) -> DataFrame:
    user_id = F.when(F.col("is_readable"), F.col("user_id")).alias("user_id")
    return decode_json(messages).select(
        *messages.columns, user_id, decode_utf8("msg_key").alias("key_text")
    )


# Per table: a mapping from each user id column to its stored source column, and an optional function that extracts
# the ids when they are encoded in a message.
_USER_ID_SOURCES: dict[
    str, tuple[dict[str, str], Callable[[DataFrame], DataFrame] | None]
] = {
    "profile_log": ({"user_id": "user_id"}, None),
    "user_profiles": ({"user_id": "user_id"}, None),
    "order_log": ({"user_id": "msg_value", "key_text": "msg_key"}, _with_avro_user_ids),
    "processed_log": (
        {"user_id": "msg_value", "key_text": "msg_key"},
        _with_json_user_ids,
    ),
    "order_history": ({"user_id": "user_id"}, None),
    "dead_letter_log": ({"original_key": "original_key"}, None),
}
TABLES = tuple(_USER_ID_SOURCES)


def erasure_output_table(workspace: Workspace, name: str) -> Table:
    return Table(
        workspace.spark, workspace.output_path(f"erased/{name}"), INPUT_TABLES[name]
    )


def erase_deleted_users(
    tables: Mapping[str, DataFrame], workspace: Workspace
) -> DataFrame:
    """Write a deduplicated copy of each of TABLES, excluding users whose latest profile change is a delete.

    The tombstone itself is retained, so that no older change can restore the user. Returns for each `table_name`
    the counts of `erased_records`, the distinct `erased_users` they reference, and the `kept_records` written.
    """
    spark = workspace.spark
    deduped = {name: once_whole(tables[name]) for name in TABLES}
    # Cache the profile log, the only input that is read twice.
    with cached(deduped["profile_log"]), HadoopFileSystem(
        spark, workspace.output
    ).staging(workspace.output_path("erased")) as tmp_dir:
        tombstones = written_out(_get_latest_tombstones(deduped["profile_log"]))
        with configured(spark, _LOW_MEMORY_CONF), ThreadPoolExecutor() as pool:
            erased_tables = list(
                pool.map(
                    lambda name: _erase_from_table(
                        name, deduped[name], tombstones, workspace, tmp_dir
                    ),
                    TABLES,
                )
            )
        with configured(spark, _AGGREGATE_PUSHDOWN_CONF):
            return written_out(
                _summarize_erasure(dict(zip(TABLES, erased_tables)), workspace)
            )


def _get_latest_tombstones(profile_log: DataFrame) -> DataFrame:
    changes = profile_log.select(
        *ENVELOPE, "user_id", F.col("profile").isNotNull().alias("has_profile")
    )
    tombstone = F.struct("user_id", F.struct(*POSITION).alias("position")).alias(
        "delete"
    )
    return latest_changes(changes).filter("not has_profile").select(tombstone)


def _erase_from_table(
    name: str,
    records: DataFrame,
    tombstones: DataFrame,
    workspace: Workspace,
    tmp_dir: str,
) -> Table:
    """Write the retained records and, in the same pass, a table in `tmp_dir` of each erased record's deleted ids."""
    id_columns, extract_user_ids = _USER_ID_SOURCES[name]
    df = extract_user_ids(records) if extract_user_ids else records
    for column in id_columns:
        df = df.join(
            tombstones.toDF(f"of_{column}"),
            F.expr(f"{column} = of_{column}.user_id"),
            "left",
        )
    deleted_ids = {
        source: F.col(f"of_{column}.user_id") for column, source in id_columns.items()
    }
    is_erased = F.coalesce(*deleted_ids.values()).isNotNull()
    if name == "profile_log":
        is_erased &= F.col("of_user_id.position") != F.struct(*POSITION)

    target = erasure_output_table(workspace, name)
    erased_table = Table(
        workspace.spark,
        f"{tmp_dir}/{name}",
        {source: target.schema[source] for source in deleted_ids},
    )
    fields = (
        F.when(is_erased, deleted_ids.get(field, F.lit(None)).cast(dtype))
        .otherwise(F.col(field).cast(dtype))
        .alias(field)
        for field, dtype in target.schema.items()
    )
    target.overwrite(
        df.select(*fields, is_erased.alias("is_rejected")), rejects=erased_table
    )
    # Delete earlier versions of the output, even if one was this run's input.
    target.vacuum()
    return erased_table


def _summarize_erasure(
    erased_tables: Mapping[str, Table], workspace: Workspace
) -> DataFrame:
    """Compute the erasure counts for all tables from the written output, in a single aggregation."""

    def read_summary_inputs(name: str) -> DataFrame:
        user_ids = F.array_compact(
            F.array(
                *(F.col(column).cast("string") for column in erased_tables[name].schema)
            )
        )
        erased_ids = (
            erased_tables[name]
            .read()
            .select(F.posexplode(user_ids).alias("place", "user_id"))
        )
        retained_count = (
            erasure_output_table(workspace, name).read().selectExpr("count(*) as kept")
        )
        return erased_ids.unionByName(
            retained_count, allowMissingColumns=True
        ).withColumn("table_name", F.lit(name))

    return (
        reduce(DataFrame.union, map(read_summary_inputs, erased_tables))
        .groupBy("table_name")
        .agg(
            F.count_if(F.col("place") == 0).alias("erased_records"),
            F.count_distinct("user_id").alias("erased_users"),
            F.coalesce(F.sum("kept"), F.lit(0)).alias("kept_records"),
        )
    )
