"""Tests for the physical plan properties that jobs need to scale on a large cluster."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.rows import Feed, avro_message, make_pricing_dfs, values
from tillroll.operators import enrichment
from tillroll.operators.joins import join_aggregates
from tillroll.plans.catalog import named_queries
from tillroll.schemas import ENVELOPE, INPUT_TABLES, NET
from tillroll.session import cached
from tillroll.streaming import apps, processor, windows
from tillroll.streaming.runner import await_all


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain(name):
        named_queries()[name](spark, str(data_root / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def large_cluster(configure):
    """Simulate a large cluster by disabling automatic broadcast joins and targeting 16 KB shuffle partitions."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")


def count_operators(plan, operator):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def max_partition_fraction(df):
    sizes = (
        df.select("*", F.spark_partition_id().alias("task"))
        .toArrow()["task"]
        .value_counts()
        .field("counts")
    )
    return max(sizes.to_pylist()) / sum(sizes.to_pylist())


def make_skewed_orders(spark):
    user_id_expr = "string(if(id % 3 = 0, 0, id % 5000)) as user_id"
    return spark.range(0, 90_000, numPartitions=16).selectExpr(
        user_id_expr, "xxhash64(id) as order_id"
    )


def test_lifetime_stats_use_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of("user_lifetime_stats")
    [schema] = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert len(schema.split(",")) == 7
    assert "IsNotNull(user_id)" in plan and count_operators(plan, "Exchange") == 2


def test_analytics_job_prunes_processed_log_columns(spark, space, tmp_path, capsys):
    orders = [avro_message(0), avro_message(1, None, user_id="", category="")]
    feed = Feed(spark, tmp_path, "order_log").send(*orders, *orders)
    await_all(processor.start_processor(feed.stream(), *make_pricing_dfs(spark), space))
    [query] = apps.start_analytics(space, [windows.CATEGORY_REVENUE])
    await_all(query)
    query.explain()
    [scanned_columns] = re.findall(
        r"FileScan parquet \[(.*?)\]", capsys.readouterr().out
    )
    assert set(re.findall(r"(\w+)#", scanned_columns)) == {*ENVELOPE, "category", NET}
    assert values(
        windows.category_revenue_table(space).read(), "category", "revenue"
    ) == [("", 3.0), ("drinks", 2.7)]


def test_top_spenders_avoids_global_sort(plan_of):
    plan = plan_of("top_spenders")
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_avro_is_decoded_once_in_arrow_batches(plan_of):
    plan = plan_of("avro_ingest")
    assert (
        count_operators(plan, "ArrowEvalPython") == 1 and "BatchEvalPython" not in plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "enrich_orders",
        "consumer_lag",
        "menu_item_ranking",
        "unknown_users",
        "lag_outlook",
    ],
)
def test_queries_do_not_force_broadcast_of_input_tables(plan_of, large_cluster, name):
    assert "Broadcast" not in plan_of(name)


@pytest.mark.parametrize(
    "name",
    [
        "enrich_as_of",
        "commit_latency",
        "commit_rewinds",
        "lag_history",
        "running_spend",
    ],
)
def test_ordered_lookups_avoid_cross_joins_single_partitions_and_python_udfs(
    plan_of, short_slices, name
):
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python", plan_of(name))


def test_profile_join_spreads_skewed_key_across_partitions(spark, large_cluster):
    profiles_df = spark.range(5000).selectExpr(
        "string(id) as user_id", "'Ana' as name", "'GOLD' as tier"
    )
    assert (
        max_partition_fraction(
            enrichment.with_customer(make_skewed_orders(spark), profiles_df)
        )
        < 0.1
    )


@pytest.mark.parametrize(
    "name", ["menu_item_ranking", "reprocessed_orders", "replay_dead_letters"]
)
def test_messages_are_deduplicated_before_joins(
    spark, data_root, tmp_path, large_cluster, monkeypatch, name
):
    for table in INPUT_TABLES:
        rows = pq.read_table(data_root / "sf0.001" / f"{table}.parquet")
        duplicates = (
            rows.take([0] * 50_000)
            if table in ("order_history", "order_log")
            else rows.slice(0, 0)
        )
        pq.write_table(
            pa.concat_tables([rows, duplicates]), tmp_path / f"{table}.parquet"
        )
    dataframe_cls = type(spark.range(0))
    join_input_counts = []
    original_join = dataframe_cls.join

    def counting_join(left_df, right_df, *args):
        join_input_counts.extend([left_df.count(), right_df.count()])
        return original_join(left_df, right_df, *args)

    monkeypatch.setattr(dataframe_cls, "join", counting_join)
    named_queries()[name](spark, str(tmp_path))
    assert 0 < max(join_input_counts) < 5000


def test_join_aggregates_spreads_skewed_key_across_partitions(spark, large_cluster):
    orders_df = make_skewed_orders(spark)
    assert (
        max_partition_fraction(
            join_aggregates(
                orders_df, orders_df.groupBy("user_id").count(), ["user_id"]
            )
        )
        < 0.1
    )


def test_cached_join_spreads_skewed_key_across_partitions(spark, large_cluster):
    orders_df = make_skewed_orders(spark)
    with cached(
        join_aggregates(
            orders_df, orders_df.groupBy("user_id").count(), ["user_id"], "inner"
        )
    ) as joined_df:
        assert max_partition_fraction(joined_df) < 0.1
