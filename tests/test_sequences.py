import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.rows import make_df, values
from tillroll.operators import sequences
from tillroll.operators.sequences import (
    SLICE_ROWS_SETTING,
    Running,
    Sequences,
    as_of,
    running,
)

SCHEMA = {"place": "bigint", "key": "string", "value": "bigint"}


def make_skewed_rows(num_rows, null_share):
    """Generate skewed rows: about a third share one hot key and another third have a null key."""
    rng = random.Random(3)
    return [
        {
            "place": index,
            "key": rng.choice(["hot", None, f"key-{rng.randrange(100)}"]),
            "value": None if rng.random() < null_share else rng.randint(-50, 50),
        }
        for index in range(num_rows)
    ]


@pytest.mark.parametrize("slice_rows, null_share", [(8, 0.95), (50, 0.2), (10**6, 0.2)])
def test_running_aggregates_match_reference_for_any_slice_size(
    spark, configure, slice_rows, null_share
):
    configure(SLICE_ROWS_SETTING, slice_rows)
    rows = make_skewed_rows(1500, null_share)
    values_by_key = defaultdict(list)
    expected = []
    for row in rows:
        preceding = [value for value in values_by_key[row["key"]] if value is not None]
        values_by_key[row["key"]].append(row["value"])
        non_null = [value for value in values_by_key[row["key"]] if value is not None]
        aggregates = [
            agg_fn(non_null) if non_null else None for agg_fn in (sum, min, max)
        ]
        expected.append(
            (
                row["place"],
                len(values_by_key[row["key"]]),
                *aggregates,
                preceding[-1] if preceding else None,
            )
        )

    measures = {
        "rows": Running.count(),
        "total": Running.sum("value"),
        "least": Running.min("value"),
        "most": Running.max("value"),
        "previous": Running.last("value").before(),
    }
    assert (
        values(
            running(make_df(spark, SCHEMA, rows), ["key"], ["place"], **measures),
            "place",
            *measures,
        )
        == expected
    )


def test_as_of_join_forward_fills_across_slices_without_updates(spark, short_slices):
    rows = make_skewed_rows(1500, null_share=0.98)
    expected, latest_by_key = [], {}
    for row in rows:
        if row["value"] is not None:
            latest_by_key[row["key"]] = row["value"]
        expected.append((row["place"], latest_by_key.get(row["key"])))
    df = make_df(spark, SCHEMA, rows)
    result_df = as_of(
        df.drop("value"),
        df.filter("value is not null"),
        ["key"],
        "place",
        value=Running.last("value"),
    )
    assert values(result_df, "place", "value") == expected


def test_hot_key_is_split_into_small_slices(spark, configure):
    configure(SLICE_ROWS_SETTING, 1000)
    df = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, -1, id % 5000) as key", "0 as time", "id"
    )
    slice_sizes_df = (
        Sequences(df, ["key"], ["time", "id"])
        .sliced(df)
        .groupBy("key", "_slice")
        .count()
    )
    assert slice_sizes_df.select(F.max("count")).first()[0] < 4000


def test_split_points_are_capped_to_bound_plan_size(spark, configure):
    configure(SLICE_ROWS_SETTING, 8)
    df = spark.range(400_000).selectExpr("0 * id as key", "id")
    slicer = Sequences(df, ["key"], ["id"])
    assert (
        slicer.sliced(df).select("_slices").first()[0] == sequences.MAX_SPLIT_POINTS + 1
    )
    numbered_df = slicer.running(df, place=Running.count())
    assert numbered_df.filter("place != id + 1").isEmpty()
