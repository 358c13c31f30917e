import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tillroll.llm import queries
from tillroll.llm.neighbours import (
    CrossPolytopeIndex,
    fit_index,
    hadamard_transform,
    find_nearest_neighbours,
)


def make_vectors_df(spark, rows):
    schema = "vec_id long, embedding array<double>, vector string, bucket string"
    return spark.createDataFrame([(*row, "extra", "extra") for row in rows], schema)


def validate_and_compute_recall(neighbours, points, query_ids):
    """Assert that ranks are correct and scores are exact distances, then return recall@10."""
    hits = 0
    for query_id in query_ids:
        distances = np.sqrt(((points - points[query_id]) ** 2).sum(axis=1))
        query_results = sorted(row for row in neighbours if row.query_id == query_id)
        assert [row.rank for row in query_results] == list(range(1, 11))
        assert [(row.score, row.vec_id) for row in query_results] == sorted(
            (distances[row.vec_id], row.vec_id) for row in query_results
        )
        distances[query_id] = np.inf
        hits += len(
            {row.vec_id for row in query_results}
            & set(np.argsort(distances, kind="stable")[:10].tolist())
        )
    return hits / (10 * len(query_ids))


def test_hadamard_transform_is_orthogonal_with_equal_magnitude_entries():
    matrix = hadamard_transform(np.eye(16))
    np.testing.assert_allclose(matrix @ matrix.T, np.eye(16), atol=1e-12)
    assert set(np.abs(matrix).ravel()) == {0.25}


def test_probes_start_at_primary_bucket_and_cover_all_buckets():
    index = CrossPolytopeIndex(dims=6, bits=6, tables=3)
    points = np.random.default_rng(0).normal(size=(50, 6))
    all_buckets = index.buckets(points, 64)
    assert (all_buckets[:, ::64] == index.buckets(points * 1e9, 1)).all()
    assert (np.sort(all_buckets) == np.arange(3 * 64)).all()


def test_recall_on_default_and_held_out_queries(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    table = pq.read_table(f"{data_dir}/embeddings.parquet").sort_by("vec_id")
    points = np.array(table["embedding"].to_pylist())
    assert (
        validate_and_compute_recall(
            queries.similar_vectors(spark, data_dir).collect(),
            points,
            range(0, len(points), 100),
        )
        >= 0.95
    )

    corpus_df = queries.read_table(spark, data_dir, "embeddings")
    index = fit_index(corpus_df, corpus_df.filter("vec_id % 100 = 0"), bucket_rows=16)
    neighbours = find_nearest_neighbours(
        corpus_df, corpus_df.filter("vec_id % 50 = 7"), index
    ).collect()
    assert index.probes < 2**index.bits / 4
    assert (
        validate_and_compute_recall(neighbours, points, range(7, len(points), 50))
        >= 0.9
    )


def test_varying_norms_and_duplicate_vectors_with_small_tiles(spark, no_broadcasts):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(600, 10)) * rng.lognormal(size=(600, 1))
    points[::3] = points[0]
    corpus_df = make_vectors_df(spark, enumerate(points.tolist()))
    queries_df = corpus_df.filter("vec_id % 5 = 0")
    neighbours = find_nearest_neighbours(
        corpus_df, queries_df, fit_index(corpus_df, queries_df, tables=4), tile_rows=32
    ).collect()
    assert validate_and_compute_recall(neighbours, points, range(0, 600, 5)) >= 0.95
    assert [row.vec_id for row in sorted(neighbours) if row.query_id == 15] == [
        0,
        3,
        6,
        9,
        12,
        18,
        21,
        24,
        27,
        30,
    ]


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    valid_vector_rows = [
        (1, [1.0, 0.0]),
        (2, [-1.0, 0.0]),
        (3, [1.0, 1.0]),
        (3, [1.0, 1.0]),
        (3, [1.0, 9.0]),
        (None, [1.0, 0.0]),
    ]
    corpus_df = make_vectors_df(
        spark, [*valid_vector_rows, *enumerate(invalid_vectors, 10)]
    )
    queries_df = corpus_df.filter("vec_id = 1 OR vec_id >= 10")
    assert sorted(
        find_nearest_neighbours(
            corpus_df, queries_df, fit_index(corpus_df, queries_df)
        ).collect()
    ) == [(1, 1, 3, 1), (1, 2, 2, 2)]


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_empty_or_single_vector_corpus_has_no_neighbours(spark, rows):
    corpus_df = make_vectors_df(spark, rows)
    assert (
        find_nearest_neighbours(
            corpus_df, corpus_df, fit_index(corpus_df, corpus_df)
        ).collect()
        == []
    )
