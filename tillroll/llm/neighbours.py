"""Approximate nearest neighbour search using multiprobe cross-polytope LSH, reranked by exact distance.

Each hash applies three pseudo-random rotations (random sign flips and a fast Hadamard transform) to a unit vector and
returns the nearest signed axis. Queries also probe the buckets of the next-nearest axes (Andoni, Indyk, Laarhoven,
Razenshteyn and Schmidt, "Practical and optimal LSH for angular distance", 2015). Vectors and probes are shuffled by
bucket, so neither side is broadcast. The bucket count scales with the corpus, and large buckets are split into tiles.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tillroll.llm.cluster import (
    broadcast_if_small,
    compute_num_partitions,
    broadcast_model,
)
from tillroll.llm.texts import concat_ranges
from tillroll.session import written_out

_NUM_ROTATIONS = 3
_MIN_BITS = 4
_MAX_MATRIX_CELLS = 1 << 20
_NEIGHBOURS_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class CrossPolytopeIndex:
    """LSH index for `dims`-dimensional vectors, with `tables` hash tables of 2 ** `bits` buckets each.

    A query probes `probes` buckets per table. `recall` is the recall measured on the queries used to fit the index.
    """

    dims: int
    bits: int
    tables: int = 12
    probes: int = 1
    seed: int = 0
    recall: float | None = None

    def buckets(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return each vector's top `num_probes` bucket ids per table. Bucket ids are unique across tables."""
        batch_size = max(
            1, _MAX_MATRIX_CELLS // (self.tables * 2 * self._width * num_probes)
        )
        return np.concatenate(
            [
                self._best(vectors[i : i + batch_size], num_probes)
                for i in range(0, len(vectors), batch_size)
            ]
        )

    @property
    def _width(self) -> int:
        return 1 << (self.dims - 1).bit_length()

    def _best(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the top-scoring buckets. Each combines one axis per hash and is scored by the summed projections."""
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit_vectors = np.zeros((len(vectors), 1, self._width), np.float32)
        unit_vectors[:, 0, : self.dims] = scaled / np.linalg.norm(
            scaled, axis=1, keepdims=True
        )
        shape = len(vectors), self.tables, -1
        buckets = np.broadcast_to(np.arange(self.tables)[:, None], (*shape[:2], 1))
        scores = np.zeros(buckets.shape, np.float32)
        rng = np.random.default_rng(self.seed)
        for bits_used in range(0, self.bits, self._width.bit_length()):
            bits = min(self.bits - bits_used, self._width.bit_length())
            rotated = unit_vectors
            for signs in rng.choice(
                np.float32([-1, 1]), (_NUM_ROTATIONS, self.tables, self._width)
            ):
                rotated = hadamard_transform(rotated * signs)
            axes = rotated[..., : 1 << bits - 1]
            projections = np.concatenate([axes, -axes], axis=2)
            candidate_scores = (scores[..., None] + projections[:, :, None, :]).reshape(
                shape
            )
            top_idx = _top_k_indices(candidate_scores, num_probes)
            scores = np.take_along_axis(candidate_scores, top_idx, axis=2)
            buckets = (
                np.take_along_axis(buckets, top_idx >> bits, axis=2) << bits
                | top_idx & (1 << bits) - 1
            )
        return buckets.reshape(len(vectors), -1)


def hadamard_transform(vectors: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform along the last axis, whose length must be a power of two."""
    width = vectors.shape[-1]
    for _ in range(width.bit_length() - 1):
        even, odd = vectors[..., 0::2], vectors[..., 1::2]
        vectors = np.concatenate([even + odd, even - odd], axis=-1)
    return vectors * width**-0.5


def fit_index(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = 10,
    target_recall: float = 0.97,
    sample_size: int = 200,
    bucket_rows: int = 512,
    tables: int = 12,
) -> CrossPolytopeIndex:
    """Fit an index with about `bucket_rows` vectors per bucket, adding probes until it reaches `target_recall`.

    Recall is measured on at most `sample_size` queries, sampled by id hash, against a brute-force search of the full
    corpus. The index uses the most common vector dimension in the corpus.
    """
    dim_counts = (
        _filter_valid_vectors(corpus).groupBy(F.size("vector").alias("dims")).count()
    )
    dims, num_rows = dim_counts.orderBy(F.desc("count"), "dims").first() or (1, 0)
    index = CrossPolytopeIndex(
        dims,
        max(
            _MIN_BITS, (compute_num_partitions(num_rows, bucket_rows) - 1).bit_length()
        ),
        tables,
    )
    sample = (
        _filter_valid_vectors(queries, dims)
        .distinct()
        .orderBy(F.xxhash64("vec_id"), "vector")
        .limit(sample_size)
        .toArrow()
    )
    if not len(sample):
        return index
    ground_truth = _find_exact_neighbours(
        _filter_valid_vectors(corpus, dims), sample, k
    ).toArrow()
    if not len(ground_truth):
        return index

    neighbour_buckets = index.buckets(_to_matrix(ground_truth), 1)
    expected_buckets = [
        neighbour_buckets[ground_truth["query_id"].to_numpy() == query_id]
        for query_id in sample["vec_id"].to_pylist()
    ]
    num_probes = 1
    while True:
        probed_buckets = index.buckets(_to_matrix(sample), num_probes)
        recall = np.concatenate(
            [
                np.isin(expected, probed).any(axis=1)
                for expected, probed in zip(expected_buckets, probed_buckets)
            ]
        ).mean()
        if recall >= target_recall or num_probes >= 1 << index.bits:
            return replace(index, probes=num_probes, recall=float(recall))
        num_probes += 1 + num_probes // 4


def find_nearest_neighbours(
    corpus: DataFrame,
    queries: DataFrame,
    index: CrossPolytopeIndex,
    k: int = 10,
    tile_rows: int = 2048,
) -> DataFrame:
    """Return each query's `k` approximate nearest neighbours as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. `score` is the double-precision Euclidean
    distance between the original vectors. Ties are broken by ascending `vec_id`, and a query never matches its own id.
    A query with fewer than `k` candidates in its buckets falls back to a full scan of one hash table, so it returns
    fewer than `k` neighbours only if the corpus has no more.

    A row is skipped if its id is null, or its vector is null, all zeros, does not match the index dimension, or has a
    null or non-finite component. Rows that share an id are deduplicated, keeping the smallest distance.
    """
    vectors = written_out(
        _with_buckets(_filter_valid_vectors(corpus, index.dims).distinct(), index, 1)
    )
    probes = written_out(
        _with_buckets(
            _filter_valid_vectors(queries, index.dims).distinct(), index, index.probes
        )
    )
    neighbours = written_out(_search_buckets(vectors, probes, k, tile_rows))

    complete_query_ids = neighbours.filter(F.col("rank") == k).selectExpr(
        "query_id AS vec_id"
    )
    incomplete_queries = probes.join(complete_query_ids, "vec_id", "left_anti")
    if incomplete_queries.isEmpty():
        return neighbours
    full_scan_probes = incomplete_queries.withColumn(
        "buckets", F.expr(f"sequence(0L, {(1 << index.bits) - 1}L)")
    )
    complete_results = neighbours.join(
        complete_query_ids.toDF("query_id"), "query_id", "left_semi"
    )
    return complete_results.union(
        _search_buckets(vectors, written_out(full_scan_probes), k, tile_rows)
    )


def _filter_valid_vectors(df: DataFrame, dims: int | None = None) -> DataFrame:
    vectors = df.selectExpr("bigint(vec_id)", "embedding AS vector").filter(
        "vec_id IS NOT NULL AND exists(vector, x -> x != 0) AND forall(vector, x -> abs(x) < double('inf'))"
    )
    return vectors if dims is None else vectors.filter(F.size("vector") == dims)


def _to_matrix(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    vectors = (
        batch["vector"].combine_chunks()
        if isinstance(batch, pa.Table)
        else batch["vector"]
    )
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(batch), -1)


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    if k == 1:
        return values.argmax(axis=-1, keepdims=True)
    return np.argsort(-values, axis=-1, kind="stable")[..., :k]


def _with_buckets(
    df: DataFrame, index: CrossPolytopeIndex, num_probes: int
) -> DataFrame:
    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = index.buckets(_to_matrix(batch), num_probes)
            offsets = np.arange(len(batch) + 1) * buckets.shape[1]
            yield batch.append_column(
                "buckets", pa.ListArray.from_arrays(offsets, buckets.ravel())
            )

    return df.mapInArrow(
        assign_buckets, df.withColumn("buckets", F.lit(None).cast("array<long>")).schema
    )


def _search_buckets(
    vectors: DataFrame, probes: DataFrame, k: int, tile_rows: int
) -> DataFrame:
    """Split each bucket into a grid of tiles (vectors by row, probes by column) and merge the per-tile top `k`."""

    def explode_buckets(df: DataFrame) -> DataFrame:
        return df.select("vec_id", "vector", F.explode("buckets").alias("bucket"))

    def count_splits(df: DataFrame, count_col: str) -> DataFrame:
        return (
            explode_buckets(df)
            .groupBy("bucket")
            .agg(F.ceil(F.count("*") / tile_rows).alias(count_col))
        )

    grid = broadcast_if_small(
        written_out(
            count_splits(vectors, "rows").join(
                count_splits(probes, "columns"), "bucket"
            )
        )
    )

    def group_by_tile(df: DataFrame, salt_axis: str, replica_axis: str) -> GroupedData:
        tile_exprs = (
            f"pmod(xxhash64(vec_id, vector), {salt_axis}s) AS {salt_axis}",
            f"explode(sequence(0L, {replica_axis}s - 1)) AS {replica_axis}",
        )
        tiled = (
            explode_buckets(df)
            .join(grid, "bucket")
            .selectExpr("vec_id", "vector", "bucket AS tiled", *tile_exprs)
        )
        return tiled.groupBy("tiled", "row", "column")

    def rerank(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return _find_k_nearest(queries, candidates, k).drop_columns("vector")

    tiles = group_by_tile(probes, "column", "row").cogroup(
        group_by_tile(vectors, "row", "column")
    )
    deduplicated = (
        tiles.applyInArrow(rerank, _NEIGHBOURS_SCHEMA)
        .groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
    )
    return _top(deduplicated, k).select("query_id", "rank", "vec_id", "score")


def _top(neighbours: DataFrame, k: int) -> DataFrame:
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return neighbours.withColumn("rank", rank).filter(F.col("rank") <= k)


def _find_exact_neighbours(corpus: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    broadcast_queries = broadcast_model(corpus.sparkSession, queries)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_k_nearest(
                broadcast_queries.value, pa.Table.from_batches([batch]), k
            ).to_batches()

    vector_type = corpus.schema["vector"].dataType.simpleString()
    return _top(
        corpus.distinct().mapInArrow(
            search_partition, f"{_NEIGHBOURS_SCHEMA}, vector {vector_type}"
        ),
        k,
    )


def _find_k_nearest(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Shortlist candidates with a matrix product, allowing for rounding error, then rerank by exact distance."""
    candidate_vectors = _to_matrix(candidates)
    candidate_ids = candidates["vec_id"].to_numpy()
    query_vectors = _to_matrix(queries)
    query_ids = queries["vec_id"].to_numpy()
    squared_norms = (candidate_vectors**2).sum(axis=1)
    batch_size = max(1, _MAX_MATRIX_CELLS // len(candidate_vectors))
    results = []
    for start in range(0, len(query_vectors), batch_size):
        batch, is_self_match = (
            query_vectors[start : start + batch_size],
            query_ids[start : start + batch_size, None] == candidate_ids,
        )
        approx_scores = np.where(
            is_self_match, np.inf, squared_norms - 2 * batch @ candidate_vectors.T
        )
        kth = min(k, len(candidate_ids)) - 1
        threshold = np.partition(approx_scores, kth, axis=1)[:, kth] + 1e-10 * (
            squared_norms.max() + (batch**2).sum(axis=1)
        )
        query_idx, candidate_idx = np.nonzero(
            ~(approx_scores > threshold[:, None]) & ~is_self_match
        )
        chunks = np.array_split(
            np.arange(len(query_idx)),
            compute_num_partitions(
                len(query_idx) * candidate_vectors.shape[1], _MAX_MATRIX_CELLS
            ),
        )
        distances = np.concatenate(
            [
                np.sqrt(
                    (
                        (
                            batch[query_idx[chunk]]
                            - candidate_vectors[candidate_idx[chunk]]
                        )
                        ** 2
                    ).sum(axis=1)
                )
                for chunk in chunks
            ]
        )
        top_idx = np.lexsort((candidate_ids[candidate_idx], distances, query_idx))[
            concat_ranges(0, np.bincount(query_idx)) < k
        ]
        results.append(
            (start + query_idx[top_idx], candidate_idx[top_idx], distances[top_idx])
        )
    query_idx, candidate_idx, distances = map(np.concatenate, zip(*results))
    vectors = candidates["vector"].take(candidate_idx)
    return pa.table(
        {
            "query_id": query_ids[query_idx],
            "vec_id": candidate_ids[candidate_idx],
            "score": distances,
            "vector": vectors,
        }
    )
