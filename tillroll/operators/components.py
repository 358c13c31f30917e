"""Connected components by randomised contraction.

Each iteration ranks the nodes at random, merges each into the lowest-ranked node it is known to be connected to, and
continues with the edges that remain between merged nodes. The graph shrinks by a constant factor each time, so even
a chain of a million accounts takes about twenty iterations, each cheaper than the last (Bögeholz, Brand and Todor,
"In-database connected component analysis", 2020). Each task also resolves a bounded number of edges locally, which
speeds up convergence and terminates the algorithm once the graph fits in a single task.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import materialize

LINKS_PER_TASK_SETTING = "spark.tillroll.linksPerTask"
LINKS_PER_TASK = 250_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the columns `a` and `b` with its `component`, identified by one of its member nodes."""
    node_type = edges.schema["a"].dataType.simpleString()
    edges_per_task = int(
        edges.sparkSession.conf.get(LINKS_PER_TASK_SETTING, str(LINKS_PER_TASK))
    )
    edges = materialize(edges.select("a", "b"))
    mappings = []
    for step in count():
        num_tasks = edges.count() // edges_per_task + 1
        ranked = edges.repartition(num_tasks).withColumns(
            {f"rank_{col}": F.xxhash64(col, F.lit(step)) for col in "ab"}
        )
        stars = materialize(
            ranked.mapInArrow(
                _local_star_edges, f"node {node_type}, hub {node_type}, rank bigint"
            )
        )
        if num_tasks == 1:
            break
        mapping = materialize(
            stars.groupBy("node").agg(
                F.min_by("hub", F.struct("rank", "hub")).alias("component")
            )
        )
        mappings.append(mapping)
        edges = stars.select(F.col("node").alias("a"), F.col("hub").alias("b"))
        edges = _relabel(_relabel(edges, "a", mapping).distinct(), "b", mapping).filter(
            "a != b"
        )
        edges = materialize(
            edges.select(
                F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
            ).distinct()
        )

    # Propagate labels from the last iteration back to the first, so the full node set is joined only once.
    labels = stars.select("node", F.col("hub").alias("component"))
    for mapping in reversed(mappings):
        labels = _relabel(mapping, "component", labels)
    return labels


def _relabel(df: DataFrame, name: str, mapping: DataFrame) -> DataFrame:
    new_labels = mapping.select(
        F.col("node").alias(name), F.col("component").alias("_label")
    )
    return (
        df.join(new_labels, name, "left")
        .withColumn(name, F.coalesce("_label", name))
        .drop("_label")
    )


def _local_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition to the lowest-ranked node reachable through that partition's edges."""
    if batch_list := list(batches):
        batch = pa.concat_batches(batch_list)
        endpoints = pa.concat_arrays([batch["a"], batch["b"]]).dictionary_encode()
        node_ids = endpoints.indices.to_numpy()
        rank = np.empty(len(endpoints.dictionary), np.int64)
        rank[node_ids] = np.concatenate([batch["rank_a"], batch["rank_b"]])
        ids_by_rank = np.argsort(rank)
        hub_ids = ids_by_rank[
            _find_component_roots(
                np.argsort(ids_by_rank)[node_ids].reshape(2, -1), len(rank)
            )
        ]
        columns = [
            endpoints.dictionary.take(ids_by_rank),
            endpoints.dictionary.take(hub_ids),
            pa.array(rank[hub_ids]),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["node", "hub", "rank"])


def _find_component_roots(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    parent = np.arange(num_nodes)
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return parent
