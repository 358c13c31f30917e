"""Near-duplicate document detection using b-bit MinHash signatures and a multi-index Hamming join.

By the pigeonhole principle, signatures within a small Hamming distance must have a chunk with very few mismatches. Each
chunk is indexed once for every way of masking that many positions, so all pairs within the radius share a bucket
(Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index hashing", 2012).

Only the connected components are needed, so all-pairs comparison within a bucket is avoided:

1. Documents with identical shingle sets are deduplicated into one node.
2. The members of a bucket are compared with its most central member, which connects duplicates in linear time.
3. Members still outside their bucket's largest component are compared with the rest. Two exact bounds prune these
   candidates: one excludes documents that only share a passage, and a parity bitmap rejects heavily edited variants.

Every pair within the radius is thus verified on its full sets, already connected, or proven to be below the threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.cluster import broadcast_if_small, written_out
from tillroll.llm.texts import (
    Words,
    rebatch_by_size,
    lengths_to_offsets,
    run_starts,
    mix64,
    sanitized_text,
)
from tillroll.operators.components import connected_components
from tillroll.operators.joins import join_aggregates

_HOT_BUCKET_PAIR_THRESHOLD = 256
_PARITY_WORDS = 16
_SET_KEY_COLUMNS = ["n_shingles", "first_sum", "second_sum"]


@dataclass(frozen=True)
class HammingIndex:
    """A multi-index over signatures of `chunks` * `places` MinHash values, each `bits` bits wide.

    A chunk matches with up to `errors` mismatches. The defaults find every pair that differs in at most 39 of 80
    positions. Sets with a similarity of 0.75 differ in 20 on average, and in more than 39 for about one pair in a
    million; at 0.8, for two in a billion.
    """

    chunks: int = 20
    places: int = 4
    errors: int = 1
    bits: int = 15

    def __post_init__(self) -> None:
        if self.places * self.bits > 63 or not 0 <= self.errors < self.places:
            raise ValueError(
                "a chunk must fit into 63 bits, and have more places than errors"
            )

    @property
    def radius(self) -> int:
        return self.chunks * (self.errors + 1) - 1

    def signatures(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return one row of packed chunks per shingle set. The sets begin at `starts` and must be non-empty."""
        values = (shingles >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        multipliers = (
            mix64(np.arange(1, self.chunks * self.places + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        minhashes = np.array(
            [
                np.minimum.reduceat(values * multiplier, starts)
                for multiplier in multipliers
            ],
            np.uint64,
        )
        truncated = (mix64(minhashes.T) >> np.uint64(64 - self.bits)).astype(np.int64)
        return (
            truncated.reshape(-1, self.chunks, self.places)
            << self.bits * np.arange(self.places)
        ).sum(axis=2)

    def keys(self, nodes: DataFrame) -> DataFrame:
        """Explode each `node` into one row per bucket `key` that its `signature` hashes to."""
        masks = [
            f"{sum(subset)}L"
            for subset in combinations(self._place_masks(), self.places - self.errors)
        ]
        chunks = nodes.selectExpr("node", "posexplode(signature) AS (number, chunk)")
        masked = chunks.selectExpr("*", f"explode(array({', '.join(masks)})) AS mask")
        return masked.selectExpr("xxhash64(number, mask, chunk & mask) AS key", "node")

    def within_radius(self, left_col: str, right_col: str) -> Column:
        """Check whether two signatures are within the Hamming radius.

        Adding ones to the low bits of each position carries any difference into its top bit, and those are counted.
        """
        top_bits = sum(mask & ~(mask >> 1) for mask in self._place_masks())
        low_bits = sum(self._place_masks()) - top_bits
        xors = (f"({left_col}[{i}] ^ {right_col}[{i}])" for i in range(self.chunks))
        distance = " + ".join(
            f"bit_count(((({x} & {low_bits}L) + {low_bits}L) | {x}) & {top_bits}L)"
            for x in xors
        )
        return F.expr(f"{distance} <= {self.radius}")

    def _place_masks(self) -> list[int]:
        return [
            (1 << self.bits) - 1 << self.bits * position
            for position in range(self.places)
        ]


def find_near_duplicates(
    docs: DataFrame,
    percent: int = 75,
    shingle_words: int = 5,
    index: HammingIndex = HammingIndex(),
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `n_shingles`, `component_id` and `kept` for each input row.

    Each full `text` is represented as its set of shingles of `shingle_words` words, stored as 64-bit hashes; a shorter
    text is a single shingle. Words are split on ASCII whitespace, and only A to Z are lowercased. Documents are linked
    if their Jaccard similarity is at least `percent`. `component_id` is the smallest `doc_id` in the connected
    component, and that document is marked `kept`. A `percent` well below 75 needs an `index` that allows more errors.

    Rows with no words, a null text or a null `doc_id` are never linked and always kept. Duplicate rows get the same
    result, and rows that share only a `doc_id` are each evaluated on their own text. Other columns are ignored.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("text_hash"),
        sanitized_text(),
    )
    sketches = written_out(_build_sketches(texts, shingle_words, index))
    nodes = written_out(_deduplicate_sets(sketches))
    keys = index.keys(nodes)
    members = written_out(
        join_aggregates(
            keys, keys.groupBy("key").count().filter("count > 1"), ["key"], "inner"
        )
    )
    sets = written_out(_build_shingle_sets(texts, nodes, members, shingle_words, index))

    components = written_out(
        connected_components(
            _verify_pairs(
                _pair_with_bucket_centres(members, sets), sets, index, percent
            )
        )
    )
    extra_edges = _verify_pairs(
        _find_cross_component_pairs(members, components, sets, percent),
        sets,
        index,
        percent,
    )
    if not extra_edges.isEmpty():
        components = written_out(
            connected_components(components.toDF("a", "b").union(extra_edges))
        )
    return _label_rows(sketches, nodes, components)


def drop_near_duplicates(docs: DataFrame, **options: object) -> DataFrame:
    """Keep one row per component from `find_near_duplicates`, preserving all columns and all unlinked rows."""
    labelled = find_near_duplicates(docs, **options).filter(
        "n_shingles > 0 AND doc_id IS NOT NULL"
    )
    row_counts = labelled.groupBy("doc_id", "text_hash", "kept").count()
    duplicate_keys = written_out(row_counts.filter("NOT kept OR count > 1"))
    key_count = duplicate_keys.count()

    def filter_docs(keys: DataFrame, how: str) -> DataFrame:
        join_condition = (docs["doc_id"] == keys["doc_id"]) & (
            F.xxhash64(docs["text"]) == keys["text_hash"]
        )
        return docs.join(broadcast_if_small(keys, key_count), join_condition, how)

    unique_docs = filter_docs(duplicate_keys, "left_anti")
    kept_duplicate_keys = duplicate_keys.filter("kept")
    if kept_duplicate_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_docs(kept_duplicate_keys, "left_semi").dropDuplicates(["doc_id", "text"])
    )


def _compute_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingles of each text as one flat array, with the offsets that delimit the texts."""
    words = Words.of(texts)
    *_, ngrams = words.grams(shingle_words)
    sets = []
    for start, end in zip(words.offsets.tolist(), words.offsets[1:].tolist()):
        sorted_shingles = np.sort(
            ngrams[max(start, min(start + shingle_words, end) - 1) : end]
        )
        sets.append(sorted_shingles[run_starts(sorted_shingles)])
    return np.concatenate(sets), lengths_to_offsets(
        [len(shingles) for shingles in sets]
    )


def _build_sketches(
    texts: DataFrame, shingle_words: int, index: HammingIndex
) -> DataFrame:
    """Compute each set's signature and a fingerprint of two independent hash sums. Both are zero for an empty set."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            shingles, offsets = _compute_shingles(batch["text"], shingle_words)
            sizes = np.diff(offsets)
            signatures = np.zeros((len(batch), index.chunks), np.int64)
            signatures[sizes > 0] = index.signatures(shingles, offsets[:-1][sizes > 0])
            sums = (
                np.diff(lengths_to_offsets(hashes.view(np.int64))[offsets])
                for hashes in (shingles, mix64(shingles))
            )
            names = ["doc_id", "text_hash", *_SET_KEY_COLUMNS, "signature"]
            yield pa.record_batch(
                [
                    batch["doc_id"],
                    batch["text_hash"],
                    sizes,
                    *sums,
                    _to_list_array(signatures),
                ],
                names,
            )

    schema = "doc_id long, text_hash long, n_shingles long, first_sum long, second_sum long, signature array<long>"
    return texts.mapInArrow(sketch_batches, schema)


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Assign a `node` ID to each distinct set, keeping its first document as the representative."""
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    first_doc = F.min(F.struct("doc_id", "text_hash", "signature")).alias("first")
    return (
        valid_sketches.groupBy(*_SET_KEY_COLUMNS)
        .agg(first_doc)
        .select(
            F.monotonically_increasing_id().alias("node"), *_SET_KEY_COLUMNS, "first.*"
        )
    )


def _build_shingle_sets(
    texts: DataFrame,
    nodes: DataFrame,
    members: DataFrame,
    shingle_words: int,
    index: HammingIndex,
) -> DataFrame:
    """Build the full shingle set of each node that shares a bucket. `centrality` is the total size of those buckets."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            shingles, offsets = _compute_shingles(batch["text"], shingle_words)
            parity = np.zeros((len(batch), _PARITY_WORDS), np.uint64)
            indices = (
                np.repeat(np.arange(len(batch)), np.diff(offsets)),
                (shingles >> 6) % _PARITY_WORDS,
            )
            np.bitwise_xor.at(parity, indices, np.uint64(1) << (shingles & 63))
            columns = {
                "n_shingles": np.diff(offsets),
                "signature": _to_list_array(index.signatures(shingles, offsets[:-1])),
                "parity": _to_list_array(parity.view(np.int64)),
                "shingles": pa.ListArray.from_arrays(offsets, shingles.view(np.int64)),
            }
            yield pa.record_batch(
                {"node": batch["node"], "centrality": batch["centrality"]} | columns
            )

    centrality = members.groupBy("node").agg(F.sum("count").alias("centrality"))
    candidates = written_out(
        nodes.select("doc_id", "text_hash", "node").join(centrality, "node")
    )
    distinct_texts = (
        texts.join(broadcast_if_small(candidates), ["doc_id", "text_hash"])
        .select("node", "centrality", "text")
        .distinct()
    )
    array_fields = "signature array<long>, parity array<long>, shingles array<long>"
    return distinct_texts.mapInArrow(
        shingle_batches, f"node long, centrality long, n_shingles long, {array_fields}"
    )


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _meets_jaccard_threshold(overlap: str, percent: int) -> Column:
    return F.expr(
        f"{100 + percent}L * {overlap} >= {percent}L * (one.n_shingles + other.n_shingles)"
    )


def _passes_parity_filter(percent: int) -> Column:
    """Return the bitmap filter. Each differing bit implies at least one shingle that is in only one of the sets."""
    distance = " + ".join(
        f"bit_count(one.parity[{i}] ^ other.parity[{i}])" for i in range(_PARITY_WORDS)
    )
    return _meets_jaccard_threshold(
        f"shiftright(one.n_shingles + other.n_shingles - ({distance}), 1)", percent
    )


def _join_pair_nodes(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join each pair's `a` and `b` to their rows in `nodes`, aliased as `one` and `other`."""
    return pairs.join(nodes.alias("one"), F.expr("a = one.node")).join(
        nodes.alias("other"), F.expr("b = other.node")
    )


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, index: HammingIndex, percent: int
) -> DataFrame:
    """Return the pairs within the radius that pass the exact Jaccard check, shuffling only the sets it needs."""
    sketches = sets.select("node", "n_shingles", "signature", "parity")
    pair_sketches = _join_pair_nodes(
        pairs,
        broadcast_if_small(sketches, sets.count() * (index.chunks + _PARITY_WORDS)),
    )
    is_candidate = index.within_radius(
        "one.signature", "other.signature"
    ) & _passes_parity_filter(percent)
    candidates = written_out(pair_sketches.filter(is_candidate).select("a", "b"))

    pair_count = candidates.count()
    endpoints = broadcast_if_small(
        candidates.selectExpr("explode(array(a, b)) AS node"), 2 * pair_count
    )
    pair_sets = _join_pair_nodes(
        broadcast_if_small(candidates, pair_count),
        sets.join(endpoints, "node", "left_semi"),
    )
    is_similar = _meets_jaccard_threshold(
        "size(array_intersect(one.shingles, other.shingles))", percent
    )
    return written_out(pair_sets.filter(is_similar).select("a", "b"))


def _pair_with_bucket_centres(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Pair each bucket member with the member that has the highest `centrality`.

    That member is the most similar to all the others, and is typically the original document.
    """
    scored = members.join(broadcast_if_small(sets.select("node", "centrality")), "node")
    centres = scored.groupBy("key").agg(
        F.max(F.struct("centrality", "node"))["node"].alias("b")
    )
    pairs = join_aggregates(
        members, broadcast_if_small(centres, members.count() // 2), ["key"], "inner"
    )
    return pairs.selectExpr("node AS a", "b").filter("a != b").distinct()


def _find_cross_component_pairs(
    members: DataFrame, components: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Find pairs that share a bucket, belong to different components and could still meet the threshold."""
    labelled = members.join(broadcast_if_small(components), "node", "left")
    labelled = labelled.selectExpr(
        "key", "node", "coalesce(component, node) AS component"
    )
    component_counts = labelled.groupBy("key", "component").count()
    largest_component = F.max(F.struct("count", "component")).alias("top")
    buckets = component_counts.groupBy("key").agg(
        F.sum("count").alias("size"), largest_component
    )
    buckets = broadcast_if_small(
        buckets.filter("top.count < size"), members.count() // 2
    )
    mixed_members = written_out(
        join_aggregates(labelled, buckets, ["key"], "inner").selectExpr(
            "key",
            "node",
            "component",
            "component != top.component AS outsider",
            f"(size - top.count) * double(size) > {_HOT_BUCKET_PAIR_THRESHOLD} AS crowded",
        )
    )

    set_count = sets.count()
    shared_counts = broadcast_if_small(
        _count_cross_component_shingles(mixed_members.filter("crowded"), sets),
        set_count,
    )
    entries = mixed_members.join(
        broadcast_if_small(
            sets.select("node", "n_shingles", "parity"), set_count * _PARITY_WORDS
        ),
        "node",
    )
    max_overlap = F.expr("IF(crowded, coalesce(elsewhere, 0), n_shingles)")
    entries = entries.join(shared_counts, "node", "left").withColumn(
        "reach", max_overlap
    )
    entries = written_out(entries.filter(f"100 * reach >= {percent} * n_shingles"))
    join_condition = (
        F.expr(
            "one.key = other.key AND (NOT other.outsider OR one.component < other.component)"
        )
        & _meets_jaccard_threshold("least(one.reach, other.reach)", percent)
        & _passes_parity_filter(percent)
    )
    pairs = (
        entries.filter("outsider")
        .alias("one")
        .join(entries.alias("other"), join_condition)
    )
    return pairs.selectExpr(
        "least(one.node, other.node) AS a", "greatest(one.node, other.node) AS b"
    ).distinct()


def _count_cross_component_shingles(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Count each member's shingles shared with members of other components, an upper bound on its overlap with them."""
    components = broadcast_if_small(
        members.select("node", "component").distinct(), sets.count()
    )
    shingles = sets.join(components, "node").selectExpr(
        "node", "component", "explode(shingles) AS shingle"
    )
    shared = (
        shingles.groupBy("shingle")
        .agg(F.expr("min(component) < max(component) AS spread"))
        .filter("spread")
    )
    return (
        join_aggregates(shingles, shared, ["shingle"], "inner")
        .groupBy("node")
        .agg(F.count("*").alias("elsewhere"))
    )


def _label_rows(
    sketches: DataFrame, nodes: DataFrame, components: DataFrame
) -> DataFrame:
    node_count = components.count()
    joined = nodes.join(broadcast_if_small(components, node_count), "node", "left")
    min_doc_ids = (
        joined.filter("component IS NOT NULL")
        .groupBy("component")
        .agg(F.min("doc_id").alias("smallest"))
    )
    labels = joined.withColumn("component", F.coalesce("component", "node"))
    labels = join_aggregates(
        labels, broadcast_if_small(min_doc_ids, node_count), ["component"]
    )
    rows = sketches.join(
        labels.select(
            *_SET_KEY_COLUMNS, F.coalesce("smallest", "doc_id").alias("label")
        ),
        _SET_KEY_COLUMNS,
        "left",
    )
    component_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("label", "doc_id"))
    is_kept = component_id.eqNullSafe(F.col("doc_id"))
    return rows.select(
        "doc_id",
        "text_hash",
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )
