"""Score each document with a leave-one-out Stupid Backoff language model.

A word's score is the relative frequency of the longest n-gram ending in it that occurs in the corpus, times a fixed
penalty per backoff step (Brants et al., "Large language models in machine translation", 2007). The model is as large as
the corpus, so it is never collected or broadcast. Instead, the job runs as a distributed join:

1. Each block of documents is exploded into n-grams, which are counted and partitioned by hash.
2. Each hash partition aggregates its count table and joins it to the n-grams of each block.
3. The counts are shuffled back to their source block, where the scores are summed per document.

N-grams are pre-aggregated per block, so frequent ones cause no partition skew. Each block-partition pair is shuffled as
one row of packed columns, about a fifth of the size of one row per n-gram. To keep those rows large, the fan-out per
task is capped at a few thousand partitions. Beyond that, steps 1 and 3 become a multi-level shuffle: relay tasks merge
the output of a group of blocks for a range of partitions and repartition it more finely. One relay level scales to
200 TB.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tillroll.llm.cluster import compute_num_partitions
from tillroll.llm.texts import (
    Words,
    rebatch_by_size,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    mix64,
    sanitized_text,
)

_BYTES_PER_WORD = 6
_ROW_BYTES = 32

_EXPLODED_SCHEMA = "n int, shard int, block long, grams binary, counts binary"
_JOINED_SCHEMA = "n int, shard int, block long, counts binary"
_SCORES_SCHEMA = (
    "doc_id long, n_words long, n_unknown long, n_backed_off long, log10_score double"
)


def score_documents(
    docs: DataFrame,
    order: int = 3,
    penalty: float = 0.4,
    block_bytes: int = 8 << 20,
    shard_grams: int = 2 << 20,
    fan_out_bits: int = 12,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_unknown`, `n_backed_off`, `log10_score` and `perplexity` for each document.

    All n-grams of up to `order` words are counted over the full `text`. A document's own counts are subtracted before
    it is scored; otherwise every n-gram would match and nothing would back off. Text is split on ASCII whitespace, and
    only A-Z is lowercased. The first words of a text use the available context without penalty. A word that occurs in
    no other document is unknown, and is scored with a count of one and an additional `penalty`.

    `log10_score` is the sum over all words, and `perplexity` is `10 ** (-log10_score / n_words)`. A null or empty text
    scores 0 and has a null perplexity. Duplicate rows produce one output row; rows with the same or a null `doc_id`
    but different texts are separate documents. Other columns are ignored.

    N-grams are identified by a hash whose width grows with the corpus, keeping the collision rate at about one in a
    million. Each task holds `block_bytes` of text or `shard_grams` n-grams, with a fan-out of 2 ** `fan_out_bits`.
    """
    texts = docs.select(F.col("doc_id").cast("long"), sanitized_text())
    sizes = docs.groupBy("doc_id").agg(
        F.count("*").alias("rows"), F.sum(F.octet_length("text")).alias("bytes")
    )
    num_rows, num_ids, num_bytes = (
        value or 0
        for value in sizes.agg(F.sum("rows"), F.count("*"), F.sum("bytes")).first()
    )
    if num_ids < num_rows:
        texts = texts.distinct()

    shard_bits = (
        compute_num_partitions(num_bytes // _BYTES_PER_WORD, shard_grams) - 1
    ).bit_length()
    scorer = _BackoffScorer(
        order,
        penalty,
        shard_bits,
        math.ceil(shard_bits / compute_num_partitions(shard_bits, fan_out_bits)),
    )
    block_id = F.pmod(
        F.xxhash64("doc_id", "text"),
        F.lit(compute_num_partitions(num_bytes + num_rows * _ROW_BYTES, block_bytes)),
    )
    exploded = (
        texts.withColumn("block", block_id)
        .groupBy("block")
        .applyInArrow(lambda rows: scorer.explode(rows), _EXPLODED_SCHEMA)
    )
    joined = scorer.with_corpus_counts(exploded, scorer.bits_per_level)
    cogrouped = (
        texts.withColumn("block", block_id)
        .groupBy("block")
        .cogroup(joined.groupBy("block"))
    )
    scores = cogrouped.applyInArrow(
        lambda rows, counts: scorer.score(rows, counts), _SCORES_SCHEMA
    )
    return scores.withColumn(
        "perplexity", F.expr("pow(10, try_divide(-log10_score, n_words))")
    )


@dataclass(frozen=True)
class _BackoffScorer:
    order: int
    penalty: float
    shard_bits: int
    bits_per_level: int

    @property
    def hash_bits(self) -> int:
        return min(64, max(48, 40 + self.shard_bits))

    def explode(self, block: pa.Table) -> pa.Table:
        block_id = block["block"][0].as_py()
        ngram_counts = (
            (n, np.unique(hashes, return_counts=True))
            for n, _, hashes in self._grams(_tokenize_block(block))
        )
        return pa.concat_tables(
            self._dealt(n, block_id, *table, self.bits_per_level)
            for n, table in ngram_counts
        )

    def with_corpus_counts(self, exploded: DataFrame, prefix_bits: int) -> DataFrame:
        """Replace each row's local counts with corpus-wide counts. `shard` is the top `prefix_bits` of the hash."""
        if prefix_bits == self.shard_bits:
            return exploded.groupBy("n", "shard").applyInArrow(
                lambda rows: _CountTable(rows).joined(), _JOINED_SCHEMA
            )
        next_bits = min(prefix_bits + self.bits_per_level, self.shard_bits)

        def group_by_relay() -> GroupedData:
            relay_id = F.shiftright("block", self.bits_per_level)
            return exploded.withColumn("relay", relay_id).groupBy("n", "shard", "relay")

        def merge_and_reshard(rows: pa.Table) -> pa.Table:
            table = _CountTable(rows)
            return self._dealt(
                rows["n"][0].as_py(),
                rows["relay"][0].as_py(),
                table.grams,
                table.counts,
                next_bits,
            )

        def join_totals(rows: pa.Table, totals: pa.Table) -> pa.Table:
            return _CountTable(rows).joined(
                _decompress_integers(totals.sort_by("shard")["counts"])[0]
            )

        totals = self.with_corpus_counts(
            group_by_relay().applyInArrow(merge_and_reshard, _EXPLODED_SCHEMA),
            next_bits,
        )
        totals = totals.withColumn(
            "whole", F.shiftright("shard", next_bits - prefix_bits)
        )
        return (
            group_by_relay()
            .cogroup(totals.groupBy("n", "whole", "block"))
            .applyInArrow(join_totals, _JOINED_SCHEMA)
        )

    def score(self, block: pa.Table, joined: pa.Table) -> pa.Table:
        words = _tokenize_block(block)
        doc_indices = words.owners
        matched_order = np.zeros(len(doc_indices), np.int64)
        for n, mask, hashes in self._grams(words):
            packed_counts = joined.filter(pc.field("n") == n).sort_by("shard")["counts"]
            counts = np.zeros(len(doc_indices), np.int64)
            counts[mask] = _leave_one_out_counts(
                hashes,
                doc_indices[mask],
                _decompress_integers(packed_counts)[0].view(np.int64),
            )
            if n == 0:
                frequency = 1 / np.maximum(counts, 1)
                context_counts = counts
            else:
                matched = counts > 0
                frequency[matched] = counts[matched] / np.maximum(
                    context_counts[matched], counts[matched]
                )
                matched_order[matched] = n
                context_counts = np.roll(counts, 1)

        backoff_steps = (
            np.minimum(concat_ranges(1, words.counts), self.order) - matched_order
        )
        scores = np.log10(frequency) + backoff_steps * math.log10(self.penalty)
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "n_words": words.counts,
                "n_unknown": np.bincount(
                    doc_indices[matched_order == 0], minlength=len(block)
                ),
                "n_backed_off": np.bincount(
                    doc_indices[backoff_steps > 0], minlength=len(block)
                ),
                "log10_score": np.bincount(doc_indices, scores, len(block)).astype(
                    np.float64
                ),
            }
        )

    def _dealt(
        self,
        n: int,
        block_id: int,
        ngrams: np.ndarray,
        counts: np.ndarray,
        prefix_bits: int,
    ) -> pa.Table:
        """Partition sorted, distinct n-gram hashes and their counts by hash prefix, with one packed row per shard."""
        shards = ngrams >> np.uint64(self.hash_bits - prefix_bits)
        rows = []
        starts = run_starts(shards).tolist()
        for start, end in zip(starts, [*starts[1:], len(ngrams)]):
            deltas = np.diff(ngrams[start:end], prepend=np.uint64(0))
            rows.append(
                (
                    n,
                    int(shards[start]),
                    block_id,
                    _compress_integers(deltas),
                    _compress_integers(counts[start:end]),
                )
            )
        fields = {
            "n": pa.int32(),
            "shard": pa.int32(),
            "block": pa.int64(),
            "grams": pa.binary(),
            "counts": pa.binary(),
        }
        return pa.Table.from_struct_array(pa.array(rows, pa.struct(fields)))

    def _grams(self, words: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each n with a mask of the words that end a complete n-gram and the hashes of those n-grams.

        All words share a single 0-gram, so its count is the corpus word count.
        """
        positions = concat_ranges(1, words.counts)
        for n, ngrams in enumerate(
            chain([np.zeros_like(words.hashes)], words.grams(self.order))
        ):
            mask = positions >= n
            yield n, mask, ngrams[mask] >> np.uint64(64 - self.hash_bits)


def _tokenize_block(block: pa.Table) -> Words:
    chunks = [Words.of(batch["text"]) for batch in rebatch_by_size(block.to_batches())]
    return Words(
        np.concatenate([c.hashes for c in chunks]),
        lengths_to_offsets(np.concatenate([c.counts for c in chunks])),
    )


class _CountTable:
    """The distinct n-grams (`grams`) in one partition and their aggregated `counts`."""

    def __init__(self, rows: pa.Table):
        deltas, offsets = _decompress_integers(rows["grams"])
        prefix_sums = np.cumsum(deltas)
        hashes = prefix_sums - np.repeat(
            prefix_sums[offsets[:-1]] - deltas[offsets[:-1]], np.diff(offsets)
        )
        self.grams, inverse = np.unique(hashes, return_inverse=True)
        self.counts = np.bincount(
            inverse, _decompress_integers(rows["counts"])[0].view(np.int64)
        ).astype(np.int64)
        self._senders = rows.select(["n", "shard", "block"])
        self._matches = np.split(inverse, offsets[1:-1])

    def joined(self, counts: np.ndarray | None = None) -> pa.Table:
        """Join `counts` back to the n-grams of each input row, defaulting to this table's aggregated counts."""
        counts = self.counts if counts is None else counts
        return self._senders.append_column(
            "counts",
            pa.array([_compress_integers(counts[idx]) for idx in self._matches]),
        )


def _leave_one_out_counts(
    ngrams: np.ndarray, doc_indices: np.ndarray, corpus_counts: np.ndarray
) -> np.ndarray:
    """Count each n-gram in all other documents. `corpus_counts` has one entry per distinct n-gram, in hash order."""
    doc_ngram_ids = _dense_ranks(ngrams + mix64(doc_indices.view(np.uint64)))
    return (
        corpus_counts[_dense_ranks(ngrams)] - np.bincount(doc_ngram_ids)[doc_ngram_ids]
    )


def _dense_ranks(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1]


def _compress_integers(values: np.ndarray) -> bytes:
    """Compress each byte plane separately, least significant first, omitting unused high bytes."""
    import zstandard

    width = max(1, (int(values.max()).bit_length() + 7) // 8)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width]
    stream = zstandard.ZstdCompressor(level=1).compressobj(planes.size)
    chunks = [
        stream.compress(plane.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([bytes([width]), *chunks, stream.flush()])


def _decompress_integers(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decompress all rows and return the concatenated integers and the row offsets."""
    import zstandard

    decompress = zstandard.ZstdDecompressor().decompress
    row_planes = [
        np.frombuffer(decompress(data[1:]), np.uint8).reshape(data[0], -1)
        for data in column.to_pylist()
    ]
    offsets = lengths_to_offsets([planes.shape[1] for planes in row_planes])
    value_bytes = np.zeros((offsets[-1], 8), np.uint8)
    for planes, start, end in zip(row_planes, offsets, offsets[1:]):
        for byte_index, plane in enumerate(planes):
            value_bytes[start:end, byte_index] = plane
    return value_bytes.view("<u8").ravel(), offsets
