"""Executor-side text utilities: size-bounded UTF-8 blocks, word splitting and n-gram hashing."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 20

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def sanitized_text() -> Column:
    """Return the `text` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches to about `target_bytes` of `text` each. Texts are never split, so a long one exceeds the target."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        starts = run_starts((lengths.cumsum() - lengths) // target_bytes)
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def map_text_blocks(
    function: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `function` to the `text` column one block at a time, returning a column of `return_type`."""

    def apply_to_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                function(block["text"])
                for block in rebatch_by_size([pa.record_batch({"text": texts})])
            ]
        )

    return F.arrow_udf(apply_to_blocks, return_type)(sanitized_text())


def utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of `texts` and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


class Words(NamedTuple):
    """64-bit word hashes for a batch of texts. Those of text `i` are `hashes[offsets[i]:offsets[i + 1]]`."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array | pa.ChunkedArray, stem_bytes: int | None = None
    ) -> "Words":
        """Lowercase A-Z, split on ASCII whitespace and hash each word, truncated to `stem_bytes` if given."""
        data, offsets = utf8_bytes(texts)
        padded = np.frombuffer(data.lower() + b" " * 8, np.uint8)
        in_word = (padded != 0x20) & (padded - np.uint8(0x09) > 4)
        continues_word = in_word & np.roll(in_word, 1)
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word)
        ends = np.flatnonzero(in_word[:-1] & ~continues_word[1:]) + 1
        if stem_bytes:
            ends = np.minimum(ends, starts + stem_bytes)
        return cls(_hash_spans(padded, starts, ends), np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def grams(self, max_n: int) -> Iterator[np.ndarray]:
        """For n from 1 to `max_n`, yield hashes of the n-grams ending at each word, truncated at a text's start."""
        first_word_idx = self.offsets[:-1][self.counts > 0]
        ngram_hashes = self.hashes
        yield ngram_hashes
        for _ in range(max_n - 1):
            prefix_hashes = np.roll(ngram_hashes, 1)
            prefix_hashes[first_word_idx] = 0
            ngram_hashes = mix64(prefix_hashes * _GOLDEN_RATIO + self.hashes)
            yield ngram_hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def _hash_spans(padded: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span by mixing its 8-byte chunks with their distance from the span's end and summing the results."""
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    chunk_counts = (ends - starts + 7) >> 3
    chunk_starts = np.repeat(starts, chunk_counts) + 8 * concat_ranges(0, chunk_counts)
    remaining_bytes = np.repeat(ends, chunk_counts) - chunk_starts
    chunks = uint64_view[chunk_starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    prefix_sums = np.cumsum(mix64(mix64(chunks) + remaining_bytes.view(np.uint64)))
    return np.diff(prefix_sums[chunk_counts.cumsum() - 1], prepend=np.uint64(0))
