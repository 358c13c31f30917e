"""Compile a byte-level BPE vocabulary file into lookup tables for counting, encoding and decoding on executors."""

import json
import os
import re
from collections.abc import Mapping, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillroll.llm.merge_automaton import ByteTransducer, MergeAutomaton
from tillroll.llm.texts import lengths_to_offsets, concat_ranges, utf8_bytes
from tillroll.llm.word_splitter import WordSplitter

DEFAULT_FILE = "byte_bpe_50k.json"


class _PreTokenizedTexts(NamedTuple):
    """Text bytes split into words and added tokens."""

    data: np.ndarray
    text_offsets: np.ndarray
    word_starts: np.ndarray
    word_ends: np.ndarray
    added_starts: np.ndarray
    added_ids: np.ndarray


class Tokenizer:
    """BPE tokenizer. `ids` and `added` map token bytes to ids. Added tokens are matched whole before word splitting."""

    def __init__(
        self,
        merges: Sequence[tuple[bytes, bytes]],
        ids: Mapping[bytes, int],
        added: Mapping[bytes, int],
    ):
        automaton = MergeAutomaton(merges)
        self.transducer = ByteTransducer(automaton)
        self._splitter = WordSplitter()
        self._id_of_label = np.array(
            [ids[label] for label in automaton.labels], np.int32
        )
        self._label_lengths = np.array([len(label) for label in automaton.labels])
        self._added = dict(added)
        self._added_pattern = re.compile(
            b"|".join(map(re.escape, sorted(added, key=len, reverse=True)))
        )
        id_to_token = {
            token_id: token for token, token_id in (*ids.items(), *added.items())
        }
        self._spellings = pa.array(
            [id_to_token.get(i, b"") for i in range(max(id_to_token) + 2)],
            pa.large_binary(),
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count each text's tokens by summing per-transition counts, without materializing the tokens."""
        pretokenized = self._split(texts)
        count_deltas = self.transducer.token_counts(
            pretokenized.data, pretokenized.word_starts, pretokenized.word_ends
        )
        count_deltas[pretokenized.added_starts] = 1
        return np.diff(lengths_to_offsets(count_deltas)[pretokenized.text_offsets])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids by backtracking through the automaton's labels from the end of each word."""
        pretokenized = self._split(texts)
        starts = pretokenized.word_starts
        ends = pretokenized.word_ends
        last_labels = self.transducer.last_labels(pretokenized.data, starts, ends)
        ids = np.full(len(pretokenized.data), -1, np.int32)
        ids[pretokenized.added_starts] = pretokenized.added_ids
        while len(ends):
            labels = last_labels.take(ends - 1)
            ends = ends - self._label_lengths.take(labels)
            ids[ends] = self._id_of_label.take(labels)
            active = np.flatnonzero(ends > starts)
            starts = starts.take(active)
            ends = ends.take(active)
        token_starts = np.flatnonzero(ids >= 0)
        return pa.ListArray.from_arrays(
            np.searchsorted(token_starts, pretokenized.text_offsets),
            ids.take(token_starts),
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each id list to text. Unknown and null ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        empty_id = len(self._spellings) - 1
        data, offsets = utf8_bytes(
            self._spellings.take(np.where((ids < 0) | (ids > empty_id), empty_id, ids))
        )
        bounds = offsets[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ].tolist()
        return pa.array(
            [
                data[start:end].decode(errors="replace")
                for start, end in zip(bounds, bounds[1:])
            ],
            pa.string(),
        )

    def _split(self, texts: pa.Array) -> _PreTokenizedTexts:
        data, offsets = utf8_bytes(texts)
        matches = [
            (*match.span(), self._added[match[0]])
            for start, end in (
                zip(offsets.tolist(), offsets[1:].tolist()) if self._added else ()
            )
            for match in self._added_pattern.finditer(data, start, end)
        ]
        added_starts, added_ends, added_ids = (
            np.array(matches, np.int64).reshape(-1, 3).T
        )
        is_boundary = self._splitter.word_starts(
            data, np.concatenate([offsets, added_starts, added_ends])
        )
        is_boundary[concat_ranges(added_starts + 1, added_ends - added_starts - 1)] = (
            False
        )
        bounds = np.flatnonzero(is_boundary)
        added_positions = np.searchsorted(bounds, added_starts)
        starts = np.delete(bounds[:-1], added_positions)
        ends = np.delete(bounds[1:], added_positions)
        return _PreTokenizedTexts(
            np.frombuffer(data, np.uint8),
            offsets,
            starts,
            ends,
            added_starts,
            added_ids,
        )


def read_vocabulary(path: str | None = None) -> bytes:
    """Read a `tokenizers` JSON file, defaulting to DEFAULT_FILE in the TOKENIZER_DIR directory.

    The file is only read on the submitting machine.
    """
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_bytes()


def compile_tokenizer(vocabulary: bytes) -> Tokenizer:
    """Build a tokenizer from `tokenizers` JSON, ignoring truncation, padding and post-processor special tokens."""
    config = json.loads(vocabulary)
    _check_supported(config)
    # The format stores a byte as its Latin-1 character if that is visible, and maps the rest to U+0100 and up.
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    to_latin1 = {0x100 + i: byte for i, byte in enumerate(remapped_bytes)}

    def token_to_bytes(token: str) -> bytes:
        return token.translate(to_latin1).encode("latin-1")

    added = {token["content"]: token["id"] for token in config["added_tokens"]}
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    )
    return Tokenizer(
        merges=[(token_to_bytes(left), token_to_bytes(right)) for left, right in pairs],
        ids={
            token_to_bytes(token): token_id
            for token, token_id in config["model"]["vocab"].items()
        },
        added={token.encode(): token_id for token, token_id in added.items()},
    )


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported_options
    ):
        raise ValueError(
            "only plain byte-level BPE can be compiled: no normalizer, word marks, dropout or stripping"
        )
