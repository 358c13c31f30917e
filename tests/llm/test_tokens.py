import hashlib
import os
import random
import struct
import sys
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import make_documents_df, prose
from tillroll.llm import queries, tokens
from tillroll.llm.merge_automaton import ByteTransducer, MergeAutomaton
from tillroll.llm.tokenizer import DEFAULT_FILE, compile_tokenizer, read_vocabulary
from tillroll.llm.word_splitter import WordSplitter

EDGE_CASE_FRAGMENTS = [
    *"aaeelrstvmd''   \n\t1.!é中😀\x00\x1c\x85\xa0 ",
    "<|endoftext|>",
    "<|endof",
    "the",
    "ing",
]


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    )


def reference_token_ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def apply_merges_sequentially(word, merges):
    parts = [bytes([byte]) for byte in word]
    for pair in merges:
        i = 0
        while i < len(parts) - 1:
            if (parts[i], parts[i + 1]) == pair:
                parts[i : i + 2] = [b"".join(pair)]
            i += 1
    return parts


@st.composite
def merge_lists(draw):
    vocab, merges = [b"a", b"b"], []
    for _ in range(draw(st.integers(0, 8))):
        left = draw(st.sampled_from(vocab))
        right = draw(st.sampled_from(vocab))
        if left + right not in vocab:
            vocab.append(left + right)
            merges.append((left, right))
    return merges


@settings(deadline=None, database=None, max_examples=60)
@given(merge_lists())
def test_automaton_accepts_exactly_the_canonical_bpe_sequences(merges):
    automaton = MergeAutomaton(merges)
    for path in product([*b"ab", *range(256, len(automaton.labels))], repeat=3):
        states = [automaton.START, *(automaton.target[label] for label in path)]
        path_tokens = [automaton.labels[label] for label in path]
        assert all(map(automaton.has_arc, states, path)) == (
            apply_merges_sequentially(b"".join(path_tokens), merges) == path_tokens
        )


@settings(deadline=None, database=None, max_examples=60)
@given(
    merge_lists(), st.text("ab", min_size=1, max_size=40), st.sampled_from([8, 1024])
)
def test_transducer_emits_token_count_deltas_regardless_of_max_states(
    merges, word, max_states
):
    transducer = ByteTransducer(MergeAutomaton(merges), max_states)
    deltas = transducer.token_counts(
        np.frombuffer(word.encode(), np.uint8), np.array([0]), np.array([len(word)])
    )
    prefix_counts = [
        len(apply_merges_sequentially(word[: i + 1].encode(), merges))
        for i in range(len(word))
    ]
    assert deltas.cumsum().tolist() == prefix_counts


def test_word_splitter_matches_reference_for_all_code_points(library):
    code_points = [
        code_point
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    ]
    splitter = WordSplitter()
    for start in range(0, len(code_points), 60_000):
        text = "a" + "".join(map(chr, code_points[start : start + 60_000]))
        expected_lengths = [
            len(piece) for piece, _ in library.pre_tokenizer.pre_tokenize_str(text)
        ]
        assert (
            np.diff(
                np.flatnonzero(splitter.word_starts(text.encode(), np.array([0])))
            ).tolist()
            == expected_lengths
        )


def test_tokenizer_matches_reference_on_contractions_whitespace_and_special_tokens(
    library,
):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(12)))
        for _ in range(5000)
    ]
    expected = [reference_token_ids(library, text) for text in texts]
    tokenizer = compile_tokenizer(read_vocabulary())
    encoded = tokenizer.encode(pa.array(texts))
    assert encoded.to_pylist() == expected
    assert tokenizer.count(pa.array(texts)).tolist() == [len(ids) for ids in expected]
    assert tokenizer.decode(encoded).to_pylist() == texts


def test_counts_and_round_trips_edge_case_rows(spark, library):
    long_texts = [
        "a" * 300_001,
        "".join(prose(1, 900).split()),
        "it's 12 o'clock.\n\n" * 70_000,
    ]
    rows = [
        *enumerate([None, "", " ", "<|endoftext|>", *long_texts]),
        (None, "no id"),
        (9, "twice"),
        (9, "twice"),
    ]
    docs_df = make_documents_df(spark, rows)
    expected = [reference_token_ids(library, text) for _, text in rows]
    counts = (
        tokens.count_tokens(docs_df)
        .select("doc_id", "n_bytes", "n_tokens", "x")
        .collect()
    )
    assert counts == [
        (doc_id, len((text or "").encode()), len(ids), "extra")
        for (doc_id, text), ids in zip(rows, expected)
    ]
    decoded = (
        tokens.decode(tokens.encode(docs_df))
        .select("token_ids", "text")
        .toArrow()
        .to_pydict()
    )
    assert decoded == {"token_ids": expected, "text": [text or "" for _, text in rows]}


def test_empty_input(spark):
    docs_df = make_documents_df(spark, [])
    assert (
        tokens.count_tokens(docs_df).collect()
        == tokens.decode(tokens.encode(docs_df, packed=True)).collect()
        == []
    )


def test_handles_invalid_token_ids_and_invalid_utf8(spark, library):
    partial_emoji_ids = reference_token_ids(library, "😀")[:1]
    token_ids_df = spark.createDataFrame(
        [(None,), ([64, None, -5, 99_999, 65],), (partial_emoji_ids,)],
        "token_ids array<int>",
    )
    assert [row.text for row in tokens.decode(token_ids_df).collect()] == [
        "",
        "ab",
        library.decode(partial_emoji_ids),
    ]
    # Synthetic test data: intentionally invalid UTF-8.
    invalid_utf8_df = spark.sql("SELECT string(x'61ff62') AS text")
    assert tokens.encode(invalid_utf8_df).first().token_ids == reference_token_ids(
        library, "a�b"
    )


def test_rejects_unsupported_vocabularies():
    with pytest.raises(ValueError, match="byte-level"):
        compile_tokenizer(
            read_vocabulary(
                os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
            )
        )
    with pytest.raises(ValueError, match="earlier merges"):
        MergeAutomaton([(b"ab", b"c"), (b"a", b"b")])


def test_queries_match_reference_tokenizer(spark, data_dir, given_docs, library):
    expected_counts, expected_digests = [], []
    for doc_id, doc in sorted(given_docs.items()):
        ids = reference_token_ids(library, doc["text"])
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        expected_counts.append(
            (doc_id, len(doc["text"].encode()), len(ids), len(ids) > 1024)
        )
        expected_digests.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert sorted(queries.token_counts(spark, data_dir).collect()) == expected_counts
    assert sorted(queries.bpe_round_trip(spark, data_dir).collect()) == expected_digests
