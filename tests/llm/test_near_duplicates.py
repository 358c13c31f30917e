import random

import numpy as np
import pytest

from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    prose,
    find_similar_pairs,
    split_words,
)
from tillroll.llm import queries
from tillroll.llm.near_duplicates import (
    HammingIndex,
    drop_near_duplicates,
    find_near_duplicates,
)


def brute_force_near_duplicates(rows):
    words = [split_words(text, ascii_lower=True) for _, text in rows]
    shingle_sets = [
        frozenset(tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1)) if w)
        for w in words
    ]
    labels = [(doc_id, row_idx) for row_idx, (doc_id, _) in enumerate(rows)]
    for pair in find_similar_pairs(shingle_sets, 75):
        min_label, max_label = sorted(labels[i] for i in pair)
        labels = [min_label if label == max_label else label for label in labels]
    return sorted(
        (doc_id, len(shingles), label, doc_id == label)
        for (doc_id, _), shingles, (label, _) in zip(rows, shingle_sets, labels)
    )


def collect_near_duplicates(spark, rows):
    return (
        find_near_duplicates(make_documents_df(spark, rows))
        .drop("text_hash")
        .orderBy("doc_id", "component_id")
        .collect()
    )


def make_numbered_words(prefix, start, count):
    return " ".join(f"{prefix}{i}" for i in range(start, start + count))


def test_signatures_within_radius_always_share_a_bucket(spark):
    index, rng = HammingIndex(), random.Random(3)

    def make_signature(errors_per_chunk):
        symbols = (
            [rng.randrange(1, 1 << index.bits) for _ in range(errors)]
            for errors in errors_per_chunk
        )
        return [
            sum(
                s << index.bits * position
                for s, position in zip(chunk, rng.sample(range(4), 4))
            )
            for chunk in symbols
        ]

    # In the worst case, mismatches are spread evenly across chunks. With one more, no chunk is close enough to match.
    worst_case_signatures = [
        make_signature(rng.sample([2] * 19 + [1], 20)) for _ in range(30)
    ]
    rows = enumerate([[0] * 20, *worst_case_signatures, make_signature([2] * 20)])
    nodes_df = spark.createDataFrame(list(rows), "node long, signature array<long>")
    keys = index.keys(nodes_df).collect()
    zero_node_keys = {row.key for row in keys if row.node == 0}
    assert {row.node for row in keys if row.key in zero_node_keys} == set(range(31))
    within_radius_df = nodes_df.selectExpr("*", "array_repeat(0L, 20) AS zero").filter(
        index.within_radius("signature", "zero")
    )
    assert {row.node for row in within_radius_df.collect()} == set(range(31))


def test_signature_distance_distribution_matches_independent_minhashes():
    index = HammingIndex()
    elements = np.random.default_rng(1).integers(0, 2**64, (3000, 40), np.uint64)
    left_signatures, right_signatures = (
        index.signatures(part.ravel(), np.arange(3000) * 35)
        for part in (elements[:, :35], elements[:, 5:])
    )
    distances = sum(
        ((left_signatures ^ right_signatures) >> 15 * position & 0x7FFF != 0).sum(
            axis=1
        )
        for position in range(4)
    )
    assert distances.mean() == pytest.approx(80 * 0.25, rel=0.02)
    assert distances.var() == pytest.approx(80 * 0.25 * 0.75, rel=0.1)


def test_large_clusters_transitive_matches_and_threshold_boundary(spark, no_broadcasts):
    base, passage = prose(1, 200), prose(2, 70)
    texts = [apply_random_edits(base, seed, 1 + seed % 12) for seed in range(120)]
    texts += [f"{passage} {prose(100 + seed, 5 + seed)}" for seed in range(60)]
    texts += [make_numbered_words("chain", 10 * step, 100) for step in range(30)]
    texts += [
        make_numbered_words("at", 0, 34),
        make_numbered_words("at", 0, 44),
        make_numbered_words("under", 0, 33),
        make_numbered_words("under", 0, 43),
    ]
    texts += [prose(3)] * 110
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    assert collect_near_duplicates(spark, rows) == brute_force_near_duplicates(rows)


def test_edge_case_rows(spark):
    long_text = make_numbered_words("w", 0, 150_000)
    texts = [
        None,
        None,
        "",
        " \n",
        "Few  words",
        "few\twords",
        "fewwords",
        "École",
        "école",
        long_text,
        f"{long_text} more",
    ]
    rows = [*enumerate(texts), (4, "Few  words"), (5, "another text under one id")]
    null_id_rows = [(None, "few words", None, None)] * 2
    assert collect_near_duplicates(spark, [*null_id_rows, *rows]) == [
        (None, 1, None, True)
    ] * 2 + brute_force_near_duplicates(rows)


def test_keeps_one_row_per_duplicate_group(spark):
    text = prose(1)
    docs = make_documents_df(
        spark,
        [
            (3, text),
            (2, apply_random_edits(text, 1, 1)),
            (2, apply_random_edits(text, 1, 1)),
            (4, None),
            (None, text),
        ],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert [row.doc_id for row in deduped_df.orderBy("doc_id").collect()] == [
        None,
        2,
        4,
    ]


def test_empty_input(spark):
    assert collect_near_duplicates(spark, []) == []


def test_query_matches_brute_force(spark, data_dir, given_docs):
    expected = brute_force_near_duplicates(
        [(doc_id, doc["text"]) for doc_id, doc in given_docs.items()]
    )
    assert sorted(queries.near_dedup(spark, data_dir).collect()) == expected
