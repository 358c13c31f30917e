import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import make_documents_df, split_words
from tillroll.llm import queries
from tillroll.llm.backoff import score_documents


def brute_force_scores(rows, order=3, penalty=0.4):
    tokenized_docs = [
        (doc_id, tuple(split_words(text, ascii_lower=True)))
        for doc_id, text in dict.fromkeys(rows)
    ]
    counts_per_doc = [
        Counter(
            w[end - n : end]
            for end in range(1, len(w) + 1)
            for n in range(min(order, end) + 1)
        )
        for _, w in tokenized_docs
    ]
    corpus_counts = Counter()
    for doc_counts in counts_per_doc:
        corpus_counts.update(doc_counts)
    result = []
    for (doc_id, words), doc_counts in zip(tokenized_docs, counts_per_doc):
        log_score = num_unknown = num_backoffs = 0
        for end in range(1, len(words) + 1):
            ngram = words[max(0, end - order) : end]
            factor = 1
            while ngram and corpus_counts[ngram] == doc_counts[ngram]:
                ngram, factor = ngram[1:], factor * penalty
            ngram_count = corpus_counts[ngram] - doc_counts[ngram] if ngram else 1
            log_score += math.log10(
                factor
                * ngram_count
                / max(corpus_counts[ngram[:-1]] - doc_counts[ngram[:-1]], 1)
            )
            num_unknown = num_unknown + (not ngram)
            num_backoffs = num_backoffs + (factor < 1)
        result.append(
            (
                doc_id,
                len(words),
                num_unknown,
                num_backoffs,
                log_score,
                10 ** (-log_score / len(words)) if words else None,
            )
        )
    return result


def assert_scores_close(actual, expected):
    actual, expected = (
        sorted(map(tuple, rows), key=lambda row: repr(row[:4]))
        for rows in (actual.collect(), expected)
    )
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    np.testing.assert_allclose(
        np.array(actual, float), np.array(expected, float), rtol=1e-9
    )


def test_matches_hand_computed_scores(spark):
    docs = make_documents_df(
        spark, [(1, "the cat sat"), (2, "the cat ran off"), (3, "The cat sat off x")]
    )
    word_scores = [2 / 7, 2 / 2, 1 / 2, 0.4**2 * 1 / 7, 0.4**3 / 7]
    actual = score_documents(docs).filter("doc_id = 3").first()
    assert actual == pytest.approx(
        (3, 5, 1, 2, math.log10(math.prod(word_scores)), math.prod(word_scores) ** -0.2)
    )


@pytest.mark.parametrize(("order", "fan_out_bits"), [(1, 12), (3, 1), (5, 2)])
def test_handles_skewed_word_across_blocks_and_partitions(spark, order, fan_out_bits):
    rng = random.Random(order)
    rows = [
        (doc_id, " ".join(rng.choices("aaaaaaabcdefghijklmn", k=rng.randrange(60))))
        for doc_id in range(150)
    ]
    docs = make_documents_df(spark, rows).repartition(4)
    scores_df = score_documents(
        docs, order, block_bytes=900, shard_grams=200, fan_out_bits=fan_out_bits
    )
    assert_scores_close(scores_df, brute_force_scores(rows, order))


def test_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "\n"),
        (4, "a b " * 300_000),
        (5, "a b c"),
        (5, "a b c"),
        (5, "b"),
        (None, "a É é"),
    ]
    assert_scores_close(
        score_documents(make_documents_df(spark, rows), block_bytes=100_000),
        brute_force_scores(rows),
    )


def test_single_row_and_empty_input(spark):
    assert_scores_close(
        score_documents(make_documents_df(spark, [(1, "all alone")])),
        brute_force_scores([(1, "all alone")]),
    )
    assert score_documents(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force_and_reuses_exchange(
    spark, data_dir, given_docs, capsys
):
    scores_df = queries.backoff_scores(spark, data_dir)
    assert_scores_close(
        scores_df,
        brute_force_scores(
            [(doc_id, doc["text"]) for doc_id, doc in given_docs.items()]
        ),
    )
    scores_df.explain()
    assert "ReusedExchange" in capsys.readouterr().out
