import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import make_documents_df, prose, split_words
from tillroll.llm import queries
from tillroll.llm.quality_rules import (
    BASE_STATISTICS,
    drop_low_quality,
    evaluate_quality,
    compute_text_statistics,
)
from tillroll.llm.robust_covariance import chi_squared_quantile, fit_cohorts


def compute_base_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_reference_on_edge_cases(spark):
    rng = random.Random(1)
    texts = [
        None,
        "",
        " \n \n",
        "é😀\xa0x\vy\f<|>",
        "a\na \na\n\n\n",
        "x " * 8,
        "x " * 9,
        "a b c " * 50_000,
    ]
    texts += [
        "".join(rng.choices(["a ", "b ", "b\n"], k=rng.randrange(70)))
        for _ in range(200)
    ]
    stats_df = (
        compute_text_statistics(make_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .select(*BASE_STATISTICS)
    )
    assert stats_df.collect() == [compute_base_statistics(text) for text in texts]


def test_cohort_fit_is_robust_to_20_percent_outliers(spark, no_broadcasts):
    rng = np.random.default_rng(1)
    covariance = np.array([[100, 60, 0], [60, 100, -30], [0, -30, 50]])
    clean = rng.multivariate_normal([5, -5, 0], covariance, 6000)
    contaminated = np.vstack([clean[:2000], rng.normal([60, -60, 0], 2, (500, 3))])
    cohorts = {1: clean, 2: contaminated, 3: np.ones((30, 3)), 4: clean[:29]}
    rows = [(cohort, x) for cohort, points in cohorts.items() for x in points.tolist()]
    fits_df = fit_cohorts(
        spark.createDataFrame(rows, "cohort long, x array<double>"),
        dims=3,
        min_points=30,
    )
    estimates = {
        row.cohort: (row.centre, np.linalg.inv(np.reshape(row.precision, (3, 3))))
        for row in fits_df.collect()
    }

    assert estimates.keys() == {1, 2, 3}
    np.testing.assert_allclose(estimates[1][1], covariance, atol=10)
    np.testing.assert_allclose(estimates[2][0], [5, -5, 0], atol=1)
    assert estimates[2][1][0, 1] > 50 > 0 > np.cov(contaminated.T)[0, 1]
    np.testing.assert_allclose(estimates[3][1], np.eye(3), atol=1e-9)


def test_chi_squared_quantiles():
    assert chi_squared_quantile(0.975, 1) == pytest.approx(5.0239, abs=1e-4)
    assert chi_squared_quantile(0.999, 6) == pytest.approx(22.4577, abs=1e-4)


def test_outliers_are_detected_per_source(spark):
    def make_table_text(seed):
        return prose(seed).replace(" ", " | ")

    rows = [(doc_id, prose(doc_id), "en", None) for doc_id in range(300)]
    rows += [
        (doc_id, make_table_text(doc_id), "en", "tables") for doc_id in range(300, 360)
    ]
    rows += [
        (400, make_table_text(1), "en", None),
        (401, prose(1), "en", "tables"),
        (402, make_table_text(2), "en", "rare"),
    ]
    rows += [(403, prose(2), "en", "rare"), (404, make_table_text(3), None, "rare")]
    results = (
        evaluate_quality(make_documents_df(spark, rows)).orderBy("doc_id").collect()
    )
    assert [row.doc_id for row in results if not row.kept] == [400, 401, 402]
    assert [row.doc_id for row in results if row.distance is None] == [404]


def test_drop_low_quality_applies_base_rules_to_edge_cases(spark):
    repeated_text = f"{prose(1, 15)} x {prose(1, 15)} y "
    rows = [(1, None), (2, ""), (3, prose(1, 19)), (4, prose(1, 20))]
    rows += [(5, repeated_text + prose(2, 68)), (6, repeated_text + prose(2, 67))]
    docs_df = make_documents_df(
        spark,
        [
            *rows,
            (None, prose(3), None, None),
            (None, "short"),
            (4, prose(1, 20)),
            (4, "same id"),
        ],
    )
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert [row.doc_id for row in filtered_df.orderBy("doc_id").collect()] == [
        None,
        4,
        4,
        5,
    ]


def test_empty_input(spark):
    assert evaluate_quality(make_documents_df(spark, [])).collect() == []


def test_query_keeps_high_quality_and_rejects_low_quality_documents(
    spark, data_dir, given_docs, given_labels
):
    results = sorted(queries.quality_rules(spark, data_dir).collect())
    assert [row[:6] for row in results] == [
        (doc_id, *compute_base_statistics(doc["text"]))
        for doc_id, doc in sorted(given_docs.items())
    ]
    eval_rows = [
        row for row in results if row.doc_id in given_labels and not row.base_failed
    ]
    labeled_predictions = [
        (row.kept, given_labels[row.doc_id]["quality"]) for row in eval_rows
    ]
    assert (
        np.mean(
            [kept for kept, is_high_quality in labeled_predictions if is_high_quality]
        )
        > 0.99
    )
    assert (
        np.mean(
            [
                kept
                for kept, is_high_quality in labeled_predictions
                if not is_high_quality
            ]
        )
        < 0.05
    )
