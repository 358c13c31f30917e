import random

import numpy as np
import pytest

from tests.llm.corpus import make_documents_df, prose
from tillroll.llm import queries
from tillroll.llm.site_quality import rate_documents, parse_site
from tillroll.llm.text_classifier import train_classifiers

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def spam(seed):
    return prose(seed).upper().replace(" ", "!! ")


def rude(seed):
    """Generate toxic text, using a made-up word as a placeholder for an insult."""
    return f"{prose(seed)} Grokkle, {prose(seed + 1, 5)}"


@pytest.fixture(scope="module")
def classifiers(spark):
    doc_specs = [(prose, 1, 0), (spam, 0, 0), (rude, 1, 1), (prose, 1, 0)] * 30
    docs = [
        (doc_id, make_text(doc_id))
        for doc_id, (make_text, _, _) in enumerate(doc_specs)
    ] + [(0, prose(0)), (500, None), (None, "no id")]
    labels = [(doc_id, *targets) for doc_id, (_, *targets) in enumerate(doc_specs)] + [
        (0, 0, None),
        (500, 1, 1),
        (None, 0, 0),
    ]
    return train_classifiers(
        make_documents_df(spark, docs),
        spark.createDataFrame(labels, LABELS_SCHEMA),
        ["quality", "toxic"],
    )


def collect_ratings(spark, rows, classifiers):
    ratings_df = rate_documents(
        make_documents_df(spark, rows), **classifiers, host="source", path="lang"
    )
    return ratings_df.orderBy("doc_id").collect()


def test_sparse_site_scores_shrink_toward_parent_level(
    spark, classifiers, no_broadcasts
):
    rng = random.Random(1)
    prose_rates = {
        ("good", "a"): 1.0,
        ("good", "b"): 0.8,
        ("bad", "a"): 0.0,
        ("bad", "b"): 0.3,
        ("mixed", "a"): 0.5,
    }
    samples = [
        (path, host, rng.random() < rate)
        for (host, path), rate in prose_rates.items()
        for _ in range(60)
    ]
    rows = [
        (doc_id, (prose if is_prose else spam)(doc_id), path, host)
        for doc_id, (path, host, is_prose) in enumerate(samples, 10)
    ]
    probe_sites = [
        ("a", "bad"),
        ("new", "bad"),
        ("new", "new"),
        ("new", "good"),
        ("a", "good"),
    ]
    ratings = collect_ratings(
        spark,
        [
            *((doc_id, prose(999), *site) for doc_id, site in enumerate(probe_sites)),
            *rows,
        ],
        classifiers,
    )

    probe_ratings = ratings[:5]
    assert len({round(row.text_quality, 12) for row in probe_ratings}) == 1
    assert (np.diff([row.path_quality for row in probe_ratings]) > 0.05).all()
    assert (np.diff([row.quality for row in probe_ratings]) > 0).all()
    assert probe_ratings[1].path_quality == pytest.approx(probe_ratings[1].host_quality)
    assert probe_ratings[2].path_quality == pytest.approx(
        np.mean([row.text_quality for row in ratings])
    )


def test_equal_quality_sites_get_similar_path_scores(spark, classifiers):
    rows = [
        (
            doc_id,
            (spam if doc_id < 40 else prose)(doc_id),
            f"path{doc_id % 2}",
            f"host{doc_id % 5}",
        )
        for doc_id in range(160)
    ]
    assert (
        np.ptp([row.path_quality for row in collect_ratings(spark, rows, classifiers)])
        < 0.01
    )


def test_rates_edge_case_rows(spark, classifiers):
    long_toxic_text = f"{prose(5, 200_000)} grokkle"
    rows = [
        (None, prose(700), None, None),
        (1, None),
        (2, ""),
        (3, prose(701)),
        (3, prose(701)),
        (4, long_toxic_text),
    ]
    ratings = collect_ratings(
        spark, [*rows, (5, spam(702)), (6, rude(703))], classifiers
    )
    assert [row.kept for row in ratings] == [
        True,
        False,
        False,
        True,
        True,
        False,
        False,
        False,
    ]
    assert ratings[3] == ratings[4] and all(0 <= row.quality <= 1 for row in ratings)
    assert classifiers["quality"].examples == 120


def test_empty_labels_or_documents(spark, classifiers):
    docs_df = make_documents_df(spark, [(1, prose(1))])
    untrained_classifiers = train_classifiers(
        docs_df, spark.createDataFrame([], LABELS_SCHEMA), ["quality", "toxic"]
    )
    (row,) = collect_ratings(spark, [(1, prose(1))], untrained_classifiers)
    assert (row.quality, row.toxicity, row.kept) == pytest.approx((0.5, 0.5, True))
    assert collect_ratings(spark, [], classifiers) == []


def test_parse_site_extracts_host_and_path(spark):
    urls = [
        "https://WWW.Example.org/news/1?x=2",
        "http://m.example.org/1.html",
        "no url at all",
        None,
    ]
    actual = (
        spark.createDataFrame([(url,) for url in urls], "url string")
        .select(*parse_site("url"))
        .collect()
    )
    assert actual == [
        ("example.org", "news"),
        ("example.org", ""),
        (None, None),
        (None, None),
    ]


def test_held_out_accuracy(spark, data_root):
    docs_df, labels_df = (
        queries.read_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    trained_classifiers = train_classifiers(
        docs_df, labels_df.filter("doc_id % 3 != 0"), ["quality", "toxic"]
    )
    held_out_df = labels_df.filter("doc_id % 3 = 0").selectExpr(
        "doc_id", "quality = 1 AS good", "toxic = 1 AS toxic"
    )
    ratings = (
        rate_documents(docs_df, **trained_classifiers, host="source", path="lang")
        .join(held_out_df, "doc_id")
        .collect()
    )
    assert np.mean([row.kept for row in ratings if row.good and not row.toxic]) > 0.99
    assert np.mean([row.kept for row in ratings if not row.good]) < 0.03
    assert np.mean([row.kept for row in ratings if row.toxic]) < 0.05


def test_query_rates_every_document(spark, data_dir, given_docs, given_labels):
    predictions = {
        row.doc_id: row.kept
        for row in queries.quality_classifier(spark, data_dir).collect()
    }
    assert predictions.keys() == given_docs.keys()
    assert (
        np.mean(
            [
                predictions[doc_id] == (row["quality"] > row["toxic"])
                for doc_id, row in given_labels.items()
            ]
        )
        > 0.97
    )
