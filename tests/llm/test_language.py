import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import SYLLABLES, make_documents_df, prose
from tillroll.llm import queries
from tillroll.llm.language import (
    BlendedSpectrum,
    identify_language,
    is_identified,
    train_language_model,
)

EXAMPLES = [
    (i * 20 + seed, prose(seed, 40, lang), lang)
    for i, lang in enumerate(SYLLABLES)
    for seed in range(12)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (900, None, "xx"),
        (901, "12 34", "yy"),
        (902, prose(1, lang="de"), None),
        (None, "abc", "zz"),
    ]
    return train_language_model(
        make_documents_df(spark, [*EXAMPLES, EXAMPLES[0], *invalid_rows])
    )


def test_kernel_counts_shared_ngrams_of_all_lengths():
    (matrix,) = BlendedSpectrum(longest=2, bits=20).presence(pa.array(["abab", "Ab!"]))
    assert (matrix @ matrix.T).tolist() == [[7, 6], [6, 7]]


def test_matches_kernel_ridge_regression_when_all_examples_are_landmarks(model):
    features = np.concatenate(
        list(model.kernel.presence(pa.array([text for _, text, _ in EXAMPLES])))
    ).astype(float)
    features /= np.linalg.norm(features, axis=1, keepdims=True)
    one_hot_labels = [
        [lang == model_lang for model_lang in model.languages]
        for _, _, lang in EXAMPLES
    ]
    expected = features.T @ np.linalg.solve(
        features @ features.T + 0.01 * np.eye(len(EXAMPLES)), one_hot_labels
    )
    assert model.languages == ["de", "en", "fr"]
    np.testing.assert_allclose(model.weights, expected, atol=1e-4)


def test_edge_case_rows(spark, model):
    mixed_language_text = "th " * 400_000 + prose(7, 500, "fr")
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3"),
        (None, prose(99, lang="de"), None, None),
        *[(5, mixed_language_text)] * 2,
    ]
    predictions = (
        identify_language(make_documents_df(spark, rows), model)
        .select("doc_id", "lang_pred", "score", "x")
        .collect()
    )
    assert [row.lang_pred for row in predictions] == [
        "und",
        "und",
        "und",
        "de",
        "fr",
        "fr",
    ]
    assert [row.score for row in predictions[:3]] == [0, 0, 0] and all(
        0.7 < row.score <= 1 for row in predictions[3:]
    )
    assert (
        predictions[4] == predictions[5]
        and predictions[3].doc_id is None
        and predictions[3].x == "extra"
    )


def test_unknown_script_is_not_identified(spark, model):
    docs = make_documents_df(
        spark, [(1, "это совсем другой язык и другие буквы"), (2, prose(50)), (3, None)]
    )
    assert [
        row.doc_id for row in docs.filter(is_identified(spark, model)).collect()
    ] == [2]


def test_empty_input_and_empty_training_set(spark, model):
    empty_df = make_documents_df(spark, [])
    assert identify_language(empty_df, model).collect() == []
    assert (
        identify_language(
            make_documents_df(spark, [(1, "word")]), train_language_model(empty_df)
        )
        .first()
        .lang_pred
        == "und"
    )


def test_breaks_language_ties_alphabetically(spark):
    docs = make_documents_df(spark, [(1, "same text", "fr"), (2, "same text", "de")])
    predictions_df = identify_language(docs, train_language_model(docs))
    assert predictions_df.select("lang_pred", "score").collect() == [("de", 0.5)] * 2


def test_held_out_accuracy(spark, data_dir, given_docs):
    predictions = queries.language_id(spark, data_dir).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in given_docs
    }
    assert (
        np.mean(
            [
                row.lang_pred == given_docs[row.doc_id]["lang"]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (doc_id, text, "secret" if zlib.crc32(b"%d" % doc_id) % 4 == 2 else lang)
        for doc_id, text, lang in EXAMPLES
    ]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    predictions = queries.language_id(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row.lang_pred for row in predictions] == [lang for _, _, lang in EXAMPLES]
