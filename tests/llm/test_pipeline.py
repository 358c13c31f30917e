import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import SYLLABLES, make_documents_df, prose
from tillroll.llm.tokenizer import read_vocabulary
from tillroll.session import written_out


def test_each_stage_drops_expected_documents(spark):
    clean_rows = [
        (i * 60 + seed, prose(seed, lang=lang), lang)
        for i, lang in enumerate(SYLLABLES)
        for seed in range(60)
    ]
    edge_case_rows = [
        (None, prose(500), None, None),
        clean_rows[3],
        (200, prose(501, 60_000, per_line=50)),
    ]
    dropped_by_stage = {
        "language_id": [
            (300, None),
            (301, ""),
            (302, "1 2 3 " * 50),
            (303, "совсем другой язык " * 20, None),
        ],
        "quality_rules": [
            (310, prose(502, 10)),
            (311, prose(503).replace(" ", "$$$ ")),
            (312, prose(504, 10) * 9),
        ],
        "line_dedup": [(320, prose(1))],
        "near_dedup": [(330, prose(2, per_line=17))],
    }
    boilerplate_row = (340, f"{prose(505)}\n{prose(4, 30)}")
    docs = make_documents_df(
        spark,
        [
            *clean_rows,
            *edge_case_rows,
            boilerplate_row,
            *(row for rows in dropped_by_stage.values() for row in rows),
        ],
    )
    expected_dtypes = docs.dtypes
    expected_ids = {row.doc_id for row in docs.collect()}

    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = written_out(stage(spark, docs, ""))
        expected_ids -= {row[0] for row in dropped_by_stage[name]}
        assert docs.dtypes == expected_dtypes
        assert {
            row.doc_id for row in docs.select("doc_id").collect()
        } == expected_ids, name
    assert docs.count() == len(expected_ids)
    cleaned_row = docs.filter("doc_id = 340").select("text", "n_chars", "score").first()
    assert cleaned_row == (prose(505), len(prose(505)), "extra")

    plan = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    assert {row.doc_id for row in plan} == expected_ids and all(
        row.n_tokens > 0 for row in plan
    )


def test_empty_input(spark, tmp_path):
    make_documents_df(spark, [], clashing=False).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_keeps_most_high_quality_and_drops_most_low_quality_documents(
    spark, data_dir, given_labels
):
    packed_ids = {row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()}
    high_quality_ids, low_quality_ids = (
        {doc_id for doc_id, row in given_labels.items() if row["quality"] == label}
        for label in (1, 0)
    )
    assert len(packed_ids & high_quality_ids) > 0.8 * len(high_quality_ids) and len(
        packed_ids & low_quality_ids
    ) < 0.05 * len(low_quality_ids)


def test_language_id_without_labels_keeps_texts_with_letters(spark):
    docs = make_documents_df(
        spark,
        [
            (1, prose(1), None),
            (2, prose(2, lang="de"), None),
            (3, "1 2 3", None),
            (4, None, None),
        ],
    )
    assert sorted(
        row.doc_id for row in corpus_pipeline.language_id(spark, docs, "").collect()
    ) == [1, 2]


def test_resumes_after_failure_and_sequences_match_cleaned_texts(
    spark, tmp_path, monkeypatch
):
    texts = {1: prose(1), 2: prose(2, 5000, lang="de"), 3: prose(3, lang="fr")}
    make_documents_df(spark, texts.items(), clashing=False).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    def append_exclamation_mark(spark, docs, sf_dir):
        return docs.selectExpr("doc_id", "concat(text, '!') AS text")

    def fail_stage(spark, docs, sf_dir):
        return docs.selectExpr("string(raise_error('stopped')) AS text")

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("cleaning", append_exclamation_mark), ("packing", fail_stage)],
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.prepare_corpus(spark, str(tmp_path), f"{tmp_path}/out")
    assert [path.name for path in (tmp_path / "out").glob("[a-z]*")] == ["cleaning"]

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("cleaning", fail_stage), ("packing", corpus_pipeline.packing)],
    )
    sequences = corpus_pipeline.prepare_corpus(spark, str(tmp_path), f"{tmp_path}/out")[
        "sequences"
    ].collect()
    pieces = sorted(
        (
            doc_id,
            start,
            np.frombuffer(row.token_ids, "<u4")[offset : offset + length].tolist(),
        )
        for row in sequences
        for offset, length, doc_id, start in row.pieces
    )
    tokenizer = Tokenizer.from_buffer(read_vocabulary())
    assert len(pieces) > len(texts)
    for doc_id, text in texts.items():
        tokens = [
            token
            for piece_doc_id, _, token_ids in pieces
            if piece_doc_id == doc_id
            for token in token_ids
        ]
        assert tokens == tokenizer.encode(f"{text}!").ids
