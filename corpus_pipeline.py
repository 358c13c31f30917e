"""Pipeline that cleans raw documents and builds a packing plan for training sequences.

Each stage consumes the output of the previous stage. Results are materialized as Parquet in the cluster's shared
directory and read back, so losing an executor does not recompute earlier stages. Every stage except the last
preserves its input columns, including extra ones, and every stage returns an empty result for empty input.

When run as a script, it saves each stage's result and the filled sequences to an output directory, and can resume
after an interruption.
"""

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.language import is_identified, train_language_model
from tillroll.llm.line_dedup import drop_repeated_lines
from tillroll.llm.near_duplicates import drop_near_duplicates
from tillroll.llm.packing import fill_sequences, pack_sequences
from tillroll.llm.quality_rules import drop_low_quality
from tillroll.llm.queries import is_held_out, read_table
from tillroll.llm.tokens import count_tokens, encode
from tillroll.session import build_session, written_out
from tillroll.sources.files import HadoopFileSystem


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages labelled in the corpus.

    Documents are classified by their text, even if their label is null or wrong. Duplicate rows are kept or dropped
    together. If there are no labels to train on, every document that contains a letter is kept.
    """
    return docs.filter(
        is_identified(spark, train_language_model(docs.filter(~is_held_out())))
    )


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short, repetitive, or an outlier for its language and source.

    Language and source may be null. Duplicate rows are kept or dropped together.
    """
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates of earlier lines, drop documents that lose all their words, and recompute `n_chars`.

    Null and empty texts are kept. Duplicate rows are not deduplicated against each other.
    """
    return drop_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest `doc_id` per near-duplicate group, and all rows with no words or a null id."""
    return drop_near_duplicates(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document's tokens to sequences, packing duplicate rows once. Null or empty texts get no sequence."""
    return pack_sequences(count_tokens(docs))


STAGES = [
    ("language_id", language_id),
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written_out(stage(spark, docs, sf_dir))
    return docs


def prepare_corpus(
    spark: SparkSession, sf_dir: str, output: str, pad_id: int = 0
) -> dict[str, DataFrame]:
    """Write each stage's result, then the filled `sequences`, to a subdirectory of `output` with the same name.

    A directory is published only once it is complete, and existing directories are reused. An interrupted job therefore
    resumes at its unfinished stage, and a different input needs a different `output`. Returns the tables by name.
    """
    fs, tables = HadoopFileSystem(spark, output), {}

    def get_or_create_table(name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        table_dir = f"{output.rstrip('/')}/{name}"
        if not fs.exists(table_dir):
            with fs.staging(table_dir) as staging_dir:
                compute().write.parquet(staging_dir)
                fs.publish(staging_dir, table_dir)
        tables[name] = spark.read.parquet(table_dir)
        return tables[name]

    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = get_or_create_table(name, partial(stage, spark, docs, sf_dir))
    *_, cleaned_df, plan_df = tables.values()
    get_or_create_table(
        "sequences",
        lambda: fill_sequences(
            plan_df, encode(cleaned_df.select("doc_id", "text"), packed=True), pad_id
        ),
    )
    return tables


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="where the result of each stage goes"
    )
    parser.add_argument(
        "--pad-id",
        type=int,
        default=0,
        help="the token id that fills the end of a sequence",
    )
    args = parser.parse_args()
    for name, df in prepare_corpus(
        build_session("corpus-pipeline"), args.data, args.output, args.pad_id
    ).items():
        print(f"{name}: {df.count():,} rows")


if __name__ == "__main__":
    main()
