"""Queries that run the corpus operators with production settings on `documents`, `labels` and `embeddings`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import tokens
from tillroll.llm.backoff import score_documents
from tillroll.llm.language import identify_language, train_language_model
from tillroll.llm.line_dedup import remove_repeated_lines
from tillroll.llm.near_duplicates import find_near_duplicates
from tillroll.llm.neighbours import fit_index, find_nearest_neighbours
from tillroll.llm.packing import pack_sequences
from tillroll.llm.quality_rules import BASE_STATISTICS, evaluate_quality
from tillroll.llm.site_quality import rate_documents
from tillroll.llm.text_classifier import train_classifiers

CONTEXT_TOKENS = 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Flag a deterministic 25% holdout set, excluded from language model training so accuracy can be measured."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents outside the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_language(
        docs, train_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the model's context window."""
    counts = tokens.count_tokens(read_table(spark, data_dir, "documents"))
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag each group's representative."""
    return find_near_duplicates(read_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that are near duplicates of an earlier line in the corpus."""
    cleaned = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "text",
        F.size("removed_lines").cast("long").alias("n_removed"),
        "removed_lines",
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a plan that packs each document's tokens into training sequences of 512 to 8,192 tokens."""
    return pack_sequences(tokens.count_tokens(read_table(spark, data_dir, "documents")))


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a word trigram backoff model built from all other documents."""
    return score_documents(read_table(spark, data_dir, "documents"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten approximate nearest neighbours of each embedding whose id is a multiple of 100."""
    corpus = read_table(spark, data_dir, "embeddings")
    queries = corpus.filter("vec_id % 100 = 0")
    return find_nearest_neighbours(corpus, queries, fit_index(corpus, queries))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality and toxicity. Documents have no URL, so `source` is the host and `lang` the path."""
    docs = read_table(spark, data_dir, "documents")
    classifiers = train_classifiers(
        docs, read_table(spark, data_dir, "labels"), ["quality", "toxic"]
    )
    return rate_documents(docs, **classifiers, host="source", path="lang")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return tokens.decode(tokens.encode(docs, packed=True)).selectExpr(
        "doc_id",
        f"length(token_ids) DIV {tokens.ID_BYTES} AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and language/source outlier check."""
    evaluated = evaluate_quality(read_table(spark, data_dir, "documents"))
    return evaluated.select(
        "doc_id", *BASE_STATISTICS, "base_failed", "kept", "distance"
    )
