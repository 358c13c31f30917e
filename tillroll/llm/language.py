"""Language identification using kernel ridge regression with a string kernel.

The kernel counts the character n-grams, up to a maximum length, that two texts share, normalized so that
self-similarity is 1 (Ionescu, Popescu and Cahill, "String kernels for native language identification", 2016). The
Nystrom approximation restricts the model to the span of a few landmark texts, so training only needs fixed-size partial
sums from each task. Languages are fitted one-vs-rest.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import evaluate_once
from tillroll.llm.cluster import (
    broadcast_if_small,
    compute_num_partitions,
    broadcast_model,
    written_out,
)
from tillroll.llm.texts import map_text_blocks, sanitized_text

UNDETERMINED = "und"

_TEXTS_PER_BATCH = 16
_EXAMPLES_PER_TASK = 500
_NUM_STRATA = 250
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTERS_ONLY = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else 0x20 for byte in range(256)
)


@dataclass(frozen=True)
class BlendedSpectrum:
    """The kernel's feature space: presence of character n-grams of length 1 to `longest`, hashed to `bits` bits."""

    longest: int = 4
    bits: int = 16

    def presence(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield binary feature matrices with one row per text. Case, ASCII digits and ASCII punctuation are ignored."""
        for start in range(0, len(texts), _TEXTS_PER_BATCH):
            batch = texts.slice(start, _TEXTS_PER_BATCH).to_pylist()
            matrix = np.zeros((len(batch), 1 << self.bits), np.float32)
            for row, text in zip(matrix, batch):
                normalized = (
                    f" {text.lower()} ".encode().translate(_LETTERS_ONLY).decode()
                )
                code_points = np.frombuffer(normalized.encode("utf-32-le"), "<u4")
                hashes = np.zeros(len(code_points) + 1, np.uint32)
                for offset in range(self.longest):
                    hashes = (hashes[:-1] + code_points[offset:]) * _HASH_MULTIPLIER
                    row.put(hashes >> np.uint32(32 - self.bits), 1)
            yield matrix


@dataclass(frozen=True)
class LanguageModel:
    """Linear language classifier over hashed n-gram features.

    `weights` is the landmark feature matrix times the coefficients, with a row per n-gram and a column per language.
    """

    kernel: BlendedSpectrum
    languages: Sequence[str]
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        # Append a column of ones so the same matrix product also counts each text's n-grams.
        augmented = np.column_stack(
            [self.weights, np.ones(len(self.weights), np.float32)]
        )
        products = np.concatenate(
            [matrix @ augmented for matrix in self.kernel.presence(texts)]
        ).astype(np.float64)
        outputs = products[:, :-1] / np.sqrt(products[:, -1:])
        labels = pa.array(self.languages, pa.string()).take(outputs.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [labels, pa.array(_max_simplex_probability(outputs).round(4))],
            ["lang_pred", "score"],
        )


def train_language_model(
    examples: DataFrame,
    examples_per_language: int = 1000,
    num_landmarks: int = 256,
    ridge: float = 0.01,
    kernel: BlendedSpectrum = BlendedSpectrum(),
) -> LanguageModel:
    """Fit a model on the `text` and `lang` of `examples`, skipping rows with no `doc_id`, no `lang` or no letters.

    Up to `examples_per_language` deduplicated documents per language are sampled by a hash of `doc_id` and used in
    full. Landmarks are selected round-robin across languages, so `num_landmarks` should be several times the number of
    languages.
    """
    sample = _stratified_sample(examples, examples_per_language)
    lang_counts = dict(sample.groupBy("lang").count().collect())
    if not lang_counts:
        return LanguageModel(kernel, (), np.zeros((1 << kernel.bits, 0), np.float32))
    languages = sorted(lang_counts)
    rank = (
        F.row_number().over(Window.partitionBy("lang").orderBy("turn")).alias("place")
    )
    landmark_keys = (
        sample.select("lang", "turn", rank)
        .orderBy("place", "lang")
        .limit(max(num_landmarks, len(languages)))
    )
    packed = map_text_blocks(lambda texts: _pack_presence_bits(kernel, texts), "binary")
    landmarks = (
        sample.join(F.broadcast(landmark_keys), ["lang", "turn"])
        .select("lang", "turn", packed.alias("grams"))
        .collect()
    )
    basis = np.array([np.frombuffer(row.grams, np.uint8) for row in sorted(landmarks)])

    repartitioned = sample.repartition(
        compute_num_partitions(sum(lang_counts.values()), _EXAMPLES_PER_TASK)
    )
    gram_matrix, targets = np.hsplit(
        _compute_normal_equations(repartitioned, kernel, basis, languages), [len(basis)]
    )
    vectors = _normalize_rows(np.unpackbits(basis, axis=1).astype(np.float32))
    coefficients = np.linalg.lstsq(
        gram_matrix + ridge * (vectors @ vectors.T), targets, rcond=1e-10
    )[0]
    return LanguageModel(kernel, languages, vectors.T @ coefficients.astype(np.float32))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and a `score` from 0 to 1, based only on the full `text`, in one pass without a shuffle.

    Texts that are null or have no letters get `und` and 0, as do all texts if the model had no training examples. Ties
    are broken alphabetically. All rows are preserved, including duplicates. Existing `lang_pred` and `score` columns
    are replaced, and other columns are unchanged.
    """
    prediction = evaluate_once(_predict_language(docs.sparkSession, model))
    scored = docs.drop("lang_pred", "score").select("*", prediction.alias("lang_pred"))
    return scored.withColumns(
        {"lang_pred": F.col("lang_pred.lang_pred"), "score": F.col("lang_pred.score")}
    )


def is_identified(
    spark: SparkSession, model: LanguageModel, min_margin: float = 0.2
) -> Column:
    """Return whether `text` is confidently identified as one of the model's languages.

    The score must exceed chance by at least `min_margin`, as a fraction of the gap between chance and 1. A model with
    no training examples accepts any text that contains a letter.
    """
    if not model.languages:
        return _has_letter().eqNullSafe(True)
    chance_score = 1 / len(model.languages)
    return _predict_language(spark, model)["score"] >= chance_score + min_margin * (
        1 - chance_score
    )


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    undetermined = F.struct(
        F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
    )
    if not model.languages:
        return undetermined
    model_bc = broadcast_model(spark, model)
    prediction = map_text_blocks(
        lambda texts: model_bc.value.predict(texts), "lang_pred string, score double"
    )
    return F.when(_has_letter(), prediction).otherwise(undetermined)


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _stratified_sample(examples: DataFrame, examples_per_language: int) -> DataFrame:
    """Sample up to `examples_per_language` documents from each language.

    IDs are sampled first so that only the selected texts are shuffled. Each language is split into many strata that
    are sampled in parallel.
    """
    labelled = (
        examples.select("doc_id", "lang", sanitized_text())
        .dropna(subset=["doc_id", "lang"])
        .filter(_has_letter())
    )
    num_strata = min(examples_per_language, _NUM_STRATA)
    id_hash = F.xxhash64("doc_id")
    rank = F.row_number().over(
        Window.partitionBy("lang", "stratum").orderBy(id_hash, "doc_id")
    )
    sampled_ids = (
        labelled.select(
            "doc_id", "lang", F.pmod(id_hash, F.lit(num_strata)).alias("stratum")
        )
        .distinct()
        .withColumn("rank", rank)
        .filter(F.col("rank") <= examples_per_language // num_strata)
        .selectExpr("doc_id", "lang", f"rank * {num_strata} + stratum AS turn")
    )
    sample = labelled.join(
        broadcast_if_small(written_out(sampled_ids)), ["doc_id", "lang"]
    )
    return written_out(sample.groupBy("lang", "turn").agg(F.min("text").alias("text")))


def _compute_normal_equations(
    sample: DataFrame, kernel: BlendedSpectrum, basis: np.ndarray, languages: list[str]
) -> np.ndarray:
    """Return [K'K | K'Y], where K is the example-by-landmark kernel matrix and Y holds the one-hot language labels."""
    basis_bc = broadcast_model(sample.sparkSession, basis)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vectors = _normalize_rows(
            np.unpackbits(basis_bc.value, axis=1).astype(np.float32)
        )
        for batch in batches:
            similarity = np.concatenate(
                [
                    _normalize_rows(matrix) @ vectors.T
                    for matrix in kernel.presence(batch["text"])
                ]
            )
            one_hot_labels = batch["lang"].to_numpy(zero_copy_only=False)[
                :, None
            ] == np.array(languages, object)
            sums = similarity.T.astype(np.float64) @ np.hstack(
                [similarity, one_hot_labels]
            )
            yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    cells = (
        sample.mapInArrow(compute_partial_sums, "cell long, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
    )
    return cells.toArrow().sort_by("cell")["value"].to_numpy().reshape(len(basis), -1)


def _pack_presence_bits(kernel: BlendedSpectrum, texts: pa.Array) -> pa.Array:
    return pa.array(
        [
            np.packbits(row > 0).tobytes()
            for matrix in kernel.presence(texts)
            for row in matrix
        ]
    )


def _normalize_rows(presence: np.ndarray) -> np.ndarray:
    presence /= np.sqrt(presence.sum(axis=1, keepdims=True))
    return presence


def _max_simplex_probability(outputs: np.ndarray) -> np.ndarray:
    """Project each row of regression outputs onto the probability simplex and return its largest entry."""
    sorted_desc = -np.sort(-outputs, axis=1)
    thresholds = (sorted_desc.cumsum(axis=1) - 1) / np.arange(1, outputs.shape[1] + 1)
    return np.clip(sorted_desc[:, 0] - thresholds.max(axis=1), 0, 1)
