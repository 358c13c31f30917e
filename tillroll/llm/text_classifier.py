"""Lightweight binary text classifier: logistic regression on text statistics and informative words."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillroll.llm.cluster import broadcast_model
from tillroll.llm.texts import (
    Words,
    map_text_blocks,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    utf8_bytes,
    sanitized_text,
)
from tillroll.session import written_out

# Byte classes whose relative frequencies are used as features. All remaining bytes form one extra class.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    ".,",
    "!?",
    "#*$%&<>",
    "|",
)
_BYTE_TO_CLASS = bytes(
    next((i for i, chars in enumerate(_BYTE_CLASSES, 1) if chr(b) in chars), 0)
    for b in range(256)
)
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)

# Critical value of the likelihood-ratio test (G-test). About one word in 15,000 reaches it by chance.
_SIGNIFICANCE_THRESHOLD = 16
_NUM_TOP_WORDS = 3
_NEWTON_STEPS = 25

# Stem by prefix: inflected forms may each be too rare to learn from, but they share a prefix.
_STEM_BYTES = 6


@dataclass(frozen=True)
class Profile:
    """Classifier input for a batch: each text's statistics (a row of `shape`) and its distinct words and stems."""

    shape: np.ndarray
    words: Words

    @classmethod
    def of(cls, texts: pa.Array) -> "Profile":
        data, offsets = utf8_bytes(texts)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(data.translate(_PUNCTUATION_TO_SPACE)),
        ]
        normalized = pa.Array.from_buffers(pa.large_binary(), len(texts), buffers)
        words = Words.of(normalized)
        distinct = _union_word_hashes(words)

        byte_classes = np.split(
            np.frombuffer(data.translate(_BYTE_TO_CLASS), np.uint8), offsets[1:-1]
        )
        n_bytes = np.diff(offsets) + 1.0
        freqs = (
            np.array(
                [
                    np.bincount(row, minlength=len(_BYTE_CLASSES) + 1)
                    for row in byte_classes
                ]
            )
            / n_bytes[:, None]
        )
        n_words = words.counts + 2.0
        diversity = np.log(distinct.counts + 2.0) / np.log(words.counts + 2.0)
        stats = np.column_stack(
            [
                np.sqrt(freqs),
                np.log(n_words),
                n_words**-0.5,
                np.log(n_bytes / n_words),
                diversity,
            ]
        )
        return cls(
            stats, _union_word_hashes(distinct, Words.of(normalized, _STEM_BYTES))
        )


@dataclass(frozen=True)
class Lexicon:
    """Sorted hashes of the most informative words for a label, and the log odds ratio of each word's presence."""

    hashes: np.ndarray
    log_odds: np.ndarray

    def features(self, profile: Profile) -> np.ndarray:
        """Build the feature matrix: text statistics, then the top word scores and total evidence for each class.

        A single informative word may occur by chance, so the second and third strongest get their own weights.
        """
        in_lexicon = np.isin(profile.words.hashes, self.hashes)
        text_idx = profile.words.owners[in_lexicon]
        log_odds = self.log_odds[
            np.searchsorted(self.hashes, profile.words.hashes[in_lexicon])
        ]
        rank = concat_ranges(0, np.bincount(text_idx))
        is_top = rank < _NUM_TOP_WORDS
        columns = [profile.shape]
        for evidence in np.maximum([log_odds, -log_odds], 0):
            top_scores = np.zeros((len(profile.shape), _NUM_TOP_WORDS))
            top_scores[text_idx[is_top], rank[is_top]] = evidence[
                np.lexsort((-evidence, text_idx))
            ][is_top]
            columns += top_scores, np.log1p(
                np.bincount(text_idx, evidence, len(top_scores))
            )
        return np.column_stack(columns)


@dataclass(frozen=True)
class TextClassifier:
    """A fitted classifier. `examples` is the training set size and `base_rate` is its smoothed positive rate."""

    lexicon: Lexicon
    weights: np.ndarray
    bias: float
    base_rate: float
    examples: int

    def log_odds(self, profile: Profile) -> np.ndarray:
        # Avoid a matrix product: its rounding depends on row position, so identical texts could score differently.
        return (self.lexicon.features(profile) * self.weights).sum(axis=1) + self.bias


def train_classifiers(
    docs: DataFrame,
    labels: DataFrame,
    label_names: Sequence[str],
    max_examples: int = 10_000,
    max_words: int = 2000,
    ridge: float = 1.0,
) -> dict[str, TextClassifier]:
    """Train one classifier per column in `label_names`. These columns of `labels` hold 0 or 1 for a `doc_id` in `docs`.

    Each is fitted on the full text of at most `max_examples` labelled documents, sampled by id hash, and uses at most
    `max_words` words. Null ids, labels and texts are ignored. Multiple labels for a document are resolved by majority
    vote, with ties counted as positive. A classifier with no training examples predicts a probability of 0.5.
    """
    votes = (
        F.expr(f"int(avg(int(`{name}`)) >= 0.5) AS label_{i}")
        for i, name in enumerate(label_names)
    )
    sampled_labels = (
        labels.groupBy("doc_id")
        .agg(*votes)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    texts = (
        docs.filter("text IS NOT NULL")
        .select("doc_id", sanitized_text())
        .join(F.broadcast(sampled_labels), "doc_id")
    )
    sample = written_out(
        texts.groupBy(*sampled_labels.columns).agg(F.min("text").alias("text"))
    )

    label_cols = sampled_labels.columns[1:]
    counts = [
        F.count_if(F.col(col) == value).alias(f"{col}_{value}")
        for col in label_cols
        for value in (0, 1)
    ]
    words = sample.select(
        *label_cols,
        F.explode(map_text_blocks(_word_hash_lists, "array<long>")).alias("word"),
    )
    word_counts = written_out(words.groupBy("word").agg(*counts))
    class_counts = sample.agg(*counts).first()
    lexicons = [
        _select_informative_words(word_counts, col, class_counts, max_words)
        for col in label_cols
    ]
    return {
        name: _fit_classifier(sample, col, lexicon, ridge)
        for name, col, lexicon in zip(label_names, label_cols, lexicons)
    }


def log_odds(docs: DataFrame, classifiers: dict[str, TextClassifier]) -> Column:
    """Return a struct of each classifier's positive-class log odds for the `text` column. Null is treated as empty."""
    broadcast_classifiers = broadcast_model(docs.sparkSession, classifiers)

    def classify(texts: pa.Array) -> pa.Array:
        profile = Profile.of(texts)
        models = broadcast_classifiers.value
        return pa.StructArray.from_arrays(
            [model.log_odds(profile) for model in models.values()], list(models)
        )

    return map_text_blocks(
        classify, ", ".join(f"`{name}` double" for name in classifiers)
    )


def _union_word_hashes(*word_sets: Words) -> Words:
    """Return each text's distinct hashes across all `word_sets`."""
    sorted_hashes = (
        np.sort(np.concatenate(parts))
        for parts in zip(*(np.split(w.hashes, w.offsets[1:-1]) for w in word_sets))
    )
    distinct_hashes = [hashes[run_starts(hashes)] for hashes in sorted_hashes]
    return Words(
        np.concatenate(distinct_hashes),
        lengths_to_offsets([len(hashes) for hashes in distinct_hashes]),
    )


def _word_hash_lists(texts: pa.Array) -> pa.Array:
    words = Profile.of(texts).words
    return pa.ListArray.from_arrays(words.offsets, words.hashes.view(np.int64))


def _select_informative_words(
    word_counts: DataFrame, label_col: str, class_counts: Row, max_words: int
) -> Lexicon:
    def log_loss(*counts: Column) -> Column:
        total = sum(counts)
        return sum(
            F.when(count > 0, -count * F.log(count / total)).otherwise(0)
            for count in counts
        )

    neg = F.col(f"{label_col}_0")
    pos = F.col(f"{label_col}_1")
    total_neg = class_counts[f"{label_col}_0"]
    total_pos = class_counts[f"{label_col}_1"]
    g_stat = 2 * (
        log_loss(F.lit(total_neg), F.lit(total_pos))
        - log_loss(neg, pos)
        - log_loss(total_neg - neg, total_pos - pos)
    )
    log_odds_ratio = F.log((pos + 0.5) / (total_pos - pos + 0.5)) - F.log(
        (neg + 0.5) / (total_neg - neg + 0.5)
    )
    scored = word_counts.select(
        "word", log_odds_ratio.alias("ratio"), g_stat.alias("statistic")
    )
    top_words = (
        scored.filter(F.col("statistic") >= _SIGNIFICANCE_THRESHOLD)
        .orderBy(F.desc("statistic"), "word")
        .limit(max_words)
        .toArrow()
    )
    hashes = top_words["word"].to_numpy().view(np.uint64)
    return Lexicon(np.sort(hashes), top_words["ratio"].to_numpy()[np.argsort(hashes)])


def _fit_classifier(
    sample: DataFrame, label_col: str, lexicon: Lexicon, ridge: float
) -> TextClassifier:
    """Extract a small feature vector per example on the executors, then fit with Newton's method on the driver."""

    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(lexicon.features(Profile.of(texts))), pa.list_(pa.float64())
        )

    labelled = sample.filter(F.col(label_col).isNotNull())
    examples = (
        labelled.select(
            "doc_id",
            label_col,
            map_text_blocks(extract_features, "array<double>").alias("x"),
        )
        .toArrow()
        .sort_by("doc_id")
    )
    n_features = len(extract_features(pa.array([""]))[0])
    y = examples[label_col].to_numpy()
    base_rate = float((y.sum() + 0.5) / (len(y) + 1))
    prior = np.append(np.zeros(n_features), np.log(base_rate / (1 - base_rate)))
    if not len(y):
        return TextClassifier(lexicon, prior[:-1], 0.0, base_rate, 0)

    x = examples["x"].combine_chunks().flatten().to_numpy().reshape(-1, n_features)
    mean, scale = x.mean(axis=0), x.std(axis=0) + 0.01
    design = np.column_stack([(x - mean) / scale, np.ones(len(x))])
    coefficients = prior.copy()
    for _ in range(_NEWTON_STEPS):
        p = (1 + np.tanh(design @ coefficients / 2)) / 2
        hessian = design.T * (p * (1 - p)) @ design + ridge * np.eye(n_features + 1)
        step = np.linalg.solve(
            hessian, design.T @ (y - p) - ridge * (coefficients - prior)
        )
        coefficients += step / max(1, np.abs(step).max())
    weights = coefficients[:-1] / scale
    return TextClassifier(
        lexicon, weights, float(coefficients[-1] - mean @ weights), base_rate, len(y)
    )
