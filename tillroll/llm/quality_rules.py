"""Filter out documents that are too short, too repetitive, or outliers for their language and source.

Uses only DataFrame operations. Text is read once and never shuffled; all later steps use the computed statistics.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import evaluate_once
from tillroll.llm.cluster import broadcast_if_small, written_out
from tillroll.llm.robust_covariance import (
    chi_squared_quantile,
    fit_cohorts,
    squared_mahalanobis_distance,
)

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

BASE_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Outlier detection features, each mapped to its smallest meaningful difference. Log and square-root transforms make
# the ratios and proportions approximately normal.
_FEATURE_SCALES = {
    "ln(word_chars / n_words)": 0.08,
    "sqrt(n_symbols / word_chars)": 0.04,
    "sqrt(n_capitals / word_chars)": 0.05,
    "sqrt(n_non_letters / word_chars)": 0.06,
    "sqrt(n_dup_lines / n_lines)": 0.15,
    "ln(n_distinct_words) / ln(n_words)": 0.03,
}


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `lang`, `source`, `text_hash` and counts over each full `text`. Null text is treated as empty.

    Words are split on ASCII whitespace. `word_chars` counts their code points, and `n_symbols` those in `#*$%&|<>`.
    `n_lines` counts non-blank lines, and `n_dup_lines` those that duplicate an earlier line. `n_repeat_words` counts
    the words covered by any 8-gram that occurs more than once in the text.
    """
    texts = docs.selectExpr(
        "doc_id",
        "lang",
        "source",
        "xxhash64(text) AS text_hash",
        "coalesce(string(text), '') AS text",
    )
    intermediate_exprs = {
        "words": r"array_remove(split(text, r'\s+'), '')",
        "lines": r"filter(split(text, '\n'), line -> line RLIKE r'\S')",
        "hashes": "transform(words, word -> xxhash64(word))",
        "windows": f"transform(hashes, (hash, at) -> xxhash64(slice(hashes, at + 1, {REPEAT_WINDOW})))",
    }
    for name, expr in intermediate_exprs.items():
        texts = texts.select("*", evaluate_once(F.expr(expr)).alias(name))
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": "length(regexp_replace(text, '[^#*$%&|<>]+', ''))",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": f"IF(size(array_distinct(windows)) = size(windows), 0, {_repeated_word_count_expr()})",
        "n_lines": "size(lines)",
        "n_distinct_words": "size(array_distinct(hashes))",
        "n_capitals": r"length(regexp_replace(text, r'\P{Lu}+', ''))",
        "n_non_letters": r"length(regexp_replace(text, r'[\p{L}\s\p{M}]+', ''))",
    }
    aliased_exprs = (f"bigint({expr}) AS {name}" for name, expr in count_exprs.items())
    return texts.selectExpr("doc_id", "lang", "source", "text_hash", *aliased_exprs)


def evaluate_quality(
    docs: DataFrame, false_alarms: float = 1e-6, min_cohort: int = 50
) -> DataFrame:
    """Return `compute_text_statistics` output plus `base_failed`, the robust Mahalanobis `distance` and a `kept` flag.

    A document fails the base rules if it has fewer than 20 words (including null or empty text) or over 30% of its
    words are in repeated 8-grams. The rest are scored against the minimum covariance determinant estimate of passing
    documents with the same language and source. The outlier threshold gives a false positive rate of `false_alarms`
    under a normal distribution.

    A source with fewer than `min_cohort` passing documents in a language falls back to the language-wide estimate; if
    that cohort is also too small, `distance` is null and the document is kept. A null language or source forms its own
    group. Returns one row per input row, and every duplicate counts towards the estimates. Other columns are ignored.
    """
    dims = len(_FEATURE_SCALES)
    base_failed_expr = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    statistics = written_out(compute_text_statistics(docs)).withColumn(
        "base_failed", F.expr(base_failed_expr)
    )
    feature_vector = F.array(
        *(F.expr(expr) / scale for expr, scale in _FEATURE_SCALES.items())
    )
    features = statistics.withColumn("x", F.when(~F.col("base_failed"), feature_vector))

    cohort_keys = {
        "of_source": _cohort_key("lang", "source"),
        "of_language": _cohort_key("lang"),
    }
    points = features.filter("NOT base_failed").select(
        "x", F.explode(F.array(*cohort_keys.values())).alias("cohort")
    )
    estimates = written_out(fit_cohorts(points, dims, min_cohort))
    num_cells = estimates.count() * dims * dims
    for name, join_key in cohort_keys.items():
        lookup = estimates.select(F.struct("cohort", "centre", "precision").alias(name))
        features = features.join(
            broadcast_if_small(lookup, num_cells),
            join_key == F.col(f"{name}.cohort"),
            "left",
        )

    with_estimates = features.withColumn("fit", F.coalesce(*cohort_keys)).select(
        "*", "fit.centre", "fit.precision"
    )
    scored = with_estimates.select(
        *statistics.columns,
        F.sqrt(F.abs(squared_mahalanobis_distance(dims))).alias("distance"),
    )
    is_inlier = F.col("distance") <= chi_squared_quantile(1 - false_alarms, dims) ** 0.5
    return scored.withColumn(
        "kept", ~F.col("base_failed") & F.coalesce(is_inlier, F.lit(True))
    )


def drop_low_quality(docs: DataFrame, **options: float) -> DataFrame:
    """Return the rows of `docs` that pass `evaluate_quality`, preserving all columns."""
    rejected = written_out(
        evaluate_quality(docs, **options)
        .filter("NOT kept")
        .select("doc_id", "text_hash")
        .distinct()
    )
    join_condition = docs["doc_id"].eqNullSafe(rejected["doc_id"]) & (
        F.xxhash64(docs["text"]) == rejected["text_hash"]
    )
    return docs.join(broadcast_if_small(rejected), join_condition, "left_anti")


def _cohort_key(*col_names: str) -> Column:
    return F.xxhash64(
        *(part for name in col_names for part in (F.isnull(name), F.col(name)))
    )


def _repeated_word_count_expr() -> str:
    """Build a SQL expression that counts the words covered by repeated 8-grams.

    Sorting by hash makes duplicates adjacent. Each repeated 8-gram contributes the gap to the next one, capped at
    eight, so overlapping words are counted once.
    """
    sorted_ngrams = (
        "sort_array(transform(windows, (hash, at) -> struct(hash AS hash, at AS at)))"
    )
    repeated_ngrams = "filter(sorted, (window, k) -> window.hash IN (get(sorted, k - 1).hash, get(sorted, k + 1).hash))"
    start_positions = (
        f"transform(array({sorted_ngrams}), sorted -> sort_array({repeated_ngrams}.at))"
    )
    gaps = (
        f"transform(starts, (at, k) -> least(get(starts, k + 1) - at, {REPEAT_WINDOW}))"
    )
    return f"transform({start_positions}, starts -> aggregate({gaps}, 0, (total, gap) -> total + gap))[0]"
