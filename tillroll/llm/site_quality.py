"""Score document quality with hierarchical empirical Bayes, combining a text classifier with a site-level prior.

Host means are distributed around the corpus mean, path means around their host's, and documents around their path's.
The three variance components are estimated from the corpus with a nested ANOVA over grouped sums. They control how far
a sparse path is shrunk towards its host mean, and a sparse host towards the corpus mean (Jewell, "The use of collateral
data in credibility theory: a hierarchical model", 1975).
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import ColumnOrName, to_column
from tillroll.llm.cluster import broadcast_if_small
from tillroll.llm.text_classifier import TextClassifier, log_odds
from tillroll.operators.joins import join_aggregates
from tillroll.session import written_out

_MIN_VARIANCE = 1e-6
# Clamp the site prior away from 0 and 1 so that strong text evidence can always override it.
_MIN_PRIOR = 0.001


class _Hyperprior(NamedTuple):
    mean: float
    among_hosts: float
    among_paths: float
    among_documents: float


def parse_site(url: ColumnOrName) -> tuple[Column, Column]:
    """Extract a URL's host (without `www.` or `m.`) and top-level directory. Both are null if parsing fails."""
    host, path = (
        F.try_parse_url(to_column(url), F.lit(part)) for part in ("HOST", "PATH")
    )
    return F.regexp_replace(F.lower(host), r"^(www|m)\.", ""), F.regexp_extract(
        path, "^/([^/]+)/", 1
    )


def rate_documents(
    docs: DataFrame,
    quality: TextClassifier,
    toxic: TextClassifier,
    host: ColumnOrName,
    path: ColumnOrName,
) -> DataFrame:
    """Score each document from its full `text` and its site, returning `doc_id`, `host`, `path` and:

    - `text_quality`: the probability of high quality according to the classifier alone.
    - `host_quality`, `path_quality`: the leave-one-out posterior mean quality of its host and path.
    - `quality`: the probability of high quality, with the path posterior replacing the classifier's prior.
    - `toxicity`: the probability that it is toxic. Uses only the text, so a high-quality site cannot offset it.
    - `kept`: true if the text is non-blank, `quality` >= 0.5 and `toxicity` <= 0.5.

    Null text is treated as empty. A null host or path forms its own group. Every duplicate row is scored and counts
    towards its site's statistics. Other columns are ignored. Text is read once and never shuffled.
    """
    logits = log_odds(docs, {"quality": quality, "toxic": toxic})
    site_cols = to_column(host).alias("host"), to_column(path).alias("path")
    has_word = F.coalesce(F.col("text").rlike(r"\S"), F.lit(False))
    scored = written_out(
        docs.select(
            "doc_id", *site_cols, logits.alias("odds"), has_word.alias("has_word")
        )
    )
    scored = scored.withColumn("text_quality", _sigmoid(F.col("odds.quality")))
    agg_exprs = (
        "count(*) AS n",
        "sum(text_quality) AS total",
        "sum(text_quality * text_quality) AS squares",
    )
    path_stats = written_out(
        scored.groupBy("host", "path").agg(*map(F.expr, agg_exprs))
    )
    prior = _estimate_hyperprior(path_stats)
    num_paths = path_stats.count()

    def doc_weight(n: Column) -> Column:
        """Return the weight of each of a path's `n` documents in the host estimate.

        Their total weight is bounded by the inverse of the between-path variance.
        """
        return 1 / (prior.among_documents + n * prior.among_paths)

    n, total = F.col("n"), F.col("total")
    weighted_sums = F.sum(n * doc_weight(n)).alias("host_n"), F.sum(
        total * doc_weight(n)
    ).alias("host_total")
    host_stats = path_stats.groupBy("host").agg(*weighted_sums)
    joined = join_aggregates(
        scored, broadcast_if_small(path_stats, num_paths), ["host", "path"]
    )
    joined = join_aggregates(
        joined, broadcast_if_small(host_stats, num_paths), ["host"]
    )

    loo_n = n - 1
    loo_total = total - F.col("text_quality")
    host_n = F.col("host_n") - n * doc_weight(n) + loo_n * doc_weight(loo_n)
    host_total = (
        F.col("host_total") - total * doc_weight(n) + loo_total * doc_weight(loo_n)
    )
    host_posterior = (prior.mean / prior.among_hosts + host_total) / (
        1 / prior.among_hosts + host_n
    )
    prior_strength = prior.among_documents / prior.among_paths
    path_posterior = (prior_strength * host_posterior + loo_total) / (
        prior_strength + loo_n
    )
    clamped_prior = F.least(
        F.greatest(path_posterior, F.lit(_MIN_PRIOR)), F.lit(1 - _MIN_PRIOR)
    )
    log_likelihood_ratio = F.col("odds.quality") - math.log(
        quality.base_rate / (1 - quality.base_rate)
    )
    posterior = _sigmoid(
        log_likelihood_ratio + F.log(clamped_prior / (1 - clamped_prior))
    )
    toxicity = _sigmoid(F.col("odds.toxic"))
    return joined.select(
        "doc_id",
        "host",
        "path",
        "text_quality",
        host_posterior.alias("host_quality"),
        path_posterior.alias("path_quality"),
        posterior.alias("quality"),
        toxicity.alias("toxicity"),
        (F.col("has_word") & (F.round(posterior, 9) >= 0.5) & (toxicity <= 0.5)).alias(
            "kept"
        ),
    )


def _sigmoid(logit: Column) -> Column:
    return 1 / (1 + F.exp(-logit))


def _estimate_hyperprior(path_stats: DataFrame) -> _Hyperprior:
    """Estimate the mean and variance components, subtracting lower-level contributions from each sum of squares."""
    host_stats = path_stats.groupBy("host").agg(
        *map(
            F.expr,
            (
                "double(sum(n)) AS n",
                "sum(total) AS total",
                "sum(squares) AS squares",
                "count(*) AS paths",
            ),
        ),
        *map(
            F.expr,
            ("sum(total * total / n) AS by_path", "sum(pow(n, 2)) AS path_sizes"),
        ),
    )
    sum_terms = {
        name: name
        for name in ("n", "total", "squares", "paths", "by_path", "path_sizes")
    }
    sum_terms |= {
        "hosts": "1",
        "by_host": "total * total / n",
        "host_sizes": "n * n",
        "typical_paths": "path_sizes / n",
    }
    sums = host_stats.selectExpr(
        *(f"sum({term}) AS {name}" for name, term in sum_terms.items())
    ).first()
    if not sums.n:
        return _Hyperprior(0.5, *[_MIN_VARIANCE] * 3)

    def estimate_variance(
        sum_of_squares: float, dof: float, fallback: float = 0.0
    ) -> float:
        return max(sum_of_squares / dof if dof > 1e-6 else fallback, _MIN_VARIANCE)

    mean_correction = sums.total**2 / sums.n
    doc_variance = estimate_variance(
        sums.squares - sums.by_path,
        sums.n - sums.paths,
        fallback=(sums.squares - mean_correction) / sums.n,
    )
    path_variance = estimate_variance(
        sums.by_path - sums.by_host - (sums.paths - sums.hosts) * doc_variance,
        sums.n - sums.typical_paths,
    )
    explained = (sums.hosts - 1) * doc_variance + (
        sums.typical_paths - sums.path_sizes / sums.n
    ) * path_variance
    host_variance = estimate_variance(
        sums.by_host - mean_correction - explained, sums.n - sums.host_sizes / sums.n
    )
    return _Hyperprior(sums.total / sums.n, host_variance, path_variance, doc_variance)
