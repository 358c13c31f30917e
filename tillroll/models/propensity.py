"""Predict which customers are about to become VIPs.

A logistic regression is trained on customer features as of one week before the cutoff, labelled by whether spend had
exceeded the threshold by the cutoff. It then scores customers on their features as of the cutoff.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import sum_pounds_or_zero
from tillroll.models.holdout import HELD_OUT_DAYS, epoch_day, first_held_out_day
from tillroll.operators.spend import VIP_THRESHOLD, payments
from tillroll.session import materialize

FEATURES = ("pace", "recent_pace", "still_needed", "visit_rate", "idleness", "tenure")

# Floating-point sums across partitions vary slightly between runs. Round the coefficients to keep them reproducible.
_COEFFICIENT_DECIMALS = 5


def vip_propensity(orders: DataFrame, threshold: float = VIP_THRESHOLD) -> DataFrame:
    """For each non-VIP at the cutoff, return the probability of being a VIP a week later and the actual outcome."""
    cutoff_day = first_held_out_day(orders)
    examples = materialize(
        _build_examples(orders, [cutoff_day - HELD_OUT_DAYS, cutoff_day], threshold)
    )
    score = _fit_propensity_model(examples.filter(F.col("as_of") < cutoff_day))
    return examples.filter(F.col("as_of") == cutoff_day).select(
        "user_id",
        F.col("spend").alias("spend_at_cut"),
        "became_vip",
        score.alias("score"),
    )


def _build_examples(
    orders: DataFrame, as_of_days: list[int], threshold: float
) -> DataFrame:
    """Build features from earlier orders for each user and as-of day, labelled with the outcome one week later."""
    daily_spend = (
        payments(orders)
        .groupBy("user_id", epoch_day().alias("day"))
        .agg(F.sum("cents").alias("cents"))
    )
    days_ago = F.col("as_of") - F.col("day")
    cents = F.col("cents")
    observed_days_ago = F.when(days_ago > 0, days_ago)
    history = (
        daily_spend.withColumn("as_of", F.explode(F.lit(as_of_days)))
        .groupBy("user_id", "as_of")
        .agg(
            sum_pounds_or_zero(F.when(days_ago > 0, cents)).alias("spend"),
            sum_pounds_or_zero(F.when(days_ago.between(1, 7), cents)).alias(
                "last_week"
            ),
            F.count(observed_days_ago).alias("active_days"),
            F.min(observed_days_ago).alias("idle_days"),
            F.max(observed_days_ago).alias("known_days"),
            (
                sum_pounds_or_zero(F.when(days_ago > -HELD_OUT_DAYS, cents)) > threshold
            ).alias("became_vip"),
        )
    )
    return history.filter(
        (F.col("active_days") > 0) & (F.col("spend") <= threshold)
    ).selectExpr(
        "user_id",
        "as_of",
        "spend",
        "became_vip",
        "log1p(7 * spend / (known_days + 3)) as pace",
        "log1p(last_week) as recent_pace",
        f"sqrt({threshold}D - spend) as still_needed",
        "active_days / (known_days + 3) as visit_rate",
        "ln(idle_days) as idleness",
        "ln(least(known_days, 14)) as tenure",
    )


def _fit_propensity_model(examples: DataFrame) -> Column:
    """Return the fitted probability as an expression over FEATURES, or the smoothed base rate if a class is missing."""
    total, positives = examples.select(F.count("*"), F.count_if("became_vip")).first()
    if positives in (0, total):
        return F.lit((positives + 1) / (total + 2))
    labelled = examples.withColumn("label", F.col("became_vip").cast("double"))
    assembled = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(labelled)
    model = GeneralizedLinearRegression(family="binomial", regParam=0.01, tol=1e-3).fit(
        assembled
    )
    log_odds = F.lit(round(model.intercept, _COEFFICIENT_DECIMALS))
    for feature, weight in zip(FEATURES, model.coefficients):
        log_odds += F.col(feature) * round(float(weight), _COEFFICIENT_DECIMALS)
    return 1 / (1 + F.exp(-log_odds))
