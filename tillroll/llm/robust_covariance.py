"""Minimum covariance determinant (MCD) estimation for many cohorts at once, using only DataFrame operations.

A concentration step (C-step) selects the fraction of a cohort closest to the current estimate and uses its mean and
covariance as the next estimate, which never increases the determinant (Rousseeuw and Van Driessen, "A fast algorithm
for the minimum covariance determinant estimator", 1999). Each step is implemented as an aggregation: points are grouped
into narrow distance bins (shells), and the nearest bins are summed. A cohort's points are never sorted or collected,
regardless of its size.
"""

import math
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tillroll.llm.cluster import broadcast_if_small, written_out

_SHELLS_PER_DOUBLING = 32
_NORMAL_IQR = 1.349


def fit_cohorts(
    points: DataFrame,
    dims: int,
    min_points: int,
    support_fraction: float = 0.75,
    max_iter: int = 12,
    tolerance: float = 0.01,
) -> DataFrame:
    """Estimate the `centre` and `precision` of the vectors `x` for each `cohort` with at least `min_points` points.

    `precision` is the inverse covariance in row-major order. Each covariance is regularised by adding the identity, so
    a near-constant feature has a finite weight; `x` should be scaled so that one unit is the smallest meaningful
    difference. C-steps run from two initial estimates, based on quartiles and sample moments, until no log determinant
    decreases by `tolerance` or `max_iter` is reached. The estimate with the smaller determinant is returned.
    """
    estimates = written_out(_compute_initial_estimates(points, dims, min_points))
    num_estimates = estimates.count()
    if not num_estimates:
        return estimates.select("cohort", "centre", "precision")
    for _ in range(max_iter):
        observation = Observation()
        updated = _run_concentration_step(
            points.join(
                broadcast_if_small(estimates, num_estimates * dims * dims), "cohort"
            ),
            dims,
            support_fraction,
        )
        estimates = written_out(
            updated.observe(
                observation, F.expr("max(former_log_det - log_det) AS gain")
            )
        )
        if observation.get["gain"] < tolerance:
            break
    best_estimate = F.min_by(
        F.struct("centre", "precision"), F.struct("log_det", "start")
    )
    return (
        estimates.groupBy("cohort")
        .agg(best_estimate.alias("fit"))
        .select("cohort", "fit.*")
    )


def squared_mahalanobis_distance(dims: int) -> Column:
    """Return the squared Mahalanobis distance of `x` from `centre`, using the `precision` matrix."""
    terms = (
        f"{1 if i == j else 2} * precision[{i * dims + j}] * (x[{i}] - centre[{i}]) * (x[{j}] - centre[{j}])"
        for i, j in combinations_with_replacement(range(dims), 2)
    )
    return F.expr(" + ".join(terms))


def chi_squared_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 200.0 + 10 * dof
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if _chi_squared_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def _chi_squared_cdf(value: float, dof: int) -> float:
    powers = (dof / 2 + k for k in range(1000))
    return math.fsum(
        math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
        for power in powers
    )


def _compute_initial_estimates(
    points: DataFrame, dims: int, min_points: int
) -> DataFrame:
    def aggregate_per_dim(agg_template: str) -> Column:
        return F.array(*(F.expr(agg_template.format(f"x[{i}]")) for i in range(dims)))

    def build_estimate_expr(name: str, centre: str, scale: str) -> str:
        cell_indices = f"sequence(0, {dims * dims - 1})"
        precision = f"transform({cell_indices}, k -> IF(k % {dims + 1} = 0, 1 / (1 + pow({scale}[k % {dims}], 2)), 0D))"
        return f"struct('{name}' AS start, {centre} AS centre, {precision} AS precision, double('inf') AS log_det)"

    summary = points.groupBy("cohort").agg(
        F.count("*").alias("points"),
        aggregate_per_dim("percentile_approx({}, array(0.25, 0.5, 0.75), 1000)").alias(
            "quartiles"
        ),
        aggregate_per_dim("avg({})").alias("means"),
        aggregate_per_dim("stddev_pop({})").alias("deviations"),
    )
    iqr_scales = f"transform(quartiles, q -> (q[2] - q[0]) / {_NORMAL_IQR})"
    estimate_exprs = build_estimate_expr(
        "quartiles", "transform(quartiles, q -> q[1])", iqr_scales
    ), build_estimate_expr("moments", "means", "deviations")
    return summary.filter(F.col("points") >= min_points).selectExpr(
        "cohort", f"inline(array({', '.join(estimate_exprs)}))"
    )


def _run_concentration_step(
    points_with_estimates: DataFrame, dims: int, support_fraction: float
) -> DataFrame:
    """Run one C-step. The bin at the `support_fraction` cutoff gets a partial weight, so ties are treated equally."""
    group_keys = ["cohort", "start", "log_det"]
    moments = {f"m{i}": f"x[{i}]" for i in range(dims)}
    moments |= {
        f"m{i}_{j}": f"x[{i}] * x[{j}]"
        for i, j in combinations_with_replacement(range(dims), 2)
    }
    distance_bin = F.floor(
        F.log2(F.greatest(squared_mahalanobis_distance(dims), F.lit(1e-6)))
        * _SHELLS_PER_DOUBLING
    )
    bins = points_with_estimates.groupBy(*group_keys, distance_bin.alias("shell")).agg(
        F.count("*").alias("points"),
        *(F.expr(f"sum({term}) AS {name}") for name, term in moments.items()),
    )

    window = Window.partitionBy(*group_keys)
    excess_points = F.sum("points").over(window.orderBy("shell")) - F.ceil(
        support_fraction * F.sum("points").over(window)
    )
    weighted_bins = bins.withColumn(
        "weight", F.least(F.lit(1.0), 1 - excess_points / F.col("points"))
    ).filter("weight > 0")
    means = weighted_bins.groupBy(*group_keys).agg(
        *(
            F.expr(f"sum(weight * {name}) / sum(weight * points) AS {name}")
            for name in moments
        )
    )

    # Truncating a normal distribution to its central fraction underestimates the covariance by this factor.
    consistency_factor = support_fraction / _chi_squared_cdf(
        chi_squared_quantile(support_fraction, dims), dims + 2
    )
    covariance_exprs = (
        f"{consistency_factor}D * (m{min(i, j)}_{max(i, j)} - m{i} * m{j}) + {int(i == j)}"
        for i, j in product(range(dims), repeat=2)
    )
    estimates = means.selectExpr(
        "cohort",
        "start",
        "log_det AS former_log_det",
        f"array({', '.join(f'm{i}' for i in range(dims))}) AS centre",
        f"array({', '.join(covariance_exprs)}) AS covariance",
    )
    return estimates.selectExpr(
        "*", f"inline(array({_matrix_inverse_expr('covariance', dims)}))"
    ).drop("covariance")


def _matrix_inverse_expr(matrix: str, dims: int) -> str:
    """Build a SQL expression that computes `precision` and `log_det` by in-place Gauss-Jordan elimination.

    No row swaps are needed because the matrix is positive definite.
    """
    row = f"int(k DIV {dims})"
    column = f"(k % {dims})"
    pivot = f"m.precision[p * {dims + 1}]"
    pivot_row_value = f"m.precision[p * {dims} + {column}]"
    pivot_column_value = f"m.precision[{row} * {dims} + p]"
    return f"""aggregate(
        sequence(0, {dims - 1}),
        CAST(struct({matrix}, 0) AS STRUCT<precision: ARRAY<DOUBLE>, log_det: DOUBLE>),
        (m, p) -> struct(
            transform(m.precision, (cell, k) -> CASE
                WHEN {row} = p AND {column} = p THEN 1 / cell
                WHEN {row} = p THEN cell / {pivot}
                WHEN {column} = p THEN -cell / {pivot}
                ELSE cell - {pivot_column_value} * {pivot_row_value} / {pivot} END) AS precision,
            m.log_det + ln({pivot}) AS log_det))"""
