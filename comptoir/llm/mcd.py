"""Minimum covariance determinant (MCD) estimation for many groups at once, without sampling.

The estimate is the mean and covariance of the subset of a group's points, of a given support
fraction, whose covariance has the smallest determinant. It is found by concentration steps
(Rousseeuw and Van Driessen, 1999) from the coordinate-wise median: select the points nearest to the
current estimate, re-estimate, and stop when no determinant decreases. A group's points are never
sorted or collected. Each step aggregates their moments into narrow distance bins (rings) before the
shuffle, then selects rings by increasing distance until the support fraction is reached, giving the
last ring a fractional weight.

The identity matrix is added to every covariance, as in the regularised estimator of Boudt et al.
(2020). Coordinates should therefore be scaled so that a difference of one is ordinary variation.
The regularisation also makes near-constant coordinates safe to use.
"""

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.llm.arrays import Ragged
from comptoir.llm.tasks import Columns, map_batches, materialize_and_clean_shuffle
from comptoir.operators.skew import skew_join

RINGS_PER_DOUBLING = 16
# A group has converged once a step reduces its log-determinant by less than this.
CONVERGENCE_TOLERANCE = 0.01

_MODEL_SCHEMA = """
    group long, points long, center array<double>, whitener array<double>,
    final_whitener array<double>, log_determinant double, gain double"""


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape, x = dof / 2, value / 2
    log_terms = (
        (shape + k) * math.log(x) - x - math.lgamma(shape + k + 1) for k in range(500)
    )
    return math.fsum(map(math.exp, log_terms))


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert :func:`chi_square_cdf` by bisection."""
    low, high = 0.0, 400.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def squared_mahalanobis(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``point``, given ``center`` and ``whitener``."""
    whitened = (
        " + ".join(
            f"whitener[{i * dimensions + j}] * (point[{j}] - center[{j}])"
            for j in range(i + 1)
        )
        for i in range(dimensions)
    )
    return F.expr(" + ".join(f"pow({coordinate}, 2)" for coordinate in whitened))


def _init_median_models(points: DataFrame, dimensions: int) -> DataFrame:
    # Rounding bounds the number of distinct values that the exact median has to track.
    medians = (F.median(F.rint(F.col("point")[i] * 8) / 8) for i in range(dimensions))
    return points.groupBy("group").agg(
        F.count("*").alias("points"),
        F.array(*medians).alias("center"),
        F.lit(np.eye(dimensions).ravel()).alias("whitener"),
        F.lit(math.inf).alias("log_determinant"),
    )


def _aggregate_ring_stats(
    points: DataFrame, models: DataFrame, dimensions: int
) -> DataFrame:
    """Aggregate each ring's count, sums and sums of products per group, ordered by distance."""
    joined = skew_join(points, models, "group", spread_by="point", how="inner")
    ring = F.floor(
        F.log2(squared_mahalanobis(dimensions) + 2**-10) * RINGS_PER_DOUBLING
    )
    terms = ["1d", *(f"point[{i}]" for i in range(dimensions))]
    sums = ", ".join(
        f"sum({terms[i]} * {terms[j]})" for i, j in zip(*np.tril_indices(len(terms)))
    )
    rings = joined.groupBy("group", "log_determinant", ring.alias("ring"))
    rings = rings.agg(F.expr(f"array({sums})").alias("sums"))
    sorted_sums = F.sort_array(F.collect_list(F.struct("ring", "sums")))["sums"]
    return rings.groupBy("group", "log_determinant").agg(
        F.flatten(sorted_sums).alias("sums")
    )


def _concentration_step(
    dimensions: int, support: float, correction: float, batch: pa.RecordBatch
) -> Columns:
    tril_idx = np.tril_indices(dimensions + 1)
    moments = np.zeros((len(batch), dimensions + 1, dimensions + 1))
    counts = []
    for matrix, sums in zip(moments, Ragged.from_lists(batch["sums"])):
        rings = sums.reshape(-1, len(tril_idx[0]))
        sizes = rings[:, 0]
        weights = np.clip((support * sizes.sum() - np.cumsum(sizes)) / sizes + 1, 0, 1)
        matrix[tril_idx] = matrix.T[tril_idx] = weights @ rings / (weights @ sizes)
        counts.append(int(sizes.sum()))
    centers = moments[:, 0, 1:]
    covariances = moments[:, 1:, 1:] - centers[:, :, None] * centers[:, None, :]

    def compute_whiteners(scale: float) -> list[np.ndarray]:
        factors = np.linalg.cholesky(scale * covariances + np.eye(dimensions))
        return list(np.linalg.inv(factors).reshape(len(batch), -1))

    log_determinants = np.linalg.slogdet(covariances + np.eye(dimensions))[1]
    gains = batch["log_determinant"].to_numpy() - log_determinants
    estimates = (
        list(centers.copy()),
        compute_whiteners(1),
        compute_whiteners(correction),
    )
    return batch["group"], counts, *estimates, log_determinants, gains


def fit(
    points: DataFrame, dimensions: int, support: float, min_points: int
) -> DataFrame:
    """Fit a model ``(group, points, center, whitener)`` per group with at least ``min_points``.

    ``points`` has a ``group`` id and a ``point`` array. ``support`` is the fraction of each group
    used for the estimate, so up to ``1 - support`` may be outliers. The covariance is scaled to be
    consistent for normal data, and ``whitener`` is the inverse of its Cholesky factor.
    """
    if not 0.5 <= support < 1:
        raise ValueError("support must be at least one half and less than one")
    cutoff = chi_square_quantile(support, dimensions)
    step = partial(
        _concentration_step,
        dimensions,
        support,
        support / chi_square_cdf(cutoff, dimensions + 2),
    )
    models = materialize_and_clean_shuffle(
        _init_median_models(points, dimensions).where(F.col("points") >= min_points)
    )
    converged = []
    # The loop terminates: determinants are at least one and decrease at every unconverged step.
    while not converged or not models.isEmpty():
        updated_models = materialize_and_clean_shuffle(
            map_batches(
                _aggregate_ring_stats(points, models, dimensions), step, _MODEL_SCHEMA
            )
        )
        converged.append(updated_models.where(F.col("gain") < CONVERGENCE_TOLERANCE))
        models = updated_models.where(F.col("gain") >= CONVERGENCE_TOLERANCE)
    columns = "group", "points", "center", "final_whitener AS whitener"
    return reduce(DataFrame.union, converged).selectExpr(*columns)
