"""Compute minimum covariance determinant (MCD) estimates for many groups at once, using all of their rows.

A group's estimate is the mean and covariance of the fixed-size subset of its rows with the smallest covariance
determinant. It is approximated with the concentration steps (C-steps) of Rousseeuw and Van Driessen (1999): select the
rows closest to the current estimate, re-estimate, and repeat. Initialization uses medians and quartiles, as in Hubert,
Rousseeuw and Verdonck (2012).

Each step is one aggregation, so no group's rows are ever collected. Rows are aggregated into *shells* (narrow bins of
Mahalanobis distance), and the next estimate uses the innermost shells, with a fractional weight on the last of them.
"""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_sort,
    bool_or,
    col,
    collect_list,
    count,
    expr,
    flatten,
    floor,
    least,
    lit,
    log2,
    struct,
)

from reelmart.llm.arrays import from_lists, row_slices
from reelmart.llm.tables import Columns, map_batches, checkpoint_table
from reelmart.operators.joins import SkewedTable

_ESTIMATE_SCHEMA = "cohort long, n_rows long, center array<double>, whitening array<double>, log_det double, gain double"
# Each shell spans 1/16 of an octave (a doubling) of squared distance. All larger distances fall in the last shell.
_SHELLS_PER_OCTAVE, _LAST_SHELL = 16, 255
_NORMAL_IQR = 1.349


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the CDF of the chi-square distribution with `dof` degrees of freedom at `value`."""
    half, shape = value / 2, dof / 2
    return sum(
        math.exp((shape + n) * math.log(half) - half - math.lgamma(shape + n + 1))
        for n in range(400)
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 400.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def squared_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance between a row's `vector` and its joined estimate."""
    return sum(component**2 for component in _whitened_components(dimensions))


def adjusted_squared_distance(
    dimensions: int, x_reduction: Column, y_reduction: Column
) -> Column:
    """Return `squared_distance` after subtracting per-row reductions from the variances of the last two components.

    Each reduction must be less than its component's squared resolution. Because the whitening matrix is triangular,
    only the covariance of the last two whitened components changes, so only those are whitened again.
    """
    *others, x, y = _whitened_components(dimensions)
    last_idx = dimensions**2 - 1
    xx, yx, yy = (
        col("whitening")[idx]
        for idx in (last_idx - dimensions - 1, last_idx - 1, last_idx)
    )
    x_variance = 1 - xx**2 * x_reduction
    y_variance = 1 - yx**2 * x_reduction - yy**2 * y_reduction
    slope = -xx * yx * x_reduction / x_variance
    adjusted_terms = x**2 / x_variance + (y - slope * x) ** 2 / (
        y_variance - slope**2 * x_variance
    )
    return sum((component**2 for component in others), adjusted_terms)


def _whitened_components(dimensions: int) -> list[Column]:
    expressions = (
        " + ".join(
            f"whitening[{i * dimensions + j}] * (vector[{j}] - center[{j}])"
            for j in range(i + 1)
        )
        for i in range(dimensions)
    )
    return [expr(expression) for expression in expressions]


def robust_estimates(
    vectors: DataFrame,
    resolutions: Sequence[float],
    support: float = 0.6,
    min_rows: int = 1,
    tolerance: float = 0.01,
    max_steps: int = 20,
) -> DataFrame:
    """Return `n_rows`, `center`, `whitening` and `log_det` for each `cohort` with at least `min_rows` `vector` values.

    `support` is the fraction of rows used for the estimate; the rest may be arbitrary outliers. Each component's
    variance is regularized by adding its squared resolution, which keeps the covariance invertible when a feature is
    constant in most rows. `whitening` is the inverse of the covariance's Cholesky factor, in row-major order.
    Iteration stops once no cohort's log-determinant decreases by more than `tolerance`.
    """
    if not 0.5 <= support < 1:
        raise ValueError("the support must be at least a half and less than all")
    dimensions = len(resolutions)
    # Consistency correction: truncating a normal distribution to its central rows shrinks the variance by this factor.
    shrinkage = (
        chi_square_cdf(chi_square_quantile(support, dimensions), dimensions + 2)
        / support
    )
    c_step = partial(
        _concentration_step,
        resolutions=np.array(resolutions),
        support=support,
        shrinkage=shrinkage,
    )
    shell = least(
        floor(_SHELLS_PER_OCTAVE * log2(1 + 4 * squared_distance(dimensions))),
        lit(_LAST_SHELL),
    )
    terms = ["1D", *(f"vector[{i}]" for i in range(dimensions))]
    moments_sql = ", ".join(
        f"sum({terms[i]} * {terms[j]})" for i, j in zip(*np.triu_indices(len(terms)))
    )

    skewed_vectors = SkewedTable(vectors, "cohort")
    estimates = checkpoint_table(
        _initial_estimates(vectors, resolutions).filter(col("n_rows") >= min_rows)
    )
    for _ in range(max_steps):
        shells = skewed_vectors.join(estimates).groupBy(
            "cohort", "log_det", shell.alias("shell")
        )
        shells = shells.agg(expr(f"array({moments_sql})").alias("moments"))
        sorted_moments = array_sort(collect_list(struct("shell", "moments")))["moments"]
        cohorts = shells.groupBy("cohort", "log_det").agg(
            flatten(sorted_moments).alias("moments")
        )
        estimates = checkpoint_table(map_batches(cohorts, c_step, _ESTIMATE_SCHEMA))
        if not estimates.agg(bool_or(col("gain") > tolerance)).first()[0]:
            break
    return estimates.drop("gain")


def _initial_estimates(vectors: DataFrame, resolutions: Sequence[float]) -> DataFrame:
    """Compute per-component medians and IQR-based scales. Rounding bounds the exact percentile's aggregation state."""
    quartiles = [
        expr(
            f"percentile(rint(vector[{i}] / {resolution / 4}) * {resolution / 4}, array(0.25, 0.5, 0.75)) AS q{i}"
        )
        for i, resolution in enumerate(resolutions)
    ]
    components = range(len(resolutions))
    scales = [
        f"1 / hypot((q{i}[2] - q{i}[0]) / {_NORMAL_IQR}, {resolutions[i]})"
        for i in components
    ]
    summary = vectors.groupBy("cohort").agg(count("*").alias("n_rows"), *quartiles)
    return summary.selectExpr(
        "cohort",
        "n_rows",
        f"array({', '.join(f'q{i}[1]' for i in components)}) AS center",
        f"array({', '.join(scales[i] if i == j else '0D' for i in components for j in components)}) AS whitening",
        "double('inf') AS log_det",
    )


def _concentration_step(
    cohorts: pa.RecordBatch, resolutions: np.ndarray, support: float, shrinkage: float
) -> Columns:
    values, offsets = from_lists(cohorts["moments"])
    upper = np.triu_indices(len(resolutions) + 1)
    sizes = []
    centers = []
    whitenings = []
    log_dets = []
    for cohort_slice in row_slices(offsets):
        shells = values[cohort_slice].to_numpy().reshape(-1, len(upper[0]))
        counts = shells[:, 0]
        shell_weights = np.clip(
            (support * counts.sum() - (counts.cumsum() - counts)) / counts, 0, 1
        )
        moments = np.zeros((len(resolutions) + 1,) * 2)
        moments[upper] = moments.T[upper] = (
            shell_weights @ shells / (shell_weights @ counts)
        )
        center = moments[0, 1:]
        covariance = (moments[1:, 1:] - np.outer(center, center)) / shrinkage + np.diag(
            resolutions**2
        )
        cholesky_factor = np.linalg.cholesky(covariance)
        sizes.append(round(counts.sum()))
        centers.append(center)
        whitenings.append(np.linalg.inv(cholesky_factor).ravel())
        log_dets.append(2 * np.log(cholesky_factor.diagonal()).sum())
    return (
        cohorts["cohort"],
        sizes,
        centers,
        whitenings,
        log_dets,
        cohorts["log_det"].to_numpy() - log_dets,
    )
