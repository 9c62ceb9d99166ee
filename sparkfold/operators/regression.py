"""Ordinary least squares from one pass of sums."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Directions of the standardised features with less variance than this are rounding.
LEAST_VARIANCE = 1e-12


@dataclass(frozen=True)
class LinearFit:
    """target = mean of the target + slopes . (features - their means)."""

    features: tuple[str, ...]
    slopes: tuple[float, ...]
    means: tuple[float, ...]
    target_mean: float

    def expected(self) -> Column:
        """The fitted value of a row, as a column."""
        value = F.lit(self.target_mean)
        for name, slope, mean in zip(self.features, self.slopes, self.means):
            value = value + F.lit(slope) * (F.col(name).cast("double") - F.lit(mean))
        return value


def fit_least_squares(df: DataFrame, features: Sequence[str], target: str) -> LinearFit | None:
    """The linear function with intercept of least squared error; None for an empty table.

    One aggregate computes all means and covariances, each around its running
    mean, so large values lose no digits.  Features are standardised, so their
    units don't matter.  Where they depend on each other the shortest slopes
    are taken; the fitted values are the same for all choices.  Columns must
    hold no nulls.
    """
    columns = [*features, target]
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    values = [F.col(c).cast("double") for c in columns]
    row = df.agg(*[F.avg(v).alias(f"m{i}") for i, v in enumerate(values)],
                 *[F.covar_pop(values[i], values[j]).alias(f"c{i}_{j}") for i, j in pairs]).first()
    if row["m0"] is None:
        return None
    covariance = np.zeros((len(columns), len(columns)))
    for i, j in pairs:
        covariance[i, j] = covariance[j, i] = row[f"c{i}_{j}"]
    spread = np.sqrt(np.diag(covariance))[:-1]
    scale = np.divide(1.0, spread, out=np.zeros_like(spread), where=spread > 0)
    inverse = np.linalg.pinv(covariance[:-1, :-1] * np.outer(scale, scale), rcond=LEAST_VARIANCE, hermitian=True)
    slopes = scale * (inverse @ (scale * covariance[:-1, -1]))
    means = [float(row[f"m{i}"]) for i in range(len(columns))]
    return LinearFit(tuple(features), tuple(slopes.tolist()), tuple(means[:-1]), means[-1])
