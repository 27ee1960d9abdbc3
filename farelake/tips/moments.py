"""Sufficient statistics for linear regression, computed in a single aggregation.

Rows are grouped by fold, categorical values and the null pattern of the numeric features.
Within a group, one-hot indicators and imputed values are constant, so its count, means and
covariances are sufficient to fit or evaluate any linear model exactly. One pass over the
data therefore covers every fold and every penalty in a hyperparameter search.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Features:
    """A model's feature columns and its non-null label column."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    label: str


@dataclass(frozen=True)
class GroupMoments:
    """Sufficient statistics for one group of rows.

    `means` and `covariance` cover the numeric features followed by the label. A feature that
    is null in the group has a NaN mean and zero variance.
    """

    fold: int
    categories: tuple[str | None, ...]
    count: int
    means: np.ndarray
    covariance: np.ndarray


def compute_group_moments(
    df: DataFrame, features: Features, fold: Column | None = None
) -> list[GroupMoments]:
    """Collect per-group moments. The result scales with category cardinality, not row count."""
    numeric_cols = [*features.numeric, features.label]
    column_pairs = list(combinations_with_replacement(numeric_cols, 2))
    typed_df = df.select(
        (F.lit(0) if fold is None else fold).alias("_fold"),
        *[F.col(name).cast("string") for name in features.categorical],
        *[F.col(name).cast("double") for name in numeric_cols],
    )
    # Use a constant column's exact value: rounding in avg would add variance between groups.
    means = [
        F.when(F.min(c) == F.max(c), F.min(c)).otherwise(F.avg(c)) for c in numeric_cols
    ]
    moments_df = typed_df.groupBy(
        "_fold", *features.categorical, *map(F.isnull, features.numeric)
    ).agg(
        F.count("*").alias("_count"),
        F.array(*means).alias("_means"),
        F.array(*[F.covar_pop(*pair) for pair in column_pairs]).alias("_covariances"),
    )
    return [
        GroupMoments(
            fold=row["_fold"],
            categories=tuple(row[name] for name in features.categorical),
            count=row["_count"],
            means=np.array(row["_means"], dtype=float),
            covariance=_build_symmetric_matrix(row["_covariances"], len(numeric_cols)),
        )
        for row in moments_df.collect()
    ]


def pool(
    counts: Sequence[int], means: np.ndarray, covariances: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Combine per-group moments into overall means and a population covariance matrix.

    `means` may have leading columns that `covariances` lacks; they are constant in each group.
    """
    weights = np.array(counts) / sum(counts)
    pooled_means = means[0] + weights @ (means - means[0])
    centered_means = means - pooled_means
    covariance = (centered_means.T * weights) @ centered_means
    varying_cols = slice(-covariances.shape[1], None)
    covariance[varying_cols, varying_cols] += np.tensordot(weights, covariances, axes=1)
    return pooled_means, covariance


def _build_symmetric_matrix(
    upper_triangle: Sequence[float | None], size: int
) -> np.ndarray:
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = [value or 0.0 for value in upper_triangle]
    return matrix + np.triu(matrix, 1).T
