"""Ridge regression, fit in closed form from aggregated moments and scored as a Spark Column."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from statistics import fmean

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.tips.moments import GroupMoments, Features, pool
from farelake.tips.preprocessing import Preprocessing

# A feature's one-hot indicators always sum to one, so the system is singular without a penalty.
_RANK_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model and its preprocessing.

    `weights` apply to unscaled values: first one per known category, then one per numeric
    feature. If the training data was empty, `intercept` is None and all predictions are null.
    """

    preprocessing: Preprocessing
    intercept: float | None
    weights: Sequence[float]

    @classmethod
    def fit(
        cls, groups: Sequence[GroupMoments], features: Features, penalty: float = 0.0
    ) -> LinearModel:
        """Minimize mean squared error plus an L2 `penalty` on the standardized weights."""
        preprocessing = Preprocessing.fit(groups, features)
        if not groups:
            return cls(preprocessing, None, [])
        means, covariance = _compute_design_moments(groups, preprocessing)
        stddevs = np.sqrt(np.diag(covariance)[:-1])
        nonconstant = np.flatnonzero(stddevs)
        scale = stddevs[nonconstant]
        gram_matrix = covariance[np.ix_(nonconstant, nonconstant)] / np.outer(
            scale, scale
        )
        gram_matrix += penalty * np.eye(len(nonconstant))
        scaled_weights, *_ = np.linalg.lstsq(
            gram_matrix, covariance[nonconstant, -1] / scale, _RANK_TOLERANCE
        )
        weights = np.zeros(len(stddevs))
        weights[nonconstant] = scaled_weights / scale
        return cls(
            preprocessing, float(means[-1] - weights @ means[:-1]), weights.tolist()
        )

    @classmethod
    def from_frame(cls, df: DataFrame) -> LinearModel:
        """Deserialize a model from the output of `to_frame`."""
        return cls(
            Preprocessing.from_frame(df), *df.select("intercept", "weights").first()
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize the model and its preprocessing to a single-row DataFrame for storage."""
        return self.preprocessing.to_frame(spark).withColumns(
            {
                "intercept": F.lit(self.intercept).cast("double"),
                "weights": F.lit(list(self.weights)).cast("array<double>"),
            }
        )

    def prediction(self) -> Column:
        """Build an expression that computes the prediction from the feature columns."""
        total = F.lit(self.intercept).cast("double")
        if self.intercept is None:
            return total
        weights = iter(self.weights)
        for name, categories in self.preprocessing.categories.items():
            category_weights = F.lit([next(weights) for _ in categories])
            total += F.get(category_weights, self.preprocessing.index(name))
        for name in self.preprocessing.means:
            total += self.preprocessing.filled(name) * next(weights)
        return total

    def rmse(self, groups: Sequence[GroupMoments]) -> float:
        """Compute the root mean squared error over the rows summarized by `groups`."""
        means, covariance = _compute_design_moments(groups, self.preprocessing)
        residual_weights = np.append(self.weights, -1.0)
        bias = self.intercept + residual_weights @ means
        return math.sqrt(
            max(residual_weights @ covariance @ residual_weights, 0.0) + bias**2
        )


def cross_validate(
    groups: Sequence[GroupMoments],
    features: Features,
    penalties: Sequence[float],
    num_folds: int,
) -> dict[float, float | None]:
    """Map each penalty to its mean RMSE over the zero-indexed folds, or None if any is empty."""
    if num_folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    if len({group.fold for group in groups}) < num_folds:
        return dict.fromkeys(penalties)

    def evaluate_fold(fold: int, penalty: float) -> float:
        model = LinearModel.fit(
            [group for group in groups if group.fold != fold], features, penalty
        )
        return model.rmse([group for group in groups if group.fold == fold])

    return {
        p: fmean(evaluate_fold(fold, p) for fold in range(num_folds)) for p in penalties
    }


def select_best_penalty(errors: Mapping[float, float | None]) -> float:
    """Return the penalty with the lowest error, breaking ties by the smallest penalty."""
    return min(errors, key=lambda penalty: (errors[penalty] or 0.0, penalty))


def _compute_design_moments(
    groups: Sequence[GroupMoments], preprocessing: Preprocessing
) -> tuple[np.ndarray, np.ndarray]:
    """Compute means and covariance of the one-hot features, imputed numeric features and label."""
    fill_values = np.array([*preprocessing.means.values(), 0.0])
    group_means = []
    for group in groups:
        indicators = [
            category == (value if value in categories else categories[0])
            for value, categories in zip(
                group.categories, preprocessing.categories.values(), strict=True
            )
            for category in categories
        ]
        group_means.append(
            [*indicators, *np.where(np.isnan(group.means), fill_values, group.means)]
        )
    covariances = np.array([group.covariance for group in groups])
    return pool([group.count for group in groups], np.array(group_means), covariances)
