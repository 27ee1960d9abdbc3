"""Mean imputation and standardization of numeric features, and categorical indexing."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.session import literal_frame
from farelake.tips.moments import GroupMoments, Features, pool

_SCHEMA = (
    "numeric array<struct<name: string, mean: double, deviation: double>>, "
    "categorical array<struct<name: string, categories: array<string>>>"
)


@dataclass(frozen=True)
class Preprocessing:
    """Fitted preprocessing statistics. Categories are ordered by descending frequency."""

    means: Mapping[str, float]
    deviations: Mapping[str, float]
    categories: Mapping[str, Sequence[str | None]]

    @classmethod
    def fit(cls, groups: Sequence[GroupMoments], features: Features) -> Preprocessing:
        """Fit means and population standard deviations on non-null values, and rank categories."""
        means, stddevs, categories = {}, {}, {}
        for index, name in enumerate(features.numeric):
            means[name], stddevs[name] = _compute_mean_and_stddev(groups, index)
        for index, name in enumerate(features.categorical):
            counts = Counter()
            for group in groups:
                counts[group.categories[index]] += group.count
            ranked = sorted(
                (-count, value is None, value) for value, count in counts.items()
            )
            categories[name] = [value for _, _, value in ranked]
        return cls(means, stddevs, categories)

    @classmethod
    def from_frame(cls, stats_df: DataFrame) -> Preprocessing:
        """Deserialize the statistics from a DataFrame produced by `to_frame`."""
        numeric, categorical = stats_df.select("numeric", "categorical").first()
        return cls(
            means={column.name: column.mean for column in numeric},
            deviations={column.name: column.deviation for column in numeric},
            categories=dict(categorical),
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize the statistics to a single-row DataFrame for storage in a table."""
        numeric = [
            (name, mean, self.deviations[name]) for name, mean in self.means.items()
        ]
        return literal_frame(spark, [(numeric, list(self.categories.items()))], _SCHEMA)

    def filled(self, name: str) -> Column:
        """Impute nulls in a numeric feature with its fitted mean."""
        return F.coalesce(F.col(name).cast("double"), F.lit(self.means[name]))

    def standardized(self, name: str) -> Column:
        """Return a numeric feature's z-score, or 0 if it is null or has zero variance."""
        if not self.deviations[name]:
            return F.lit(0.0)
        return (self.filled(name) - self.means[name]) / self.deviations[name]

    def index(self, name: str) -> Column:
        """Return the category index. Unseen values map to the most frequent category."""
        categories = list(self.categories[name])
        position = (
            F.array_position(
                F.lit(categories).cast("array<string>"), F.col(name).cast("string")
            )
            - 1
        )
        null_index = categories.index(None) if None in categories else 0
        return F.greatest(F.coalesce(position, F.lit(null_index)), F.lit(0)).cast("int")

    def columns(self) -> list[Column]:
        """Return all preprocessed feature columns, named `z_<feature>` and `<feature>_index`."""
        return [
            *[self.standardized(name).alias(f"z_{name}") for name in self.means],
            *[self.index(name).alias(f"{name}_index") for name in self.categories],
        ]


def _compute_mean_and_stddev(
    groups: Sequence[GroupMoments], index: int
) -> tuple[float, float]:
    non_null_groups = [group for group in groups if not math.isnan(group.means[index])]
    if not non_null_groups:
        return 0.0, 0.0
    mean, variance = pool(
        [group.count for group in non_null_groups],
        np.array([[group.means[index]] for group in non_null_groups]),
        np.array([[[group.covariance[index, index]]] for group in non_null_groups]),
    )
    return mean.item(), math.sqrt(variance.item())
