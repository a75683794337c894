"""Missing-value imputation and feature standardisation."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr, lit, struct, try_divide

from txnrisk.functions.expressions import large_literal, double_sql
from txnrisk.functions.numbers import exact_mean, exact_variance, finite, finite_sql
from txnrisk.sources.formats import require_columns

FILL_STRATEGIES = ("mean", "zero")

# Each feature needs eight aggregation buffer fields, and Spark codegen supports at most 100.
FEATURES_PER_AGGREGATE = 8

# Maps Arrow columns of doubles, one per feature, to their z-scores.
Standardizer = Callable[[Sequence[pa.Array]], list[np.ndarray]]


@dataclass(frozen=True)
class FeatureScale:
    """Imputes missing values with ``fill_value``, then computes ``z = (value - centre) / spread``.

    Null, NaN and infinite values count as missing. A spread of 0 marks a feature that was constant
    in training, or whose variance overflowed; its z-score is always 0.
    """

    name: str
    fill_value: float = 0.0
    centre: float = 0.0
    spread: float = 0.0

    @property
    def filled_sql(self) -> str:
        return f"coalesce({finite_sql(self.name)}, {double_sql(self.fill_value)})"

    @property
    def centred_sql(self) -> str:
        return f"({self.filled_sql} - {double_sql(self.centre)})"

    @property
    def z_sql(self) -> str:
        return (
            f"{self.centred_sql} / {double_sql(self.spread)}" if self.spread else "0D"
        )


@dataclass(frozen=True)
class Preparation:
    """A model's preprocessing: one ``FeatureScale`` per feature, in the model's order."""

    scales: tuple[FeatureScale, ...]

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: Sequence[str], strategy: str = "mean"
    ) -> "Preparation":
        """Fit fill values and the post-imputation mean and population stddev in one scan."""
        if strategy not in FILL_STRATEGIES:
            raise ValueError(
                f"Unknown fill strategy {strategy!r}: use one of {FILL_STRATEGIES}"
            )
        moments = _moments(require_columns(train_df, features), features)
        scales = {name: FeatureScale(name) for name in features}
        for name, present_rate, mean, variance in moments:
            fill_value = mean if strategy == "mean" else 0.0
            delta = fill_value - mean
            missing_rate = 1 - present_rate
            stddev = math.sqrt(present_rate * (variance + missing_rate * delta * delta))
            stddev = stddev if math.isfinite(stddev) else 0.0
            scales[name] = FeatureScale(
                name, fill_value, mean + missing_rate * delta, stddev
            )
        return cls(tuple(scales.values()))

    @classmethod
    def zero_filling(cls, features: Sequence[str]) -> "Preparation":
        """Create a preparation that imputes 0 without scaling, and so needs no fitting."""
        return cls(tuple(FeatureScale(name, spread=1.0) for name in features))

    @classmethod
    def filling(
        cls, train_df: DataFrame, features: Sequence[str], strategy: str
    ) -> "Preparation":
        """Create a preparation for imputation only, skipping the scan when filling with zeros."""
        return (
            cls.zero_filling(features)
            if strategy == "zero"
            else cls.fit(train_df, features, strategy)
        )

    @property
    def features(self) -> list[str]:
        return [scale.name for scale in self.scales]

    def rescaled_to(self, imputed_df: DataFrame) -> "Preparation":
        """Refit the scaling on other data, such as oversampled rows, keeping the fill values."""
        scale_pairs = zip(
            Preparation.fit(imputed_df, self.features).scales, self.scales
        )
        return Preparation(
            tuple(replace(new, fill_value=old.fill_value) for new, old in scale_pairs)
        )

    def z_vector(self) -> Column:
        return expr(f"array({', '.join(scale.z_sql for scale in self.scales)})")

    def fill(self, df: DataFrame) -> DataFrame:
        """Impute the missing values in each feature column."""
        validated_df = require_columns(df, self.features)
        return validated_df.withColumns(
            {scale.name: expr(scale.filled_sql) for scale in self.scales}
        )

    def standardize(self, df: DataFrame) -> DataFrame:
        """Replace each feature with its z-score."""
        validated_df = require_columns(df, self.features)
        return validated_df.withColumns(
            {scale.name: expr(scale.z_sql) for scale in self.scales}
        )

    def standardizer(self) -> Standardizer:
        """Return a NumPy ``standardize`` for use in tasks, avoiding codegen for these scales."""
        scales = [
            (scale.fill_value, scale.centre, scale.spread) for scale in self.scales
        ]

        def z_score(
            values: np.ndarray, fill_value: float, mean: float, stddev: float
        ) -> np.ndarray:
            imputed = np.where(np.isfinite(values), values, fill_value)
            return (imputed - mean) / stddev if stddev else np.zeros(len(values))

        return lambda cols: [
            z_score(np.asarray(col), *scale) for col, scale in zip(cols, scales)
        ]

    def itemize(self, df: DataFrame, key_col: str) -> DataFrame:
        """Unpivot to one row per key and feature, with its z-score and whether it was imputed."""
        struct_exprs = [
            f"struct({scale.z_sql} AS z, {finite_sql(scale.name)} IS NULL AS gap)"
            for scale in self.scales
        ]
        return (
            require_columns(df, self.features)
            .select(
                key_col,
                expr(f"posexplode(array({', '.join(struct_exprs)})) AS (place, item)"),
            )
            .select(
                key_col,
                (F.col("place") + 1).alias("feature_no"),
                large_literal(self.features, "array<string>")[F.col("place")].alias(
                    "feature_name"
                ),
                F.col("item.z").alias("z_value"),
                F.col("item.gap").alias("was_filled"),
            )
        )


def _moments(df: DataFrame, features: Sequence[str]) -> list[Row]:
    """Return each feature's name and the fraction, mean and variance of its finite values.

    Features with no finite values are omitted.
    """

    def build_moments_struct(name: str) -> Column:
        value = F.col(f"`{name}`")
        return struct(
            lit(name).alias("name"),
            try_divide(count(value), count("*")).alias("present"),
            exact_mean(value).alias("mean"),
            exact_variance(value).alias("variance"),
        )

    agg_dfs = []
    for start in range(0, len(features), FEATURES_PER_AGGREGATE):
        names = dict.fromkeys(features[start : start + FEATURES_PER_AGGREGATE])
        finite_df = df.select(*[finite(name).alias(name) for name in names])
        agg_dfs.append(finite_df.agg(array(*map(build_moments_struct, names))))
    agg_rows = reduce(DataFrame.union, agg_dfs).collect() if agg_dfs else []
    return [moments for (batch,) in agg_rows for moments in batch if moments.present]
