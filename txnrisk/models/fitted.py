"""Fitted models: preprocessing plus linear weights or tree leaves.

A model is plain data. It scores a batch or streaming DataFrame row by row, with no shuffle, and
attributes its log-odds to the features using exact interventional Shapley values.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, lit

from txnrisk.columns import PREDICTION, SCORE
from txnrisk.functions.expressions import double_sql
from txnrisk.functions.labels import prediction
from txnrisk.functions.numbers import exact_mean, sigmoid
from txnrisk.functions.shared import CachedBroadcast
from txnrisk.functions.vectors import to_list_array, to_matrix
from txnrisk.models.leaves import Leaf, LeafBoxes, ShapleyTables, TreePaths
from txnrisk.models.preparation import Preparation
from txnrisk.sources.formats import require_columns

BASE_VALUE = "base_value"

# Linear terms are scaled down by this factor before summing, so that two very large values cannot
# overflow and cancel to NaN. Scaling by a power of two loses no precision.
TERM_SCALE = 2.0**-100

# Caps the size of the broadcast Shapley tables at about 2,500 trees of depth 6. Larger models
# are rejected.
MAX_LEAF_PATTERNS = 10_000_000


class Scorer(Protocol):
    """A fitted model that predicts fraud probabilities, such as a ``SparkClassifier``."""

    @property
    def features(self) -> list[str]:
        """The input columns, in the order the model expects."""

    @property
    def text_features(self) -> tuple[str, ...]:
        """The string-typed features. All others are numeric."""

    def score(self, df: DataFrame, prefix: str = "") -> DataFrame:
        """Add the fraud probability as the column ``<prefix>score``."""


@dataclass(frozen=True)
class FittedModel(ABC):
    preparation: Preparation

    @property
    def features(self) -> list[str]:
        return self.preparation.features

    @property
    def text_features(self) -> tuple[str, ...]:
        return ()

    @abstractmethod
    def log_odds(self) -> Column:
        """Return the log-odds of fraud, computed from the raw feature columns."""

    @abstractmethod
    def attribute(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns, attributions named after each feature, and ``base_value``.

        The background dataset is all of ``df``, and the base value is its mean log-odds. The base
        value and a row's attributions sum to that row's log-odds.
        """

    def probability(self) -> Column:
        return sigmoid(self.log_odds())

    def score(self, df: DataFrame, prefix: str = "") -> DataFrame:
        """Add ``score`` and the hard label ``prediction``. Raise if a feature column is missing."""
        scored_df = require_columns(df, self.features).withColumn(
            prefix + SCORE, self.probability()
        )
        return scored_df.withColumn(prefix + PREDICTION, prediction(prefix + SCORE))


@dataclass(frozen=True)
class LinearModel(FittedModel):
    weights: tuple[float, ...]
    intercept: float

    @property
    def importances(self) -> tuple[float, ...]:
        return tuple(abs(weight) for weight in self.weights)

    def log_odds(self) -> Column:
        terms = [
            f"{scale.centred_sql} * {double_sql(weight / scale.spread * TERM_SCALE)}"
            for scale, weight in zip(self.preparation.scales, self.weights)
            if scale.spread
        ]
        return expr(" + ".join(terms) or "0D") * (1 / TERM_SCALE) + self.intercept

    def attribute(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        scaled_df = self.preparation.standardize(df)
        means = [
            mean or 0.0
            for mean in scaled_df.agg(*map(exact_mean, self.features)).first()
        ]
        attributions = [
            ((col(name) - mean) * weight).alias(name)
            for name, mean, weight in zip(self.features, means, self.weights)
        ]
        base_value = self.intercept + float(np.dot(self.weights, means))
        return scaled_df.select(*keep, *attributions, lit(base_value).alias(BASE_VALUE))


@dataclass(frozen=True)
class TreeModel(FittedModel):
    """A tree ensemble. ``importances`` holds each feature's share of split gain, if recorded."""

    leaves: tuple[Leaf, ...]
    importances: tuple[float, ...] | None = None

    @property
    def tree_count(self) -> int:
        return len({leaf.tree_no for leaf in self.leaves})

    def log_odds(self) -> Column:
        # Evaluate in NumPy, as thousands of comparisons do not fit in one codegen method.
        trees = CachedBroadcast(
            SparkSession.active(), TreePaths(self.leaves, self.features)
        )

        @arrow_udf("double")
        def tree_log_odds(z: pa.Array) -> pa.Array:
            return pa.array(trees.value.log_odds(to_matrix(z)))

        return tree_log_odds(self.preparation.z_vector())

    def attribute(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Attribute in two scans: count the background patterns per leaf, then look up each row.

        The cost per row therefore does not depend on the size of the background dataset.
        """
        vectors_df = require_columns(df, self.features).select(
            *keep, self.preparation.z_vector().alias("_z")
        )
        tables = _build_shapley_tables(
            vectors_df.select("_z"), LeafBoxes(self.leaves, self.features)
        )
        broadcast_tables = CachedBroadcast(df.sparkSession, tables)

        @arrow_udf("array<double>")
        def tree_attributions(z: pa.Array) -> pa.Array:
            return to_list_array(broadcast_tables.value.attributions(to_matrix(z)))

        return vectors_df.withColumn("_shares", tree_attributions("_z")).select(
            *keep,
            *[
                col("_shares")[index].alias(name)
                for index, name in enumerate(self.features)
            ],
            lit(tables.base_value).alias(BASE_VALUE),
        )


def _build_shapley_tables(background_df: DataFrame, boxes: LeafBoxes) -> ShapleyTables:
    """Build the tables from row counts per leaf and pattern. The model bounds the pattern count."""
    broadcast_boxes = CachedBroadcast(background_df.sparkSession, boxes)

    def count_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf_patterns = broadcast_boxes.value.patterns(to_matrix(batch.column(0)))
            counts = [
                np.array(
                    [
                        np.full_like(patterns, leaf_id),
                        patterns,
                        np.bincount(pattern_indices),
                    ]
                )
                for leaf_id, (patterns, pattern_indices) in enumerate(leaf_patterns)
            ]
            if counts:
                yield pa.record_batch(
                    list(np.hstack(counts)), names=["leaf", "pattern", "rows"]
                )

    counts_df = background_df.mapInArrow(
        count_patterns, "leaf bigint, pattern bigint, rows bigint"
    )
    totals = (
        counts_df.groupBy("leaf", "pattern")
        .sum("rows")
        .limit(MAX_LEAF_PATTERNS + 1)
        .toArrow()
    )
    if len(totals) > MAX_LEAF_PATTERNS:
        raise ValueError(
            "The model is too large to explain exactly against a whole population"
        )
    totals = totals.sort_by([("leaf", "ascending"), ("pattern", "ascending")])
    return ShapleyTables(boxes, *(column.to_numpy() for column in totals.columns))
