"""Candidate classifiers, with their hyperparameters, search spaces and training functions."""

import json
import random
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from typing import Protocol

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
)
from pyspark.sql import DataFrame

from txnrisk.models.binned_rows import MAX_BINS
from txnrisk.models.boosting import BoostingSettings, boost, boost_variants
from txnrisk.models.fitted import LinearModel, Scorer, TreeModel
from txnrisk.models.leaves import Leaf, Split
from txnrisk.models.penalty_path import fit_regularization_path, fit_warm_start
from txnrisk.models.training import Recipe, TrainingSet

# Spark ML has less startup overhead per tree level, but is several times slower per row.
MIN_BINNED_ROWS = 250_000

# Each boosted model that shares a scan adds nine bytes to every cached row.
FITS_PER_SCAN = 5

# Spark ML's logistic regression caches a copy of all rows, which spills to disk for large folds.
MAX_COPIED_ROWS = 1_000_000


class Classifier(Protocol):
    """Hashable settings for fitting a model, implemented here and by any ``SparkLearner``."""

    def fit(self, train: TrainingSet) -> Scorer:
        """Fit a model that includes the training set's feature preprocessing."""

    def random_variant(self, draw: random.Random) -> "Classifier":
        """Sample hyperparameters from the search space."""

    def settings_json(self) -> str:
        return json.dumps(asdict(self))


@dataclass(frozen=True)
class Logistic(Classifier):
    """L2-regularized logistic regression.

    Minimizes the summed logistic loss plus ``penalty / 2`` times the sum of squared weights.
    """

    penalty: float = 1.0

    def estimator(self, row_count: int) -> LogisticRegression:
        """Build the estimator, dividing the penalty by ``row_count`` as Spark ML uses mean loss."""
        return LogisticRegression(
            regParam=self.penalty / row_count,
            standardization=False,
            tol=1e-7,
            maxIter=1_000,
        )

    def fit(self, train: TrainingSet) -> LinearModel:
        if train.size > MAX_COPIED_ROWS:
            warm_start = fit_warm_start(train, self.penalty)
            if path_models := fit_regularization_path(
                train, warm_start, [self.penalty]
            ):
                return path_models[self.penalty]
        spark_model = self.estimator(train.size).fit(train.examples)
        weights = tuple(map(float, spark_model.coefficients))
        return LinearModel(train.preparation, weights, spark_model.intercept)

    def random_variant(self, draw: random.Random) -> "Logistic":
        return Logistic(penalty=_log_uniform(draw, 0.1, 1_000))


@dataclass(frozen=True)
class BoostedTrees(Classifier):
    """Gradient-boosted trees with per-tree row subsampling and per-split feature subsampling."""

    rounds: int
    max_depth: int
    learning_rate: float
    # Spark ML does not regularize leaf values, so a minimum leaf size guards against overfitting.
    min_leaf_rows: int = 10
    row_share: float = 1.0
    feature_share: float = 1.0
    max_bins: int = 32

    def fits_on_bins(self, train: TrainingSet) -> bool:
        """Return whether to train with ``boost`` instead of Spark ML.

        The two implementations draw different row and feature samples.
        """
        return train.size >= MIN_BINNED_ROWS and self.max_bins <= MAX_BINS

    def fit(self, train: TrainingSet) -> TreeModel:
        if self.fits_on_bins(train):
            return boost(train, **asdict(self))
        spark_model = GBTClassifier(
            maxIter=self.rounds,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            minInstancesPerNode=self.min_leaf_rows,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.feature_share)),
            maxBins=self.max_bins,
            seed=train.seed,
        ).fit(train.examples_in_fixed_order)
        leaves = extract_leaves(spark_model, train.preparation.features)
        importances = tuple(map(float, spark_model.featureImportances.toArray()))
        return TreeModel(train.preparation, leaves, importances)

    def random_variant(self, draw: random.Random) -> "BoostedTrees":
        return replace(
            self,
            max_depth=draw.randint(3, 6),
            learning_rate=_log_uniform(draw, 0.05, 0.5),
            min_leaf_rows=draw.choice((5, 10, 20, 50, 100)),
            row_share=draw.choice((0.6, 0.8, 1.0)),
            feature_share=draw.choice((0.3, 0.5, 0.7, 1.0)),
        )


CLASSIFIERS: dict[str, Classifier] = {
    "logistic": Logistic(),
    "gbt_fast": BoostedTrees(rounds=100, max_depth=6, learning_rate=0.3),
    "gbt_compact": BoostedTrees(
        rounds=100, max_depth=5, learning_rate=0.1, min_leaf_rows=20
    ),
    "gbt_subsampled": BoostedTrees(
        rounds=1_000, max_depth=6, learning_rate=0.05, row_share=0.8
    ),
}


def get_classifier(kind: str, rounds: int | None = None) -> Classifier:
    """Return the preset for ``kind``, optionally overriding the number of boosting rounds."""
    if kind not in CLASSIFIERS:
        raise ValueError(
            f"Unknown classifier {kind!r}: use one of {', '.join(CLASSIFIERS)}"
        )
    preset = CLASSIFIERS[kind]
    return (
        replace(preset, rounds=rounds)
        if rounds and isinstance(preset, BoostedTrees)
        else preset
    )


def get_all_classifiers(rounds: int | None = None) -> dict[str, Classifier]:
    return {kind: get_classifier(kind, rounds) for kind in CLASSIFIERS}


def fit_model(settings: Classifier, df: DataFrame, recipe: Recipe) -> Scorer:
    """Preprocess the labelled rows and fit one classifier on them."""
    with TrainingSet(df, recipe) as train:
        return settings.fit(train)


def fit_logistics(
    variants: Sequence[Logistic], train: TrainingSet
) -> list[LinearModel]:
    """Fit one logistic model per penalty. All fits after the first share their data scans."""
    first_model = variants[0].fit(train)
    path_models = fit_regularization_path(
        train, first_model, [variant.penalty for variant in variants[1:]]
    )
    return [
        first_model,
        *(
            path_models.get(variant.penalty) or variant.fit(train)
            for variant in variants[1:]
        ),
    ]


def group_by_shared_scan(
    candidates: Sequence[Classifier], train: TrainingSet
) -> list[list[Classifier]]:
    """Group the candidates that can share scans in ``fit_group``.

    Logistic candidates form one group, binned ones are batched by ``max_bins``, and every other
    candidate gets its own group.
    """
    logistics = []
    by_max_bins = defaultdict(list)
    singletons = []
    for candidate in candidates:
        if type(candidate) is Logistic:
            logistics.append(candidate)
        elif is_binned(candidate, train):
            by_max_bins[candidate.max_bins].append(candidate)
        else:
            singletons.append([candidate])
    groups = [logistics] if logistics else []
    for variants in by_max_bins.values():
        # Batch similar fits together: a group needs as many scans as its longest and deepest fit.
        variants.sort(
            key=lambda variant: (variant.rounds, variant.max_depth), reverse=True
        )
        groups += [
            variants[i : i + FITS_PER_SCAN]
            for i in range(0, len(variants), FITS_PER_SCAN)
        ]
    return groups + singletons


def is_binned(settings: Classifier, train: TrainingSet) -> bool:
    return type(settings) is BoostedTrees and settings.fits_on_bins(train)


def fit_group(group: Sequence[Classifier], train: TrainingSet) -> list[Scorer]:
    """Fit a model for each candidate in a group returned by ``group_by_shared_scan``."""
    if len(group) == 1:
        return [group[0].fit(train)]
    if type(group[0]) is Logistic:
        return fit_logistics(group, train)
    return boost_variants(
        train, [BoostingSettings(**asdict(candidate)) for candidate in group]
    )


def extract_leaves(
    model: GBTClassificationModel, features: Sequence[str]
) -> tuple[Leaf, ...]:
    """Parse a Spark ML ensemble's leaves, which PySpark only exposes through ``toDebugString``."""
    tree_no, weight, path, leaves = 0, 0.0, [], []
    for line in model.toDebugString.splitlines()[1:]:
        indent = len(line) - len(line.lstrip())
        path = [(depth, split) for depth, split in path if depth < indent]
        if tree_match := re.search(r"Tree \d+ \(weight (\S+)\)", line):
            tree_no = tree_no + 1
            weight = float(tree_match[1])
        elif split_match := re.search(r"\(feature (\d+) (<=|>) (\S+)\)", line):
            split = Split(
                features[int(split_match[1])],
                float(split_match[3]),
                above=split_match[2] == ">",
            )
            path.append((indent, split))
        elif leaf_match := re.search(r"Predict: (\S+)", line):
            # The weighted sum of the tree predictions is half the log-odds.
            splits = tuple(split for _, split in path)
            leaves.append(Leaf(tree_no, 2 * weight * float(leaf_match[1]), splits))
        else:
            raise ValueError(
                f"Cannot read this line of Spark's outline of the trees: {line!r}"
            )
    if 2 * len(leaves) - tree_no != model.totalNumNodes:
        raise ValueError("Spark's outline of the trees does not show all their nodes")
    return tuple(leaves)


def _log_uniform(draw: random.Random, low: float, high: float) -> float:
    return round(low * (high / low) ** draw.random(), 3)
