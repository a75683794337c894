from dataclasses import dataclass

import pytest

from txnrisk.models import selection, training
from txnrisk.models.classifiers import BoostedTrees, Classifier
from txnrisk.models.fitted import LinearModel
from txnrisk.models.selection import CrossValidation
from txnrisk.models.training import Recipe, TrainingSet

RECIPE = Recipe("id", ("x", "y"), balancing="none")
TREES = BoostedTrees(rounds=2, max_depth=2, learning_rate=0.3, row_share=0.5)


@pytest.fixture
def rows(spark):
    return spark.range(300).selectExpr(
        "id",
        "sin(id) AS x",
        "cos(3 * id) AS y",
        "int(sin(id) + sin(7 * id) > 1) AS is_fraud",
    )


@pytest.fixture
def layouts(monkeypatch):
    """Record the training set size passed to each `in_fixed_order` call."""
    sizes = []
    original_in_fixed_order = training.in_fixed_order

    def spy_in_fixed_order(balanced_df, size):
        sizes.append(size)
        return original_in_fixed_order(balanced_df, size)

    monkeypatch.setattr(training, "in_fixed_order", spy_in_fixed_order)
    return sizes


def is_cached(examples):
    return examples.storageLevel.useMemory


def test_feature_subset_gets_separate_ordered_examples(rows):
    with TrainingSet(rows, RECIPE) as train:
        dfs = [
            dataset.examples_in_fixed_order
            for dataset in (train, train.with_features(["y"]))
        ]
        assert [len(df.first().features) for df in dfs] == [2, 1]
    assert not any(map(is_cached, dfs))


def test_each_fold_is_ordered_once_and_unpersisted_after_last_fit(
    rows, layouts, monkeypatch
):
    seen_dfs, cached_counts = set(), []

    @dataclass(frozen=True)
    class SpyClassifier(Classifier):
        weight: float

        def fit(self, train):
            seen_dfs.add(train.examples_in_fixed_order)
            cached_counts.append(sum(map(is_cached, seen_dfs)))
            return LinearModel(train.preparation, (self.weight, 0.0), 0.0)

    monkeypatch.setattr(selection, "actions_at_once", lambda spark, size: 1)
    with CrossValidation(rows, RECIPE, folds=3) as cv:
        cv.scores({"low": SpyClassifier(1.0), "high": SpyClassifier(2.0)})
        assert len(layouts) == 3 and cached_counts == [1] * 6
        assert not any(map(is_cached, seen_dfs))
