import os
from dataclasses import replace
from threading import Barrier

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.classification import GBTClassifier

from txnrisk.models import binned_rows, boosting, classifiers, selection, training
from txnrisk.models.classifiers import BoostedTrees, fit_model
from txnrisk.models.selection import CrossValidation
from txnrisk.models.training import Recipe, TrainingSet
from txnrisk.sources.workspace import get_shared_folder

RECIPE = Recipe("id", ("x", "y", "flag", "fixed"), balancing="none")
TREES = BoostedTrees(rounds=3, max_depth=3, learning_rate=0.3)


def payments(spark, row_count):
    return spark.range(row_count).selectExpr(
        "id",
        "sin(id) AS x",
        "if(id % 9 = 0, NULL, exp(3 * cos(3 * id))) AS y",
        "if(id % 11 = 0, double('nan'), id % 2) AS flag",
        "7 AS fixed",
        "int(sin(id) + cos(3 * id) / 2 + id % 2 / 2 + 3 * sin(id * id) > 1) AS is_fraud",
    )


@pytest.fixture
def on_bins(monkeypatch):
    """Force small datasets onto the large-dataset binned path, with multiple blocks and tasks."""
    monkeypatch.setattr(classifiers, "MIN_BINNED_ROWS", 0)
    monkeypatch.setattr(training, "MIN_PARTITION_ROWS", 1_000)
    monkeypatch.setattr(binned_rows, "MIN_TASK_ROWS", 1_000)


@pytest.mark.parametrize(
    "count", [3_000, 14_000], ids=["all values", "sampled thresholds"]
)
def test_binned_boosting_matches_spark_ml(spark, on_bins, monkeypatch, count):
    with TrainingSet(payments(spark, count), RECIPE) as train:
        actual = TREES.fit(train)
        monkeypatch.setattr(classifiers, "MIN_BINNED_ROWS", count + 1)
        expected = TREES.fit(train)
    assert [
        leaf._replace(value=pytest.approx(leaf.value, abs=1e-7))
        for leaf in actual.leaves
    ] == [*expected.leaves]
    assert actual.importances == pytest.approx(expected.importances, abs=1e-7)


def test_large_dataset_trains_on_all_rows_without_spark_ml(spark, monkeypatch):
    monkeypatch.setattr(GBTClassifier, "fit", None)
    df = spark.range(250_000).selectExpr(
        "id", "id % 2 AS x", "int(id % 10 = 1) AS is_fraud"
    )
    model = fit_model(replace(TREES, rounds=1), df, replace(RECIPE, features=("x",)))
    assert [leaf.value for leaf in model.leaves] == pytest.approx([-2, -1.2], abs=1e-12)


def test_tree_without_valid_split_has_single_leaf(spark, on_bins):
    model = fit_model(replace(TREES, min_leaf_rows=51), payments(spark, 100), RECIPE)
    assert [leaf.tests for leaf in model.leaves] == [()] * 3 and not any(
        model.importances
    )


def test_subsampled_trees_are_independent_of_row_order_and_task_count(
    spark, on_bins, monkeypatch
):
    df = payments(spark, 3_000)
    params = replace(TREES, row_share=0.8, feature_share=0.5)
    model = fit_model(params, df, RECIPE)
    monkeypatch.setattr(binned_rows, "MIN_TASK_ROWS", 3_000)
    refitted = fit_model(params, df.repartition(5), RECIPE)
    assert [leaf.value for leaf in refitted.leaves] == [
        leaf.value for leaf in model.leaves
    ]


def test_each_tree_subsamples_rows_independently(spark, on_bins, monkeypatch):
    sample_sizes = []
    original_sums = boosting._MarginCache.sums

    def spy_sums(margin_cache, paths):
        histograms = original_sums(margin_cache, paths)
        sample_sizes.append(histograms[0, 0, 0].sum())
        return histograms

    monkeypatch.setattr(boosting._MarginCache, "sums", spy_sums)
    fit_model(
        replace(TREES, max_depth=1, row_share=0.8), payments(spark, 5_000), RECIPE
    )
    assert len(set(sample_sizes)) == 3 and np.array(sample_sizes) == pytest.approx(
        4_000, abs=100
    )


def test_saving_margins_preserves_trees_and_releases_resources(
    spark, on_bins, monkeypatch
):
    def list_resources():
        cached_rdds = spark.sparkContext._jsc.getPersistentRDDs()
        return {*os.listdir(get_shared_folder(spark)), *cached_rdds.keys()}

    before = list_resources()
    params = replace(TREES, rounds=5, max_depth=2, row_share=0.8)
    with TrainingSet(payments(spark, 3_000), RECIPE) as train:
        expected = params.fit(train)
        monkeypatch.setattr(boosting, "TREES_PER_SAVE", 2)
        assert params.fit(train) == expected
    assert list_resources() <= before


def test_folds_train_concurrently_with_one_task_each(spark, on_bins, monkeypatch):
    barrier = Barrier(3, timeout=120)
    partition_counts = []
    original_boost = classifiers.boost

    def boost_after_barrier(train, **params):
        barrier.wait()
        partition_counts.append(train.binned(TREES.max_bins).blocks.getNumPartitions())
        return original_boost(train, **params)

    monkeypatch.setattr(classifiers, "boost", boost_after_barrier)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 8)
    monkeypatch.setattr(selection, "actions_at_once", lambda spark, size: 2)
    with CrossValidation(payments(spark, 4_500), RECIPE, folds=3) as cv:
        assert cv.scores({"trees": replace(TREES, rounds=1)}).count() == 4_500
    assert partition_counts == [1, 1, 1]


def test_tuning_reuses_cached_bins_from_model_selection(spark, on_bins, monkeypatch):
    binned_folds = []
    original_bin_rows = training.bin_rows

    def spy_bin_rows(*args):
        binned_folds.append(binned := original_bin_rows(*args))
        return binned

    monkeypatch.setattr(training, "bin_rows", spy_bin_rows)
    with CrossValidation(payments(spark, 600), RECIPE, folds=2) as cv:
        for depth in (1, 2):
            cv.scores({"trees": replace(TREES, rounds=1, max_depth=depth)})
        assert [binned.blocks.is_cached for binned in binned_folds] == [True, True]
    assert not any(binned.blocks.is_cached for binned in binned_folds)
