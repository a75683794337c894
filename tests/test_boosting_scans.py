import gc
from dataclasses import replace

import numpy as np
import pytest

from tests.test_boosting import RECIPE, TREES, payments
from txnrisk.functions.workers import MAX_GC_TRACKED_OBJECTS
from txnrisk.models import boosting, classifiers, training
from txnrisk.models.classifiers import Logistic
from txnrisk.models.selection import CrossValidation
from txnrisk.models.training import TrainingSet


@pytest.fixture(autouse=True)
def in_binned_blocks(monkeypatch):
    monkeypatch.setattr(classifiers, "MIN_BINNED_ROWS", 0)
    monkeypatch.setattr(training, "MIN_PARTITION_ROWS", 300)


def test_scans_read_deserialized_blocks(spark, monkeypatch):
    levels = []
    original_sums = boosting._MarginCache.sums

    def spy_sums(margin_cache, paths):
        levels.append(margin_cache._blocks.getStorageLevel())
        return original_sums(margin_cache, paths)

    monkeypatch.setattr(boosting._MarginCache, "sums", spy_sums)
    with TrainingSet(payments(spark, 600), RECIPE) as train:
        TREES.fit(train)
        levels.append(train.binned(TREES.max_bins).blocks.getStorageLevel())
    assert len(levels) > 1 and all(
        level.deserialized and level.useDisk for level in levels
    )


def test_scan_reduces_gc_tracked_objects_on_worker():
    gc.unfreeze()
    assert len(gc.get_objects()) > MAX_GC_TRACKED_OBJECTS
    try:
        assert boosting._sum_block_histograms({}, 32, True, []) == []
        assert len(gc.get_objects()) < MAX_GC_TRACKED_OBJECTS
    finally:
        gc.unfreeze()


@pytest.mark.parametrize(
    ("sizes", "max_bins"), [([7, 0, 20], 9), ([900, 0, 400], 9), ([140_000], 256)]
)
def test_single_and_paired_feature_histograms_match_naive_sums(sizes, max_bins):
    rng = np.random.default_rng(0)
    bins = rng.integers(0, max_bins, (3, 2 * sum(sizes)), np.uint8)
    rows = rng.permutation(bins.shape[1])[: sum(sizes)]
    weights = rng.integers(-(2**30), 2**30, len(rows))
    nodes = np.arange(len(sizes)).repeat(sizes)
    expected = np.zeros((len(sizes), 2, len(bins), max_bins), np.int64)
    for feature_idx, feature_bins in enumerate(bins):
        np.add.at(expected, (nodes, 0, feature_idx, feature_bins[rows]), 1)
        np.add.at(expected, (nodes, 1, feature_idx, feature_bins[rows]), weights)
    actual = boosting._build_histograms(
        bins, rows, sizes, weights.astype(float), max_bins
    )
    assert np.array_equal(actual, expected)


def test_group_fit_matches_individual_fits(spark):
    variants = [
        replace(TREES, rounds=1, max_depth=4),
        replace(TREES, max_depth=2, row_share=0.6, learning_rate=0.1),
        replace(TREES, rounds=2, feature_share=0.5, min_leaf_rows=50),
    ]
    with TrainingSet(payments(spark, 900), RECIPE) as train:
        assert classifiers.fit_group(variants, train) == [
            params.fit(train) for params in variants
        ]


def test_trials_in_same_fold_share_one_scan_per_tree_level(spark, monkeypatch):
    scans = []
    original_sums = boosting._MarginCache.sums

    def spy_sums(margin_cache, paths):
        scans.append(paths)
        return original_sums(margin_cache, paths)

    monkeypatch.setattr(boosting._MarginCache, "sums", spy_sums)
    trials = {
        size: replace(TREES, rounds=2, max_depth=2, min_leaf_rows=size)
        for size in (1, 5, 9)
    }
    with CrossValidation(payments(spark, 600), RECIPE, folds=2) as cv:
        assert cv.scores(trials).count() == 3 * 600
    assert len(scans) == 2 * 2 * 2


def test_shared_scan_groups_are_size_limited_and_require_same_bins(spark, monkeypatch):
    trees = [replace(TREES, max_depth=depth) for depth in range(7, 0, -1)]
    coarse = replace(TREES, max_bins=8)
    with TrainingSet(payments(spark, 100), RECIPE) as train:
        groups = classifiers.group_by_shared_scan([*trees, coarse, Logistic()], train)
        assert groups == [[Logistic()], trees[:5], trees[5:], [coarse]]
        monkeypatch.setattr(classifiers, "MIN_BINNED_ROWS", 101)
        assert classifiers.group_by_shared_scan(trees, train) == [
            [params] for params in trees
        ]
