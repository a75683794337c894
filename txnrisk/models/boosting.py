"""Histogram-based gradient boosting with the loss, splits and leaf values of ``GBTClassifier``.

One Spark job per tree level aggregates row counts and residuals by node, feature and bin. Only the
smaller of two siblings is aggregated; the other's histogram is derived by subtraction from the
parent's. Residuals are summed as fixed-point integers, so the subtraction is exact and the trees
do not depend on how blocks are partitioned across tasks. Multiple models with the same training
set can share these jobs.
"""

import math
from collections.abc import Generator, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager
from functools import cache, partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD
from pyspark.sql import SparkSession

from txnrisk.functions.vectors import take_unchecked
from txnrisk.functions.workers import freeze_worker_gc
from txnrisk.models.binned_rows import BLOCK_STORAGE
from txnrisk.models.fitted import TreeModel
from txnrisk.models.leaves import Leaf, Split
from txnrisk.models.training import TrainingSet
from txnrisk.sources.files import TemporaryFolder, join
from txnrisk.sources.workspace import get_shared_folder

# Residuals lie between -4 and 4, so an int64 can hold the sum of eight billion of them.
RESIDUAL_UNIT = 2.0**-28
TREES_PER_SAVE = 40
SUMS_PER_MERGE = 64

# A node is identified by the split conditions leading to it: (feature index, bin, is above bin).
Path = tuple[tuple[int, int, bool], ...]

# A tree generator yields node paths and receives their histograms, one level at a time. It returns
# the mean residual per leaf and the squared error reduction per feature.
Tree = tuple[dict[Path, float], np.ndarray]
TreeGenerator = Generator[list[Path], list[np.ndarray], Tree]


class BoostingSettings(NamedTuple):
    """Boosting hyperparameters, mirroring the fields of ``BoostedTrees``."""

    rounds: int
    max_depth: int
    learning_rate: float
    min_leaf_rows: int
    row_share: float
    feature_share: float
    max_bins: int


def boost(train: TrainingSet, **settings: float) -> TreeModel:
    """Fit one gradient-boosted model. ``settings`` are the fields of ``BoostingSettings``."""
    return boost_variants(train, [BoostingSettings(**settings)])[0]


def boost_variants(
    train: TrainingSet, variants: Sequence[BoostingSettings]
) -> list[TreeModel]:
    """Fit one model per variant using shared scans, with the same results as ``boost``.

    All variants must have the same ``max_bins``.
    """
    (max_bins,) = {variant.max_bins for variant in variants}
    features, (thresholds, blocks) = train.preparation.features, train.binned(max_bins)
    leaves = [[] for _ in variants]
    gains = np.zeros((len(variants), len(features)))
    leaf_values = [{} for _ in variants]

    @cache
    def make_split(feature_idx: int, split_bin: int, above: bool) -> Split:
        return Split(
            features[feature_idx], thresholds[feature_idx].item(split_bin), above
        )

    with _MarginCache(
        train.spark, blocks, 1 + max(map(len, thresholds))
    ) as margin_cache:
        for tree_no in range(1, max(variant.rounds for variant in variants) + 1):
            seeds = (train.seed % 2**64, tree_no)
            fits = {
                fit_id: variant
                for fit_id, variant in enumerate(variants)
                if tree_no <= variant.rounds
            }
            margin_cache.start_trees(
                {
                    fit_id: (leaf_values[fit_id], fits[fit_id].row_share)
                    for fit_id in fits
                },
                seeds,
            )
            generators = {
                fit_id: _grow_tree(fits[fit_id], np.random.default_rng(seeds))
                for fit_id in fits
            }
            for fit_id, (means, tree_gains) in _grow_trees(margin_cache, generators):
                weight = fits[fit_id].learning_rate if tree_no > 1 else 1.0
                leaf_values[fit_id] = {
                    path: weight * mean for path, mean in sorted(means.items())
                }
                gains[fit_id] += tree_gains
                for path, leaf_value in leaf_values[fit_id].items():
                    splits = tuple(make_split(*condition) for condition in path)
                    # A margin is half the log-odds.
                    leaves[fit_id].append(Leaf(tree_no, 2 * leaf_value, splits))
    return [
        TreeModel(
            train.preparation,
            tuple(fit_leaves),
            tuple((fit_gains / (fit_gains.sum() or 1)).tolist()),
        )
        for fit_leaves, fit_gains in zip(leaves, gains)
    ]


class _MarginCache(AbstractContextManager):
    """Caches the blocks with each fit's current margins and the row sample for its next tree.

    The blocks are periodically checkpointed to the shared folder to truncate their lineage.
    """

    def __init__(self, spark: SparkSession, blocks: RDD, max_bins: int):
        self._spark = spark
        self._max_bins = max_bins
        self._tree_no = 0
        self._tasks = blocks.getNumPartitions()
        self._blocks = blocks.map(lambda block: (*block, {}, {}))
        self._cached: list[RDD] = []
        self._folders: list[TemporaryFolder] = []

    def __exit__(self, *exc_info) -> None:
        self._free(keep=0)

    def start_trees(
        self,
        fits: Mapping[int, tuple[Mapping[Path, float], float]],
        seeds: Sequence[int],
    ) -> None:
        """Add each active fit's latest leaf values to its margins and sample its next rows."""
        self._tree_no += 1
        if self._tree_no % TREES_PER_SAVE == 0:
            self._folders.append(
                TemporaryFolder(self._spark, get_shared_folder(self._spark))
            )
            path = join(self._folders[-1].path, "margins")
            self._blocks.saveAsPickleFile(path, batchSize=1)
            self._blocks = self._spark.sparkContext.pickleFile(path, 1).coalesce(
                self._tasks
            )
        self._blocks = self._blocks.map(partial(_update_margins, fits, seeds)).persist(
            BLOCK_STORAGE
        )
        self._cached.append(self._blocks)

    def sums(self, paths: Mapping[int, Sequence[Path]]) -> np.ndarray:
        """Return a histogram for each requested node, ordered by fit and then by node.

        A histogram holds the count and residual sum of the sampled rows by feature and bin.
        """
        sum_partition = partial(
            _sum_block_histograms, paths, self._max_bins, self._tree_no == 1
        )
        reduce_depth = max(1, math.ceil(math.log(self._tasks, SUMS_PER_MERGE)))
        histograms = self._blocks.mapPartitions(sum_partition).treeReduce(
            np.add, reduce_depth
        )
        self._free(keep=1)
        return histograms

    def _free(self, keep: int) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()
        while len(self._folders) > keep:
            self._folders.pop(0).remove()


def _grow_trees(
    margin_cache: _MarginCache, trees: Mapping[int, TreeGenerator]
) -> Iterator[tuple[int, Tree]]:
    """Grow all trees with one shared scan per level, yielding (fit ID, tree) as each finishes."""
    pending = {fit_id: next(tree) for fit_id, tree in trees.items()}
    while requested := pending:
        histograms, pending = iter(margin_cache.sums(requested)), {}
        for fit_id, paths in requested.items():
            fit_histograms = [next(histograms) for _ in paths]
            try:
                pending[fit_id] = trees[fit_id].send(fit_histograms)
            except StopIteration as stop:
                yield fit_id, stop.value


def _grow_tree(settings: BoostingSettings, draw: np.random.Generator) -> TreeGenerator:
    (root_hist,) = yield [()]
    level, leaves, gains = {(): root_hist}, {}, np.zeros(root_hist.shape[1])
    for remaining_depth in reversed(range(settings.max_depth)):
        split_nodes = []
        for path, hist in level.items():
            feature_mask = draw.permutation(len(gains)) < math.ceil(
                settings.feature_share * len(gains)
            )
            split_gains = (
                _split_gains(hist, settings.min_leaf_rows) * feature_mask[:, None]
            )
            feature_idx, split_bin = divmod(
                int(split_gains.argmax()), split_gains.shape[1]
            )
            if split_gains[feature_idx, split_bin] <= 0:
                leaves[path] = hist[:, 0].sum(axis=1)
                continue
            gains[feature_idx] += split_gains[feature_idx, split_bin]
            children = {
                (*path, (feature_idx, split_bin, False)): hist[
                    :, feature_idx, : split_bin + 1
                ].sum(axis=1),
                (*path, (feature_idx, split_bin, True)): hist[
                    :, feature_idx, split_bin + 1 :
                ].sum(axis=1),
            }
            if remaining_depth:
                split_nodes.append(
                    (hist, *sorted(children, key=lambda child: children[child][0]))
                )
            else:
                leaves |= children
        level = {}
        smaller_hists = (
            (yield [smaller for _, smaller, _ in split_nodes]) if split_nodes else []
        )
        for (parent_hist, smaller, larger), hist in zip(split_nodes, smaller_hists):
            level |= {smaller: hist, larger: parent_hist - hist}
    leaves |= {path: hist[:, 0].sum(axis=1) for path, hist in level.items()}
    means = {
        path: float(total / max(count, 1)) for path, (count, total) in leaves.items()
    }
    return {path: mean * RESIDUAL_UNIT for path, mean in means.items()}, gains


def _split_gains(hist: np.ndarray, min_rows: int) -> np.ndarray:
    """Return the squared error reduction from splitting after each bin.

    The gain is 0 where either child would have fewer than ``min_rows`` rows.
    """
    cumulative = hist.cumsum(axis=2)
    (left_count, left_sum), (right_count, right_sum) = (
        cumulative,
        cumulative[:, :, -1:] - cumulative,
    )
    mean_diff = left_sum / np.maximum(left_count, 1) - right_sum / np.maximum(
        right_count, 1
    )
    gains = (
        mean_diff**2
        * left_count
        * right_count
        / np.maximum(left_count + right_count, 1)
    )
    return gains * (np.minimum(left_count, right_count) >= min_rows)


def _update_margins(
    fits: Mapping[int, tuple[Mapping[Path, float], float]],
    seeds: Sequence[int],
    block: tuple,
) -> tuple:
    block_no, bins, labels, prev_margins, _ = block
    random_values = np.random.default_rng([*seeds, block_no + 1]).random(len(labels))
    margins, sample_masks = {}, {}
    for fit_id, (leaf_values, sample_fraction) in fits.items():
        leaf_ids = np.zeros(len(labels), np.min_scalar_type(len(leaf_values)))
        for leaf_id, mask in enumerate(
            _iter_node_masks(leaf_values, bins, np.ones(len(labels), bool)), 1
        ):
            leaf_ids += mask * leaf_ids.dtype.type(leaf_id)
        margins[fit_id] = prev_margins.get(fit_id, 0.0) + take_unchecked(
            np.array([0.0, *leaf_values.values()]), leaf_ids
        )
        sample_masks[fit_id] = random_values < sample_fraction
    return block_no, bins, labels, margins, sample_masks


def _sum_block_histograms(
    paths: Mapping[int, Sequence[Path]],
    max_bins: int,
    is_first: bool,
    blocks: Iterable[tuple],
) -> list[np.ndarray]:
    """Sum the requested nodes' histograms over the blocks of one partition.

    The first tree fits the labels; later trees fit the negative gradient of the logistic loss.
    """
    freeze_worker_gc()
    total = []
    for _, bins, labels, margins, sample_masks in blocks:
        histograms = []
        for fit_id, fit_paths in paths.items():
            rows_by_node = list(
                map(
                    np.flatnonzero,
                    _iter_node_masks(fit_paths, bins, sample_masks[fit_id]),
                )
            )
            row_indices = np.concatenate(rows_by_node)
            residuals = take_unchecked(labels, row_indices).astype(float)
            if not is_first:
                residuals = 2 * (
                    residuals - np.tanh(take_unchecked(margins[fit_id], row_indices))
                )
            quantized_residuals = np.rint(residuals / RESIDUAL_UNIT)
            histograms.append(
                _build_histograms(
                    bins,
                    row_indices,
                    list(map(len, rows_by_node)),
                    quantized_residuals,
                    max_bins,
                )
            )
        total = [sum(total, np.concatenate(histograms))]
    return total


def _build_histograms(
    bins: np.ndarray,
    row_indices: np.ndarray,
    sizes: Sequence[int],
    residuals: np.ndarray,
    max_bins: int,
) -> np.ndarray:
    """Count rows and sum their quantized ``residuals`` by node, feature and bin.

    ``row_indices`` must be grouped by node, with ``sizes`` giving each node's row count. When rows
    far outnumber bin pairs, each pass aggregates two features using a joint histogram.
    """
    num_nodes = len(sizes)
    features_per_pass = 2 if len(row_indices) > 2 * num_nodes * max_bins**2 else 1
    node_offsets = np.repeat(np.arange(num_nodes) * max_bins**features_per_pass, sizes)
    histograms = np.empty((num_nodes, 2, len(bins), max_bins), np.int64)
    for start in range(0, len(bins), features_per_pass):
        columns = bins[start : start + features_per_pass]
        joint_bins = (
            columns[0]
            if features_per_pass == 1
            else columns[0].astype(np.uint16) * max_bins + columns[-1]
        )
        flat_indices = node_offsets + take_unchecked(joint_bins, row_indices)
        for stat_idx, weights in enumerate((None, residuals)):
            joint_hist = np.bincount(
                flat_indices, weights, num_nodes * max_bins**features_per_pass
            )
            for i in range(len(columns)):
                histograms[:, stat_idx, start + i] = joint_hist.reshape(
                    num_nodes, max_bins, -1
                ).sum(axis=2 - i)
    return histograms


def _iter_node_masks(
    paths: Iterable[Path], bins: np.ndarray, root_mask: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield a mask of the rows that reach each node, reusing masks for shared path prefixes."""
    prefix, masks = (), [root_mask]
    for path in paths:
        while prefix != path[: len(prefix)]:
            prefix = prefix[:-1]
        del masks[len(prefix) + 1 :]
        for feature_idx, split_bin, above in path[len(prefix) :]:
            masks.append(
                masks[-1]
                & (
                    bins[feature_idx] > split_bin
                    if above
                    else bins[feature_idx] <= split_bin
                )
            )
        prefix = path
        yield masks[-1]
