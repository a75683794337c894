"""Bin training rows into cached blocks of one byte per feature, which is all tree training needs."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import DataFrame, SparkSession

from txnrisk.functions.workers import freeze_worker_gc
from txnrisk.models.preparation import Standardizer
from txnrisk.session import MAX_CONCURRENT_ACTIONS, MAX_PARTITION_ROWS

# Half of what a byte can hold, since a larger-than-expected sample adds a few extra bins.
MAX_BINS = 128
MIN_SAMPLED_ROWS = 10_000

# Below this many binned rows, task startup takes longer than the scan itself.
MIN_TASK_ROWS = 250_000

# PySpark's other storage levels compress cached data, so every scan would have to decompress it.
BLOCK_STORAGE = StorageLevel.MEMORY_AND_DISK_DESER


class BinnedRows(NamedTuple):
    """Binned training data. A value's bin is the number of its feature's ``thresholds`` below it.

    Each element of ``blocks`` is (block ID, bins indexed by feature and row, labels as -1 or 1).
    """

    thresholds: list[np.ndarray]
    blocks: RDD


def count_scan_tasks(spark: SparkSession, size: int, fits_at_once: int) -> int:
    """Return the task count for scanning ``size`` binned rows on one fit's share of the cores."""
    parallel_tasks = min(
        spark.sparkContext.defaultParallelism // fits_at_once, size // MIN_TASK_ROWS
    )
    return max(1, parallel_tasks, math.ceil(size / MAX_PARTITION_ROWS))


def max_concurrent_binned_fits(spark: SparkSession, size: int) -> int:
    """Return how many fits saturate the cores if each uses the fewest tasks for ``size`` rows."""
    num_fits = (
        3
        * spark.sparkContext.defaultParallelism
        // math.ceil(size / MAX_PARTITION_ROWS)
    )
    return max(2, min(num_fits, MAX_CONCURRENT_ACTIONS))


def bin_rows(
    rows: DataFrame, to_z: Standardizer, size: int, max_bins: int, seed: int, tasks: int
) -> BinnedRows:
    """Bin the features and cache one block per input partition.

    ``rows`` must contain the feature columns followed by the label. ``size`` is its row count.
    """
    rows.persist()
    try:
        sample_size = min(size, max(max_bins**2, MIN_SAMPLED_ROWS))
        *sampled_features, _ = (
            _sample_for_thresholds(rows, sample_size / size, seed).toArrow().columns
        )
        thresholds = [
            _thresholds(values, sample_size, max_bins)
            for values in to_z(sampled_features)
        ]

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            freeze_worker_gc()
            binned_batches = []
            for batch in batches:
                *values, labels = batch.columns
                bins = map(np.searchsorted, thresholds, to_z(values))
                binned_batches.append(np.uint8([*bins, labels.to_numpy()]))
            if binned_batches:
                block = [
                    [TaskContext.get().partitionId()],
                    [np.hstack(binned_batches).tobytes()],
                ]
                yield pa.record_batch(block, names=["block_no", "cells"])

        def unpack_block(packed: tuple[int, bytes]) -> tuple:
            matrix = np.frombuffer(packed[1], np.uint8).reshape(len(thresholds) + 1, -1)
            return packed[0], matrix[:-1], 2 * matrix[-1].astype(np.int8) - 1

        blocks = (
            rows.mapInArrow(pack_partition, "block_no bigint, cells binary")
            .rdd.partitionBy(tasks, int)
            .map(unpack_block)
            .persist(BLOCK_STORAGE)
        )
        blocks.count()
        return BinnedRows(thresholds, blocks)
    finally:
        rows.unpersist()


def _sample_for_thresholds(rows: DataFrame, share: float, seed: int) -> DataFrame:
    """Sample the same rows that Spark ML's trees use to compute split thresholds.

    Uses the JVM sampler because PySpark's samplers select different rows.
    """
    spark = rows.sparkSession
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sampled_rdd = rows._jdf.javaRDD().sample(False, share, sample_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, rows._jdf.schema()), spark
    )


def _thresholds(sample: np.ndarray, expected_size: int, max_bins: int) -> np.ndarray:
    """Return midpoints between sampled values that give approximately equal-frequency bins.

    As in Spark ML, the zero count is inferred by padding the non-zero values to ``expected_size``.
    """
    nonzero = sample[sample != 0]
    padded = np.pad(nonzero, (0, max(0, expected_size - len(nonzero))))
    values, counts = np.unique(padded, return_counts=True)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= max_bins:
        return midpoints
    thresholds = []
    cumulative_counts = counts.cumsum().tolist()
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        target_count = (len(thresholds) + 1) * expected_size / max_bins
        if abs(current_count - target_count) < abs(next_count - target_count):
            thresholds.append(midpoint)
    return np.array(thresholds)
