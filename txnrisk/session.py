"""Spark session setup and helpers for partition sizing and concurrent actions."""

import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 12
MIN_PARTITION_ROWS = 50_000
MAX_PARTITION_ROWS = 1_000_000

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Stop Spark from reformatting the whole query plan after every stage.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # A single feature job generates more classes than the default cache size of 100, which would
    # force recompilation on every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression is the main cost of building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("txnrisk")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(config or {})}).getOrCreate()


def partitions_for(spark: SparkSession, row_count: int) -> int:
    """Return a partition count that uses the cores without tiny or oversized partitions."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, row_count // MIN_PARTITION_ROWS
    )
    return max(1, parallelism, math.ceil(row_count / MAX_PARTITION_ROWS))


def actions_at_once(spark: SparkSession, row_count: int) -> int:
    """Return the number of concurrent jobs over ``row_count`` rows that saturates the cores.

    Additional jobs would only compete for memory.
    """
    concurrency = (
        3 * spark.sparkContext.defaultParallelism // partitions_for(spark, row_count)
    )
    return max(2, min(concurrency, MAX_CONCURRENT_ACTIONS))


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[Result]:
    """Apply ``action`` to each item in a thread pool so that the Spark jobs run concurrently.

    Results preserve the order of ``items``. Threads inherit the caller's job group, tags and
    scratch scope. After a failure, items that have not started are cancelled.
    """
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)
