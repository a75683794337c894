"""Distributed connected components, with each component labelled by its smallest node."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from txnrisk.operators.skew import LookupTable
from txnrisk.sources.workspace import ScratchTable


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its component's smallest node, ``parent``.

    The smallest node itself has no row. This alternates the large-star and small-star steps of
    Kiveris et al. (2014), which never increase the edge count and converge in a few iterations even
    for long chains. Each iteration is materialized, so losing an executor only reruns that one.
    """
    oriented = edges.select(
        greatest(*edges).alias("node"), least(*edges).alias("parent")
    )
    current = ScratchTable(oriented.filter("node != parent").distinct())
    while not _is_star_forest(current.rows):
        min_parent = (
            current.rows.groupBy("node")
            .agg(F.min("parent"))
            .toDF("parent", "grandparent")
        )
        with current as current_edges, LookupTable(
            min_parent, ["parent"]
        ) as grandparents:
            large_star_edges = grandparents.attach_to(current_edges).select(
                "node", coalesce("grandparent", "parent").alias("parent")
            )
            current = ScratchTable(_link_to_min_parent(large_star_edges))
    return current.scoped().rows


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find over the edges within a task. Each set is labelled by its smallest index."""
    while len(unmerged := np.flatnonzero(labels[left] != labels[right])):
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots := labels[labels], labels):
            labels = roots
    return labels


def _link_to_min_parent(edges: DataFrame) -> DataFrame:
    """Link each node and its other parents to its smallest parent (the small-star step)."""
    with_min = edges.withColumn(
        "lowest", F.min("parent").over(Window.partitionBy("node"))
    )
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    return with_min.select(
        child.alias("node"), col("lowest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has degree 1."""
    endpoints = edges.select(posexplode(array("node", "parent")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("n"), F.min("side").alias("side")
    )
    return degrees.filter("side = 0 AND n > 1").count() == 0
