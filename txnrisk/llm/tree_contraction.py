"""Compute subtree totals for any forest using parallel tree contraction (Miller and Reif, 1985).

Each round *rakes* all leaves into their parents and then *compresses* unary chains by splicing out
a random, non-adjacent third of their nodes. Every round removes a constant fraction of the nodes,
so even a million-node chain takes only about thirty rounds, on progressively smaller tables. The
rounds are then expanded in reverse order to compute the totals of the spliced nodes.

During contraction, each node tracks its ``own`` weights, including everything raked into it, and a
``carry``: the weights of the nodes spliced out between it and its current parent.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, struct, zeroifnull

from txnrisk.sources.workspace import ScratchTable, materialize, scratch_scope


def subtree_totals(
    nodes: DataFrame,
    weight_cols: Sequence[str],
    node: str = "node",
    parent: str = "parent",
    is_leaf: str | None = None,
) -> DataFrame:
    """Sum the integer ``weight_cols`` over each ``node`` and all of its descendants.

    Node ids must be unique and non-null. A root has a null or unknown ``parent``. Null weights are
    treated as 0, empty input returns an empty result, and a cycle raises ``ValueError``. Passing a
    precomputed ``is_leaf`` column avoids a join. A parent may have any number of children, since
    they are partially aggregated before the shuffle. Every round is materialized, so losing an
    executor only recomputes part of one round.
    """
    places = range(len(weight_cols))
    tree = nodes.select(
        col(node).alias("node"),
        col(parent).alias("parent"),
        *[
            zeroifnull(col(weight_cols[i]).cast("long")).alias(f"own{i}")
            for i in places
        ],
        *[lit(0).cast("long").alias(f"carry{i}") for i in places],
        *([col(is_leaf).alias("is_leaf")] if is_leaf else []),
    )
    with scratch_scope():
        if not is_leaf:
            internal_nodes = tree.selectExpr(
                "parent AS node", "false AS is_leaf"
            ).distinct()
            tree = materialize(
                tree.join(internal_nodes, "node", "left").fillna({"is_leaf": True})
            )
        initial_leaves, rounds, n_remaining = _leaf_totals(tree, places), [], None
        while n_remaining != 0:
            rounds.append(materialize(_rake(tree, places, len(rounds))))
            n_remaining, n_cycles = (
                rounds[-1]
                .agg(
                    expr("count_if(NOT is_leaf AND child IS NULL)"),
                    expr("count_if(node = parent)"),
                )
                .first()
            )
            if n_cycles:
                raise ValueError("The nodes' parents form a cycle")
            tree = _compress(rounds[-1], places)

        totals = initial_leaves.limit(0)
        for raked in reversed(rounds):
            totals = _expand(_leaf_totals(raked, places).union(totals), raked, places)
        result_table = ScratchTable(
            initial_leaves.union(totals).toDF(node, *weight_cols)
        )
    return result_table.scoped().rows


def _rake(tree: DataFrame, places: range, round_no: int) -> DataFrame:
    """Add each leaf's weights to its parent and return the internal nodes.

    A node is marked for splicing if it has one remaining child and its hash exceeds those of both
    that child and its parent. It records the ``child``, and the child's carry as ``between``.
    """
    child_stats = tree.groupBy(col("parent").alias("top")).agg(
        expr("count_if(NOT is_leaf) AS children"),
        expr("max(if(is_leaf, NULL, node)) AS child"),
        *[expr(f"sum(if(is_leaf, own{i} + carry{i}, 0)) AS raked{i}") for i in places],
        *[expr(f"sum(if(is_leaf, 0, carry{i})) AS between{i}") for i in places],
    )
    node_hash, *neighbour_hashes = (
        f"xxhash64({round_no}, {name})" for name in ("node", "child", "parent")
    )
    is_spliced = (
        f"children = 1 AND {node_hash} > greatest({', '.join(neighbour_hashes)})"
    )
    return (
        tree.filter("NOT is_leaf")
        .join(child_stats.withColumnRenamed("top", "node"), "node")
        .selectExpr(
            "node",
            "parent",
            "children = 0 AS is_leaf",
            f"if({is_spliced}, child, NULL) AS child",
            *[f"own{i} + raked{i} AS own{i}" for i in places],
            *[f"{name}{i}" for name in ("carry", "between") for i in places],
        )
    )


def _compress(raked: DataFrame, places: range) -> DataFrame:
    """Splice out marked nodes, reparenting each child and adding their weights to its carry."""
    spliced = raked.filter("child IS NOT NULL").selectExpr(
        "child AS node",
        "true AS moves_up",
        "parent AS grandparent",
        *[f"own{i} + carry{i} AS skipped{i}" for i in places],
    )
    return (
        raked.filter("child IS NULL")
        .join(spliced, "node", "left")
        .selectExpr(
            "node",
            "if(moves_up, grandparent, parent) AS parent",
            "is_leaf",
            *[f"own{i}" for i in places],
            *[f"carry{i} + zeroifnull(skipped{i}) AS carry{i}" for i in places],
        )
    )


def _leaf_totals(tree: DataFrame, places: range) -> DataFrame:
    """Return totals for the current leaves, whose ``own`` weights already cover their subtrees."""
    return tree.filter("is_leaf").selectExpr(
        "node", *[f"own{i} AS total{i}" for i in places]
    )


def _expand(totals: DataFrame, raked: DataFrame, places: range) -> DataFrame:
    """Extend ``totals`` with the nodes spliced out in one round, using their children's totals."""
    spliced = raked.filter("child IS NOT NULL").selectExpr(
        "child AS node",
        "node AS above",
        *[f"own{i} + between{i} AS more{i}" for i in places],
    )
    node_row = struct(*totals.columns)
    parent_totals = [expr(f"total{i} + more{i} AS total{i}") for i in places]
    rows = array(node_row, struct(col("above").alias("node"), *parent_totals))
    return (
        totals.join(spliced, "node", "left")
        .select(inline(rows))
        .filter("node IS NOT NULL")
    )
