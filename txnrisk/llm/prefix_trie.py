"""Build a trie of shared conversation prefixes and compute prefix cache savings per subtree.

Each node is a distinct sequence of leading turns. Its id is the sum of one 93-bit hash per turn and
position, so a running sum yields all of a conversation's node ids and can be computed in slices for
conversations of any length. Texts are reduced to digests before shuffling. Subtree totals come from
``tree_contraction``.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    every,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    sort_array,
    substring,
    unhex,
    xxhash64,
    zeroifnull,
)

from txnrisk.functions.times import as_number
from txnrisk.llm.tree_contraction import subtree_totals
from txnrisk.operators.skew import (
    LookupTable,
    Slices,
    skew_safe_left_join,
    plan_slices,
    running_totals,
)
from txnrisk.sources.workspace import ScratchTable, materialize

NODE_TYPE = "decimal(38, 0)"

# The ids of conversations that end at a node are sorted in ranges of this many ids.
IDS_PER_RANGE = 4_096
DIGESTS_PER_BATCH = 10_000

# A non-null encoding of the turn number, usable as a join key and for slicing.
_TURN_COLUMNS = ["_has_turn", "_turn"]


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    key_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per trie node, including the root, which has no text.

    A node's *members* are the conversations that start with its prefix. The output columns are:

    * ``conv_id`` (the smallest member id) and ``depth``, which identify the node;
    * ``parent_conv_id``, which identifies its parent and is null for the root;
    * ``n_convs`` and ``n_children``, the number of members and children;
    * ``n_leaves``, the number of leaves in its subtree, which includes the node itself;
    * ``saved_tokens``, the sum over that subtree of the character count of each node's last text
      times ``n_convs - 1``;
    * ``ends_sha256``, the digest of the ascending, comma-joined ids of the members that end here.

    Turns are ordered as in ``number_turns``, and match if their role and full text are equal,
    regardless of length. A null role or text is treated as empty, a duplicate row counts as another
    turn, rows with a null ``key_col`` are dropped, and other columns are ignored. ``conversations``
    may list the keys of additional conversations, which have no turns and end at the root. If there
    are no conversations at all, the result is empty.
    """
    valid_turns = turns.select(
        col(key_col).cast("long").alias("conv_id"),
        col(turn_col).alias("turn"),
        col(role_col).cast("string").alias("role"),
        col(text_col).cast("string").alias("text"),
    ).filter("conv_id IS NOT NULL")
    edges = materialize(_build_trie_edges(valid_turns))
    members = edges.unionByName(
        _root_members(edges, conversations, key_col), allowMissingColumns=True
    )

    nodes = members.groupBy("node", "parent", "depth", "chars").agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_convs")
    )
    child_counts = edges.groupBy(col("parent").alias("top")).agg(
        count_distinct("node").alias("n")
    )
    nodes = materialize(
        nodes.join(
            child_counts.withColumnRenamed("top", "node"), "node", "left"
        ).selectExpr("* EXCEPT (n)", "zeroifnull(n) AS n_children")
    )
    weighted = nodes.selectExpr(
        "node",
        "parent",
        "n_children = 0 AS is_leaf",
        "int(n_children = 0) AS n_leaves",
        "(n_convs - 1) * chars AS saved_tokens",
    )
    totals = subtree_totals(weighted, ["n_leaves", "saved_tokens"], is_leaf="is_leaf")
    parents = nodes.filter("n_children > 0").select("node", "conv_id")
    return (
        skew_safe_left_join(nodes, parents.toDF("parent", "parent_conv_id"), ["parent"])
        .join(totals, "node")
        .join(_digest_terminal_ids(members.filter("is_end")), "node", "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            coalesce("ends_sha256", sha2(lit(""), 256)).alias("ends_sha256"),
        )
    )


def number_turns(turns: DataFrame) -> DataFrame:
    """Add each turn's 1-based ``depth`` and its conversation's ``n_turns``.

    Expects ``conv_id``, a numeric or timestamp ``turn``, ``role`` and ``text``. A null role or text
    becomes an empty string. Turns are ordered by ``turn`` with nulls first, and ties are broken by
    role and then text. Only the texts of tied turns are shuffled, unless the caller uses the texts
    downstream. A long conversation is spread over many tasks, even if its turns all have the same
    number or are all duplicates.
    """
    numbered, _ = _number_turns_in_slices(turns)
    return numbered.select(*turns.columns, "depth", "n_turns")


def _number_turns_in_slices(turns: DataFrame) -> tuple[DataFrame, Slices]:
    turn_number = as_number(col("turn"), turns.schema["turn"].dataType)
    turn_exprs = dict(
        zip(
            _TURN_COLUMNS,
            (turn_number.isNotNull().cast("int"), zeroifnull(turn_number)),
        )
    )
    df = _with_tie_breaker(turns.fillna("", ["role", "text"]).withColumns(turn_exprs))
    order_cols = [*_TURN_COLUMNS, "_tie"]
    slices = plan_slices(df, ["conv_id"], order_cols, turns.count())
    counted = running_totals(
        df.withColumn("_n", lit(1)), ["conv_id"], order_cols, ["_n"], slices
    )
    return (
        counted.withColumnsRenamed({"_n_so_far": "depth", "_n_total": "n_turns"}),
        slices,
    )


def _with_tie_breaker(turns: DataFrame) -> DataFrame:
    """Add ``_tie``, which uniquely orders turns with the same number by role and text.

    Tied turns are range-partitioned, sorted and numbered. A row id lets a partition boundary fall
    between duplicate rows; it is persisted first so that task retries see the same ids.
    """
    turn_keys = ["conv_id", *_TURN_COLUMNS]
    row_id = monotonically_increasing_id()
    duplicate_keys = (
        turns.groupBy(*turn_keys)
        .agg((count("*") > 1).alias("_is_tied"))
        .filter("_is_tied")
    )
    tie_lookup = LookupTable(duplicate_keys, turn_keys)
    turns = turns.withColumn("_tie", lit(0).cast("long"))
    if tie_lookup.table.isEmpty():
        return turns
    flagged = tie_lookup.attach_to(turns)
    with ScratchTable(flagged.filter("_is_tied").withColumn("_tie", row_id)) as tied:
        sorted_ties = materialize(
            tied.orderBy("role", "text", "_tie").withColumn("_tie", row_id)
        )
    return flagged.filter("_is_tied IS NULL").union(sorted_ties).drop("_is_tied")


def _build_trie_edges(turns: DataFrame) -> DataFrame:
    """Return one edge per turn: the ``node`` for the prefix ending at that turn, and its ``parent``."""
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    serialized_turn = concat(length(role).cast("string"), lit(":"), role, text)
    digest = substring(unhex(sha2(serialized_turn, 256)), 1, 16)
    with_digests = turns.withColumns({"digest": digest, "chars": length(text)})
    numbered, slices = _number_turns_in_slices(with_digests)
    hashed = numbered.drop("role", "text").withColumn(
        "step", _wide_hash("depth", "digest")
    )
    return running_totals(hashed, ["conv_id"], ["depth"], ["step"], slices).selectExpr(
        "conv_id",
        "depth",
        "chars",
        f"cast(step_so_far AS {NODE_TYPE}) AS node",
        f"cast(step_so_far - step AS {NODE_TYPE}) AS parent",
        "depth = n_turns AS is_end",
    )


def _wide_hash(*columns: str) -> Column:
    """Return a 93-bit hash. Ten billion of these can be summed without decimal overflow."""
    high, low = (xxhash64(lit(salt), *columns) for salt in ("high", "low"))
    return (high.cast("decimal(19, 0)") * 2**29 + pmod(low, 2**29)).cast(
        "decimal(28, 0)"
    )


def _root_members(
    edges: DataFrame, conversations: DataFrame | None, key_col: str
) -> DataFrame:
    members = edges.filter("depth = 1").selectExpr("conv_id", "false AS is_end")
    if conversations is not None:
        conversation_ids = conversations.select(
            col(key_col).cast("long"), lit(True)
        ).dropna()
        members = (
            members.union(conversation_ids)
            .groupBy("conv_id")
            .agg(every("is_end").alias("is_end"))
        )
    return members.selectExpr(
        "*", "0L AS depth", "0 AS chars", f"cast(0 AS {NODE_TYPE}) AS node"
    )


def _digest_terminal_ids(terminal_members: DataFrame) -> DataFrame:
    """Compute the SHA-256 digest of the sorted ids of the conversations that end at each node.

    The ids must be hashed in order, but need not all be in memory. Id ranges are sorted and
    concatenated in parallel, then a single task streams over each node's ranges.
    """

    def digest_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def iter_digests() -> Iterator[dict]:
            ranges = (row for batch in batches for row in batch.to_pylist())
            for node, node_ranges in groupby(ranges, itemgetter("node")):
                digest = hashlib.sha256()
                for i, row in enumerate(node_ranges):
                    digest.update(b"," * bool(i) + row["ids"].encode())
                yield {"node": node, "ends_sha256": digest.hexdigest()}

        digests = iter_digests()
        while chunk := list(islice(digests, DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk)

    ids = array_join(sort_array(collect_list("conv_id")).cast("array<string>"), ",")
    return (
        terminal_members.groupBy(
            "node", expr(f"conv_id div {IDS_PER_RANGE}").alias("range_no")
        )
        .agg(ids.alias("ids"))
        .repartition("node")
        .sortWithinPartitions("node", "range_no")
        .select(col("node").cast("string"), "ids")
        .mapInArrow(digest_ranges, "node string, ends_sha256 string")
        .withColumn("node", col("node").cast(NODE_TYPE))
    )
