"""Prefix trie and tree contraction tests. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from txnrisk.llm import tree_contraction
from txnrisk.llm.prefix_trie import _number_turns_in_slices, build_prefix_trie
from txnrisk.llm.tree_contraction import subtree_totals
from txnrisk.sources.formats import create_small_table

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
NODES_SCHEMA = "node long, parent long, weight long"


def group_turns_by_conversation(rows):
    conversations = defaultdict(list)
    filled = [
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in rows
    ]
    for conv_id, _, *turn in sorted(
        filled, key=lambda r: (r[1] is not None, r[1] or 0, *r[2:])
    ):
        if conv_id is not None:
            conversations[conv_id].append(tuple(turn))
    return dict(conversations)


def brute_force_trie(conversations):
    ids_by_node = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_node[tuple(turns[:depth])].append(conv_id)
    child_counts, leaf_counts, saved_chars = (defaultdict(int) for _ in range(3))
    for node in sorted(ids_by_node, key=len, reverse=True):
        conv_ids = ids_by_node[node]
        leaf_counts[node] += not child_counts[node]
        saved_chars[node] += (len(conv_ids) - 1) * len(node[-1][1]) if node else 0
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(node)
        )
        totals = (
            len(conv_ids),
            child_counts[node],
            leaf_counts[node],
            saved_chars[node],
        )
        parent = ids_by_node[node[:-1]][0] if node else None
        yield conv_ids[0], len(node), parent, *totals, hashlib.sha256(
            terminal_ids.encode()
        ).hexdigest()
        if node:
            child_counts[node[:-1]] += 1
            leaf_counts[node[:-1]] += leaf_counts[node]
            saved_chars[node[:-1]] += saved_chars[node]


def make_edge_case_turns():
    rng = random.Random(1)
    texts = ["hi", "hi", "Hi", "", None, "héllo 🙂", "x" * 20_000]
    rows = [
        (
            conv_id,
            rng.choice([turn] * 6 + [None, 0, -1]),
            rng.choice(["u", "u", None]),
            text,
        )
        for conv_id in [*range(-20, 60), 9_000, 2**62]
        for turn, text in enumerate(rng.choices(texts, k=rng.randint(1, 6)))
    ]
    rows += [(i * 997, 0, "user", "the same") for i in range(100, 150)]
    rows += [
        (conv_id, turn, "u", f"long {turn}")
        for conv_id in (70, 71)
        for turn in range(conv_id)
    ]
    return [
        *rows,
        *rows[:9],
        (None, 0, "u", "hi"),
        (80, 0, "a", "bc"),
        (81, 0, "ab", "c"),
    ]


def test_trie_matches_brute_force(spark, at_any_size):
    rows = make_edge_case_turns()
    turns = create_small_table(spark, rows, TURNS_SCHEMA).selectExpr(
        "*", "1 AS depth", "'x' AS node"
    )
    conversations = create_small_table(
        spark, [(-99,), (3,), (-99,), (None,)], "conv_id long"
    )
    expected = brute_force_trie(group_turns_by_conversation(rows) | {-99: []})
    assert sorted(build_prefix_trie(turns, conversations).collect()) == sorted(expected)


def test_slices_long_conversation_with_tied_and_duplicate_turns(spark, as_if_huge):
    texts = ["the same"] * 150 + [f"{'x' * 500} {i}" for i in range(150)]
    rows = [(1, turn, "u", text) for turn in (0, None) for text in texts] + [
        (1, -1, "u", "z")
    ]
    numbered, slices = _number_turns_in_slices(
        create_small_table(spark, rows, TURNS_SCHEMA)
    )
    actual = numbered.withColumn("slice", slices.number).toPandas().sort_values("depth")
    assert list(actual.depth) == list(range(1, 602)) and set(actual.n_turns) == {601}
    assert list(zip(actual.role, actual.text)) == group_turns_by_conversation(rows)[1]
    assert actual.groupby("slice").size().max() <= 32


def test_empty_input_returns_empty_trie(spark):
    assert (
        build_prefix_trie(create_small_table(spark, [], TURNS_SCHEMA)).collect() == []
    )


def test_contraction_sums_chains_stars_and_random_trees_in_few_rounds(
    spark, monkeypatch
):
    rng = random.Random(2)
    original_rake = tree_contraction._rake
    rounds = []
    parents = {node: node - 1 if node else None for node in range(300)}
    parents |= {node: 300 if node > 300 else -7 for node in range(300, 600)}
    parents |= {node: rng.randrange(node - 30, node) for node in range(600, 900)}
    rows = [
        (node, parent, rng.choice([None, -3, 1, 10**12]))
        for node, parent in parents.items()
    ]
    expected = {node: weight or 0 for node, _, weight in rows}
    for node, parent in sorted(parents.items(), reverse=True):
        if parent in expected:
            expected[parent] += expected[node]

    monkeypatch.setattr(
        tree_contraction,
        "_rake",
        lambda *args: rounds.append(1) or original_rake(*args),
    )
    totals = subtree_totals(create_small_table(spark, rows, NODES_SCHEMA), ["weight"])
    assert sorted(totals.collect()) == sorted(expected.items())
    assert len(rounds) <= 16


def test_cycle_raises_value_error(spark):
    with pytest.raises(ValueError, match="cycle"):
        subtree_totals(
            create_small_table(spark, [(1, 2, 0), (2, 1, 0)], NODES_SCHEMA), ["weight"]
        )
