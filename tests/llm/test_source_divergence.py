import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import make_mixed_texts, generate_text
from tests.support import assert_same_rows, run_sql
from txnrisk.llm.quadtree import LEAF_SIDE, Quadtree
from txnrisk.llm.queries import source_audit
from txnrisk.llm.queries_sql import SOURCE_DIVERGENCES
from txnrisk.llm.source_divergence import (
    _count_terms,
    _smoothed_weight,
    source_divergence,
)
from txnrisk.llm.texts import SLICE_BYTES
from txnrisk.sources.formats import create_small_table

SCHEMA = "lang string, source string, text string"


def reference_divergence(rows, min_documents, top_terms):
    term_counts = defaultdict(Counter)
    doc_freq = defaultdict(Counter)
    for lang, source, text in ([value or "" for value in row] for row in rows):
        terms = re.findall(rb"[a-z\x80-\xff]+", text.encode().lower())
        term_counts[lang, source].update(terms)
        term_counts[lang, None].update(terms)
        doc_freq[lang].update(set(terms))

    weights = {}
    for (lang, source), counts in term_counts.items():
        vocab = [term for term, n in doc_freq[lang].items() if n >= min_documents]
        total = sum(counts[term] + 5 for term in vocab)
        weights[lang, source] = {
            term: 1 + 10**9 * (counts[term] + 5) // total for term in vocab
        }

    groups = [group for group in weights if group[1] is not None]
    for lang, source in groups:
        p, q = weights[lang, source], weights[lang, None]
        l1_distances = {
            other.encode(): sum(abs(p[term] - weights[lang, other][term]) for term in p)
            for other_lang, other in groups
            if other_lang == lang and other != source
        }
        terms = {
            t: p[t] - q[t] for t in p if term_counts[lang, source][t] and p[t] > q[t]
        }
        for part, values, limit in (
            ("pair", l1_distances, None),
            ("term", terms, top_terms),
        ):
            ranked = sorted(values, key=lambda item: (-values[item], item))[:limit]
            for rank, item in enumerate(ranked, 1):
                yield lang, source, part, item.decode(), values[item], rank


def make_edge_case_corpus():
    rng = random.Random(1)
    sources = ["hot"] * 8 + [None, "", "é", "🙂", "￿", *map(str, range(14))]
    syllables = ["ta ne ro", "ta mi ku sa", "lo vi Dé"]
    texts = [
        *make_mixed_texts(),
        *(generate_text(rng.randrange(40), n, syllables[n % 3]) for n in range(200)),
    ]
    rows = [
        (rng.choice(["en", "en", "", None]), rng.choice(sources), text)
        for text in texts
    ]
    rows += [
        ("en", "silent", "123"),
        ("rare", "a", "once"),
        ("rare", "b", None),
        ("one", "a", "x"),
    ]
    return rows + rows[::7]


@pytest.mark.parametrize("is_huge", [False, True])
def test_source_divergence_matches_dense_reference(spark, request, is_huge):
    if is_huge:
        request.getfixturevalue("as_if_huge")
    rows = make_edge_case_corpus()
    tile_options = {"tile_shape": (6, 16)} if is_huge else {}
    df = create_small_table(spark, rows, SCHEMA).selectExpr(
        "*", "0 AS term", "0 AS value", "0 AS row"
    )
    actual_df = source_divergence(
        df.repartition(3), min_documents=3, top_terms=7, **tile_options
    )
    assert sorted(actual_df.collect()) == sorted(reference_divergence(rows, 3, 7))


def test_terms_are_counted_across_slices_with_and_without_words():
    padding = " " * SLICE_BYTES
    texts = [f"b a{padding}B", padding, "c a", f"a{padding}", "", "c"]
    batch = pa.record_batch(
        {"lang": ["en"] * 5 + ["de"], "source": list("xxyxyx"), "text": texts}
    )
    term_counts = pa.Table.from_batches(_count_terms(iter([batch]))).to_pylist()
    assert sorted(tuple(row.values()) for row in term_counts) == [
        ("de", "c", 1, 1, ["x"], [1]),
        ("en", "a", 3, 3, ["x", "y"], [2, 1]),
        ("en", "b", 1, 2, ["x"], [2]),
        ("en", "c", 1, 1, ["y"], [1]),
    ]
    assert not list(_count_terms(iter([batch[1:2]])))


def test_source_audit_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        source_audit(spark, sample_dir), run_sql(SOURCE_DIVERGENCES, sample_dir)
    )


def test_empty_corpus_returns_no_rows(spark):
    assert source_divergence(create_small_table(spark, [], SCHEMA)).collect() == []


def test_weights_stay_exact_for_trillions_of_words(spark):
    df = spark.sql(
        f"SELECT {7 * 10**12 + 1} AS n, {9 * 10**13} AS size, {10**7}L AS n_terms"
    )
    expected = 1 + 10**9 * (7 * 10**12 + 6) // (9 * 10**13 + 5 * 10**7)
    assert df.select(_smoothed_weight("n", "size", 5)).first()[0] == expected


def test_quadtree_round_trips_and_pairs_only_nonempty_leaves():
    rng = np.random.default_rng(0)
    dense = rng.integers(1, 99, (2, 24, 256)) * (rng.random((2, 24, 256)) < 0.01)
    trees = [
        Quadtree.of(*matrix.nonzero(), matrix[matrix > 0], 256) for matrix in dense
    ]
    trees = [Quadtree.unpack(*tree.pack()) for tree in trees]
    expected_cells = zip(dense[0].nonzero()[0], dense[0][dense[0] > 0])
    assert sorted(zip(*trees[0].values_by_row())) == sorted(expected_cells)

    leaf_mask = dense.reshape(2, -1, LEAF_SIDE, 256 // LEAF_SIDE, LEAF_SIDE).any(
        axis=(2, 4)
    )
    assert len(trees[0].leaves) == leaf_mask[0].sum()
    assert (
        len(trees[0].facing_leaves(trees[1])[0])
        == leaf_mask.sum(axis=1).prod(axis=0).sum()
    )
