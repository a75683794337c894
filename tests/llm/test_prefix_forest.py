import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import table
from txnrisk.llm import prefix_forest
from txnrisk.llm.prefix_forest import ForestSettings, nearest_neighbours
from txnrisk.llm.queries import similar_vectors
from txnrisk.llm.range_index import PrefixForest, RangeIndex
from txnrisk.llm.tables import EMBEDDINGS


def embeddings(spark, vectors: list, ids=None):
    ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    df = table(spark, vec_id=ids, embedding=pa.array(vectors, pa.list_(pa.float64())))
    return df.selectExpr("*", "'extra' AS score", "'extra' AS shard", "'extra' AS key")


def compute_recall(neighbours, vectors: np.ndarray) -> float:
    """Check scores and ranking, and return recall@20 against brute force. Ids run from 0."""
    recalls = []
    for query_id, rows in neighbours.toPandas().sort_values("rank").groupby("query_id"):
        scores = vectors @ vectors[query_id]
        scores[query_id] = -np.inf
        assert (
            rows["rank"].tolist() == list(range(1, 21))
            and rows.score.is_monotonic_decreasing
        )
        assert np.allclose(rows.score, scores[rows.vec_id], rtol=1e-12)
        recalls.append(np.isin(np.argsort(-scores)[:20], rows.vec_id).mean())
    assert len(recalls) == math.ceil(len(vectors) / 20)
    return np.mean(recalls)


def test_recall_on_sample_embeddings(spark, sample_dir):
    vectors = np.stack(
        EMBEDDINGS.read(spark, sample_dir).orderBy("vec_id").toPandas().embedding
    )
    assert compute_recall(similar_vectors(spark, sample_dir), vectors) >= 0.9


@pytest.mark.parametrize("spread_of_norms", [0.0, 1.0])
def test_recall_over_many_ranges(spark, spread_of_norms):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((12_000, 24))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors *= rng.lognormal(0, spread_of_norms, (12_000, 1))
    df = embeddings(spark, list(vectors))
    settings = ForestSettings(range_rows=1_000)
    neighbours = nearest_neighbours(df.where("vec_id % 20 = 0"), df, settings=settings)
    assert compute_recall(neighbours, vectors) >= 0.9


def search_and_count_visits(spark, monkeypatch, vectors, range_rows) -> float:
    """Check recall and return the mean number of ranges visited per query."""
    original_visits = prefix_forest._visits
    visit_dfs = []
    df = embeddings(spark, list(vectors))
    settings = ForestSettings(range_rows=range_rows)
    with monkeypatch.context() as patch:
        patch.setattr(
            prefix_forest,
            "_visits",
            lambda *args: visit_dfs.append(original_visits(*args)) or visit_dfs[-1],
        )
        neighbours = nearest_neighbours(
            df.where("vec_id % 20 = 0"), df, settings=settings
        )
    assert compute_recall(neighbours, vectors) >= 0.9
    return sum(visit_df.count() for visit_df in visit_dfs) / (len(vectors) / 20)


@pytest.fixture
def scored(monkeypatch) -> list[int]:
    """Record the size of each candidate set scored during the bottom-up search."""
    sizes, original_score = [], PrefixForest._score
    monkeypatch.setattr(
        PrefixForest,
        "_score",
        lambda *args: sizes.append(args[2].sum()) or original_score(*args),
    )
    return sizes


def test_prunes_candidates_despite_high_norm_outliers(scored):
    rng = np.random.default_rng(6)
    vectors = rng.standard_normal((20_000, 32)) * rng.lognormal(0, 0.5, (20_000, 1))
    query_ids = np.arange(100)
    index = RangeIndex(np.arange(20_000), vectors)
    neighbours = [
        top_ids for top_ids, _ in index.search(query_ids, vectors[query_ids], 20)
    ]
    scores = vectors[query_ids] @ vectors.T
    scores[query_ids, query_ids] = -np.inf
    assert np.mean(list(map(np.isin, np.argsort(-scores)[:, :20], neighbours))) >= 0.9
    assert sum(scored) < 0.1 * scores.size


def test_does_not_prune_lower_norm_vector_aligned_with_query():
    index = RangeIndex(np.array([1, 2]), np.array([[0.9999, 5.0], [1.0, 0.0]]))
    ((top_ids, _),) = index.search(np.array([0]), np.array([[1.0, 0.0]]), 1)
    assert list(top_ids) == [2]


def test_search_scores_few_candidates_on_clustered_vectors(scored):
    rng = np.random.default_rng(5)
    vectors = np.repeat(rng.standard_normal((100, 32)), 40, 0) + rng.normal(
        0, 0.2, (4_000, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = RangeIndex(np.arange(4_000), vectors)
    ((top_ids, _),) = index.search(np.array([0]), vectors[:1], 20)
    assert set(top_ids) < set(range(1, 40)) and sum(scored) < 200


def test_shuffle_per_vector_stays_flat_as_clustered_dataset_grows(spark, monkeypatch):
    rng = np.random.default_rng(5)
    visits_per_query = []
    for n_vectors in (2_000, 32_000):
        centres = np.repeat(rng.standard_normal((n_vectors // 40, 32)), 40, 0)
        vectors = centres + rng.normal(0, 0.2, centres.shape)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        visits_per_query.append(
            search_and_count_visits(spark, monkeypatch, vectors, range_rows=160)
        )
    # Each of the two rounds shuffles at most one copy per tree, and 1 in 20 vectors is a query.
    shuffle_per_vector = [
        2 * ForestSettings().trees + visits / 20 for visits in visits_per_query
    ]
    assert shuffle_per_vector[1] < 1.02 * shuffle_per_vector[0]
    assert visits_per_query[1] < 0.015 * ForestSettings().trees * 32_000 / 160


def test_duplicate_vectors_return_neighbours_with_lowest_ids(spark):
    vectors = np.random.default_rng(7).standard_normal((3_000, 8))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[::2] = vectors[0]
    df = embeddings(spark, list(vectors))
    settings = ForestSettings(range_rows=200)
    neighbours = nearest_neighbours(
        df.where("vec_id IN (2, 2000)"), df, 3, settings=settings
    )
    assert [row.vec_id for row in sorted(neighbours.collect())] == [0, 4, 6, 0, 2, 4]


def test_breaks_ties_by_id_and_skips_invalid_vectors(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    vectors = [
        [1.0, 0.0],
        [-1e200, 0.0],
        [2.0, 1.0],
        [2.0, 1.0],
        [2.0, 1.0],
        [9.0, 9.0],
        *invalid,
    ]
    df = embeddings(spark, vectors, [0, 1, 3, 2, 2, None, *range(10, 17)])
    neighbours = nearest_neighbours(df, df).orderBy("query_id", "rank").collect()
    assert [row.query_id for row in neighbours] == [
        query_id for query_id in range(4) for _ in range(3)
    ]
    assert [tuple(row) for row in neighbours[:3]] == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1e200),
    ]


def test_empty_tables(spark):
    empty_df = embeddings(spark, [])
    single_row_df = embeddings(spark, [[1.0]])
    assert (
        nearest_neighbours(empty_df, single_row_df)
        .union(nearest_neighbours(single_row_df, empty_df))
        .collect()
        == []
    )
