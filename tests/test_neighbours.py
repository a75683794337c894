import numpy as np
import pandas as pd
import pytest

from txnrisk.functions.boxes import KDTreePartitioner
from txnrisk.operators import neighbours
from txnrisk.operators.neighbours import nearest_neighbours, search_neighbours
from txnrisk.sources.formats import create_small_table

draw = np.random.default_rng(5)
POINT_CLOUDS = {
    "unequal scales": draw.standard_cauchy((700, 6)) * 10.0 ** np.arange(6),
    "many dimensions": draw.normal(size=(400, 14)),
    "tied distances": draw.integers(0, 7, (500, 3)).astype(float),
    "half are copies": draw.normal(size=(600, 2)) * (np.arange(600) % 2)[:, None],
    "all are copies": np.ones((150, 2)),
    "too few": np.array([[0.0], [3.0], [1.0]]),
    "alone": np.zeros((1, 2)),
    "none": np.zeros((0, 2)),
}


def brute_force_neighbours(ids, points):
    for query_id, point in zip(ids, points):
        distances = np.sqrt(sum((points - point).T ** 2))
        candidates = sorted(pair for pair in zip(distances, ids) if pair[1] != query_id)
        for rank, (distance, neighbour_id) in enumerate(candidates[:5], 1):
            yield query_id, rank, neighbour_id, distance


@pytest.mark.parametrize("cell_points", [4_096, 3])
@pytest.mark.parametrize("cloud", POINT_CLOUDS)
def test_nearest_neighbours_match_brute_force(spark, cloud, cell_points):
    points = POINT_CLOUDS[cloud]
    ids = [n * 37 % 1_009 - 500 for n in range(len(points))]
    df = create_small_table(
        spark, zip(ids, points.tolist()), "id long, vector array<double>"
    )
    actual = nearest_neighbours(df, cell_points=cell_points).collect()
    assert sorted(actual) == sorted(brute_force_neighbours(ids, points))


def test_kd_tree_cells_are_balanced_and_small_radius_queries_hit_few_cells():
    points = np.random.default_rng(1).lognormal(0, 2, (8_000, 2))
    partitioner = KDTreePartitioner(points, 100)
    probe_count = len(partitioner.reached(points, np.full(len(points), 1e-3))[0])
    assert all(50 <= len(members) <= 100 for members in partitioner.members)
    assert len(points) <= probe_count < 1.1 * len(points)


@pytest.mark.parametrize(
    "min_recall", [0.4, 0.9, None], ids=["rough", "close", "exact"]
)
def test_search_expands_until_min_recall_without_revisiting_cells(
    spark, monkeypatch, min_recall
):
    points = np.random.default_rng(3).normal(size=(3_000, 14))
    df = create_small_table(
        spark, enumerate(points.tolist()), "id long, vector array<double>"
    )
    original_visit = neighbours._CellIndex.visit
    visits = []

    def spy_visit(cell_index, queries, visitors):
        visits.append(
            neighbours._group_queries_by_region(queries)
            .select("id", "cells")
            .toPandas()
        )
        return original_visit(cell_index, queries, visitors)

    monkeypatch.setattr(neighbours._CellIndex, "visit", spy_visit)
    monkeypatch.setattr(neighbours, "AUDITED_POINTS", 400)
    search_options = {"exact": False, "min_recall": min_recall} if min_recall else {}
    result = search_neighbours(df, cell_points=8, **search_options)

    pairs = result.pairs.toPandas()
    squared_norms = (points**2).sum(axis=1)
    distances = np.sqrt(
        np.abs(squared_norms[:, None] + squared_norms - 2 * points @ points.T)
    )
    recall = (pairs.distance <= np.sort(distances)[pairs.id, 5] + 1e-9).mean()
    assert len(pairs) == 5 * len(points)
    assert np.allclose(pairs.distance, distances[pairs.id, pairs.neighbour_id])
    assert recall >= (min_recall or 1) and result.recall == pytest.approx(
        recall, abs=0.04
    )
    if min_recall == 0.4:
        assert recall < 0.9
    if not min_recall:
        shuffled_queries = pd.concat(visits)
        cell_probes = shuffled_queries.explode("cells")
        assert not cell_probes.duplicated().any() and len(cell_probes) > 3 * len(
            shuffled_queries
        )


def test_hot_region_split_across_tasks_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "VISITORS_PER_TASK", 100)
    points = POINT_CLOUDS["half are copies"]
    df = create_small_table(
        spark, enumerate(points.tolist()), "id long, vector array<double>"
    )
    actual = nearest_neighbours(df, cell_points=50).collect()
    assert sorted(actual) == sorted(brute_force_neighbours(range(len(points)), points))
