"""k-nearest-neighbour search for every row, without a cross join.

The vector space is partitioned into cells with similar point counts. Each point first searches its
home cell, which gives an upper bound on the distance to its true neighbours. The search then
expands in rounds: the point probes the nearest unvisited cells within that radius, and the radius
shrinks. Adjacent cells are grouped into a region that one task searches, so a point is shuffled
once per region rather than once per cell.

The result is exact once no point has an unvisited cell within its radius. An approximate search
stops early, as soon as its recall, measured against the exact neighbours of a random sample, is
high enough. A separate sample determines the cell boundaries. Both are selected by hashing the ids.
"""

import math
from collections import Counter
from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    explode_outer,
    flatten,
    floor,
    get,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    transform,
    xxhash64,
)

from txnrisk.functions.boxes import (
    BLOCK_QUERIES,
    MISSING_POINT_ID,
    KDTreePartitioner,
    find_nearest_neighbours,
)
from txnrisk.functions.draws import random_fraction
from txnrisk.functions.expressions import large_literal
from txnrisk.functions.shared import CachedBroadcast
from txnrisk.functions.vectors import to_matrix
from txnrisk.sources.workspace import materialize

NEIGHBOURS = 5

CELL_POINTS = 4_096
MAX_CELLS = 32_768
SAMPLES_PER_CELL = 32
CELLS_PER_REGION = 8
VISITORS_PER_TASK = 32_768

# Maximum cells probed per point after the first expansion, and that limit's growth per round.
INITIAL_PROBE_CELLS = 16
PROBE_GROWTH_FACTOR = 4

# The estimated recall must exceed MIN_RECALL by STANDARD_ERRORS standard errors.
MIN_RECALL = 0.95
AUDITED_POINTS = 2_000
STANDARD_ERRORS = 3

_GROUP_KEYS = ("region", "share")
_QUERY_TYPES = {
    "id": pa.int64(),
    "vector": pa.list_(pa.float64()),
    "cells": pa.list_(pa.int64()),
}
_NEIGHBOURS_TYPE = "array<struct<distance: double, neighbour_id: bigint>>"


class NeighbourSearch(NamedTuple):
    """The neighbour ``pairs`` and their estimated ``recall``, which is 1 for an exact result."""

    pairs: DataFrame
    recall: float


def nearest_neighbours(points: DataFrame, k: int = NEIGHBOURS, **settings) -> DataFrame:
    """Return up to ``k`` nearest neighbours of each point by Euclidean distance, excluding itself.

    ``points`` has a unique integer ``id`` and a ``vector`` of finite doubles. The result has
    ``id``, a 1-based ``neighbour_rank``, ``neighbour_id`` and ``distance``; ties go to the lower
    id. ``settings`` are passed to ``search_neighbours``.
    """
    return search_neighbours(points, k, **settings).pairs


def search_neighbours(
    points: DataFrame,
    k: int = NEIGHBOURS,
    point_count: int | None = None,
    cell_points: int = CELL_POINTS,
    exact: bool = True,
    min_recall: float = MIN_RECALL,
) -> NeighbourSearch:
    """Expand the search until it is exact or, if ``exact`` is false, reaches ``min_recall``.

    A neighbour counts towards recall if it is no farther away than the exact k-th neighbour.
    """
    points = points.selectExpr(
        "bigint(id) AS id", "CAST(vector AS array<double>) AS vector"
    )
    point_count = points.count() if point_count is None else point_count
    index = _CellIndex(
        points, k, point_count, max(cell_points, point_count // MAX_CELLS)
    )
    queries = index.search_at_home()
    finished = []
    true_radii = None

    probe_limit = 1
    while probe_limit < index.count:
        probe_limit = max(INITIAL_PROBE_CELLS, probe_limit * PROBE_GROWTH_FACTOR)
        queries = materialize(index.with_next_cells(queries, probe_limit))
        if not (query_counts := index.count_visitors(queries)):
            break
        # Computing the ground truth saves little if this round completes the search anyway.
        if not exact and (true_radii is not None or probe_limit < index.count):
            is_sampled = (
                random_fraction("id", 0, "audit") < AUDITED_POINTS / point_count
            )
            if true_radii is None:
                true_radii = index.true_radii(queries.filter(is_sampled))
            pairs = _explode_neighbours([*finished, queries])
            recall, margin = _recall(pairs.filter(is_sampled), true_radii, k)
            if recall - margin >= min_recall and index.all_have_neighbours(queries):
                return NeighbourSearch(pairs, recall)
        finished.append(queries.filter(F.size("cells") == 0))
        queries = index.visit(queries.filter(F.size("cells") > 0), query_counts)
    return NeighbourSearch(_explode_neighbours([*finished, queries]), 1.0)


class _CellIndex:
    """Spatial index that partitions the points into cells.

    A *query* row holds a point's ``id`` and ``vector``, its ``best`` neighbours so far, the cells
    already ``visited`` and, before each round, the ``cells`` to probe next.
    """

    def __init__(self, points: DataFrame, k: int, point_count: int, cell_points: int):
        self._neighbours = k
        samples_per_cell = min(SAMPLES_PER_CELL, cell_points)
        vectors = np.zeros((0, 1))
        if point_count > cell_points:
            is_sampled = (
                random_fraction("id", 0, "walls") < samples_per_cell / cell_points
            )
            if sample := points.filter(is_sampled).toArrow():
                vectors = to_matrix(sample.sort_by("id")["vector"])
        tree = KDTreePartitioner(vectors, samples_per_cell)
        self.count = len(tree.members)
        self._sizes = [
            len(members) * cell_points / samples_per_cell for members in tree.members
        ]
        self._boxes = broadcast_tree = CachedBroadcast(points.sparkSession, tree)

        @arrow_udf("bigint")
        def home_cell(vectors: pa.Array) -> pa.Array:
            return pa.array(broadcast_tree.value.home(to_matrix(vectors)))

        cell_id = home_cell("vector") if self.count > 1 else lit(0).cast("long")
        self._homed = points.withColumn("cells", array(cell_id))
        # Among duplicate vectors, only the lowest ids can be neighbours. Spark also applies this
        # rank filter before the shuffle, so the duplicates never all end up in one task.
        duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("id"))
        candidates = points.withColumn("copy_no", duplicate_rank).filter(
            col("copy_no") <= k + 1
        )
        candidates = candidates.select("id", "vector", cell_id.alias("cell"))
        self._residents = materialize(candidates) if self.count > 1 else candidates

    def search_at_home(self) -> DataFrame:
        """Search each point's home cell and return the initial query rows."""
        query_counts = Counter()
        for cell, size in enumerate(self._sizes):
            query_counts[cell // CELLS_PER_REGION] += size
        return self.visit(self._homed, query_counts)

    def with_next_cells(self, queries: DataFrame, limit: int | None) -> DataFrame:
        """Set ``cells`` to the unvisited, in-radius cells among each query's ``limit`` nearest."""
        broadcast_tree = self._boxes

        @arrow_udf("array<bigint>")
        def cells_in_radius(vectors: pa.Array, radii: pa.Array) -> pa.Array:
            return _cells_within_radius(
                broadcast_tree.value, to_matrix(vectors), radii.to_numpy(), limit
            )

        unvisited = array_except(cells_in_radius("vector", self._radius()), "visited")
        return queries.withColumn("cells", unvisited)

    def count_visitors(self, queries: DataFrame) -> dict[int, int]:
        return dict(
            _group_queries_by_region(queries).groupBy("region").count().collect()
        )

    def visit(self, queries: DataFrame, query_counts: Mapping[int, float]) -> DataFrame:
        """Probe each query's ``cells`` and update its ``best`` and ``visited`` columns."""
        if "visited" not in queries.columns:
            # A point's home cell is searched by a single task, so no aggregation or join is needed.
            probes = queries.withColumn("radius", lit(math.inf))
            results = self._search(probes, query_counts, keep=["id", "vector", "cells"])
            return results.selectExpr(
                "id", "vector", "found AS best", "cells AS visited"
            )

        probes = queries.select("id", "vector", self._radius().alias("radius"), "cells")
        results = self._search(probes, query_counts, keep=["id"]).filter(
            F.size("found") > 0
        )
        found = flatten(collect_list("found")).alias("found")
        merged = concat("best", coalesce("found", array().cast(_NEIGHBOURS_TYPE)))
        return queries.join(results.groupBy("id").agg(found), "id", "left").select(
            "id",
            "vector",
            F.slice(sort_array(merged), 1, self._neighbours).alias("best"),
            concat("visited", "cells").alias("visited"),
        )

    def _search(
        self, queries: DataFrame, query_counts: Mapping[int, float], keep: list[str]
    ) -> DataFrame:
        """Return the nearest neighbours ``found`` per query and region.

        Regions with many queries are salted across tasks; the ``share`` column holds the salt.
        """
        regions = range(math.ceil(self.count / CELLS_PER_REGION))
        salt_counts = [
            math.ceil(query_counts.get(r, 0) / VISITORS_PER_TASK) or 1 for r in regions
        ]
        num_salts = large_literal(salt_counts, "array<bigint>")[
            col("region").cast("int")
        ]
        keep_ddl = ", ".join(map(" ".join, queries.select(*keep).dtypes))
        queries = _group_queries_by_region(queries).withColumn(
            "share", pmod(xxhash64("id"), num_salts)
        )
        candidates = (
            self._residents.withColumn("region", _region_id(col("cell")))
            .filter(col("region").isin(list(query_counts)))
            .withColumn("share", explode(sequence(lit(0), num_salts - 1)))
        )
        # The search is compute-heavy for its input size, so Spark must not coalesce the partitions.
        cores = queries.sparkSession.sparkContext.defaultParallelism
        num_partitions = min(cores, len(query_counts)) + int(
            sum(query_counts.values()) / VISITORS_PER_TASK
        )
        queries, candidates = (
            df.toDF(*df.columns)
            .repartition(num_partitions, *_GROUP_KEYS)
            .groupBy(*_GROUP_KEYS)
            for df in (queries, candidates)
        )
        k = self._neighbours

        def search(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
            found = _search_region(query_table, candidate_table, k)
            keep_columns = [query_table[name].cast(_QUERY_TYPES[name]) for name in keep]
            return pa.table([*keep_columns, found], names=[*keep, "found"])

        return queries.cogroup(candidates).applyInArrow(
            search, f"{keep_ddl}, found {_NEIGHBOURS_TYPE}"
        )

    def true_radii(self, sample: DataFrame) -> dict[int, float]:
        """Collect the exact k-th neighbour distance for a bounded sample of queries."""
        sample = materialize(self.with_next_cells(sample, None))
        if query_counts := self.count_visitors(sample):
            sample = self.visit(sample, query_counts)
        return dict(sample.select("id", self._radius()).collect())

    def all_have_neighbours(self, queries: DataFrame) -> bool:
        return queries.filter(F.size("best") < self._neighbours).isEmpty()

    def _radius(self) -> Column:
        return coalesce(get("best", self._neighbours - 1)["distance"], lit(math.inf))


def _explode_neighbours(query_dfs: list[DataFrame]) -> DataFrame:
    best = reduce(DataFrame.union, (df.select("id", "best") for df in query_dfs))
    return best.selectExpr("id", "posexplode(best) AS (place, pair)").selectExpr(
        "id", "place + 1 AS neighbour_rank", "pair.neighbour_id", "pair.distance"
    )


def _recall(
    sample_pairs: DataFrame, true_radii: Mapping[int, float], k: int
) -> tuple[float, float]:
    """Return the recall estimated from the sampled pairs, and its margin of error."""
    pairs = sample_pairs.select("id", "distance").collect()
    hits = Counter(
        point_id for point_id, distance in pairs if distance <= true_radii[point_id]
    )
    recalls = np.array([hits[point_id] / k for point_id in sorted(true_radii)])
    return float(recalls.mean()), STANDARD_ERRORS * float(recalls.std()) / math.sqrt(
        len(recalls)
    )


def _region_id(cell: Column) -> Column:
    """Return a cell's region. Cell ids follow the k-d tree splits, so close ids are nearby."""
    return floor(cell / CELLS_PER_REGION)


def _group_queries_by_region(queries: DataFrame) -> DataFrame:
    """Return one row per query and ``region``, with the ``cells`` to probe in that region."""
    regions = explode_outer(array_distinct(transform("cells", _region_id)))
    region_cells = F.filter("cells", lambda cell: _region_id(cell) == col("region"))
    probes = queries.withColumn("region", regions).filter("region IS NOT NULL")
    return probes.withColumn("cells", region_cells)


def _search_region(queries: pa.Table, candidates: pa.Table, k: int) -> pa.ListArray:
    """Return the ``k`` nearest candidates in each query's cells.

    One extra neighbour is fetched because a point can match itself.
    """
    ids = queries["id"].to_numpy()
    radii = queries["radius"].to_numpy()
    search_k = k + 1
    best_dists = np.full((len(ids), search_k), np.inf)
    best_ids = np.full((len(ids), search_k), MISSING_POINT_ID)
    if len(queries) and len(candidates):
        query_vectors = to_matrix(queries["vector"])
        vectors = to_matrix(candidates["vector"])
        candidate_ids = candidates["id"].to_numpy()
        candidate_cells = candidates["cell"].to_numpy()
        probes = queries["cells"].combine_chunks()
        query_idx = probes.value_parent_indices().to_numpy()
        cells = probes.flatten().to_numpy()
        for cell in np.intersect1d(cells, candidate_cells):
            active = query_idx[cells == cell]
            in_cell = candidate_cells == cell
            max_dists = np.minimum(radii[active], best_dists[active, -1])
            dists, match_ids = find_nearest_neighbours(
                vectors[in_cell],
                candidate_ids[in_cell],
                query_vectors[active],
                search_k,
                max_dists,
            )
            dists, match_ids = np.hstack([best_dists[active], dists]), np.hstack(
                [best_ids[active], match_ids]
            )
            top_idx = np.lexsort((match_ids, dists))[:, :search_k]
            best_dists[active], best_ids[active] = (
                np.take_along_axis(x, top_idx, 1) for x in (dists, match_ids)
            )
    is_valid = (
        (best_ids != MISSING_POINT_ID)
        & (best_ids != ids[:, None])
        & (best_dists <= radii[:, None])
    )
    is_valid &= is_valid.cumsum(axis=1) <= k
    pairs = pa.StructArray.from_arrays(
        [best_dists[is_valid], best_ids[is_valid]], ["distance", "neighbour_id"]
    )
    return pa.ListArray.from_arrays(np.append(0, is_valid.sum(axis=1).cumsum()), pairs)


def _cells_within_radius(
    cells: KDTreePartitioner, vectors: np.ndarray, radii: np.ndarray, limit: int | None
) -> pa.Array:
    chunks = []
    for start in range(0, len(radii), BLOCK_QUERIES):
        batch = slice(start, start + BLOCK_QUERIES)
        query_idx, cell_ids = cells.reached(vectors[batch], radii[batch], limit)
        offsets = query_idx.searchsorted(np.arange(len(radii[batch]) + 1))
        chunks.append(pa.ListArray.from_arrays(offsets, cell_ids))
    return pa.concat_arrays(chunks)
