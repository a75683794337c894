"""Maximum inner product search using an LSH Forest (Bawa et al., 2005).

Each tree hashes a vector to 63 bits, one per random hyperplane, and is stored as a sorted array of
those hashes. The array is partitioned into *ranges* of bounded size, so vectors that share a prefix
are co-located and a query is routed only to the ranges that overlap its prefix.

The search has two phases. In the descent, a query finds its longest prefix with enough candidates
in every tree, probing one range per tree. Those matches set a score threshold. In the ascent, all
trees shorten the prefix to the depth at which a vector meeting that threshold is found with the
target probability (as in Aumueller et al., 2019). Recall therefore holds on any data without tuning,
and the cost adapts: few ranges are probed when the true neighbours are well separated, and many when
all vectors score similarly. If a prefix covers much of a range, the ascent continues in a finer
forest local to that range.

The hash encodes only direction, so there is one forest per band of similar norms (Yan et al.,
2018). The ascent skips bands whose norms are too small to reach the threshold.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    arrow_udf,
    ceil,
    col,
    desc,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    pmod,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from txnrisk.functions.draws import DEFAULT_SEED, random_fraction
from txnrisk.functions.expressions import large_literal
from txnrisk.functions.shared import CachedBroadcast
from txnrisk.functions.vectors import to_list_array, to_matrix
from txnrisk.llm.arrays import lengths_to_offsets, ranges, run_offsets
from txnrisk.llm.range_index import (
    RECALL,
    RangeIndex,
    normalize_vectors,
    prefix_depths_for_recall,
    top_k_per_query,
)
from txnrisk.sources.workspace import materialize

HASH_BITS = 63
NEIGHBOURS = 20

# The descent stops at the longest prefix with more than this many candidates per requested neighbour.
DESCENT_CANDIDATES = 2

# Hashes sampled per range to choose the range boundaries. Together with the cap on ranges per tree,
# this bounds both the sample and the broadcast boundaries. Oversized ranges are split into shards.
SAMPLES_PER_RANGE = 16
MAX_RANGES = 65_536

# Norm band boundaries are the maximum norm times successive powers of this ratio.
BAND_RATIO = 0.8
BANDS = 12

# Prefixes with up to this many vectors are scored by brute force, in batches of queries.
NARROW_PREFIX = 256
QUERY_BATCH_SIZE = 64
ROWS_PER_TASK = 16_384

# A tree holds the starting hash of every range but the first, and the first *cell* of each range.
# A cell is a range or one of its shards, and is the unit that a task searches.
Tree = tuple[np.ndarray, np.ndarray]

MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "key": pa.int64(), "score": pa.float64()}
)
_HASHED_SCHEMA = "key bigint, vector array<double>, norm double, strings array<bigint>"


@dataclass(frozen=True)
class ForestSettings:
    """Index layout and recall targets for the LSH forest.

    ``routing_recall`` is the minimum probability that a query is routed to a true neighbour's range,
    and ``range_recall`` the minimum probability that it finds the neighbour within that range.

    Each tree stores a copy of the vectors in ranges of about ``range_rows`` rows, and queries probe
    them in blocks of the same size. With more trees, the ascent stops at longer prefixes that cover
    fewer ranges.
    """

    trees: int = 8
    routing_recall: float = 0.98
    range_recall: float = RECALL
    range_rows: int = 16_384
    seed: int = DEFAULT_SEED


class Forest(NamedTuple):
    """The trees for one vector dimension (``width``) and norm band."""

    width: int
    shortest: float
    longest: float
    trees: list[Tree]


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = NEIGHBOURS,
    key: str = "vec_id",
    vector: str = "embedding",
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return the approximate top ``k`` per query as ``query_id``, ``rank``, ``key`` and ``score``.

    The score is the exact inner product, and ties go to the smaller key. Keys are integers, and a
    candidate with the same key as the query is excluded. With ``k`` or fewer candidates, all are
    returned. Rows are dropped if the key is null or the vector is null, empty, zero or contains a
    null or non-finite component. Only vectors of the same dimension are compared. Rows are
    deduplicated by key, keeping the vector with the lowest hash. Other columns are ignored, and the
    result is empty if either input is empty.
    """
    # Among duplicate vectors, only the lowest keys can make the top k. Spark also applies this rank
    # filter before the shuffle, so the duplicates never all land in one task.
    duplicate_rank = F.row_number().over(
        Window.partitionBy(xxhash64("vector"), "vector").orderBy("key")
    )
    candidates = _filter_valid_vectors(candidates, key, vector).withColumn(
        "copy_no", duplicate_rank
    )
    candidates = candidates.where(col("copy_no") <= k + 1).drop("copy_no")
    candidates = materialize(_with_lsh_hashes(candidates, settings))
    queries = _with_lsh_hashes(_filter_valid_vectors(queries, key, vector), settings)

    forests, cell_count = _build_forests(candidates, settings)
    broadcast_forests = CachedBroadcast(candidates.sparkSession, forests)
    indexed_candidates = _residents(candidates, broadcast_forests)

    def search(query_df: DataFrame) -> DataFrame:
        probes = _visits(
            query_df, broadcast_forests, settings.routing_recall, cell_count
        )
        return _search_cells(indexed_candidates, probes, k, settings)

    if cell_count <= settings.trees:
        # Search every range, since the descent alone would probe just as many.
        matches = search(queries.withColumn("bar", lit(-math.inf)))
    else:
        queries = materialize(queries)
        descent_matches = materialize(_merge_top_k(search(queries), k))
        thresholds = descent_matches.where(col("rank") == k).selectExpr(
            "query_id AS key", "score AS bar"
        )
        ascent_queries = queries.join(thresholds, "key", "left").fillna(
            {"bar": -math.inf}
        )
        matches = descent_matches.drop("rank").union(search(ascent_queries))
    return _merge_top_k(matches, k).withColumnRenamed("key", key)


def _filter_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    typed = df.select(
        col(key).cast("long").alias("key"),
        col(vector).cast("array<double>").alias("vector"),
    )
    max_abs = greatest(array_max("vector"), -array_min("vector"))
    has_no_nulls = size(array_compact("vector")) == size("vector")
    valid = typed.where(
        col("key").isNotNull() & has_no_nulls & (max_abs > 0) & (max_abs < math.inf)
    )
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(xxhash64("vector"))
    )
    return valid.withColumn("place", row_number).where("place = 1").drop("place")


def _with_lsh_hashes(df: DataFrame, settings: ForestSettings) -> DataFrame:
    """Add each vector's ``norm`` and one random-hyperplane hash per tree (``strings``)."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch["vector"].value_lengths().to_numpy()
            for dim in np.unique(dims):
                group = batch.filter(dims == dim)
                directions, norms = normalize_vectors(to_matrix(group["vector"]))
                rng = np.random.default_rng(settings.seed)
                planes = rng.standard_normal((dim, settings.trees * 64))
                hashes = (
                    np.packbits(directions @ planes > 0, axis=1).view(">u8")
                    >> 64 - HASH_BITS
                )
                group = group.append_column("norm", pa.array(np.nan_to_num(norms)))
                yield group.append_column(
                    "strings", to_list_array(hashes.astype(np.int64))
                )

    return df.mapInArrow(hash_batches, _HASHED_SCHEMA)


def _build_forests(
    candidates: DataFrame, settings: ForestSettings
) -> tuple[list[Forest], int]:
    """Choose range boundaries from a bounded sample, and return the forests and total cell count."""
    df = candidates.select("key", "norm", "strings", size("vector").alias("width"))
    count, max_norm = df.agg(F.count("*"), F.max("norm")).first()
    if not count:
        return [], 0
    band = floor((log("norm") - math.log(max_norm)) / math.log(BAND_RATIO) + 1e-9)
    bands = df.groupBy("width", least(band, lit(BANDS - 1))).agg(
        F.min("norm"), F.max("norm")
    )
    samples_per_range = min(SAMPLES_PER_RANGE, settings.range_rows)
    sample_fraction = samples_per_range / max(settings.range_rows, count / MAX_RANGES)
    is_sampled = random_fraction("key", settings.seed, "ranges") < sample_fraction
    sample = df.where(is_sampled & lit(count > settings.range_rows)).toArrow()
    dims = sample["width"].to_numpy()
    norms = sample["norm"].to_numpy()
    hashes = (
        sample["strings"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, settings.trees)
    )

    forests, cell_count = [], 0
    for dim, _, min_norm, max_norm in sorted(bands.collect()):
        forests.append(Forest(dim, min_norm, max_norm, []))
        for tree_hashes in np.sort(hashes[_members(forests[-1], dims, norms)].T):
            boundaries = np.unique(tree_hashes[samples_per_range::samples_per_range])
            sizes = np.bincount(
                boundaries.searchsorted(tree_hashes, "right"),
                minlength=len(boundaries) + 1,
            )
            shard_counts = np.maximum(
                1, sizes / sample_fraction // settings.range_rows
            ).astype(np.int64)
            forests[-1].trees.append(
                (boundaries, cell_count + lengths_to_offsets(shard_counts))
            )
            cell_count += int(shard_counts.sum())
            if len(forests[-1].trees) == 1 and shard_counts.sum() <= settings.trees:
                # Scanning this whole tree costs no more than probing one range in each tree.
                break
    return forests, cell_count


def _members(forest: Forest, dims: np.ndarray, norms: np.ndarray) -> np.ndarray:
    return (
        (dims == forest.width) & (forest.shortest <= norms) & (norms <= forest.longest)
    )


def _residents(
    candidates: DataFrame, forests: CachedBroadcast[list[Forest]]
) -> DataFrame:
    """Return one row per candidate and tree, with its hash (``string``) and assigned ``cell``."""

    @arrow_udf("array<bigint>")
    def assign_cells(
        dim: pa.Array, norm: pa.Array, hashes: pa.Array, salt: pa.Array
    ) -> pa.Array:
        hashes, salts = to_matrix(hashes), salt.to_numpy()
        cells = np.full_like(hashes, -1)
        for forest in forests.value:
            in_forest = _members(forest, dim.to_numpy(), norm.to_numpy())
            for tree_idx, (boundaries, cell_offsets) in enumerate(forest.trees):
                range_idx = boundaries.searchsorted(
                    hashes[in_forest, tree_idx], "right"
                )
                cells[in_forest, tree_idx] = (
                    cell_offsets[range_idx]
                    + salts[in_forest] % np.diff(cell_offsets)[range_idx]
                )
        return to_list_array(cells)

    cells = assign_cells(size("vector"), "norm", "strings", xxhash64("key"))
    assigned = candidates.withColumn("cells", cells)
    explode_expr = "inline_outer(arrays_zip(strings, cells)) AS (string, cell)"
    return assigned.selectExpr("key", "vector", explode_expr).where("cell >= 0")


def _visits(
    queries: DataFrame,
    forests: CachedBroadcast[list[Forest]],
    recall: float,
    cell_count: int,
) -> DataFrame:
    """Return one probe row per query and ``cell`` that overlaps its prefix of ``depth`` bits.

    Queries with a score threshold (``bar``, the k-th best score so far) are routed for the ascent.
    Otherwise they are routed for the descent, to the one range per tree that covers their hash.
    """
    is_ascent = "bar" in queries.columns

    def route(query_batch: pa.RecordBatch, forest: Forest) -> Iterator[pa.RecordBatch]:
        depths = np.full(len(query_batch), HASH_BITS)
        if is_ascent:
            projections = query_batch["bar"].to_numpy() / query_batch["norm"].to_numpy()
            norm_bounds = forest.shortest, forest.longest
            depths = prefix_depths_for_recall(
                projections, *norm_bounds, len(forest.trees), recall
            )
        depths[query_batch["vector"].value_lengths().to_numpy() != forest.width] = -1
        all_hashes = to_matrix(query_batch["strings"])
        if is_ascent:
            # Scanning one whole tree can be cheaper than probing short prefixes in all of them.
            per_tree = zip(forest.trees, all_hashes.T)
            n_probes = sum(
                _prefix_cell_ranges(tree, tree_hashes, depths.clip(0))[1]
                for tree, tree_hashes in per_tree
            )
            depths[(n_probes > np.ptp(forest.trees[0][1])) & (depths > 0)] = 0
        for tree_idx, tree in enumerate(forest.trees):
            query_idx = np.flatnonzero(depths >= min(tree_idx, 1))
            hashes = all_hashes[query_idx, tree_idx]
            first_cells, counts = _prefix_cell_ranges(tree, hashes, depths[query_idx])
            probes = query_batch.drop_columns("strings").take(
                np.repeat(query_idx, counts)
            )
            probes = probes.append_column("string", pa.array(np.repeat(hashes, counts)))
            probes = probes.append_column(
                "depth", pa.array(np.repeat(depths[query_idx], counts))
            )
            yield probes.append_column("cell", pa.array(ranges(first_cells, counts)))

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = max(1, 2**18 // (cell_count + 1)) if is_ascent else 2**13
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                for forest in forests.value:
                    yield from filter(
                        len, route(batch[start : start + chunk_size], forest)
                    )

    passthrough_ddl = queries.drop("strings").schema.toDDL()
    return queries.mapInArrow(
        route_batches, f"{passthrough_ddl}, string bigint, depth bigint, cell bigint"
    )


def _prefix_cell_ranges(
    tree: Tree, hashes: np.ndarray, depths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first cell and the number of consecutive cells that each prefix overlaps."""
    boundaries, cell_offsets = tree
    low, high = (
        boundaries.searchsorted(bound, "right")
        for bound in _prefix_hash_bounds(hashes, depths)
    )
    return cell_offsets[low], cell_offsets[high + 1] - cell_offsets[low]


def _prefix_hash_bounds(
    hashes: np.ndarray, depths: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the inclusive lower and upper hash bounds of each prefix."""
    suffix_mask = np.int64(2**HASH_BITS - 1) >> depths
    return hashes & ~suffix_mask, hashes | suffix_mask


def _search_cells(
    candidates: DataFrame, probes: DataFrame, k: int, settings: ForestSettings
) -> DataFrame:
    """Search the probed cells. Only those cells are shuffled, once per ``block`` of queries."""
    block_counts = dict(
        probes.groupBy("cell").agg(ceil(F.count("*") / settings.range_rows)).collect()
    )
    blocks_by_cell = [
        block_counts.get(cell, 0) for cell in range(max(block_counts, default=0) + 1)
    ]
    n_blocks = get(
        large_literal(blocks_by_cell, "array<bigint>"), col("cell").cast("int")
    )
    replicated = candidates.where(n_blocks > 0).withColumn(
        "block", explode(sequence(lit(1), n_blocks))
    )
    salted_probes = probes.withColumn("block", pmod(xxhash64("key"), n_blocks) + 1)
    # The search is CPU-heavy relative to its input size, so Spark must not coalesce the partitions.
    cores = candidates.sparkSession.sparkContext.defaultParallelism
    group_cols = ["cell", "block"]
    n_partitions = max(
        2 * cores, sum(block_counts.values()) * settings.range_rows // ROWS_PER_TASK
    )
    replicated, salted_probes = (
        df.repartition(n_partitions, *group_cols).groupBy(group_cols)
        for df in (replicated, salted_probes)
    )
    return replicated.cogroup(salted_probes).applyInArrow(
        lambda cell_candidates, cell_probes: _search_cell(
            cell_candidates, cell_probes, k, settings
        ),
        from_arrow_schema(MATCH_SCHEMA),
    )


def _search_cell(
    candidates: pa.Table, probes: pa.Table, k: int, settings: ForestSettings
) -> pa.Table:
    """Return each query's top ``k`` matches in one cell.

    Narrow prefixes are scored by brute force; wide ones use a ``RangeIndex`` over the whole cell.
    """
    if not (len(candidates) and len(probes)):
        return MATCH_SCHEMA.empty_table()
    candidates = candidates.sort_by([("string", "ascending"), ("key", "ascending")])
    candidate_hashes = candidates["string"].to_numpy()
    query_hashes = probes["string"].to_numpy()

    def find_row_bounds(depths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        min_hashes, max_hashes = _prefix_hash_bounds(query_hashes, depths)
        return candidate_hashes.searchsorted(min_hashes), candidate_hashes.searchsorted(
            max_hashes, "right"
        )

    if "bar" in probes.column_names:
        (low, high), thresholds = (
            find_row_bounds(probes["depth"].to_numpy()),
            probes["bar"].to_numpy(),
        )
    else:
        depths, thresholds = np.zeros_like(query_hashes), np.full(
            len(query_hashes), -np.inf
        )
        for power in reversed(range(HASH_BITS.bit_length())):
            low, high = find_row_bounds(depths + 2**power)
            depths += 2**power * (high - low > DESCENT_CANDIDATES * k)
        # The descent only sets the score threshold, so a window around the query's hash is enough.
        (low, high), positions = find_row_bounds(depths), candidate_hashes.searchsorted(
            query_hashes
        )
        radius = max(NARROW_PREFIX // 2, DESCENT_CANDIDATES * k)
        low = np.maximum(low, positions - radius)
        high = np.minimum(high, positions + radius)

    keys = candidates["key"].to_numpy()
    vectors = to_matrix(candidates["vector"])
    query_ids = probes["key"].to_numpy()
    query_vectors = to_matrix(probes["vector"])
    is_wide = high - low > NARROW_PREFIX
    matches = [MATCH_SCHEMA.empty_table()]
    if is_wide.any():
        index = RangeIndex(keys, vectors, settings.range_recall, settings.seed + 1)
        top_keys, scores = zip(
            *index.search(
                query_ids[is_wide], query_vectors[is_wide], k, thresholds[is_wide]
            )
        )
        match_query_ids = np.repeat(query_ids[is_wide], list(map(len, top_keys)))
        matches.append(
            pa.table(
                [match_query_ids, *map(np.concatenate, (top_keys, scores))],
                schema=MATCH_SCHEMA,
            )
        )

    order = np.lexsort((high, low))
    order = order[~is_wide[order]]
    for start, end in pairwise(run_offsets(low[order], high[order])):
        rows = slice(low[order[start]], high[order[start]])
        for query_idx in np.split(
            order[start:end], range(QUERY_BATCH_SIZE, end - start, QUERY_BATCH_SIZE)
        ):
            matches.append(
                _top_k_for_prefix(
                    query_ids[query_idx],
                    query_vectors[query_idx],
                    keys[rows],
                    vectors[rows],
                    k,
                )
            )
    return pa.concat_tables(matches).combine_chunks()


def _top_k_for_prefix(query_ids, query_vectors, keys, vectors, k: int) -> pa.Table:
    """Score all vectors under one prefix and return the top ``k`` for each query."""
    query_idx, candidate_idx = np.nonzero(query_ids[:, None] != keys)
    # Unlike a matrix product, einsum gives identical vectors exactly equal scores.
    scores = np.einsum("ij,kj->ik", query_vectors, vectors)[query_idx, candidate_idx]
    query_idx, top_keys, scores = top_k_per_query(
        query_idx, keys[candidate_idx], scores, k
    )
    return pa.table([query_ids[query_idx], top_keys, scores], schema=MATCH_SCHEMA)


def _merge_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Deduplicate matches across trees and keep the top ``k`` for each query."""
    by_query = matches.repartition("query_id")
    deduplicated = by_query.groupBy("query_id", "key").agg(
        F.max("score").alias("score")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "key")
    )
    return deduplicated.select("query_id", rank.alias("rank"), "key", "score").where(
        col("rank") <= k
    )
