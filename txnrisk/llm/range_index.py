"""In-memory LSH forest over one vector range, for queries whose prefix covers much of the range.

It has many more trees than Spark could afford to shuffle. Each tree is a sorted array of 64-bit
hashes. A query descends to its longest matching prefix in every tree, and all trees then ascend in
lockstep, one bit at a time, until the estimated recall reaches the target. Each step is vectorized
over a batch of queries.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np

from txnrisk.functions.draws import DEFAULT_SEED
from txnrisk.llm.arrays import ranges, offsets_to_row_indices, run_offsets

HASH_BITS = 64
TREES = 64
RECALL = 0.93

QUERY_BATCH_SIZE = 64

# The longest prefixes match few hashes each, so the first step covers up to this many in total.
FIRST_STEP_HASHES = 256

# Prefixes matching this many hashes per vector cover most of the forest, so skip to the root.
LAST_STEP_HASHES = 2

# When a step visits more than this fraction of the vectors, prefiltering with a matrix product is
# cheaper than gathering them individually.
DENSE_FRACTION = 0.02

# Norm band boundaries, as fractions of the largest norm in the range.
BAND_BOUNDARIES = 0.8 ** np.arange(1, 12)

# Parallel arrays of query index within the batch, candidate key and score.
Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


class RangeIndex:
    """Index over one range, with an LSH forest per norm band in descending norm order."""

    def __init__(
        self,
        keys: np.ndarray,
        vectors: np.ndarray,
        recall: float = RECALL,
        seed: int = DEFAULT_SEED,
    ):
        planes = np.random.default_rng(seed).standard_normal(
            (TREES, vectors.shape[1], HASH_BITS)
        )
        unit_vectors, norms = normalize_vectors(vectors)
        hashes = _hash_strings(unit_vectors, planes)
        bands = (norms[:, None] < norms.max() * BAND_BOUNDARIES).sum(axis=1)
        self._planes = planes
        self._forests = [
            PrefixForest(
                keys[mask], vectors[mask], norms[mask], hashes[:, mask], recall
            )
            for mask in (bands == band for band in np.unique(bands))
        ]

    def search(
        self,
        keys: np.ndarray,
        vectors: np.ndarray,
        k: int,
        min_scores: np.ndarray | None = None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each query's approximate top ``k`` keys and scores, pruned by ``min_scores``."""
        min_scores = np.full(len(keys), -np.inf) if min_scores is None else min_scores
        for start in range(0, len(keys), QUERY_BATCH_SIZE):
            chunk = slice(start, start + QUERY_BATCH_SIZE)
            batch = _QueryBatch(keys[chunk], vectors[chunk], min_scores[chunk], k)
            hashes = _hash_strings(batch.directions, self._planes)
            for forest in self._forests:
                forest.ascend(batch, *forest.descend(hashes))
            query_ids, top_keys, scores = batch.found
            ends = query_ids.searchsorted(np.arange(1, len(batch.keys)))
            yield from zip(np.split(top_keys, ends), np.split(scores, ends))


class _QueryBatch:
    """A batch of queries with their top-k matches (``found``) and score thresholds (``bars``)."""

    def __init__(
        self, keys: np.ndarray, vectors: np.ndarray, min_scores: np.ndarray, k: int
    ):
        self.keys = keys
        self.vectors = vectors
        self.bars = min_scores.copy()
        self._k = k
        self.directions, self.norms = normalize_vectors(vectors)
        self.found: Matches = (
            np.zeros(0, np.int64),
            np.zeros(0, np.int64),
            np.zeros(0),
        )

    def add(self, matches: Matches) -> None:
        self.found = top_k_per_query(*map(np.append, self.found, matches), self._k)
        query_ids, _, scores = self.found
        offsets = run_offsets(query_ids)
        kth_idx = offsets[1:][np.diff(offsets) == self._k] - 1
        self.bars[query_ids[kth_idx]] = np.fmax(
            self.bars[query_ids[kth_idx]], scores[kth_idx]
        )


class PrefixForest:
    """LSH forest for one norm band. Each tree stores sorted hashes and their vector indices."""

    def __init__(self, keys, vectors, norms, hashes: np.ndarray, recall: float):
        self._keys = keys
        self._vectors = vectors
        self._recall = recall
        self._shortest = norms.min()
        self._longest = norms.max()
        self._members = np.argsort(hashes, axis=1).astype(np.int32, order="C")
        self._strings = np.take_along_axis(hashes, self._members, axis=1)

    def descend(self, query_hashes: np.ndarray) -> np.ndarray:
        """Return the start and end offsets of prefix matches by query, prefix length and tree."""
        suffix_masks = np.array([2**n - 1 for n in range(HASH_BITS, -1, -1)], np.uint64)
        n_trees, n_queries = query_hashes.shape
        bounds = np.empty((2, n_queries, len(suffix_masks), n_trees), np.int64)
        for tree, probes in enumerate(query_hashes):
            hashes = self._strings[tree]
            tree_offset = tree * len(self._keys)
            min_hashes = probes[:, None] & ~suffix_masks
            max_hashes = probes[:, None] | suffix_masks
            bounds[0, ..., tree] = tree_offset + hashes.searchsorted(min_hashes)
            bounds[1, ..., tree] = tree_offset + hashes.searchsorted(
                max_hashes, "right"
            )
        return bounds

    def ascend(self, batch: _QueryBatch, lows: np.ndarray, highs: np.ndarray) -> None:
        """Update the batch's top-k matches by searching progressively shorter prefixes."""
        size = len(self._keys)
        hash_counts = (highs - lows).sum(axis=2)
        depths = np.minimum((hash_counts > FIRST_STEP_HASHES).sum(axis=1), HASH_BITS)
        seen = batch.keys[:, None] == self._keys
        low = lows[:, -1].copy()
        high = lows[:, -1].copy()
        approx_scores = cache(lambda: batch.vectors @ self._vectors.T)
        active = np.flatnonzero(self._sure_depths(batch) >= 0)
        while len(active):
            candidates = np.zeros_like(seen)
            at_root = hash_counts[active, depths[active]] >= LAST_STEP_HASHES * size
            candidates[active[at_root]], active = True, active[~at_root]

            next_low = lows[active, depths[active]]
            next_high = highs[active, depths[active]]
            starts = np.hstack([next_low, high[active]])
            lengths = np.hstack([low[active], next_high]) - starts
            vector_ids = self._members.take(ranges(starts.ravel(), lengths.ravel()))
            candidates.ravel()[
                np.repeat(active * size, lengths.sum(axis=1)) + vector_ids
            ] = True
            low[active], high[active] = next_low, next_high

            self._score(batch, candidates & ~seen, approx_scores)
            seen |= candidates
            active = active[depths[active] > self._sure_depths(batch)[active]]
            depths -= 1

    def _score(self, batch: _QueryBatch, candidates: np.ndarray, approx_scores) -> None:
        """Score the pairs in the query-by-vector ``candidates`` mask and update the batch."""
        with np.errstate(all="ignore"):
            if np.count_nonzero(candidates) > DENSE_FRACTION * candidates.size:
                tolerance = 1e-9 * batch.norms * self._longest
                candidates = candidates & ~(
                    approx_scores() < (batch.bars - tolerance)[:, None]
                )
        query_ids, vector_ids = np.divmod(np.flatnonzero(candidates), len(self._keys))
        step = max(1, 2**21 // self._vectors.shape[1])
        for start in range(0, len(query_ids), step):
            rows = query_ids[start : start + step]
            cols = vector_ids[start : start + step]
            # Unlike a matrix product, this gives equal vectors exactly equal scores.
            scores = np.einsum("ij,ij->i", batch.vectors[rows], self._vectors[cols])
            keep_mask = ~(scores < batch.bars[rows])
            batch.add((rows[keep_mask], self._keys[cols[keep_mask]], scores[keep_mask]))

    def _sure_depths(self, batch: _QueryBatch) -> np.ndarray:
        norms = self._shortest, self._longest
        return prefix_depths_for_recall(
            batch.bars / batch.norms, *norms, len(self._strings), self._recall
        )


def prefix_depths_for_recall(
    projections: np.ndarray,
    min_norm: float,
    max_norm: float,
    n_trees: int,
    recall: float,
) -> np.ndarray:
    """Return the maximum prefix length that achieves ``recall`` for each projection threshold.

    The result is -1 if no vector in the norm range can reach the threshold, allowing for rounding.
    """
    with np.errstate(all="ignore"):
        cosines = projections / np.where(projections > 0, max_norm, min_norm)
        bit_mismatch_prob = np.arccos(np.clip(cosines, -1, 1)) / np.pi
        per_tree_recall = 1 - (1 - recall) ** (1 / n_trees)
        depths = np.nan_to_num(
            np.abs(np.log(per_tree_recall) / np.log1p(-bit_mismatch_prob))
        )
    is_unreachable = (cosines > 1 + 1e-9) & (projections < np.inf)
    return np.where(
        is_unreachable, -1, np.minimum(depths, HASH_BITS - 1).astype(np.int64)
    )


def _hash_strings(unit_vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Compute a random-hyperplane hash per tree and vector, with one sign bit per plane."""
    bits = (
        np.packbits(unit_vectors @ tree_planes > 0, axis=1) for tree_planes in planes
    )
    return np.array([packed.view(">u8").ravel() for packed in bits], np.uint64)


def normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return unit vectors and norms, rescaling first to avoid overflow and underflow."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / max_abs
    scaled_norms = np.linalg.norm(scaled, axis=1, keepdims=True)
    return scaled / scaled_norms, (scaled_norms * max_abs).ravel()


def top_k_per_query(
    query_ids: np.ndarray, keys: np.ndarray, scores: np.ndarray, k: int
) -> Matches:
    """Return each query's top ``k`` matches by descending score, breaking ties by smallest key."""
    order = np.lexsort((keys, -scores, query_ids))
    offsets = run_offsets(query_ids[order])
    top_idx = order[
        np.arange(len(order)) - offsets[offsets_to_row_indices(offsets)] < k
    ]
    return query_ids[top_idx], keys[top_idx], scores[top_idx]
