"""Spatial partitioning with a k-d tree whose leaves hold similar numbers of points.

The nearest-neighbour search uses the leaves both as Spark shuffle keys and, within a task, to
restrict distance computations to nearby points.
"""

import numpy as np

MISSING_POINT_ID = np.iinfo(np.int64).max
BLOCK_POINTS = 96
BLOCK_QUERIES = 512


class KDTreePartitioner:
    """Split ``points`` on the axis of greatest spread until each leaf has at most ``size`` points.

    The leaves cover the entire space. Duplicates cannot be split, so their leaf may be larger.
    """

    def __init__(self, points: np.ndarray, size: int):
        self.members: list[np.ndarray] = []
        # Each internal node stores its axis and children in links, and its split value and bounds
        # along that axis in bounds. Leaf n is encoded as ~n.
        links, bounds = [], []

        def build_subtree(
            indices: np.ndarray, low: np.ndarray, high: np.ndarray
        ) -> int:
            node_points = points[indices]
            if len(node_points) <= size or (node_points == node_points[0]).all():
                self.members.append(indices)
                return ~(len(self.members) - 1)
            medians = np.quantile(node_points, 0.5, axis=0, method="lower")
            axis = np.abs(node_points - medians).sum(axis=0).argmax()
            values = node_points[:, axis]
            axis_mask = np.arange(len(low)) == axis
            split = min(medians[axis], values[values < values.max()].max())
            left = build_subtree(
                indices[values <= split], low, np.where(axis_mask, split, high)
            )
            right = build_subtree(
                indices[values > split], np.where(axis_mask, split, low), high
            )
            links.append((axis, left, right))
            bounds.append((split, low[axis], high[axis]))
            return len(links) - 1

        infinity = np.full(points.shape[1], np.inf)
        self._root = build_subtree(np.arange(len(points)), -infinity, infinity)
        self._links = np.array(links)
        self._walls = np.array(bounds)

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf containing each point."""
        return self.reached(points, np.zeros(len(points)), 1)[1]

    def reached(
        self, points: np.ndarray, radii: np.ndarray, limit: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (point, leaf) indices for leaves within each radius, ordered by point and distance.

        If ``limit`` is set, traversal keeps at most that many nodes per point. This still finds the
        exact nearest leaves, because one child of a node is always as close as the node itself.
        """
        sq_radii = (radii * (1 + 1e-9)) ** 2
        point_idx = np.arange(len(points))
        node = np.full(len(points), self._root)
        sq_dist = np.zeros(len(points))
        while len(active := np.flatnonzero(node >= 0)):
            axis, left, right = self._links[node[active]].T
            split, low, high = self._walls[node[active]].T
            value = points[point_idx[active], axis]
            offset = value - np.clip(value, low, high)
            # Keep the far child strictly farther, even for a point on the split or if squares overflow.
            far_sq_dist = sq_dist[active] + np.fmax(
                (value - split) ** 2 - offset**2, np.finfo(float).tiny
            )
            visit_far = far_sq_dist <= sq_radii[point_idx[active]]
            node[active] = np.where(value <= split, left, right)
            node = np.append(node, np.where(value <= split, right, left)[visit_far])
            point_idx = np.append(point_idx, point_idx[active][visit_far])
            sq_dist = np.append(sq_dist, far_sq_dist[visit_far])
            if limit and visit_far.any() or node.max() < 0:
                order = np.lexsort((sq_dist, point_idx))
                rank = np.arange(len(order)) - np.searchsorted(
                    point_idx[order], point_idx[order]
                )
                order = order[rank < (limit or len(order))]
                point_idx = point_idx[order]
                node = node[order]
                sq_dist = sq_dist[order]
        return point_idx, ~node


def find_nearest_neighbours(
    points: np.ndarray, ids: np.ndarray, queries: np.ndarray, k: int, radii: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return distances and ids of each query's ``k`` nearest points, breaking ties by lowest id.

    Points outside a query's radius may be omitted. Ids are padded with ``MISSING_POINT_ID``.
    """
    id_order = np.argsort(ids)
    points, ids = points[id_order], ids[id_order]
    tree = KDTreePartitioner(points, BLOCK_POINTS)
    distances = np.full((len(queries), k), np.inf)
    neighbour_ids = np.full((len(queries), k), MISSING_POINT_ID)

    def search_leaf(leaf: int, query_idx: np.ndarray) -> None:
        members = tree.members[leaf]
        for start in range(0, len(query_idx), BLOCK_QUERIES):
            batch = query_idx[start : start + BLOCK_QUERIES]
            axes = zip(queries[batch].T, points[members].T)
            pairwise_dist = np.sqrt(sum(np.subtract.outer(q, p) ** 2 for q, p in axes))
            can_improve = pairwise_dist.min(axis=1) <= np.minimum(
                radii[batch], distances[batch, -1]
            )
            batch = batch[can_improve]
            pairwise_dist = pairwise_dist[can_improve]
            closest = np.argsort(pairwise_dist, axis=1, kind="stable")[:, :k]
            all_distances = np.hstack(
                [distances[batch], np.take_along_axis(pairwise_dist, closest, 1)]
            )
            all_ids = np.hstack([neighbour_ids[batch], ids[members][closest]])
            top_k = np.lexsort((all_ids, all_distances))[:, :k]
            distances[batch] = np.take_along_axis(all_distances, top_k, 1)
            neighbour_ids[batch] = np.take_along_axis(all_ids, top_k, 1)

    def search_leaves(query_idx: np.ndarray, leaves: np.ndarray) -> None:
        order = np.argsort(leaves, kind="stable")
        unique_leaves, starts = np.unique(leaves[order], return_index=True)
        for leaf, leaf_query_idx in zip(
            unique_leaves, np.split(query_idx[order], starts[1:])
        ):
            search_leaf(leaf, leaf_query_idx)

    query_leaves = tree.home(queries)
    search_leaves(np.arange(len(queries)), query_leaves)
    query_idx, leaves = tree.reached(queries, np.minimum(radii, distances[:, -1]))
    search_leaves(
        query_idx[leaves != query_leaves[query_idx]],
        leaves[leaves != query_leaves[query_idx]],
    )
    return distances, neighbour_ids
