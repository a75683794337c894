"""A k^2-tree with k = 2 (Brisaboa, Ladra and Navarro, 2009) over one tile of a sparse matrix."""

import numpy as np

LEAF_SIDE = 4


class Quadtree:
    """A quadtree stored in level order, with four ``bits`` per internal node marking nonzero quadrants.

    An all-zero quadrant has no node. The root is node 0, and the n-th set bit points to node n. The
    last level holds the ``leaves``, small dense square blocks of non-negative values.
    """

    def __init__(self, bits: np.ndarray, leaves: np.ndarray):
        self.bits, self.leaves = bits, leaves
        self._children = (np.cumsum(bits) * bits).reshape(-1, 2, 2)

    @classmethod
    def of(
        cls, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, tile_size: int
    ) -> "Quadtree":
        """Build a tree from one or more entries located in a ``tile_size`` by ``tile_size`` tile."""
        height = max(1, ((tile_size - 1) // LEAF_SIDE).bit_length())
        morton_codes = np.zeros(len(values), np.int64)
        for level in range(height):
            row_bit = rows // LEAF_SIDE >> level & 1
            col_bit = columns // LEAF_SIDE >> level & 1
            morton_codes |= (2 * row_bit + col_bit) << 2 * level
        morton_codes, leaf_idx = np.unique(morton_codes, return_inverse=True)
        leaves = np.zeros((len(morton_codes), LEAF_SIDE, LEAF_SIDE), "<i4")
        leaves[leaf_idx, rows % LEAF_SIDE, columns % LEAF_SIDE] = values

        levels = []
        for _ in range(height):
            quadrant, (morton_codes, parent_idx) = morton_codes & 3, np.unique(
                morton_codes >> 2, return_inverse=True
            )
            levels.append(np.zeros(4 * len(morton_codes), bool))
            levels[-1][4 * parent_idx + quadrant] = True
        return cls(np.concatenate(levels[::-1]), leaves)

    @classmethod
    def unpack(cls, bits: bytes, leaves: bytes) -> "Quadtree":
        flags = np.unpackbits(np.frombuffer(bits, np.uint8)).astype(bool).reshape(-1, 4)
        leaf_blocks = np.frombuffer(leaves, "<i4").reshape(-1, LEAF_SIDE, LEAF_SIDE)
        return cls(flags[flags.any(axis=1)].ravel(), leaf_blocks)

    def pack(self) -> tuple[bytes, bytes]:
        return np.packbits(self.bits).tobytes(), self.leaves.tobytes()

    def values_by_row(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and value of every nonzero entry."""
        nodes, block_rows = np.zeros((2, 1), np.int64)
        while nodes[0] < len(self._children):
            node_idx, row_bit, col_bit = np.nonzero(self._children[nodes])
            nodes = self._children[nodes[node_idx], row_bit, col_bit]
            block_rows = 2 * block_rows[node_idx] + row_bit
        leaf_idx, row, column = np.nonzero(self.leaves)
        return (
            block_rows[leaf_idx] * LEAF_SIDE + row,
            self.leaves[leaf_idx, row, column],
        )

    def facing_leaves(self, other: "Quadtree") -> tuple[np.ndarray, ...]:
        """Traverse two trees of the same tile size to find leaf pairs that cover the same columns.

        Branches are pruned where either tree has an all-zero quadrant. Returns this tree's leaves
        and their starting rows, followed by the leaves of ``other`` and their starting rows.
        """
        nodes, block_rows, other_nodes, other_block_rows = np.zeros((4, 1), np.int64)
        while len(nodes) and nodes[0] < len(self._children):
            children = self._children[nodes]
            other_children = other._children[other_nodes]
            both_nonzero = (children > 0)[:, :, None, :] & (other_children > 0)[
                :, None, :, :
            ]
            pair, row_bit, other_row_bit, col_bit = np.nonzero(both_nonzero)
            nodes = children[pair, row_bit, col_bit]
            block_rows = 2 * block_rows[pair] + row_bit
            other_nodes = other_children[pair, other_row_bit, col_bit]
            other_block_rows = 2 * other_block_rows[pair] + other_row_bit
        return (
            self.leaves[nodes - len(self._children)],
            block_rows * LEAF_SIDE,
            other.leaves[other_nodes - len(other._children)],
            other_block_rows * LEAF_SIDE,
        )
