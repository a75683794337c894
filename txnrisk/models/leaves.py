"""Tree ensemble scoring and Shapley values, evaluated on one Arrow batch of z-scores at a time."""

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from txnrisk.functions.vectors import take_unchecked

PATTERN_PAIR_BATCH_SIZE = 2**20


class Split(NamedTuple):
    """A split condition: ``z > threshold`` if ``above``, otherwise ``z <= threshold``."""

    feature_name: str
    threshold: float
    above: bool


class Leaf(NamedTuple):
    """Adds ``value`` to the log-odds of every row that satisfies all splits in ``tests``."""

    tree_no: int
    value: float
    tests: tuple[Split, ...]


class TreePaths:
    """Trees rebuilt from their leaves, so that each row traverses one path per tree.

    A node's two children are stored at adjacent indices. A leaf node points to itself.
    """

    def __init__(self, leaves: Iterable[Leaf], features: Sequence[str]):
        splits = []
        children = []
        values = []
        roots = {}
        self._depths = {}

        def add_node() -> int:
            splits.append((0, math.inf))
            children.append(len(children))
            values.append(0.0)
            return len(children) - 1

        def try_insert_leaf(leaf: Leaf, root: int) -> bool:
            node = root
            for name, threshold, above in leaf.tests:
                split = (features.index(name), threshold)
                if children[node] == node and not values[node]:
                    splits[node], children[node], _ = split, add_node(), add_node()
                elif children[node] == node or splits[node] != split:
                    return False
                node = children[node] + above
            if children[node] == node:
                values[node] += leaf.value
                self._depths[root] = max(self._depths.get(root, 0), len(leaf.tests))
            return children[node] == node

        # Start a new tree for any leaf whose path conflicts with the tree built so far.
        for leaf in leaves:
            if leaf.tree_no not in roots or not try_insert_leaf(
                leaf, roots[leaf.tree_no]
            ):
                roots[leaf.tree_no] = add_node()
                try_insert_leaf(leaf, roots[leaf.tree_no])
        self._features = np.array([feature for feature, _ in splits], np.intp)
        self._thresholds = np.array([threshold for _, threshold in splits])
        self._children = np.array(children, np.intp)
        self._values = np.array(values)

    def log_odds(self, z: np.ndarray) -> np.ndarray:
        total = np.zeros(len(z))
        flat_z = z.ravel()
        row_offsets = np.arange(0, z.size, z.shape[1])
        for node, depth in self._depths.items():
            for _ in range(depth):
                feature_z = take_unchecked(
                    flat_z, row_offsets + take_unchecked(self._features, node)
                )
                node = take_unchecked(self._children, node) + (
                    feature_z > take_unchecked(self._thresholds, node)
                )
            total += take_unchecked(self._values, node)
        return total


class LeafBoxes:
    """Each leaf as an axis-aligned box, with one interval per feature that its path splits on.

    Shapley values depend on a row only through its *pattern* at the leaf: a bitmask of the
    intervals that the row falls in.
    """

    def __init__(self, leaves: Iterable[Leaf], features: Sequence[str]):
        self.values: list[float] = []
        self.boxes: list[dict[int, tuple[float, float]]] = []
        for leaf in leaves:
            box = {}
            for name, threshold, above in leaf.tests:
                low, high = box.get(features.index(name), (-math.inf, math.inf))
                bounds = (
                    (max(low, threshold), high)
                    if above
                    else (low, min(high, threshold))
                )
                box[features.index(name)] = bounds
            self.values.append(leaf.value)
            self.boxes.append(box)

    def patterns(self, z: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each leaf, yield the distinct patterns and each row's index into them."""
        columns = np.ascontiguousarray(z.T)
        for box in self.boxes:
            patterns = np.zeros(len(z), dtype=np.min_scalar_type(2 ** len(box) - 1))
            for bit, (feature, (low, high)) in enumerate(box.items()):
                in_interval = columns[feature] <= high
                if low > -math.inf:
                    in_interval &= columns[feature] > low
                patterns += in_interval * patterns.dtype.type(2**bit)
            encoded = pa.array(patterns).dictionary_encode()
            yield encoded.dictionary.to_numpy().astype(
                np.int64
            ), encoded.indices.to_numpy()


class ShapleyTables:
    """Lookup tables of Shapley values per leaf and observed pattern, against a background dataset.

    The background is passed as the parallel arrays ``leaf_id``, ``pattern`` and ``counts`` (the
    number of rows), sorted by leaf and pattern.
    """

    def __init__(
        self,
        boxes: LeafBoxes,
        leaf_id: np.ndarray,
        pattern: np.ndarray,
        counts: np.ndarray,
    ):
        self._boxes = boxes
        self._tables = []
        self.base_value = 0.0
        offsets = np.searchsorted(leaf_id, np.arange(len(boxes.boxes) + 1))
        for value, box, start, end in zip(
            boxes.values, boxes.boxes, offsets, offsets[1:]
        ):
            patterns = pattern[start:end]
            freqs = counts[start:end] / max(1, counts[start:end].sum())
            self._tables.append(
                (patterns, value * _shapley_values(patterns, freqs, len(box)))
            )
            self.base_value += value * float(freqs[patterns == 2 ** len(box) - 1].sum())

    def attributions(self, z: np.ndarray) -> np.ndarray:
        """Return each row's Shapley values. The rows must belong to the background dataset."""
        total = np.zeros(z.shape[::-1])
        leaves = zip(self._boxes.boxes, self._tables, self._boxes.patterns(z))
        for box, (table_patterns, table), (batch_patterns, pattern_indices) in leaves:
            pattern_indices = pattern_indices.astype(np.intp)
            for feature, values in zip(
                box, table[table_patterns.searchsorted(batch_patterns)].T
            ):
                total[feature] += values.take(pattern_indices)
        return total.T


def _shapley_values(
    patterns: np.ndarray, freqs: np.ndarray, num_features: int
) -> np.ndarray:
    """Compute each pattern's Shapley values for a leaf of value 1 with ``num_features`` features.

    A hybrid of the explained row and a background row reaches the leaf if it takes from the
    explained row the ``a`` features that only it satisfies, and from the background row the ``b``
    features that only it satisfies. So one of the ``a`` contributes positively when it joins the
    coalition last among them and before all ``b``, and one of the ``b`` contributes negatively when
    it joins first among them and after all ``a`` (Lundberg et al., 2020).
    """
    unsatisfied = 1 - (patterns[:, None] >> np.arange(num_features) & 1)
    factorials = np.cumprod([1.0, *range(1, 2 * num_features + 1)])
    # If the leaf is reachable, each of the two rows satisfies every interval that the other fails.
    a = unsatisfied.sum(axis=1)
    values = np.zeros(unsatisfied.shape)
    step = max(1, PATTERN_PAIR_BATCH_SIZE // max(1, len(patterns)))
    for batch in (
        slice(start, start + step) for start in range(0, len(patterns), step)
    ):
        b = a[batch, None]
        reachable = patterns[batch, None] | patterns == 2**num_features - 1
        weights = reachable * freqs * factorials[a] * factorials[b] / factorials[a + b]
        negative_terms = weights.sum(axis=1, keepdims=True) / np.maximum(b, 1)
        values[batch] = (
            weights / np.maximum(a, 1) @ unsatisfied
            - negative_terms * unsatisfied[batch]
        )
    return values
