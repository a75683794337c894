"""Canonical, length-limited Huffman coding for token ids, applied one segment at a time."""

import numpy as np

from txnrisk.llm.arrays import lengths_to_offsets, run_offsets

# Maximum code length. A code must fit in the 32-bit window that starts at its first byte.
MAX_CODE_BITS = 24


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits``, with 0 for ids that never occur.

    Uses package-merge (Larmore and Hirschberg, 1990). Each level merges the ids with packages
    (pairs) from the previous level, sorted by weight. An id's code length is the number of levels
    at which it is selected.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 2**max_bits:
        raise ValueError(
            f"Cannot give {len(used_ids)} ids codes of at most {max_bits} bits"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    levels, weights = [], np.zeros(0, np.int64)
    for _ in range(max_bits):
        weights = np.concatenate([counts[used_ids], weights[:-1:2] + weights[1::2]])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(used_ids))
        weights = weights[order]

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(levels):
        n_leaves = int(is_leaf[:n_selected].sum())
        lengths[used_ids[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code built from code lengths, assigned in order of length, then id."""

    def __init__(self, lengths: np.ndarray):
        self._lengths = lengths
        self._width = max(1, int(lengths.max(initial=0)))
        used_ids = np.flatnonzero(lengths)
        used_ids = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        # The decoding table has an entry for every pattern of ``_width`` bits. Each code fills all
        # entries that have it as a prefix.
        entry_counts = 1 << (self._width - lengths[used_ids].astype(np.int64))
        self._id_at = np.repeat(used_ids, entry_counts).astype(np.uint32)
        self._length_at = lengths[self._id_at]
        self._left_aligned = np.zeros(len(lengths), np.uint64)
        first_entries = lengths_to_offsets(entry_counts)[:-1].astype(np.uint64)
        self._left_aligned[used_ids] = first_entries << np.uint64(64 - self._width)

    def encode(self, ids: np.ndarray, block_size: int) -> tuple[bytes, np.ndarray]:
        """Encode ``ids`` and return the MSB-first bitstream and the bit offset of each block."""
        bit_offsets = lengths_to_offsets(self._lengths.take(ids))
        bit_offsets, total_bits = bit_offsets[:-1], int(bit_offsets[-1])
        # Place each code in a 64-bit window aligned to a 32-bit word, as it may span two words.
        shifted_codes = self._left_aligned.take(ids) >> (bit_offsets & 31).view(
            np.uint64
        )
        words = np.bitwise_or.reduceat(
            shifted_codes, run_offsets(bit_offsets >> 5)[:-1]
        )
        stream = np.append(words >> np.uint64(32), np.uint64(0))
        stream[1:] |= words & np.uint64(0xFFFFFFFF)
        return (
            stream.astype(">u4").tobytes()[: -(-total_bits // 8)],
            bit_offsets[::block_size].copy(),
        )

    def decode(
        self, stream: bytes, checkpoints: np.ndarray, block_size: int, count: int
    ):
        """Decode the first ``count`` ids from the blocks at the bit offsets in ``checkpoints``.

        Blocks are independent, so decoding is vectorized across them, with one table lookup per id.
        """
        steps = min(block_size, count)
        padded = stream + bytes(4 + steps * MAX_CODE_BITS // 8)
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=1).astype(
            np.uint32
        )
        bit_offsets = checkpoints.astype(np.int64)
        ids = np.empty((steps, len(bit_offsets)), np.uint32)
        for step in range(steps):
            pattern = windows.take(bit_offsets >> 3) >> (
                32 - self._width - (bit_offsets & 7)
            )
            pattern &= 2**self._width - 1
            ids[step] = self._id_at.take(pattern)
            bit_offsets += self._length_at.take(pattern)
        return ids.T.ravel()[:count]
