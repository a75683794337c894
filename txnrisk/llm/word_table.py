"""A compact hash table for short words, with vectorized batch lookups."""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from txnrisk.llm.arrays import combine_hashes, get_string_buffers

KEY_BYTES = 24


class WordTable:
    """An open-addressing hash table that maps up to ``capacity`` words to non-negative integers.

    Each key is the zero-padded word followed by its length, so distinct words never share a key.
    Words that are too long for a key are not stored.
    """

    def __init__(self, capacity: int):
        self._keys = np.zeros((2 << capacity.bit_length(), KEY_BYTES // 8), np.uint64)
        self._values = np.full(len(self._keys), -1, np.int32)

    def add(self, words: pa.Array, values: np.ndarray) -> None:
        """Insert words with their values. The words must be distinct and not yet in the table."""
        pending, keys, slots = self._locate(words)
        while len(pending):
            _, to_insert = np.unique(slots, return_index=True)
            to_insert = to_insert[self._values[slots[to_insert]] < 0]
            self._keys[slots[to_insert]] = keys[to_insert]
            self._values[slots[to_insert]] = values[pending[to_insert]]
            pending, keys, slots = (
                np.delete(array, to_insert, 0) for array in (pending, keys, slots)
            )
            slots = (slots + 1) % len(self._keys)

    def look_up(self, words: pa.Array) -> np.ndarray:
        """Return the value for each word, or -1 if the word is not in the table."""
        results = np.full(len(words), -1, np.int64)
        pending, keys, slots = self._locate(words)
        while len(pending):
            values = self._values.take(slots)
            is_mismatch = (
                np.bitwise_or.reduce(list((self._keys.take(slots, axis=0) ^ keys).T))
                != 0
            )
            results[pending] = np.where(is_mismatch, -1, values)
            collisions = np.flatnonzero(is_mismatch & (values >= 0))
            pending = pending[collisions]
            keys = keys[collisions]
            slots = (slots[collisions] + 1) % len(self._keys)
        return results

    def _locate(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices, keys and initial probe slots of the words that fit in a key."""
        data, offsets = get_string_buffers(words)
        indices = np.flatnonzero(fits_key(words))
        lengths = np.diff(offsets)[indices].astype(np.uint8)
        keys = sliding_window_view(np.pad(data, (0, KEY_BYTES)), KEY_BYTES)[
            offsets[indices]
        ]
        keys *= np.tri(KEY_BYTES, k=-1, dtype=np.uint8).take(lengths, axis=0)
        keys[:, -1] = lengths
        keys = keys.view(np.uint64)
        hashes = np.zeros(len(keys), np.uint64)
        for part in (*keys.T, np.uint64(0)):
            hashes = combine_hashes(hashes, part)
        return indices, keys, hashes.view(np.int64) & len(self._keys) - 1


def fits_key(words: pa.Array) -> np.ndarray:
    return np.diff(get_string_buffers(words)[1]) < KEY_BYTES
