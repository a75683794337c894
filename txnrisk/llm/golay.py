"""Fuzzy hashing with the binary Golay code (Berkovich and El-Qawasmeh, 2000).

This is a perfect code: every 23-bit word is within Hamming distance 3 of exactly one of its 4,096
codewords. Two words that differ in at most 2 bits are each within 1 bit of a common word, so both
are within distance 4 of that word's codeword. Each word has one or six codewords within that
radius, and their indices are its hash keys, so words at most 2 bits apart always share a key.
"""

from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12
CHECK_BITS = WORD_BITS - INDEX_BITS

# The generator polynomial: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b110001110101

DECODING_RADIUS = 4
MAX_CODEWORDS = 6


class GolayDecoder:
    def __init__(self):
        error_bits = (
            bits
            for n in range(DECODING_RADIUS + 1)
            for bits in combinations(range(WORD_BITS), n)
        )
        errors = np.array([sum(1 << bit for bit in bits) for bits in error_bits])
        errors = errors[np.argsort(_compute_syndromes(errors), kind="stable")]
        syndromes = _compute_syndromes(errors)
        column_indices = np.arange(len(errors)) - np.searchsorted(syndromes, syndromes)
        self._errors = np.full((2**CHECK_BITS, MAX_CODEWORDS), -1)
        self._errors[syndromes, column_indices] = errors

    def nearby_codewords(self, words: np.ndarray) -> np.ndarray:
        """Return one row per word of codeword indices within the decoding radius, padded with -1."""
        errors = self._errors[_compute_syndromes(words)]
        return np.where(errors < 0, -1, (words[:, None] ^ errors) >> CHECK_BITS)


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is 0 for codewords."""
    for bit in reversed(range(CHECK_BITS, WORD_BITS)):
        words = words ^ (words >> bit & 1) * (GENERATOR_POLYNOMIAL << bit - CHECK_BITS)
    return words
