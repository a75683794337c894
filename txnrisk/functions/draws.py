"""Deterministic pseudorandom values derived from a seed and a row key.

Unlike ``rand()``, they are unaffected by row order, partitioning or task retries.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64

DEFAULT_SEED = 123


def random_long(key: Column | str, seed: int, salt: str) -> Column:
    """Return a random 64-bit integer. Integer keys never collide; ``salt`` separates streams."""
    return xxhash64(lit(f"{salt}/{seed}"), key)


def random_index(key: Column | str, size: int, seed: int, salt: str) -> Column:
    """Return a random integer in ``[0, size)``."""
    return pmod(random_long(key, seed, salt), lit(size))


def random_fraction(key: Column | str, seed: int, salt: str) -> Column:
    """Return a random double in ``[0, 1)`` with the full 53 bits of precision."""
    return shiftrightunsigned(random_long(key, seed, salt), 11) / float(2**53)
