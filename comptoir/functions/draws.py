"""Deterministic, hash-based random values.

``rand(seed)`` depends on how rows are partitioned. These functions hash a row key instead, so
results are stable across repartitioning, task retries and newly added rows. ``salt`` keeps
different uses of the same seed independent.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from comptoir.functions import ColumnOrName


def random_bits(key: ColumnOrName, seed: int, salt: str) -> Column:
    """Return a uniformly distributed 64-bit integer."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), key)


def random_fraction(key: ColumnOrName, seed: int, salt: str) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return F.shiftrightunsigned(random_bits(key, seed, salt), 11) / float(2**53)
