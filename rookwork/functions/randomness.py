"""Deterministic pseudorandom values derived from a seed and a row's key.

Unlike `rand()`, they are stable across input reordering, repartitioning and task retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from rookwork.functions.columns import ColumnOrName

DEFAULT_SEED = 7


def random_bits(key_cols: Sequence[ColumnOrName], seed: int, salt: str) -> Column:
    """Generate 64 pseudorandom bits per key. Different salts produce independent values."""
    return xxhash64(lit(f"{salt}:{seed}"), *key_cols)


def uniform(key_cols: Sequence[ColumnOrName], seed: int, salt: str) -> Column:
    """A uniform draw per key, strictly between 0 and 1."""
    return (shiftrightunsigned(random_bits(key_cols, seed, salt), 12) + 0.5) / 2.0**52
