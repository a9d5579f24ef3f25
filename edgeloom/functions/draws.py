"""Spark SQL expressions for seeded, deterministic random values.

Each value is a hash of the seed, a salt and the row's key columns. Unlike ``rand``, it does not
depend on partitioning or row order, so a retried task produces exactly the same values.
"""

from __future__ import annotations

DEFAULT_SEED = 42

_DOUBLE_BITS = 53


def random_long(seed: int, salt: str, *columns: str) -> str:
    """Return SQL for a uniform 64-bit integer. Different salts give independent values."""
    return f"xxhash64({int(seed)}L, '{salt}', {', '.join(columns)})"


def random_fraction(seed: int, salt: str, *columns: str) -> str:
    """Return SQL for a uniform double in [0, 1)."""
    bits = (
        f"shiftrightunsigned({random_long(seed, salt, *columns)}, {64 - _DOUBLE_BITS})"
    )
    return f"({bits} / {2**_DOUBLE_BITS}D)"
