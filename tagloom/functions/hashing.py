"""The seeded hash behind every random choice.

``seeded_hash(purpose, id)`` is the first 15 hex digits (60 bits) of
``md5('{seed}:{purpose}:{id}')`` read as a non-negative long. It depends only
on the seed, the purpose and the id, so samples, splits and shuffles come out
the same whatever the row order, partitioning or number of executors, and a
re-run task draws exactly what the first attempt drew.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 60
HASH_RANGE = 1 << HASH_BITS


def seeded_hash(purpose: str, id_col: Column, seed: int) -> Column:
    """60-bit hash of ``(seed, purpose, id)`` as a long in ``[0, 2**60)``."""
    key = F.concat_ws(":", F.lit(str(seed)), F.lit(purpose), id_col.cast("string"))
    return F.conv(F.substring(F.md5(key), 1, 15), 16, 10).cast("long")


def seeded_uniform(purpose: str, id_col: Column, seed: int) -> Column:
    """The seeded hash scaled to a double in ``[0, 1)``."""
    return seeded_hash(purpose, id_col, seed) / F.lit(float(HASH_RANGE))


def hash_below(purpose: str, id_col: Column, seed: int, fraction: float) -> Column:
    """True for about ``fraction`` of ids, chosen by the seeded hash."""
    return seeded_hash(purpose, id_col, seed) < F.lit(int(fraction * HASH_RANGE))
