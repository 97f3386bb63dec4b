"""Joins of a large table to one that is usually small.

Spark's planner decides on a broadcast from size estimates, and the estimate
of a table produced by a Python task is that of its input, which says little
about its own size. Here the small side is measured (its plan statistics;
exact file sizes once it has been written) and broadcast only when it fits
the session's broadcast limit; otherwise both sides are shuffled and merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Used when the session sets no broadcast limit of its own.
DEFAULT_BROADCAST_BYTES = 10 << 20


def estimated_bytes(df: DataFrame) -> int:
    """Spark's size estimate of ``df`` in bytes (file sizes for a stored table)."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size if isinstance(size, int) else size.toString())


def broadcast_limit(df: DataFrame) -> int:
    value = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", None)
    if not value:
        return DEFAULT_BROADCAST_BYTES
    value = value.strip().lower()
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}
    for suffix in sorted(units, key=len, reverse=True):
        if value.endswith(suffix) and value[: -len(suffix)].strip().lstrip("-").isdigit():
            return int(value[: -len(suffix)]) * units[suffix]
    return int(value)


def fits_broadcast(small: DataFrame) -> bool:
    """Whether ``small`` is measured within the session's broadcast limit."""
    return 0 < estimated_bytes(small) <= broadcast_limit(small)


def join_small(large: DataFrame, small: DataFrame, on, how: str = "inner") -> DataFrame:
    """Joins ``large`` to ``small``, broadcasting ``small`` only when measured small enough.

    ``how`` is seen from ``large`` (``inner``, ``left``, ``left_semi`` or
    ``left_anti``), so ``small`` is always the side that may be broadcast.
    """
    if fits_broadcast(small):
        return large.join(F.broadcast(small), on, how)
    return large.hint("shuffle_merge").join(small, on, how)

