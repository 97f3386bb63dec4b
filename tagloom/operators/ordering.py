"""Global row positions and running totals without a single-partition window.

``row_number()`` or a running ``sum`` over an unpartitioned window sends every
row to one task. Here rows are range-partitioned on the order keys and sorted
within each partition; a row's position is its index inside its partition
plus the number of rows in all earlier partitions, and a running total is the
total inside its partition plus the totals of all earlier partitions. Only one
number per partition reaches the driver, so the work spreads over the whole
cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagloom.session import checkpoint_root

# ``monotonically_increasing_id`` keeps the partition index above bit 33 and
# the row index within the partition below it.
_ROW_BITS = 33
_ROW_MASK = (1 << _ROW_BITS) - 1


def _part() -> Column:
    """The partition index held in the upper bits of ``_mid``."""
    return F.shiftright(F.col("_mid"), _ROW_BITS)


def _ranged(df: DataFrame, order: Sequence[str | Column], partitions: int | None) -> DataFrame:
    """``df`` range-partitioned and sorted on ``order`` with a ``_mid`` row id.

    The result is checkpointed to the shared checkpoint folder, so
    recomputing a lost partition cannot renumber rows.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    checkpoint_root(spark)
    return ranged.checkpoint(eager=True)


def _partition_offsets(ranged: DataFrame, measure: Column) -> Column | None:
    """Per row, the sum of ``measure`` over all earlier partitions (None if empty)."""
    totals = dict(
        (int(r["_part"]), int(r["total"] or 0))
        for r in ranged.groupBy(_part().alias("_part")).agg(measure.alias("total")).collect()
    )
    offsets, running = [], 0
    for p in range(max(totals, default=-1) + 1):
        offsets.append(running)
        running += totals.get(p, 0)
    if not offsets:
        return None
    return F.element_at(
        F.array(*[F.lit(o).cast("long") for o in offsets]), (_part() + 1).cast("int")
    )


def with_global_position(
    df: DataFrame,
    order: Sequence[str | Column],
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Adds a 0-based ``name`` column numbering rows in ``order``.

    ``order`` must be a total order (end it with a unique key) for positions
    to be reproducible.
    """
    ranged = _ranged(df, order, partitions)
    start = _partition_offsets(ranged, F.count(F.lit(1)))
    if start is None:
        return ranged.drop("_mid").withColumn(name, F.lit(None).cast("long"))
    position = start + F.col("_mid").bitwiseAND(F.lit(_ROW_MASK))
    return ranged.withColumn(name, position).drop("_mid")


def with_running_total(
    df: DataFrame,
    order: Sequence[str | Column],
    value: str,
    name: str = "before",
    partitions: int | None = None,
) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over all rows strictly before each row.

    NULL values count as 0 and the first row gets 0. ``order`` must be a
    total order. Within a partition the total is a window over that
    partition only, so no task ever holds more than one range of rows.
    """
    ranged = _ranged(df, order, partitions)
    start = _partition_offsets(ranged, F.sum(F.coalesce(F.col(value), F.lit(0))).cast("long"))
    if start is None:
        return ranged.drop("_mid").withColumn(name, F.lit(None).cast("long"))
    inside = F.sum(F.coalesce(F.col(value), F.lit(0))).over(
        Window.partitionBy(_part()).orderBy("_mid").rowsBetween(Window.unboundedPreceding, -1)
    )
    total = (start + F.coalesce(inside, F.lit(0))).cast("long")
    return ranged.withColumn(name, total).drop("_mid")
