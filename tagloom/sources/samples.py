"""Reading one split of a written sample table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.operators.images import with_pixels
from tagloom.operators.training import rows_at_positions


def read_samples(
    spark: SparkSession,
    path: str,
    split: str,
    positions: Iterable[int] | DataFrame | None = None,
) -> DataFrame:
    """Usable rows of one split of a sample table written by the dataset jobs.

    ``path`` is a table partitioned by ``split`` (``samples``) or by ``ok``
    and ``split`` (``screened``); the split and the verdict are partition
    folders, so only that split's usable files are read. With ``positions``
    (0-based, counted in id order within the split) only those rows are
    returned, with a ``position`` column; a position past the end gives
    nothing.
    """
    table = spark.read.parquet(path).where(F.col("split") == F.lit(split))
    if "ok" in table.columns:
        # Partition values are inferred as text; "true" casts to a boolean.
        table = table.where(F.col("ok").cast("boolean")).drop("ok", "reason")
    if positions is not None:
        table = rows_at_positions(table, split=split, positions=positions)
    return with_pixels(table) if "differences" in table.columns else table
