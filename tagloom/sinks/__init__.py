"""Writing tables: snapshots, appends and side files."""

from __future__ import annotations

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tagloom.session import path_exists


def materialize(df: DataFrame, path: str, partitions: int | None = None) -> DataFrame:
    """Writes ``df`` as Parquet at ``path`` and returns the written table.

    Later stages read the files instead of recomputing the lineage, so a
    lost executor costs a re-read only.
    """
    out = df.repartition(partitions) if partitions else df
    out.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def finished(spark: SparkSession, path: str) -> bool:
    """Whether the table at ``path`` was written to its end."""
    return path_exists(spark, f"{path}/_SUCCESS")


def once(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table at ``path``, built and written unless an earlier run has finished it."""
    return spark.read.parquet(path) if finished(spark, path) else materialize(build(), path)


_turns: dict[str, Lock] = {}


def append(df: DataFrame, path: str) -> None:
    """Adds the rows of ``df`` as new files of the table at ``path``.

    Threads that append to the same table take turns: a write that ends removes
    the table's folder of unfinished files.
    """
    with _turns.setdefault(path, Lock()):
        df.write.mode("append").parquet(path)


def write_manifest(manifest: DataFrame, path: str, partitions: int = 32) -> DataFrame:
    """Writes the manifest range-partitioned by ``id`` into about ``partitions`` files.

    Range partitioning keeps each file a contiguous id range, so later
    lookups by id prune files by their min/max statistics.
    """
    manifest.repartitionByRange(partitions, "id").write.mode("overwrite").parquet(path)
    return manifest.sparkSession.read.schema(manifest.schema).parquet(path)


def write_vocabulary(vocab: DataFrame, path: str) -> DataFrame:
    """Writes the vocabulary as Parquet (``{path}/table``) and JSON lines (``{path}/json``).

    Each JSON line is ``{"idx": ..., "tag": ..., "count": ...}`` in index
    order, so it maps tags to indices and indices to tags. The lines are
    written by range, never gathered into one document or one task.
    Returns the written table.
    """
    table = materialize(vocab.select("tag", "idx", "count"), f"{path}/table")
    table.select("idx", "tag", "count").orderBy("idx").write.mode("overwrite").json(f"{path}/json")
    return table


def write_statistics(stats: DataFrame, path: str) -> DataFrame:
    """Writes the one-row dataset statistics as one JSON file and returns it read back.

    The input is a global aggregate (one row), so one output file is bounded.
    """
    stats.coalesce(1).write.mode("overwrite").json(path)
    return stats.sparkSession.read.schema(stats.schema).json(path)
