"""Reading the side files a dataset build leaves next to its tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

VOCABULARY_SCHEMA = "idx int, tag string, count long"
STATISTICS_SCHEMA = "train_count long, valid_count long, mean array<double>, std array<double>"


def read_vocabulary(spark: SparkSession, path: str) -> DataFrame:
    """``tag, idx, count`` from a vocabulary's JSON lines (see ``write_vocabulary``)."""
    return spark.read.schema(VOCABULARY_SCHEMA).json(f"{path}/json").select("tag", "idx", "count")


def read_statistics(spark: SparkSession, path: str) -> DataFrame:
    """The one-row dataset statistics: split counts, channel means and deviations."""
    return spark.read.schema(STATISTICS_SCHEMA).json(path)
