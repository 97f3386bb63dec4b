"""The single run-settings row: year cutoff and tag splitter."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from tagloom import config
from tagloom.sources.tables import read_table


@dataclass(frozen=True)
class RunInfo:
    year_cutoff: int = config.YEAR_CUTOFF
    tag_splitter: str = config.TAG_SPLITTER


def read_run_info(spark: SparkSession, root: str) -> RunInfo:
    """Reads the run settings; more than one stored row is an error.

    The table holds one row by construction, so bringing it to the driver
    is bounded; the values become parameters of later expressions.
    """
    rows = read_table(spark, root, "run_info").limit(2).collect()
    if len(rows) > 1:
        raise ValueError("run_info holds more than one row")
    if not rows:
        return RunInfo()
    return RunInfo(int(rows[0]["year_cutoff"]), str(rows[0]["tag_splitter"]))
