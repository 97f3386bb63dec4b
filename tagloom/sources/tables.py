"""Reading catalog tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagloom import schemas
from tagloom.session import path_exists, same_path


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Location of catalog table ``name`` below ``root``.

    A table is either one Parquet file ``{name}.parquet`` or a folder of
    Parquet files ``{name}/`` (what the jobs write).
    """
    single = f"{root.rstrip('/')}/{name}.parquet"
    if not path_exists(spark, single):
        return f"{root.rstrip('/')}/{name}"
    return single


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan a catalog table with its declared schema; nothing is inferred.

    Filters and column selections applied later reach the Parquet scan.
    """
    reader = spark.read
    schema = schemas.TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(spark, root, name))


def read_with_appended(spark: SparkSession, root: str, out: str, name: str) -> DataFrame:
    """Catalog table ``name`` below ``root`` with the rows that jobs appended below ``out``.

    The two folders may be the same; then each row is read once.
    """
    stored = read_table(spark, root, name)
    appended = f"{out.rstrip('/')}/{name}"
    if not path_exists(spark, appended) or same_path(spark, appended, table_path(spark, root, name)):
        return stored
    return stored.unionByName(spark.read.schema(stored.schema).parquet(appended))
