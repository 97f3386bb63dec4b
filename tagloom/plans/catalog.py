"""Catalog jobs: tag-type dimension, feed planning and the run settings.

Each ``*_SQL`` constant states the job's result in DuckDB SQL over the
catalog tables registered as views; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagloom import config, schemas
from tagloom.operators import downloads, planning
from tagloom.session import work_dir
from tagloom.sources.tables import read_table


def tag_type_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-NULL tag types of the catalog with their tag counts."""
    return downloads.value_counts(
        read_table(spark, root, "tag_catalog"), "type", "tags", drop_null=True
    )


def _pending(spark: SparkSession, root: str) -> DataFrame:
    return planning.pending_tags(
        read_table(spark, root, "tag_catalog"), read_table(spark, root, "completed_tags")
    )


def pending_feed_tags(spark: SparkSession, root: str) -> DataFrame:
    """Catalog tags whose feed pages still have to be crawled."""
    return _pending(spark, root)


def plan_feed_pages(spark: SparkSession, root: str, base: str = config.BASE_URL) -> DataFrame:
    """Feed page requests for every pending tag."""
    return planning.plan_pages(_pending(spark, root), base=base)


def batch_feed_requests(spark: SparkSession, root: str) -> DataFrame:
    """Pending tags packed whole, in name order, into commit batches."""
    return planning.batch_requests(planning.page_counts(_pending(spark, root)))


def write_run_info(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    year_cutoff: int = config.YEAR_CUTOFF,
    tag_splitter: str = config.TAG_SPLITTER,
) -> DataFrame:
    """Validates and overwrites the single run-settings row.

    Fails, writing nothing, when the stored table holds more than one row.
    Returns the written row.
    """
    stored = read_table(spark, root, "run_info").limit(2).count()
    if stored > 1:
        raise ValueError("run_info holds more than one row; nothing written")
    out = out or work_dir(spark, "run_info")
    row = spark.createDataFrame([(1, int(year_cutoff), str(tag_splitter))], schemas.RUN_INFO)
    row.coalesce(1).write.mode("overwrite").parquet(f"{out}/run_info")
    return spark.read.schema(schemas.RUN_INFO).parquet(f"{out}/run_info")


TAG_TYPE_DIMENSION_SQL = """
SELECT type, count(*) AS tags FROM tag_catalog WHERE type IS NOT NULL GROUP BY type
"""

PENDING_FEED_TAGS_SQL = """
SELECT name, count FROM tag_catalog
WHERE count > 0 AND name NOT IN (SELECT tag_name FROM completed_tags)
"""

_PAGES_SQL = f"""
WITH pending AS ({PENDING_FEED_TAGS_SQL}),
counted AS (
  SELECT name AS tag, least(ceil(count / {config.PAGE_SIZE}), {config.MAX_PAGES})::INTEGER AS pages
  FROM pending
)
"""

PLAN_FEED_PAGES_SQL = (
    _PAGES_SQL
    + f"""
SELECT tag, page::INTEGER AS page,
       '{config.BASE_URL}/index.php?page=dapi&s=post&q=index&tags='
       || replace(replace(replace(url_encode(tag), '%20', '+'), '%2A', '*'), '~', '%7E')
       || '&pid=' || page::VARCHAR || '&limit=100' AS url
FROM (SELECT tag, unnest(range(pages)) AS page FROM counted)
"""
)

BATCH_FEED_REQUESTS_SQL = (
    _PAGES_SQL
    + f"""
SELECT tag, pages,
       floor(coalesce(sum(pages) OVER (ORDER BY tag ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
             / {config.PAGES_PER_BATCH})::BIGINT AS batch
FROM counted
"""
)

WRITE_RUN_INFO_SQL = f"""
SELECT 1::BIGINT AS id, {config.YEAR_CUTOFF}::BIGINT AS year_cutoff, '{config.TAG_SPLITTER}' AS tag_splitter
FROM (SELECT count(*) AS n FROM run_info) WHERE n <= 1
"""
