"""Download jobs over a catalog folder: work lists, ledger updates, audits.

Each ``*_SQL`` constant states the job's result in DuckDB SQL over the
catalog tables registered as views; the tests compare the two.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tagloom import config
from tagloom.operators import downloads
from tagloom.session import work_dir
from tagloom.sinks import append, materialize
from tagloom.sources.tables import read_table, read_with_appended


def _work(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    ledger = read_with_appended(spark, root, out or root, "download_ledger")
    return downloads.pending_downloads(read_table(spark, root, "posts"), ledger)


def plan_image_downloads(spark: SparkSession, root: str) -> DataFrame:
    """Posts with no ledger row yet, flagged when their extension may be fetched."""
    return _work(spark, root)


def retry_timed_out_downloads(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows whose download ran out of retries."""
    return downloads.retry_candidates(read_table(spark, root, "download_ledger"))


def refused_download_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ledger rows for pending posts with a refused extension, appended to the ledger.

    Posts with a row in the ledger below ``root`` or ``out`` are left out.
    The rows are staged first, so the returned table does not change once
    the ledger it was computed from has grown.
    """
    out = out or work_dir(spark, "ledger")
    rows = materialize(
        downloads.refused_rows(_work(spark, root, out)), f"{out}/_staging/refused-{uuid.uuid4().hex}"
    )
    append(rows, f"{out}/download_ledger")
    return rows


def apply_download_retries(
    spark: SparkSession, root: str, results: DataFrame, out: str | None = None
) -> DataFrame:
    """Writes a new ledger snapshot with timed-out rows replaced by ``results``.

    The snapshot goes to a new folder below ``out``; the ledger being read is
    never overwritten. Returns the new ledger.
    """
    out = out or work_dir(spark, "ledger")
    ledger = read_table(spark, root, "download_ledger")
    snapshot = f"{out}/download_ledger_snapshots/{uuid.uuid4().hex}"
    return materialize(downloads.apply_retries(ledger, results), snapshot)


def page_download_work(
    spark: SparkSession, root: str, page: int = 0, size: int = config.DOWNLOAD_PAGE_SIZE
) -> DataFrame:
    """One fixed page of the pending download list in id order."""
    return downloads.page_of_work(_work(spark, root), page, size)


def audit_image_files(spark: SparkSession, root: str) -> DataFrame:
    """Every disagreement between the ledger and the stored image files."""
    files = read_table(spark, root, "image_files").select("path", "length")
    return downloads.audit_files(read_table(spark, root, "download_ledger"), files)


def dataset_counts(spark: SparkSession, root: str) -> DataFrame:
    """Sizes of the catalog, the ledger and the download queues."""
    return downloads.dataset_counts(
        read_table(spark, root, "posts"), read_table(spark, root, "download_ledger")
    )


def chunk_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Downloaded posts per decode chunk (id modulo 256)."""
    return downloads.chunk_histogram(read_table(spark, root, "download_ledger"))


def file_extension_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Distinct file extensions of the catalog with their post counts."""
    return downloads.value_counts(read_table(spark, root, "posts"), "file_extension", "posts")


_ALLOWED_SQL = ", ".join(f"'{e}'" for e in config.ALLOWED_EXTENSIONS)

PLAN_IMAGE_DOWNLOADS_SQL = f"""
SELECT id, file_url, file_extension, coalesce(file_extension IN ({_ALLOWED_SQL}), false) AS allowed
FROM posts WHERE id NOT IN (SELECT id FROM download_ledger)
"""

RETRY_TIMED_OUT_DOWNLOADS_SQL = """
SELECT id, file_url, extension FROM download_ledger WHERE timeout
"""

REFUSED_DOWNLOAD_ROWS_SQL = f"""
SELECT id, file_url, false AS downloaded, file_extension AS extension,
       NULL::INTEGER AS status_code, false AS timeout, NULL::BIGINT AS size_bytes
FROM posts WHERE id NOT IN (SELECT id FROM download_ledger)
  AND NOT coalesce(file_extension IN ({_ALLOWED_SQL}), false)
"""

PAGE_DOWNLOAD_WORK_SQL = f"""
SELECT position, id, file_url, allowed FROM (
  SELECT row_number() OVER (ORDER BY id) - 1 AS position, id, file_url,
         coalesce(file_extension IN ({_ALLOWED_SQL}), false) AS allowed
  FROM posts WHERE id NOT IN (SELECT id FROM download_ledger)
) WHERE position < {config.DOWNLOAD_PAGE_SIZE}
"""

AUDIT_IMAGE_FILES_SQL = """
WITH expected AS (
  SELECT 'images/' || id::VARCHAR || '.' || extension AS path, id, size_bytes
  FROM download_ledger WHERE downloaded
)
SELECT coalesce(e.path, f.path) AS path,
       coalesce(e.id, TRY_CAST(regexp_extract(f.path, '([^/.]*)\\.[^/]*$', 1) AS BIGINT)) AS id,
       CASE WHEN f.path IS NULL THEN 'missing_file'
            WHEN e.path IS NULL THEN 'orphan_file'
            WHEN f.length = 0 THEN 'empty_file'
            ELSE 'size_mismatch' END AS issue,
       e.size_bytes AS expected_bytes, f.length AS actual_bytes
FROM expected e FULL JOIN image_files f ON e.path = f.path
WHERE f.path IS NULL OR e.path IS NULL OR f.length = 0
   OR f.length IS DISTINCT FROM e.size_bytes
"""

DATASET_COUNTS_SQL = """
SELECT (SELECT count(*) FROM posts) AS posts,
       (SELECT count(*) FROM download_ledger) AS ledger_rows,
       (SELECT count(*) FROM posts WHERE id NOT IN (SELECT id FROM download_ledger)) AS pending,
       (SELECT count(*) FROM download_ledger WHERE timeout) AS retry_queue,
       (SELECT count(*) FROM download_ledger WHERE downloaded) AS downloaded,
       (SELECT count(*) FROM download_ledger
         WHERE NOT downloaded AND status_code IS NULL AND NOT timeout) AS refused,
       (SELECT count(*) FROM download_ledger WHERE status_code IS NOT NULL) AS http_errors
"""

CHUNK_HISTOGRAM_SQL = """
SELECT (id % 256 + 256) % 256 AS chunk, count(*) AS posts
FROM download_ledger WHERE downloaded GROUP BY ALL
"""

FILE_EXTENSION_DIMENSION_SQL = """
SELECT file_extension, count(*) AS posts FROM posts GROUP BY file_extension
"""
