"""Download bookkeeping: work lists, ledger updates, audits and counts.

The ledger holds one download outcome per post id. Work lists are anti
joins against it, so a stopped run resumes where it stopped; updates write a
new ledger snapshot rather than editing the one being read.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom import config
from tagloom.functions.text import image_path, path_id
from tagloom.operators.ordering import with_global_position
from tagloom.schemas import LEDGER_COLUMNS


def pending_downloads(
    posts: DataFrame,
    ledger: DataFrame,
    allowed: Iterable[str] = config.ALLOWED_EXTENSIONS,
) -> DataFrame:
    """Posts with no ledger row yet, flagged when their extension may be fetched.

    The allow-list is case-sensitive: ``JPG`` and ``png?1612`` are refused.
    """
    pending = posts.select("id", "file_url", "file_extension").join(ledger.select("id"), "id", "left_anti")
    return pending.withColumn("allowed", may_fetch(allowed))


def may_fetch(allowed: Iterable[str] = config.ALLOWED_EXTENSIONS) -> Column:
    """Whether a post's ``file_extension`` is exactly one of the allowed ones."""
    return F.coalesce(F.col("file_extension").isin(list(allowed)), F.lit(False))


def retry_candidates(ledger: DataFrame) -> DataFrame:
    """Downloads that ran out of retries; HTTP errors are not retried."""
    return ledger.where(F.col("timeout")).select("id", "file_url", "extension")


def refused_rows(work: DataFrame) -> DataFrame:
    """Ledger rows for pending posts whose extension is refused; no request is made."""
    return work.where(~F.col("allowed")).select(
        "id",
        "file_url",
        F.lit(False).alias("downloaded"),
        F.col("file_extension").alias("extension"),
        F.lit(None).cast("int").alias("status_code"),
        F.lit(False).alias("timeout"),
        F.lit(None).cast("long").alias("size_bytes"),
    )


def apply_retries(ledger: DataFrame, results: DataFrame) -> DataFrame:
    """Replaces whole ledger rows by retry results with the same id.

    ``results`` carries ``id, downloaded, status_code, timeout, size_bytes``.
    NULLs in a result replace stored values; id, file_url and extension are
    kept. Results for ids missing from the ledger are dropped, so nothing is
    inserted.
    """
    outcome = ["downloaded", "status_code", "timeout", "size_bytes"]
    res = results.select("id", *[F.col(c).alias(f"_r_{c}") for c in outcome]).withColumn(
        "_hit", F.lit(True)
    )
    joined = ledger.join(res, "id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return joined.select(
        "id",
        "file_url",
        *[
            F.when(hit, F.col(f"_r_{c}")).otherwise(F.col(c)).alias(c)
            if c in outcome
            else F.col(c)
            for c in LEDGER_COLUMNS[2:]
        ],
    ).select(*LEDGER_COLUMNS)


def page_of_work(work: DataFrame, page: int = 0, size: int = config.DOWNLOAD_PAGE_SIZE) -> DataFrame:
    """Rows at positions ``page*size`` to ``page*size+size-1`` in id order."""
    positioned = with_global_position(work, ["id"])
    lo, hi = page * size, page * size + size
    return positioned.where((F.col("position") >= lo) & (F.col("position") < hi)).select(
        "position", "id", "file_url", "allowed"
    )


def audit_files(ledger: DataFrame, files: DataFrame, folder: str = "images") -> DataFrame:
    """Disagreements between successful downloads and stored files.

    ``missing_file``: a downloaded post without its file; ``empty_file``: its
    file has length 0; ``size_mismatch``: a non-empty file whose length
    differs from the recorded size; ``orphan_file``: a file no downloaded
    ledger row points to.
    """
    expected = ledger.where(F.col("downloaded")).select(
        image_path(F.col("id"), F.col("extension"), folder).alias("path"),
        F.col("id").alias("_lid"),
        F.col("size_bytes").alias("expected_bytes"),
        F.lit(True).alias("_ledger"),
    )
    stored = files.select("path", F.col("length").alias("actual_bytes"), F.lit(True).alias("_file"))
    both = expected.join(stored, "path", "full")
    in_ledger = F.col("_ledger").isNotNull()
    has_file = F.col("_file").isNotNull()
    issue = (
        F.when(in_ledger & ~has_file, F.lit("missing_file"))
        .when(in_ledger & (F.col("actual_bytes") == 0), F.lit("empty_file"))
        .when(in_ledger & ~F.col("actual_bytes").eqNullSafe(F.col("expected_bytes")), F.lit("size_mismatch"))
        .when(~in_ledger, F.lit("orphan_file"))
    )
    return (
        both.select(
            "path",
            F.coalesce(F.col("_lid"), path_id(F.col("path"))).alias("id"),
            issue.alias("issue"),
            "expected_bytes",
            "actual_bytes",
        )
        .where(F.col("issue").isNotNull())
    )


def dataset_counts(posts: DataFrame, ledger: DataFrame) -> DataFrame:
    """One row of catalog, ledger and queue sizes, from one join on id."""
    p = posts.select("id", F.lit(True).alias("_post"))
    led = ledger.select(
        "id", "downloaded", "status_code", "timeout", F.lit(True).alias("_led")
    )
    both = p.join(led, "id", "full")
    in_posts = F.col("_post").isNotNull()
    in_ledger = F.col("_led").isNotNull()
    return both.agg(
        F.count_if(in_posts).alias("posts"),
        F.count_if(in_ledger).alias("ledger_rows"),
        F.count_if(in_posts & ~in_ledger).alias("pending"),
        F.count_if(in_ledger & F.col("timeout")).alias("retry_queue"),
        F.count_if(in_ledger & F.col("downloaded")).alias("downloaded"),
        F.count_if(
            in_ledger
            & ~F.col("downloaded")
            & F.col("status_code").isNull()
            & ~F.col("timeout")
        ).alias("refused"),
        F.count_if(in_ledger & F.col("status_code").isNotNull()).alias("http_errors"),
    )


def chunk_histogram(ledger: DataFrame, chunks: int = config.CHUNKS) -> DataFrame:
    """Downloaded posts per decode chunk, ``chunk = id mod chunks``."""
    return (
        ledger.where(F.col("downloaded"))
        .groupBy(F.pmod(F.col("id"), F.lit(chunks)).cast("int").alias("chunk"))
        .agg(F.count(F.lit(1)).alias("posts"))
    )


def value_counts(df: DataFrame, column: str, count_name: str, drop_null: bool = False) -> DataFrame:
    """Distinct values of ``column`` with their row counts (a dimension table)."""
    src = df.where(F.col(column).isNotNull()) if drop_null else df
    return src.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
