"""Continuous feed ingest with Structured Streaming.

Feed responses land as Parquet files in a folder while the crawl runs. This
job picks up each new file once, and for every micro-batch runs the same
steps as the batch ingest: pick each URL's latest good fetch, parse, type,
keep posts before the cutoff year, keep one arrival per id, insert only ids
the catalog lacks, quarantine rejects and log completed tags.

Exactly once, even when executors or the driver are lost: the stream's
checkpoint records which files each micro-batch covered, and every table the
batch writes goes to a ``batch=<id>`` folder in overwrite mode. A replayed
batch rewrites its own folders and, when it looks for known posts, reads only
folders of earlier batches, so it sees the catalog exactly as its first
attempt did.

Completion spans batches: the status of every page seen so far is kept as a
table, and a tag is logged once all its stored pages are well-formed at
their latest good fetch. Files are expected to hold whole tags, as the fetch
job's commit batches do; a page that arrives after its tag was logged does
not remove the tag from the log.

Written below ``out``: ``posts``, ``feed_rejects``, ``page_status`` and
``completed_tags`` (each partitioned by ``batch``), ``file_extensions`` (the
list of extensions with post counts as of each batch), plus the stream's
checkpoint in ``_checkpoint`` unless another folder is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tagloom import schemas
from tagloom.operators import downloads, feed
from tagloom.sources.run_info import read_run_info
from tagloom.sources.tables import read_table

_BATCH = T.StructField("batch", T.LongType())


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, _BATCH])


def _earlier(spark: SparkSession, path: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """Rows written by batches before ``batch_id`` (none before the first write)."""
    try:
        table = spark.read.schema(_with_batch(schema)).parquet(path)
    except Exception as error:
        if "PATH_NOT_FOUND" not in str(error) and "does not exist" not in str(error):
            raise
        return spark.createDataFrame([], schema)
    return table.where(F.col("batch") < F.lit(batch_id)).select(*schema.fieldNames())


def _write(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


_STATUS = T.StructType(
    [
        T.StructField("tag", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("wellformed", T.BooleanType()),
    ]
)


def ingest_micro_batch(
    pages: DataFrame, batch_id: int, root: str, out: str, year_cutoff: int, splitter: str
) -> None:
    """Ingests one micro-batch of stored feed responses into the catalog below ``out``."""
    spark = pages.sparkSession
    parsed_path = f"{out}/_staging/parsed/batch={batch_id}"
    feed.parse_pages(feed.latest_good_fetch(pages)).write.mode("overwrite").parquet(parsed_path)
    parsed = spark.read.parquet(parsed_path)

    typed = feed.normalize_posts(feed.raw_posts(parsed))
    arrivals = feed.first_arrivals(feed.before_cutoff(typed, year_cutoff))
    known = read_table(spark, root, "posts").select("id").unionByName(
        _earlier(spark, f"{out}/posts", schemas.POSTS, batch_id).select("id")
    )
    _write(feed.new_catalog_rows(arrivals, known, splitter), f"{out}/posts", batch_id)
    _write(feed.rejects(pages, parsed), f"{out}/feed_rejects", batch_id)

    # The file-extension list over the catalog as of this batch: a snapshot per
    # batch, so a replay rewrites the same rows.
    catalog = read_table(spark, root, "posts").select("file_extension").unionByName(
        spark.read.schema(_with_batch(schemas.POSTS))
        .parquet(f"{out}/posts")
        .where(F.col("batch") <= F.lit(batch_id))
        .select("file_extension")
    )
    _write(downloads.value_counts(catalog, "file_extension", "posts"), f"{out}/file_extensions", batch_id)

    # Completion is judged over every page seen so far, after the posts are stored.
    _write(feed.page_status(pages), f"{out}/page_status", batch_id)
    status = spark.read.schema(_with_batch(_STATUS)).parquet(f"{out}/page_status").where(
        F.col("batch") <= F.lit(batch_id)
    )
    logged = read_table(spark, root, "completed_tags").unionByName(
        _earlier(spark, f"{out}/completed_tags", schemas.COMPLETED_TAGS, batch_id)
    )
    _write(feed.completed_from_status(status, logged), f"{out}/completed_tags", batch_id)


def start_feed_ingest(
    spark: SparkSession,
    pages_folder: str,
    root: str,
    out: str,
    checkpoint: str | None = None,
    available_now: bool = False,
    max_files_per_batch: int | None = None,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Starts the continuous ingest of the feed responses stored in ``pages_folder``.

    ``root`` holds the catalog the ingest adds to (``posts``,
    ``completed_tags``, ``run_info``). With ``available_now`` the query
    processes every file present at start and then stops; otherwise it polls
    every ``processing_time``. Returns the running query.
    """
    info = read_run_info(spark, root)
    reader = spark.readStream.schema(schemas.FEED_PAGES)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    stream = reader.parquet(pages_folder)

    def each(batch: DataFrame, batch_id: int) -> None:
        ingest_micro_batch(batch, batch_id, root, out, info.year_cutoff, info.tag_splitter)

    writer = (
        stream.writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint or f"{out}/_checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def ingested_posts(spark: SparkSession, out: str) -> DataFrame:
    """Every post the stream has inserted, in the catalog's layout."""
    return spark.read.schema(_with_batch(schemas.POSTS)).parquet(f"{out}/posts").select(*schemas.POST_COLUMNS)


def file_extensions(spark: SparkSession, out: str) -> DataFrame:
    """The file-extension list as of the latest batch."""
    table = spark.read.parquet(f"{out}/file_extensions")
    latest = table.agg(F.max("batch")).first()[0]
    return table.where(F.col("batch") == F.lit(latest)).select("file_extension", "posts")


def logged_tags(spark: SparkSession, out: str) -> DataFrame:
    """Tags the stream has logged as completed."""
    return spark.read.schema(_with_batch(schemas.COMPLETED_TAGS)).parquet(f"{out}/completed_tags").select(
        "tag_name"
    )
