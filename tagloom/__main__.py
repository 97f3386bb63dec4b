"""Command line: run one job over a catalog folder, e.g. with ``spark-submit``.

    python -m tagloom build_sample_dataset --catalog s3://bucket/catalog --out s3://bucket/run1
    python -m tagloom tag_metrics --catalog /data/catalog --out /data/run1
    python -m tagloom stream_feed_ingest --catalog /data/catalog --landing /data/feed --out /data/run1

Jobs that leave their tables below ``--out`` write them there; for the other
jobs the result is written as Parquet to ``{out}/{job}``. Jobs that need
Python objects (a transport for fetching, a head's weights, retry results,
new run settings) are called from Python instead.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tagloom.plans import catalog, curation, downloads, evaluation, feed, images, listing, tagging
from tagloom.session import configure

# Jobs whose returned table is one they have already written below ``out``.
WRITES_OWN_RESULT = {
    "build_training_manifest",
    "build_sample_dataset",
    "crawl_tag_catalog",
    "evaluate_model",
    "fit_tag_head",
    "ingest_feed_posts",
    "refresh_downloaded_tags",
    "screen_images",
    "upsert_tag_catalog",
}

MODULES = (catalog, curation, downloads, evaluation, feed, images, listing, tagging)


def catalog_jobs() -> dict:
    """Every job that needs nothing but the session, the catalog and paths."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            if [p.name for p in params[:2]] != ["spark", "root"]:
                continue
            required = [p.name for p in params[2:] if p.default is inspect.Parameter.empty]
            if not required:
                jobs[name] = fn
    return jobs


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    from tagloom.streaming.feed_ingest import start_feed_ingest

    query = start_feed_ingest(
        spark, args.landing, args.catalog, args.out, available_now=args.once
    )
    query.awaitTermination()


def main(argv: list[str] | None = None) -> int:
    jobs = catalog_jobs()
    parser = argparse.ArgumentParser(prog="python -m tagloom", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted([*jobs, "stream_feed_ingest"]))
    parser.add_argument("--catalog", required=True, help="folder holding the catalog tables")
    parser.add_argument("--out", required=True, help="folder for the job's tables")
    parser.add_argument("--images-folder", help="folder of image files, for the image jobs that accept one")
    parser.add_argument("--landing", help="folder where feed responses land, for stream_feed_ingest")
    parser.add_argument("--once", action="store_true", help="stream_feed_ingest: process what is there and stop")
    args = parser.parse_args(argv)

    spark = configure(SparkSession.builder.appName(f"tagloom-{args.job}").getOrCreate())
    if args.job == "stream_feed_ingest":
        if not args.landing:
            parser.error("stream_feed_ingest needs --landing")
        _stream(spark, args)
        return 0
    fn = jobs[args.job]
    params = inspect.signature(fn).parameters
    kwargs = {}
    if "out" in params:
        kwargs["out"] = args.out
    if args.images_folder:
        if "images_folder" not in params:
            parser.error(f"{args.job} does not read an images folder")
        kwargs["images_folder"] = args.images_folder
    result = fn(spark, args.catalog, **kwargs)
    if args.job not in WRITES_OWN_RESULT:
        result.write.mode("overwrite").parquet(f"{args.out.rstrip('/')}/{args.job}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
