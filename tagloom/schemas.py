"""Declared schemas of the catalog tables and of the tables the jobs write."""

from __future__ import annotations

from pyspark.sql import types as T

TAG_CATALOG = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("type", T.StringType()),
    ]
)

_POST_FIELDS = [
    ("id", T.LongType()),
    ("width", T.LongType()),
    ("height", T.LongType()),
    ("score", T.LongType()),
    ("file_url", T.StringType()),
    ("parent_id", T.LongType()),
    ("sample_url", T.StringType()),
    ("sample_width", T.LongType()),
    ("sample_height", T.LongType()),
    ("preview_url", T.StringType()),
    ("rating", T.StringType()),
    ("tags", T.StringType()),
    ("change", T.LongType()),
    ("md5", T.StringType()),
    ("creator_id", T.LongType()),
    ("has_children", T.BooleanType()),
    ("created_at", T.TimestampType()),
    ("status", T.StringType()),
    ("source", T.StringType()),
    ("has_notes", T.BooleanType()),
    ("has_comments", T.BooleanType()),
    ("preview_width", T.LongType()),
    ("preview_height", T.LongType()),
    ("file_extension", T.StringType()),
]

# Column order of the post catalog; ``tags`` is stored as splitter-joined text.
POST_COLUMNS = [name for name, _ in _POST_FIELDS]
POSTS = T.StructType([T.StructField(n, t) for n, t in _POST_FIELDS])

# Feed attributes converted to integers, and to booleans.
POST_LONG_COLUMNS = [n for n, t in _POST_FIELDS if isinstance(t, T.LongType)]
POST_BOOLEAN_COLUMNS = [n for n, t in _POST_FIELDS if isinstance(t, T.BooleanType)]

DOWNLOAD_LEDGER = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("file_url", T.StringType()),
        T.StructField("downloaded", T.BooleanType()),
        T.StructField("extension", T.StringType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("timeout", T.BooleanType()),
        T.StructField("size_bytes", T.LongType()),
    ]
)
LEDGER_COLUMNS = [f.name for f in DOWNLOAD_LEDGER.fields]

IMAGE_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

FEED_PAGES = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("tag", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("attempts", T.IntegerType()),
        T.StructField("error", T.StringType()),
    ]
)

LISTING_PAGES = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("prefix", T.StringType()),
        T.StructField("depth", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("attempts", T.IntegerType()),
    ]
)

COMPLETED_TAGS = T.StructType([T.StructField("tag_name", T.StringType())])

RUN_INFO = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("year_cutoff", T.LongType()),
        T.StructField("tag_splitter", T.StringType()),
    ]
)

MODEL_SCORES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("logits", T.ArrayType(T.FloatType())),
        T.StructField("label_idx", T.ArrayType(T.IntegerType())),
    ]
)

IMAGE_FEATURES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("split", T.StringType()),
        T.StructField("features", T.ArrayType(T.FloatType())),
        T.StructField("label_idx", T.ArrayType(T.IntegerType())),
    ]
)

LABELED_IMAGES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("split", T.StringType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
    ]
)

# Catalog tables by name, as stored below a catalog root.
TABLES = {
    "tag_catalog": TAG_CATALOG,
    "posts": POSTS,
    "download_ledger": DOWNLOAD_LEDGER,
    "image_files": IMAGE_FILES,
    "feed_pages": FEED_PAGES,
    "listing_pages": LISTING_PAGES,
    "completed_tags": COMPLETED_TAGS,
    "run_info": RUN_INFO,
    "model_scores": MODEL_SCORES,
    "image_features": IMAGE_FEATURES,
    "labeled_images": LABELED_IMAGES,
}
