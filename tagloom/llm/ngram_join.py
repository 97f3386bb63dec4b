"""Near-duplicate texts: a similarity join on word n-grams through MinHash bands.

Texts with equal n-gram sets are one class and are compared once. A class gets
minimum hashes of its set, cut into bands; classes that agree on a band meet in
a bucket. There the full sets are compared in blocks of bounded size, however
many texts a bucket holds, and only the number of links and a spanning tree
leave the task, not the pairs.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm.columns import add_columns, texts
from tagloom.llm.links import connected_components, forest
from tagloom.llm.words import normalized_words
from tagloom.session import configure, work_dir

NGRAM_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.9999
#: Rows per band. More rows mean fewer chance meetings and more bands.
BAND_ROWS = 4
#: Texts of one bucket that a task compares with each other or with as many others.
BLOCK_TEXTS = 500
_COLUMNS_AT_ONCE = 4096

_MIX = np.uint64(0x9E3779B97F4A7C15)


def bands_for(similarity: float, recall: float, rows: int = BAND_ROWS) -> int:
    """Number of bands by which a pair at ``similarity`` shares one with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def _factors(count: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(1, 2**63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def ngram_sets(values: list[str | None], ngram: int = NGRAM_WORDS) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's word n-grams.

    A text with fewer words has one n-gram of all its words, one without words none.
    """
    split = [normalized_words(t) for t in values]
    # Zeros behind each text let the short ones form their only n-gram.
    padding = [b""] * (ngram - 1)
    flat = np.array([w for words in split for w in (*words, *padding)], dtype=object)
    if not len(flat):
        return [np.empty(0, dtype=np.uint64) for _ in values]
    hashes = pd.util.hash_array(flat, categorize=False)
    total = np.zeros(len(hashes) - ngram + 1, dtype=np.uint64)
    for k, factor in enumerate(_factors(ngram, 5)):
        total += hashes[k : k + len(total)] * factor
    total = (total ^ (total >> np.uint64(32))) * _MIX
    total ^= total >> np.uint64(29)
    sets, start = [], 0
    for words in split:
        count = max(1, len(words) - ngram + 1) if words else 0
        sets.append(np.unique(total[start : start + count]))
        start += len(words) + ngram - 1
    return sets


def band_hashes(sets: list[np.ndarray], bands: int, rows: int = BAND_ROWS) -> np.ndarray:
    """One row of band hashes for each non-empty set."""
    flat = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    factors, result = _factors(bands * rows, 8), np.zeros((len(sets), bands), dtype=np.uint64)
    for k, factor in enumerate(factors):
        mixed = flat * factor
        mixed ^= mixed >> np.uint64(31)
        least = np.minimum.reduceat(mixed * _MIX, starts)
        result[:, k // rows] = (result[:, k // rows] ^ least) * factor + np.uint64(k)
    return result.view(np.int64)


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common elements of every two sets."""
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    shared = times > 1
    row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for first in range(0, int(shared.sum()), _COLUMNS_AT_ONCE):
        a, b = np.searchsorted(column, [first, first + _COLUMNS_AT_ONCE])
        held = np.zeros((len(sets), min(_COLUMNS_AT_ONCE, int(shared.sum()) - first)), dtype=np.float32)
        held[row[a:b], column[a:b] - first] = 1
        common += held @ held.T
    np.fill_diagonal(common, list(map(len, sets)))
    return common


def similar(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which two different sets have a Jaccard similarity of at least ``similarity``."""
    common = overlaps(sets).astype(np.float64)
    sizes = np.diagonal(common)
    linked = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-9
    np.fill_diagonal(linked, False)
    return linked


def _row_key(id_column: str) -> Column:
    """Digest of a row's id and text, equal only for repeated rows."""
    parts = [p for c in (id_column, "text") for p in (F.col(c).isNull().cast("string"), F.col(c).cast("string"))]
    return F.unhex(F.md5(F.concat_ws("\0", *parts)))


def _signed(documents: DataFrame, bands: int, ngram: int) -> DataFrame:
    """``id``, ``row_key``, digest of the n-gram set and band hashes; null digest without words."""

    def task():
        def compute(batch: pa.RecordBatch) -> list:
            sets = ngram_sets(texts(batch), ngram)
            full = [s for s in sets if len(s)]
            hashes = iter(band_hashes(full, bands).tolist() if full else [])
            digests = [hashlib.md5(s.tobytes()).digest() if len(s) else None for s in sets]
            return [digests, [next(hashes) if d else None for d in digests]]

        return compute

    source = documents.select("id", "text", _row_key("id").alias("row_key"))
    return add_columns(source, "digest binary, bands array<bigint>", task, keep=["id", "row_key"])


def _block_links(meetings: DataFrame, similarity: float, ngram: int) -> DataFrame:
    """Links inside and between the two blocks of each task, as counts and a spanning tree.

    A pair that meets in several buckets is counted in that of its first band.
    """

    def compare(table: pa.Table) -> pa.Table:
        band, low, high = (table.column(c)[0].as_py() for c in ("band", "low", "high"))
        part = table.column("part").to_numpy()
        node, copies = table.column("node").to_numpy(), table.column("copies").to_numpy()
        bands = np.array(table.column("bands").to_pylist(), dtype=np.int64)
        linked = similar(ngram_sets(table.column("text").to_pylist(), ngram), similarity)
        if low != high:
            linked &= part[:, None] != part[None, :]
        for earlier in range(band):
            linked &= bands[:, None, earlier] != bands[None, :, earlier]
        kept = np.flatnonzero(linked.any(axis=1))
        root = forest(linked)
        return pa.table({"node": node[kept], "root": node[root[kept]], "links": (linked @ copies)[kept]})

    return meetings.groupBy("band", "bucket", "low", "high").applyInArrow(
        compare, "node bigint, root bigint, links bigint"
    )


def _classified(documents: DataFrame, similarity: float, ngram: int, recall: float) -> DataFrame:
    """``id``, ``row_key``, ``class_id``, ``n_links`` and ``kept`` of each row of ``documents`` (id, text)."""
    spark = documents.sparkSession
    folder = work_dir(spark, "ngram-join")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    signed = written(_signed(documents, bands_for(similarity, recall), ngram), "signed")
    first = F.struct(F.col("id").isNull().alias("unnamed"), "id", "row_key")
    classes = (
        signed.where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.count(F.lit(1)).alias("copies"), F.min(first).alias("first"), F.any_value("bands").alias("bands"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    classes = written(classes, "classes")

    # Buckets of two or more; of those with the same members, the one of the first band.
    placed = classes.select("node", F.posexplode("bands").alias("band", "bucket"))
    buckets = (
        placed.groupBy("band", "bucket")
        .agg(
            F.count(F.lit(1)).alias("size"),
            F.bit_xor(F.xxhash64("node")).alias("x"),
            F.bit_xor(F.xxhash64("node", F.lit(1))).alias("y"),
        )
        .where("size > 1")
        .groupBy("size", "x", "y")
        .agg(F.min(F.struct("band", "bucket")).alias("first"))
        .select("first.*", F.ceil(F.col("size") / BLOCK_TEXTS).cast("int").alias("parts"))
    )
    members = written(placed.join(buckets, ["band", "bucket"]), "members")

    # The text of each member, once: of the row that stands for its class.
    wanted = classes.join(members.select("node").distinct(), "node", "left_semi")
    wanted = wanted.select("node", "copies", "bands", F.col("first.row_key").alias("row_key"))
    texts_of = documents.select("text", _row_key("id").alias("row_key")).join(wanted, "row_key")
    held = texts_of.dropDuplicates(["row_key"]).drop("row_key")

    # Every two parts of a bucket meet in one task.
    part = F.pmod(F.xxhash64("node", F.lit(2)), F.col("parts")).cast("int")
    meetings = (
        members.withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("low", F.least("part", "other"))
        .withColumn("high", F.greatest("part", "other"))
        .drop("parts", "other")
        .join(held, "node")
    )
    links = written(_block_links(meetings, similarity, ngram), "links")

    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    found = (
        classes.drop("bands")
        .join(counts, "node", "left")
        .join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    named = found.groupBy("component").agg(F.min("first").alias("head"))
    links_of = (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    found = found.join(named, "component").select("digest", "head", links_of)
    alone = F.col("digest").isNull()
    return signed.drop("bands").join(found, "digest", "left").select(
        "id",
        "row_key",
        F.when(alone, F.col("id")).otherwise(F.col("head.id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (alone | (F.col("row_key") == F.col("head.row_key"))).alias("kept"),
    )


def near_duplicates(
    documents: DataFrame, similarity: float = SIMILARITY, ngram: int = NGRAM_WORDS, recall: float = RECALL
) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text): ``doc_id``, ``class_id``, ``n_links``, ``kept``.

    Two texts are linked if the Jaccard similarity of their sets of word
    n-grams is at least ``similarity``; a pair exactly there is found with
    probability ``recall``, closer ones more surely, and no other pair is
    linked. ``n_links`` counts the linked documents, equal ones included.
    ``class_id`` is the smallest ``doc_id`` reachable by links, and ``kept``
    marks the document of that id.

    A null text or one without words is linked with nothing and kept. Rows
    with a null ``doc_id`` take part; a class of such rows alone has a null id
    and keeps one text. Repeated rows are linked with each other and marked
    alike. Further columns are ignored. An empty table gives no rows.
    """
    found = _classified(documents.select(F.col("doc_id").alias("id"), "text"), similarity, ngram, recall)
    return found.select(F.col("id").alias("doc_id"), "class_id", "n_links", "kept")


def drop_near_duplicates(
    documents: DataFrame, similarity: float = SIMILARITY, ngram: int = NGRAM_WORDS, recall: float = RECALL
) -> DataFrame:
    """``documents`` with one row of each class of ``near_duplicates``, columns unchanged."""
    found = _classified(documents.select(F.col("doc_id").alias("id"), "text"), similarity, ngram, recall)
    kept = found.where("kept").select(F.col("row_key").alias("_row_key"))
    keyed = documents.withColumn("_row_key", _row_key("doc_id"))
    return keyed.join(kept, "_row_key", "left_semi").dropDuplicates(["_row_key"]).select(*documents.columns)


def duplicate_classes(spark: SparkSession, data: str) -> DataFrame:
    """Class and number of near-duplicates of every document."""
    configure(spark)
    return near_duplicates(spark.read.parquet(f"{data}/documents.parquet"))
