"""Near-duplicate vectors by an epsilon grid order join.

Vectors lie in a grid whose cells are as wide as the largest distance of a
link. Sorted by their cells on the leading principal directions, near vectors
come near each other in one long sequence. The join descends a tree of
intervals of this sequence: it starts with the whole against itself, splits
both sides, and drops every pair of intervals whose cells are provably too far
apart, until blocks of bounded size are left to compare in full.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.hashing import hash_below
from tagloom.llm.columns import add_columns, texts
from tagloom.llm.links import connected_components, forest
from tagloom.operators.ordering import with_global_position
from tagloom.session import configure, work_dir

SIMILARITY = 0.98
#: Leading principal directions that span the grid.
DIRECTIONS = 4
#: Expected number of vectors from which the directions are found. Any
#: directions give the same links; good ones let more blocks be skipped.
SAMPLE_VECTORS = 5_000
BLOCK_VECTORS = 1_000
#: Intervals that an interval of the sequence is split into.
SPLIT = 8


def principal_directions(sample: list[list[float]], count: int = DIRECTIONS) -> np.ndarray:
    """Orthonormal directions of largest spread, one a column, for vectors of the commonest length."""
    lengths = [len(v) for v in sample]
    if not lengths:
        return np.zeros((0, count))
    common = max(sorted(set(lengths)), key=lengths.count)
    units = np.array([v for v in sample if len(v) == common], dtype=np.float64)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    _, vectors = np.linalg.eigh(np.cov(units, rowvar=False, bias=True).reshape(common, common))
    leading = vectors[:, ::-1][:, :count]
    return np.pad(leading, ((0, 0), (0, count - leading.shape[1])))


def _placed(vectors: DataFrame, directions: np.ndarray, width: float) -> DataFrame:
    """Adds the vector's length, a digest of its components and its grid cells; null if unusable."""

    def task():
        def compute(batch: pa.RecordBatch) -> list:
            sizes, digests, cells = [], [], []
            for components in texts(batch, "vector"):
                v = np.array([np.nan if c is None else c for c in components or []], dtype=np.float64)
                norm = np.linalg.norm(v)
                if not (np.isfinite(norm) and norm > 0):
                    sizes.append(None), digests.append(None), cells.append(None)
                    continue
                near = (v / norm) @ directions if len(v) == len(directions) else np.zeros(directions.shape[1])
                sizes.append(len(v))
                digests.append(hashlib.md5((v + 0.0).tobytes()).digest())
                cells.append(np.floor(near / width).astype(int).tolist())
            return [sizes, digests, cells]

        return compute

    return add_columns(vectors, "size int, digest binary, cells array<int>", task)


def _near_blocks(sequence: DataFrame) -> DataFrame:
    """Pairs of blocks (a <= b) that may hold a link, by descending the tree of intervals."""
    first, last = F.struct("label", "size"), F.struct("label", "size")
    bounds = [F.min(first).alias("first"), F.max(last).alias("last")]
    for d in range(DIRECTIONS):
        bounds += [F.min(F.col("cells")[d]).alias(f"low{d}"), F.max(F.col("cells")[d]).alias(f"high{d}")]
    levels = [sequence.groupBy(F.col("block").alias("interval")).agg(*bounds).checkpoint()]
    count = (levels[0].agg(F.max("interval")).first()[0] or 0) + 1
    while count > 1:
        wider = [F.min("first").alias("first"), F.max("last").alias("last")]
        for d in range(DIRECTIONS):
            wider += [F.min(f"low{d}").alias(f"low{d}"), F.max(f"high{d}").alias(f"high{d}")]
        levels.append(levels[-1].groupBy(F.floor(F.col("interval") / SPLIT).alias("interval")).agg(*wider))
        count = math.ceil(count / SPLIT)

    # Cells that are g apart are more than g - 1 cell widths apart, and a link spans one at most.
    gaps = [F.greatest(F.col(f"x.low{d}") - F.col(f"y.high{d}"), F.col(f"y.low{d}") - F.col(f"x.high{d}")) for d in range(DIRECTIONS)]
    apart = sum((F.pow(F.greatest(gap - 1, F.lit(0)), F.lit(2)) for gap in gaps), F.lit(0.0))
    near = (apart < 1) & (F.col("x.first") <= F.col("y.last")) & (F.col("y.first") <= F.col("x.last"))
    pairs = levels[-1].select(F.col("interval").alias("a"), F.col("interval").alias("b"))
    for level in reversed(levels[:-1]):
        parent = F.floor(F.col("interval") / SPLIT)
        x = level.select(F.struct("*").alias("x"), parent.alias("a"))
        y = level.select(F.struct("*").alias("y"), parent.alias("b"))
        pairs = pairs.join(x, "a").join(y, "b").where(near & (F.col("x.interval") <= F.col("y.interval")))
        pairs = pairs.select(F.col("x.interval").alias("a"), F.col("y.interval").alias("b"))
    return pairs


def _block_links(meetings: DataFrame, similarity: float) -> DataFrame:
    """Links of each pair of blocks, as counts and a spanning tree."""

    def compare(table: pa.Table) -> pa.Table:
        a, b = (table.column(c)[0].as_py() for c in ("a", "b"))
        node, copies, block, label, size = (
            table.column(c).to_numpy() for c in ("node", "copies", "block", "label", "size")
        )
        linked = np.zeros((len(node), len(node)), dtype=bool)
        vectors = table.column("vector").combine_chunks()
        for group in np.unique(np.stack([label, size], axis=1), axis=0):
            rows = np.flatnonzero((label == group[0]) & (size == group[1]))
            held = vectors.take(pa.array(rows)).flatten().to_numpy().astype(np.float64).reshape(len(rows), -1)
            held /= np.linalg.norm(held, axis=1, keepdims=True)
            linked[np.ix_(rows, rows)] = held @ held.T >= similarity
        np.fill_diagonal(linked, False)
        if a != b:
            linked &= block[:, None] != block[None, :]
        kept = np.flatnonzero(linked.any(axis=1))
        linked = linked[np.ix_(kept, kept)]
        return pa.table({"node": node[kept], "root": node[kept][forest(linked)], "links": linked @ copies[kept]})

    return meetings.groupBy("a", "b").applyInArrow(compare, "node bigint, root bigint, links bigint")


def near_vectors(embeddings: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per row of ``embeddings`` (vec_id, embedding, label): its links and component.

    Vectors are linked if their labels are equal and their cosine, in double
    precision, is at least ``similarity``. ``n_links`` counts the linked
    vectors, ``component_id`` is the smallest ``vec_id`` reachable by links,
    and ``kept`` marks the vector of that id.

    A row without a label, and a vector that is null, empty, zero or has null
    or non-finite components, is linked with nothing and kept, as are vectors
    of different lengths with each other. Equal vectors, repeated rows
    included, are linked and compared with others once. Further columns are
    ignored. An empty table gives no rows.
    """
    spark = embeddings.sparkSession
    folder = work_dir(spark, "near-vectors")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    vectors = embeddings.select("vec_id", F.col("label").cast("bigint").alias("label"), F.col("embedding").alias("vector"))
    usable = vectors.where("size(vector) > 0 AND NOT exists(vector, c -> c IS NULL OR isnan(c) OR abs(c) = double('inf'))")
    usable = usable.where("exists(vector, c -> c != 0)")
    share = min(1.0, SAMPLE_VECTORS / max(1, vectors.count()))
    sample = [r[0] for r in usable.where(hash_below("directions", F.col("vec_id"), 0, share)).select("vector").toLocalIterator()]
    width = math.sqrt(2 - 2 * similarity) * (1 + 1e-9)
    placed = written(_placed(vectors, principal_directions(sample), width), "placed")

    classes = (
        placed.where("label IS NOT NULL AND digest IS NOT NULL")
        .groupBy("label", "digest")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("vec_id").alias("first_id"),
            *(F.any_value(c).alias(c) for c in ("size", "cells", "vector")),
        )
    )
    order = ["label", "size", "cells", "digest"]
    ordered = with_global_position(classes, order, "node").withColumn("block", F.floor(F.col("node") / BLOCK_VECTORS))
    sequence = written(ordered, "sequence")

    pairs = _near_blocks(sequence).withColumn("block", F.explode(F.array_distinct(F.array("a", "b"))))
    meetings = sequence.select("node", "copies", "block", "label", "size", "vector").join(pairs, "block")
    links = written(_block_links(meetings, similarity), "links")

    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    found = (
        sequence.select("label", "digest", "node", "copies", "first_id")
        .join(counts, "node", "left")
        .join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    named = found.groupBy("component").agg(F.min("first_id").alias("component_id"))
    links_of = (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    found = found.join(named, "component").select("label", "digest", "component_id", links_of)
    component_id = F.coalesce("component_id", "vec_id")
    return placed.select("vec_id", "label", "digest").join(found, ["label", "digest"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def near_duplicate_vectors(spark: SparkSession, data: str) -> DataFrame:
    """Links and components of all stored embeddings."""
    configure(spark)
    return near_vectors(spark.read.parquet(f"{data}/embeddings.parquet"))
