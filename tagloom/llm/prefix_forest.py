"""Nearest vectors by inner product from a forest of hash prefixes.

Each tree of the forest writes a vector as a long string of bits, one for the
side of each of its random planes that the vector lies on, and keeps the
strings in a sorted array. Vectors that share a prefix of a string lie next to
each other there. A search descends to the longest prefixes that its own
strings share with any others, then goes up in all trees at once, one bit at a
time, and compares the vectors that the shorter prefixes add. It stops as soon
as a vector as near as the last of its best ones would have been met already
with the wanted probability.

The rows are dealt into shards of bounded size, each with a forest of its own,
and the searches into blocks. Every block meets every shard once, and only the
best of each shard are brought together.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagloom.session import configure, ship_package

NEIGHBOURS = 20
#: Least expected share of the nearest vectors that a search finds.
RECALL = 0.95
TREES = 32
#: Length of the hash strings.
BITS = 32
SHARD_VECTORS = 10_000
BLOCK_SEARCHES = 4_000


class PrefixForest:
    """Sorted hash strings of the rows of ``vectors``, one array for each tree."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, bits: int = BITS, seed: int = 42):
        self.vectors, self.bits = vectors, bits
        lengths = np.einsum("ij,ij->i", vectors, vectors)
        self.longest = math.sqrt(lengths.max(initial=0))
        # One more component makes all rows equally long. Searches have 0 there,
        # so the angle to a row gets smaller as the inner product grows.
        rest = np.sqrt(np.maximum(self.longest**2 - lengths, 0))
        self.planes = np.random.default_rng(seed).standard_normal((trees, vectors.shape[1] + 1, bits))
        strings = [self._strings(np.column_stack([vectors, rest]), p) for p in self.planes]
        self.order = [np.argsort(s, kind="stable") for s in strings]
        self.strings = [s[o] for s, o in zip(strings, self.order)]

    def _strings(self, rows: np.ndarray, planes: np.ndarray) -> np.ndarray:
        return (rows @ planes[: rows.shape[1]] > 0) @ (1 << np.arange(self.bits - 1, -1, -1, dtype=np.int64))

    def _sharing(self, strings: np.ndarray, prefix: int) -> tuple[np.ndarray, np.ndarray]:
        """Bounds, per search (row) and tree (column), of what shares its first ``prefix`` bits and no more."""
        free = max(self.bits - prefix - 1, 0)
        low = strings if prefix == self.bits else (strings >> free ^ 1) << free
        first = [np.searchsorted(held, at) for held, at in zip(self.strings, low)]
        last = [np.searchsorted(held, at + (1 << free)) for held, at in zip(self.strings, low)]
        return np.transpose(first), np.transpose(last)

    def search(self, queries: np.ndarray, ids: np.ndarray, own: np.ndarray, count: int, recall: float) -> list[tuple]:
        """Per query the places of its ``count`` nearest rows and their inner products.

        ``ids`` names the rows and ``own`` the queries: a query passes over
        rows with its own name. Of equally near rows, those with smaller
        names come first.
        """
        strings = np.array([self._strings(queries, p) for p in self.planes])
        met = own[:, None] == ids
        best = [(np.zeros(0, dtype=np.int64), np.zeros(0)) for _ in queries]
        # Score of the last of the best ``count`` rows, once there are as many.
        least = np.full(len(queries), -np.inf)
        lengths = np.linalg.norm(queries, axis=1) * self.longest
        active = np.arange(len(queries))
        for prefix in range(self.bits, -1, -1):
            first, last = self._sharing(strings[:, active], prefix)
            for row in np.flatnonzero((first < last).any(axis=1)):
                q, before = active[row], met[active[row]].copy()
                spans = zip(self.order, first[row].tolist(), last[row].tolist())
                met[q, np.concatenate([order[a:b] for order, a, b in spans if a < b])] = True
                places = np.flatnonzero(met[q] != before)
                scores = self.vectors.take(places, axis=0) @ queries[q]
                near = np.flatnonzero(scores >= least[q])
                places, scores = np.concatenate([best[q][0], places[near]]), np.concatenate([best[q][1], scores[near]])
                if len(places) > count:
                    near = scores >= np.partition(scores, -count)[-count]
                    places, scores = places[near], scores[near]
                first_ones = np.lexsort((ids[places], -scores))[:count]
                best[q] = places[first_ones], scores[first_ones]
                if len(first_ones) == count:
                    least[q] = best[q][1][-1]
            angles = np.arccos(np.clip(least[active] / lengths[active], -1, 1))
            missing = (1 - (1 - angles / math.pi) ** prefix) ** len(self.planes)
            active = active[(least[active] == -np.inf) | (missing > 1 - recall)]
            if not len(active):
                break
        return best


def _matrix(table: pa.Table) -> np.ndarray:
    held = table.column("vector").combine_chunks()
    return held.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(table), -1)


def nearest_vectors(
    embeddings: DataFrame, searched: Column, count: int = NEIGHBOURS, recall: float = RECALL
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the nearest rows of ``embeddings`` (vec_id, embedding).

    Searches start from the rows for which ``searched`` holds and go over all
    rows but their own. ``score`` is the inner product of the stored vectors in
    double precision, ``rank`` counts from 1, nearest first, equally near rows
    by ``vec_id``. A search with fewer than ``count`` rows to find gets all.

    A vector that is null, empty, zero or has null or non-finite components
    takes no part, and vectors of different lengths don't meet. Rows with the
    same ``vec_id`` count as one, with the least of their vectors. Further
    columns are ignored, an empty table gives no rows.
    """
    spark = embeddings.sparkSession
    usable = (
        embeddings.select("vec_id", F.col("embedding").alias("vector"), F.coalesce(searched, F.lit(False)).alias("searched"))
        .where("vec_id IS NOT NULL AND size(vector) > 0")
        .where("NOT exists(vector, c -> c IS NULL OR isnan(c) OR abs(c) = double('inf')) AND exists(vector, c -> c != 0)")
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"), F.max("searched").alias("searched"))
        .withColumn("length", F.size("vector"))
    )
    rows, searches = usable.agg(F.count(F.lit(1)), F.count_if("searched")).first()
    shards, blocks = max(1, math.ceil(rows / SHARD_VECTORS)), max(1, math.ceil(searches / BLOCK_SEARCHES))

    def dealt(parts: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    def search(held: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if len(held) and len(asked):
            ids, own = held.column("vec_id").to_numpy(), asked.column("vec_id").to_numpy()
            best = PrefixForest(_matrix(held)).search(_matrix(asked), ids, own, count, recall)
            found = [(np.full(len(places), q), ids[places], scores) for q, (places, scores) in zip(own, best)]
        columns = [np.concatenate(c) for c in zip(*found)] or [[], [], []]
        types = (pa.int64(), pa.int64(), pa.float64())
        return pa.table(dict(zip(("query_id", "vec_id", "score"), (pa.array(c, t) for c, t in zip(columns, types)))))

    ship_package(spark)
    key = ["length", "shard", "block"]
    held = usable.select("vec_id", "vector", "length", dealt(shards).alias("shard"), every(blocks).alias("block"))
    asked = usable.where("searched").select("vec_id", "vector", "length", every(shards).alias("shard"), dealt(blocks).alias("block"))
    found = held.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data: str) -> DataFrame:
    """The nearest stored embeddings of every twentieth one, by id."""
    configure(spark)
    return nearest_vectors(spark.read.parquet(f"{data}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
