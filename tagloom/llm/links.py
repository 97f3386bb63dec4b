"""Components of a graph of links, and the links within a block of rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.session import checkpoint_root


def forest(linked: np.ndarray) -> np.ndarray:
    """Per row of a symmetric boolean matrix, the first row of its component."""
    labels = np.arange(len(linked))
    while True:
        least = np.where(linked, labels, len(linked)).min(axis=1, initial=len(linked))
        lower = np.minimum(labels, least)
        lower = np.minimum(lower, lower[lower])
        if (lower == labels).all():
            return labels
        labels = lower


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for all nodes of ``edges`` (a, b: bigint).

    Rounds of two steps pull every component into a star around its smallest
    node: nodes link their larger neighbours, then their smaller ones, to the
    smallest node they know. The number of rounds grows with the logarithm of
    the longest chain. Each round is checkpointed, so a lost executor costs
    one round at most. Loops and repeated edges are fine; no edges, no rows.
    """
    checkpoint_root(edges.sparkSession)

    def rewired(pairs: DataFrame, larger: bool) -> DataFrame:
        both = pairs.union(pairs.select("b", "a")) if larger else pairs
        least = both.groupBy("a").agg(F.min("b").alias("b"))
        least = least.select(F.col("a").alias("of"), F.least("a", "b").alias("least"))
        near = both.join(least, F.col("a") == F.col("of"))
        if larger:
            return near.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        moved = near.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return moved.union(least.select("of", "least")).distinct()

    def state(pairs: DataFrame):
        return pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()

    stars = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    stars = stars.distinct().checkpoint()
    before = state(stars)
    while True:
        stars = rewired(rewired(stars, larger=True), larger=False).checkpoint()
        after = state(stars)
        if after == before:
            break
        before = after
    centres = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(centres)
