"""Distributed positions and running totals against a plain Python computation."""

import random

import pytest
from pyspark.sql import functions as F

from tagloom.operators.ordering import with_global_position, with_running_total


def _rows(n, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        value = None if rnd.random() < 0.2 else rnd.randint(0, 50)
        rows.append((f"t{rnd.randint(0, 10**6):07d}-{i}", value))
    return rows


@pytest.mark.parametrize("n, partitions", [(0, 4), (1, 4), (3, 16), (200, 5), (1000, 8)])
def test_positions_follow_order(spark, n, partitions):
    rows = _rows(n, n)
    df = spark.createDataFrame(rows, "tag string, pages int")
    got = {
        r["tag"]: r["position"]
        for r in with_global_position(df, ["tag"], partitions=partitions).collect()
    }
    expected = {tag: i for i, (tag, _) in enumerate(sorted(rows))}
    assert got == expected


def test_positions_descending_order_with_ties(spark):
    rows = [("a", 3), ("b", 5), ("c", 3), ("d", 5), ("e", 1)]
    df = spark.createDataFrame(rows, "tag string, pages int")
    got = with_global_position(df, [F.col("pages").desc(), F.col("tag")], partitions=3)
    order = [r["tag"] for r in got.orderBy("position").collect()]
    assert order == ["b", "d", "a", "c", "e"]
    assert sorted(r["position"] for r in got.collect()) == [0, 1, 2, 3, 4]


@pytest.mark.parametrize("n, partitions", [(0, 4), (1, 4), (5, 16), (300, 7)])
def test_running_total_excludes_current_row(spark, n, partitions):
    rows = _rows(n, 7 + n)
    df = spark.createDataFrame(rows, "tag string, pages int")
    got = {
        r["tag"]: r["before"]
        for r in with_running_total(df, ["tag"], "pages", partitions=partitions).collect()
    }
    expected, running = {}, 0
    for tag, value in sorted(rows):
        expected[tag] = running
        running += value or 0
    assert got == expected
