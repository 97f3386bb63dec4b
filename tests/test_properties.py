import pytest
"""Laws of the curation steps on small made-up catalogs, against brute force.

The catalogs are built here: one artist tag sits on a third of all posts,
capped tags overlap, posts repeat tags, and some posts carry no tag at all.
"""

import hashlib
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tagloom.operators import curate

SEED = 42


def _h(purpose, post_id, seed=SEED):
    return int(hashlib.md5(f"{seed}:{purpose}:{post_id}".encode()).hexdigest()[:15], 16)


def _skewed_posts(n=3000, seed=7):
    rnd = random.Random(seed)
    posts = []
    for i in range(n):
        tags = [f"g{rnd.randint(0, 40)}" for _ in range(rnd.randint(0, 6))]
        if i % 3 == 0:
            tags.append("hot_artist")
        if rnd.random() < 0.1:
            tags.append("studio")
        if rnd.random() < 0.05:
            tags += ["g1", "g1"]
        posts.append((1000 + i * 7, tags))
    return posts


def _brute_cap(posts, capped, cap):
    refused = set()
    for tag in capped:
        ranked = sorted((_h("cap", pid), pid) for pid, tags in posts if tag in tags)
        refused.update(pid for _, pid in ranked[cap:])
    return {pid for pid, _ in posts if pid not in refused}


def test_cap_under_skew_matches_brute_force(spark):
    posts = _skewed_posts()
    df = spark.createDataFrame(posts, "id long, tags array<string>")
    capped = spark.createDataFrame([("hot_artist",), ("studio",)], "name string")
    cap = 120
    kept = curate.cap_per_tag(df, capped, cap=cap, seed=SEED)
    got = {r["id"] for r in kept.select("id").collect()}
    assert got == _brute_cap(posts, ["hot_artist", "studio"], cap)

    by_id = dict(posts)
    for tag in ("hot_artist", "studio"):
        assert sum(1 for pid in got if tag in by_id[pid]) <= cap
    untouched = {pid for pid, tags in posts if not {"hot_artist", "studio"} & set(tags)}
    assert untouched <= got
    # Kept posts keep all their tags, in order.
    assert all(r["tags"] == by_id[r["id"]] for r in kept.collect())


def test_cap_does_not_depend_on_partitioning(spark):
    posts = _skewed_posts(n=1500, seed=11)
    capped = spark.createDataFrame([("hot_artist",)], "name string")
    results = []
    for parts in (1, 7):
        df = spark.createDataFrame(posts, "id long, tags array<string>").repartition(parts)
        kept = curate.cap_per_tag(df, capped, cap=50, seed=SEED)
        results.append(sorted(r["id"] for r in kept.select("id").collect()))
    assert results[0] == results[1]
    # Without overlap the hot tag keeps exactly ``cap`` posts.
    by_id = dict(posts)
    assert sum(1 for pid in results[0] if "hot_artist" in by_id[pid]) == 50


def _brute_vocab(posts, min_count):
    counts, first = {}, {}
    for pid, tags in posts:
        for pos, tag in enumerate(tags):
            counts[tag] = counts.get(tag, 0) + 1
            first.setdefault(tag, (pid, pos))
            first[tag] = min(first[tag], (pid, pos))
    alive = sorted((first[t], t) for t, c in counts.items() if c >= min_count)
    return {t: (i, counts[t]) for i, (_, t) in enumerate(alive)}


tag_lists = st.lists(st.sampled_from(["a", "b", "c", "d", "", "É", "x y"]), max_size=6)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(tag_lists, min_size=0, max_size=40), st.integers(min_value=1, max_value=4))
def test_vocabulary_is_dense_first_appearance(spark, lists, min_count):
    posts = [(5 * i + 3, tags) for i, tags in enumerate(lists)]
    df = spark.createDataFrame(posts, "id long, tags array<string>")
    counts = curate.surviving_counts(df, min_count=min_count)
    vocab = curate.build_vocabulary(counts)
    got = {r["tag"]: (r["idx"], r["count"]) for r in vocab.collect()}
    assert got == _brute_vocab(posts, min_count)
    assert sorted(i for i, _ in got.values()) == list(range(len(got)))


@pytest.mark.parametrize("broadcast", ["10m", "-1"])
def test_restrict_keeps_allowed_tags_in_order(spark, broadcast):
    # Made-up posts: repeats, empty tokens, a NULL element and a NULL array.
    posts = [(10 + i, tags) for i, (_, tags) in enumerate(_skewed_posts(n=400, seed=3))]
    posts += [(1, ["g1", "", "g1", None, "zz"]), (2, None), (3, [])]
    df = spark.createDataFrame(posts, "id long, tags array<string>").withColumn("file_extension", F.lit("png"))
    names = {f"g{i}" for i in range(0, 41, 3)} | {"g1", "hot_artist", ""}
    allowed = spark.createDataFrame([(n,) for n in [*names, "g1", None]], "name string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        got = {r["id"]: (r["tags"], r["file_extension"]) for r in curate.restrict_tags(df, allowed).collect()}
        none = spark.createDataFrame([], "name string")
        assert all(r["tags"] == [] for r in curate.restrict_tags(df, none).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert got == {i: ([t for t in tags or [] if t in names], "png") for i, tags in posts}


def test_tag_names_with_quotes_and_controls_survive_the_set(spark):
    # Made-up tag names that need escaping inside a SQL string literal.
    odd = ["it's", "a\\b", "é", "x\ty", "line\nbreak", "''", "\\", "😀"]
    df = spark.createDataFrame([(1, odd + ["drop"]), (2, ["drop", odd[0]])], "id long, tags array<string>")
    allowed = spark.createDataFrame([(n,) for n in odd], "name string")
    got = {r["id"]: r["tags"] for r in curate.restrict_tags(df, allowed).collect()}
    assert got == {1: odd, 2: [odd[0]]}
