"""Curation: from downloaded posts to the label vocabulary and the manifest.

The order matters and follows the dataset recipe: count tag occurrences over
downloaded posts, type them, keep eligible tags, cap over-represented tags
(dropping whole posts), recount once, index the survivors by first
appearance, and keep posts that still carry a vocabulary tag.

Every step is a built-in expression, join or aggregation. Tag-level tables
(frequencies, eligible and capped tags, the vocabulary) are small next to the
(post, tag) pairs: joins against them are broadcast once their size is measured,
and the counts use partial aggregation, so a tag on a third of all posts
costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagloom import config
from tagloom.functions.hashing import seeded_hash
from tagloom.functions.tags import split_tags
from tagloom.operators.ordering import with_global_position


def post_tag_arrays(posts: DataFrame, splitter: str = config.TAG_SPLITTER) -> DataFrame:
    """``id, tags array<string>, file_extension`` with NULL tag text as ``[]``."""
    tags = F.coalesce(split_tags(F.col("tags"), splitter), F.array().cast("array<string>"))
    return posts.select("id", tags.alias("tags"), "file_extension")


def downloaded_posts(
    posts: DataFrame, ledger: DataFrame, splitter: str = config.TAG_SPLITTER
) -> DataFrame:
    """Posts whose image download succeeded, tags as ordered arrays."""
    done = ledger.where(F.col("downloaded")).select("id")
    return post_tag_arrays(posts, splitter).join(done, "id", "left_semi")


def tag_frequencies(posts: DataFrame) -> DataFrame:
    """``name, count``: occurrences of each exact token; repeats count each time."""
    return (
        posts.select(F.explode("tags").alias("name"))
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def with_tag_type(freq: DataFrame, catalog: DataFrame) -> DataFrame:
    """Adds the catalog ``type`` by exact name; uncatalogued tags get NULL."""
    types = catalog.select("name", "type")
    return freq.join(types, "name", "left").select("name", "count", "type")


def eligible_tags(
    typed_freq: DataFrame,
    stoplist: Iterable[str] = config.STOPLIST,
    min_count: int = config.MIN_COUNT,
) -> DataFrame:
    """Tags off the stoplist (exact match) with at least ``min_count`` uses."""
    return typed_freq.where(
        ~F.col("name").isin(list(stoplist)) & (F.col("count") >= F.lit(min_count))
    )


def capped_tags(
    eligible: DataFrame,
    capped_types: Iterable[str] = config.CAPPED_TYPES,
    cap: int = config.CAP,
) -> DataFrame:
    """Eligible tags of a capped type used more than ``cap`` times.

    A NULL type is never capped, and a count equal to ``cap`` is not capped.
    """
    return eligible.where(
        F.col("type").isin(list(capped_types)) & (F.col("count") > F.lit(cap))
    )


def restrict_tags(posts: DataFrame, allowed: DataFrame, name_col: str = "name") -> DataFrame:
    """Keeps each post's tags that are in ``allowed``, in order, repeats kept.

    Every input post is output, with ``[]`` when none of its tags is
    allowed. Columns other than ``id`` and ``tags`` pass through.

    The (post, tag) pairs meet the allowed tags in a semi join, which Spark
    turns into a broadcast when it finds the set to be small. Posts are
    partitioned by id beforehand, so in that case the pairs of a post are still
    together when they are gathered again and nothing else is shuffled.
    """
    names = allowed.select(F.col(name_col).alias("_tag")).where(F.col("_tag").isNotNull()).distinct()
    posts = posts.repartition("id")
    pairs = posts.select("id", F.posexplode("tags").alias("_pos", "_tag")).join(names, "_tag", "left_semi")
    kept = pairs.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("_pos", "_tag")))["_tag"].alias("_kept"))
    tags = F.coalesce("_kept", F.array().cast("array<string>")).alias("tags")
    return posts.join(kept, "id", "left").select(*(tags if c == "tags" else F.col(c) for c in posts.columns))


def related_tags(posts: DataFrame, count: int = 10) -> DataFrame:
    """``tag, rank, related, shared, similarity``: the ``count`` tags most similar to each tag.

    ``shared`` is the number of posts with both tags, ``similarity`` that number
    over the posts with at least one. Equal similarities follow ``related``. A
    tag repeated in a post counts once.

    Pairs are made within each post and counted before they are shuffled, so
    the work grows with the posts and the square of their tags, never with the
    posts that two tags have in common.
    """
    tags = posts.select("id", F.array_sort(F.array_distinct("tags")).alias("tags"))
    sizes = tags.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    # Each pair once, the smaller name first.
    later = F.slice(F.col("tags"), F.col("pos") + 2, F.size("tags"))
    pairs = tags.select("tags", F.posexplode("tags").alias("pos", "a")).select("a", F.explode(later).alias("b"))
    shared = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"))
    shared = shared.join(sizes.toDF("a", "n_a"), "a").join(sizes.toDF("b", "n_b"), "b")
    either = F.col("n_a") + F.col("n_b") - F.col("shared")
    scored = shared.withColumn("either", either)
    both = scored.select(F.col("a").alias("tag"), F.col("b").alias("related"), "shared", "either").union(
        scored.select("b", "a", "shared", "either")
    )
    # Doubles tell two fractions of counts below 2**26 apart; equal fractions give equal doubles.
    similarity = F.col("shared") / F.col("either")
    nearest = Window.partitionBy("tag").orderBy(F.desc("similarity"), "related")
    ranked = both.withColumn("similarity", similarity).withColumn("rank", F.row_number().over(nearest))
    return ranked.where(F.col("rank") <= count).select("tag", "rank", "related", "shared", "similarity")


# Hashes have 60 bits; their first 16 name the range in which posts are counted.
CAP_RANGE_SHIFT = 44


def cap_per_tag(
    posts: DataFrame,
    capped: DataFrame,
    cap: int = config.CAP,
    seed: int = config.SEED,
) -> DataFrame:
    """Keeps at most ``cap`` posts per capped tag, dropping refused posts whole.

    Each post gets one seeded hash, shared by all its tags. Within a capped
    tag, posts are ranked by ``(hash, id)``; a post ranked above ``cap`` in
    any of its capped tags is dropped with all its tags. Posts without a
    capped tag are untouched. When capped tags share no posts, each keeps a
    uniform sample of exactly ``cap`` posts. The choice depends only on the
    seed and the data.

    Only each tag's ``cap``-th post is needed as a cutoff. Posts are counted
    per tag and range of hashes; a running sum finds the range that holds the
    cutoff, and only that range is ranked, so no task sorts the posts of a tag
    that a third of them carry. The cutoffs (one row per capped tag) then
    filter the pairs where they lie.
    """
    names = capped.select(F.col("name").alias("tag"))
    pairs = (
        posts.select("id", F.explode(F.array_distinct("tags")).alias("tag"))
        .join(names, "tag", "left_semi")
        .withColumn("h", seeded_hash("cap", F.col("id"), seed))
        .withColumn("range", F.shiftright("h", CAP_RANGE_SHIFT))
    )
    counts = pairs.groupBy("tag", "range").agg(F.count(F.lit(1)).alias("n"))
    upto = F.sum("n").over(Window.partitionBy("tag").orderBy("range"))
    cut_ranges = (
        counts.withColumn("left", F.lit(cap) - upto + F.col("n"))
        .where((F.col("left") > 0) & (F.col("left") <= F.col("n")))
        .select("tag", "range", "left")
    )
    order = Window.partitionBy("tag").orderBy("h", "id")
    cutoffs = (
        pairs.join(cut_ranges, ["tag", "range"])
        .withColumn("rn", F.row_number().over(order))
        .where(F.col("rn") == F.col("left"))
        .select("tag", F.col("h").alias("cut_h"), F.col("id").alias("cut_id"))
    )
    beyond = (F.col("h") > F.col("cut_h")) | (
        (F.col("h") == F.col("cut_h")) & (F.col("id") > F.col("cut_id"))
    )
    refused = pairs.join(cutoffs, "tag").where(beyond).select("id").distinct()
    return posts.join(refused, "id", "left_anti")


def surviving_counts(posts: DataFrame, min_count: int = config.MIN_COUNT) -> DataFrame:
    """``tag, count, first_id, first_pos`` over kept posts, ``count >= min_count``.

    Counts occurrences (repeats count) and finds the smallest id of each tag
    in one hash aggregation. The tag's first position is then looked up in
    that post alone.
    """
    counts = (
        posts.select("id", F.explode("tags").alias("tag"))
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("count"), F.min("id").alias("first_id"))
        .where(F.col("count") >= F.lit(min_count))
    )
    first = posts.select(F.col("id").alias("first_id"), "tags")
    place = (F.array_position("tags", F.col("tag")) - 1).cast("int").alias("first_pos")
    return counts.join(first, "first_id").select("tag", "count", "first_id", place)


def build_vocabulary(counts: DataFrame) -> DataFrame:
    """``tag, idx, count`` with dense indices in order of first appearance.

    The first appearance ``(first_id, first_pos)`` is unique per tag, so the
    order is total; indices come from a range-partitioned numbering, so no
    single task holds the whole vocabulary.
    """
    numbered = with_global_position(
        counts.select("tag", "count", "first_id", "first_pos"),
        ["first_id", "first_pos"],
        name="idx",
    )
    return numbered.select("tag", F.col("idx").cast("int").alias("idx"), "count")


def ranked_tags(vocab: DataFrame) -> DataFrame:
    """``rank, tag, idx, count``: count descending, ties by index (1-based rank)."""
    numbered = with_global_position(
        vocab.select("tag", "idx", "count"), [F.col("count").desc(), F.col("idx")], name="rank"
    )
    return numbered.select((F.col("rank") + 1).cast("int").alias("rank"), "tag", "idx", "count")


def drop_unlabeled(manifest: DataFrame) -> DataFrame:
    """Drops posts left with no tag."""
    return manifest.where(F.size("tags") > 0)
