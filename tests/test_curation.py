import pytest
from pyspark.sql import functions as F

from tagloom.functions.hashing import seeded_hash
from tagloom.operators.curate import cap_per_tag, capped_tags
from tagloom.plans import curation
from tagloom.sources.side_files import read_vocabulary
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    ("split_tag_text", curation.split_tag_text, curation.SPLIT_TAG_TEXT_SQL),
    ("downloaded_posts", curation.downloaded_posts, curation.DOWNLOADED_POSTS_SQL),
    ("tag_frequencies", curation.tag_frequencies, curation.TAG_FREQUENCIES_SQL),
    ("eligible_tags", curation.eligible_tags, curation.ELIGIBLE_TAGS_SQL),
    ("capped_tags", curation.capped_tags, curation.CAPPED_TAGS_SQL),
    ("restrict", curation.restrict_to_eligible_tags, curation.RESTRICT_TO_ELIGIBLE_TAGS_SQL),
    ("cap", curation.cap_posts_per_tag, curation.CAP_POSTS_PER_TAG_SQL),
    ("surviving", curation.surviving_tag_counts, curation.SURVIVING_TAG_COUNTS_SQL),
    ("vocabulary", curation.build_tag_vocabulary, curation.BUILD_TAG_VOCABULARY_SQL),
    ("exported_vocabulary", curation.export_tag_vocabulary, curation.EXPORT_TAG_VOCABULARY_SQL),
    ("related", curation.related_tags, curation.RELATED_TAGS_SQL),
    ("ranked", curation.ranked_tag_counts, curation.RANKED_TAG_COUNTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, job, sql):
    root = data_root(scale)
    assert_same(job(spark, root), root, sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_refresh_and_manifest_write(spark, tmp_out, scale):
    root = data_root(scale)
    typed = curation.refresh_downloaded_tags(spark, root, out=tmp_out)
    assert_same(typed, root, curation.REFRESH_DOWNLOADED_TAGS_SQL)
    first_count = typed.count()
    again = curation.refresh_downloaded_tags(spark, root, out=tmp_out)
    assert again.count() == first_count
    manifest = curation.build_training_manifest(spark, root, out=tmp_out)
    assert_same(manifest, root, curation.BUILD_TRAINING_MANIFEST_SQL)
    vocab = spark.read.parquet(f"{tmp_out}/vocabulary/table")
    exported = read_vocabulary(spark, f"{tmp_out}/vocabulary")
    assert sorted(map(tuple, exported.collect())) == sorted(map(tuple, vocab.select("tag", "idx", "count").collect()))
    assert sorted(r["idx"] for r in exported.collect()) == list(range(vocab.count()))
    pairs = manifest.select(F.explode("tags").alias("tag")).groupBy("tag").count()
    joined = vocab.join(pairs.withColumnRenamed("count", "n"), "tag", "full")
    assert joined.where(F.col("n").isNull() | F.col("idx").isNull() | (F.col("n") != F.col("count"))).count() == 0
    summary = spark.read.json(f"{tmp_out}/summary").first()
    assert summary["manifest_rows"] == manifest.count()
    assert summary["vocab_size"] == vocab.count()


def test_posts_are_cut_at_the_stored_splitter(spark, tmp_out):
    root = data_root("sf0.001")
    for name in ("posts", "download_ledger", "run_info"):
        table = spark.read.parquet(f"{root}/{name}.parquet")
        if name == "posts":
            table = table.withColumn("tags", F.replace("tags", F.lit("||"), F.lit(";;")))
        if name == "run_info":
            table = table.withColumn("tag_splitter", F.lit(";;"))
        table.write.parquet(f"{tmp_out}/{name}")
    # Folders written by jobs are found through a URI as well.
    moved = curation.downloaded_posts(spark, f"file://{tmp_out}")
    stored = curation.downloaded_posts(spark, root)
    assert sorted(map(str, moved.select("id", "tags").collect())) == sorted(map(str, stored.select("id", "tags").collect()))


def test_capped_tags_by_type_and_count(spark):
    # Made-up counts: above, at and below the cap, of capped, other and unknown types.
    rows = [("a", 6, "artist"), ("b", 5, "artist"), ("c", 9, None), ("d", 9, "other"), ("e", 7, "artist")]
    tags = spark.createDataFrame(rows, "name string, count long, type string")
    assert sorted(r["name"] for r in capped_tags(tags, capped_types=["artist"], cap=5).collect()) == ["a", "e"]


@pytest.mark.parametrize("cap", [1, 7, 40, 100])
def test_cap_keeps_the_first_posts_by_hash(spark, cap):
    posts = spark.range(100).select("id", F.expr("if(id % 3 = 0, array('x', 'y', 'x'), array('y'))").alias("tags"))
    posts = posts.union(spark.createDataFrame([(200, ["z"]), (201, [])], posts.schema))
    tags = spark.createDataFrame([("x",), ("y",)], "name string")
    hashed = posts.select("id", "tags", seeded_hash("cap", F.col("id"), 3).alias("h")).collect()
    refused = set()
    for tag in ("x", "y"):
        ranked = sorted((r["h"], r["id"]) for r in hashed if tag in r["tags"])
        refused |= {i for _, i in ranked[cap:]}
    kept = cap_per_tag(posts, tags, cap=cap, seed=3).collect()
    assert sorted(r["id"] for r in kept) == sorted({r["id"] for r in hashed} - refused)
