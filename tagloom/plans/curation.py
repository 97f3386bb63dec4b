"""Curation jobs over a catalog folder: tag counts, caps, vocabulary, manifest.

Each job takes the Spark session and the folder holding the catalog tables
and returns a DataFrame. Jobs that must leave files behind take an ``out``
folder; by default a fresh folder below ``spark.checkpoint.dir``.

Each ``*_SQL`` constant states the same result in DuckDB SQL over the catalog
tables registered as views; the tests compare the two.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom import config
from tagloom.functions.tags import split_tags
from tagloom.operators import curate, samples
from tagloom.session import work_dir
from tagloom.sinks import materialize, write_manifest, write_vocabulary
from tagloom.sources.run_info import read_run_info
from tagloom.sources.side_files import read_vocabulary
from tagloom.sources.tables import read_table


def _posts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "posts")


def _downloaded(spark: SparkSession, root: str) -> DataFrame:
    splitter = read_run_info(spark, root).tag_splitter
    return curate.downloaded_posts(
        _posts(spark, root), read_table(spark, root, "download_ledger"), splitter
    )


def split_tag_text(spark: SparkSession, root: str) -> DataFrame:
    """One row per post and tag token with its position, cut at the run's splitter."""
    info = read_run_info(spark, root)
    return _posts(spark, root).select(
        "id", F.posexplode(split_tags(F.col("tags"), info.tag_splitter)).alias("pos", "tag")
    )


def downloaded_posts(spark: SparkSession, root: str) -> DataFrame:
    """Posts whose image download succeeded, with tag arrays."""
    return _downloaded(spark, root)


def tag_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every tag token over downloaded posts."""
    return curate.tag_frequencies(_downloaded(spark, root))


def _typed_frequencies(spark: SparkSession, root: str) -> DataFrame:
    freq = curate.tag_frequencies(_downloaded(spark, root))
    return curate.with_tag_type(freq, read_table(spark, root, "tag_catalog"))


def refresh_downloaded_tags(
    spark: SparkSession, root: str, out: str | None = None
) -> DataFrame:
    """Rebuilds the downloaded-tags table (counts with catalog types).

    The table is overwritten, so a rerun replaces it.
    """
    out = out or work_dir(spark, "downloaded_tags")
    return materialize(_typed_frequencies(spark, root), f"{out}/downloaded_tags")


def eligible_tags(spark: SparkSession, root: str, min_count: int = config.MIN_COUNT) -> DataFrame:
    """Downloaded tags off the stoplist with at least ``min_count`` uses."""
    return curate.eligible_tags(_typed_frequencies(spark, root), min_count=min_count)


def capped_tags(
    spark: SparkSession, root: str, min_count: int = config.MIN_COUNT, cap: int = config.CAP
) -> DataFrame:
    """Eligible tags of capped types used more than ``cap`` times."""
    return curate.capped_tags(eligible_tags(spark, root, min_count), cap=cap)


class Curation:
    """The curation steps over one catalog.

    Without ``stage`` every step is a lazily built DataFrame. With a
    ``stage`` folder, the two tables that later steps read several times,
    the eligible tags and the restricted posts, are written there once and
    read back, so capping, recounting and indexing never recompute the tag
    frequencies or re-explode the posts, and a lost executor only costs a
    re-read.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        min_count: int = config.MIN_COUNT,
        cap: int = config.CAP,
        seed: int = config.SEED,
        stage: str | None = None,
    ):
        self._stage = stage
        self.downloaded = _downloaded(spark, root)
        freq = curate.tag_frequencies(self.downloaded)
        typed = curate.with_tag_type(freq, read_table(spark, root, "tag_catalog"))
        self.eligible = self._keep(curate.eligible_tags(typed, min_count=min_count), "eligible")
        self.capped = curate.capped_tags(self.eligible, cap=cap)
        self.restricted = self._keep(
            curate.restrict_tags(self.downloaded, self.eligible), "restricted"
        )
        self.kept = curate.cap_per_tag(self.restricted, self.capped, cap=cap, seed=seed)
        self.counts = curate.surviving_counts(self.kept, min_count=min_count)

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        return materialize(df, f"{self._stage}/{name}") if self._stage else df

    @cached_property
    def vocab(self) -> DataFrame:
        """The vocabulary; numbering it runs the curation, so it is built on first use."""
        return curate.build_vocabulary(self.counts)

    def manifest(self, vocab: DataFrame | None = None, kept: DataFrame | None = None) -> DataFrame:
        vocab = self.vocab if vocab is None else vocab
        kept = self.kept if kept is None else kept
        return curate.drop_unlabeled(curate.restrict_tags(kept, vocab, name_col="tag"))


def _staged(spark: SparkSession, root: str) -> Curation:
    return Curation(spark, root, stage=work_dir(spark, "curation"))


def restrict_to_eligible_tags(spark: SparkSession, root: str) -> DataFrame:
    """Each downloaded post's eligible tags, in order, repeats kept."""
    return Curation(spark, root).restricted.select("id", "tags")


def cap_posts_per_tag(spark: SparkSession, root: str) -> DataFrame:
    """Posts kept after limiting each capped tag to ``cap`` posts."""
    return _staged(spark, root).kept.select("id", "tags")


def surviving_tag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Eligible tags recounted over kept posts, minimum count applied again."""
    return _staged(spark, root).counts.select("tag", "count")


def build_tag_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Surviving tags with dense indices in order of first appearance."""
    return _staged(spark, root).vocab


def export_tag_vocabulary(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The vocabulary written as its side files below ``out`` and read back from the JSON lines.

    ``vocabulary/table`` is Parquet and ``vocabulary/json`` holds one
    ``{"idx", "tag", "count"}`` object per line in index order.
    """
    out = out or work_dir(spark, "vocabulary")
    steps = Curation(spark, root, stage=out)
    write_vocabulary(steps.vocab, f"{out}/vocabulary")
    return read_vocabulary(spark, f"{out}/vocabulary")


def ranked_tag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Vocabulary ranked by count, ties by index."""
    return curate.ranked_tags(_staged(spark, root).vocab)


def build_training_manifest(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    min_count: int = config.MIN_COUNT,
    cap: int = config.CAP,
    seed: int = config.SEED,
    partitions: int = 32,
) -> DataFrame:
    """Curates downloaded posts into the training manifest and writes it.

    Writes below ``out``: ``eligible`` and ``restricted`` (shared
    intermediate tables), ``kept`` (posts after capping), ``vocabulary``
    (``table`` as Parquet and ``json`` as JSON lines of tag, idx and count,
    mapping tags to indices and back), ``tag_counts`` (the
    vocabulary in ranked order), ``manifest`` (range-partitioned by id into
    ``partitions`` files) and ``summary`` (manifest and vocabulary sizes).
    Returns the written manifest.
    """
    out = out or work_dir(spark, "manifest")
    steps = Curation(spark, root, min_count=min_count, cap=cap, seed=seed, stage=out)
    kept = materialize(steps.kept, f"{out}/kept")
    counts = curate.surviving_counts(kept, min_count=min_count)
    vocab = write_vocabulary(curate.build_vocabulary(counts), f"{out}/vocabulary")
    curate.ranked_tags(vocab).orderBy("rank").write.mode("overwrite").json(f"{out}/tag_counts")
    manifest = steps.manifest(vocab=vocab, kept=kept).select("id", "tags", "file_extension")
    manifest = write_manifest(manifest, f"{out}/manifest", partitions)
    vocab_size = vocab.count()
    summary = manifest.agg(F.count(F.lit(1)).alias("manifest_rows")).withColumn(
        "vocab_size", F.lit(vocab_size).cast("long")
    )
    summary.write.mode("overwrite").json(f"{out}/summary")
    return manifest


def hold_out_manifest_posts(
    spark: SparkSession, root: str, fraction: float = config.VALID_FRACTION, seed: int = config.SEED
) -> DataFrame:
    """``id, split`` of every manifest post, exactly ``fraction`` of them held out for validation."""
    return samples.hold_out(_staged(spark, root).manifest().select("id"), fraction, seed)


def related_tags(spark: SparkSession, root: str, count: int = 10) -> DataFrame:
    """For each eligible tag the ``count`` tags most tied to it by the posts they share.

    Spots labels that imply or duplicate each other. Columns: ``tag, rank,
    related, shared`` (posts with both tags) and ``similarity`` (``shared`` over
    posts with either).
    """
    return curate.related_tags(_staged(spark, root).restricted, count)


# --- DuckDB statements of the same results -------------------------------

_STOPLIST_SQL = ", ".join("'" + s.replace("'", "''") + "'" for s in config.STOPLIST)
_CAPPED_TYPES_SQL = ", ".join(f"'{t}'" for t in config.CAPPED_TYPES)

_CURATION_CTES = f"""
WITH dl AS (
  SELECT id, coalesce(string_split(tags, '||'), []::VARCHAR[]) AS tags, file_extension
  FROM posts WHERE id IN (SELECT id FROM download_ledger WHERE downloaded)
), toks AS (
  SELECT id, generate_subscripts(tags, 1) - 1 AS pos, unnest(tags) AS tag FROM dl
), freq AS (
  SELECT tag AS name, count(*) AS count FROM toks GROUP BY tag
), typed AS (
  SELECT f.name, f.count, c.type FROM freq f LEFT JOIN tag_catalog c ON c.name = f.name
), eligible AS (
  SELECT * FROM typed WHERE count >= {config.MIN_COUNT} AND name NOT IN ({_STOPLIST_SQL})
), capped AS (
  SELECT * FROM eligible WHERE type IN ({_CAPPED_TYPES_SQL}) AND count > {config.CAP}
), restricted AS (
  SELECT d.id, d.file_extension,
         coalesce(list(t.tag ORDER BY t.pos) FILTER (WHERE e.name IS NOT NULL), []::VARCHAR[]) AS tags
  FROM dl d LEFT JOIN toks t ON t.id = d.id LEFT JOIN eligible e ON e.name = t.tag
  GROUP BY d.id, d.file_extension
), cpairs AS (
  SELECT DISTINCT id, tag FROM (SELECT id, unnest(tags) AS tag FROM restricted)
  WHERE tag IN (SELECT name FROM capped)
), ranked AS (
  SELECT id, tag, row_number() OVER (
    PARTITION BY tag
    ORDER BY ('0x' || substr(md5('{config.SEED}:cap:' || id::VARCHAR), 1, 15))::BIGINT, id
  ) AS rn FROM cpairs
), kept AS (
  SELECT * FROM restricted WHERE id NOT IN (SELECT id FROM ranked WHERE rn > {config.CAP})
), ktoks AS (
  SELECT id, generate_subscripts(tags, 1) - 1 AS pos, unnest(tags) AS tag FROM kept
), firsts AS (
  SELECT tag, count(*) AS count, min(id) AS first_id FROM ktoks GROUP BY tag
  HAVING count(*) >= {config.MIN_COUNT}
), surv AS (
  SELECT f.tag, f.count, f.first_id, min(k.pos) AS first_pos
  FROM firsts f JOIN ktoks k ON k.tag = f.tag AND k.id = f.first_id
  GROUP BY f.tag, f.count, f.first_id
), vocab AS (
  SELECT tag, (row_number() OVER (ORDER BY first_id, first_pos) - 1)::INTEGER AS idx, count
  FROM surv
)
"""

SPLIT_TAG_TEXT_SQL = """
SELECT id, (generate_subscripts(t, 1) - 1)::INTEGER AS pos, unnest(t) AS tag
FROM (SELECT id, string_split(tags, (SELECT tag_splitter FROM run_info)) AS t
      FROM posts WHERE tags IS NOT NULL)
"""

DOWNLOADED_POSTS_SQL = _CURATION_CTES + "SELECT id, tags, file_extension FROM dl"
TAG_FREQUENCIES_SQL = _CURATION_CTES + "SELECT name, count FROM freq"
REFRESH_DOWNLOADED_TAGS_SQL = _CURATION_CTES + "SELECT name, count, type FROM typed"
ELIGIBLE_TAGS_SQL = _CURATION_CTES + "SELECT name, count, type FROM eligible"
CAPPED_TAGS_SQL = _CURATION_CTES + "SELECT name, count, type FROM capped"
RESTRICT_TO_ELIGIBLE_TAGS_SQL = _CURATION_CTES + "SELECT id, tags FROM restricted"
CAP_POSTS_PER_TAG_SQL = _CURATION_CTES + "SELECT id, tags FROM kept"
SURVIVING_TAG_COUNTS_SQL = _CURATION_CTES + "SELECT tag, count FROM surv"
BUILD_TAG_VOCABULARY_SQL = _CURATION_CTES + "SELECT tag, idx, count FROM vocab"

# The exported side file holds exactly the vocabulary.
EXPORT_TAG_VOCABULARY_SQL = BUILD_TAG_VOCABULARY_SQL
RANKED_TAG_COUNTS_SQL = (
    _CURATION_CTES
    + "SELECT (row_number() OVER (ORDER BY count DESC, idx))::INTEGER AS rank, tag, idx, count FROM vocab"
)
BUILD_TRAINING_MANIFEST_SQL = (
    _CURATION_CTES
    + """
SELECT id, tags, file_extension FROM (
  SELECT k.id, k.file_extension,
         coalesce(list(t.tag ORDER BY t.pos) FILTER (WHERE v.tag IS NOT NULL), []::VARCHAR[]) AS tags
  FROM kept k LEFT JOIN ktoks t ON t.id = k.id LEFT JOIN vocab v ON v.tag = t.tag
  GROUP BY k.id, k.file_extension
) WHERE len(tags) > 0
"""
)

RELATED_TAGS_SQL = f"""
WITH p AS (SELECT DISTINCT id, unnest(tags) AS tag FROM ({RESTRICT_TO_ELIGIBLE_TAGS_SQL})),
n AS (SELECT tag, count(*) AS n FROM p GROUP BY tag),
s AS (SELECT a.tag, b.tag AS related, count(*) AS shared FROM p a JOIN p b ON a.id = b.id AND a.tag != b.tag GROUP BY ALL),
r AS (
  SELECT s.tag, s.related, s.shared, s.shared::DOUBLE / (x.n + y.n - s.shared) AS similarity,
         row_number() OVER (PARTITION BY s.tag ORDER BY s.shared::DOUBLE / (x.n + y.n - s.shared) DESC, s.related) AS rank
  FROM s JOIN n x ON x.tag = s.tag JOIN n y ON y.tag = s.related
)
SELECT tag, rank::INTEGER AS rank, related, shared, similarity FROM r WHERE rank <= 10
"""
