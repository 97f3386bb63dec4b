"""Feed ingest: stored feed responses to typed, deduplicated catalog posts.

Steps: pick each URL's latest good fetch, parse its XML into one raw row per
post element, convert attributes by the catalog's declared types, keep posts
from before the cutoff year (judged in UTC), keep one arrival per post id and
insert only ids the catalog lacks. Pages and posts that cannot be used are
listed with a reason instead of stopping the run.

Only the XML parse runs in Python (Arrow batches of pages); everything else
is a built-in expression, aggregation or join. Grouping is by URL, by
(tag, page) or by post id; none of these keys is hot, and every aggregation
combines partially before its shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagloom import config, schemas
from tagloom.functions.markup import FEED_PAGE_TYPE, page_portions, parse_feed_page
from tagloom.functions.tags import join_tags, tokenize_feed_tags
from tagloom.functions.text import file_extension, parse_created_at, year_start_utc
from tagloom.session import ship_package


def latest_good_fetch(pages: DataFrame, key: str = "url") -> DataFrame:
    """Per ``key``, the latest fetch with status 200; keys without one are absent.

    Identical repeated rows count once; ties on ``fetched_at`` are broken by
    the row contents, so the choice never depends on row order.
    """
    cols = [c for c in pages.columns if c != key]
    ordered = F.struct(F.col("fetched_at"), *[F.col(c) for c in cols if c != "fetched_at"])
    return (
        pages.where(F.col("status") == 200)
        .groupBy(key)
        .agg(F.max(ordered).alias("_f"))
        .select(key, *[F.col(f"_f.{c}").alias(c) for c in cols])
    )


def parse_pages(good: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``url, tag, page, wellformed, posts``: one parsed row per fetched page.

    Columns named in ``keep`` are passed through after ``page``.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (portion for whole in batches for portion in page_portions(whole)):
            bodies = batch.column("body").to_pylist()
            parsed = pa.array([parse_feed_page(b) for b in bodies], type=FEED_PAGE_TYPE)
            yield pa.RecordBatch.from_arrays(
                [batch.column("url"), batch.column("tag"), batch.column("page"),
                 *[batch.column(c) for c in keep],
                 parsed.field("wellformed"), parsed.field("posts")],
                names=["url", "tag", "page", *keep, "wellformed", "posts"],
            )

    kept_fields = "".join(f"{good.schema[c].name} {good.schema[c].dataType.simpleString()}, " for c in keep)
    schema = (
        f"url string, tag string, page int, {kept_fields}wellformed boolean, "
        "posts array<struct<row_pos:int, id_text:string, "
        "attrs:array<struct<key:string, value:string>>>>"
    )
    ship_package(good.sparkSession)
    return good.select("url", "tag", "page", *keep, "body").mapInArrow(parse, schema)


def raw_posts(parsed: DataFrame) -> DataFrame:
    """``url, tag, page, row_pos, id_text, attrs``: one row per post element."""
    return parsed.where(F.col("wellformed")).select(
        "url", "tag", "page", F.explode("posts").alias("p")
    ).select(
        "url",
        "tag",
        "page",
        F.col("p.row_pos").alias("row_pos"),
        F.col("p.id_text").alias("id_text"),
        F.map_from_entries(F.col("p.attrs")).alias("attrs"),
    )


def _attr(name: str) -> Column:
    return F.element_at(F.col("attrs"), F.lit(name))


def _typed(name: str) -> Column:
    if name in schemas.POST_LONG_COLUMNS:
        return F.nullif(_attr(name), F.lit("")).try_cast("long")
    if name in schemas.POST_BOOLEAN_COLUMNS:
        text = _attr(name)
        return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))
    if name == "tags":
        return tokenize_feed_tags(_attr(name))
    if name == "created_at":
        return parse_created_at(_attr(name))
    if name == "file_extension":
        return file_extension(F.nullif(_attr("file_url"), F.lit("")))
    return F.nullif(_attr(name), F.lit(""))


def typed_posts(raw: DataFrame) -> DataFrame:
    """Every raw post converted by declared type, unusable ones included.

    Integers: ``''`` or a missing attribute gives NULL; booleans: exactly
    ``true`` or ``false``; tags: stripped, then cut at every single space;
    dates: converted to the UTC instant. Unknown attributes are ignored.
    """
    return raw.select(
        "url", "tag", "page", "row_pos", "id_text",
        *[_typed(c).alias(c) for c in schemas.POST_COLUMNS],
    )


def post_problem(typed: DataFrame) -> Column:
    """Why a typed post cannot be used, or NULL."""
    return (
        F.when(F.col("id").isNull(), F.lit("bad_id"))
        .when(F.col("created_at").isNull(), F.lit("bad_created_at"))
        .when(F.col("file_url").isNull(), F.lit("missing_file_url"))
    )


def normalize_posts(raw: DataFrame) -> DataFrame:
    """Typed posts with an integer id, a parseable date and a file URL."""
    typed = typed_posts(raw)
    return typed.where(post_problem(typed).isNull()).select(
        "tag", "page", "row_pos", *schemas.POST_COLUMNS
    )


def before_cutoff(posts: DataFrame, year_cutoff: int = config.YEAR_CUTOFF) -> DataFrame:
    """Posts created before 1 January of ``year_cutoff``, 00:00 UTC."""
    return posts.where(F.col("created_at") < year_start_utc(year_cutoff))


def first_arrivals(posts: DataFrame) -> DataFrame:
    """One row per post id: the arrival first by tag, page, then row position.

    An aggregation rather than a window: each task keeps only its best
    arrival per id before the shuffle.
    """
    rest = [c for c in posts.columns if c not in ("id", "tag", "page", "row_pos")]
    best = F.min(F.struct("tag", "page", "row_pos", *rest)).alias("_a")
    return posts.groupBy("id").agg(best).select(
        "id", *[F.col(f"_a.{c}").alias(c) for c in ["tag", "page", "row_pos", *rest]]
    )


def new_catalog_rows(
    arrivals: DataFrame, catalog: DataFrame, splitter: str = config.TAG_SPLITTER
) -> DataFrame:
    """Arrivals whose id the catalog lacks, in the catalog's stored layout.

    Stored rows always win: a known post is never changed.
    """
    return catalog_layout(arrivals.join(catalog.select("id"), "id", "left_anti"), splitter)


def catalog_layout(posts: DataFrame, splitter: str = config.TAG_SPLITTER) -> DataFrame:
    """Typed posts in the catalog's stored layout, their tags joined by ``splitter``."""
    return posts.select(
        *[
            join_tags(F.col("tags"), splitter).alias("tags") if c == "tags" else F.col(c)
            for c in schemas.POST_COLUMNS
        ]
    )


def changed_posts(
    parsed: DataFrame, catalog: DataFrame, year_cutoff: int = config.YEAR_CUTOFF, splitter: str = config.TAG_SPLITTER
) -> DataFrame:
    """Stored posts that differ from their newest copy in the feed, with its values and the names in ``changed``.

    ``parsed`` holds parsed pages with their ``fetched_at``. The newest copy of a
    post is the one fetched last, then the first by tag, page and row position.
    NULL equals NULL.
    """
    typed = typed_posts(raw_posts(parsed))
    known = before_cutoff(typed.where(post_problem(typed).isNull()), year_cutoff).join(catalog.select("id"), "id", "left_semi")
    newest = Window.partitionBy("id").orderBy(F.desc("fetched_at"), "tag", "page", "row_pos")
    ranked = known.join(parsed.select("url", "fetched_at"), "url").withColumn("_rank", F.row_number().over(newest))
    copies = catalog_layout(ranked.where(F.col("_rank") == 1), splitter)
    stored = catalog.select(F.col("id"), F.struct(*schemas.POST_COLUMNS).alias("_stored"))
    differs = [F.when(~F.col(c).eqNullSafe(F.col(f"_stored.{c}")), c) for c in schemas.POST_COLUMNS if c != "id"]
    changed = F.array_compact(F.array(*differs)).alias("changed")
    return copies.join(stored, "id").select(*schemas.POST_COLUMNS, changed).where(F.size("changed") > 0)


def rejects(pages: DataFrame, parsed: DataFrame) -> DataFrame:
    """``url, tag, page, row_pos, reason`` for pages and posts that cannot be used.

    Page level (``row_pos`` NULL): ``fetch_failed`` for a URL with no status
    200 fetch, ``malformed_xml`` when its latest such body is not well-formed.
    Post level: ``bad_id``, ``bad_created_at`` or ``missing_file_url``, the
    first that applies. Posts dated after the cutoff are not rejects.
    """
    latest = F.max(F.struct("fetched_at", "tag", "page")).alias("_l")
    failed = (
        pages.groupBy("url")
        .agg(latest, F.count_if(F.col("status") == 200).alias("_ok"))
        .where(F.col("_ok") == 0)
        .select(
            "url",
            F.col("_l.tag").alias("tag"),
            F.col("_l.page").alias("page"),
            F.lit(None).cast("int").alias("row_pos"),
            F.lit("fetch_failed").alias("reason"),
        )
    )
    malformed = parsed.where(~F.col("wellformed")).select(
        "url", "tag", "page", F.lit(None).cast("int").alias("row_pos"), F.lit("malformed_xml").alias("reason")
    )
    typed = typed_posts(raw_posts(parsed))
    bad = typed.select("url", "tag", "page", "row_pos", post_problem(typed).alias("reason")).where(
        F.col("reason").isNotNull()
    )
    return failed.unionByName(malformed).unionByName(bad)


def page_status(pages: DataFrame) -> DataFrame:
    """``tag, page, fetched_at, wellformed`` for every stored (tag, page).

    ``fetched_at`` and ``wellformed`` describe the latest good fetch of the
    page; a page without one has NULL ``fetched_at`` and ``wellformed`` false.
    Statuses of several runs combine with ``completed_from_status``.
    """
    good = latest_good_fetch(pages.withColumn("_tp", F.struct("tag", "page")), key="_tp")
    parsed = parse_pages(good.withColumn("url", F.lit(None).cast("string")), keep=("fetched_at",))
    ok_pages = parsed.select("tag", "page", "fetched_at", "wellformed")
    every = pages.select("tag", "page").distinct()
    return every.join(ok_pages, ["tag", "page"], "left").select(
        "tag", "page", "fetched_at", F.coalesce(F.col("wellformed"), F.lit(False)).alias("wellformed")
    )


def completed_from_status(status: DataFrame, already: DataFrame) -> DataFrame:
    """Tags all of whose pages are well-formed at their latest good fetch.

    ``status`` may hold several rows per page (from several runs); the one
    with the latest ``fetched_at`` decides. Tags in ``already`` are left out.
    """
    latest = F.max(F.struct(F.col("fetched_at"), F.col("wellformed"))).alias("_l")
    per_page = status.groupBy("tag", "page").agg(latest).select(
        "tag", F.coalesce(F.col("_l.wellformed") & F.col("_l.fetched_at").isNotNull(), F.lit(False)).alias("_ok")
    )
    done = (
        per_page.groupBy("tag")
        .agg(F.bool_and("_ok").alias("_all"))
        .where(F.col("_all"))
        .select(F.col("tag").alias("tag_name"))
    )
    return done.join(already, "tag_name", "left_anti")


def completed_tags(pages: DataFrame, already: DataFrame) -> DataFrame:
    """Tags all of whose stored pages have a well-formed latest good fetch.

    Tags already in the resume log are left out.
    """
    return completed_from_status(page_status(pages), already)
