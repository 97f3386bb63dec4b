"""Column builders for URLs, paths, dates and file extensions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def listing_url(base: str, prefix: Column) -> Column:
    """Tag-listing request for all tags starting with ``prefix``."""
    return F.concat(
        F.lit(f"{base}/index.php?page=tags&s=list&tags="),
        F.url_encode(prefix),
        F.lit("*&sort=asc&order_by=tag"),
    )


def feed_url(base: str, tag: Column, page: Column) -> Column:
    """Post-feed request for one page of 100 posts carrying ``tag``.

    The tag is escaped for a URL query so that ``&``, ``#`` and ``+`` in tag
    names do not alter the request.
    """
    return F.concat(
        F.lit(f"{base}/index.php?page=dapi&s=post&q=index&tags="),
        F.url_encode(tag),
        F.lit("&pid="),
        page.cast("string"),
        F.lit("&limit=100"),
    )


def parse_created_at(col: Column) -> Column:
    """Feed date text to a UTC instant; NULL when it does not parse.

    ``Sun Dec 31 20:30:00 -0500 2023`` becomes ``2024-01-01 01:30:00`` UTC.
    The weekday is skipped: it is redundant and not checked.
    """
    return F.try_to_timestamp(
        F.substring(col, 5, 1 << 20), F.lit("MMM d HH:mm:ss Z yyyy")
    )


def year_start_utc(year: int | Column) -> Column:
    """1 January of ``year``, 00:00:00 UTC."""
    y = year if isinstance(year, Column) else F.lit(int(year))
    return F.make_timestamp(
        y.cast("int"), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")
    )


def file_extension(url: Column) -> Column:
    """Everything after the last dot of a URL, case and query string kept."""
    return F.substring_index(url, ".", -1)


def image_path(id_col: Column, extension: Column, folder: str = "images") -> Column:
    """Stored location ``{folder}/{id}.{extension}`` of a downloaded image."""
    return F.concat(F.lit(f"{folder}/"), id_col.cast("string"), F.lit("."), extension)


def path_name(path: Column) -> Column:
    """File name of a stored path: the text after its last slash."""
    return F.substring_index(path, "/", -1)


def path_id(path: Column) -> Column:
    """Post id of a stored image path ``.../{id}.{extension}``.

    NULL when the part before the first dot of the file name is not an
    integer.
    """
    stem = F.regexp_extract(path_name(path), r"^([^.]*)", 1)
    return stem.try_cast("long")


def path_extension(path: Column) -> Column:
    """Extension of a stored image path: the file name after its first dot."""
    return F.regexp_extract(path_name(path), r"^[^.]*\.(.*)$", 1)
