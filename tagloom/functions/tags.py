"""Column builders for tag text: splitting, joining and cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal_pattern(text: str) -> str:
    """A Java regular expression that matches ``text`` literally."""
    return "".join(ch if ch.isalnum() else "\\" + ch for ch in text)


def split_tags(col: Column, splitter: str) -> Column:
    """Cut stored tag text at every occurrence of ``splitter`` (a literal).

    Order, repeats and empty tokens are kept: ``a||||b`` gives
    ``[a, "", b]`` and ``""`` gives ``[""]``. NULL stays NULL.
    """
    return F.split(col, literal_pattern(splitter), -1)


def join_tags(col: Column, splitter: str) -> Column:
    """Join a tag array back into stored text; inverse of ``split_tags``."""
    return F.array_join(col, splitter)


def tokenize_feed_tags(col: Column) -> Column:
    """Feed ``tags`` attribute to an array.

    White space is stripped at both ends, then the text is cut at every
    single space, so a double space gives an empty token and ``""`` gives
    ``[""]``.
    """
    stripped = F.regexp_replace(col, r"^\s+|\s+$", "")
    return F.split(stripped, " ", -1)


def clean_tag_type(col: Column) -> Column:
    """Listing type cell to a tag type.

    The text up to the first space with commas removed from both ends:
    ``artist, ambiguous (edit)`` gives ``artist``.
    """
    return F.btrim(F.substring_index(col, " ", 1), F.lit(","))

