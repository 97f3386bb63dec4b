"""Small per-page parsers for stored XML feed pages and HTML tag listings.

They run inside Arrow-batched tasks (``mapInArrow``); Spark partitions the
pages and every later step is a DataFrame expression. Each page is parsed
with the standard library alone.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import pyarrow.compute as pc

# Bytes of page text that are parsed before their rows are sent on. Parsed
# pages take many times the memory of their text.
PORTION_BYTES = 1 << 20


def page_portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of ``batch`` that end once their ``body`` texts reach ``PORTION_BYTES``."""
    start, held = 0, 0
    for i, size in enumerate(pc.binary_length(batch.column("body")).to_pylist()):
        held += size or 0
        if held >= PORTION_BYTES or i == batch.num_rows - 1:
            yield batch.slice(start, i + 1 - start)
            start, held = i + 1, 0


FEED_PAGE_TYPE = pa.struct(
    [
        ("wellformed", pa.bool_()),
        (
            "posts",
            pa.list_(
                pa.struct(
                    [
                        ("row_pos", pa.int32()),
                        ("id_text", pa.string()),
                        ("attrs", pa.list_(pa.struct([("key", pa.string()), ("value", pa.string())]))),
                    ]
                )
            ),
        ),
    ]
)


def parse_feed_page(body: str | None) -> dict:
    """Children of the root element with their attributes, in document order.

    Returns ``{"wellformed": False, "posts": []}`` when the body is missing or
    not well-formed XML.
    """
    if body is None:
        return {"wellformed": False, "posts": []}
    try:
        root = ET.fromstring(body)
    except (ET.ParseError, ValueError):
        return {"wellformed": False, "posts": []}
    posts = []
    for pos, child in enumerate(list(root)):
        attrs = [{"key": k, "value": v} for k, v in child.attrib.items()]
        posts.append({"row_pos": pos, "id_text": child.attrib.get("id"), "attrs": attrs})
    return {"wellformed": True, "posts": posts}


LISTING_ROW_TYPE = pa.list_(
    pa.struct(
        [
            ("row_pos", pa.int32()),
            ("count_text", pa.string()),
            ("name", pa.string()),
            ("type_text", pa.string()),
        ]
    )
)


class _ListingParser(HTMLParser):
    """Collects the rows of the first table whose class is ``highlightable``."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.depth = 0  # table nesting inside the wanted table; 0 = outside
        self.done = False
        self.rows: list[list[dict]] = []
        self.cell: dict | None = None
        self.span_depth = 0
        self.link_in_span = False

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag == "table":
            if self.depth:
                self.depth += 1
            elif "highlightable" in (dict(attrs).get("class") or "").split():
                self.depth = 1
            return
        if self.depth != 1:
            return
        if tag == "tr":
            self.rows.append([])
        elif tag in ("td", "th") and self.rows:
            self.cell = {"text": [], "link": None}
            self.rows[-1].append(self.cell)
        elif tag == "span" and self.cell is not None:
            self.span_depth += 1
        elif tag == "a" and self.cell is not None and self.span_depth and self.cell["link"] is None:
            self.cell["link"] = []
            self.link_in_span = True

    def handle_endtag(self, tag):
        if self.done or not self.depth:
            return
        if tag == "table":
            self.depth -= 1
            if self.depth == 0:
                self.done = True
            return
        if self.depth != 1:
            return
        if tag in ("td", "th"):
            self.cell = None
            self.span_depth = 0
            self.link_in_span = False
        elif tag == "span" and self.span_depth:
            self.span_depth -= 1
        elif tag == "a":
            self.link_in_span = False

    def handle_data(self, data):
        if self.depth != 1 or self.cell is None:
            return
        self.cell["text"].append(data)
        if self.link_in_span:
            self.cell["link"].append(data)


def parse_listing_page(body: str | None) -> list[dict]:
    """Data rows of the first ``highlightable`` table: count, name and type text.

    The header row is skipped. ``name`` is the link text inside the span of
    the second cell (``None`` if absent); cell texts are kept unstripped
    except that the count and type are read from their whole cell text.
    """
    if body is None:
        return []
    parser = _ListingParser()
    try:
        parser.feed(body)
        parser.close()
    except Exception:
        return []
    rows = []
    for pos, cells in enumerate(parser.rows[1:]):

        def text(i: int) -> str | None:
            return "".join(cells[i]["text"]) if i < len(cells) else None

        name = None
        if len(cells) > 1 and cells[1]["link"] is not None:
            name = "".join(cells[1]["link"])
        rows.append({"row_pos": pos, "count_text": text(0), "name": name, "type_text": text(2)})
    return rows


def is_wellformed_xml(body: bytes | str | None) -> bool:
    """True when the payload parses as one XML document."""
    if body is None:
        return False
    try:
        ET.fromstring(body)
    except (ET.ParseError, ValueError):
        return False
    return True
