import datetime as dt
import shutil

import pyarrow as pa
import pytest

from tagloom import schemas
from tagloom.functions import markup

UTC = dt.timezone.utc
BASE = "https://picboard.example/index.php?page=dapi&s=post&q=index"

# Feed pages made up for the test: a good page, an empty last page, a
# truncated body, a failed fetch later fetched again, and a failed-only page.
GOOD = (
    '<?xml version="1.0" encoding="UTF-8"?><posts count="2" offset="0">'
    '<post id="1" score="" parent_id="" has_notes="false" tags=" ann sky  cat " '
    'file_url="https://img.example/1.jpg" created_at="Mon Jan 01 00:30:00 +0100 2024" mystery="x"/>'
    '<post id="2" score="3" parent_id="1" has_notes="true" tags="sky" '
    'file_url="https://img.example/2.png" created_at="Sun Dec 31 20:30:00 -0500 2023"/>'
    '<post id="x3" tags="a" file_url="https://img.example/3.png" created_at="Sun Dec 31 20:30:00 -0500 2023"/>'
    '<post id="4" tags="a" file_url="https://img.example/4.png" created_at="yesterday"/>'
    '<post id="5" tags="a" file_url="" created_at="Sun Dec 31 20:30:00 -0500 2020"/>'
    '<post id="6" tags="" file_url="https://img.example/6.PNG?77" width="10" has_children="yes" '
    'created_at="Tue Mar 03 10:00:00 +0000 2020" source="a &amp; b"/>'
    "</posts>"
)
OTHER = (
    '<?xml version="1.0" encoding="UTF-8"?><posts count="1" offset="0">'
    '<post id="6" tags="zed" file_url="https://img.example/6.PNG?77" '
    'created_at="Tue Mar 03 10:00:00 +0000 2020"/></posts>'
)
EMPTY = '<?xml version="1.0" encoding="UTF-8"?><posts count="2" offset="100"></posts>'
TRUNCATED = '<?xml version="1.0" encoding="UTF-8"?><posts count="5" offset="0"><post id="9" tags="'


def _row(tag, page, status, body, minute, error=None):
    url = f"{BASE}&tags={tag}&pid={page}&limit=100"
    when = dt.datetime(2024, 1, 2, 3, minute, tzinfo=UTC)
    return (url, tag, page, status, body, when, 1, error)


@pytest.fixture
def feed_root(spark, tmp_out):
    pages = [
        _row("ann", 0, 503, None, 1, "http 503"),
        _row("ann", 0, 200, GOOD, 2),
        _row("ann", 0, 200, GOOD, 2),
        _row("ann", 1, 200, EMPTY, 3),
        _row("bob", 0, 200, OTHER, 4),
        _row("cat", 0, 200, TRUNCATED, 5),
        _row("dog", 0, 429, "<html>Too Many Requests</html>", 6, "http 429"),
    ]
    spark.createDataFrame(pages, schemas.FEED_PAGES).write.parquet(f"{tmp_out}/feed_pages")
    spark.createDataFrame([(1, 2024, "||")], schemas.RUN_INFO).write.parquet(f"{tmp_out}/run_info")
    existing = [tuple([2] + [None] * 23)]
    spark.createDataFrame(existing, schemas.POSTS).write.parquet(f"{tmp_out}/posts")
    spark.createDataFrame([("zzz",)], schemas.COMPLETED_TAGS).write.parquet(f"{tmp_out}/completed_tags")
    tags = [("ann", 150, "artist"), ("bob", 1, "general"), ("cat", 5, None), ("dog", 0, None), ("eve", 3, None)]
    spark.createDataFrame(tags, schemas.TAG_CATALOG).write.parquet(f"{tmp_out}/tag_catalog")
    return tmp_out


def test_pages_are_parsed_in_portions_of_bounded_text():
    bodies = ["x" * (markup.PORTION_BYTES // 2)] * 5 + [None]
    batch = pa.RecordBatch.from_pydict({"page": list(range(6)), "body": pa.array(bodies, pa.string())})
    portions = [p.column("page").to_pylist() for p in markup.page_portions(batch)]
    assert portions == [[0, 1], [2, 3], [4, 5]]
    assert list(markup.page_portions(batch.slice(0, 0))) == []
