"""Benchmark decontamination: find word windows of test items in training texts.

The windows of the benchmark travel to the executors as hash sets of a bounded
size; each document is scanned in place, so no text is shuffled. Benchmarks
over the bound are scanned in several passes of the same row, block by block.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm.columns import add_columns, texts
from tagloom.llm.words import normalized_words
from tagloom.session import configure

WINDOW_WORDS = 10
#: Text of the benchmark items whose windows are broadcast together. A window
#: takes about 100 bytes of index for each word of text.
BLOCK_BYTES = 4 << 20

_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


@dataclass
class WindowSet:
    """All windows of one length: ids of their words, rolling hashes in order, owners."""

    words: np.ndarray
    hashes: np.ndarray
    items: list[list]


@dataclass
class BenchmarkIndex:
    """Windows of a block of items over the numbered words of these items."""

    vocabulary: dict[bytes, int]
    powers: np.ndarray
    sets: dict[int, WindowSet]


def _window_hashes(ids: np.ndarray, length: int, multiplier: np.ndarray) -> np.ndarray:
    total = np.zeros(max(len(ids) - length + 1, 0), dtype=np.uint64)
    for k in range(length):
        total += ids[k : k + len(total)] * multiplier[k]
    return total


def build_index(items: list[tuple[object, str | None]], window: int = WINDOW_WORDS) -> BenchmarkIndex:
    """Index of the windows of ``(item id, text)`` pairs; items without words have none."""
    vocabulary: dict[bytes, int] = {}
    owners: dict[int, dict[tuple[int, ...], list]] = {}
    for item, text in items:
        ids = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in normalized_words(text)]
        length = min(window, len(ids))
        for start in range(len(ids) - length + 1 if ids else 0):
            named = owners.setdefault(length, {}).setdefault(tuple(ids[start : start + length]), [])
            if item not in named:
                named.append(item)
    seed = 1
    while True:  # until no two windows of a length share a hash
        powers = np.random.default_rng(seed).integers(1, 2**63, window, dtype=np.uint64) | np.uint64(1)
        sets = {}
        for length, windows in owners.items():
            words = np.array(list(windows), dtype=np.uint64)
            hashes = (words * powers[:length]).sum(axis=1, dtype=np.uint64)
            order = np.argsort(hashes)
            named = list(windows.values())
            sets[length] = WindowSet(words[order], hashes[order], [named[k] for k in order])
        if all((s.hashes[1:] != s.hashes[:-1]).all() for s in sets.values()):
            return BenchmarkIndex(vocabulary, powers, sets)
        seed += 1


def scan(index: BenchmarkIndex, documents: list[str | None]) -> list[tuple[int, np.ndarray, list]]:
    """Per document: number of words, mask of words inside a window, items found."""
    split = [normalized_words(t) for t in documents]
    get = index.vocabulary.get
    # One word id 0, which no window has, closes each document.
    sizes = np.array([len(w) + 1 for w in split], dtype=np.int64)
    ends = np.cumsum(sizes)
    ids = np.zeros(int(ends[-1]) if len(ends) else 0, dtype=np.uint64)
    for words, end in zip(split, ends.tolist(), strict=True):
        ids[end - 1 - len(words) : end - 1] = np.fromiter(map(get, words, repeat(0)), np.uint64, len(words))
    hit = np.zeros(len(ids), dtype=bool)
    found: list[list] = [[] for _ in documents]
    for length, windows in index.sets.items():
        hashes = _window_hashes(ids, length, index.powers)
        at = np.minimum(np.searchsorted(windows.hashes, hashes), len(windows.hashes) - 1)
        starts = np.flatnonzero(windows.hashes[at] == hashes)
        at = at[starts]
        same = np.ones(len(starts), dtype=bool)
        for k in range(length):
            same &= ids[starts + k] == windows.words[at, k]
        starts, at = starts[same], at[same]
        for k in range(length):
            hit[starts + k] = True
        owners = np.searchsorted(ends, starts, side="right")
        for document, window in np.unique(np.stack([owners, at], axis=1), axis=0).tolist():
            found[document].extend(windows.items[window])
    return [
        (len(words), hit[end - 1 - len(words) : end - 1], items)
        for words, end, items in zip(split, ends.tolist(), found, strict=True)
    ]


def _runs(mask: np.ndarray) -> np.ndarray:
    """Start and end of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8)))
    return edges.reshape(-1, 2)


def _item_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple[str, str]]]:
    """The items in blocks of about ``block_bytes`` of text, one at a time on the driver."""
    block, size = [], 0
    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    for item, text in rows.toLocalIterator():
        if block and size + len(text or "") > block_bytes:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += len(text or "")
    yield block


def find_benchmark_windows(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``documents`` with ``n_words``, ``hit_spans`` and ``hit_items``.

    ``hit_spans`` holds the disjoint runs ``[first word, end)`` of words that
    lie inside an occurrence of a window, in order; ``hit_items`` the distinct
    ids, as text and sorted, of the items whose windows occur. An item with
    fewer words than ``window`` is one window as a whole. A null or wordless
    text has no words and no hits; a null or wordless item has no windows; an
    item without an id marks words but isn't listed. Equal rows are scanned
    alike, other columns stay, and columns with the names of the new ones are
    replaced.
    """
    context = documents.sparkSession.sparkContext
    added = "n_words bigint, hit_spans array<struct<first: int, end: int>>, hit_items array<string>"
    result = documents
    for number, block in enumerate(_item_blocks(benchmark, block_bytes)):
        shared = context.broadcast(build_index(block, window))

        def task(shared=shared, merge=number > 0):
            def compute(batch: pa.RecordBatch) -> list:
                counts, spans, items = [], [], []
                before = (
                    zip(texts(batch, "hit_spans"), texts(batch, "hit_items"), strict=True)
                    if merge
                    else repeat(([], []))
                )
                for (n, hit, found), (old_spans, old_items) in zip(scan(shared.value, texts(batch)), before):
                    for span in old_spans:
                        hit[span["first"] : span["end"]] = True
                    counts.append(n)
                    spans.append([{"first": a, "end": b} for a, b in _runs(hit).tolist()])
                    items.append(sorted({i for i in found if i is not None} | set(old_items), key=str.encode))
                return [counts, spans, items]

            return compute

        result = add_columns(result, added, task)
    return result


def cut_spans(text: str | None, spans: list[dict]) -> str | None:
    """``text`` without the words of ``spans`` and what lies between them."""
    if not text or not spans:
        return text
    raw = text.encode()
    words = [m.span() for m in _WORD.finditer(raw)]
    kept, at = [], 0
    for span in spans:
        kept.append(raw[at : words[span["first"]][0]])
        at = words[span["end"] - 1][1]
    return b"".join([*kept, raw[at:]]).decode()


def _set_aside(documents: DataFrame) -> tuple[DataFrame, list]:
    """``text`` next to a struct of all other columns, and the columns that undo this."""
    packed = documents.select("text", F.struct("*").dropFields("text").alias("_rest"))
    return packed, [F.col("text") if c == "text" else F.col("_rest")[c].alias(c) for c in documents.columns]


def remove_benchmark_spans(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``documents`` with every benchmark passage cut from ``text``, other columns unchanged."""

    def task():
        return lambda batch: [list(map(cut_spans, texts(batch), texts(batch, "hit_spans")))]

    packed, unpacked = _set_aside(documents)
    found = find_benchmark_windows(packed, benchmark, window)
    return add_columns(found, "text string", task).select(*unpacked)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``documents`` without those that hold a benchmark window, columns unchanged."""
    packed, unpacked = _set_aside(documents)
    return find_benchmark_windows(packed, benchmark, window).where(F.size("hit_spans") == 0).select(*unpacked)


def benchmark_overlap(spark: SparkSession, data: str) -> DataFrame:
    """How much of each document repeats the benchmark, and a digest of the items found."""
    configure(spark)
    documents = spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "text")
    found = find_benchmark_windows(documents, spark.read.parquet(f"{data}/benchmark.parquet"))
    hits = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    return found.select(
        "doc_id",
        "n_words",
        hits.alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        (F.size("hit_spans") > 0).alias("contaminated"),
    )
