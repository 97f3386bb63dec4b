"""Removal of long byte strings that occur more than once in a corpus.

Windows of ``length`` bytes are grouped by hashes, from coarse to fine, and
whatever is still together after the last pass is a repeated window. No
suffixes are sorted. A window leaves as soon as it is alone in its group, so
later passes see little text.

1. The windows of a document that share their least gram (by hash, among all
   grams inside the window) are neighbours and form a segment. The gram's hash
   is its digit. It depends on the window's bytes alone, so equal windows
   have equal digits at equal places. One row stands for about 70 windows.
2. Segments with equal digits and equal bytes throughout are repeated as a
   whole. This needs counts only.
3. For the others, the bytes of one segment of each kind are fetched, and
   their windows are compared with those behind the same digit.

Texts are by far the largest rows. They are shuffled once, whatever their number:
the segments are cut from the same shuffled texts that receive the spans in the end.
"""

from __future__ import annotations

import hashlib
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm.columns import add_columns, texts
from tagloom.session import configure, work_dir

WINDOW_BYTES = 200
GRAM_BYTES = 40
#: Segments whose windows a task compares on average. A segment has about 70.
TASK_SEGMENTS = 10_000
#: Kinds of segments behind one digit up to which they share a task. The windows
#: of larger groups are compared by a shuffle instead.
GROUP_SEGMENTS = 50_000
#: Columns by which a text is known.
_KEY = ["id", "text_hash"]

_BASE = 0x9E3779B97F4A7C15
_PLACE_BITS = np.uint64(30)


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, ``2**bits`` of each."""
    inverse = pow(_BASE, -1, 2**64)
    return tuple(np.cumprod(np.full(1 << bits, b, dtype=np.uint64)) for b in (_BASE, inverse))


_BYTE_VALUES = np.random.default_rng(3).integers(1, 2**63, 256, dtype=np.uint64)


class RollingHash:
    """64-bit hashes of any substrings of ``raw`` in constant time each."""

    def __init__(self, raw: np.ndarray):
        up, self.down = _powers(max(16, len(raw).bit_length()))
        self.sums = np.zeros(len(raw) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[raw] * up[: len(raw)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        value = (self.sums[ends] - self.sums[starts]) * self.down[starts]
        return (value ^ (value >> np.uint64(32))) * np.uint64(_BASE)

    def all(self, length: int) -> np.ndarray:
        """Hashes of all substrings of one length."""
        value = (self.sums[length:] - self.sums[:-length]) * self.down[: len(self.sums) - length]
        return (value ^ (value >> np.uint64(32))) * np.uint64(_BASE)


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    blocks = np.full((-(-len(values) // width), width), np.iinfo(np.uint64).max, dtype=np.uint64)
    blocks.ravel()[: len(values)] = values
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: len(values) - width + 1], ahead[width - 1 : len(values)])


def segments(raw: bytes, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Digit, hash of all bytes, first window start and number of windows of each segment."""
    data = np.frombuffer(raw, dtype=np.uint8)
    hashes = RollingHash(data)
    grams = hashes.all(gram)
    place = np.arange(len(grams), dtype=np.uint64)
    least = _sliding_least((grams >> _PLACE_BITS << _PLACE_BITS) | place, length - gram + 1)
    at = (least & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    count = np.diff(first, append=len(at))
    whole = hashes.of(first, first + count - 1 + length)
    whole ^= ((at[first] - first) * 1024 + count).astype(np.uint64) * np.uint64(_BASE)
    return grams[at[first]].view(np.int64), whole.view(np.int64), first, count


def repeated_windows(held: list[bytes], digits: np.ndarray, length: int) -> list[list[dict]]:
    """Per segment, the runs of windows that another segment of the same digit, or itself, repeats."""
    counts = np.fromiter(map(len, held), np.int64, len(held)) - length + 1
    owner = np.repeat(np.arange(len(held), dtype=np.int32), counts)
    offset = (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)).astype(np.int32)
    keys = [RollingHash(np.frombuffer(raw, dtype=np.uint8)).all(length) for raw in held]
    keys = np.concatenate([*keys, np.empty(0, np.uint64)]) ^ digits.view(np.uint64)[owner]
    _, kind, times = np.unique(keys, return_inverse=True, return_counts=True)
    found = np.flatnonzero(times[kind] > 1)
    runs: list[list[dict]] = [[] for _ in held]
    breaks = np.flatnonzero((np.diff(found) != 1) | (np.diff(owner[found]) != 0)) + 1
    for run in np.split(found, breaks) if len(found) else []:
        runs[owner[run[0]]].append({"skip": int(offset[run[0]]), "count": len(run)})
    return runs


def merged_spans(starts: list[int], counts: list[int], length: int) -> list[dict]:
    """Maximal byte runs covered by windows, given as runs of ``counts`` starts each."""
    spans: list[dict] = []
    for start, count in sorted(zip(starts, counts, strict=True)):
        end = start + count - 1 + length
        if spans and start <= spans[-1]["end"]:
            spans[-1]["end"] = max(end, spans[-1]["end"])
        else:
            spans.append({"start": start, "end": end})
    return spans


def without_spans(text: str | None, spans: list[dict] | None) -> bytes:
    """The UTF-8 bytes of ``text`` outside ``spans``."""
    raw, kept, at = (text or "").encode(), [], 0
    for span in spans or []:
        kept.append(raw[at : span["start"]])
        at = span["end"]
    return b"".join([*kept, raw[at:]])


def _segment_bytes(keyed: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The bytes of the segments ``wanted`` (digit, id, text_hash, start, count), one row each.

    Whole rows of ``keyed`` go to the tasks, unused columns included. So the
    shuffle of the texts equals that of a later join to all columns on the same
    key, and within one query Spark runs it once for both.
    """

    def task():
        def compute(batch: pa.RecordBatch) -> list:
            held = []
            for text, parts in zip(texts(batch), texts(batch, "spans"), strict=True):
                raw = text.encode()
                ends = [p["start"] + p["count"] - 1 + length for p in parts]
                held.append([{**p, "bytes": raw[p["start"] : end]} for p, end in zip(parts, ends, strict=True)])
            return [held]

        return compute

    lists = wanted.groupBy(*_KEY).agg(F.collect_list(F.struct("digit", "start", "count")).alias("spans"))
    rows = keyed.hint("shuffle_merge").join(lists, _KEY).dropDuplicates(_KEY)
    held = "spans array<struct<digit: bigint, start: int, count: int, bytes: binary>>"
    return add_columns(rows, held, task, keep=_KEY).select(*_KEY, F.inline("spans"))


def find_repeated_bytes(documents: DataFrame, length: int = WINDOW_BYTES, gram: int = GRAM_BYTES) -> DataFrame:
    """``documents`` (doc_id, text, ...) with ``spans``: the byte runs that repeated strings cover.

    A byte is covered if a string of ``length`` bytes around it also starts
    anywhere else, in the same text or another one, overlaps included.
    ``spans`` holds the maximal runs ``[start, end)`` of covered bytes in
    order; it is null for a text without any, such as a null or short one. A
    repeated row repeats its text. Other columns stay, of any type that Arrow
    holds; a column named ``spans``, ``id`` or ``text_hash`` is replaced or dropped.
    """
    spark = documents.sparkSession
    folder = work_dir(spark, "repeated-bytes")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    # Rows are known by id and text; a null id stands apart from all others.
    unnamed = F.lit(-(2**63)).cast("bigint")
    keyed = documents.drop("spans").withColumns(
        {"id": F.coalesce(F.col("doc_id").cast("bigint"), unnamed), "text_hash": F.xxhash64("text")}
    )

    def task():
        def compute(batch: pa.RecordBatch) -> list:
            found = [
                list(zip(*(column.tolist() for column in segments(raw, length, gram)), strict=True))
                if len(raw) >= length
                else []
                for raw in ((t or "").encode() for t in texts(batch))
            ]
            return [[[dict(zip(("digit", "whole", "start", "count"), s)) for s in rows] for rows in found]]

        return compute

    parts = "parts array<struct<digit: bigint, whole: bigint, start: int, count: int>>"
    cut = add_columns(keyed.select("id", "text_hash", "text"), parts, task, keep=["id", "text_hash"])
    cut = cut.select("id", "text_hash", F.inline("parts"))

    # First pass: digits that occur once end here. With the others in a table of
    # their own, the join can split the rows of a very common digit over tasks.
    digits = cut.groupBy("digit").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("digit")
    alike = written(cut.join(written(digits, "digits"), "digit"), "alike")

    # Second pass: kinds of segments, by all of their bytes.
    kinds = written(
        alike.groupBy("digit", "whole").agg(
            F.count(F.lit(1)).alias("times"), F.min(F.struct("id", "text_hash", "start", "count")).alias("one")
        ),
        "kinds",
    )
    whole = alike.join(kinds.where("times > 1").select("digit", "whole"), ["digit", "whole"])

    # Third pass: windows of the kinds that share their digit with others.
    rivals = kinds.groupBy("digit").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    fetched = written(kinds.join(rivals, "digit").select("digit", "times", "kinds", "one.*"), "fetched")
    tasks = max(1, fetched.count() // TASK_SEGMENTS)

    def compare(table: pa.Table) -> pa.Table:
        runs = repeated_windows(table.column("bytes").to_pylist(), table.column("digit").to_numpy(), length)
        kind = pa.list_(pa.struct([("skip", pa.int32()), ("count", pa.int32())]))
        return table.select(["id", "text_hash", "start"]).append_column("runs", pa.array(runs, kind))

    near = (
        _segment_bytes(keyed, fetched.where(F.col("kinds") <= GROUP_SEGMENTS), length)
        .groupBy(F.pmod(F.xxhash64("digit"), F.lit(tasks)).alias("task"))
        .applyInArrow(compare, "id bigint, text_hash bigint, start int, runs array<struct<skip: int, count: int>>")
        .select("id", "text_hash", "start", F.inline("runs"))
        .select("id", "text_hash", (F.col("start") + F.col("skip")).alias("start"), "count")
    )
    windows = (
        _segment_bytes(keyed, fetched.where(F.col("kinds") > GROUP_SEGMENTS), length)
        .withColumn("skip", F.explode(F.sequence(F.lit(0), F.col("count") - 1)))
        .select("id", "text_hash", F.col("start") + F.col("skip"), F.md5(F.substring("bytes", F.col("skip") + 1, F.lit(length))))
        .toDF("id", "text_hash", "start", "window")
    )
    again = windows.groupBy("window").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    crowded = windows.join(again, "window").select("id", "text_hash", "start", F.lit(1).alias("count"))

    def merge():
        def compute(batch: pa.RecordBatch) -> list:
            runs = zip(texts(batch, "starts"), texts(batch, "counts"), strict=True)
            return [[merged_spans(starts, counts, length) for starts, counts in runs]]

        return compute

    columns = ["id", "text_hash", "start", "count"]
    runs = whole.select(*columns).union(near).union(crowded).groupBy(*_KEY)
    runs = runs.agg(F.collect_set(F.struct("start", "count")).alias("runs"))
    runs = runs.select("id", "text_hash", F.col("runs.start").alias("starts"), F.col("runs.count").alias("counts"))
    spans = add_columns(runs, "spans array<struct<start: int, end: int>>", merge, keep=_KEY)
    return keyed.hint("shuffle_merge").join(spans, _KEY, "left").drop(*_KEY)


def remove_repeated_bytes(documents: DataFrame, length: int = WINDOW_BYTES) -> DataFrame:
    """``documents`` without the bytes that ``find_repeated_bytes`` finds, nor texts left empty by that.

    What remains of a character cut in two goes as well. Columns stay the same.
    """

    def task():
        def compute(batch: pa.RecordBatch) -> list:
            rows = zip(texts(batch), texts(batch, "spans"), strict=True)
            return [[without_spans(t, s).decode(errors="ignore") if s else t for t, s in rows]]

        return compute

    packed = documents.select("doc_id", "text", F.struct("*").dropFields("text").alias("_rest"))
    found = add_columns(find_repeated_bytes(packed, length), "text string", task)
    found = found.where("spans IS NULL OR text != ''")
    return found.select(*[F.col("text") if c == "text" else F.col("_rest")[c].alias(c) for c in documents.columns])


def repeated_byte_removal(spark: SparkSession, data: str) -> DataFrame:
    """How much of each document repeated strings of 200 bytes cover, and a digest of the rest."""
    configure(spark)

    def task():
        def compute(batch: pa.RecordBatch) -> list:
            rows = list(zip(texts(batch), texts(batch, "spans"), strict=True))
            return [
                [len((t or "").encode()) for t, _ in rows],
                [sum(s["end"] - s["start"] for s in spans or []) for _, spans in rows],
                [len(spans or []) for _, spans in rows],
                [hashlib.sha256(without_spans(*row)).hexdigest() for row in rows],
            ]

        return compute

    documents = spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "text")
    added = "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    return add_columns(find_repeated_bytes(documents), added, task, keep=["doc_id"])
