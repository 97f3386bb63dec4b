"""Stretches of text that repeat one phrase over and over, by Baier's grouping.

A run is a maximal stretch of words with a period: every word equals the one a
period later. The first phase of Baier's suffix sorter groups all suffixes of a
text by their longest Lyndon prefix. Done under an order of the words and under
its reverse, it finds the Lyndon root of every run of three periods or more: the
root recurs right after itself, so two places in one group lie as far apart as
their prefix is long. Extending both places by their longest common extension
gives the whole run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.llm.columns import add_columns, texts

MIN_WORDS = 24
MIN_REPEATS = 3

Run = tuple[int, int, int]


def lyndon_groups(ranks: list[int]) -> tuple[list[int], list[int]]:
    """Per suffix of ``ranks``, the length of its longest Lyndon prefix and a group number.

    Suffixes have the same group if they have the same such prefix. ``ranks``
    holds numbers from 0 up, none of them left out.

    Groups are taken from the greatest down. A suffix whose group is done
    leaves a linked list of the text, so its neighbours in the list are the
    nearest suffixes in smaller groups. The one before it takes up its prefix:
    it moves to a new group, the next greater after its own.
    """
    n = len(ranks)
    lengths, group = [0] * n, list(ranks)
    # Place n stands for the end of the text, and as -1 for its start.
    before, after = [*range(-1, n - 1), -1], [*range(1, n + 1), 0]
    members: list[list[int]] = [[] for _ in range(max(ranks, default=-1) + 1)]
    for i, rank in enumerate(ranks):
        members[rank].append(i)
    sizes = [len(m) for m in members]
    lower, upper = [*range(-1, len(members) - 1)], [*range(1, len(members)), -1]
    current = len(members) - 1
    while current >= 0:
        taken: dict[int, int] = {}
        for i in sorted(i for i in members[current] if group[i] == current):
            left, right = before[i], after[i]
            lengths[i] = right - i
            after[left], before[right] = right, left
            if left >= 0:
                taken[left] = taken.get(left, 0) + 1
        moves: dict[tuple[int, int], list[int]] = {}
        for i, times in taken.items():
            moves.setdefault((-times, group[i]), []).append(i)
        for (_, old), moved in sorted(moves.items()):
            if len(moved) == sizes[old]:
                continue
            new, above = len(members), upper[old]
            sizes[old] -= len(moved)
            members.append(moved), sizes.append(len(moved)), lower.append(old), upper.append(above)
            lower[above], upper[old] = new, new
            for i in moved:
                group[i] = new
        current = lower[current]
    return lengths, group


def common_extension(words: np.ndarray, i: int, j: int, step: int) -> int:
    """How many words are equal from ``i`` and ``j`` (i < j) on, forwards (step 1) or backwards (-1)."""
    limit = len(words) - j if step > 0 else i + 1
    done, width = 0, 32
    while done < limit:
        width = min(2 * width, limit - done)
        if step > 0:
            equal = words[i + done : i + done + width] == words[j + done : j + done + width]
        else:
            equal = words[i - done - width + 1 : i - done + 1][::-1] == words[j - done - width + 1 : j - done + 1][::-1]
        if not equal.all():
            return done + int(equal.argmin())
        done += width
    return done


def runs_of(words: np.ndarray, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> list[Run]:
    """``(start, length, period)`` of the runs among numbered words, by start and period."""
    _, ranks = np.unique(words, return_inverse=True)
    found = set()
    for order in (ranks, ranks.max(initial=0) - ranks):
        lengths, group = lyndon_groups(order.tolist())
        for i, period in enumerate(lengths):
            j = i + period
            if j >= len(group) or group[j] != group[i] or (i >= period and group[i - period] == group[i]):
                continue
            start = i - common_extension(words, i - 1, j - 1, -1) if i else i
            length = j + common_extension(words, i, j, 1) - start
            if length >= max(min_words, min_repeats * period):
                found.add((start, length, period))
    return sorted(found)


def _repeated_stretches(hashes: np.ndarray, window: int, least: int) -> list[tuple[int, int]]:
    """Bounds of the stretches of ``least`` words or more whose every window occurs twice in the text."""
    if len(hashes) < least:
        return []
    grams = np.zeros(len(hashes) - window + 1, dtype=np.uint64)
    for k in range(window):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + len(grams)]
    ordered = np.sort(grams)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return []
    place = np.minimum(np.searchsorted(twice, grams), len(twice) - 1)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], twice[place] == grams, [False]])))
    return [(a, b + window - 1) for a, b in edges.reshape(-1, 2).tolist() if b + window - 1 - a >= least]


def text_runs(words: list[bytes], min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> list[Run]:
    """``(start, length, period)`` of the runs in a text's ``words``.

    Each window of a run recurs a period later or earlier, up to a length that
    the least run allows. So only stretches of repeated windows are grouped;
    a run lies in one of them as a whole.
    """
    window = int(min_words * (1 - 2 / min_repeats)) + 1
    hashes = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)
    found = []
    for first, end in _repeated_stretches(hashes, window, min_words):
        numbers: dict[bytes, int] = {}
        stretch = np.array([numbers.setdefault(w, len(numbers)) for w in words[first:end]])
        found += [(first + start, length, period) for start, length, period in runs_of(stretch, min_words, min_repeats)]
    return sorted(found)


def collapsed(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """``words`` with one period left of every run."""
    kept = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return [words[i] for i in np.flatnonzero(kept)] if runs else words


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """``docs`` with ``runs`` (start, length, period) and ``collapsed`` for each ``text``.

    Words are what ASCII white space separates, numbered from 0. A run has at
    least ``min_words`` words and ``min_repeats`` (3 or more) periods, and no
    neighbouring word continues it. ``runs`` are ordered by start, then
    period. ``collapsed`` is the text without the words that a run repeats
    after its first period, joined by single spaces.

    A null or empty text has no runs and collapses to the empty text. Rows are
    treated one by one, repeated ones alike; an empty table stays empty.
    Further columns are kept, but for those named ``runs`` or ``collapsed``.
    """
    if min_repeats < 3 or min_words < 1:
        raise ValueError("runs are found from one word and three periods up")

    def task():
        def compute(batch: pa.RecordBatch) -> list:
            runs, rest = [], []
            for text in texts(batch):
                words = (text or "").encode().split()
                found = text_runs(words, min_words, min_repeats)
                runs.append([dict(zip(("start", "length", "period"), run)) for run in found])
                rest.append(b" ".join(collapsed(words, found)).decode())
            return [runs, rest]

        return compute

    return add_columns(docs, "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string", task)


def strongest_run(runs: Column) -> Column:
    """Of ``runs`` in order, the first with the most periods, as an exact fraction; null if none."""
    return F.reduce(
        runs,
        F.get(runs, F.lit(0)),
        lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best),
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): number of runs, the strongest one, and digests.

    ``runs_sha256`` is taken over a line ``start,length,period`` for each run,
    ``collapsed_sha256`` over the collapsed text, so two versions of a corpus
    can be compared without their texts. A text without runs has a null
    strongest run. Rows are as defined by ``collapse_runs``.
    """
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = collapse_runs(docs.select("doc_id", "text")).withColumn("best", strongest_run(F.col("runs")))
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        *(F.col("best")[c].alias(c) for c in ("start", "length", "period")),
        F.floor(F.lit(1000) * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
