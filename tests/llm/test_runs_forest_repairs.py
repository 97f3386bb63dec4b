"""Periodic runs, nearest vectors and conversation repairs against plain restatements."""

import heapq
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagloom.llm import chat_repair
from tagloom.llm.chat_repair import COMPLETE, START, STATES, Turn, cheapest_edits, edited, repair_conversations
from tagloom.llm.periodic_runs import collapse_runs, lyndon_groups, run_digests, text_runs
from tagloom.llm.prefix_forest import PrefixForest, nearest_vectors


def test_groups_share_the_longest_lyndon_prefix():
    random.seed(1)
    for _ in range(500):
        word = [random.randrange(random.randint(1, 4)) for _ in range(random.randint(0, 12))]
        word = [sorted(set(word)).index(c) for c in word]
        lengths, group = lyndon_groups(word)
        prefixes = []
        for i in range(len(word)):
            starts = [word[i:j] for j in range(i + 1, len(word) + 1)]
            prefixes.append(max((s for s in starts if all(s < s[k:] for k in range(1, len(s)))), key=len))
        assert lengths == [len(p) for p in prefixes]
        assert all((group[i] == group[j]) == (p == q) for i, p in enumerate(prefixes) for j, q in enumerate(prefixes))


def plain_runs(words, min_words, min_repeats):
    found = set()
    for period in range(1, len(words) // min_repeats + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            stretch = words[start : start + length]
            smaller = any(stretch[d:] == stretch[:-d] for d in range(1, period))
            if i > start and length >= max(min_words, min_repeats * period) and not smaller:
                found.add((start, length, period))
            i += 1
    return sorted(found)


@pytest.mark.parametrize(("min_words", "min_repeats"), [(24, 3), (4, 3), (2, 4), (1, 3)])
def test_runs_equal_a_search_over_all_periods(min_words, min_repeats):
    random.seed(min_words)
    for _ in range(500):
        words = []
        while len(words) < 50:
            phrase = [b"%d" % random.randrange(3) for _ in range(random.randint(1, 8))]
            words += (phrase * random.randint(1, 7))[: -1 if random.random() < 0.3 else None]
        assert text_runs(words, min_words, min_repeats) == plain_runs(words, min_words, min_repeats)


def test_texts_are_collapsed(spark):
    rows = [(1, "x " + "a b\t" * 12 + "c", "?"), (2, None, "?"), (3, "", "?"), (3, "", "?"), (4, "a b c", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Runs string")
    found = collapse_runs(docs).collect()
    assert sorted((r.doc_id, [tuple(run) for run in r.runs], r.collapsed) for r in found) == [
        (1, [(1, 24, 2)], "x a b c"), (2, [], ""), (3, [], ""), (3, [], ""), (4, [], "a b c"),
    ]
    digests = {r.doc_id: r for r in run_digests(docs).collect()}
    assert tuple(digests[1])[1:6] == (1, 1, 24, 2, 12000) and tuple(digests[2])[1:6] == (0, None, None, None, None)
    assert collapse_runs(docs.limit(0)).count() == 0


def test_nearest_vectors_are_found(spark):
    random.seed(2)
    drawn = np.random.default_rng(3)
    vectors = drawn.standard_normal((400, 8)) * drawn.uniform(0.5, 2, (400, 1))
    vectors[10:40] = vectors[9]
    rows = [(i, [float(c) for c in v], "?") for i, v in enumerate(vectors)]
    odd = [(1000, None, ""), (1020, [], ""), (1040, [0.0] * 8, ""), (1060, [None] * 8, ""), (1080, [float("nan")] * 8, ""), (1100, [1.0, 2.0], None)]
    table = spark.createDataFrame(rows + rows[:3] + odd, "vec_id long, embedding array<double>, score string")
    found = nearest_vectors(table, F.col("vec_id") % 20 == 0).collect()
    hits = 0
    for q in range(0, 400, 20):
        scores = vectors @ vectors[q]
        nearest = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:20]
        got = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert [r for r, _, _ in got] == list(range(1, 21))
        assert all(abs(s - scores[i]) < 1e-9 for _, i, s in got)
        assert [(-s, i) for _, i, s in got] == sorted((-s, i) for _, i, s in got)
        hits += len({i for _, i, _ in got} & set(nearest))
    assert hits >= 0.9 * 400
    assert {r.query_id for r in found} == set(range(0, 400, 20))
    few = nearest_vectors(table.where("vec_id < 5"), F.col("vec_id") == 0).collect()
    assert sorted(r.vec_id for r in few) == [1, 2, 3, 4]
    assert nearest_vectors(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_searches_meet_each_row_once_a_tree():
    drawn = np.random.default_rng(4)
    vectors, names = drawn.standard_normal((300, 6)), np.arange(300) // 2
    vectors[50:60] *= 0.1
    forest = PrefixForest(vectors, trees=4, bits=12)
    asked, own = np.concatenate([vectors[:20], drawn.standard_normal((20, 6)), -vectors[50:52]]), np.arange(42)
    strings = np.array([forest._strings(asked, p) for p in forest.planes])
    bounds = [forest._sharing(strings, prefix) for prefix in range(13)]
    assert (sum(last - first for first, last in bounds) == 300).all()

    rows = [held[np.argsort(order)] for held, order in zip(forest.strings, forest.order)]
    for q, (places, scores) in enumerate(forest.search(asked, names, own, 5, 0.9)):
        products = vectors @ asked[q]
        for prefix in range(12, -1, -1):
            sharing = np.any([r >> 12 - prefix == s[q] >> 12 - prefix for r, s in zip(rows, strings)], axis=0)
            met = np.flatnonzero(sharing & (names != own[q]))
            nearest = met[np.argsort(-products[met])][:5]
            if len(nearest) == 5:
                angle = np.arccos(np.clip(products[nearest[-1]] / np.linalg.norm(asked[q]) / forest.longest, -1, 1))
                if (1 - (1 - angle / np.pi) ** prefix) ** 4 <= 0.1 + 1e-12:
                    break
        assert places.tolist() == nearest.tolist() and np.allclose(scores, products[nearest])
    assert [len(places) for places, _ in forest.search(asked[:2], names, own[:2], 400, 0.9)] == [298, 298]


def plain_edits(turns):
    """Dijkstra's search over cost and letters."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    open_paths, done = [(0, "", 0, "")], set()
    while True:
        cost, letters, i, last = heapq.heappop(open_paths)
        if i == len(turns) and last in ("", "a"):
            return cost, letters
        if (i, last) in done:
            continue
        done.add((i, last))
        answer = "a" if last == "u" else "u"
        heapq.heappush(open_paths, (cost + 3, letters + "I", i, answer))
        if i < len(turns):
            heapq.heappush(open_paths, (cost + 4, letters + "D", i + 1, last))
            role, fault = turns[i].role[:1], turns[i].fault
            if fault in (None, "truncated"):
                extra = 3 if fault else 0
                heapq.heappush(open_paths, (cost + 3 + extra, letters + "R", i + 1, answer))
                if role and role in follows[last]:
                    heapq.heappush(open_paths, (cost + extra, letters + "K", i + 1, role))


def drawn_turns(count):
    # Roles, texts and faults are made up for the test.
    roles, faults = ["system", "user", "assistant", "user", "assistant", "", "tool"], [None, None, None, "blank", "duplicate", "truncated"]
    return [Turn(random.choice(roles), f"t{i}", random.choice(faults), i) for i in range(count)]


def test_edits_are_the_cheapest_and_first_by_letters():
    random.seed(4)
    for _ in range(2000):
        turns = drawn_turns(random.randint(0, 9))
        assert cheapest_edits(turns) == plain_edits(turns)


@pytest.mark.parametrize("size", [1, 3, 16])
def test_blocks_and_partitions_dont_change_repairs(monkeypatch, size):
    monkeypatch.setattr(chat_repair, "BLOCK_TURNS", size)
    random.seed(size)
    for _ in range(150):
        conversations = [drawn_turns(random.randint(1, 12)) for _ in range(4)]
        rows = [{**t._asdict(), "conv_id": c} for c, turns in enumerate(conversations) for t in turns]
        cuts = [0, *sorted(random.randint(0, len(rows)) for _ in range(3)), len(rows)]
        blocks = [b for part, (i, j) in enumerate(zip(cuts, cuts[1:])) for b in chat_repair._searched(iter(rows[i:j]), part)]
        blocks.sort(key=lambda b: (b["conv_id"], b["part"], b["block"]))
        for turns, repair in zip(conversations, chat_repair._folded(iter(blocks)), strict=True):
            assert (repair["cost"], repair["audit"]) == plain_edits(turns)
            assert repair["repaired"] == "\n".join(f"{r}:{t}" for r, t in edited(turns, repair["audit"]))


def test_ways_through_a_block_exist_or_are_none():
    turns = [Turn("user", "Hi.", None)]
    assert cheapest_edits(turns, START, (START,), last=False) == (4, "D")
    assert cheapest_edits(turns, START, (STATES[1],), last=False) is None
    assert cheapest_edits([], START, COMPLETE) == (0, "")


def test_conversations_are_repaired(spark):
    # Dialogues are made up for the test; the second has every fault.
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, None, "user", " \t"), (2, 3, "user", "One?"), (2, 3, "user", "One?"), (2, 5, "assistant", "Well"), (2, 6, None, None),
        (None, 7, "assistant", "Alone."),
    ]
    turns = spark.createDataFrame([(*r, "?") for r in rows], "conv_id long, turn long, role string, text string, Cost string")
    found = {r.conv_id: tuple(r)[1:] for r in repair_conversations(turns).collect()}
    assert found[1] == (0, 0, 0, 0, 0, 0, "KKK", "system:Be brief.\nuser:Hi!\nassistant:Hello.")
    assert found[2] == (1, 2, 1, 1, 3, 15, "DKDKD", "user:One?\nassistant:Well")
    assert found[None] == (0, 0, 0, 0, 0, 3, "IK", "user:\nassistant:Alone.")
    assert repair_conversations(turns.limit(0)).count() == 0
