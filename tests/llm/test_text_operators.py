"""Operators on texts against plain restatements, over small made-up rows with odd ones among them."""

import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_identified
from tagloom.llm import class_ngrams, repeated_bytes
from tagloom.llm.class_ngrams import score_texts
from tagloom.llm.decontamination import drop_contaminated, find_benchmark_windows, remove_benchmark_spans
from tagloom.llm.languages import fit_languages, identify_languages, words_of
from tagloom.llm.licenses import TEMPLATES, build_index, find_notices, scan_licenses
from tagloom.llm.ngram_join import drop_near_duplicates, near_duplicates
from tagloom.llm.repeated_bytes import find_repeated_bytes, remove_repeated_bytes
from tagloom.llm.sentencepieces import Transducer, decode, read_model
from tagloom.llm.words import normalized_words

SCHEMA = "doc_id bigint, text string, lang string, spans string, n_words string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeinorst", k=rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up documents: copies, near copies, a shared passage, nulls, an empty and a long text."""
    passage, base = prose(1, 60), prose(2, 80)
    rows = [
        (1, base, "xx"),
        (2, base, "xx"),
        (3, base.replace(base.split()[40], "changed", 1), "xx"),
        (4, f"{prose(3, 50)} {passage} {prose(4, 50)}", "xx"),
        (5, f"{prose(5, 50)} {passage} é{prose(6, 50)}", None),
        (6, None, "xx"),
        (7, "", None),
        (8, "... !", "yy"),
        (9, prose(7, 5000), "xx"),
        (10, "Short one. Released under the MIT License.", "xx"),
        (None, prose(8, 30), None),
        (12, prose(9, 30), "xx"),
        (12, prose(9, 30), "xx"),
    ]
    return spark.createDataFrame([(*r, "old", "old") for r in rows], SCHEMA)


def test_benchmark_windows(spark, documents):
    long_item = " ".join(prose(1, 60).split()[5:20])
    items = [("a", long_item.upper()), ("b", "short, one"), ("c", None), ("d", "absent words"), (None, "")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for block_bytes in (1, 1 << 20):
        found = {r["doc_id"]: r for r in find_benchmark_windows(documents, benchmark, block_bytes=block_bytes).collect()}
        assert found[4]["hit_items"] == found[5]["hit_items"] == ["a"]
        assert [tuple(s) for s in found[4]["hit_spans"]] == [(55, 70)]
        assert found[10]["hit_items"] == ["b"] and found[6]["n_words"] == 0 and not found[9]["hit_items"]
    cleaned = {r["doc_id"]: r["text"] for r in remove_benchmark_spans(documents, benchmark).collect()}
    assert long_item not in cleaned[4] and cleaned[4].startswith(prose(3, 50)) and cleaned[6] is None
    kept = drop_contaminated(documents, benchmark)
    assert kept.columns == documents.columns and kept.count() == documents.count() - 3


def test_repeated_bytes(spark, documents):
    length, rows = 200, documents.select("doc_id", "text").collect()
    texts = [(r["text"] or "").encode() for r in rows]
    times: dict[bytes, int] = {}
    for t in texts:
        for i in range(len(t) - length + 1):
            times[t[i : i + length]] = times.get(t[i : i + length], 0) + 1
    expected = []
    for r, t in zip(rows, texts):
        covered = {k for i in range(len(t) - length + 1) if times[t[i : i + length]] > 1 for k in range(i, i + length)}
        expected.append((r["doc_id"] or 0, len(covered)))
    found = find_repeated_bytes(documents).collect()
    measured = [(r["doc_id"] or 0, sum(s["end"] - s["start"] for s in r["spans"] or [])) for r in found]
    assert sorted(measured) == sorted(expected) and sum(n for _, n in expected) > 1000
    kept = remove_repeated_bytes(documents)
    assert kept.columns == documents.columns
    assert {1, 2}.isdisjoint(r["doc_id"] for r in kept.collect()) and kept.where("doc_id IN (6, 7)").count() == 2


def covered_runs(texts: list[bytes], length: int) -> list[list[tuple[int, int]]]:
    """Per text, the maximal runs of bytes below windows that start more than once."""
    times = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    runs = []
    for t in texts:
        found: list[tuple[int, int]] = []
        for i in (i for i in range(len(t) - length + 1) if times[t[i : i + length]] > 1):
            start = found.pop()[0] if found and i <= found[-1][1] else i
            found.append((start, i + length))
        runs.append(found)
    return runs


@pytest.mark.parametrize("group_segments", [repeated_bytes.GROUP_SEGMENTS, 0])
def test_repeated_bytes_shuffle_texts_once(documents, monkeypatch, group_segments):
    monkeypatch.setattr(repeated_bytes, "GROUP_SEGMENTS", group_segments)
    found = find_repeated_bytes(documents)
    rows = found.collect()
    expected = covered_runs([(r["text"] or "").encode() for r in rows], 200)
    assert [[tuple(s) for s in r["spans"] or []] for r in rows] == expected and sum(map(len, expected)) > 5
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Scan ExistingRDD") == 1 and "ReusedExchange [doc_id" in plan


def test_near_duplicates(spark, documents):
    def grams(text):
        words = normalized_words(text)
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    rows = [(r["doc_id"], grams(r["text"])) for r in documents.collect()]
    links = [sum(len(a & b) >= 0.8 * len(a | b) > 0 for j, (_, b) in enumerate(rows) if i != j) for i, (_, a) in enumerate(rows)]
    found = near_duplicates(documents).collect()
    assert sorted((r["doc_id"] or 0, r["n_links"]) for r in found) == sorted((i or 0, n) for (i, _), n in zip(rows, links))
    assert {r["class_id"] for r in found if r["doc_id"] in (1, 2, 3)} == {1}
    kept = drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 4, 5, 6, 7, 8, 9, 10, 12]


def test_languages_held_out(spark, documents):
    data = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    model = fit_languages(data.where("doc_id % 4 != 2"))
    held_out = identify_languages(data.where("doc_id % 4 = 2"), model)
    assert held_out.where("lang_pred = lang").count() > 0.97 * held_out.count()
    odd = {r["doc_id"]: r for r in identify_languages(documents, model).collect()}
    assert all(odd[i]["lang_pred"] == "und" and odd[i]["score"] == 0 for i in (6, 7, 8))
    assert identify_languages(documents, fit_languages(documents.limit(0))).where("lang_pred != 'und'").count() == 0


def test_documents_stay_if_no_language_is_known(spark, documents):
    unlabelled = documents.withColumn("lang", F.lit(None).cast("string"))
    kept = keep_identified(spark, unlabelled, "")
    assert kept.columns == documents.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 2, 3, 4, 5, 9, 10, 12, 12]


def test_class_scores_beat_single_words(spark, documents):
    data = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    scored = score_texts(data, F.col("doc_id") % 5 != 1).where("doc_id % 5 = 1")
    total = scored.selectExpr("sum(score) AS score", "sum(base_score) AS base").first()
    assert total["base"] < total["score"] < 0
    odd = {r["doc_id"]: r for r in score_texts(documents, F.lit(False)).collect()}
    assert odd[6]["n_tokens"] == 1 and odd[9]["n_known"] == 0 and odd[9]["train_tokens"] == 0


def test_rare_words_join_the_class_of_their_neighbours(spark, monkeypatch):
    """Made-up sentences of frequent and of rare nouns and verbs; the rare ones all end alike."""
    monkeypatch.setattr(class_ngrams, "UNIT_WORDS", 7)
    rows = [(f"the {noun} can {verb}",) for noun in ("dog", "cat") for verb in ("run", "eat") for _ in range(50)]
    rows += [(f"the n{k}xx can v{k}xx",) for k in range(20)]
    training = spark.createDataFrame(rows, "text string")
    words = class_ngrams.cluster_words(training, class_ngrams._word_counts(training), classes=6)
    found = {bytes(r["word"]).decode(): (r["class"], r["count"]) for r in words.collect()}
    assert len(found) == 2 * 20 + 7 and found["n3xx"][1] == 1 and found["dog"][0] != found["run"][0]
    assert {found[f"n{k}xx"][0] for k in range(1, 20)} == {found["dog"][0]}
    assert {found[f"v{k}xx"][0] for k in range(1, 20)} == {found["run"][0]}


def test_scores_do_not_depend_on_the_words_held(spark, documents, monkeypatch):
    def scores():
        rows = score_texts(documents, F.col("doc_id") < 10).collect()
        return sorted((r["doc_id"] or 0, r["n_known"], round(r["base_score"], 6), round(r["score"], 6)) for r in rows)

    expected = scores()
    monkeypatch.setattr(class_ngrams, "HELD_WORDS", 50)
    assert scores() == expected


def test_licenses(documents):
    found = {r["doc_id"]: r["notices"] for r in scan_licenses(documents).collect()}
    assert [(n["license"], n["first"], n["end"], n["coverage"]) for n in found[10]] == [("MIT", 2, 7, 1.0)]
    assert not any(found[i] for i in (1, 6, 7, 9))


def test_licenses_are_told_apart():
    """Made-up notices of licenses that differ in a word."""
    gnu = (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published "
        "by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    )
    notices = {
        "Licensed under CC BY-ND 4.0": ["CC-BY-ND-4.0"],
        "Licensed under CC BY 4.0": ["CC-BY-4.0"],
        "under a Creative Commons Attribution-ShareAlike 3.0 Unported License": ["CC-BY-SA-3.0"],
        "Licensed under CC BY-XY 4.0": [],
        gnu.format("General Public License", "2"): ["GPL-2.0"],
        gnu.format("General Public License", "3"): ["GPL-3.0"],
        gnu.format("Lesser General Public License", "2.1"): ["LGPL-2.1"],
        gnu.format("Lesser General Public License", "3"): ["LGPL-3.0"],
        gnu.format("Affero General Public License", "3"): ["AGPL-3.0"],
        "SPDX-License-Identifier: MIT-0": ["MIT-0"],
    }
    index = build_index(TEMPLATES)
    assert {text: [n["license"] for n in find_notices(index, text)] for text in notices} == notices
    own = {name: {n["license"] for t in templates for n in find_notices(index, t)} for name, templates in TEMPLATES.items()}
    assert own == {name: {name} for name in TEMPLATES}


def test_pieces_equal_the_library():
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, library = read_model(path), sentencepiece.SentencePieceProcessor(model_file=path)
    transducer, rng = Transducer(model), random.Random(1)
    parts = [" "] * 6 + list("etaoinshr .,\n\t") + ["é", "你", "▁", "😀", "()", "   ", " the", "ing", "\x00"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 30)))
        ids = transducer.encode(text).tolist()
        assert ids == library.encode(text)
        assert decode(model, ids) == re.sub("▁", " ", text)


def test_words_keep_their_marks_and_numbers_are_no_letters(spark):
    assert words_of("हिन्दी, cafe\u0301!") == ["हिन्दी", "cafe\u0301"]
    assert words_of("½ ² ① Ⅷ 12 \u0301 _") == []
    # Two made-up languages of two words each.
    rows = [(i, text, lang) for i, (text, lang) in enumerate([("हिन्दी भाषा", "hi"), ("kitap ev", "tr")] * 4)]
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert "हिन्दी" in model.words and model.predict("हिन्दी")[0] == "hi"
    assert model.predict("½ ²") == model.predict(None) == ("und", 0.0)
