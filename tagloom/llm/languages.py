"""Language identification by words first, character n-grams for the rest.

A word seen in training votes with its log frequency in each language. A word
never seen falls back to its character n-grams, from the longest to shorter
ones until some are known. The language with the best mean vote wins.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass, field
from itertools import chain, count

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.hashing import hash_below
from tagloom.llm.columns import add_columns, texts
from tagloom.session import configure

UNDETERMINED = "und"
LONGEST_GRAM = 5
#: Expected number of labelled documents per language that the model learns
#: from. It bounds the model's size, whatever the size of the corpus.
TRAINING_DOCUMENTS = 2_000
#: Log10 frequency of what a language doesn't have but another one does.
ABSENT = -7.0
#: Words that count as independent evidence at most when votes become a probability.
EVIDENCE_WORDS = 20
#: Unseen words whose n-grams a task remembers.
_REMEMBERED = 100_000

#: Letters with the marks that belong to them, such as vowel signs.
_LETTERS = regex.compile(r"\p{M}*\p{L}[\p{L}\p{M}]*")


def words_of(text: str | None) -> list[str]:
    """Lower-case runs of letters and their marks."""
    return _LETTERS.findall(text.lower()) if text else []


def _grams(word: str, length: int) -> list[str]:
    """Character n-grams of a word with its ends marked; single letters without the marks."""
    marked = f" {word} " if length > 1 else word
    return [marked[i : i + length] for i in range(len(marked) - length + 1)]


@dataclass
class LanguageModel:
    """Log10 frequencies by language, one row for each known word and n-gram; row 0 is for unknown ones."""

    languages: list[str]
    frequencies: np.ndarray
    words: dict[str, tuple[int, ...]]
    #: Rows of n-grams by their length, the longest first.
    grams: dict[int, dict[str, int]]
    remembered: dict[str, tuple[int, ...]] = field(default_factory=dict)

    def fallback(self, word: str) -> tuple[int, ...]:
        """Rows of the longest n-grams known of a word that was never seen."""
        rows = self.remembered.get(word)
        if rows is None:
            found = ([table[g] for g in _grams(word, n) if g in table] for n, table in self.grams.items())
            rows = tuple(next(filter(None, found), (0,)))
            if len(self.remembered) >= _REMEMBERED:
                self.remembered.clear()
            self.remembered[word] = rows
        return rows

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its probability among the known ones; ``und`` and 0 without letters."""
        counts = Counter(words_of(text))
        if not counts or not self.languages:
            return UNDETERMINED, 0.0
        rows = [self.words.get(w) or self.fallback(w) for w in counts]
        sizes = np.fromiter(map(len, rows), dtype=np.int64, count=len(rows))
        times = np.fromiter(counts.values(), dtype=np.float64, count=len(counts))
        shares = np.repeat(times / sizes, sizes)
        places = np.fromiter(chain.from_iterable(rows), dtype=np.int64, count=len(shares))
        votes = shares @ self.frequencies[places] / times.sum()
        best = int(votes.argmax())
        odds = 10.0 ** ((votes - votes[best]) * min(times.sum(), EVIDENCE_WORDS))
        return self.languages[best], float(1 / odds.sum())


def _frequencies(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Log10 shares of the counts in those of their language, one row per key."""
    table = np.array(list(counts.values()))
    with np.errstate(divide="ignore"):
        return np.maximum(np.log10(table / np.maximum(table.sum(axis=0), 1)), ABSENT)


def build_model(word_counts: list[tuple[str, str, int]]) -> LanguageModel:
    """Model from ``(language, word, count)`` rows; n-gram counts follow from the words'."""
    languages = sorted({lang for lang, _, _ in word_counts})
    column = {lang: k for k, lang in enumerate(languages)}
    zero = lambda: np.zeros(len(languages))
    words, grams = defaultdict(zero), {n: defaultdict(zero) for n in range(1, LONGEST_GRAM + 1)}
    for lang, word, times in word_counts:
        words[word][column[lang]] += times
        for length, table in grams.items():
            for gram in _grams(word, length):
                table[gram][column[lang]] += times
    tables = [words, *(grams[n] for n in sorted(grams, reverse=True))]
    row = count(1)
    placed = [{key: next(row) for key in table} for table in tables]
    frequencies = [np.full((1, len(languages)), ABSENT), *(_frequencies(t) for t in tables if t)]
    return LanguageModel(
        languages,
        np.concatenate(frequencies),
        {word: (at,) for word, at in placed[0].items()},
        dict(zip(sorted(grams, reverse=True), placed[1:], strict=True)),
    )


def fit_languages(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learns from ``labelled`` (doc_id, text, lang): about ``documents`` whole texts per language.

    The sample is drawn by a hash of ``doc_id``, so it doesn't depend on the
    order of rows. Words that the sample holds once are left to the n-grams.
    Rows without a language, an id or a text teach nothing.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = labelled.groupBy("lang").count().collect()
    if not sizes:
        return build_model([])
    drawn = F.lit(False)
    for lang, size in sizes:
        share = min(1.0, documents / size)
        drawn |= (F.col("lang") == lang) & hash_below("language sample", F.col("doc_id"), 0, share)
    word = F.explode(F.split(F.lower("text"), r"[^\p{L}\p{M}]+")).alias("word")
    counts = labelled.where(drawn).select("lang", word).where("word != ''").groupBy("lang", "word").count()
    return build_model([tuple(r) for r in counts.where("count > 1").toLocalIterator()])


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score``, predicted from the whole ``text`` alone.

    ``score`` is the probability of ``lang_pred`` among the model's languages.
    A text that is null or has no letter is ``und`` with score 0, as is every
    text when the model has learned nothing. Ties go to the first language in
    alphabetical order. Columns with these two names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def task():
        def compute(batch: pa.RecordBatch) -> list:
            predicted = [shared.value.predict(t) for t in texts(batch)]
            return [[p for p, _ in predicted], [s for _, s in predicted]]

        return compute

    return add_columns(documents, "lang_pred string, score double", task)


def predicted_languages(spark: SparkSession, data: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    configure(spark)
    documents = spark.read.parquet(f"{data}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_languages(documents.where(~held_out))
    found = identify_languages(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
