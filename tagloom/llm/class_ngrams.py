"""Text probability by a class-based bigram model after Brown et al.

A word's probability is that of its class after the class before it, times that
of the word within its class. Exchange clustering assigns the most frequent
words to classes, with all other words of one ending as a unit for the time
being. Every other word then joins the class that makes its own neighbours most
probable. Only a word never seen takes the class of its ending.

The most frequent words travel to the tasks; all others meet their documents in
a shuffle, so the vocabulary may grow with the corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm.columns import add_columns, texts
from tagloom.session import configure, ship_package, work_dir

CLASSES = 48
#: Frequent words, and endings of other words, that the exchange moves one by one.
UNIT_WORDS = 512
UNIT_ENDINGS = 511
ENDING_BYTES = 2
#: Passes of the exchange over all units at most.
EXCHANGES = 8
#: Words that every task holds. The others are looked up in a shuffle.
HELD_WORDS = 200_000
#: Distinct words that a counting task gathers before it passes them on.
_GATHERED = 300_000
#: Neighbours of words that such a task gathers.
_GATHERED_NEIGHBOURS = 4_000_000
#: Columns between the steps of scoring.
_WORKING = ("row", "rare", "found", "classes", "logs", "base", "learned")
#: The token behind the last word of a text; no word holds a space.
END = b" end"
_ENDING = f"substring(word, greatest(length(word) - {ENDING_BYTES - 1}, 1)) AS ending"


def tokens(text: str | None) -> list[bytes]:
    """Words between ASCII white space with A-Z in lower case, then the end."""
    return [*(text or "").encode().lower().split(), END]


def exchange(pairs: np.ndarray, classes: int, passes: int = EXCHANGES) -> np.ndarray:
    """Class of each unit, given how often one follows another.

    Each unit in turn moves to the class that most raises the likelihood of
    the bigrams, until none moves. Units start in order of frequency, dealt
    round.
    """

    def weight(n: np.ndarray) -> np.ndarray:
        return n * np.log(np.maximum(n, 1))

    total = pairs.sum(axis=0) + pairs.sum(axis=1)
    order = np.argsort(-total, kind="stable")
    member = np.empty(len(pairs), dtype=np.int64)
    member[order] = np.arange(len(pairs)) % classes
    among = np.zeros((classes, classes))
    np.add.at(among, (member[:, None], member[None, :]), pairs)
    for _ in range(passes):
        moved = 0
        for unit in order:
            if not total[unit]:
                continue
            ahead = np.bincount(member, weights=pairs[unit], minlength=classes)
            behind = np.bincount(member, weights=pairs[:, unit], minlength=classes)
            old, own = member[unit], pairs[unit, unit]
            ahead[old] -= own
            behind[old] -= own
            among[old] -= ahead
            among[:, old] -= behind
            among[old, old] -= own
            # What joining each class adds to the sum over class pairs, less that over classes.
            grown = weight(among + ahead) - weight(among)
            gain = grown.sum(axis=1) + (weight(among + behind[:, None]) - weight(among)).sum(axis=0)
            both = np.diagonal(among)
            gain += weight(both + ahead + behind + own) + weight(both)
            gain -= weight(both + ahead) + weight(both + behind)
            rows, columns = among.sum(axis=1), among.sum(axis=0)
            gain -= weight(rows + ahead.sum() + own) - weight(rows)
            gain -= weight(columns + behind.sum() + own) - weight(columns)
            new = int(gain.argmax())
            if gain[new] <= gain[old] + 1e-6:
                new = old
            moved += new != old
            member[unit] = new
            among[new] += ahead
            among[:, new] += behind
            among[new, new] += own
        if not moved:
            break
    return member


@dataclass
class Units:
    """Numbers of the clustered words and endings; 0 is any other ending."""

    words: dict[bytes, int]
    endings: dict[bytes, int]

    def of(self, words: list[bytes]) -> list[int]:
        get, ending = self.words.get, self.endings.get
        return [get(w) or ending(w[-ENDING_BYTES:], 0) for w in words]

    def __len__(self) -> int:
        return len(self.words) + len(self.endings) + 1


@dataclass
class Lexicon:
    """The most frequent words with their counts and classes, and a class for unseen words by their ending."""

    places: dict[bytes, int]
    counts: np.ndarray
    classes: np.ndarray
    endings: dict[bytes, int]
    #: The class of unseen words with any other ending.
    other: int
    #: Count up to which words may be missing here; 0 if all are held.
    least: int


def _word_counts(documents: DataFrame) -> DataFrame:
    """``word`` (bytes) and ``count`` over all texts, the end included."""
    ship_package(documents.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out() -> pa.RecordBatch:
            columns = [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())]
            return pa.RecordBatch.from_arrays(columns, ["word", "count"])

        counts: Counter = Counter()
        for batch in batches:
            for text in texts(batch):
                counts.update(tokens(text))
            if len(counts) >= _GATHERED:
                yield out()
                counts.clear()
        yield out()

    counted = documents.select("text").mapInArrow(run, "word binary, count bigint")
    return counted.groupBy("word").agg(F.sum("count").alias("count"))


def _unit_pairs(documents: DataFrame, units: Units) -> np.ndarray:
    """How often each unit follows another; the end stands before each text."""
    size = len(units)
    shared = documents.sparkSession.sparkContext.broadcast(units)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(size * size, dtype=np.int64)
        for batch in batches:
            for text in texts(batch):
                found = np.array(shared.value.of([END, *tokens(text)]), dtype=np.int64)
                np.add.at(pairs, found[:-1] * size + found[1:], 1)
        seen = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(pairs[seen])], ["pair", "count"])

    counted = documents.select("text").mapInArrow(run, "pair bigint, count bigint")
    table = counted.groupBy("pair").agg(F.sum("count").alias("count")).toArrow()
    pairs = np.zeros(size * size)
    pairs[table.column("pair").to_numpy()] = table.column("count").to_numpy()
    return pairs.reshape(size, size)


def _transitions(among: np.ndarray) -> np.ndarray:
    """Log10 probability of each class after each, interpolated with the frequency of the class."""
    classes, size = len(among), among.sum(axis=0)
    share = (size + 0.5) / (size.sum() + 0.5 * classes)
    return np.log10((among + classes * share) / (among.sum(axis=1, keepdims=True) + classes))


def _neighbours(documents: DataFrame, units: Units, member: np.ndarray, classes: int) -> DataFrame:
    """``word``, ``neighbour`` and ``times`` for all words that are no units of their own.

    ``neighbour`` is the class of the word before, or that of the word behind
    plus the number of classes.
    """
    shared = documents.sparkSession.sparkContext.broadcast((units, member))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units, member = shared.value
        own = np.zeros(len(units), dtype=bool)
        own[list(units.words.values())] = True
        places: dict[bytes, int] = {}
        keys: list[np.ndarray] = []

        def out() -> pa.RecordBatch:
            seen, times = np.unique(np.concatenate([np.empty(0, np.int64), *keys]), return_counts=True)
            words = pa.array(list(places), pa.binary()).take(pa.array(seen // (2 * classes)))
            columns = [words, pa.array((seen % (2 * classes)).astype(np.int32)), pa.array(times.astype(np.int64))]
            return pa.RecordBatch.from_arrays(columns, ["word", "neighbour", "times"])

        gathered = 0
        for batch in batches:
            for text in texts(batch):
                words = [END, *tokens(text)]
                found = np.array(units.of(words), dtype=np.int64)
                around, rest = member[found], np.flatnonzero(~own[found])
                place = np.array([places.setdefault(words[k], len(places)) for k in rest.tolist()], dtype=np.int64)
                place *= 2 * classes
                keys += [place + around[rest - 1], place + classes + around[rest + 1]]
                gathered += 2 * len(rest)
                if gathered >= _GATHERED_NEIGHBOURS:
                    yield out()
                    places.clear()
                    keys.clear()
                    gathered = 0
        yield out()

    return documents.select("text").mapInArrow(run, "word binary, neighbour int, times bigint")


def _joined_classes(neighbours: DataFrame, among: np.ndarray) -> DataFrame:
    """``word``, ``count`` and ``class``: the one under which the word and its neighbours are most probable."""
    classes, follows = len(among), _transitions(among)
    # A word's share of its class falls with the size of the class.
    before = follows - np.log10(among.sum(axis=0) + 1)
    weights = np.concatenate([before, follows.T])
    each = neighbours.repartition("word").groupBy("word", "neighbour").agg(F.sum("times").alias("times"))
    listed = each.groupBy("word").agg(F.collect_list(F.struct("neighbour", "times")).alias("around"))

    def task():
        def compute(batch: pa.RecordBatch) -> list:
            around = batch.column(batch.schema.get_field_index("around"))
            row = np.repeat(np.arange(len(around)), np.diff(around.offsets.to_numpy()))
            flat = around.flatten()
            times = np.zeros((len(around), 2 * classes))
            times[row, flat.field("neighbour").to_numpy()] = flat.field("times").to_numpy()
            # Rounded, so that equal classes tie whatever the batch.
            best = (times @ weights).round(6).argmax(axis=1)
            return [pa.array(times[:, :classes].sum(axis=1).astype(np.int64)), pa.array(best)]

        return compute

    return add_columns(listed, "count bigint, class int", task, keep=["word"])


def cluster_words(documents: DataFrame, counts: DataFrame, classes: int = CLASSES) -> DataFrame:
    """``word``, ``count`` and ``class`` of every word of ``documents`` (text), whose ``counts`` are given."""
    frequent = [bytes(r[0]) for r in counts.orderBy(F.desc("count"), "word").limit(UNIT_WORDS).collect()]
    words = {w: k + 1 for k, w in enumerate(dict.fromkeys([END, *frequent]))}
    own = F.col("word").isin([bytearray(w) for w in words])
    endings = counts.where(~own).groupBy(F.expr(_ENDING)).agg(F.sum("count").alias("count"))
    endings = endings.orderBy(F.desc("count"), "ending").limit(UNIT_ENDINGS).collect()
    units = Units(words, {bytes(r["ending"]): len(words) + 1 + k for k, r in enumerate(endings)})

    pairs = _unit_pairs(documents, units)
    member = exchange(pairs, classes)
    among = np.zeros((classes, classes))
    np.add.at(among, (member[:, None], member[None, :]), pairs)
    seeds = [(bytearray(r["word"]), r["count"], int(member[words[bytes(r["word"])]])) for r in counts.where(own).collect()]
    seeded = documents.sparkSession.createDataFrame(seeds, "word binary, count bigint, class int")
    return seeded.unionByName(_joined_classes(_neighbours(documents, units, member, classes), among))


def _read_lexicon(words: DataFrame, once: np.ndarray) -> Lexicon:
    """What tasks hold of ``words`` (word, count, class), given how many words of each class were seen once."""
    top = words.orderBy(F.desc("count"), "word").limit(HELD_WORDS).toArrow()
    counts = top.column("count").to_numpy()
    kinds = words.where("count = 1").groupBy(F.expr(_ENDING), "class").agg(F.count(F.lit(1)).alias("n"))
    # Two bytes have at most 65,792 values.
    endings = kinds.groupBy("ending").agg(F.max_by("class", F.struct("n", "class")).alias("class")).collect()
    return Lexicon(
        {w: k for k, w in enumerate(top.column("word").to_pylist())},
        counts,
        top.column("class").to_numpy(),
        {bytes(r["ending"]): r["class"] for r in endings},
        int(once.argmax()),
        int(counts.min()) if len(counts) == HELD_WORDS else 0,
    )


def _classified(documents: DataFrame, words: DataFrame, lexicon: Lexicon, folder: str, classes: int = CLASSES) -> DataFrame:
    """``documents`` without ``text``, with the class of each token and sums over the counts of the known ones.

    ``classes`` has a byte for each token, the number of classes added for
    unseen words. ``logs`` sums log10 of the counts of known words, ``base``
    that of all counts and a half. ``found`` lists the tokens that tasks didn't
    hold, which :func:`_completed` puts in.
    """
    shared = documents.sparkSession.sparkContext.broadcast(lexicon)

    def task():
        held = shared.value
        get, ending = held.places.get, held.endings.get
        # The last place is for words that aren't held.
        logs = np.append(np.log10(held.counts), 0.0)
        base = np.append(np.log10(held.counts + 0.5), np.log10(0.5))
        kinds = np.append(held.classes, 0).astype(np.uint8)

        def one(text: str | None) -> tuple:
            split = tokens(text)
            places = np.array([get(w, -1) for w in split], dtype=np.int64)
            found, missing = kinds[places], np.flatnonzero(places < 0).tolist()
            found[missing] = [classes + ending(split[k][-ENDING_BYTES:], held.other) for k in missing]
            rare = [{"place": k, "word": split[k]} for k in missing] if held.least else []
            return found.tobytes(), float(logs[places].sum()), float(base[places].sum()), rare

        return lambda batch: [list(column) for column in zip(*map(one, texts(batch)), strict=True)] or [[]] * 4

    added = "classes binary, logs double, base double, rare array<struct<place: int, word: binary>>"
    partial = add_columns(documents, added, task, keep=[c for c in documents.columns if c != "text"])
    partial.withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    partial = documents.sparkSession.read.parquet(folder)
    looked_up = partial.select("row", F.inline("rare")).join(words.where(F.col("count") <= lexicon.least), "word")
    found = looked_up.groupBy("row").agg(F.collect_list(F.struct("place", "class", "count")).alias("found"))
    return partial.drop("rare").join(found, "row", "left").drop("row")


def _completed(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Classes of the tokens of each text, and the counts of those that were looked up."""
    found = batch.column(batch.schema.get_field_index("found"))
    flat = found.flatten()
    place, kind, count = (flat.field(name).to_numpy() for name in ("place", "class", "count"))
    ends = np.cumsum(found.value_lengths().fill_null(0).to_numpy())
    start = 0
    for held, end in zip(texts(batch, "classes"), ends.tolist(), strict=True):
        classes = np.frombuffer(held, dtype=np.uint8).astype(np.int64)
        classes[place[start:end]] = kind[start:end]
        yield classes, np.sort(count[start:end])  # sums don't depend on the order of rows
        start = end


def _class_pairs(classified: DataFrame, end: int, classes: int = CLASSES) -> np.ndarray:
    """How often each class follows another; the end, of class ``end``, stands before each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(classes * classes, dtype=np.int64)
        for batch in batches:
            for found, _ in _completed(batch):
                pairs += np.bincount(np.append(end, found[:-1]) * classes + found, minlength=len(pairs))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(pairs))), pa.array(pairs)], ["pair", "count"])

    counted = classified.select("classes", "found").mapInArrow(run, "pair bigint, count bigint")
    table = counted.groupBy("pair").agg(F.sum("count").alias("count")).toArrow()
    pairs = np.zeros(classes * classes)
    pairs[table.column("pair").to_numpy()] = table.column("count").to_numpy()
    return pairs.reshape(classes, classes)


def score_texts(documents: DataFrame, learned: Column) -> DataFrame:
    """``documents`` with the log10 probability of each whole ``text`` under two models of the ``learned`` ones.

    ``score`` is that of the class model, ``base_score`` that of single tokens
    with half a count added to each known one and to an unknown one. Within a
    class, unseen words share as much as the words seen once have, as one word.
    ``n_tokens`` counts words and the end, ``n_known`` those seen in the
    learned texts, ``train_tokens`` all of theirs. A null text is empty: the
    end alone. Repeated rows count as often as they come. If no text is
    learned, every token is unknown. Columns of these names are replaced;
    ``row``, ``rare``, ``found``, ``classes``, ``logs``, ``base`` and
    ``learned`` are dropped.
    """
    spark = documents.sparkSession
    documents = documents.withColumn("_learned", F.coalesce(learned, F.lit(False))).drop(*_WORKING)
    documents = documents.withColumnRenamed("_learned", "learned")
    training = documents.where("learned").select("text")
    folder = work_dir(spark, "class-ngrams")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    counts = written(_word_counts(training), "counts")
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
    words = written(cluster_words(training, counts), "words")
    once = np.zeros(CLASSES)
    for kind, n in words.where("count = 1").groupBy("class").count().collect():
        once[kind] = n
    lexicon = _read_lexicon(words, once)
    last = words.where(F.col("word") == F.lit(bytearray(END))).first()
    end = last["class"] if last else lexicon.other

    # One pass over the texts serves both the class pairs of the learned ones and all scores.
    classified = written(_classified(documents, words, lexicon, f"{folder}/tokens"), "classified")
    among = _class_pairs(classified.where("learned"), end)
    transitions, size = _transitions(among), among.sum(axis=0)
    unseen = (once + 0.5) / (size + 1)
    known = np.log10(np.maximum(1 - unseen, 1e-12)) - np.log10(np.maximum(size, 1))
    within = np.concatenate([known, np.log10(unseen)])
    scale = float(np.log10(total + 0.5 * (distinct + 1)))

    def task():
        def compute(batch: pa.RecordBatch) -> list:
            rows = []
            for (found, looked_up), logs, base in zip(_completed(batch), texts(batch, "logs"), texts(batch, "base"), strict=True):
                kinds = found % CLASSES
                score = transitions[np.append(end, kinds[:-1]), kinds].sum() + within[found].sum()
                score += logs + np.log10(looked_up).sum()
                base += np.log10(2 * looked_up + 1).sum() - scale * len(found)
                rows.append((len(found), int((found < CLASSES).sum()), total, float(base), float(score)))
            return [list(column) for column in zip(*rows, strict=True)] or [[]] * 5

        return compute

    added = "n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return add_columns(classified, added, task, keep=[c for c in documents.columns if c not in ("text", "learned")])


def text_probabilities(spark: SparkSession, data: str) -> DataFrame:
    """Scores of all documents by a model of four fifths of them; the others are held out."""
    configure(spark)
    documents = spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    documents = documents.withColumn("held_out", held_out)
    scored = score_texts(documents, ~F.col("held_out"))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
