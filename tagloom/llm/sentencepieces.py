"""SentencePiece encoding as a shortest path through a weighted transducer.

The normaliser turns a text into marked characters; pieces are arcs that
consume characters and emit ids; a character without a piece is consumed by an
arc that emits its bytes. Composed with a text they form a lattice, and the
encoding is its path of least total weight (sum along a path, minimum between
paths). In a unigram model an arc weighs minus its score. In a BPE model, two
pieces may follow each other at weight 0 if merging their joined characters
gives these two pieces back, and never otherwise, which leaves the encoding as
the only path of finite weight.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm.columns import add_columns, texts
from tagloom.session import configure

SPACE = "▁"
#: Encoded words that a task remembers, half of them for as long as they are in use.
_REMEMBERED = 250_000
_SPACES = re.compile(" ( +)")
#: What a character outside the vocabulary costs more than the worst piece.
_UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class PieceModel:
    """What a SentencePiece model file says about encoding."""

    unigram: bool
    prefixed: bool
    scores: dict[str, float]
    ids: dict[str, int]
    byte_ids: tuple[int, ...]
    surfaces: tuple[bytes, ...]


def read_model(path: str) -> PieceModel:
    """The model stored at ``path``, which must have byte fallback and no character map."""
    from sentencepiece import sentencepiece_model_pb2

    with open(path, "rb") as file:
        return parse_model(sentencepiece_model_pb2.ModelProto.FromString(file.read()))


def parse_model(proto) -> PieceModel:
    """The parts of a ``ModelProto`` that encoding needs; ValueError for models outside the scope."""
    kinds = proto.SentencePiece
    rules, trainer = proto.normalizer_spec, proto.trainer_spec
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
        raise ValueError("only models that keep every character and white space can be used")
    if not trainer.byte_fallback or trainer.model_type not in (trainer.UNIGRAM, trainer.BPE):
        raise ValueError("only unigram and BPE models with byte fallback can be used")
    scores, ids, surfaces, byte_ids = {}, {}, [], [0] * 256
    for number, piece in enumerate(proto.pieces):
        surface = b""
        if piece.type == kinds.BYTE:
            value = int(piece.piece[3:-1], 16)
            byte_ids[value], surface = number, bytes([value])
        elif piece.type == kinds.NORMAL:
            scores[piece.piece], ids[piece.piece] = piece.score, number
            surface = piece.piece.replace(SPACE, " ").encode()
        elif piece.type == kinds.USER_DEFINED:
            raise ValueError("models with user-defined symbols can't be used")
        surfaces.append(surface)
    unigram = trainer.model_type == trainer.UNIGRAM
    return PieceModel(unigram, rules.add_dummy_prefix, scores, ids, tuple(byte_ids), tuple(surfaces))


class Transducer(dict):
    """Composes normalised text with a model.

    As a mapping it gives the ids, as int32 bytes, of a word behind one space
    mark, or without it for a key ``(word,)``, and remembers the words in use.
    """

    def __init__(self, model: PieceModel):
        super().__init__()
        self.model = model
        self.older: dict[str, bytes] = {}
        self.longest = max(map(len, model.ids), default=1)
        # Length of the longest piece by its first three characters.
        self.reach: dict[str, int] = {}
        for piece in model.ids:
            self.reach[piece[:3]] = max(self.reach.get(piece[:3], 0), len(piece))
        self.follows: dict[tuple[str, str], bool] = {}
        self.worst = min(model.scores.values(), default=0.0) - _UNKNOWN_PENALTY
        # No piece reaches across the start of a run of spaces in most models.
        self.separable = not any(SPACE in p.lstrip(SPACE) for p in model.ids)
        # A word may also be cut at line breaks that no longer piece holds, and
        # before a final mark that never follows a letter within a piece.
        self.breaks = not any("\n" in p for p in model.ids)
        inner = {b for p in model.ids for a, b in zip(p, p[1:]) if a.isalpha()}
        self.closing = {c for c in ",.;:!?" if c not in inner}

    def merged(self, text: str) -> list[str]:
        """BPE by its definition: join the best-scored neighbours, the leftmost of equals, until none join."""
        parts, scores = list(text), self.model.scores
        while len(parts) > 1:
            joined = [scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(joined)
            if best == -np.inf:
                break
            at = joined.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def may_follow(self, before: str, piece: str) -> bool:
        """Whether the BPE arc of ``piece`` weighs nothing behind ``before`` (empty at the start)."""
        allowed = self.follows.get((before, piece))
        if allowed is None:
            allowed = self.merged(before + piece) == ([before, piece] if before else [piece])
            if len(self.follows) >= 2 * _REMEMBERED:
                self.follows.clear()
            self.follows[before, piece] = allowed
        return allowed

    def only_path(self, text: str) -> list[str]:
        """The path of weight 0 of a BPE model, found depth first with the longest pieces first."""
        ids, reach, may_follow = self.model.ids, self.reach, self.may_follow
        path: list[str] = []
        dead: set[tuple[int, str]] = set()
        before, start, end = "", 0, reach.get(text[:3], 2)
        while start < len(text):
            while end > start:
                piece = text[start:end]
                if (
                    (piece in ids or end == start + 1)
                    and may_follow(before, piece)
                    and not (dead and (start + len(piece), piece) in dead)
                ):
                    break
                end -= 1
            if end > start:
                path.append(piece)
                before, start = piece, start + len(piece)
                end = start + reach.get(text[start : start + 3], 2)
            else:
                dead.add((start, path.pop()))
                end = start - 1
                start -= len(before)
                before = path[-1] if path else ""
        return path

    def cheapest_path(self, text: str) -> list[str]:
        """The path of least weight of a unigram model, by dynamic programming over positions."""
        scores = self.model.scores
        cost, last = [0.0] + [np.inf] * len(text), [0] * (len(text) + 1)
        for end in range(1, len(text) + 1):
            for start in range(max(0, end - self.longest), end):
                score = scores.get(text[start:end], self.worst if end == start + 1 else None)
                if score is not None and cost[start] - score < cost[end]:
                    cost[end], last[end] = cost[start] - score, start
        path, end = [], len(text)
        while end:
            path.append(text[last[end] : end])
            end = last[end]
        return path[::-1]

    def shortest_path(self, text: str) -> list[str]:
        """Pieces and single unknown characters of the path of least weight through ``text``."""
        return self.cheapest_path(text) if self.model.unigram else self.only_path(text)

    def emit(self, text: str) -> bytes:
        """Ids of the shortest path through normalised text, as int32 bytes."""
        out: list[int] = []
        for piece in self.shortest_path(text):
            number = self.model.ids.get(piece)
            out += [number] if number is not None else [self.model.byte_ids[b] for b in piece.encode()]
        return np.array(out, dtype=np.int32).tobytes()

    def __missing__(self, key: str | tuple[str]) -> bytes:
        found = self.older.get(key)
        if found is None:
            found = self.cut(key)
        if len(self) >= _REMEMBERED:  # words still in use come back from the older half
            self.older = dict(self)
            self.clear()
        self[key] = found
        return found

    def cut(self, key: str | tuple[str]) -> bytes:
        """Ids of a word, put together from its parts where no piece reaches across."""
        marked = isinstance(key, str)
        word = key if marked else key[0]
        if self.breaks and "\n" in word:
            head, *lines = word.split("\n")
            end = self.emit("\n")
            return b"".join([self[head if marked else (head,)], *(end + self[(line,)] for line in lines)])
        if word[-1:] in self.closing and word[-2:-1].isalpha():
            return self[word[:-1] if marked else (word[:-1],)] + self.emit(word[-1])
        return self.emit(SPACE + word if marked else word)

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text."""
        if not text:
            return np.empty(0, dtype=np.int32)
        if not self.separable:
            raw = self.emit((SPACE if self.model.prefixed else "") + text.replace(" ", SPACE))
            return np.frombuffer(raw, dtype=np.int32)
        text = text.replace(SPACE, " ")
        if self.model.prefixed:
            text = " " + text
        # Of several spaces, all but the first belong to the word behind them.
        if "  " in text:
            text = _SPACES.sub(lambda run: " " + SPACE * len(run[1]), text)
        head, *words = text.split(" ")
        return np.frombuffer(b"".join([self.emit(head), *map(self.__getitem__, words)]), dtype=np.int32)


def decode(model: PieceModel, ids: list[int]) -> str:
    """The text that ``ids`` stand for; bytes that aren't UTF-8 become replacement characters."""
    raw = b"".join(map(model.surfaces.__getitem__, ids))
    if model.prefixed and raw.startswith(b" "):
        raw = raw[1:]
    return raw.decode(errors="replace")


def encode_texts(documents: DataFrame, model: PieceModel) -> DataFrame:
    """``documents`` with ``ids`` (the encoded ``text``) and ``round_trip``.

    ``round_trip`` tells whether decoding ``ids`` gives the text back; it
    doesn't for a text that holds the model's own space mark, which decodes to
    a space. A null text has null for both, an empty one no ids. Columns with
    these two names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def task():
        transducer = Transducer(shared.value)
        surfaces = pa.array(shared.value.surfaces, pa.binary())

        def compute(batch: pa.RecordBatch) -> list:
            column = batch.column(batch.schema.get_field_index("text"))
            encoded = [transducer.encode(t or "") for t in texts(batch)]
            offsets = pa.array(np.cumsum([0, *map(len, encoded)], dtype=np.int32))
            flat = pa.array(np.concatenate([*encoded, np.empty(0, np.int32)]))
            decoded = pc.binary_join(pa.ListArray.from_arrays(offsets, surfaces.take(flat)), b"")
            original = pc.cast(column, pa.binary())
            if transducer.model.prefixed:
                spaced = pc.binary_join_element_wise(b" ", original, b"")
                original = pc.if_else(pc.equal(pc.binary_length(original), 0), original, spaced)
            return [pa.ListArray.from_arrays(offsets, flat, mask=column.is_null()), pc.equal(decoded, original)]

        return compute

    return add_columns(documents, "ids array<int>, round_trip boolean", task)


def encoded_documents(spark: SparkSession, data: str, model_path: str | None = None) -> DataFrame:
    """Piece ids of every document. The model is ``piece_bpe_32k.model`` in TOKENIZER_DIR by default."""
    configure(spark)
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    documents = spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "text")
    encoded = encode_texts(documents, read_model(path))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_ids"), "ids", "round_trip")
