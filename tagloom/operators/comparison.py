"""Whether one tagger beats another, by resampling the images that both have scored.

In every replicate each image counts as often as it happens to be drawn: about
Poisson distributed with mean 1, by a generator seeded with the image's id. So an
image has the same weights for both models and wherever its row lies. Tasks sum
weighted counts per tag; no row is copied for a replicate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom import config
from tagloom.operators.evaluation import with_predictions
from tagloom.session import ship_package

REPLICATES = 2000
# Replicates whose counts are added up together, and sums that one task adds.
BLOCK_REPLICATES = 50
FAN_IN = 64
# Images whose weights in all replicates a task holds at once: about 4 MB.
PORTION_IMAGES = 256

_SUMS = "model_a string, model_b string, block int, part bigint, rows bigint, counts array<bigint>"


def _marked(lists: pa.Array, size: int) -> np.ndarray:
    """One row per list with ones at the indices that it holds."""
    marked = np.zeros((len(lists), size))
    for row, indices in zip(marked, lists.to_pylist()):
        row[[i for i in indices or [] if i is not None and 0 <= i < size]] = 1
    return marked


def _macro_f1(hits: np.ndarray, predicted: np.ndarray, true: np.ndarray, eps: float) -> np.ndarray:
    precision, recall = hits / (predicted + eps), hits / (true + eps)
    return (2 * precision * recall / (precision + recall + eps)).mean(axis=-1)


def compare_models(
    scores: DataFrame,
    seed: int = config.SEED,
    replicates: int = REPLICATES,
    size: int = config.NUM_TAGS,
    eps: float = config.EPSILON,
) -> DataFrame:
    """One row per pair of models in ``scores``: the difference in macro F1 and its 95% interval.

    Columns: ``model_a, model_b`` (in this order), ``ids`` (scored by both),
    ``f1_a, f1_b, diff`` (of b over a), ``low, high``. Repeated rows of a model
    and id count once.
    """
    rows = with_predictions(scores.dropDuplicates(["model", "id"]), size=size).select("id", "model", "predicted", "label_idx")
    a, b = (rows.toDF("id", *(f"{c}_{side}" for c in ("model", "predicted", "labels"))) for side in "ab")
    pairs = a.join(b, "id").where("model_a < model_b")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[str, str], list] = {}
        for batch in (b.slice(i, PORTION_IMAGES) for b in batches for i in range(0, b.num_rows, PORTION_IMAGES)):
            ids = batch.column("id").to_numpy()
            # Replicate 0 holds every image once.
            drawn = [np.random.Generator(np.random.Philox(key=[seed, i & (2**64 - 1)])).poisson(1, replicates) for i in ids.tolist()]
            weights = np.column_stack([np.ones(len(ids)), np.array(drawn).reshape(len(ids), replicates)])
            marks = []
            for side in "ab":
                predicted, true = (_marked(batch.column(f"{c}_{side}"), size) for c in ("predicted", "labels"))
                marks += [predicted * true, predicted, true]
            marks = np.concatenate(marks, axis=1)
            names = np.array(list(zip(batch.column("model_a").to_pylist(), batch.column("model_b").to_pylist())), dtype=object).reshape(-1, 2)
            for pair in set(map(tuple, names)):
                chosen = (names == pair).all(axis=1)
                total = totals.setdefault(pair, [0, 0])
                total[0] += int(chosen.sum())
                total[1] = total[1] + weights[chosen].T @ marks[chosen]
        part = TaskContext.get().partitionId()
        for pair, (seen, counts) in totals.items():
            for block, start in enumerate(range(0, replicates + 1, BLOCK_REPLICATES)):
                values = counts[start : start + BLOCK_REPLICATES].astype(np.int64).ravel()
                columns = dict(zip(("model_a", "model_b", "block", "part", "rows", "counts"), ([v] for v in (*pair, block, part, seen, values))))
                yield pa.RecordBatch.from_pydict({**columns, "block": pa.array([block], pa.int32())})

    def add(group: pa.Table) -> pa.Table:
        first = group.slice(0, 1).to_pydict()
        counts = group.column("counts").combine_chunks().flatten().to_numpy().reshape(group.num_rows, -1).sum(axis=0)
        summed = {**first, "part": [first["part"][0] // FAN_IN], "rows": [sum(group.column("rows").to_pylist())], "counts": [counts]}
        return pa.Table.from_pydict(summed, schema=group.schema)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                counts = np.array(row["counts"]).reshape(-1, 6, size)
                f1_a, f1_b = (_macro_f1(*counts[:, side : side + 3].transpose(1, 0, 2), eps) for side in (0, 3))
                numbers = row["block"] * BLOCK_REPLICATES + np.arange(len(counts))
                same = {c: [row[c]] * len(counts) for c in ("model_a", "model_b", "rows")}
                yield pa.RecordBatch.from_pydict({**same, "replicate": numbers, "f1_a": f1_a, "f1_b": f1_b})

    ship_package(scores.sparkSession)
    parts = pairs.rdd.getNumPartitions()
    sums = pairs.mapInArrow(count, _SUMS)
    while parts > 1:
        sums = sums.groupBy("model_a", "model_b", "block", F.floor(F.col("part") / FAN_IN)).applyInArrow(add, _SUMS)
        parts = -(-parts // FAN_IN)
    drawn = sums.mapInArrow(score, "model_a string, model_b string, rows bigint, replicate bigint, f1_a double, f1_b double")
    diff, whole = F.col("f1_b") - F.col("f1_a"), F.col("replicate") == 0
    found = drawn.groupBy("model_a", "model_b").agg(
        F.max("rows").alias("ids"),
        *(F.max(F.when(whole, F.col(c))).alias(c) for c in ("f1_a", "f1_b")),
        F.max(F.when(whole, diff)).alias("diff"),
        F.percentile(F.when(~whole, diff), [0.025, 0.975]).alias("interval"),
    )
    return found.select(
        "model_a", "model_b", "ids", "f1_a", "f1_b", "diff", F.col("interval")[0].alias("low"), F.col("interval")[1].alias("high")
    )
