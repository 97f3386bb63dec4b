"""A linear multi-label tag head over pooled image features.

Scoring multiplies Arrow batches of features by the head's weights with
NumPy inside each task. Fitting is distributed gradient descent: every step
ships the current weights to the tasks (a few kilobytes), each task sums the
gradient of its rows, and the driver takes an Adam step. The sums of many tasks
are added up on the executors first, so no more than ``FAN_IN`` model-sized
arrays reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagloom import config
from tagloom.session import ship_package


# Sums that are added up at once, in a task or on the driver.
FAN_IN = 64


def _feature_matrix(batch: pa.RecordBatch, column: str, width: int) -> np.ndarray:
    values = batch.column(column).flatten().to_numpy(zero_copy_only=False)
    return np.asarray(values, dtype=np.float64).reshape(-1, width)


def _ordered_product(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``x @ weights`` summed feature by feature in index order.

    A fixed summation order makes every row's scores independent of how
    rows are batched, so reruns and repartitioned runs agree to the bit.
    """
    total = np.zeros((x.shape[0], weights.shape[1]))
    for f in range(weights.shape[0]):
        total += x[:, f : f + 1] * weights[f]
    return total


def score_features(
    features: DataFrame, weights: np.ndarray, bias: np.ndarray, column: str = "features"
) -> DataFrame:
    """``id, logits, probs`` with ``logits = bias + features @ weights`` (float32).

    ``weights`` has one row per feature and one column per tag.
    """
    weights = np.asarray(weights, dtype=np.float64)
    bias = np.asarray(bias, dtype=np.float64)
    width, tags = weights.shape
    out_schema = pa.schema(
        [
            ("id", pa.int64()),
            ("logits", pa.list_(pa.float32())),
            ("probs", pa.list_(pa.float32())),
        ]
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _feature_matrix(batch, column, width)
            z = bias + _ordered_product(x, weights)
            p = 1.0 / (1.0 + np.exp(-z))
            offsets = pa.array(np.arange(0, (len(z) + 1) * tags, tags, dtype=np.int32))
            logits = pa.ListArray.from_arrays(offsets, pa.array(z.astype(np.float32).ravel()))
            probs = pa.ListArray.from_arrays(offsets, pa.array(p.astype(np.float32).ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), logits, probs], schema=out_schema
            )

    schema = T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("logits", T.ArrayType(T.FloatType())),
            T.StructField("probs", T.ArrayType(T.FloatType())),
        ]
    )
    ship_package(features.sparkSession)
    return features.select("id", column).mapInArrow(score, schema)


def _focal_terms(z: np.ndarray, y: np.ndarray, alpha: float, gamma: float):
    """Focal loss per entry and its derivative with respect to the logit."""
    bce = np.maximum(z, 0) - z * y + np.log1p(np.exp(-np.abs(z)))
    p = np.exp(-bce)
    weight = alpha * y + (1 - alpha) * (1 - y)
    loss = weight * (1 - p) ** gamma * bce
    sig = 1.0 / (1.0 + np.exp(-z))
    dloss_dbce = weight * ((1 - p) ** gamma + gamma * (1 - p) ** (gamma - 1) * p * bce)
    return loss, dloss_dbce * (sig - y)


def _labels(batch: pa.RecordBatch, tags: int) -> np.ndarray:
    lists = batch.column("label_idx")
    y = np.zeros((len(batch), tags))
    offsets = lists.offsets.to_numpy()
    flat = lists.flatten().to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(len(batch)), np.diff(offsets))
    keep = (flat >= 0) & (flat < tags)
    y[rows[keep], flat[keep].astype(np.int64)] = 1.0
    return y


def _added_up(sums: DataFrame, parts: int) -> DataFrame:
    """``part, g`` with the vectors of neighbouring parts added until ``FAN_IN`` or fewer are left.

    Vectors are added in the order of their parts, so that a rerun gives the same bits.
    """

    def add(group: pa.Table) -> pa.Table:
        ordered = group.sort_by("part")
        total = np.sum(ordered.column("g").to_pylist(), axis=0)
        return pa.Table.from_pydict({"part": [ordered.column("part")[0].as_py() // FAN_IN], "g": [total]}, schema=group.schema)

    while parts > FAN_IN:
        sums = sums.groupBy(F.floor(F.col("part") / FAN_IN)).applyInArrow(add, sums.schema)
        parts = -(-parts // FAN_IN)
    return sums


def focal_loss_and_gradient(
    data: DataFrame,
    weights: np.ndarray,
    bias: np.ndarray,
    mean: np.ndarray,
    scale: np.ndarray,
    alpha: float,
    gamma: float,
) -> tuple[float, np.ndarray, np.ndarray, int]:
    """Summed focal loss, gradients and row count of a head over ``data``."""
    width, tags = weights.shape
    size = width * tags + tags + 2
    out_schema = pa.schema([("part", pa.int64()), ("g", pa.list_(pa.float64()))])

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc = np.zeros(size)
        for batch in batches:
            if len(batch) == 0:
                continue
            x = (_feature_matrix(batch, "features", width) - mean) / scale
            y = _labels(batch, tags)
            loss, dz = _focal_terms(x @ weights + bias, y, alpha, gamma)
            acc[: width * tags] += (x.T @ dz).ravel()
            acc[width * tags : width * tags + tags] += dz.sum(axis=0)
            acc[-2] += loss.sum()
            acc[-1] += len(batch)
        yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "g": [acc]}, schema=out_schema)

    ship_package(data.sparkSession)
    sums = _added_up(data.mapInArrow(partial, "part bigint, g array<double>"), data.rdd.getNumPartitions())
    total = np.sum([np.zeros(size), *(row["g"] for row in sums.orderBy("part").collect())], axis=0)
    n = int(total[-1])
    grad_w = total[: width * tags].reshape(width, tags)
    grad_b = total[width * tags : width * tags + tags]
    return float(total[-2]), grad_w, grad_b, n


def fit_head(
    features: DataFrame,
    tags: int = config.NUM_TAGS,
    alpha: float = config.FOCAL_ALPHA,
    gamma: float = config.FOCAL_GAMMA,
    steps: int = 100,
    learning_rate: float = 0.2,
    weight_decay: float = 0.0,
) -> tuple[np.ndarray, np.ndarray, list[float]]:
    """Fits ``bias + features @ weights`` under the mean focal loss.

    Features are standardized with moments from one aggregation pass, which
    lets one learning rate suit every feature; the returned weights and bias
    apply to raw features. The bias starts at 0 and has no weight decay.
    Returns ``(weights, bias, loss per step)``.
    """
    first = features.select(F.size("features").alias("n")).first()
    if first is None:
        raise ValueError("no training rows")
    width = int(first["n"])
    data = features.select("features", "label_idx").persist(StorageLevel.MEMORY_AND_DISK)
    moments = data.select(
        *[F.avg(F.col("features")[i]).alias(f"m{i}") for i in range(width)],
        *[F.stddev_pop(F.col("features")[i]).alias(f"s{i}") for i in range(width)],
    ).first()
    mean = np.array([moments[f"m{i}"] or 0.0 for i in range(width)])
    scale = np.array([moments[f"s{i}"] or 0.0 for i in range(width)])
    scale[scale <= 0] = 1.0

    w = np.zeros((width, tags))
    b = np.zeros(tags)
    mw, vw, mb, vb = np.zeros_like(w), np.zeros_like(w), np.zeros_like(b), np.zeros_like(b)
    beta1, beta2, eps = 0.9, 0.999, 1e-8
    history = []
    for step in range(1, steps + 1):
        loss, gw, gb, n = focal_loss_and_gradient(data, w, b, mean, scale, alpha, gamma)
        gw, gb = gw / n, gb / n
        history.append(loss / n)
        gw = gw + weight_decay * w
        mw, vw = beta1 * mw + (1 - beta1) * gw, beta2 * vw + (1 - beta2) * gw**2
        mb, vb = beta1 * mb + (1 - beta1) * gb, beta2 * vb + (1 - beta2) * gb**2
        c1, c2 = 1 - beta1**step, 1 - beta2**step
        w -= learning_rate * (mw / c1) / (np.sqrt(vw / c2) + eps)
        b -= learning_rate * (mb / c1) / (np.sqrt(vb / c2) + eps)
    data.unpersist()
    raw_w = w / scale[:, None]
    raw_b = b - (mean / scale) @ w
    return raw_w, raw_b, history


def head_table(spark, weights: np.ndarray, bias: np.ndarray) -> DataFrame:
    """``idx, bias, weights``: one row per tag of a fitted head."""
    rows = [(int(t), float(bias[t]), [float(v) for v in weights[:, t]]) for t in range(len(bias))]
    return spark.createDataFrame(rows, "idx int, bias double, weights array<double>")
