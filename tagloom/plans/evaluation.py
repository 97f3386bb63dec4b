"""Evaluation and training-feed jobs over model scores and image features.

Each ``*_SQL`` constant states the job's result in DuckDB SQL over the
catalog tables registered as views; the tests compare the two.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom import config
from tagloom.operators import comparison, evaluation, head, training
from tagloom.session import work_dir
from tagloom.sinks import materialize
from tagloom.sources.tables import read_table


def _scores(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_scores")


def predicted_tags(spark: SparkSession, root: str) -> DataFrame:
    """Predicted tag indices per scored row (logit at least 0.5)."""
    return _scores(spark, root).select(
        "id", "model", evaluation.predicted_tags(F.col("logits")).alias("predicted")
    )


def multi_hot_labels(spark: SparkSession, root: str) -> DataFrame:
    """True labels of every scored row as 0/1 vectors over the label space."""
    return _scores(spark, root).select(
        "id", "model", evaluation.multi_hot(F.col("label_idx")).alias("labels")
    )


def confusion_counts(spark: SparkSession, root: str) -> DataFrame:
    """tp, fp and fn per model and tag index."""
    return evaluation.confusion_counts(_scores(spark, root))


def tag_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall and F1 per model and tag index."""
    return evaluation.tag_metrics(evaluation.confusion_counts(_scores(spark, root)))


def macro_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per model, unweighted means of precision, recall and F1 over all tags."""
    per_tag = evaluation.tag_metrics(evaluation.confusion_counts(_scores(spark, root)))
    return evaluation.macro_metrics(per_tag)


def validation_bce_loss(spark: SparkSession, root: str) -> DataFrame:
    """Per model, cross-entropy summed per batch of 64, averaged over batches."""
    return evaluation.validation_loss(_scores(spark, root))


def focal_training_loss(spark: SparkSession, root: str) -> DataFrame:
    """Per model, 256 times the focal loss summed per micro-batch, averaged."""
    return evaluation.focal_training_loss(_scores(spark, root))


def evaluate_model(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One metrics row per model, written below ``out`` as ``metrics``."""
    out = out or work_dir(spark, "metrics")
    return materialize(evaluation.evaluate(_scores(spark, root)), f"{out}/metrics", partitions=1)


def tune_tag_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """Per model and tag index, the decision threshold with the best F1 and what 0.5 would give."""
    return evaluation.best_thresholds(_scores(spark, root))


def compare_taggers(spark: SparkSession, root: str, seed: int = config.SEED) -> DataFrame:
    """For each pair of models, the difference in macro F1 on the same images with a 95% interval."""
    return comparison.compare_models(_scores(spark, root), seed)


def _features(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "image_features")


def shard_training_rows(
    spark: SparkSession, root: str, world_size: int = config.WORLD_SIZE, epoch: int = 0
) -> DataFrame:
    """Rows of each split dealt to data-parallel ranks for one epoch."""
    return training.shard_rows(_features(spark, root), world_size=world_size, epoch=epoch)


def assign_training_batches(
    spark: SparkSession, root: str, world_size: int = config.WORLD_SIZE, epoch: int = 0
) -> DataFrame:
    """Nano-batch, micro-batch and step of every row of a full micro-batch."""
    sharded = training.shard_rows(_features(spark, root), world_size=world_size, epoch=epoch)
    return training.assign_batches(sharded, world_size=world_size)


def read_split_positions(
    spark: SparkSession, root: str, split: str = "valid", positions=None
) -> DataFrame:
    """Rows of one split at given positions in id order (default: every 16th)."""
    return training.rows_at_positions(_features(spark, root), split=split, positions=positions)


def score_image_features(
    spark: SparkSession, root: str, weights: np.ndarray, bias: np.ndarray
) -> DataFrame:
    """Logits and probabilities of a linear tag head for every feature row."""
    return head.score_features(_features(spark, root), weights, bias)


def fit_tag_head(
    spark: SparkSession,
    root: str,
    steps: int = 100,
    learning_rate: float = 0.2,
    out: str | None = None,
) -> DataFrame:
    """Fits the linear tag head on the train split under the focal loss.

    Returns (and writes below ``out`` as ``tag_head``) one row per tag index
    with its bias and weights.
    """
    train = _features(spark, root).where(F.col("split") == "train")
    weights, bias, _ = head.fit_head(train, steps=steps, learning_rate=learning_rate)
    out = out or work_dir(spark, "tag_head")
    return materialize(head.head_table(spark, weights, bias), f"{out}/tag_head", partitions=1)


# --- DuckDB statements of the same results -------------------------------

_N = config.NUM_TAGS

_PER_INDEX = f"""
WITH grid0 AS (
  SELECT id, model, logits, label_idx, unnest(range({_N})) AS idx FROM model_scores
), grid AS (
  SELECT id, model, idx, logits[idx + 1]::DOUBLE AS z,
         CASE WHEN list_contains(label_idx, idx::INTEGER) THEN 1.0 ELSE 0.0 END AS y
  FROM grid0
), terms AS (
  SELECT *, greatest(z, 0) - z * y + ln(1 + exp(-abs(z))) AS bce, z >= {config.THRESHOLD} AS pred
  FROM grid
)
"""

PREDICTED_TAGS_SQL = (
    _PER_INDEX
    + """
SELECT id, model, coalesce(list(idx::INTEGER ORDER BY idx) FILTER (WHERE pred), []::INTEGER[]) AS predicted
FROM terms GROUP BY id, model
"""
)

MULTI_HOT_LABELS_SQL = (
    _PER_INDEX + "SELECT id, model, list(y::INTEGER ORDER BY idx) AS labels FROM terms GROUP BY id, model"
)

CONFUSION_COUNTS_SQL = (
    _PER_INDEX
    + """
SELECT model, idx::INTEGER AS idx,
       count(*) FILTER (WHERE pred AND y = 1) AS tp,
       count(*) FILTER (WHERE pred AND y = 0) AS fp,
       count(*) FILTER (WHERE NOT pred AND y = 1) AS fn
FROM terms GROUP BY model, idx
"""
)

TAG_METRICS_SQL = (
    "WITH c AS ("
    + CONFUSION_COUNTS_SQL
    + """), m AS (
  SELECT model, idx, tp / (tp + fp + 1e-12) AS precision, tp / (tp + fn + 1e-12) AS recall FROM c
)
SELECT model, idx, precision, recall, 2 * precision * recall / (precision + recall + 1e-12) AS f1 FROM m
"""
)

MACRO_METRICS_SQL = (
    "SELECT model, avg(precision) AS precision, avg(recall) AS recall, avg(f1) AS f1 FROM ("
    + TAG_METRICS_SQL
    + ") GROUP BY model"
)

VALIDATION_BCE_LOSS_SQL = f"""
SELECT model, count(*) AS rows, {config.MICRO_BATCH} * avg(row_loss) AS loss FROM (
  {_PER_INDEX} SELECT id, model, sum(bce) AS row_loss FROM terms GROUP BY id, model
) GROUP BY model
"""

FOCAL_TRAINING_LOSS_SQL = f"""
SELECT model, count(*) AS rows, {config.LOSS_MULTIPLIER * config.MICRO_BATCH} * avg(row_focal) AS loss FROM (
  {_PER_INDEX}
  SELECT id, model,
         sum(({config.FOCAL_ALPHA} * y + {1 - config.FOCAL_ALPHA} * (1 - y)) * pow(1 - exp(-bce), 2) * bce) AS row_focal
  FROM terms GROUP BY id, model
) GROUP BY model
"""

EVALUATE_MODEL_SQL = f"""
SELECT l.model, l.rows, l.loss, m.precision, m.recall, m.f1
FROM ({VALIDATION_BCE_LOSS_SQL}) l JOIN ({MACRO_METRICS_SQL}) m ON l.model = m.model
"""

READ_SPLIT_POSITIONS_SQL = """
SELECT position, id, features, label_idx FROM (
  SELECT row_number() OVER (ORDER BY id) - 1 AS position, id, features, label_idx
  FROM image_features WHERE split = 'valid'
) WHERE position % 16 = 0
"""

_SHARD_VALID_SQL = f"""
WITH v AS (
  SELECT id, row_number() OVER (ORDER BY id) - 1 AS p, count(*) OVER () AS n
  FROM image_features WHERE split = 'valid'
)
SELECT id, 'valid' AS split, 0 AS epoch, (p % {config.WORLD_SIZE})::INTEGER AS rank,
       (p // {config.WORLD_SIZE})::BIGINT AS pos, n
FROM v WHERE p < (n // {config.WORLD_SIZE}) * {config.WORLD_SIZE}
"""

SHARD_VALID_ROWS_SQL = f"SELECT id, split, epoch, rank, pos FROM ({_SHARD_VALID_SQL})"

ASSIGN_VALID_BATCHES_SQL = f"""
SELECT id, split, rank, (pos // {config.NANO_BATCH})::BIGINT AS nano_batch,
       (pos // {config.MICRO_BATCH})::BIGINT AS micro_batch,
       (pos // {config.MICRO_BATCH} // {config.GLOBAL_BATCH // config.WORLD_SIZE // config.MICRO_BATCH})::BIGINT AS step
FROM ({_SHARD_VALID_SQL})
WHERE pos // {config.MICRO_BATCH} < (n // {config.WORLD_SIZE}) // {config.MICRO_BATCH}
"""

# Both splits: train rows ordered by the seeded hash of (epoch 0, id), then id.
_SHARD_ALL_SQL = f"""
WITH o AS (
  SELECT id, split,
         row_number() OVER (
           PARTITION BY split
           ORDER BY CASE WHEN split = 'train'
                         THEN ('0x' || substr(md5('{config.SEED}:shuffle:0:' || id::VARCHAR), 1, 15))::BIGINT
                         ELSE 0 END, id
         ) - 1 AS p,
         count(*) OVER (PARTITION BY split) AS n
  FROM image_features
)
SELECT id, split, 0 AS epoch, (p % {config.WORLD_SIZE})::INTEGER AS rank,
       (p // {config.WORLD_SIZE})::BIGINT AS pos, n
FROM o WHERE p < (n // {config.WORLD_SIZE}) * {config.WORLD_SIZE}
"""

SHARD_TRAINING_ROWS_SQL = f"SELECT id, split, epoch, rank, pos FROM ({_SHARD_ALL_SQL})"

ASSIGN_TRAINING_BATCHES_SQL = f"""
SELECT id, split, rank, (pos // {config.NANO_BATCH})::BIGINT AS nano_batch,
       (pos // {config.MICRO_BATCH})::BIGINT AS micro_batch,
       (pos // {config.MICRO_BATCH} // {config.GLOBAL_BATCH // config.WORLD_SIZE // config.MICRO_BATCH})::BIGINT AS step
FROM ({_SHARD_ALL_SQL})
WHERE pos // {config.MICRO_BATCH} < (n // {config.WORLD_SIZE}) // {config.MICRO_BATCH}
"""

TUNE_TAG_THRESHOLDS_SQL = f"""
WITH grid0 AS (SELECT model, logits, label_idx, unnest(range({_N})) AS idx FROM model_scores),
cells AS (
  SELECT model, idx::INTEGER AS idx, CASE WHEN isnan(logits[idx + 1]) THEN NULL ELSE logits[idx + 1] END AS z,
         coalesce(list_contains(label_idx, idx::INTEGER), false) AS y
  FROM grid0
), totals AS (
  SELECT model, idx, count(*) FILTER (WHERE y) AS p, count(*) FILTER (WHERE z >= 0.5) AS n0,
         count(*) FILTER (WHERE z >= 0.5 AND y) AS tp0
  FROM cells GROUP BY ALL
), cuts AS (
  SELECT DISTINCT model, idx, z, count(*) FILTER (WHERE y) OVER w AS tp, count(*) OVER w AS n
  FROM cells WHERE z IS NOT NULL WINDOW w AS (PARTITION BY model, idx ORDER BY z DESC)
), best AS (
  SELECT model, idx, z, tp, n,
         row_number() OVER (PARTITION BY model, idx ORDER BY 2.0::DOUBLE * tp / (n + p) DESC, z DESC) AS r
  FROM cuts JOIN totals USING (model, idx) WHERE tp > 0
)
SELECT model, idx, z AS threshold, coalesce(tp, 0) AS tp, coalesce(n - tp, 0) AS fp, p - coalesce(tp, 0) AS fn,
       coalesce(2.0::DOUBLE * tp / (n + p), 0) AS f1,
       CASE WHEN n0 + p = 0 THEN 0 ELSE 2.0::DOUBLE * tp0 / (n0 + p) END AS f1_default
FROM totals LEFT JOIN (SELECT * FROM best WHERE r = 1) USING (model, idx)
"""
