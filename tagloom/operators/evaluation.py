"""Scoring a multi-label tagger: predictions, confusion counts, metrics, losses.

Per-row work is a higher-order array expression evaluated in the JVM; totals
are ordinary aggregations with partial (map-side) combining, so the only
data shuffled is one small row per task and key. Counts are global over all
rows of a model, not per batch or rank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagloom import config
from tagloom.operators.joins import join_small
from tagloom.session import work_dir
from tagloom.sinks import materialize


def label_flag(label_idx: Column, i: Column) -> Column:
    """1.0 when index ``i`` is a true label, else 0.0."""
    return F.array_contains(label_idx, i).cast("double")


def multi_hot(label_idx: Column, size: int = config.NUM_TAGS) -> Column:
    """0/1 vector of length ``size``; repeated indices collapse."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(size - 1)),
        lambda i: F.array_contains(label_idx, i).cast("int"),
    )


def predicted_tags(
    logits: Column, threshold: float = config.THRESHOLD, size: int = config.NUM_TAGS
) -> Column:
    """Ascending indices whose logit is at least ``threshold`` (on the logit)."""
    return F.filter(
        F.sequence(F.lit(0), F.lit(size - 1)),
        lambda i: F.get(logits, i) >= F.lit(threshold),
    )


def _bce(z: Column, y: Column) -> Column:
    """Binary cross-entropy on a logit, stable for logits of any size."""
    return F.greatest(z, F.lit(0.0)) - z * y + F.log1p(F.exp(-F.abs(z)))


def row_bce(logits: Column, label_idx: Column, size: int = config.NUM_TAGS) -> Column:
    """Cross-entropy summed over the ``size`` indices of one row."""

    def step(acc: Column, i: Column) -> Column:
        z = F.get(logits, i).cast("double")
        return acc + _bce(z, label_flag(label_idx, i))

    return F.aggregate(F.sequence(F.lit(0), F.lit(size - 1)), F.lit(0.0), step)


def row_focal(
    logits: Column,
    label_idx: Column,
    alpha: float = config.FOCAL_ALPHA,
    gamma: float = config.FOCAL_GAMMA,
    size: int = config.NUM_TAGS,
) -> Column:
    """Focal loss summed over the ``size`` indices of one row."""

    def step(acc: Column, i: Column) -> Column:
        z = F.get(logits, i).cast("double")
        y = label_flag(label_idx, i)
        bce = _bce(z, y)
        weight = F.lit(alpha) * y + F.lit(1.0 - alpha) * (F.lit(1.0) - y)
        return acc + weight * F.pow(F.lit(1.0) - F.exp(-bce), F.lit(gamma)) * bce

    return F.aggregate(F.sequence(F.lit(0), F.lit(size - 1)), F.lit(0.0), step)


def with_predictions(
    scores: DataFrame, threshold: float = config.THRESHOLD, size: int = config.NUM_TAGS
) -> DataFrame:
    return scores.withColumn("predicted", predicted_tags(F.col("logits"), threshold, size))


def confusion_counts(
    scores: DataFrame, threshold: float = config.THRESHOLD, size: int = config.NUM_TAGS
) -> DataFrame:
    """``model, idx, tp, fp, fn`` for every model and every index ``0..size-1``."""
    scored = with_predictions(scores, threshold, size)
    touched = scored.select(
        "model",
        "predicted",
        "label_idx",
        F.explode(F.array_union(F.col("predicted"), F.array_distinct("label_idx"))).alias("idx"),
    ).where((F.col("idx") >= 0) & (F.col("idx") < size))
    pred = F.array_contains("predicted", F.col("idx"))
    true = F.array_contains("label_idx", F.col("idx"))
    counts = touched.groupBy("model", "idx").agg(
        F.count_if(pred & true).alias("tp"),
        F.count_if(pred & ~true).alias("fp"),
        F.count_if(~pred & true).alias("fn"),
    )
    grid = (
        scores.select("model")
        .distinct()
        .select("model", F.explode(F.sequence(F.lit(0), F.lit(size - 1))).alias("idx"))
    )
    zero = F.lit(0).cast("long")
    return grid.join(counts, ["model", "idx"], "left").select(
        "model",
        F.col("idx").cast("int"),
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("tp", "fp", "fn")],
    )


def tag_metrics(confusion: DataFrame, eps: float = config.EPSILON) -> DataFrame:
    """Precision, recall and F1 per model and index; an unseen tag scores 0."""
    e = F.lit(eps)
    precision = F.col("tp") / (F.col("tp") + F.col("fp") + e)
    recall = F.col("tp") / (F.col("tp") + F.col("fn") + e)
    return (
        confusion.select("model", "idx", precision.alias("precision"), recall.alias("recall"))
        .withColumn(
            "f1",
            F.lit(2.0) * F.col("precision") * F.col("recall")
            / (F.col("precision") + F.col("recall") + e),
        )
    )


def macro_metrics(per_tag: DataFrame) -> DataFrame:
    """Unweighted means over all indices, per model."""
    return per_tag.groupBy("model").agg(
        F.avg("precision").alias("precision"),
        F.avg("recall").alias("recall"),
        F.avg("f1").alias("f1"),
    )


def validation_loss(
    scores: DataFrame, batch_size: int = config.MICRO_BATCH, size: int = config.NUM_TAGS
) -> DataFrame:
    """``model, rows, loss``: cross-entropy summed per batch, averaged over batches.

    With full batches, the mean batch sum is ``batch_size`` times the mean
    row sum, which needs no batch assignment.
    """
    return scores.groupBy("model").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.lit(float(batch_size)) * F.avg(row_bce(F.col("logits"), F.col("label_idx"), size))).alias(
            "loss"
        ),
    )


def focal_training_loss(
    scores: DataFrame,
    batch_size: int = config.MICRO_BATCH,
    multiplier: float = config.LOSS_MULTIPLIER,
    alpha: float = config.FOCAL_ALPHA,
    gamma: float = config.FOCAL_GAMMA,
    size: int = config.NUM_TAGS,
) -> DataFrame:
    """``model, rows, loss``: multiplier times the focal loss summed per micro-batch,
    averaged over micro-batches."""
    focal = row_focal(F.col("logits"), F.col("label_idx"), alpha, gamma, size)
    return scores.groupBy("model").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.lit(float(multiplier) * batch_size) * F.avg(focal)).alias("loss"),
    )


def evaluate(
    scores: DataFrame,
    threshold: float = config.THRESHOLD,
    batch_size: int = config.MICRO_BATCH,
    size: int = config.NUM_TAGS,
) -> DataFrame:
    """One row per model: rows, validation loss, macro precision, recall, F1."""
    macro = macro_metrics(tag_metrics(confusion_counts(scores, threshold, size)))
    loss = validation_loss(scores, batch_size, size)
    return loss.join(macro, "model").select("model", "rows", "loss", "precision", "recall", "f1")


# Logits are counted in ranges of this width before any are put in order.
LOGIT_RANGE = 1 / 32


def _f1(tp: Column, positives: Column) -> Column:
    """F1 of ``tp`` hits among ``positives`` predictions, with ``true`` labels in all; 0 without any."""
    return F.coalesce(F.try_divide(2.0 * tp, positives + F.col("true")), F.lit(0.0))


def _running(order: str, *parts: str) -> dict[str, Column]:
    """Sums of ``hits`` and ``n`` from the highest ``order`` down to each row."""
    window = Window.partitionBy(*parts).orderBy(F.desc(order)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return {c: F.sum(c).over(window) for c in ("hits", "n")}


def promising_ranges(ranges: DataFrame) -> DataFrame:
    """The ranges of logits that may hold the threshold with the best F1.

    ``ranges`` has, per ``model, idx, range``, the rows ``n`` and the true labels
    ``hits`` among them; rows without a logit have a NULL range. F1 is known at the
    lowest logit of each range. Within a range it is highest if all its true
    labels come first, so a range is left out if even that is below the best known
    F1. Returns ``model, idx, range, true, hits_before, n_before``: all true labels
    of the index, and what the ranges above hold.
    """
    every = Window.partitionBy("model", "idx")
    upto = _running("range", "model", "idx")
    summed = ranges.withColumn("true", F.sum("hits").over(every)).where("range IS NOT NULL")
    summed = summed.select("*", *((upto[c] - F.col(c)).alias(f"{c}_before") for c in upto))
    hits = F.col("hits_before") + F.col("hits")
    known = summed.withColumn("known", F.max(_f1(hits, F.col("n_before") + F.col("n"))).over(every))
    promising = known.where((F.col("hits") > 0) & (_f1(hits, F.col("n_before") + F.col("hits")) >= F.col("known")))
    return promising.select("model", "idx", "range", "true", "hits_before", "n_before")


def best_thresholds(scores: DataFrame, threshold: float = config.THRESHOLD, size: int = config.NUM_TAGS) -> DataFrame:
    """Per model and index, the logit from which predicting gives the best F1.

    Columns: ``model, idx, threshold, tp, fp, fn, f1, f1_default``, the last one
    at the usual ``threshold``. Of equally good logits the highest counts. If none
    finds a true label, ``threshold`` is NULL and nothing is predicted. A NULL,
    missing or NaN logit is never predicted.

    The counts above a logit are a running sum over all rows of a model. It is
    taken over ranges of logits first. Only the logits of ranges that may hold the
    best one are shuffled and put in order, each range by itself, so no task has to
    order all rows of a model.
    """
    group = ["model", "idx"]
    z = F.get("logits", F.col("idx"))
    cells = scores.select("model", "logits", "label_idx", F.explode(F.sequence(F.lit(0), F.lit(size - 1))).alias("idx")).select(
        *group, F.when(~F.isnan(z), z).alias("z"), F.coalesce(F.array_contains("label_idx", F.col("idx")), F.lit(False)).alias("y")
    ).withColumn("range", F.floor(F.col("z").cast("double") / LOGIT_RANGE))
    usual = F.col("z") >= F.lit(threshold)
    counts = [F.count_if("y").alias("hits"), F.count(F.lit(1)).alias("n")]
    counted = cells.groupBy(*group, "range").agg(
        *counts, F.count_if(usual & F.col("y")).alias("usual_hits"), F.count_if(usual).alias("usual_n")
    )
    out = work_dir(scores.sparkSession, "thresholds")
    ranges = materialize(counted, f"{out}/ranges")
    promising = materialize(promising_ranges(ranges), f"{out}/promising")
    totals = ranges.groupBy(*group).agg(F.sum("hits").alias("true"), *(F.sum(c).alias(c) for c in ("usual_hits", "usual_n")))

    found = join_small(cells, promising, [*group, "range"]).groupBy(*promising.columns, "z").agg(*counts)
    inside = _running("z", *group, "range")
    hits, predicted = (inside[c] + F.col(f"{c}_before") for c in ("hits", "n"))
    scored = found.select(*group, "true", "z", hits.alias("tp"), predicted.alias("n")).where("tp > 0")
    at = F.struct(_f1(F.col("tp"), F.col("n")).alias("f1"), "z", "tp", "n")
    best = scored.groupBy(*group).agg(F.max(at).alias("at"))
    tp, positives = (F.coalesce(f"at.{c}", F.lit(0)) for c in ("tp", "n"))
    return totals.join(best, group, "left").select(
        *group,
        F.col("at.z").alias("threshold"),
        tp.alias("tp"),
        (positives - tp).alias("fp"),
        (F.col("true") - tp).alias("fn"),
        F.coalesce("at.f1", F.lit(0.0)).alias("f1"),
        _f1(F.col("usual_hits"), F.col("usual_n")).alias("f1_default"),
    )
