"""Tagging images: a supplied network over the image store, and a tagger trained on labeled images."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom import config
from tagloom.functions.decode import OK
from tagloom.functions.text import image_path
from tagloom.operators import evaluation, head, images, networks, samples
from tagloom.operators.networks import Network
from tagloom.session import configure, work_dir
from tagloom.sinks import materialize
from tagloom.sources.tables import read_table

# Side of the images that colour features are taken from.
FEATURE_SIZE = 32


def tag_stored_images(
    spark: SparkSession,
    root: str,
    load_network: Callable[[], Network],
    out: str | None = None,
    size: int = config.IMAGE_SIZE,
    threshold: float = config.THRESHOLD,
    tags: int = config.NUM_TAGS,
) -> DataFrame:
    """``path, logits, predicted`` for every stored image that decodes.

    The images are stretched to ``size x size`` and go through the network that
    ``load_network`` loads (see ``operators.networks``), in the same pass that
    decodes them. ``predicted`` holds the indices of logits of at least
    ``threshold``. Writes below ``out``: ``tagged`` (every file with its status)
    and ``rejects`` (``path, reason`` of unusable files).
    """
    configure(spark)
    out = out or work_dir(spark, "tagging")
    seen = images.image_pass(read_table(spark, root, "image_files"), size=size, pixels=False, load_network=load_network)
    tagged = materialize(seen.select("path", "status", F.col("output").alias("logits")), f"{out}/tagged")
    usable = F.col("status") == OK
    tagged.where(~usable).select("path", F.col("status").alias("reason")).write.mode("overwrite").parquet(f"{out}/rejects")
    predicted = evaluation.predicted_tags(F.col("logits"), threshold, tags)
    return tagged.where(usable).select("path", "logits", predicted.alias("predicted"))


def image_features(labeled: DataFrame, size: int = FEATURE_SIZE) -> DataFrame:
    """``id`` and colour ``features`` of the images in ``labeled`` (id, content) that decode completely."""
    files = labeled.select(image_path(F.col("id"), F.lit("image")).alias("path"), "content")
    seen = images.usable(images.image_pass(files, size=size, pixels=False, load_network=networks.colour_cells))
    return seen.select("id", F.col("output").alias("features"))


def read_tagger(spark: SparkSession, path: str) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Labels, weights (one column per label) and bias of a written tagger."""
    rows = spark.read.parquet(path).orderBy("idx").collect()
    weights = np.array([r["weights"] for r in rows]).T if rows else np.zeros((0, 0))
    return [r["tag"] for r in rows], weights, np.array([r["bias"] for r in rows])


def score_labels(features: DataFrame, tagger: tuple[list[str], np.ndarray, np.ndarray]) -> DataFrame:
    """``id, logits, scores, predicted``: a logit per label, and the labels at or above the threshold."""
    labels, weights, bias = tagger
    if not labels:
        none = "array() logits", "CAST(map() AS map<string,double>) scores", "CAST(array() AS array<string>) predicted"
        return features.selectExpr("id", *none)
    names = F.array(*map(F.lit, labels))
    found = evaluation.predicted_tags(F.col("logits"), size=len(labels))
    return head.score_features(features, weights, bias).select(
        "id",
        "logits",
        F.map_from_arrays(names, F.col("logits").cast("array<double>")).alias("scores"),
        F.transform(found, lambda i: F.get(names, i)).alias("predicted"),
    )


def train_image_tagger(
    spark: SparkSession, root: str, out: str | None = None, steps: int = 40, learning_rate: float = 0.1
) -> DataFrame:
    """Fits a tagger to the ``train`` rows of ``labeled_images`` and tags the ``valid`` rows with it.

    The labels are the distinct tags of the train rows. A linear head over
    colour features of the images is fitted to them under the focal loss.
    Writes below ``out``: ``features`` (of all usable images), ``tagger`` (tag,
    bias and weights by index, see ``read_tagger``) and ``report`` (loss, macro
    precision, recall and F1 on the valid rows ``before`` and ``after``).
    Returns ``id, scores`` (a logit per label) and ``predicted`` (labels in code
    point order) for each valid image that decodes completely.
    """
    configure(spark)
    out = out or work_dir(spark, "tagger")
    labeled = read_table(spark, root, "labeled_images").where(F.col("split").isin(samples.TRAIN, samples.VALID))
    train = labeled.where(F.col("split") == samples.TRAIN)
    # As many as the tagger has outputs.
    names = train.select(F.explode("tags").alias("tag")).where("tag IS NOT NULL").distinct().orderBy("tag")
    labels = [r["tag"] for r in names.collect()]
    vocabulary = spark.createDataFrame(list(enumerate(labels)), "idx int, tag string")
    marked = samples.index_tags(labeled, vocabulary)
    empty = F.array().cast("array<int>")
    features = materialize(
        image_features(labeled)
        .join(labeled.select("id", "split"), "id")
        .join(marked, "id", "left")
        .withColumn("label_idx", F.coalesce("label_idx", empty)),
        f"{out}/features",
    )
    known, valid = (features.where(F.col("split") == s) for s in (samples.TRAIN, samples.VALID))
    width = len((features.select("features").first() or [[]])[0])
    untrained = np.zeros((width, len(labels))), np.zeros(len(labels))
    weights, bias = untrained
    if labels and known.limit(1).count():
        weights, bias, _ = head.fit_head(known, tags=len(labels), steps=steps, learning_rate=learning_rate)
    fitted = head.head_table(spark, weights, bias).join(vocabulary, "idx")
    materialize(fitted.select("idx", "tag", "bias", "weights"), f"{out}/tagger")

    scored = score_labels(valid, (labels, weights, bias))
    if labels:
        runs = [("before", score_labels(valid, (labels, *untrained))), ("after", scored)]
        rows = [s.select("id", F.lit(name).alias("model"), "logits").join(valid.select("id", "label_idx"), "id") for name, s in runs]
        materialize(evaluation.evaluate(rows[0].unionByName(rows[1]), size=len(labels)), f"{out}/report")
    return scored.select("id", "scores", "predicted")
