import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagloom.functions.text import path_id
from tagloom.operators import head
from tagloom.plans import tagging
from tests.conftest import data_root


def test_tagger_learns_from_train_images_only(spark, tmp_out):
    root = data_root("sf0.001")
    tagged = {r["id"]: r for r in tagging.train_image_tagger(spark, root, out=f"{tmp_out}/a").collect()}
    stored = spark.read.parquet(f"{root}/labeled_images.parquet")
    truth = {r["id"]: set(r["tags"]) for r in stored.where("split = 'valid'").select("id", "tags").collect()}
    labels = sorted({t for r in stored.where("split = 'train'").select("tags").collect() for t in r["tags"]})
    assert set(tagged) <= set(truth) and len(tagged) > 0.9 * len(truth)
    scores = []
    for tag in labels:
        hits = [(tag in tagged[i]["predicted"], tag in truth[i]) for i in tagged]
        scores.append(2 * sum(p and t for p, t in hits) / max(1, sum(p + t for p, t in hits)))
    assert np.mean(scores) >= 0.85
    for row in tagged.values():
        assert sorted(row["scores"]) == labels
        assert row["predicted"] == [t for t in labels if row["scores"][t] >= 0.5]
    report = {r["model"]: r for r in spark.read.parquet(f"{tmp_out}/a/report").collect()}
    assert report["after"]["loss"] < report["before"]["loss"] and report["before"]["f1"] == 0
    assert abs(report["after"]["f1"] - np.mean(scores)) < 1e-6

    # The stored tagger gives the same tags again; tags of valid rows don't matter.
    features = spark.read.parquet(f"{tmp_out}/a/features").where("split = 'valid'")
    again = tagging.score_labels(features, tagging.read_tagger(spark, f"{tmp_out}/a/tagger")).collect()
    assert {r["id"]: r["predicted"] for r in again} == {i: r["predicted"] for i, r in tagged.items()}
    os.makedirs(f"{tmp_out}/other")
    other = F.when(F.col("split") == "valid", F.array(F.lit("made up"))).otherwise(F.col("tags"))
    stored.withColumn("tags", other).write.parquet(f"{tmp_out}/other/labeled_images")
    retrained = tagging.train_image_tagger(spark, f"{tmp_out}/other", out=f"{tmp_out}/b").collect()
    assert {r["id"]: r["predicted"] for r in retrained} == {i: r["predicted"] for i, r in tagged.items()}


@pytest.mark.parametrize("split", ["valid", "train"])
def test_tagger_without_labels_or_images(spark, tmp_out, split):
    # A junk file and one without tags, made up for the test.
    rows = [(1, split, b"junk", ["cat"]), (2, split, None, None)]
    table = spark.createDataFrame(rows, "id long, split string, content binary, tags array<string>")
    table.write.parquet(f"{tmp_out}/labeled_images")
    assert tagging.train_image_tagger(spark, tmp_out, out=f"{tmp_out}/out").count() == 0


def test_sums_of_many_tasks_are_added_on_executors(spark):
    rows = [(part, [float(part), 1.0]) for part in range(5000)]
    sums = spark.createDataFrame(rows, "part bigint, g array<double>")
    merged = head._added_up(sums, 5000).collect()
    assert len(merged) <= head.FAN_IN
    assert np.sum([r["g"] for r in merged], axis=0).tolist() == [sum(range(5000)), 5000]


def test_paths_of_labeled_images_hold_their_ids(spark):
    paths = spark.createDataFrame([("images/-7.image",)], "path string")
    assert paths.select(path_id(F.col("path"))).first()[0] == -7
