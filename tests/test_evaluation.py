import numpy as np
import pytest
from pyspark.sql import functions as F

from tagloom import schemas
from tagloom.operators import comparison, evaluation, head
from tagloom.plans import evaluation as jobs
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    ("predicted", jobs.predicted_tags, jobs.PREDICTED_TAGS_SQL),
    ("multi_hot", jobs.multi_hot_labels, jobs.MULTI_HOT_LABELS_SQL),
    ("confusion", jobs.confusion_counts, jobs.CONFUSION_COUNTS_SQL),
    ("tag_metrics", jobs.tag_metrics, jobs.TAG_METRICS_SQL),
    ("macro", jobs.macro_metrics, jobs.MACRO_METRICS_SQL),
    ("bce", jobs.validation_bce_loss, jobs.VALIDATION_BCE_LOSS_SQL),
    ("focal", jobs.focal_training_loss, jobs.FOCAL_TRAINING_LOSS_SQL),
    ("thresholds", jobs.tune_tag_thresholds, jobs.TUNE_TAG_THRESHOLDS_SQL),
    ("positions", jobs.read_split_positions, jobs.READ_SPLIT_POSITIONS_SQL),
    ("shard", jobs.shard_training_rows, jobs.SHARD_TRAINING_ROWS_SQL),
    ("batches", jobs.assign_training_batches, jobs.ASSIGN_TRAINING_BATCHES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, job, sql):
    root = data_root(scale)
    assert_same(job(spark, root), root, sql)


def test_evaluate_writes_metrics(spark, tmp_out):
    root = data_root("sf0.01")
    assert_same(jobs.evaluate_model(spark, root, out=tmp_out), root, jobs.EVALUATE_MODEL_SQL)
    assert spark.read.parquet(f"{tmp_out}/metrics").count() == 2


def _golden(spark):
    rows = [
        (0, "m", [2.0, -1.0, -3.0], [0]),
        (1, "m", [0.3, 0.5, -3.0], [0, 1]),
        (2, "m", [1.0, -2.0, -3.0], [1]),
        (3, "m", [-1.0, 3.0, -3.0], [1]),
    ]
    return spark.createDataFrame(rows, schemas.MODEL_SCORES)


def test_golden_metrics(spark):
    scores = _golden(spark)
    conf = sorted(tuple(r)[1:] for r in evaluation.confusion_counts(scores, size=3).collect())
    assert conf == [(0, 1, 1, 1), (1, 2, 0, 1), (2, 0, 0, 0)]
    macro = evaluation.macro_metrics(
        evaluation.tag_metrics(evaluation.confusion_counts(scores, size=3))
    ).first()
    assert macro["precision"] == pytest.approx(0.5, abs=1e-6)
    assert macro["recall"] == pytest.approx(0.388889, abs=1e-6)
    assert macro["f1"] == pytest.approx(0.433333, abs=1e-6)
    bce = evaluation.validation_loss(scores, batch_size=4, size=3).first()["loss"]
    assert bce == pytest.approx(5.465010, abs=1e-6)
    focal = evaluation.focal_training_loss(scores, batch_size=4, multiplier=1, size=3).first()
    assert focal["loss"] == pytest.approx(1.015706, abs=1e-6)
    focal = evaluation.focal_training_loss(scores, batch_size=4, size=3).first()
    assert focal["loss"] == pytest.approx(260.020637, abs=1e-5)


def test_extreme_logits_are_finite(spark):
    rows = [(0, "m", [100.0, -100.0, 100.0], [0]), (1, "m", [-100.0, 100.0, 0.0], [])]
    scores = spark.createDataFrame(rows, schemas.MODEL_SCORES)
    loss = evaluation.validation_loss(scores, batch_size=1, size=3).first()["loss"]
    assert np.isfinite(loss) and loss == pytest.approx((100 + 100 + np.log(2)) / 2, rel=1e-9)


def test_batches_valid_exact(spark):
    root = data_root("sf0.1")
    batches = jobs.assign_training_batches(spark, root)
    assert_same(batches.where("split = 'valid'"), root, jobs.ASSIGN_VALID_BATCHES_SQL)
    sizes = batches.groupBy("split", "rank", "micro_batch").count().collect()
    assert all(r["count"] == 64 for r in sizes)


def test_score_features_matches_numpy(spark):
    rows = [(i, "train", [float(i + j) / 10 for j in range(4)], []) for i in range(7)]
    feats = spark.createDataFrame(rows, schemas.IMAGE_FEATURES)
    w = np.arange(12, dtype=float).reshape(4, 3) / 7
    b = np.array([0.5, -0.5, 0.0])
    got = {r["id"]: r["logits"] for r in head.score_features(feats, w, b).collect()}
    for i, _, x, _ in rows:
        assert np.allclose(got[i], np.array(x) @ w + b, atol=1e-5)


def test_fit_head_quality(spark, tmp_out):
    root = data_root("sf0.1")
    table = jobs.fit_tag_head(spark, root, out=tmp_out)
    rows = sorted(table.collect(), key=lambda r: r["idx"])
    w = np.array([r["weights"] for r in rows]).T
    b = np.array([r["bias"] for r in rows])
    scored = head.score_features(jobs._features(spark, root).where("split = 'valid'"), w, b)
    valid = scored.join(jobs._features(spark, root).select("id", "label_idx"), "id").withColumn(
        "model", F.lit("fit")
    )
    macro = evaluation.macro_metrics(evaluation.tag_metrics(evaluation.confusion_counts(valid))).first()
    assert macro["f1"] >= 0.40
    train = jobs._features(spark, root).where("split = 'train'")
    zero = np.zeros_like(w)
    fitted_loss, *_ = head.focal_loss_and_gradient(train, w, b, np.zeros(32), np.ones(32), 0.25, 2.0)
    zero_loss, *_ = head.focal_loss_and_gradient(train, zero, np.zeros(64), np.zeros(32), np.ones(32), 0.25, 2.0)
    assert fitted_loss < zero_loss


def test_thresholds_without_logits_or_hits(spark):
    nan = float("nan")
    rows = [(1, "m", [nan, 0.2, 3.0], [0]), (2, "m", None, [0, 1]), (3, "m", [None, 0.2, float("inf")], None), (4, "m", [nan, -9.0], [1])]
    best = {r["idx"]: tuple(r)[2:] for r in evaluation.best_thresholds(spark.createDataFrame(rows, schemas.MODEL_SCORES), size=3).collect()}
    assert best[0] == (None, 0, 0, 2, 0.0, 0.0) and best[2] == (None, 0, 0, 0, 0.0, 0.0)
    assert best[1] == (-9.0, 1, 2, 1, pytest.approx(2 / 5), 0.0)


def test_thresholds_agree_with_trying_each_logit(spark):
    rng = np.random.default_rng(6)
    logits = rng.normal(0, 2, (400, 3)).round(1).astype(np.float32)
    true = rng.random((400, 3)) < 1 / (1 + np.exp(2 - 2 * logits))
    true[:, 2] = rng.random(400) < 0.02
    rows = [(i, "m", z.tolist(), np.flatnonzero(t).tolist()) for i, (z, t) in enumerate(zip(logits, true))]
    scores = spark.createDataFrame(rows + rows[:50] + [(1000, None, [1.0, -1.0], [0])], schemas.MODEL_SCORES)
    found = {(r["model"], r["idx"]): tuple(r)[2:] for r in evaluation.best_thresholds(scores, size=3).collect()}
    logits, true = np.concatenate([logits, logits[:50]]), np.concatenate([true, true[:50]])

    def counts(idx, at):
        guess = logits[:, idx] >= at
        tp, fp, fn = (int(x.sum()) for x in (guess & true[:, idx], guess & ~true[:, idx], ~guess & true[:, idx]))
        return tp, fp, fn, 2 * tp / (2 * tp + fp + fn)

    for idx in range(3):
        best = max(set(logits[:, idx].tolist()), key=lambda at: (counts(idx, at)[3], at))
        assert found["m", idx] == (pytest.approx(best), *counts(idx, best), counts(idx, 0.5)[3])
    assert found[None, 0] == (None, 0, 0, 1, 0.0, 1.0) and found[None, 1] == found[None, 2] == (None, 0, 0, 0, 0.0, 0.0)
    assert evaluation.best_thresholds(scores.limit(0), size=3).count() == 0


def test_only_ranges_near_the_best_threshold_are_searched(spark):
    # Ten rows in each range; all labels from range 60 up are true, and every fifth below.
    ranges = [("m", 0, r, 10 if r >= 60 else 2, 10) for r in range(100)] + [("m", 0, None, 7, 9), ("m", 1, 3, 0, 5)]
    found = evaluation.promising_ranges(spark.createDataFrame(ranges, "model string, idx int, range long, hits long, n long"))
    assert [tuple(r) for r in found.orderBy("range").collect()] == [("m", 0, 59, 527, 400, 400), ("m", 0, 60, 527, 390, 390)]


def test_intervals_agree_with_plain_resampling(spark):
    # Made-up scores of two models for 300 images and 4 tags; the second model is right more often.
    rng = np.random.default_rng(5)
    true = rng.random((300, 4)) < 0.4
    rows = []
    for model, right in (("x", 0.7), ("y", 0.8)):
        guesses = np.where(rng.random(true.shape) < right, true, ~true)
        rows += [(i, model, np.where(g, 2.0, -2.0).tolist(), np.flatnonzero(t).tolist()) for i, (g, t) in enumerate(zip(guesses, true))]
    rows += [rows[0], (999, "x", [2.0] * 4, [0]), (999, "z", [2.0] * 4, [0])]
    scores = spark.createDataFrame(rows, schemas.MODEL_SCORES)
    found = {(r["model_a"], r["model_b"]): r for r in comparison.compare_models(scores, size=4).collect()}
    assert set(found) == {("x", "y"), ("x", "z")} and found["x", "z"]["ids"] == 1
    got = found["x", "y"]
    guesses = {m: np.array([np.array(r[2]) > 0 for r in rows[:600] if r[1] == m]) for m in "xy"}

    def f1(model, drawn):
        g, t = guesses[model][drawn], true[drawn]
        return (2 * (g & t).sum(axis=0) / (g.sum(axis=0) + t.sum(axis=0))).mean()

    every = np.arange(300)
    assert (got["ids"], got["f1_a"], got["f1_b"]) == (300, pytest.approx(f1("x", every), abs=1e-6), pytest.approx(f1("y", every), abs=1e-6))
    draws = [rng.integers(0, 300, 300) for _ in range(4000)]
    low, high = np.quantile([f1("y", d) - f1("x", d) for d in draws], [0.025, 0.975])
    assert abs(got["low"] - low) < 0.1 * (high - low) and abs(got["high"] - high) < 0.1 * (high - low)
    again = comparison.compare_models(scores.repartition(5), size=4).where("model_b = 'y'").first()
    assert again == got
