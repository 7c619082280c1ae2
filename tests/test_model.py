"""Outcome model: learning rate, early stopping, losses below the class shares; bundles round-trip."""

import math
import random

import pytest
from pyspark.sql import functions as F

from knightwatch.operators import model as M


def feature_rows(n, seed):
    """Made-up feature rows whose outcome follows the evaluation, with noise."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        cp = rng.uniform(-400, 400)
        noisy = cp + rng.gauss(0, 150)
        target = 0 if noisy > 80 else (2 if noisy < -80 else 1)
        rows.append((f"g{i // 20}", i % 20 + 1, "white" if i % 2 else "black", cp, rng.uniform(-200, 200),
                     rng.uniform(0, 5400), target))
    return rows


SCHEMA = ("game_id string, ply int, side_to_move string, eval_cp_clipped double, elo_diff double, "
          "time_left_seconds double, target int")


@pytest.fixture(scope="module")
def data(spark):
    train = spark.createDataFrame(feature_rows(600, 1), SCHEMA)
    val = spark.createDataFrame(feature_rows(200, 2), SCHEMA)
    return train, val


def log_loss(scored):
    """Mean log loss of scored rows, from their targets and probabilities."""
    rows = scored.select("target", *M.PROB_COLUMNS).collect()
    return sum(-math.log(max(r[M.PROB_COLUMNS[r["target"]]], 1e-15)) for r in rows) / len(rows)


def class_share_loss(train, rows):
    """Log loss of always answering the class shares of the training rows."""
    counts = {r["target"]: r["count"] for r in train.groupBy("target").count().collect()}
    found = {r["target"]: r["count"] for r in rows.groupBy("target").count().collect()}
    n = sum(found.values())
    return sum(-c * math.log(counts[t] / sum(counts.values())) for t, c in found.items()) / n


def test_every_tree_counts_by_the_learning_rate(data):
    train, val = data
    model = M.train_outcome_model(train, val, M.BoostParams(max_rounds=8, patience=8, max_depth=3, min_rows_per_leaf=5))
    assert model.best_round > 1
    for m in model.models:
        assert m.treeWeights == [0.05] * model.best_round
    assert log_loss(M.score(model, val)) < class_share_loss(train, val)


def test_stops_after_the_patience_and_keeps_the_best_round(data):
    train, val = data
    p = M.BoostParams(max_rounds=40, patience=3, max_depth=3, min_rows_per_leaf=5, step_size=0.5)
    model = M.train_outcome_model(train, val, p)
    losses = [r["val_log_loss"] for r in model.curve.orderBy("round").collect()]
    assert losses.index(min(losses)) + 1 == model.best_round == len(losses) - 3
    assert [r["round"] for r in model.curve.filter("is_best").collect()] == [model.best_round]
    assert abs(log_loss(M.score(model, val)) - min(losses)) < 1e-9


def test_scores_are_probabilities_and_bundle_round_trips(spark, data, tmp_path):
    train, val = data
    p = M.BoostParams(max_rounds=6, patience=2, max_depth=3, min_rows_per_leaf=5)
    model = M.train_outcome_model(train, val, p)
    scored = M.score(model, val)
    total = F.col("white_win_prob") + F.col("draw_prob") + F.col("black_win_prob")
    assert scored.filter(F.abs(total - 1) > 1e-9).count() == 0
    path = str(tmp_path / "bundle")
    M.save_bundle(model, path, {"run_date": "2026-12-21", "source_files": [], "metrics": {}})
    reloaded = M.load_bundle(spark, path)
    assert M.reload_check(model, reloaded, val, 5).first()["all_close"]
    with pytest.raises(ValueError):
        M.load_bundle(spark, str(tmp_path / "missing"))
    assert M.try_load_bundle(spark, str(tmp_path / "missing")) is None


def test_held_out_accuracy_beats_the_majority_class(spark, data_root):
    """Evaluations drift with the result, so the model must beat always guessing the commonest outcome."""
    from knightwatch.plans import model_jobs

    scored = model_jobs.model_training_run(spark, f"{data_root}/sf0.01")
    test = scored.filter(F.col("split") == "test")
    n = test.count()
    accuracy = test.filter("label = predicted_label").count() / n
    majority = test.groupBy("label").count().agg(F.max("count")).first()[0] / n
    assert accuracy > majority + 0.1
    total = F.col("white_win_prob") + F.col("draw_prob") + F.col("black_win_prob")
    assert scored.filter(F.abs(total - 1) > 1e-9).count() == 0


def test_losses_are_below_the_class_shares(spark, data_root):
    from knightwatch.plans import model_jobs

    run = model_jobs.training_run(spark, f"{data_root}/sf0.01")
    train, test = (run.rows.filter(F.col("split") == part) for part in ("train", "test"))
    for rows in (train, test):
        assert log_loss(M.score(run.model, rows)) < class_share_loss(train, rows)


def test_trees_over_a_usual_training_set_are_fitted_in_single_tasks(spark):
    sides = F.when(F.col("id") % 2 == 0, "white").otherwise("black")
    rows = spark.range(50_000).select(
        sides.alias("side_to_move"), (F.col("id") % 801 - 400).cast("double").alias("eval_cp_clipped"), F.lit(0.0).alias("elo_diff"),
        (F.col("id") % 97).cast("double").alias("time_left_seconds"), (F.col("id") % 60).cast("int").alias("ply"),
        (F.col("id") % 801 / 267).cast("int").alias("target"))
    tracker = spark.sparkContext.statusTracker()
    earlier = set(tracker.getJobIdsForGroup(None))
    M.train_outcome_model(rows, rows.limit(100), M.BoostParams(max_rounds=1))
    jobs = [tracker.getJobInfo(job) for job in set(tracker.getJobIdsForGroup(None)) - earlier]
    stages = [tracker.getStageInfo(stage) for job in jobs for stage in job.stageIds]
    assert {s.numTasks for s in stages if s and "RandomForest" in s.name} == {1}
