"""The run report, feature importance and the monthly job, with expected values written by hand."""

from types import SimpleNamespace

from pyspark.ml.regression import GBTRegressor

from knightwatch.operators import metrics as MT
from knightwatch.operators import model as M
from knightwatch.plans import model_jobs


def made_up_model(spark):
    """Three small models on made-up rows: two need the evaluation only, one the ply only."""
    rows = [(i % 50, 5, 60.0, i // 50, "white") for i in range(1000)]
    frame = M.feature_frame(spark.createDataFrame(rows, "eval_cp_clipped int, elo_diff int, time_left_seconds double, ply int, side_to_move string"))
    wanted = ["eval_cp_clipped > 20", "eval_cp_clipped > 30", "ply > 9"]
    models = [GBTRegressor(maxIter=1, maxDepth=1, labelCol="y").fit(frame.selectExpr("features", f"cast({w} as double) y")) for w in wanted]
    return M.OutcomeModel(models, [0.0, 0.0, 0.0], 1)


def test_report_of_a_small_run(spark, tmp_path):
    M.save_bundle(made_up_model(spark), str(tmp_path / "model"), {"run_date": "2026-12-21"})
    scored = [("g1", 1, "white_win", 0.5, 0.3, 0.2, "white_win"), ("g1", 2, "white_win", 0.2, 0.5, 0.3, "draw"),
              ("g2", 1, "draw", 0.25, 0.5, 0.25, "draw"), ("g3", 1, "draw", 0.25, 0.5, 0.25, "draw")]
    held = spark.createDataFrame([(*r, "test", 0, i) for i, r in enumerate(scored)], "game_id string, ply int, label string, white_win_prob double, "
                                 "draw_prob double, black_win_prob double, predicted_label string, split string, file_rank int, record_seq long")
    run = SimpleNamespace(spark=spark, rows=held, heldout=held, metrics=MT.model_metrics(held), bundle_path=str(tmp_path / "model"), curve=held.limit(0))
    tables = model_jobs.report_tables(run)
    metrics = {(r.split, r.metric): round(r.value, 6) for r in tables["metrics"].collect()}
    # -(ln 0.5 + ln 0.2 + ln 0.5 + ln 0.5) / 4; precision 1 and 2/3, recall 1/2 and 1
    assert metrics == {("test", "log_loss"): 0.92222, ("test", "accuracy"): 0.75, ("test", "precision_macro"): 0.833333,
                       ("test", "recall_macro"): 0.75, ("test", "f1_macro"): 0.733333, ("test", "f1_weighted"): 0.733333}
    assert [tuple(r) for r in tables["class_report"].collect()] == [
        ("white_win", 1.0, 0.5, 0.6667, 2), ("draw", 0.6667, 1.0, 0.8, 2), ("macro avg", 0.8333, 0.75, 0.7333, 4), ("weighted avg", 0.8333, 0.75, 0.7333, 4)]
    assert [r.plies for r in tables["confusion_matrix"].collect()] == [1, 1, 0, 0, 2, 0, 0, 0, 0]
    assert [tuple(r) for r in tables["test_class_counts"].collect()] == [("white_win", 1, 0.3333), ("draw", 2, 0.6667), ("black_win", 0, 0.0)]
    assert sorted(tuple(r) for r in tables["split_sizes"].collect()) == [("all", 4, 3), ("test", 4, 3)]
    assert sorted((r["rank"], r.feature, r.splits) for r in tables["feature_importance"].collect()) == [
        (1, "eval_cp_clipped", 2), (2, "ply", 1), (3, "elo_diff", 0), (4, "time_left_seconds", 0), (5, "side_to_move", 0)]


def test_monthly_job_publishes_its_metrics(spark, data_root, tmp_path):
    root, data_dir = str(tmp_path / "published"), f"{data_root}/sf0.001"
    rows = {(r.split, r.metric): r.value for r in model_jobs.monthly_retrain(spark, data_dir, publish_root=root).collect()}
    names = model_jobs.METRIC_NAMES
    assert set(rows) == {("test", m) for m in names} | {("validation", m) for m in names[:-1]}
    model_jobs.monthly_retrain(spark, data_dir, publish_root=root)  # a rerun replaces the date
    published = model_jobs.published_reports(spark, root).collect()
    assert [(r.run_date, r.is_latest) for r in published] == [("2026-12-21", True)]
    assert [published[0][m] for m in names] == [rows["test", m] for m in names]
    folders = model_jobs.latest_publication(spark, root)
    kept = M.bundle_metadata(spark, folders["model"]).first()
    assert kept.run_date == "2026-12-21" and len(kept.source_files) == 8 and kept.label_order == ["white_win", "draw", "black_win"]
