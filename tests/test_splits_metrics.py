"""Game-level splits and the held-out quality measures."""

import math

from knightwatch.operators import metrics as MT
from knightwatch.operators import splits


def test_split_sizes_example():
    sizes = splits.split_sizes({"white_win": 900, "draw": 900, "black_win": 200})
    assert sizes == {"white_win": (135, 135), "draw": (135, 135), "black_win": (30, 30)}


def test_stratified_split_is_exact_and_disjoint(spark):
    rows = [(f"g{i}", lab, p) for i, lab in enumerate(["white_win"] * 45 + ["draw"] * 30 + ["black_win"] * 12)
            for p in range(1, 4)]
    df = spark.createDataFrame(rows, "game_id string, label string, ply int")
    assignment = splits.stratified_game_split(df)
    counts = {(r.label, r.split): r.n for r in assignment.groupBy("label", "split").count().withColumnRenamed(
        "count", "n").collect()}
    expected = splits.split_sizes({"white_win": 45, "draw": 30, "black_win": 12})
    for lab, (t, v) in expected.items():
        assert counts.get((lab, "test"), 0) == t and counts.get((lab, "validation"), 0) == v
    applied = splits.apply_split(df, assignment)
    assert applied.count() == df.count()
    assert all(r.shared_games == 0 for r in splits.split_leakage(applied).collect())


def test_metrics_by_hand(spark):
    rows = [("white_win", "white_win", 0.7, 0.2, 0.1, "test"), ("white_win", "draw", 0.3, 0.5, 0.2, "test"),
            ("draw", "draw", 0.2, 0.6, 0.2, "test"), ("black_win", "white_win", 0.5, 0.1, 0.4, "test"),
            ("draw", "draw", 0.1, 0.8, 0.1, "validation")]
    df = spark.createDataFrame(rows, "label string, predicted_label string, white_win_prob double, "
                                     "draw_prob double, black_win_prob double, split string")
    cm = {(r.actual, r.predicted): r.plies for r in MT.confusion_matrix(df.filter("split='test'")).collect()}
    assert len(cm) == 9 and cm[("white_win", "white_win")] == 1 and cm[("black_win", "black_win")] == 0
    rep = {r.label: r for r in MT.classification_report(df.filter("split='test'")).collect()}
    assert rep["black_win"].precision == 0.0 and rep["black_win"].support == 1
    assert abs(rep["white_win"].precision - 0.5) < 1e-12 and abs(rep["draw"].recall - 1.0) < 1e-12
    assert abs(rep["macro avg"].f1_score - (0.5 + 2 / 3 + 0.0) / 3) < 1e-12
    m = {r.split: r for r in MT.model_metrics(df).collect()}
    expected_ll = -(math.log(0.7) + math.log(0.3) + math.log(0.6) + math.log(0.4)) / 4
    assert abs(m["test"].log_loss - expected_ll) < 1e-12 and m["test"].accuracy == 0.5
    assert m["validation"].f1_weighted is None and m["test"].f1_weighted is not None
    assert m["validation"].precision_macro == 1.0
