"""Delays, drift, calibration, lookups as asked and numbering, against plain Python on small made-up rows."""

import datetime as dt
import math
import random
import statistics

from pyspark.sql import functions as F

from knightwatch.operators.monitoring import calibration, compare_predictors, feature_drift, move_latency, with_game_heuristic
from knightwatch.operators.ordering import number_rows
from knightwatch.operators.serving import replay_lookups

NOON = dt.datetime(2026, 11, 1, 12)


def after(seconds):
    return NOON + dt.timedelta(seconds=seconds)


def test_numbering_equals_a_sort(spark):
    draw = random.Random(1)
    rows = [(i, draw.choice(["big"] * 8 + ["small", None]), draw.random()) for i in range(3000)]
    frame = spark.createDataFrame(rows, "id int, name string, size double").repartition(7)
    whole = sorted(rows, key=lambda r: (-r[2], r[0]))
    got = {r.id: (r.position, r.total) for r in number_rows(frame, [-F.col("size"), "id"]).collect()}
    assert got == {r[0]: (i, 3000) for i, r in enumerate(whole, 1)}
    got = {r.id: (r.position, r.total) for r in number_rows(frame, ["size", "id"], within="name").collect()}
    for name in ("big", "small", None):
        own = sorted((r for r in rows if r[1] == name), key=lambda r: r[2])
        assert all(got[r[0]] == (i, len(own)) for i, r in enumerate(own, 1))
    assert number_rows(frame.limit(0), ["id"]).count() == 0


def test_latency_counts_first_writes_of_moves(spark):
    draw = random.Random(2)
    delays = {"hot": [round(draw.uniform(-2, 50), 3) for _ in range(1009)], "one": [3.5], "late": [1.0, -1.0]}
    moves = [(g, s, NOON) for g, own in delays.items() for s in range(2, len(own) + 2)] + [("hot", 5000, NOON), ("never", 2, NOON)]
    updates = [(g, s, after(d)) for g, own in delays.items() for s, d in enumerate(own, 2)]
    updates += [(g, s, t + dt.timedelta(days=1)) for g, s, t in updates[::9]] + [("hot", 1, after(-99)), ("gone", 2, after(999))]
    games = [(g,) for g in [*delays, "never", "quiet", "hot"]]
    got = {r.game_id: r for r in move_latency(
        spark.createDataFrame(games, "game_id string"), spark.createDataFrame(moves, "game_id string, seq long, ingest_ts timestamp"),
        spark.createDataFrame(updates, "game_id string, seq long, updated_at timestamp")).collect()}
    assert set(got) == {*delays, "never", "quiet"}
    for game, own in delays.items():
        row = got[game]
        assert (row.moves, row.scored) == (len(own) + (game == "hot"), len(own))
        assert math.isclose(row.mean_delay, statistics.fmean(own), abs_tol=1e-9)
        assert row.p95_delay == min(x for x in own if sum(y <= x for y in own) * 100 >= 95 * len(own))
        assert row.max_delay == max(own)
    assert tuple(got["never"])[1:] == (1, 0, None, None, None)
    assert tuple(got["quiet"])[1:] == (0, 0, None, None, None)


FEATURES = "eval_cp_clipped double, elo_diff int, time_left_seconds double, ply int, side_to_move string"


def test_drift_of_constant_and_missing_features(spark):
    training = spark.createDataFrame([(100.0, 5, 0.1, 1, "white"), (-100.0, 5, 0.1, 2, "black"), (300.0, 5, 0.1, 3, "white")], FEATURES)
    live = spark.createDataFrame([(50.0, 7, 1.0, 9, "black"), (50.0, 7, 2.0, 10, "black")], FEATURES)
    got = {r.feature: r for r in feature_drift(training, live).collect()}
    row = got["eval_cp_clipped"]
    assert (row.training_rows, row.live_rows, row.training_mean, row.live_mean, row.live_stddev) == (3, 2, 100.0, 50.0, 0.0)
    assert math.isclose(row.training_stddev, statistics.pstdev([100, -100, 300]))
    assert math.isclose(row["shift"], -50 / statistics.pstdev([100, -100, 300]))
    assert got["elo_diff"]["shift"] is None and got["time_left_seconds"]["shift"] is None
    assert math.isclose(got["side_to_move"].training_mean, 2 / 3) and got["side_to_move"].live_mean == 0.0
    none = {r.feature: r for r in feature_drift(training, live.limit(0)).collect()}
    assert len(none) == 5 and all(r.live_rows == 0 and r.live_mean is None and r["shift"] is None for r in none.values())


def test_calibration_fills_all_bins(spark):
    rows = [("draw", 0.05, 0.9, 0.05), ("draw", 0.0, 1.0, 0.0), ("white_win", 0.34, 0.33, 0.33), ("black_win", 0.31, 0.3, 0.39)]
    got = {(r.outcome, r.bin): (r.plies, r.mean_probability, r.actual_share) for r in calibration(spark.createDataFrame(
        rows, "label string, white_win_prob double, draw_prob double, black_win_prob double")).collect()}
    assert len(got) == 30 and sum(n for n, _, _ in got.values()) == 12
    assert got["draw", 9] == (2, 0.95, 1.0) and got["white_win", 3] == (2, 0.325, 0.5)
    assert got["black_win", 0] == (2, 0.025, 0.0) and got["white_win", 9] == (0, None, None)


def test_lookups_as_they_were_asked(spark):
    features = [("g", 3, 1, "white"), ("g", 9, 1, "white"), ("g", 4, 1, "black"), ("g", 5, 2, "white")]
    updates = [("g", 9, after(10)), ("g", 3, after(20)), ("g", 3, after(5000)), ("g", 5, after(30))]
    asked = [("g", "1", "w", 10), ("g", " 1.0", "w", 9.5), ("g", "1", "b", 99), ("g", "2", "b", 99), ("G", "1", "w", 99), ("g", "x", "w", 99),
             ("g", "1.5", "w", 99), ("g", "2", "white", 99), (None, "1", "w", 99), ("g", "9e18", "w", 99), ("quiet", "1", "w", 99)]
    got = {r.request_id: (r.result, r.written_at, r.wait_seconds) for r in replay_lookups(
        spark.createDataFrame([(i, g, t, s, after(x)) for i, (g, t, s, x) in enumerate(asked)],
                              "request_id long, game_id string, turn string, side_to_move string, requested_at timestamp"),
        spark.createDataFrame([("g",), ("g",), ("quiet",)], "game_id string"),
        spark.createDataFrame(features, "game_id string, seq long, turn int, side_to_move string"),
        spark.createDataFrame(updates, "game_id string, seq long, updated_at timestamp")).collect()}
    assert got[0] == ("answered", after(10), None) and got[1] == ("too_early", after(10), 0.5)
    assert [got[i][0] for i in range(2, 11)] == [
        "never_written", "no_move", "unknown_game", "invalid", "no_move", "invalid", "invalid", "no_move", "no_move"]


def test_predictors_are_compared_on_the_same_plies(spark):
    rows = spark.createDataFrame([("test", "draw", 0.2, 0.5, 0.3), ("test", "white_win", 0.4, 0.2, 0.4), ("validation", "black_win", 1.0, 0.0, 0.0)],
                                 "split string, label string, w double, d double, b double")
    got = {r.split: r for r in compare_predictors(rows, {"own": [F.col(c) for c in "wdb"], "flat": [F.lit(1 / 3)] * 3}, "split").collect()}
    test = got["test"]
    assert (test.plies, test.own_accuracy, test.flat_accuracy) == (2, 1.0, 0.5)  # ties go to white_win
    assert math.isclose(test.own_log_loss, -(math.log(0.5) + math.log(0.4)) / 2) and math.isclose(test.flat_log_loss, math.log(3))
    assert math.isclose(got["validation"].own_log_loss, -math.log(1e-15)) and got["validation"].own_accuracy == 0.0


def test_heuristic_uses_the_latest_clock_of_each_side(spark):
    rows = [(1, 1, "white", 100.0), (1, 2, "black", 100.0), (1, 3, "white", None), (1, 4, "black", 0.0)]
    plies = spark.createDataFrame([(*r, 2000, 2000, None) for r in rows], "record_id long, ply int, side_to_move string, clock_seconds double, "
                                  "white_elo int, black_elo int, eval_cp int")
    got = {r.ply: (r.white, r.draw, r.black) for r in with_game_heuristic(plies).collect()}
    assert got[1] == got[4] == (None, None, None)  # Black has shown no clock, or has none left
    assert [round(x, 9) for x in got[2]] == [0.15, 0.7, 0.15] and got[3] == got[2]
