"""Keyed prediction table: merge, replay and lookups; display helpers."""

from pyspark.sql import functions as F

from knightwatch.functions import display
from knightwatch.operators import serving

SCHEMA = "game_id string, turn int, side_to_move string, ply int, seq long, white_win_prob double"


def test_upsert_keeps_creation_time_and_replays_cleanly(spark, tmp_path):
    path = str(tmp_path / "predictions")
    b1 = spark.createDataFrame([("g", 1, "white", 1, 2, 0.1), ("g", 1, "white", 1, 3, 0.2),
                                ("h", 1, "black", 2, 5, 0.3)], SCHEMA)
    b2 = spark.createDataFrame([("g", 1, "white", 1, 9, 0.9), ("k", 2, "white", 3, 4, 0.4)], SCHEMA)
    assert serving.upsert(spark, path, b1, 1, "2026-11-01 00:00:00")
    assert serving.upsert(spark, path, b2, 2, "2026-11-02 00:00:00")
    before = sorted(serving.read_table(spark, path).collect())
    assert not serving.upsert(spark, path, b2, 2, "2030-01-01 00:00:00")
    assert sorted(serving.read_table(spark, path).collect()) == before
    rows = {r.game_id: r for r in serving.read_table(spark, path).collect()}
    assert rows["g"].seq == 9 and rows["g"].white_win_prob == 0.9
    assert str(rows["g"].created_at) == "2026-11-01 00:00:00" and str(rows["g"].updated_at) == "2026-11-02 00:00:00"
    assert str(rows["h"].updated_at) == "2026-11-01 00:00:00" and len(rows) == 3


def test_lookup_statuses(spark):
    stored = spark.createDataFrame(
        [("g", 12, "white", "draw", 0.2, 0.5, 0.3)],
        "game_id string, turn int, side_to_move string, predicted_label string, white_win_prob double, "
        "draw_prob double, black_win_prob double")
    # made-up lookup requests for the test
    reqs = spark.createDataFrame(
        [(1, "g", "12", "w"), (2, "g", " 12", "w"), (3, "g", "12.0", "w"), (4, "g", "12", "b"), (5, "", "12", "w"),
         (6, None, "12", "w"), (7, "g", "abc", "w"), (8, "g", "12", "white"), (9, "g", "12.5", "w"),
         (10, " g", "12", "w"), (11, "g", None, "x")],
        "request_id long, game_id string, turn string, side_to_move string")
    out = {r.request_id: (r.status, r.predicted_label) for r in serving.lookup_predictions(reqs, stored).collect()}
    assert out == {1: (200, "draw"), 2: (200, "draw"), 3: (200, "draw"), 4: (404, None), 5: (400, None),
                   6: (400, None), 7: (400, None), 8: (400, None), 9: (404, None), 10: (404, None),
                   11: (400, None)}


def test_display_helpers(spark):
    df = spark.createDataFrame([(15, None), (-800, None), (None, 0), (None, None), (300, None), (-90, None),
                                (-4, None), (4, None), (0, None), (-5, None)], "cp int, mate int")
    out = df.select(display.eval_band(F.col("cp"), F.col("mate")).alias("band"),
                    display.score_text(F.col("cp"), F.col("mate")).alias("text"),
                    display.white_share(F.col("cp"), F.col("mate")).alias("share")).collect()
    assert [tuple(r) for r in out] == [
        ("balanced", "0.2", 50 + 15 / 16), ("black clearly better", "-8.0", 0.0), ("black mating", "M0", 0.0),
        ("unavailable", None, 50.0), ("white clearly better", "3.0", 50 + 300 / 16),
        ("black slightly better", "-0.9", 50 - 90 / 16), ("balanced", "-0.0", 50 - 4 / 16),
        ("balanced", "0.0", 50 + 4 / 16), ("balanced", "0.0", 50.0), ("balanced", "-0.1", 50 - 5 / 16)]
    clocks = spark.createDataFrame([(5400.0,), (10.4,), (60.5,), (None,), (-3.0,)], "c double")
    got = clocks.select(display.clock_pressure(F.col("c")), display.clock_text(F.col("c"))).collect()
    assert [tuple(r) for r in got] == [("normal", "90:00"), ("flag", "0:10"), ("normal", "1:01"),
                                       (None, "--:--"), ("flag", "0:00")]


def test_normalize_and_heuristic(spark):
    df = spark.createDataFrame([(2.0, 0.5, None), (0.0, 0.0, float("nan")), (0.2, 0.2, 0.6)], "w double, d double, b double")
    got = display.with_normalized(df, ["w", "d", "b"], ["x", "y", "z"]).select("x", "y", "z").collect()
    assert [tuple(r) for r in got] == [(1 / 1.5, 0.5 / 1.5, 0.0), (None, None, None), (0.2, 0.2, 0.6)]
    states = spark.createDataFrame(
        [(100.0, 100.0, 2000, 2000, None, None), (100.0, 100.0, 2000, 2000, 400, None),
         (100.0, 0.0, 2000, 2000, None, None), (0.0, 100.0, 2000, 2000, None, 2)],
        "wc double, bc double, wr int, br int, cp int, mate int")
    h = display.with_heuristic(states, "wc", "bc", "wr", "br", "cp", "mate").select("white", "draw", "black").collect()
    # equal clocks and ratings: base 1, e = 0.15 -> w = b = 0.15
    assert abs(h[0].white - 0.15) < 1e-12 and abs(h[0].draw - 0.7) < 1e-12
    # cp 400 clamps e to 3: w = min(0.8, 1) = 0.8, b = 1/9; w + b < 0.95, so no rescaling
    assert abs(h[1].white - 0.8) < 1e-12 and abs(h[1].black - 1 / 9) < 1e-12
    assert h[2].white is None  # black clock 0 makes the clock ratio invalid
    assert h[3].white == 0.0 and h[3].black == 0.0 and h[3].draw == 1.0  # base 0 with a White mate
    # base 10 and e = 0.15: w = b = min(0.8, 1.5) = 0.8, and w + b > 0.95 is rescaled to 0.475 each
    ahead = spark.createDataFrame([(1000.0, 100.0, 2000, 2000, None, None)],
                                  "wc double, bc double, wr int, br int, cp int, mate int")
    r = display.with_heuristic(ahead, "wc", "bc", "wr", "br", "cp", "mate").first()
    assert abs(r.white - 0.475) < 1e-12 and abs(r.black - 0.475) < 1e-12 and abs(r.draw - 0.05) < 1e-12


def test_compacted_table_reads_the_same_and_keeps_merging(spark, tmp_path):
    path = str(tmp_path / "predictions")
    b1 = spark.createDataFrame([("g", 1, "white", 1, 2, 0.1), ("h", 1, "black", 2, 5, 0.3)], SCHEMA)
    b2 = spark.createDataFrame([("g", 1, "white", 1, 9, 0.9)], SCHEMA)
    b3 = spark.createDataFrame([("h", 1, "black", 2, 6, 0.6), ("k", 2, "white", 3, 4, 0.4)], SCHEMA)
    serving.upsert(spark, path, b1, 1, "2026-11-01 00:00:00")
    serving.upsert(spark, path, b2, 2, "2026-11-02 00:00:00")
    before = sorted(serving.read_table(spark, path).collect())
    assert serving.compact(spark, path) == 2
    assert sorted(serving.read_table(spark, path).collect()) == before
    serving.upsert(spark, path, b3, 3, "2026-11-03 00:00:00")
    rows = {r.game_id: r for r in serving.read_table(spark, path).collect()}
    assert rows["g"].seq == 9 and str(rows["g"].created_at) == "2026-11-01 00:00:00"
    assert rows["h"].seq == 6 and str(rows["h"].created_at) == "2026-11-01 00:00:00"
    assert str(rows["h"].updated_at) == "2026-11-03 00:00:00" and rows["k"].seq == 4 and len(rows) == 3


def test_a_batch_that_failed_half_way_stays_invisible_and_reruns(spark, tmp_path):
    path = str(tmp_path / "predictions")
    b1 = spark.createDataFrame([("g", 1, "white", 1, 2, 0.1)], SCHEMA)
    serving.upsert(spark, path, b1, 1, "2026-11-01 00:00:00")
    # a made-up crash: batch 2's rows landed in an attempt folder but its marker was never written
    partial = spark.createDataFrame([("g", 1, "white", 1, 7, 0.7), ("x", 1, "black", 2, 3, 0.3)], SCHEMA)
    (serving.batch_rows(partial, "2026-11-02 00:00:00")
     .withColumns({"batch": F.lit(2).cast("long"), "attempt": F.lit("crashed")})
     .write.mode("append").partitionBy("batch", "attempt").parquet(f"{path}/data"))
    rows = {r.game_id: r for r in serving.read_table(spark, path).collect()}
    assert set(rows) == {"g"} and rows["g"].seq == 2
    b2 = spark.createDataFrame([("g", 1, "white", 1, 8, 0.8)], SCHEMA)
    assert serving.upsert(spark, path, b2, 2, "2026-11-02 00:00:00")  # the rerun commits a new attempt
    rows = {r.game_id: r for r in serving.read_table(spark, path).collect()}
    assert set(rows) == {"g"} and rows["g"].seq == 8
