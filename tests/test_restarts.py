"""Live scoring and publication by successive applications that share only a folder, on small made-up rows."""

import json

from applications import run_application
from knightwatch.plans import model_jobs
from knightwatch.streaming import live_stream

SESSION = """
from knightwatch.streaming.live_stream import live_session, stored_predictions
lines = spark.createDataFrame({lines!r}, "game_id string, seq long, line string, at string").selectExpr(
    "game_id", "seq", "line", "timestamp('2026-11-01 ' || at) as ingest_ts")
lines.coalesce(1).write.mode("append").parquet({feed!r})
cloud = spark.createDataFrame([], "fen string, live_score double")
report = live_session(spark, {feed!r}, cloud, {out!r})
paths = {{name: {out!r} + "/" + name for name in ("lines", "predictions", "rejects", "summary", "checkpoint")}}
result = [sorted(map(tuple, report.collect())), sorted(map(tuple, stored_predictions(spark, paths).select(
    "game_id", "turn", "side_to_move", "ply", "created_at").collect()))]
"""


def test_each_application_resumes_and_reports_its_changes(tmp_path):
    header = json.dumps({"id": "p", "players": {"white": {"rating": 2500}, "black": {"rating": 2400}}})

    def move(side):
        return json.dumps({"fen": f"f {side} - - 0 1", "lm": "e2e4", "wc": 10, "bc": 20})

    runs = [
        [("p", 1, header, "00:00:00"), ("p", 2, move("b"), "00:00:10"), ("p", 5, move("b"), "00:00:30")],
        [("p", 2, move("b"), "00:00:10"), ("p", 4, '{"cut', "09:00:00"), ("q", 1, header, "09:00:01")],  # a repeat and no moves
        [("p", 3, move("w"), "10:00:00"), ("q", 2, move("w"), "10:00:00")],  # a late line: the move at 5 becomes ply 3
    ]
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    (_, first), (_, second), (report, third) = [run_application(SESSION.format(lines=lines, feed=feed, out=out)) for lines in runs]
    # run, new lines, keys added, removed, stored
    assert report == [[1, 3, 1, 0, 1], [2, 2, 0, 0, 1], [3, 2, 3, 0, 4]]
    assert [row[:4] for row in first] == [["p", 1, "black", 2]]
    assert [row[:4] for row in third] == [["p", 1, "black", 1], ["p", 1, "white", 2], ["p", 2, "black", 3], ["q", 1, "white", 1]]
    assert first[0][4] == second[0][4] == third[0][4] < third[1][4], "a key that stays keeps its creation time"


def test_a_late_line_can_remove_keys(spark, tmp_path):
    header = json.dumps({"id": "p", "players": {"white": {"rating": 2500}, "black": {"rating": 2400}}})
    moves = [(s, json.dumps({"fen": f"f {side} - - 0 1", "lm": "a"})) for s, side in ((3, "b"), (4, "w"))]
    parts = [[(1, header), *moves], [(2, json.dumps({"fen": "f b - - 0 1", "lm": "a"}))]]
    cloud = spark.createDataFrame([], "fen string, live_score double")
    for part in parts:
        spark.createDataFrame([("p", s, line) for s, line in part], "game_id string, seq long, line string").selectExpr(
            "*", "timestamp('2026-11-01') as ingest_ts").coalesce(1).write.mode("append").parquet(str(tmp_path / "feed"))
        report = live_stream.live_session(spark, str(tmp_path / "feed"), cloud, str(tmp_path / "out"))
    # plies 1 and 2 (black and white in turn 1) become 2 and 3: white moves on to turn 2
    assert sorted(map(tuple, report.collect())) == [(1, 3, 2, 0, 2), (2, 1, 1, 1, 2)]


PUBLISH = """
from knightwatch.plans.model_jobs import METRIC_NAMES, publish_run, published_reports
for date, value, complete in {runs!r}:
    import tempfile
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([("{{}}",)], "value string").write.text(out + "/model/metadata")
    if complete:
        spark.createDataFrame([(split, m, value) for split in ("validation", "test") for m in METRIC_NAMES],
                              "split string, metric string, value double").write.parquet(out + "/report/metrics")
        spark.createDataFrame([("test", 900, 15), ("train", 1, 1)], "split string, rows long, games long").write.parquet(out + "/report/split_sizes")
    publish_run(spark, {root!r}, date, out + "/model", out + "/report")
result = sorted(map(tuple, published_reports(spark, {root!r}).select("run_date", "log_loss", "test_games", "test_plies", "is_latest").collect()))
"""


def test_history_outlives_applications(spark, tmp_path):
    """Made-up reports; a refused run leaves its date as it was."""
    root = str(tmp_path / "published")
    assert model_jobs.published_reports(spark, root).count() == 0
    first = run_application(PUBLISH.format(root=root, runs=[("2026-10-21", 0.5, True), ("2026-12-21", 0.6, True), ("2026-11-21", 0.7, True)]))
    assert first == [["2026-10-21", 0.5, 15, 900, False], ["2026-11-21", 0.7, 15, 900, True], ["2026-12-21", 0.6, 15, 900, False]]
    again = run_application(PUBLISH.format(root=root, runs=[("2026-10-21", 0.4, True), ("2026-11-21", 0.1, False), ("2026-09-21", 0.1, False)]))
    assert again == [["2026-10-21", 0.4, 15, 900, True], ["2026-11-21", 0.7, 15, 900, False], ["2026-12-21", 0.6, 15, 900, False]]
