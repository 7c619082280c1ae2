"""Decoding landed evaluation answers and channel listings."""

from knightwatch.sources import live as S
from knightwatch.sources import responses as R

T0 = "2026-01-01 00:00:00"
T1 = "2026-02-01 00:00:00"


def _responses(spark, payloads, fen="F", times=None):
    rows = [(i + 1, fen if isinstance(fen, str) else fen[i], p, (times or [T0] * len(payloads))[i])
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "response_id long, fen string, payload string, fetched_at string") \
        .selectExpr("response_id", "fen", "payload", "cast(fetched_at as timestamp) as fetched_at")


def test_engine_batch_dialect(spark):
    payloads = [
        '{"success": true, "evaluation": 0.125}',      # pawns -> 12 (ties to even)
        '{"success": "ok", "evaluation": "371"}',      # cp as text
        '{"evaluation": -150}',                        # success absent -> true
        '{"success": 1, "evaluation": null, "mate": "-2.7"}',  # mate truncates to -2
        '{"success": "no", "evaluation": 1}',          # rejected
        '{"success": null, "evaluation": 1}',          # present but null -> not true
        '{"success": true, "evaluation": "nan", "mate": 0}',  # nothing usable
        '[]',
        '{"success": true, "evaluation": tru',         # cut JSON
        '{"success": true, "evaluation": true}',       # boolean is not a number
        '{"success": "YES ", "evaluation": 0.005, "mate": 0}',
    ]
    fens = [f"f{i}" for i in range(len(payloads))]
    evals, rejects = R.engine_evals(_responses(spark, payloads, fens))
    got = {r.fen: (r.eval_cp, r.mate_in) for r in evals.collect()}
    assert got == {"f0": (12, None), "f1": (371, None), "f2": (-150, None), "f3": (None, -2), "f10": (0, None)}
    reasons = {r.response_id: r.reason for r in rejects.collect()}
    assert reasons == {5: "success_false", 6: "success_false", 7: "no_value", 8: "not_object", 9: "not_object",
                       10: "no_value"}


def test_engine_latest_answer_wins(spark):
    payloads = ['{"evaluation": 1}', '{"evaluation": 2}', '{"evaluation": 3}']
    evals, _ = R.engine_evals(_responses(spark, payloads, "F", [T1, T0, T1]))
    assert [(r.eval_cp, r.response_id) for r in evals.collect()] == [(300, 3)]


def test_dashboard_dialect(spark):
    payloads = ['{"data": {"eval": -1.5, "mate": null, "depth": 12}}', '{"success": false, "evaluation": 1}',
                '{"success": "false", "evaluation": 0.155, "mate": 0, "depth": "14"}', 'null']
    out = {r.response_id: tuple(r)[1:] for r in R.engine_evals_dashboard(_responses(spark, payloads)).collect()}
    assert out[1] == (-150, None, 12, False)
    assert out[2] == (None, None, None, True)
    assert out[3] == (16, 0, 14, False)
    assert out[4] == (None, None, None, True)


def test_cloud_first_line(spark):
    payloads = ['{"pvs": [{"moves": "e2e4", "cp": 35}, {"cp": 10}]}', '{"pvs": [{"cp": null, "mate": 3}]}',
                '{"pvs": []}', '{"error": "Not found"}', '[1]', '{"pvs": [{"cp": "12"}]}']
    out = {r.response_id: (r.score_cp, r.mate_in, r.live_score) for r in R.cloud_evals(_responses(spark, payloads)).collect()}
    assert out == {1: (35, None, 35.0), 2: (None, 3, 3.0), 3: (None, None, None), 4: (None, None, None),
                   5: (None, None, None), 6: (None, None, None)}


def test_featured_games(spark):
    # made-up listings for the test
    rows = [(1, '{"classical": {"gameId": "abc"}}'), (2, '[]'), (3, '{"blitz": {"gameId": "x"}}'),
            (4, '{"classical": {"gameId": ""}}'), (5, '{"classical": "text"}'), (6, 'oops')]
    df = spark.createDataFrame(rows, "snapshot_id long, payload string").selectExpr(
        "snapshot_id", "timestamp'2026-12-01 00:00:00' as snapshot_ts", "payload")
    out = {r.snapshot_id: (r.game_id, r.reject_reason) for r in S.featured_games(df).collect()}
    assert out == {1: ("abc", None), 2: (None, "not_object"), 3: (None, "no_channel"), 4: (None, "no_game_id"),
                   5: (None, "no_channel"), 6: (None, "not_object")}
