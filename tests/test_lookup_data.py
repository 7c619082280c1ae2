"""Prediction lookups over the whole request table equal a DuckDB statement of the service's rules."""

import os

import pytest

from knightwatch.plans import live_jobs
from sqlcheck import assert_same_rows

LOOKUP_SQL = """
WITH r AS (SELECT *, TRY_CAST(trim(turn) AS DOUBLE) AS t FROM prediction_requests),
s AS (SELECT r.*,
        CASE WHEN game_id IS NULL OR game_id = '' OR turn IS NULL OR turn = '' OR side_to_move IS NULL
                  OR side_to_move = '' THEN 400
             WHEN t IS NULL OR NOT isfinite(t) THEN 400
             WHEN side_to_move NOT IN ('w', 'b') THEN 400
             WHEN t <> floor(t) THEN 404 END AS early
      FROM r)
SELECT s.request_id,
       coalesce(s.early, CASE WHEN p.game_id IS NULL THEN 404 ELSE 200 END) AS status,
       CASE WHEN s.early IS NULL THEN p.predicted_label END AS predicted_label,
       CASE WHEN s.early IS NULL THEN p.white_win_prob END AS white_win_prob,
       CASE WHEN s.early IS NULL THEN p.draw_prob END AS draw_prob,
       CASE WHEN s.early IS NULL THEN p.black_win_prob END AS black_win_prob
FROM s LEFT JOIN stored p
  ON s.early IS NULL AND p.game_id = s.game_id AND p.turn = s.t
 AND p.side_to_move = CASE s.side_to_move WHEN 'w' THEN 'white' ELSE 'black' END"""


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_lookup_statuses_over_the_request_table(spark, data_root, folder, tmp_path):
    data_dir = f"{data_root}/{folder}"
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    live_jobs.live_scoring_stream(spark, data_dir).write.parquet(str(tmp_path / "stored"))
    view = f"CREATE VIEW stored AS SELECT * FROM read_parquet('{tmp_path}/stored/*.parquet');"
    got = live_jobs.prediction_lookup(spark, data_dir)
    assert_same_rows(got, data_dir, view + LOOKUP_SQL)
    assert got.filter("status = 200").count() > 0


def _norm(cols):
    clamp = [f"CASE WHEN {c} IS NOT NULL AND isfinite({c}) THEN least(greatest({c}, 0.0), 1.0) ELSE 0.0 END"
             for c in cols]
    total = " + ".join(f"({c})" for c in clamp)
    return [f"CASE WHEN {total} > 0 THEN ({c}) / ({total}) END" for c in clamp]


def test_resolved_predictions_pick_model_then_heuristic(spark, data_root, tmp_path):
    from knightwatch.operators.live import CURRENT_GAME_STATE_SQL, NUMBER_LIVE_MOVES_SQL
    from knightwatch.plans.live_jobs import HEURISTIC_PROBABILITIES_SQL

    data_dir = f"{data_root}/sf0.001"
    live_jobs.live_scoring_stream(spark, data_dir).write.parquet(str(tmp_path / "stored"))
    view = f"CREATE VIEW stored AS SELECT * FROM read_parquet('{tmp_path}/stored/*.parquet');"
    w, d, b = _norm(["p.white_win_prob", "p.draw_prob", "p.black_win_prob"])
    sql = view + f"""
WITH st AS ({CURRENT_GAME_STATE_SQL}), mv AS ({NUMBER_LIVE_MOVES_SQL}), h AS ({HEURISTIC_PROBABILITIES_SQL})
SELECT st.game_id, st.seq,
       CASE WHEN p.game_id IS NOT NULL THEN 'model' WHEN h.white IS NOT NULL THEN 'heuristic' ELSE 'none' END AS source,
       CASE WHEN p.game_id IS NOT NULL THEN {w} ELSE h.white END AS white,
       CASE WHEN p.game_id IS NOT NULL THEN {d} ELSE h.draw END AS draw,
       CASE WHEN p.game_id IS NOT NULL THEN {b} ELSE h.black END AS black
FROM st JOIN mv ON mv.game_id = st.game_id AND mv.seq = st.seq
LEFT JOIN stored p ON p.game_id = st.game_id AND p.ply = mv.ply
LEFT JOIN h ON h.game_id = st.game_id AND h.seq = st.seq"""
    assert_same_rows(live_jobs.resolve_predictions(spark, data_dir), data_dir, sql)
