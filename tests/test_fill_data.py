"""Evaluation fill, features and modelling rows over whole tables equal DuckDB statements
over the replayed positions."""

import os

import pytest
from pyspark.sql import functions as F

from knightwatch.operators.selection import QUOTA_SAMPLE_SQL
from knightwatch.plans import archive_jobs
from knightwatch.sources.archives import GAME_HEADERS_CLEAN_SQL
from knightwatch.sources.responses import ENGINE_EVALS_SQL
from sqlcheck import assert_same_rows

FILL_SQL = f"""
WITH e AS ({ENGINE_EVALS_SQL}),
m AS (SELECT r.*, r.eval_cp IS NULL AND r.mate_in IS NULL AND r.fen_after IS NOT NULL AS missing FROM replay r)
SELECT m.record_id, m.ply,
       CASE WHEN m.missing AND e.fen IS NOT NULL THEN e.eval_cp ELSE m.eval_cp END AS eval_cp,
       CASE WHEN m.missing AND e.fen IS NOT NULL THEN e.mate_in ELSE m.mate_in END AS mate_in,
       m.missing AND e.fen IS NOT NULL AS filled
FROM m LEFT JOIN e ON m.fen_after = e.fen"""

TODO_SQL = f"""
WITH e AS ({ENGINE_EVALS_SQL})
SELECT fen_after AS fen, count(*) AS plies FROM replay
WHERE eval_cp IS NULL AND mate_in IS NULL AND fen_after IS NOT NULL AND fen_after NOT IN (SELECT fen FROM e)
GROUP BY fen_after"""


FEATURES_SQL = f"""
WITH f AS ({FILL_SQL}), h AS ({GAME_HEADERS_CLEAN_SQL})
SELECT f.record_id, f.ply, r.side_to_move, h.white_elo - h.black_elo AS elo_diff,
       CASE WHEN r.clock_seconds IS NOT NULL THEN greatest(r.clock_seconds, 0.0) END AS time_left_seconds,
       CASE WHEN f.eval_cp IS NOT NULL THEN CAST(least(greatest(f.eval_cp, -1000), 1000) AS INTEGER) END
         AS eval_cp_clipped
FROM f JOIN replay r USING (record_id, ply) JOIN h USING (record_id)"""

MODELING_SQL = f"""
WITH t AS ({FEATURES_SQL}), q AS ({QUOTA_SAMPLE_SQL}), h AS ({GAME_HEADERS_CLEAN_SQL})
SELECT q.game_id, t.ply, t.side_to_move, t.elo_diff, t.time_left_seconds, t.eval_cp_clipped, q.label,
       CAST(CASE q.label WHEN 'white_win' THEN 0 WHEN 'draw' THEN 1 ELSE 2 END AS INTEGER) AS target
FROM t JOIN q USING (record_id) JOIN h USING (record_id)
WHERE q.game_id IS NOT NULL AND q.label IN ('white_win', 'draw', 'black_win') AND h.white_elo IS NOT NULL
  AND h.black_elo IS NOT NULL AND t.eval_cp_clipped IS NOT NULL AND t.elo_diff IS NOT NULL
  AND t.time_left_seconds IS NOT NULL AND t.ply IS NOT NULL AND t.side_to_move IS NOT NULL"""


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_fill_and_positions_to_evaluate(spark, data_root, folder, tmp_path):
    data_dir = f"{data_root}/{folder}"
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    replay = archive_jobs.position_replay(spark, data_dir).join(
        archive_jobs.ply_extraction(spark, data_dir).select(
            "record_id", "ply", "eval_cp", "mate_in", "clock_seconds", F.col("side_to_move").alias("_side")),
        ["record_id", "ply"])
    replay.select("record_id", "ply", "fen_after", "eval_cp", "mate_in", "clock_seconds",
                  F.col("_side").alias("side_to_move")).write.parquet(str(tmp_path / "replay"))
    view = f"CREATE VIEW replay AS SELECT * FROM read_parquet('{tmp_path}/replay/*.parquet');"
    assert_same_rows(archive_jobs.eval_fill(spark, data_dir), data_dir, view + FILL_SQL)
    assert_same_rows(archive_jobs.positions_to_evaluate(spark, data_dir), data_dir, view + TODO_SQL)
    assert_same_rows(archive_jobs.training_features(spark, data_dir), data_dir, view + FEATURES_SQL)
    assert_same_rows(archive_jobs.modeling_rows(spark, data_dir), data_dir, view + MODELING_SQL)
