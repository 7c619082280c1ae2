"""Live feed jobs, each ``(spark, data_dir)``: parsing, numbering, state,
features, the streaming scorer and the lookups it serves.

``data_dir`` holds ``live_lines``, ``cloud_responses``, ``engine_responses``,
``channel_snapshots`` and ``prediction_requests``. The batch forms give the
same rows as the stream.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knightwatch.functions import display
from knightwatch.io import output_dir, read_table, table_files
from knightwatch.operators import live as L
from knightwatch.operators import model as M
from knightwatch.operators import monitoring, serving
from knightwatch.operators.joins import lookup_join
from knightwatch.plans import stages
from knightwatch.plans.archive_jobs import modeling_rows
from knightwatch.plans.model_jobs import training_run
from knightwatch.sources import live as S
from knightwatch.sources import responses as R
from knightwatch.streaming import live_stream as LS
from knightwatch.operators.live import CURRENT_GAME_STATE_SQL
from knightwatch.sources.responses import ENGINE_EVALS_SQL


# Clock bands and texts of every game state, and the model-free probabilities,
# stated in DuckDB SQL over live_lines and engine_responses for checking the jobs.
_SQL_PRESSURE = """CASE WHEN {c} IS NULL THEN NULL WHEN floor({c} + 0.5) <= 10 THEN 'flag' WHEN floor({c} + 0.5) <= 60 THEN 'low' ELSE 'normal' END"""
_SQL_CLOCK_TEXT = """CASE WHEN {c} IS NULL THEN '--:--' ELSE
  CAST(CAST(floor(greatest(floor({c} + 0.5), 0) / 60) AS BIGINT) AS VARCHAR) || ':' ||
  lpad(CAST(CAST(greatest(floor({c} + 0.5), 0) % 60 AS BIGINT) AS VARCHAR), 2, '0') END"""
CLASSIFY_TIME_PRESSURE_SQL = f"""
WITH st AS ({CURRENT_GAME_STATE_SQL})
SELECT game_id, seq, 'white' AS side, {_SQL_PRESSURE.format(c='wc')} AS pressure, {_SQL_CLOCK_TEXT.format(c='wc')} AS text FROM st
UNION ALL
SELECT game_id, seq, 'black', {_SQL_PRESSURE.format(c='bc')}, {_SQL_CLOCK_TEXT.format(c='bc')} FROM st"""

_SQL_RATIO = "CASE WHEN coalesce({a}, 0) < 0 OR coalesce({b}, 0) <= 0 THEN NULL ELSE coalesce({a}, 0) / coalesce({b}, 0) END"
HEURISTIC_PROBABILITIES_SQL = f"""
WITH st AS ({CURRENT_GAME_STATE_SQL}), ee AS ({ENGINE_EVALS_SQL}),
j AS (SELECT st.game_id, st.seq, {_SQL_RATIO.format(a='CAST(st.wc AS DOUBLE)', b='CAST(st.bc AS DOUBLE)')}
             * {_SQL_RATIO.format(a='CAST(st.white_rating AS DOUBLE)', b='CAST(st.black_rating AS DOUBLE)')} AS base,
             ee.eval_cp AS cp, ee.mate_in AS mate
      FROM st LEFT JOIN ee USING (fen)),
e AS (SELECT *, CASE WHEN mate IS NOT NULL THEN CASE WHEN mate > 0 THEN 3.0 ELSE -3.0 END
                     WHEN cp IS NOT NULL AND cp <> 0 THEN sign(cp) * least(greatest(abs(cp) / 100.0, 0.15), 3.0)
                     WHEN base < 0.98 THEN -0.15 ELSE 0.15 END AS e FROM j),
r AS (SELECT *,
        CASE WHEN e > -1 AND e < 1 THEN least(0.8, base * e) WHEN e >= 1 THEN least(0.8, base * e / 3)
             ELSE CASE WHEN base = 0 THEN 0.0 ELSE base / (-3 * e) END END AS w0,
        CASE WHEN e > -1 AND e < 1 THEN least(0.8, base * e) WHEN e >= 1 THEN CASE WHEN base = 0 THEN 0.0 ELSE 1 / (3 * base * e) END
             ELSE CASE WHEN base = 0 THEN 0.8 ELSE least(0.8, -e / (3 * base)) END END AS b0 FROM e),
p AS (SELECT *, CASE WHEN isfinite(w0) AND w0 > 0 THEN w0 ELSE 0.0 END AS w1, CASE WHEN isfinite(b0) AND b0 > 0 THEN b0 ELSE 0.0 END AS b1 FROM r),
q AS (SELECT game_id, seq, base,
             CASE WHEN w1 + b1 > 0.95 THEN w1 * 0.95 / (w1 + b1) ELSE w1 END AS w,
             CASE WHEN w1 + b1 > 0.95 THEN b1 * 0.95 / (w1 + b1) ELSE b1 END AS b FROM p),
raw AS (SELECT game_id, seq, CASE WHEN base IS NOT NULL THEN w END AS w, CASE WHEN base IS NOT NULL THEN 1 - w - b END AS d,
               CASE WHEN base IS NOT NULL THEN b END AS b FROM q),
c AS (SELECT game_id, seq,
             CASE WHEN w IS NOT NULL AND isfinite(w) THEN least(greatest(w, 0.0), 1.0) ELSE 0.0 END AS w,
             CASE WHEN d IS NOT NULL AND isfinite(d) THEN least(greatest(d, 0.0), 1.0) ELSE 0.0 END AS d,
             CASE WHEN b IS NOT NULL AND isfinite(b) THEN least(greatest(b, 0.0), 1.0) ELSE 0.0 END AS b FROM raw)
SELECT game_id, seq, CASE WHEN w + d + b > 0 THEN w / (w + d + b) END AS white,
       CASE WHEN w + d + b > 0 THEN d / (w + d + b) END AS draw, CASE WHEN w + d + b > 0 THEN b / (w + d + b) END AS black
FROM c"""


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.parse_events(read_table(spark, data_dir, "live_lines"))


def moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered moves, written once per data folder."""
    return stages.materialize(spark, "live_moves", (data_dir,), lambda: L.number_moves(events(spark, data_dir)))


def live_events_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return events(spark, data_dir).select(*S.EVENT_COLUMNS)


def number_live_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return moves(spark, data_dir).select(*L.MOVE_COLUMNS)


def live_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.session_summary(events(spark, data_dir), moves(spark, data_dir))


def _state(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages.materialize(spark, "live_state", (data_dir,), lambda: L.current_state(events(spark, data_dir)))


def current_game_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return _state(spark, data_dir).select(*L.STATE_COLUMNS)


def changed_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.changed_positions(_state(spark, data_dir))


def move_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.move_keys(moves(spark, data_dir))


def dedupe_prediction_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.dedupe_requests(moves(spark, data_dir))


def cloud_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.latest_cloud_score(R.cloud_evals(read_table(spark, data_dir, "cloud_responses")))


def enrich_live_evals(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.enrich_evals(moves(spark, data_dir), cloud_scores(spark, data_dir)).select(
        "game_id", "seq", "live_score"
    )


def _features(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return L.live_features(L.enrich_evals(moves(spark, data_dir), cloud_scores(spark, data_dir)))


def live_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir)[0]


def score_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every live feature row with the trained model's probabilities, or the fixed fallback ones."""
    model = M.try_load_bundle(spark, training_run(spark, data_dir).bundle_path)
    return M.score_with_fallback(model, live_features(spark, data_dir)).select(
        "game_id", "seq", "white_win_prob", "draw_prob", "black_win_prob", "predicted_label", "is_fallback")


def live_move_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per live game, how long its moves waited for their first prediction."""
    return monitoring.move_latency(read_table(spark, data_dir, "live_lines").select("game_id"), moves(spark, data_dir),
                                   read_table(spark, data_dir, "prediction_updates"))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """The features of live moves beside those that the model was trained on."""
    return monitoring.feature_drift(modeling_rows(spark, data_dir), live_features(spark, data_dir))


def lookup_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each prediction lookup found when it was asked, and why it found nothing."""
    return serving.replay_lookups(read_table(spark, data_dir, "prediction_requests"), read_table(spark, data_dir, "live_lines"),
                                  live_features(spark, data_dir), read_table(spark, data_dir, "prediction_updates"))


def live_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = events(spark, data_dir)
    return L.live_rejects(ev, moves(spark, data_dir), _features(spark, data_dir)[1])


def game_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.game_metadata(events(spark, data_dir))


def featured_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.featured_games(read_table(spark, data_dir, "channel_snapshots"))


def featured_game_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.featured_game_feed(featured_games(spark, data_dir), live_session_summary(spark, data_dir))


def classify_time_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    state = _state(spark, data_dir)
    sides = [("white", F.col("wc")), ("black", F.col("bc"))]
    parts = [
        state.select("game_id", "seq", F.lit(side).alias("side"),
                     display.clock_pressure(clock).alias("pressure"), display.clock_text(clock).alias("text"))
        for side, clock in sides
    ]
    return parts[0].unionByName(parts[1])


def classify_evals(spark: SparkSession, data_dir: str) -> DataFrame:
    evals, _ = stages.engine_evals(spark, data_dir)
    cp, mate = F.col("eval_cp"), F.col("mate_in")
    return evals.select(
        "fen", display.eval_band(cp, mate).alias("band"), display.score_text(cp, mate).alias("score_text"),
        display.white_share(cp, mate).alias("white_share"),
    )


def heuristic_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    evals, _ = stages.engine_evals(spark, data_dir)
    state = lookup_join(
        _state(spark, data_dir),
        evals.select("fen", F.col("eval_cp").alias("_cp"), F.col("mate_in").alias("_mate")), "fen", "left",
    )
    raw = display.with_heuristic(state, "wc", "bc", "white_rating", "black_rating", "_cp", "_mate",
                                 ("_w", "_d", "_b"))
    out = display.with_normalized(raw, ["_w", "_d", "_b"], ["white", "draw", "black"])
    return out.select("game_id", "seq", "white", "draw", "black")


# -- the streaming scorer ----------------------------------------------------------

def live_scoring_run(spark: SparkSession, data_dir: str, model_path: str | None = "train",
                     out_dir: str | None = None) -> dict:
    """Run (or resume) the checkpointed live query for a data folder.

    ``model_path='train'`` uses the bundle of the folder's training run;
    ``None`` scores everything with the fallback. Name a lasting ``out_dir``
    to resume in a later application; by default the outputs belong to this one.
    """
    def run():
        path = model_path
        if path == "train":
            path = training_run(spark, data_dir).bundle_path
        out = output_dir(spark, "live_scoring", data_dir, path, out_dir=out_dir)
        folder, pattern = table_files(spark, data_dir, "live_lines")
        return LS.run_live_scoring(spark, folder, cloud_scores(spark, data_dir), out, path, pattern=pattern)
    return run() if out_dir else stages.memo(spark, "live_scoring", (data_dir, model_path), run)


def live_scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return LS.read_predictions(spark, live_scoring_run(spark, data_dir))


def stream_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-game counts kept by the streaming scorer (equal to the batch summary)."""
    return LS.read_summary(spark, live_scoring_run(spark, data_dir))


def stream_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and moves the streaming scorer quarantined, with a reason each."""
    return LS.read_rejects(spark, live_scoring_run(spark, data_dir))


def prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One text line per stored prediction; also written as a text sink."""
    stored = LS.stored_predictions(spark, live_scoring_run(spark, data_dir))
    return serving.write_log(stored, f"{output_dir(spark, 'prediction_log', data_dir)}/{uuid.uuid4().hex}")


def prediction_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = live_scoring_stream(spark, data_dir)
    return serving.lookup_predictions(read_table(spark, data_dir, "prediction_requests"), stored)


def resolve_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    state = _state(spark, data_dir)
    mv = moves(spark, data_dir).select("game_id", "seq", "ply")
    states = state.join(mv, ["game_id", "seq"])
    preds = live_scoring_stream(spark, data_dir)
    evals, _ = stages.engine_evals(spark, data_dir)
    return serving.resolve_predictions(states, preds, evals)
