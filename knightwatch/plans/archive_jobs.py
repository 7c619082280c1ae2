"""Batch jobs over game archives and engine answers, each ``(spark, data_dir)``.

``data_dir`` holds the input tables (``pgn_archive``, ``engine_responses``,
...). Outputs land under the session's checkpoint folder (see
``knightwatch.io``). Run date and thresholds default to the production
settings and are keyword arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knightwatch.io import read_table
from knightwatch.operators import evals as E
from knightwatch.operators import features as FT
from knightwatch.operators import plies as P
from knightwatch.operators import duplicates, positions, selection, splits
from knightwatch.plans import stages
from knightwatch.plans.stages import RUN_DATE
from knightwatch.sources import archives as A
from knightwatch.sources import responses as R
from knightwatch.sources.archive_files import read_archive_files


def archive_manifest(spark: SparkSession, data_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """Months a run date selects, newest first, with presence and record counts."""
    return stages.manifest(spark, data_dir, run_date)


def games_from_archive_files(spark: SparkSession, archive_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """The game table of a run's monthly archive files read as raw PGN.

    The manifest names the run's eight files (``broadcast_YYYY-MM.pgn.zst``,
    newest first); files that exist are read and split into games, each
    tagged with its file rank, then parsed like the archive table.
    """
    months = A.manifest_months(run_date)
    names = [f"{A.FILE_PREFIX}{m}{A.FILE_SUFFIX}" for m in months]
    ranks = spark.createDataFrame(
        [(name, rank, m) for rank, (name, m) in enumerate(zip(names, months))],
        "archive_file string, file_rank int, archive_month string",
    )
    records = read_archive_files(spark, archive_dir, names).join(F.broadcast(ranks), "archive_file")
    return A.game_table(A.parse_games(records))


def archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The game table (written partitioned by archive month)."""
    return stages.games(spark, data_dir).select(*A.GAME_COLUMNS)


def game_headers_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.header_clean(stages.games(spark, data_dir))


def game_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.identity(stages.games(spark, data_dir))


def eligible_games(spark: SparkSession, data_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    kept = selection.eligible_games(stages.games(spark, data_dir), run_date)
    return kept.select("record_id", "archive_file", "record_seq", "game_id", "label")


def quota_sample(spark: SparkSession, data_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    return stages.quota(spark, data_dir, run_date).select("record_id", "game_id", "label", "sample_order")


def ply_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per main-line move of every game, read back from the ply table that it writes by month."""
    def build():
        keep = ["record_id", "archive_month", "game_id", "label", "white_elo", "black_elo"]
        games = stages.dealt_games(spark, data_dir).select(*keep, "movetext")
        return P.explode_plies(games, keep).select(*P.PLY_COLUMNS, "archive_month")
    return stages.materialize(
        spark, "extracted_plies", (data_dir,), build, partition_by="archive_month").select(*P.PLY_COLUMNS)


def _quota_plies(spark: SparkSession, data_dir: str, run_date: str) -> DataFrame:
    kept = stages.quota(spark, data_dir, run_date).select("record_id", "file_rank")
    g = stages.games(spark, data_dir).join(kept, "record_id")
    keep = ["record_id", "file_rank", "record_seq", "game_id", "label"]
    return P.explode_plies(g.select(*keep, "movetext"), keep)


def game_labels(spark: SparkSession, data_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    return selection.game_labels(_quota_plies(spark, data_dir, run_date))


def outcome_distribution(spark: SparkSession, data_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """Sampled games per outcome with shares: the first summary of a run."""
    return selection.outcome_distribution(game_labels(spark, data_dir, run_date))


def preview_rows(spark: SparkSession, data_dir: str, run_date: str = RUN_DATE, n: int = 20,
                 only_evaluated: bool = True) -> DataFrame:
    from knightwatch.operators.diagnostics import preview_rows as preview
    rows = _quota_plies(spark, data_dir, run_date)
    return preview(rows, n, only_evaluated)


def position_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages.plies(spark, data_dir).select(
        "record_id", "ply", "san", "uci", "fen_before", "fen_after", "replay_error"
    )


def engine_evals_table(spark: SparkSession, data_dir: str) -> DataFrame:
    evals, _ = stages.engine_evals(spark, data_dir)
    return evals


def engine_eval_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    _, rejects = stages.engine_evals(spark, data_dir)
    return rejects


def engine_evals_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.engine_evals_dashboard(read_table(spark, data_dir, "engine_responses"))


def cloud_evals_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.cloud_evals(read_table(spark, data_dir, "cloud_responses")).select(
        "response_id", "fen", "score_cp", "mate_in", "live_score"
    )


def positions_to_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    evals, _ = stages.engine_evals(spark, data_dir)
    return E.positions_to_evaluate(stages.plies(spark, data_dir), evals)


def eval_fill_requests(spark: SparkSession, data_dir: str, per_run: int = 100) -> DataFrame:
    """The positions still to evaluate, in order and in batches of ``per_run``."""
    evals, _ = stages.engine_evals(spark, data_dir)
    return E.evaluation_requests(stages.plies(spark, data_dir), evals, per_run)


def position_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return positions.position_outcomes(stages.plies(spark, data_dir))


def duplicate_games(spark: SparkSession, data_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """Games archived more than once, with the training split of each copy (null: not used for training)."""
    split = stratified_game_split(spark, data_dir, run_date).select("game_id", "split")  # at most the quota's games
    return duplicates.duplicate_games(stages.games(spark, data_dir)).join(F.broadcast(split), "game_id", "left").select(
        "record_id", "first_record_id", "copies", "split")


def eval_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages.filled_plies(spark, data_dir).select("record_id", "ply", "eval_cp", "mate_in", "filled")


def eval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.eval_coverage(stages.plies(spark, data_dir), stages.filled_plies(spark, data_dir))


def eval_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.eval_stats(stages.filled_plies(spark, data_dir))


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.training_features(stages.filled_plies(spark, data_dir)).select(
        "record_id", "ply", "side_to_move", "elo_diff", "time_left_seconds", "eval_cp_clipped"
    )


def modeling_rows(spark: SparkSession, data_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    return FT.modeling_rows(FT.training_features(stages.run_plies(spark, data_dir, run_date))).select(*FT.MODEL_COLUMNS)


def label_dictionary(spark: SparkSession, data_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    return FT.label_dictionary(stages.training_set(spark, data_dir, run_date))


def training_set_build(spark: SparkSession, data_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    return stages.training_set(spark, data_dir, run_date).select(*FT.MODEL_COLUMNS, "split")


def stratified_game_split(spark: SparkSession, data_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    return stages.training_set(spark, data_dir, run_date).select("game_id", "label", "split").distinct()


def apply_split(spark: SparkSession, data_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    return stages.training_set(spark, data_dir, run_date).select("game_id", "ply", "split")


def dataset_sizes(spark: SparkSession, data_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    return splits.dataset_sizes(stages.training_set(spark, data_dir, run_date))


def split_leakage(spark: SparkSession, data_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    return splits.split_leakage(stages.training_set(spark, data_dir, run_date))


def recombine_splits(spark: SparkSession, data_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    rows = stages.training_set(spark, data_dir, run_date).select(
        "game_id", "ply", "split", "file_rank", "record_seq")
    parts = [rows.filter(F.col("split") == s) for s in splits.SPLITS]
    return splits.recombine_splits(*parts).select("game_id", "ply", "split")
