"""Shared, materialised stages of the batch jobs.

Each stage is built once per (data folder, parameters) and written as a
Parquet table under the job's output folder; later stages read the written
table, which cuts lineage and lets several reports share one ingest. Within
one session the written tables are reused until the input tables change.
"""

from __future__ import annotations

import uuid
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knightwatch.io import input_version, output_dir, read_table
from knightwatch.operators import evals as E
from knightwatch.operators import features as FT
from knightwatch.operators import positions, selection, splits
from knightwatch.sources import archives as A
from knightwatch.sources import responses as R

RUN_DATE = "2026-12-21"
GAMES_PER_TASK = 50
ARCHIVE_GAMES_PER_TASK = 5_000  # tasks that expand whole archives hold and sort the plies of so many games
PLY_GAME_COLUMNS = ["record_id", "archive_month", "archive_file", "record_seq", "game_id", "label", "white_elo", "black_elo"]
_MEMO: dict = {}


def materialize(
    spark: SparkSession, job: str, key: tuple, build: Callable[[], DataFrame], partition_by: str | None = None
) -> DataFrame:
    """Write ``build()`` to a new folder and return the written table.

    ``key`` begins with the data folder. The table is built again when that
    folder's tables have changed; a write that failed leaves nothing in the way
    of the next one.
    """
    memo_key = (spark.sparkContext.applicationId, job, key, input_version(spark, key[0]))
    if memo_key in _MEMO:
        return _MEMO[memo_key]
    path = f"{output_dir(spark, job, *key)}/{uuid.uuid4().hex}"
    writer = build().write
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    df = spark.read.parquet(path)
    _MEMO[memo_key] = df
    return df


def memo(spark: SparkSession, job: str, key: tuple, build: Callable[[], object]):
    """Keep a small driver-side result (a model handle, a path) per session."""
    memo_key = (spark.sparkContext.applicationId, job, key)
    if memo_key not in _MEMO:
        _MEMO[memo_key] = build()
    return _MEMO[memo_key]


def games(spark: SparkSession, data_dir: str) -> DataFrame:
    """The game table of every archive record, partitioned by month."""
    def build():
        parsed = A.parse_games(read_table(spark, data_dir, "pgn_archive"))
        return A.game_table(parsed)
    return materialize(spark, "games", (data_dir,), build, partition_by="archive_month")


def dealt_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """All games, dealt out to tasks of bounded size for expanding them into plies.

    A task's games are from one month or a few, so it writes few files.
    """
    return deal(games(spark, data_dir))


def deal(table: DataFrame) -> DataFrame:
    """Games dealt out by month and record to tasks of bounded size."""
    tasks = max(table.sparkSession.sparkContext.defaultParallelism, 1 + table.count() // ARCHIVE_GAMES_PER_TASK)
    return table.repartitionByRange(tasks, "archive_month", "record_id")


def manifest(spark: SparkSession, data_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    return A.archive_manifest(spark, read_table(spark, data_dir, "pgn_archive"), run_date)


def run_games(spark: SparkSession, data_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """Games of the run's months with their file rank (month partitions pruned)."""
    files = manifest(spark, data_dir, run_date).filter("present").select("archive_month", "file_rank")
    return games(spark, data_dir).join(F.broadcast(files), "archive_month")


def quota(spark: SparkSession, data_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    def build():
        eligible = selection.eligible_games(run_games(spark, data_dir, run_date), run_date)
        return selection.quota_sample(eligible.drop("movetext"))
    return materialize(spark, "quota", (data_dir, run_date), build)


def plies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replayed plies of every game (positions and annotations), by month."""
    def build():
        return positions.position_table(dealt_games(spark, data_dir), PLY_GAME_COLUMNS)
    return materialize(spark, "plies", (data_dir,), build, partition_by="archive_month")


def engine_evals(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    def build():
        evals, _ = R.engine_evals(read_table(spark, data_dir, "engine_responses"))
        return evals
    evals = materialize(spark, "evals", (data_dir,), build)
    _, rejects = R.engine_evals(read_table(spark, data_dir, "engine_responses"))
    return evals, rejects


def filled_plies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filled ply table (evaluations from the engine table where missing)."""
    def build():
        evals, _ = engine_evals(spark, data_dir)
        return E.fill_missing_evals(plies(spark, data_dir), evals)
    return materialize(spark, "filled_plies", (data_dir,), build, partition_by="archive_month")


def run_plies(spark: SparkSession, data_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """The filled plies of a run's quota games, with their file rank.

    Only these games are read and replayed, so a run costs the same however
    large the archive is. The quota bounds them, and so the broadcast.
    """
    def replayed():
        kept = quota(spark, data_dir, run_date).select("record_id", "archive_month", "file_rank")
        chosen = games(spark, data_dir).join(F.broadcast(kept), ["record_id", "archive_month"])
        return positions.position_table(
            chosen.repartition(1 + kept.count() // GAMES_PER_TASK, "record_id"), [*PLY_GAME_COLUMNS, "file_rank"])

    def filled():
        plies = materialize(spark, "run_plies", (data_dir, run_date), replayed, partition_by="archive_month")
        return E.fill_missing_evals(plies, engine_evals(spark, data_dir)[0])
    return materialize(spark, "filled_run_plies", (data_dir, run_date), filled, partition_by="archive_month")


def eligible_plies(spark: SparkSession, data_dir: str, run_date: str, after: str) -> DataFrame:
    """The filled plies of all games of the months after ``after`` that pass the training filters for a run date.

    Only these games are replayed, not the whole archive.
    """
    def replayed():
        table = games(spark, data_dir)
        kept = selection.eligible_games(table, run_date).select("record_id")
        later = table.filter(F.col("archive_month").cast("string") > after)
        return positions.position_table(deal(later.join(kept, "record_id", "left_semi")), PLY_GAME_COLUMNS)

    def filled():
        plies = materialize(spark, "eligible_plies", (data_dir, run_date, after), replayed, partition_by="archive_month")
        return E.fill_missing_evals(plies, engine_evals(spark, data_dir)[0])
    return materialize(spark, "filled_eligible_plies", (data_dir, run_date, after), filled, partition_by="archive_month")


def training_set(spark: SparkSession, data_dir: str, run_date: str = RUN_DATE, seed: int = 42) -> DataFrame:
    """Modelling rows of the quota games with their game-level split."""
    def build():
        rows = FT.modeling_rows(FT.training_features(run_plies(spark, data_dir, run_date)))
        assignment = splits.stratified_game_split(rows, seed=seed)
        return splits.apply_split(rows, assignment).select(
            *FT.MODEL_COLUMNS, "split", "record_id", "file_rank", "record_seq"
        )
    out = materialize(spark, "training_set", (data_dir, run_date, seed), build)
    splits.check_no_leakage(out)
    return out
