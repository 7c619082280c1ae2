"""Game and ply tables that grow month by month, across applications.

A run reads only the archive months that no earlier run has loaded. Game ids
depend on all stored games (a site's id counts only where it is unique), so
they are kept apart from the games: each run writes them anew from a few stored
columns, and stored games and plies are never rewritten. One row per loaded month
commits a run's folders; what a run leaves behind when it is cut short is not read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knightwatch.io import output_dir, path_exists, read_table
from knightwatch.operators import plies as P
from knightwatch.sources import archives as A

LOADS = "load string, ids string, archive_month string, loaded_at timestamp"
REPORT_COLUMNS = ["run_date", "archive_month", "action", "games", "plies", "changed_ids"]


def _loads(spark: SparkSession, root: str) -> list:
    """The committed loads, one row a month, in the order of their runs."""
    path = f"{root}/loads"
    return spark.read.schema(LOADS).parquet(path).orderBy("loaded_at").collect() if path_exists(spark, path) else []


def _table(spark: SparkSession, root: str, name: str, loads: list[str]) -> DataFrame:
    folder = f"{root}/{name}"
    return spark.read.option("basePath", folder).parquet(*[f"{folder}/load={load}" for load in loads]).drop("load")


def _with_ids(spark: SparkSession, root: str, name: str) -> DataFrame:
    done = _loads(spark, root)
    ids = _table(spark, root, "ids", [done[-1]["ids"]]).select("record_id", "game_id")
    return _table(spark, root, name, sorted({r["load"] for r in done})).join(ids, "record_id")


def stored_games(spark: SparkSession, root: str) -> DataFrame:
    """The game table of all stored months."""
    return _with_ids(spark, root, "games").select(*A.GAME_COLUMNS)


def stored_plies(spark: SparkSession, root: str) -> DataFrame:
    """The ply table of all stored months."""
    return _with_ids(spark, root, "plies").select(*P.PLY_COLUMNS)


def ingest_months(spark: SparkSession, archives: DataFrame, root: str, run_date: str) -> DataFrame:
    """Load the months that a run date selects and ``root`` does not hold yet.

    Returns one row per selected month: action ('missing', 'kept' or 'loaded'),
    the games and plies stored for it, and changed_ids, its games stored before
    whose id the new months changed. A run that finds nothing new writes nothing.
    """
    selected = A.archive_manifest(spark, archives, run_date).collect()  # eight months
    done = _loads(spark, root)
    kept = {r["archive_month"] for r in done}
    new = [r for r in selected if r["present"] and r["archive_month"] not in kept]
    loads = sorted({r["load"] for r in done})
    changed = None
    if new:
        load = uuid.uuid4().hex
        records = archives.filter(F.col("archive_file").isin([r["file_name"] for r in new]))
        A.parse_records(records).write.partitionBy("archive_month").parquet(f"{root}/games/load={load}")
        games = _table(spark, root, "games", [load])
        keep = ["record_id", "archive_month", "label", "white_elo", "black_elo"]
        P.explode_plies(games.select(*keep, "movetext"), keep).write.partitionBy("archive_month").parquet(f"{root}/plies/load={load}")
        loads.append(load)
        A.with_game_id(_table(spark, root, "games", loads).select(
            "record_id", "archive_month", "archive_file", "record_seq", "site", "site_id")).select(
            "record_id", "archive_month", "game_id").write.parquet(f"{root}/ids/load={load}")
        if done:
            before = _table(spark, root, "ids", [done[-1]["ids"]]).select("record_id", F.col("game_id").alias("old"))
            changed = _table(spark, root, "ids", [load]).join(before, "record_id").filter("game_id <> old")
        commit = spark.createDataFrame([(load, load, r["archive_month"]) for r in new], "load string, ids string, archive_month string")
        commit.withColumn("loaded_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{root}/loads")

    months = spark.createDataFrame(
        [(run_date, r["archive_month"], "kept" if r["archive_month"] in kept else "loaded" if r["present"] else "missing") for r in selected],
        "run_date string, archive_month string, action string")
    counts = [(name, _table(spark, root, name, loads)) for name in ("games", "plies") if loads]
    for name, rows in [*counts, ("changed_ids", changed)]:
        if rows is not None:
            per_month = rows.groupBy(F.col("archive_month").cast("string").alias("archive_month")).agg(F.count(F.lit(1)).alias(name))
            months = months.join(per_month, "archive_month", "left")
    for name in ("games", "plies", "changed_ids"):
        months = months.withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("long") if name in months.columns else F.lit(0).cast("long"))
    return months.select(*REPORT_COLUMNS)


def incremental_ingest(spark: SparkSession, data_dir: str, run_dates: tuple[str, ...] = ("2026-10-21", "2026-11-21", "2026-12-21"),
                       root: str | None = None) -> DataFrame:
    """Run the monthly ingest for each date in turn and report what each run did.

    Name a lasting ``root`` to go on from the months that earlier applications
    stored; without it the tables start empty.
    """
    root = root or f"{output_dir(spark, 'incremental_ingest', data_dir)}/{uuid.uuid4().hex}"
    archives = read_table(spark, data_dir, "pgn_archive")
    reports = [ingest_months(spark, archives, root, date) for date in run_dates]
    out = reports[0]
    for report in reports[1:]:
        out = out.unionByName(report)
    return out
