"""Live scoring as one checkpointed Structured Streaming query.

A micro-batch appends its feed lines to a line table, then numbers and scores
the games that it touched again, from all of their lines so far, with the same
operators as the batch jobs. So a line may arrive late, twice or after any
pause: the result always equals the batch result over the lines received, and
a new application that is given the same output folder goes on from there.

Every table keeps, per game, only what the newest micro-batch with a line of
that game wrote: a late line that shifts the numbering also retires the keys
that no longer exist. One marker per micro-batch commits its predictions,
rejects and summary together; a replayed micro-batch writes a new attempt.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knightwatch.io import path_exists
from knightwatch.operators import live as L
from knightwatch.operators import model as M
from knightwatch.operators import serving
from knightwatch.sources.live import parse_events

LINE_SCHEMA = "game_id string, seq long, line string, ingest_ts timestamp"
BUCKETS = 32

PREDICTION_COLUMNS = [
    "game_id", "turn", "side_to_move", "ply", "eval_cp_clipped", "elo_diff", "time_left_seconds",
    "predicted_label", "white_win_prob", "draw_prob", "black_win_prob", "is_fallback",
]


def store_lines(batch: DataFrame, batch_id: int, path: str) -> None:
    """Append a micro-batch to the line table, which is partitioned by a hash of the game.

    A replayed micro-batch appends its lines again; readers count each
    (game_id, seq) once.
    """
    bucket = F.pmod(F.xxhash64("game_id"), F.lit(BUCKETS)).cast("int")
    (batch.select("game_id", "seq", "line", "ingest_ts", F.lit(batch_id).cast("long").alias("batch"),
                  bucket.alias("bucket"))
     .hint("rebalance", "bucket").write.mode("append").partitionBy("bucket").parquet(path))


def touched_lines(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """All stored lines of the games that have a line in the micro-batch."""
    lines = spark.read.schema(f"{LINE_SCHEMA}, batch long, bucket int").parquet(path)
    fresh = lines.filter(F.col("batch") == batch_id)
    buckets = [r["bucket"] for r in fresh.select("bucket").distinct().collect()]  # at most BUCKETS
    games = fresh.select(F.col("game_id").alias("_touched")).distinct()
    return lines.filter(F.col("bucket").isin(buckets)).join(
        games, F.col("game_id").eqNullSafe(F.col("_touched")), "left_semi").drop("batch", "bucket")


def run_live_scoring(
    spark: SparkSession,
    feed_dir: str,
    cloud_scores: DataFrame,
    out_dir: str,
    model_path: str | None = None,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    compact_every: int = 100,
) -> dict:
    """Run the live query over everything available, then stop.

    Uses the ``availableNow`` trigger and a checkpoint under ``out_dir``; a
    later call with the same folder, also from another application, resumes
    where the last one stopped. Every ``compact_every`` micro-batches the
    prediction table is compacted into a snapshot, so reads never resolve
    more than that many logged batches. Bound the size of a micro-batch with
    ``max_files_per_trigger``. Returns the output paths.
    """
    model = M.try_load_bundle(spark, model_path)
    reader = spark.readStream.schema(LINE_SCHEMA).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    paths = {name: f"{out_dir}/{name}" for name in ("lines", "predictions", "rejects", "summary", "checkpoint")}
    scores = cloud_scores.cache()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id in serving.committed_attempts(spark, paths["predictions"]):
            return  # a replayed micro-batch that already committed
        attempt = uuid.uuid4().hex
        store_lines(batch, batch_id, paths["lines"])
        events = parse_events(touched_lines(spark, paths["lines"], batch_id)).cache()  # read by each table below
        moves = L.number_moves(events).cache()
        features, feature_rejects = L.live_features(L.enrich_evals(moves, scores))
        for name, rows in (("rejects", L.live_rejects(events, moves, feature_rejects)),
                           ("summary", L.session_summary(events, moves))):
            (rows.withColumns({"batch": F.lit(batch_id).cast("long"), "attempt": F.lit(attempt)})
             .write.mode("append").partitionBy("batch", "attempt").parquet(paths[name]))
        scored = M.score_with_fallback(model, features).select(
            "seq", *PREDICTION_COLUMNS, F.lit(batch_id).cast("long").alias("scored_in"))
        # the prediction rows and their marker come last: the marker commits all three
        serving.upsert(
            spark, paths["predictions"], scored, batch_id,
            spark.sql("select cast(current_timestamp() as string) t").first()["t"], attempt,
        )
        moves.unpersist()
        events.unpersist()
        if compact_every and (batch_id + 1) % compact_every == 0:
            serving.compact(spark, paths["predictions"])

    query = (
        reader.parquet(feed_dir).writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", paths["checkpoint"])
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    scores.unpersist()
    return paths


def _committed_side(spark: SparkSession, paths: dict, kind: str, schema: str, upto: int | None = None) -> DataFrame:
    """Rows of a side table from committed micro-batch attempts only (up to a micro-batch, if given)."""
    done = serving.committed_attempts(spark, paths["predictions"])
    attempts = [attempt for batch, attempt in done.items() if upto is None or batch <= upto]
    return spark.read.schema(f"{schema}, batch bigint, attempt string").parquet(paths[kind]).filter(
        F.col("attempt").isin(attempts))


def _latest_summary(spark: SparkSession, paths: dict, upto: int | None = None) -> DataFrame:
    """Each game's newest counts and the micro-batch that wrote them."""
    counts = ["processed_moves", "latest_turn", "lines_seen"]
    rows = _committed_side(spark, paths, "summary",
                           "game_id string, processed_moves bigint, latest_turn int, lines_seen bigint", upto)
    return rows.groupBy("game_id").agg(F.max_by(F.struct(*counts), "batch").alias("_l"), F.max("batch").alias("batch")).select(
        "game_id", *[F.col(f"_l.{c}").alias(c) for c in counts], "batch")


def _current(spark: SparkSession, paths: dict, rows: DataFrame, batch_col: str, upto: int | None = None) -> DataFrame:
    """The rows that their game's newest micro-batch wrote."""
    latest = _latest_summary(spark, paths, upto).select(F.col("game_id").alias("_game"), F.col("batch").alias("_newest"))
    same = F.col("game_id").eqNullSafe(F.col("_game")) & (F.col(batch_col) == F.col("_newest"))
    return rows.join(latest, same, "left_semi")


def stored_predictions(spark: SparkSession, paths: dict, upto: int | None = None) -> DataFrame:
    """The current prediction rows with ``seq`` and their creation and update times.

    With ``upto``, those that were stored after that micro-batch.
    """
    return _current(spark, paths, serving.read_table(spark, paths["predictions"], upto), "scored_in", upto).drop("scored_in")


SESSION_SCHEMA = "run int, new_lines bigint, added bigint, removed bigint, stored bigint, last_batch bigint"


def live_session(spark: SparkSession, feed_dir: str, cloud_scores: DataFrame, out_dir: str, model_path: str | None = None,
                 **options) -> DataFrame:
    """One application's turn at live scoring: resume, score what has arrived, report what changed.

    Everything that a later application needs lies in ``out_dir``. Returns one
    row per session so far: run, new_lines (lines that no earlier session
    had), added and removed (prediction keys stored only after, or only
    before the session), stored (keys after it). A session cut short before its
    report is covered by the next one's.
    """
    paths = run_live_scoring(spark, feed_dir, cloud_scores, out_dir, model_path, **options)
    log = f"{out_dir}/sessions"
    past = spark.read.schema(SESSION_SCHEMA).parquet(log).agg(F.max("run").alias("run"), F.max("last_batch").alias("batch")).first(
        ) if path_exists(spark, log) else None
    run, before = (past["run"] + 1, past["batch"]) if past else (1, -1)
    last = max(serving.committed_attempts(spark, paths["predictions"]), default=-1)
    counts = (0, 0, 0, 0)
    if last >= 0:
        lines = spark.read.schema(f"{LINE_SCHEMA}, batch long").parquet(paths["lines"]).groupBy("game_id", "seq").agg(F.min("batch").alias("batch"))
        keys = stored_predictions(spark, paths, last).select(*serving.KEY, F.lit(True).alias("now"), F.lit(False).alias("then"))
        if before >= 0:
            keys = keys.unionByName(stored_predictions(spark, paths, before).select(
                *serving.KEY, F.lit(False).alias("now"), F.lit(True).alias("then")))
        keys = keys.groupBy(*serving.KEY).agg(F.max("now").alias("now"), F.max("then").alias("then"))
        counts = (lines.filter(F.col("batch") > before).count(), *keys.agg(
            F.count_if(F.expr("now and not then")), F.count_if(F.expr("then and not now")), F.count_if("now")).first())
    spark.createDataFrame([(run, *counts, last)], SESSION_SCHEMA).coalesce(1).write.mode("append").parquet(log)
    return spark.read.schema(SESSION_SCHEMA).parquet(log).drop("last_batch")


def read_predictions(spark: SparkSession, paths: dict) -> DataFrame:
    """One current prediction per (game_id, turn, side_to_move)."""
    return stored_predictions(spark, paths).select(*PREDICTION_COLUMNS)


def read_summary(spark: SparkSession, paths: dict) -> DataFrame:
    """Moves processed, latest turn and distinct lines seen per game."""
    return _latest_summary(spark, paths).drop("batch")


def read_rejects(spark: SparkSession, paths: dict) -> DataFrame:
    """Quarantined lines and moves with one reason each."""
    rows = _committed_side(spark, paths, "rejects", "game_id string, seq bigint, reason string")
    return _current(spark, paths, rows, "batch").select("game_id", "seq", "reason")
