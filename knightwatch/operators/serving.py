"""Keyed prediction table: idempotent upserts, batch lookups, fallbacks.

The table is keyed by ``(game_id, turn, side_to_move)`` and kept as an
append-only log of batches: a merge writes only the batch's own winning row
per key (largest ``seq``) into ``data/batch=<id>/attempt=<uuid>``, then a marker under
``_batches``. Readers resolve each key over the committed batches: values
from the newest batch holding it, ``created_at`` from the first and
``updated_at`` from the last. A write therefore costs the size of its batch,
however large the table grows. ``compact`` folds the log into a snapshot
that later reads start from. A batch is written into a fresh
attempt folder, and a committed batch id is skipped, so replaying a batch
after a failure changes nothing and nothing is ever overwritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from knightwatch.functions import display
from knightwatch.io import list_names
from knightwatch.operators.joins import lookup_join
from knightwatch.operators.model import PROB_COLUMNS

KEY = ["game_id", "turn", "side_to_move"]


def batch_rows(batch: DataFrame, batch_time: str) -> DataFrame:
    """One row per key of a batch: the row with the largest ``seq``, stamped
    with the batch time as both creation and update time."""
    value_cols = [c for c in batch.columns if c not in KEY]
    ts = F.lit(batch_time).cast("timestamp")
    return (
        batch.groupBy(*KEY)
        .agg(F.max_by(F.struct(*value_cols), F.col("seq")).alias("_v"))
        .select(*KEY, *[F.col(f"_v.{c}").alias(c) for c in value_cols])
        .withColumns({"created_at": ts, "updated_at": ts})
    )


def resolve(rows: DataFrame) -> DataFrame:
    """Current row per key from logged rows tagged with their ``batch``.

    A hash aggregate with partial aggregation on every partition, so a key
    logged in many batches is reduced before the shuffle.
    """
    value_cols = [c for c in rows.columns if c not in KEY + ["batch", "created_at", "updated_at"]]
    return rows.groupBy(*KEY).agg(
        F.max_by(F.struct(*value_cols), F.col("batch")).alias("_v"),
        F.min("created_at").alias("created_at"),
        F.max("updated_at").alias("updated_at"),
    ).select(*KEY, *[F.col(f"_v.{c}").alias(c) for c in value_cols], "created_at", "updated_at")


def _markers(spark: SparkSession, path: str, kind: str) -> dict[int, str]:
    """Committed ``{batch id: attempt}`` of ``kind`` ('_batches' or
    '_snapshots'), read from marker folder names ``id=<n>.<attempt>``
    without a Spark job."""
    out = {}
    for name in list_names(spark, f"{path}/{kind}"):
        if name.startswith("id=") and "." in name:
            n, attempt = name[3:].split(".", 1)
            if n.lstrip("-").isdigit():
                out[int(n)] = attempt
    return out


def committed_attempts(spark: SparkSession, path: str) -> dict[int, str]:
    """The committed batches of the table at ``path`` and their attempts."""
    return _markers(spark, path, "_batches")


def _commit(spark: SparkSession, path: str, kind: str, batch_id: int, attempt: str) -> None:
    spark.createDataFrame([(batch_id, attempt)], "batch long, attempt string").coalesce(1).write.json(
        f"{path}/{kind}/id={batch_id}.{attempt}"
    )


def read_table(spark: SparkSession, path: str, upto: int | None = None) -> DataFrame | None:
    """The current prediction table: the latest snapshot plus the committed
    batches after it, resolved per key. With ``upto``, the table as it stood
    after that batch."""
    done = {b: a for b, a in committed_attempts(spark, path).items() if upto is None or b <= upto}
    if not done:
        return None
    snaps = {b: a for b, a in _markers(spark, path, "_snapshots").items() if b in done}
    start = max(snaps) if snaps else -1
    later = [a for b, a in done.items() if b > start]
    parts = []
    if later:
        # partition filter: only committed attempts of batches after the snapshot are read
        parts.append(spark.read.parquet(f"{path}/data").filter(F.col("attempt").isin(later)).drop("attempt"))
    if start >= 0:
        parts.append(spark.read.parquet(f"{path}/snapshots/upto={start}.{snaps[start]}"))
    logged = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return resolve(logged)


def upsert(spark: SparkSession, path: str, batch: DataFrame, batch_id: int, batch_time: str,
           attempt: str | None = None) -> bool:
    """Merge a batch into the table at ``path``; False if already applied.

    The rows go to a new ``data/batch=<id>/attempt=<uuid>`` folder and only
    the marker written last makes them visible, so a batch that failed
    half-way and is run again leaves its partial files unread instead of
    overwriting them. Side tables written with the same ``attempt``
    become visible with the same marker.
    """
    import uuid

    if batch_id in committed_attempts(spark, path):
        return False
    attempt = attempt or uuid.uuid4().hex
    (
        batch_rows(batch, batch_time)
        .withColumns({"batch": F.lit(batch_id).cast("long"), "attempt": F.lit(attempt)})
        .write.mode("append")
        .partitionBy("batch", "attempt")
        .parquet(f"{path}/data")
    )
    _commit(spark, path, "_batches", batch_id, attempt)
    return True


def compact(spark: SparkSession, path: str) -> int | None:
    """Write the current table as a snapshot of every committed batch; later
    reads start from it. Returns the snapshot's last batch id. Older batch
    folders stay in place (retention is a storage policy)."""
    import uuid

    done = committed_attempts(spark, path)
    if not done:
        return None
    upto, attempt = max(done), uuid.uuid4().hex
    current = read_table(spark, path)
    current.withColumn("batch", F.lit(upto).cast("long")).write.parquet(f"{path}/snapshots/upto={upto}.{attempt}")
    _commit(spark, path, "_snapshots", upto, attempt)
    return upto


def checked_requests(requests: DataFrame) -> DataFrame:
    """Requests with ``_bad`` (the service refuses them) and ``_turn`` (the turn as a number).

    Refused are, in this order: a missing or empty key part, a turn that is
    not a finite number, and a side other than 'w' or 'b'.
    """
    gid, turn, side = F.col("game_id"), F.col("turn"), F.col("side_to_move")
    turn_text = F.regexp_replace(turn, r"^[\s\u00A0\uFEFF]+|[\s\u00A0\uFEFF]+\z", "")
    turn_num = F.when(turn_text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"),
                      turn_text.try_cast("double"))
    bad = (
        gid.isNull() | (gid == "") | turn.isNull() | (turn == "") | side.isNull() | (side == "")
        | turn_num.isNull() | F.isnan(turn_num) | (F.abs(turn_num) == float("inf"))
        | ~side.isin("w", "b")
    )
    return requests.withColumns({"_bad": F.coalesce(bad, F.lit(True)), "_turn": turn_num})


def _move_key(game: Column, turn: Column, side: Column) -> Column:
    """One text for a key; null turns (beyond the stored range) match nothing."""
    return F.when(turn.isNotNull(), F.to_json(F.struct(game.alias("g"), turn.alias("t"), side.alias("s"))))


def lookup_predictions(requests: DataFrame, predictions: DataFrame) -> DataFrame:
    """Answer lookups with the service's statuses.

    400 for a request that ``checked_requests`` refuses; 404 for a
    non-integer turn or no stored row; else 200 with label and probabilities.
    Only valid requests are shuffled into the join; invalid ones are
    answered directly.
    """
    side = F.col("side_to_move")
    staged = checked_requests(requests)
    invalid = staged.filter("_bad").select(
        "request_id", F.lit(400).alias("status"), F.lit(None).cast("string").alias("predicted_label"),
        *[F.lit(None).cast("double").alias(c) for c in PROB_COLUMNS],
    )
    valid = staged.filter(~F.col("_bad") & (F.col("_turn") == F.floor("_turn"))).select(
        "request_id",
        F.col("game_id").alias("_g"),
        F.col("_turn").try_cast("int").alias("_t"),  # null, and so not found, beyond the stored range
        F.when(side == "w", "white").otherwise("black").alias("_s"),
    )
    stored = predictions.select(
        F.col("game_id").alias("_g"), F.col("turn").alias("_t"), F.col("side_to_move").alias("_s"),
        "predicted_label", *PROB_COLUMNS,
    )
    # one text key per request; a key asked very often (a polled live game) is
    # joined by bounded broadcast instead of landing in one shuffle task
    key = F.to_json(F.struct("_g", "_t", "_s"))
    found = lookup_join(
        valid.withColumn("_k", key).drop("_g", "_t", "_s"), stored.withColumn("_k", key).drop("_g", "_t", "_s"),
        "_k", "left",
    ).select(
        "request_id",
        F.when(F.col("predicted_label").isNotNull() | F.col(PROB_COLUMNS[0]).isNotNull(), 200)
        .otherwise(404).alias("status"),
        "predicted_label", *PROB_COLUMNS,
    )
    non_integer = staged.filter(~F.col("_bad") & (F.col("_turn") != F.floor("_turn"))).select(
        "request_id", F.lit(404).alias("status"), F.lit(None).cast("string").alias("predicted_label"),
        *[F.lit(None).cast("double").alias(c) for c in PROB_COLUMNS],
    )
    return invalid.unionByName(found).unionByName(non_integer)


def replay_lookups(requests: DataFrame, lines: DataFrame, features: DataFrame, updates: DataFrame) -> DataFrame:
    """What each lookup found at the moment it was asked.

    ``features`` are the live moves that can be scored, ``updates`` every write
    of a prediction. A key is written when the first of its moves is. ``result``
    is 'invalid', 'unknown_game' (no line of that game), 'no_move', 'never_written',
    'too_early' (with the seconds missing) or 'answered', the first that holds.
    """
    first = updates.groupBy("game_id", "seq").agg(F.min("updated_at").alias("written_at"))
    written = features.select("game_id", "seq", "turn", "side_to_move").join(first, ["game_id", "seq"], "left").groupBy(
        _move_key(F.col("game_id"), F.col("turn"), F.col("side_to_move")).alias("_key")).agg(F.min("written_at").alias("written_at"))
    side = F.when(F.col("side_to_move") == "w", "white").otherwise("black")
    turn = F.when(F.col("_turn") == F.floor("_turn"), F.col("_turn").try_cast("int"))
    asked = checked_requests(requests).select("request_id", "requested_at", "game_id", "_bad", F.when(
        ~F.col("_bad"), _move_key(F.col("game_id"), turn, side)).alias("_key"))
    games = lines.select("game_id").distinct().withColumn("_known", F.lit(True))
    found = lookup_join(lookup_join(asked, games, "game_id"), written.withColumn("_moves", F.lit(True)), "_key")
    late = F.col("written_at") > F.col("requested_at")
    result = (F.when(F.col("_bad"), "invalid").when(F.col("_known").isNull(), "unknown_game").when(F.col("_moves").isNull(), "no_move")
              .when(F.col("written_at").isNull(), "never_written").when(late, "too_early").otherwise("answered"))
    wait = (F.unix_micros("written_at") - F.unix_micros("requested_at")) / F.lit(1e6)
    return found.withColumn("result", result).select(
        "request_id", "result", "written_at", F.when(F.col("result") == "too_early", wait).alias("wait_seconds"))


def write_log(predictions: DataFrame, path: str) -> DataFrame:
    """Write one text line per prediction to the new folder ``path``; returns the lines with their move's game and seq."""
    line = F.format_string("turn=%d side=%s white=%.6f draw=%.6f black=%.6f", "turn", "side_to_move", *PROB_COLUMNS)
    lines = predictions.select("game_id", "seq", line.alias("line"))
    lines.select("line").write.text(path)
    return lines


def resolve_predictions(states: DataFrame, predictions: DataFrame, evals: DataFrame) -> DataFrame:
    """Per live move state: the stored model prediction (normalised) if any,
    else the heuristic estimate, else none; names the source used.

    ``states`` carries game_id, seq, ply, fen, wc, bc and ratings;
    ``predictions`` game_id, ply and the probabilities; ``evals`` fen,
    eval_cp, mate_in.
    """
    pred = predictions.select("game_id", "ply", *[F.col(c).alias(f"_m_{c}") for c in PROB_COLUMNS])
    ev = evals.select("fen", F.col("eval_cp").alias("_cp"), F.col("mate_in").alias("_mate"))
    joined = lookup_join(states.join(pred, ["game_id", "ply"], "left"), ev, "fen", "left")
    joined = display.with_normalized(joined, [f"_m_{c}" for c in PROB_COLUMNS], ["_mw", "_md", "_mb"])
    joined = display.with_heuristic(joined, "wc", "bc", "white_rating", "black_rating", "_cp", "_mate",
                                    ("_hw0", "_hd0", "_hb0"))
    joined = display.with_normalized(joined, ["_hw0", "_hd0", "_hb0"], ["_hw", "_hd", "_hb"])
    has_model = F.col(f"_m_{PROB_COLUMNS[0]}").isNotNull() & F.col("_mw").isNotNull()
    has_heur = F.col("_hw").isNotNull()
    source = F.when(has_model, "model").when(has_heur, "heuristic").otherwise("none")

    def pick(m, h):
        return F.when(has_model, F.col(m)).when(has_heur, F.col(h))

    return joined.select(
        "game_id", "seq", source.alias("source"),
        pick("_mw", "_hw").alias("white"), pick("_md", "_hd").alias("draw"), pick("_mb", "_hb").alias("black"),
    )
