"""Watching the model and the live scorer: delays, drifting features, calibration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from knightwatch import FEATURES, LABELS
from knightwatch.functions import display
from knightwatch.operators.model import PROB_COLUMNS
from knightwatch.operators.ordering import number_rows


def move_latency(games: DataFrame, moves: DataFrame, updates: DataFrame, percent: int = 95) -> DataFrame:
    """How long each game's moves waited for their first prediction, in seconds.

    ``games`` lists the games (game_id) to report, ``moves`` their numbered
    moves with arrival times, ``updates`` every write of a prediction. Later
    writes of a line don't count, nor do writes for lines that are not moves.
    Delays may be negative. ``p95_delay`` is the smallest delay that ``percent``
    percent of the game's scored moves don't exceed: exact, and found by rank
    across tasks, since one game can hold a large part of a feed.
    """
    first = updates.groupBy("game_id", "seq").agg(F.min("updated_at").alias("written_at"))
    delay = (F.unix_micros("written_at") - F.unix_micros("ingest_ts")) / F.lit(1e6)
    waited = moves.select("game_id", "seq", "ingest_ts").join(first, ["game_id", "seq"], "left").select(
        "game_id", "seq", delay.alias("delay"))
    ranked = number_rows(waited.filter("delay is not null"), ["delay", "seq"], within="game_id")
    wanted = F.floor((F.lit(percent) * F.col("total") + 99) / 100)
    scored = ranked.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("scored"), F.avg("delay").alias("mean_delay"),
        F.max(F.when(F.col("position") == wanted, F.col("delay"))).alias("p95_delay"), F.max("delay").alias("max_delay"))
    counted = moves.groupBy("game_id").agg(F.count(F.lit(1)).alias("moves"))
    return games.select("game_id").distinct().join(counted, "game_id", "left").join(scored, "game_id", "left").select(
        "game_id", F.coalesce("moves", F.lit(0)).cast("long").alias("moves"),
        F.coalesce("scored", F.lit(0)).cast("long").alias("scored"), "mean_delay", "p95_delay", "max_delay")


def _moments(rows: DataFrame, name: str) -> DataFrame:
    """Count, mean, population deviation and spread of each feature; the side counts as 1 for White, 0 for Black."""
    side = F.when(F.col("side_to_move") == "white", 1.0).when(F.col("side_to_move") == "black", 0.0)
    values = rows.select(*[(side if f == "side_to_move" else F.col(f).cast("double")).alias(f) for f in FEATURES])
    one_row = values.agg(F.count(F.lit(1)).alias("rows"), *[
        F.struct(F.avg(f).alias("mean"), F.stddev_pop(f).alias("stddev"), (F.min(f) < F.max(f)).alias("varies")).alias(f)
        for f in FEATURES])
    each = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("of")) for f in FEATURES]))
    return one_row.select("rows", each.alias("m")).select(
        F.col("m.feature").alias("feature"), F.col("rows").alias(f"{name}_rows"), F.col("m.of.mean").alias(f"{name}_mean"),
        F.col("m.of.stddev").alias(f"{name}_stddev"), F.col("m.of.varies").alias(f"{name}_varies"))


def feature_drift(training: DataFrame, live: DataFrame) -> DataFrame:
    """Each model feature's distribution in training rows and in live moves, and how far it moved.

    ``shift`` is the change of the mean in training deviations; it is null if
    a side has no values or the training values are all equal.
    """
    both = _moments(training, "training").join(_moments(live, "live"), "feature")
    shift = F.when(F.col("training_varies"), (F.col("live_mean") - F.col("training_mean")) / F.col("training_stddev"))
    return both.select("feature", "training_rows", "live_rows", "training_mean", "live_mean", "training_stddev", "live_stddev",
                       shift.alias("shift"))


def calibration(scored: DataFrame, bins: int = 10) -> DataFrame:
    """Per outcome and probability bin: plies, their mean probability and the share that ended so.

    Every outcome has ``bins`` rows; those without plies have a count of 0 and
    nulls. A probability of 1 falls into the last bin.
    """
    each = F.explode(F.array(*[
        F.struct(F.lit(label).alias("outcome"), F.col(p).alias("p"), (F.col("label") == label).cast("double").alias("happened"))
        for label, p in zip(LABELS, PROB_COLUMNS, strict=True)]))
    found = scored.select(each.alias("e")).select("e.*").groupBy(
        "outcome", F.least(F.floor(F.col("p") * bins), F.lit(bins - 1)).cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("plies"), F.avg("p").alias("mean_probability"), F.avg("happened").alias("actual_share"))
    grid = scored.sparkSession.createDataFrame([(label, b) for label in LABELS for b in range(bins)], "outcome string, bin int")
    return F.broadcast(grid).join(found, ["outcome", "bin"], "left").select(
        "outcome", "bin", F.coalesce("plies", F.lit(0)).cast("long").alias("plies"), "mean_probability", "actual_share")


def compare_predictors(plies: DataFrame, predictors: dict[str, list[Column]], by: str) -> DataFrame:
    """Log loss and accuracy of several predictors over the same plies, per value of ``by``.

    A predictor is its three probabilities in label order. The log loss is the
    mean of -ln(max(p, 1e-15)) of the true label; ties for the most likely label
    go to the earlier one. Rows with a label of their own are counted as ``plies``.
    """
    truth = F.array_position(F.array(*map(F.lit, LABELS)), F.col("label")).cast("int")
    staged = plies.select(by, truth.alias("truth"), *[F.array(*[p.cast("double") for p in probs]).alias(name) for name, probs in predictors.items()])
    losses = [F.avg(-F.log(F.greatest(F.element_at(name, F.col("truth")), F.lit(1e-15)))).alias(f"{name}_log_loss") for name in predictors]
    hits = [F.avg((F.array_position(F.col(name), F.array_max(name)) == F.col("truth")).cast("double")).alias(f"{name}_accuracy")
            for name in predictors]
    return staged.groupBy(by).agg(F.count(F.lit(1)).alias("plies"), *losses, *hits)


def with_game_heuristic(plies: DataFrame) -> DataFrame:
    """Add the model-free probabilities (white, draw, black) of each ply of whole games.

    A side's clock is that of its latest ply so far that shows one.
    """
    so_far = Window.partitionBy("record_id").orderBy("ply").rowsBetween(Window.unboundedPreceding, 0)
    clocks = {c: F.last(F.when(F.col("side_to_move") == side, F.col("clock_seconds")), ignorenulls=True).over(so_far)
              for c, side in (("_wc", "white"), ("_bc", "black"))}
    staged = plies.withColumns({**clocks, "_mate": F.lit(None).cast("int")})
    raw = display.with_heuristic(staged, "_wc", "_bc", "white_elo", "black_elo", "eval_cp", "_mate", ("_w", "_d", "_b"))
    return display.with_normalized(raw, ["_w", "_d", "_b"], ["white", "draw", "black"]).drop("_wc", "_bc", "_mate", "_w", "_d", "_b")
