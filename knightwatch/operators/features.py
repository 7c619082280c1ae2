"""Model features and modelling rows for the outcome model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knightwatch import LABELS

REQUIRED = [
    "game_id", "label", "white_elo", "black_elo", "eval_cp_clipped", "elo_diff", "time_left_seconds",
    "ply", "side_to_move",
]
MODEL_COLUMNS = [
    "game_id", "ply", "side_to_move", "elo_diff", "time_left_seconds", "eval_cp_clipped", "label", "target",
]


def clip(c: F.Column, lo: float, hi: float) -> F.Column:
    """Clamp to [lo, hi], keeping null as null (least/greatest skip nulls)."""
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def training_features(plies: DataFrame) -> DataFrame:
    """Add elo_diff, time_left_seconds and eval_cp_clipped; nulls stay null.

    Mate rows have no centipawn score, so their clipped score is null too.
    """
    return plies.withColumns(
        {
            "elo_diff": (F.col("white_elo") - F.col("black_elo")).cast("int"),
            "time_left_seconds": F.when(
                F.col("clock_seconds").isNotNull(), F.greatest(F.col("clock_seconds"), F.lit(0.0))
            ),
            "eval_cp_clipped": clip(F.col("eval_cp"), -1000, 1000).cast("int"),
        }
    )


def modeling_rows(features: DataFrame) -> DataFrame:
    """Complete rows of known outcome with their class target (0, 1, 2)."""
    labels = F.array(*[F.lit(x) for x in LABELS])
    return (
        features.dropna(subset=REQUIRED)
        .filter(F.col("label").isin(LABELS))
        .withColumn("target", (F.array_position(labels, F.col("label")) - 1).cast("int"))
    )


def label_dictionary(rows: DataFrame) -> DataFrame:
    """Distinct (label, target) pairs of the modelling rows."""
    return rows.select("label", "target").distinct().orderBy("target")
