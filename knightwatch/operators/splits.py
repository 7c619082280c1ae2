"""Game-level train / validation / test splits with exact stratified sizes.

Games, not plies, are assigned, so no game leaks across splits. Sizes are
fixed by the number of games per label (largest-remainder quotas), and the
members are chosen by a seeded hash order that any SQL engine can repeat.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from knightwatch import LABELS

SPLITS = ["train", "validation", "test"]


def _quotas(counts: dict[str, int], total_take: int) -> dict[str, int]:
    """Share ``total_take`` among labels by largest remainder, ties in label order."""
    n = sum(counts.values())
    if n == 0 or total_take == 0:
        return {lab: 0 for lab in counts}
    base = {lab: total_take * c // n for lab, c in counts.items()}
    left = total_take - sum(base.values())
    order = sorted(counts, key=lambda lab: (-(total_take * counts[lab] % n), LABELS.index(lab)))
    for lab in order[:left]:
        base[lab] += 1
    return base


def split_sizes(counts: dict[str, int], test: float = 0.15, val: float = 0.15) -> dict[str, tuple[int, int]]:
    """(test, validation) game counts per label."""
    n = sum(counts.values())
    test_share, val_share = Fraction(str(test)), Fraction(str(val))
    test_n = math.ceil(test_share * n)
    val_n = math.ceil(val_share / (1 - test_share) * (n - test_n))
    tq = _quotas(counts, test_n)
    vq = _quotas(counts, val_n)
    return {lab: (tq[lab], vq[lab]) for lab in counts}


def stratified_game_split(
    rows: DataFrame, test: float = 0.15, val: float = 0.15, seed: int = 42
) -> DataFrame:
    """One row per game with its split.

    Label counts (three numbers) come back to the driver to size the
    quotas; each game's rank inside its label follows
    ``md5('<seed>:<game_id>')``. The ranking window is partitioned by label,
    but over distinct games only (one short row per game), not plies.
    """
    games = rows.select("game_id", "label").distinct()
    counts = {r["label"]: r["n"] for r in games.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    sizes = split_sizes(counts, test, val)
    quota = rows.sparkSession.createDataFrame(
        [(lab, t, v) for lab, (t, v) in sizes.items()], "label string, test_n int, val_n int"
    )
    rank = F.row_number().over(
        Window.partitionBy("label").orderBy(F.md5(F.concat(F.lit(f"{seed}:"), F.col("game_id"))), "game_id")
    )
    ranked = games.withColumn("_r", rank).join(F.broadcast(quota), "label")
    split = (
        F.when(F.col("_r") <= F.col("test_n"), "test")
        .when(F.col("_r") <= F.col("test_n") + F.col("val_n"), "validation")
        .otherwise("train")
    )
    return ranked.select("game_id", "label", split.alias("split"))


def apply_split(rows: DataFrame, assignment: DataFrame) -> DataFrame:
    """Every modelling row with its game's split; unassigned games drop out."""
    return rows.join(assignment.select("game_id", "split"), "game_id")


def split_leakage(rows: DataFrame) -> DataFrame:
    """Games present in both splits of each pair; all counts must be 0."""
    per_game = rows.groupBy("game_id").agg(*[
        F.max(F.col("split") == s).alias(f"_in_{s}") for s in SPLITS
    ])
    pairs = [("train", "validation"), ("train", "test"), ("validation", "test")]
    agg = per_game.agg(*[
        F.count_if(F.col(f"_in_{a}") & F.col(f"_in_{b}")).alias(f"{a}|{b}") for a, b in pairs
    ])
    stack = ", ".join(f"'{a}', '{b}', `{a}|{b}`" for a, b in pairs)
    return agg.selectExpr(f"stack(3, {stack}) as (split_a, split_b, shared_games)")


def check_no_leakage(rows: DataFrame) -> None:
    """Raise if any game sits in two splits."""
    bad = split_leakage(rows).filter("shared_games > 0").collect()
    if bad:
        raise ValueError(f"games shared between splits: {[tuple(r) for r in bad]}")


def dataset_sizes(rows: DataFrame) -> DataFrame:
    """Rows and distinct games per split and over all (split 'all')."""
    per = rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("game_id").alias("games")
    )
    overall = rows.agg(
        F.lit("all").alias("split"), F.count(F.lit(1)).alias("rows"), F.count_distinct("game_id").alias("games")
    )
    return per.unionByName(overall)


def recombine_splits(train: DataFrame, validation: DataFrame, test: DataFrame) -> DataFrame:
    """Union-all of the three split tables (no row lost or doubled), in source order."""
    return train.unionByName(validation).unionByName(test).orderBy("file_rank", "record_seq", "ply")
