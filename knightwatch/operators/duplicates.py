"""Games that an archive holds more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knightwatch.io import scratch_dir
from knightwatch.operators.joins import lookup_join
from knightwatch.operators.plies import main_line


def duplicate_games(games: DataFrame) -> DataFrame:
    """Records whose players, date and main-line moves another record repeats.

    Comments, marks and other tags don't matter; games without moves are left
    out. Returns record_id, game_id, first_record_id (the smallest of the
    copies) and copies. Every game is read once and stored as the SHA-256 of
    its players, date and moves, by which the copies are found. A game copied
    very often is counted per partition first and joined back by broadcast.
    """
    moves, tokens = main_line(F.col("movetext"))
    named = games.select("record_id", "game_id", "white", "black", "game_date", tokens).select(
        "record_id", "game_id", "white", "black", "game_date", moves)
    game = F.to_json(F.struct("white", "black", "game_date", F.col("moves.san").alias("moves")))
    path = scratch_dir(games.sparkSession, "duplicates")
    # Spark would parse the moves once more for a filter ahead of the write.
    named.select("record_id", "game_id", F.when(F.size("moves") > 0, F.sha2(game, 256)).alias("game")).write.parquet(path)
    keyed = games.sparkSession.read.parquet(path).filter("game is not null")
    copies = keyed.groupBy("game").agg(F.min("record_id").alias("first_record_id"), F.count(F.lit(1)).alias("copies"))
    return lookup_join(keyed, copies.filter("copies > 1"), "game", "inner").drop("game")
