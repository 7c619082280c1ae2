"""knightwatch: chess game analytics on Spark.

Turns game archives into game and ply tables, fills missing engine
evaluations, trains and evaluates a three-class outcome model, and scores
live move feeds into a keyed prediction table. Every job is a DataFrame
transformation; see the README for the map of modules.
"""

LABELS = ["white_win", "draw", "black_win"]
FEATURES = ["eval_cp_clipped", "elo_diff", "time_left_seconds", "ply", "side_to_move"]

__all__ = ["LABELS", "FEATURES"]
