"""Expanding a game's movetext into one row per main-line half-move.

The movetext is split into tokens (comments as whole tokens, so brackets
inside them are inert); those outside variations give the main-line moves with
their comments attached, and ``posexplode`` turns the moves into rows.
Everything is a native expression: no shuffle and no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knightwatch.functions import annotations as ann

_TOKEN_RE = r"(\{[^}]*\}?|;[^\n]*|\(|\)|[^\s(){};]+)"

# A token is a move if something is left of it without its move number ("12.",
# "12..." or dots alone) and its marks ("!?" and "$7"), other than a result or a
# number. A semicolon starts a remark that ends with its line.
_CLEAN = "IF(left(t, 1) IN ('{', ';'), t, regexp_replace(t, '^[0-9]*[.]+|([!?]+|[$][0-9]+)+$', ''))"

# Tokens are joined to one text, "}e4 first comment second comment}(}d4})}e5", which is
# then cut at its braces: no move or comment holds a closing brace, no move a space.
_MARKED = """CASE
  WHEN left(t, 1) = '{' THEN concat(' ', trim(replace(substring(t, 2), '}', '')))
  WHEN t IN ('', '1-0', '0-1', '1/2-1/2', '*') OR left(t, 1) = ';' THEN ''
  WHEN left(t, 1) BETWEEN '0' AND '9' AND t RLIKE '^[0-9]+$' THEN ''
  ELSE concat('}', t)
END"""
_TEXT = f"array_join(transform(transform(_tok, t -> {_CLEAN}), t -> {_MARKED}), '')"

# The text outside variations. It is walked from bracket to bracket, not token by token.
_MAIN_TEXT = f"""
array_join(aggregate(
  split(concat(')', {_TEXT}), '[}}](?=[()])'),
  named_struct('d', 0, 'm', cast(array() as array<string>)),
  (acc, s) -> CASE
    WHEN left(s, 1) = '(' THEN named_struct('d', acc.d + 1, 'm', acc.m)
    WHEN acc.d > 1 THEN named_struct('d', acc.d - 1, 'm', acc.m)
    ELSE named_struct('d', 0, 'm', concat(acc.m, array(substring(s, 2))))
  END
).m, '')
"""

MAIN_LINE_EXPR = f"""
transform(
  filter(split({_MAIN_TEXT}, '}}'), (m, i) -> i > 0),
  m -> named_struct('san', substring_index(m, ' ', 1), 'cmt', IF(contains(m, ' '), substring(m, locate(' ', m) + 1), NULL))
)
"""

PLY_COLUMNS = [
    "record_id", "game_id", "label", "white_elo", "black_elo", "ply", "side_to_move", "san",
    "eval_cp", "mate_in", "clock_seconds",
]


def main_line(movetext) -> "F.Column":
    """array<struct<san, cmt>> of the main-line moves of a movetext column."""
    tokens = F.regexp_extract_all(F.coalesce(movetext, F.lit("")), F.lit(_TOKEN_RE), 1)
    return F.expr(MAIN_LINE_EXPR).alias("moves"), tokens.alias("_tok")


def explode_plies(games: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per main-line move with ply, mover, SAN and annotations.

    ``keep`` lists game columns carried onto every ply (default: all game
    columns except the movetext). A game with no moves has no rows.
    """
    keep = keep if keep is not None else [c for c in games.columns if c != "movetext"]
    moves_expr, tokens = main_line(F.col("movetext"))
    with_tokens = games.select(*keep, tokens)
    exploded = with_tokens.select(*keep, F.posexplode(moves_expr).alias("_pos", "_mv"))
    cmt = F.col("_mv.cmt")
    return exploded.select(
        *keep,
        (F.col("_pos") + 1).cast("int").alias("ply"),
        F.when((F.col("_pos") % 2) == 0, "white").otherwise("black").alias("side_to_move"),
        F.col("_mv.san").alias("san"),
        ann.eval_cp(cmt).alias("eval_cp"),
        ann.mate_in(cmt).alias("mate_in"),
        ann.clock_seconds(cmt).alias("clock_seconds"),
    )
