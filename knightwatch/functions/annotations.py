"""Evaluation and clock annotations inside PGN move comments.

``[%eval 0.25]`` is a pawn score, ``[%eval #-3]`` a mate distance and
``[%clk 1:02:03.5]`` the mover's remaining time. Only the first command of
each kind in a move's comments counts; anything unreadable is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EVAL_RE = r"\[%eval\s+([^\]]+)\]"
_CLK_RE = r"\[%clk\s+([^\]]+)\]"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
_INTEGER = r"^[+-]?[0-9]+\z"


def _first(comment: Column, pattern: str) -> Column:
    raw = F.regexp_extract(F.coalesce(comment, F.lit("")), pattern, 1)
    return F.when(raw != "", F.trim(raw))


def eval_raw(comment: Column) -> Column:
    return _first(comment, _EVAL_RE)


def mate_in(comment: Column) -> Column:
    """``#n`` of the first eval command as an int, else null."""
    raw = eval_raw(comment)
    digits = F.substring(raw, 2, 1 << 20)
    return F.when(raw.startswith("#") & digits.rlike(_INTEGER), digits.try_cast("int"))


def eval_cp(comment: Column) -> Column:
    """Pawn score of the first eval command in centipawns, ties to even."""
    raw = eval_raw(comment)
    cp = F.rint(raw.try_cast("double") * 100)
    in_range = F.abs(cp) <= 2147483647
    return F.when(raw.rlike(_DECIMAL) & in_range, cp.cast("int"))


def clock_seconds(comment: Column) -> Column:
    """First clock command as seconds: ``h:m:s``, ``m:s`` or ``s``."""
    raw = _first(comment, _CLK_RE)
    parts = F.split(raw, ":")
    ok = (F.size(parts).between(1, 3)) & F.forall(parts, lambda p: p.rlike(_DECIMAL))
    total = F.aggregate(parts, F.lit(0.0), lambda acc, p: acc * 60 + p.try_cast("double"))
    return F.when(raw.isNotNull() & ok, total)
