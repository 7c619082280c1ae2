"""Replaying games under chess rules: coordinates and positions per ply.

This is the one job that needs the rules of chess, so it runs a small Python
helper inside ``mapInArrow``: each task replays the games of its own
partition, a few at a time, with no shuffle. The game columns pass
through untouched (Arrow ``take``), the comment annotations are then read
with the same native expressions as the plain ply extraction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from knightwatch import LABELS
from knightwatch.functions import annotations as ann
from knightwatch.operators.plies import main_line

GAMES_AT_ONCE = 100  # bounds the moves and positions that a Python worker holds

_NEW_FIELDS = [
    T.StructField("ply", T.IntegerType()),
    T.StructField("san_token", T.StringType()),
    T.StructField("comment", T.StringType()),
    T.StructField("san", T.StringType()),
    T.StructField("uci", T.StringType()),
    T.StructField("fen_before", T.StringType()),
    T.StructField("fen_after", T.StringType()),
    T.StructField("replay_error", T.StringType()),
]


def _replay_batches(passthrough: list[str]):
    def run(batches):
        import pyarrow as pa

        from knightwatch.functions.chess_rules import replay

        for batch in (b.slice(i, GAMES_AT_ONCE) for b in batches for i in range(0, b.num_rows, GAMES_AT_ONCE)):
            moves = batch.column("moves").to_pylist()
            fens = batch.column("fen_tag").to_pylist()
            variants = batch.column("variant").to_pylist()
            idx, cols = [], {f.name: [] for f in _NEW_FIELDS}
            for i, mv in enumerate(moves):
                if not mv:
                    continue
                tokens = [m["san"] for m in mv]
                rows, err = replay(tokens, fens[i], variants[i])
                for j, (san, uci, before, after) in enumerate(rows):
                    idx.append(i)
                    cols["ply"].append(j + 1)
                    cols["san_token"].append(tokens[j])
                    cols["comment"].append(mv[j]["cmt"])
                    cols["san"].append(san)
                    cols["uci"].append(uci)
                    cols["fen_before"].append(before)
                    cols["fen_after"].append(after)
                    cols["replay_error"].append(err)
            taken = batch.select(passthrough).take(pa.array(idx, pa.int64()))
            arrays = list(taken.columns) + [
                pa.array(cols["ply"], pa.int32()),
                *[pa.array(cols[f.name], pa.string()) for f in _NEW_FIELDS[1:]],
            ]
            names = passthrough + [f.name for f in _NEW_FIELDS]
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return run


def position_outcomes(plies: DataFrame) -> DataFrame:
    """How the games that reached each position ended.

    A position is what decides the moves from it: pieces, side to move, castling
    and en passant rights. A game counts once for each, however often it
    returns there; games of unknown outcome don't count. Each game's repeats are
    removed first, so the opening positions, which all games share, reach the
    final count as sums.
    """
    reached = plies.filter(F.col("fen_after").isNotNull() & F.col("label").isin(LABELS)).select(
        F.substring_index("fen_after", " ", 4).alias("position"), "record_id", "label").dropDuplicates(["position", "record_id"])
    ends = [F.count_if(F.col("label") == label).alias(name) for label, name in zip(LABELS, ("white_wins", "draws", "black_wins"))]
    return reached.groupBy("position").agg(F.count(F.lit(1)).alias("games"), *ends)


def position_table(games: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Plies with SAN, UCI, positions before and after, and annotations.

    ``games`` needs ``movetext`` and may carry ``fen_tag`` and ``variant``
    (a FEN start position, and a non-standard variant that is not replayed).
    Replay stops at the first illegal, ambiguous or unreadable move: that ply
    and later ones get null coordinates and positions, and every row of the
    game carries ``replay_error`` naming the failing ply.
    """
    keep = keep if keep is not None else [
        c for c in games.columns if c not in ("movetext", "fen_tag", "variant")
    ]
    moves_expr, tokens = main_line(F.col("movetext"))
    fen_tag = F.col("fen_tag") if "fen_tag" in games.columns else F.lit(None).cast("string")
    variant = F.col("variant") if "variant" in games.columns else F.lit(None).cast("string")
    staged = games.select(
        *keep, fen_tag.alias("fen_tag"), variant.alias("variant"), tokens
    ).select(*keep, "fen_tag", "variant", moves_expr)
    schema = T.StructType([staged.schema[c] for c in keep] + _NEW_FIELDS)
    replayed = staged.mapInArrow(_replay_batches(list(keep)), schema)
    cmt = F.col("comment")
    return replayed.select(
        *keep,
        "ply",
        F.when((F.col("ply") % 2) == 1, "white").otherwise("black").alias("side_to_move"),
        "san",
        "uci",
        "fen_before",
        "fen_after",
        "replay_error",
        ann.eval_cp(cmt).alias("eval_cp"),
        ann.mate_in(cmt).alias("mate_in"),
        ann.clock_seconds(cmt).alias("clock_seconds"),
    )
