"""Batch operators over live feed events: numbering, state, keys, features.

Per-game ordered work (numbering moves, carrying the last known state,
comparing with the previous position) uses the balanced scans of
``knightwatch.operators.scan`` so one heavily watched game cannot pin a
whole feed to one task. Per-game totals are plain hash aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from knightwatch.functions import jsonv as J
from knightwatch.operators import scan
from knightwatch.operators.joins import lookup_join
from knightwatch.sources.live import FEATURED_GAMES_SQL, LIVE_EVENTS_CTE_SQL, name_or_text, rating_int

MOVE_COLUMNS = ["game_id", "seq", "ply", "turn", "fen", "lm", "white_rating", "black_rating"]


_SQL_RATING = r"""CASE WHEN json_type(h, '$.players.{c}.rating') IN ('BIGINT', 'UBIGINT')
         THEN CAST(json_extract(h, '$.players.{c}.rating') AS INTEGER)
       WHEN json_type(h, '$.players.{c}.rating') = 'DOUBLE'
            AND CAST(json_extract(h, '$.players.{c}.rating') AS DOUBLE)
                = floor(CAST(json_extract(h, '$.players.{c}.rating') AS DOUBLE))
         THEN CAST(CAST(json_extract(h, '$.players.{c}.rating') AS DOUBLE) AS INTEGER)
       WHEN json_type(h, '$.players.{c}.rating') = 'VARCHAR'
            AND regexp_full_match(json_extract_string(h, '$.players.{c}.rating'), '[0-9]+')
         THEN CAST(json_extract_string(h, '$.players.{c}.rating') AS INTEGER) END"""

# Move numbering stated in DuckDB SQL, for checking the Spark job: the first
# non-blank line is the header; later objects with keys fen and lm are moves.
LIVE_MOVES_CTE_SQL = LIVE_EVENTS_CTE_SQL + f""",
first AS (SELECT game_id, min(seq) AS hs FROM ev WHERE raw <> '' GROUP BY game_id),
hdr AS (SELECT ev.game_id, ev.t AS h FROM ev JOIN first f ON ev.game_id = f.game_id AND ev.seq = f.hs),
r AS (SELECT game_id, {_SQL_RATING.format(c="white")} AS white_rating,
             {_SQL_RATING.format(c="black")} AS black_rating FROM hdr),
mv AS (SELECT ev.game_id, ev.seq, json_extract_string(t, '$.fen') AS fen, json_extract_string(t, '$.lm') AS lm,
              CAST(row_number() OVER (PARTITION BY ev.game_id ORDER BY ev.seq) AS INTEGER) AS ply
       FROM ev JOIN first f ON ev.game_id = f.game_id
       WHERE ev.seq > f.hs AND ev.obj AND list_contains(json_keys(t), 'fen') AND list_contains(json_keys(t), 'lm'))
"""

NUMBER_LIVE_MOVES_SQL = LIVE_MOVES_CTE_SQL + """
SELECT mv.game_id, seq, ply, CAST((ply + 1) // 2 AS INTEGER) AS turn, fen, lm, white_rating, black_rating
FROM mv LEFT JOIN r USING (game_id)"""

# Per-game summary of the feed (DuckDB SQL).
LIVE_SESSION_SUMMARY_SQL = LIVE_MOVES_CTE_SQL + """,
g AS (SELECT game_id, count(*) AS lines_seen FROM ev GROUP BY game_id),
m AS (SELECT game_id, count(*) AS n, max(ply) AS mp FROM mv GROUP BY game_id)
SELECT g.game_id, coalesce(m.n, 0) AS processed_moves, CAST((m.mp + 1) // 2 AS INTEGER) AS latest_turn, g.lines_seen
FROM g LEFT JOIN m USING (game_id)"""


# Numbered moves with clocks and the latest cloud score of their position,
# the feature rules and the reject reasons, stated in DuckDB SQL over
# live_lines and cloud_responses for checking the Spark jobs.
_SQL_MOVE_NUMBER = r"""CASE WHEN json_type(t, '$.{k}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(t, '$.{k}') AS DOUBLE)
       WHEN json_type(t, '$.{k}') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(t, '$.{k}')) AS DOUBLE) END"""

LIVE_FEATURES_CTE_SQL = LIVE_MOVES_CTE_SQL + f""",
nm AS (SELECT mv.game_id, mv.seq, mv.ply, CAST((mv.ply + 1) // 2 AS INTEGER) AS turn, mv.fen, mv.lm, r.white_rating, r.black_rating,
              {_SQL_MOVE_NUMBER.format(k='wc')} AS wc, {_SQL_MOVE_NUMBER.format(k='bc')} AS bc
       FROM mv LEFT JOIN r USING (game_id) JOIN ev ON ev.game_id = mv.game_id AND ev.seq = mv.seq),
cj AS (SELECT fen, fetched_at, response_id,
              CASE WHEN json_valid(payload) AND json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT' THEN payload END AS j
       FROM cloud_responses),
cs AS (SELECT fen, fetched_at, response_id,
              coalesce(CASE WHEN json_type(j, '$.pvs[0].cp') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.pvs[0].cp') AS DOUBLE) END,
                       CASE WHEN json_type(j, '$.pvs[0].mate') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.pvs[0].mate') AS DOUBLE) END) AS score
       FROM cj),
cl AS (SELECT fen, arg_max(struct_pack(score), (fetched_at, response_id)).score AS live_score FROM cs GROUP BY fen),
en AS (SELECT nm.*, cl.live_score FROM nm LEFT JOIN cl USING (fen)),
fx AS (SELECT *, CASE split_part(fen, ' ', 2) WHEN 'w' THEN 'white' WHEN 'b' THEN 'black' END AS side,
              CASE WHEN fen IS NULL OR fen = '' THEN 'missing_fen'
                   WHEN split_part(fen, ' ', 2) NOT IN ('w', 'b') THEN 'bad_side'
                   WHEN white_rating IS NULL OR black_rating IS NULL THEN 'missing_rating' END AS reject
       FROM en),
"""

MOVE_KEYS_SQL = LIVE_FEATURES_CTE_SQL + """z AS (SELECT 1)
SELECT game_id, seq, turn,
  CASE split_part(fen, ' ', 2) WHEN 'w' THEN 'white' WHEN 'b' THEN 'black' END AS fen_side,
  CASE WHEN ply % 2 = 1 THEN 'w' ELSE 'b' END AS ply_side,
  CASE WHEN game_id <> '' THEN game_id || ':' || CAST(turn AS VARCHAR) || ':' || CASE WHEN ply % 2 = 1 THEN 'w' ELSE 'b' END END AS key
FROM nm"""
ENRICH_LIVE_EVALS_SQL = LIVE_FEATURES_CTE_SQL + """z AS (SELECT 1)
SELECT game_id, seq, live_score FROM en"""
LIVE_FEATURES_SQL = LIVE_FEATURES_CTE_SQL + """z AS (SELECT 1)
SELECT game_id, seq, ply, turn, side AS side_to_move,
  greatest(coalesce(CASE WHEN side = 'white' THEN wc ELSE bc END, 0.0), 0.0) AS time_left_seconds,
  CAST(least(greatest(coalesce(live_score, 0.0), -1000.0), 1000.0) AS DOUBLE) AS eval_cp_clipped,
  CAST(white_rating - black_rating AS DOUBLE) AS elo_diff
FROM fx WHERE reject IS NULL"""
LIVE_REJECTS_SQL = LIVE_FEATURES_CTE_SQL + """hd AS (SELECT DISTINCT game_id FROM ev WHERE kind = 'header')
SELECT game_id, seq, 'bad_json' AS reason FROM ev WHERE kind = 'bad'
UNION ALL
SELECT fx.game_id, fx.seq, CASE WHEN hd.game_id IS NULL THEN 'no_header' ELSE fx.reject END
FROM fx LEFT JOIN hd USING (game_id) WHERE hd.game_id IS NULL OR fx.reject IS NOT NULL"""
DEDUPE_PREDICTION_REQUESTS_SQL = LIVE_FEATURES_CTE_SQL + """z AS (SELECT 1)
SELECT game_id, turn, CASE WHEN ply % 2 = 1 THEN 'w' ELSE 'b' END AS side, min(seq) AS seq
FROM nm WHERE game_id <> '' GROUP BY ALL"""
FEATURED_GAME_FEED_SQL = f"""
WITH fg AS ({FEATURED_GAMES_SQL}), ss AS ({LIVE_SESSION_SUMMARY_SQL})
SELECT fg.game_id, count(*) AS snapshots, min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen,
       coalesce(any_value(ss.processed_moves), 0) AS processed_moves
FROM fg LEFT JOIN ss USING (game_id) WHERE fg.game_id IS NOT NULL GROUP BY fg.game_id"""


# Carried-forward game state and flattened headers stated in DuckDB SQL over
# live_lines, for checking the Spark jobs.
_SQL_JSON_NUMBER = r"""CASE WHEN json_type({j}, '$.{k}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract({j}, '$.{k}') AS DOUBLE)
       WHEN json_type({j}, '$.{k}') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string({j}, '$.{k}')) AS DOUBLE) END"""
_SQL_JSON_RATING = r"""CASE WHEN json_type({j}, '$.players.{c}.rating') IN ('BIGINT', 'UBIGINT')
         THEN CAST(json_extract({j}, '$.players.{c}.rating') AS INTEGER)
       WHEN json_type({j}, '$.players.{c}.rating') = 'DOUBLE'
            AND CAST(json_extract({j}, '$.players.{c}.rating') AS DOUBLE) = floor(CAST(json_extract({j}, '$.players.{c}.rating') AS DOUBLE))
         THEN CAST(CAST(json_extract({j}, '$.players.{c}.rating') AS DOUBLE) AS INTEGER)
       WHEN json_type({j}, '$.players.{c}.rating') = 'VARCHAR'
            AND regexp_full_match(json_extract_string({j}, '$.players.{c}.rating'), '[0-9]+')
         THEN CAST(json_extract_string({j}, '$.players.{c}.rating') AS INTEGER) END"""
_SQL_NAME_OR_TEXT = r"""CASE WHEN json_type({j}, '$.{k}') = 'OBJECT' THEN json_extract_string({j}, '$.{k}.name')
       ELSE json_extract_string({j}, '$.{k}') END"""
_SQL_PLAYER_NAME = r"""coalesce(json_extract_string({j}, '$.players.{c}.user.name'), json_extract_string({j}, '$.players.{c}.name'))"""


def _sql_carried(x, first=False):
    f = "first_value" if first else "last_value"
    return f"{f}({x} IGNORE NULLS) OVER (PARTITION BY game_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"


CURRENT_GAME_STATE_SQL = LIVE_EVENTS_CTE_SQL + f""",
st AS (SELECT game_id, seq, json_extract_string(t, '$.fen') AS fen, {_SQL_JSON_NUMBER.format(j='t', k='wc')} AS wc, {_SQL_JSON_NUMBER.format(j='t', k='bc')} AS bc,
              {_SQL_JSON_RATING.format(j='t', c='white')} AS wr, {_SQL_JSON_RATING.format(j='t', c='black')} AS br,
              {_SQL_PLAYER_NAME.format(j='t', c='white')} AS wn, {_SQL_PLAYER_NAME.format(j='t', c='black')} AS bn,
              {_SQL_NAME_OR_TEXT.format(j='t', k='status')} AS status, {_SQL_NAME_OR_TEXT.format(j='t', k='variant')} AS variant,
              coalesce(json_extract_string(t, '$.lm'), json_extract_string(t, '$.lastMove')) AS last_move
       FROM ev WHERE obj)
SELECT game_id, seq, {_sql_carried('fen')} AS fen, {_sql_carried('wc')} AS wc, {_sql_carried('bc')} AS bc,
       {_sql_carried('wr')} AS white_rating, {_sql_carried('br')} AS black_rating,
       {_sql_carried('wn', True)} AS white_name, {_sql_carried('bn', True)} AS black_name,
       {_sql_carried('status')} AS status, {_sql_carried('variant')} AS variant, last_move
FROM st"""

GAME_METADATA_SQL = LIVE_EVENTS_CTE_SQL + f"""
SELECT game_id,
  coalesce({_SQL_PLAYER_NAME.format(j='t', c='white')}, 'White') AS white_name, coalesce({_SQL_PLAYER_NAME.format(j='t', c='black')}, 'Black') AS black_name,
  {_SQL_JSON_RATING.format(j='t', c='white')} AS white_rating, {_SQL_JSON_RATING.format(j='t', c='black')} AS black_rating,
  {_SQL_NAME_OR_TEXT.format(j='t', k='status')} AS status, {_SQL_NAME_OR_TEXT.format(j='t', k='variant')} AS variant,
  json_extract_string(t, '$.speed') AS speed,
  CASE WHEN json_type(t, '$.rated') = 'BOOLEAN' AND CAST(json_extract(t, '$.rated') AS BOOLEAN) THEN 'Rated' ELSE 'Casual' END AS rated_text,
  CASE WHEN json_type(t, '$.turns') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(t, '$.turns') AS INTEGER) END AS turns
FROM ev WHERE seq = 1 AND obj AND list_contains(json_keys(t), 'id')"""


# Positions that differ from the game's previous non-empty position (DuckDB SQL).
CHANGED_POSITIONS_SQL = LIVE_EVENTS_CTE_SQL + """,
own AS (SELECT game_id, seq, json_extract_string(t, '$.fen') AS fen FROM ev WHERE obj),
ne AS (SELECT *, lag(fen) OVER (PARTITION BY game_id ORDER BY seq) AS prev FROM own WHERE fen IS NOT NULL AND fen <> '')
SELECT game_id, seq, fen FROM ne WHERE prev IS NULL OR prev <> fen"""


def fen_side(fen: Column) -> Column:
    """'white' or 'black' from a FEN's second field; null otherwise."""
    field = F.try_element_at(F.split(fen, " "), F.lit(2))
    return F.when(field == "w", "white").when(field == "b", "black")


def turn_of(ply: Column) -> Column:
    return F.floor((ply + 1) / 2).cast("int")


def number_moves(events: DataFrame, run_size: int = scan.RUN_SIZE) -> DataFrame:
    """Moves of each game with ply, turn and the header's ratings.

    The first non-blank line of a game is its header and never a move.
    Every later JSON object having both the ``fen`` and ``lm`` keys is a
    move, numbered 1, 2, ... in ``seq`` order. Other lines neither count
    nor shift the numbering. Keeps ``wc``/``bc`` and ``ingest_ts`` for
    feature building.

    One pass that stays balanced when a game is huge: lines are cut into
    runs of ``run_size`` seq values; one aggregation gives each
    (game, run) its first non-blank line (with ratings) and its count of
    fen+lm lines; a scan over that small run table gives every run the
    game's header and the number of moves before it; the run table joins
    back on (game, run) and a window within each run numbers its moves.
    The input is read twice, not once per step.
    """
    v = F.col("_v")
    lines = events.select(
        "game_id", "seq", "non_blank", "has_fen_lm", "fen", "wc", "bc", "ingest_ts",
        J.text(J.get(v, "$.lm")).alias("lm"),
        F.floor(F.col("seq") / run_size).cast("long").alias("_run"),
    )
    first_line = F.struct(
        F.col("seq").alias("seq"),
        F.col("has_fen_lm").alias("fen_lm"),
        rating_int(J.get(v, "$.players.white.rating")).alias("white_rating"),
        rating_int(J.get(v, "$.players.black.rating")).alias("black_rating"),
    )
    runs = events.withColumn("_run", F.floor(F.col("seq") / run_size).cast("long")).groupBy("game_id", "_run").agg(
        F.min_by(first_line, F.when(F.col("non_blank"), F.col("seq"))).alias("_first"),
        F.count_if(F.col("has_fen_lm")).alias("_fen_lm"),
    )
    whole = Window.partitionBy("game_id").orderBy("_run").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    before = Window.partitionBy("game_id").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    header = F.first(F.when(F.col("_first.seq").isNotNull(), F.col("_first")), ignorenulls=True).over(whole)
    placed = runs.select(
        "game_id", "_run", header.alias("_h"),
        F.coalesce(F.sum("_fen_lm").over(before), F.lit(0)).alias("_fen_lm_before"),
    ).select(
        "game_id", "_run",
        F.col("_h.seq").alias("_header_seq"),
        F.col("_h.white_rating").alias("white_rating"),
        F.col("_h.black_rating").alias("black_rating"),
        # the header line is not a move even when it has fen and lm
        (F.col("_fen_lm_before") - F.when(
            F.col("_h.fen_lm") & (F.floor(F.col("_h.seq") / run_size) < F.col("_run")), 1
        ).otherwise(0)).alias("_offset"),
    )
    is_move = F.col("has_fen_lm") & (F.col("seq") > F.col("_header_seq"))
    in_run = Window.partitionBy("game_id", "_run").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    moves = lines.filter("has_fen_lm").join(placed, ["game_id", "_run"]).filter(is_move)
    ply = F.col("_offset") + F.count(F.lit(1)).over(in_run)
    return moves.select(
        "game_id",
        "seq",
        ply.cast("int").alias("ply"),
        turn_of(ply).alias("turn"),
        "fen",
        "lm",
        "white_rating",
        "black_rating",
        "wc",
        "bc",
        "ingest_ts",
    )


def session_summary(events: DataFrame, moves: DataFrame) -> DataFrame:
    """Per game: moves processed, latest turn and distinct lines seen."""
    seen = events.groupBy("game_id").agg(F.count(F.lit(1)).alias("lines_seen"))
    done = moves.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("processed_moves"), F.max("ply").alias("_last_ply")
    )
    return seen.join(done, "game_id", "left").select(
        "game_id",
        F.coalesce("processed_moves", F.lit(0)).cast("bigint").alias("processed_moves"),
        turn_of(F.col("_last_ply")).alias("latest_turn"),
        F.col("lines_seen").cast("bigint").alias("lines_seen"),
    )


STATE_COLUMNS = [
    "game_id", "seq", "fen", "wc", "bc", "white_rating", "black_rating", "white_name", "black_name",
    "status", "variant", "last_move",
]


def _player_name(v: Column, color: str) -> Column:
    return F.coalesce(
        J.text(J.get(v, f"$.players.{color}.user.name")), J.text(J.get(v, f"$.players.{color}.name"))
    )


def current_state(events: DataFrame) -> DataFrame:
    """State after every non-blank JSON-object line of a game.

    Position, clocks, ratings, status and variant hold their latest
    non-null value so far; player names their first; the last move is the
    line's own and is not carried.
    """
    v = F.col("_v")
    lines = events.filter("is_object").select(
        "game_id",
        "seq",
        F.col("fen").alias("own_fen"),
        "fen",
        "wc",
        "bc",
        rating_int(J.get(v, "$.players.white.rating")).alias("white_rating"),
        rating_int(J.get(v, "$.players.black.rating")).alias("black_rating"),
        _player_name(v, "white").alias("white_name"),
        _player_name(v, "black").alias("black_name"),
        name_or_text(J.get(v, "$.status")).alias("status"),
        name_or_text(J.get(v, "$.variant")).alias("variant"),
        F.col("lm").alias("last_move"),
    )
    return scan.carry_forward(
        lines,
        "game_id",
        "seq",
        last_cols=["fen", "wc", "bc", "white_rating", "black_rating", "status", "variant"],
        first_cols=["white_name", "black_name"],
    )


def changed_positions(state: DataFrame) -> DataFrame:
    """Lines whose own position differs from the previous non-empty one."""
    with_fen = state.filter(F.col("own_fen").isNotNull() & (F.col("own_fen") != ""))
    prev = scan.previous_value(with_fen, "game_id", "seq", "own_fen", "_prev")
    return prev.filter(F.col("_prev").isNull() | (F.col("_prev") != F.col("own_fen"))).select(
        "game_id", "seq", F.col("own_fen").alias("fen")
    )


def move_keys(moves: DataFrame) -> DataFrame:
    """Turn, side from the position, side from the ply, and the lookup key."""
    ply_side = F.when(F.col("ply") % 2 == 1, "w").otherwise("b")
    key = F.when(
        F.col("game_id").isNotNull() & (F.col("game_id") != ""),
        F.concat_ws(":", "game_id", F.col("turn").cast("string"), ply_side),
    )
    return moves.select(
        "game_id", "seq", "turn", fen_side(F.col("fen")).alias("fen_side"), ply_side.alias("ply_side"),
        key.alias("key"),
    )


def dedupe_requests(moves: DataFrame, answered: DataFrame | None = None) -> DataFrame:
    """One lookup per move key (game, turn, ply side), from its first event.

    Keys already in ``answered`` (columns game_id, turn, side) are not
    asked again; a failed lookup is simply absent there and is retried.
    """
    side = F.when(F.col("ply") % 2 == 1, "w").otherwise("b")
    keyed = moves.filter(F.col("game_id") != "").select("game_id", "turn", side.alias("side"), "seq")
    out = keyed.groupBy("game_id", "turn", "side").agg(F.min("seq").alias("seq"))
    if answered is not None:
        out = out.join(answered.select("game_id", "turn", "side"), ["game_id", "turn", "side"], "left_anti")
    return out


def enrich_evals(moves: DataFrame, cloud_scores: DataFrame) -> DataFrame:
    """Each move with the stored cloud score of its position (null on a miss).

    ``cloud_scores`` has one row per fen. A position shared by many games
    (the opening moves) is a skewed join key, so hot positions are joined by
    a bounded broadcast (``lookup_join``).
    """
    return lookup_join(moves, cloud_scores, "fen", "left")


def live_features(enriched: DataFrame, convention: str = "position") -> tuple[DataFrame, DataFrame]:
    """The model's five features per live move, and the rejected moves.

    ``position`` (the live scorer's rule) reads the side from the position
    (the side to move next) and takes that side's clock; a missing clock or
    score is 0, and a mate distance counts as a score. ``mover`` uses the
    side that moved (odd ply White) and its clock instead, matching the
    training features.
    Rejects: missing_fen, bad_side, missing_rating (first failing check).
    """
    side = fen_side(F.col("fen"))
    if convention == "mover":
        side = F.when(F.col("ply") % 2 == 1, "white").otherwise("black")
    clock = F.when(side == "white", F.col("wc")).otherwise(F.col("bc"))
    reason = (
        F.when(F.col("fen").isNull() | (F.col("fen") == ""), "missing_fen")
        .when(fen_side(F.col("fen")).isNull(), "bad_side")
        .when(F.col("white_rating").isNull() | F.col("black_rating").isNull(), "missing_rating")
    )
    staged = enriched.withColumns({"_reason": reason, "_side": side})
    features = staged.filter(F.col("_reason").isNull()).select(
        "game_id",
        "seq",
        "ply",
        "turn",
        F.col("_side").alias("side_to_move"),
        F.greatest(F.coalesce(clock, F.lit(0.0)), F.lit(0.0)).cast("double").alias("time_left_seconds"),
        F.least(F.greatest(F.coalesce(F.col("live_score"), F.lit(0.0)), F.lit(-1000.0)), F.lit(1000.0))
        .cast("double")
        .alias("eval_cp_clipped"),
        (F.col("white_rating") - F.col("black_rating")).cast("double").alias("elo_diff"),
    )
    rejects = staged.filter(F.col("_reason").isNotNull()).select(
        "game_id", "seq", F.col("_reason").alias("reason")
    )
    return features, rejects


def live_rejects(events: DataFrame, moves: DataFrame, feature_rejects: DataFrame) -> DataFrame:
    """All quarantined lines and moves with one reason each.

    bad_json for non-blank lines that are not JSON objects; no_header for a
    move of a game without a seq-1 header object; otherwise the feature
    check's reason.
    """
    headers = events.filter((F.col("seq") == 1) & F.col("is_object")).select("game_id").distinct()
    # the featured game holds many moves: join its key by bounded broadcast
    flagged = lookup_join(moves.select("game_id", "seq"), headers.withColumn("_hdr", F.lit(True)), "game_id", "left")
    no_header = flagged.filter(F.col("_hdr").isNull()).select(
        "game_id", "seq", F.lit("no_header").alias("reason")
    )
    feature_only = feature_rejects.join(no_header.select("game_id", "seq"), ["game_id", "seq"], "left_anti")
    bad = events.filter(F.col("kind") == "bad").select("game_id", "seq", F.lit("bad_json").alias("reason"))
    return bad.unionByName(no_header).unionByName(feature_only)


def game_metadata(events: DataFrame) -> DataFrame:
    """Header fields of each game whose seq-1 line is an object with ``id``."""
    v = F.col("_v")
    headers = events.filter((F.col("seq") == 1) & F.col("is_object") & J.present(J.get(v, "$.id")))
    rated = J.get(v, "$.rated")
    return headers.select(
        "game_id",
        F.coalesce(_player_name(v, "white"), F.lit("White")).alias("white_name"),
        F.coalesce(_player_name(v, "black"), F.lit("Black")).alias("black_name"),
        rating_int(J.get(v, "$.players.white.rating")).alias("white_rating"),
        rating_int(J.get(v, "$.players.black.rating")).alias("black_rating"),
        name_or_text(J.get(v, "$.status")).alias("status"),
        name_or_text(J.get(v, "$.variant")).alias("variant"),
        F.when(J.kind(J.get(v, "$.speed")) != "VOID", J.text(J.get(v, "$.speed"))).alias("speed"),
        F.when((J.kind(rated) == "BOOLEAN") & (J.text(rated) == "true"), "Rated")
        .otherwise("Casual")
        .alias("rated_text"),
        rating_int(J.get(v, "$.turns")).alias("turns"),
    )


def featured_game_feed(featured: DataFrame, summary: DataFrame) -> DataFrame:
    """Each featured game: snapshots showing it, first/last seen, moves."""
    shown = (
        featured.filter(F.col("game_id").isNotNull())
        .groupBy("game_id")
        .agg(
            F.count(F.lit(1)).alias("snapshots"),
            F.min("snapshot_ts").alias("first_seen"),
            F.max("snapshot_ts").alias("last_seen"),
        )
    )
    return shown.join(summary.select("game_id", "processed_moves"), "game_id", "left").select(
        "game_id",
        "snapshots",
        "first_seen",
        "last_seen",
        F.coalesce("processed_moves", F.lit(0)).cast("bigint").alias("processed_moves"),
    )
