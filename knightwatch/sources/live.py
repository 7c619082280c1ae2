"""Live move feeds: raw NDJSON lines -> typed events, and TV channel listings.

A feed row is ``(game_id, seq, line, ingest_ts)`` where ``seq`` is the
line's position in the game's full feed; a line delivered twice is the same
``(game_id, seq)``. Each line is parsed once as VARIANT; fields are read by
path so absent keys, nulls, numbers and numeric text stay distinguishable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knightwatch.functions import jsonv as J

EVENT_COLUMNS = ["game_id", "seq", "kind", "fen", "lm", "wc", "bc"]


# Typed events of the live feed stated in DuckDB SQL over live_lines, for
# checking the Spark job: one row per distinct (game_id, seq), trimmed line,
# JSON probed only on objects.
LIVE_EVENTS_CTE_SQL = r"""
WITH d AS (SELECT DISTINCT game_id, seq, trim(line, ' ' || chr(9) || chr(10) || chr(13)) AS raw FROM live_lines),
v AS (SELECT game_id, seq, raw, CASE WHEN raw <> '' AND json_valid(raw) THEN raw END AS j FROM d),
e AS (SELECT game_id, seq, raw, coalesce(json_type(j) = 'OBJECT', false) AS obj,
             CASE WHEN json_type(j) = 'OBJECT' THEN j END AS t FROM v),
ev AS (SELECT *, CASE WHEN raw = '' THEN 'blank' WHEN NOT obj THEN 'bad' WHEN seq = 1 THEN 'header'
                      WHEN list_contains(json_keys(t), 'fen') AND list_contains(json_keys(t), 'lm') THEN 'move'
                      ELSE 'other' END AS kind
       FROM e)
"""

_SQL_NUMBER = r"""CASE WHEN json_type(t, '$.{k}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(t, '$.{k}') AS DOUBLE)
       WHEN json_type(t, '$.{k}') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(t, '$.{k}')) AS DOUBLE) END"""

LIVE_EVENTS_SQL = LIVE_EVENTS_CTE_SQL + f"""
SELECT game_id, seq, kind, json_extract_string(t, '$.fen') AS fen,
       coalesce(json_extract_string(t, '$.lm'), json_extract_string(t, '$.lastMove')) AS lm,
       {_SQL_NUMBER.format(k="wc")} AS wc,
       {_SQL_NUMBER.format(k="bc")} AS bc
FROM ev"""

# The classical channel's game in each snapshot, with reasons (DuckDB SQL).
FEATURED_GAMES_SQL = r"""
WITH p AS (SELECT snapshot_id, snapshot_ts,
                  CASE WHEN json_valid(payload) AND json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT'
                       THEN payload END AS j
           FROM channel_snapshots),
c AS (SELECT snapshot_id, snapshot_ts, j IS NOT NULL AS is_obj,
             coalesce(json_type(j, '$.classical') = 'OBJECT', false) AS ch_obj,
             CASE WHEN json_type(j, '$.classical') = 'OBJECT' THEN json_extract_string(j, '$.classical.gameId') END AS gid
      FROM p)
SELECT snapshot_id, snapshot_ts,
       CASE WHEN is_obj AND ch_obj AND gid <> '' THEN gid END AS game_id,
       CASE WHEN NOT is_obj THEN 'not_object' WHEN NOT ch_obj THEN 'no_channel'
            WHEN gid IS NULL OR gid = '' THEN 'no_game_id' END AS reject_reason
FROM c"""


def strip_ws(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def rating_int(v: Column) -> Column:
    """A rating from a JSON number or a digit string; else null."""
    s = F.trim(J.text(v))
    return (
        F.when(J.is_number(v), J.json_number(v).try_cast("long").try_cast("int"))
        .when((J.kind(v) == "STRING") & s.rlike(r"^[0-9]+\z"), s.try_cast("int"))
    )


def name_or_text(v: Column) -> Column:
    """``.name`` of an object value, else the plain value as text."""
    return F.when(J.is_object(v), J.text(J.get(v, "$.name"))).otherwise(
        F.when(J.kind(v) != "VOID", J.text(v))
    )


def parse_events(lines: DataFrame) -> DataFrame:
    """Typed events, one per distinct ``(game_id, seq)``.

    ``kind`` is blank, bad (not a JSON object), header (seq 1), move (has
    both the ``fen`` and ``lm`` keys) or other. ``_v`` keeps the parsed line
    for later projections (headers, metadata) and is dropped by callers
    before output. ``has_fen_lm`` marks objects with both move keys.
    """
    d = lines.dropDuplicates(["game_id", "seq"])
    text = strip_ws(F.col("line"))
    staged = d.select("game_id", "seq", "ingest_ts", text.alias("_text"), J.parse(text).alias("_v"))
    v = F.col("_v")
    obj = J.is_object(v)
    has_fen_lm = obj & J.present(J.get(v, "$.fen")) & J.present(J.get(v, "$.lm"))
    kind = (
        F.when(F.col("_text") == "", "blank")
        .when(~obj, "bad")
        .when(F.col("seq") == 1, "header")
        .when(has_fen_lm, "move")
        .otherwise("other")
    )
    lm = F.coalesce(J.text(J.get(v, "$.lm")), J.text(J.get(v, "$.lastMove")))
    return staged.select(
        "game_id",
        "seq",
        "ingest_ts",
        kind.alias("kind"),
        F.when(obj, J.text(J.get(v, "$.fen"))).alias("fen"),
        F.when(obj, lm).alias("lm"),
        F.when(obj, J.number(J.get(v, "$.wc"))).alias("wc"),
        F.when(obj, J.number(J.get(v, "$.bc"))).alias("bc"),
        (F.col("_text") != "").alias("non_blank"),
        obj.alias("is_object"),
        F.coalesce(has_fen_lm, F.lit(False)).alias("has_fen_lm"),
        "_v",
    )


def featured_games(snapshots: DataFrame, channel: str = "classical") -> DataFrame:
    """The game id on a channel in each listing snapshot, with failures.

    ``reject_reason``: not_object (payload is not a JSON object), no_channel
    (channel missing or not an object) or no_game_id (missing, null or
    empty ``gameId``); ``game_id`` is null when rejected.
    """
    v = J.parse(F.col("payload"))
    staged = snapshots.select("snapshot_id", "snapshot_ts", v.alias("_v"))
    v = F.col("_v")
    chan = J.get(v, f"$['{channel}']")
    gid = J.text(J.get(chan, "$.gameId"))
    reason = (
        F.when(~J.is_object(v), "not_object")
        .when(~J.is_object(chan), "no_channel")
        .when(gid.isNull() | (gid == ""), "no_game_id")
    )
    return staged.select(
        "snapshot_id",
        "snapshot_ts",
        F.when(reason.isNull(), gid).alias("game_id"),
        reason.alias("reject_reason"),
    )
