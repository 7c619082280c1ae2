"""Choosing training games: filters, class-capped quota sample, labels.

The quota sample is defined by a walk over games in source order, but the
set it keeps can be stated without one: per-class caps keep the first
``cap`` games of that class, and the walk stops at the later of the
``target``-th survivor and the ``min_black``-th Black win. Each of those is a
bounded top-k query (per-partition top-k, then a merge), so no global window
and no single-partition sort is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from knightwatch import LABELS
from knightwatch.sources.archives import ARCHIVE_MANIFEST_SQL, GAME_HEADERS_CLEAN_SQL, GAME_IDENTITY_SQL


# The training filters and the class-capped walk stated in DuckDB SQL over
# pgn_archive for the default run (2026-12-21), for checking the Spark jobs.
_GAME_HEADERS_SQL = f"""
WITH hc AS ({GAME_HEADERS_CLEAN_SQL}), gi AS ({GAME_IDENTITY_SQL}), mf AS ({ARCHIVE_MANIFEST_SQL})
"""

_ELIGIBLE_SQL = """SELECT p.record_id, p.archive_file, p.record_seq, gi.game_id, gi.label
FROM pgn_archive p JOIN hc USING (record_id) JOIN gi USING (record_id)
WHERE (coalesce(hc.white_elo >= 2500, false) OR coalesce(hc.black_elo >= 2500, false))
  AND hc.game_date BETWEEN DATE '2026-12-21' - INTERVAL 730 DAY AND DATE '2026-12-21'
  AND hc.base_seconds >= 900 AND gi.label <> 'unknown'"""

ELIGIBLE_GAMES_SQL = _GAME_HEADERS_SQL + _ELIGIBLE_SQL

QUOTA_SAMPLE_SQL = _GAME_HEADERS_SQL + f""",
el AS ({_ELIGIBLE_SQL}),
q AS (SELECT el.*, mf.file_rank FROM el JOIN mf ON el.archive_file = mf.file_name),
r AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY file_rank, record_seq) AS cls_n FROM q),
s AS (SELECT * FROM r WHERE NOT ((label = 'white_win' AND cls_n > 900) OR (label = 'draw' AND cls_n > 900))),
c AS (SELECT *, row_number() OVER (ORDER BY file_rank, record_seq) AS k,
             sum(CASE WHEN label = 'black_win' THEN 1 ELSE 0 END)
               OVER (ORDER BY file_rank, record_seq ROWS UNBOUNDED PRECEDING) AS nb
      FROM s),
stop AS (SELECT min(k) AS sk FROM c WHERE k >= 2000 AND nb >= 200)
SELECT record_id, game_id, label, CAST(k AS INTEGER) AS sample_order FROM c, stop WHERE stop.sk IS NULL OR k <= stop.sk"""


def eligible_games(
    games: DataFrame,
    run_date: str | dt.date = "2026-12-21",
    min_elo: int = 2500,
    min_base: int = 900,
    max_age_days: int = 730,
) -> DataFrame:
    """Games that pass the training filters for a run date.

    Either rating is at least ``min_elo``; the date lies in
    ``[run_date - max_age_days, run_date]``; the base time is at least
    ``min_base`` seconds; the result is known. Unreadable values reject.
    """
    run = F.lit(str(run_date)).cast("date")
    strong = (F.col("white_elo") >= min_elo) | (F.col("black_elo") >= min_elo)
    recent = F.col("game_date").between(F.date_sub(run, max_age_days), run)
    slow = F.col("base_seconds") >= min_base
    known = F.col("label") != "unknown"
    return games.filter(F.coalesce(strong, F.lit(False)) & recent & slow & known)


def _kth_key(df: DataFrame, order: list[str], k: int) -> tuple | None:
    """Source-order key of the k-th row of ``df``, or None if it has fewer.

    ``orderBy().limit(k)`` plans as a top-k: each partition keeps its k
    smallest rows before one small merge, so the work is bounded by k per
    partition and only one key reaches the driver.
    """
    top = df.select(*order).orderBy(*order).limit(k)
    row = top.agg(F.count(F.lit(1)).alias("n"), F.max(F.struct(*order)).alias("key")).first()
    return tuple(row["key"]) if row is not None and row["n"] >= k else None


def _at_or_before(order: list[str], key: tuple) -> "F.Column":
    """Lexicographic ``order <= key`` as scalar comparisons (typed like the
    columns, and usable by the Parquet filter on the first column)."""
    cond = None
    for c, v in reversed(list(zip(order, key))):
        col, val = F.col(c), F.lit(v)
        cond = col <= val if cond is None else (col < val) | ((col == val) & cond)
    return cond


def quota_sample(
    eligible: DataFrame,
    target: int | None = 2000,
    min_black: int | None = 200,
    max_white: int | None = 900,
    max_draw: int | None = 900,
    order: tuple[str, ...] = ("file_rank", "record_seq"),
) -> DataFrame:
    """Games kept by the class-capped walk in source order.

    Returns the eligible rows that are kept, with ``sample_order`` (1-based).
    ``None`` for a cap or for ``min_black`` means no bound; a ``None`` target
    never stops the walk, so all survivors are kept.
    """
    cols = list(order)
    survivors = eligible
    for label, cap in (("white_win", max_white), ("draw", max_draw)):
        if cap is None:
            continue
        is_label = F.col("label") == label
        bound = _kth_key(eligible.filter(is_label), cols, cap) if cap > 0 else ()
        if bound is None:
            continue  # fewer than `cap` games of this class: all stay
        keep_label = _at_or_before(cols, bound) if bound else F.lit(False)
        survivors = survivors.filter(~is_label | keep_label)

    if target is None:
        return with_sample_order(survivors, order)
    stops = []
    for cond, k in ((F.lit(True), target), (F.col("label") == "black_win", min_black)):
        if k is None or k <= 0:
            continue  # this condition already holds before the first game
        key = _kth_key(survivors.filter(cond), cols, k)
        if key is None:
            return with_sample_order(survivors, order)  # never reached: keep all
        stops.append(key)
    if not stops:
        return with_sample_order(survivors.limit(0), order)
    return with_sample_order(survivors.filter(_at_or_before(cols, max(stops))), order)


def with_sample_order(kept: DataFrame, order: tuple[str, ...]) -> DataFrame:
    """1-based position in source order without a single-partition window.

    Rows are numbered within each file, and each file's offset comes from
    running totals over the per-file counts (one row per file).
    """
    first, rest = order[0], list(order[1:])
    per_file = kept.groupBy(first).agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_file.select(
        first,
        (F.sum("_n").over(Window.orderBy(first).rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, ["_off"])
    local = F.row_number().over(Window.partitionBy(first).orderBy(*rest))
    return (
        kept.withColumn("_local", local)
        .join(F.broadcast(offsets), first)
        .withColumn("sample_order", (F.col("_off") + F.col("_local")).cast("int"))
        .drop("_local", "_off")
    )


def game_labels(plies: DataFrame) -> DataFrame:
    """Each game's label from its earliest ply in source order, and ply count.

    Games without moves have no plies and so no row. Uses a hash aggregate
    (``min_by`` on the source order) with partial aggregation per partition.
    """
    order = F.struct("file_rank", "record_seq", "ply")
    return (
        plies.filter(F.col("game_id").isNotNull())
        .groupBy("game_id")
        .agg(F.min_by("label", order).alias("label"), F.count(F.lit(1)).alias("plies"))
    )


def outcome_distribution(labels: DataFrame) -> DataFrame:
    """Games per outcome in label order, zero-filled, with 4-decimal shares."""
    spark = labels.sparkSession
    order = spark.createDataFrame([(i, lab) for i, lab in enumerate(LABELS)], "pos int, label string")
    counts = labels.groupBy("label").agg(F.count(F.lit(1)).alias("games"))
    joined = F.broadcast(order).join(counts, "label", "left").withColumn(
        "games", F.coalesce("games", F.lit(0)).cast("bigint")
    )
    total = F.sum("games").over(Window.partitionBy(F.lit(1)))
    return (
        joined.withColumn(
            "share",
            F.coalesce(F.bround(F.try_divide(F.col("games").cast("double"), total), 4), F.lit(0.0)),
        )
        .orderBy("pos")
        .select("label", "games", "share")
    )
