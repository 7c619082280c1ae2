"""Monthly game archives: which months a run reads, and the game table.

An archive table holds one record per game (``record_id, archive_file,
record_seq, pgn``). A run date selects a window of monthly files; the game
table parses each record's tags once, cleans them into typed columns and keeps
the source order ``(file_rank, record_seq)`` as columns, since later steps
(quota sampling, labels, previews) depend on it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knightwatch.functions import pgn

FILE_PREFIX = "broadcast_"
FILE_SUFFIX = ".pgn.zst"

# The default run's manifest (run date 2026-12-21, 8 months, cutoff day 20),
# stated in DuckDB SQL over the archive table for checking the Spark job.
ARCHIVE_MANIFEST_SQL = """
WITH m AS (
  SELECT CAST(k AS INTEGER) AS file_rank,
         strftime(date_trunc('month', DATE '2026-12-21') - INTERVAL (k + 1) MONTH, '%Y-%m') AS archive_month
  FROM range(8) t(k))
SELECT file_rank, archive_month, 'broadcast_' || archive_month || '.pgn.zst' AS file_name,
       count(a.record_id) > 0 AS present, count(a.record_id) AS records
FROM m LEFT JOIN pgn_archive a ON a.archive_file = 'broadcast_' || m.archive_month || '.pgn.zst'
GROUP BY ALL ORDER BY file_rank
"""

# The tag rules of the game table stated in DuckDB SQL, for checking the Spark
# job: tags are the leading `[Name "value"]` lines, a repeated tag keeps its
# last value.
GAME_TAGS_SQL = r"""
WITH ln AS (
  SELECT record_id, archive_file, record_seq, x.line, x.i
  FROM (SELECT *, string_split(ltrim(pgn, ' ' || chr(9) || chr(10) || chr(13) || chr(65279)), chr(10)) AS all_lines FROM pgn_archive) a,
       LATERAL (SELECT unnest(all_lines) AS line, generate_subscripts(all_lines, 1) AS i) x),
stop AS (SELECT record_id, min(i) FILTER (WHERE NOT starts_with(ltrim(line), '[')) AS s FROM ln GROUP BY record_id),
tg AS (SELECT ln.record_id, ln.i,
              regexp_extract(line, '^\s*\[([A-Za-z0-9_]+)\s+"(.*)"\s*\]\s*$', 1) AS name,
              regexp_extract(line, '^\s*\[([A-Za-z0-9_]+)\s+"(.*)"\s*\]\s*$', 2) AS value
       FROM ln JOIN stop USING (record_id) WHERE stop.s IS NULL OR ln.i < stop.s),
lt AS (SELECT record_id, name, arg_max(value, i) AS value FROM tg WHERE name <> '' GROUP BY record_id, name),
h AS (SELECT p.record_id, p.archive_file, p.record_seq,
             max(value) FILTER (WHERE name = 'WhiteElo') AS we, max(value) FILTER (WHERE name = 'BlackElo') AS be,
             max(value) FILTER (WHERE name = 'Date') AS dt, max(value) FILTER (WHERE name = 'TimeControl') AS tc,
             max(value) FILTER (WHERE name = 'Site') AS site, max(value) FILTER (WHERE name = 'Result') AS res
      FROM pgn_archive p LEFT JOIN lt USING (record_id) GROUP BY ALL)
"""

# Typed ratings, date and base time of every record (DuckDB SQL).
GAME_HEADERS_CLEAN_SQL = GAME_TAGS_SQL + r"""
SELECT record_id,
  CASE WHEN regexp_full_match(we, '[0-9]+') THEN TRY_CAST(we AS INTEGER) END AS white_elo,
  CASE WHEN regexp_full_match(be, '[0-9]+') THEN TRY_CAST(be AS INTEGER) END AS black_elo,
  CASE WHEN regexp_full_match(dt, '[0-9]{4}\.[0-9]{1,2}\.[0-9]{1,2}') THEN
    TRY_CAST(printf('%s-%02d-%02d', split_part(dt, '.', 1), CAST(split_part(dt, '.', 2) AS INT),
                    CAST(split_part(dt, '.', 3) AS INT)) AS DATE) END AS game_date,
  CASE WHEN regexp_full_match(split_part(tc, '+', 1), '[0-9]+') THEN TRY_CAST(split_part(tc, '+', 1) AS INTEGER) END
    AS base_seconds
FROM h"""

# Outcome label, site id and unique game id of every record (DuckDB SQL).
GAME_IDENTITY_SQL = GAME_TAGS_SQL + r""",
s AS (SELECT *, CASE res WHEN '1-0' THEN 'white_win' WHEN '0-1' THEN 'black_win' WHEN '1/2-1/2' THEN 'draw'
                         ELSE 'unknown' END AS label,
             CASE WHEN site IS NOT NULL AND site <> '' THEN
               NULLIF(regexp_extract(regexp_replace(site, '/+$', ''), '([^/]*)$', 1), '') END AS site_id
      FROM h),
c AS (SELECT site_id, count(*) AS n FROM s WHERE site_id IS NOT NULL GROUP BY 1)
SELECT record_id, label, site_id,
  CASE WHEN regexp_matches(site, '^https?://') AND c.n = 1 THEN s.site_id
       ELSE coalesce(s.site_id, 'nosite') || ':' || archive_file || ':' || CAST(record_seq AS VARCHAR) END AS game_id
FROM s LEFT JOIN c USING (site_id)"""

GAME_COLUMNS = [
    "record_id", "archive_month", "record_seq", "game_id", "site", "game_date", "white", "black",
    "white_elo", "black_elo", "result", "label", "time_control", "base_seconds", "eco", "opening",
    "movetext",
]


def _as_date(run_date: str | dt.date) -> dt.date:
    return run_date if isinstance(run_date, dt.date) else dt.date.fromisoformat(str(run_date))


def manifest_months(run_date: str | dt.date, months: int = 8, cutoff_day: int = 20) -> list[str]:
    """The YYYY-MM months a run date selects, newest first.

    On or after ``cutoff_day`` the newest month is the previous calendar
    month; before it, the month before that.
    """
    d = _as_date(run_date)
    back = 1 if d.day >= cutoff_day else 2
    out = []
    for k in range(months):
        idx = d.year * 12 + (d.month - 1) - back - k
        out.append(f"{idx // 12:04d}-{idx % 12 + 1:02d}")
    return out


def archive_manifest(
    spark: SparkSession,
    archives: DataFrame,
    run_date: str | dt.date = "2026-12-21",
    months: int = 8,
    cutoff_day: int = 20,
) -> DataFrame:
    """One row per selected month: rank, month, file name, presence, records.

    The month list is computed with date arithmetic in Spark from the run date;
    only the archive_file column of the archive table is scanned, filtered to
    the selected names.
    """
    d = _as_date(run_date)
    back = 1 if d.day >= cutoff_day else 2
    wanted = (
        spark.range(months)
        .select(F.col("id").cast("int").alias("file_rank"))
        .withColumn(
            "archive_month",
            F.date_format(
                F.add_months(F.trunc(F.lit(d.isoformat()).cast("date"), "MM"), -(F.col("file_rank") + back)),
                "yyyy-MM",
            ),
        )
        .withColumn("file_name", F.concat(F.lit(FILE_PREFIX), "archive_month", F.lit(FILE_SUFFIX)))
    )
    names = [f"{FILE_PREFIX}{m}{FILE_SUFFIX}" for m in manifest_months(d, months, cutoff_day)]
    counts = (
        archives.select("archive_file")
        .filter(F.col("archive_file").isin(names))
        .groupBy("archive_file")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    # The manifest has `months` rows, so broadcasting it is bounded by a parameter.
    return (
        F.broadcast(wanted)
        .join(counts, F.col("file_name") == F.col("archive_file"), "left")
        .select(
            "file_rank",
            "archive_month",
            "file_name",
            F.col("records").isNotNull().alias("present"),
            F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        )
    )


def parse_games(records: DataFrame) -> DataFrame:
    """Archive records -> games with raw tags, cleaned values, movetext and game id."""
    return with_game_id(parse_records(records))


def parse_records(records: DataFrame) -> DataFrame:
    """Archive records -> games without their id. Keeps every record, repeated texts included."""
    entries = pgn.tag_entries(pgn.tag_block(F.col("pgn")))
    parsed = records.select(
        "*",
        entries.alias("_tags"),
        pgn.movetext(F.col("pgn")).alias("movetext"),
    ).drop("pgn")
    t = F.col("_tags")
    parsed = parsed.select(
        *[c for c in parsed.columns if c != "_tags"],
        pgn.tag(t, "Site").alias("site"),
        pgn.tag(t, "Date").alias("date_tag"),
        pgn.tag(t, "White").alias("white"),
        pgn.tag(t, "Black").alias("black"),
        pgn.tag(t, "WhiteElo").alias("white_elo_tag"),
        pgn.tag(t, "BlackElo").alias("black_elo_tag"),
        pgn.tag(t, "Result").alias("result"),
        pgn.tag(t, "TimeControl").alias("time_control"),
        pgn.tag(t, "ECO").alias("eco"),
        pgn.tag(t, "Opening").alias("opening"),
        pgn.tag(t, "Variant").alias("variant"),
        pgn.tag(t, "FEN").alias("fen_tag"),
    )
    return parsed.withColumns(
        {
            "archive_month": pgn.archive_month(F.col("archive_file")),
            "white_elo": pgn.digits_int(F.col("white_elo_tag")),
            "black_elo": pgn.digits_int(F.col("black_elo_tag")),
            "game_date": pgn.game_date(F.col("date_tag")),
            "base_seconds": pgn.base_seconds(F.col("time_control")),
            "label": pgn.result_label(F.col("result")),
            "site_id": pgn.site_id(F.col("site")),
        }
    )


def with_game_id(games: DataFrame) -> DataFrame:
    """Add ``game_id``: the Site's last path segment, or a name made from the record.

    The segment counts only where Site is a URL whose id occurs in exactly one
    record; every other record gets ``<site_id or nosite>:<file>:<seq>``, so a
    venue shared by many games never merges them.

    A site id is unique if one record of all has it, whether its site is a URL
    or not; only URL sites can then use it. Non-URL rows get a join key that is
    unique per record and can never match, so a venue held by a large share of
    games spreads over all partitions instead of landing in one.
    """
    url_key = F.when(pgn.is_url(F.col("site")), F.col("site_id"))
    unique_sites = (
        games.select(F.col("site_id").alias("_k"))
        .filter(F.col("_k").isNotNull())
        .groupBy("_k")
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") == 1)
        .select("_k", F.lit(True).alias("_unique"))
    )
    keyed = games.withColumn(
        "_k",
        F.coalesce(url_key, F.concat(F.lit("\u0000"), F.col("record_id").cast("string"))),
    )
    fallback = F.concat_ws(
        ":", F.coalesce(F.col("site_id"), F.lit("nosite")), F.col("archive_file"), F.col("record_seq").cast("string")
    )
    return (
        keyed.join(unique_sites, "_k", "left")
        .withColumn("game_id", F.when(F.col("_unique"), F.col("site_id")).otherwise(fallback))
        .drop("_k", "_unique")
    )


def game_table(games: DataFrame) -> DataFrame:
    """The published game table columns (plus source-order columns if present)."""
    extra = [c for c in ("archive_file", "file_rank", "variant", "fen_tag", "site_id") if c in games.columns]
    return games.select(*GAME_COLUMNS, *extra)


def header_clean(games: DataFrame) -> DataFrame:
    return games.select("record_id", "white_elo", "black_elo", "game_date", "base_seconds")


def identity(games: DataFrame) -> DataFrame:
    return games.select("record_id", "label", "site_id", "game_id")
