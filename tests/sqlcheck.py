"""Compare a Spark job's rows with a DuckDB statement over the same Parquet tables."""

import datetime as dt
import math

import duckdb

TABLES = ["pgn_archive", "live_lines", "engine_responses", "cloud_responses", "channel_snapshots",
          "prediction_requests"]


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(spark_df, data_dir: str, sql: str) -> None:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    want = sorted((tuple(_norm(x) for x in r) for r in cur.fetchall()), key=_key)
    got = sorted((tuple(_norm(r[c]) for c in cols) for r in spark_df.select(*cols).collect()), key=_key)
    assert len(got) == len(want)
    assert got == want
