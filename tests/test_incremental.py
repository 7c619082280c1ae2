"""Monthly ingests that go on from what earlier applications stored, on small made-up archives."""

from applications import run_application
from knightwatch.operators.plies import PLY_COLUMNS, explode_plies
from knightwatch.plans.incremental import ingest_months, stored_games, stored_plies
from knightwatch.sources.archives import GAME_COLUMNS, parse_games

SCHEMA = "record_id long, archive_file string, record_seq long, pgn string"
RUN = """
from knightwatch.plans.incremental import ingest_months
result = sorted(map(list, ingest_months(spark, spark.read.parquet({data!r}), {root!r}, {date!r}).collect()))
"""


def game(i, month, site):
    return i, f"broadcast_{month}.pgn.zst", i, f'[Site "{site}"]\n[Result "1-0"]\n\n1. e4 {{[%eval 0.{i}]}} e5 1-0'


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_runs_load_each_month_once_and_equal_a_full_ingest(spark, tmp_path):
    """The second run's new month repeats a site of a stored game, which so loses its short id."""
    root, data = str(tmp_path / "tables"), str(tmp_path / "archive")
    first = [game(1, "2026-09", "https://x.org/one"), game(2, "2026-09", "https://x.org/two"), game(3, "2026-03", "Hall")]
    more = [game(4, "2026-10", "https://x.org/one/"), game(5, "2026-10", "Hall")]
    late = [game(6, "2026-08", "https://x.org/six")]  # a month that was missing before

    def expected(stored):
        games = parse_games(spark.createDataFrame(stored, SCHEMA))
        keep = ["record_id", "game_id", "label", "white_elo", "black_elo"]
        return rows(games.select(*GAME_COLUMNS)), rows(explode_plies(games.select(*keep, "movetext"), keep).select(*PLY_COLUMNS))

    spark.createDataFrame(first, SCHEMA).write.parquet(data)
    report = {r.archive_month: tuple(r)[2:] for r in ingest_months(spark, spark.read.parquet(data), root, "2026-10-21").collect()}
    assert len(report) == 8 and report["2026-09"] == ("loaded", 2, 4, 0) and report["2026-08"] == ("missing", 0, 0, 0)
    assert (rows(stored_games(spark, root)), rows(stored_plies(spark, root))) == expected(first)

    spark.createDataFrame(more + late, SCHEMA).write.mode("append").parquet(data)
    report = run_application(RUN.format(data=data, root=root, date="2026-11-21"))
    named = {r[1]: tuple(r[2:]) for r in report}
    assert named["2026-10"] == ("loaded", 2, 4, 0) and named["2026-09"] == ("kept", 2, 4, 1) and named["2026-08"] == ("loaded", 1, 2, 0)
    whole = expected(first + more + late)
    assert (rows(stored_games(spark, root)), rows(stored_plies(spark, root))) == whole
    again = ingest_months(spark, spark.read.parquet(data), root, "2026-11-21").collect()
    assert {r.action for r in again} == {"kept", "missing"} and sum(r.changed_ids for r in again) == 0
    assert (rows(stored_games(spark, root)), rows(stored_plies(spark, root))) == whole
