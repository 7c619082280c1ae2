"""Reading raw archive files: games split out, in file order, across splits and codecs."""

import gzip

import pytest
import zstandard
from pyspark.sql import functions as F

from knightwatch.sources import archives as A
from knightwatch.sources.archive_files import read_archive_files


def game(i, result="1-0"):
    """A made-up game record."""
    return (f'[Event "Test {i}"]\n[Site "https://example.org/g{i:04d}"]\n[Result "{result}"]\n\n'
            f"1. e4 {{ [%eval 0.{i % 10}] }} e5 2. Nf3 {result}\n")


def test_games_come_out_in_file_order_across_splits_and_codecs(spark, tmp_path):
    plain = "\n".join(game(i) for i in range(1, 41))
    (tmp_path / "a.pgn").write_text("\n" + plain)
    with gzip.open(tmp_path / "b.pgn.gz", "wt") as f:
        f.write("\n".join(game(i, "0-1") for i in range(101, 111)))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")  # many splits of the plain file
    try:
        recs = read_archive_files(spark, str(tmp_path), ["a.pgn", "missing.pgn", "b.pgn.gz"])
        rows = recs.orderBy("archive_file", "record_seq").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    a = [r for r in rows if r.archive_file == "a.pgn"]
    b = [r for r in rows if r.archive_file == "b.pgn.gz"]
    assert [r.record_seq for r in a] == list(range(1, 41)) and [r.record_seq for r in b] == list(range(1, 11))
    assert all(r.pgn.startswith(f'[Event "Test {r.record_seq}"]') for r in a)
    assert all(r.pgn.startswith(f'[Event "Test {100 + r.record_seq}"]') for r in b)
    assert len({r.record_id for r in rows}) == 50
    games = A.parse_games(recs.withColumn("file_rank", F.lit(0)))
    ids = {r.game_id for r in games.select("game_id").collect()}
    assert "g0007" in ids and "g0105" in ids and len(ids) == 50


def read_in_parts(spark, folder, names, part_bytes):
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(part_bytes))
    try:
        rows = read_archive_files(spark, str(folder), names).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    return {(r.archive_file, r.record_seq): r.pgn for r in rows}


@pytest.mark.parametrize("part_bytes", [60, 333, 10**8])
def test_odd_starts_and_long_games_survive_any_split(spark, tmp_path, part_bytes):
    """Made-up text: marks before a tag, the tag's text inside a comment, windows line ends, a game longer than a part."""
    games = ['[Event "a"]\r\n[Site "x"]\r\n\r\n1. e4 {not [Event "z"]} 1-0', '[Event "b"]\n\n' + "\n".join(f"{i}. Nf3 Nf6" for i in range(90)) + " *",
             '[Event "c"]', '[Event "c"]', '[Event "é"]\n\n\n1. d4 ; [Event no line start\n*']
    (tmp_path / "a.pgn").write_bytes(("a preamble\n\n" + "\n \n\ufeff \t".join(games) + "\n\n").encode())
    (tmp_path / "b.pgn").write_bytes(b"no game here\n" * 30)
    (tmp_path / "c.pgn").write_bytes(b'\xef\xbb\xbf[Event "\xff"]\n\n1. e4')
    got = read_in_parts(spark, tmp_path, ["a.pgn", "b.pgn", "c.pgn"], part_bytes)
    assert got == {("a.pgn", i): g for i, g in enumerate(games, 1)} | {("c.pgn", 1): '[Event "\ufffd"]\n\n1. e4'}


def test_a_cut_file_keeps_the_games_before_the_break(spark, tmp_path):
    text = "\n".join(game(i) for i in range(1, 20001)).encode()
    packed = zstandard.ZstdCompressor().compress(text)
    (tmp_path / "cut.pgn.zst").write_bytes(packed[: len(packed) // 2])
    (tmp_path / "whole.pgn.zst").write_bytes(zstandard.ZstdCompressor().compress(game(1).encode()))
    got = read_in_parts(spark, tmp_path, ["cut.pgn.zst", "whole.pgn.zst"], 10**8)
    n = len(got) - 1
    assert 0 < n < 20000 and got["whole.pgn.zst", 1] == game(1).strip()
    assert all(got["cut.pgn.zst", i] == game(i).strip() for i in range(1, n))


def test_no_present_file_gives_an_empty_table(spark, tmp_path):
    assert read_archive_files(spark, str(tmp_path), ["none.pgn"]).count() == 0


def test_games_from_the_run_files(spark, tmp_path):
    from knightwatch.plans import archive_jobs

    (tmp_path / "broadcast_2026-11.pgn.zst.txt").write_text("not an archive of the run")
    text = "\n".join(game(i) for i in range(1, 4)).encode()
    (tmp_path / "broadcast_2026-10.pgn.zst").write_bytes(zstandard.ZstdCompressor().compress(text))
    games = archive_jobs.games_from_archive_files(spark, str(tmp_path), "2026-12-21")
    rows = sorted((r.archive_month, r.record_seq, r.label) for r in games.collect())
    assert rows == [("2026-10", 1, "white_win"), ("2026-10", 2, "white_win"), ("2026-10", 3, "white_win")]
