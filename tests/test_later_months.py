"""Plies of the months after a model's training, from a small made-up archive."""

import tempfile

from knightwatch.plans import stages

PGN = '[Site "https://x.org/{i}"]\n[Date "2026.{month}.05"]\n[White "A"]\n[Black "B"]\n[Result "1-0"]\n[WhiteElo "{elo}"]\n' \
      '[BlackElo "2400"]\n[TimeControl "5400+30"]\n\n1. e4 {{ [%eval 0.2] [%clk 1:00:00] }} e5 {{ [%eval 0.3] [%clk 1:00:00] }} 1-0'


def test_only_eligible_games_of_later_months_are_replayed(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    games = [(1, "03", 2600), (2, "03", 2100), (3, "02", 2600), (4, "04", 2500), (5, "01", 2100)]
    spark.createDataFrame([(i, f"broadcast_2026-{month}.pgn.zst", i, PGN.format(i=i, month=month, elo=elo)) for i, month, elo in games],
                          "record_id long, archive_file string, record_seq long, pgn string").write.parquet(f"{folder}/pgn_archive.parquet")
    spark.createDataFrame([], "response_id long, fen string, payload string, fetched_at timestamp").write.parquet(
        f"{folder}/engine_responses.parquet")
    plies = stages.eligible_plies(spark, folder, "2026-12-31", "2026-02")
    assert sorted((r.record_id, r.ply, r.eval_cp) for r in plies.collect()) == [(1, 1, 20), (1, 2, 30), (4, 1, 20), (4, 2, 30)]
