"""Inputs at the edges of the archive and lookup rules, with expected values written by hand."""

import pytest
from pyspark.sql import Row
from knightwatch.operators.plies import explode_plies
from knightwatch.operators.model import FALLBACK, score_with_fallback
from knightwatch.operators.serving import lookup_predictions
from knightwatch.operators.splits import recombine_splits, split_sizes
from knightwatch.sources.archives import parse_games


def games(spark, *texts):
    rows = [(i, "broadcast_2026-01.pgn.zst", i, text) for i, text in enumerate(texts)]
    return {r["record_id"]: r for r in parse_games(
        spark.createDataFrame(rows, "record_id long, archive_file string, record_seq long, pgn string")).collect()}


def test_movetext_loses_all_outer_white_space(spark):
    got = games(spark, '[Site "a"]\n\n \t\n1. e4 e5\n2. d4 1-0 \n\n')
    assert got[0]["movetext"] == "1. e4 e5\n2. d4 1-0"


def test_tag_values_are_raw(spark):
    got = games(spark, '[White "O\\"Neil \\\\ "x" y"]\n[Black "B"]\n\n1. e4 *')
    assert (got[0]["white"], got[0]["black"]) == ('O\\"Neil \\\\ "x" y', "B")


@pytest.mark.parametrize("before", ["\n", "\ufeff", " \r\n\ufeff\n"])
def test_tags_may_follow_blank_lines_or_a_byte_order_mark(spark, before):
    got = games(spark, before + '[White "A"]\n[Result "1-0"]\n\n1. e4 1-0')[0]
    assert (got["white"], got["label"], got["movetext"]) == ("A", "white_win", "1. e4 1-0")


def test_move_numbers_marks_and_remarks_are_not_moves(spark):
    text = "1. e4$1 {x} 1. ... e5!?$14 ; Nf6 was possible\n2.Nf3 $2 ... 2... Nc6?! $7$8 3 . Bb5 .. 1-0"
    rows = explode_plies(spark.createDataFrame([(1, text)], "record_id long, movetext string")).orderBy("ply").collect()
    assert [r["san"] for r in rows] == ["e4", "e5", "Nf3", "Nc6", "Bb5"]


def test_site_id_shared_with_a_plain_site_is_not_unique(spark):
    got = games(spark, '[Site "https://x.org/abc"]\n\n*', '[Site "abc"]\n\n*', '[Site "https://x.org/own"]\n\n*')
    assert [got[i]["game_id"] for i in range(3)] == [
        "abc:broadcast_2026-01.pgn.zst:0", "abc:broadcast_2026-01.pgn.zst:1", "own"]


def test_split_ties_follow_label_order():
    # 6 test games of 40: shares 1.5, 1.5 and 3.0, so the one left over goes to the first label.
    assert {k: v[0] for k, v in split_sizes({"white_win": 10, "draw": 10, "black_win": 20}).items()} == {
        "white_win": 2, "draw": 1, "black_win": 3}


def test_recombined_rows_are_in_source_order(spark):
    parts = [spark.createDataFrame([Row(file_rank=f, record_seq=s, ply=p)]) for f, s, p in ((1, 2, 1), (0, 9, 2), (0, 9, 1))]
    assert [tuple(r) for r in recombine_splits(*parts).collect()] == [(0, 9, 1), (0, 9, 2), (1, 2, 1)]


@pytest.mark.parametrize("turn", ["3000000000", "1e300"])
def test_turns_beyond_the_stored_range_are_not_found(spark, turn):
    asked = spark.createDataFrame([(1, "g", turn, "w"), (2, "g", "1", "w")],
                                  "request_id long, game_id string, turn string, side_to_move string")
    stored = spark.createDataFrame(
        [("g", 1, "white", "draw", 0.2, 0.5, 0.3)],
        "game_id string, turn int, side_to_move string, predicted_label string, white_win_prob double, "
        "draw_prob double, black_win_prob double")
    assert {r["request_id"]: r["status"] for r in lookup_predictions(asked, stored).collect()} == {1: 404, 2: 200}


@pytest.mark.parametrize("turn", ["\t1", "1\n", "\u00a0 1.0\r\n"])
def test_turns_may_have_any_white_space_around(spark, turn):
    asked = spark.createDataFrame([(1, "g", turn, "w")], "request_id long, game_id string, turn string, side_to_move string")
    stored = spark.createDataFrame([("g", 1, "white", "draw", 0.2, 0.5, 0.3)], "game_id string, turn int, side_to_move string, "
                                   "predicted_label string, white_win_prob double, draw_prob double, black_win_prob double")
    assert lookup_predictions(asked, stored).first()["status"] == 200


def test_without_a_model_every_row_gets_the_fallback(spark):
    got = score_with_fallback(None, spark.createDataFrame([("g", 1)], "game_id string, seq long")).collect()
    assert len(got) == 1 and got[0]["is_fallback"]
    assert (got[0]["white_win_prob"], got[0]["draw_prob"], got[0]["black_win_prob"]) == (0.17, 0.70, 0.13)
    assert got[0]["predicted_label"] == "draw" and FALLBACK["predicted_label"] == "draw"
