"""Diagnostics over scored plies, with expected values written by hand."""

import hashlib
import math

import pytest
from knightwatch.operators.serving import write_log

PLIES = [("a", 1, 30), ("a", 2, None), ("b", 1, -50), ("b", 2, 30), (None, 1, 900), ("c", 7, -900), ("c", 8, 5)]
SCORES = [("a", 1, 0.2, 0.6, 0.2), ("a", 2, 0.61, 0.2, 0.19), ("b", 1, 0.6, 0.15, 0.25), ("b", 2, 0.3, 0.2, 0.5), (None, 1, 0.1, 0.8, 0.1),
          ("z", 9, 1.0, 0.0, 0.0)]


def test_log_lines(spark, tmp_path):
    rows = spark.createDataFrame([("g", 5, 12, "white", 0.25, 1 / 3, 0.4166666)], "game_id string, seq long, turn int, side_to_move string, "
                                 "white_win_prob double, draw_prob double, black_win_prob double")
    line = "turn=12 side=white white=0.250000 draw=0.333333 black=0.416667"
    assert [tuple(r) for r in write_log(rows, str(tmp_path / "log")).collect()] == [("g", 5, line)]
    assert [r.value for r in spark.read.text(str(tmp_path / "log")).collect()] == [line]
