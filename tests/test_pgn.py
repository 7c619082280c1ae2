"""Game text parsing: tags, cleaned header values, main line and annotations."""

import re

from pyspark.sql import functions as F

from knightwatch.operators import plies as P
from knightwatch.operators import positions
from knightwatch.sources import archives as A

# Made-up game records for the tests.
FIXTURE_GAME = """[Event "Fixture Open"]
[Site "https://example.org/game/abc123/"]
[Date "2026.03.05"]
[White "Player A"]
[Black "Player B"]
[Result "1-0"]
[WhiteElo "2600"]
[BlackElo "2450"]
[TimeControl "5400+30"]

1. e4 { [%eval 0.125] [%clk 1:30:00] } 1... e5 { [%eval 0.2] } { [%clk 1:29:50] }
2. Bc4 { quiet (for now) [%clk 89:00] } (2. Nf3 { [%eval 9.9] } Nc6 (2... d6)) 2... Nc6 $1
3. Qh5 { [%eval -12.5] [%clk 59.5] } 3... Nf6?? { [%eval #1] [%clk 1:20:00] }
4. Qxf7# 1-0
"""

ODD_HEADERS = [
    ('[Site "Riverton Open"]\n[WhiteElo "+2500"]\n[BlackElo "2500.0"]\n[Date "2026.02.30"]\n'
     '[TimeControl "90+30"]\n[Result "*"]\n\n1. d4 *'),
    ('[Site "?"]\n[WhiteElo "?"]\n[BlackElo ""]\n[Date "2026.3.5"]\n[TimeControl "40/7200:3600"]\n'
     '[Result "0-1"]\n\n1. d4 d5 0-1'),
    ('[Site "https://x.org/a/"]\n[Site "https://x.org/b//"]\n[WhiteElo "2500"]\n[Date "????.??.??"]\n'
     '[TimeControl "-"]\n[Result "1/2-1/2"]\n\n'),
    ('[Site "https://x.org/b"]\n[Date "2026.??.??"]\n[TimeControl "900"]\n[Result "1-0"]\n\n1. e4 1-0'),
]


def _records(spark, texts, file="broadcast_2026-03.pgn.zst"):
    rows = [(i + 1, file, i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "record_id long, archive_file string, record_seq long, pgn string")


def test_header_cleaning_and_identity(spark):
    games = A.parse_games(_records(spark, ODD_HEADERS)).orderBy("record_id").collect()
    g1, g2, g3, g4 = games
    assert (g1.white_elo, g1.black_elo, g1.game_date, g1.base_seconds, g1.label) == (None, None, None, 90, "unknown")
    assert g1.site_id == "Riverton Open"
    assert g1.game_id == "Riverton Open:broadcast_2026-03.pgn.zst:1"
    assert (g2.white_elo, g2.black_elo, str(g2.game_date), g2.base_seconds, g2.label) == (
        None, None, "2026-03-05", None, "black_win")
    assert g2.game_id == "?:broadcast_2026-03.pgn.zst:2"
    # the last of two Site tags counts; its id "b" also occurs in record 4, so neither is unique
    assert g3.site_id == "b" and g3.game_id == "b:broadcast_2026-03.pgn.zst:3"
    assert g4.game_id == "b:broadcast_2026-03.pgn.zst:4"
    assert (g3.white_elo, g3.game_date, g3.base_seconds, g3.label) == (2500, None, None, "draw")
    assert (g4.game_date, g4.base_seconds, g4.label) == (None, 900, "white_win")


def _brute_main_line(movetext: str):
    """Straightforward scan of movetext: main-line SAN tokens with joined comments."""
    moves, depth, i = [], 0, 0
    while i < len(movetext):
        c = movetext[i]
        if c == "{":
            j = movetext.find("}", i)
            j = len(movetext) if j < 0 else j
            if depth == 0 and moves:
                body = movetext[i + 1:j].strip()
                moves[-1][1] = body if moves[-1][1] is None else moves[-1][1] + " " + body
            i = j + 1
        elif c == "(":
            depth += 1
            i += 1
        elif c == ")":
            depth = max(depth - 1, 0)
            i += 1
        elif c.isspace():
            i += 1
        else:
            j = i
            while j < len(movetext) and not movetext[j].isspace() and movetext[j] not in "(){}":
                j += 1
            tok = re.sub(r"^[0-9]+\.+", "", movetext[i:j])
            skip = tok in ("", "1-0", "0-1", "1/2-1/2", "*") or re.fullmatch(r"\$[0-9]+|[!?]+|[0-9]+", tok)
            if depth == 0 and not skip:
                moves.append([re.sub(r"[!?]+$", "", tok), None])
            i = j
    return moves


def test_fixture_game_plies(spark):
    games = A.parse_games(_records(spark, [FIXTURE_GAME]))
    rows = P.explode_plies(games, ["record_id", "game_id", "label"]).orderBy("ply").collect()
    assert [r.san for r in rows] == ["e4", "e5", "Bc4", "Nc6", "Qh5", "Nf6", "Qxf7#"]
    assert [r.eval_cp for r in rows] == [12, 20, None, None, -1250, None, None]
    assert [r.mate_in for r in rows] == [None, None, None, None, None, 1, None]
    assert [r.clock_seconds for r in rows] == [5400.0, 5390.0, 5340.0, None, 59.5, 4800.0, None]
    assert [r.side_to_move for r in rows] == ["white", "black"] * 3 + ["white"]
    assert {r.game_id for r in rows} == {"abc123"} and rows[0].label == "white_win"


def test_main_line_matches_brute_force(spark):
    texts = [
        "1. e4 e5 2. Nf3 (2. f4 exf4 (2... d5) 3. Nf3) 2... Nc6 {a (b) c} {second} 3. Bb5 a6 1-0",
        "1.d4 $1 d5!? 2.c4 {x} (2. Nf3 {y (z}) e6?! ) 2... dxc4 *",
        "{before} 1. e4 {cut comment [%eval 0.3",
        "",
        "12. Nf3 Nf6 13... Be7 ( ( nested ) ) ) 14. O-O O-O-O 0-1",
    ]
    records = [f'[Site "https://s/{i}"]\n[Result "*"]\n\n{t}' for i, t in enumerate(texts)]
    games = A.parse_games(_records(spark, records))
    got = {}
    for r in P.explode_plies(games, ["record_id"]).collect():
        got.setdefault(r.record_id, []).append((r.ply, r.san))
    for i, t in enumerate(texts):
        expected = [(k + 1, m[0]) for k, m in enumerate(_brute_main_line(t))]
        assert sorted(got.get(i + 1, [])) == expected


def test_comments_stay_with_their_move(spark):
    """A made-up game with brackets and braces in its comments."""
    text = "{lead} 1. e4 {a (b) {c} (1. d4 {in} (1. c4) d5) {d} {} 1... e5!? ; rest (of) {line}\n 2. Nf3 ) {[%clk 0:01]} *"
    moves, tokens = P.main_line(F.col("movetext"))
    found = spark.createDataFrame([(text,)], "movetext string").select(tokens).select(moves).first()["moves"]
    assert [tuple(m) for m in found] == [("e4", "a (b) {c d "), ("e5", None), ("Nf3", "[%clk 0:01]")]


def test_annotation_edge_cases(spark):
    comments = ["[%eval 0.3,20]", "[%eval #x]", "[%eval inf]", "[%eval -0.005] [%eval 5]", "[%clk 1:xx]",
                "[%clk 1:2:3:4]", "[%clk 0:00:07.5]", "[%eval #-3]", "[%eval 1.005]"]
    from knightwatch.functions import annotations as ann
    df = spark.createDataFrame([(c,) for c in comments], "c string").select(
        "c", ann.eval_cp(F.col("c")).alias("cp"), ann.mate_in(F.col("c")).alias("m"),
        ann.clock_seconds(F.col("c")).alias("clk"))
    out = {r.c: (r.cp, r.m, r.clk) for r in df.collect()}
    assert out["[%eval 0.3,20]"] == (None, None, None)
    assert out["[%eval #x]"] == (None, None, None)
    assert out["[%eval inf]"] == (None, None, None)
    assert out["[%eval -0.005] [%eval 5]"][0] == round(-0.005 * 100)
    assert out["[%clk 1:xx]"][2] is None and out["[%clk 1:2:3:4]"][2] is None
    assert out["[%clk 0:00:07.5]"][2] == 7.5
    assert out["[%eval #-3]"] == (None, -3, None)
    assert out["[%eval 1.005]"][0] == round(1.005 * 100)


def test_replayed_plies_agree_with_native_extraction(spark):
    games = A.parse_games(_records(spark, [FIXTURE_GAME, ODD_HEADERS[1]]))
    keep = ["record_id"]
    native = P.explode_plies(games, keep).select("record_id", "ply", "eval_cp", "mate_in", "clock_seconds")
    replayed = positions.position_table(games, keep).select(
        "record_id", "ply", "eval_cp", "mate_in", "clock_seconds")
    assert sorted(native.collect()) == sorted(replayed.collect())
    first = positions.position_table(games, keep).filter("record_id = 1 and ply = 1").first()
    assert first.uci == "e2e4"
    assert first.fen_after == "rnbqkbnr/pppppppp/8/8/4P3/8/PPPP1PPP/RNBQKBNR b KQkq - 0 1"
