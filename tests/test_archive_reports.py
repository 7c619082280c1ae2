"""Repeated games, position outcomes, evaluation requests and archive scores against plain Python."""

from collections import defaultdict

import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from knightwatch import FEATURES, LABELS
from knightwatch.operators import model as M
from knightwatch.operators.duplicates import duplicate_games
from knightwatch.operators.evals import evaluation_requests
from knightwatch.plans import archive_jobs, stages


def test_repeated_games_ignore_comments_and_tags(spark):
    """Made-up games; one is copied so often that it counts as hot."""
    rows = [(1, "A", "B", "2026-01-01", "1. e4 {x} e5 2. Nf3 1-0"), (2, "A", "B", "2026-01-01", "1. e4! (1. d4) e5 2. Nf3 *"),
            (3, "A", "B", "2026-01-02", "1. e4 e5 2. Nf3"), (4, "A", "B", "2026-01-01", "1. e4 e5"), (5, None, "B", None, "1. c4"),
            (6, None, "B", None, "1. c4 $3"), (7, "B", None, None, "1. c4"), (8, "A", "B", None, "{only text} *"), (9, "A", "B", None, "*"),
            (10, "a", "B", "2026-01-01", "1. e4 e5 2. Nf3")] + [(i, "H", "H", None, "1. g4") for i in range(100, 400)]
    games = spark.createDataFrame([(i, f"g{i}", *rest) for i, *rest in rows],
                                  "record_id long, game_id string, white string, black string, game_date string, movetext string")
    got = sorted((r.record_id, r.game_id, r.first_record_id, r.copies) for r in duplicate_games(games).collect())
    assert got == [(1, "g1", 1, 2), (2, "g2", 1, 2), (5, "g5", 5, 2), (6, "g6", 5, 2)] + [(i, f"g{i}", 100, 300) for i in range(100, 400)]


def test_repeated_games_read_each_game_once(spark):
    """Made-up games, some of them copies."""
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        reads.add(1)
        return text

    games = spark.range(40).selectExpr("id as record_id", "string(id) as game_id", "'A' as white", "'B' as black", "date'2026-01-01' as game_date",
                                       "concat('1. e4 e5 2. Nf', id % 30) as text").withColumn("movetext", counted("text"))
    assert len(duplicate_games(games).collect()) == 20
    assert reads.value == 40


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repeated_games_of_whole_tables(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    moves, groups = defaultdict(list), defaultdict(list)
    for r in archive_jobs.ply_extraction(spark, data_dir).orderBy("record_id", "ply").select("record_id", "san").collect():
        moves[r.record_id].append(r.san)
    for r in archive_jobs.archive_ingest(spark, data_dir).select("record_id", "white", "black", "game_date").collect():
        if moves[r.record_id]:
            groups[r.white, r.black, r.game_date, *moves[r.record_id]].append(r.record_id)
    want = {i: (min(own), len(own)) for own in groups.values() if len(own) > 1 for i in own}
    found = archive_jobs.duplicate_games(spark, data_dir).collect()
    assert {r.record_id: (r.first_record_id, r.copies) for r in found} == want and len(found) == len(want) > 0


def test_position_outcomes_count_games_once(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    label = {r.record_id: r.label for r in archive_jobs.archive_ingest(spark, data_dir).select("record_id", "label").collect()}
    reached = defaultdict(set)
    for r in archive_jobs.position_replay(spark, data_dir).select("record_id", "fen_after").collect():
        if r.fen_after and label[r.record_id] in LABELS:
            reached[" ".join(r.fen_after.split(" ")[:4])].add(r.record_id)
    want = {p: (len(ids), *[sum(label[i] == lab for i in ids) for lab in LABELS]) for p, ids in reached.items()}
    got = {r.position: tuple(r)[1:] for r in archive_jobs.position_outcomes(spark, data_dir).collect()}
    assert got == want


def test_requests_hold_every_position_once_in_order(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    plies, (evals, _) = stages.plies(spark, data_dir), stages.engine_evals(spark, data_dir)
    known, first = {r.fen for r in evals.select("fen").collect()}, {}
    for r in plies.filter("eval_cp is null and mate_in is null and fen_after is not null").collect():
        key = (-int(str(r.archive_month).replace("-", "")), r.record_seq, r.record_id, r.ply)
        if r.fen_after not in known:
            first[r.fen_after] = min(first.get(r.fen_after, key), key)
    order = {fen: i for i, fen in enumerate(sorted(first, key=first.get), 1)}
    assert len(order) > 14
    for per_run in (7, 100):
        got = {r.fen: tuple(r)[1:] for r in evaluation_requests(plies, evals, per_run).collect()}
        assert got == {fen: (i, (i - 1) // per_run + 1, max(len(order) - ((i - 1) // per_run + 1) * per_run, 0), 12) for fen, i in order.items()}


def test_scoring_distinct_features_equals_scoring_rows(spark):
    """A small model on made-up rows; most rows share one combination of features."""
    rows = [(i, *((50, 10, 60.0, 7, "white") if i % 3 else (i * 7 % 200 - 100, i % 9, i / 7, i % 40, "black" if i % 2 else "white")))
            for i in range(600)]
    rows += [(1000 + k, *[None if k == j else v for j, v in enumerate((1, 2, 3.0, 4, "white"))]) for k in range(5)]
    names = ["eval_cp_clipped", "elo_diff", "time_left_seconds", "ply", "side_to_move"]
    assert names == FEATURES
    frame = spark.createDataFrame(rows, "id int, eval_cp_clipped int, elo_diff int, time_left_seconds double, ply int, side_to_move string").cache()
    whole = frame.filter("id < 1000")
    trained = [GBTRegressor(maxIter=2, labelCol="y").fit(M.feature_frame(whole).selectExpr("features", f"cast(id % {k} as double) as y")) for k in (2, 5, 7)]
    model = M.OutcomeModel(trained, [0.1, 0.2, 0.3], 2)
    want = {r.id: tuple(r)[1:] for r in M.score(model, whole).select("id", *M.PROB_COLUMNS, "predicted_label").collect()}
    got = {r.id: (r.scored, *tuple(r)[2:]) for r in M.score_distinct(model, frame).select("id", "scored", *M.PROB_COLUMNS, "predicted_label").collect()}
    assert got == {i: (True, *v) for i, v in want.items()} | {1000 + k: (False, None, None, None, None) for k in range(5)}
