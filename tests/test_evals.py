"""Filling missing evaluations, the positions still to evaluate, and coverage counts."""

from knightwatch.operators import evals as E

PLIES = "record_id long, ply int, fen_after string, eval_cp int, mate_in int"


def test_fill_only_missing_rows_and_list_the_rest(spark):
    # made-up plies: annotated, missing with a known position, missing unknown, no position
    plies = spark.createDataFrame([
        (1, 1, "A", 30, None),     # annotated: kept even though A is in the table
        (1, 2, "B", None, None),   # missing, B known by cp
        (1, 3, "C", None, None),   # missing, C known by mate
        (2, 1, "B", None, 2),      # annotated by mate: kept
        (2, 2, "D", None, None),   # missing, D unknown
        (2, 3, "D", None, None),
        (2, 4, None, None, None),  # no position: never missing
        (3, 1, "b", None, None),   # case counts: not B
    ], PLIES)
    evals = spark.createDataFrame([("A", 99, None), ("B", -40, None), ("C", None, -3)],
                                  "fen string, eval_cp int, mate_in int")
    filled = {(r.record_id, r.ply): (r.eval_cp, r.mate_in, r.filled)
              for r in E.fill_missing_evals(plies, evals).collect()}
    assert filled == {
        (1, 1): (30, None, False), (1, 2): (-40, None, True), (1, 3): (None, -3, True),
        (2, 1): (None, 2, False), (2, 2): (None, None, False), (2, 3): (None, None, False),
        (2, 4): (None, None, False), (3, 1): (None, None, False),
    }
    todo = sorted(tuple(r) for r in E.positions_to_evaluate(plies, evals).collect())
    assert todo == [("D", 2), ("b", 1)]
    after = E.fill_missing_evals(plies, evals)
    cov = {r.stage: tuple(r)[1:] for r in E.eval_coverage(plies, after).collect()}
    assert cov["before"] == (8, 7, 1, 2, 6, 2 / 8, None)
    assert cov["after"] == (8, 6, 2, 4, 4, 4 / 8, 1)
    stats = E.eval_stats(after).first()
    assert tuple(stats) == (-40, 30, 1, 1, 0)
