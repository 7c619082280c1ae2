"""Filling missing ply evaluations from an evaluation table.

A ply is *missing* when it has neither a centipawn score nor a mate
distance but has a position. Only those plies take the table's values for
their exact position text; annotated plies keep theirs, even when the same
position is annotated elsewhere. One distinct-position anti-join lists what
still needs an engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knightwatch.operators.joins import lookup_join
from knightwatch.operators.ordering import number_rows


def _missing() -> F.Column:
    return F.col("eval_cp").isNull() & F.col("mate_in").isNull() & F.col("fen_after").isNotNull()


def positions_to_evaluate(plies: DataFrame, evals: DataFrame) -> DataFrame:
    """Distinct positions of missing plies that the table does not hold.

    Aggregates first (one row per position, partial counts per partition),
    then anti-joins the evaluation table, so the join sees each position once.
    """
    missing = plies.filter(_missing()).groupBy(F.col("fen_after").alias("fen")).agg(
        F.count(F.lit(1)).alias("plies")
    )
    return missing.join(evals.select("fen"), "fen", "left_anti")


def evaluation_requests(plies: DataFrame, evals: DataFrame, per_run: int = 100, depth: int = 12) -> DataFrame:
    """Every position still to evaluate once, in the order and the batches to ask for.

    Positions are ordered by the first ply that needs them: newest month first,
    then source order. ``run`` 1 is the batch to send now; ``left_over`` counts
    the positions in later runs.
    """
    year, month = F.split("archive_month", "-")[0].cast("int"), F.split("archive_month", "-")[1].cast("int")
    first = F.min(F.struct((-(year * 12 + month)).alias("month"), "record_seq", "record_id", "ply"))
    asked = plies.filter(_missing()).groupBy(F.col("fen_after").alias("fen")).agg(first.alias("first")).join(
        evals.select("fen"), "fen", "left_anti")
    run = F.floor((F.col("position") - 1) / per_run).cast("long") + 1
    return number_rows(asked, ["first.month", "first.record_seq", "first.record_id", "first.ply"]).select(
        "fen", F.col("position").cast("long").alias("request_order"), run.alias("run"),
        F.greatest(F.col("total") - run * per_run, F.lit(0)).cast("long").alias("left_over"), F.lit(depth).alias("depth"))


def fill_missing_evals(plies: DataFrame, evals: DataFrame) -> DataFrame:
    """Plies with missing evaluations filled; the row count is unchanged.

    Only the missing rows go into the join, and positions shared by many of
    them (openings) are joined by broadcast (``lookup_join``); annotated rows
    pass straight through and are unioned back. Both values come from one shared
    test, not a per-column coalesce, so a filled row never mixes sources.
    ``plies`` is read twice, so pass a materialised table.
    """
    lookup = evals.select(
        F.col("fen").alias("fen_after"), F.col("eval_cp").alias("_cp"), F.col("mate_in").alias("_mate")
    )
    missing = lookup_join(plies.filter(_missing()), lookup, "fen_after", "left")
    hit = F.col("_cp").isNotNull() | F.col("_mate").isNotNull()
    filled = (
        missing.withColumn("filled", F.coalesce(hit, F.lit(False)))
        .withColumn("eval_cp", F.col("_cp"))
        .withColumn("mate_in", F.col("_mate"))
        .drop("_cp", "_mate")
    )
    kept = plies.filter(~_missing()).withColumn("filled", F.lit(False))
    return kept.unionByName(filled)


def eval_coverage(before: DataFrame, after: DataFrame) -> DataFrame:
    """Coverage counts before and after the fill, one row per stage.

    ``new_cp`` (after only) counts rows whose centipawn score was null
    before and is set after; ``after`` must carry the ``filled`` flag.
    """

    def stage(df: DataFrame, name: str, new_cp) -> DataFrame:
        rows = F.count(F.lit(1))
        either = F.count_if(F.col("eval_cp").isNotNull() | F.col("mate_in").isNotNull())
        return df.agg(
            F.lit(name).alias("stage"),
            rows.alias("rows"),
            F.count_if(F.col("eval_cp").isNull()).alias("no_cp"),
            F.count_if(F.col("mate_in").isNotNull()).alias("with_mate"),
            either.alias("with_either"),
            F.count_if(F.col("eval_cp").isNull() & F.col("mate_in").isNull()).alias("with_neither"),
            F.coalesce(F.try_divide(either.cast("double"), rows), F.lit(0.0)).alias("covered_fraction"),
            new_cp.alias("new_cp"),
        )

    # a filled row had no cp before, so new cp values are the filled rows with cp
    new_cp = F.count_if(F.col("filled") & F.col("eval_cp").isNotNull())
    return stage(before, "before", F.lit(None).cast("bigint")).unionByName(stage(after, "after", new_cp))


def eval_stats(plies: DataFrame) -> DataFrame:
    """Range and sign counts of known centipawn scores."""
    cp = F.col("eval_cp")
    return plies.filter(cp.isNotNull()).agg(
        F.min(cp).alias("min_cp"),
        F.max(cp).alias("max_cp"),
        F.count_if(cp > 0).alias("positive"),
        F.count_if(cp < 0).alias("negative"),
        F.count_if(cp == 0).alias("zero"),
    )
