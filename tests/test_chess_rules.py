"""Replaying SAN moves under standard chess rules."""


def test_replayed_archive_positions_chain(spark, data_root):
    """Over a whole archive table: each ply starts where the previous one ended,
    games start from the standard position, and the side to move alternates."""
    from pyspark.sql import functions as F
    from pyspark.sql.window import Window

    from knightwatch.plans import archive_jobs

    rp = archive_jobs.position_replay(spark, f"{data_root}/sf0.001")
    prev = F.lag("fen_after").over(Window.partitionBy("record_id").orderBy("ply"))
    x = rp.withColumn("prev_after", prev)
    assert x.filter("ply > 1 AND fen_before IS NOT NULL AND fen_before <> prev_after").count() == 0
    starts = {r[0] for r in rp.filter("ply = 1 AND fen_before IS NOT NULL").select("fen_before").distinct().collect()}
    assert starts == {"rnbqkbnr/pppppppp/8/8/8/8/PPPPPPPP/RNBQKBNR w KQkq - 0 1"}
    side = F.split(F.col("fen_after"), " ")[1]
    wrong = rp.filter(F.col("fen_after").isNotNull() & (side != F.when(F.col("ply") % 2 == 1, "b").otherwise("w")))
    assert wrong.count() == 0
    assert rp.filter("fen_after IS NOT NULL").count() > 0
