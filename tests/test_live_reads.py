"""How often the live scorer reads its lines."""

import json
import tempfile

from pyspark.sql import functions as F

from knightwatch.sources.live import parse_events
from knightwatch.streaming import live_stream


def test_a_batch_parses_each_line_once(spark, monkeypatch):
    """Made-up feed of three games."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    header = json.dumps({"id": "x", "players": {"white": {"rating": 2500}, "black": {"rating": 2400}}})
    move = json.dumps({"fen": "8/8/8/8/8/8/8/K1k5 w - - 0 1", "lm": "a1a2", "wc": 60, "bc": 60})
    lines = [(g, s, header if s == 1 else move) for g in "abc" for s in range(1, 9)]
    spark.createDataFrame(lines, "game_id string, seq long, line string").withColumn(
        "ingest_ts", F.lit("2026-01-01").cast("timestamp")).write.parquet(f"{folder}/feed")
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        reads.add(1)
        return text

    monkeypatch.setattr(live_stream, "parse_events", lambda rows: parse_events(rows.withColumn("line", counted("line"))))
    scores = spark.createDataFrame([], "fen string, live_score double")
    paths = live_stream.run_live_scoring(spark, f"{folder}/feed", scores, f"{folder}/state")
    assert live_stream.read_summary(spark, paths).agg(F.sum("processed_moves")).first()[0] == 21
    assert reads.value == len(lines)
