"""Balanced ordered scans equal the plain per-key windows."""

import random

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from knightwatch.operators import scan


def _data(spark):
    rng = random.Random(3)
    rows = []
    for key, n in (("hot", 60), ("a", 7), ("b", 1)):
        for seq in rng.sample(range(1, 200), n):
            rows.append((key, seq, rng.random() < 0.4, rng.choice([None, None, "x", "y"])))
    return spark.createDataFrame(rows, "k string, seq long, flag boolean, v string")


def test_carried_and_previous_values(spark):
    df = _data(spark)
    w = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    plain = df.select(
        "k", "seq",
        F.last("v", ignorenulls=True).over(w).alias("last_v"),
        F.first("v", ignorenulls=True).over(w).alias("first_v"),
        F.lag("v").over(Window.partitionBy("k").orderBy("seq")).alias("prev"),
    )
    b = scan.carry_forward(df.withColumn("first_v", F.col("v")).withColumnRenamed("v", "last_v"),
                           "k", "seq", ["last_v"], ["first_v"], run_size=5).select("k", "seq", "last_v", "first_v")
    c = scan.previous_value(df, "k", "seq", "v", "prev", run_size=5).select("k", "seq", "prev")
    got = b.join(c, ["k", "seq"]).select("k", "seq", "last_v", "first_v", "prev")
    assert sorted(got.collect()) == sorted(plain.collect())
