"""Gapless numbering of sorted rows without sorting them in one task.

Rows are dealt out by ranges of the sort key and written. A row's number is its
place in its range plus the rows in the ranges before, which a small table of
counts gives. The result equals ``row_number`` over one big window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from knightwatch.io import scratch_dir


def number_rows(rows: DataFrame, order: list[Column | str], within: str | None = None) -> DataFrame:
    """Add ``position`` (1, 2, ... by ``order``) and ``total`` (rows numbered together).

    With ``within`` every value of that column is numbered on its own; a value
    that holds most of the rows still spreads over many ranges. ``order`` should
    tell rows apart: rows that tie in it stay in one range, in any order. A null
    in ``within`` is a value like any other.
    """
    spark = rows.sparkSession
    keys = {f"_key_{i}": F.col(c) if isinstance(c, str) else c for i, c in enumerate(order)}
    keyed = rows.withColumns({"_group": F.to_json(F.struct(within)) if within else F.lit(""), **keys})
    path = scratch_dir(spark, "ordering")
    (keyed.repartitionByRange("_group", *keys).withColumn("_range", F.spark_partition_id()).write.parquet(path))
    placed = spark.read.parquet(path)
    whole = Window.partitionBy("_group")
    earlier = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("_group", "_range").agg(F.count(F.lit(1)).alias("_n")).select(
        "_group", "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"), F.sum("_n").over(whole).alias("total"))
    inside = F.row_number().over(Window.partitionBy("_group", "_range").orderBy(*keys))
    return (placed.withColumn("_inside", inside).join(counts, ["_group", "_range"])
            .withColumn("position", F.col("_before") + F.col("_inside"))
            .drop("_group", "_range", "_inside", "_before", *keys))
