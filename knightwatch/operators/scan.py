"""Ordered scans within a key that stay balanced when one key is huge.

A window partitioned by the key alone puts every row of a key in one task;
a single featured game can hold a large share of a feed. These helpers cut
each key's rows into fixed-size runs of the order column (``order div
run_size``), scan each run in its own window partition, and stitch runs
together with a second scan over a tiny per-run summary table. The result
equals the plain per-key window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

RUN_SIZE = 4096


def _runs(df: DataFrame, order: str, run_size: int) -> DataFrame:
    return df.withColumn("_run", F.floor(F.col(order) / run_size).cast("long"))


def carry_forward(
    df: DataFrame,
    key: str,
    order: str,
    last_cols: list[str],
    first_cols: list[str] = (),
    run_size: int = RUN_SIZE,
) -> DataFrame:
    """Replace each column by its latest (or, for ``first_cols``, earliest)
    non-null value at or before the row, within the key."""
    d = _runs(df, order, run_size)
    inside = Window.partitionBy(key, "_run").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    for c in last_cols:
        d = d.withColumn(c, F.last(c, ignorenulls=True).over(inside))
    for c in first_cols:
        d = d.withColumn(c, F.first(c, ignorenulls=True).over(inside))
    order_struct = F.struct(F.col(order))
    summary_aggs = [
        F.max_by(c, F.when(F.col(c).isNotNull(), order_struct)).alias(c) for c in last_cols
    ] + [F.min_by(c, F.when(F.col(c).isNotNull(), order_struct)).alias(c) for c in first_cols]
    per_run = d.groupBy(key, "_run").agg(*summary_aggs)
    before = Window.partitionBy(key).orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_run.select(
        key,
        "_run",
        *[F.last(c, ignorenulls=True).over(before).alias(f"_prev_{c}") for c in last_cols],
        *[F.first(c, ignorenulls=True).over(before).alias(f"_prev_{c}") for c in first_cols],
    )
    joined = d.join(carried, [key, "_run"])
    for c in last_cols:
        joined = joined.withColumn(c, F.coalesce(F.col(c), F.col(f"_prev_{c}")))
    for c in first_cols:
        joined = joined.withColumn(c, F.coalesce(F.col(f"_prev_{c}"), F.col(c)))
    return joined.drop("_run", *[f"_prev_{c}" for c in list(last_cols) + list(first_cols)])


def previous_value(
    df: DataFrame, key: str, order: str, col: str, out: str, run_size: int = RUN_SIZE
) -> DataFrame:
    """``out`` = the value of ``col`` on the previous row of the key (null
    on the first), like ``lag`` over a per-key window."""
    d = _runs(df, order, run_size)
    inside = Window.partitionBy(key, "_run").orderBy(order)
    per_run = d.groupBy(key, "_run").agg(F.max_by(col, F.col(order)).alias("_last"))
    before = Window.partitionBy(key).orderBy("_run")
    carried = per_run.select(key, "_run", F.lag("_last").over(before).alias("_prev_run"))
    return (
        d.withColumn("_lag", F.lag(col).over(inside))
        .withColumn("_first", F.row_number().over(inside) == 1)
        .join(carried, [key, "_run"])
        .withColumn(out, F.when(F.col("_first"), F.col("_prev_run")).otherwise(F.col("_lag")))
        .drop("_run", "_lag", "_first", "_prev_run")
    )
