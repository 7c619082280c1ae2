"""Connected components of a link table, computed by contraction.

Each round every node points to the neighbour (or itself) with the smallest
hash; links are rewritten between the nodes pointed to, and links inside one
node vanish. The hash order is random, so the number of nodes shrinks by a
constant factor a round, whatever the shape of the graph.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knightwatch.io import scratch_dir


def saved(frame: DataFrame, job: str) -> DataFrame:
    """``frame`` written to a new folder under the shared checkpoint folder and read again."""
    spark = frame.sparkSession
    path = scratch_dir(spark, job)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def spread_labels(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For nodes 0 to ``n - 1`` of one task, the smallest node reachable by the links (i, j)."""
    label = np.arange(n)
    while True:
        before = label.copy()
        low = np.minimum(label[i], label[j])
        np.minimum.at(label, i, low)
        np.minimum.at(label, j, low)
        label = label[label]
        if (label == before).all():
            return label


def connected_components(links: DataFrame) -> DataFrame:
    """One row per node of ``links`` (a, b): node, component_id (smallest node reachable).

    Links may repeat, run either way or join a node to itself; links with a
    null end are left out. A table without links gives no rows.
    """
    rest = saved(
        links.filter("a is not null and b is not null")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    label = None
    while rest.filter("a <> b").limit(1).count() or label is None:
        ends = rest.unionByName(rest.select(F.col("b").alias("a"), F.col("a").alias("b")))
        ends = ends.select(F.col("a").alias("node"), F.explode(F.array("a", "b")).alias("to"))
        points = saved(ends.groupBy("node").agg(F.min_by("to", F.struct(F.xxhash64("to"), "to")).alias("to")), "links")
        if label is None:
            label = points.select("node", F.col("to").alias("label"))
        else:
            step = points.select(F.col("node").alias("label"), "to")
            label = label.join(step, "label", "left").select("node", F.coalesce("to", "label").alias("label"))
        label = saved(label, "links")
        moved = (rest.join(points.toDF("a", "a_to"), "a").join(points.toDF("b", "b_to"), "b")
                 .filter("a_to <> b_to"))
        rest = saved(
            moved.select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b")).distinct(),
            "links")
    smallest = label.groupBy("label").agg(F.min("node").alias("component_id"))
    return label.join(smallest, "label").select("node", "component_id")
