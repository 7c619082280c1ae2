"""Near-duplicate vectors: sign hashing on random hyperplanes, exact cosine, connected components.

Each table hashes a vector to the signs of its products with a few random
hyperplanes. The number of signs follows the number of vectors, so buckets keep
their size, and the number of tables follows from the wanted recall at the
threshold. Equal vectors are one weighted vector throughout. Large buckets are
compared in square blocks of bounded size, so no group of near copies has to
fit one task.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knightwatch.llm.components import connected_components, saved, spread_labels

BLOCK_ROWS = 1024


def tables_needed(bits: int, threshold: float, recall: float) -> int:
    """Hash tables that find a pair at the threshold with probability ``recall``."""
    same = (1 - math.acos(threshold) / math.pi) ** bits
    return math.ceil(math.log(1 - recall) / math.log(1 - same))


def _codes(bits: int, tables: int, seed: int):
    def run(batches):
        for batch in batches:
            vectors = [np.array(v, dtype=np.float64) for v in batch["vector"].to_pylist()]
            codes = np.zeros((len(vectors), tables), dtype=np.int32)
            lengths = np.array([len(v) for v in vectors])
            for n in np.unique(lengths):
                rows = np.flatnonzero(lengths == n)
                planes = np.random.default_rng((seed, int(n))).standard_normal((int(n), tables * bits))
                signs = np.stack([vectors[i] for i in rows]) @ planes > 0
                codes[rows] = signs.reshape(len(rows), tables, bits) @ (1 << np.arange(bits))
            yield pa.record_batch([*batch.columns, pa.array(list(codes), pa.list_(pa.int32()))],
                                  ["first_id", "copies", "vector", "codes"])

    return run


def _pairs(threshold: float):
    """Links between the vectors of one square block: how many each has, and a few that connect them all."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        number, low, high = (k.as_py() for k in (key[0], key[2], key[3]))
        table = table.combine_chunks()
        part = np.asarray(table["chunk"])
        ids, copies = np.asarray(table["first_id"]), np.asarray(table["copies"])
        codes = np.stack(table["codes"].to_pylist())
        vectors = np.stack([np.array(v, dtype=np.float64) for v in table["vector"].to_pylist()])
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        vectors /= np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
        left, right = np.flatnonzero(part == low), np.flatnonzero(part == high)
        near = vectors[left] @ vectors[right].T >= threshold
        near &= ids[left][:, None] < ids[right] if low == high else True
        i, j = np.nonzero(near)
        i, j = left[i], right[j]
        # A pair counts in the first table that puts it in one bucket.
        new = ~(codes[i, :number] == codes[j, :number]).any(axis=1)
        i, j = i[new], j[new]
        found = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        # Each linked vector names one partner, so that labels spread without listing every pair.
        label = spread_labels(len(ids), i, j)
        has = np.flatnonzero(found > 0)
        return pa.table({"first_id": ids[has], "found": found[has].astype(np.int64), "other": ids[label[has]]})

    return run


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.95,
                 recall: float = 0.995, bucket_rows: int = 32, seed: int = 7) -> DataFrame:
    """Link vectors with a cosine of at least ``threshold``.

    Returns one row per vector: vec_id, n_links (other vectors linked
    directly), component_id (smallest id reachable), kept (is that id).
    Null, empty and zero vectors, and those with a null or non-finite
    component, link with nothing; vectors of different lengths never link.
    Rows with a null id are left out. Other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.filter("vec_id is not null")
    usable = F.expr("""size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))
                       and exists(vector, x -> x <> 0)""")
    rows = rows.withColumn("same", F.when(usable, F.sha2(F.array_join(F.transform("vector", lambda x: x + F.lit(0.0)), " "), 256)))
    classes = saved(rows.filter("same is not null").groupBy("same").agg(
        F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector")), "vectors")
    count = classes.count()
    bits = max(4, round(math.log2(max(count, 1) / bucket_rows + 1)))
    tables = tables_needed(bits, threshold, recall)
    coded = saved(classes.select("first_id", "copies", "vector").mapInArrow(
        _codes(bits, tables, seed), "first_id long, copies long, vector array<double>, codes array<int>"), "vectors")
    placed = coded.select("first_id", F.size("vector").alias("dims"), F.posexplode("codes").alias("number", "code"))
    bucket = ["number", "dims", "code"]
    sizes = placed.groupBy(*bucket).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").withColumn(
        "chunks", F.ceil(F.col("n") / BLOCK_ROWS).cast("int"))
    chunk = F.pmod(F.xxhash64("first_id"), F.col("chunks")).cast("int")
    blocks = (placed.join(sizes, bucket).withColumn("chunk", chunk)
              .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
              .select("first_id", "number", F.xxhash64("dims", "code").alias("bucket"), "chunk",
                      F.least("chunk", "with").alias("low"), F.greatest("chunk", "with").alias("high")))
    found = saved(blocks.join(coded, "first_id").groupBy("number", "bucket", "low", "high").applyInArrow(
        _pairs(threshold), "first_id long, found long, other long"), "vectors")
    groups = connected_components(found.select(F.col("first_id").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("first_id").agg(F.sum("found").alias("found"))
    classes = (classes.select("same", "first_id", "copies").join(links, "first_id", "left")
               .join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
               .select("same", (F.coalesce("found", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component_id", "first_id").alias("component_id")))
    return rows.select("vec_id", "same").join(classes, "same", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"))
