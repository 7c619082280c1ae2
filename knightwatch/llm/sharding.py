"""Range sharding of documents into shards of nearly equal bytes.

Documents are ordered by a hash of their text and then by id, so equal texts
stand together. Splitters for the order come from a sample in which a document
is as likely as it is large; equal texts stay in one range unless they alone
outweigh it, and then splitters inside the group divide it. Running sizes in
each range, and the ranges' totals, give every document its exact place.

Equal texts also share a shard. The few groups that weigh much are dealt out
first, the largest to the emptiest shard; the rest, in order, fills what room
the shards have left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from knightwatch.llm.components import saved

ROWS_PER_RANGE = 200_000
HEAVY = 100  # a group is heavy from this part of a shard on, so there are at most that many a shard


def range_number(key: Column, borders: list[Column]) -> Column:
    """How many of the ascending ``borders`` are at most ``key``, by binary search."""
    if not borders:
        return F.lit(0)
    steps = [1 << i for i in reversed(range(len(borders).bit_length()))]
    array = F.array(*borders)
    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda at, by: F.when(
        (at + by <= F.lit(len(borders))) & (F.get(array, at + by - 1) <= key), at + by).otherwise(at))


def _splitters(keyed: DataFrame, ranges: int, total: int, per_range: int = 32) -> list[tuple[int, int]]:
    """At most ``ranges - 1`` boundaries (text hash, document id) at quantiles of the sampled keys."""
    draw = F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1 << 40)) / F.lit(float(1 << 40))
    chance = F.col("size") * F.lit(ranges * per_range / max(total, 1))
    sample = sorted((r[0], r[1]) for r in keyed.filter(draw < chance).select("text_hash", "doc_id").collect())
    cuts = [sample[i * len(sample) // ranges] for i in range(1, ranges)] if sample else []
    inner = {h for h in (a[0] for a, b in zip(cuts, cuts[1:], strict=False) if a[0] == b[0])}
    least = -(1 << 63)
    return sorted({(h, d) for h, d in cuts if h in inner} | {(h, least) for h, _ in cuts}
                  | {(h + 1, least) for h in inner if h < (1 << 63) - 1})


def _dealt_groups(keyed: DataFrame, shards: int, total: int) -> tuple[list[tuple[int, int]], list[int]]:
    """The heavy groups of equal texts that fit a shard, each with its shard, and the bytes each shard then holds."""
    size = F.sum("size").alias("bytes")
    heavy = (F.col("bytes") * F.lit(HEAVY * shards) > F.lit(total)) & (F.col("bytes") * F.lit(shards) <= F.lit(total))
    groups = keyed.groupBy("text_hash").agg(size, F.count(F.lit(1)).alias("n")).filter(heavy & (F.col("n") > 1)).collect()
    held, places = [0] * shards, []
    for row in sorted(groups, key=lambda r: (-r["bytes"], r["text_hash"])):
        emptiest = held.index(min(held))
        held[emptiest] += row["bytes"]
        places.append((row["text_hash"], emptiest))
    return places, held


def shard(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Give every document a shard from 0 to ``shards - 1``, with shards of nearly equal bytes.

    A document's size is its text's UTF-8 bytes (null: none) plus 1. Returns
    doc_id, size, text_crc32, shard, slot (place in the shard, without gaps).
    Equal texts share a shard unless together they are larger than one. Ids must
    be distinct; other columns of ``docs`` are ignored.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    keyed = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    keyed = saved(keyed, "shards")
    rows, total = keyed.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    cuts = _splitters(keyed, max(8 * shards, rows // ROWS_PER_RANGE), total)
    border = [F.struct(F.lit(h).cast("long").alias("h"), F.lit(d).cast("long").alias("d")) for h, d in cuts]
    part = range_number(F.struct(F.col("text_hash").alias("h"), F.col("doc_id").alias("d")), border)
    keyed = keyed.withColumn("part", part)

    places, held = _dealt_groups(keyed, shards, total)
    dealt = docs.sparkSession.createDataFrame(places, "text_hash long, dealt int")
    keyed = keyed.join(F.broadcast(dealt), "text_hash", "left").withColumn("rest", F.when(F.col("dealt").isNull(), F.col("size")).otherwise(0))
    room = [max(total / shards - bytes_held, 0) for bytes_held in held]
    ends = [sum(room[: i + 1]) for i in range(shards - 1)]

    in_order = Window.partitionBy("part").orderBy("text_hash", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    group = Window.partitionBy("part", "text_hash")
    sizes = keyed.groupBy("part").agg(F.sum("rest").alias("bytes"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("before"))
    placed = (keyed.withColumn("inside", F.coalesce(F.sum("rest").over(in_order), F.lit(0)))
              .withColumn("group_start", F.min("inside").over(group)).withColumn("group_bytes", F.sum("rest").over(group))
              .join(F.broadcast(sizes), "part"))
    light = F.col("group_bytes") * F.lit(HEAVY * shards) <= F.lit(total)
    start = F.col("before") + F.when(light, F.col("group_start")).otherwise(F.col("inside"))
    stretch = sum(room) / max(total - sum(held), 1)
    placed = saved(placed.select(
        "doc_id", "size", "text_crc32", "text_hash", "part",
        F.coalesce("dealt", range_number(start * F.lit(float(stretch)), [F.lit(float(end)) for end in ends])).alias("shard")), "shards")

    counts = placed.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("shard", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("text_hash", "doc_id")) - 1
    return (placed.withColumn("place", place).join(F.broadcast(counts), ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("earlier") + F.col("place")).cast("long").alias("slot")))

