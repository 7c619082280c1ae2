"""Packing token sequences of documents into windows of fixed length with little padding.

Documents are cut into full windows and one remainder. How the remainders fill
windows depends only on how many there are of each length, so the plan is made
on that histogram, whose size is the window's: all combinations of two or three
lengths that fill a window are enumerated, non-negative least squares gives how
often each is used, and what rounding leaves over is packed greedily. Spark
then places every piece by its rank among those of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from knightwatch.llm.bpe import BLOCK_BYTES, Encoder, read_ranks, token_lists
from knightwatch.llm.components import saved
from knightwatch.llm.text import blocks

RANKED_TOGETHER = 500_000


def _pieces(tokens: list[bytes], special: str | None, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokens, special)
        end = np.zeros(1, dtype=np.int32)
        for batch in batches:
            for first, last in blocks(batch.column(1), BLOCK_BYTES):
                part = batch.slice(first, last - first)
                rows = []
                for doc, ids in zip(part.column(0).to_pylist(), token_lists(encoder, part.column(1)), strict=True):
                    ids = np.concatenate((ids, end)).astype("<u4")
                    for start in range(0, len(ids), window):
                        piece = ids[start : start + window]
                        rows.append((doc, start, len(piece), zlib.crc32(piece.tobytes()), len(ids)))
                columns = zip(*rows, strict=True)
                yield pa.record_batch([pa.array(c, pa.int64()) for c in columns],
                                      ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return run


def combinations(window: int) -> np.ndarray:
    """All ways to fill ``window`` with two or three lengths, as ascending rows (0: no piece)."""
    a, b = np.triu_indices(window)
    c = window - a - b
    keep = (c >= b) & (b > 0)
    return np.stack([a[keep], b[keep], c[keep]], axis=1)


def least_squares(filled: np.ndarray, counts: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative repeats of each combination whose lengths come closest to ``counts``.

    Multiplicative updates keep every value non-negative and lower the squared
    error in each step; entry 0 of ``counts`` stands for no piece.
    """
    usable = (counts[filled] > 0) | (filled == 0)
    filled, at = filled[usable.all(axis=1)], np.flatnonzero(usable.all(axis=1))
    out = np.zeros(len(usable))
    if not len(filled):
        return out
    weight = counts.astype(float)
    weight[0] = 0
    x = np.full(len(filled), weight.sum() / (3 * len(filled)))
    goal = weight[filled].sum(axis=1)
    for _ in range(steps):
        used = np.bincount(filled.ravel(), np.repeat(x, 3), minlength=len(counts))
        used[0] = 0
        x *= goal / np.maximum(used[filled].sum(axis=1), 1e-12)
    out[at] = x
    return out


def plan(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Fillings (lengths, repeats) that use exactly ``counts[n]`` pieces of each length ``n``.

    The window is ``len(counts) - 1``. Every filling fits it.
    """
    window = len(counts) - 1
    left = counts.astype(np.int64).copy()
    left[0] = 0
    out = [([window], int(left[window]))] if left[window] else []
    left[window] = 0
    filled = combinations(window)
    repeats = least_squares(filled, left)
    order = np.argsort(-repeats, kind="stable")
    for whole in (np.floor, np.ceil):
        for i in order[repeats[order] > 1e-3].tolist():
            lengths = [n for n in filled[i].tolist() if n]
            times = min(int(whole(repeats[i])), *(int(left[n]) // lengths.count(n) for n in lengths))
            if times:
                out.append((lengths, times))
                for n in lengths:
                    left[n] -= times
    present = [n for n in range(window, 0, -1) if left[n]]
    while present:
        lengths, room, taken = [], window, {}
        for n in present:
            fit = min(room // n, int(left[n]))
            if fit:
                lengths += [n] * fit
                taken[n] = fit
                room -= n * fit
        times = min(int(left[n]) // k for n, k in taken.items())
        out.append((lengths, times))
        for n, k in taken.items():
            left[n] -= times * k
        present = [n for n in present if left[n]]
    return out


def _places(counts: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """The plan as (length, first rank, end rank, first sequence, offset) rows."""
    next_rank = np.zeros(len(counts), dtype=np.int64)
    rows, sequence = [], 0
    for lengths, times in plan(counts):
        offset = 0
        for n in lengths:
            first = int(next_rank[n])
            rows.append((n, first, first + times, sequence, offset))
            next_rank[n] += times
            offset += n
        sequence += times
    return rows


def pack(docs: DataFrame, ranks: str, window: int = 1024, special: str | None = "<|endoftext|>",
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens.

    A document is its token ids and one closing id 0, so null and empty texts
    are one token long. Returns one row per piece: doc_id, start (ids of the
    document before it), length, ids_crc32 (of the little-endian 32-bit ids),
    doc_tokens, sequence_id, offset (place in the sequence, without gaps).
    Other columns of ``docs`` are ignored. An empty table gives no rows.
    """
    spark = docs.sparkSession
    pieces = saved(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        _pieces(read_ranks(ranks), special, window),
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"), "packing")
    groups = 1 + pieces.count() // RANKED_TOGETHER
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    sizes = saved(pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")), "packing")
    counts = np.zeros(window + 1, dtype=np.int64)
    for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    place = spark.createDataFrame(_places(counts), "length long, low long, high long, sequence long, offset long")
    inside = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "start")) - 1
    ranked = pieces.withColumn("inside", inside).join(sizes, ["length", "part"]).withColumn(
        "rank", F.col("before") + F.col("inside"))
    return (ranked.alias("p").join(F.broadcast(place.alias("q")), F.expr(
        "p.length = q.length and p.rank >= q.low and p.rank < q.high"))
        .select("doc_id", "start", "p.length", "ids_crc32", "doc_tokens",
                (F.col("sequence") + F.col("rank") - F.col("low")).alias("sequence_id"), "offset"))
