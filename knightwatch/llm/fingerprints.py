"""SimHash fingerprints of documents, and the search for fingerprints within a Hamming radius.

A document's terms are its pairs of neighbouring words; each votes on all 128
bits with the signs of its hash and a weight that grows with the logarithm of
its count. The search counts the differing bits of every query with every
different fingerprint, in blocks, so it misses no pair within the radius.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knightwatch.llm.sharding import range_number
from knightwatch.llm.text import mix, words

RANGE_BYTES = 16_000_000
BITS = 128
#: Texts that share three quarters of their five-word shingles differ in up to 24 bits, unrelated ones in 33 or more.
NEAR_COPY_BITS = 24
#: Fingerprints and queries that one task compares at a time.
BLOCK, QUERY_BLOCK = 50_000, 500_000


def fingerprints(texts: list[str]) -> np.ndarray:
    """The fingerprint of each text as 16 bytes; texts without words have all bits clear."""
    word, at = words(pa.array(texts, pa.large_string()))
    pair = mix(word[:-1] * np.uint64(0xD6E8FEB86659FD93) + word[1:]) if len(word) > 1 else word[:0]
    out = np.zeros((len(texts), BITS // 8), dtype=np.uint8)
    for i, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist(), strict=True)):
        if a == b:
            continue
        term, count = np.unique(pair[a : b - 1] if b - a > 1 else word[a:b], return_counts=True)
        both = np.stack([term, mix(term + np.uint64(1))], axis=1)
        sign = np.unpackbits(both.view(np.uint8), axis=1).astype(np.float32)
        weight = 1 + np.log(count.astype(np.float32))
        out[i] = np.packbits(2 * (weight @ sign) > weight.sum())
    return out


def _with_next(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in order of range and id: fingerprint each document, its edited text and its neighbour."""
    held: list[tuple] = []

    def done(rows: list[tuple]) -> pa.RecordBatch:
        pairs = [(a, b) for a, b in zip(rows, rows[1:], strict=False) if a[0] == b[0]]
        edited = []
        for (_, _, text, _), (_, _, after, _) in pairs:
            half = len(text) // 2
            edited.append(text[: len(text) - half] + after[:half])
        own, changed = fingerprints([r[2] for r in rows]), fingerprints(edited)
        at = [i for i, (a, b) in enumerate(zip(rows, rows[1:], strict=False)) if a[0] == b[0]]
        near = lambda x, y: 1 - np.unpackbits(x ^ y, axis=1).sum(axis=1) / BITS if len(x) else np.zeros(0)
        mine, others = own[at], own[[i + 1 for i in at]]
        return pa.record_batch(
            [pa.array([a[1] for a, _ in pairs], pa.int64()), pa.array([len(a[2]) for a, _ in pairs], pa.int64()),
             pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
             pa.array([x.tobytes().hex() for x in mine], pa.string()),
             pa.array([x.tobytes().hex() for x in changed], pa.string()),
             pa.array(near(mine, changed)), pa.array(near(mine, others))],
            ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    size = 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            held.append(row)
            size += len(row[2])
            if size > 1_000_000:
                yield done(held)
                held, size = held[-1:], len(row[2])
    if len(held) > 1:
        yield done(held)


def neighbour_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint each document, and an edited text whose later half comes from the next document.

    The next document is that of the next larger id (after the last: the
    first). The last floor(n_chars / 2) characters are replaced by as many from
    the next text's beginning, or all it has. Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint (hexadecimal), near_edited,
    near_next (share of equal bits). Null texts count as empty. Rows with a
    null id are left out; ids must be distinct. Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
                       ).filter("doc_id is not null")
    volume = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = 1 + volume // RANGE_BYTES
    cuts = docs.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)] or [0.5], 10_000)).first()[0] or []
    docs = docs.withColumn("part", range_number(F.col("doc_id"), [F.lit(c).cast("long") for c in sorted(set(cuts))]))
    firsts = sorted((r["part"], r["doc_id"]) for r in docs.groupBy("part").agg(F.min("doc_id").alias("doc_id")).collect())
    # A range's last document needs the first one of the next range (of the first range, after the last).
    back = docs.sparkSession.createDataFrame(
        [(doc, firsts[i - 1][0]) for i, (_, doc) in enumerate(firsts)], "doc_id long, before int")
    rows = docs.join(F.broadcast(back), "doc_id", "left").select(
        F.explode(F.when(F.col("before").isNull(), F.array(F.struct("part", F.lit(0).alias("last")))).otherwise(
            F.array(F.struct("part", F.lit(0).alias("last")), F.struct(F.col("before").alias("part"), F.lit(1).alias("last")))
        )).alias("to"), "doc_id", "text")
    rows = rows.select("to.part", "doc_id", "text", "to.last").repartition("part").sortWithinPartitions("part", "last", "doc_id")
    return rows.mapInArrow(_with_next, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                       "edited_fingerprint string, near_edited double, near_next double")


def _near_pairs(radius: int):
    """Compares all queries (a, b) of a group with all its fingerprints (other_a, other_b)."""
    def run(asked: pa.Table, held: pa.Table) -> pa.Table:
        a, b, other_a, other_b = (t.column(c).to_numpy().view(np.uint64) for t, c in (
            (asked, "a"), (asked, "b"), (held, "other_a"), (held, "other_b")))
        query, other = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for i in range(len(a)):
            near = np.flatnonzero(np.bitwise_count(other_a ^ a[i]) + np.bitwise_count(other_b ^ b[i]) <= radius)
            query.append(np.full(len(near), i))
            other.append(near)
        asked, held = asked.take(np.concatenate(query)), held.take(np.concatenate(other))
        return pa.table({"a": asked["a"], "b": asked["b"], "other_a": held["other_a"], "other_b": held["other_b"]})
    return run


def within_radius(queries: DataFrame, prints: DataFrame, radius: int = 6) -> DataFrame:
    """For each query fingerprint, the documents whose fingerprint differs in at most ``radius`` bits.

    Both tables have doc_id and fingerprint (32 hexadecimal digits). Returns
    fingerprint, n_near (rows of ``prints`` within the radius) and near_ids
    (their ids, ascending). Equal fingerprints are compared once; null ones are
    left out.
    """
    half = lambda i: F.conv(F.substring("fingerprint", i, 16), 16, -10).cast("long")
    ids = (prints.filter("fingerprint is not null").groupBy("fingerprint").agg(F.collect_list("doc_id").alias("ids"))
           .select(half(1).alias("other_a"), half(17).alias("other_b"), "ids"))
    asked = queries.filter("fingerprint is not null").select("fingerprint").distinct().select(half(1).alias("a"), half(17).alias("b"))
    blocks, query_blocks = 1 + prints.count() // BLOCK, 1 + queries.count() // QUERY_BLOCK
    # Every block of queries meets every block of fingerprints in one group.
    asked = asked.select("a", "b", F.pmod(F.hash("a", "b"), F.lit(query_blocks)).alias("query_block"),
                         F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    held = ids.select("other_a", "other_b", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block"),
                      F.pmod(F.hash("other_a", "other_b"), F.lit(blocks)).alias("block"))
    found = asked.groupBy("block", "query_block").cogroup(held.groupBy("block", "query_block")).applyInArrow(
        _near_pairs(radius), "a long, b long, other_a long, other_b long")
    near = (found.join(ids, ["other_a", "other_b"])
            .groupBy("a", "b").agg(F.array_sort(F.flatten(F.collect_list("ids"))).alias("near_ids")))
    digits = F.lower(F.concat(*(F.lpad(F.hex(c), 16, "0") for c in ("a", "b"))))
    return near.select(digits.alias("fingerprint"), F.size("near_ids").cast("long").alias("n_near"), "near_ids")
