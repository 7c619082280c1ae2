"""Cross-entropy difference of documents under a target and a background model.

Both models are bigram models over one vocabulary of hashed words, with the
uniform distribution mixed in. The background is all documents, the target the
documents that meet a given condition. What is shuffled are counts: each block
of documents sends every distinct word pair once, to where its first word is
counted, and gets back how often both occur. First words frequent enough to
weigh down one bucket are counted beforehand, and their pairs are spread by the
whole pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knightwatch.llm.components import saved
from knightwatch.llm.text import blocks, mix, packed, unpacked, words

VOCABULARY_BITS = 24
TOKENS_PER_BUCKET = 1_500_000
FREQUENT_SHARE = 1 / 2048
BITMAP_WORDS = 1 << 19
EXACT_WORDS = 1 << 22  # of 64 ids each, broadcast to all tasks
_TYPE = ("bucket long, block long, doc_id array<long>, n array<long>, target array<boolean>, owner binary, "
         "times binary, keys binary, near binary, far_context binary, near_context binary")
_ARROW = pa.schema([("bucket", pa.int64()), ("block", pa.int64()), ("doc_id", pa.list_(pa.int64())),
                    ("n", pa.list_(pa.int64())), ("target", pa.list_(pa.bool_())),
                    *((c, pa.binary()) for c in ("owner", "times", "keys", "near", "far_context", "near_context"))])


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vocabulary ids of all words, the id of the word before each, and where texts begin.

    Word ids start at 1; a text's first word follows id 0.
    """
    word, at = words(texts)
    token = ((word >> np.uint64(64 - VOCABULARY_BITS)) | np.uint64(1)).astype(np.int64)
    context = np.concatenate(([0], token[:-1]))[: len(token)]
    context[at[:-1][at[:-1] < len(token)]] = 0
    return token, context, at


def _frequent(known: np.ndarray | None):
    """Counts of context words by block: of the known ones, or of all that are frequent in the block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in blocks(batch.column(0)):
                _, context, at = _tokens(batch.column(0).slice(first, last - first))
                target = np.repeat(np.asarray(batch.column(1).slice(first, last - first).cast(pa.int8())), np.diff(at))
                found, where = np.unique(context, return_inverse=True)
                every = np.bincount(where, minlength=len(found))
                near = np.bincount(where, target, minlength=len(found)).astype(np.int64)
                keep = np.isin(found, known) if known is not None else every >= len(context) * FREQUENT_SHARE
                yield pa.record_batch([pa.array(c[keep]) for c in (found, every, near)], ["word", "far", "near"])

    return run


def _pair_rows(buckets: int, frequent: np.ndarray):
    """Per block: its documents and who holds which word pair; and each distinct pair once, with its counts, by bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 32
        for batch in batches:
            for first, last in blocks(batch.column(1)):
                part = batch.slice(first, last - first)
                token, context, at = _tokens(part.column(1))
                target = np.asarray(part.column(2).to_numpy(zero_copy_only=False), dtype=bool)
                pairs = context << VOCABULARY_BITS | token
                order = np.argsort(pairs, kind="stable")
                doc = np.repeat(np.arange(last - first), np.diff(at))[order]
                keys, start, times = np.unique(pairs[order], return_index=True, return_counts=True)
                near = np.diff(np.concatenate(([0], np.cumsum(target[doc])))[np.append(start, len(doc))])
                context = keys >> VOCABULARY_BITS
                bucket = mix(np.where(np.isin(context, frequent), keys, context).astype(np.uint64)) % np.uint64(buckets)
                dealt = np.argsort(bucket, kind="stable")
                keys, start, times, near = keys[dealt], start[dealt], times[dealt], near[dealt]
                owner = doc[np.repeat(start - np.cumsum(times) + times, times) + np.arange(len(doc))]
                rows = [{"bucket": block % buckets, "block": block, "doc_id": part.column(0).to_pylist(), "n": np.diff(at),
                         "target": target, "owner": packed(owner), "times": packed(times)}]
                ends = np.searchsorted(bucket[dealt], np.arange(buckets + 1, dtype=np.uint64))
                for b in np.flatnonzero(np.diff(ends)).tolist():
                    own = slice(ends[b], ends[b + 1])
                    rows.append({"bucket": b, "block": block, "keys": packed(np.diff(keys[own], prepend=0)),
                                 "times": packed(times[own]), "near": packed(near[own])})
                yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)
                block += 1

    return run


def _pair_counts(frequent: np.ndarray, far_of: np.ndarray, near_of: np.ndarray):
    """For one bucket: how often each block's pairs and their first words occur in all documents and in the target."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        docs, rest = table.filter(table["keys"].is_null()), table.filter(table["keys"].is_valid())
        if not rest.num_rows:
            return docs
        keys = [np.cumsum(unpacked(k), dtype=np.uint64).view(np.int64) for k in rest["keys"].to_pylist()]
        cuts = np.cumsum([len(k) for k in keys])[:-1]
        key = np.concatenate(keys)
        times, own = (np.concatenate([unpacked(v) for v in rest[c].to_pylist()]) for c in ("times", "near"))

        def counted(value: np.ndarray) -> list[np.ndarray]:
            _, where = np.unique(value, return_inverse=True)
            return [np.bincount(where, weight)[where].astype(np.int64) for weight in (times, own)]

        far_pair, near_pair = counted(key)
        context = key >> VOCABULARY_BITS
        far, near = counted(context)
        if len(frequent):
            at = np.minimum(np.searchsorted(frequent, context), len(frequent) - 1)
            known = frequent[at] == context
            far, near = np.where(known, far_of[at], far), np.where(known, near_of[at], near)
        rows = [{"bucket": bucket, "block": block, "times": packed(a), "near": packed(b), "far_context": packed(c), "near_context": packed(d)}
                for bucket, block, a, b, c, d in zip(rest["bucket"].to_pylist(), rest["block"].to_pylist(), *(
                    np.split(v, cuts) for v in (far_pair, near_pair, far, near)), strict=True)]
        return pa.concat_tables([docs, pa.Table.from_pylist(rows, schema=_ARROW)])

    return run


def _scores(mass: float):
    """Mean losses of a block's documents from the counts of all buckets. A token does not count as evidence for itself."""
    uniform = mass / (1 << VOCABULARY_BITS)

    def run(table: pa.Table) -> pa.Table:
        docs = table.filter(table["doc_id"].is_valid()).to_pylist()[0]
        rest = table.filter(table["doc_id"].is_null()).sort_by("bucket")
        n = np.array(docs["n"], dtype=np.int64)
        near_sum, far_sum = np.zeros(len(n)), np.zeros(len(n))
        if rest.num_rows:
            far_pair, near_pair, far, near = (
                np.concatenate([unpacked(v) for v in rest[c].to_pylist()]).astype(np.int64)
                for c in ("times", "near", "far_context", "near_context"))
            times, owner = unpacked(docs["times"]).astype(np.int64), unpacked(docs["owner"]).astype(np.int64)
            far_loss = np.log(far - 1 + mass) - np.log(far_pair - 1 + uniform)
            outside, inside = (np.log(np.maximum(near - own, 0) + mass) - np.log(np.maximum(near_pair - own, 0) + uniform)
                               for own in (0, 1))
            far_sum = np.bincount(owner, np.repeat(far_loss, times), len(n))
            target = np.array(docs["target"], dtype=bool)
            near_sum = np.where(target, *(np.bincount(owner, np.repeat(v, times), len(n)) for v in (inside, outside)))
        some = np.maximum(n, 1)
        return pa.table({"doc_id": pa.array(docs["doc_id"], pa.int64()), "n_tokens": n, "target_loss": near_sum / some,
                         "background_loss": far_sum / some})

    return run


def mark_documents(docs: DataFrame, ids: DataFrame, name: str = "target") -> DataFrame:
    """``docs`` with a column ``name``: whether the document's id is in ``ids``. Both tables have doc_id.

    Texts stay where they are: every task gets the listed ids, one bit each. If
    they are so many and so far apart that this takes more than ``EXACT_WORDS``
    words, texts whose id may be listed are shuffled. A bitmap of hashed ids, of
    the same size for any number of them, passes over the rest; an exact join
    then decides. Repeated and null ids in ``ids`` change nothing.
    """
    own = F.col("doc_id").cast("long")
    word, bit = F.shiftright(own, 6), own.bitwiseAND(F.lit(63)).cast("int")
    listed = (ids.filter(own.isNotNull()).select(word.alias("word"), bit.alias("bit"))
              .groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")))
    if listed.count() <= EXACT_WORDS:
        return docs.withColumn("word", word).join(F.broadcast(listed), "word", "left").select(
            *docs.columns, F.coalesce(F.getbit("bits", bit) == 1, F.lit(False)).alias(name))
    code = F.xxhash64(F.col("doc_id").cast("long"))
    word, bit = F.pmod(code, F.lit(BITMAP_WORDS)), F.pmod(F.shiftrightunsigned(code, 32), F.lit(64)).cast("int")
    ids = ids.select(F.col("doc_id").cast("long").alias("listed")).filter("listed is not null").distinct()
    bitmap = (ids.select(F.col("listed").alias("doc_id")).select(word.alias("word"), bit.alias("bit"))
              .groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")))
    looked_up = docs.withColumn("word", word).join(F.broadcast(bitmap), "word", "left")
    maybe = F.coalesce(F.getbit("bits", bit) == 1, F.lit(False))
    hits = looked_up.filter(maybe).select(docs.columns).join(ids, F.col("doc_id").cast("long") == F.col("listed"), "left")
    hits = saved(hits.select(*docs.columns, F.col("listed").isNotNull().alias(name)), "marked")
    return looked_up.filter(~maybe).select(*docs.columns, F.lit(False).alias(name)).unionByName(hits)


def cross_entropy_difference(docs: DataFrame, target: Column, mass: float = 50.0, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """Score documents by how much better a target model predicts them than the whole corpus does.

    ``target`` is a condition on ``docs`` that names the target documents (null:
    none of them); ``mark_documents`` makes one from a table of ids. Returns one row per document: doc_id, n_tokens, target_loss and
    background_loss (nats per word), score (target minus background: the lower,
    the closer to the target). Null, empty and blank texts have no words and
    null losses. Rows with a null id are left out.
    Without target documents the target model is uniform. ``mass`` is the
    weight of the uniform distribution in counts.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                       F.coalesce(target, F.lit(False)).alias("target")).filter("doc_id is not null")
    volume = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def counts(known: np.ndarray | None) -> DataFrame:
        return (docs.select("text", "target").mapInArrow(_frequent(known), "word long, far long, near long")
                .groupBy("word").agg(F.sum("far").alias("far"), F.sum("near").alias("near")))

    total = F.lit(volume / 8 * FREQUENT_SHARE)
    often = np.array([r["word"] for r in counts(None).filter(F.col("far") >= total).select("word").collect()], dtype=np.int64)
    rows = sorted(tuple(r) for r in counts(often).collect()) if len(often) else []
    frequent, far_of, near_of = (np.array([r[i] for r in rows], dtype=np.int64) for i in range(3))
    scored = (docs.mapInArrow(_pair_rows(1 + volume // (6 * TOKENS_PER_BUCKET), frequent), _TYPE)
              .groupBy("bucket").applyInArrow(_pair_counts(frequent, far_of, near_of), _TYPE)
              .groupBy("block").applyInArrow(
                  _scores(mass), "doc_id long, n_tokens long, target_loss double, background_loss double"))
    near, far = (F.when(F.col("n_tokens") > 0, F.col(c)) for c in ("target_loss", "background_loss"))
    return scored.select("doc_id", "n_tokens", near.alias("target_loss"), far.alias("background_loss"),
                         (near - far).alias("score"))
