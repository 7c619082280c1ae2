"""Quality classifier without hand labels.

Simple heuristics vote on each document: good, bad or no opinion. Expectation
maximisation over the votes of all documents estimates how often each
heuristic is right, and so how likely each document is good. These posterior
labels train a hashed linear scorer, which then judges every document by its
whole text. Documents on which the votes themselves are clear keep that verdict
where it is worse than the scorer's, as some faults (one word over and over)
have no n-grams in common.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knightwatch.llm.bpe import LETTER, SIGN, SPACE, char_classes
from knightwatch.llm.linear import code_points, document_frequencies, sample_features, train
from knightwatch.llm.text import blocks, words

#: Per heuristic: the measured share, up to which it votes good, and from which it votes bad.
HEURISTICS = {
    "signs": (0.06, 0.09),  # characters that are no letters, digits or white space
    "repeated_signs": (0.004, 0.03),  # signs that follow the same sign
    "capitals": (0.12, 0.4),  # letters that are capitals
    "loose_signs": (0.004, 0.03),  # signs with white space on both sides
    "repeated_words": (0.08, 0.2),  # words equal to the word before
}
SURE = 0.1
GOOD, BAD = "good", "bad"


def _repeated_words(texts: pa.Array) -> np.ndarray:
    word, at = words(texts)
    same = np.concatenate(([0, 0], np.cumsum(word[1:] == word[:-1])))[: len(word) + 1]
    return (same[at[1:]] - same[np.minimum(at[:-1] + 1, at[1:])]) / np.maximum(np.diff(at), 1)


@lru_cache(maxsize=1)
def _capitals() -> np.ndarray:
    table = np.zeros(0x110000, dtype=bool)
    table[[i for i in range(0x110000) if chr(i).isupper()]] = True
    return table


def vote_patterns(texts: pa.Array, codes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The votes on each text in base three: 0 no opinion, 1 good, 2 bad."""
    kind = char_classes()[codes]
    letter, sign, gap = kind == LETTER, kind == SIGN, kind >= SPACE

    def count(mark: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mark), at)).astype(float)

    n, letters = np.maximum(np.diff(at) - 1, 1), count(letter)
    shares = {"signs": count(sign) / n, "repeated_signs": count(sign & (np.roll(codes, 1) == codes)) / n,
              "capitals": count(_capitals()[codes]) / np.maximum(letters, 1),
              "loose_signs": count(sign & np.roll(gap, 1) & np.roll(gap, -1)) / n,
              "repeated_words": _repeated_words(texts)}
    pattern = np.zeros(len(texts), dtype=np.int64)
    for name, (good, bad) in HEURISTICS.items():
        pattern = pattern * 3 + np.where(shares[name] >= bad, 2, np.where(shares[name] <= good, 1, 0))
    pattern[letters < 20] = 0  # too short to judge by shares
    return pattern


def _votes(name: str):
    """The votes on the texts in the first column, beside the last column, which is called ``name``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in blocks(batch.column(0)):
                part = batch.slice(first, last - first)
                pattern = pa.array(vote_patterns(part.column(0), *code_points(part.column(0))))
                yield pa.record_batch([part.column(part.num_columns - 1), pattern], [name, "pattern"])

    return run


def posterior(patterns: dict[int, int], steps: int = 200) -> dict[int, float]:
    """The chance that a document with each vote pattern is good, from the patterns' counts alone."""
    keys = list(patterns)
    weight = np.array([patterns[k] for k in keys], dtype=float)
    votes = np.array([[k // 3**i % 3 for i in reversed(range(len(HEURISTICS)))] for k in keys])
    table = np.zeros((2, len(HEURISTICS), 3))  # class (good, bad), heuristic, vote
    table[0], table[1] = (0.1, 0.88, 0.02), (0.1, 0.5, 0.4)
    prior = np.array([0.8, 0.2])
    each = np.arange(len(HEURISTICS))
    for _ in range(steps):
        chance = np.stack([np.log(prior[c]) + np.log(table[c][each, votes]).sum(axis=1) for c in (0, 1)], axis=1)
        chance = np.exp(chance - chance.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        mass = chance * weight[:, None]
        prior = (mass.sum(axis=0) + 1) / (mass.sum() + 2)
        for c in (0, 1):
            for v in range(3):
                table[c, :, v] = ((votes == v) * mass[:, [c]]).sum(axis=0) + 0.5
            table[c] /= table[c].sum(axis=1, keepdims=True)
    return dict(zip(keys, chance[:, 0].tolist(), strict=True))


def score_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", per_label: int = 1500) -> DataFrame:
    """One row per document: doc_id, quality (chance that it is good, 0 to 1), kept (at least one half).

    Votes are counted over all documents; the scorer is fitted on about
    ``per_label`` different texts of each posterior label. Null and blank texts have
    quality 0. Where all documents get one label, every other text is kept or
    dropped by that label. Other columns of ``docs`` are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    present = docs.select("text").filter("text is not null")
    # Only a hash of each text comes back from the vote.
    voted = present.select("text", F.xxhash64("text").alias("hash")).mapInArrow(_votes("hash"), "hash long, pattern long")
    rows = voted.groupBy("pattern").agg(
        F.count(F.lit(1)).alias("n"), F.approx_count_distinct("hash").alias("texts")).collect()
    counts = {r["pattern"]: r["n"] for r in rows}
    chance = posterior(counts) if counts else {}
    label = {p: GOOD if c >= 0.5 else BAD for p, c in chance.items() if p and not SURE < c < 1 - SURE}
    texts = {r["pattern"]: r["texts"] for r in rows}
    sizes = {k: sum(texts[p] for p in label if label[p] == k) for k in (GOOD, BAD)}
    model = None
    if all(sizes.values()):
        named = F.create_map(*(F.lit(v) for pair in label.items() for v in pair))
        shares = {k: per_label / n for k, n in sizes.items()}
        share = F.create_map(*(F.lit(v) for pair in shares.items() for v in pair))
        draw = F.pmod(F.xxhash64("text", F.lit("draw")), F.lit(1 << 30)) / F.lit(float(1 << 30))
        # Texts that neither label's share would draw need no vote here.
        drawn = present.filter(draw < max(shares.values())).mapInArrow(_votes("text"), "text string, pattern long")
        sample = drawn.withColumn("label", named[F.col("pattern")]).filter(draw < share[F.col("label")]).dropDuplicates(["text"])
        idf = document_frequencies(docs.filter("text is not null"), None)
        model = train(sample_features(sample, None), idf)
    only = 0.0 if sizes[BAD] and not sizes[GOOD] else 1.0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in blocks(batch.column(1)):
                texts = batch.column(1).slice(first, last - first)
                codes, at = code_points(texts)
                quality = model.probabilities(codes, at)[:, model.labels.index(GOOD)] if model else np.full(last - first, only)
                votes = np.array([chance.get(p, 1.0) for p in vote_patterns(texts, codes, at).tolist()])
                quality = np.where(votes < SURE, np.minimum(quality, votes), quality)
                filled = np.diff(np.concatenate(([0], np.cumsum((codes > 0x20) & (codes != 0xD800))))[at]) > 0
                yield pa.record_batch([batch.column(0).slice(first, last - first), pa.array(np.where(filled, quality, 0.0))],
                                      ["doc_id", "quality"])

    return docs.mapInArrow(run, "doc_id long, quality double").withColumn("kept", F.col("quality") >= 0.5)
