"""Sparse multinomial logistic regression on hashed character n-grams with TF-IDF weights.

A text's features are the mean TF-IDF weights over all its n-gram positions, so
scoring a document is one table lookup per position, whatever its length.
Weights are trained with follow-the-regularised-leader and elastic-net
penalties on a bounded sample; a temperature fitted on a part of the sample
that training does not see calibrates the probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knightwatch.llm.text import blocks, mix

BINS = 1 << 16
ORDERS = (2, 3)
SCALE = 100.0
_BREAK = 0xD800


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as code points, each one between two breaks, and the position after each break."""
    strings = pc.fill_null(texts, "").to_pylist()
    whole = "\ud800" + "\ud800".join(strings) + "\ud800"
    codes = np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return codes, np.concatenate(([1], 1 + np.cumsum([len(s) + 1 for s in strings])))


@lru_cache(maxsize=1)
def lower_letters() -> np.ndarray:
    """Each code point's lower-case letter; a blank for all that are no letters."""
    table = np.full(0x110000, 0x20, dtype=np.uint32)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            table[i] = ord(c.lower()[0])
    table[_BREAK] = _BREAK
    return table


def ngram_bins(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, the hashed n-gram at every position, and which n-grams lie in one text."""
    value = codes.astype(np.uint64) + np.uint64(1)
    inner = codes != _BREAK
    key, whole = value, inner
    for order in range(2, max(ORDERS) + 1):
        n = len(codes) - order + 1
        key = key[:n] * np.uint64(0xD6E8FEB86659FD93) + value[order - 1 :]
        whole = whole[:n] & inner[order - 1 :]
        if order in ORDERS:
            yield (mix(key) >> np.uint64(48)).astype(np.int32), whole


def document_ngrams(codes: np.ndarray, at: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each text's distinct n-gram bins and their share of its n-gram positions."""
    orders = list(ngram_bins(codes))
    for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
        found = np.concatenate([bins[a:b][whole[a:b]] for bins, whole in orders])
        counts = np.bincount(found, minlength=BINS) if len(found) > BINS // 8 else None
        present, n = (np.flatnonzero(counts), counts[counts > 0]) if counts is not None else np.unique(
            found, return_counts=True)
        yield present.astype(np.int32), n / max(len(found), 1)


def document_frequencies(docs: DataFrame, fold: Callable[[], np.ndarray] | None) -> np.ndarray:
    """Inverse document frequencies of all bins over every row of ``docs`` (text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, held = np.zeros(BINS, dtype=np.int64), np.zeros(BINS, dtype=bool)
        for batch in batches:
            for first, last in blocks(batch.column(0)):
                codes, at = code_points(batch.column(0).slice(first, last - first))
                orders = list(ngram_bins(fold()[codes] if fold else codes))
                for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
                    held[:] = False
                    for bins, whole in orders:
                        held[bins[a:b][whole[a:b]]] = True
                    total += held
        some = np.flatnonzero(total)
        yield pa.record_batch([pa.array(some, pa.int64()), pa.array(total[some])], ["bin", "n"])

    counts = docs.select("text").mapInArrow(run, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n")).toArrow()
    seen = np.zeros(BINS)
    seen[np.asarray(counts["bin"])] = np.asarray(counts["n"])
    return np.log((1 + docs.count()) / (1 + seen)) + 1


def sample_features(sample: DataFrame, fold: Callable[[], np.ndarray] | None) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """(label, bins, shares) of each row of a bounded sample (text, label)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in blocks(batch.column(0)):
                codes, at = code_points(batch.column(0).slice(first, last - first))
                rows = list(document_ngrams(fold()[codes] if fold else codes, at))
                yield pa.record_batch([batch.column(1).slice(first, last - first),
                                       pa.array([r[0] for r in rows], pa.list_(pa.int32())),
                                       pa.array([r[1] for r in rows], pa.list_(pa.float64()))], ["label", "bins", "shares"])

    table = sample.select("text", "label").mapInArrow(run, "label string, bins array<int>, shares array<double>").toArrow()
    return [(label.as_py(), np.asarray(b.values), np.asarray(s.values)) for label, b, s in zip(
        *(table[c] for c in ("label", "bins", "shares")), strict=True)]


@dataclass
class LinearModel:
    """Class labels and, for every bin, what one n-gram position adds to each class's logit."""

    labels: list[str]
    weights: np.ndarray

    def probabilities(self, codes: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Class probabilities of each text."""
        sums = np.zeros((len(at) - 1, len(self.labels)))
        n = np.zeros(len(at) - 1)
        for bins, whole in ngram_bins(codes):
            where = np.flatnonzero(whole)
            start = np.searchsorted(where, at)
            some = np.flatnonzero(np.diff(start))
            if len(some):
                found = bins[where]
                for k in range(len(self.labels)):
                    sums[some, k] += np.add.reduceat(self.weights[k][found], start[some], dtype=np.float64)
                n += np.diff(start)
        return softmax(sums / np.maximum(n, 1)[:, None])


def softmax(logits: np.ndarray) -> np.ndarray:
    grown = np.exp(logits - logits.max(axis=1, keepdims=True))
    return grown / grown.sum(axis=1, keepdims=True)


def train(rows: list[tuple[str, np.ndarray, np.ndarray]], idf: np.ndarray, epochs: int = 4, rate: float = 0.3,
          smooth: float = 1.0, lasso: float = 0.02, ridge: float = 0.02, seed: int = 3) -> LinearModel:
    """Fit the model on four fifths of ``rows`` and its temperature on the rest."""
    labels = sorted({r[0] for r in rows})
    order = np.random.default_rng(seed).permutation(len(rows))
    hold, fit = (order[::5], np.delete(order, np.s_[::5])) if len(rows) >= 50 else (order, order)
    z, n = np.zeros((BINS, len(labels))), np.zeros((BINS, len(labels)))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        return np.where(np.abs(z[at]) > lasso, (np.sign(z[at]) * lasso - z[at]) / ((smooth + np.sqrt(n[at])) / rate + ridge), 0)

    for _ in range(epochs):
        for i in fit:
            label, bins, shares = rows[i]
            x = SCALE * shares * idf[bins]
            w = weights(bins)
            error = softmax((x @ w)[None])[0]
            error[labels.index(label)] -= 1
            gradient = x[:, None] * error
            squares = gradient * gradient
            z[bins] += gradient - (np.sqrt(n[bins] + squares) - np.sqrt(n[bins])) / rate * w
            n[bins] += squares
    final = weights(slice(None)) * idf[:, None] * SCALE
    logits = np.stack([shares @ final[bins] for _, bins, shares in (rows[i] for i in hold)])
    truth = np.array([labels.index(rows[i][0]) for i in hold])

    def loss(temperature: float) -> float:
        return -np.log(softmax(logits / temperature)[np.arange(len(truth)), truth] + 1e-12).mean()

    best = min(np.geomspace(0.05, 20, 121).tolist(), key=loss)
    return LinearModel(labels, np.ascontiguousarray((final / best).T.astype(np.float32)))
