"""Grouping the spellings of a word: a rare word points to a much more common one that is one edit away.

Words are compared by how often they hold each letter. Two words one edit apart
have counts whose squared distance is at most two, and the product of two
blocks' count matrices gives the distances of all their pairs at once. A block
holds the words of one length whose letters fall alike into a few classes, so a
word meets only the blocks that one edit can lead to, and a pair meets once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knightwatch.llm.components import saved
from knightwatch.llm.text import utf8

CLASSES = 6
BLOCK_WORDS = 16_000
COUNTED_TOGETHER = 500_000
PRODUCT_CELLS = 2_000_000
_LOWER = {upper: upper + 32 for upper in range(65, 91)}
# A number for each class of letters; a block's key is their sum over the letters of a word.
_CLASS_KEY = np.random.default_rng(11).integers(1 << 39, 1 << 40, CLASSES)
_LETTER_KEY = _CLASS_KEY[np.arange(256) % CLASSES]
# What one inserted or replaced letter adds to the key, each pair of words taken one way round.
KEY_STEPS = [int(x) for x in [*_CLASS_KEY, *(a - b for a, b in combinations(_CLASS_KEY, 2))]]


def lowered(word: str) -> str:
    """The word with A-Z as a-z, and no other letter changed."""
    return word.lower() if word.isascii() else word.translate(_LOWER)


def _count_words(least_letters: int):
    runs = re.compile(f"[A-Za-zÀ-ÿ]{{{least_letters},}}")

    def table(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"word": list(map(lowered, counts)), "n": list(counts.values())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                counts.update(runs.findall(text or ""))
                if len(counts) > COUNTED_TOGETHER:
                    yield table(counts)
                    counts.clear()
        if counts:
            yield table(counts)

    return run


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words' letters as one array of code points below 256, and where each word begins."""
    data, ends = utf8(words)
    lead = data == 0xC3  # of the two bytes of U+00C0 to U+00FF
    codes = data + np.uint8(0x40) * np.concatenate(([False], lead[:-1]))
    return codes[~lead], ends - np.concatenate(([0], np.cumsum(lead)))[ends]


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            codes, ends = _letters(batch.column("word"))
            key = np.add.reduceat(_LETTER_KEY[codes], ends[:-1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(key)], names=["word", "n", "key"])


def one_edit_apart(codes: np.ndarray, ends: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Which pairs (i, j) of distinct words differ by one inserted, deleted or replaced letter."""
    size = np.diff(ends)
    longest = np.maximum(size[i], size[j])
    width = int(size.max(initial=0)) + 1
    place = np.arange(len(codes)) - np.repeat(ends[:-1], size)
    row = np.repeat(np.arange(len(size)), size)
    agreed = np.zeros(len(i), dtype=np.int64)
    for column in (place, np.repeat(size, size) - 1 - place):  # from the front, then from the back
        lines = np.zeros((len(size), width), dtype=np.uint8)
        lines[row, column] = codes
        differs = lines[i] != lines[j]
        differs[:, -1] = True
        agreed += differs.argmax(axis=1)
    return (agreed >= longest - 1) & (np.abs(size[i] - size[j]) <= 1)


def near_pairs(words: pa.Array, home: np.ndarray, inner: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs one edit apart of each visiting and each home word, and, if ``inner``, of the home words."""
    codes, ends = _letters(words)
    size = np.diff(ends)
    used = np.bincount(codes, minlength=256) > 0
    letters = int(used.sum())
    cell = np.repeat(np.arange(len(size)) * letters, size) + (np.cumsum(used) - 1)[codes]
    counts = np.bincount(cell, minlength=len(size) * letters).reshape(-1, letters).astype(np.float32)
    norm = (counts * counts).sum(axis=1)
    at = np.flatnonzero(home)
    others = np.arange(len(size)) if inner else np.flatnonzero(~home)
    found = [(np.zeros(0, dtype=np.int64),) * 2]
    step = max(1, PRODUCT_CELLS // max(len(at), 1))
    for first in range(0, len(others), step):
        rows = others[first : first + step]
        distance = norm[rows][:, None] + norm[at] - 2 * (counts[rows] @ counts[at].T)
        i, j = np.nonzero(distance <= 2)
        i, j = rows[i], at[j]
        once = ~home[i] | (i < j)
        i, j = i[once], j[once]
        near = one_edit_apart(codes, ends, i, j)
        found.append((i[near], j[near]))
    i, j = zip(*found, strict=True)
    return np.concatenate(i), np.concatenate(j)


def _near(block: pa.Table) -> pa.Table:
    home = block["home"].to_numpy()
    inner = block["part"][0].as_py() == block["other"][0].as_py()
    i, j = near_pairs(block["word"].combine_chunks(), home, inner)
    one, two = np.concatenate((i, j)), np.concatenate((j, i))
    return pa.table({"word": block["word"].take(one), "near": block["word"].take(two), "near_n": block["n"].take(two)})


def count_words(docs: DataFrame, text_col: str = "text", least_letters: int = 7) -> DataFrame:
    """How often each run of at least ``least_letters`` letters (A-Z as a-z, and U+00C0 to U+00FF) occurs."""
    return docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(
        _count_words(least_letters), "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """Every word of ``words`` (word, n; distinct) with each word one edit away: word, near, near_n."""
    keyed = saved(words.select("word", "n").mapInArrow(_with_keys, "word string, n long, key long"), "spelling")
    largest = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0] or 0
    parts = 1 + largest // BLOCK_WORDS
    part = F.pmod(F.xxhash64("word"), F.lit(parts)).cast("int")

    def goes_to(key, part, other, home: bool):
        return F.struct(key.alias("key"), part.alias("part"), other.alias("other"), F.lit(home).alias("home"))

    spread = keyed.withColumn("own", part).withColumn("far", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    own, far, key = F.col("own"), F.col("far"), F.col("key")
    places = F.array(goes_to(key, own, far, True), *[goes_to(key + step, far, own, False) for step in KEY_STEPS])
    if parts > 1:  # a block's parts also meet each other, once
        places = F.concat(places, F.when(far > own, F.array(goes_to(key, far, own, False))).otherwise(F.array().cast(
            "array<struct<key:bigint,part:int,other:int,home:boolean>>")))
    return (spread.select("word", "n", F.explode(places).alias("to")).select("word", "n", "to.*")
            .join(keyed.select("key").distinct(), "key", "left_semi").groupBy("key", "part", "other").applyInArrow(_near, "word string, near string, near_n long"))


def spelling_variants(docs: DataFrame, text_col: str = "text", least_letters: int = 7, least_count: int = 2,
                      times: int = 10) -> DataFrame:
    """The words of all texts with the spelling that each is a variant of.

    Returns one row per distinct word with at least ``least_letters`` letters
    and ``least_count`` occurrences: word, form, root, n (occurrences), n_near
    (words one edit away), form_n. The form is the most frequent near word
    (ties: the first in code-point order) if it occurs at least ``times`` as
    often, else null; the root is where the forms lead to in the end, and the
    word itself if it has none.

    Null and empty texts have no words; repeated rows count each time; other
    columns are ignored. An empty table gives no rows.
    """
    words = saved(count_words(docs, text_col, least_letters).filter(F.col("n") >= least_count), "spelling")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    common = -F.col("best.less") >= times * F.col("n")
    words = saved(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(common, F.col("best.form")).alias("form"),
        F.when(common, -F.col("best.less")).alias("form_n")), "spelling")
    # Each round doubles the distance looked ahead; counts grow along the forms, so chains are short and end.
    ahead = saved(words.filter("form is not null").select("word", F.col("form").alias("root")), "spelling")
    while True:
        next_one = ahead.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = ahead.join(next_one, "root", "left")
        moved = saved(step.select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "spelling")
        ahead = moved.select("word", "root")
        if not moved.filter("moved").limit(1).count():
            break
    return words.join(ahead, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
