"""Finding passages of test questions and answers in documents.

Both sides are read as the same normalised words: A-Z as a-z, and everything
in ASCII but letters and digits as a gap. Every word of the benchmark becomes
one character, so each window of words is a short string and one Aho-Corasick
automaton holds them all. A document is scanned once, as the string of its
words, and matches are mapped back to offsets in the original text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS_PER_AUTOMATON = 200_000
_GAP = 0x20
_NORMAL = np.arange(256, dtype=np.uint8)
_NORMAL[:0x80] = _GAP
for _first, _last, _to in ((0x30, 0x39, 0x30), (0x61, 0x7A, 0x61), (0x41, 0x5A, 0x61)):
    _NORMAL[_first : _last + 1] = np.arange(_to, _to + _last - _first + 1)
NORMAL_BYTES = _NORMAL.tobytes()

MATCH_SCHEMA = "n_words long, n_hit long, items array<string>, passages array<struct<start:int, end:int>>"


def normal_words(text: bytes) -> list[bytes]:
    return text.translate(NORMAL_BYTES).split()


class Passages:
    """The windows of some benchmark items; a worker builds the automaton at its first use and keeps it."""

    def __init__(self, items: list[tuple[str, list[bytes]]], width: int):
        self.items, self.width = items, width

    def __getstate__(self) -> dict:
        return {"items": self.items, "width": self.width}

    @cached_property
    def letters(self) -> dict[bytes, str]:
        """A character for each benchmark word; the numbers of surrogates are passed over."""
        found = dict.fromkeys(word for _, words in self.items for word in words)
        return {word: chr(i if i < 0xD800 else i + 0x800) for i, word in enumerate(found, 1)}

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        owners: dict[str, set[str]] = {}
        for item, words in self.items:
            line = "".join(map(self.letters.__getitem__, words))
            for i in range(max(len(line) - self.width, 0) + 1):
                owners.setdefault(line[i : i + self.width], set()).add(item)
        machine, shared = ahocorasick.Automaton(), {}
        for window, items in owners.items():
            value = (len(window), frozenset(items))
            machine.add_word(window, shared.setdefault(value, value))
        machine.make_automaton()
        return machine

    def find(self, words: list[bytes], hit: np.ndarray) -> set[str]:
        """Mark the words inside any window in ``hit``; return the items with windows there."""
        if not self.items:
            return set()
        line = "".join(map(self.letters.get, words, repeat("\0")))
        found = set()
        for last, (length, items) in self.automaton.iter(line):
            hit[last - length + 1 : last + 1] = True
            found.add(items)
        return set().union(*found)


def _spans(text: bytes, hit: np.ndarray) -> list[dict[str, int]]:
    """Runs of hit words as code point offsets in the original text."""
    data = np.frombuffer(text, dtype=np.uint8)
    inside = np.concatenate(([False], _NORMAL[data] != _GAP, [False]))
    start = np.flatnonzero(inside[1:] & ~inside[:-1])
    end = np.flatnonzero(inside[:-1] & ~inside[1:])
    points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    edge = np.diff(np.concatenate(([0], hit.astype(np.int8), [0])))
    first, last = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1
    return [{"start": a, "end": b} for a, b in zip(points[start[first]].tolist(), points[end[last]].tolist(), strict=True)]


def _scan(shared: list):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(text or "").encode("utf-8", "replace") for text in batch.column("text").to_pylist()]
            hits = [np.zeros(len(normal_words(text)), dtype=bool) for text in texts]
            items = [set() for _ in texts]
            for part in shared:
                for text, hit, found in zip(texts, hits, items, strict=True):
                    found |= part.value.find(normal_words(text), hit)
                if len(shared) > 1:  # one automaton in memory at a time
                    vars(part.value).pop("automaton", None)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"),
                pa.array(map(len, hits), pa.int64()),
                pa.array([int(hit.sum()) for hit in hits], pa.int64()),
                pa.array(map(sorted, items), pa.list_(pa.string())),
                pa.array([_spans(text, hit) if found else [] for text, hit, found in zip(texts, hits, items, strict=True)],
                         pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
            ], names=["doc_id", "n_words", "n_hit", "items", "passages"])

    return run


def _parts(benchmark: DataFrame, width: int, limit: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The items in parts of at most ``limit`` words; a longer item is cut where no window is lost."""
    part, held = [], 0
    for item, text in benchmark.toLocalIterator():
        words = normal_words(text.encode("utf-8", "replace"))
        step = limit - width + 1
        for at in range(0, max(len(words) - width, 0) + 1, step):
            piece = words[at : at + limit]
            if part and held + len(piece) > limit:
                yield part
                part, held = [], 0
            if piece:
                part.append((item, piece))
                held += len(piece)
    yield part


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, width: int = 10, id_col: str = "doc_id",
                       text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                       words_per_automaton: int = WORDS_PER_AUTOMATON) -> DataFrame:
    """Where documents repeat ``width`` consecutive words of a benchmark item.

    An item with fewer words, but not none, must occur whole. Returns one row
    per row of ``docs``: doc_id (as given), n_words, n_hit (words inside any
    occurrence), items (the ids found, as text, sorted) and passages (runs of
    hit words as code point offsets in the original text).

    Null and empty texts have no words, on either side. Benchmark rows with
    a null id are left out; rows that share an id count as one item. Repeated
    documents give one row each. Other columns of both tables are ignored.
    A benchmark of more than ``words_per_automaton`` words takes several
    automata, which tasks build and run one after the other over each batch.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).cast("string"), F.col(item_text_col).cast("string")).dropna()
    shared = [spark.sparkContext.broadcast(Passages(part, width)) for part in _parts(items, width, words_per_automaton)]
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_scan(shared), f"doc_id {id_type}, {MATCH_SCHEMA}")
