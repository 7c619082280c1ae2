"""Byte-level BPE encoding and decoding by replaying the merges over a block of text.

A block's distinct pieces (the matches of the split pattern) form a small
corpus. An inverted index leads from each mergeable token pair to its
positions in all pieces; merges are applied in rank order, each one to all its
positions at once, and only the pairs beside a merged position are looked up
again. Documents are then put together from their encoded pieces.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knightwatch.llm.text import blocks, mix, span_hashes

#: The split pattern that belongs to the rank files: contractions, letters, numbers, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_BYTES = 16_000_000
LETTER, NUMBER, SIGN, SPACE, EDGE, MARK = range(6)
#: Lone surrogates, which no text can hold: one stands between texts, one for the special token.
_BREAK, _SPECIAL = "\ud800", "\ud801"
_NONE = np.int32(2**31 - 1)


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file in rank order."""
    with open(path, "rb") as lines:
        token = {int(rank): base64.b64decode(text) for text, rank in map(bytes.split, lines)}
    return [token[i] for i in range(len(token))]


@lru_cache(maxsize=1)
def char_classes() -> np.ndarray:
    """The split pattern's class of every code point."""
    table = np.full(0x110000, SIGN, dtype=np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for run in regex.finditer(pattern, every):
            table[ord(run[0][0]) : ord(run[0][-1]) + 1] = kind
    table[0xD800], table[0xD801] = EDGE, MARK
    return table


def split_points(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the pieces begin in an array of code points, and the character class of each position."""
    kind = char_classes()[codes]
    begins = np.concatenate(([True], (kind[1:] != kind[:-1]) | (kind[1:] >= EDGE)))
    run = np.flatnonzero(begins)
    ends = np.concatenate((run[1:], [len(codes)]))
    after = np.concatenate((kind[run[1:]], [EDGE]))
    # White space before other characters: its last character stands alone, or belongs to what follows if it is a blank.
    led = (kind[run] == SPACE) & (after < EDGE)
    last = ends[led] - 1
    begins[last] = True
    blank = last[codes[last] == 0x20]
    begins[blank + 1] = False
    # Contractions: an apostrophe that begins a piece of its own takes one or two letters with it.
    quote = np.flatnonzero((codes == 0x27) & begins)
    quote = quote[quote + 1 < len(codes)]
    quote = quote[kind[quote + 1] == LETTER]
    first = codes[quote + 1]
    second = codes[np.minimum(quote + 2, len(codes) - 1)]
    one = np.isin(first, [ord(c) for c in "stmd"])
    two = ((first == ord("r")) & (second == ord("e"))) | ((first == ord("v")) & (second == ord("e"))) | (
        (first == ord("l")) & (second == ord("l")))
    for chosen, length in ((quote[one], 2), (quote[two & (quote + 2 < len(codes))], 3)):
        begins[chosen + 1] = False
        rest = chosen + length
        rest = rest[rest < len(codes)]
        begins[rest] = True
    return begins, kind


class Encoder:
    """Encodes texts by merge replay; keeps what it has encoded, up to ``keep`` pieces.

    ``special`` names a string that is one token of its own, numbered after
    all others; without it every string is ordinary text.
    """

    def __init__(self, tokens: list[bytes], special: str | None = None, keep: int = 500_000) -> None:
        self.tokens, self.special, self.keep = tokens, special, keep
        rank = {token: i for i, token in enumerate(tokens)}
        self.single = np.array([rank[bytes([i])] for i in range(256)], dtype=np.int32)
        pairs = {}
        for token, merged in rank.items():
            for cut in range(1, len(token)):
                left, right = rank.get(token[:cut]), rank.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = merged
        self.pair = np.array(sorted(pairs), dtype=np.int64)
        self.merged = np.array([pairs[k] for k in self.pair.tolist()], dtype=np.int32)
        self.forget()

    def forget(self) -> None:
        self.index: dict[str, int] = {_SPECIAL: 0}
        self.ids = [np.array([len(self.tokens)], dtype=np.int32)]
        self.counts = [np.ones(1, dtype=np.int64)]

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's merge, or ``_NONE``."""
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pair, key), len(self.pair) - 1)
        return np.where(self.pair[at] == key, self.merged[at], _NONE)

    def replay(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all pieces in a row, and how many each piece has."""
        sizes = np.array([len(p) for p in pieces], dtype=np.int64)
        symbol = np.append(self.single[np.frombuffer(b"".join(pieces), dtype=np.uint8)], np.int32(0))
        n = len(symbol) - 1
        ends = np.cumsum(sizes)
        after = np.arange(1, n + 2, dtype=np.int32)
        after[ends - 1] = n
        before = np.arange(-1, n, dtype=np.int32)
        before[ends - sizes] = n
        after[n] = before[n] = n
        rank = np.full(n + 1, _NONE, dtype=np.int32)
        inner = np.flatnonzero(after[:n] < n)
        rank[inner] = self.rank_of(symbol[inner], symbol[after[inner]])
        alive = np.ones(n + 1, dtype=bool)
        order = np.argsort(rank[:n], kind="stable").astype(np.int32)
        ordered = rank[order]
        present, first = np.unique(ordered, return_index=True)
        bounds = np.append(first, n).tolist()
        index = {r: (order[bounds[i] : bounds[i + 1]]) for i, r in enumerate(present.tolist()) if r != _NONE}
        later: dict[int, list[int]] = {}
        queue = list(index)
        heapq.heapify(queue)
        while queue:
            now = heapq.heappop(queue)
            at = index.pop(now, None)
            if (more := later.pop(now, None)) is not None:
                more = np.array(more, dtype=np.int32)
                at = np.unique(more if at is None else np.concatenate((at, more)))
            if at is None:
                continue
            at = at[rank[at] == now]
            if len(at) > 1 and (touch := after[at[:-1]] == at[1:]).any():
                # Overlapping pairs (a run of one token) merge from the left.
                free = np.ones(len(at), dtype=bool)
                for i in np.flatnonzero(touch).tolist():
                    free[i + 1] = not free[i]
                at = at[free]
            if not len(at):
                continue
            gone = after[at]
            follow = after[gone]
            symbol[at] = now
            alive[gone] = False
            rank[gone] = _NONE
            after[at] = follow
            before[follow] = at
            after[n] = before[n] = n
            near = np.concatenate((at, before[at]))
            near = near[near < n]
            right = after[near]
            new = np.where(right < n, self.rank_of(symbol[near], symbol[right]), _NONE)
            rank[near] = new
            valid = new != _NONE
            for r, position in zip(new[valid].tolist(), near[valid].tolist(), strict=True):
                if r in later:
                    later[r].append(position)
                else:
                    later[r] = [position]
                    if r not in index:
                        heapq.heappush(queue, r)
        left = alive[:n]
        counts = np.add.reduceat(left, ends - sizes, dtype=np.int64)
        return symbol[:n][left], counts

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Piece numbers of all texts in a row, and where each text begins in them (null: no pieces)."""
        if len(self.index) > self.keep:
            self.forget()
        index, fresh, parts, sizes = self.index, [], [], []
        for first, last in blocks(texts):
            strings = pc.fill_null(texts.slice(first, last - first), "").to_pylist()
            if self.special:
                strings = [s.replace(self.special, _SPECIAL) if self.special in s else s for s in strings]
            whole = _BREAK + _BREAK.join(strings) + _BREAK
            codes = np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
            begins, kind = split_points(codes)
            start = np.flatnonzero(begins)
            end = np.append(start[1:], len(codes))
            edge = kind[start] == EDGE
            text_of = np.cumsum(edge) - 1
            start, end, text_of = start[~edge], end[~edge], text_of[~edge]
            sizes.append(np.bincount(text_of, minlength=len(strings))[: len(strings)])
            if not len(start):
                continue
            number = np.zeros(len(start), dtype=np.int32)
            _, one, where = np.unique(
                span_hashes(mix(codes.astype(np.uint64) + np.uint64(1)), start, end), return_index=True, return_inverse=True)
            for i, (a, b) in enumerate(zip(start[one].tolist(), end[one].tolist(), strict=True)):
                piece = whole[a:b]
                known = index.get(piece)
                if known is None:
                    known = index[piece] = len(index)
                    fresh.append(piece)
                number[i] = known
            parts.append(number[where])
        if fresh:
            ids, counts = self.replay([p.encode() for p in fresh])
            self.ids.append(ids)
            self.counts.append(counts)
        sizes = np.concatenate(([0], *sizes)).astype(np.int64)
        return np.concatenate(parts) if parts else np.zeros(0, dtype=np.int32), np.cumsum(sizes)

    def vocabulary(self) -> tuple[np.ndarray, np.ndarray]:
        """All encoded ids in a row, and where each piece's ids begin."""
        self.ids, self.counts = [np.concatenate(self.ids)], [np.concatenate(self.counts)]
        return self.ids[0], np.concatenate(([0], np.cumsum(self.counts[0])))


def token_lists(encoder: Encoder, texts: pa.Array) -> Iterator[np.ndarray]:
    """The token ids of each text (null or empty: none)."""
    pieces, at = encoder.encode(texts)
    ids, begin = encoder.vocabulary()
    for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
        piece = pieces[a:b]
        first, count = begin[piece], begin[piece + 1] - begin[piece]
        ends = np.cumsum(count)
        total = int(ends[-1]) if len(ends) else 0
        yield ids[np.arange(total) + np.repeat(first - ends + count, count)]


def _round_trip(tokens: list[bytes]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokens)
        for batch in batches:
            for first, last in blocks(batch.column(1), BLOCK_BYTES):
                part = batch.slice(first, last - first)
                rows, held, done = [], 0, 0
                for i, ids in enumerate(token_lists(encoder, part.column(1)), 1):
                    rows.append(ids)
                    held += len(ids)
                    if held > 500_000 or i == last - first:
                        ends = np.concatenate(([0], np.cumsum([len(r) for r in rows]))).astype(np.int32)
                        yield pa.record_batch(
                            [part.column(0).slice(done, i - done),
                             pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rows), pa.int32())),
                             pa.array([decode(tokens, r) for r in rows], pa.binary())], ["doc_id", "ids", "decoded"])
                        rows, held, done = [], 0, i

    return run


def decode(tokens: list[bytes], ids: np.ndarray) -> bytes:
    """The bytes that a sequence of token ids stands for."""
    return b"".join(map(tokens.__getitem__, ids.tolist()))


def tokenize(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's token ids by the rank file ``ranks``, and the bytes they decode to.

    One row per input row: doc_id, ids array<int>, decoded binary. Null and
    empty texts have no ids. No string is treated as a special token. Other
    columns of ``docs`` are ignored; repeated rows give repeated results.
    """
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        _round_trip(read_ranks(ranks)), "doc_id long, ids array<int>, decoded binary")
