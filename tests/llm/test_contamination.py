"""Benchmark passages against a word-by-word comparison, on small made-up texts."""

import random
import re

import pytest

from knightwatch.llm.contamination import benchmark_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def brute_force(text, benchmark, width=10):
    words = WORD.findall(lowered(text))
    hit, items = set(), set()
    for item, passage in benchmark:
        own = WORD.findall(lowered(passage))
        if item is None or not own:
            continue
        windows = {tuple(own[i:i + width]) for i in range(max(len(own) - width, 0) + 1)}
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    items.add(str(item))
    return len(words), len(hit), sorted(items)


@pytest.fixture(scope="module")
def tables():
    draw = random.Random(4)
    vocabulary = ["Le", "été", "x1", "und", "a", "I", "日本", "don't", "end.", "(so)", "ÉTÉ", "2.5"]
    passage = [" ".join(draw.choices(vocabulary, k=n)) for n in (3, 9, 10, 11, 30, 60)]
    benchmark = [(i, p) for i, p in enumerate(passage)] + [(2, passage[3]), (7, passage[4]), (8, None), (9, " .. "), (None, "a a"), (10, "Einzig")]
    texts = [None, "", " \n", "einzig!", "EINZIG einzigartig", " ".join(draw.choices(vocabulary, k=4000))]
    for p in passage:
        words = p.split()
        texts += [p, f"So «{p.upper()}», 12 " + p.replace(" ", "\n--"), " ".join(words[1:]), " ".join(words[:9]) + " other " + " ".join(words[9:])]
    texts.append("filler " * 200_000 + passage[5] + " tail" * 1000)
    return texts + texts[:8], benchmark


@pytest.mark.parametrize("limit", [200_000, 25])
def test_hits_equal_a_comparison_word_by_word(spark, tables, limit):
    """With one automaton, and with a benchmark cut into many."""
    texts, benchmark = tables
    docs = spark.createDataFrame([(i, t, 5, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words int, items string")
    items = spark.createDataFrame([(i, t, "x") for i, t in benchmark], "item_id long, text string, doc_id string")
    rows = benchmark_passages(docs, items, words_per_automaton=limit).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id]
        assert (row.n_words, row.n_hit, row["items"]) == brute_force(text, benchmark), text
        inside = [text[p.start:p.end] for p in row.passages]
        assert sum(len(WORD.findall(lowered(part))) for part in inside) == row.n_hit
        assert all(part == part.strip() for part in inside)


def test_empty_tables(spark, tables):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    none = docs.limit(0).withColumnRenamed("doc_id", "item_id")
    assert [(r.n_words, r.n_hit) for r in benchmark_passages(docs, none).collect()] == [(2, 0)]
    assert benchmark_passages(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).collect() == []
