"""Spelling variants against a comparison of all pairs of words, on small made-up texts."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from knightwatch.llm.spelling import near_words, spelling_variants


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(texts):
    counts = Counter()
    for text in texts:
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        counts.update(w for w in re.findall("[A-Za-zÀ-ÿ]+", lower) if len(w) >= 7)
    counts = {w: n for w, n in counts.items() if n >= 2}
    rows, form = {}, {}
    for word, n in counts.items():
        beside = sorted((-counts[o], o) for o in counts if near(word, o))
        if beside and -beside[0][0] >= 10 * n:
            form[word] = beside[0][1]
        rows[word] = [form.get(word), word, n, len(beside), counts.get(form.get(word))]
    for word, row in rows.items():
        while row[1] in form:
            row[1] = form[row[1]]
    return {w: tuple(r) for w, r in rows.items()}


def made_up_texts():
    draw = random.Random(3)
    texts = [None, "", "short words only", "ÉCOLIÈRE Écolière écolière", "x" * 300_000 + " " + "x" * 300_000, "x" * 299_999 + " " + "x" * 299_999]
    base = ["".join(draw.choices("abcdé", k=draw.randint(7, 9))) for _ in range(60)]
    for word in base:
        for weight in (1, 2, 25, 300):
            at = draw.randrange(len(word))
            changed = draw.choice([word[:at] + word[at + 1:], word[:at] + "q" + word[at:], word[:at] + "ÿ" + word[at + 1:], word])
            texts.append(f"{changed.upper() if changed.isascii() else changed}, " * weight * 2)
            word = changed
    return texts


def test_variants_equal_a_comparison_of_all_pairs(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string")
    want = expected(texts)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(docs).collect()}
    assert got == want
    assert any(r[0] and r[1] != r[0] for r in want.values()), "the texts hold a chain of forms"
    assert spelling_variants(docs.limit(0)).collect() == []


def test_parts_of_a_large_block_meet(spark):
    """Words with one letter swapped for another of its class fill one block, which is cut into parts."""
    letters = "agmsy"
    words = ["".join(letters[i // 5**k % 5] for k in range(7)) for i in range(0, 5**7, 3)]
    rows = spark.createDataFrame([(w, 2) for w in words], "word string, n long")
    got = near_words(rows).agg(F.count("*").alias("n"), F.countDistinct("word", "near").alias("pairs")).first()
    have = set(words)
    want = sum(w[:i] + c + w[i + 1:] in have for w in words for i in range(7) for c in letters if c != w[i])
    assert got.n == got.pairs == want > 0
