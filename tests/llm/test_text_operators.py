"""Text preparation operators against brute force, round trips and held-out accuracy, on small made-up rows."""

import os
import random
import re
import tempfile
import textwrap

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from knightwatch.llm import language_model, ngram_join
from knightwatch.llm.bpe import PATTERN, read_ranks, tokenize
from knightwatch.llm.embeddings import near_vectors
from knightwatch.llm.fingerprints import NEAR_COPY_BITS, neighbour_fingerprints, within_radius
from knightwatch.llm.jobs import document_fingerprints, language_model_scores
from knightwatch.llm.language_id import fit_languages, identify_languages
from knightwatch.llm.language_model import cross_entropy_difference
from knightwatch.llm.licenses import TEMPLATES, scan_licenses
from knightwatch.llm.ngram_join import similarity_groups, tree_links
from knightwatch.llm.packing import pack
from knightwatch.llm.quality import score_quality
from knightwatch.llm.sharding import shard

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
SCHEMA = "doc_id long, text string, lang string, grams string, part int, n int"


def prose(seed: int, n: int, letters: str = "abcdefg") -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: copies, edited copies, odd ones; with extra columns whose names operators use inside."""
    base = prose(1, 300)
    texts = [" ".join(base)] * 3
    for k in range(12):
        words = list(base)
        for i in random.Random(k).sample(range(300), 1 + k):
            words[i] = f"new{k}x{i}"
        texts.append(" ".join(words))
    texts += [None, "", "  \n", "One", "one", "two words", "it's 12 o'clock", "<|endoftext|> é 日本", "x " * 3000]
    texts += [" ".join(prose(100 + k, 40 + 9 * k)) + "." for k in range(20)]
    return spark.createDataFrame([(i, t, "x", "y", 1, 2) for i, t in enumerate(texts)], SCHEMA).cache()


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}


def test_similarity_groups_equal_brute_force(docs):
    sets = {r["doc_id"]: shingles(r["text"]) for r in docs.collect()}
    group = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[d]] == group[d] for d in sets):
            break
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similarity_groups(docs).collect()}
    assert got == {d: (len(sets[d]), group[d]) for d in sets}


def test_tree_finds_what_set_operations_find():
    draw = np.random.default_rng(5)
    sets = [np.unique(draw.integers(0, 40, draw.integers(5, 40))) for _ in range(200)]
    size = np.array([len(s) for s in sets])
    want = {(i, j) for i in range(50) for j, s in enumerate(sets)
            if 100 * len(np.intersect1d(s, sets[i])) >= 75 * len(np.union1d(s, sets[i]))}
    i, j = tree_links(sets[:50], size[:50], sets, size, 75)
    assert len(i) == len(want) and set(zip(i.tolist(), j.tolist(), strict=True)) == want


def test_passage_found_in_all_documents_links_only_near_copies(spark, monkeypatch):
    """Made-up texts that share one passage, some with an edited copy; small cells, so that groups are divided."""
    monkeypatch.setattr(ngram_join, "GRAMS_PER_CELL", 500)
    monkeypatch.setattr(ngram_join, "GRAMS_PER_GROUP", 2000)
    passage, rows = prose(7, 90), []
    for k in range(60):
        words = passage + prose(1000 + k, 8 + k)
        rows += [(3 * k, " ".join(words)), (3 * k + 1, " ".join(words[:-3])), (3 * k + 2, " ".join(passage[k:] + words[-8:]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    sets = {d: shingles(t) for d, t in rows}
    group = {d: d for d in sets}
    linked = [(a, b) for a in sets for b in sets if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while any(group[a] != group[b] for a, b in linked):
        for a, b in linked:
            group[a] = group[b] = min(group[a], group[b])
    assert {r["doc_id"]: r["component_id"] for r in similarity_groups(docs).collect()} == group


def test_tokens_equal_the_library_and_decode_to_the_text(docs):
    tokens = read_ranks(RANKS)
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    text = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for row in tokenize(docs, RANKS).collect():
        assert row["ids"] == library.encode_ordinary(text[row["doc_id"]])
        assert bytes(row["decoded"]) == text[row["doc_id"]].encode()


def test_every_token_is_packed_once(docs):
    pieces = pack(docs, RANKS, window=64).collect()
    for key, place, total in (("doc_id", "start", "doc_tokens"), ("sequence_id", "offset", None)):
        groups = {}
        for p in pieces:
            groups.setdefault(p[key], []).append(p)
        for rows in groups.values():
            at = 0
            for p in sorted(rows, key=lambda p: p[place]):
                assert p[place] == at
                at += p["length"]
            assert at == rows[0][total] if total else at <= 64
    assert {p["doc_id"] for p in pieces} == set(range(docs.count()))


def test_shards_are_even_and_slots_gapless(docs):
    rows = shard(docs, 4).collect()
    assert len(rows) == docs.count()
    for k in range(4):
        slots = sorted(r["slot"] for r in rows if r["shard"] == k)
        assert slots == list(range(len(slots)))
    sizes = [sum(r["size"] for r in rows if r["shard"] == k) for k in range(4)]
    assert max(sizes) - min(sizes) <= 2 * max(r["size"] for r in rows)


def test_equal_texts_share_a_shard_unless_they_outweigh_it(spark):
    """Made-up groups: five of 0.4 shards, one of 1.3 shards, one of two short texts, and texts of their own."""
    texts = [c * 99 for c in "abcde" for _ in range(40)] + ["f" * 99] * 130 + ["twice", "twice"] + [f"{i:099d}" for i in range(70)]
    rows = shard(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 4).collect()
    homes = {}
    for r in rows:
        homes.setdefault(texts[r["doc_id"]], set()).add(r["shard"])
    assert [len(v) for t, v in homes.items() if t[0] != "f"] == [1] * 76 and len(homes["f" * 99]) > 1
    sizes = [sum(r["size"] for r in rows if r["shard"] == k) for k in range(4)]
    assert max(sizes) - min(sizes) <= 200, sizes


def test_radius_search_misses_no_pair(spark):
    import random

    draw = random.Random(1)
    rows = []  # made-up fingerprints, each with a copy that differs in exactly 24 bits
    for i in range(200):
        code = draw.getrandbits(128)
        rows += [(2 * i, code), (2 * i + 1, code ^ sum(1 << bit for bit in draw.sample(range(128), 24)))]
    prints = spark.createDataFrame([(i, f"{code:032x}") for i, code in rows], "doc_id long, fingerprint string")
    found = {r["fingerprint"]: r["near_ids"] for r in within_radius(prints.filter("doc_id % 2 = 0"), prints, 24).collect()}
    assert found == {f"{code:032x}": [i, i + 1] for i, code in rows if i % 2 == 0}


def test_edited_text_and_radius_search(docs):
    got = {r["doc_id"]: r for r in neighbour_fingerprints(docs).collect()}
    assert len(got) == docs.count()
    assert got[0]["fingerprint"] == got[1]["fingerprint"] and got[0]["near_next"] == 1.0
    prints = neighbour_fingerprints(docs)
    near = {r["fingerprint"]: r["n_near"] for r in within_radius(prints.filter("doc_id < 5"), prints).collect()}
    code = {d: int(r["fingerprint"], 16) for d, r in got.items()}
    assert near == {got[d]["fingerprint"]: sum(bin(code[d] ^ c).count("1") <= 6 for c in code.values()) for d in range(5)}


def test_edited_copies_are_found_by_their_ids(spark):
    # Made-up texts: 40 originals, each with copies in which more and more words are replaced, and one exact copy.
    rows = []
    for k in range(40):
        base = prose(k, 400)
        for n in (0, 0, 4, 8, 11):
            at = set(random.Random(k * 100 + n).sample(range(400), n))
            rows.append((len(rows), " ".join(f"new{i}" if i in at else w for i, w in enumerate(base))))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    got = {r["doc_id"]: r for r in document_fingerprints(spark, folder).collect()}
    assert all(got[d]["near_ids"] == [d + i for i in range(1, 5)] and got[d]["n_near"] == 5 for d in range(0, 200, 50))
    prints = spark.createDataFrame([(d, r["fingerprint"]) for d, r in got.items()], "doc_id long, fingerprint string")
    near = {r["fingerprint"]: set(r["near_ids"]) for r in within_radius(prints, prints, NEAR_COPY_BITS).collect()}
    code = {d: int(r["fingerprint"], 16) for d, r in got.items()}
    pairs = [(i, j) for i in code for j in code if i != j and (code[i] ^ code[j]).bit_count() <= NEAR_COPY_BITS]
    assert sum(j in near[got[i]["fingerprint"]] for i, j in pairs) == len(pairs) > 600


def test_vectors_link_as_by_brute_force(spark):
    draw = np.random.default_rng(2)
    base = draw.standard_normal((30, 16))
    rows = [(base[i % 30] + 0.12 * draw.standard_normal(16) * (i >= 30)).tolist() for i in range(150)]
    rows += [rows[0], None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16]
    got = near_vectors(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>"), recall=0.999999)
    unit = np.array(rows[:151]) / np.linalg.norm(rows[:151], axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    found = {r["vec_id"]: r for r in got.collect()}
    assert [found[i]["n_links"] for i in range(151)] == links.tolist()
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(151, 156))


def test_languages_are_told_apart_on_held_out_texts(spark):
    rows = [(i, " ".join(prose(i, 40, "abcde" if i % 2 else "defgh")), "aa" if i % 2 else "bb") for i in range(200)]
    table = spark.createDataFrame([*rows, (200, None, "aa"), (201, "12 !", "aa")], "doc_id long, text string, lang string")
    model = fit_languages(table.filter("doc_id < 120"))
    got = {r["doc_id"]: r for r in identify_languages(table, model).collect()}
    assert sum(got[i]["lang_pred"] == rows[i][2] for i in range(120, 200)) >= 76
    assert got[200]["lang_pred"] == got[201]["lang_pred"] == "und"


def test_quality_rejects_markup_and_keeps_prose(spark):
    rows = [" ".join(prose(i, 60)) + "." for i in range(80)] + [" | ".join(prose(i, 60)) for i in range(20)] + [None, " "]
    got = {r["doc_id"]: r["kept"] for r in score_quality(
        spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()}
    assert all(got[i] for i in range(80)) and not any(got[i] for i in range(80, 102))


def test_target_like_texts_score_lower(spark):
    rows = [(i, " ".join(random.Random(i).choices(prose(i % 2, 30), k=80))) for i in range(60)] + [(60, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["score"] for r in cross_entropy_difference(table, F.expr("doc_id % 2 = 0 and doc_id < 40")).collect()}
    assert max(got[i] for i in range(40, 60, 2)) < min(got[i] for i in range(41, 60, 2))
    assert got[60] is None


def test_target_is_what_the_labels_call_good_and_not_toxic(spark):
    # Made-up texts and labels; all texts are free of markup.
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [(i, " ".join(random.Random(i).choices(prose(i % 3, 30), k=80))) for i in range(90)]
    labels = [(i, int(i % 3 != 1), int(i % 3 == 2)) for i in range(60)] * 2 + [(None, 1, 0)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    got = {r["doc_id"]: r["score"] for r in language_model_scores(spark, folder).collect()}
    assert len(got) == 90
    assert max(got[i] for i in range(60, 90, 3)) < min(got[i] for i in range(60, 90) if i % 3)


def test_marked_documents_are_exactly_the_listed_ones(spark, monkeypatch):
    monkeypatch.setattr(language_model, "EXACT_WORDS", 0)
    monkeypatch.setattr(language_model, "BITMAP_WORDS", 2)  # most ids share a bit with a listed one
    docs = spark.range(-500, 500).selectExpr("nullif(id, 7) as doc_id", "'x' as text")
    got = language_model.mark_documents(docs, docs.filter("doc_id % 9 = 0")).collect()
    assert len(got) == 1000
    assert all(r["target"] == (r["doc_id"] is not None and r["doc_id"] % 9 == 0) for r in got)


def test_marking_documents_leaves_their_texts_in_place(spark, monkeypatch):
    monkeypatch.setattr(language_model, "saved", None)  # so writing any text fails
    docs = spark.range(-500, 500).selectExpr("nullif(id, 7) * 1000003 as doc_id", "'x' as text")
    marked = language_model.mark_documents(docs, docs.filter("doc_id % 9 = 0").unionByName(docs.filter("doc_id % 90 = 0")))
    assert "SortMergeJoin" not in marked._jdf.queryExecution().toString()
    got = marked.collect()
    assert len(got) == 1000
    assert all(r["target"] == (r["doc_id"] is not None and r["doc_id"] % 9 == 0) for r in got)


def test_files_inherit_the_nearest_licence(spark):
    # Made-up source tree.
    files = [("LICENSE", "Released under the MIT License."), ("a/x.c", "int x;"), ("b/COPYING", "Licensed under CC BY-NC 4.0."),
             ("b/c/y.c", None), ("b/c/z.c", "text\nLicensed under the Apache License, Version 2.0.\nmore")]
    got = {r["path"]: r["license"] for r in scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {"LICENSE": "MIT", "a/x.c": "MIT", "b/COPYING": "CC-BY-NC-4.0", "b/c/y.c": "CC-BY-NC-4.0", "b/c/z.c": "Apache-2.0"}


def test_headers_texts_and_notices_inside_lines_are_found(spark):
    # Made-up files around standard licence wording.
    header = """# Copyright 2020 Some Body
    # This program is free software: you can redistribute it and/or modify
    # it under the terms of the GNU General Public License as published by
    # the Free Software Foundation, either version 3 of the License, or
    # (at your option) any later version.
    #
    # This program is distributed in the hope that it will be useful,
    # but WITHOUT ANY WARRANTY; without even the implied warranty of
    # MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
    # GNU General Public License for more details.
    import os"""
    full = lambda name: "Copyright (c) 2020, Some Body\n" + textwrap.fill(TEMPLATES[name][-1], 70) + "\n" + " ".join(prose(1, 50))
    wanted = {
        "GPL-3.0": header, "GPL-2.0": header.replace("version 3", "version 2"), "MIT": full("MIT"), "ISC": full("ISC"),
        "BSD-2-Clause": full("BSD-2-Clause"), "BSD-3-Clause": full("BSD-3-Clause"),
        "LGPL-3.0": "GNU LESSER GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007",
        "Apache-2.0": " ".join([*prose(2, 30), "Licensed under the Apache License, Version 2.0.", *prose(3, 30)]), None: " ".join(prose(4, 90))}
    files = spark.createDataFrame([(f"{k}/x", v) for k, v in wanted.items()], "path string, text string")
    assert {r["path"]: r["license"] for r in scan_licenses(files).collect()} == {f"{k}/x": k for k in wanted}


@pytest.mark.parametrize("operator", [
    similarity_groups, neighbour_fingerprints, shard, score_quality, lambda d: pack(d, RANKS), lambda d: tokenize(d, RANKS),
    lambda d: cross_entropy_difference(d, F.lit(True)), lambda d: identify_languages(d, fit_languages(d))])
def test_empty_tables_give_no_rows(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
