"""The corpus pipeline on small made-up tables with null ids, repeated rows and nothing to learn from."""

import random
import tempfile

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, score int"
WORDS = {"en": "the house and river with many people walking under bright morning light near old town".split(),
         "de": "der Fluss und das alte Haus mit vielen Leuten unter hellem Licht neben einer kleinen Stadt".split()}


def text(lang: str, seed: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS[lang], k=60)) + "."


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, "web", len(t or ""), "extra", 1) for i, t, lang in rows], SCHEMA)


def test_languages_of_rows_without_an_id_and_of_repeated_rows(spark):
    rows = [(k, text(lang, k), lang) for k in range(80) for lang in [("en", "de")[k % 2]]]
    rows += [(None, text("de", 500), None), (3, rows[3][1], "de"), (3, text("en", 501), None), (90, "12 34 !", "en"), (91, None, "en")]
    kept = pipeline.keep_known_languages(spark, table(spark, rows), "")
    assert kept.columns == table(spark, rows).columns
    want = [(i, t, lang or ("de" if t == text("de", 500) else "en")) for i, t, lang in rows if i not in (90, 91)]
    order = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(((r.doc_id, r.text, r.lang) for r in kept.collect()), key=order) == sorted(want, key=order)


def test_all_documents_stay_where_no_language_is_known(spark):
    docs = table(spark, [(1, text("en", 1), None), (2, None, None), (None, "1 2", None)])
    assert pipeline.keep_known_languages(spark, docs, "").count() == 3


def test_one_of_each_group_stays_and_no_row_is_multiplied(spark):
    copy = text("en", 1)
    rows = [(5, copy, "en"), (2, copy + " End", "en"), (7, text("de", 2), "de"), (7, text("de", 2), "de"), (None, copy, "en"), (9, None, None)]
    kept = pipeline.keep_one_of_each_group(spark, table(spark, rows), "")
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 2, 7, 7, 9]


def test_whole_run_on_an_empty_and_a_small_table(spark):
    for rows in ([], [(k, text("en", k), "en") for k in range(30)] + [(None, text("en", 99), "en"), (40, "", None), (41, None, None)]):
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        table(spark, rows).write.parquet(f"{folder}/documents.parquet")
        pieces = pipeline.run(spark, folder).collect()
        assert {p["doc_id"] for p in pieces} <= {r[0] for r in rows}
        assert bool(pieces) == bool(rows)
