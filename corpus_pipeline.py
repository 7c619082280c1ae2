"""From raw documents to packed training sequences.

Quality and language come first, as they are cheap and shrink what the
similarity join has to compare; packing comes last. Each stage's result is
written as Parquet and read again, so a lost executor never goes back further
than one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from knightwatch.io import read_table, scratch_dir
from knightwatch.llm.jobs import ranks_path
from knightwatch.llm.language_id import UNKNOWN, fit_languages, identify_languages
from knightwatch.llm.ngram_join import similarity_groups
from knightwatch.llm.packing import pack
from knightwatch.llm.quality import score_quality


MIN_LANGUAGE_SCORE = 0.5


def _row_key(docs: DataFrame) -> Column:
    """What decisions on single documents are joined by: also tells rows apart that have no id or share one."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts. Null ids and repeated rows are judged like any other row."""
    good = score_quality(docs.select(_row_key(docs).alias("doc_id"), "text")).filter("kept").select(F.col("doc_id").alias("key"))
    return docs.join(good, _row_key(docs) == good["key"], "left_semi")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled documents teach; lang is set to the one found.

    Texts without letters go, and so do those whose calibrated score is below
    ``MIN_LANGUAGE_SCORE``: another language is then as likely. Where no document
    has a language, there is nothing to learn from and all stay as they are.
    Null ids and repeated rows are judged like any other row.
    """
    model = fit_languages(docs)
    if model is None:
        return docs
    found = identify_languages(docs.select(_row_key(docs).alias("doc_id"), "text"), model)
    known = (found.filter((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE))
             .select(F.col("doc_id").alias("key"), "lang_pred").dropDuplicates(["key"]))
    return docs.join(known, _row_key(docs) == known["key"]).select(
        *(known["lang_pred"].alias(c) if c == "lang" else docs[c] for c in docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies.

    Rows that share an id count as one document and stay or go together. Rows
    with a null id belong to no group and stay.
    """
    first = similarity_groups(docs).filter("component_id = doc_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(docs.columns).unionByName(docs.filter("doc_id is null"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents' tokens, packed into sequences of at most 1,024."""
    return pack(docs, ranks_path())


STAGES = [
    ("quality classifier", keep_good),
    ("language identification", keep_known_languages),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = scratch_dir(spark, "pipeline")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
