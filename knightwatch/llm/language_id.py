"""Language identification by logistic regression on character n-grams of letters."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knightwatch.llm.linear import LinearModel, code_points, document_frequencies, lower_letters, sample_features, train
from knightwatch.llm.text import blocks

UNKNOWN = "und"


def fit_languages(labelled: DataFrame, per_language: int = 600) -> LinearModel | None:
    """Fit a model on (text, lang) rows; None without usable rows.

    Document frequencies come from all rows, the weights from about
    ``per_language`` different texts of each language, drawn by a hash of the text. Rows
    with a null text or language are left out.
    """
    labelled = labelled.filter("text is not null and lang is not null").select("text", F.col("lang").alias("label"))
    sizes = {r["label"]: r["texts"] for r in labelled.groupBy("label").agg(
        F.approx_count_distinct(F.xxhash64("text")).alias("texts")).collect()}
    if not sizes:
        return None
    share = F.create_map(*(F.lit(v) for k, n in sizes.items() for v in (k, per_language / n)))
    draw = F.pmod(F.xxhash64("text", F.lit("draw")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = labelled.filter(draw < share[F.col("label")]).dropDuplicates(["text"])
    return train(sample_features(sample, lower_letters),
                 document_frequencies(labelled, lower_letters))


def identify_languages(docs: DataFrame, model: LinearModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, lang_pred, score (calibrated probability, 0 to 1).

    Texts that are null or have no letter are ``und`` with score 0, and so is
    every text without a model. Only the text is looked at.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fold = lower_letters()
        for batch in batches:
            for first, last in blocks(batch.column(1)):
                codes, at = code_points(batch.column(1).slice(first, last - first))
                codes = fold[codes]
                letters = np.concatenate(([0], np.cumsum((codes != 0x20) & (codes != 0xD800))))[at]
                known = np.diff(letters) > 0 if model else np.zeros(last - first, dtype=bool)
                chance = model.probabilities(codes, at) if model else np.zeros((last - first, 1))
                names = np.array(model.labels if model else [UNKNOWN], dtype=object)
                yield pa.record_batch(
                    [batch.column(0).slice(first, last - first),
                     pa.array(np.where(known, names[chance.argmax(axis=1)], UNKNOWN), pa.string()),
                     pa.array(np.where(known, chance.max(axis=1), 0.0))], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, "doc_id long, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a quarter of all, by a checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2
