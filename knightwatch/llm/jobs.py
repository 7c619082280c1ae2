"""The text-preparation jobs: each reads its tables from a data folder and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knightwatch.io import read_table
from knightwatch.llm.bpe import tokenize
from knightwatch.llm.contamination import benchmark_passages
from knightwatch.llm.embeddings import near_vectors
from knightwatch.llm.fingerprints import NEAR_COPY_BITS, neighbour_fingerprints, within_radius
from knightwatch.llm.components import saved
from knightwatch.llm.language_id import fit_languages, held_out, identify_languages
from knightwatch.llm.language_model import cross_entropy_difference, mark_documents
from knightwatch.llm.ngram_join import similarity_groups
from knightwatch.llm.packing import pack
from knightwatch.llm.quality import score_quality
from knightwatch.llm.sharding import shard


def ranks_path() -> str:
    """The rank file of the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their five-word shingles."""
    return similarity_groups(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents scored by how much they read like the ones labelled good and not toxic."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    good = read_table(spark, data_dir, "labels").filter("quality = 1 and toxic = 0")
    return cross_entropy_difference(mark_documents(docs, good), F.col("target"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's chance of being good text, learned without hand labels."""
    return score_quality(read_table(spark, data_dir, "documents"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of documents and of edited texts, with how near they are.

    For documents whose id is divisible by 50, n_near counts the documents
    (itself included) whose fingerprint is as near as that of an edited copy,
    and near_ids names the others among them.
    """
    prints = saved(neighbour_fingerprints(read_table(spark, data_dir, "documents")), "fingerprints")
    asked = F.col("doc_id") % 50 == 0
    near = within_radius(prints.filter(asked), prints, NEAR_COPY_BITS)
    others = F.array_remove("near_ids", F.col("doc_id")).alias("near_ids")
    return (prints.filter(asked).join(near, "fingerprint", "left").select(*prints.columns, "n_near", others)
            .unionByName(prints.filter(~asked), allowMissingColumns=True))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors linked by a cosine of at least 0.95, and their groups."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from three quarters of the documents."""
    docs = read_table(spark, data_dir, "documents")
    learned = fit_languages(docs.filter(~held_out(F.col("doc_id"))))
    found = identify_languages(docs, learned)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    tokens = tokenize(read_table(spark, data_dir, "documents"), ranks_path())
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1,024 tokens."""
    return pack(read_table(spark, data_dir, "documents"), ranks_path())


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    return shard(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with how much of it repeats ten words in a row of a benchmark item."""
    found = benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
