"""Each operator with production parameters over the tables of a folder.

Every function takes ``(spark, base_dir)``, where ``base_dir`` holds ``documents.parquet`` and
the other corpus tables, and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiresight.llm import (
    bpe,
    exact_dedup,
    licenses,
    mixing,
    near_duplicates,
    quality,
    sharding,
    token_counts,
    vector_search,
)
from hiresight.llm.tables import read_corpus

SHARDS = 40


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents are copies of which, by content sort."""
    return exact_dedup.find_copies(read_corpus(spark, base_dir, "documents"))


def shard_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """The place of every document among 40 equal shards, and among 41."""
    placed = sharding.shard_records(read_corpus(spark, base_dir, "documents"), [1.0] * SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least 0.8 of their five-word shingles."""
    return near_duplicates.link_similar(read_corpus(spark, base_dir, "documents"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often a mix of all sources repeats each document."""
    mix = mixing.mix_sources(read_corpus(spark, base_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies", "source")


def tokenizer_file(name: str) -> str:
    """File ``name`` of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    scores = token_counts.unigram_scores(tokenizer_file("piece_bpe_32k.model"))
    return token_counts.count_tokens(read_corpus(spark, base_dir, "documents"), scores)


def training_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality labels to learn from; a fifth, by the checksum of the id, is held out."""
    return read_corpus(spark, base_dir, "labels").where(~held_out("doc_id"))


def held_out(id_col: str) -> Column:
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document; a score of 0.3 or more passes."""
    docs = read_corpus(spark, base_dir, "documents")
    score = quality.quality_score(docs, quality.fit_quality(docs, training_labels(spark, base_dir)))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def encoded_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text they decode to."""
    docs = read_corpus(spark, base_dir, "documents")
    digests = ("n_tokens", "ids_sha256", "decoded_sha256")
    return bpe.encode_texts(docs, tokenizer_file("word_bpe_49k.json"), digests)


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices in all documents, with their coverage and place."""
    return licenses.scan_licenses(read_corpus(spark, base_dir, "documents"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    vectors = read_corpus(spark, base_dir, "embeddings").select("vec_id", "embedding")
    return vector_search.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), k=20)
