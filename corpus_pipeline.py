"""From raw documents to token ids: the stages of a training corpus, in order.

Every stage reads all rows that the one before it kept, and all but the last return the
columns of ``documents`` unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hiresight.llm import bpe, exact_dedup, jobs, mixing, near_duplicates, quality
from hiresight.llm.tables import read_corpus, stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.drop_poor(docs, jobs.training_labels(spark, sf_dir))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def keep_one_version(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.drop_similar(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and sample documents until every source has its target share of words."""
    return mixing.apply_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the digest of the text they decode to."""
    outputs = ("n_tokens", "ids", "decoded_sha256")
    return bpe.encode_texts(docs, jobs.tokenizer_file("word_bpe_49k.json"), outputs)


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", keep_one_copy),
    ("n-gram Jaccard join", keep_one_version),
    ("source mix", mix),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, each written before the next reads it."""
    docs = read_corpus(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = stored(stage(spark, docs, sf_dir), f"stage-{number}")
    return docs
