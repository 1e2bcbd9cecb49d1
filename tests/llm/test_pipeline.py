"""The corpus pipeline on documents made up for these tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from hiresight.llm import jobs
from hiresight.llm.exact_dedup import drop_copies
from hiresight.llm.near_duplicates import drop_similar

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Good texts are prose, poor ones shout the same few words; some texts have copies."""
    rng = random.Random(9)
    words = ["".join(rng.choices("aeioulmnrst", k=rng.randint(2, 8))) for _ in range(900)]
    texts, good = [], []
    for i in range(400):
        good.append(i % 4 != 0)
        chosen = rng.choices(words, k=60) if good[-1] else rng.choices(["BUY!!!", "$$$", "CLICK", "NOW!!!"], k=60)
        texts.append(" ".join(chosen) + ".")
    labels = [(i, int(kind)) for i, kind in enumerate(good)]
    texts += [texts[1], texts[1].replace(" ", "\n"), texts[2] + " more", texts[2] + " and more", None, ""]
    rows = [(i, text, "en", f"s{i % 3}", len(text or "")) for i, text in enumerate(texts)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path, texts, good


def test_every_stage_takes_effect(spark, folder):
    path, texts, good = folder
    docs, left = spark.read.parquet(f"{path}/documents.parquet"), []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, path).cache()
        assert docs.columns == columns, name
        left.append({row["doc_id"] for row in docs.collect()})
    after_quality, after_copies, after_similar, after_mix = left
    assert all((i in after_quality) == kind for i, kind in enumerate(good))
    assert {1, 400, 401} & after_copies == {1}
    assert {2, 402, 403} & after_similar == {2}
    assert after_mix <= after_similar and docs.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 2

    encoded = corpus_pipeline.run(spark, path).collect()
    assert {row["doc_id"] for row in encoded} == after_mix
    library = Tokenizer.from_file(jobs.tokenizer_file("word_bpe_49k.json"))
    for row in encoded[:50]:
        assert row["ids"] == library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids


def test_stages_bear_clashing_column_names(spark):
    text = " ".join(f"word{i}" for i in range(30))
    docs = spark.createDataFrame(
        [(1, text, 5, 1, "x"), (2, text + " more", 6, 2, "y"), (3, text, 7, 3, "z")],
        "id long, text string, doc_id int, copies int, kept string",
    )
    assert drop_similar(docs, id_col="id").collect() == docs.where("id = 1").collect()
    assert sorted(drop_copies(docs, id_col="id").collect()) == sorted(docs.where("id < 3").collect())
