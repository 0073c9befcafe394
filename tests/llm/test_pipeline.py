"""The stages together, over a small corpus made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from pursefit.llm.simhash import one_of_each_group


def test_one_of_each_group_with_repeated_and_null_ids(spark):
    rng = random.Random(1)
    a, b, c = (" ".join(rng.choices([f"w{i}" for i in range(90)], k=60)) for _ in range(3))
    rows = [(7, a), (3, a), (3, a), (3, b), (None, b), (None, c), (None, c), (9, None), (8, "")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, _id string")
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(((r["doc_id"] or 0), r["text"]) for r in kept.collect()) == \
        sorted([(3, a), (3, b), (0, c), (8, "")])
    assert one_of_each_group(docs.limit(0)).count() == 0


def test_stages_keep_columns_and_clean_documents(spark, tmp_path):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefghilmnoprst", k=rng.randint(2, 9))) for _ in range(900)]
    rows, labels = [], []
    for i in range(1500):
        text = rng.choices(words, k=rng.randint(40, 90))
        if i % 10 == 0:
            text[rng.randrange(len(text))] = rng.choice(["idiot", "scum", "moron"])
        rows.append((i, " ".join(text), "en", "s", 0))
        labels.append((i, 1, int(i % 10 == 0)))
    passage = " ".join(rng.choices(words, k=50))
    rows += [(3000, rows[1][1], "en", "s", 0), (3001, "word " * 60, "en", None, 0),
             (3002, None, None, None, None), (3003, f"{rows[2][1]} {passage}", "en", "s", 0),
             (3004, f"{passage} {rows[4][1]}", "en", "s", 0)]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long"
    ).withColumn("n_chars", F.length("text").cast("long"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        kept[name] = {r["doc_id"] for r in docs.select("doc_id").collect()}
        if name != "packing":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert kept["quality rules"] == {*range(1500), 3000, 3003, 3004}
    assert kept["toxicity"] == {i for i in kept["quality rules"] if i % 10 or i > 1500}
    assert 3000 not in kept["near duplicates"] and len(kept["near duplicates"]) > 1345
    assert kept["packing"] == kept["repeated passages"] == kept["near duplicates"]
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.count() == docs.count()
    assert result.groupBy("sequence_id").agg(F.sum("length").alias("n")).agg(
        F.max("n")).first()[0] <= 2048
