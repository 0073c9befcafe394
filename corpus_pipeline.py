"""From raw documents to packed training sequences, one stage after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pursefit.llm import packing, quality, repeats, simhash, toxicity
from pursefit.llm.tables import corpus_table
from pursefit.llm.words import vocabulary_path
from pursefit.session import ensure_checkpoint_dir, run_folder


def quality_rules(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the quality rules reject go."""
    return quality.good_documents(docs, corpus_table(spark, base, "labels", "doc_id", "quality"))


def without_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that count as toxic go."""
    return toxicity.clean_documents(docs, corpus_table(spark, base, "labels", "doc_id", "toxic"))


def near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return simhash.one_of_each_group(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Passages that occur earlier are cut out of the texts."""
    cut = repeats.without_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The pieces of all documents, with the training sequence each is packed in."""
    return packing.pack(packing.token_pieces(docs, vocabulary_path()))


STAGES = [
    ("quality rules", quality_rules),
    ("toxicity", without_toxic),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the documents below ``base``; each one's result is kept as Parquet.

    The results lie in a new folder below the shared checkpoint folder, so a
    stage is neither repeated nor lost with the executors that ran it.  Null
    and empty texts go in the first stage; of rows given twice one stays.
    """
    ensure_checkpoint_dir(spark)
    folder = run_folder(spark, "corpus")
    docs = corpus_table(spark, base, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
