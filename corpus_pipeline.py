"""From raw documents to packed training sequences, in five stages.

``run`` writes the result of every stage to the session's shared folder and hands it to the
next. Each stage but the last returns the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.llm.credentials import without_secrets
from rill.llm.decontaminate import find_leaks
from rill.llm.near_copies import drop_near_copies
from rill.llm.packing import pack_documents
from rill.llm.toxicity import learn_toxicity, toxicity_score
from rill.session import materialize


def keep_harmless(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without the documents that score as toxic."""
    model = learn_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.withColumn("__score", toxicity_score(F.col("text"), model)).where("__score < 0.5").drop("__score")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs, shingle=5, similarity=0.8)


def keep_unleaked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without the documents that contain a benchmark item."""
    leaks = find_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    leaked = materialize(leaks.select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash")).distinct(), "leaks")
    # The hash tells apart documents that share an id or have none.
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__hash"))
    return docs.join(leaked, same, "left_anti")


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with a mark in the place of every secret."""
    masked = docs.withColumn("text", without_secrets(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of at most 4,096 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)


STAGES = [
    ("toxicity", keep_harmless),
    ("near copies", keep_one_of_each),
    ("benchmark leaks", keep_unleaked),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, one after the other, over the documents of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"corpus/{name.replace(' ', '_')}")
    return docs
