"""Ready-made jobs over the tables of a data folder, one function per job.

Each takes (spark, data folder) and returns one row per document or page, with digests and
counts that say exactly what the operation found, chose or removed.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.llm import credentials
from rill.llm.alignment import align_tokens
from rill.llm.decontaminate import find_leaks
from rill.llm.licenses import COMMON, license_finds
from rill.llm.near_copies import near_copy_groups
from rill.llm.packing import pack_documents
from rill.llm.personal import KINDS as PERSONAL_KINDS
from rill.llm.personal import personal_spans
from rill.llm.quality import learn_quality, quality_score
from rill.llm.substrings import remove_repeats
from rill.llm.toxicity import learn_toxicity, toxicity_score
from rill.llm.warc import read_archives, write_archives
from rill.session import prepare_workers


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_workers(spark)
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by near-equal sets of two-word shingles."""
    found = near_copy_groups(_documents(spark, data_dir), shingle=2, similarity=0.8)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 20-word sequences that occur earlier."""
    left = remove_repeats(_documents(spark, data_dir), span=20)
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out for measuring."""
    docs = _documents(spark, data_dir)
    held_out = _hashed_id() % 5 == 0
    model = learn_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a quarter of the labels is held out for measuring."""
    docs = _documents(spark, data_dir)
    held_out = _hashed_id() % 4 == 2
    model = learn_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def _hashed_id():
    return F.crc32(F.col("doc_id").cast("string").cast("binary"))


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4,096 tokens, one row per piece."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(_documents(spark, data_dir), tokenizer, end_id=2)


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the plain forms, and all positions."""
    docs = _documents(spark, data_dir)
    found = docs.select("doc_id", credentials.secret_spans(F.col("text")).alias("found"))
    return found.select("doc_id", *_digest(credentials.KINDS, plain=3))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts of the plain forms, and all positions."""
    return personal_spans(_documents(spark, data_dir)).select("doc_id", *_digest(PERSONAL_KINDS, plain=4))


def _digest(kinds: tuple[str, ...], plain: int) -> list[Column]:
    """Counts of the first ``plain`` kinds in ``found``, their checksum, and all as text."""
    names = F.array(*map(F.lit, kinds))

    def listed(spans: Column) -> Column:
        one = lambda s: F.concat_ws(":", names[s["rank"]], s["start"].cast("string"), s["end"].cast("string"))
        return F.array_join(F.transform(spans, one), ",")

    def count(rank: int) -> Column:
        return F.size(F.filter("found", lambda s: s["rank"] == rank)).cast("long")

    counts = [count(i).alias(f"n_{kinds[i]}") for i in range(plain)]
    base = F.filter("found", lambda s: s["rank"] < plain)
    return [*counts, F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("found")).alias("spans")]


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written as web archives and read back: length, digest and kind of each record."""
    written = write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"))
    number = lambda c: F.regexp_extract(c, "([-0-9]+)>$", 1).try_cast("long")
    return read_archives(written, with_chunks=False).select(
        number("record_id").alias("page_id"), F.col("bytes_so_far").alias("payload_bytes"), F.col("digest_so_far").alias("payload_digest"),
        "record_type", number("refers_to").alias("refers_to"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document and benchmark item of which it contains question and answer."""
    return find_leaks(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet")).drop("text_hash")


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common their links are."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    digest = lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups.cast("binary"), 256))
    return align_tokens(_documents(spark, data_dir), *files, keep=digest).withColumnRenamed("groups", "groups_sha256")


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document names, and how much they restrict its use together."""
    docs = _documents(spark, data_dir)
    found = docs.select("doc_id", license_finds(F.col("text")).alias("f")).select("doc_id", "f.*")
    common = F.filter("finds", lambda f: f["phrase"].isin(*COMMON))
    labels = lambda finds: F.array_join(F.array_sort(F.array_distinct(finds["label"])), ",")
    return found.withColumn("common", common).select(
        "doc_id", "n_words", F.size("common").cast("long").alias("n_base"),
        F.array_min("common.start").alias("first_word"), F.array_max("common.start").alias("last_word"),
        labels(F.col("common")).alias("base_labels"), labels(F.col("finds")).alias("labels"),
        F.coalesce(F.array_max("finds.restriction"), F.lit(0.0)).alias("score"),
    )
