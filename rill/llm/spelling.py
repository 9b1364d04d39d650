"""Spelling variants of frequent words, found by exact signatures of their letters.

A word is the multiset of its letters, seen as a binary vector: the first "a" is one dimension, the
second "a" another. Replacing a letter changes two dimensions, a missing or additional letter
changes one. The dimensions are dealt into a fixed number of parts. If two vectors differ in at
most ``d`` dimensions, they are equal on all parts but some ``d``, so they share one of the
signatures that leave out ``d`` parts each (PartEnum; Arasu, Ganti and Kaushik, 2006). Words that
share a signature are joined and compared letter by letter; no pair of near words is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rill.llm.words import mix
from rill.session import materialize, prepare_workers

#: Runs of Latin letters without the rarer ones beyond Latin-1.
LETTERS = "[A-Za-zÀ-ÿ]+"
_PARTS = 8
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def count_words(docs: DataFrame, text_col: str = "text", pattern: str = LETTERS) -> DataFrame:
    """``(word, n)``: how often each run of letters occurs, with A-Z in lower case. Null texts have none."""
    runs = docs.select(F.explode(F.regexp_extract_all(F.col(text_col), F.lit(f"({pattern})"), F.lit(1))).alias("run"))
    written = runs.groupBy("run").agg(F.count("*").alias("n"))
    return written.groupBy(F.translate("run", _UPPER, _UPPER.lower()).alias("word")).agg(F.sum("n").alias("n"))


def signatures(words: list[str], lengths: np.ndarray) -> np.ndarray:
    """One row per word: hashes that two words share if one letter makes the difference.

    Words of equal length can only differ by a replaced letter, so all but two parts must agree.
    For words of neighbouring lengths all but one must, under the shorter length.
    """
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), lengths)
    order = np.lexsort((letters, owner))
    letters, owner = letters[order], owner[order]
    new = np.ones(len(letters), bool)
    new[1:] = (letters[1:] != letters[:-1]) | (owner[1:] != owner[:-1])
    at = np.arange(len(letters))
    which = at - np.maximum.accumulate(np.where(new, at, 0))  # 0 for a word's first "a", 1 for the second
    dimension = mix(letters + mix(which.astype(np.uint64) + np.uint64(1)))
    parts = np.zeros((len(words), _PARTS), np.uint64)
    np.add.at(parts, (owner, (dimension >> np.uint64(61)).astype(np.int64)), mix(dimension))
    total, n = parts.sum(1, keepdims=True), lengths.astype(np.uint64)[:, None]
    without_one, two = total - parts, np.array(list(combinations(range(_PARTS), 2)))
    without_two = total - parts[:, two[:, 0]] - parts[:, two[:, 1]]

    def keyed(sums: np.ndarray, length: np.ndarray, kind: int) -> np.ndarray:
        return mix(sums + mix(mix(length + np.uint64(kind << 32)) + np.arange(sums.shape[1], dtype=np.uint64)))

    return np.hstack([keyed(without_two, n, 1), keyed(without_one, n, 2), keyed(without_one, n - np.uint64(1), 2)]).view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = batch.column("word").to_pylist()
        signed = signatures(words, np.fromiter(map(len, words), np.int64, len(words)))
        bounds = np.arange(len(words) + 1, dtype=np.int32) * np.int32(signed.shape[1])
        lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(signed.ravel()))
        yield pa.record_batch([batch.column("word"), batch.column("n"), lists], names=["word", "n", "signatures"])


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n, near, near_n)``: words of ``words(word, n)`` that one letter makes the difference between.

    The letter is replaced, missing or additional. Every such pair comes once in each direction.
    """
    prepare_workers(words.sparkSession)
    signed = words.mapInArrow(lambda batches: _sign(batches), "word string, n long, signatures array<long>")
    signed = signed.select("word", "n", F.explode("signatures").alias("signature"))
    other = signed.withColumnsRenamed({"word": "near", "n": "near_n"})
    # A word has many signatures, which Spark's estimate of the size leaves out; it would broadcast them.
    pairs = signed.join(other.hint("merge"), "signature").where("word < near and levenshtein(word, near, 1) = 1")
    pairs = pairs.select("word", "n", "near", "near_n").distinct()
    return pairs.select(F.explode(F.array(F.struct("word", "n", "near", "near_n"), F.struct(
        F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))).alias("p")).select("p.*")


def spelling_forms(docs: DataFrame, text_col: str = "text", least_letters: int = 6, least_count: int = 5, factor: int = 5) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every frequent word of a table of documents.

    Words are :data:`LETTERS` in lower case with at least ``least_letters`` letters and
    ``least_count`` occurrences ``n``. ``n_near`` counts the words that one letter makes the difference
    to. The ``form`` of a word is the most frequent of these (the first in code-point order of equal
    ones) if it occurs at least ``factor`` times as often, and ``form_n`` its count; otherwise both are
    null. ``root`` is the last word that forms lead to, or the word itself.

    Repeated rows count each time; null and empty texts have no words, and a table without frequent
    words gives an empty result. Other columns don't matter. Very long texts are read whole.
    """
    if factor < 2:
        raise ValueError("factor must be 2 or more, or forms could lead back to a word")
    words = count_words(docs, text_col).where((F.char_length("word") >= least_letters) & (F.col("n") >= least_count))
    words = materialize(words, "spelling")
    best = near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    best = best.withColumn("form", F.when(-F.col("best.col1") >= factor * F.col("n"), F.struct(F.col("best.near").alias("word"), (-F.col("best.col1")).alias("n"))))
    near = materialize(best.select("word", "n_near", F.col("form.word").alias("form"), F.col("form.n").alias("form_n")), "spelling")

    # Each round doubles the steps that a root is away; counts rise with every step, so there are few.
    # All joins here sort both sides: a vocabulary that is small as a file may fill the driver when broadcast.
    roots = near.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(roots.join(further.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "spelling")
        roots = moved.select("word", "root")
        if moved.where("next is not null").isEmpty():
            break
    joined = words.join(near.hint("merge"), "word", "left").join(roots.hint("merge"), "word", "left")
    return joined.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
