"""Groups of near-duplicate documents by fast similarity sketching.

A document is the set of its word shingles. Its sketch has a fixed number of bins, filled
in rounds: in round ``i`` every shingle is hashed to a bin with the value ``i`` plus a
fraction, and a bin keeps its smallest value. The first half of the rounds chooses bins at
random; round ``bins + j`` sends every shingle to bin ``j``, so no bin stays empty. Two
documents agree in a bin with a probability equal to the Jaccard similarity of their sets,
and the share of equal bins is as concentrated as for independent hashes (Dahlgaard,
Knudsen and Thorup, 2017).

Bands of bins bring candidates together, and every candidate is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rill.llm.components import connected_components
from rill.llm.words import mix, sequence_hashes, word_hashes
from rill.session import materialize, prepare_workers

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
# Sketches compared before the full sets: more bins than for bands, and a few bits of each.
_FINE_BINS = 2048
_BITS = 2


def shingle_set(text: bytes | None, k: int) -> np.ndarray:
    """Distinct hashes of the ``k``-word shingles, A-Z in lower case, in rising order.

    A text of fewer than ``k`` words is one shingle; one without words has none.
    """
    words = word_hashes((text or b"").lower())
    return np.unique(sequence_hashes(words, min(k, max(len(words), 1))))


def sketch(shingles: np.ndarray, bins: int) -> np.ndarray:
    """The smallest value of each of ``bins`` bins; ``bins`` is a power of two from 64 to 2,048."""
    out = np.full(bins, _EMPTY)
    low = np.uint64(51)  # a value is the round (13 bits), then the fraction
    step = max(1, 8 * bins // len(shingles))
    for first in range(0, 2 * bins, step):
        rounds = np.arange(first, min(first + step, 2 * bins), dtype=np.uint64)[:, None]
        hashed = mix(shingles[None, :] + mix(rounds + np.uint64(1)))
        chosen = np.where(rounds < bins, hashed & np.uint64(bins - 1), rounds - np.uint64(bins) * (rounds >= bins))
        np.minimum.at(out, chosen.ravel().astype(np.int64), (rounds << low | hashed >> np.uint64(13)).ravel())
        if out.max() != _EMPTY:
            break
    return out


def band_keys(sketched: np.ndarray, rows: int) -> np.ndarray:
    """One hash for each band of ``rows`` neighbouring bins."""
    bands = sketched.reshape(-1, rows)
    out = np.arange(len(bands), dtype=np.uint64)
    for j in range(rows):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + bands[:, j])
    return out


def low_bits(sketched: np.ndarray) -> np.ndarray:
    """The lowest bits of every bin: 64 bins to a number, first all lowest bits, then the next."""
    planes = [np.packbits((sketched >> np.uint64(j) & np.uint64(1)).astype(np.uint8)) for j in range(_BITS)]
    return np.concatenate(planes).view(np.int64)


def _may_be_alike(a: str, b: str, similarity: float) -> Column:
    """Whether two sketches, given by their low bits, differ in as few bins as similar sets do.

    The number of differing bins of two sets at exactly ``similarity`` is binomial; the limit
    lies 5.5 standard deviations above its mean, which fewer than one such pair in a million
    exceeds.
    """
    words = _FINE_BINS // 64
    different = [
        reduce(Column.bitwiseOR, [F.col(a)[j * words + i].bitwiseXOR(F.col(b)[j * words + i]) for j in range(_BITS)])
        for i in range(words)
    ]
    share = (1 - similarity) * (1 - 2**-_BITS)
    return reduce(Column.__add__, map(F.bit_count, different)) <= _FINE_BINS * share + 5.5 * (_FINE_BINS * share * (1 - share)) ** 0.5


def near_copy_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = 5,
    similarity: float = 0.8,
    bins: int = 512,
    rows: int = 8,
) -> DataFrame:
    """One row per document: ``(doc_id, text_hash, n_shingles, component_id, kept)``.

    Documents are linked if their shingle sets have at least ``similarity`` (in whole
    hundredths) in common, and ``component_id`` is the smallest id reachable over links.
    ``kept`` marks the document of that id, or of rows that share the id the one whose text hash is
    smallest. With the defaults, a pair exactly at 0.8 is
    missed with a probability below 0.00001.

    Documents with equal sets form one class and are handled once. In a bucket of
    candidates each class is compared with the one that meets most others; only classes that are
    then still in different components are compared with each other, first by their sketches
    and then, if these allow a link, on the full sets.

    A document without words is linked with nothing. Documents without an id count as
    larger than all others; ``text_hash`` tells apart rows that share an id.
    """
    prepare_workers(docs.sparkSession)
    source = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.xxhash64(text_col), F.lit(0)).alias("text_hash"),
        F.col(text_col).cast("binary").alias("text"),
    )
    sketched = materialize(
        source.mapInArrow(
            _sketcher(shingle, bins, rows), "doc_id long, text_hash long, n_shingles long, class long, bands array<long>"
        ),
        "near_copies",
    )
    classes = sketched.where("n_shingles > 0").groupBy("class")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("first")
    classes = classes.agg(first, F.first("n_shingles").alias("size"), F.first("bands").alias("bands"))
    banded = classes.select("class", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = materialize(banded.join(shared, "band").join(classes.select("class", "size"), "class"), "near_copies")
    # The hub of a bucket is the class that meets most others: of edited copies, the original.
    meetings = members.groupBy("class").agg(F.sum("n").alias("met"))
    members = members.join(meetings, "class")
    hubs = members.groupBy("band").agg(F.max(F.struct("met", "class", "size")).alias("hub"))
    hubs = hubs.select("band", F.col("hub.class").alias("hub"), F.col("hub.size").alias("hub_size"))
    members = materialize(members.drop("met").join(hubs, "band"), "near_copies")

    wanted = members.select("class").distinct()
    owners = sketched.join(wanted, "class").groupBy("class").agg(F.min(F.struct("doc_id", "text_hash")).alias("at"))
    owners = owners.select("class", "at.*")
    sets = materialize(
        source.join(owners, source.doc_id.eqNullSafe(owners.doc_id) & (source.text_hash == owners.text_hash))
        .select("class", "text")
        .dropDuplicates(["class"])
        .mapInArrow(_set_maker(shingle, bins, rows), "class long, shingles binary, low_bits array<long>, bands array<long>"),
        "near_copies",
    )

    percent = round(100 * similarity)
    alike = f"100 * least({{0}}, {{1}}) >= {percent} * greatest({{0}}, {{1}})"  # sets of other sizes can't be linked
    to_hub = members.where("class != hub").where(alike.format("size", "hub_size"))
    to_hub = to_hub.select(F.least("hub", "class").alias("a"), F.greatest("hub", "class").alias("b")).distinct()
    links = materialize(_confirmed(to_hub, sets, percent), "near_copies")
    roots = connected_components(links)

    # Pairs that did not meet at a hub and are not yet connected.
    rooted = members.where("n > 2").join(roots, F.col("class") == F.col("node"), "left")
    rooted = rooted.select("band", "hub", "class", "size", F.coalesce("root", "class").alias("root"))
    split = rooted.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    rooted = rooted.join(split.select("band"), "band").join(sets.select("class", "low_bits", "bands"), "class")
    rooted = materialize(rooted, "near_copies")
    hub_roots = rooted.where("class = hub").select("band", F.col("root").alias("hub_root"))
    rest = rooted.where("class != hub").join(hub_roots, "band")
    left = _renamed(rest.where("root != hub_root").drop("hub_root"), "a")
    right = _renamed(rest, "b")
    between = (
        left.join(right, "band")
        .where("a_root != b_root and (b_root = hub_root or a < b) and " + alike.format("a_size", "b_size"))
        .where(_may_be_alike("a_bits", "b_bits", similarity))
        .where("array_intersect(a_bands, b_bands)[0] = band")  # each pair once, in the first bucket it shares
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    )
    more = materialize(_confirmed(between, sets, percent), "near_copies")
    if not more.isEmpty():
        roots = connected_components(links.union(more))

    grouped = classes.select("class", "first").join(roots, F.col("class") == F.col("node"), "left")
    grouped = grouped.select("class", "first", F.coalesce("root", "class").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("kept"))
    labels = grouped.join(smallest, "root").select("class", F.col("kept.doc_id").alias("component_id"), F.col("kept.text_hash").alias("first_hash"))
    return (
        sketched.drop("bands")
        .join(labels, "class", "left")
        .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("text_hash") == F.coalesce("first_hash", "text_hash")))
        .select("doc_id", "text_hash", "n_shingles", "component_id", "kept")
    )


def _renamed(members: DataFrame, side: str) -> DataFrame:
    """Bucket members with the columns of one ``side`` of a pair."""
    return members.drop("hub").withColumnsRenamed(
        {"class": side, "root": f"{side}_root", "size": f"{side}_size", "low_bits": f"{side}_bits", "bands": f"{side}_bands"}
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets share at least ``percent`` hundredths."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                common = len(x) + len(y) - len(np.union1d(x, y)) if 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)) else 0
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    with_a = pairs.join(sets.select(F.col("class").alias("a"), F.col("shingles").alias("x")), "a")
    with_b = with_a.join(sets.select(F.col("class").alias("b"), F.col("shingles").alias("y")), "b")
    return with_b.select("a", "b", "x", "y").mapInArrow(run, "a long, b long")


def _sketcher(shingle: int, bins: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(maxsize=1024)
        def bands_of(shingles: bytes) -> np.ndarray:
            return band_keys(sketch(np.frombuffer(shingles, np.uint64), bins), rows).view(np.int64)

        for batch in batches:
            sizes, classes, bands = [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), shingle)
                sizes.append(len(shingles))
                classes.append(int(mix(mix(shingles).sum(keepdims=True)).view(np.int64)[0]) if len(shingles) else None)
                bands.append(bands_of(shingles.tobytes()) if len(shingles) else None)
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()),
                 pa.array(bands, pa.list_(pa.int64()))],
                names=["doc_id", "text_hash", "n_shingles", "class", "bands"],
            )

    return run


def _set_maker(shingle: int, bins: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), shingle) for text in batch.column("text")]
            columns = [
                batch.column("class"),
                pa.array([s.tobytes() for s in sets], pa.binary()),
                pa.array([low_bits(sketch(s, _FINE_BINS)) for s in sets], pa.list_(pa.int64())),
                pa.array([band_keys(sketch(s, bins), rows).view(np.int64) for s in sets], pa.list_(pa.int64())),
            ]
            yield pa.record_batch(columns, names=["class", "shingles", "low_bits", "bands"])

    return run


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each group of near copies, all columns as they were.

    Rows that repeat both id and text are copies of each other, so one of them stays.
    """
    groups = near_copy_groups(docs, id_col, text_col, **options).where("kept")
    kept = groups.select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash")).distinct()
    hashed = docs.withColumn("__text_hash", F.coalesce(F.xxhash64(text_col), F.lit(0)))
    same = F.col(id_col).cast("long").eqNullSafe(F.col("__id")) & (F.col("__text_hash") == F.col("__hash"))
    return hashed.join(kept, same, "left_semi").dropDuplicates([id_col, "__text_hash"]).drop("__text_hash")
