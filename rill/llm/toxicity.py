"""Toxicity of text by a weighted lexicon, matched in one pass with an Aho-Corasick automaton.

Text is folded first: lower case, accents removed, look-alike letters of other scripts and
digits used as letters replaced by the Latin letter they imitate. Lexicon entries match at
the start of a word. Longer exception entries cancel the hit they cover, so a harmless word
or phrase that begins like a toxic one does not count.

The lexicon is learned from labelled documents and starts from a short list of insults.
"""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rill.session import prepare_workers

#: Insults known without any labels.
INSULTS = ("idiot", "imbecile", "moron", "pathetic", "scum", "stupid", "worthless")

#: Letters of other scripts, and the Latin letters they look like.
HOMOGLYPHS = str.maketrans(
    "абвгеіјкмнорсѕтухԁԛԝαβεικνορτυχω",
    "a6breijkmhopcstyxdqwabeikvoptuxw",
)
#: Digits and signs written for letters.
DIGITS = str.maketrans("0134578@$", "oieastbas")

_SHORTEST, _LONGEST = 4, 12
#: The largest lexicon that is learned, and as many exceptions; the most frequent come first.
_MOST_ENTRIES = 50_000
_WORD = re.compile(r"\w+")


def _fold_table() -> dict[int, int | str]:
    """Accented Latin and full-width letters by the letter they are built on."""
    table: dict[int, int | str] = {}
    for code in [*range(0xC0, 0x250), *range(0x1E00, 0x1F00), *range(0xFF10, 0xFF5B)]:
        base = unicodedata.normalize("NFKD", chr(code))[0].lower()
        if base.isascii():
            table[code] = DIGITS.get(ord(base), ord(base))
    return table | {0x300 + i: "" for i in range(0x70)} | HOMOGLYPHS | DIGITS


_FOLD = _fold_table()


def fold(text: str) -> str:
    """``text`` as it is matched."""
    return text.lower().translate(_FOLD)


@dataclass(frozen=True)
class ToxicityModel:
    """``entries`` are (folded word start or phrase, weight); a weight of 0 is an exception.

    A document's score is the logistic function of ``bias + total * hits + density * hits
    per square root of a thousand characters``, where ``hits`` adds up the matched weights.
    """

    entries: tuple[tuple[str, float], ...]
    bias: float = -3.0
    total: float = 1.0
    density: float = 1.0

    def hits(self, text: str) -> float:
        """The added weights of the lexicon entries in ``text``."""
        folded = fold(text)
        best: dict[int, tuple[int, float]] = {}
        for end, (length, weight) in _automaton(self.entries).iter(folded):
            start = end - length + 1
            if (start == 0 or not folded[start - 1].isalnum()) and length > best.get(start, (0, 0.0))[0]:
                best[start] = (length, weight)
        covered, out = 0, 0.0
        for start in sorted(best):
            length, weight = best[start]
            if weight == 0:
                covered = max(covered, start + length)
            elif start >= covered:
                out += weight
        return out

    def score(self, text: str | None) -> float:
        hits = self.hits(text or "")
        x = self.bias + self.total * hits + self.density * hits / max(1.0, len(text or "") / 1000) ** 0.5
        return float(1 / (1 + np.exp(-np.clip(x, -30, 30))))


@lru_cache(maxsize=4)
def _automaton(entries: tuple[tuple[str, float], ...]) -> ahocorasick.Automaton:
    out = ahocorasick.Automaton()
    for word, weight in entries or (("\0", 0.0),):
        out.add_word(word, (len(word), weight))
    out.make_automaton()
    return out


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """A score from 0 to 1 of each text, as a column; a null text scores as an empty one."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return texts.map(model.score).astype("float64")

    return scored.asNondeterministic()(F.coalesce(text, F.lit("")))  # evaluated once per row


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_documents: int = 20_000,
    exceptions: tuple[str, ...] = (),
) -> ToxicityModel:
    """A model learned from at most ``max_documents`` labelled documents, chosen by a hash.

    A word start enters the lexicon if it occurs in toxic documents far more often than
    chance allows, each time between other neighbours: so the words of one toxic text that
    was copied many times do not enter. ``exceptions`` are phrases that never count.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    chosen = (
        labels.select(F.col(id_col).alias("__id"), F.col(label_col).cast("int").alias("label"))
        .where("label is not null and __id is not null")
        .orderBy(F.xxhash64("__id"), "__id")
        .limit(max_documents)
    )
    sample = docs.select(F.col(id_col).alias("__id"), F.coalesce(text_col, F.lit("")).alias("text")).join(chosen, "__id")
    sample = sample.select("text", "label").persist()
    try:
        totals = {r.label > 0: r["count"] for r in sample.groupBy("label").count().collect()}
        toxic, clean = totals.get(True, 0), totals.get(False, 0)
        entries = {fold(w): 3.0 for w in INSULTS}
        if toxic and clean:
            entries |= _learned_entries(sample, toxic, clean)
        entries |= {fold(phrase): 0.0 for phrase in exceptions}
        model = ToxicityModel(tuple(sorted(entries.items())))
        return _calibrated(model, sample) if toxic and clean else model
    finally:
        sample.unpersist()


def _learned_entries(sample: DataFrame, toxic: int, clean: int) -> Mapping[str, float]:
    counts = (
        sample.mapInArrow(_count_word_starts, "start string, toxic long, clean long, contexts long")
        .groupBy("start")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.bit_or("contexts").alias("contexts"))
        .withColumn("places", F.bit_count("contexts"))
    )
    share = toxic / (toxic + clean)
    n = F.col("toxic") + F.col("clean")
    surprise = 2 * (F.col("toxic") * F.log(F.col("toxic") / n / share))
    surprise += 2 * F.coalesce(F.col("clean") * F.log(F.greatest(F.col("clean"), F.lit(1)) / n / (1 - share)), F.lit(0.0))
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    varied = F.col("places") >= F.greatest(F.lit(5), F.least(F.lit(20), F.col("toxic") / 2))
    likely = (F.col("weight") >= 3.5) & (surprise >= 20) | (F.col("weight") >= 2) & (surprise >= 50)
    strong = counts.withColumn("weight", odds).where(varied & likely)
    kept: dict[str, float] = {}
    found = strong.orderBy(F.desc("toxic"), F.desc(F.length("start")), "start").limit(_MOST_ENTRIES).toPandas()
    starts: dict[str, int] = defaultdict(int)
    for word, bad, weight in zip(found["start"], found["toxic"], found["weight"]):
        longer = starts.get(word, 0)
        said = max((kept[word[:k]] for k in range(_SHORTEST, len(word)) if word[:k] in kept), default=0.0)
        if weight < said + 0.5 or longer and bad < 1.5 * longer:
            continue  # a kept entry says the same
        kept[word] = min(float(weight), 6.0)
        for k in range(_SHORTEST, len(word)):
            starts[word[:k]] += bad
    if not kept:
        return kept
    # Harmless words that begin like an entry.
    inside = F.lit(False)
    by_length: dict[int, list[str]] = defaultdict(list)
    for word in kept:
        by_length[len(word)].append(word)
    for length, words in by_length.items():
        inside |= (F.length("start") > length) & F.substring("start", 1, length).isin(words)
    harmless = counts.where(inside & (F.col("clean") >= 5) & (F.col("clean") / (clean + 1) > F.col("toxic") / (toxic + 1)))
    return kept | {r.start: 0.0 for r in harmless.orderBy(F.desc("clean"), "start").select("start").limit(_MOST_ENTRIES).collect()}


def _count_word_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each label per word start, and a 64-bit set of the neighbours it had."""
    for batch in batches:
        counts: dict[str, list[int]] = defaultdict(lambda: [0, 0, 0])
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
            words = _WORD.findall(fold(text))
            places: dict[str, int] = {}
            for before, word, after in zip(["", *words], words, [*words[1:], ""]):
                if len(word) >= _SHORTEST:
                    places[word] = places.get(word, 0) | 1 << (hash((before, after)) & 63)
            starts: dict[str, int] = {}
            for word, seen in places.items():
                for k in range(_SHORTEST, min(len(word), _LONGEST) + 1):
                    starts[word[:k]] = starts.get(word[:k], 0) | seen
            for start, seen in starts.items():
                row = counts[start]
                row[0 if label > 0 else 1] += 1
                row[2] |= seen if label > 0 else 0
        rows = np.array(list(counts.values()), np.uint64).reshape(-1, 3).view(np.int64)
        yield pa.record_batch(
            [pa.array(list(counts), pa.string()), *(pa.array(rows[:, i]) for i in range(3))],
            names=["start", "toxic", "clean", "contexts"],
        )


def _calibrated(model: ToxicityModel, sample: DataFrame) -> ToxicityModel:
    """``model`` with the logistic weights that fit the sample."""

    @F.pandas_udf("double")
    def hits(texts: pd.Series) -> pd.Series:
        return texts.map(model.hits).astype("float64")

    rows = sample.select(hits("text").alias("hits"), F.length("text").alias("n"), "label").toPandas()
    h, y = np.minimum(rows["hits"].to_numpy(), 10), (rows["label"] > 0).to_numpy(float)
    x = np.stack([np.ones(len(h)), h, h / np.sqrt(np.maximum(1, rows["n"] / 1000))], 1)
    w = np.array([model.bias, model.total, model.density])
    curvature = np.linalg.eigvalsh(x.T @ x)[-1] / 4 + 0.1
    for _ in range(2_000):  # descent on a convex loss; the penalty keeps separable samples finite
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w - (x.T @ (p - y) + 0.1 * w) / curvature
    return ToxicityModel(model.entries, *map(float, w))
