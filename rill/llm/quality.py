"""Document quality by attention over passages, learned from labels of whole documents.

A document is a bag of passages. Each passage is encoded from its characters and words, a
gated attention layer weighs the passages, and the weighted mean is scored. So a spoiled
passage in a long, otherwise good document can decide, though no passage is labelled
(attention-based multiple-instance learning, Ilse, Tomczak and Welling, 2018).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rill.llm.words import pieces
from rill.session import prepare_workers

_PASSAGE = 800  # bytes

#: Kinds of bytes whose shares describe a passage.
_KINDS = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b"\t\r\x0b\x0c", b".", b",",
          b"!?", b";:", b"|", b"#$%&*@^~+=", b"'\"`", b"()[]{}<>/\\", b"-_", bytes(range(0x80, 0xC0)), bytes(range(0xC0, 0x100)))
_KIND_OF = np.full(256, len(_KINDS), np.int64)
for _i, _kind in enumerate(_KINDS):
    _KIND_OF[list(_kind)] = _i
_N_KINDS = len(_KINDS) + 1
N_FEATURES = _N_KINDS + 5


def passage_features(text: str | None) -> np.ndarray:
    """One row of ``N_FEATURES`` numbers per passage of about 800 bytes; an empty text has one."""
    rows = []
    for passage in pieces((text or "").encode("utf-8", "replace"), _PASSAGE):
        words = passage.split()
        n, size = max(len(words), 1), max(len(passage), 1)
        kinds = np.bincount(_KIND_OF[np.frombuffer(passage, np.uint8)], minlength=_N_KINDS) / size
        again = sum(map(bytes.__eq__, words, words[1:]))
        lines = passage.split(b"\n")
        rows.append([*np.sqrt(kinds), len(set(words)) / n, again / n, min(len(passage) / n, 40) / 10, len(set(lines)) / len(lines),
                     min(n, 200) ** 0.5 / 10])
    return np.array(rows, np.float32)


@dataclass
class QualityModel:
    """The learned weights: encoder, gated attention and the score of the weighted mean."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """All layers for passages ``x``; document ``i`` has those from ``starts[i]``."""
        w = self.weights
        sizes = np.diff([*starts, len(x)])
        x = (x - self.mean) / self.scale
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        t, g = np.tanh(h @ w["look"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        a = (t * g) @ w["attend"]
        a = np.exp(a - np.repeat(np.maximum.reduceat(a, starts), sizes))
        a /= np.repeat(np.add.reduceat(a, starts), sizes)
        z = np.add.reduceat(a[:, None] * h, starts)
        p = 1 / (1 + np.exp(-np.clip(z @ w["score"] + w["bias"], -30, 30)))
        return {"x": x, "h": h, "t": t, "g": g, "a": a, "z": z, "p": p, "sizes": sizes}

    def scores(self, texts: list[str | None]) -> np.ndarray:
        if not texts:
            return np.empty(0)
        bags = [passage_features(t) for t in texts]
        starts = np.cumsum([0, *(len(b) for b in bags[:-1])])
        return self.forward(np.concatenate(bags), starts)["p"].astype(float)


def fit_quality(bags: list[np.ndarray], labels: np.ndarray, hidden: int = 16, steps: int = 400, seed: int = 7) -> QualityModel:
    """A model fitted to the passages and label of each document by full-batch Adam steps."""
    rng = np.random.default_rng(seed)
    x = np.concatenate(bags)
    starts = np.cumsum([0, *(len(b) for b in bags[:-1])])
    draw = lambda *shape: (rng.standard_normal(shape) / shape[0] ** 0.5).astype(np.float32)
    w = {"encode": draw(N_FEATURES, hidden), "encode_bias": np.zeros(hidden, np.float32), "look": draw(hidden, hidden),
         "gate": draw(hidden, hidden), "attend": draw(hidden), "score": draw(hidden), "bias": np.zeros(1, np.float32)}
    model = QualityModel(x.mean(0), x.std(0) + 0.05, w)
    first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step in range(1, steps + 1):
        f = model.forward(x, starts)
        h, t, g, a = f["h"], f["t"], f["g"], f["a"]
        error = ((f["p"] - labels) / len(labels)).astype(np.float32)
        to_z = np.repeat(error[:, None] * w["score"], f["sizes"], axis=0)
        to_a = (to_z * h).sum(1)
        to_a = a * (to_a - np.repeat(np.add.reduceat(a * to_a, starts), f["sizes"]))
        to_t, to_g = to_a[:, None] * w["attend"] * g * (1 - t * t), to_a[:, None] * w["attend"] * t * g * (1 - g)
        to_h = (a[:, None] * to_z + to_t @ w["look"].T + to_g @ w["gate"].T) * (1 - h * h)
        slopes = {"encode": f["x"].T @ to_h, "encode_bias": to_h.sum(0), "look": h.T @ to_t, "gate": h.T @ to_g,
                  "attend": (t * g).T @ to_a, "score": f["z"].T @ error, "bias": error.sum(keepdims=True)}
        for k, slope in slopes.items():
            slope = slope + 1e-5 * w[k]
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.99 * second[k] + 0.01 * slope * slope
            w[k] -= 0.03 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return model


def learn_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    max_documents: int = 5_000,
) -> QualityModel:
    """A model learned from at most ``max_documents`` labelled documents, chosen by a hash.

    The bound keeps the fit, which runs on the driver, at a fixed size. Without labels of
    both kinds, every document gets the same score.
    """
    prepare_workers(docs.sparkSession)
    chosen = (
        labels.select(F.col(id_col).alias("__id"), F.col(label_col).cast("int").alias("label"))
        .where("label is not null and __id is not null")
        .orderBy(F.xxhash64("__id"), "__id")
        .limit(max_documents)
    )
    sample = docs.select(F.col(id_col).alias("__id"), F.col(text_col).alias("text")).join(chosen, "__id")
    rows = sample.select("__id", "text", "label").mapInArrow(_encode, "id long, label int, features binary").toArrow()
    rows = rows.sort_by([("id", "ascending"), ("features", "ascending")])
    bags = [np.frombuffer(b, np.float32).reshape(-1, N_FEATURES) for b in rows["features"].to_pylist()]
    return fit_quality(bags or [passage_features("")], np.array(rows["label"].to_pylist() or [0], np.float32) > 0)


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features = [passage_features(t.as_py()).tobytes() for t in batch.column("text")]
        yield pa.record_batch(
            [batch.column("__id").cast(pa.int64()), batch.column("label"), pa.array(features, pa.binary())], names=["id", "label", "features"]
        )


def quality_score(text: Column, model: QualityModel) -> Column:
    """A score from 0 to 1 of each text, as a column; a null text scores as an empty one."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        rows = texts.tolist()
        return pd.Series(np.concatenate([model.scores(rows[i : i + 200]) for i in range(0, len(rows), 200)] or [np.empty(0)]))

    return scored.asNondeterministic()(F.coalesce(text, F.lit("")))  # evaluated once per row
