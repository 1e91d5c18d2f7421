"""Text quality by a factorisation machine over words and structure.

A text becomes a vector: how often each hashed word occurs next to statistics
of its structure (share of capitals, marks, repeated words and so on).  The
machine adds to a linear score the interaction of every two features through
low-rank factors; the sum-of-squares identity makes that as cheap as the
linear part.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WORD_BUCKETS = 1024
STATISTICS = 9
_CLASS = np.zeros(256, dtype=np.int64)  # of a UTF-8 byte: other, capital, mark, digit, line end
_CLASS[65:91] = 1
_CLASS[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 2
_CLASS[48:58] = 3
_CLASS[10] = 4


def features(text: str | None) -> np.ndarray:
    """The vector of one whole text; a null text counts as an empty one."""
    data = (text or "").encode()
    words = data.split()
    hashes = np.fromiter(map(zlib.crc32, words), dtype=np.int64, count=len(words))
    counts = np.bincount(hashes % WORD_BUCKETS, minlength=WORD_BUCKETS).astype(np.float32)
    counts /= max(float(np.sqrt(counts @ counts)), 1.0)
    kinds = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    capitals, marks, digits, lines = (float(kinds[_CLASS == k].sum()) for k in (1, 2, 3, 4))
    size, n = max(len(data), 1), max(len(words), 1)
    statistics = [
        np.log1p(len(data)) / 12, capitals / size, marks / size, digits / size,
        len(set(words)) / n, float((hashes[1:] == hashes[:-1]).sum()) / n, min(size / n / 20, 1.0),
        min(lines / n, 1.0), 1.0 / n]
    return np.concatenate([counts, np.array(statistics, dtype=np.float32)])


@dataclass(frozen=True)
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Likelihood of label 1 for each row of ``x``."""
        pairs = ((x @ self.factors) ** 2 - (x ** 2) @ (self.factors ** 2)).sum(axis=1) / 2
        raw = np.clip(self.bias + x @ self.weights + pairs, -30, 30)
        return 1 / (1 + np.exp(-raw.astype(np.float64)))


def fit(x: np.ndarray, y: np.ndarray, rank: int = 8, epochs: int = 12, batch: int = 256, rate: float = 0.02,
        decay: float = 1e-5, seed: int = 7) -> FactorisationMachine:
    """Minimise the logistic loss with Adam over shuffled batches."""
    rng = np.random.default_rng(seed)
    state = [np.zeros(1, np.float32), np.zeros(x.shape[1], np.float32),
             rng.normal(0, 0.01, (x.shape[1], rank)).astype(np.float32)]
    mean, spread = [np.zeros_like(p) for p in state], [np.zeros_like(p) for p in state]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for start in range(0, len(x), batch):
            rows = order[start:start + batch]
            b, (bias, weights, factors) = x[rows], state
            error = (FactorisationMachine(bias[0], weights, factors).score(b) - y[rows]).astype(np.float32) / len(rows)
            slopes = [np.array([error.sum()]), b.T @ error,
                      b.T @ (error[:, None] * (b @ factors)) - ((b ** 2).T @ error)[:, None] * factors]
            step += 1
            for k, slope in enumerate(slopes):
                slope = slope + decay * state[k]
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                spread[k] = 0.999 * spread[k] + 0.001 * slope ** 2
                state[k] = state[k] - rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(spread[k] / (1 - 0.999 ** step)) + 1e-8)
    return FactorisationMachine(float(state[0][0]), state[1], state[2])


def train(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str,
          max_rows: int = 6000) -> FactorisationMachine | None:
    """A model of ``label`` (0 or 1) from at most ``max_rows`` labelled texts.

    They are picked by a hash of their key, and only their vectors reach the
    driver, which fits the model (4 KB a row).  Null labels are left out; None
    when the picked rows do not hold both labels.
    """
    picked = (labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull())
              .select(F.col(key).alias("_key"), F.col(label).cast("float").alias("_label"))
              .orderBy(F.xxhash64("_key"), "_key", "_label").limit(max_rows))

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [features(t.as_py()).tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(vectors, pa.binary())], names=["label", "vector"])

    rows = docs.select(F.col(key).alias("_key"), F.col(text).cast("string").alias("_text")).join(picked, "_key")
    # Bounded again, as a repeated document would come once for each of its rows.
    rows = rows.groupBy("_key", "_label").agg(F.min("_text").alias("_text"))
    found = rows.select("_label", "_text").mapInArrow(compute, "label float, vector binary").toArrow()
    y = found.column("label").to_numpy()
    if len(np.unique(y)) < 2:
        return None
    x = np.frombuffer(b"".join(found.column("vector").to_pylist()), dtype=np.float32).reshape(len(y), -1)
    # One order whatever the partitioning, so that the same rows give the same model.
    order = np.lexsort((x @ np.arange(x.shape[1], dtype=np.float64), y))
    return fit(x[order], y[order])


def score(docs: DataFrame, key: str, text: str, model: FactorisationMachine | None) -> DataFrame:
    """``(key, score)`` for every row of ``docs``: the likelihood of label 1 of
    the whole text, empty ones too.  Without a model every score is 1, so that
    nothing is rejected.  Other columns are ignored."""
    rows = docs.select(F.col(key).alias(key), F.col(text).cast("string").alias("_text"))
    return with_score(rows, "_text", model).select(key, "score")


def with_score(docs: DataFrame, text: str, model: FactorisationMachine | None) -> DataFrame:
    """``docs`` with the column ``score``, replacing one of that name."""
    docs = docs.drop("score") if text != "score" else docs.withColumnRenamed("score", text := "_text")
    if model is None:
        return docs.withColumn("score", F.lit(1.0))
    at = docs.columns.index(text)

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.empty(batch.num_rows)
            for start in range(0, batch.num_rows, 512):
                texts = batch.column(at).slice(start, 512)
                scores[start:start + 512] = model.score(np.stack([features(t.as_py()) for t in texts]))
            yield batch.append_column("score", pa.array(scores))

    schema = T.StructType([*docs.schema, T.StructField("score", T.DoubleType())])
    return docs.mapInArrow(compute, schema)
