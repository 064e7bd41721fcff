"""Quality classifier: a text is good if a dictionary of good texts compresses it better than one of bad.

Each text is compressed whole, in chunks, so that the dictionaries count throughout long texts. The
difference of the two sizes, and how far the text compresses at all, become a probability by a
logistic fit on labelled texts that the dictionaries have not seen.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled texts of each class that a model is fitted on at most, and the bytes read of each.
#: This bounds what the driver holds while fitting; every text is scored whole.
FIT_TEXTS, FIT_BYTES = 4000, 16_384
CHUNK_BYTES, DICTIONARY_BYTES, LEVEL = 4096, 65_536, 3
#: From this score on, a text counts as good.
LEAST_SCORE = 0.3


def _chunks(text: bytes) -> list[bytes]:
    return [text[i : i + CHUNK_BYTES] for i in range(0, len(text), CHUNK_BYTES)]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        level=LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary),
        write_content_size=False, write_checksum=False, write_dict_id=False)


def _features(texts: Sequence[bytes], good: bytes, bad: bytes) -> np.ndarray:
    """For each text: compressed size by the bad dictionary less that by the good one, as a share of
    the larger, and the smaller one as a share of the text."""
    by_good, by_bad = _compressor(good).compress, _compressor(bad).compress
    sizes = np.zeros((len(texts), 3))
    for k, text in enumerate(texts):
        chunks = _chunks(text)
        sizes[k] = (sum(len(by_good(c)) for c in chunks), sum(len(by_bad(c)) for c in chunks), len(text))
    g, b, size = sizes.T
    return np.stack([(b - g) / np.maximum(np.maximum(b, g), 1), np.minimum(b, g) / (size + 1)], 1)


@dataclass(frozen=True)
class CompressionModel:
    good: bytes
    bad: bytes
    weights: tuple[float, ...]  # of the constant and the two features
    least_share: float = 0.0  # the second feature counts as no less than this

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        if not self.good:  # one class was missing; the constant is all that is known
            return np.full(len(texts), 1 / (1 + np.exp(-self.weights[0])))
        x = _features(texts, self.good, self.bad)
        x[:, 1] = np.maximum(x[:, 1], self.least_share)
        return 1 / (1 + np.exp(-(self.weights[0] + x @ np.array(self.weights[1:]))))


def _dictionary(texts: Sequence[bytes]) -> bytes:
    samples = [c for t in texts for c in _chunks(t) if len(c) >= 64]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=LEVEL).as_bytes()
    except zstandard.ZstdError:  # too few samples to choose from: take them as they are
        return b"".join(samples)[-DICTIONARY_BYTES:] or b" " * 8


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    mean, scale = x.mean(0), x.std(0) + 1e-9
    a, w = np.c_[np.ones(len(x)), (x - mean) / scale], np.zeros(x.shape[1] + 1)
    for _ in range(30):  # Newton's method with a weak pull towards 0
        p = 1 / (1 + np.exp(-a @ w))
        hessian = (a * (p * (1 - p) + 1e-6)[:, None]).T @ a + np.eye(len(w))
        w += np.linalg.solve(hessian, a.T @ (y - p) - w)
    return (float(w[0] - (w[1:] * mean / scale).sum()), *map(float, w[1:] / scale))


def fit_texts(texts: Sequence[bytes], labels: Sequence[int], good_share: float | None = None) -> CompressionModel:
    """A model from labelled texts; good_share is that of all labels, if the texts were balanced."""
    y = np.array(labels, float)
    share = y.mean() if good_share is None and len(y) else good_share
    if len(y) == 0 or y.min() == y.max():
        return CompressionModel(b"", b"", (0.0 if len(y) == 0 else 3.0 if y[0] else -3.0,))
    rank = np.zeros(len(y), int)
    for label in (0, 1):
        rank[y == label] = np.arange((y == label).sum())
    teach = rank % 2 == 0
    good, bad = (_dictionary([t for t, use in zip(texts, teach & (y == label), strict=True) if use])
                 for label in (1, 0))
    test = ~teach if len(set(y[~teach])) == 2 else teach
    x = _features([t for t, use in zip(texts, test, strict=True) if use], good, bad)
    # A text that stands in a dictionary word for word shrinks to nearly nothing, which says nothing
    # of its class; it counts as one that compresses very well.
    least = float(np.quantile(x[:, 1], 0.01))
    x[:, 1] = np.maximum(x[:, 1], least)
    constant, *rest = _logistic(x, y[test])
    drawn = y[test].mean()
    share = min(max(share, 1e-3), 1 - 1e-3)
    shift = np.log(share / (1 - share)) - np.log(drawn / (1 - drawn))
    return CompressionModel(good, bad, (float(constant + shift), *rest), least)


def fit(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, key: str = "doc_id",
        text: str = "text", label: str = "quality") -> CompressionModel:
    """Fit on at most ``FIT_TEXTS`` texts of each class, drawn by a hash of their key.

    ``learn_from`` is a condition on the labels' columns. Null labels and null texts are left out.
    """
    labels = labels.select(key, F.col(label).alias("label")).filter(F.col("label").isin(0, 1))
    if learn_from is not None:
        labels = labels.filter(learn_from)
    counts = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    drawn = [labels.filter(F.col("label") == k).orderBy(F.xxhash64(key), key).limit(FIT_TEXTS) for k in (0, 1)]
    few = F.broadcast(drawn[0].union(drawn[1]))
    found = (docs.select(key, docs[text].alias("text")).join(few, key)
             .select(key, "label", F.expr(f"substring(encode(text, 'UTF-8'), 1, {FIT_BYTES})").alias("text"))
             .filter(F.col("text").isNotNull()).toArrow().sort_by(key))
    share = counts.get(1, 0) / max(1, sum(counts.values()))
    return fit_texts(found["text"].to_pylist(), found["label"].to_pylist(), share)


def score(docs: DataFrame, model: CompressionModel, text: str = "text", into: str = "score") -> DataFrame:
    """Adds the probability that a text is good; a null text counts as an empty one."""
    sent = docs.sparkSession.sparkContext.broadcast(model)  # two dictionaries of a fixed size

    def scored(column: pa.Array) -> pa.Array:
        texts = column.cast(pa.large_binary()).fill_null(b"")
        return pa.array(sent.value.scores([t.as_buffer() for t in texts]), pa.float64())

    return docs.withColumn(into, F.arrow_udf(scored, "double")(docs[text]))
