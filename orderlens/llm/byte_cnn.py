"""Language identification with a small byte-level convolutional network.

Filters of several widths slide over fixed-length byte windows, each keeps its
greatest response in the window, and a softmax layer turns the responses into
language probabilities.  Training needs numpy only.  A filter is stored as one
weight per (position, byte), so a convolution is a sum of table lookups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import tables

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
#: Windows that pass through the network at a time; bounds the memory of a task.
BATCH = 64

_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def windows_of(text: str) -> np.ndarray:
    """The whole text as rows of WINDOW bytes, the last one padded with zeros."""
    raw = _LOWER[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)]
    rows = np.zeros((max(1, -(-len(raw) // WINDOW)), WINDOW), np.uint8)
    rows.reshape(-1)[: len(raw)] = raw
    return rows


class ByteConvNet:
    """Multi-width byte convolutions, max pooling and a softmax over ``classes``."""

    def __init__(self, classes: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.classes = classes
        self.filters = [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.bias = np.zeros(len(WIDTHS) * FILTERS, np.float32)
        self.dense = rng.normal(0, 0.1, (len(self.bias), len(classes))).astype(np.float32)
        self.offset = np.zeros(len(classes), np.float32)

    def _responses(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """The responses of each width, by place, window and filter (maxima over the first axis are fastest)."""
        columns = np.ascontiguousarray(rows.T).astype(np.intp)
        for table in self.filters:
            places = WINDOW - len(table) + 1
            total = np.take(table[0], columns[:places], axis=0, mode="clip")
            for j in range(1, len(table)):
                total += np.take(table[j], columns[j : places + j], axis=0, mode="clip")
            yield total

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.dense + self.offset
        p = np.exp(logits - logits.max(axis=1, keepdims=True))
        return p / p.sum(axis=1, keepdims=True)

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Class probabilities of each window."""
        out = []
        for i in range(0, len(rows), BATCH):
            part = rows[i : i + BATCH]
            pooled = np.concatenate([r.max(axis=0) for r in self._responses(part)], axis=1)
            out.append(self._softmax(np.maximum(pooled + self.bias, 0)))
        return np.concatenate(out)

    def fit(self, rows: np.ndarray, labels: np.ndarray, steps: int = 1500, batch: int = 64,
            rate: float = 0.01, seed: int = 11) -> "ByteConvNet":
        """Adam on the cross-entropy; half of the windows are shortened, for short texts."""
        rng = np.random.default_rng(seed)
        weights = [*self.filters, self.bias, self.dense, self.offset]
        mean, square = ([np.zeros_like(w) for w in weights] for _ in range(2))
        every = np.arange(FILTERS)
        for step in range(1, steps + 1):
            pick = rng.integers(0, len(rows), batch)
            x, y = rows[pick].copy(), labels[pick]
            for i in range(0, batch, 2):
                x[i, rng.integers(16, WINDOW) :] = 0
            responses = list(self._responses(x))
            places = [r.argmax(axis=0) for r in responses]
            pooled = np.concatenate([r.max(axis=0) for r in responses], axis=1) + self.bias
            active = np.maximum(pooled, 0)
            error = self._softmax(active)
            error[np.arange(batch), y] -= 1
            error /= batch
            back = (error @ self.dense.T) * (pooled > 0)
            grads = []
            for k, (table, place) in enumerate(zip(self.filters, places)):
                grad = np.zeros_like(table)
                part = back[:, k * FILTERS : (k + 1) * FILTERS]
                for j in range(len(table)):
                    np.add.at(grad[j], (x[np.arange(batch)[:, None], place + j], every[None, :]), part)
                grads.append(grad)
            grads += [back.sum(axis=0), active.T @ error, error.sum(axis=0)]
            for w, g, m, s in zip(weights, grads, mean, square):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
        return self


def train(examples: DataFrame, per_language: int = 1500, passage: int = 1024) -> ByteConvNet | None:
    """A network fitted to labelled ``examples`` (doc_id, text, lang); None without any.

    It learns from a hash sample of about ``per_language`` texts of each language and one
    passage of at most ``passage`` characters from a hashed place of each, so the
    driver holds a bounded amount at any input size.
    """
    usable = examples.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return None
    place = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.length("text") - passage, F.lit(1)))
    share = F.lit(0.0)
    for lang, count in counts.items():
        share = F.when(F.col("lang") == lang, per_language / count).otherwise(share)
    sample = (
        usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
        .select("lang", F.substring("text", place.cast("int") + 1, F.lit(passage)).alias("text"))
        .limit(2 * per_language * len(counts))
        .toPandas()
    )
    classes = sorted(set(sample["lang"]))
    if not classes:
        return None
    rows, labels = [], []
    for text, lang in zip(sample["text"], sample["lang"]):
        own = windows_of(text)
        rows.append(own)
        labels += [classes.index(lang)] * len(own)
    labels = np.array(labels)
    order = np.concatenate([  # every language equally often
        np.resize(np.flatnonzero(labels == c), np.bincount(labels).max()) for c in range(len(classes))
    ])
    return ByteConvNet(classes).fit(np.concatenate(rows)[order], labels[order])


def identify(docs: DataFrame, model: ByteConvNet | None, text: str = "text",
             lang_col: str = "lang_pred", score_col: str = "score") -> DataFrame:
    """``docs`` with the language of each whole text and its mean probability over the text's windows.

    A null text or one without a letter gets ``und`` and 0, as does every text when there is no
    model.  Windows count by the bytes they hold.
    """
    result = tables.free_name(docs, "_language")
    if model is None:
        guess = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))
        return docs.withColumns({lang_col: guess["lang"], score_col: guess["score"]})

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            langs, scores = [], []
            for value in texts:
                if value is None:
                    langs.append("und")
                    scores.append(0.0)
                    continue
                rows = windows_of(value)
                p = np.average(model.probabilities(rows), axis=0, weights=(rows > 0).sum(axis=1) + 1e-9)
                langs.append(model.classes[int(p.argmax())])
                scores.append(min(1.0, float(p.max())))
            yield pd.DataFrame({"lang": langs, "score": scores})

    # Otherwise Spark copies the call into filters on the result, and each text passes through the network twice.
    network = F.pandas_udf(predict, "lang string, score double").asNondeterministic()
    lettered = F.when(F.col(text).rlike(r"\p{L}"), F.col(text))
    return docs.withColumn(result, network(lettered)).withColumns(
        {lang_col: F.col(f"{result}.lang"), score_col: F.col(f"{result}.score")}).drop(result)


def run_language_id(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learnt from the labelled three quarters."""
    docs = tables.read(spark, folder, "documents")
    model = train(docs.where(~tables.held_out()))
    return identify(docs.select("doc_id", tables.held_out().alias("held_out"), "text"), model).drop("text")
