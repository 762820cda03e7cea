"""Text quality with naive Bayes support vectors.

A text is the set of its byte n-grams.  Each n-gram indicator is scaled by the
log-ratio of its frequency in good and in bad texts, and a linear hinge-loss
model over the scaled indicators is fitted by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import tables

#: N-grams are hashed into this many indicators.
BUCKETS = 1 << 18
ORDERS = (1, 2, 3)


def indicators(text: str | None) -> np.ndarray:
    """The sorted distinct n-gram buckets of the whole text; empty for a null or empty text."""
    raw = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    seen = np.zeros(BUCKETS, bool)
    grams = np.zeros(len(raw), np.uint32)
    for n in ORDERS:
        if len(raw) < n:
            break
        grams = grams[: len(raw) - n + 1] * np.uint32(257) + raw[n - 1 :] + np.uint32(1)
        seen[(grams * np.uint32(2654435761)) >> np.uint32(14)] = True
    return np.flatnonzero(seen)


class NaiveBayesSvm:
    """Linear scores over scaled indicators, mapped to probabilities by a logistic curve."""

    def __init__(self, weights: np.ndarray, offset: float, slope: float = 1.0, shift: float = 0.0):
        self.weights, self.offset, self.slope, self.shift = weights, offset, slope, shift

    def margin(self, features: np.ndarray) -> float:
        norm = np.sqrt(max(1, len(features)))
        return float(self.weights[features].sum() / norm + self.offset)

    def probability(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(indicators(text)) + self.shift, -30, 30))))


def log_count_ratios(features: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Per bucket, the log of its smoothed share of good texts over that of bad texts."""
    counts = []
    for side in (good, ~good):
        total = np.ones(BUCKETS)
        for i in np.flatnonzero(side):
            total[features[i]] += 1
        counts.append(total / (side.sum() + 2))
    return np.log(counts[0] / counts[1])


def fit_hinge(features: list[np.ndarray], good: np.ndarray, ratios: np.ndarray, cost: float = 1.0,
              passes: int = 12, seed: int = 5) -> NaiveBayesSvm:
    """Dual coordinate descent for the L2-regularised hinge loss; both classes weigh the same."""
    rng = np.random.default_rng(seed)
    signs = np.where(good, 1.0, -1.0)
    limits = cost * len(good) / (2 * np.where(good, good.sum(), (~good).sum()))
    scaled = [ratios[f] / np.sqrt(max(1, len(f))) for f in features]
    norms = np.array([1 + s @ s for s in scaled])
    weights, offset, duals = np.zeros(BUCKETS), 0.0, np.zeros(len(good))
    for _ in range(passes):
        for i in rng.permutation(len(good)):
            gradient = signs[i] * (weights[features[i]] @ scaled[i] + offset) - 1
            updated = min(max(duals[i] - gradient / norms[i], 0.0), limits[i])
            step = (updated - duals[i]) * signs[i]
            if step:
                duals[i] = updated
                weights[features[i]] += step * scaled[i]
                offset += step
    return NaiveBayesSvm((weights * ratios).astype(np.float32), offset)


def fit_curve(margins: np.ndarray, good: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and shift of the logistic curve from margins to probabilities, by Newton's method.

    Smoothed targets keep the slope finite when the margins separate the classes.
    """
    up, down = good.sum(), (~good).sum()
    target = np.where(good, (up + 1) / (up + 2), 1 / (down + 2))
    x = np.column_stack([margins, np.ones(len(margins))])
    at = np.array([1.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2)
        at = at - np.clip(np.linalg.solve(curve, x.T @ (p - target)), -2, 2)
    return float(at[0]), float(at[1])


def train(docs: DataFrame, labels: DataFrame, per_class: int = 3000) -> NaiveBayesSvm | None:
    """A model fitted to ``docs`` (doc_id, text) by their ``labels`` (doc_id, quality 0 or 1); None if a class is missing.

    The sample is drawn from the labels, so only its ids are sent to the texts.  It learns from a hash sample of about ``per_class`` texts of each class, which arrive at the
    driver as their distinct buckets (at most BUCKETS integers each).  A third of the sample is left out
    of the fit and sets the logistic curve.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "quality")
    counts = {r["quality"]: r["count"] for r in usable.groupBy("quality").count().collect()}
    if len(counts) < 2:
        return None
    share = F.when(F.col("quality") == 1, per_class / counts[1]).otherwise(per_class / counts[0])
    drawn = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    sampled = docs.where(F.length("text") > 0).select("doc_id", "text").join(F.broadcast(drawn), "doc_id")

    def bucketed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: indicators(text).astype(np.int32))

    sample = (
        sampled.select("quality", F.pandas_udf(bucketed, "array<int>")("text").alias("features"))
        .limit(4 * per_class).toPandas()
    )
    features = [np.asarray(f, np.int64) for f in sample["features"]]
    good = sample["quality"].to_numpy() == 1
    kept = np.arange(len(good)) % 3 == 2
    if min(good.sum(), (~good).sum()) == 0:
        return None
    if min(good[~kept].sum(), (~good[~kept]).sum(), kept.sum()) == 0:
        kept[:] = False
    learnt = [f for f, k in zip(features, kept) if not k]
    model = fit_hinge(learnt, good[~kept], log_count_ratios(learnt, good[~kept]))
    judged = kept if kept.any() else ~kept
    margins = np.array([model.margin(f) for f, j in zip(features, judged) if j])
    model.slope, model.shift = fit_curve(margins, good[judged])
    return model


def with_quality(docs: DataFrame, model: NaiveBayesSvm | None, text: str = "text",
                 score_col: str = "score") -> DataFrame:
    """``docs`` with the probability that each whole text is good.

    Null and empty texts are scored as texts without n-grams; without a model every score is 0.5.
    """
    if model is None:
        return docs.withColumn(score_col, F.lit(0.5))

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(model.probability).astype(float)

    return docs.withColumn(score_col, F.pandas_udf(predict, "double")(F.coalesce(text, F.lit(""))))


def run_quality_scores(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """The quality score of every document, learnt from the labelled three quarters."""
    docs = tables.read(spark, folder, "documents")
    model = train(docs, tables.read(spark, folder, "labels").where(~tables.held_out()))
    scored = with_quality(docs.select("doc_id", tables.held_out().alias("held_out"), "text"), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
