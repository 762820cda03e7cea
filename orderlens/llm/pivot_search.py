"""Exact search for the largest inner products with a pivot-distance index.

Each vector is keyed by its nearest pivot and its distance to it, which puts it
into a ring around that pivot.  A query visits the nearest rings first; by the
triangle inequality no vector of a ring is nearer to the query than the gap
between the ring and the query's own distance to the pivot, so rings whose
bound is below the k-th score found are never visited.

Largest inner products become smallest distances by one more component that
gives all vectors the same length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import tables
from orderlens.llm.vector_cells import best, distinct_vectors, is_finite, sample_vectors, search_cells

PIVOTS = 48
RINGS = 24


def _lifted(vectors: np.ndarray, square: float) -> np.ndarray:
    """``vectors`` with a last component that raises each squared length to ``square``."""
    vectors = vectors.astype(float)
    last = np.sqrt(np.maximum(0, square - np.einsum("ij,ij->i", vectors, vectors)))
    return np.column_stack([vectors, last])


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = np.einsum("ij,ij->i", points, points)[:, None] + np.einsum("ij,ij->i", pivots, pivots)
    return np.sqrt(np.maximum(0, squares - 2 * points @ pivots.T))


def _top_products(rows: int):
    def search(candidates: np.ndarray, queries: np.ndarray, least: np.ndarray):
        scores = queries.astype(float) @ candidates.astype(float).T
        keep = min(rows, scores.shape[1])
        # Exact integers in doubles: a small step per place sends ties to the smaller id.
        kth = -np.partition(-scores, keep - 1, axis=1)[:, keep - 1]
        query, hit = np.nonzero(scores >= np.maximum(kth, least)[:, None])
        value = scores[query, hit]
        order = np.lexsort((hit, -value, query))
        query, hit, value = query[order], hit[order], value[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        return query[rank < keep], hit[rank < keep], value[rank < keep].astype(np.int64)

    return search


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Per query the ``k`` ids with the largest inner product (query_id, rank, vec_id, score), ties to the smaller id.

    Both inputs have vec_id and vector, an array of whole numbers; a query never finds its own id.
    """
    vectors, repeats = distinct_vectors(vectors)
    queries = tables.stored(queries.select("vec_id", "vector").distinct())
    wanted = (k + 1) * repeats  # one more id, as a query may meet itself
    square = vectors.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).collect()[0][0]
    if square is None:
        return best(vectors.select(F.col("vec_id").alias("query_id"), "vec_id", F.lit(0).cast("long").alias("score")), k)
    pivots = _lifted(sample_vectors(vectors, PIVOTS), square)
    width = 2 * np.sqrt(square) / RINGS or 1.0  # no two vectors are further apart than this diameter

    def locate(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            away = _distances(_lifted(np.stack(batch), square), pivots) if len(batch) else np.zeros((0, 1))
            near = away.argmin(axis=1)
            distance = away[np.arange(len(away)), near]
            yield pd.DataFrame({"cell": near * (RINGS + 1) + (distance // width).astype(int), "distance": distance})

    index = tables.stored(
        vectors.withColumn("at", F.pandas_udf(locate, "cell int, distance double")("vector"))
        .select("vec_id", "vector", "at.*"))
    sizes = index.groupBy("cell").agg(
        F.count("*").alias("rows"), F.min("distance").alias("low"), F.max("distance").alias("high"))
    rings = tables.stored(sizes)
    known = rings.toPandas()  # at most PIVOTS * (RINGS + 1) rows
    cell, rows, low, high = (known[c].to_numpy() for c in ("cell", "rows", "low", "high"))

    def bounds(batch: pd.Series) -> np.ndarray:
        """Per query and ring, a score that no vector of the ring exceeds."""
        own = np.stack(batch).astype(float)
        away = _distances(np.column_stack([own, np.zeros(len(own))]), pivots)[:, cell // (RINGS + 1)]
        gap = np.maximum(0, np.maximum(low - away, away - high))
        lengths = np.einsum("ij,ij->i", own, own)[:, None]
        return (lengths + square - gap**2) / 2 + 1e-6 * (lengths + square)

    def first(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        """The nearest rings that together hold enough vectors for k answers."""
        for batch in batches:
            order = np.argsort(-bounds(batch), axis=1, kind="stable")
            before = np.cumsum(rows[order], axis=1) - rows[order]
            yield pd.Series([cell[o[b <= k]] for o, b in zip(order, before)], dtype=object)

    def rest(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        """The other rings that may hold a score of at least ``least``."""
        for batch, least, seen in batches:
            open_rings = bounds(batch) >= least.to_numpy()[:, None]
            yield pd.Series([np.setdiff1d(cell[o], s) for o, s in zip(open_rings, seen)], dtype=object)

    def visit(asking: DataFrame) -> DataFrame:
        visits = asking.select(F.explode("cells").alias("cell"), "query_id", "query", "least")
        return search_cells(index, rings, visits, count, _top_products(wanted), "long")

    count = queries.count()
    asked = queries.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"))
    asked = asked.withColumn("cells", F.pandas_udf(first, "array<int>")("query"))
    found = tables.stored(best(visit(asked.withColumn("least", F.lit(float("-inf")))), k))
    kth = found.where(F.col("rank") == k).select("query_id", F.col("score").cast("double").alias("least"))
    again = asked.join(kth, "query_id", "left").fillna(float("-inf"), "least")
    again = again.withColumn("cells", F.pandas_udf(rest, "array<int>")("query", "least", "cells"))
    return best(found.drop("rank").unionByName(visit(again)), k)


def run_largest_products(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the largest inner product of 1/256 steps."""
    embeddings = tables.read(spark, folder, "embeddings").where(is_finite("embedding") & F.col("vec_id").isNotNull())
    steps = embeddings.select("vec_id", F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("vector"))
    return largest_products(steps, steps.where(F.col("vec_id") % 50 == 0))
