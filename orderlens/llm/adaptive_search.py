"""Approximate nearest neighbours by cosine with inverted lists and an adaptive scan of dimensions.

Unit vectors are dealt into lists around centroids, and a query scans the lists
nearest to it.  Within a list the vectors are rotated at random and read in
blocks of columns.  After each block a hypothesis test on the partial distance
abandons the candidates that are, almost surely, further away than the k-th
best so far; only the others are read on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import tables
from orderlens.llm.vector_cells import best, distinct_vectors, is_finite, sample_vectors, search_cells

#: Vectors that the centroids are fitted to; a bounded sample at any input size.
SAMPLE = 20_000
LISTS = 64
PROBES = 44
BLOCK = 16
STRIPE = 1024
#: Width of the test in standard errors: about one good candidate in a thousand is abandoned.
CAUTION = 2.1


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(float)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1))[:, None]


def fit_centroids(sample: np.ndarray, lists: int = LISTS, passes: int = 10, seed: int = 1) -> np.ndarray:
    """Unit centroids of the sample by k-means on the sphere; a centroid left empty stays where it was."""
    rng = np.random.default_rng(seed)
    centroids = sample[rng.permutation(len(sample))[:lists]]
    for _ in range(passes):
        nearest = (sample @ centroids.T).argmax(axis=1)
        for i in range(len(centroids)):
            total = sample[nearest == i].sum(axis=0)
            if length := np.sqrt(total @ total):
                centroids[i] = total / length
    return centroids


def rotation(size: int, seed: int = 2) -> np.ndarray:
    """A random rotation, which spreads every vector's length evenly over the columns."""
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]


def scan(points: np.ndarray, query: np.ndarray, k: int) -> np.ndarray:
    """Places of the rotated ``points`` that are not abandoned: the ``k`` nearest are, almost surely, among them.

    The points are read in stripes, each held against the k-th best distance of those before it.
    """
    size = len(query)
    nearest, found = np.zeros(0), []
    for first in range(0, len(points), STRIPE):
        alive = np.arange(first, min(first + STRIPE, len(points)))
        partial = np.zeros(len(alive))
        if not first:
            gap = points[: 4 * k] - query
            nearest = np.einsum("ij,ij->i", gap, gap)
        limit = np.partition(nearest, k - 1)[k - 1] if len(nearest) >= k else np.inf
        for start in range(0, size, BLOCK):
            end = min(start + BLOCK, size)
            gap = points[alive, start:end] - query[start:end]
            partial = partial + np.einsum("ij,ij->i", gap, gap)
            slack = (1 + CAUTION / np.sqrt(end)) ** 2 if end < size else 1 + 1e-9
            keep = partial * (size / end) <= limit * slack + 1e-12
            alive, partial = alive[keep], partial[keep]
        found.append(alive)
        nearest = np.sort(np.concatenate([nearest, partial]) if first else partial)[:k]
    return np.concatenate(found)


def _nearest_in_list(rows: int):
    def search(candidates: np.ndarray, queries: np.ndarray, least: np.ndarray):
        points, asked = _unit(candidates), _unit(queries)
        turn = rotation(points.shape[1])
        turned, turned_queries = points @ turn, asked @ turn
        places, hits, scores = [], [], []
        for i, query in enumerate(turned_queries):
            alive = scan(turned, query, rows)
            cosine = (points[alive] * asked[i]).sum(axis=1)  # row by row, so that equal vectors score alike
            top = np.lexsort((alive, -cosine))[:rows]
            places.append(np.full(len(top), i))
            hits.append(alive[top])
            scores.append(cosine[top])
        return np.concatenate(places), np.concatenate(hits), np.concatenate(scores)

    return search


def nearest_cosines(vectors: DataFrame, queries: DataFrame, k: int = 5, probes: int = PROBES) -> DataFrame:
    """Per query about the ``k`` nearest ids by cosine (query_id, rank, vec_id, score), ties to the smaller id.

    Both inputs have vec_id and vector, without zero vectors.  Every vector is indexed; a query scans the
    ``probes`` lists nearest to it, and more while these hold no more than 4 * k vectors.
    """
    vectors, repeats = distinct_vectors(vectors)
    queries = queries.select("vec_id", "vector").distinct()
    sample = sample_vectors(vectors, SAMPLE)
    if not len(sample):
        return best(vectors.select(F.col("vec_id").alias("query_id"), "vec_id", F.lit(0.0).alias("score")), k)
    centroids = fit_centroids(_unit(sample))

    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series((_unit(np.stack(batch)) @ centroids.T).argmax(axis=1) if len(batch) else [], dtype="int32")

    index = tables.stored(vectors.withColumn("cell", F.pandas_udf(nearest, "int")("vector")))
    sizes = tables.stored(index.groupBy("cell").agg(F.count("*").alias("rows")))
    rows = np.zeros(len(centroids), int)
    for r in sizes.collect():  # one row a list
        rows[r["cell"]] = r["rows"]

    def probed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            order = np.argsort(-(_unit(np.stack(batch)) @ centroids.T), axis=1, kind="stable")
            before = np.cumsum(rows[order], axis=1) - rows[order]
            wanted = (np.arange(len(rows)) < probes) | (before <= 4 * k * repeats)
            yield pd.Series([o[w].astype(np.int32) for o, w in zip(order, wanted)], dtype=object)

    visits = queries.select(
        F.explode(F.pandas_udf(probed, "array<int>")("vector")).alias("cell"),
        F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), F.lit(0.0).alias("least"))
    search = _nearest_in_list((k + 1) * repeats)  # one more id, as a query may meet itself
    return best(search_cells(index, sizes, visits, queries.count(), search, "double"), k)


def run_nearest_cosines(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth embedding, about the five nearest others by cosine."""
    embeddings = tables.read(spark, folder, "embeddings")
    usable = is_finite("embedding") & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull()
    vectors = embeddings.where(usable).select("vec_id", F.col("embedding").alias("vector"))
    return nearest_cosines(vectors, vectors.where(F.col("vec_id") % 50 == 0))
