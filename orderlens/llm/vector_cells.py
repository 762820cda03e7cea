"""Searching vectors cell by cell, shared by the vector indexes.

An index deals its vectors into cells and tells each query which cells to visit.  A cell with many vectors is
split into parts, and the queries are dealt into chunks, so that one task holds a bounded number of both.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm import tables

#: About how many vectors, and how many queries, meet in one task.
PART_ROWS = 4096
CHUNK_QUERIES = 2048

#: Takes candidate ids and vectors, then the query vectors and the least score that each still
#: needs; returns the place of each hit's query, its candidate's place and its score.
Search = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def is_finite(vector: str) -> Column:
    """Whether a vector is there, not empty, and holds finite numbers only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def distinct_vectors(vectors: DataFrame) -> tuple[DataFrame, int]:
    """The distinct rows of ``vectors`` (vec_id, vector), and how many of them the most frequent id has.

    Among that many times n best rows there are always the n best ids.
    """
    merged = tables.stored(vectors.groupBy("vec_id").agg(F.collect_set("vector").alias("vectors")))
    most = merged.agg(F.max(F.size("vectors"))).collect()[0][0] or 1
    return merged.select("vec_id", F.explode("vectors").alias("vector")), most


def sample_vectors(vectors: DataFrame, rows: int) -> np.ndarray:
    """At most ``rows`` vectors, those with the smallest hashes of their ids."""
    picked = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(rows).select("vector").toPandas()
    return np.stack(picked["vector"]).astype(float) if len(picked) else np.zeros((0, 0))


def search_cells(index: DataFrame, sizes: DataFrame, visits: DataFrame, queries: int, search: Search,
                 score_type: str) -> DataFrame:
    """The hits (query_id, vec_id, score) of ``visits`` (cell, query_id, query, least) in ``index`` (cell, vec_id, vector).

    ``sizes`` (cell, rows) has a bounded number of cells and is broadcast.
    """
    chunks = -(-queries // CHUNK_QUERIES) or 1
    parts = F.broadcast(sizes.select("cell", F.ceil(F.col("rows") / PART_ROWS).cast("int").alias("parts")))
    stored = (
        index.join(parts, "cell")
        .withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int"))
        .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))
        .select("cell", "part", "chunk", "vec_id", "vector")
    )
    sent = (
        visits.join(parts, "cell")
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("chunk", F.pmod(F.xxhash64("query_id"), F.lit(chunks)).cast("int"))
        .select("cell", "part", "chunk", "query_id", "query", "least")
    )

    def meet(candidates: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if candidates.empty or asking.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids, query_ids = candidates["vec_id"].to_numpy(), asking["query_id"].to_numpy()
        order = np.argsort(ids, kind="stable")  # ties then go to the smaller id
        query, hit, score = search(
            np.stack(candidates["vector"].to_numpy()[order]), np.stack(asking["query"]), asking["least"].to_numpy())
        found = pd.DataFrame({"query_id": query_ids[query], "vec_id": ids[order][hit], "score": score})
        return found[found["query_id"] != found["vec_id"]]

    keys = ["cell", "part", "chunk"]
    return stored.groupBy(*keys).cogroup(sent.groupBy(*keys)).applyInPandas(
        meet, f"query_id long, vec_id long, score {score_type}")


def best(hits: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of each query (query_id, rank, vec_id, score), ties to the smaller id.

    An id that occurs on several rows counts once, with its highest score.
    """
    distinct = hits.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = distinct.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
