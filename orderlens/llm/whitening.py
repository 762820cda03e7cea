"""Whitening vectors by their leading principal components, found by slicing the spectrum.

The covariance matrix is summed up by Spark; only that one matrix reaches the driver.  The number of positive
pivots of V - s I is the number of eigenvalues of V above s.  These counts isolate each leading eigenvalue in an
interval of its own, Rayleigh quotient iteration converges to it from there, and two more counts certify its number.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import tables
from orderlens.llm.vector_cells import is_finite

#: Where a 2 x 2 pivot is stabler than the best 1 x 1 pivot (Bunch and Parlett).
PIVOT_RATIO = (1 + math.sqrt(17)) / 8


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix lie above ``shift``: the positive pivots of its LDL' factors."""
    a = matrix - shift * np.eye(len(matrix))
    positive = 0
    while len(a):
        diagonal, off = np.abs(np.diag(a)), np.abs(np.tril(a, -1))
        r = int(diagonal.argmax())
        p, q = np.unravel_index(int(off.argmax()), off.shape)
        if diagonal[r] == 0 and off[p, q] == 0:
            break  # the rest is zero: eigenvalues at the shift
        if diagonal[r] >= PIVOT_RATIO * off[p, q]:
            taken = [r]
            positive += a[r, r] > 0
        else:
            taken = [p, q]
            positive += 1  # the determinant is negative: one eigenvalue of each sign
        rest = np.delete(np.arange(len(a)), taken)
        side = a[np.ix_(rest, taken)]
        a = a[np.ix_(rest, rest)] - side @ np.linalg.solve(a[np.ix_(taken, taken)], side.T)
    return int(positive)


def _solve(matrix: np.ndarray, shift: float, vector: np.ndarray, tiny: float) -> np.ndarray:
    """The direction of (matrix - shift I)^-1 vector, also where the shift is an eigenvalue."""
    try:
        found = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
    except np.linalg.LinAlgError:
        found = np.linalg.solve(matrix - (shift + tiny) * np.eye(len(matrix)), vector)
    return found / np.linalg.norm(found)


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues of a covariance matrix, falling, and their unit eigenvectors as columns.

    Eigenvalues that are zero up to rounding have no direction worth naming and are left out.  Equal eigenvalues
    get orthogonal eigenvectors.
    """
    d = len(matrix)
    norm = float(np.abs(matrix).sum(axis=1).max(initial=0))  # no eigenvalue lies above
    tiny = 4 * d * np.finfo(float).eps * norm
    counts = {0.0: d, norm + tiny: 0}

    def above(shift: float) -> int:
        if shift not in counts:
            counts[shift] = eigenvalues_above(matrix, shift)
        return counts[shift]

    values, vectors = [], np.zeros((d, 0))
    rng = np.random.default_rng(0)
    for number in range(min(most, above(2 * tiny)) if norm else 0):
        low = max(s for s, n in counts.items() if n > number)
        high = min(s for s, n in counts.items() if n <= number)
        start = rng.standard_normal(d)
        while True:
            if above(low) - above(high) == 1 or high - low <= tiny:
                vector, value = start / np.linalg.norm(start), (low + high) / 2
                for step in range(60):
                    vector = _solve(matrix, value, vector, tiny)
                    vector -= vectors @ (vectors.T @ vector)  # keeps those of near eigenvalues apart
                    vector /= np.linalg.norm(vector)
                    quotient = float(vector @ matrix @ vector)
                    wrong = np.linalg.norm(matrix @ vector - quotient * vector)
                    if wrong <= tiny:
                        break
                    if low <= quotient <= high and wrong < (high - low) / 4:  # near enough for cubic steps
                        value = quotient
                # One eigenvalue lies within ``tiny`` of the quotient; the counts tell whether it is this one.
                if wrong <= tiny and above(quotient - 2 * tiny) > number >= above(quotient + 2 * tiny):
                    break
                if high - low <= tiny:
                    raise ArithmeticError(f"no eigenvector found for eigenvalue {number + 1}")
            middle = (low + high) / 2
            low, high = (middle, high) if above(middle) > number else (low, middle)
        values.append(quotient)
        vectors = np.column_stack([vectors, vector])
    return np.array(values), vectors


def _rows(batch: pd.DataFrame) -> np.ndarray:
    return np.stack(batch["x"].to_numpy())


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], shape: tuple[int, int], kind: str) -> np.ndarray:
    """The sum of ``part`` over all batches of ``vectors`` (x); every task sends one matrix, which Spark adds up row by row."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum((part(_rows(batch)) for batch in batches if len(batch)), np.zeros(shape, kind))
        yield pd.DataFrame({"i": np.arange(shape[0]), "row": list(total)})

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"i": rows["i"].iloc[:1], "row": [np.sum(np.stack(rows["row"].to_numpy()), axis=0)]})

    schema = f"i int, row array<{'long' if kind == 'int64' else 'double'}>"
    rows = vectors.select("x").mapInPandas(add, schema).groupBy("i").applyInPandas(merge, schema).collect()
    total = np.zeros(shape, kind)
    for i, row in rows:
        total[i] = row
    return total


def whiten(vectors: DataFrame, most: int = 16) -> DataFrame:
    """Per row of ``vectors`` (vec_id, x) and leading component, up to ``most``: the whitened value.

    ``x`` holds longs.  Everything is learnt from the distinct vectors, n of them with sums S per dimension.
    Returns vec_id, component (from 1), n, deviation (the sum of (n x - S)^2; beyond the range of a long the job
    stops), whitened, explained (the component's share of the variance) and identity_error (how far the covariance
    of the whitened distinct vectors is from the identity).  Null and empty vectors take no part, nor do
    those of another length than most distinct vectors have.  Repeated rows are all returned.  If all vectors are equal,
    there are no components and so no rows.
    """
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("x").cast("array<long>").alias("x"))
    distinct = tables.stored(vectors.where(F.size("x") > 0).select("x").distinct())
    lengths = distinct.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], schema)
    d, n = lengths
    fit = distinct.where(F.size("x") == d)
    sums = _summed(fit, lambda x: x.sum(axis=0, keepdims=True), (1, d), "int64")[0]
    mean = np.array([int(s) // n + int(s) % n / n for s in sums])

    def scatter(x: np.ndarray) -> np.ndarray:
        return (x - mean).T @ (x - mean)

    covariance = _summed(fit, scatter, (d, d), "float64") / n
    values, components = leading_eigenpairs((covariance + covariance.T) / 2, most)
    k = len(values)
    if not k:
        return vectors.sparkSession.createDataFrame([], schema)
    turn = components / np.sqrt(values)

    def whitened_moments(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ turn
        return np.vstack([white.T @ white, white.sum(axis=0)])

    moments = _summed(fit, whitened_moments, (k + 1, k), "float64") / n
    error = float(np.abs(moments[:k] - np.outer(moments[k], moments[k]) - np.eye(k)).max())
    explained = values / np.trace(covariance)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            x = _rows(batch)
            off = n * x - sums
            if d * float(np.abs(off).max()) ** 2 < 2**62:
                deviation = np.einsum("ij,ij->i", off, off)
            else:
                deviation = np.array([sum(int(v) ** 2 for v in row) for row in off], object)
            yield pd.DataFrame({
                "vec_id": batch["vec_id"].astype("Int64").repeat(k), "component": np.tile(np.arange(1, k + 1), len(x)),
                "n": n, "deviation": deviation.repeat(k), "whitened": ((x - mean) @ turn).ravel(),
                "explained": np.tile(explained, len(x)), "identity_error": error})

    return vectors.where(F.size("x") == d).mapInPandas(project, schema)


def run_whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The whitened leading components of every embedding, on a grid of 1/64."""
    found = tables.read(spark, folder, "embeddings").where(is_finite("embedding"))
    grid = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    return whiten(found.select("vec_id", grid.alias("x")))
