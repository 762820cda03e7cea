"""Exact order statistics without sending a whole group to one task.

Both helpers split the value range into buckets, count rows per bucket with
map-side partial aggregation, and only rank the few rows in the one bucket
that holds the boundary.  A group holding a third of all rows is thus handled
by many tasks; only a bucket-sized slice is ever sorted together.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BUCKET_SHIFT = 44  # 2^20 buckets over the signed 64-bit hash range


def smallest_k_per_group(df: DataFrame, group: str, score: str, k: str) -> DataFrame:
    """Rows whose ``score`` is among the ``k`` smallest of their ``group``.

    ``score`` is a long (e.g. a seeded hash, for uniform random sampling) and
    ``k`` a per-row column constant within the group.  Exact: the bucket counts
    locate the boundary bucket of each group, rows below it are kept whole,
    and only the boundary bucket is ranked.
    """
    b = df.withColumn("_bucket", F.shiftright(F.col(score), _BUCKET_SHIFT))
    counts = b.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_n"), F.first(k).alias("_k"))
    w = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.withColumn("_cum", F.sum("_n").over(w))
    boundary = (
        cum.where(F.col("_cum") >= F.col("_k"))
        .groupBy(group)
        .agg(F.min(F.struct("_bucket", "_cum", "_n", "_k")).alias("_b"))
        .select(
            group,
            F.col("_b._bucket").alias("_edge"),
            (F.col("_b._k") - (F.col("_b._cum") - F.col("_b._n"))).alias("_need"),
        )
    )
    tagged = b.join(boundary, group, "left")
    below = tagged.where(F.col("_edge").isNull() | (F.col("_bucket") < F.col("_edge")))
    edge = tagged.where(F.col("_bucket") == F.col("_edge"))
    ranked = edge.withColumn(
        "_r", F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(score))
    ).where(F.col("_r") <= F.col("_need")).drop("_r")
    return below.unionByName(ranked).drop("_bucket", "_edge", "_need")


def group_percentiles(df: DataFrame, group: str, value: str, probs: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """Per ``group`` (NULL is one) the exact percentiles of ``value`` as array ``percentiles``, interpolated linearly.

    A bounded summary of each group brackets every percentile within some 1/``accuracy`` of the rows.  The rows
    below a bracket are counted, and only those inside it are ranked together; groups of up to three times
    ``accuracy`` rows are ranked whole.  NULL values are ignored, and a group without other values is left out.
    ``df`` is read twice.
    """
    rows = df.where(F.col(value).isNotNull()).select(F.struct(group).alias("key"), F.col(value).cast("double").alias("v"))
    edges = [min(max(q + side * 2 / accuracy, 0.0), 1.0) for q in probs for side in (-1, 1)]
    summary = rows.groupBy("key").agg(F.count("*").alias("n"), F.percentile_approx("v", edges, accuracy).alias("edges"))
    whole = F.col("n") <= 3 * accuracy
    brackets = F.array(*[
        F.struct(F.lit(i).alias("i"), (F.lit(float(q)) * (F.col("n") - 1)).alias("place"),
                 F.when(~whole, F.col("edges")[2 * i]).alias("low"), F.when(~whole, F.col("edges")[2 * i + 1]).alias("high"))
        for i, q in enumerate(probs)])
    near = rows.join(summary.select("key", brackets.alias("brackets")), "key").select("key", "v", F.inline("brackets"))
    # All rows below a bracket become one row without a value.
    counts = near.where("high IS NULL OR v <= high").groupBy(
        "key", "i", "place", F.when(F.col("low").isNull() | (F.col("v") >= F.col("low")), F.col("v")).alias("v"),
    ).agg(F.count("*").alias("rows"))
    upto = Window.partitionBy("key", "i").orderBy(F.asc_nulls_first("v")).rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.withColumn("upto", F.sum("rows").over(upto))
    found = ranked.groupBy("key", "i", "place").agg(*[
        F.min(F.when(F.col("upto") > end("place"), F.col("v"))).alias(name) for name, end in (("one", F.floor), ("other", F.ceil))])
    between = F.col("one") + (F.col("other") - F.col("one")) * (F.col("place") - F.floor("place"))
    ordered = F.array_sort(F.collect_list(F.struct("i", between.alias("p"))))
    return found.groupBy("key").agg(ordered.alias("found")).select(f"key.{group}", F.col("found.p").alias("percentiles"))


def lower_quantiles(df: DataFrame, col: str, probs: Sequence[float], rel_error: float = 1e-4) -> list:
    """Per ``q``: the smallest value whose share of rows at or below it reaches ``q``.

    An approximate quantile pass brackets each answer within ±2·rel_error of
    the rows; one aggregation counts the rows below each bracket and the
    distinct values inside the brackets (a bounded slice) are scanned in rank
    order.  Returns driver-side scalars, one per ``q``.
    """
    n = df.where(F.col(col).isNotNull()).count()
    if n == 0:
        return [None for _ in probs]
    wide = []
    for q in probs:
        wide += [max(q - 2 * rel_error, 0.0), min(q + 2 * rel_error, 1.0)]
    approx = df.approxQuantile(col, wide, rel_error)
    brackets = [(approx[2 * i], approx[2 * i + 1]) for i in range(len(probs))]
    below_exprs = [F.sum(F.when(F.col(col) < F.lit(lo), 1).otherwise(0)).alias(f"b{i}")
                   for i, (lo, _) in enumerate(brackets)]
    below_row = df.agg(*below_exprs).collect()[0]
    # Spark tags each bracket's rows itself, so every value/bound comparison
    # uses Spark's semantics; the driver only walks counts in value order.
    tagged = None
    for i, (lo, hi) in enumerate(brackets):
        part = (
            df.where(F.col(col).between(F.lit(lo), F.lit(hi)))
            .groupBy(col).count()
            .select(F.lit(i).alias("b"), F.col(col).alias("v"), "count")
        )
        tagged = part if tagged is None else tagged.unionByName(part)
    slices: dict[int, list] = {}
    for r in tagged.collect():
        slices.setdefault(r["b"], []).append((r["v"], r["count"]))
    cuts = []
    for i, q in enumerate(probs):
        rank = max(1, math.ceil(q * n - 1e-9))
        seen = below_row[f"b{i}"] or 0
        cut = None
        if seen < rank:
            for value, c in sorted(slices.get(i, [])):
                seen += c
                if seen >= rank:
                    cut = value
                    break
        if cut is None:
            cut = _exact_lower_quantile(df, col, q)
        cuts.append(cut)
    return cuts


def _exact_lower_quantile(df: DataFrame, col: str, q: float):
    """Fallback when a bracket misses: SQL ``percentile_disc`` over the column."""
    return df.agg(F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY `{col}`)")).collect()[0][0]
