"""Frequent itemsets over baskets with Spark ML's parallel FP-growth.

FP-growth counts itemsets through conditional pattern trees sharded by item,
so it never lists every subset of every basket; the cost follows the number
of frequent itemsets, which is the size of the answer.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_itemsets(baskets: DataFrame, items_col: str, min_count: int, partitions: int | None = None) -> DataFrame:
    """Itemsets contained in at least ``min_count`` baskets: ``items`` (array), ``freq``.

    ``baskets`` holds one row per basket with an array of distinct items.
    FP-growth turns its support fraction into ``ceil(fraction · n)``; the
    fraction passed here sits half a basket below ``min_count`` so that
    rounding can neither drop nor add a count.
    """
    n = baskets.count()
    if n == 0:
        return baskets.sparkSession.createDataFrame([], "items array<string>, freq bigint")
    fraction = (max(min_count, 1) - 0.5) / n
    fp = FPGrowth(itemsCol=items_col, minSupport=min(fraction, 1.0), minConfidence=1.0)
    if partitions:
        fp = fp.setNumPartitions(partitions)
    model = fp.fit(baskets.select(items_col))
    return model.freqItemsets.where(F.col("freq") >= min_count)


def min_count_for_share(share: float, n_baskets: int) -> int:
    """Smallest basket count meeting ``count >= share · n_baskets``."""
    return max(1, math.ceil(share * n_baskets - 1e-9))
