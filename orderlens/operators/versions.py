"""Current versions of re-landed rows.

Raw order extracts land the same order several times (an early ``shipped``
version, then the final one) and sometimes as exact copies.  The current
version of a key is its row with the greatest version column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | Sequence[str], version: str) -> DataFrame:
    """One row per key: the row with the greatest ``version``.

    Written as ``max(struct(version, …))`` per key, an aggregate with a
    map-side partial step: a hot key collapses to one row per task before the shuffle.
    Rows that tie on key and version are exact copies, so the pick is unique;
    where they are not, the struct order still makes it deterministic.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c != version]
    picked = df.groupBy(*keys).agg(F.max(F.struct(version, *rest)).alias("_v"))
    return picked.select(
        *[F.col(c) if c in keys else F.col(f"_v.{c}").alias(c) for c in df.columns]
    )


def current_orders(shop_orders: DataFrame, *columns: str) -> DataFrame:
    """Per ``order_id``, the ``shop_orders`` row with the greatest ``extracted_at``.

    Name the ``columns`` that the caller uses besides these two: the aggregate takes all columns it
    is given, so only a selection before it keeps the others out of the scan and the shuffle.
    """
    if columns:
        shop_orders = shop_orders.select("order_id", "extracted_at", *columns)
    return latest_per_key(shop_orders, "order_id", "extracted_at")


def distinct_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Exact copies collapsed (partial aggregation before the shuffle).

    Name the ``columns`` that the caller uses, the rows' key among them, so that only those are read and
    shuffled; where rows with equal keys are copies, the same rows remain.
    """
    return (df.select(*columns) if columns else df).distinct()


def dedupe_records(df: DataFrame, keys: Sequence[str] | None = None,
                   order_by: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows, or one row per ``keys`` — the greatest by ``order_by`` (all columns by default).

    Opt-in only: two identical item rows can be two real units.  The
    per-key pick is a partial aggregate of ``max(struct(order_by…, rest…))``,
    so it stays deterministic and never sorts a whole group.
    """
    if not keys:
        return df.distinct()
    rank_cols = list(order_by or [c for c in df.columns if c not in keys])
    rest = [c for c in df.columns if c not in keys and c not in rank_cols]
    picked = df.groupBy(*keys).agg(F.max(F.struct(*rank_cols, *rest)).alias("_v"))
    return picked.select(*[F.col(c) if c in keys else F.col(f"_v.{c}").alias(c) for c in df.columns])
