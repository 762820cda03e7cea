"""Label clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_label(col: str | Column) -> Column:
    """Trimmed, lower-cased label: ``' DELIVERED '`` becomes ``'delivered'``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def category_or_unknown(col: str | Column = "product_category_name") -> Column:
    """Product category, with ``'unknown'`` for NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit("unknown"))
