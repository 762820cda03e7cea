"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "shop_orders", "order_items", "order_payments", "order_reviews",
    "customers", "products", "sellers", "category_names", "geolocation",
]


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), 6)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
        if isinstance(v, float):
            return None if math.isnan(v) else round(v, 6)
        if isinstance(v, bool):
            return v
        if isinstance(v, int):
            return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    pdf = pdf[columns].astype(object).where(pdf[columns].notna(), None)
    return sorted(
        (tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)),
        key=lambda r: tuple((x is None, str(x)) for x in r),
    )


def assert_same_rows(spark_df, expected: pd.DataFrame, columns: list[str] | None = None):
    columns = columns or list(spark_df.columns)
    got = spark_df.toPandas()
    assert list(got.columns) == list(spark_df.columns)
    a = rows_of(got, columns)
    b = rows_of(expected, columns)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"{x} != {y}"
