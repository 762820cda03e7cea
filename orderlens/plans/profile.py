"""A profile of every column of the raw tables, to know new data before building on it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.sources.tables import read_table


def _text(name: str, kind: str) -> Column:
    """A value as text, the same for equal values only; 0.0 and -0.0 are equal."""
    value = F.col(name)
    return (F.when(value == 0, F.lit(0.0)).otherwise(value) if kind in ("double", "float") else value).cast("string")


def profile_table(df: DataFrame) -> DataFrame:
    """Per column of ``df``: rows, NULLs, distinct values, the most frequent value and its rows, least and greatest value.

    Values are counted in one pass over all columns, and copies of a value meet before they are shuffled.
    Values are returned as text, but numbers and times are compared as such.
    """
    ranges = df.agg(F.count("*").alias("_rows"), *[f(c).alias(f"{name}_{i}") for i, c in enumerate(df.columns) for name, f in (
        ("filled", F.count), ("least", F.min), ("most", F.max))])
    columns = ranges.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("n_rows"), (F.col("_rows") - F.col(f"filled_{i}")).alias("n_nulls"),
                 F.col(f"least_{i}").cast("string").alias("min_value"), F.col(f"most_{i}").cast("string").alias("max_value"))
        for i, c in enumerate(df.columns)])))
    values = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), _text(c, kind).alias("value")) for c, kind in df.dtypes])))
    counts = values.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count("*").alias("n"))
    tops = counts.groupBy("column_name").agg(
        F.count("*").alias("n_distinct"), F.max("n").alias("top_count"), F.max_by("value", "n").alias("top_value"))
    return columns.join(tops, "column_name", "left").select(
        "column_name", "n_rows", "n_nulls", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_distinct", "top_count")],
        "min_value", "max_value", "top_value")


def run_profile_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    profiles = [profile_table(read_table(spark, data_dir, name)).select(F.lit(name).alias("table_name"), "*")
                for name in schemas.RAW_TABLES]
    return reduce(DataFrame.unionAll, profiles)
