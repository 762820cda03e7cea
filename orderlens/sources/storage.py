"""Partitioned Parquet datasets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], mode: str = "overwrite") -> None:
    """Writes Parquet partitioned by ``by``, replacing the whole dataset by default.

    A ``rebalance`` on the partition columns gathers each partition's rows into
    few tasks, so a task does not write a small file into every partition; AQE
    splits a partition that is too large into several advisory-size tasks, so a
    month holding a third of the rows does not become one straggler.
    """
    (
        df.hint("rebalance", *by)
        .write.mode(mode)
        .option("partitionOverwriteMode", "static")
        .partitionBy(*by)
        .parquet(path)
    )


def overwrite_partitions(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Replaces only the partitions present in ``df``; others keep their files."""
    (
        df.hint("rebalance", *by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .parquet(path)
    )


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads a partitioned dataset with a declared schema, columns in schema order."""
    df = spark.read.schema(schema).parquet(path)
    return df.select([f.name for f in schema.fields])
