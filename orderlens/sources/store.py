"""A keyed table of latest versions, stored as appended Parquet.

Each merge appends the newest versions of its rows, and reading picks the
greatest version of each key.  Nothing that is stored is ever rewritten or
deleted, so a small extract costs little and a stop at any point loses nothing:
applying the same updates again, or in any split, gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.operators.versions import latest_per_key
from orderlens.workspace import path_exists


class LatestStore:
    """Latest row per ``key`` (by ``version``) at ``path``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str | Sequence[str],
                 version: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = key
        self.version = version

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """The current rows; with ``among``, only those whose value in its one column occurs there."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        stored = self.spark.read.schema(self.schema).parquet(self.path)
        if among is not None:
            stored = stored.join(among, among.columns, "left_semi")
        return latest_per_key(stored, self.key, self.version)

    def merge(self, updates: DataFrame) -> None:
        """Adds ``updates``: a row replaces the current one only when its version is greater."""
        newest = latest_per_key(updates.select(self.schema.fieldNames()), self.key, self.version)
        newest.write.mode("append").parquet(self.path)


class Progress:
    """The last applied version mark of a job, kept as a small Parquet dataset.

    Each run appends the mark it reached; the largest one is the resume point.
    Marks are written after the data they cover, so a stop in between only
    causes an idempotent reapplication.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def last(self):
        if not path_exists(self.spark, self.path):
            return None
        return self.spark.read.schema("mark timestamp_ntz").parquet(self.path).agg(F.max("mark")).collect()[0][0]

    def record(self, mark) -> None:
        self.spark.createDataFrame([(mark,)], "mark timestamp_ntz").write.mode("append").parquet(self.path)
