"""Audit of landed raw files before a refresh reads them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from orderlens.sources.csv import csv_reader, csv_records
from orderlens.workspace import path_exists

# Files a full refresh expects in the landing folder.
EXPECTED_FILES = [
    "shop_orders.csv", "order_items.csv", "order_payments.csv", "order_reviews.csv", "customers.csv",
    "products.csv",
]


def landing_audit(spark: SparkSession, path: str, expected: Sequence[str] = tuple(EXPECTED_FILES)) -> DataFrame:
    """One row per expected file name: data records (header excluded) and ``passed``.

    Records are counted by parsing the CSV (a quoted field with line breaks
    is one record) and grouping by the source file name; a missing file or a
    file holding only its header counts 0 and fails.  Other files are ignored.
    """
    try:
        files = _record_counts(spark, path)
    except AnalysisException:
        files = spark.createDataFrame([], "file_name string, n bigint")
    manifest = spark.createDataFrame([(n,) for n in expected], "file_name string")
    return manifest.join(files, "file_name", "left").select(
        "file_name",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_records"),
        (F.coalesce(F.col("n"), F.lit(0)) > 0).alias("passed"),
    )


def _record_counts(spark: SparkSession, path: str) -> DataFrame:
    name = F.url_decode(F.replace(F.substring_index("file", "/", -1), F.lit("+"), F.lit("%2B")))
    return csv_records(spark, path, "*.csv").groupBy(name.alias("file_name")).agg(F.count(F.lit(1)).alias("n"))


class LandingIncomplete(RuntimeError):
    """Raised when an expected raw file is missing or holds no records."""


def require_landed(spark: SparkSession, path: str, expected: Sequence[str] = tuple(EXPECTED_FILES)) -> None:
    """Raises ``LandingIncomplete`` naming the files that are missing or hold no record.

    Looks for a first record only; no file is read to its end.
    """
    files = {name: f"{path.rstrip('/')}/{name}" for name in expected}
    failed = [name for name, file in files.items() if not path_exists(spark, file)
              or csv_reader(spark).option("multiLine", False).load(file).isEmpty()]
    if failed:
        raise LandingIncomplete(f"missing or empty raw files: {', '.join(sorted(failed))}")
