"""Raw tables stored as Parquet, one dataset per table name under a folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orderlens import schemas


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``<folder>/<name>.parquet`` with the table's declared schema.

    Declaring the schema skips the footer-reading inference pass and binds
    columns by name; Catalyst still prunes unused columns from the scan.
    """
    schema = schemas.RAW_TABLES[name]
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class RawTables:
    """The nine raw marketplace tables as lazy DataFrames."""

    shop_orders: DataFrame
    order_items: DataFrame
    order_payments: DataFrame
    order_reviews: DataFrame
    customers: DataFrame
    products: DataFrame
    sellers: DataFrame
    category_names: DataFrame
    geolocation: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "RawTables":
        return cls(**{name: read_table(spark, folder, name) for name in schemas.RAW_TABLES})
