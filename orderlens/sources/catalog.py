"""External catalog tables over partitioned Parquet folders."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from orderlens.sources.tables import read_table


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def refresh_partitions(spark: SparkSession, table: str, path: str, schema: T.StructType,
                       partitions: Sequence[str]) -> DataFrame:
    """Creates the external table if absent and syncs its partitions with storage.

    ``MSCK REPAIR TABLE … SYNC PARTITIONS`` adds new partition folders and
    drops catalog entries whose folders are gone, so a rewrite that removes
    a month also removes it from the catalog.  Returns the table scan.
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({_ddl(schema)}) USING parquet "
        f"PARTITIONED BY ({', '.join(partitions)}) LOCATION '{path}'"
    )
    spark.sql(f"MSCK REPAIR TABLE {table} SYNC PARTITIONS")
    spark.catalog.refreshTable(table)
    return spark.table(table)


def run_sql(spark: SparkSession, tables: Mapping[str, DataFrame], query: str) -> DataFrame:
    """The result of one SELECT statement over DataFrames, under the names given in ``tables``.

    The names hold for this statement only: they hide the session's own views of that name, which are back
    afterwards.  An unknown table or column raises AnalysisException right away, and a statement that is not
    a query raises ParseException.
    """
    views = {v.name: spark.table(v.name) for v in spark.catalog.listTables() if v.isTemporary and v.name in {
        name.lower() for name in tables}}
    try:
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
        return spark.sql(f"SELECT * FROM (\n{query}\n)")
    finally:
        for name in tables:
            spark.catalog.dropTempView(name)
        for name, df in views.items():
            df.createOrReplaceTempView(name)


#: Value of the lines handed to the carrier too late, per category.
MISSED_VALUE_QUERY = """
SELECT p.product_category_name, COUNT(*) AS n_missed, SUM(i.price) AS value_missed
FROM items AS i JOIN orders AS o ON i.order_id = o.order_id JOIN products AS p ON i.product_id = p.product_id
WHERE i.shipping_limit_date < o.order_delivered_carrier_date
GROUP BY p.product_category_name
"""

SHORT_NAMES = {"items": "order_items", "orders": "shop_orders", "products": "products"}


def run_statement(spark: SparkSession, data_dir: str, query: str = MISSED_VALUE_QUERY,
                  names: Mapping[str, str] = SHORT_NAMES) -> DataFrame:
    """An analyst's statement over the raw tables, which ``names`` maps from short names."""
    return run_sql(spark, {short: read_table(spark, data_dir, table) for short, table in names.items()}, query)
