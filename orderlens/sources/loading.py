"""Loading landed CSV exports into typed tables, with the records that don't parse set aside."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens import schemas
from orderlens.sources.csv import TIMESTAMP_FORMAT, csv_reader, csv_records, parse_records, typed_column

#: Holds a record as received if it does not parse, else NULL.
RECEIVED = "_received_record"
REJECTED_TABLE = "rejected_records"


def read_checked_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The records of headered CSV files with the columns of ``schema``, bound by header name, and ``_received_record``.

    That column holds the whole record, as received, where its number of fields differs from the header's or a
    value does not fit its column's type.  Of decimals, digits beyond the column's scale are rounded.
    Columns missing from the header are NULL, unknown ones are ignored, and quoted fields may hold line breaks.
    Large files are split among tasks.
    """
    header = csv_reader(spark).option("multiLine", False).load(path).columns
    types = {f.name: f.dataType for f in schema.fields}
    declared = T.StructType([T.StructField(h, types.get(h.strip(), T.StringType())) for h in header])
    parsed = parse_records(csv_records(spark, path), declared.add(RECEIVED, T.StringType()),
                           columnNameOfCorruptRecord=RECEIVED, timestampNTZFormat=TIMESTAMP_FORMAT)
    found = {h.strip(): F.col(f"`{h}`") for h in header}
    return parsed.select(*[
        typed_column(found.get(f.name, F.lit(None)).cast(f.dataType), f.dataType).alias(f.name) for f in schema.fields], RECEIVED)


def load_tables(spark: SparkSession, landing: str, store: str,
                tables: Mapping[str, T.StructType] = schemas.RAW_TABLES) -> DataFrame:
    """Loads ``<landing>/<table>.csv`` into ``<store>/<table>``, and counts records, loaded and rejected ones per table.

    Each table replaces its earlier version.  Rejected records go, as received, to ``<store>/rejected_records`` with
    their ``table_name``; those of a table replace its earlier ones.  Each file is parsed once.
    """
    counts = []
    for name, schema in tables.items():
        parsed = read_checked_csv(spark, f"{landing.rstrip('/')}/{name}.csv", schema).persist(StorageLevel.DISK_ONLY)
        table, rejects = f"{store}/{name}", f"{store}/{REJECTED_TABLE}/table_name={name}"
        fits = F.col(RECEIVED).isNull()
        parsed.where(fits).drop(RECEIVED).write.mode("overwrite").parquet(table)
        parsed.where(~fits).select(F.col(RECEIVED).alias("record")).write.mode("overwrite").parquet(rejects)
        counts.append((name, parsed.count(), *(spark.read.parquet(p).count() for p in (table, rejects))))
        parsed.unpersist()
    return spark.createDataFrame(counts, "table_name string, n_records bigint, n_loaded bigint, n_rejected bigint")
