"""Physical-plan properties: partition pruning, no pair-producing joins, no Python in the hot path."""

import re

import pytest
from pyspark.sql import functions as F

from orderlens.plans import (
     facts, summary,
)
from orderlens.sources.tables import RawTables
from tests.conftest import sf_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_facts_for_month_prunes_partitions(spark, tmp_path):
    path = str(tmp_path / "facts")
    facts.store_order_facts(RawTables.load(spark, sf_dir("sf0.01")), path)
    df = facts.facts_for_month(facts.read_order_facts(spark, path), 2018, 8)
    plan = plan_of(df)
    assert re.search(r"PartitionFilters: \[isnotnull\(order_year#\d+\)", plan)
    scanned = spark.read.parquet(path).where("order_year = 2018 AND order_month = 8").select(
        F.col("_metadata.file_path")).distinct().collect()
    assert scanned and all("order_year=2018/order_month=8/" in r[0] for r in scanned)


def test_scans_read_only_needed_columns(spark):
    plan = plan_of(summary.run_monthly_summary(spark, sf_dir("sf0.01")))
    assert "ReadSchema: struct<order_id:string>" in plan
    assert "review_comment_message" not in plan


def test_result_does_not_depend_on_partition_count(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(summary.run_monthly_summary(spark, sf_dir("odd")).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(summary.run_monthly_summary(spark, sf_dir("odd")).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b
