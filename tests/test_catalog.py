"""SQL statements over named tables, and what they leave behind."""

import pytest
from pyspark.errors import AnalysisException, ParseException

from orderlens.sources import catalog
from tests.conftest import sf_dir
from tests.oracle import assert_same_rows, duck

NAMED = """
WITH items AS (FROM order_items), orders AS (FROM shop_orders) """


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_default_statement(spark, sf):
    found = catalog.run_statement(spark, sf_dir(sf))
    assert found.schema.simpleString() == (
        "struct<product_category_name:string,n_missed:bigint,value_missed:decimal(20,2)>")
    assert_same_rows(found, duck(sf_dir(sf), NAMED + catalog.MISSED_VALUE_QUERY))


def test_names_hold_for_one_statement_only(spark):
    one, two = spark.range(3), spark.range(5)
    two.createOrReplaceTempView("kept")
    counted = catalog.run_sql(spark, {"Kept": one, "passing": one}, "SELECT count(*) AS n FROM kept JOIN passing USING (id) -- all")
    assert spark.table("kept").count() == 5
    assert counted.first()["n"] == 3  # also after the names are gone
    for query in ("SELECT * FROM passing", "SELECT other FROM one"):
        with pytest.raises(AnalysisException):
            catalog.run_sql(spark, {"one": one}, query)
    with pytest.raises(AnalysisException):
        spark.table("one")
    spark.catalog.dropTempView("kept")


def test_only_queries_run(spark):
    with pytest.raises(ParseException):
        catalog.run_sql(spark, {"one": spark.range(1)}, "DROP VIEW one")


def test_rows_keep_their_order_and_repeated_column_names(spark):
    found = catalog.run_sql(spark, {"one": spark.range(9)}, "SELECT a.id, b.id FROM one a JOIN one b USING (id) ORDER BY a.id DESC")
    assert found.columns == ["id", "id"] and [r[0] for r in found.collect()] == list(range(8, -1, -1))
