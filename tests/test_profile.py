"""Profiles of columns, against one SQL query per column."""

import pytest

from orderlens import schemas
from orderlens.plans import profile
from tests.conftest import sf_dir
from tests.oracle import duck

COLUMN_SQL = """
SELECT '{table}' AS t, '{column}' AS c, (SELECT count(*) FROM {table}) AS n_rows,
  (SELECT count(*) FROM {table} WHERE {column} IS NULL) AS n_nulls, count(*) AS n_distinct, coalesce(max(n), 0) AS top,
  min(v)::VARCHAR AS least, max(v)::VARCHAR AS most, list(v::VARCHAR ORDER BY v) FILTER (n = (
    SELECT max(n) FROM (SELECT count(*) AS n FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}))) AS tops
FROM (SELECT {column} AS v, count(*) AS n FROM {table} WHERE {column} IS NOT NULL GROUP BY 1)
"""


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_profile_of_all_raw_tables(spark, sf):
    found = {(r["table_name"], r["column_name"]): r for r in profile.run_profile_raw_tables(spark, sf_dir(sf)).collect()}
    sql = " UNION ALL ".join(COLUMN_SQL.format(table=t, column=f.name) for t, s in schemas.RAW_TABLES.items() for f in s)
    expected = duck(sf_dir(sf), sql)
    assert len(found) == len(expected) == sum(len(s) for s in schemas.RAW_TABLES.values())
    for row in expected.itertuples():
        got = found[row.t, row.c]
        assert (got["n_rows"], got["n_nulls"], got["n_distinct"], got["top_count"]) == (row.n_rows, row.n_nulls, row.n_distinct, row.top)
        if schemas.RAW_TABLES[row.t][row.c].dataType == schemas.STRING:
            assert (got["min_value"], got["max_value"]) == (row.least, row.most) and got["top_value"] in row.tops


def test_profile_compares_values_not_texts(spark):
    rows = spark.createDataFrame([(10, -0.0, None), (9, 0.0, None), (9, 1.0, None)], "n int, size double, gone string")  # made up
    got = {r["column_name"]: tuple(r)[1:] for r in profile.profile_table(rows).collect()}
    assert got["n"] == (3, 0, 2, 2, "9", "10", "9")
    assert got["size"][:4] == (3, 0, 2, 2) and got["gone"] == (3, 3, 0, 0, None, None, None)
    assert profile.profile_table(rows.limit(0)).where("n_rows = 0 AND n_distinct = 0").count() == 3
