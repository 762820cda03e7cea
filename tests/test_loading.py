"""Loading CSV exports: broken records as received, exact counts, reruns, and values at the edge of their types."""

import pytest
from pyspark.sql import types as T

from orderlens.sources import loading

SCHEMA = T.StructType([T.StructField(name, kind) for name, kind in (
    ("id", T.IntegerType()), ("name", T.StringType()), ("price", T.DecimalType(10, 2)), ("at", T.TimestampNTZType()),
    ("size", T.DoubleType()), ("missing", T.LongType()))])

#: A made-up file: reordered columns, an unknown one, line breaks and quotes in a field, and seven broken records.
FILE = (
    'name,id,extra,price,at,size\n'
    '"a ""quoted""\nname, é ",1,x,"12.30",2018-01-02 03:04:05.000001,1.5E-7\n'
    '"",2,,,,\n'
    ',2,,-0.10,"2018-01-02 03:04:05",NaN\n'
    ' spaced ,"3","",99999999.99,,1\n'
    ' spaced ,"3","",99999999.99,,1\n'
    'broken\n'
    'a,1,x,1.00,,1,more\n'
    '"two\nlines",many,x,1.00,,1\n'
    'a,2147483648,x,1.00,,1\n'
    'a,1,x,100000000.00,,1\n'
    'a,1,x,1.00,2018-02-30 00:00:00,1\n'
    'a,"",x,1.00,,1\n'
)
BROKEN = ["broken", "a,1,x,1.00,,1,more", '"two\nlines",many,x,1.00,,1', "a,2147483648,x,1.00,,1", "a,1,x,100000000.00,,1",
          "a,1,x,1.00,2018-02-30 00:00:00,1", 'a,"",x,1.00,,1']


def test_broken_records_are_set_aside_as_received(spark, tmp_path):
    (tmp_path / "things.csv").write_bytes(FILE.encode())
    for _ in range(2):  # a rerun stores the same
        counts = loading.load_tables(spark, str(tmp_path), str(tmp_path / "store"), {"things": SCHEMA})
        assert [tuple(r) for r in counts.collect()] == [("things", 12, 5, 7)]
        rejected = spark.read.parquet(str(tmp_path / "store/rejected_records")).collect()
        assert sorted(r["record"] for r in rejected) == sorted(BROKEN) and {r["table_name"] for r in rejected} == {"things"}
        stored = spark.read.parquet(str(tmp_path / "store/things"))
        assert [f.dataType for f in stored.schema] == [f.dataType for f in SCHEMA]
        got = sorted(([str(v) for v in r] for r in stored.collect()))
        assert got == sorted([
            ["1", 'a "quoted"\nname, é ', "12.30", "2018-01-02 03:04:05.000001", "1.5e-07", "None"],
            ["2", "", "None", "None", "None", "None"],
            ["2", "None", "-0.10", "2018-01-02 03:04:05", "nan", "None"],
            ["3", " spaced ", "99999999.99", "None", "1.0", "None"],
            ["3", " spaced ", "99999999.99", "None", "1.0", "None"],
        ])


@pytest.fixture()
def small_stretches(spark):
    """Reads files in stretches of 300 bytes, which start anywhere in a record."""
    settings = {"spark.sql.files.maxPartitionBytes": "300", "spark.sql.files.openCostInBytes": "1",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)
