"""Strict reading of delivered files."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from keelson import specs
from keelson.plans.loads import load_table
from keelson.sources.files import read_files
from keelson.sources.store import Layout, read_version
from keelson.sources.tables import SchemaMismatch

PAIR = T.StructType().add("id", "integer").add("name", "string")
SCHEMA = T.StructType([*PAIR.fields]).add("size", "double").add("local", "timestamp_ntz").add("at", "timestamp")
TIME = dt.datetime(2025, 3, 1, 1, 2, 3, 456789)
# Names made up to need care in text files.
NAMES = ["", None, ' a "q", \\ b\\" \r\n x\n\ry\r ', '"', "\\", ",", "é😀\t", "NULL", " "]
_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_TIMES = {"timestampFormat": _MICROS + "XXX", "timestampNTZFormat": _MICROS}
WRITTEN = {
    "csv": {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, **_TIMES},
    "json": {"ignoreNullFields": False, **_TIMES},
    "parquet": {},
    "orc": {},
}


@pytest.fixture()
def far_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("fmt", sorted(WRITTEN))
def test_all_formats_give_the_same_rows(spark, work_dir, far_zone, fmt):
    rows = [(i, name, 1 / (i + 3), TIME, TIME) for i, name in enumerate(NAMES)] + [(None, "x", None, None, None)]
    stored = spark.createDataFrame(rows, SCHEMA)
    # Columns match by name, in whatever order they are delivered.
    stored.select("at", "name", "id", "local", "size").write.options(**WRITTEN[fmt]).format(fmt).save(f"{work_dir}/f")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    got = read_files(spark, f"{work_dir}/f", SCHEMA, fmt)
    assert got.schema == SCHEMA
    assert sorted(got.collect(), key=repr) == sorted(stored.collect(), key=repr)


@pytest.mark.parametrize("fmt, text", [
    ("csv", "id,name\n1,x\nx1,y\n"), ("csv", "id,name\n1.5,x\n"), ("csv", "id,name\n1,x,3\n"), ("csv", "id,name\n1\n"),
    ("csv", "id,name\n3000000000,x\n"), ("json", '{"id":1.5,"name":"x"}'), ("json", '{"id":"1","name":"x"}'),
])
def test_a_value_that_does_not_fit_fails(spark, work_dir, fmt, text):
    with open(f"{work_dir}/f.{fmt}", "w") as out:
        out.write(text)
    rows = read_files(spark, work_dir, PAIR, fmt)
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE|Malformed"):
        rows.select("name").collect()  # also if the query doesn't use the value


@pytest.mark.parametrize("fmt, text", [("csv", "id\n1\n"), ("json", '{"id":1}')])
def test_a_missing_column_fails(spark, work_dir, fmt, text):
    with open(f"{work_dir}/f.{fmt}", "w") as out:
        out.write(text)
    with pytest.raises(SchemaMismatch, match="missing column name"):
        read_files(spark, work_dir, PAIR, fmt)


def test_a_dimension_loads_from_another_format(spark, sf_dir, work_dir):
    lookup = spark.read.parquet(f"{sf_dir}/zone_lookup.parquet")
    lookup.write.options(**WRITTEN["csv"]).csv(f"{work_dir}/in/zone_lookup.csv")
    spark.read.parquet(f"{sf_dir}/zone_dim.parquet").write.parquet(f"{work_dir}/in/zone_dim.parquet")
    plain = load_table(spark, Layout(sf_dir, f"{work_dir}/a"), specs.ZONE_DIM)
    other = load_table(spark, Layout(f"{work_dir}/in", f"{work_dir}/b", formats={"zone_lookup": "csv"}), specs.ZONE_DIM)
    assert (other.status, other.counts) == ("ok", plain.counts)
    assert read_version(spark, other.path).exceptAll(read_version(spark, plain.path)).count() == 0
