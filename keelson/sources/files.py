"""Strict reading of delivered files in a named format.

Text formats carry no types, so each file is read under a declared schema.  A
value that doesn't fit its type, a row with too few or too many values and a
missing column fail the read; nothing silently becomes NULL.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.sources.tables import SchemaMismatch, conform, read_table

# An unquoted empty value of a CSV file is NULL, a quoted one is empty text.
# Spark tells them apart only if NULL has a spelling of its own: this one, a
# private character, stands in no text.
_NULL = "\ue000"
_CSV = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true", "nullValue": _NULL, "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "false",  # compare each file's header with the schema
}
# Times without an offset are UTC, whatever the session's own zone.
_STRICT = {"mode": "FAILFAST", "timeZone": "UTC"}


def _missing(declared: T.StructType, found: list[str]) -> None:
    absent = [f"missing column {name}" for name in declared.names if name not in found]
    if absent:
        raise SchemaMismatch("; ".join(absent))


def _read_csv(spark: SparkSession, path: str, declared: T.StructType, options: Mapping[str, str]) -> DataFrame:
    """Columns match by the names in the header, which all files share."""
    options = {**_CSV, **_STRICT, **options}
    header = spark.read.options(**{**options, "inferSchema": "false"}).csv(path).columns
    _missing(declared, header)
    types = {f.name: f.dataType for f in declared.fields}
    schema = T.StructType([T.StructField(name, types.get(name, T.StringType())) for name in header])
    return spark.read.schema(schema).options(**options).csv(path).select(*declared.names)


def _read_json(spark: SparkSession, path: str, declared: T.StructType, options: Mapping[str, str]) -> DataFrame:
    """One object per line.  A column counts as missing if no line names it."""
    options = {**_STRICT, **options}
    found = spark.read.options(**options, primitivesAsString="true").json(path).columns
    _missing(declared, found)
    return spark.read.schema(declared).options(**options).json(path)


_TEXT = {"csv": _read_csv, "json": _read_json}


def read_files(
    spark: SparkSession, path: str, declared: T.StructType, fmt: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """The declared columns of the files at ``path``, matched by name.

    ``fmt`` is ``csv`` (with a header, quotes doubled inside values), ``json``
    (one object per line), ``parquet``, ``orc`` or another format that Spark
    knows and that stores types.  ``options`` are Spark's own for the text
    formats, such as ``sep``.

    A CSV file may hold line breaks inside values, so that one task reads it
    whole: deliver large feeds in many files, or set ``multiLine`` to ``false``.
    """
    reader = _TEXT.get(fmt.lower())
    if reader is not None:
        rows = reader(spark, path, declared, options or {})
        # Always true, but it needs every column: a value that a query leaves
        # out would otherwise go unread, and unchecked.
        return rows.where(F.hash(*declared.names).bitwiseAND(0) == 0)
    return conform(read_table(spark, path, fmt=fmt), declared, keep_extra=False)
