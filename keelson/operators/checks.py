"""Data-quality checks as Spark aggregates.

Four check types, each over one table:

* ``column_exists``  the schema has a column of exactly that name (no scan)
* ``column_type``    the column's declared type is exactly the named one
  (no scan; values are not inspected, so ``bigint`` fails an ``int`` check)
* ``column_unique``  no non-null value repeats; counts all rows, NULLs and
  every row of a repeated value (``[1, 1, 2, NULL, NULL]`` gives 5, 2, 2)
* ``row_count``      the row count lies within inclusive bounds, a missing
  bound being open

Uniqueness is a group-by on the column followed by a global aggregate over
the (value, rows) pairs; both aggregate partially on every task, so a value
repeated across a third of the table costs one row per task in the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.sources.tables import type_name

CHECK_TYPES = ("column_exists", "column_type", "column_unique", "row_count")

RESULT_SCHEMA = (
    "table_name string, check_index int, expectation_type string, column_name string, "
    "success boolean, observed_value string, element_count bigint, missing_count bigint, "
    "unexpected_count bigint, error string"
)


@dataclass(frozen=True)
class Check:
    expectation_type: str
    column: str | None = None
    type_: str | None = None
    min_value: int | None = None
    max_value: int | None = None

    @classmethod
    def from_json(cls, item: dict) -> Check:
        kind = item["expectation_type"]
        if kind not in CHECK_TYPES:
            raise ValueError(f"unknown check type {kind}")
        kw = item.get("kwargs", {})
        return cls(kind, kw.get("column"), kw.get("type_"), kw.get("min_value"), kw.get("max_value"))


def column_exists(df: DataFrame, column: str) -> bool:
    """Exact, case-sensitive name lookup in the schema."""
    return column in df.schema.names


def column_type(df: DataFrame, column: str) -> str | None:
    """Declared type name of a column, or None when it is missing."""
    for f in df.schema.fields:
        if f.name == column:
            return type_name(f.dataType)
    return None


def uniqueness_counts(df: DataFrame, column: str) -> DataFrame:
    """One row: element_count, missing_count, unexpected_count for ``column``.

    Raises at analysis when the column is missing.
    """
    per_value = df.select(F.col(f"`{column}`").alias("__v")).groupBy("__v").agg(
        F.count(F.lit(1)).alias("__n")
    )
    zero = F.lit(0).cast("bigint")
    return per_value.agg(
        F.coalesce(F.sum("__n"), zero).cast("bigint").alias("element_count"),
        F.coalesce(F.sum(F.when(F.col("__v").isNull(), F.col("__n"))), zero).cast("bigint").alias("missing_count"),
        F.coalesce(
            F.sum(F.when(F.col("__v").isNotNull() & (F.col("__n") > 1), F.col("__n"))), zero
        ).cast("bigint").alias("unexpected_count"),
    )


def row_count(df: DataFrame) -> DataFrame:
    """One row: row_count (all rows, repeats and NULLs included)."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def within(n: int, lo: int | None, hi: int | None) -> bool:
    return (lo is None or n >= lo) and (hi is None or n <= hi)


def evaluate(df: DataFrame, checks: list[Check], table_name: str) -> list[tuple]:
    """Run ``checks`` in order, one result tuple each (``RESULT_SCHEMA``).

    Each data check runs its own small aggregate inside a guard, so a check
    that raises, at analysis or at run time, fails alone with its error and
    the others still run.  The row count reuses the first uniqueness
    aggregate's element count when there is one, saving a scan.
    """
    results: list[tuple] = []
    known_rows: int | None = None
    for i, check in enumerate(checks, start=1):
        kind, col = check.expectation_type, check.column
        try:
            if kind == "column_exists":
                results.append((table_name, i, kind, col, column_exists(df, col), None, None, None, None, None))
            elif kind == "column_type":
                actual = column_type(df, col)
                results.append((table_name, i, kind, col, actual == check.type_, actual, None, None, None, None))
            elif kind == "column_unique":
                if not column_exists(df, col):
                    raise KeyError(f"column {col} does not exist")
                row = uniqueness_counts(df, col).first()
                if known_rows is None:
                    known_rows = row["element_count"]
                results.append(
                    (table_name, i, kind, col, row["unexpected_count"] == 0, None,
                     row["element_count"], row["missing_count"], row["unexpected_count"], None)
                )
            elif kind == "row_count":
                n = known_rows if known_rows is not None else row_count(df).first()["row_count"]
                known_rows = n
                results.append(
                    (table_name, i, kind, None, within(n, check.min_value, check.max_value), str(n),
                     None, None, None, None)
                )
            else:
                raise ValueError(f"unknown check type {kind}")
        except Exception as exc:  # a raising check fails alone
            text = str(exc).strip().splitlines()
            results.append((table_name, i, kind, col, False, None, None, None, None, text[0] if text else type(exc).__name__))
    return results
