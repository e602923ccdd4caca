"""Reading tables and feeds by path."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    """A table's stored columns do not fit the declared schema."""


def _columns(columns: str | Sequence[str] | None) -> list[str] | None:
    # A bare string names one column; "*" (or None) keeps them all.
    if columns is None:
        return None
    if isinstance(columns, str):
        columns = [columns]
    columns = list(columns)
    return None if columns == ["*"] else columns


def read_table(
    spark: SparkSession,
    path: str,
    columns: str | Sequence[str] | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """A table's current contents, optionally projected to ``columns`` in order.

    The read is lazy; a projection reaches the scan as a pruned read schema.
    """
    df = spark.read.format(fmt).load(path)
    cols = _columns(columns)
    return df if cols is None else df.select(*cols)


def nothing_stored(exc: AnalysisException) -> bool:
    """Whether a read failed only because no file is there (yet)."""
    return exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_many(
    spark: SparkSession,
    paths: Iterable[str],
    columns: str | Sequence[str] | None = None,
    fmt: str = "parquet",
) -> list[DataFrame]:
    """One lazy scan per path, each keeping its own stored schema."""
    return [read_table(spark, p, columns, fmt) for p in paths]


def type_name(dt: T.DataType) -> str:
    """The SQL name of a type, such as ``int``, ``bigint`` or ``timestamp_ntz``."""
    return dt.simpleString()


def schema_problems(actual: T.StructType, declared: T.StructType) -> list[str]:
    """Differences between a stored schema and a declared one.

    Columns match by exact name; each declared column must exist with exactly
    the declared type.  Extra stored columns are not a problem.
    """
    stored = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in stored:
            problems.append(f"missing column {f.name}")
        elif stored[f.name] != f.dataType:
            problems.append(
                f"column {f.name} is {type_name(stored[f.name])}, "
                f"declared {type_name(f.dataType)}"
            )
    return problems


def conform(df: DataFrame, declared: T.StructType, keep_extra: bool = True) -> DataFrame:
    """Check ``df`` against ``declared`` and put the declared columns first.

    Raises :class:`SchemaMismatch` before any row is read when a declared
    column is missing or has another type.
    """
    problems = schema_problems(df.schema, declared)
    if problems:
        raise SchemaMismatch("; ".join(problems))
    names = [f.name for f in declared.fields]
    extra = [c for c in df.columns if c not in names] if keep_extra else []
    return df.select(*names, *extra)


def read_feed(
    spark: SparkSession, path: str, declared: T.StructType, keep_extra: bool = True
) -> DataFrame:
    """Read a feed whole under its declared schema.

    Only the footer schema is consulted for the check, so a bad feed fails
    before any data is scanned; rows come back unchanged, repeats included.
    """
    return conform(read_table(spark, path), declared, keep_extra)
