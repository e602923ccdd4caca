"""Validating star tables against their suites, logging verdicts, publishing.

A suite is a JSON file ``<table>.json`` in a suite folder (the package ships
one per star table in ``keelson/suites``): ``{"expectations": [{
"expectation_type": ..., "kwargs": {...}}, ...]}``.  Validating a table
gives one result row per check and a verdict:

* ``passed``         every check passed
* ``failed``         some check failed or raised (a raising check fails alone)
* ``missing_suite``  the table has no suite
* ``error``          the table cannot be read or the suite cannot be parsed

An audit validates the chosen tables as one branch holds them, appends one
typed row per table to the shared audit log (creating it when absent; text
is stored as it is, never spliced into SQL) and publishes each readable
table's snapshot in the branch's schema, even when its checks failed.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from keelson import specs
from keelson.operators.checks import RESULT_SCHEMA, Check, column_exists, column_type, evaluate, uniqueness_counts
from keelson.plans.loads import run_refresh
from keelson.session import new_work_dir
from keelson.sources.catalog import publish_branch_table
from keelson.sources.store import Layout, path_exists, read_text, read_version

SUITES_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "suites")

LOG_SCHEMA = T.StructType(
    [
        T.StructField("job_id", T.StringType()),
        T.StructField("run_ts", T.TimestampType()),
        T.StructField("repo", T.StringType()),
        T.StructField("branch", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("result", T.StringType()),
    ]
)

_RESULT_FIELDS = [part.strip().split(" ")[0] for part in RESULT_SCHEMA.split(",")]


@dataclass
class Verdict:
    table_name: str
    status: str
    results: list[tuple] = field(default_factory=list)
    message: str | None = None
    publish_error: str | None = None

    def result_text(self) -> str:
        if self.status in ("passed", "failed"):
            found = [dict(zip(_RESULT_FIELDS, r, strict=True)) for r in self.results]
            return json.dumps(found + ([{"publish_error": self.publish_error}] if self.publish_error else []))
        parts = [self.message, self.publish_error and f"publish failed: {self.publish_error}"]
        return "; ".join(p for p in parts if p)


def read_suite(spark: SparkSession | None, table: str, suite_dir: str) -> str | None:
    """The text of ``table``'s suite, or None.  The suites of this package lie
    beside its code and need no session; any other folder is read through Spark."""
    path = suite_path(table, suite_dir)
    if suite_dir != SUITES_DIR:
        return read_text(spark, path)
    if not os.path.exists(path):
        return None
    with open(path, encoding="utf-8") as fh:
        return fh.read()


def parse_suite(text: str) -> list[Check]:
    return [Check.from_json(item) for item in json.loads(text)["expectations"]]


def suite_path(table: str, suite_dir: str = SUITES_DIR) -> str:
    return os.path.join(suite_dir, f"{table.lower()}.json")


def validate_frame(df: DataFrame, checks: Sequence[Check], table: str) -> Verdict:
    results = evaluate(df, list(checks), table)
    ok = all(r[4] for r in results)
    return Verdict(table, "passed" if ok else "failed", results)


def validate_table(
    spark: SparkSession,
    table: str,
    path: str | None,
    *,
    suite_dir: str = SUITES_DIR,
    extra_checks: Sequence[Check] = (),
) -> Verdict:
    """Validate the table stored at ``path`` with its suite; never raises."""
    try:
        suite = read_suite(spark, table, suite_dir)
        if suite is None:
            return Verdict(table, "missing_suite", message=f"no check suite for {table}")
        checks = parse_suite(suite) + list(extra_checks)
    except Exception as exc:
        return Verdict(table, "error", message=f"check suite cannot be parsed: {exc}")
    try:
        if path is None or not path_exists(spark, path):
            raise FileNotFoundError(f"table {table} has no stored contents")
        df = read_version(spark, path)
    except Exception as exc:
        return Verdict(table, "error", message=f"table cannot be read: {exc}".splitlines()[0])
    return validate_frame(df, checks, table)


def verdict_rows(verdicts: Sequence[Verdict], job_id: str, run_ts: dt.datetime, repo, branch) -> list[tuple]:
    return [(job_id, run_ts, repo, branch, v.table_name, v.status, v.result_text()) for v in verdicts]


def run_stamp(job_id: str | None, run_ts: dt.datetime | None) -> tuple[str, dt.datetime]:
    """The run's id and time; an empty id becomes the time as
    yyyyMMddHHmmss followed by microseconds."""
    if run_ts is None:
        run_ts = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    if not job_id:
        job_id = run_ts.strftime("%Y%m%d%H%M%S%f")
    return job_id, run_ts


def append_audit_log(spark: SparkSession, rows: list[tuple], log_path: str | None) -> DataFrame:
    """Append typed verdict rows to the log (created when absent).

    Returns the appended rows; with no log location they are returned
    without writing.
    """
    df = spark.createDataFrame(rows, LOG_SCHEMA)
    if log_path is not None:
        df.coalesce(1).write.mode("append").parquet(log_path)
    return df


def read_audit_log(spark: SparkSession, log_path: str) -> DataFrame:
    return spark.read.schema(LOG_SCHEMA).parquet(log_path)


def audit(
    spark: SparkSession,
    layout: Layout,
    tables: Sequence[str] | str = "all",
    *,
    job_id: str | None = None,
    run_ts: dt.datetime | None = None,
    suite_dir: str = SUITES_DIR,
    log: bool = True,
    publish: bool = True,
    catalog: str | None = None,
) -> DataFrame:
    """Validate, log and publish the chosen tables of a branch.

    One table's failure never stops the rest.  Returns this run's rows.
    """
    if layout.is_production:
        raise ValueError("audits run on a branch")
    names = specs.AUDIT_ORDER if tables == "all" else list(tables)
    job_id, run_ts = run_stamp(job_id, run_ts)

    def check(table: str) -> tuple[Verdict, str | None]:
        try:
            path = layout.resolve(spark, table)
        except Exception as exc:
            return Verdict(table, "error", message=str(exc).splitlines()[0]), None
        return validate_table(spark, table, path, suite_dir=suite_dir), path

    # Tables validate concurrently (each is a few small Spark jobs); they are
    # then published and logged in the requested order.
    with ThreadPoolExecutor(max_workers=max(1, len(names))) as pool:
        checked = list(pool.map(check, names))
    verdicts = []
    for verdict, path in checked:
        verdicts.append(verdict)
        # Whatever its verdict, a table that has contents is published.
        if publish and path is not None:
            try:
                publish_branch_table(spark, layout, verdict.table_name, catalog)
            except Exception as exc:
                verdict.publish_error = (str(exc).strip() or type(exc).__name__).splitlines()[0]
    rows = verdict_rows(verdicts, job_id, run_ts, layout.repo, layout.branch)
    return append_audit_log(spark, rows, layout.audit_log_path if log else None)


_LOGGED = "array<struct<check_index: int, expectation_type: string, column_name: string, success: boolean>>"


def check_history(log: DataFrame) -> DataFrame:
    """How every check fared over the runs in an audit log.

    A run counts for the checks it evaluated: one that couldn't read a table, or
    found no suite for it, says nothing about that table's checks.
    """
    from pyspark.sql import functions as F

    checks = log.where(F.col("status").isin("passed", "failed")).select(
        "table_name", "run_ts", F.inline(F.from_json("result", _LOGGED))
    )
    passes = F.count_if("success")
    return (
        checks.where("check_index IS NOT NULL")  # the rest are publishing errors
        .groupBy("table_name", "check_index")
        .agg(
            F.max_by("expectation_type", "run_ts").alias("expectation_type"),
            F.max_by("column_name", "run_ts").alias("column_name"),
            F.count("*").alias("runs"),
            passes.alias("passes"),
            (passes / F.count("*")).alias("pass_rate"),
            F.min(F.when(~F.col("success"), F.col("run_ts"))).alias("first_failure"),
            F.max_by("success", "run_ts").alias("latest_success"),
        )
    )


# ------------------------------------------------------------- queries

_CHECK_TABLES = ["trip_mode_dim", "payment_type_dim", "trip_type_dim", "zone_dim", "trip_fact"]


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def check_column_exists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact-name column checks on star tables, from schemas only."""
    checks = [
        ("trip_mode_dim", "TripModeID"),
        ("payment_type_dim", "PaymentTypeID"),
        ("trip_type_dim", "TripTypeID"),
        ("zone_dim", "LocationID"),
        ("trip_fact", "VendorID"),
        ("zone_dim", "locationid"),
    ]
    rows = [
        (t, i, c, column_exists(_read(spark, tables_dir, t), c))
        for i, (t, c) in enumerate(checks, start=1)
    ]
    return spark.createDataFrame(rows, "table_name string, check_index int, column_name string, success boolean")


def check_column_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared-type checks on key columns, from schemas only."""
    checks = [
        ("trip_mode_dim", "TripModeID", "string"),
        ("payment_type_dim", "PaymentTypeID", "int"),
        ("trip_type_dim", "TripTypeID", "int"),
        ("zone_dim", "LocationID", "int"),
        ("trip_fact", "VendorID", "bigint"),
    ]
    rows = []
    for i, (t, c, expected) in enumerate(checks, start=1):
        actual = column_type(_read(spark, tables_dir, t), c)
        rows.append((t, i, c, expected, actual, actual == expected))
    return spark.createDataFrame(
        rows,
        "table_name string, check_index int, column_name string, expected_type string, "
        "actual_type string, success boolean",
    )


_UNIQUE_CHECKS = [
    ("trip_mode_dim", "TripModeID"),
    ("payment_type_dim", "PaymentTypeID"),
    ("trip_type_dim", "TripTypeID"),
    ("zone_dim", "LocationID"),
    ("zone_lookup", "LocationID"),
    ("rate_code_lookup", "RateCodeID"),
    ("yellow_trips", "PickupDate"),
]


def check_column_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uniqueness checks with element, missing and unexpected counts.

    All checks form one lazy plan: a union of per-column aggregates.
    """
    from pyspark.sql import functions as F

    from keelson.operators.union import union_by_name

    parts = [
        uniqueness_counts(_read(spark, tables_dir, t), c).select(
            F.lit(t).alias("table_name"),
            F.lit(i).alias("check_index"),
            F.lit(c).alias("column_name"),
            "element_count",
            "missing_count",
            "unexpected_count",
            (F.col("unexpected_count") == 0).alias("success"),
        )
        for i, (t, c) in enumerate(_UNIQUE_CHECKS, start=1)
    ]
    return union_by_name(parts)


def _unique_sql() -> str:
    parts = []
    for i, (t, c) in enumerate(_UNIQUE_CHECKS, start=1):
        parts.append(
            f"SELECT '{t}' AS table_name, {i} AS check_index, '{c}' AS column_name, "
            f"sum(n) AS element_count, coalesce(sum(n) FILTER (WHERE v IS NULL), 0) AS missing_count, "
            f"coalesce(sum(n) FILTER (WHERE v IS NOT NULL AND n > 1), 0) AS unexpected_count, "
            f"coalesce(sum(n) FILTER (WHERE v IS NOT NULL AND n > 1), 0) = 0 AS success "
            f"FROM (SELECT {c} AS v, count(*) AS n FROM {t} GROUP BY {c})"
        )
    return "\nUNION ALL ".join(parts)


CHECK_COLUMN_UNIQUE_SQL = _unique_sql()

_ROW_COUNT_CHECKS = [
    ("trip_mode_dim", 1, None),
    ("payment_type_dim", 1, None),
    ("trip_type_dim", 1, None),
    ("trip_fact", 1, None),
    ("zone_dim", 1, 5),
    ("zone_lookup", 1, 5),
]


def check_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-count checks against inclusive bounds (NULL bound = open)."""
    from pyspark.sql import functions as F

    from keelson.operators.union import union_by_name

    parts = []
    for i, (t, lo, hi) in enumerate(_ROW_COUNT_CHECKS, start=1):
        n = F.col("row_count")
        ok = (n >= lo) & (F.lit(True) if hi is None else n <= hi)
        parts.append(
            _read(spark, tables_dir, t)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(
                F.lit(t).alias("table_name"),
                F.lit(i).alias("check_index"),
                F.lit(lo).cast("bigint").alias("min_value"),
                F.lit(hi).cast("bigint").alias("max_value"),
                "row_count",
                ok.alias("success"),
            )
        )
    return union_by_name(parts)


CHECK_ROW_COUNT_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, {i} AS check_index, CAST({lo} AS BIGINT) AS min_value, "
    f"CAST({'NULL' if hi is None else hi} AS BIGINT) AS max_value, count(*) AS row_count, "
    f"count(*) >= {lo}{'' if hi is None else f' AND count(*) <= {hi}'} AS success FROM {t}"
    for i, (t, lo, hi) in enumerate(_ROW_COUNT_CHECKS, start=1)
)


def validate_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every check result of the star tables' suites, with counts."""
    rows = []
    for t in _CHECK_TABLES:
        path = f"{tables_dir.rstrip('/')}/{t}.parquet"
        rows.extend(validate_table(spark, t, path).results)
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def validate_with_error_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts for a failing suite, a table without suite, a suite without
    table and a suite with a check on a missing column; nothing stops the run."""
    base = tables_dir.rstrip("/")
    cases = [
        ("zone_dim", ()),
        ("zone_lookup", ()),
        ("rate_code_dim", ()),
        ("trip_mode_dim", (Check("column_unique", "ModeID"),)),
    ]
    rows = []
    for table, extra in cases:
        v = validate_table(spark, table, f"{base}/{table}.parquet", extra_checks=extra)
        if v.status in ("passed", "failed"):
            failing = [f"check {r[1]} {r[2]}({r[3]}): {r[9] or 'failed'}" for r in v.results if not r[4]]
            message = "; ".join(failing) if failing else "all checks passed"
        else:
            message = v.message
        rows.append((table, v.status, message))
    return spark.createDataFrame(rows, "table_name string, status string, message string")


def audit_tables(
    spark: SparkSession,
    tables_dir: str,
    repo: str = "r",
    branch: str = "b1",
    tables: Sequence[str] | str = "all",
    job_id: str | None = None,
    run_ts: dt.datetime | None = None,
    root: str | None = None,
    suite_dir: str = SUITES_DIR,
    catalog: str | None = None,
) -> DataFrame:
    """Audit the star tables as a branch holds them; one row per table."""
    layout = Layout(tables_dir, root or new_work_dir(spark, "audit"), repo, branch)
    return audit(spark, layout, tables, job_id=job_id, run_ts=run_ts, suite_dir=suite_dir, catalog=catalog)


def audit_log_append(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Two audits (branches b1 and b2) appended to one fresh log, read back."""
    base = Layout(tables_dir, root or new_work_dir(spark, "audit"))
    t1 = dt.datetime(2025, 7, 1, 6, 0, tzinfo=dt.timezone.utc)
    t2 = dt.datetime(2025, 7, 1, 7, 0, tzinfo=dt.timezone.utc)
    audit(spark, base.on_branch("r", "b1"), job_id="j1", run_ts=t1)
    audit(spark, base.on_branch("r", "b2"), job_id="j2", run_ts=t2)
    return read_audit_log(spark, base.audit_log_path)


def refresh_and_audit_branch(
    spark: SparkSession,
    tables_dir: str,
    repo: str | None = "r",
    branch: str | None = "b1",
    job_id: str | None = None,
    run_ts: dt.datetime | None = None,
    root: str | None = None,
    suite_dir: str = SUITES_DIR,
    catalog: str | None = None,
) -> DataFrame:
    """Refresh the star into a branch, then audit its six tables by the suites
    in ``suite_dir`` and publish them in ``catalog``.

    With no repo the refresh writes production and nothing is audited.
    """
    layout = Layout(tables_dir, root or new_work_dir(spark, "star"), repo, branch)
    run_refresh(spark, layout)
    if layout.is_production:
        return spark.createDataFrame([], LOG_SCHEMA)
    return audit(spark, layout, "all", job_id=job_id, run_ts=run_ts, suite_dir=suite_dir, catalog=catalog)


# DuckDB statements of the schema checks and suite results.  DuckDB type
# names are mapped to Spark's.
_TYPE_NAME_SQL = """CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint'
  WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean'
  WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
  WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(data_type) END"""


def _column_type_sql(table: str, column: str) -> str:
    return (
        f"(SELECT {_TYPE_NAME_SQL} FROM information_schema.columns "
        f"WHERE table_name = '{table}' AND column_name = '{column}')"
    )


def _column_exists_sql(table: str, column: str) -> str:
    return (
        f"EXISTS (SELECT 1 FROM information_schema.columns "
        f"WHERE table_name = '{table}' AND column_name = '{column}')"
    )


CHECK_COLUMN_EXISTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, {i} AS check_index, '{c}' AS column_name, "
    f"{_column_exists_sql(t, c)} AS success"
    for i, (t, c) in enumerate(
        [("trip_mode_dim", "TripModeID"), ("payment_type_dim", "PaymentTypeID"), ("trip_type_dim", "TripTypeID"),
         ("zone_dim", "LocationID"), ("trip_fact", "VendorID"), ("zone_dim", "locationid")],
        start=1,
    )
)

CHECK_COLUMN_TYPE_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, {i} AS check_index, '{c}' AS column_name, '{e}' AS expected_type, "
    f"{_column_type_sql(t, c)} AS actual_type, coalesce({_column_type_sql(t, c)} = '{e}', false) AS success"
    for i, (t, c, e) in enumerate(
        [("trip_mode_dim", "TripModeID", "string"), ("payment_type_dim", "PaymentTypeID", "int"),
         ("trip_type_dim", "TripTypeID", "int"), ("zone_dim", "LocationID", "int"), ("trip_fact", "VendorID", "bigint")],
        start=1,
    )
)


def _suite_sql() -> str:
    parts = []
    for table in _CHECK_TABLES:
        for i, check in enumerate(parse_suite(read_suite(None, table, SUITES_DIR)), start=1):
            kind, col = check.expectation_type, check.column
            head = f"SELECT '{table}' AS table_name, {i} AS check_index, '{kind}' AS expectation_type, "
            if kind == "column_exists":
                parts.append(
                    head + f"'{col}' AS column_name, {_column_exists_sql(table, col)} AS success, "
                    "CAST(NULL AS VARCHAR) AS observed_value, CAST(NULL AS BIGINT) AS element_count, "
                    "CAST(NULL AS BIGINT) AS missing_count, CAST(NULL AS BIGINT) AS unexpected_count, "
                    "CAST(NULL AS VARCHAR) AS error"
                )
            elif kind == "column_type":
                parts.append(
                    head + f"'{col}', coalesce({_column_type_sql(table, col)} = '{check.type_}', false), "
                    f"{_column_type_sql(table, col)}, NULL, NULL, NULL, NULL"
                )
            elif kind == "column_unique":
                unexpected = "coalesce(sum(n) FILTER (WHERE v IS NOT NULL AND n > 1), 0)"
                parts.append(
                    head + f"'{col}', {unexpected} = 0, NULL, sum(n), "
                    f"coalesce(sum(n) FILTER (WHERE v IS NULL), 0), {unexpected}, NULL "
                    f"FROM (SELECT {col} AS v, count(*) AS n FROM {table} GROUP BY {col})"
                )
            else:
                lo = "true" if check.min_value is None else f"count(*) >= {check.min_value}"
                hi = "true" if check.max_value is None else f"count(*) <= {check.max_value}"
                parts.append(
                    head + f"NULL, {lo} AND {hi}, CAST(count(*) AS VARCHAR), NULL, NULL, NULL, NULL FROM {table}"
                )
    return "\nUNION ALL ".join(parts)


VALIDATE_SUITE_SQL = _suite_sql()
