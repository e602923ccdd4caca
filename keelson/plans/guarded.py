"""Loads whose results are checked before any reader can see them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelson import specs
from keelson.plans.audit import SUITES_DIR, Verdict, parse_suite, read_suite, validate_frame
from keelson.plans.loads import current_target, load_table
from keelson.session import new_work_dir
from keelson.sources.store import Layout


def guarded_load(spark: SparkSession, tables_dir: str, root: str | None = None, suite_dir: str = SUITES_DIR) -> DataFrame:
    """Load every star table into production, each only if its result passes the
    table's check suite.  One row per table with the checks that failed.

    A result is written first, then judged, then committed by one small file, so
    a rejected or failed load leaves the stored table as it was.
    """
    layout = Layout(tables_dir, root or new_work_dir(spark, "guarded"))
    rows = []
    for spec in specs.STAR:
        before = current_target(spark, layout, spec.name)
        stored = 0 if before is None else before.count()
        checks = parse_suite(read_suite(spark, spec.name, suite_dir) or '{"expectations": []}')
        found: list[tuple[Verdict, int]] = []

        def accept(result: DataFrame) -> bool:
            found.append((validate_frame(result, checks, spec.name), result.count()))
            return found[0][0].status == "passed"

        load_table(spark, layout, spec, accept=accept)
        if found:
            verdict, loaded = found[0]
            failing = [r[1] for r in verdict.results if not r[4]]
            rows.append((spec.name, verdict.status, failing, stored, loaded, stored if failing else loaded))
        else:
            rows.append((spec.name, "error", [], stored, None, stored))
    return spark.createDataFrame(
        rows,
        "table_name string, status string, failed_checks array<int>, rows_before bigint, rows_loaded bigint, rows_after bigint",
    )
