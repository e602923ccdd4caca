"""Moving a branch's audited tables into production, all of them or none."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from keelson import specs
from keelson.plans.audit import audit
from keelson.plans.loads import run_refresh
from keelson.session import new_work_dir
from keelson.sources.store import Layout, read_manifest, read_version, stage_rows


def promote(spark: SparkSession, branch: Layout, statuses: Mapping[str, str], tables: Sequence[str]) -> bool:
    """Make production hold the branch's rows of ``tables`` if each of them has
    status ``passed``; otherwise change nothing.  Returns whether they moved.

    All rows are in place before the first table is committed, and a commit
    writes two small files, so a failed copy leaves production as it was.  A
    stop between two commits is mended by promoting again.  Month folders of the
    trip fact are shared with the branch, not copied: keep them when the branch
    is no longer needed.
    """
    if any(statuses.get(t) != "passed" for t in tables):
        return False
    production = branch.production()
    ready = {t: _shared(spark, branch.resolve(spark, t), production.production_location(t)) for t in tables}
    for table, manifest in ready.items():
        production.write_manifest(spark, table, manifest)
    return True


def _shared(spark: SparkSession, path: str, location: str) -> dict:
    """A manifest of the rows at ``path``; those of a plain folder are copied."""
    manifest = read_manifest(spark, path)
    if manifest is not None:
        return manifest
    return stage_rows(read_version(spark, path), location)


def promote_branch(
    spark: SparkSession, tables_dir: str, repo: str = "r", branch: str = "b1", root: str | None = None
) -> DataFrame:
    """Refresh and audit the star on a branch, then promote it: first all audited
    tables, then all but the zone dimension.  One row per promotion and table."""
    layout = Layout(tables_dir, root or new_work_dir(spark, "promotion"), repo, branch)
    run_refresh(spark, layout)
    statuses = {r.table_name: r.status for r in audit(spark, layout).select("table_name", "status").collect()}
    rows = []
    for number, left_out in enumerate([(), ("zone_dim",)], start=1):
        tables = [t for t in specs.AUDIT_ORDER if t not in left_out]
        moved = promote(spark, layout, statuses, tables)
        for table in tables:
            path = layout.production().resolve(spark, table)
            stored = 0 if path is None else read_version(spark, path).count()
            rows.append((number, table, statuses[table], moved, stored))
    return spark.createDataFrame(
        rows, "promotion int, table_name string, status string, promoted boolean, production_rows bigint"
    )
