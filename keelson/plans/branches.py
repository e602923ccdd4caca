"""Reading and loading star tables per data branch, and exposing them by name.

These jobs show the isolation guarantees of :class:`keelson.sources.store.Layout`
on real loads: a branch sees production until its first write, a branch load
never touches production or other branches, live names follow new commits
and snapshots do not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson import specs
from keelson.operators.union import union_by_name
from keelson.plans.loads import load_table
from keelson.session import new_work_dir
from keelson.sources.catalog import branch_schema, publish_branch_table, quote, register_table, snapshot_table
from keelson.sources.store import Layout


def _labelled(df: DataFrame, label: str, value: str) -> DataFrame:
    return df.select(F.lit(value).alias(label), *df.columns)


def _load_or_raise(spark: SparkSession, layout: Layout, spec: specs.TableSpec) -> str:
    result = load_table(spark, layout, spec)
    if result.status != "ok":
        raise RuntimeError(f"load of {spec.name} failed: {result.error}")
    return result.path


def read_branch_table(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """zone_dim as branch b1 sees it after a zone load into b1, as the
    unwritten branch b2 sees it, and as production sees it."""
    base = Layout(tables_dir, root or new_work_dir(spark, "branches"))
    b1, b2 = base.on_branch("r", "b1"), base.on_branch("r", "b2")
    _load_or_raise(spark, b1, specs.ZONE_DIM)
    views = [("b1", b1), ("b2", b2), ("production", base)]
    return union_by_name([_labelled(layout.read(spark, "zone_dim"), "view", name) for name, layout in views])


def branch_isolated_load(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The trip fact as production and as branch b1 hold it after a fact load
    into b1 only."""
    base = Layout(tables_dir, root or new_work_dir(spark, "branches"))
    b1 = base.on_branch("r", "b1")
    _load_or_raise(spark, b1, specs.TRIP_FACT)
    return union_by_name(
        [
            _labelled(base.read(spark, "trip_fact"), "view", "production"),
            _labelled(b1.read(spark, "trip_fact"), "view", "b1"),
        ]
    )


def register_zone_table(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Register b1's live zone dimension by name, load into b1, read the name."""
    root = root or new_work_dir(spark, "branches")
    b1 = Layout(tables_dir, root, "r", "b1")
    schema = branch_schema("r", "b1", namespace=root) + "_live"
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quote(schema)}")
    name = register_table(spark, b1, "zone_dim", f"{schema}.zone_dim")
    register_table(spark, b1, "zone_dim", name)  # registering again is a no-op
    _load_or_raise(spark, b1, specs.ZONE_DIM)
    return spark.table(quote(name))


def snapshot_zone_table(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Snapshot b1's zone dimension, load into b1, read snapshot and live."""
    root = root or new_work_dir(spark, "branches")
    b1 = Layout(tables_dir, root, "r", "b1")
    schema = branch_schema("r", "b1", namespace=root)
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quote(schema)}")
    name = snapshot_table(spark, b1, "zone_dim", f"{schema}.zone_dim_snapshot")
    _load_or_raise(spark, b1, specs.ZONE_DIM)
    return union_by_name(
        [
            _labelled(spark.table(quote(name)), "view", "snapshot"),
            _labelled(b1.read(spark, "zone_dim"), "view", "live"),
        ]
    )


def publish_zone_table(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load zones into branch a-b of repo r, publish zone_dim for branches
    a-b and a0b, and read both published names."""
    base = Layout(tables_dir, root or new_work_dir(spark, "branches"))
    ab, a0b = base.on_branch("r", "a-b"), base.on_branch("r", "a0b")
    _load_or_raise(spark, ab, specs.ZONE_DIM)
    names = {b: publish_branch_table(spark, layout, "zone_dim") for b, layout in (("a-b", ab), ("a0b", a0b))}
    return union_by_name([_labelled(spark.table(quote(n)), "branch", b) for b, n in names.items()])


def _branch_sqls():
    from keelson.plans.loads import LOAD_DIM_ZONE_SQL, LOAD_FACT_TRIPS_SQL

    return {
        "read": f"SELECT 'b1' AS view, * FROM ({LOAD_DIM_ZONE_SQL}) UNION ALL "
        "SELECT 'b2', * FROM zone_dim UNION ALL SELECT 'production', * FROM zone_dim",
        "isolated": "SELECT 'production' AS view, * FROM trip_fact UNION ALL "
        f"SELECT 'b1', * FROM ({LOAD_FACT_TRIPS_SQL})",
        "register": LOAD_DIM_ZONE_SQL,
        "snapshot": "SELECT 'snapshot' AS view, * FROM zone_dim UNION ALL "
        f"SELECT 'live', * FROM ({LOAD_DIM_ZONE_SQL})",
        "publish": f"SELECT 'a-b' AS branch, * FROM ({LOAD_DIM_ZONE_SQL}) UNION ALL "
        "SELECT 'a0b', * FROM zone_dim",
    }


_SQLS = _branch_sqls()
READ_BRANCH_TABLE_SQL = _SQLS["read"]
BRANCH_ISOLATED_LOAD_SQL = _SQLS["isolated"]
REGISTER_TABLE_SQL = _SQLS["register"]
SNAPSHOT_TABLE_SQL = _SQLS["snapshot"]
PUBLISH_BRANCH_TABLE_SQL = _SQLS["publish"]
