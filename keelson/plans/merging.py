"""Merging a branch's table into production after production has moved on.

Both sides are compared with the version from which the branch started.  Per
key, rows that only one side changed are taken from that side; a key that both
changed in different ways is a conflict.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson import specs
from keelson.functions.predicates import keys_equal
from keelson.operators.dedup import repeat_rows
from keelson.operators.union import union_by_name
from keelson.plans.loads import month_key
from keelson.session import new_work_dir
from keelson.sources.store import Layout, read_manifest, read_parts, read_version, write_partitions
from keelson.sources.tables import read_table

_SIDES = ("base", "branch", "production")


@dataclass(frozen=True)
class Merge:
    merged: bool
    conflicts: str  # folder with the keys in conflict, a row each
    path: str  # production's contents afterwards


def count_sides(base: DataFrame, branch: DataFrame, production: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every distinct row, NULLs equal, with its copies on each side."""
    sides = [
        df.select(*columns, *[F.lit(int(side == own)).cast("long").alias(f"__{side}") for side in _SIDES])
        for own, df in zip(_SIDES, (base, branch, production))
    ]
    return union_by_name(sides).groupBy(*columns).agg(*[F.sum(f"__{side}").alias(f"__{side}") for side in _SIDES])


def branch_changes(counted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keys that the branch changed, and whether they are a ``conflict``.
    Rows that all sides hold alike tell neither and are left out first."""
    differ = lambda a, b: F.bool_or(F.col(f"__{a}") != F.col(f"__{b}"))
    return (
        counted.where("__branch <> __base or __production <> __base").groupBy(*keys)
        .agg(differ("branch", "base").alias("changed"), (differ("production", "base") & differ("branch", "production")).alias("conflict"))
        .where("changed").drop("changed")
    )


def merge_rows(counted: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Production's rows, but the branch's for the keys it changed.

    Only rows that the two hold in different numbers need to meet the changes.
    """
    apart = counted.where("__branch <> __production")
    renamed = changes.select(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)], F.lit(True).alias("__take"))
    same = keys_equal([apart[k] for k in keys], [renamed[f"__k{i}"] for i in range(len(keys))], null_safe=True)
    copies = F.when(F.col("__take"), F.col("__branch")).otherwise(F.col("__production"))
    columns = [c for c in counted.columns if c not in [f"__{side}" for side in _SIDES]]
    chosen = apart.join(renamed, same, "left").select(*columns, copies.alias("__n"))
    alike = counted.where("__branch = __production").select(*columns, F.col("__production").alias("__n"))
    return repeat_rows(union_by_name([alike, chosen]), "__n", "__copy").select(*columns)


def merge_branch(
    spark: SparkSession, branch: Layout, base: str, spec: specs.TableSpec = specs.TRIP_FACT, branch_wins: bool = False
) -> Merge:
    """Merge the branch's ``spec`` table into production.

    ``base`` is the production version that the branch started from.  With any
    conflict production stays as it is, unless ``branch_wins``.  Otherwise its
    new contents are committed in one step.

    All three versions are stored by month.  A month whose folders the branch
    left as they were is neither read nor written.
    """
    production = branch.production()
    paths = [base, branch.resolve(spark, spec.name), production.resolve(spark, spec.name)]
    manifests = [read_manifest(spark, path) for path in paths]
    if any(m is None or "partition_column" not in m for m in manifests):
        raise ValueError(f"{spec.name} must be stored by month on both sides before a merge")

    def folders(manifest: dict) -> dict:
        months: dict = {}
        for part in manifest["parts"]:
            months.setdefault(part["key"], set()).add(part["path"])
        return months

    before, after = folders(manifests[0]), folders(manifests[1])
    months = {m for m in before.keys() | after.keys() if before.get(m) != after.get(m)}
    columns = read_version(spark, paths[2]).columns
    work = new_work_dir(spark, "merge")
    sides = [read_parts(spark, m, months) for m in manifests]
    count_sides(*sides, columns).write.parquet(f"{work}/counted")
    counted = read_table(spark, f"{work}/counted")
    branch_changes(counted, spec.keys).write.parquet(f"{work}/changes")
    changes = read_table(spark, f"{work}/changes")
    changes.where("conflict").drop("conflict").write.parquet(f"{work}/conflicts")
    conflicts = f"{work}/conflicts"
    if not branch_wins and not read_table(spark, conflicts).isEmpty():
        return Merge(False, conflicts, paths[2])
    if not months:
        return Merge(True, conflicts, paths[2])
    carried = [p for p in manifests[2]["parts"] if p["key"] not in months]
    manifest, _ = write_partitions(
        merge_rows(counted, changes, spec.keys), production.location(spec.name), month_key(spec.partition_column),
        sorted(months, key=lambda k: (k is None, k or "")), carried,
    )
    manifest["partition_column"] = spec.partition_column
    return Merge(True, conflicts, production.write_manifest(spark, spec.name, manifest))
