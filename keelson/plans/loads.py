"""Table loads: dimension and fact upserts into production or a branch.

Each load reads its source from the shared input zone and the current target
as the layout sees it, upserts, and commits the whole result as a new version
of the target (see :mod:`keelson.sources.store`).  Action counts are gathered
with an observation on the write itself, so they cost no extra pass.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from keelson import specs
from keelson.functions.joins import broadcast_bounded
from keelson.functions.predicates import any_differs, any_null, keys_equal
from keelson.functions.timefns import month_label
from keelson.operators.dedup import dedup_by_key
from keelson.operators.merge import ACTIONS, update_only, upsert
from keelson.operators.union import union_by_name
from keelson.session import new_work_dir
from keelson.sources.store import (
    Layout, read_manifest, read_parts, read_text, read_version, stage_rows, write_partitions, write_text,
)
from keelson.sources.tables import read_table

_COUNTS = "_actions.json"  # rows per action, beside a version's data
CHANGES_BYTES = 32 << 20  # changed rows, as stored, that every executor may get whole
MONTH_FOLDERS = 8  # a month with that many folders is written anew by its next load


@dataclass
class LoadResult:
    table: str
    status: str  # ok, failed, rejected or skipped
    path: str | None = None
    counts: dict[str, int] = field(default_factory=dict)
    error: str | None = None


def trip_survivors(spark: SparkSession, layout: Layout, feeds: Sequence[str] = specs.FEEDS) -> DataFrame:
    """Both trip feeds unioned by name and deduplicated on the trip key."""
    unioned = union_by_name([layout.read_input(spark, f) for f in feeds])
    return dedup_by_key(unioned, specs.TRIP_KEY)


def source_rows(spark: SparkSession, layout: Layout, spec: specs.TableSpec) -> DataFrame:
    if spec.dedup:
        unioned = union_by_name([layout.read_input(spark, s) for s in spec.sources])
        return dedup_by_key(unioned, spec.keys)
    return layout.read_input(spark, spec.sources[0])


def current_target(spark: SparkSession, layout: Layout, table: str) -> DataFrame | None:
    path = layout.resolve(spark, table)
    return None if path is None else read_version(spark, path)


def merge_preview(
    spark: SparkSession,
    layout: Layout,
    spec: specs.TableSpec,
    *,
    source: DataFrame | None = None,
    target: DataFrame | None = None,
    null_safe: bool = False,
    check_ambiguous: bool | None = None,
) -> DataFrame:
    """The table a load would store, each row with its ``action``; no write."""
    if source is None:
        source = source_rows(spark, layout, spec)
    if target is None:
        target = current_target(spark, layout, spec.name)
    if check_ambiguous is None:
        check_ambiguous = not spec.dedup
    return upsert(
        target,
        source,
        spec.keys,
        spec.tracked,
        null_safe_keys=null_safe,
        null_safe_changes=null_safe,
        check_ambiguous=check_ambiguous,
        columns=list(spec.columns) or None,
    )


def _count_actions(df: DataFrame) -> tuple[DataFrame, Observation]:
    obs = Observation(f"actions_{uuid.uuid4().hex[:8]}")
    counted = df.observe(
        obs, *[F.count_if(F.col("action") == a).alias(a) for a in ACTIONS]
    )
    return counted.drop("action"), obs


def load_table(
    spark: SparkSession,
    layout: Layout,
    spec: specs.TableSpec,
    *,
    run_id: str | None = None,
    null_safe: bool = False,
    source: DataFrame | None = None,
    key_rows: DataFrame | None = None,
    accept: Callable[[DataFrame], bool] | None = None,
) -> LoadResult:
    """Upsert ``spec``'s source into its table and commit the result.

    A failure (for example an ambiguous match) leaves the stored table as it
    was and is reported in the result instead of raised.  For a table with a
    ``partition_column``, ``key_rows`` may give rows (before any dedup) whose
    months cover the source, which is cheaper to scan than the source.

    ``accept`` sees the table's new contents before any reader does, and decides
    whether they are committed.
    """
    if spec.partition_column:
        return _load_by_month(spark, layout, spec, run_id, null_safe, source, key_rows, accept)
    preview = merge_preview(spark, layout, spec, source=source, null_safe=null_safe)
    rows, obs = _count_actions(preview)
    try:
        if accept is None:
            path = layout.write(rows, spec.name, run_id)
        else:
            manifest = stage_rows(rows, layout.location(spec.name))
            if not accept(read_parts(spark, manifest)):
                return LoadResult(spec.name, "rejected")
            path = layout.write_manifest(spark, spec.name, manifest, run_id)
    except Exception as exc:  # the load fails as a unit; the caller decides
        return LoadResult(spec.name, "failed", error=_first_line(exc))
    return _loaded(spark, spec.name, path, {k: int(v) for k, v in obs.get.items()})


def _loaded(spark: SparkSession, table: str, path: str, counts: dict[str, int]) -> LoadResult:
    """The result of a committed load; its counts stay with the version, for
    the report of a resumed run."""
    write_text(spark, f"{path}/{_COUNTS}", json.dumps(counts))
    return LoadResult(table, "ok", path, counts)


def month_key(column: str):
    """The partition key of a row: the wall-clock ``yyyy-MM`` month of a
    ``timestamp_ntz`` key column (NULL stays NULL)."""
    return month_label(F.col(column), instant=False)


def _distinct_keys(df: DataFrame, column: str) -> set:
    # One row per month comes back to the driver; the scan reads one column.
    return {r[0] for r in df.select(month_key(column).alias("k")).distinct().collect()}


def _with_matches(target: DataFrame, source: DataFrame, spec: specs.TableSpec, null_safe: bool) -> DataFrame:
    """The source, whose keys are unique, with the number of stored rows that each
    row matches (``__matched``) and of those that it changes (``__changed``).

    Only key and tracked columns of the stored rows are read.  A source fresh from
    its dedup lies by key already, so that only the stored rows move.
    """
    cols = [*spec.keys, *spec.tracked]
    stored = target.select(*[F.col(c).alias(f"__t_{c}") for c in cols], F.lit(True).alias("__stored"))
    own = [f"__t_{k}" for k in spec.keys]
    if not null_safe:
        stored = stored.where(~any_null(own))  # they match nothing
    joined = source.join(stored, keys_equal([F.col(k) for k in spec.keys], [F.col(k) for k in own], null_safe), "left")
    changed = any_differs([F.col(c) for c in spec.tracked], [F.col(f"__t_{c}") for c in spec.tracked], null_safe)
    rest = [c for c in source.columns if c not in spec.keys]
    found = joined.groupBy(*spec.keys).agg(
        F.first(F.struct(*rest)).alias("__row"),
        F.count("__stored").alias("__matched"),
        F.count_if(F.col("__stored") & changed).alias("__changed"),
    )
    return found.select(*spec.keys, *[F.col("__row")[c].alias(c) for c in rest], "__matched", "__changed")


def _load_by_month(
    spark: SparkSession,
    layout: Layout,
    spec: specs.TableSpec,
    run_id: str | None,
    null_safe: bool,
    source: DataFrame | None,
    key_rows: DataFrame | None,
    accept: Callable[[DataFrame], bool] | None,
) -> LoadResult:
    """Upsert by month, writing only what the load changes.

    Every key contains the partition column, so a source row can only match
    target rows of its own month.  A month with a changed row is written anew.
    A month that only gains rows keeps its folders and gets one more, holding
    the new rows, until it has ``MONTH_FOLDERS`` of them and is put together
    again.  All other months are carried over by reference.  A first load from
    an unpartitioned table rewrites it once.
    """
    col = spec.partition_column
    current = layout.resolve(spark, spec.name)
    if source is None:
        if spec.dedup:
            key_rows = union_by_name([layout.read_input(spark, s) for s in spec.sources])
            needed = spec.columns if current is None else read_version(spark, current).columns
            source = dedup_by_key(key_rows, spec.keys, columns=needed or None)
        else:
            source = layout.read_input(spark, spec.sources[0])
    touched = _distinct_keys(key_rows if key_rows is not None else source, col)
    manifest = read_manifest(spark, current) if current is not None else None
    if manifest is not None and "partition_column" not in manifest:
        manifest = None  # its rows aren't split by month yet

    def merge(target: DataFrame | None, rows: DataFrame) -> DataFrame:
        return upsert(
            target, rows, spec.keys, spec.tracked,
            null_safe_keys=null_safe, null_safe_changes=null_safe,
            check_ambiguous=not spec.dedup, columns=list(spec.columns) or None,
        )

    try:
        carried: list[dict] = []
        matched = changed = 0  # stored rows that the source meets, known before the write
        if manifest is None:
            target = None if current is None else read_version(spark, current)
            if target is not None:
                touched |= _distinct_keys(target, col)
            merged = merge(target, source)
        elif not spec.dedup:  # a repeated source key must reach the upsert, which refuses it
            carried = [p for p in manifest["parts"] if p["key"] not in touched]
            merged = merge(read_parts(spark, manifest, touched), source)
        else:
            staged, target = new_work_dir(spark, "source"), read_parts(spark, manifest, touched)
            source = source.select(*[F.col(f"`{c}`") for c in target.columns])
            _with_matches(target, source, spec, null_safe).write.parquet(f"{staged}/rows")
            source = read_table(spark, f"{staged}/rows")
            per_month = source.where("__matched > 0").groupBy(month_key(col).alias("month"))
            matches = per_month.agg(F.sum("__matched").alias("matched"), F.sum("__changed").alias("changed")).collect()
            matched, changed = (sum(r[name] for r in matches) for name in ("matched", "changed"))
            folders = Counter(p["key"] for p in manifest["parts"])
            rewritten = {r.month for r in matches if r.changed}
            rewritten |= {month for month in touched if folders[month] >= MONTH_FOLDERS}
            carried = [p for p in manifest["parts"] if p["key"] not in rewritten]
            merged = source.where("__matched = 0").select(
                *[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in target.schema.fields], F.lit("insert").alias("action")
            )
            if rewritten:
                # Stored apart, so that Spark knows how few they are and need not move the stored rows.
                source.where("__changed > 0").drop("__matched", "__changed").write.parquet(f"{staged}/changes")
                changes = broadcast_bounded(read_table(spark, f"{staged}/changes"), CHANGES_BYTES)
                kept = update_only(
                    read_parts(spark, manifest, rewritten), changes, spec.keys, spec.tracked,
                    null_safe_keys=null_safe, null_safe_changes=null_safe, check_ambiguous=False,
                )
                merged = kept.withColumn("action", F.lit("stored")).unionByName(merged)
        new_manifest, metrics = write_partitions(
            merged.withColumnRenamed("action", "__drop_action"),
            layout.location(spec.name),
            month_key(col),
            sorted(touched, key=lambda k: (k is None, k or "")),
            carried,
            [F.count_if(F.col("__drop_action") == a).alias(a) for a in ACTIONS],
        )
        if accept is not None and not accept(read_parts(spark, new_manifest)):
            return LoadResult(spec.name, "rejected")
    except Exception as exc:
        return LoadResult(spec.name, "failed", error=_first_line(exc))
    new_manifest["partition_column"] = col
    path = layout.write_manifest(spark, spec.name, new_manifest, run_id)
    counts = {a: int(metrics[a]) for a in ACTIONS}
    if manifest is not None:
        counts["update"] += changed
        counts["unchanged"] += matched - changed
        counts["retain"] = sum(p["rows"] for p in manifest["parts"]) - counts["update"] - counts["unchanged"]
    return _loaded(spark, spec.name, path, counts)


def split_by_month(spark: SparkSession, layout: Layout, spec: specs.TableSpec, rows: DataFrame | None = None) -> str:
    """Commit ``rows``, or the table as it is, as contents stored by month."""
    if rows is None:
        rows = current_target(spark, layout, spec.name)
    months = sorted(_distinct_keys(rows, spec.partition_column), key=lambda k: (k is None, k or ""))
    manifest, _ = write_partitions(rows, layout.location(spec.name), month_key(spec.partition_column), months, [])
    return layout.write_manifest(spark, spec.name, manifest | {"partition_column": spec.partition_column})


def _first_line(exc: BaseException) -> str:
    text = str(exc).strip()
    return text.splitlines()[0] if text else type(exc).__name__


class RefreshFailed(RuntimeError):
    """A dimension load failed, so the fact was not loaded."""

    def __init__(self, results: list[LoadResult]):
        failed = [r.table for r in results if r.status == "failed"]
        super().__init__(f"dimension loads failed: {failed}; fact not loaded")
        self.results = results


def run_refresh(
    spark: SparkSession,
    layout: Layout,
    *,
    run_id: str | None = None,
    dimensions: Sequence[specs.TableSpec] = specs.DIMENSIONS,
    only: Sequence[str] | None = None,
) -> list[LoadResult]:
    """Load the dimensions concurrently, then the fact if all succeeded.

    With a ``run_id``, a load that this run already committed is skipped and
    its committed version is kept, so a rerun after a stop finishes the same
    refresh without applying any load twice.  ``only`` restricts the run to
    the named tables (the fact still waits for the named dimensions).
    Raises :class:`RefreshFailed` when a dimension load fails (the fact is
    then left unloaded).
    """
    if only is not None:
        dimensions = [d for d in dimensions if d.name in only]

    def one(spec: specs.TableSpec) -> LoadResult:
        if run_id is not None:
            done = layout.committed_by(spark, spec.name, run_id)
            if done is not None:
                counts = json.loads(read_text(spark, f"{done}/{_COUNTS}") or "{}")
                return LoadResult(spec.name, "skipped", done, counts)
        return load_table(spark, layout, spec, run_id=run_id)

    with ThreadPoolExecutor(max_workers=max(1, len(dimensions))) as pool:
        results = list(pool.map(one, dimensions))
    if any(r.status == "failed" for r in results):
        raise RefreshFailed(results)
    if only is not None and specs.TRIP_FACT.name not in only:
        return results
    results.append(one(specs.TRIP_FACT))
    if results[-1].status == "failed":
        raise RefreshFailed(results)
    return results


def _layout(spark: SparkSession, tables_dir: str, repo, branch, root) -> Layout:
    return Layout(tables_dir, root or new_work_dir(spark, "star"), repo, branch)


def load_spec(
    spark: SparkSession,
    tables_dir: str,
    spec: specs.TableSpec,
    repo: str | None = None,
    branch: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Run one load and return the stored table read back.

    Raises when the load fails; the stored table is then unchanged.
    """
    layout = _layout(spark, tables_dir, repo, branch, root)
    result = load_table(spark, layout, spec)
    if result.status != "ok":
        raise RuntimeError(f"load of {spec.name} failed: {result.error}")
    return read_version(spark, result.path)


def load_dim_trip_mode(spark, tables_dir, repo=None, branch=None, root=None) -> DataFrame:
    """Upsert the trip-mode feed into the trip-mode dimension (text key)."""
    return load_spec(spark, tables_dir, specs.TRIP_MODE_DIM, repo, branch, root)


def load_dim_payment_type(spark, tables_dir, repo=None, branch=None, root=None) -> DataFrame:
    """Upsert the payment-type feed into the payment-type dimension."""
    return load_spec(spark, tables_dir, specs.PAYMENT_TYPE_DIM, repo, branch, root)


def load_dim_rate_code(spark, tables_dir, repo=None, branch=None, root=None) -> DataFrame:
    """Load the rate-code feed; the first load creates the dimension."""
    return load_spec(spark, tables_dir, specs.RATE_CODE_DIM, repo, branch, root)


def load_dim_trip_type(spark, tables_dir, repo=None, branch=None, root=None) -> DataFrame:
    """Upsert the trip-type feed into the trip-type dimension."""
    return load_spec(spark, tables_dir, specs.TRIP_TYPE_DIM, repo, branch, root)


def load_dim_zone(spark, tables_dir, repo=None, branch=None, root=None) -> DataFrame:
    """Upsert the taxi-zone feed into the zone dimension."""
    return load_spec(spark, tables_dir, specs.ZONE_DIM, repo, branch, root)


def load_fact_trips(spark, tables_dir, repo=None, branch=None, root=None) -> DataFrame:
    """Union both feeds, keep one row per trip key, upsert into the fact."""
    return load_spec(spark, tables_dir, specs.TRIP_FACT, repo, branch, root)


def fact_merge_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preview of the fact load: every resulting row with its action."""
    layout = Layout(tables_dir)
    return merge_preview(spark, layout, specs.TRIP_FACT)


def fact_load_null_safe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact load preview where NULL key parts match and changes to or from
    NULL count, so a rerun with the same feeds adds nothing."""
    layout = Layout(tables_dir)
    return merge_preview(spark, layout, specs.TRIP_FACT, null_safe=True).drop("action")


def dim_merge_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preview of all five dimension loads: (table_name, key_value, action).

    A dimension whose load would fail on an ambiguous match yields no rows;
    whether one would is a small count (stored keys that repeat in the feed)
    decided before the dimension's rows are added.
    """
    layout = Layout(tables_dir)
    parts = []
    for spec in specs.DIMENSIONS:
        source = layout.read_input(spark, spec.sources[0])
        target = current_target(spark, layout, spec.name)
        key = spec.keys[0]
        if target is not None:
            repeated = (
                source.filter(F.col(key).isNotNull()).groupBy(key).count().filter("count > 1").select(key)
            )
            if target.select(key).join(repeated, key, "left_semi").limit(1).count():
                continue
        merged = upsert(
            target, source, spec.keys, spec.tracked, check_ambiguous=False, action_col="action"
        )
        parts.append(
            merged.select(
                F.lit(spec.name).alias("table_name"),
                F.col(key).cast("string").alias("key_value"),
                "action",
            )
        )
    if not parts:
        return spark.createDataFrame([], "table_name string, key_value string, action string")
    return union_by_name(parts)


def refresh_star(
    spark: SparkSession,
    tables_dir: str,
    repo: str | None = None,
    branch: str | None = None,
    root: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Refresh the whole star and report rows per table and action.

    Zero counts are omitted; a table's counts sum to its stored rows.
    """
    layout = _layout(spark, tables_dir, repo, branch, root)
    results = run_refresh(spark, layout, run_id=run_id)
    rows = [
        (r.table, action, n)
        for r in results
        for action, n in r.counts.items()
        if n > 0
    ]
    return spark.createDataFrame(rows, "table_name string, action string, rows bigint")


# ----------------------------------------------------------------------
# DuckDB statements of the same results, used by the tests.  The fact's
# survivors use the dedup's deterministic tie-break.

def upsert_sql(
    source: str,
    target: str,
    keys,
    tracked,
    columns,
    *,
    null_safe: bool = False,
    action: bool = False,
) -> str:
    """SQL of :func:`keelson.operators.merge.upsert` over two relations."""
    eq = "IS NOT DISTINCT FROM" if null_safe else "="
    match = " AND ".join(f"s.{k} {eq} t.{k}" for k in keys)
    if null_safe:
        changed = " OR ".join(f"s.{c} IS DISTINCT FROM t.{c}" for c in tracked)
    else:
        changed = " OR ".join(f"coalesce(s.{c} <> t.{c}, false)" for c in tracked)
    take = f"(t.__t IS NULL OR (s.__s IS NOT NULL AND ({changed})))"
    cols = ", ".join(f"CASE WHEN {take} THEN s.{c} ELSE t.{c} END AS {c}" for c in columns)
    act = (
        f", CASE WHEN t.__t IS NULL THEN 'insert' WHEN s.__s IS NULL THEN 'retain' "
        f"WHEN {changed} THEN 'update' ELSE 'unchanged' END AS action"
        if action
        else ""
    )
    return (
        f"SELECT {cols}{act} FROM (SELECT *, true AS __s FROM {source}) s "
        f"FULL OUTER JOIN (SELECT *, true AS __t FROM {target}) t ON {match}"
    )


def _fact_sql(null_safe: bool = False, action: bool = False) -> str:
    from keelson.plans.feeds import TRIP_SURVIVORS_SQL

    return upsert_sql(
        TRIP_SURVIVORS_SQL, "trip_fact", specs.TRIP_KEY, specs.TRIP_TRACKED, specs.FACT_COLUMNS,
        null_safe=null_safe, action=action,
    )


FACT_MERGE_ACTIONS_SQL = _fact_sql(action=True)
LOAD_FACT_TRIPS_SQL = _fact_sql()
FACT_LOAD_NULL_SAFE_SQL = _fact_sql(null_safe=True)

# Columns of each dimension, in stored order.
DIM_COLUMNS = {
    "trip_mode_dim": ["TripModeID", "TripMode"],
    "payment_type_dim": ["PaymentTypeID", "PaymentDesc"],
    "rate_code_dim": ["RateCodeID", "RateCodeDesc"],
    "trip_type_dim": ["TripTypeID", "TripType"],
    "zone_dim": ["LocationID", "Borough", "Zone", "ServiceZone"],
}


def _dim_target(spec: specs.TableSpec) -> str:
    # The rate-code dimension does not exist before its first load.
    if spec.name == "rate_code_dim":
        return f"(SELECT * FROM {spec.sources[0]} WHERE false)"
    return spec.name


def dim_load_sql(spec: specs.TableSpec, action: bool = False) -> str:
    return upsert_sql(
        spec.sources[0], _dim_target(spec), spec.keys, spec.tracked, DIM_COLUMNS[spec.name], action=action
    )


LOAD_DIM_TRIP_MODE_SQL = dim_load_sql(specs.TRIP_MODE_DIM)
LOAD_DIM_PAYMENT_TYPE_SQL = dim_load_sql(specs.PAYMENT_TYPE_DIM)
LOAD_DIM_RATE_CODE_SQL = dim_load_sql(specs.RATE_CODE_DIM)
LOAD_DIM_TRIP_TYPE_SQL = dim_load_sql(specs.TRIP_TYPE_DIM)
LOAD_DIM_ZONE_SQL = dim_load_sql(specs.ZONE_DIM)


def _dim_merge_actions_sql() -> str:
    parts = []
    for spec in specs.DIMENSIONS:
        k = spec.keys[0]
        ambiguous = (
            f"SELECT 1 FROM {_dim_target(spec)} t JOIN (SELECT {k} FROM {spec.sources[0]} "
            f"WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1) d ON t.{k} = d.{k}"
        )
        parts.append(
            f"SELECT '{spec.name}' AS table_name, CAST({k} AS VARCHAR) AS key_value, action "
            f"FROM ({dim_load_sql(spec, action=True)}) WHERE NOT EXISTS ({ambiguous})"
        )
    return "\nUNION ALL ".join(parts)


DIM_MERGE_ACTIONS_SQL = _dim_merge_actions_sql()


def _refresh_star_sql() -> str:
    parts = [
        f"SELECT '{spec.name}' AS table_name, action, count(*) AS rows "
        f"FROM ({dim_load_sql(spec, action=True)}) GROUP BY action"
        for spec in specs.DIMENSIONS
    ]
    parts.append(
        f"SELECT 'trip_fact' AS table_name, action, count(*) AS rows "
        f"FROM ({_fact_sql(action=True)}) GROUP BY action"
    )
    return "\nUNION ALL ".join(parts)


REFRESH_STAR_SQL = _refresh_star_sql()
