"""Repeated and incremental loads: reruns, monthly backfill, resumable refresh.

Every run commits its result before the next run reads it, so lineage is cut
at each step (no plan grows with the number of runs) and a stop loses at most
the run in flight, which left no committed version behind.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson import specs
from keelson.operators.dedup import dedup_by_key
from keelson.operators.union import union_by_name
from keelson.plans.loads import FACT_MERGE_ACTIONS_SQL, LoadResult, load_table, run_refresh
from keelson.session import new_work_dir
from keelson.sources.store import Layout, read_manifest, read_version


def fact_load_rerun(spark: SparkSession, tables_dir: str, runs: int = 3, root: str | None = None) -> DataFrame:
    """Run the fact load ``runs`` times on the same feeds; per run the rows
    it inserted and the rows stored afterwards."""
    layout = Layout(tables_dir, root or new_work_dir(spark, "rerun"))
    rows = []
    for run in range(1, runs + 1):
        result = load_table(spark, layout, specs.TRIP_FACT)
        if result.status != "ok":
            raise RuntimeError(f"fact load run {run} failed: {result.error}")
        rows.append((run, result.counts["insert"], sum(result.counts.values())))
    return spark.createDataFrame(rows, "run int, inserted bigint, rows bigint")


def dim_load_rerun(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Every dimension load run twice; per table and run: status and stored rows.

    A failed load leaves its stored table unchanged, and the stored row count
    is then read from that unchanged table.
    """
    layout = Layout(tables_dir, root or new_work_dir(spark, "rerun"))
    rows = []
    for run in (1, 2):
        for spec in specs.DIMENSIONS:
            result = load_table(spark, layout, spec)
            if result.status == "ok":
                stored = sum(result.counts.values())
            else:
                path = layout.resolve(spark, spec.name)
                stored = 0 if path is None else read_version(spark, path).count()
            rows.append((spec.name, run, result.status, stored))
    return spark.createDataFrame(rows, "table_name string, run int, status string, rows bigint")


def pickup_months(trips: DataFrame) -> list[dt.date]:
    """First days of the pick-up months of ``trips``, oldest first; only these
    come back to the driver."""
    month = F.trunc(F.to_date("PickupDate"), "month")
    return sorted(r[0] for r in trips.select(month.alias("m")).distinct().collect() if r[0] is not None)


def load_month(
    spark: SparkSession, layout: Layout, trips: DataFrame, month: dt.date, run_id: str | None = None
) -> LoadResult:
    """Load the feed rows that were picked up in one month into the trip fact.
    Raises when the load fails; the stored fact is then unchanged."""
    # Bounds as text: a Python time would shift by the driver's time zone.
    start = F.lit(f"{month:%Y-%m}-01").cast("timestamp_ntz")
    end = F.lit(f"{month.year + (month.month == 12)}-{month.month % 12 + 1:02d}-01").cast("timestamp_ntz")
    part = trips.filter((F.col("PickupDate") >= start) & (F.col("PickupDate") < end))
    result = load_table(
        spark, layout, specs.TRIP_FACT, run_id=run_id,
        source=dedup_by_key(part, specs.TRIP_KEY), key_rows=part,
    )
    if result.status != "ok":
        raise RuntimeError(f"load of {month:%Y-%m} failed: {result.error}")
    return result


def fact_load_one_month(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load the feeds one pick-up month at a time; per load and stored month,
    the rows before and after, those added and replaced, and whether the
    month's stored data was rewritten.

    The fact is first split by month as it is, so that each load leaves the
    folders of all other months in place.
    """
    layout = Layout(tables_dir, root or new_work_dir(spark, "months"))
    trips = union_by_name([layout.read_input(spark, f) for f in specs.FEEDS])
    none = trips.limit(0)
    split = load_table(spark, layout, specs.TRIP_FACT, source=none, key_rows=none)
    if split.status != "ok":
        raise RuntimeError(f"the stored fact cannot be split by month: {split.error}")
    before, rows = _rows_by_month(spark, split.path), []
    for month in pickup_months(trips):
        result = load_month(spark, layout, trips, month)
        after = _rows_by_month(spark, result.path)
        for stored, n in after.items():
            own = stored == month
            inserted, updated = (result.counts[a] if own else 0 for a in ("insert", "update"))
            rows.append((month, stored, before.get(stored, 0), n, inserted, updated, updated > 0))
        before = after
    return spark.createDataFrame(
        rows,
        "load_month date, stored_month date, rows_before bigint, rows_after bigint, "
        "inserted bigint, updated bigint, rewritten boolean",
    )


def _rows_by_month(spark: SparkSession, path: str) -> dict[dt.date | None, int]:
    """Stored rows per month, as the version's manifest lists them."""
    rows: dict[dt.date | None, int] = {}
    for part in read_manifest(spark, path)["parts"]:
        month = part["key"] and dt.date.fromisoformat(f"{part['key']}-01")
        rows[month] = rows.get(month, 0) + part["rows"]
    return rows


def monthly_backfill(
    spark: SparkSession,
    tables_dir: str,
    root: str | None = None,
    backfill_id: str = "backfill",
) -> DataFrame:
    """Backfill the fact month by month (pick-up month), oldest first.

    Each month's load commits under the run id ``<backfill_id>-<yyyy-mm>``;
    rerunning with the same id skips months already committed and resumes at
    the first missing one.  Because the pick-up time is part of the trip key,
    every key group falls in one month, so the keys equal one full load.
    """
    layout = Layout(tables_dir, root or new_work_dir(spark, "backfill"))
    unioned = union_by_name([layout.read_input(spark, f) for f in specs.FEEDS])
    path = None
    for month in pickup_months(unioned):
        run_id = f"{backfill_id}-{month:%Y-%m}"
        done = layout.committed_by(spark, specs.TRIP_FACT.name, run_id)
        path = done or load_month(spark, layout, unioned, month, run_id).path
    if path is None:
        return layout.read(spark, specs.TRIP_FACT.name)
    return read_version(spark, path)


def resume_refresh_star(
    spark: SparkSession, layout: Layout, run_id: str
) -> list[LoadResult]:
    """Finish refresh ``run_id``: loads it already committed are skipped."""
    return run_refresh(spark, layout, run_id=run_id)


def restart_refresh_star(
    spark: SparkSession,
    tables_dir: str,
    repo: str = "r",
    branch: str = "b1",
    run_id: str = "refresh-1",
    committed_first: tuple[str, ...] = ("zone_dim", "rate_code_dim"),
    root: str | None = None,
) -> DataFrame:
    """A refresh that stopped after ``committed_first`` committed, resumed
    with the same run id; returns the stored rows per star table.

    The resumed run skips the loads the run already committed, so the
    counts equal one uninterrupted refresh: nothing is applied twice and no
    load fails for matching its own earlier inserts.
    """
    layout = Layout(tables_dir, root or new_work_dir(spark, "restart"), repo, branch)
    run_refresh(spark, layout, run_id=run_id, only=committed_first)
    resume_refresh_star(spark, layout, run_id)
    return stored_rows(spark, layout)


def stored_rows(spark: SparkSession, layout: Layout) -> DataFrame:
    """Stored row count of every star table in a layout."""
    rows = []
    for spec in specs.STAR:
        path = layout.resolve(spark, spec.name)
        rows.append((spec.name, 0 if path is None else read_version(spark, path).count()))
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def _rerun_sqls():
    from keelson.plans.feeds import TRIP_SURVIVORS_SQL
    from keelson.plans.loads import LOAD_FACT_TRIPS_SQL, _dim_target, dim_load_sql

    nulls = " OR ".join(f"{k} IS NULL" for k in specs.TRIP_KEY)
    fact = f"""
WITH a AS ({FACT_MERGE_ACTIONS_SQL}),
n AS (SELECT count(*) AS c FROM {TRIP_SURVIVORS_SQL} WHERE {nulls}),
r1 AS (SELECT count(*) FILTER (WHERE action = 'insert') AS inserted, count(*) AS rows FROM a)
SELECT 1 AS run, inserted, rows FROM r1
UNION ALL SELECT 2, n.c, r1.rows + n.c FROM r1, n
UNION ALL SELECT 3, n.c, r1.rows + 2 * n.c FROM r1, n
"""
    parts = []
    for spec in specs.DIMENSIONS:
        k, src, tgt = spec.keys[0], spec.sources[0], _dim_target(spec)
        dups = f"(SELECT {k} FROM {src} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1)"
        nullsrc = f"(SELECT count(*) FROM {src} WHERE {k} IS NULL)"
        first = f"(SELECT count(*) FROM ({dim_load_sql(spec)}))"
        fail1 = f"EXISTS (SELECT 1 FROM {tgt} t JOIN {dups} d ON t.{k} = d.{k})"
        after1 = f"(SELECT {k} FROM ({dim_load_sql(spec)}))"
        fail2 = f"EXISTS (SELECT 1 FROM {after1} t JOIN {dups} d ON t.{k} = d.{k})"
        rows1 = f"CASE WHEN {fail1} THEN (SELECT count(*) FROM {tgt}) ELSE {first} END"
        parts.append(
            f"SELECT '{spec.name}' AS table_name, 1 AS run, CASE WHEN {fail1} THEN 'failed' ELSE 'ok' END AS status, "
            f"{rows1} AS rows"
        )
        parts.append(
            f"SELECT '{spec.name}', 2, CASE WHEN {fail1} OR {fail2} THEN 'failed' ELSE 'ok' END, "
            f"CASE WHEN {fail1} THEN {rows1} WHEN {fail2} THEN {first} ELSE {first} + {nullsrc} END"
        )
    stored = "\nUNION ALL ".join(
        [f"SELECT '{spec.name}' AS table_name, count(*) AS rows FROM ({dim_load_sql(spec)})" for spec in specs.DIMENSIONS]
        + [f"SELECT 'trip_fact', count(*) FROM ({LOAD_FACT_TRIPS_SQL})"]
    )
    return fact, "\nUNION ALL ".join(parts), LOAD_FACT_TRIPS_SQL, stored


FACT_LOAD_ONE_MONTH_SQL = f"""
WITH months AS (
  SELECT CAST(date_trunc('month', PickupDate) AS DATE) AS month,
         count(*) FILTER (WHERE action = 'insert') AS new,
         count(*) FILTER (WHERE action = 'update') AS changed,
         count(*) FILTER (WHERE action <> 'insert') AS old
  FROM ({FACT_MERGE_ACTIONS_SQL}) GROUP BY 1),
loads AS (
  SELECT DISTINCT CAST(date_trunc('month', PickupDate) AS DATE) AS month
  FROM (SELECT PickupDate FROM yellow_trips UNION ALL SELECT PickupDate FROM green_trips)
  WHERE PickupDate IS NOT NULL)
SELECT l.month AS load_month, m.month AS stored_month,
       old + CASE WHEN m.month < l.month THEN new ELSE 0 END AS rows_before,
       old + CASE WHEN m.month <= l.month THEN new ELSE 0 END AS rows_after,
       CASE WHEN m.month = l.month THEN new ELSE 0 END AS inserted,
       CASE WHEN m.month = l.month THEN changed ELSE 0 END AS updated,
       m.month = l.month AND changed > 0 AS rewritten
FROM loads l, months m
WHERE old > 0 OR m.month <= l.month
"""

FACT_LOAD_RERUN_SQL, DIM_LOAD_RERUN_SQL, MONTHLY_BACKFILL_SQL, RESTART_REFRESH_STAR_SQL = _rerun_sqls()
