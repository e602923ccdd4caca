"""The zone dimension with its past rows, for reports under the old names."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson import specs
from keelson.functions.timefns import month_start
from keelson.operators.asof import as_of_join
from keelson.operators.merge import upsert
from keelson.operators.union import union_by_name
from keelson.plans.loads import dim_load_sql
from keelson.session import new_work_dir
from keelson.sources.store import Layout, read_version


def load_history(history: DataFrame, source: DataFrame, spec: specs.TableSpec, load_date: dt.date) -> DataFrame:
    """``history`` after loading ``source`` on ``load_date``.

    Rows with an empty ``valid_to`` are the current dimension and are upserted
    as in a plain load, which fails on the same ambiguous keys.  A replaced row
    stays, closed on the load date; new and replacing rows start on it.
    """
    today = F.lit(load_date).cast("date")
    current = history.where("valid_to IS NULL").drop("valid_to")
    # The start date comes along untracked: only rows taken from the source get today's.
    merged = upsert(current, source.withColumn("valid_from", today), spec.keys, spec.tracked)
    kept = merged.where("action IN ('retain', 'unchanged')").drop("action")
    return (
        history.where("valid_to IS NOT NULL")
        .unionByName(merged.drop("action").withColumn("valid_to", F.lit(None).cast("date")))
        .unionByName(current.exceptAll(kept).withColumn("valid_to", today))
    )


def zone_dim_history(
    spark: SparkSession, tables_dir: str, load_date: dt.date = dt.date(2025, 7, 1), root: str | None = None
) -> DataFrame:
    """Load the zone feed into the stored zone history and return it whole.

    The first load starts from the current dimension, whose rows have no known
    start.  A failed load leaves the stored history as it was.
    """
    layout = Layout(tables_dir, root or new_work_dir(spark, "history"))
    stored = layout.resolve(spark, "zone_dim_history")
    if stored is not None:
        history = read_version(spark, stored)
    else:
        unknown = F.lit(None).cast("date")
        history = layout.read(spark, "zone_dim").withColumns({"valid_from": unknown, "valid_to": unknown})
    source = layout.read_input(spark, specs.ZONE_DIM.sources[0])
    return read_version(spark, layout.write(load_history(history, source, specs.ZONE_DIM, load_date), "zone_dim_history"))


def zone_versions(lists: Iterable[tuple[dt.date, DataFrame]]) -> DataFrame:
    """The zones of several lists, each with the date from which it held.

    A zone that a later list leaves out keeps its last row.  If a list repeats a
    zone, the first row by name, borough and service zone counts, missing ones
    last.
    """
    names = ["Zone", "Borough", "ServiceZone"]
    order = F.struct(*[x for c in names for x in (F.isnull(c).alias(f"no_{c}"), F.col(c))])
    return union_by_name([
        zones.where(F.col("LocationID").isNotNull()).groupBy("LocationID").agg(F.min(order).alias("z"))
        .select("LocationID", *[F.col("z")[c].alias(c) for c in names], F.lit(since).cast("date").alias("valid_from"))
        for since, zones in lists
    ])


def zone_revenue(fact: DataFrame, versions: DataFrame) -> DataFrame:
    """Monthly trips and revenue per pick-up zone, under the names that were
    valid on each trip's day.

    Trips are first summed per zone and day, so that only these sums meet the
    zones' versions.
    """
    sums = (F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue"))
    days = fact.groupBy("PickupLocationID", F.to_date("PickupDate").alias("day")).agg(
        F.count("*").alias("trips"), F.coalesce(F.sum("TotalAmount"), F.lit(0.0)).alias("revenue")
    )
    named = as_of_join(days, versions, "PickupLocationID", "day", "LocationID", "valid_from")
    return named.groupBy(
        month_start(F.col("day")).alias("pickup_month"), "PickupLocationID", "Borough", "Zone", "ServiceZone"
    ).agg(*sums)


ZONE_DIM_HISTORY_SQL = f"""
WITH loaded AS ({dim_load_sql(specs.ZONE_DIM, action=True)}),
kept AS (SELECT * EXCLUDE (action) FROM loaded WHERE action IN ('retain', 'unchanged'))
SELECT * EXCLUDE (action),
       CASE WHEN action IN ('insert', 'update') THEN DATE '2025-07-01' END AS valid_from,
       CAST(NULL AS DATE) AS valid_to
FROM loaded
UNION ALL
SELECT *, NULL, DATE '2025-07-01' FROM (SELECT * FROM zone_dim EXCEPT ALL SELECT * FROM kept)
"""
