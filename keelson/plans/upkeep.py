"""A stored daily revenue report that follows the trip fact.

The report names the version of the fact that it shows.  To bring it up to
date, only the month folders that came or went since then are read: their trips
are added to or taken from their days.  An update that was stopped is simply
done again, and no trip counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson import specs
from keelson.functions.timefns import month_label
from keelson.operators.dedup import dedup_by_key
from keelson.plans.feeds import read_feeds
from keelson.plans.loads import load_table, split_by_month
from keelson.session import new_work_dir
from keelson.sources.store import Layout, current_version, read_manifest, read_version, stage_rows

REPORT = "daily_revenue"
# Sums are decimals, so that taking a trip out again leaves no rounding error.
_AMOUNT = "decimal(38,6)"


def daily_sums(trips: DataFrame) -> DataFrame:
    """Trips and revenue per pick-up day."""
    amount = F.coalesce(F.sum(F.col("TotalAmount").cast(_AMOUNT)), F.lit(0)).cast(_AMOUNT)
    return trips.groupBy(F.to_date("PickupDate").alias("pickup_day")).agg(
        F.count("*").alias("trips"), amount.alias("revenue")
    )


def folder_changes(spark: SparkSession, old: str, new: str) -> tuple[DataFrame, DataFrame]:
    """Rows of the folders that only the new version lists, and of those that
    only the old one does."""
    schema = read_version(spark, new).schema
    paths = [{p["path"] for p in read_manifest(spark, version)["parts"]} for version in (new, old)]

    def rows(folders: set[str]) -> DataFrame:
        if not folders:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*sorted(folders))

    return rows(paths[0] - paths[1]), rows(paths[1] - paths[0])


def update_daily_revenue(spark: SparkSession, layout: Layout) -> str:
    """Bring the stored report up to date with the stored fact, which must be
    stored by month, and return the report's version.  The first call makes it."""
    fact = layout.resolve(spark, specs.TRIP_FACT.name)
    stored = current_version(spark, layout.location(REPORT))
    if stored is None:
        report = daily_sums(read_version(spark, fact))
    else:
        shown = read_manifest(spark, stored.path)["fact"]
        if shown == fact:
            return stored.path
        came, went = folder_changes(spark, shown, fact)
        taken = daily_sums(went).select("pickup_day", (-F.col("trips")).alias("trips"), (-F.col("revenue")).alias("revenue"))
        changes = daily_sums(came).unionByName(taken)
        report = (
            read_version(spark, stored.path).unionByName(changes).groupBy("pickup_day")
            .agg(F.sum("trips").alias("trips"), F.sum("revenue").cast(_AMOUNT).alias("revenue"))
            .where("trips > 0")
        )
    # One small file holds the report's place and the fact that it shows.
    return layout.write_manifest(spark, REPORT, stage_rows(report, layout.location(REPORT)) | {"fact": fact})


# Of several deliveries of a trip the last one counts.
LATEST = ("IngestedAt", "TotalAmount", "PassengerCount", "TripDistance", "TripTimeMn")


def daily_revenue_upkeep(
    spark: SparkSession, tables_dir: str, root: str | None = None, run_id: str = "landing"
) -> DataFrame:
    """Load the feeds one landing month at a time, bring the report up to date
    after each load, and return it as it stood each time.

    Run again under the same ``root`` and ``run_id``, it goes on where it was
    stopped: a month that is loaded isn't loaded again.
    """
    layout = Layout(tables_dir, root or new_work_dir(spark, "upkeep"))
    trips = read_feeds(spark, tables_dir).withColumn("__landed", month_label(F.col("IngestedAt"), instant=True))
    if current_version(spark, layout.location(specs.TRIP_FACT.name)) is None:
        split_by_month(spark, layout, specs.TRIP_FACT)
    update_daily_revenue(spark, layout)
    reports = []
    for month in sorted(r[0] for r in trips.select("__landed").distinct().collect()):
        own = f"{run_id}-{month}"
        if layout.committed_by(spark, specs.TRIP_FACT.name, own) is None:
            landed = trips.where(F.col("__landed") == month).drop("__landed")
            latest = dedup_by_key(landed, specs.TRIP_KEY, LATEST, specs.FACT_COLUMNS)
            result = load_table(spark, layout, specs.TRIP_FACT, run_id=own, source=latest, key_rows=landed)
            if result.status != "ok":
                raise RuntimeError(f"load of {month} failed: {result.error}")
        report = read_version(spark, update_daily_revenue(spark, layout))
        reports.append(report.select(
            F.to_date(F.lit(f"{month}-01")).alias("loaded_month"), "pickup_day", "trips", F.col("revenue").cast("double").alias("revenue")
        ))
    out = reports[0]
    for report in reports[1:]:
        out = out.unionByName(report)
    return out
