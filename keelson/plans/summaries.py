"""Small stored summaries that answer questions without reading trips again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson import specs
from keelson.functions.timefns import month_label
from keelson.plans.feeds import read_feeds
from keelson.session import new_work_dir
from keelson.sources.tables import read_table

SKETCH_BITS = 14  # a sketch of 16 kB, with an error of about 0.8 percent


def landing_summaries(trips: DataFrame) -> DataFrame:
    """Per landing month its rows and a sketch of its trip keys.

    A sketch forgets nothing that counts for distinct keys: the union of several
    months' sketches is the sketch of all their rows.
    """
    # Hashes skip NULLs, so each column also says whether it has a value.
    key = F.xxhash64(*specs.TRIP_KEY, *[F.isnull(c) for c in specs.TRIP_KEY])
    month = F.to_date(F.concat(month_label(F.col("IngestedAt"), instant=True), F.lit("-01")))
    return trips.groupBy(month.alias("month")).agg(
        F.count("*").alias("landed_rows"), F.hll_sketch_agg(key, SKETCH_BITS).alias("trips")
    )


def distinct_in_ranges(summaries: DataFrame) -> DataFrame:
    """Rows and estimated distinct trips for every range of landing months."""
    ends = summaries.select(F.col("month").alias("last_month"))
    starts = summaries.select(F.col("month").alias("first_month"))
    # One row per month on each side: a few hundred ranges for years of trips.
    ranges = starts.join(ends, F.col("first_month") <= F.col("last_month"))
    within = F.col("month").between(F.col("first_month"), F.col("last_month"))
    return ranges.join(summaries, within).groupBy("first_month", "last_month").agg(
        F.sum("landed_rows").alias("landed_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("trips")).cast("double").alias("approx_trips"),
    )


def distinct_trips_any_months(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Distinct trips of both feeds that landed in any range of months, from one
    stored summary per month."""
    folder = f"{root or new_work_dir(spark, 'summaries')}/landing_months"
    landing_summaries(read_feeds(spark, tables_dir)).write.parquet(folder)
    return distinct_in_ranges(read_table(spark, folder))
