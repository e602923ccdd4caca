"""Reports over the stored trip fact and its dimensions.

Every report is a grouped aggregate that Spark computes partially on each
task before the shuffle, so a hot zone (the airport terminal holds about a
tenth of all trips) is reduced to one row per task before it is exchanged.
Dimensions join through a size-checked broadcast.  Each report has a DuckDB
statement of the same result, used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.functions.joins import broadcast_bounded
from keelson.functions.timefns import hour_ntz, month_start


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _revenue(c: str = "TotalAmount"):
    # Sum of the non-null amounts, 0.0 when there are none.
    return F.coalesce(F.sum(c), F.lit(0.0)).cast("double")


# ---------------------------------------------------------------- enriched

def enrich_trips(
    fact: DataFrame, zones: DataFrame, payments: DataFrame, trip_types: DataFrame
) -> DataFrame:
    """Every fact row with zone, payment-type and trip-type attributes.

    Left joins on equality keep every fact row; an id stored twice in a
    dimension yields one row per matching combination, as SQL does.
    """
    def dim(df: DataFrame, key: str, cols: dict[str, str], as_key: str) -> DataFrame:
        return broadcast_bounded(
            df.select(F.col(key).alias(as_key), *[F.col(c).alias(a) for c, a in cols.items()])
        )

    out = (
        fact.join(
            dim(zones, "LocationID", {"Borough": "PickupBorough", "Zone": "PickupZone"}, "__pz"),
            F.col("PickupLocationID") == F.col("__pz"),
            "left",
        )
        .join(
            dim(zones, "LocationID", {"Borough": "DropOffBorough", "Zone": "DropOffZone"}, "__dz"),
            F.col("DropOffLocationID") == F.col("__dz"),
            "left",
        )
        .join(
            dim(payments, "PaymentTypeID", {"PaymentDesc": "PaymentDesc"}, "__pt"),
            F.col("PaymentTypeID") == F.col("__pt"),
            "left",
        )
        .join(
            dim(trip_types, "TripTypeID", {"TripType": "TripType"}, "__tt"),
            F.col("TripTypeID") == F.col("__tt"),
            "left",
        )
    )
    return out.drop("__pz", "__dz", "__pt", "__tt")


def trip_star_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored fact denormalised with its zone, payment and trip-type names."""
    return enrich_trips(
        _read(spark, tables_dir, "trip_fact"),
        _read(spark, tables_dir, "zone_dim"),
        _read(spark, tables_dir, "payment_type_dim"),
        _read(spark, tables_dir, "trip_type_dim"),
    )


TRIP_STAR_ENRICHED_SQL = """
SELECT f.*, zp.Borough AS PickupBorough, zp.Zone AS PickupZone,
       zd.Borough AS DropOffBorough, zd.Zone AS DropOffZone,
       p.PaymentDesc, t.TripType
FROM trip_fact f
LEFT JOIN zone_dim zp ON f.PickupLocationID = zp.LocationID
LEFT JOIN zone_dim zd ON f.DropOffLocationID = zd.LocationID
LEFT JOIN payment_type_dim p ON f.PaymentTypeID = p.PaymentTypeID
LEFT JOIN trip_type_dim t ON f.TripTypeID = t.TripTypeID
"""


# ------------------------------------------------------- daily by borough

def daily_revenue(fact: DataFrame, zones: DataFrame) -> DataFrame:
    boroughs = zones.groupBy("LocationID").agg(
        F.min(F.nullif(F.trim("Borough"), F.lit(""))).alias("borough")
    )
    joined = fact.join(
        broadcast_bounded(boroughs), fact["PickupLocationID"] == boroughs["LocationID"], "left"
    )
    return joined.groupBy(F.to_date("PickupDate").alias("pickup_day"), "borough").agg(
        F.count(F.lit(1)).alias("trips"),
        _revenue().alias("revenue"),
        F.avg("TripDistance").alias("mean_distance"),
    )


def daily_revenue_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily trips, revenue and mean distance per pick-up borough."""
    return daily_revenue(_read(spark, tables_dir, "trip_fact"), _read(spark, tables_dir, "zone_dim"))


DAILY_REVENUE_BY_BOROUGH_SQL = """
WITH b AS (SELECT LocationID, min(nullif(trim(Borough), '')) AS borough
           FROM zone_dim GROUP BY LocationID)
SELECT CAST(f.PickupDate AS DATE) AS pickup_day, b.borough,
       count(*) AS trips, coalesce(sum(f.TotalAmount), 0.0) AS revenue,
       avg(f.TripDistance) AS mean_distance
FROM trip_fact f LEFT JOIN b ON f.PickupLocationID = b.LocationID
GROUP BY 1, 2
"""


# ----------------------------------------------------------- hourly zones

def hourly_pickups(fact: DataFrame) -> DataFrame:
    return fact.groupBy("PickupLocationID", hour_ntz(F.col("PickupDate")).alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.coalesce(F.sum("PassengerCount"), F.lit(0)).cast("bigint").alias("passengers"),
        F.avg("TripTimeMn").alias("mean_minutes"),
    )


def hourly_pickups_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, passengers and mean minutes per pick-up zone and hour."""
    return hourly_pickups(_read(spark, tables_dir, "trip_fact"))


HOURLY_PICKUPS_BY_ZONE_SQL = """
SELECT PickupLocationID, date_trunc('hour', PickupDate) AS pickup_hour,
       count(*) AS trips, coalesce(sum(PassengerCount), 0) AS passengers,
       avg(TripTimeMn) AS mean_minutes
FROM trip_fact GROUP BY 1, 2
"""


# --------------------------------------------------------- payment mix

def payment_mix(fact: DataFrame, payments: DataFrame) -> DataFrame:
    desc = payments.groupBy("PaymentTypeID").agg(F.min("PaymentDesc").alias("payment_desc"))
    grouped = fact.groupBy(month_start(F.col("PickupDate")).alias("month"), "PaymentTypeID").agg(
        F.count(F.lit(1)).alias("trips"), _revenue().alias("revenue")
    )
    # The window runs over the already aggregated (month, type) rows only.
    share = F.col("trips") / F.sum("trips").over(Window.partitionBy("month"))
    return (
        grouped.join(broadcast_bounded(desc), "PaymentTypeID", "left")
        .select("month", "PaymentTypeID", "payment_desc", "trips", "revenue", share.alias("trip_share"))
    )


def payment_mix_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, revenue and trip share per payment type and month."""
    return payment_mix(_read(spark, tables_dir, "trip_fact"), _read(spark, tables_dir, "payment_type_dim"))


PAYMENT_MIX_BY_MONTH_SQL = """
WITH d AS (SELECT PaymentTypeID, min(PaymentDesc) AS payment_desc
           FROM payment_type_dim GROUP BY PaymentTypeID),
g AS (SELECT date_trunc('month', PickupDate)::DATE AS month, PaymentTypeID,
             count(*) AS trips, coalesce(sum(TotalAmount), 0.0) AS revenue
      FROM trip_fact GROUP BY 1, 2)
SELECT g.month, g.PaymentTypeID, d.payment_desc, g.trips, g.revenue,
       g.trips / sum(g.trips) OVER (PARTITION BY g.month) AS trip_share
FROM g LEFT JOIN d ON g.PaymentTypeID = d.PaymentTypeID
"""


# ----------------------------------------------------------- zone pairs

def zone_pairs(fact: DataFrame) -> DataFrame:
    return fact.groupBy("PickupLocationID", "DropOffLocationID").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("TripTimeMn").alias("mean_minutes"),
        F.avg("TripDistance").alias("mean_distance"),
        _revenue().alias("revenue"),
    )


def zone_pair_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origin-destination matrix of trips with mean minutes and distance."""
    return zone_pairs(_read(spark, tables_dir, "trip_fact"))


ZONE_PAIR_FLOWS_SQL = """
SELECT PickupLocationID, DropOffLocationID, count(*) AS trips,
       avg(TripTimeMn) AS mean_minutes, avg(TripDistance) AS mean_distance,
       coalesce(sum(TotalAmount), 0.0) AS revenue
FROM trip_fact GROUP BY 1, 2
"""


# ------------------------------------------------------- top zones / month

def top_zones(fact: DataFrame, k: int = 10) -> DataFrame:
    per_zone = fact.groupBy(month_start(F.col("PickupDate")).alias("month"), "PickupLocationID").agg(
        _revenue().alias("revenue"), F.count(F.lit(1)).alias("trips")
    )
    w = Window.partitionBy("month").orderBy(F.col("revenue").desc(), F.col("PickupLocationID").asc())
    ranked = per_zone.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select("month", "rank", "PickupLocationID", "revenue", "trips")


def top_zones_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten pick-up zones with the most revenue in each month."""
    return top_zones(_read(spark, tables_dir, "trip_fact"))


TOP_ZONES_BY_REVENUE_SQL = """
WITH z AS (SELECT date_trunc('month', PickupDate)::DATE AS month, PickupLocationID,
                  coalesce(sum(TotalAmount), 0.0) AS revenue, count(*) AS trips
           FROM trip_fact GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY month
                     ORDER BY revenue DESC, PickupLocationID ASC) AS INT) AS rank FROM z)
SELECT month, rank, PickupLocationID, revenue, trips FROM r WHERE rank <= 10
"""


# ------------------------------------------------- exact minute percentiles

def nearest_rank_percentiles(
    df: DataFrame, group: str, value: str, percents: dict[str, int], count_name: str = "n"
) -> DataFrame:
    """Exact nearest-rank percentiles per group, without sorting any group.

    The value distribution is first reduced to (group, value, count) by a
    partially aggregated group-by, so a huge group costs one row per distinct
    value.  Cumulative counts over those few rows then find, for each
    percent p, the smallest value whose cumulative count c satisfies
    100 * c >= p * n, in exact integer arithmetic.
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("__c"))
    w = Window.partitionBy(group).orderBy(value)
    cum = counts.select(
        group,
        value,
        F.sum("__c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("__cum"),
        F.sum("__c").over(Window.partitionBy(group)).alias("__n"),
    )
    aggs = [F.max("__n").alias(count_name)]
    for name, p in percents.items():
        aggs.append(F.min(F.when(F.col("__cum") * 100 >= F.col("__n") * p, F.col(value))).alias(name))
    return cum.groupBy(group).agg(*aggs)


def trip_minutes_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median and 90th percentile of trip minutes per pick-up zone."""
    fact = _read(spark, tables_dir, "trip_fact")
    out = nearest_rank_percentiles(fact, "PickupLocationID", "TripTimeMn", {"p50": 50, "p90": 90}, "trips")
    return out.select("PickupLocationID", "trips", "p50", "p90")


TRIP_MINUTES_PERCENTILES_SQL = """
WITH r AS (SELECT PickupLocationID, TripTimeMn,
                  row_number() OVER (PARTITION BY PickupLocationID ORDER BY TripTimeMn) AS rn,
                  count(*) OVER (PARTITION BY PickupLocationID) AS n
           FROM trip_fact WHERE TripTimeMn IS NOT NULL)
SELECT PickupLocationID, max(n) AS trips,
       CAST(min(TripTimeMn) FILTER (WHERE rn * 100 >= n * 50) AS INT) AS p50,
       CAST(min(TripTimeMn) FILTER (WHERE rn * 100 >= n * 90) AS INT) AS p90
FROM r GROUP BY PickupLocationID
"""


# ------------------------------------------------------- vendor summary

def vendor_summary(fact: DataFrame) -> DataFrame:
    return fact.groupBy("VendorID", month_start(F.col("PickupDate")).alias("month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.coalesce(F.sum("PassengerCount"), F.lit(0)).cast("bigint").alias("passengers"),
        F.sum("TripDistance").alias("distance"),
        _revenue().alias("revenue"),
        F.count_if(F.col("TotalAmount") < 0).alias("refunds"),
    )


def vendor_monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly trips, passengers, distance, revenue and refunds per vendor."""
    return vendor_summary(_read(spark, tables_dir, "trip_fact"))


VENDOR_MONTHLY_SUMMARY_SQL = """
SELECT VendorID, date_trunc('month', PickupDate)::DATE AS month, count(*) AS trips,
       coalesce(sum(PassengerCount), 0) AS passengers, sum(TripDistance) AS distance,
       coalesce(sum(TotalAmount), 0.0) AS revenue,
       count(*) FILTER (WHERE TotalAmount < 0) AS refunds
FROM trip_fact GROUP BY 1, 2
"""
