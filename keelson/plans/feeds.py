"""Jobs over the raw trip feeds: reading, union, dedup and feed reports."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson import specs
from keelson.functions.joins import broadcast_bounded
from keelson.functions.predicates import any_null
from keelson.functions.timefns import landing_lag_seconds, month_start
from keelson.operators.dedup import dedup_by_key, first_by_rank, number_within_key
from keelson.operators.union import union_by_name
from keelson.session import new_work_dir
from keelson.sources.files import read_files
from keelson.sources.tables import read_feed, read_table, type_name

KEY = specs.TRIP_KEY


def feed_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_feeds(spark: SparkSession, tables_dir: str, tag: str | None = None) -> DataFrame:
    """Both trip feeds unioned by name (every row); with ``tag`` each row
    also carries the name of the feed it came from."""
    frames = []
    for name in specs.FEEDS:
        df = read_table(spark, feed_path(tables_dir, name))
        frames.append(df if tag is None else df.withColumn(tag, F.lit(name)))
    return union_by_name(frames)


# The two feeds as one relation in DuckDB, aligned by name.
FEEDS_UNION_SQL = "(SELECT * FROM yellow_trips UNION ALL BY NAME SELECT * FROM green_trips)"
_KEYS_SQL = ", ".join(KEY)


def read_trip_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The yellow feed read whole under the declared feed schema."""
    return read_feed(spark, feed_path(tables_dir, "yellow_trips"), specs.FEED_SCHEMA)


READ_TRIP_FEED_SQL = f"SELECT {', '.join(specs.FEED_COLUMNS)} FROM yellow_trips"


def import_trips(spark: SparkSession, deliveries: Iterable[tuple[str, str]]) -> DataFrame:
    """The trips of several deliveries, each a path and the name of its format,
    under the declared feed schema.  A value or column that doesn't fit fails."""
    return union_by_name([read_files(spark, path, specs.FEED_SCHEMA, fmt) for path, fmt in deliveries])


def union_trip_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows of both feeds, columns aligned by name in the yellow order."""
    return read_feeds(spark, tables_dir)


UNION_TRIP_FEEDS_SQL = f"SELECT * FROM {FEEDS_UNION_SQL}"


def trip_feed_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed's stored columns with position, type and presence in the
    other feed; only file footers are read."""
    schemas = {n: read_table(spark, feed_path(tables_dir, n)).schema for n in specs.FEEDS}
    rows = []
    for name, schema in schemas.items():
        others = set().union(*[set(s.names) for n, s in schemas.items() if n != name])
        for pos, f in enumerate(schema.fields, start=1):
            rows.append((name, f.name, pos, type_name(f.dataType), f.name in others))
    return spark.createDataFrame(
        rows, "feed string, column_name string, position int, data_type string, in_other boolean"
    )


TRIP_FEED_SCHEMAS_SQL = """
SELECT c.table_name AS feed, c.column_name, CAST(c.ordinal_position AS INT) AS position,
       CASE c.data_type WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string'
            WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(c.data_type) END AS data_type,
       EXISTS (SELECT 1 FROM information_schema.columns o
               WHERE o.table_name IN ('yellow_trips', 'green_trips') AND o.table_name <> c.table_name
                 AND o.column_name = c.column_name) AS in_other
FROM information_schema.columns c WHERE c.table_name IN ('yellow_trips', 'green_trips')
"""


def project_fact_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unioned feed rows shaped to the fact's columns and order."""
    return read_feeds(spark, tables_dir).select(*specs.FACT_COLUMNS)


PROJECT_FACT_COLUMNS_SQL = f"SELECT {', '.join(specs.FACT_COLUMNS)} FROM {FEEDS_UNION_SQL}"


# Tie-break used by dedup and ranking: non-key columns of the union in
# stored order, greatest first, NULLs last.
_TIE_BREAK_SQL = ", ".join(
    f"{c} DESC NULLS LAST" for c in specs.FEED_COLUMNS if c not in KEY
)


def rank_trips_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed row numbered 1..n within its trip key.

    The fact load orders a key's rows by pick-up time, which is part of the
    key, so all rows tie and any numbering is one the load could produce;
    numbering without an order lets a heavily repeated key stay spread over
    tasks (see :func:`keelson.operators.dedup.number_within_key`).
    :func:`keelson.operators.dedup.rank_by_key` numbers in a given order.
    """
    return number_within_key(read_feeds(spark, tables_dir), KEY)


def dedup_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly one whole feed row per trip key."""
    return dedup_by_key(read_feeds(spark, tables_dir), KEY)


# Survivors of the trip dedup, as the DuckDB statements compute them.
TRIP_SURVIVORS_SQL = f"""
(SELECT * EXCLUDE (__rn) FROM (
   SELECT *, row_number() OVER (PARTITION BY {_KEYS_SQL} ORDER BY {_TIE_BREAK_SQL}) AS __rn
   FROM {FEEDS_UNION_SQL}) WHERE __rn = 1)
"""

DEDUP_TRIPS_SQL = f"SELECT * FROM {TRIP_SURVIVORS_SQL}"


def latest_trip_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recently landed row of every trip key, so that a corrected
    re-send replaces the earlier delivery."""
    return first_by_rank(read_feeds(spark, tables_dir), KEY, [F.col("IngestedAt").desc_nulls_last()])


LATEST_TRIP_DELIVERY_SQL = f"""
SELECT * EXCLUDE (__rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY {_KEYS_SQL}
                               ORDER BY IngestedAt DESC NULLS LAST, {_TIE_BREAK_SQL}) AS __rn
  FROM {FEEDS_UNION_SQL}) WHERE __rn = 1
"""


_KNOWN_AFTER_DAYS = (1, 7, 30)


def revenue_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and revenue of each pick-up day as known 1, 7 and 30 days after it
    began, and finally, to judge how final early figures are.

    Each figure counts a trip once, by its latest row landed until then.  The
    key holds the pick-up time, so one partially aggregated pass per key finds
    its row for all four figures; a second one sums them by day.
    """
    day = F.to_date("PickupDate")
    landed = F.struct("IngestedAt", "TotalAmount")
    known = {
        n: F.unix_micros("IngestedAt") < (F.unix_date(day).cast("bigint") + n) * 86_400_000_000
        for n in _KNOWN_AFTER_DAYS
    }
    per_trip = read_feeds(spark, tables_dir).groupBy(*KEY).agg(
        *[F.max(F.when(seen, landed)).alias(f"__{n}") for n, seen in known.items()],
        F.max(landed).alias("__final"),
    )
    figures = []
    for n in [*_KNOWN_AFTER_DAYS, "final"]:
        figures.append(F.count(f"__{n}").alias(f"trips_{n}"))
        figures.append(F.coalesce(F.sum(f"__{n}.TotalAmount"), F.lit(0.0)).alias(f"revenue_{n}"))
    return per_trip.groupBy(day.alias("pickup_day")).agg(*figures)


REVENUE_RESTATEMENT_SQL = f"""
WITH known AS (
  SELECT u.*, n, row_number() OVER (PARTITION BY n, {_KEYS_SQL}
                                    ORDER BY IngestedAt DESC NULLS LAST, TotalAmount DESC NULLS LAST) AS rn
  FROM {FEEDS_UNION_SQL} u JOIN (VALUES (1), (7), (30), (NULL)) d(n)
    ON n IS NULL OR epoch(IngestedAt) < 86400 * (date_diff('day', DATE '1970-01-01', PickupDate::DATE) + n))
SELECT PickupDate::DATE AS pickup_day,
       {', '.join(f"count(*) FILTER (n {c}) AS trips_{name}, "
                  f"coalesce(sum(TotalAmount) FILTER (n {c}), 0.0)::DOUBLE AS revenue_{name}"
                  for name, c in [(1, '= 1'), (7, '= 7'), (30, '= 30'), ('final', 'IS NULL')])}
FROM known WHERE rn = 1 GROUP BY 1
"""


def duplicate_trip_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip keys delivered more than once, with distinct versions and whether
    both feeds delivered them.

    Two partially aggregated levels: first per key and version (the 16 fact
    columns), then per key, so a heavily repeated trip collapses on each
    task before any shuffle.
    """
    rows = read_feeds(spark, tables_dir, tag="__feed")
    others = [c for c in specs.FACT_COLUMNS if c not in KEY]
    versions = rows.groupBy(*KEY, *others).agg(
        F.count(F.lit(1)).alias("__n"),
        F.max(F.col("__feed") == "yellow_trips").alias("__y"),
        F.max(F.col("__feed") == "green_trips").alias("__g"),
    )
    per_key = versions.groupBy(*KEY).agg(
        F.sum("__n").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        (F.max("__y") & F.max("__g")).alias("in_both_feeds"),
    )
    return per_key.filter(F.col("rows") > 1)


DUPLICATE_TRIP_REPORT_SQL = f"""
WITH u AS (SELECT *, 'y' AS __f FROM yellow_trips
           UNION ALL BY NAME SELECT *, 'g' AS __f FROM green_trips),
v AS (SELECT {', '.join(specs.FACT_COLUMNS)}, count(*) AS n,
             bool_or(__f = 'y') AS y, bool_or(__f = 'g') AS g
      FROM u GROUP BY ALL)
SELECT {_KEYS_SQL}, sum(n)::BIGINT AS rows, count(*) AS versions,
       bool_or(y) AND bool_or(g) AS in_both_feeds
FROM v GROUP BY ALL HAVING sum(n) > 1
"""


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows landing more than 72 hours after the trip ended, per feed and
    pick-up month, with the largest lag in whole hours."""
    rows = read_feeds(spark, tables_dir, tag="feed")
    lag = landing_lag_seconds(F.col("IngestedAt"), F.col("PickupDate"), F.col("DropOffDate"))
    return (
        rows.select("feed", month_start(F.col("PickupDate")).alias("month"), lag.alias("__lag"))
        .groupBy("feed", "month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("__lag") > 72 * 3600).alias("late_rows"),
            F.floor(F.max("__lag") / 3600).cast("bigint").alias("max_lag_hours"),
        )
    )


LATE_ARRIVAL_REPORT_SQL = """
WITH u AS (SELECT 'yellow_trips' AS feed, PickupDate, DropOffDate, IngestedAt FROM yellow_trips
           UNION ALL SELECT 'green_trips', PickupDate, DropOffDate, IngestedAt FROM green_trips),
l AS (SELECT feed, date_trunc('month', PickupDate)::DATE AS month,
             epoch(IngestedAt) - epoch(CASE WHEN DropOffDate IS NULL OR DropOffDate < PickupDate
                                            THEN PickupDate ELSE DropOffDate END) AS lag
      FROM u)
SELECT feed, month, count(*) AS rows, count(*) FILTER (WHERE lag > 72 * 3600) AS late_rows,
       CAST(floor(max(lag) / 3600) AS BIGINT) AS max_lag_hours
FROM l GROUP BY 1, 2
"""


def null_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with a NULL in each trip key column (and in any of them), per table.

    One scan and one global aggregate per table, then a small unpivot.
    """
    parts = []
    columns = KEY + ["any_key_column"]
    for table in specs.FEEDS + ["trip_fact"]:
        df = read_table(spark, feed_path(tables_dir, table), KEY)
        counts = df.agg(
            *[F.count_if(F.col(k).isNull()).alias(f"__{i}") for i, k in enumerate(KEY)],
            F.count_if(any_null(KEY)).alias(f"__{len(KEY)}"),
            F.count(F.lit(1)).alias("total_rows"),
        )
        stacked = ", ".join(f"'{c}', __{i}" for i, c in enumerate(columns))
        parts.append(
            counts.selectExpr(
                f"'{table}' AS table_name",
                f"stack({len(columns)}, {stacked}) AS (column_name, null_rows)",
                "total_rows",
            )
        )
    return union_by_name(parts).select("table_name", "column_name", "null_rows", "total_rows")


def _null_key_report_sql() -> str:
    parts = []
    for table in specs.FEEDS + ["trip_fact"]:
        for k in KEY:
            parts.append(
                f"SELECT '{table}' AS table_name, '{k}' AS column_name, "
                f"count(*) FILTER (WHERE {k} IS NULL) AS null_rows, count(*) AS total_rows FROM {table}"
            )
        anynull = " OR ".join(f"{k} IS NULL" for k in KEY)
        parts.append(
            f"SELECT '{table}', 'any_key_column', count(*) FILTER (WHERE {anynull}), count(*) FROM {table}"
        )
    return "\nUNION ALL ".join(parts)


NULL_KEY_REPORT_SQL = _null_key_report_sql()


def cross_feed_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip keys present in both feeds, with row counts per feed and whether
    every row of the key carries the same four measures.

    One partially aggregated group-by over both feeds; equal measures means
    the smallest and largest measure tuples of the key are equal.
    """
    rows = read_feeds(spark, tables_dir, tag="__feed")
    m = F.struct(*specs.TRIP_TRACKED)
    per_key = rows.groupBy(*KEY).agg(
        F.count_if(F.col("__feed") == "yellow_trips").alias("yellow_rows"),
        F.count_if(F.col("__feed") == "green_trips").alias("green_rows"),
        F.min(m).alias("__lo"),
        F.max(m).alias("__hi"),
    )
    return per_key.filter((F.col("yellow_rows") > 0) & (F.col("green_rows") > 0)).select(
        *KEY, "yellow_rows", "green_rows", F.col("__lo").eqNullSafe(F.col("__hi")).alias("same_measures")
    )


CROSS_FEED_OVERLAP_SQL = f"""
WITH u AS (SELECT {_KEYS_SQL}, PassengerCount, TripDistance, TotalAmount, TripTimeMn, 'y' AS f
           FROM yellow_trips
           UNION ALL SELECT {_KEYS_SQL}, PassengerCount, TripDistance, TotalAmount, TripTimeMn, 'g'
           FROM green_trips),
g AS (SELECT {_KEYS_SQL}, count(*) FILTER (WHERE f = 'y') AS yellow_rows,
             count(*) FILTER (WHERE f = 'g') AS green_rows
      FROM u GROUP BY ALL),
d AS (SELECT {_KEYS_SQL}, count(*) AS tuples FROM
        (SELECT DISTINCT {_KEYS_SQL}, PassengerCount, TripDistance, TotalAmount, TripTimeMn FROM u)
      GROUP BY ALL)
SELECT g.*, d.tuples = 1 AS same_measures
FROM g JOIN d ON {' AND '.join(f'g.{k} IS NOT DISTINCT FROM d.{k}' for k in KEY)}
WHERE yellow_rows > 0 AND green_rows > 0
"""


def quarantine_reasons(rows: DataFrame, zones: DataFrame) -> DataFrame:
    """Each row with the sorted reasons it can never load correctly."""
    ids = broadcast_bounded(zones.select("LocationID").where(F.col("LocationID").isNotNull()).distinct())
    pz = ids.select(F.col("LocationID").alias("__pz"))
    dz = ids.select(F.col("LocationID").alias("__dz"))
    joined = rows.join(pz, rows["PickupLocationID"] == pz["__pz"], "left").join(
        dz, rows["DropOffLocationID"] == dz["__dz"], "left"
    )
    reasons = F.array_sort(
        F.array_compact(
            F.array(
                F.when(any_null(KEY), F.lit("null_key")),
                F.when(F.col("DropOffDate") < F.col("PickupDate"), F.lit("dropoff_before_pickup")),
                F.when(F.col("__pz").isNull() | F.col("__dz").isNull(), F.lit("unknown_zone")),
            )
        )
    )
    return joined.select(*rows.columns, reasons.alias("reasons"))


def trip_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Feed rows with their quarantine reasons (empty when loadable), written
    in one pass as two tables under ``out_dir`` (a fresh folder under the
    shared folder by default): ``status=accepted`` (no reason) and
    ``status=quarantined`` (with reasons).  Returns all rows read back.
    """
    classified = quarantine_reasons(read_feeds(spark, tables_dir), read_table(spark, feed_path(tables_dir, "zone_lookup")))
    out_dir = out_dir or new_work_dir(spark, "quarantine")
    status = F.when(F.size("reasons") == 0, F.lit("accepted")).otherwise(F.lit("quarantined"))
    classified.withColumn("status", status).write.partitionBy("status").parquet(out_dir)
    return spark.read.parquet(out_dir).drop("status")


TRIP_QUARANTINE_SQL = f"""
WITH u AS {FEEDS_UNION_SQL},
z AS (SELECT DISTINCT LocationID FROM zone_lookup WHERE LocationID IS NOT NULL)
SELECT u.*, list_sort(list_filter([
         CASE WHEN {' OR '.join(f'u.{k} IS NULL' for k in KEY)} THEN 'null_key' END,
         CASE WHEN u.DropOffDate < u.PickupDate THEN 'dropoff_before_pickup' END,
         CASE WHEN zp.LocationID IS NULL OR zd.LocationID IS NULL THEN 'unknown_zone' END],
       lambda x: x IS NOT NULL)) AS reasons
FROM u LEFT JOIN z zp ON u.PickupLocationID = zp.LocationID
       LEFT JOIN z zd ON u.DropOffLocationID = zd.LocationID
"""


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: position, type, rows, NULLs and exact distinct non-null values.

    Each column is profiled by its own two-level aggregate that reads only
    that column (the scan is pruned), so the table is read once overall and
    no row is multiplied, unlike a multi-column distinct count.
    """
    parts = []
    for pos, f in enumerate(df.schema.fields, start=1):
        c = F.col(f"`{f.name}`")
        per_value = df.select(c.alias("__v")).groupBy("__v").agg(F.count(F.lit(1)).alias("__n"))
        parts.append(
            per_value.agg(
                F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("row_count"),
                F.coalesce(F.sum(F.when(F.col("__v").isNull(), F.col("__n"))), F.lit(0)).cast("bigint").alias("null_count"),
                F.count_if(F.col("__v").isNotNull()).alias("distinct_count"),
            ).select(
                F.lit(f.name).alias("column_name"),
                F.lit(pos).alias("position"),
                F.lit(type_name(f.dataType)).alias("data_type"),
                "row_count",
                "null_count",
                "distinct_count",
            )
        )
    return union_by_name(parts)


def trip_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of every column of the yellow feed."""
    return column_profile(read_table(spark, feed_path(tables_dir, "yellow_trips")))


TRIP_COLUMN_PROFILE_SQL = "\nUNION ALL ".join(
    f"SELECT '{f.name}' AS column_name, {pos} AS position, '{type_name(f.dataType)}' AS data_type, "
    f"count(*) AS row_count, count(*) - count({f.name}) AS null_count, "
    f"count(DISTINCT {f.name}) AS distinct_count FROM yellow_trips"
    for pos, f in enumerate(specs.FEED_SCHEMA.fields, start=1)
)
