"""What a load would match and change: key matches, changed pairs, halves of
the upsert, orphan ids and cosmetic text changes."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson import specs
from keelson.functions.joins import broadcast_bounded
from keelson.functions.predicates import any_differs, any_null, keys_equal
from keelson.functions.text import fold
from keelson.operators.dedup import dedup_by_key
from keelson.operators.merge import insert_only, update_only
from keelson.operators.union import union_by_name
from keelson.plans.feeds import FEEDS_UNION_SQL, TRIP_SURVIVORS_SQL, feed_path, read_feeds
from keelson.sources.tables import nothing_stored, read_table

KEY = specs.TRIP_KEY
TRACKED = specs.TRIP_TRACKED
_KEYS_SQL = ", ".join(KEY)


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, feed_path(tables_dir, name))


def match_zone_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of zone feed and zone dimension rows with equal LocationID."""
    src = _read(spark, tables_dir, "zone_lookup")
    tgt = _read(spark, tables_dir, "zone_dim")
    cols = ["Borough", "Zone", "ServiceZone"]
    s = src.select("LocationID", *[F.col(c).alias(f"source_{c}") for c in cols])
    t = tgt.select(F.col("LocationID").alias("__id"), *[F.col(c).alias(f"target_{c}") for c in cols])
    pairs = s.join(t, s["LocationID"] == t["__id"], "inner")
    return pairs.select(
        "LocationID", *[x for c in cols for x in (f"source_{c}", f"target_{c}")]
    )


MATCH_ZONE_KEYS_SQL = """
SELECT s.LocationID, s.Borough AS source_Borough, t.Borough AS target_Borough,
       s.Zone AS source_Zone, t.Zone AS target_Zone,
       s.ServiceZone AS source_ServiceZone, t.ServiceZone AS target_ServiceZone
FROM zone_lookup s JOIN zone_dim t ON s.LocationID = t.LocationID
"""


def match_trip_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip keys present in the feeds and in the fact, with row counts.

    Both sides are counted per key first (partial aggregation), then joined
    on the key; NULL key parts match nothing.
    """
    src = read_feeds(spark, tables_dir).groupBy(*KEY).agg(F.count(F.lit(1)).alias("source_rows"))
    tgt = _read(spark, tables_dir, "trip_fact").groupBy(*KEY).agg(F.count(F.lit(1)).alias("target_rows"))
    return src.join(tgt, KEY, "inner").select(*KEY, "source_rows", "target_rows")


MATCH_TRIP_KEYS_SQL = f"""
WITH s AS (SELECT {_KEYS_SQL}, count(*) AS source_rows FROM {FEEDS_UNION_SQL} GROUP BY ALL),
t AS (SELECT {_KEYS_SQL}, count(*) AS target_rows FROM trip_fact GROUP BY ALL)
SELECT {', '.join('s.' + k for k in KEY)}, source_rows, target_rows
FROM s JOIN t ON {' AND '.join(f's.{k} = t.{k}' for k in KEY)}
"""


def trip_changed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed and fact row pairs of one trip whose tracked measures differ
    (a comparison with NULL never counts)."""
    src = read_feeds(spark, tables_dir).select(
        *KEY, *[F.col(c).alias(f"source_{c}") for c in TRACKED]
    )
    tgt = _read(spark, tables_dir, "trip_fact").select(
        *[F.col(k).alias(f"__t_{k}") for k in KEY], *[F.col(c).alias(f"target_{c}") for c in TRACKED]
    )
    cond = keys_equal([src[k] for k in KEY], [tgt[f"__t_{k}"] for k in KEY])
    pairs = src.join(tgt, cond, "inner")
    changed = any_differs([F.col(f"source_{c}") for c in TRACKED], [F.col(f"target_{c}") for c in TRACKED])
    return pairs.filter(changed).select(
        *KEY, *[x for c in TRACKED for x in (f"source_{c}", f"target_{c}")]
    )


TRIP_CHANGED_ROWS_SQL = f"""
SELECT {', '.join('s.' + k for k in KEY)},
       {', '.join(f's.{c} AS source_{c}, t.{c} AS target_{c}' for c in TRACKED)}
FROM {FEEDS_UNION_SQL} s JOIN trip_fact t ON {' AND '.join(f's.{k} = t.{k}' for k in KEY)}
WHERE {' OR '.join(f's.{c} <> t.{c}' for c in TRACKED)}
"""


def fact_orphan_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-null fact ids missing from their current dimension, with fact rows.

    Each fact column is reduced to (id, rows) before an anti-join with the
    dimension's ids, so only distinct ids meet the dimension.
    """
    fact = _read(spark, tables_dir, "trip_fact")
    checks = [
        ("PickupLocationID", "zone_dim", "LocationID"),
        ("DropOffLocationID", "zone_dim", "LocationID"),
        ("PaymentTypeID", "payment_type_dim", "PaymentTypeID"),
        ("TripTypeID", "trip_type_dim", "TripTypeID"),
        ("RateCodeID", "rate_code_lookup", "RateCodeID"),
    ]
    parts = []
    for column, dim, dim_key in checks:
        ids = fact.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("id")).agg(
            F.count(F.lit(1)).alias("fact_rows")
        )
        known = broadcast_bounded(
            _read(spark, tables_dir, dim).select(F.col(dim_key).alias("id")).where(F.col("id").isNotNull())
        )
        parts.append(
            ids.join(known, "id", "left_anti").select(F.lit(column).alias("column_name"), "id", "fact_rows")
        )
    return union_by_name(parts)


FACT_ORPHAN_IDS_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS id, count(*) AS fact_rows FROM trip_fact "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {k} FROM {d} WHERE {k} IS NOT NULL) GROUP BY {c}"
    for c, d, k in [
        ("PickupLocationID", "zone_dim", "LocationID"),
        ("DropOffLocationID", "zone_dim", "LocationID"),
        ("PaymentTypeID", "payment_type_dim", "PaymentTypeID"),
        ("TripTypeID", "trip_type_dim", "TripTypeID"),
        ("RateCodeID", "rate_code_lookup", "RateCodeID"),
    ]
)


_COSMETIC_DIMS = [specs.TRIP_MODE_DIM, specs.PAYMENT_TYPE_DIM, specs.TRIP_TYPE_DIM, specs.ZONE_DIM]


def cosmetic_dim_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracked text changes that vanish under NFC, lower case and trimming.

    The exact comparison of the loads treats them as real updates; this lists
    each such (table, key, column) with both values.
    """
    parts = []
    for spec in _COSMETIC_DIMS:
        key = spec.keys[0]
        src = _read(spark, tables_dir, spec.sources[0])
        tgt = _read(spark, tables_dir, spec.name)
        s = src.select(F.col(key).alias("__k"), *[F.col(c).alias(f"__s_{c}") for c in spec.tracked])
        t = tgt.select(F.col(key).alias("__tk"), *[F.col(c).alias(f"__t_{c}") for c in spec.tracked])
        pairs = s.join(t, s["__k"] == t["__tk"], "inner")
        for c in spec.tracked:
            sv, tv = F.col(f"__s_{c}"), F.col(f"__t_{c}")
            cosmetic = (sv != tv) & (fold(sv) == fold(tv))
            parts.append(
                pairs.filter(cosmetic).select(
                    F.lit(spec.name).alias("table_name"),
                    F.col("__k").cast("string").alias("key_value"),
                    F.lit(c).alias("column_name"),
                    sv.alias("source_value"),
                    tv.alias("target_value"),
                )
            )
    return union_by_name(parts)


def _cosmetic_sql() -> str:
    parts = []
    for spec in _COSMETIC_DIMS:
        key = spec.keys[0]
        for c in spec.tracked:
            parts.append(
                f"SELECT '{spec.name}' AS table_name, CAST(s.{key} AS VARCHAR) AS key_value, "
                f"'{c}' AS column_name, s.{c} AS source_value, t.{c} AS target_value "
                f"FROM {spec.sources[0]} s JOIN {spec.name} t ON s.{key} = t.{key} "
                f"WHERE s.{c} <> t.{c} AND trim(lower(nfc_normalize(s.{c}))) = trim(lower(nfc_normalize(t.{c})))"
            )
    return "\nUNION ALL ".join(parts)


COSMETIC_DIM_CHANGES_SQL = _cosmetic_sql()


def fact_update_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The update half of the fact upsert: the fact with changed matched rows
    replaced by their survivor; same row count as the fact."""
    survivors = dedup_by_key(read_feeds(spark, tables_dir), KEY)
    fact = _read(spark, tables_dir, "trip_fact")
    return update_only(fact, survivors, KEY, TRACKED, check_ambiguous=False)


def fact_insert_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The insert half of the fact upsert: the fact plus unmatched survivors."""
    survivors = dedup_by_key(read_feeds(spark, tables_dir), KEY)
    return insert_only(_read(spark, tables_dir, "trip_fact"), survivors, KEY)


_FACT_COLS_SQL = ", ".join(specs.FACT_COLUMNS)
_MATCH_SQL = " AND ".join(f"s.{k} = t.{k}" for k in KEY)
_CHANGED_SQL = " OR ".join(f"coalesce(s.{c} <> t.{c}, false)" for c in TRACKED)

FACT_UPDATE_ONLY_SQL = f"""
WITH s AS {TRIP_SURVIVORS_SQL}
SELECT {', '.join(f'CASE WHEN s.__present AND ({_CHANGED_SQL}) THEN s.{c} ELSE t.{c} END AS {c}' for c in specs.FACT_COLUMNS)}
FROM trip_fact t LEFT JOIN (SELECT *, true AS __present FROM s) s ON {_MATCH_SQL}
"""

FACT_INSERT_ONLY_SQL = f"""
WITH s AS {TRIP_SURVIVORS_SQL}
SELECT {_FACT_COLS_SQL} FROM trip_fact
UNION ALL
SELECT {', '.join('s.' + c for c in specs.FACT_COLUMNS)} FROM s
WHERE NOT EXISTS (SELECT 1 FROM trip_fact t WHERE {_MATCH_SQL})
"""


def dim_update_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Before and after values of every tracked column that a dimension load
    would change: one row per updated row and changed column.

    A row is updated when some tracked column differs with both sides
    non-null (the loads' rule); each such column is listed, with the stored
    and the incoming value.
    """
    parts = []
    for spec in specs.DIMENSIONS:
        key = spec.keys[0]
        src = _read(spark, tables_dir, spec.sources[0])
        try:
            tgt = _read(spark, tables_dir, spec.name)
        except AnalysisException as exc:
            if not nothing_stored(exc):
                raise
            continue  # a dimension that does not exist yet has nothing to update
        s = src.select(F.col(key).alias("__k"), *[F.col(c).alias(f"__s_{c}") for c in spec.tracked])
        t = tgt.select(F.col(key).alias("__tk"), *[F.col(c).alias(f"__t_{c}") for c in spec.tracked])
        pairs = s.join(t, s["__k"] == t["__tk"], "inner")
        updated = any_differs([F.col(f"__s_{c}") for c in spec.tracked], [F.col(f"__t_{c}") for c in spec.tracked])
        for c in spec.tracked:
            sv, tv = F.col(f"__s_{c}"), F.col(f"__t_{c}")
            parts.append(
                pairs.filter(updated & ~sv.eqNullSafe(tv)).select(
                    F.lit(spec.name).alias("table_name"),
                    F.col("__k").cast("string").alias("key_value"),
                    F.lit(c).alias("column_name"),
                    tv.alias("stored_value"),
                    sv.alias("incoming_value"),
                )
            )
    return union_by_name(parts)


def _dim_update_diff_sql() -> str:
    parts = []
    for spec in specs.DIMENSIONS:
        if spec.name == "rate_code_dim":
            continue
        key = spec.keys[0]
        updated = " OR ".join(f"s.{c} <> t.{c}" for c in spec.tracked)
        for c in spec.tracked:
            parts.append(
                f"SELECT '{spec.name}' AS table_name, CAST(s.{key} AS VARCHAR) AS key_value, "
                f"'{c}' AS column_name, t.{c} AS stored_value, s.{c} AS incoming_value "
                f"FROM {spec.sources[0]} s JOIN {spec.name} t ON s.{key} = t.{key} "
                f"WHERE coalesce({updated}, false) AND s.{c} IS DISTINCT FROM t.{c}"
            )
    return "\nUNION ALL ".join(parts)


DIM_UPDATE_DIFF_SQL = _dim_update_diff_sql()


def fact_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip keys stored more than once in the fact (NULL parts grouping
    together), with the row count and whether a NULL part makes the key
    unmatchable, which is how such copies pile up over reruns."""
    fact = _read(spark, tables_dir, "trip_fact")
    per_key = fact.groupBy(*KEY).agg(F.count(F.lit(1)).alias("rows"))
    return per_key.filter(F.col("rows") > 1).select(*KEY, "rows", any_null(KEY).alias("has_null_key"))


FACT_DUPLICATE_KEYS_SQL = f"""
SELECT {_KEYS_SQL}, count(*) AS rows, ({' OR '.join(f'{k} IS NULL' for k in KEY)}) AS has_null_key
FROM trip_fact GROUP BY ALL HAVING count(*) > 1
"""
