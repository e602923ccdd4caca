"""The taxi-trip star schema: tables, keys, tracked columns and feed schema."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The eight columns that identify one trip; the fact has no surrogate key.
TRIP_KEY = [
    "VendorID",
    "PickupDate",
    "DropOffDate",
    "PickupLocationID",
    "DropOffLocationID",
    "TripTypeID",
    "RateCodeID",
    "PaymentTypeID",
]

# Measures whose change makes a matched fact row take the feed's values.
TRIP_TRACKED = ["PassengerCount", "TripDistance", "TotalAmount", "TripTimeMn"]

# Stored fact columns, in stored order: key, tracked measures, untracked.
FACT_COLUMNS = TRIP_KEY + TRIP_TRACKED + [
    "FareAmount",
    "TipAmount",
    "StoreAndFwdFlag",
    "TripModeID",
]

# Landing metadata carried by the feeds but not by the fact.
LANDING_COLUMNS = ["IngestedAt", "SourceFile"]

# Declared schema of a raw trip feed, in declared order.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("PickupDate", T.TimestampNTZType()),
        T.StructField("DropOffDate", T.TimestampNTZType()),
        T.StructField("PassengerCount", T.IntegerType()),
        T.StructField("TripDistance", T.DoubleType()),
        T.StructField("RateCodeID", T.IntegerType()),
        T.StructField("StoreAndFwdFlag", T.StringType()),
        T.StructField("PickupLocationID", T.IntegerType()),
        T.StructField("DropOffLocationID", T.IntegerType()),
        T.StructField("PaymentTypeID", T.IntegerType()),
        T.StructField("FareAmount", T.DoubleType()),
        T.StructField("TipAmount", T.DoubleType()),
        T.StructField("TotalAmount", T.DoubleType()),
        T.StructField("TripTypeID", T.IntegerType()),
        T.StructField("TripTimeMn", T.IntegerType()),
        T.StructField("TripModeID", T.StringType()),
        T.StructField("IngestedAt", T.TimestampType()),
        T.StructField("SourceFile", T.StringType()),
    ]
)
FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]

FEEDS = ["yellow_trips", "green_trips"]

# Declared schemas of all inputs, for deliveries in formats without types.
_INT, _TEXT = T.IntegerType(), T.StringType()
INPUT_SCHEMAS = dict.fromkeys(FEEDS, FEED_SCHEMA) | {
    "trip_mode_lookup": T.StructType().add("TripModeID", _TEXT).add("TripMode", _TEXT),
    "payment_type_lookup": T.StructType().add("PaymentTypeID", _INT).add("PaymentDesc", _TEXT),
    "rate_code_lookup": T.StructType().add("RateCodeID", _INT).add("RateCodeDesc", _TEXT),
    "trip_type_lookup": T.StructType().add("TripTypeID", _INT).add("TripType", _TEXT),
    "zone_lookup": T.StructType()
    .add("LocationID", _INT).add("Borough", _TEXT).add("Zone", _TEXT).add("ServiceZone", _TEXT),
}


@dataclass(frozen=True)
class TableSpec:
    """One star table: where its rows come from and how they are merged.

    ``sources`` are input-zone tables; several sources are unioned by name and
    deduplicated on ``keys`` before the upsert (the fact).  A single source is
    upserted as it is (the dimensions), so repeated source keys surface as
    ambiguous matches instead of being silently dropped.

    ``partition_column`` (a key column) splits stored versions by its month,
    so a load rewrites only the months its source touches.
    """

    name: str
    kind: str
    sources: tuple[str, ...]
    keys: tuple[str, ...]
    tracked: tuple[str, ...]
    dedup: bool = False
    columns: tuple[str, ...] = field(default=())
    partition_column: str | None = None


TRIP_MODE_DIM = TableSpec(
    "trip_mode_dim", "referencedata", ("trip_mode_lookup",), ("TripModeID",), ("TripMode",)
)
PAYMENT_TYPE_DIM = TableSpec(
    "payment_type_dim",
    "referencedata",
    ("payment_type_lookup",),
    ("PaymentTypeID",),
    ("PaymentDesc",),
)
RATE_CODE_DIM = TableSpec(
    "rate_code_dim", "referencedata", ("rate_code_lookup",), ("RateCodeID",), ("RateCodeDesc",)
)
TRIP_TYPE_DIM = TableSpec(
    "trip_type_dim", "referencedata", ("trip_type_lookup",), ("TripTypeID",), ("TripType",)
)
ZONE_DIM = TableSpec(
    "zone_dim",
    "referencedata",
    ("zone_lookup",),
    ("LocationID",),
    ("Borough", "Zone", "ServiceZone"),
)
TRIP_FACT = TableSpec(
    "trip_fact",
    "transactionaldata",
    tuple(FEEDS),
    tuple(TRIP_KEY),
    tuple(TRIP_TRACKED),
    dedup=True,
    columns=tuple(FACT_COLUMNS),
    partition_column="PickupDate",
)

# Dimension loads are independent of each other; the fact loads after them.
DIMENSIONS = [TRIP_MODE_DIM, PAYMENT_TYPE_DIM, RATE_CODE_DIM, TRIP_TYPE_DIM, ZONE_DIM]
STAR = DIMENSIONS + [TRIP_FACT]
SPECS = {s.name: s for s in STAR}

# Order in which an audit of "all" tables visits the star.
AUDIT_ORDER = [
    "rate_code_dim",
    "trip_mode_dim",
    "payment_type_dim",
    "trip_type_dim",
    "zone_dim",
    "trip_fact",
]
