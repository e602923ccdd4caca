"""Trips that were delivered again with slightly different times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson import specs
from keelson.functions.predicates import any_null
from keelson.functions.timefns import ntz_epoch_micros

TIMES = ["PickupDate", "DropOffDate"]
SHARED = [c for c in specs.TRIP_KEY if c not in TIMES]


def _keys(trips: DataFrame, side: str) -> DataFrame:
    """Distinct complete trip keys with their rows; a key with a NULL is near
    nothing."""
    counted = trips.where(~any_null(specs.TRIP_KEY)).groupBy(*specs.TRIP_KEY).agg(F.count("*").alias(f"{side}_rows"))
    return counted.withColumnsRenamed(dict(zip(TIMES, (f"{side}_pickup", f"{side}_dropoff"))))


def near_time_keys(delivered: DataFrame, stored: DataFrame, seconds: int = 60) -> DataFrame:
    """Pairs of a delivered trip key that isn't stored and a stored one that
    equals it but for times up to ``seconds`` apart.

    Pick-up times fall into slots as long as the tolerance, so that a near trip
    lies in the same slot or in one beside it.  The join is an equality on the
    six shared columns and the slot; a hot zone is spread over all its slots.
    """
    micros = seconds * 1_000_000
    slot = lambda c: F.floor(ntz_epoch_micros(F.col(c)) / micros)
    apart = lambda a, b: F.abs(ntz_epoch_micros(F.col(a)) - ntz_epoch_micros(F.col(b)))
    new = _keys(delivered.join(stored.select(*specs.TRIP_KEY).distinct(), specs.TRIP_KEY, "left_anti"), "delivered")
    known = _keys(stored, "stored")
    beside: Column = F.explode(F.array(*[slot("stored_pickup") + i for i in (-1, 0, 1)]))
    pairs = new.withColumn("slot", slot("delivered_pickup")).join(known.withColumn("slot", beside), [*SHARED, "slot"])
    near = (apart("delivered_pickup", "stored_pickup") <= micros) & (apart("delivered_dropoff", "stored_dropoff") <= micros)
    return pairs.where(near).select(
        *SHARED, "delivered_pickup", "delivered_dropoff", "stored_pickup", "stored_dropoff", "delivered_rows", "stored_rows"
    )
