"""Joining rows to the version of something that was valid at their time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.functions.joins import broadcast_bounded


def as_of_join(rows: DataFrame, versions: DataFrame, key: str, at: str, version_key: str, since: str) -> DataFrame:
    """Every row of ``rows`` once, with the columns of the latest version whose
    ``since`` isn't after ``at``, or NULLs if there is none.

    Versions without a key or start are ignored.  Of two that start at the same
    time the one with the greatest other values counts.

    All versions of a key are packed into one sorted array, so the join is a
    plain equality on the key: no row is paired with several versions, and a hot
    key can still be split over tasks.
    """
    values = [c for c in versions.columns if c not in (version_key, since)]
    packed = (
        versions.where(F.col(version_key).isNotNull() & F.col(since).isNotNull())
        .groupBy(F.col(version_key).alias("__key"))
        .agg(F.sort_array(F.collect_list(F.struct(F.col(since).alias("since"), F.struct(*values).alias("row")))).alias("__all"))
    )
    joined = rows.join(broadcast_bounded(packed), F.col(key) == F.col("__key"), "left")
    valid = F.filter("__all", lambda v: v["since"] <= F.col(at))
    return joined.withColumn("__valid", F.try_element_at(valid, F.lit(-1))["row"]).select(
        *[rows[c] for c in rows.columns], *[F.col("__valid")[c].alias(c) for c in values]
    )
