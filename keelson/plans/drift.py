"""Whether the measures of a feed still look like those of the stored trips."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.operators.union import union_by_name

MEASURES = ("PassengerCount", "TripDistance", "FareAmount", "TipAmount", "TotalAmount", "TripTimeMn")
LIMIT = 0.15  # distance from which a measure has drifted
SKETCH_SIZE = 2_000  # ranks are off by about 0.2 percent
POINTS = 1_000  # quantiles that stand for the values of each side


def measure_sketches(rows: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Per column its non-null values and a sketch of their distribution, from
    one pass over the rows."""
    wide = rows.agg(
        *[F.count(c).alias(f"n_{c}") for c in columns],
        *[F.kll_sketch_agg_double(F.col(c).cast("double"), SKETCH_SIZE).alias(f"s_{c}") for c in columns],
    )
    each = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("n"), F.col(f"s_{c}").alias("sketch")) for c in columns
    ])
    return wide.select(F.inline(each))


def feed_drift(
    feeds: Mapping[str, DataFrame], stored: DataFrame, columns: Sequence[str] = MEASURES, limit: float = LIMIT
) -> DataFrame:
    """Per feed and column, the greatest difference between the shares of values
    up to any number on the two sides, and whether it exceeds ``limit``.

    The shares come from quantile sketches and are within about one percent.
    Without values on either side, ``distance`` and ``drifted`` are NULL.
    """
    ranks = F.array(*[F.lit(i / POINTS) for i in range(1, POINTS + 1)])
    own = union_by_name([measure_sketches(df, columns).withColumn("feed", F.lit(name)) for name, df in feeds.items()])
    known = measure_sketches(stored, columns).withColumnsRenamed({"n": "fact_n", "sketch": "fact_sketch"})
    both = own.join(known, "column_name")
    # As many quantiles of one side lie up to a value as its share of values.
    sides = [
        both.where((F.col("n") > 0) & (F.col("fact_n") > 0)).select(
            "feed", "column_name", F.explode(F.kll_sketch_get_quantile_double(sketch, ranks)).alias("value"),
            F.lit(sign / POINTS).alias("share"),
        )
        for sketch, sign in (("sketch", 1), ("fact_sketch", -1))
    ]
    steps = union_by_name(sides).groupBy("feed", "column_name", "value").agg(F.sum("share").alias("step"))
    up_to = Window.partitionBy("feed", "column_name").orderBy("value")
    compared = (
        steps.withColumn("apart", F.abs(F.sum("step").over(up_to)))
        .groupBy("feed", "column_name").agg(F.max("apart").alias("distance"))
    )
    return both.join(compared, ["feed", "column_name"], "left").select(
        "feed", "column_name", F.col("n").alias("feed_values"), F.col("fact_n").alias("fact_values"),
        "distance", (F.col("distance") > limit).alias("drifted"),
    )
