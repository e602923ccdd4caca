"""Which column sets identify a row, for tables that declare no key."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson import specs
from keelson.operators.union import union_by_name
from keelson.plans.feeds import read_feeds
from keelson.session import new_work_dir
from keelson.sources.tables import read_table

TESTED_AT_ONCE = 8
EXAMPLES = 1_000  # groups of agreeing rows that one test looks at; one would do
_ID = "__row"


def agreeing_pairs(rows: DataFrame, chosen: Sequence[str]) -> DataFrame:
    """Ids of two rows for groups that agree in the ``chosen`` columns; no row at
    all if these columns are a key.

    Only a hash of the columns moves between machines.  The rows of hashes that
    repeat are then compared by the columns themselves.
    """
    # A hash passes over NULLs, so it must be told where they are.
    own = F.xxhash64(*chosen, *[F.isnull(c) for c in chosen])
    repeated = rows.groupBy(own.alias("__hash")).agg(F.count("*").alias("__n")).where("__n > 1").select("__hash").limit(EXAMPLES)
    groups = rows.join(F.broadcast(repeated), own == F.col("__hash")).groupBy(*chosen)
    pairs = groups.agg(F.min(_ID).alias("__first"), F.max(_ID).alias("__last"))
    return pairs.where("__first < __last").select("__first", "__last")


def differences(rows: DataFrame, columns: Sequence[str], pairs: DataFrame) -> DataFrame:
    """For each pair a number whose bits tell the columns in which it differs."""
    ends = pairs.distinct().withColumn(_ID, F.explode(F.array("__first", "__last")))
    row = F.struct(*columns)
    both = rows.join(F.broadcast(ends), _ID).groupBy("__first", "__last").agg(F.min(row).alias("__a"), F.max(row).alias("__b"))
    same = lambda c: F.col("__a")[c].eqNullSafe(F.col("__b")[c])
    bits = sum(F.when(same(c), 0).otherwise(1 << i) for i, c in enumerate(columns))
    return both.select(bits.alias("differs")).distinct()


def find_keys(rows: DataFrame, columns: Sequence[str], largest: int = 4) -> list[list[str]]:
    """Every minimal set of up to ``largest`` columns in which no two distinct
    rows agree.  NULLs agree with each other.

    A key must contain a column of every difference between two rows.  So the
    sets that could still be keys are tested, and the differences found in one
    test rule out most others untested.  The first tests take the largest and most
    varied sets, whose few agreeing rows differ least; the later ones the smallest,
    as a key settles every set around it.  What comes back to the driver are sets
    of columns, never rows.
    """
    columns = list(columns)
    spark, folder = rows.sparkSession, new_work_dir(rows.sparkSession, "keys")
    # Stored with their ids, which a second reading could deal out differently.
    rows.select(*columns).distinct().withColumn(_ID, F.monotonically_increasing_id()).write.parquet(f"{folder}/rows")
    rows = read_table(spark, f"{folder}/rows")
    varied = rows.agg(*[F.log1p(F.approx_count_distinct(c)).alias(c) for c in columns]).first()
    sets = {
        sum(1 << i for i in own): (-len(own), -sum(varied[i] for i in own))
        for n in range(1, largest + 1) for own in combinations(range(len(columns)), n)
    }
    open_sets, keys = sorted(sets, key=sets.get), []
    for test in count():
        if not open_sets:
            break
        if test < 2:
            tested = open_sets[:TESTED_AT_ONCE]
        else:
            smallest = [own for own in reversed(open_sets) if not any(other != own and other & own == other for other in open_sets)]
            tested = smallest[: 2 * TESTED_AT_ONCE]
        named = [[c for i, c in enumerate(columns) if own >> i & 1] for own in tested]
        union_by_name([agreeing_pairs(rows, chosen) for chosen in named]).write.parquet(f"{folder}/pairs-{test}")
        known = [r.differs for r in differences(rows, columns, read_table(spark, f"{folder}/pairs-{test}")).collect()]
        open_sets = [own for own in open_sets if all(own & d for d in known)]
        keys += [own for own in tested if own in open_sets]
        open_sets = [own for own in open_sets if not any(key & own == key for key in keys)]
    minimal = [own for own in keys if not any(other != own and other & own == other for other in keys)]
    return [[c for i, c in enumerate(columns) if own >> i & 1] for own in sorted(minimal)]


def trip_key_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The column sets that identify a delivered trip row, up to four columns."""
    keys = find_keys(read_feeds(spark, tables_dir), specs.FACT_COLUMNS)
    return spark.createDataFrame([(k, len(k)) for k in keys], "key_columns array<string>, column_count int")
