"""Keeping one row per key, and numbering rows within a key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.session import shuffle_partitions

_CHUNK = 4096  # copies of a row that one array numbers


def orderable(dt: T.DataType) -> bool:
    """Whether Spark can sort values of this type (maps and variants cannot)."""
    if isinstance(dt, T.MapType) or type(dt).__name__ == "VariantType":
        return False
    if isinstance(dt, T.ArrayType):
        return orderable(dt.elementType)
    if isinstance(dt, T.StructType):
        return all(orderable(f.dataType) for f in dt.fields)
    return True


def _tie_break(df: DataFrame, keys: Sequence[str], prefer: Sequence[str]) -> list[str]:
    # Caller's preference first, then every other orderable non-key column in
    # stored order.  Together with the keys this totally orders all rows that
    # are not exact copies, so the survivor never depends on input order.
    rest = [
        f.name
        for f in df.schema.fields
        if f.name not in keys and f.name not in prefer and orderable(f.dataType)
    ]
    return list(prefer) + rest


def dedup_by_key(
    df: DataFrame, keys: Sequence[str], prefer: Sequence[str] = (), columns: Sequence[str] | None = None
) -> DataFrame:
    """Exactly one whole input row per key; NULL key parts group together.

    The survivor is the row with the greatest non-key values compared column
    by column (``prefer`` first, then stored order), NULLs lowest, so the
    result is deterministic, idempotent and independent of partitioning.

    ``columns`` are those that the caller needs beside the keys.  Others only
    break ties, and those compared after the last needed one can't change it,
    so they are left out before any row moves.

    Plan: one aggregate on the key taking ``max`` of a struct of the other
    columns.  Spark aggregates partially before the shuffle, so a key that is
    re-delivered many times (or a hot key holding much of the data) shrinks
    to one row per map task before it is exchanged, and the output comes out
    hash-partitioned on the key, ready for a join on the same key.
    """
    keys = list(keys)
    order = _tie_break(df, keys, prefer)
    carried = [c for c in df.columns if c not in keys and c not in order]
    if columns is not None:
        carried = [c for c in carried if c in columns]
        while order and not carried and order[-1] not in columns:
            order.pop()
        df = df.select(*[c for c in df.columns if c in keys or c in order or c in carried])
    others = order + carried
    if not others:
        return df.select(*keys).distinct()
    if carried:
        best = F.max_by(F.struct(*others), F.struct(*order)).alias("__best")
    else:
        best = F.max(F.struct(*others)).alias("__best")
    out = df.groupBy(*keys).agg(best)
    return out.select(
        *[F.col(c) if c in keys else F.col(f"__best.`{c}`").alias(c) for c in df.columns]
    )


def rank_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column] = (),
    name: str = "row_num",
) -> DataFrame:
    """Every row with its number 1..n within its key (NULLs group together).

    ``order_by`` comes first; the remaining orderable columns, descending with
    NULLs last, break ties so the numbering is reproducible.
    """
    keys = list(keys)
    rest = [F.col(c).desc_nulls_last() for c in _tie_break(df, keys, ())]
    w = Window.partitionBy(*keys).orderBy(*order_by, *rest)
    return df.withColumn(name, F.row_number().over(w))


def filter_and_drop(df: DataFrame, column: str, predicate: str | Column) -> DataFrame:
    """Rows where ``predicate`` (SQL text or a column) holds, without the
    helper ``column`` the predicate was written on."""
    cond = F.expr(predicate) if isinstance(predicate, str) else predicate
    return df.where(cond).drop(column)


def first_by_rank(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column] = ()
) -> DataFrame:
    """One row per key by numbering rows in ``order_by`` order (ties broken
    as in :func:`rank_by_key`) and keeping number 1.

    Equivalent to :func:`dedup_by_key` when ``order_by`` is empty; use it
    when the caller's order must decide.  Spark limits each key to its first
    row on every task before the shuffle (a window group limit).
    """
    ranked = rank_by_key(df, keys, order_by, name="__row_num")
    return filter_and_drop(ranked, "__row_num", F.col("__row_num") == 1)


def number_within_key(df: DataFrame, keys: Sequence[str], name: str = "row_num") -> DataFrame:
    """Every row numbered 1..n within its key (NULL parts group together),
    without gathering a key's rows in one task.

    Exact copies first collapse to (row, copies) in a partially aggregated
    group-by.  Each key's distinct rows are then spread over buckets by a
    hash of their content; within (key, bucket) rows take consecutive number
    ranges in content order, buckets are offset by the sizes of the key's
    earlier buckets (a window over at most one row per bucket), and each
    row's range is expanded back into its copies.  Everything is derived
    from row content, so a recomputed task always agrees with the others,
    and a key holding a large share of the rows stays spread over tasks.
    """
    cols = df.columns
    buckets = shuffle_partitions(df.sparkSession)
    order = [c for c in _tie_break(df, [], ())]
    collapsed = df.groupBy(*[F.col(f"`{c}`") for c in cols]).agg(F.count(F.lit(1)).alias("__c"))
    hashed = F.xxhash64(*[F.col(f"`{c}`") for c in cols])
    tagged = (
        collapsed.withColumn("__key", F.struct(*keys))
        .withColumn("__h", hashed)
        .withColumn("__p", F.pmod(hashed, F.lit(buckets)))
    )
    within = Window.partitionBy("__key", "__p").orderBy("__h", *order)
    local = tagged.withColumn(
        "__s", F.coalesce(F.sum("__c").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    sizes = tagged.groupBy("__key", "__p").agg(F.sum("__c").alias("__size"))
    before = Window.partitionBy("__key").orderBy("__p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__key", "__p", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__o"))
    numbered = local.join(offsets, ["__key", "__p"])
    before_row = F.col("__o") + F.col("__s")
    copies = repeat_rows(numbered.withColumn("__before", before_row), "__c", "__copy")
    return copies.select(*[F.col(f"`{c}`") for c in cols], (F.col("__before") + F.col("__copy") + 1).cast("int").alias(name))


def repeat_rows(df: DataFrame, times: str, number: str) -> DataFrame:
    """Every row as often as its column ``times`` says, numbered from 0 in
    ``number``.  Zero or fewer times drop the row.

    Rows multiply in two steps, so that no array is longer than ``_CHUNK`` or
    the count's share of it.
    """
    last = F.col(times) - 1
    chunks = df.where(F.col(times) > 0).withColumn("__chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor(last / _CHUNK))))
    start = F.col("__chunk") * _CHUNK
    return chunks.withColumn(number, F.explode(F.sequence(start, F.least(start + _CHUNK - 1, last)))).drop("__chunk")
