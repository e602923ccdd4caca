"""Upsert of a source into a target: a type-1 slowly changing load.

Semantics, per pairing of a source row with target rows on the key:

============  ============  ===============  =================  ===========
in source     in target     tracked changed  resulting row      action
============  ============  ===============  =================  ===========
yes           no            n/a              source row         insert
yes           yes           true             source row         update
yes           yes           false            target row         unchanged
no            yes           n/a              target row         retain
============  ============  ===============  =================  ===========

The result has the target's columns and types; extra source columns are
ignored.  Nothing is deleted and no history is kept.  By default keys match
with SQL ``=`` (a NULL part matches nothing, so such source rows are inserted
again on every run) and a comparison with NULL is never a change; both can be
made null-safe.  A target row matching several source rows is ambiguous and
fails the job, before anything is written.

Plan: a single full outer equi-join on the real key columns with a literal
presence flag per side (keys themselves can be NULL), then one projection
that picks whole rows.  Null-safe keys use two joins instead: the target left
join the source, and the source's rows without a match.

Hot groups: target rows with a NULL key part can never match under ``=``,
and they accumulate (every run inserts such source rows again), so copies of
one such key could hold a large share of the table.  A full outer join
cannot have its skew split at run time, so those rows get a salt, a
deterministic spread over the shuffle partitions, as an extra join key.
Every row that can match has salt 0 on both sides (source rows with a NULL
key part get -1), so matching is unchanged.  Null-safe keys can match, so they
get no salt; a left join's skewed target partitions are split at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.session import shuffle_partitions

from keelson.functions.predicates import any_differs, any_null, keys_equal

ACTIONS = ("insert", "update", "unchanged", "retain")


class AmbiguousMatch(RuntimeError):
    """A target row matches several source rows."""


def empty_like(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """An empty frame with ``df``'s schema (optionally a subset of columns)."""
    proj = df.select(*columns) if columns else df
    return df.sparkSession.createDataFrame([], proj.schema)


def upsert(
    target: DataFrame | None,
    source: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    *,
    null_safe_keys: bool = False,
    null_safe_changes: bool = False,
    check_ambiguous: bool = True,
    action_col: str | None = "action",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """The target after upserting ``source``, one row per resulting row.

    ``target=None`` is a table that does not exist yet: it counts as empty
    with the source's columns (or ``columns``).  With ``action_col`` set each
    row carries the action that produced it.  ``check_ambiguous`` may be
    turned off when the source is known to be unique on the key.
    """
    keys, tracked = list(keys), list(tracked)
    if target is None:
        target = empty_like(source, columns)
    tcols = target.columns
    tfields = {f.name: f.dataType for f in target.schema.fields}
    missing = [c for c in tcols if c not in source.columns]
    if missing:
        raise ValueError(f"source lacks target columns {missing}")
    for c in keys + tracked:
        if c not in tfields:
            raise ValueError(f"column {c} is not in the target")

    merged = _merge(
        target, source, keys, tracked, null_safe_keys, null_safe_changes, check_ambiguous,
        inserts=not null_safe_keys,
    )
    if null_safe_keys:
        new = unmatched(target, source, keys, True)
        merged = merged.unionByName(new.withColumn("__action", F.lit("insert")))
    return merged.withColumnRenamed("__action", action_col) if action_col else merged.drop("__action")


def _merge(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    null_safe_keys: bool,
    null_safe_changes: bool,
    check_ambiguous: bool,
    inserts: bool,
) -> DataFrame:
    """Target rows after the merge with their ``__action``, and with ``inserts``
    the unmatched source rows too."""
    tcols = target.columns
    tfields = {f.name: f.dataType for f in target.schema.fields}
    idx = {c: i for i, c in enumerate(tcols)}
    s_name = {c: f"__s{idx[c]}" for c in tcols}
    t_name = {c: f"__t{idx[c]}" for c in tcols}

    src = source.select(
        *[F.col(f"`{c}`").cast(tfields[c]).alias(s_name[c]) for c in tcols],
        F.lit(True).alias("__s_present"),
    )
    buckets = shuffle_partitions(target.sparkSession)
    spread = (F.monotonically_increasing_id() % buckets).cast("int")
    if check_ambiguous:
        same_key = [s_name[k] for k in keys]
        if not null_safe_keys:
            # Rows with a NULL key part match nothing, so they need no count
            # and are spread instead of meeting in one task.
            src = src.withColumn("__s_spread", F.when(any_null(same_key), spread).otherwise(F.lit(0)))
            same_key = [*same_key, "__s_spread"]
        src = src.withColumn("__s_rows", F.count(F.lit(1)).over(Window.partitionBy(*same_key)))
    tgt = target.select(
        *[F.col(f"`{c}`").alias(t_name[c]) for c in tcols],
        F.lit(True).alias("__t_present"),
    )

    cond = keys_equal(
        [src[s_name[k]] for k in keys], [tgt[t_name[k]] for k in keys], null_safe_keys
    )
    if not null_safe_keys:
        tgt = tgt.withColumn(
            "__t_salt", F.when(any_null([t_name[k] for k in keys]), spread).otherwise(F.lit(0))
        )
        # Not a literal, so the salt stays a join key (and a shuffle key)
        # instead of being folded into a filter after the join.
        src = src.withColumn(
            "__s_salt", F.when(any_null([s_name[k] for k in keys]), F.lit(-1)).otherwise(F.lit(0))
        )
        cond = cond & (src["__s_salt"] == tgt["__t_salt"])
    joined = tgt.join(src, cond, "full_outer" if inserts else "left_outer")

    s_in = F.col("__s_present").isNotNull()
    t_in = F.col("__t_present").isNotNull()
    if check_ambiguous:
        guard = F.when(
            s_in & t_in & (F.col("__s_rows") > 1),
            F.raise_error(F.lit("ambiguous upsert: a target row matches several source rows")),
        ).otherwise(F.lit(True))
        # A filter, not a projection, so column pruning can never drop it.
        joined = joined.filter(guard.cast("boolean"))

    changed = any_differs(
        [F.col(s_name[c]) for c in tracked], [F.col(t_name[c]) for c in tracked], null_safe_changes
    )
    take_source = ~t_in | (s_in & changed)
    out = [F.when(take_source, F.col(s_name[c])).otherwise(F.col(t_name[c])).alias(c) for c in tcols]
    action = (
        F.when(~t_in, F.lit("insert"))
        .when(~s_in, F.lit("retain"))
        .when(changed, F.lit("update"))
        .otherwise(F.lit("unchanged"))
    )
    return joined.select(*out, action.alias("__action"))


def unmatched(target: DataFrame, source: DataFrame, keys: Sequence[str], null_safe: bool) -> DataFrame:
    """Source rows, in the target's columns and types, whose key no target row has.

    The stored keys are reduced to distinct ones first, so copies of one key
    collapse on each task before the shuffle.
    """
    src = source.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in target.schema.fields])
    stored = target.select(*[F.col(f"`{k}`").alias(f"__k{i}") for i, k in enumerate(keys)])
    names = stored.columns
    if not null_safe:
        stored = stored.where(~any_null(names))  # they match nothing
    stored = stored.distinct()
    cond = keys_equal([src[k] for k in keys], [stored[n] for n in names], null_safe)
    return src.join(stored, cond, "left_anti")


def update_only(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    *,
    null_safe_keys: bool = False,
    null_safe_changes: bool = False,
    check_ambiguous: bool = True,
) -> DataFrame:
    """Only the update half: changed matched rows take the source's values;
    nothing is added, so the row count is the target's."""
    return _merge(
        target, source, keys, tracked, null_safe_keys, null_safe_changes, check_ambiguous, inserts=False
    ).drop("__action")


def insert_only(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    null_safe_keys: bool = False,
) -> DataFrame:
    """Only the insert half: target rows unchanged plus unmatched source rows."""
    return target.unionByName(unmatched(target, source, keys, null_safe_keys))
