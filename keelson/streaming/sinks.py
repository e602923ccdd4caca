"""Exactly-once micro-batch sinks on versioned tables.

A ``foreachBatch`` function is called again with the same batch id when a
query restarts after a failure in that batch.  These sinks commit each batch
as one new version of a table, named after the batch id; a batch id that is
already committed is skipped, so no batch is applied twice and a batch that
failed half-way left only an uncommitted folder that readers ignore.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.functions.predicates import keys_equal
from keelson.functions.timefns import month_label
from keelson.sources.store import (
    committed_run,
    current_version,
    read_manifest,
    read_parts,
    read_version,
    write_manifest_version,
    write_partitions,
    write_version,
)


def _batch_id(query_name: str, batch_id: int) -> str:
    return f"{query_name}-batch{batch_id:09d}"


def committed(spark, location: str, run_id: str) -> bool:
    return committed_run(spark, location, run_id) is not None


def read_current(spark, location: str, empty: DataFrame | None = None) -> DataFrame | None:
    v = current_version(spark, location)
    return read_version(spark, v.path) if v is not None else empty


class KeyedStateSink:
    """Keeps a table of the latest row per key from an ``update``-mode
    aggregation: each batch's rows replace the stored rows of their keys.

    With ``month_of`` (a timestamp key column) the table is stored by month
    and a batch rewrites only the months its rows fall in; other months are
    carried over by reference in the new version's manifest.
    """

    def __init__(self, location: str, keys: Sequence[str], query_name: str = "state", month_of: str | None = None):
        self.location = location
        self.keys = list(keys)
        self.query_name = query_name
        self.month_of = month_of

    def _replace(self, current: DataFrame | None, batch: DataFrame) -> DataFrame:
        if current is None:
            return batch
        probe = batch.select(*[batch[k].alias(f"__k_{k}") for k in self.keys])
        cond = keys_equal([current[k] for k in self.keys], [probe[f"__k_{k}"] for k in self.keys], True)
        return current.join(probe, cond, "left_anti").unionByName(batch)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        run_id = _batch_id(self.query_name, batch_id)
        if committed(spark, self.location, run_id):
            return
        if self.month_of is None:
            write_version(self._replace(read_current(spark, self.location), batch), self.location, run_id)
            return
        instant = isinstance(batch.schema[self.month_of].dataType, T.TimestampType)
        month = month_label(F.col(self.month_of), instant)
        batch = batch.persist()
        try:
            touched = {r[0] for r in batch.select(month.alias("k")).distinct().collect()}
            v = current_version(spark, self.location)
            manifest = read_manifest(spark, v.path) if v is not None else None
            carried: list[dict] = []
            if v is None:
                current = None
            elif manifest is None:
                current = read_version(spark, v.path)
                touched |= {r[0] for r in current.select(month.alias("k")).distinct().collect()}
            else:
                carried = [p for p in manifest["parts"] if p["key"] not in touched]
                current = read_parts(spark, manifest, touched)
            keys = sorted(touched, key=lambda k: (k is None, k or ""))
            new_manifest, _ = write_partitions(self._replace(current, batch), self.location, month, keys, carried)
            write_manifest_version(spark, self.location, new_manifest, run_id)
        finally:
            batch.unpersist()


class SplitSink:
    """Writes each batch split in two tables (rows where ``predicate`` holds
    and the others), one folder per batch id, overwritten if the batch runs
    again, so every row lands exactly once per table."""

    def __init__(self, matched_dir: str, other_dir: str, predicate, matched_only: tuple[str, ...] = ()):
        self.matched_only = matched_only  # columns that the other table lacks
        self.matched_dir = matched_dir
        self.other_dir = other_dir
        self.predicate = predicate

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            folder = f"batch={batch_id:09d}"
            batch.filter(self.predicate).write.mode("overwrite").parquet(f"{self.matched_dir}/{folder}")
            batch.filter(~self.predicate).drop(*self.matched_only).write.mode("overwrite").parquet(f"{self.other_dir}/{folder}")
        finally:
            batch.unpersist()
