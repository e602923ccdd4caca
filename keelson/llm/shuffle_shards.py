"""A uniform shuffle of any number of records into even shards, in two passes.

The first pass scatters the records by a seeded hash of their key into buckets
that fit in a task's memory.  The second shuffles each bucket (Fisher-Yates)
and deals its records over the shards.  Both passes depend only on the seed and
the keys, so a repeated task gives the same order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.functions.joins import broadcast_bounded
from keelson.session import new_work_dir
from keelson.llm.columns import unused
from keelson.sources.tables import read_table

BUCKET_BYTES = 32 * 1024 * 1024
LEAST_BUCKETS = 256  # so that small tables are shuffled in parallel too


def write_shuffled(
    rows: DataFrame,
    folder: str,
    key: str,
    text: str,
    shards: int = 16,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write ``rows`` in random order to ``folder``, a subfolder per shard, and
    return them as read back, with ``shard`` and ``slot``.

    Shard sizes differ by one row at most, and the slots of a shard run from 0
    without a gap, in the order of its files' rows.  A hash of key and text
    chooses the bucket, so only exact copies share one for certain.  Null keys and
    texts are kept.  Existing columns named shard or slot are replaced.
    """
    spark = rows.sparkSession
    rows = rows.drop("shard", "slot")
    size = rows.select(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 64)).first()[0] or 0
    buckets = max(LEAST_BUCKETS, -(-size // bucket_bytes))
    bucket = F.pmod(F.xxhash64(F.lit(seed), key, text), F.lit(buckets)).cast("int")
    # Spark passes these two beside the records, so no column may have their names.
    own_bucket, own_offset = unused(rows, "bucket"), unused(rows, "offset")

    # One row per bucket: where its records begin in the overall order.
    before = Window.orderBy(own_bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        rows.groupBy(bucket.alias(own_bucket))
        .agg(F.count("*").alias("n"))
        .select(own_bucket, F.coalesce(F.sum("n").over(before), F.lit(0)).alias(own_offset))
    )
    names = rows.columns
    schema = T.StructType(
        [*rows.schema.fields, T.StructField("shard", T.IntegerType()), T.StructField("slot", T.LongType())]
    )

    def shuffle_bucket(records: pa.Table) -> pa.Table:
        own, offset = records[own_bucket][0].as_py(), records[own_offset][0].as_py()
        records = records.select(names)
        # Records arrive in any order; a fixed one makes the shuffle repeatable.
        order = pc.sort_indices(records, [(key, "ascending"), (text, "ascending")]).to_numpy()
        order = np.random.default_rng([seed, own]).permutation(order)
        place = offset + np.arange(len(order))
        by_shard = np.argsort(place % shards, kind="stable")
        out = records.take(pa.array(order[by_shard]))
        out = out.append_column("shard", pa.array((place % shards)[by_shard], pa.int32()))
        return out.append_column("slot", pa.array((place // shards)[by_shard], pa.int64()))

    (
        rows.withColumn(own_bucket, bucket)
        .join(broadcast_bounded(offsets), own_bucket)
        .groupBy(own_bucket)
        .applyInArrow(shuffle_bucket, schema)
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard").parquet(folder)
    )
    written = T.StructType([f for f in schema.fields if f.name != "shard"] + [schema["shard"]])
    return spark.read.schema(written).parquet(folder)


def document_shards(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Shard and slot of every document after a shuffle into 16 shards."""
    docs = read_table(spark, f"{tables_dir}/documents.parquet")
    written = write_shuffled(docs, folder or new_work_dir(spark, "shards"), key="doc_id", text="text")
    body = F.coalesce("text", F.lit(""))
    return written.select(
        "doc_id",
        (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
