"""Removing lines that many documents share, such as licence or menu lines.

Each line is compared by a 128-bit hash of its normalised form.  A line held by
enough documents stays only in the document with the largest id; everywhere
else it goes, and the lines that remain are put together in their order.  Only
hashes, ids and places are shuffled; a text moves at most once, to meet the
places of its dropped lines.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.session import new_work_dir
from keelson.sources.tables import read_table

MIN_CHARS = 40  # shorter lines repeat by nature
MIN_DOCUMENTS = 5
_BLANKS = " \t\n\x0b\f\r"


def _lines(text: str) -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n")


def _line_hashes(docs: DataFrame, key: str, text: str, min_chars: int) -> DataFrame:
    """Place and hashes of every long line; ``twin`` tells apart rows that
    repeat a key with another text."""
    lines = docs.select(
        F.col(key).alias("doc"), F.xxhash64(text).alias("twin"), F.posexplode(_lines(text)).alias("at", "line")
    )
    stripped = lines.where(F.length("line") >= min_chars).withColumn("line", F.btrim("line", F.lit(_BLANKS)))
    folded = F.translate("line", string.ascii_uppercase, string.ascii_lowercase)
    return (
        stripped.where(F.length("line") >= min_chars)
        .withColumn("line", folded)
        .select("doc", "twin", "at", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"))
    )


def drop_shared_lines(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """``key``, ``text`` without its shared lines, ``n_lines`` before dropping
    and ``n_dropped``.  Other columns are left out, whatever their names.

    Lines end at ``\\n``.  They are compared without blanks at either end and
    without the case of A to Z.  A line of ``min_chars`` or more found in
    ``min_documents`` or more documents is shared.  A null or empty text is one
    empty line.  Rows that repeat a key are one document, as are rows without a
    key; that one comes before all others.  Repeated rows stay repeated, and an
    empty table gives an empty one.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "lines")
    hashes = _line_hashes(docs, key, text, min_chars)
    # A struct counts a missing key, which a plain distinct count leaves out.
    shared = hashes.groupBy("h1", "h2").agg(F.count_distinct(F.struct("doc")).alias("n"), F.max("doc").alias("last"))
    shared.where(F.col("n") >= min_documents).drop("n").write.parquet(f"{folder}/shared")
    # Stored first, so that the joins know the size of what they broadcast and
    # can split a line that a large part of all documents hold.
    dropped = hashes.join(read_table(spark, f"{folder}/shared"), ["h1", "h2"]).where(~F.col("doc").eqNullSafe(F.col("last")))
    dropped.groupBy("doc", "twin").agg(F.collect_set("at").alias("gone")).write.parquet(f"{folder}/dropped")
    gone = read_table(spark, f"{folder}/dropped")

    rows = docs.select(F.col(key).alias("doc0"), F.xxhash64(text).alias("twin0"), _lines(text).alias("lines"))
    same = F.col("doc0").eqNullSafe(F.col("doc")) & (F.col("twin0") == F.col("twin"))
    # Sorted by place, a dropped line follows the mark of its own place.
    marked = F.concat(
        F.transform("gone", lambda at: F.struct(at.alias("at"), F.lit(None).cast("string").alias("line"))),
        F.transform("lines", lambda line, at: F.struct(at.alias("at"), line.alias("line"))),
    )
    joined = rows.join(gone, same, "left").select(
        "doc0", "lines", "gone", F.when(F.col("gone").isNotNull(), F.sort_array(marked)).alias("marked")
    )
    kept = F.filter(
        "marked",
        lambda x, i: x["line"].isNotNull() & ~F.coalesce(F.get("marked", i - 1)["at"] == x["at"], F.lit(False)),
    )
    left = F.when(F.col("gone").isNull(), F.col("lines")).otherwise(F.transform(kept, lambda x: x["line"]))
    return joined.select(
        F.col("doc0").alias(key),
        F.array_join(left, "\n").alias(text),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its line counts and a digest of the text that stays."""
    docs = read_table(spark, f"{tables_dir}/documents.parquet", ["doc_id", "text"])
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
