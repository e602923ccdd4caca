"""A corpus made ready for training: documents pass five stages in turn.

Toxic documents go first, then all but one of each group of near-duplicates,
then documents that give benchmark items away.  What remains has its personal
data replaced and is encoded into token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm import decontaminate, near_dup, piece_codec, surrogates, toxicity
from keelson.llm.columns import unused
from keelson.session import new_work_dir
from keelson.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score below one half."""
    labels = read_table(spark, f"{sf_dir}/labels.parquet", ["doc_id", "toxic"])
    lexicon = toxicity.learn_lexicon(toxicity.labelled_texts(docs, labels))
    score = unused(docs, "score")
    return toxicity.score_texts(docs, lexicon, into=score).where(F.col(score) < 0.5).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the least id.

    Ids may repeat or be null, so rows get a key of their own.  It is stored,
    as a second reading could number them differently.
    """
    folder, row = new_work_dir(spark, "numbered"), unused(docs, "row")
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(f"{folder}/rows")
    rows = read_table(spark, f"{folder}/rows")
    groups = near_dup.near_duplicates(rows.select(row, "text"), key=row)
    kept = (
        rows.select(row, "doc_id")
        .join(groups, row)
        .groupBy("component_id")
        .agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", F.col(row))).alias("least"))
    )
    return rows.join(kept.select(F.col("least")[row].alias(row)), row, "left_semi").select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that give no benchmark item away."""
    items = read_table(spark, f"{sf_dir}/benchmark.parquet")
    leaks = unused(docs, "leaks")
    return decontaminate.leaked_items(docs, items, into=leaks).where(F.size(leaks) == 0).drop(leaks)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str, secret: bytes = b"change me") -> DataFrame:
    """All documents, with surrogates for personal data."""
    return surrogates.replace_entities(docs, secret)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with packed token ids and the ends of their byte spans."""
    return piece_codec.encode_texts(docs, piece_codec.model_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_leaks),
    ("personal_data", replace_personal_data),
    ("piece_ids", encode),
]


def run(spark: SparkSession, sf_dir: str, secret: bytes = b"change me") -> DataFrame:
    """Apply all stages to the documents.

    Rows without a text or with an empty one pass every stage as they are.
    Repeated texts are near-duplicates, so one row of them stays.  Ids may repeat
    or be missing.  Other columns are kept, whatever their names, but for ``ids``
    and ``ends``, which the encoding adds.  Without documents the result is empty.

    Each stage's result is stored before
    the next one reads it, so a lost executor costs at most one stage.

    Who knows ``secret`` can test guesses at replaced names and numbers: pass
    your own."""
    docs = read_table(spark, f"{sf_dir}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        own = {"secret": secret} if stage is replace_personal_data else {}
        stage(spark, docs, sf_dir, **own).write.parquet(f"{folder}/{name}")
        docs = read_table(spark, f"{folder}/{name}")
    return docs
