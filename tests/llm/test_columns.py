"""Columns whose names the operators use themselves neither clash nor change."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from keelson.llm import (
    decontaminate, language_spans, near_dup, piece_codec, rule_ledger, secret_ledger, shuffle_shards, surrogates, toxicity,
)

HELPERS = (
    "_words", "_lines", "_sorted", "_windows", "_others", "_", "bucket", "_bucket", "offset", "_row", "row", "_SCORE", "Leaks",
    "_leaks", "digest", "found", "_known", "Entities", "text_hash", "_source", "id", "n", "item", "kind", "component_id",
)
# Made-up texts.
TEXTS = ["Mr Berg said yes", "Mr Berg said yes", None, "", "one two three four five six seven"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    return rows.select("*", *[F.lit(i).alias(name) for i, name in enumerate(HELPERS)])


def unchanged(df, n=len(TEXTS)):
    rows = df.collect()
    assert len(rows) == n
    assert all(tuple(r[c] for c in HELPERS) == tuple(range(len(HELPERS))) for r in rows)


def test_operators_leave_other_columns_alone(spark, docs, work_dir):
    items = spark.createDataFrame([(1, "one two three four five six seven")], "item_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(5)], "doc_id long, toxic int")
    unchanged(rule_ledger.build_ledger(docs.withColumn("N_WORDS", F.lit(1))))
    unchanged(secret_ledger.scan_versions(docs.withColumn("SPANS", F.lit(1)), f"{work_dir}/ledger"))
    unchanged(surrogates.replace_entities(docs, b"k"))
    unchanged(toxicity.score_texts(docs, toxicity.learn_lexicon(toxicity.labelled_texts(docs, labels))))
    model = language_spans.learn_model(docs.withColumn("lang", F.lit("en")))
    unchanged(language_spans.label_languages(docs, model))
    unchanged(decontaminate.leaked_items(docs, items, into="given_away"))
    unchanged(shuffle_shards.write_shuffled(docs, f"{work_dir}/shards", "doc_id", "text"))
    unchanged(piece_codec.encode_texts(docs, piece_codec.model_path()))
    assert near_dup.near_duplicates(docs).count() == len(TEXTS)


def test_the_pipeline_keeps_clean_rows_and_other_columns(spark, docs, work_dir):
    docs.write.parquet(f"{work_dir}/documents.parquet")
    items = spark.createDataFrame([(1, "one two three four five six seven")], "item_id long, text string")
    items.write.parquet(f"{work_dir}/benchmark.parquet")
    spark.createDataFrame([(0, 0)], "doc_id long, toxic int").write.parquet(f"{work_dir}/labels.parquet")
    done = corpus_pipeline.run(spark, work_dir, b"a secret made up for the test")
    unchanged(done, 3)
    kept = {r.doc_id: r for r in done.collect()}
    # One of two copies goes, and the benchmark item; empty texts stay.
    assert set(kept) == {0, 2, 3} and "Berg" not in kept[0].text and kept[2].text is None
    docs.limit(0).write.parquet(f"{work_dir}/none/documents.parquet")
    for name in ("benchmark", "labels"):
        spark.read.parquet(f"{work_dir}/{name}.parquet").write.parquet(f"{work_dir}/none/{name}.parquet")
    assert corpus_pipeline.run(spark, f"{work_dir}/none").count() == 0
