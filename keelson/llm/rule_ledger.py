"""Quality rules kept as a bitmask ledger.

Every rule is evaluated once per document.  The ledger stores the measurements
and one failure bit per rule, so a new policy (a choice of rules) or an
ablation (what if one rule were dropped?) only needs integer operations on the
ledger and never reads the texts again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.columns import unused
from keelson.sources.tables import read_table

# Rules in bit order: bit i is set when rule i fails.  Append new rules at the
# end, so that the bits of stored ledgers keep their meaning.
RULES: tuple[tuple[str, str], ...] = (
    ("few_words", "n_words < 50"),
    ("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    ("symbols", "100 * n_symbols > 30 * n_words"),
    ("repeated_lines", "100 * n_dup_lines > 50 * n_lines"),
)
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Policy:
    """A named, versioned choice of rules; a document failing any of them goes."""

    name: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        bits = {rule: 1 << i for i, (rule, _) in enumerate(RULES)}
        return sum(bits[rule] for rule in set(self.rules))


BASE = Policy("base", ("few_words", "repeated_words"))
STANDARD_V1 = Policy("standard_v1", tuple(name for name, _ in RULES))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, with the measurements the rules read.

    Words are runs of characters other than the six ASCII blanks.  A null text
    counts as empty: every measurement is 0.  ``n_repeat_words`` counts the
    words inside three-word windows that occur twice or more in the text; the
    windows are compared by 64-bit hash, and only a text that repeats one pays
    for the sort that brings equal windows together.
    """
    # The other columns travel in a struct, where no name can clash.
    others = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in (text.lower(), *MEASURES)]
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))
    words = F.filter(F.split(body, "[\\x20\\x09-\\x0D]+"), lambda w: w != "")
    out = docs.select(
        F.struct(F.lit(0).alias(unused(docs, "_")), *others).alias("_others"),
        F.regexp_count(body, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        lines.alias("_lines"),
        words.alias("_words"),
    )
    w = F.col("_words")
    windows = F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
        lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)),
    )
    out = out.select(
        "*",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("_windows"),
    ).drop("_words", "_lines")
    h = F.col("_windows")
    by_hash = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
    repeats = F.size(F.array_distinct(h)) < F.size(h)
    out = out.withColumn("_sorted", F.when(repeats, by_hash)).drop("_windows")
    out = out.withColumn("n_repeat_words", _covered_words(F.col("_sorted")))
    names = [c for c in docs.columns if c.lower() not in (text.lower(), *MEASURES)]
    return out.select(*[F.col("_others").getField(c).alias(c) for c in names], *MEASURES)


def _covered_words(ordered: Column) -> Column:
    """Positions covered by windows that equal a neighbour in hash order."""

    def same(x: Column, k: Column) -> Column:
        return F.coalesce(F.get(ordered, k)["h"] == x["h"], F.lit(False))

    repeated = F.filter(ordered, lambda x, k: same(x, k - 1) | same(x, k + 1))
    positions = F.flatten(F.transform(repeated, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))
    return F.when(ordered.isNull(), 0).otherwise(F.size(F.array_distinct(positions))).cast("long")


def build_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per document: its other columns, the measurements and
    ``failed_bits``, where bit i is set when rule i of ``RULES`` fails.

    Columns of ``docs`` that share a measurement's name are replaced.  Repeated
    rows stay repeated; an empty table gives an empty ledger.
    """
    kept = [c for c in docs.columns if c.lower() not in (*MEASURES, "failed_bits")]
    bits = [F.when(F.expr(rule), 1 << i).otherwise(0) for i, (_, rule) in enumerate(RULES)]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measure(docs.select(*kept), text).withColumn("failed_bits", failed.cast("long"))


def passes(policy: Policy) -> Column:
    """Whether a ledger row passes ``policy``."""
    return F.col("failed_bits").bitwiseAND(F.lit(policy.mask)) == 0


def ablations(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Per rule of ``policy``: documents failing it, and documents that only it
    rejects, which are those that would return if it were dropped.

    The ledger first shrinks to one count per bit pattern.
    """
    patterns = (
        ledger.groupBy(F.col("failed_bits").bitwiseAND(F.lit(policy.mask)).alias("bits"))
        .agg(F.count("*").alias("n"))
    )
    rules = F.array(
        *[
            F.struct(F.lit(name).alias("rule"), F.lit(1 << i).cast("long").alias("bit"))
            for i, (name, _) in enumerate(RULES)
            if name in policy.rules
        ]
    )
    n_if = lambda cond: F.sum(F.when(cond, F.col("n")).otherwise(0))
    return (
        patterns.select("bits", "n", F.explode(rules).alias("r"))
        .groupBy("r.rule")
        .agg(
            n_if(F.col("bits").bitwiseAND(F.col("r.bit")) != 0).alias("n_failed"),
            n_if(F.col("bits") == F.col("r.bit")).alias("n_only_this"),
        )
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements and verdict of the standard policy for every document."""
    docs = read_table(spark, f"{tables_dir}/documents.parquet", ["doc_id", "text"])
    return build_ledger(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(BASE)).alias("base_failed"),
        passes(STANDARD_V1).alias("kept"),
        "failed_bits",
    )
