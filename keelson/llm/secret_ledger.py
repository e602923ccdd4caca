"""Secret scans over every version of every file, each content scanned once.

A version's text is addressed by its SHA-256 digest (its blob).  A ledger on
shared storage records which rules have read which blob and what they found.
A scan reads only the blobs that some current rule has not seen, with only
those rules, and then joins the findings back to every path holding the blob.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.session import new_work_dir
from keelson.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret.  ``hints`` are lower-case strings of which a match must
    contain one; they spare most texts the pattern.  ``min_length`` applies to
    ``group`` of the leftmost non-overlapping matches, after matching.  Raise
    ``version`` with any change, so that old blobs are read again."""

    kind: str
    version: int
    pattern: str
    hints: tuple[str, ...] = ()
    group: int = 0
    min_length: int = 0
    flags: int = 0

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"

    def spans(self, text: str, lowered: str) -> Iterator[tuple[int, int]]:
        if self.hints and not any(h in lowered for h in self.hints):
            return
        for m in re.finditer(self.pattern, text, self.flags | re.ASCII):
            if len(m[self.group]) >= self.min_length:
                yield m.span()


RULES: tuple[Rule, ...] = (
    Rule(
        "assign", 1,
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        ("passw", "secret", "token", "api"), group=2, min_length=8, flags=re.IGNORECASE,
    ),
    Rule("access", 1, r"AKIA[A-Z0-9]+", ("akia",), min_length=16),
    # Runs of hex digits are matched greedily, so a run of 32 or more is one match.
    Rule("hex", 1, r"[0-9a-f]{32,}"),
    Rule(
        "private_key", 1,
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[^-]*(?:-----END [A-Z ]*PRIVATE KEY-----)?",
        ("private key-----",),
    ),
    Rule("host_token", 1, r"(?:gh[opsur]_[A-Za-z0-9]{36,}|glpat-[\w-]{20,}|xox[abprs]-[\w-]{10,})",
         ("gho_", "ghp_", "ghs_", "ghu_", "ghr_", "glpat-", "xox")),
    Rule("web_token", 1, r"eyJ[\w-]{10,}\.eyJ[\w-]{10,}\.[\w-]{10,}", ("eyj",)),
    Rule("url_login", 1, r"[a-z][a-z0-9+.-]{1,20}://[^\s/:@]{1,200}:[^\s/:@]{3,200}@", ("://",)),
)
SPAN = "struct<rule:string,start:int,end:int>"


def _scanner(rules: Sequence[Rule]):
    by_key = {r.key: r for r in rules}

    @F.pandas_udf(f"array<{SPAN}>")
    def scan(texts: pd.Series, due: pd.Series) -> pd.Series:
        found = []
        for text, keys in zip(texts, due):
            lowered = text.lower()
            found.append([(k, *span) for k in keys for span in by_key[k].spans(text, lowered)])
        return pd.Series(found, dtype=object)

    return scan


def _stored(spark: SparkSession, ledger: str) -> DataFrame | None:
    """The ledger, one row per blob, or None before the first scan."""
    try:
        rows = spark.read.parquet(ledger)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return rows.groupBy("blob").agg(
        F.array_distinct(F.flatten(F.collect_list("rules"))).alias("rules"),
        F.array_distinct(F.flatten(F.collect_list("spans"))).alias("spans"),
    )


def scan_new_blobs(
    versions: DataFrame, ledger: str, rules: Sequence[Rule] = RULES, text: str = "text"
) -> None:
    """Scan what the ledger lacks: each unseen pair of a blob and a rule.

    A null text counts as empty.  A scan that fails leaves the ledger as it
    was, and a repeated scan adds nothing.
    """
    spark = versions.sparkSession
    body = F.coalesce(F.col(text), F.lit(""))
    blobs = versions.select(F.unhex(F.sha2(body, 256)).alias("blob"), body.alias("body"))
    keys = F.array(*[F.lit(r.key) for r in rules])
    stored = _stored(spark, ledger)
    if stored is None:
        due = blobs.dropDuplicates(["blob"]).withColumn("rules", keys)
    else:
        # Known blobs leave before their texts are shuffled with the new ones.
        seen = stored.select("blob", F.col("rules").alias("known"))
        due = (
            blobs.join(seen, "blob", "left")
            .withColumn("rules", F.array_except(keys, F.coalesce("known", F.array().cast("array<string>"))))
            .where(F.size("rules") > 0)
            .drop("known")
            .dropDuplicates(["blob"])
        )
    (
        due.select("blob", "rules", _scanner(rules)("body", "rules").alias("spans"))
        .write.mode("append").parquet(ledger)
    )


def scan_versions(
    versions: DataFrame, ledger: str, rules: Sequence[Rule] = RULES, text: str = "text"
) -> DataFrame:
    """Every row of ``versions`` without its text, with ``spans``: what the
    current rules find in it, by start and then in the order of ``rules``.

    Spans count code points and exclude their end.  A text without findings has
    an empty array.  Existing columns named blob or spans are replaced.
    """
    scan_new_blobs(versions, ledger, rules, text)
    stored = _stored(versions.sparkSession, ledger)
    rank = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (r.key, i)])
    ordered = F.array_sort(
        F.transform(
            F.filter("spans", lambda s: F.map_contains_key(rank, s["rule"])),
            lambda s: F.struct(
                s["start"].alias("start"),
                F.element_at(rank, s["rule"]).alias("rank"),
                F.substring_index(s["rule"], "@", 1).alias("kind"),
                s["end"].alias("end"),
            ),
        )
    )
    found = stored.select("blob", ordered.alias("spans")).where(F.size("spans") > 0)
    none = F.array().cast(found.schema["spans"].dataType)
    # Stored, so that the join can split a text that many paths hold.
    folder = new_work_dir(versions.sparkSession, "findings")
    found.write.parquet(folder)
    found = read_table(versions.sparkSession, folder)
    paths = versions.select(
        *[c for c in versions.columns if c.lower() not in (text.lower(), "blob", "spans")],
        F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256)).alias("blob"),
    )
    return paths.join(found, "blob", "left").withColumn("spans", F.coalesce("spans", none))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str, ledger: str | None = None) -> DataFrame:
    """Secrets of every document: counts and a digest of the three basic kinds,
    and the spans of all kinds.  Pass a lasting ``ledger`` folder to make later
    runs read only new texts."""
    docs = read_table(spark, f"{tables_dir}/documents.parquet", ["doc_id", "text"])
    found = scan_versions(docs, ledger or new_work_dir(spark, "secrets"))
    spans = F.col("spans")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    basic = F.filter(spans, lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(span_text(basic), 256).alias("base_sha256"),
        span_text(spans).alias("spans"),
    )
