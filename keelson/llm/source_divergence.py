"""How far the sources of each language differ in the words they use.

Words are counted per group, a language and source.  The counts form a sparse
matrix of groups by terms.  Two groups are compared over all terms of their
language, but only cells that hold a count are visited: a quadtree over the
matrix skips quadrants that are zero for both groups, and the terms in them all
cost the same, so they are priced at once.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from keelson.session import new_work_dir
from keelson.sources.tables import read_table

MIN_DOCUMENTS = 10  # documents of a language that a term needs
TOP_TERMS = 10
SCALE = 1_000_000_000  # shares are whole numbers of this part
_TERM = re.compile(rb"[a-z\x80-\xff]+")  # over UTF-8 in lower case
_HELD_TERMS = 200_000  # a task passes its counts on beyond that many
_GROUPS, _TERMS = 64, 512  # groups and terms in a tile of the matrix, about
_COUNTS = "lang string, source string, term string, n long, docs long"
_COUNT_NAMES = [column.split()[0] for column in _COUNTS.split(", ")]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every term per group.  The empty term counts
    all documents, so that a group without terms is known as well."""
    words: dict[tuple, Counter] = defaultdict(Counter)
    docs: dict[tuple, Counter] = defaultdict(Counter)

    def rows() -> Iterator[pa.RecordBatch]:
        for group, own in docs.items():
            counts = [words[group][term] for term in own]
            columns = [pa.array([name] * len(own), pa.string()) for name in group]
            columns += [pa.array(own, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(own.values(), pa.int64())], _COUNT_NAMES)
        words.clear()
        docs.clear()

    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
            found = _TERM.findall(text.lower())
            words[lang, source].update(found)
            docs[lang, source].update({b"", *found})
        if sum(map(len, docs.values())) > _HELD_TERMS:
            yield from rows()
    yield from rows()


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, its occurrences ``n`` and its ``docs``.

    Terms are runs of the letters A to Z, in lower case, and of characters
    beyond ASCII.  The empty term stands for the documents themselves.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")], text.alias("text"))
    found = rows.mapInArrow(_count, _COUNTS)
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term with ``n`` of ``total`` occurrences, from 1 up.
    Decimals keep it exact for any count."""
    whole = (total + 2 * terms).cast("decimal(19,0)")
    part = F.lit(SCALE).cast("decimal(10,0)") * (n + 2).cast("decimal(19,0)")
    return F.call_function("div", part, F.when(whole > 0, whole)) + 1


def _gap(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def visited_gaps(shares: np.ndarray, unseen: np.ndarray, split: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Per pair of rows, the summed gaps over terms that either row holds, and
    the number of these terms.

    ``shares`` has a row per group and a column per term, 0 where the group
    lacks the term; its share is then that in ``unseen``.  With ``split``, only
    pairs of a row before it and a row from it on are compared.
    """
    n = len(shares)
    depth = max(n - 1, 1).bit_length()
    side = 1 << depth
    width = -(-shares.shape[1] // side) * side
    held = [np.zeros((side, width), bool)]
    held[0][:n, : shares.shape[1]] = shares > 0
    first, last = np.arange(side), np.arange(side)  # rows below each node
    rows = [(first, last)]
    for _ in range(depth):
        at = held[-1]
        held.append(at.reshape(len(at) // 2, 2, -1, 2).any((1, 3)))
        first, last = first[::2], last[1::2]
        rows.append((first, last))
    a = b = np.zeros(width // side, np.int64)
    c = np.arange(width // side)
    for level in range(depth, -1, -1):
        if level < depth:  # each quadrant pair has eight pairs of children
            step = np.arange(8)
            a, b, c = ((2 * x[:, None] + (step >> k & 1)).ravel() for x, k in ((a, 0), (b, 1), (c, 2)))
        first, last = rows[level]
        wanted = (first[b] < n) & (held[level][a, c] | held[level][b, c])
        wanted &= (first[a] < split) & (last[b] >= split) if split else first[a] < last[b]
        a, b, c = a[wanted], b[wanted], c[wanted]
    p, q = shares[a, c], shares[b, c]
    p, q = np.where(p > 0, p, unseen[a]), np.where(q > 0, q, unseen[b])
    gaps, seen = np.zeros((n, n), np.int64), np.zeros((n, n), np.int64)
    np.add.at(gaps, (a, b), (p - q) ** 2 // (p + q))
    np.add.at(seen, (a, b), 1)
    return gaps, seen


def _tile_gaps(tile: pd.DataFrame) -> pd.DataFrame:
    """Compare the groups of one tile, or those of one row of tiles with those
    of another."""
    groups = tile.drop_duplicates("source").sort_values(["own", "source"])
    source = groups["source"].to_numpy()
    row = pd.Series(np.arange(len(groups)), source)
    # Terms used by the same groups lie side by side, which widens zero quadrants.
    spread = tile.groupby("term")["source"].agg(["size", "min"]).sort_values(["size", "min"])
    column = pd.Series(np.arange(len(spread)), spread.index)
    shares = np.zeros((len(groups), len(spread)), np.int64)
    shares[row[tile["source"]].to_numpy(), column[tile["term"]].to_numpy()] = tile["share"]
    crossed = tile["low"].iloc[0] != tile["high"].iloc[0]
    split = int((groups["own"] == tile["low"].iloc[0]).sum()) if crossed else 0
    gaps, seen = visited_gaps(shares, groups["unseen"].to_numpy(), split)
    if crossed and not split:  # no groups on one side
        seen[:] = 0
    a, b = np.nonzero(seen)
    return pd.DataFrame(
        {"lang": tile["lang"].iloc[0], "source": source[a], "item": source[b], "gaps": gaps[a, b], "seen": seen[a, b]}
    )


def divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Per group (``lang`` and ``source``), how far every other source of the
    language lies from it (part ``pair``) and its most typical terms against the
    whole language (part ``term``, up to ``top_terms``).

    Only terms in ``min_documents`` or more documents of the language count.
    The value of a term is the squared difference of its two shares over their
    sum, in billionths.  Missing languages, sources and texts are empty ones;
    other columns are ignored.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "terms")
    count_terms(docs).write.parquet(f"{folder}/counts")
    counts = read_table(spark, f"{folder}/counts")

    in_lang = counts.where("term <> ''").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
    in_lang.where(F.col("docs") >= min_documents).drop("docs").write.parquet(f"{folder}/kept")
    kept = read_table(spark, f"{folder}/kept")
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    counts.join(kept, ["lang", "term"]).drop("docs").write.parquet(f"{folder}/cells")
    cells = read_table(spark, f"{folder}/cells")
    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (
        counts.where("term = ''").select("lang", "source")
        .join(langs, "lang", "left").join(totals, ["lang", "source"], "left")
        .fillna(0, ["terms", "lang_total", "total"])
    )
    sources = groups.groupBy("lang").agg(F.count("*").alias("sources"))
    n_rows, own = F.greatest(F.ceil(F.col("sources") / _GROUPS), F.lit(1)), F.pmod(F.xxhash64("source"), F.col("n_rows"))
    groups.join(sources, "lang").withColumn("n_rows", n_rows).withColumn("own", own).withColumn(
        "unseen", _share(F.lit(0), F.col("total"), F.col("terms"))
    ).write.parquet(f"{folder}/groups")
    groups = read_table(spark, f"{folder}/groups")
    shares = cells.join(groups, ["lang", "source"]).withColumn("share", _share(F.col("n"), F.col("total"), F.col("terms")))

    typical = (
        shares.withColumn("of_lang", _share(F.col("lang_n"), F.col("lang_total"), F.col("terms")))
        .where("share > of_lang")
        .select("lang", "source", F.col("term").alias("item"), _gap(F.col("share"), F.col("of_lang")).alias("value"))
    )
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(by_value)
    typical = typical.withColumn("rank", rank).where(F.col("rank") <= top_terms)
    pairs = _pair_gaps(groups, shares).withColumn("rank", rank)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (
        pairs.withColumn("part", F.lit("pair")).select(*columns)
        .unionByName(typical.withColumn("part", F.lit("term")).select(*columns))
    )


def _pair_gaps(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """The value of every ordered pair of sources within a language."""
    n_terms = F.greatest(F.ceil(F.col("terms") / _TERMS), F.lit(1))
    columns = ["lang", "source", "own", "n_rows", "unseen", "term", "share", "block"]
    cells = shares.withColumn("block", F.pmod(F.xxhash64("term"), n_terms)).select(*columns)
    # Every group is in all blocks of terms, also in those where it has none.
    empty = groups.where("terms > 0").select(
        "*", F.lit("").alias("term"), F.lit(0).cast("long").alias("share"),
        F.explode(F.sequence(F.lit(0).cast("long"), n_terms - 1)).alias("block"),
    )
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_rows") - 1))
    tiles = (
        cells.unionByName(empty.select(*columns))
        .withColumn("other", other)
        .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
        .drop("other", "n_rows")
    )
    visited = tiles.groupBy("lang", "low", "high", "block").applyInPandas(
        _tile_gaps, "lang string, source string, item string, gaps long, seen long"
    )
    visited = visited.groupBy("lang", "source", "item").agg(F.sum("gaps").alias("gaps"), F.sum("seen").alias("seen"))
    both = visited.unionByName(
        visited.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "gaps", "seen")
    )
    left = groups.select("lang", "source", "own", "terms", "unseen", other.alias("tile"))
    right = groups.select(
        "lang", F.col("source").alias("item"), F.col("own").alias("tile"), F.col("unseen").alias("item_unseen"),
        other.alias("own"),
    )
    pairs = left.join(right, ["lang", "own", "tile"]).where("source <> item").join(both, ["lang", "source", "item"], "left")
    unseen = (F.col("terms") - F.coalesce("seen", F.lit(0))) * _gap(F.col("unseen"), F.col("item_unseen"))
    value = F.when(F.col("terms") > 0, F.coalesce("gaps", F.lit(0)) + unseen).otherwise(0)
    return pairs.select("lang", "source", "item", value.cast("long").alias("value"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of all documents differ, with their typical terms."""
    return divergence(read_table(spark, f"{tables_dir}/documents.parquet", ["lang", "source", "text"]))
