"""Finding benchmark items inside documents, also in another order of passages.

Greedy string tiling: documents and items that share a seed (a run of five
words) are compared by repeatedly marking their longest common run of words
that are still unmarked.  The share of an item's words that end up marked says
how much of it the document gives away, whatever the order of the parts.

Spark joins the hashed seeds of documents and items; only pairs that share
enough of them are tiled.  A bitmap of the items' seeds, of one size for any
benchmark, keeps nearly all other seeds of the documents out of that join.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.columns import unused
from keelson.session import new_work_dir
from keelson.sources.tables import read_table

SEED_WORDS = 5
COVERAGE = 0.5
FOUND = "array<struct<item_id:bigint,coverage:double,n_tiles:int>>"
_BITS = 26  # the bitmap takes 8 MB
_TOGETHER = 500  # texts hashed at once
_BASE = np.uint64(0x9E3779B97F4A7C15)
# Scripts that put no blanks between words: Thai, Lao, Burmese, Khmer, kana and
# Chinese characters.  Each of their characters is a word of its own.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff"
_WORD = re.compile(rf"[^\W{_UNSPACED}]+|[{_UNSPACED}]|\n")


class _WordIds(dict):
    """A number for every word, the same on all machines; 0 for a line's end."""

    def __missing__(self, word: str) -> int:
        if len(self) > 200_000:
            self.clear()
        self[word] = own = 0 if word == "\n" else xxhash.xxh64_intdigest(word) | 1
        return own


_IDS = _WordIds()


def _found(text: str | None) -> list[str]:
    return _WORD.findall(text.lower()) if text else []


def word_ids(text: str | None) -> np.ndarray:
    """The words of a text as numbers."""
    return np.array([_IDS[w] for w in _found(text) if w != "\n"], np.uint64)


def _runs(ids: np.ndarray, n: int) -> np.ndarray:
    """Karp-Rabin hash of every run of ``n`` words."""
    out = np.full(max(len(ids) - n + 1, 0), n, np.uint64)
    for k in range(n):
        out = out * _BASE + ids[k : k + len(out)]
    return out ^ (out >> np.uint64(31))


def seeds(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of five words, and of whole lines with fewer, each with
    the place of its text.  All texts are hashed in the same few operations."""
    found, sizes = [], []
    for text in texts:
        own = _found(text)
        own.append("\n")
        found += own
        sizes.append(len(own))
    ids = np.fromiter(map(_IDS.__getitem__, found), np.uint64, len(found))
    owner, words = np.repeat(np.arange(len(texts)), sizes), ids != 0
    line_ends = np.flatnonzero(~words)
    length = np.diff(line_ends, prepend=-1) - 1
    start = np.cumsum(length) - length  # of each line, among the words
    line_owner, owner, ids = owner[line_ends], owner[words], ids[words]
    runs = _runs(ids, SEED_WORDS)
    whole = owner[: len(runs)] == owner[len(owner) - len(runs) :]
    hashes, owners = [runs[whole]], [owner[: len(runs)][whole]]
    for n in range(1, SEED_WORDS):
        short = length == n
        hashes.append(_runs(ids, n)[start[short]])
        owners.append(line_owner[short])
    return np.concatenate(owners), np.concatenate(hashes).view(np.int64)


def tile(item: np.ndarray, doc: np.ndarray, at_item: np.ndarray, at_doc: np.ndarray) -> tuple[int, int]:
    """Words of ``item`` covered by greedy tiles, and the number of tiles.

    ``at_item`` and ``at_doc`` are the positions of all equal seeds.
    """
    # Seeds next to each other on a diagonal form one maximal run.
    order = np.lexsort([at_item, at_doc - at_item])
    i, j = at_item[order], at_doc[order]
    new = np.flatnonzero((np.diff(i) != 1) | (np.diff(j) != 1)) + 1
    first = np.concatenate([[0], new])
    length = np.diff(np.concatenate([first, [len(i)]])) + SEED_WORDS - 1
    runs = [(-int(n), int(a), int(b)) for n, a, b in zip(length, i[first], j[first])]
    heapq.heapify(runs)
    in_item, in_doc = np.zeros(len(item), bool), set()
    covered = tiles = 0
    while runs and covered + SEED_WORDS <= len(item):
        n, a, b = heapq.heappop(runs)
        n = -n
        free = [not in_item[a + k] and b + k not in in_doc for k in range(n)]
        if all(free):
            in_item[a : a + n] = True
            in_doc.update(range(b, b + n))
            covered, tiles = covered + n, tiles + 1
            continue
        # What is left of a run competes again with its own length.
        start = None
        for k, ok in enumerate([*free, False]):
            if ok and start is None:
                start = k
            elif not ok and start is not None:
                if k - start >= SEED_WORDS:
                    heapq.heappush(runs, (start - k, a + start, b + start))
                start = None
    return covered, tiles


def cover(item: np.ndarray, doc: np.ndarray) -> tuple[int, int]:
    """Words of ``item`` that its greedy tiles in ``doc`` cover, and their number."""
    own, other = _runs(item, SEED_WORDS), _runs(doc, SEED_WORDS)
    order = np.argsort(other, kind="stable")
    low, high = (np.searchsorted(other[order], own, side) for side in ("left", "right"))
    n = high - low
    if not n.sum():
        return 0, 0
    hit = np.repeat(low, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    return tile(item, doc, np.repeat(np.arange(len(own)), n), order[hit])


def _tiled(items: pd.Series, texts: pd.Series) -> pd.DataFrame:
    out = []
    for item, text in zip(items, texts):
        own = word_ids(item)
        # A shorter item has no seed but itself, so that the join found it whole.
        covered, tiles = cover(own, word_ids(text)) if len(own) >= SEED_WORDS else (len(own), 1)
        out.append((covered / len(own), tiles))
    return pd.DataFrame(out, columns=["coverage", "n_tiles"])


def _item_seeds(items: DataFrame) -> DataFrame:
    """``item`` and ``seed`` of every item; one under five words is a single seed."""

    @F.pandas_udf("struct<n_words:int,seeds:array<bigint>>")
    def hashed(texts: pd.Series) -> pd.DataFrame:
        ids = [word_ids(t) for t in texts]
        found = [np.unique(_runs(own, min(len(own), SEED_WORDS))).view(np.int64) if len(own) else [] for own in ids]
        return pd.DataFrame({"n_words": [len(own) for own in ids], "seeds": found})

    return items.withColumn("own", hashed("text")).select("item", "own.n_words", F.explode("own.seeds").alias("seed"))


def _bitmap(item_seeds: DataFrame) -> np.ndarray:
    """A bit for every value that the lowest bits of an item's seed take."""
    place = F.col("seed").bitwiseAND(F.lit((1 << _BITS) - 1)) + 1
    parts = item_seeds.groupBy(F.bitmap_bucket_number(place).alias("k")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    out = np.zeros(1 << _BITS - 3, np.uint8)
    for row in parts.toLocalIterator():
        at = (row.k - 1) * len(row.bits)
        out[at : at + len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return out


def _doc_seeds(texts: DataFrame, bitmap: np.ndarray) -> DataFrame:
    """``doc`` and those of its seeds that an item may have."""
    shared = texts.sparkSession.sparkContext.broadcast(bitmap)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, _TOGETHER):
                part = batch.slice(at, _TOGETHER)
                owner, own = seeds(part.column(1).to_pylist())
                place = own & ((1 << _BITS) - 1)
                held = bits[place >> 3] >> (place & 7).astype(np.uint8) & 1 == 1
                docs = part.column(0).take(pa.array(owner[held]))
                yield pa.RecordBatch.from_arrays([docs, pa.array(own[held])], ["doc", "seed"])
        _IDS.clear()  # the Python process lives on and serves other stages

    return texts.mapInArrow(find, "doc binary, seed bigint")


def leaked_items(
    docs: DataFrame, items: DataFrame, coverage: float = COVERAGE, text: str = "text", into: str = "leaks"
) -> DataFrame:
    """``docs`` with an array ``into``: the items of which it holds at least ``coverage``,
    with the share covered and the number of tiles.

    Words are compared in lower case without punctuation.  An item of fewer than
    five words could stand in a text by chance, so it is found only where it makes
    up a whole line.  Null and empty texts and items hold nothing; without items
    every array is empty.  Repeated rows stay repeated, and ``into`` replaces a
    column of that name.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "leaks")

    def keep(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    items = items.select(F.col("item_id").cast("long"), "text").where("text is not null").distinct()
    items = keep(items.withColumn("item", F.monotonically_increasing_id()), "items")
    item_seeds = keep(_item_seeds(items), "item-seeds")
    digest = F.unhex(F.md5(F.col(text)))
    texts = docs.where(F.length(text) > 0).select(digest.alias("doc"), F.col(text).alias("body"))
    found = keep(_doc_seeds(texts, _bitmap(item_seeds)), "seeds").distinct()
    # Tiles lie within the words of shared seeds, so these bound the coverage.
    enough = F.count("*") * SEED_WORDS >= F.lit(coverage) * F.first("n_words")
    pairs = found.join(item_seeds, "seed").groupBy("doc", "item").agg(enough.alias("enough")).where("enough")
    pairs = keep(pairs.select("doc", "item"), "pairs")
    tiled = F.pandas_udf(_tiled, "struct<coverage:double,n_tiles:int>")
    compared = texts.join(pairs, "doc").dropDuplicates(["doc", "item"]).join(items, "item").select("doc", "item_id", tiled("text", "body").alias("t"))
    leaks = F.sort_array(F.collect_list(F.struct("item_id", "t.coverage", "t.n_tiles")))
    own, key = unused(docs, "found"), unused(docs, "digest")
    known = keep(
        compared.where(F.col("t.coverage") >= coverage).groupBy(F.col("doc").alias(key)).agg(leaks.alias(own)), "found"
    )
    others = [F.col(f"`{c}`") for c in docs.columns if c.lower() != into.lower()]
    joined = docs.withColumn(key, digest).join(known, key, "left")
    return joined.select(*others, F.coalesce(own, F.array().cast(FOUND)).alias(into))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that gives a benchmark item away, with the item."""
    docs = read_table(spark, f"{tables_dir}/documents.parquet", ["doc_id", "text"])
    items = read_table(spark, f"{tables_dir}/benchmark.parquet")
    return leaked_items(docs, items).select("doc_id", F.inline("leaks"))
