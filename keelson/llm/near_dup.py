"""Near-duplicate documents by MinHash, as connected groups.

Each document's set of word shingles gets a signature of 64 minima.  Documents
are posted under their first few (coordinate, value) pairs; in each posting
list the other coordinates are compared, and documents that agree in enough of
them are candidates.  Candidates are confirmed on their full sets.

No step emits all pairs of a group.  Equal sets count as one from the start.
Within a list, and later within a group of candidates, documents already
reached from one another are not compared again, so each task returns a
spanning forest; long lists are cut into blocks, and every two blocks meet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import blake2b
from itertools import groupby

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.session import new_work_dir
from keelson.sources.tables import read_table

COORDINATES = 64
# At a similarity of 0.8, two documents share none of the first 8 values with
# probability 3e-6, and fewer than 32 of all 64 with probability 1e-8.
PREFIX = 8
MATCHES = 32
BLOCK = 2048  # documents of a posting list that one task compares with as many others
_CACHED_WORDS = 200_000
_FACTORS = np.random.default_rng(20).integers(1, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class _Hashes(dict):
    """64-bit hashes of words, remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


@lru_cache(maxsize=1)
def _hashes() -> _Hashes:
    return _Hashes()


def shingles(text: str | None, size: int) -> np.ndarray:
    """The set of a text's shingles of ``size`` words, as sorted 64-bit hashes.

    Words are runs without ASCII blanks, with A-Z in lower case.  A shorter text
    has its whole sequence of words as the only shingle, a text without words none.
    """
    known = _hashes()
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    hashes = np.array([known[w] for w in words], np.uint64)
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    n = len(hashes) - size + 1
    out = np.full(n, size, np.uint64)
    for k in range(size):
        out = (out ^ hashes[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    return np.unique(out)


def signature(shingle_set: np.ndarray) -> np.ndarray:
    """Per coordinate the least of the hashed shingles, in 32 bits."""
    least = np.full(COORDINATES, 2**64 - 1, np.uint64)
    for at in range(0, len(shingle_set), 4096):
        np.minimum(least, (shingle_set[at : at + 4096, None] * _FACTORS).min(0), out=least)
    return least >> np.uint64(32)


def fingerprints(docs: DataFrame, size: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: its key, the size of its set, a digest of the set,
    the posting keys, and the signature with one byte per coordinate."""

    @F.pandas_udf("n_shingles long, set_id binary, posts array<long>, signature binary")
    def read(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            out = []
            for t in texts:
                own = shingles(t, size)
                minima = signature(own)
                posts = (minima[:PREFIX] << np.uint64(8)) + np.arange(PREFIX, dtype=np.uint64)
                digest = blake2b(own.tobytes(), digest_size=16).digest()
                out.append((len(own), digest, posts.astype(np.int64), minima.astype(np.uint8).tobytes()))
            yield pd.DataFrame(out, columns=["n_shingles", "set_id", "posts", "signature"])
        _hashes().clear()  # the Python process lives on and serves other stages

    return docs.select(key, read(text).alias("f")).select(F.col(key).alias("id"), "f.*")


def spanning(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """A spanning forest of items 0 to n-1; ``linked(i, others)`` says which of
    the others item i is linked to.  Each item is compared only with items that
    nothing has reached yet."""
    left, edges = np.arange(n), []
    while len(left):
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            own = queue.pop()
            hit = linked(own, left)
            edges += [(own, int(other)) for other in left[hit]]
            queue += left[hit].tolist()
            left = left[~hit]
    return edges


def _groups(batches: Iterator[pd.DataFrame], by: str, values: list[str]) -> Iterator[list[tuple]]:
    """Values of consecutive rows with equal ``by``, across batches."""
    rows = (row for b in batches for row in zip(b[by], *(b[v] for v in values)))
    for _, own in groupby(rows, key=lambda r: r[0]):
        yield [r[1:] for r in own]


def _candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Groups of documents that chains of similar signatures connect."""
    out = []
    for members in _groups(batches, "list", ["id", "signature"]):
        if len(members) < 2:
            continue
        ids = [i for i, _ in members]
        own = np.frombuffer(b"".join(s for _, s in members), np.uint8).reshape(-1, COORDINATES)
        root = np.arange(len(ids))
        for a, b in spanning(len(ids), lambda i, left: (own[left] == own[i]).sum(1) >= MATCHES):
            root[b] = root[a]  # edges lead away from a group's first item
        for r in np.flatnonzero(np.bincount(root) > 1):
            group = sorted(ids[k] for k in np.flatnonzero(root == r))
            # Several lists find the same group; its name makes them equal.
            name = blake2b(np.array(group, np.int64).tobytes(), digest_size=16).digest()
            out += [(name, i) for i in group]
        if len(out) > 10_000:
            yield pd.DataFrame(out, columns=["group", "id"])
            out = []
    yield pd.DataFrame(out, columns=["group", "id"])


def _links(size: int, percent: int):
    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Links between full sets that connect what is similar in each group."""
        for members in _groups(batches, "group", ["id", "text"]):
            ids, sets = [i for i, _ in members], [shingles(t, size) for _, t in members]
            sizes = np.array([len(s) for s in sets])
            codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
            ends = np.cumsum(sizes)
            own = [codes[e - n : e] for e, n in zip(ends, sizes)]
            flags = np.zeros(codes.max() + 1, bool)

            def linked(i: int, left: np.ndarray) -> np.ndarray:
                flags[own[i]] = True
                starts = np.cumsum([0, *sizes[left][:-1]])
                both = np.add.reduceat(flags[np.concatenate([own[k] for k in left])].astype(np.int64), starts)
                flags[own[i]] = False
                return 100 * both >= percent * (sizes[i] + sizes[left] - both)

            edges = [(ids[a], ids[b]) for a, b in spanning(len(ids), linked)]
            if edges:
                yield pd.DataFrame(edges, columns=["a", "b"])
        _hashes().clear()

    return confirm


def similar_links(docs: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all similar documents of ``classes``, whose
    rows have an id, posting keys and a signature and are distinct as sets."""
    posts = classes.select("id", "signature", F.explode("posts").alias("post"))
    shared = posts.groupBy("post").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    meets = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    lists = (
        posts.join(shared, "post")
        .select("id", "signature", "post", blocks.alias("blocks"))
        .withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
        .withColumn("other", meets)
        .select(
            F.xxhash64("post", F.least("own", "other"), F.greatest("own", "other")).alias("list"), "id", "signature"
        )
    )
    groups = (
        lists.repartition("list").sortWithinPartitions("list", "id")
        .mapInPandas(_candidates, "group binary, id long")
        .distinct()
    )
    return (
        groups.join(docs.select("id", "text"), "id")
        .repartition("group").sortWithinPartitions("group", "id")
        .mapInPandas(_links(size, percent), "a long, b long")
    )


def _stored(df: DataFrame, folder: str) -> DataFrame:
    """``df`` written to shared storage and read back, which cuts its lineage."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def connected(links: DataFrame, folder: str) -> DataFrame:
    """``id`` and ``root``, the least id connected to it, for every linked id
    that isn't a root itself.

    Large-star and small-star steps: each turns links towards the least
    neighbour, until every link leads to a root.  Steps are kept in ``folder``.
    """
    def star(both: DataFrame) -> DataFrame:
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        return both.join(least, "a")

    links = _stored(links.where("a <> b").distinct(), f"{folder}/0")
    step, before = 0, None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("root"))
        before, step = mark, step + 1
        both = links.union(links.select("b", "a"))
        large = star(both).where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        small = star(down)
        links = _stored(
            small.select(F.col("b").alias("a"), F.col("root").alias("b"))
            .union(small.select("a", "root"))
            .where("a <> b")
            .distinct(),
            f"{folder}/{step}",
        )


def near_duplicates(
    docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per document: ``key``, ``n_shingles`` and ``component_id``, the least key
    that links of at least ``percent`` similarity (shared part of all shingles)
    reach from it.

    ``key`` is an integer without repeats or nulls.  Texts without words, and
    null texts, are linked with nothing.
    """
    folder = new_work_dir(docs.sparkSession, "near-dup")
    prints = _stored(fingerprints(docs, size, key, text), f"{folder}/prints")
    classes = (
        prints.where("n_shingles > 0")
        .groupBy("set_id")
        .agg(F.min("id").alias("id"), F.first("posts").alias("posts"), F.first("signature").alias("signature"))
    )
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    roots = connected(similar_links(texts, classes, size, percent), f"{folder}/links")
    named = classes.select("set_id", "id").join(roots, "id", "left")
    named = named.select("set_id", F.coalesce("root", "id").alias("root"))
    return (
        prints.join(named, "set_id", "left")
        .select(F.col("id").alias(key), "n_shingles", F.coalesce("root", "id").alias("component_id"))
    )


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of every document by shared pairs of words; one of each group is kept."""
    docs = read_table(spark, f"{tables_dir}/documents.parquet", ["doc_id", "text"])
    return near_duplicates(docs, size=2).withColumn("kept", F.col("doc_id") == F.col("component_id"))
