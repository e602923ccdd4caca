"""Toxicity scores from a weighted lexicon that is learned from labelled texts.

Texts are folded first: lower case, look-alike letters of other scripts and
digits written for letters become the plain letter.  An Aho-Corasick automaton
finds all lexicon entries in one pass; a listed harmless phrase hides the
entries inside it.  The summed weights are divided by a slowly growing function
of the text's length.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.session import new_work_dir
from keelson.sources.tables import read_table

# Letters of other scripts, and digits and signs, by the letter they imitate.
LOOKALIKES = {
    "a": "аα4@", "b": "β8", "c": "сϲ", "e": "еε3", "i": "іι1!", "j": "ј", "k": "кκ", "m": "м", "n": "η",
    "o": "оο0", "p": "рρ", "s": "ѕ5$", "t": "тτ7", "u": "υ", "v": "ν", "x": "хχ", "y": "уγ",
}
_FOLD = str.maketrans({c: plain for plain, others in LOOKALIKES.items() for c in others})
_GAP = re.compile(r"[\W_]+")
_SIGNS = re.compile(r"[!@$]+(?!\w)")  # at a word's end they are no letters
HARMLESS = ("trash can", "trash bin", "clown fish", "class clown", "sore loser", "white trash bag")

SAMPLE_ROWS = 20_000  # labelled texts that the lexicon is learned from, about
MAX_ENTRIES = 5_000
PREFIX = range(4, 10)  # lengths of the word beginnings that can become entries
MIN_EVIDENCE = 20.0  # likelihood ratio that an entry needs


def fold(text: str | None) -> str:
    """``text`` in plain letters, words set apart by single blanks."""
    return " " + _GAP.sub(" ", _SIGNS.sub(" ", (text or "").lower()).translate(_FOLD)).strip() + " "


@dataclass(frozen=True)
class Lexicon:
    """Entries with weights, and the rate at which a text counts as toxic.  An
    entry starts with a blank (a word's start); one that also ends with a blank
    is a whole word, any other is the beginning of a family of words."""

    weights: tuple[tuple[str, float], ...]
    threshold: float
    harmless: tuple[str, ...] = HARMLESS

    def rate(self, text: str | None) -> float:
        """Weight of the entries found, by the length of the text."""
        folded = fold(text)
        found = self._found(folded)
        return sum(found) / math.log2(8 + folded.count(" ")) if found else 0.0

    def _found(self, folded: str) -> list[float]:
        automaton = _automaton(self)
        if not len(automaton):
            return []
        hits = [(end - len(entry) + 1, end, weight) for end, (entry, weight) in automaton.iter(folded)]
        hidden = [(a, b) for a, b, weight in hits if weight is None]
        best: dict[int, float] = {}  # of entries at the same place only the heaviest counts
        for a, b, weight in hits:
            if weight is not None and not any(x <= a and b <= y for x, y in hidden):
                best[a] = max(weight, best.get(a, 0.0))
        return list(best.values())

    def score(self, text: str | None) -> float:
        """From 0 to 1; 0.5 at the threshold, 0 for a text without entries."""
        rate = self.rate(text)
        return rate / (rate + self.threshold) if rate else 0.0


@lru_cache(maxsize=2)
def _automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    own = ahocorasick.Automaton()
    for entry, weight in lexicon.weights:
        own.add_word(entry, (entry, weight))
    for phrase in lexicon.harmless:
        own.add_word(fold(phrase), (fold(phrase), None))
    own.make_automaton()
    return own


def _pieces(folded: str) -> set[str]:
    """Whole words and word beginnings of a folded text."""
    words = set(folded.split())
    return {f" {w} " for w in words if len(w) > 2} | {f" {w[:n]}" for w in words for n in PREFIX if n <= len(w)}


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts holding each piece, by label; one partial count per task."""
    counts: tuple[Counter, Counter] = (Counter(), Counter())
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"]):
            counts[label].update(_pieces(fold(text)))
    yield pd.DataFrame(
        [(piece, n, counts[0][piece]) for piece, n in counts[1].items()], columns=["piece", "toxic", "clean"]
    )
    only_clean = [(piece, 0, n) for piece, n in counts[0].items() if piece not in counts[1]]
    yield pd.DataFrame(only_clean, columns=["piece", "toxic", "clean"])


def _choose(pieces: dict[str, int], holders: dict[str, set[int]]) -> list[str]:
    """Pieces that together reach the toxic texts, best first.

    ``pieces`` has the clean texts holding each piece, ``holders`` the toxic
    ones.  Each choice adds most toxic texts not yet reached twice, less the
    clean texts it would hit; so the rare words of a toxic text with many
    copies, which reach nothing that insults don't, stay out.
    """
    chosen: list[str] = []
    once: set[int] = set()
    least = max(2, len(set().union(*holders.values())) // 500) if holders else 0
    left = {p: set(h) for p, h in holders.items()}
    while left:
        best = max(left, key=lambda p: (len(left[p]) - pieces[p], len(p), p))
        if len(left[best]) - pieces[best] < least:
            break
        chosen.append(best)
        reached = left.pop(best)
        twice, once = once & reached, once | reached
        # A longer or shorter form of the same word isn't a second reason.
        left = {
            p: rest for p, h in left.items()
            if len(rest := h - (reached if p.startswith(best) or best.startswith(p) else twice)) >= least
        }
    return chosen


def learn_lexicon(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Lexicon:
    """A lexicon from rows of ``doc_id``, ``text`` and ``label`` (1 for toxic).

    About ``sample_rows`` rows are used, chosen by a hash of their id; rows
    without a label are left out.  Without toxic rows the lexicon is empty and
    every score 0.
    """
    labelled = labelled.where("label in (0, 1)")
    n = labelled.count()
    sample = labelled.where(_sampled(n, sample_rows)).select("text", F.col("label").cast("int").alias("label"))
    # Read four times below; the texts behind it only once.
    folder = new_work_dir(labelled.sparkSession, "labelled")
    sample.write.parquet(folder)
    sample = read_table(labelled.sparkSession, folder)
    sizes = {r.label: r.n for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    if not n_toxic or not n_clean:
        return Lexicon((), 1.0)

    t, c = F.col("toxic"), F.col("clean")
    share_toxic = n_toxic / (n_toxic + n_clean)
    part = lambda k, p: F.when(k > 0, k * F.log(k / ((t + c) * p))).otherwise(0.0)
    pieces = (
        sample.mapInPandas(_count, "piece string, toxic long, clean long")
        .groupBy("piece")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((t >= 4) & (t / n_toxic > 7 * c / n_clean))
        .where(2 * (part(t, share_toxic) + part(c, 1 - share_toxic)) >= MIN_EVIDENCE)
        .orderBy(F.desc("toxic"), "clean", "piece")
        .limit(MAX_ENTRIES)
    )
    found = {r.piece: (r.toxic, r.clean) for r in pieces.collect()}

    @F.pandas_udf("array<string>")
    def held(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [p for p in _pieces(fold(t)) if p in found], na_action=None)

    holders: dict[str, set[int]] = {}
    for i, row in enumerate(sample.where("label = 1").select(held("text")).toLocalIterator()):
        for piece in row[0]:
            holders.setdefault(piece, set()).add(i)
    weights = tuple(
        (p, math.log((found[p][0] + 0.5) / (n_toxic + 1)) - math.log((found[p][1] + 0.5) / (n_clean + 1)))
        for p in _choose({p: c for p, (_, c) in found.items()}, holders)
    )
    draft = Lexicon(weights, 1.0)

    @F.pandas_udf("double")
    def rate(texts: pd.Series) -> pd.Series:
        return texts.map(draft.rate, na_action=None).astype(float)

    rated = sample.select("label", rate("text").alias("rate")).toPandas()
    return Lexicon(weights, _threshold(rated["rate"].to_numpy(), rated["label"].to_numpy()))


def _threshold(rates: np.ndarray, labels: np.ndarray) -> float:
    """The rate that separates the labels with the fewest errors."""
    order = np.argsort(-rates, kind="stable")
    rates, labels = rates[order], labels[order]
    errors = labels.sum() + np.cumsum(1 - 2 * labels)
    ends = np.flatnonzero((np.diff(rates, append=-1.0) != 0) & (rates > 0))
    if not len(ends):
        return 1.0
    last = ends[np.argmin(errors[ends])]
    below = rates[last + 1] if last + 1 < len(rates) else 0.0
    return float(max((rates[last] + below) / 2, 1e-6))


def score_texts(docs: DataFrame, lexicon: Lexicon, text: str = "text", into: str = "score") -> DataFrame:
    """``docs`` with a toxicity score from 0 to 1; null and empty texts get 0."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(lexicon.score, na_action=None).astype(float)

    return docs.withColumn(into, score(text))


def _sampled(n: int, sample_rows: int):
    """Whether a row is among about ``sample_rows`` of ``n``, by a hash of its id."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, sample_rows / max(n, 1)))


def labelled_texts(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Training rows: about ``sample_rows`` labelled documents outside the
    held-out fifth.

    Ids are sampled before they meet the texts.  The sample is small enough to
    broadcast, so no text is shuffled.  Repeated label rows count once.
    """
    known = labels.where("toxic in (0, 1)").where(~held_out()).select("doc_id", F.col("toxic").alias("label"))
    present = known.distinct().join(docs.select("doc_id"), "doc_id", "left_semi")
    chosen = present.where(_sampled(present.count(), sample_rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def held_out():
    """Whether a document is kept from training, for tests of accuracy."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = read_table(spark, f"{tables_dir}/documents.parquet", ["doc_id", "text"])
    labels = read_table(spark, f"{tables_dir}/labels.parquet", ["doc_id", "toxic"])
    lexicon = learn_lexicon(labelled_texts(docs, labels))
    return score_texts(docs, lexicon).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
