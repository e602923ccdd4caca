"""Languages of texts and of the spans inside mixed texts.

Each word is scored for every language by how its letter groups are spread over
the languages in training texts.  The word's script first rules out languages
that are not written in it.  A Viterbi pass over the words then labels spans: a
switch of language costs a penalty, so single odd words don't break a span.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.sources.tables import read_table

SAMPLE_ROWS = 20_000  # texts that the model is learned from, about
MAX_GROUPS = 50_000  # letter groups that the model keeps, the most frequent
SWITCH = 12.0  # cost of changing the language, in units of log-probability
OTHER_SCRIPT = 50.0  # cost of a script that a language isn't written in
WORD_WEIGHT = 8.0  # most that one word can say against a language
UNKNOWN = "und"
_WORD = re.compile(r"[^\W\d_]+")
_CACHED_WORDS = 300_000
_TOGETHER = 2_000  # texts labelled at once

# First code points of script blocks, and their scripts; languages are compared
# only within a script.
SCRIPTS = (
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "indic"), (0x0E00, "thai"), (0x1100, "hangul"), (0x1E00, "latin"),
    (0x1F00, "greek"), (0x3040, "kana"), (0x3400, "han"), (0xAC00, "hangul"), (0xF900, "han"), (0xFB00, "latin"),
)
_STARTS = [start for start, _ in SCRIPTS]


def script(word: str) -> str:
    """The script of a word's first letter."""
    return SCRIPTS[int(np.searchsorted(_STARTS, ord(word[0]), "right")) - 1][1]


def has_letter(word: str) -> bool:
    """Whether a run of word characters holds more than number signs such as ²."""
    return word.isalpha() or any(map(str.isalpha, word))


def words_of(text: str) -> list[str]:
    return [w for w in _WORD.findall(text) if has_letter(w)]


def letter_groups(word: str) -> list[str]:
    """Groups of up to three letters, with marks at the word's ends."""
    marked = f"^{word}$"
    return [marked[i : i + 3] for i in range(len(marked) - 2)] or [marked]


@dataclass(frozen=True)
class Model:
    """Log-probabilities of letter groups per language.  Models are told apart
    by ``key``, so that a Python process can keep one through all its tasks."""

    key: str
    languages: tuple[str, ...] = field(compare=False)
    groups: tuple[str, ...] = field(compare=False, repr=False)
    logs: np.ndarray = field(compare=False, repr=False)  # a row per group, then one for all others
    scripts: dict[str, np.ndarray] = field(compare=False, repr=False)  # languages written in each


class Labeller:
    """A model with a memory of the words it has scored."""

    def __init__(self, model: Model):
        self.model = model
        self.rows = {g: i for i, g in enumerate(model.groups)}
        self.words: dict[str, int] = {}
        self.scores = np.empty((_CACHED_WORDS, len(model.languages)))

    def learn(self, words: set[str]) -> None:
        """Score the words that are new; forget the old ones when memory is full."""
        new = [w for w in words if w not in self.words]
        if len(self.words) + len(new) > len(self.scores):
            self.words, new = {}, list(words)
            if len(new) > len(self.scores):
                self.scores = np.empty((len(new), self.scores.shape[1]))
        if not new:
            return
        groups = [letter_groups(w) for w in new]
        row = np.array([self.rows.get(g, len(self.rows)) for own in groups for g in own])
        first = np.cumsum([0, *map(len, groups)])[:-1]
        scores = np.add.reduceat(self.model.logs[row], first, axis=0)
        every = np.ones(scores.shape[1], bool)
        scores[~np.array([self.model.scripts.get(script(w), every) for w in new])] -= OTHER_SCRIPT
        at = len(self.words)
        # One word may weigh only so much against the others.
        self.scores[at : at + len(new)] = np.maximum(scores - scores.max(1, keepdims=True), -WORD_WEIGHT)
        self.words.update(zip(new, range(at, at + len(new))))

    def label(self, texts: list[str | None]) -> list[tuple[str, float, list[tuple[int, int, str]]]]:
        """Per text its main language, that language's share of the letters, and
        the spans."""
        words = [words_of(t.lower()) if t else [] for t in texts]
        if not self.model.languages:
            return [(UNKNOWN, 0.0, [])] * len(texts)
        self.learn(set().union(*words))
        scores = self.scores[[self.words[w] for own in words for w in own]]
        lengths = np.array([len(own) for own in words])
        paths = np.split(best_paths(scores, lengths), np.cumsum(lengths)[:-1])
        return [self._spans(*row) for row in zip(texts, words, paths)]

    def _spans(self, text: str | None, words: list[str], path: np.ndarray) -> tuple[str, float, list[tuple[int, int, str]]]:
        if not words:
            return UNKNOWN, 0.0, []
        letters = np.bincount(path, [len(w) for w in words], len(self.model.languages))
        main = int(letters.argmax())
        cuts = np.flatnonzero(np.diff(path)) + 1
        names = [self.model.languages[k] for k in path[np.concatenate([[0], cuts])]]
        starts = [0]
        if len(cuts):
            places = [m.start() for m in _WORD.finditer(text) if has_letter(m[0])]
            # Lower case splits a few letters in two; places then end early.
            starts += [places[min(c, len(places) - 1)] for c in cuts]
        spans = list(zip(starts, [*starts[1:], len(text)], names))
        return self.model.languages[main], float(letters[main] / letters.sum()), spans


def best_paths(scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The best language of every word, given the cost of switching.

    ``scores`` has a row per word, text after text, and ``lengths`` the words of
    each text.  All texts advance together, a word at a time, so that a step is
    a few array operations however many texts there are.
    """
    order = np.argsort(-lengths, kind="stable")
    places = np.arange(lengths.max(initial=0))
    active = np.searchsorted(-lengths[order], -places, "left")  # texts longer than each place
    starts = np.concatenate([[0], np.cumsum(active)])
    # Words by place, and within a place by text, the longest first.
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    first = np.repeat(np.cumsum(lengths) - lengths, lengths)
    slot = starts[np.arange(len(scores)) - first] + np.repeat(rank, lengths)
    ordered = np.empty_like(scores)
    ordered[slot] = scores

    stay = np.arange(scores.shape[1], dtype=np.int16)
    back = np.empty(scores.shape, np.int16)
    best = np.zeros((len(lengths), scores.shape[1]))
    for i, n in enumerate(active):
        now, at = best[:n], slice(starts[i], starts[i + 1])
        top = now.argmax(1)[:, None]
        switched = np.take_along_axis(now, top, 1) - SWITCH
        back[at] = np.where(switched > now, top, stay)
        best[:n] = np.maximum(switched, now) + ordered[at]
    last = best.argmax(1)
    path = np.empty(len(scores), np.int64)
    for i in range(len(active) - 1, -1, -1):
        n, at = active[i], slice(starts[i], starts[i + 1])
        path[at] = last[:n]
        last[:n] = np.take_along_axis(back[at], last[:n, None], 1)[:, 0]
    return path[slot]


@lru_cache(maxsize=1)
def _labeller(model: Model) -> Labeller:
    return Labeller(model)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Letter groups and scripts per language; one partial count per task."""
    counts: Counter = Counter()
    for batch in batches:
        for text, lang in zip(batch["text"], batch["lang"]):
            for word, n in Counter(words_of(text.lower())).items():
                counts[(lang, "", script(word))] += n
                for group in letter_groups(word):
                    counts[(lang, group, "")] += n
    yield pd.DataFrame([(*k, n) for k, n in counts.items()], columns=["lang", "letters", "script", "n"])


def learn_model(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model:
    """A model from rows of ``doc_id``, ``text`` and ``lang``.

    About ``sample_rows`` rows are used, chosen by a hash of their id; rows
    without a text or language are left out.  Without any, every text gets
    ``und``.
    """
    labelled = labelled.where("text is not null and lang is not null")
    share = min(1.0, sample_rows / max(labelled.count(), 1))
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * share))
    counts = (
        sample.select("text", "lang")
        .mapInPandas(_count, "lang string, letters string, script string, n long")
        .groupBy("letters", "script", "lang")
        .agg(F.sum("n").alias("n"))
        .groupBy("letters", "script")
        .agg(F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by_lang"), F.sum("n").alias("n"))
    )
    # Scripts come first: there are few of them, and a rare one counts as well.
    kept = counts.orderBy(F.length("letters") > 0, F.desc("n"), "letters", "script").limit(MAX_GROUPS).collect()
    languages = tuple(sorted({lang for r in kept for lang in r.by_lang}))
    table = {
        (r.letters, r.script): np.array([r.by_lang.get(lang, 0) for lang in languages], float) for r in kept
    }
    groups = tuple(letters for letters, _ in table if letters)
    scripts = {own: n for (letters, own), n in table.items() if not letters}
    total = sum(scripts.values()) if scripts else np.ones(0)
    held = np.array([table[g, ""] for g in groups]).reshape(len(groups), len(languages))
    held = np.concatenate([held, np.zeros((1, len(languages)))]) + 0.5
    return Model(
        uuid.uuid4().hex,
        languages,
        groups,
        np.log(held / held.sum(0)),
        {own: n > 0.001 * total for own, n in scripts.items() if (n > 0.001 * total).any()},
    )


def label_languages(docs: DataFrame, model: Model, text: str = "text", into: str = "language") -> DataFrame:
    """``docs`` with a struct of ``main`` (language), ``share`` (its part of the
    letters) and ``spans`` (start, end and language, in code points).

    Null texts and texts without a letter get ``und``, 0 and no spans.
    """

    @F.pandas_udf("main string, share double, spans array<struct<start:int,end:int,lang:string>>")
    def label(texts: pd.Series) -> pd.DataFrame:
        own, out = _labeller(model), []
        for at in range(0, len(texts), _TOGETHER):
            out += own.label(texts.iloc[at : at + _TOGETHER].tolist())
        return pd.DataFrame(out, columns=["main", "share", "spans"])

    return docs.withColumn(into, label(text))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main language of every document, learned outside the held-out fifth."""
    docs = read_table(spark, f"{tables_dir}/documents.parquet", ["doc_id", "text", "lang"])
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = learn_model(docs.where(~held_out))
    return label_languages(docs.select("doc_id", "text"), model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language.main").alias("lang_pred"),
        F.col("language.share").alias("score"),
        F.size("language.spans").alias("n_spans"),
    )
