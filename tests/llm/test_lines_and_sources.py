"""Shared lines and source divergence, against plain computations."""

import re
from collections import Counter, defaultdict

import numpy as np

from keelson.llm import line_dedup, source_divergence

BLANKS = " \t\n\x0b\f\r"
LONG = "this line is long enough to count as one"


def folded(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(BLANKS))


def plainly_deduplicated(rows):
    holders = defaultdict(set)
    for key, text in rows:
        for line in (text or "").split("\n"):
            holders[folded(line)].add(key)
    gone = {line: max(keys, key=lambda k: (k is not None, k)) for line, keys in holders.items() if len(line) >= 40 and len(keys) >= 5}
    out = []
    for key, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if gone.get(folded(x), key) == key]
        out.append((key, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


def test_shared_lines_stay_in_one_document(spark, sf_dir):
    shown = lambda rows: sorted(map(tuple, rows), key=repr)
    rows = [(i, f"own {i}\n\t {LONG.upper()} \r\n{LONG}\n\n{LONG[1:]}") for i in range(6)]
    rows += [(None, LONG), (None, LONG), (2, "x"), (2, f"x\n{LONG}"), (9, None), (10, ""), (3, f"{LONG}é\n" * 50_000), (0, "Ünı")]
    rows += [(i, f"É {LONG}") for i in range(2)] + [(i, f"é {LONG}") for i in range(2, 5)]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, gone int, h1 int")
    assert shown(line_dedup.drop_shared_lines(docs).collect()) == shown(plainly_deduplicated(rows))
    assert line_dedup.drop_shared_lines(docs.limit(0)).count() == 0
    stored = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    expected = plainly_deduplicated(stored.collect())
    assert any(n for *_, n in expected)
    assert shown(line_dedup.drop_shared_lines(stored).collect()) == shown(expected)


def plain_divergence(rows, least, top):
    """Every pair of groups over every kept term, without any shortcut."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", folded("." + (text or "") + "."))
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least]
        groups = {source: own for (of, source), own in counts.items() if of == lang}
        groups[None] = sum(groups.values(), Counter())
        share = {}
        for source, own in groups.items():
            total = sum(own[t] for t in kept)
            share[source] = {t: 1 + 10**9 * (own[t] + 2) // (total + 2 * len(kept)) for t in kept}
        gap = lambda p, q: (p - q) ** 2 // (p + q)
        for source in set(groups) - {None}:
            p = share[source]
            pairs = [(-sum(gap(p[t], share[o][t]) for t in kept), o.encode(), o) for o in set(groups) - {None, source}]
            typical = [
                (-gap(p[t], share[None][t]), t.encode(), t) for t in kept if groups[source][t] and p[t] > share[None][t]
            ]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(typical)[:top])):
                out |= {(lang, source, part, item, -value, i) for i, (value, _, item) in enumerate(items, start=1)}
    return out


def test_divergence_equals_all_pairs_over_all_terms(spark, sf_dir, monkeypatch):
    # Made-up words; one group has none, one language no kept term.
    rows = [("en", "a", "One two TWO über"), ("en", "b", "two three ÜBER über"), ("en", None, None), ("en", "c", "1 2 ."),
            (None, "a", "x"), (None, "b", "y"), ("de", "a", "one one"), ("de", "a", "one")] * 2
    docs = spark.createDataFrame([(*r, 5) for r in rows], "lang string, source string, text string, share int")
    found = lambda df: {tuple(r) for r in df.select("lang", "source", "part", "item", "value", "rank").collect()}
    assert found(source_divergence.divergence(docs, 3, 2)) == plain_divergence(rows, 3, 2)
    assert source_divergence.divergence(docs.limit(0)).count() == 0
    stored = spark.read.parquet(f"{sf_dir}/documents.parquet").select("lang", "source", "text")
    expected = plain_divergence(stored.collect(), 10, 10)
    assert found(source_divergence.divergence(stored)) == expected
    # The same through many small tiles of groups and terms.
    monkeypatch.setattr(source_divergence, "_GROUPS", 6)
    monkeypatch.setattr(source_divergence, "_TERMS", 100)
    assert found(source_divergence.divergence(stored)) == expected


def test_zero_quadrants_are_left_out():
    chance = np.random.default_rng(3)
    for n, terms, split in ((1, 3, 0), (2, 1, 0), (7, 40, 0), (9, 33, 4)):
        shares = chance.integers(1, 1000, (n, terms)) * (chance.random((n, terms)) < 0.2)
        unseen = chance.integers(1, 9, n)
        gaps, seen = source_divergence.visited_gaps(shares, unseen, split)
        for a in range(n):
            for b in range(n):
                wanted = a < split <= b if split else a < b
                cells = [(p or unseen[a], q or unseen[b]) for p, q in zip(shares[a], shares[b]) if p or q] if wanted else []
                assert (gaps[a, b], seen[a, b]) == (sum((p - q) ** 2 // (p + q) for p, q in cells), len(cells))
