"""Operators on documents, against plain computations over small rows."""

import hashlib
import os
import re
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
import sentencepiece

import corpus_pipeline
from keelson.llm import (
    decontaminate, language_spans, near_dup, piece_codec, rule_ledger, secret_ledger, shuffle_shards,
    surrogates, toxicity,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Made-up texts: empty, blank, short, repeating, long, with odd characters.
ODD = [None, "", " \n\t ", "one", "a b a b a b a b", "x\ny\nx\n\nx", "ſecret ﬁ  é́ 日本語 😀", "w " * 30_000]


def table(spark, texts, first=0):
    rows = [(first + i, t, None, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, blob string, n_words int")


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_quality_measures_match_a_plain_count(spark):
    got = by_id(rule_ledger.build_ledger(table(spark, ODD)))
    for i, text in enumerate(ODD):
        words = WORD.findall(text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {j + k for j in range(len(words) - 2) if windows[tuple(words[j : j + 3])] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        r = got[i]
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert (r.n_repeat_words, r.n_dup_lines) == (len(covered), len(lines) - len(set(lines)))


def test_ablation_counts_what_only_one_rule_rejects(spark):
    ledger = spark.createDataFrame([(0,), (1,), (1,), (3,), (4,)], "failed_bits long")
    got = {r.rule: (r.n_failed, r.n_only_this) for r in rule_ledger.ablations(ledger, rule_ledger.BASE).collect()}
    assert got == {"few_words": (3, 2), "repeated_words": (1, 0)}
    assert rule_ledger.build_ledger(table(spark, [])).count() == 0


def test_secrets_are_scanned_once_per_text_and_rule(spark, work_dir):
    ledger = f"{work_dir}/ledger"
    # Made-up credentials.
    texts = ["token = 'abcdef123456'", "Password: short", "AKIA" + "Q" * 16 + " " + "0f" * 20, None, "token = 'abcdef123456'"]
    got = by_id(secret_ledger.scan_versions(table(spark, texts), ledger))
    shown = {i: [(s.kind, s.start, s.end) for s in r.spans] for i, r in got.items()}
    assert shown[0] == shown[4] == [("assign", 0, 21)]
    assert shown[1] == shown[3] == []
    assert shown[2] == [("access", 0, 20), ("hex", 21, 61)]
    assert spark.read.parquet(ledger).count() == 4
    secret_ledger.scan_versions(table(spark, [*texts, "new"]), ledger).collect()
    assert spark.read.parquet(ledger).count() == 5
    # A new version of one rule reads every text again, for that rule alone.
    newer = [secret_ledger.Rule("hex", 2, "[0-9a-f]{40,}"), *secret_ledger.RULES[:2]]
    again = by_id(secret_ledger.scan_versions(table(spark, texts), ledger, newer))
    assert [s.kind for s in again[2].spans] == ["access", "hex"]
    assert {tuple(r.rules) for r in spark.read.parquet(ledger).collect()} >= {("hex@2",)}


def test_surrogates_keep_form_and_stay_apart(spark):
    # Made-up people and numbers.
    texts = [
        "Call +1 (201) 555-0101 or +1 201 555 0101, ask Mr Jonas Berg", "Frau Berg, Mr Berg: a.b1@mail.example.com",
        None, "", "nothing 2024-01-02 here", "card 4111 1111 1111 1111", "Господин Иванов", "+1 (202) 555-0102",
    ]
    docs = table(spark, texts).withColumnRenamed("doc_id", "id").unionByName(
        table(spark, [texts[0]], first=0).withColumnRenamed("doc_id", "id")
    )
    rows = surrogates.replace_entities(docs, b"k").collect()
    got = {r.id: r.text for r in rows}
    assert len(rows) == 9 and [got[2], got[3], got[4]] == [None, "", texts[4]]
    numbers = re.findall(r"\+1 [(]?(\d{3})[)]? 555[- ](\d{4})", got[0])
    assert len(numbers) == 2 and numbers[0] == numbers[1] != ("201", "0101")
    name = re.search(r"Mr (\w+) (\w+)$", got[0])
    assert name[1] in surrogates.FIRST_NAMES["latin", "m"] and name[2] != "Berg"
    assert got[1].startswith(f"Frau {name[2]}, Mr {name[2]}: ") and "a.b1@" not in got[1]
    card = re.sub(r"\D", "", got[5])
    assert surrogates._checksum(card) == 0 and card != "4" + "1" * 15 and re.search(r"\d{4} \d{4} \d{4} \d{4}", got[5])
    assert "А" <= got[6].split()[1][0] <= "Я" and got[6].split()[1] != "Иванов"


# Made-up numbers, by the value that their spellings share.
NUMBERS = {
    "phone +14155550123": ["+14155550123", "4155550123", "+1 (415) 555-0123", "415.555.0123", "1-415-555-0123"],
    "phone +33123456789": ["+33 1 23 45 67 89", "+33 (0)1 23 45 67 89", "0033 123456789", "+33.1.23.45.67.89"],
    "phone +493012345678": ["+49 30 12345678", "+49 (0)30 / 1234 5678", "004930 12345678"],
    "phone +34612345678": ["+34 612 345 678", "+34612345678"],
    "phone 0123456789": ["01 23 45 67 89", "0123456789", "01.23.45.67.89"],
    "phone 03012345678": ["030 12345678", "(030) 1234 5678", "030/12345678", "03012345678"],
    "phone 01711234567": ["0171 123 45 67", "0171-1234567"],
    "phone 02079460958": ["020 7946 0958"],
    "phone 612345678": ["612 345 678", "612 34 56 78", "612345678"],
    "phone 911234567": ["91 123 45 67"],
    "card 378282246310005": ["3782 822463 10005", "378282246310005"],
    "card 30569309025904": ["3056 930902 5904"],
    "card 2223003122003222": ["2223 0031 2200 3222", "2223003122003222"],
    "card 6205500000000000004": ["6205500000000000004"],
}


@pytest.mark.parametrize("entity", NUMBERS)
def test_numbers_are_found_in_every_form(entity):
    kind, value = entity.split()
    for form in NUMBERS[entity]:
        for text in (form, f"On 2024-01-02 call {form}, please", f"am 02.01.2024 {form} 12 mal."):
            at = text.index(form)
            assert list(surrogates.entities(text)) == [(at, at + len(form), kind, value)], text
        new = surrogates.dress(form, kind, surrogates.draw(b"k", kind, value, 0))
        assert new != form and re.sub("[0-9]", "0", new) == re.sub("[0-9]", "0", form)
        assert [e[2] for e in surrogates.entities(new)] == [kind]


def test_dates_amounts_and_ids_are_no_numbers_of_people():
    assert [e[3] for e in surrogates.entities("+353 12345, +12345678901234567")] == ["+35312345"]
    for text in ("2024-01-02 12 30 45", "02.01.2024 12", "1.234.567.890", "612.345.678", "20240102123456", "v1.2.3"):
        assert not list(surrogates.entities(text)), text


def test_names_without_a_title_get_the_same_surrogate(spark):
    # Made-up people.
    text = "Berg? Mr Jonas Berg called +1 415 555 0123. BERG said Jonas's Bergen, Frau Weiß and Weiß; ein berg."
    (row,) = surrogates.replace_entities(table(spark, [text]), b"k").collect()
    given, name, other = re.search(r"Mr (\w+) (\w+) .* Frau (\w+)", row.text).groups()
    assert not {given, name, other} & {"Jonas", "Berg", "Weiß"}
    assert row.text.startswith(f"{name}? Mr {given} {name} called +1 ")
    assert row.text.endswith(f". {name.upper()} said {given}'s Bergen, Frau {other} and {other}; ein berg.")
    assert not list(surrogates.entities("Berg said nothing"))


# Made-up names in many forms, each with all parts that must not survive.
NAMES = {
    "Prof. Dr. Jonas Berg called": "Jonas Berg", "Mr Jean-Luc Picard, Jean and Luc": "Jean Luc Picard",
    "Mr J. Berg": "J. Berg", "Mr O'Brien's car": "O'Brien Brien", "an Herrn Berg": "Berg", "Mme Weiß": "Weiß",
    "la Sra. García Lorca": "García Lorca", "M. Dupont": "Dupont", "Frau Dr. med. Ida von der Heide": "Ida Heide",
    "Mr Jonas K. Berg": "Jonas K. Berg", "Ms Ida Maria Weiß-Berg, Weiß": "Ida Maria Weiß Berg", "Mrs D’Angelo": "Angelo",
    "Господин Иван Петров": "Иван Петров", "Frau Berg, Berg-Projekt": "Berg",
}


def test_no_part_of_a_titled_name_survives(spark):
    for row in surrogates.replace_entities(table(spark, list(NAMES)), b"k").collect():
        text, parts = list(NAMES.items())[row.doc_id]
        assert not any(re.search(rf"\b{re.escape(part)}", row.text) for part in parts.split()), (text, row.text)
        assert row.text.split()[0] == text.split()[0]


def test_one_person_has_one_surrogate_whatever_the_title_or_case(spark):
    # Made-up people; the helper columns' names are taken as well.
    texts = ["Dr Jonas Berg", "Mr Jonas Berg", "Mr JONAS BERG", "Herr Berg", "Ms Andrea Berg", "Mr Andrea Berg"]
    docs = table(spark, texts).selectExpr("*", "1 AS Entities", "2 AS text_hash", "3 AS _known")
    got = by_id(surrogates.replace_entities(docs, b"k"))
    first = got[1].text.split()[1:]
    assert first[0] in surrogates.FIRST_NAMES["latin", "m"]
    assert got[0].text.split()[1:] == first and got[2].text.split()[1:] == [x.upper() for x in first]
    assert got[3].text == f"Herr {first[1]}"
    assert got[4].text.split()[1:] == got[5].text.split()[1:]
    assert {(r.Entities, r.text_hash, r._known) for r in got.values()} == {(1, 2, 3)}


def test_colliding_surrogates_are_drawn_again(spark, work_dir):
    people = [("given:latin:m", f"Name{i}") for i in range(40)]
    found = spark.createDataFrame([*people, *people, ("given:latin:m", "Adam")], "kind string, value string")
    got = surrogates.assign_surrogates(found, b"k", work_dir).collect()
    assert len(got) == len({r.surrogate for r in got}) == 41
    assert not {r.surrogate for r in got} & {r.value for r in got}


def sets(texts, size):
    for text in texts:
        words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        yield {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_match_all_pairs(spark, size, monkeypatch):
    monkeypatch.setattr(near_dup, "BLOCK", 16)  # so that a group spans several blocks
    rng = np.random.default_rng(size)
    base = [f"w{i}" for i in range(80)]
    texts = list(ODD)
    for _ in range(60):
        own = list(base)
        for k in rng.integers(0, 80, rng.integers(0, 9)):
            own[k] = f"v{rng.integers(1000)}"
        texts.append(" ".join(own).upper())
    texts += [" ".join(f"u{rng.integers(500)}" for _ in range(60)) for _ in range(20)] + texts[8:12]
    own = list(sets(texts, size))
    root = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if own[a] and own[b] and 100 * len(own[a] & own[b]) >= 80 * len(own[a] | own[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    got = by_id(near_dup.near_duplicates(table(spark, texts), size=size))
    assert [got[i].component_id for i in range(len(texts))] == root
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in own]


def test_word_hashes_do_not_outlive_their_task(spark):
    docs = spark.createDataFrame([(i, f"word{i // 2} is one of a few") for i in range(200)], "doc_id long, text string")
    assert near_dup.near_duplicates(docs, size=2).where("doc_id = component_id").count() == 100

    def held(batches):
        for batch in batches:
            yield batch.assign(id=len(near_dup._hashes()))

    assert spark.range(0, 64, 1, 64).mapInPandas(held, "id long").where("id > 0").isEmpty()


def test_one_document_of_each_group_stays_whatever_its_id(spark, work_dir):
    one, two, three = (" ".join(f"{c}{i}" for i in range(60)) for c in "abc")
    rows = [(None, one), (None, f"{one} end"), (7, two), (7, two), (3, f"{two} end"), (7, three), (None, None), (None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, work_dir).collect()]
    assert sorted(got, key=str) == sorted([(None, one), (3, f"{two} end"), (7, three), (None, None), (None, "x")], key=str)


def test_toxicity_learns_word_families(spark):
    rng = np.random.default_rng(1)
    rows = []
    for i in range(300):
        words = [f"w{rng.integers(400)}x" for _ in range(20)]
        bad = i % 4 == 0
        if bad:
            words[3], words[9] = f"grumpf{chr(97 + i % 26)}", "blargh"
        rows.append((i, " ".join(words), int(bad)))
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    texts = ["you BL4RGH!", "a grumpfzz b", "w1x w2x", None, "", "trash can"]
    scores = by_id(toxicity.score_texts(table(spark, texts), lexicon))
    assert [scores[i].score >= 0.5 for i in range(6)] == [True, True, False, False, False, False]
    empty = toxicity.learn_lexicon(spark.createDataFrame([], "doc_id long, text string, label int"))
    assert empty.score("blargh") == 0


def test_mixed_texts_get_a_span_per_language(spark):
    parts = {"en": "the thing was that they were there with this", "de": "der und die nicht ein schön über auch zwischen"}
    rng = np.random.default_rng(2)
    say = lambda lang, n: " ".join(rng.choice(parts[lang].split(), n))
    rows = [(i, say(lang, 20), lang) for i, lang in enumerate(["en", "de"] * 40)]
    model = language_spans.learn_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    mixed = f"{say('en', 30)}. {say('de', 12)}"
    got = by_id(language_spans.label_languages(table(spark, [mixed, say("de", 3), None, "123 !"]), model))
    assert [s.lang for s in got[0].language.spans] == ["en", "de"] and got[0].language.main == "en"
    assert abs(got[0].language.spans[1].start - mixed.index(". ") - 2) < 12
    assert [got[i].language.main for i in (1, 2, 3)] == ["de", "und", "und"]


def test_two_short_spans_pay_for_one_switch():
    scores = np.array([[0, -2, -8]] * 5 + [[-8, -2, 0]] * 5, float)
    assert language_spans.best_paths(scores, np.array([10])).tolist() == [0] * 5 + [2] * 5


def test_paths_are_the_best_of_all_labellings():
    rng = np.random.default_rng(5)
    for _ in range(30):
        lengths = rng.integers(0, 6, 7)
        scores = -rng.integers(0, 20, (lengths.sum(), 3)).astype(float)
        worth = lambda own, path: own[range(len(own)), path].sum() - language_spans.SWITCH * np.count_nonzero(np.diff(path))
        paths = np.split(language_spans.best_paths(scores, lengths), np.cumsum(lengths)[:-1])
        for own, path in zip(np.split(scores, np.cumsum(lengths)[:-1]), paths):
            assert worth(own, path) == max(worth(own, np.array(p, int)) for p in product(range(3), repeat=len(own)))


def test_number_signs_are_no_letters(spark):
    # Made-up texts; the second has a letter beside its number signs.
    model = language_spans.learn_model(spark.createDataFrame([(1, "ein x", "de")], "doc_id long, text string, lang string"))
    got = by_id(language_spans.label_languages(table(spark, ["½ ² 10 Ⅷ", "½ x² 10"]), model))
    assert [got[i].language.main for i in (0, 1)] == ["und", "de"]


def test_reordered_items_are_found(spark):
    item = [f"q{i}" for i in range(30)]
    items = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None)], "item_id int, text string")
    moved = "intro " + " ".join(item[15:]) + " between " + " ".join(item[:15]) + " end"
    texts = [moved, " ".join(item[:9]) + " other words", None, "", " ".join(item).upper(), "too short"]
    got = by_id(decontaminate.leaked_items(table(spark, texts), items))
    assert [(x.item_id, x.coverage, x.n_tiles) for x in got[0].leaks] == [(7, 1.0, 2)]
    assert [len(got[i].leaks) for i in range(1, 6)] == [0, 0, 0, 1, 1]
    assert by_id(decontaminate.leaked_items(table(spark, texts), items.limit(0)))[0].leaks == []


def plainly_tiled(item, doc):
    """Mark the longest common run of unmarked words until none has five."""
    a, b, tiles = [True] * len(item), [True] * len(doc), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(doc)):
                n = 0
                while i + n < len(item) and j + n < len(doc) and a[i + n] and b[j + n] and item[i + n] == doc[j + n]:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best
        if n < 5:
            return a.count(False) / len(item), tiles
        a[-i : n - i], b[-j : n - j], tiles = [False] * n, [False] * n, tiles + 1


def test_leaks_equal_a_plain_tiling_of_all_pairs(spark):
    rng = np.random.default_rng(8)
    say = lambda n: [f"w{k}" for k in rng.integers(0, 12, n)]
    items = [say(n) for n in (5, 9, 14, 20, 20, 30)]
    texts = [say(25) for _ in range(6)]
    for own in items * 4:
        cut = rng.integers(1, len(own))
        texts.append(say(4) + own[cut:] + say(2) + own[: cut - rng.integers(0, 2)] + say(3))
    table_of_items = spark.createDataFrame([(i, " ".join(own)) for i, own in enumerate(items)], "item_id int, text string")
    docs = table(spark, [" ".join(own) for own in texts]).selectExpr("*", "1 AS FOUND", "2 AS digest", "3 AS item")
    got = {r.doc_id: {(x.item_id, round(x.coverage, 9), x.n_tiles) for x in r.leaks} for r in decontaminate.leaked_items(docs, table_of_items).collect()}
    for k, doc in enumerate(texts):
        plain = {(i, *plainly_tiled(own, doc)) for i, own in enumerate(items)}
        assert got[k] == {(i, round(c, 9), n) for i, c, n in plain if c >= 0.5}
    assert any(n > 1 for found in got.values() for *_, n in found)


def test_short_items_and_scripts_without_blanks(spark):
    # Made-up questions; the fourth text holds a short item by chance.
    items = spark.createDataFrame([(1, "水的沸点是多少度？"), (2, "Name the capital."), (3, "..."), (3, "")], "item_id int, text string")
    texts = ["问：水的沸点是多少度 答", "a\n name THE capital \nb", "水", "name the capital of France", "...", "Name the capital."]
    got = by_id(decontaminate.leaked_items(table(spark, texts), items))
    assert [[x.item_id for x in got[i].leaks] for i in range(6)] == [[1], [2], [], [], [], [2]]


def test_shards_are_even_and_repeatable(spark, work_dir):
    docs = table(spark, ODD * 20)
    runs = []
    for i, parts in enumerate((1, 7)):
        out = shuffle_shards.write_shuffled(
            docs.repartition(parts), f"{work_dir}/{i}", "doc_id", "text", shards=6, bucket_bytes=100_000
        )
        runs.append(sorted((r.shard, r.slot, r.doc_id, r.text or "") for r in out.collect()))
    assert runs[0] == runs[1] and len(runs[0]) == 160
    slots = [[s for shard, s, *_ in runs[0] if shard == k] for k in range(6)]
    assert all(s == list(range(len(s))) for s in slots) and {len(s) for s in slots} <= {26, 27}
    assert [d for *_, d, _ in runs[0]] != sorted(d for *_, d, _ in runs[0])


def test_pieces_match_the_library_and_cover_the_bytes(spark):
    model = piece_codec.model_path()
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    texts = [*ODD, "▁x ▁", "<s> a\x00b", "  lead  and trail  "]
    encoded = piece_codec.encode_texts(table(spark, texts), model, decoded="at_once")
    got = by_id(piece_codec.decode_ids(encoded, model))
    for i, text in enumerate(texts):
        ids = np.frombuffer(got[i].ids, "<u4").tolist()
        assert ids == library.encode(text or "", add_bos=True, add_eos=True)
        assert got[i].decoded == got[i].at_once == library.decode(ids)
        ends = np.frombuffer(got[i].ends, "<u4").astype(int)
        assert (np.diff(ends) >= 0).all() and ends[-1] == len((text or "").encode())


def test_compiled_character_map_normalises_as_the_library_does():
    rules = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    spec = piece_codec.sentencepiece_model_pb2.ModelProto()
    spec.ParseFromString(rules.serialized_model_proto())
    codec = object.__new__(piece_codec.PieceCodec)
    codec.map, codec.squeeze = piece_codec.CharacterMap(spec.normalizer_spec.precompiled_charsmap), True
    text = "ｶﾞ① ﬁ  x"
    assert codec.align(text.encode()).tolist() == [0, 0, 0, 6, 9, 10, 10, 13, 15, 16]
