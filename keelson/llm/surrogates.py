"""Personal data replaced by surrogates of the same type and form.

The same entity gets the same surrogate everywhere, so references still agree.
Surrogates are drawn with a secret key and keep what the original shows: a
phone number's punctuation, a card number's checksum, a name's gender and
script.  All entities of a corpus are checked together: no two share a
surrogate, and no surrogate is itself a real entity of the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from random import Random

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.columns import unused
from keelson.session import new_work_dir
from keelson.sources.tables import read_table

# Titles that announce a person, by the gender they tell; "" tells none.
TITLES = {
    "m": ("Mr", "Mister", "Herr", "Herrn", "Monsieur", "M.", "Señor", "Sr", "Господин"),
    "f": (
        "Mrs", "Ms", "Miss", "Frau", "Fräulein", "Madame", "Mme", "Mademoiselle", "Mlle", "Señora", "Sra", "Señorita",
        "Srta", "Госпожа",
    ),
    "": ("Dr", "Dra", "Prof", "Professor", "Доктор"),
}
# Words in lower case that may stand before a surname.
PARTICLES = "von|van|de|del|di|da|du|la|le|zu|ten|ter"
# First names that surrogates use, by script and gender.
FIRST_NAMES = {
    ("latin", "m"): ("Adam", "Bruno", "Felix", "Hugo", "Leon", "Martin", "Oscar", "Victor"),
    ("latin", "f"): ("Alma", "Clara", "Emma", "Ida", "Julia", "Laura", "Nora", "Vera"),
    ("latin", ""): ("Alex", "Charlie", "Dominique", "Kim", "Noel", "Robin", "Sasha", "Toni"),
    ("cyrillic", "m"): ("Антон", "Борис", "Игорь", "Олег", "Павел", "Юрий"),
    ("cyrillic", "f"): ("Анна", "Вера", "Ирина", "Нина", "Ольга", "Юлия"),
    ("cyrillic", ""): ("Валя", "Женя", "Саша", "Слава"),
}
SYLLABLES = {
    "latin": ("ba", "del", "fen", "gar", "kol", "lin", "mor", "nes", "pan", "ros", "sel", "tor", "var", "wen"),
    "cyrillic": ("бар", "вел", "гор", "дан", "кол", "лин", "мор", "нес", "пав", "рос", "сел", "тор"),
}
_GENDER = {title: gender for gender, titles in TITLES.items() for title in titles}
_TITLE = "|".join(re.escape(t) for t in sorted(_GENDER, key=len, reverse=True))
_CAPITAL = "[A-ZÀ-ÖØ-ÞА-ЯЁ]"
# Hyphens and apostrophes join the parts of a name, but for an English "'s".
_NAME = rf"{_CAPITAL}(?:[^\W\d_]|(?:-|['’](?!s\b))(?=[^\W\d_]))+"
_PARTICLE = rf"(?:(?:{PARTICLES}) (?:(?:der|den|la|las|los) )?)?"
_PERSON = rf"(?:(?:{_NAME}|{_CAPITAL}\.?) ){{0,3}}{_PARTICLE}{_NAME}"
_NAME_PART = re.compile(rf"{_NAME}|{_CAPITAL}\b\.?")
_CAPITALISED = re.compile(rf"\b{_NAME}\b")
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# Card numbers in groups of four, or of 4, 6 and the rest.  Those that begin with
# 2 lie between 2200 and 2720, which keeps times written as digits out.
_CARD = (
    r"[3-6][0-9]{3}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{2,4}|[3-6][0-9]{16,18}"
    r"|3[0-9]{3}[ -][0-9]{6}[ -][0-9]{4,5}"
    r"|2(?:[2-6][0-9]{2}|7[01][0-9]|720)(?:[ -]?[0-9]{4}){3}"
)
_GAP = r"[ \u00a0\u202f.()/-]{0,3}"
# Phone numbers with a country code.  Where the length of its numbers is known,
# digits that follow are not taken in.
_ABROAD = (
    rf"(?:\+|00(?=(?:{_GAP}[0-9]){{10}})){_GAP}(?:1(?:{_GAP}[0-9]){{10}}"
    rf"|3{_GAP}[34]{_GAP}(?:\(0\){_GAP})?[1-9](?:{_GAP}[0-9]){{8}}"
    rf"|4{_GAP}[49]{_GAP}(?:\(0\){_GAP})?[1-9](?:{_GAP}[0-9]){{6,10}}"
    rf"|[1-9](?:{_GAP}[0-9]){{7,14}})(?![0-9])"
)
_NATIONAL = "|".join((
    # English: 4155550123, (415) 555-0123, 1-415-555-0123
    r"(?:1[ .-]?)?(?:\([2-9][0-9]{2}\)|[2-9][0-9]{2})[ .-]?[2-9][0-9]{2}[ .-]?[0-9]{4}",
    r"(?:1[ .-])?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}",
    # French: 01 23 45 67 89
    r"0[1-9](?:[ \u00a0\u202f.-][0-9]{2}){4}",
    # German and British: 030 12345678, (0171) 123 45 67, 030/123456-78, 020 7946 0958
    r"\(?0[1-9](?=[0-9]{1,3}[) /-])(?:[ ()/-]{0,3}[0-9]){6,10}",
    # French, German or British without gaps
    r"0[1-9][0-9]{7,10}",
    # Spanish: 612 345 678, 612 34 56 78, 91 123 45 67; with points it is an amount
    r"[6-9][0-9]{2}(?P<gap>[ -]?)[0-9]{3}(?P=gap)[0-9]{3}",
    r"[6-9][0-9]{2}(?:[ .-][0-9]{2}){3}|[89][0-9][ .-][0-9]{3}(?:[ .-][0-9]{2}){2}",
))
ENTITY = re.compile(
    r"(?P<email>[A-Za-z0-9][A-Za-z0-9_.+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)"
    r"|(?=[+(0-9])(?:"  # spares letters the comparison with each kind of number
    rf"(?P<ip>(?<![0-9.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?[0-9]))"
    rf"|(?P<card>(?<![\w-])(?:{_CARD})(?![\w-]))"
    # A date is taken whole, so that its parts don't join the digits behind it.
    r"|(?P<date>(?<![\w+])(?:[12][0-9]{3}(?P<ymd>[./-])[0-9]{2}(?P=ymd)[0-9]{2}"
    r"|[0-9]{2}(?P<dmy>[./-])[0-9]{2}(?P=dmy)[12][0-9]{3})(?![\w-]|[./][0-9]))"
    rf"|(?P<phone>(?<![\w+])(?:{_ABROAD}|(?<![0-9][.,/-])(?:{_NATIONAL})(?!\w|[.,/-][0-9])))"
    r"|(?P<groups>(?<![\w+])(?:\([0-9]{2,4}\)|[0-9]{2,4})(?:[ .-][0-9]{2,4}){2,4}(?![\w-])))"
    rf"|\b(?P<title>(?:{_TITLE})\.?(?: (?:(?:{_TITLE})\b\.?|med\.|jur\.|phil\.))*) (?P<person>{_PERSON})"
)
# Texts without any of these hold no entity and are never sent to Python.
# The look-ahead at a title's first letter spares the others the comparison.
HINT = rf"@|[0-9]{_GAP}[0-9]|(?=[{''.join(sorted({t[0] for t in _GENDER}))}])(?:{_TITLE})[. ]"


def _marked(text: str) -> Iterator[tuple[int, int, str, str]]:
    """Entities that show by their form or by a title before them.

    The value is what all spellings share: the digits of a number, an address in
    lower case.  A name's kind also has its script and gender.  Phone numbers with
    a country code begin with "+"; without one, only North American numbers tell
    their country, so others count as numbers of their own.
    """
    for m in ENTITY.finditer(text):
        kind = m.lastgroup
        if kind == "person":
            titles = [_GENDER.get(t) or _GENDER.get(t.strip(".")) for t in m["title"].split()]
            gender = next(filter(None, titles), "")
            parts = list(_NAME_PART.finditer(text, *m.span("person")))
            for part in parts:
                script = "cyrillic" if part[0][0] >= "А" else "latin"
                told = f"surname:{script}" if part is parts[-1] else f"given:{script}:{gender}"
                yield (*part.span(), told, part[0].lower().rstrip("."))
        elif kind == "card":
            digits = _digits(m[0])
            # Longer numbers without a valid checksum are mostly ids.
            if len(digits) <= 16 or _checksum(digits) == 0:
                yield (*m.span(), kind, digits)
        elif kind in ("phone", "groups"):
            # In other groups, fewer digits are amounts rather than phone numbers.
            if kind == "phone" or 10 <= len(_digits(m[0])) <= 15:
                yield (*m.span(), "phone", _phone(m[0]))
        elif kind != "date":
            yield (*m.span(), kind, m[0].lower())


def entities(text: str) -> Iterator[tuple[int, int, str, str]]:
    """Start, end, kind and canonical value of each entity, in order.

    Once a text has a person with a title, the same given name or surname counts
    everywhere in it, also one half of a double name.  If two persons share the
    word, it means the first.
    """
    found = list(_marked(text))
    names: dict[str, tuple[str, str]] = {}
    for _, _, kind, value in found:
        if kind.startswith(("given:", "surname:")):
            for word in (value, *value.split("-")):
                names.setdefault(word, (kind, value))
    at = 0
    for entity in [*found, None]:
        if names:
            for m in _CAPITALISED.finditer(text, at, entity[0] if entity else len(text)):
                if known := names.get(m[0].lower()):
                    yield (*m.span(), *known)
                elif "-" in m[0]:
                    for half in re.finditer("[^-]+", m[0]):
                        if known := names.get(half[0].lower()):
                            yield (m.start() + half.start(), m.start() + half.end(), *known)
        if entity:
            yield entity
            at = entity[1]


def _digits(found: str) -> str:
    """The digits of a number, without the "(0)" that is not dialled from abroad."""
    return re.sub(r"\(0\)|[^0-9]", "", found)


def _phone(found: str) -> str:
    """A phone number's digits, after "+" where the country is known."""
    digits = _digits(found)
    if found[0] == "+" or digits.startswith("00"):
        return "+" + digits.removeprefix("00")
    return f"+1{digits[-10:]}" if re.fullmatch("1?[2-9][0-9]{9}", digits) else digits


def draw(secret: bytes, kind: str, value: str, attempt: int) -> str:
    """A surrogate for an entity.  Later attempts draw from ever more values."""
    seed = blake2b(f"{kind}\n{value}\n{attempt}".encode(), key=secret, digest_size=16).digest()
    rng = Random(int.from_bytes(seed, "big"))
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    if kind == "email":
        name, _, host = value.partition("@")
        labels = [_alike(x, rng) for x in host.split(".")[:-2]]
        more = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=attempt))
        return f"{_alike(name, rng)}{more}@{'.'.join([*labels, 'example.org'])}"
    if kind == "ip":
        return ".".join(str(rng.randint(1, 254)) for _ in range(4))
    if kind == "card":
        body = value[0] + digits(len(value) - 2)
        # The last digit keeps a valid checksum valid and a wrong one wrong.
        return body + str((_checksum(value) - _checksum(body + "0")) % 10)
    if kind == "phone" and not re.fullmatch(r"\+1[0-9]{10}", value):
        # The country or the kind of line still shows, unless such numbers run out.
        shown = 4 if value[0] == "+" else 2 if value[0] == "0" else 1
        shown = max(1, shown - attempt // 4)
        return value[:shown] + digits(len(value) - shown)
    if kind == "phone":
        country, area, exchange = value[:-10], value[-10:-7], value[-7:-4]
        area = rng.choice("23456789") + digits(2)
        return country + area + (exchange if exchange == "555" else digits(3)) + digits(4)
    part, script, *gender = kind.split(":")
    if part == "given":
        return "-".join(rng.choices(FIRST_NAMES[script, gender[0]], k=1 + attempt))
    return "".join(rng.choices(SYLLABLES[script], k=2 + attempt)).capitalize()


def _alike(text: str, rng: Random) -> str:
    """Letters for letters and digits for digits."""
    letters, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    return "".join(rng.choice(digits) if c in digits else rng.choice(letters) if c.isalpha() else c for c in text)


def _checksum(number: str) -> int:
    """The Luhn sum modulo 10, which is 0 for a valid card number."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10


def dress(found: str, kind: str, surrogate: str) -> str:
    """A surrogate in the spelling of the text that it replaces."""
    if kind in ("card", "phone"):
        shown, new = _digits(found), surrogate.removeprefix("+")
        # A text may leave the country code out or put zeros before it.
        digits = iter(shown[: max(0, len(shown) - len(new))] + new[-len(shown) :])
        return re.sub(r"\(0\)|[0-9]", lambda m: m[0] if m[0] == "(0)" else next(digits), found)
    if kind.startswith("given:") and len(found.rstrip(".")) == 1:
        # An initial stays one, but never the same.
        return next(c for c in surrogate.upper() if c.isalpha() and c != found[0]) + found[1:]
    return surrogate.upper() if found.isupper() and len(found) > 1 else surrogate


def person(kind: str) -> str:
    """The kind without the gender that a title told: one name is one person,
    whatever the title."""
    return ":".join(kind.split(":")[:2])


def _mentioned(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: sorted({(kind, value) for _, _, kind, value in entities(t)}))


def _replaced(texts: pd.Series, known: pd.Series) -> pd.Series:
    out = []
    for text, own in zip(texts, known):
        surrogate = {(person(e["kind"]), e["value"]): e["surrogate"] for e in own} if own is not None else {}
        parts, at = [], 0
        for start, end, kind, value in entities(text):
            parts += [text[at:start], dress(text[start:end], kind, surrogate[person(kind), value])]
            at = end
        out.append("".join([*parts, text[at:]]))
    return pd.Series(out, dtype=object)


def assign_surrogates(found: DataFrame, secret: bytes, folder: str) -> DataFrame:
    """``kind``, ``value`` and ``surrogate`` for every distinct entity in ``found``.

    A given name under titles of both genders, or of none, gets one that tells none.

    Each round draws for the entities that have none.  A draw counts unless it
    is a real entity, was given out before, or another entity drew the same.
    """
    spark = found.sparkSession

    def keep(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    def drawn(attempt: int):
        @F.pandas_udf("string")
        def surrogate(kinds: pd.Series, values: pd.Series) -> pd.Series:
            return pd.Series([draw(secret, k, v, attempt) for k, v in zip(kinds, values)], dtype=object)

        return surrogate("kind", "value")

    # What must differ: all given names of a script, say, whatever their gender.
    group, told = F.substring_index("kind", ":", 2), F.get(F.split("kind", ":"), F.lit(2))
    named = found.groupBy(group.alias("group"), "value").agg(F.array_remove(F.collect_set(told), "").alias("told"))
    gender = F.when(F.size("told") == 1, F.get("told", F.lit(0))).otherwise("")
    kind = F.when(F.col("group").startswith("given:"), F.concat("group", F.lit(":"), gender)).otherwise(F.col("group"))
    real = keep(named.select("group", "value", kind.alias("kind")), "entities")
    open_, taken, given, attempt = real, real.select("group", F.lower("value").alias("drawn")), None, 0
    while not open_.isEmpty():
        new = keep(
            open_.withColumn("surrogate", drawn(attempt))
            .withColumn("drawn", F.lower("surrogate"))
            .join(taken, ["group", "drawn"], "left_anti")
            .groupBy("group", "drawn")
            .agg(F.min(F.struct("value", "kind", "surrogate")).alias("first"))
            .select("group", "drawn", "first.*"),
            f"round-{attempt}",
        )
        given = new if given is None else given.unionByName(new)
        taken = taken.unionByName(new.select("group", "drawn"))
        open_ = keep(open_.join(new, ["group", "value"], "left_anti"), f"open-{attempt}")
        attempt += 1
    given = given if given is not None else real.withColumn("surrogate", F.lit(""))
    return given.select("kind", "value", "surrogate")


def replace_entities(docs: DataFrame, secret: bytes, text: str = "text") -> DataFrame:
    """``docs`` with every entity in ``text`` replaced; all else, nulls and row
    order aside, stays as it is.

    Only texts that can hold an entity leave the JVM or move between machines.
    Texts meet their entities by a hash of the text, so rows need no key, and
    copies of one text share a single list.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "surrogates")
    may_hold = F.coalesce(F.col(text).rlike(HINT), F.lit(False))
    some = docs.where(may_hold)
    mentioned = F.pandas_udf(_mentioned, "array<struct<kind:string,value:string>>")
    mentions = some.select(F.xxhash64(text).alias("text"), F.inline(mentioned(text))).distinct()
    mentions.write.parquet(f"{folder}/mentions")
    mentions = spark.read.schema(mentions.schema).parquet(f"{folder}/mentions")
    group = F.substring_index("kind", ":", 2)
    given = assign_surrogates(mentions, secret, folder).withColumn("kind", group)
    own, hashed = unused(docs, "entities"), unused(docs, "text_hash")
    known = (
        mentions.select("text", group.alias("kind"), "value").distinct()
        .join(given, ["kind", "value"])
        .groupBy(F.col("text").alias(hashed))
        .agg(F.collect_list(F.struct("kind", "value", "surrogate")).alias(own))
    )
    # Stored, so that the join can split a text that many rows repeat.
    known.write.parquet(f"{folder}/known")
    known = spark.read.schema(known.schema).parquet(f"{folder}/known")
    done = some.withColumn(hashed, F.xxhash64(text)).join(known, hashed, "left")
    done = done.withColumn(text, F.pandas_udf(_replaced, "string")(text, own))
    return docs.where(~may_hold).unionByName(done.select(*docs.columns))


def document_surrogates(spark: SparkSession, tables_dir: str, secret: bytes = b"change me") -> DataFrame:
    """Every document's text with surrogates for personal data."""
    docs = read_table(spark, f"{tables_dir}/documents.parquet", ["doc_id", "text"])
    return replace_entities(docs, secret)
