"""Repairing the order of turns in damaged conversations at the least cost.

A sound conversation is an optional system turn, then pairs of a user and an
assistant turn.  Each turn may be kept, given another role or deleted, and empty
turns may be inserted.  All choices form a graph without cycles whose nodes are
the role of the last turn so far.  Every edge weighs one whole number: its high
digits hold the cost, its low digits the letters of the edits at the turn's own
place.  The smallest sum thus is the cheapest repair, and among equally cheap
ones the first in alphabetical order.

Conversations are read as sorted streams.  A task holds the edits of one
conversation, a letter or two per turn, but never its texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.session import new_work_dir
from keelson.sources.tables import read_table

CHANGE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1  # costs; the last for keeping a truncated turn
ROLES = {"u": "user", "a": "assistant"}
_BLANKS = " \t\n\x0b\f\r"
_LETTERS = " DIKR"  # an edit's digit is its place here: in alphabetical order, none first
_BLOCK = 32  # turns that a weight has places for
_PLACE = 6  # bits of a turn's place: two letters, an insertion and the turn's edit
_RANK = _PLACE * (_BLOCK + 1)
_COST = _RANK + 2


def _follows(last: str, role: str) -> bool:
    """Whether a turn may follow; roles are initials, ``last`` is empty at the start."""
    return role == ("a" if last == "u" else "u") or (last, role) == ("", "s")


def _edges(role: str, fault: str) -> list[tuple[str, str, int, int]]:
    """Edges for a turn: last role before and after it, cost, and letters as digits.

    One insertion before a turn is enough: two would leave the last role as it
    is, or end a system turn at a higher cost than deleting it.
    """
    edges = []
    kept_at = CUT_OFF if fault == "truncated" else 0
    for before in ("", "s", "u", "a"):
        for inserted in (False, True):
            last = ("a" if before == "u" else "u") if inserted else before
            other = "a" if last == "u" else "u"
            choices = [("D", last, DELETE)]
            if fault not in ("blank", "duplicate"):
                choices.append(("R", other, CHANGE + kept_at))
                if _follows(last, role):
                    choices.append(("K", role, kept_at))
            for letter, after, cost in choices:
                letters = ("I" if inserted else "") + letter
                digits = sum(_LETTERS.index(x) << 3 * (1 - i) for i, x in enumerate(letters))
                edges.append((before, after, cost + INSERT * inserted, digits))
    return edges


class Repair:
    """The cheapest repairs of one conversation, turn by turn."""

    def __init__(self) -> None:
        self.weights = {"": 0}  # of the best way to each last role
        self.place = _BLOCK
        self.edits: list[tuple] = [()]  # earlier blocks of each way, by its rank
        self.known: dict[tuple[str, str], list[tuple[str, str, int, int]]] = {}

    def add(self, role: str, fault: str) -> None:
        if not self.place:
            self._close_block()
        if (role, fault) not in self.known:
            self.known[role, fault] = _edges(role, fault)
        best: dict[str, int] = {}
        for before, after, cost, digits in self.known[role, fault]:
            if before in self.weights:
                total = self.weights[before] + (cost << _COST) + (digits << _PLACE * self.place)
                if total < best.get(after, total + 1):
                    best[after] = total
        self.weights = best
        self.place -= 1

    def _way(self, weight: int) -> tuple:
        """All blocks of edits behind a weight, the last one first."""
        digits = (weight >> 3 * i & 7 for i in reversed(range(_RANK // 3)))
        return "".join(_LETTERS[d] for d in digits if d), self.edits[weight >> _RANK & 3]

    def _close_block(self) -> None:
        """Put the letters away; the ways' alphabetical order is all that later
        turns need to know of them.  No way's letters begin another's here."""
        letters = (1 << _COST) - 1
        ways = sorted(self.weights.items(), key=lambda way: way[1] & letters)
        self.edits = [self._way(weight) for _, weight in ways]
        self.weights = {last: (weight >> _COST << _COST) + (i << _RANK) for i, (last, weight) in enumerate(ways)}
        self.place = _BLOCK

    def finish(self) -> tuple[int, str]:
        """Cost and letters of the cheapest repair."""
        ends = [self.weights[last] for last in ("", "a") if last in self.weights]
        if "u" in self.weights:
            insertion = _LETTERS.index("I") << 3 + _PLACE * self.place
            ends.append(self.weights["u"] + (INSERT << _COST) + insertion)
        best, blocks = min(ends), []
        way = self._way(best)
        while way:
            blocks.append(way[0])
            way = way[1]
        return best >> _COST, "".join(reversed(blocks))


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Each conversation's id with an iterator over its rows."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    return groupby(rows, key=lambda row: row[0])


def _in_batches(schema: str, rows: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]], chars: int = 4_000_000):
    """A function for ``mapInArrow`` that passes rows on in batches of bounded size."""
    names = [column.split()[0] for column in schema.split(", ")]
    types = [pa.string() if column.endswith("string") else pa.int64() for column in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0

        def batch() -> pa.RecordBatch:
            columns = zip(*held) if held else [[]] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        for row in rows(batches):
            held.append(row)
            size += 100 + sum(len(x) for x in row if isinstance(x, str))
            if size > chars:
                yield batch()
                held, size = [], 0
        yield batch()

    return run


PLAN = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
)


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for conv, rows in _conversations(batches):
        repair, faults = Repair(), dict.fromkeys(("", "blank", "duplicate", "truncated"), 0)
        first = last = previous = None
        distinct = illegal = 0
        for _, turn, role, text, repeated in rows:
            said = text.rstrip(_BLANKS)
            if not said:
                fault = "blank"
            elif repeated or (turn, role, text) == previous:
                fault = "duplicate"
            else:
                fault = "" if said[-1] in ".!?" else "truncated"
            faults[fault] += 1
            illegal += previous is not None and previous[1][:1] + role[:1] not in ("su", "ua", "au")
            if turn is not None and turn != last:
                first, last, distinct = turn if first is None else first, turn, distinct + 1
            repair.add(role[:1], fault)
            previous = (turn, role, text)
        gaps = 0 if last is None else last - first + 1 - distinct
        yield (conv, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, *repair.finish())


def _clean(messages: DataFrame) -> DataFrame:
    """The columns in use, with one space for a missing role or text."""
    return messages.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])


def _streams(rows: DataFrame, *order) -> DataFrame:
    """Whole conversations per task, with their rows in order."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order, F.asc_nulls_first("turn"), "role", "text")


def plan_repairs(messages: DataFrame) -> DataFrame:
    """Per conversation the faults of its turns and its cheapest repair.

    A turn's first fault counts: ``blank``; ``duplicate``, a role and text seen
    earlier; or ``truncated``, without a closing mark.  ``gaps`` are the numbers
    missing between turns, ``illegal`` the neighbours whose roles don't follow
    each other.  ``audit`` has a letter per edit: K keeps a turn, R changes its
    role, D deletes it, I inserts an empty one.

    Turns are ordered by ``turn``, missing ones first; ties by role and text.  A
    missing role or text is one space.  Rows without ``conv_id`` are one
    conversation.  Roles count by their first letter.  Other columns are
    ignored, and an empty table gives no rows.
    """
    spark = messages.sparkSession
    rows = _clean(messages)
    place = F.struct(F.isnotnull("turn").alias("known"), F.col("turn"))
    said = F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    known = rows.select(F.col("conv_id").alias("conv"), said.alias("said"), place.alias("place"))
    folder = new_work_dir(spark, "repeats")
    repeats = known.groupBy("conv", "said").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    # Stored, so that the join knows their size before it moves any text.
    repeats.where("n > 1").drop("n").write.parquet(folder)
    repeats = read_table(spark, folder)
    same = F.col("conv_id").eqNullSafe(F.col("conv")) & (said == F.col("said"))
    told = rows.join(repeats, same, "left").select(
        "conv_id", "turn", "role", "text", F.coalesce(place > F.col("first"), F.lit(False)).alias("repeated")
    )
    return _streams(told).mapInArrow(_in_batches(PLAN, _plan), PLAN)


REPAIRED = "conv_id long, position long, edit string, role string, text string"


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for conv, rows in _conversations(batches):
        # The plan comes before the turns.
        edits, last, position = iter(next(rows)[5] or ""), "", 0
        for _, _, role, text, _, _ in rows:
            for edit in edits:
                new = ROLES["a" if last == "u" else "u"] if edit in "RI" else role
                if edit != "D":
                    yield conv, position, edit, new, "" if edit == "I" else text
                    last, position = new[:1], position + 1
                if edit != "I":
                    break
        for edit in edits:
            yield conv, position, edit, ROLES["a" if last == "u" else "u"], ""


def repaired_turns(messages: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of all conversations after the repairs in ``plans``, which
    :func:`plan_repairs` made for the same messages, in order of ``position``.

    Each task returns whole conversations with their turns in order.
    """
    turns = _clean(messages).withColumns({"part": F.lit(1), "audit": F.lit(None).cast("string")})
    heads = plans.select(
        "conv_id", *[F.lit(None).cast(t).alias(c) for c, t in (("turn", "long"), ("role", "string"), ("text", "string"))],
        F.lit(0).alias("part"), "audit",
    )
    return _streams(heads.unionByName(turns), "part").mapInArrow(_in_batches(REPAIRED, _apply), REPAIRED)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for conv, rows in _conversations(batches):
        digest = sha256()
        for _, position, _, role, text in rows:
            digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
        yield conv, digest.hexdigest()


def conversation_repairs(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, repair and a digest of the repaired turns for each ``conv_id`` in
    ``conversations``, also for those without any message left."""
    spark = messages.sparkSession
    folder = new_work_dir(spark, "repairs")
    plan_repairs(messages).write.parquet(folder)
    plans = read_table(spark, folder)
    schema = "conv_id long, repaired_sha256 string"
    digests = repaired_turns(messages, plans).mapInArrow(_in_batches(schema, _digest), schema)
    every = conversations.select(F.col("conv_id").alias("id")).distinct()
    told = every.join(plans, F.col("id").eqNullSafe(F.col("conv_id")), "left").drop("conv_id")
    told = told.join(digests, F.col("id").eqNullSafe(F.col("conv_id")), "left").drop("conv_id")
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return told.select(
        F.col("id").alias("conv_id"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(sha256().hexdigest())).alias("repaired_sha256"),
    )
