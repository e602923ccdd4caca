"""Repairs of made-up conversations, against every possible way to edit them."""

import random
import re
from hashlib import sha256
from itertools import product

from keelson.llm.turn_repair import Repair, conversation_repairs, plan_repairs, repaired_turns

SOUND = re.compile(r"(s?(ua)+)?")
FAULTS = ("", "", "blank", "duplicate", "truncated")


def cheapest(turns):
    """Try all edits with up to two insertions before each turn and at the end."""
    insertions = [("I" * n, "".join(roles), 2 * n) for n in range(3) for roles in product("ua", repeat=n)]
    ways = [("", "", 0)]
    for role, fault in turns:
        extra = fault == "truncated"
        own = [("D", "", 3)]
        if fault in ("", "truncated"):
            own += [("K", role, extra), ("R", "u", 2 + extra), ("R", "a", 2 + extra)]
        ways = [
            (e + i + x, r + j + y, c + k + z)
            for e, r, c in ways for i, j, k in insertions for x, y, z in own
            if c + k + z <= 3 * len(turns) and re.match(r"s?(ua)*u?$", r + j + y)
        ]
    ways = [(c + k, e + i) for e, r, c in ways for i, j, k in insertions if SOUND.fullmatch(r + j)]
    return min(ways)


def repair(turns):
    own = Repair()
    for turn in turns:
        own.add(*turn)
    return own.finish()


def test_small_conversations_get_the_cheapest_repair():
    chance = random.Random(1)
    for _ in range(150):
        turns = [(chance.choice("suuaat"), chance.choice(FAULTS)) for _ in range(chance.randrange(4))]
        assert repair(turns) == cheapest(turns), turns


def test_long_conversations_equal_a_plain_search():
    chance = random.Random(2)
    for _ in range(20):
        turns = [(chance.choice("suuaat"), chance.choice(FAULTS)) for _ in range(chance.randrange(30, 200))]
        best = {"": (0, "")}
        for role, fault in turns:
            new = {}
            for last, (cost, edits) in best.items():
                for inserted in ("", "I"):
                    at = ("a" if last == "u" else "u") if inserted else last
                    base, extra = cost + 2 * len(inserted), fault == "truncated"
                    moves = [(at, base + 3, "D")]
                    if fault in ("", "truncated"):
                        moves.append(("a" if at == "u" else "u", base + 2 + extra, "R"))
                        if re.match(r"s?(ua)*u?$", {"": "", "s": "s", "u": "u", "a": "ua"}[at] + role):
                            moves.append((role, base + extra, "K"))
                    for to, total, letter in moves:
                        way = (total, edits + inserted + letter)
                        new[to] = min(new.get(to, way), way)
            best = new
        ends = [best[k] for k in ("", "a") if k in best]
        if "u" in best:
            ends.append((best["u"][0] + 2, best["u"][1] + "I"))
        assert repair(turns) == min(ends)


def test_faults_and_repaired_turns(spark):
    # Made-up chats; the last id has no message left.
    rows = [
        (1, 0, "user", "Hi."), (1, 2, "assistant", "Yes."), (1, 2, "assistant", "Yes."), (1, 3, "user", "And"),
        (2, None, "tool", "x."), (2, 5, None, None), (2, 5, "user", " \n"), (2, None, "user", "Hi."),
        (None, 1, "system", "Be kind."), (None, 2, "user", "Hi."), (None, 9, "assistant", "Hi!"), (None, 10, "user", "Hi."),
    ]
    messages = spark.createDataFrame([(*r, 7) for r in rows], "conv_id long, turn long, role string, text string, audit int")
    ids = spark.createDataFrame([(1,), (2,), (2,), (None,), (3,)], "conv_id long")
    got = {r.conv_id: r for r in conversation_repairs(messages, ids).collect()}
    assert len(got) == 4
    counts = {k: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for k, r in got.items()}
    assert counts[1] == (1, 0, 1, 1, 1, 6 + 0, "KKDD")
    assert counts[3] == (0, 0, 0, 0, 0, 0, "")
    assert counts[None] == (6, 0, 1, 0, 0, 3, "KKKD")
    # "tool" becomes a user, the user an assistant; both blank turns go.
    assert counts[2] == (0, 2, 0, 0, 3, 10, "RRDD")
    assert got[1].repaired_sha256 == sha256(b"user:Hi.\nassistant:Yes.").hexdigest()
    assert got[3].repaired_sha256 == sha256(b"").hexdigest()
    turns = repaired_turns(messages, plan_repairs(messages)).where("conv_id = 2").orderBy("position").collect()
    assert [(t.edit, t.role, t.text) for t in turns] == [("R", "user", "x."), ("R", "assistant", "Hi.")]
    assert plan_repairs(messages.limit(0)).count() == 0


def test_a_text_repeated_in_a_long_conversation_counts_once(spark):
    # A made-up chat of 3,000 turns that all say the same.
    rows = [(4, i, "ua"[i % 2], "Ok.") for i in range(3_000)]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    plan = plan_repairs(messages).first()
    assert (plan.duplicate, plan.illegal, plan.cost, plan.audit) == (2_998, 0, 3 * 2_998, "KK" + "D" * 2_998)
