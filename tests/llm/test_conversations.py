"""Repair of conversations against a search of all edits, on made-up chats with every fault."""

import hashlib
import random
import re
from itertools import groupby

import pytest

from privlayers.llm import conversations
from privlayers.llm.conversations import cheapest_edits, repair_conversations, repair_summaries

SCHEMA = "conv_id long, turn long, role string, text string, chunk string, place int"
ORDER = re.compile(r"(s?(ua)+)?\Z")
# Made up for the test: complete, cut off, repeated and blank turns.
TEXTS = ["Hello there.", "What now?", "It stops here", "Yes!", " \t", "", None]
ROLES = ["user", "assistant", "system", "user", "assistant", "tool", None]


def plain_repair(messages):
    """The least (cost, edits, lines), trying all edits; up to two inserts in a row can be of use."""
    best = {("", ""): (0, [])}

    def inserted(ways):
        for _ in range(2):
            for (edits, roles), (cost, lines) in list(ways.items()):
                for role in ("user", "assistant"):
                    key = (edits + "I", roles + role[0])
                    if fits(key[1]):
                        ways.setdefault(key, (cost + 3, [*lines, f"{role}:"]))
        return ways

    def fits(roles):
        return any(ORDER.match(roles + end) for end in ("", "a", "ua"))

    for role, text, fault in messages:
        after = {}
        for (edits, roles), (cost, lines) in inserted(best).items():
            after[edits + "D", roles] = (cost + 4, lines)
            if fault in ("blank", "duplicate"):
                continue
            extra = 3 if fault == "truncated" else 0
            for new in {role, "user", "assistant"}:
                key = (edits + ("K" if new == role else "R"), roles + (new or " ")[:1])
                if fits(key[1]):
                    after[key] = (cost + extra + 3 * (new != role), [*lines, f"{new}:{text}"])
        best = after
    return min((cost, edits, lines) for (edits, roles), (cost, lines) in inserted(best).items() if ORDER.match(roles))


def plain_summary(rows):
    seen, messages = set(), []
    for _, role, text in rows:
        if not re.search(r"[^\x20\x09-\x0D]", text or ""):
            fault = "blank"
        elif (role, text) in seen:
            fault = "duplicate"
        else:
            fault = "" if text.strip(" \t\n\x0b\f\r")[-1] in ".!?" else "truncated"
        seen.add((role, text))
        messages.append((role, text, fault))
    cost, edits, lines = plain_repair(messages)
    turns = [t for t, _, _ in rows if t is not None]
    roles = [(r or "")[:1] for _, r, _ in rows]
    faults = [sum(m[2] == f for m in messages) for f in ("blank", "duplicate", "truncated")]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    return (gaps, *faults, illegal, cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up_chats(n):
    draw = random.Random(7)
    for chat in range(n):
        for turn in range(draw.randint(1, 5)):
            roles = ROLES if chat % 2 else ["user", "assistant"]
            role, text = draw.choice(roles), draw.choice(TEXTS)
            at = None if draw.random() < 0.05 else turn * draw.choice([1, 1, 2]) + 10 * turn
            yield from [(chat, at, role, text, "x", 1)] * draw.choice([1, 1, 1, 2])


@pytest.mark.parametrize("chunk", [1, 2, 1000])
def test_edits_in_chunks_are_the_cheapest(monkeypatch, chunk):
    draw = random.Random(3)
    for _ in range(100):
        coded = "".join(draw.choice("uuaasUA-?!") for _ in range(draw.randint(0, 5)))
        roles = {"u": "user", "a": "assistant", "s": "system", "?": "tool", "!": "tool", "-": "user"}
        messages = [
            (roles[c.lower()], "x", "blank" if c == "-" else "truncated" if c.isupper() or c == "!" else "") for c in coded
        ]
        pieces = [coded[i : i + chunk] for i in range(0, len(coded), chunk)]
        assert cheapest_edits(pieces) == plain_repair(messages)[:2], coded


def test_summaries_match_a_plain_repair(spark):
    rows = list(made_up_chats(60))
    got = repair_summaries(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()

    def order(row):
        digest = hashlib.sha256((row[3] or "").encode()).digest()
        return row[0], row[1] is not None, row[1] or 0, row[2] is not None, row[2] or "", digest

    chats = groupby(sorted(rows, key=order), key=lambda r: r[0])
    assert {r.conv_id: tuple(r)[1:] for r in got} == {c: plain_summary([r[1:4] for r in chat]) for c, chat in chats}


def test_repaired_messages_and_a_long_conversation(spark):
    # One conversation holds most rows, so that it is cut into chunks and lies in many partitions.
    n = 5 * conversations.CHUNK
    rows = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.", "x", 1) for i in range(n)]
    rows += [(2, 0, "user", "Hi.", "x", 1), (2, 1, "user", "Anyone", "x", 1), (None, None, "system", "No one.", "x", 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    repaired = repair_conversations(df)
    whole = sorted((r.place, r.text) for r in repaired.where("conv_id = 1").collect())
    assert whole == [(i, f"Turn {i}.") for i in range(n)]
    short = [tuple(r)[1:] for r in repaired.where("conv_id = 2").orderBy("place").collect()]
    assert short == [(0, 0, "user", "Hi.", "K"), (1, 1, "assistant", "Anyone", "R")]
    found = {r.conv_id: r for r in repair_summaries(df).collect()}
    assert (found[1].cost, found[1].edits, found[1].gaps, found[1].illegal) == (0, "K" * n, 0, 0)
    assert (found[2].cost, found[2].edits) == (6, "KR") and (found[None].cost, found[None].edits) == (4, "D")


def test_empty_table(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert repair_summaries(df).collect() == [] and repair_conversations(df).collect() == []
