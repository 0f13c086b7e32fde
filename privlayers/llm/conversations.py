"""Repair of conversations: the cheapest edits that give them an order of roles to train on.

A repaired conversation alternates between user and assistant, begins with the user, ends with
the assistant, and may have a system message first. Messages are kept, given another role or
deleted, and empty ones inserted. Blank, repeated and truncated messages cost extra or must go.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from privlayers.llm.corpus import WORD
from privlayers.storage import stored

# Messages whose edits are derived together; longer conversations are cut and put together.
CHUNK = 1000
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

# What has been said so far: nothing, a system message, a user's turn, an assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
# Empty messages that complete a conversation.
COMPLETED = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}

FAULTS = ("blank", "duplicate", "truncated")
# Initials of neighbouring roles that may follow each other.
LEGAL = ("su", "ua", "au")
WHITE_SPACE = " \t\n\x0b\x0c\r"


@lru_cache(maxsize=100_000)
def derive(messages: str, begin: int) -> tuple[tuple[int, str] | None, ...]:
    """For each state after ``messages``, the least (cost, edits) that leads there from ``begin``.

    A message is its role's initial, in upper case if truncated; ``?`` or, truncated, ``!`` for
    other roles; and ``-`` if it must go. Edits are K(eep), R(erole), D(elete) and I(nsert).
    Items are (messages read, state). Taken from the agenda in the order of (cost, edits), an
    item is final the first time, because no edit makes an earlier value. Equal costs of one item
    never have edits of which one begins the other, so going on keeps their order. Nothing is
    inserted after the last message: that is left to what follows.
    """
    agenda, final = [(0, "", 0, begin)], {}
    goals = [None] * len(AFTER)
    while agenda:
        cost, edits, at, state = heappop(agenda)
        if (at, state) in final:
            continue
        final[at, state] = edits
        if at == len(messages):
            goals[state] = (cost, edits)
            continue
        heappush(agenda, (cost + DELETE, edits + "D", at + 1, state))
        message = messages[at]
        extra = TRUNCATED if message.isupper() or message == "!" else 0
        for role, after in AFTER[state].items():
            if role != "s":
                heappush(agenda, (cost + INSERT, edits + "I", at, after))
            if message.lower() == role:
                heappush(agenda, (cost + extra, edits + "K", at + 1, after))
            elif message != "-" and role != "s":
                heappush(agenda, (cost + extra + REROLE, edits + "R", at + 1, after))
    return tuple(goals)


def cheapest_edits(chunks: list[str]) -> tuple[int, str]:
    """The least (cost, edits) that repairs a conversation given in ``chunks`` of messages.

    After each chunk, only the best way to each state is kept, with its rank among them."""
    ways, steps = {START: (0, 0)}, []
    for chunk in chunks:
        found = {}
        for before, (cost, rank) in ways.items():
            for state, goal in enumerate(derive(chunk, before)):
                if goal:
                    way = (cost + goal[0], rank, goal[1], before)
                    found[state] = min(found.get(state, way), way)
        ranks = {way: i for i, way in enumerate(sorted({w[1:3] for w in found.values()}))}
        steps.append({state: (w[3], w[2]) for state, w in found.items()})
        ways = {state: (w[0], ranks[w[1:3]]) for state, w in found.items()}
    ends = [(cost + INSERT * len(COMPLETED[state]), rank, state) for state, (cost, rank) in ways.items()]
    cost, _, state = min(ends)
    parts = [COMPLETED[state]]
    for step in reversed(steps):
        state, edits = step[state]
        parts.append(edits)
    return cost, "".join(reversed(parts))


def _message(row: dict) -> str:
    """A message as one character; see ``derive``."""
    if row["blank"] or row["later"]:
        return "-"
    role = (row["role"] or "")[:1]
    if role not in ("s", "u", "a"):
        return "!" if row["truncated"] else "?"
    return role.upper() if row["truncated"] else role


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Sorted messages as a row per chunk of a conversation, which may go on in the next partition."""
    place = TaskContext.get().partitionId() << 33
    rows = chain.from_iterable(b.to_pylist() for b in batches)
    for conversation, group in groupby(rows, key=lambda r: r["conversation"]):
        # Equal messages arrive as one row; all but the first are repeats.
        copies = ((r, i) for r in group for i in range(r["copies"]))
        while part := list(islice(copies, CHUNK)):
            faults = Counter(
                "blank" if r["blank"] else "duplicate" if r["later"] or i else "truncated" if r["truncated"] else ""
                for r, i in part
            )
            roles = [(r["role"] or "")[:1] for r, _ in part]
            turns = sorted({r["turn"] for r, _ in part if r["turn"] is not None})
            yield {
                "conversation": conversation,
                "place": place,
                "messages": "".join("-" if i else _message(r) for r, i in part),
                **{f: faults[f] for f in FAULTS},
                "illegal": sum(a + b not in LEGAL for a, b in zip(roles, roles[1:])),
                "ends": [roles[0], roles[-1]],
                "turns": len(turns),
                "low": turns[0] if turns else None,
                "high": turns[-1] if turns else None,
            }
            place += 1


def _summary(conversation, chunks: list[dict]) -> dict:
    """Faults and the cheapest edits of a conversation from its chunks in order."""
    cost, edits = cheapest_edits([c["messages"] for c in chunks])
    known = [c for c in chunks if c["turns"]]
    # A turn may lie on both sides of a cut.
    turns = sum(c["turns"] for c in known) - sum(a["high"] == b["low"] for a, b in zip(known, known[1:]))
    cuts = sum(a["ends"][1] + b["ends"][0] not in LEGAL for a, b in zip(chunks, chunks[1:]))
    return {
        "conversation": conversation,
        "gaps": known[-1]["high"] - known[0]["low"] + 1 - turns if known else 0,
        **{f: sum(c[f] for c in chunks) for f in FAULTS},
        "illegal": sum(c["illegal"] for c in chunks) + cuts,
        "cost": cost,
        "edits": edits,
    }


def _repaired(edits: str, messages: Iterator[dict]) -> Iterator[dict]:
    """The messages of a repaired conversation; those of an insert have no turn and an empty text."""
    state = START
    for edit in edits:
        message = {"turn": None, "text": ""} if edit == "I" else next(messages)
        if edit == "D":
            continue
        role = message["role"] if edit == "K" else "assistant" if state == USER else "user"
        state = AFTER[state][role[0]]
        yield {"turn": message["turn"], "role": role, "text": message["text"], "edit": edit}


def _finished(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Iterator[dict]]]:
    """Every conversation's summary and repaired messages, from its chunks followed by its messages."""
    rows = chain.from_iterable(b.to_pylist() for b in batches)
    for conversation, group in groupby(rows, key=lambda r: r["conversation"]):
        chunks, first = [], None
        for first in group:
            if first["chunk"] is None:
                break
            chunks.append(first["chunk"])
        summary = _summary(conversation, chunks)
        yield summary, _repaired(summary["edits"], chain([first], group))


def _mapped(df: DataFrame, rows_of: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]], schema: str) -> DataFrame:
    """``df`` through ``rows_of``, whose rows leave in small batches."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = rows_of(batches)
        while part := list(islice(rows, CHUNK)):
            yield pa.RecordBatch.from_pylist(part, arrow)

    return df.mapInArrow(of_batches, schema)


def _with_chunks(messages: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> tuple[DataFrame, str]:
    """Each conversation's chunks, then its messages, in order in one partition; and the type of the id.

    Chunks come from narrow rows without texts, sorted by ranges that can split a
    conversation over tasks. The texts are shuffled once, to where they are put together."""
    text = F.col(text_col)
    rows = messages.select(
        F.col(id_col).alias("conversation"),
        F.col(turn_col).cast("long").alias("turn"),
        F.col(role_col).cast("string").alias("role"),
        F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256)).alias("digest"),
        text.alias("text"),
    )
    kind = rows.schema["conversation"].dataType.simpleString()
    last = F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1)
    faults = {
        "blank": ~F.coalesce(F.col("text").rlike(WORD), F.lit(False)),
        "truncated": ~F.coalesce(last.isin(".", "!", "?"), F.lit(False)),
    }
    order = ["conversation", "turn", "role", "digest"]
    narrow = rows.withColumns(faults).groupBy(*order, *faults).agg(F.count("*").alias("copies"))
    narrow = stored(narrow, "messages")
    said = narrow.groupBy("conversation", "role", "digest").agg(F.min(F.struct("turn")).alias("first"))
    a, b = narrow.alias("a"), said.alias("b")
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in ("conversation", "role", "digest")]
    marked = a.join(b, same).select("a.*", (F.struct("a.turn") > F.col("first")).alias("later"))
    nulls_first = [F.asc_nulls_first(c) for c in order]
    partitions = int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = marked.repartitionByRange(partitions, *nulls_first).sortWithinPartitions(*nulls_first)
    chunk = (
        "place long, messages string, blank long, duplicate long, truncated long, illegal long,"
        " ends array<string>, turns long, low long, high long"
    )
    # Stored, because places must not change when a task runs again.
    chunks = stored(_mapped(ranged, _chunks, f"conversation {kind}, {chunk}"), "chunks")
    packed = chunks.select("conversation", F.struct(*[c for c in chunks.columns if c != "conversation"]).alias("chunk"))
    both = packed.unionByName(rows, allowMissingColumns=True)
    within = [F.asc_nulls_first("conversation"), F.col("chunk").isNull(), F.col("chunk.place"), *nulls_first[1:]]
    both = both.repartition(partitions, "conversation").sortWithinPartitions(*within)
    return both.select("conversation", "chunk", "turn", "role", "text"), kind


def repair_conversations(
    messages: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """The messages of every repaired conversation: its id, ``place`` from 0, the turn, role and
    text, and ``edit`` (K kept, R given another role, I inserted, without a turn).

    Messages are taken by turn, nulls first, equal turns by role and a hash of the text. Null
    texts count as blank. Null conversation ids form one conversation. A conversation without a
    message worth keeping has no rows. Other columns are ignored; an empty table gives no rows.
    """
    both, kind = _with_chunks(messages, id_col, turn_col, role_col, text_col)

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for summary, repaired in _finished(batches):
            for place, message in enumerate(repaired):
                yield {"conversation": summary["conversation"], "place": place, **message}

    schema = f"conversation {kind}, place long, turn long, role string, text string, edit string"
    names = {"conversation": id_col, "turn": turn_col, "role": role_col, "text": text_col}
    return _mapped(both, rows_of, schema).withColumnsRenamed(names)


def repair_summaries(
    messages: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per conversation: its id, missing turns (``gaps``), ``blank``, ``duplicate`` and
    ``truncated`` messages, ``illegal`` neighbours of roles, ``cost`` and ``edits`` of the
    cheapest repair, and ``repaired_sha256`` of its lines ``role:text``.

    A message counts with its first fault only. See ``repair_conversations`` for the order of
    messages and for nulls. The digest reads a conversation's lines one after another and holds none of them.
    """
    both, kind = _with_chunks(messages, id_col, turn_col, role_col, text_col)

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for summary, repaired in _finished(batches):
            digest, between = hashlib.sha256(), ""
            for message in repaired:
                digest.update(f"{between}{message['role']}:{message['text']}".encode())
                between = "\n"
            yield {**summary, "repaired_sha256": digest.hexdigest()}

    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
    schema = f"conversation {kind}, {counts}, edits string, repaired_sha256 string"
    return _mapped(both, rows_of, schema).withColumnRenamed("conversation", id_col)
