"""Byte-level BPE encoding and decoding by a ranks file."""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Encoded pre-tokens that a Python worker keeps in each of two generations: when
# the new one is full, it replaces the old one, so frequent ones stay. An entry takes
# about 450 bytes, and an executor has a worker per core.
REMEMBERED = 150_000
ROWS_AT_ONCE = 500


def read_ranks(spark: SparkSession, path: str) -> tuple[bytes, ...]:
    """Tokens by rank from a ranks file: a line for each, base64 and rank."""
    lines = spark.read.text(path).where(F.length("value") > 0)
    rows = lines.select(F.split("value", " ").alias("v")).collect()
    ranked = {int(r.v[1]): base64.b64decode(r.v[0]) for r in rows}
    return tuple(ranked[i] for i in range(len(ranked)))


class PerfectHash:
    """Minimal perfect hash of distinct byte strings: every one has its own place
    among as many places as there are strings."""

    def __init__(self, keys: tuple[bytes, ...]):
        self.size = len(keys)
        self.buckets = max(1, self.size // 2)
        members: list[list[tuple[int, int]]] = [[] for _ in range(self.buckets)]
        for i, key in enumerate(keys):
            h = xxhash.xxh64_intdigest(key)
            members[h % self.buckets].append((h, i))
        self.shift = [0] * self.buckets
        self.place = [-1] * self.size
        taken = bytearray(self.size)
        # Large buckets look for a shift that puts all of them on free places;
        # a bucket of one is put on the next free place, noted as a negative shift.
        spare = 0
        for b in sorted(range(self.buckets), key=lambda b: -len(members[b])):
            group = members[b]
            if len(group) > 1:
                shift = 1
                while True:
                    places = {self._at(h, shift) for h, _ in group}
                    if len(places) == len(group) and not any(taken[p] for p in places):
                        break
                    shift += 1
                self.shift[b] = shift
            elif group:
                while taken[spare]:
                    spare += 1
                self.shift[b] = -1 - spare
            for h, i in group:
                p = self._at(h, self.shift[b])
                taken[p] = 1
                self.place[p] = i
        self.keys = [keys[i] for i in self.place]

    def _at(self, h: int, shift: int) -> int:
        """Place of hash ``h`` in a bucket with ``shift``."""
        if shift < 0:
            return -1 - shift
        return (((h ^ shift * 0x9E3779B97F4A7C15) * 0xD6E8FEB86659FD93 & 0xFFFFFFFFFFFFFFFF) >> 32) % self.size

    def find(self, key: bytes) -> int:
        """Number of ``key`` in the order given, or -1 if it isn't one of them."""
        h = xxhash.xxh64_intdigest(key)
        p = self._at(h, self.shift[h % self.buckets])
        return self.place[p] if self.keys[p] == key else -1


class ByteBpe:
    """Encodes text as the ranks say: every match of the split pattern by itself."""

    def __init__(self, tokens: tuple[bytes, ...], pattern: str = SPLIT_PATTERN):
        self.tokens = tokens
        self.whole = PerfectHash(tokens)
        self.split = regex.compile(pattern).findall
        known = {t: i for i, t in enumerate(tokens)}
        self.single = [known[bytes([b])] for b in range(256)]
        # Two neighbours merge into the token that their bytes make together.
        self.merged = {
            known[t[:cut]] << 32 | known[t[cut:]]: i
            for t, i in known.items()
            for cut in range(1, len(t))
            if t[:cut] in known and t[cut:] in known
        }
        self.seen: dict[str, tuple[int, ...]] = {}
        self.old: dict[str, tuple[int, ...]] = {}

    def merge(self, piece: bytes) -> tuple[int, ...]:
        """Tokens of ``piece``: the pair of lowest rank merges first, the leftmost of
        equal ones; a heap holds the pairs, a linked list the parts still there."""
        ids = [self.single[b] for b in piece]
        end, merged = len(ids), self.merged.get
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        # Rank of each part with the next; a pair in the heap counts while it is still that.
        ranks = [merged(left << 32 | right, -1) for left, right in zip(ids, ids[1:])]
        heap = [rank << 32 | i for i, rank in enumerate(ranks) if rank >= 0]
        ranks.append(-1)
        heapq.heapify(heap)
        while heap:
            first = heapq.heappop(heap)
            rank, i = first >> 32, first & 0xFFFFFFFF
            if ranks[i] != rank:
                continue
            j = after[i]
            after[i] = k = after[j]
            ids[i], ids[j], ranks[i], ranks[j] = rank, -1, -1, -1
            if k < end:
                before[k] = i
                if (r := merged(rank << 32 | ids[k], -1)) >= 0:
                    ranks[i] = r
                    heapq.heappush(heap, r << 32 | i)
            if (h := before[i]) >= 0:
                ranks[h] = r = merged(ids[h] << 32 | rank, -1)
                if r >= 0:
                    heapq.heappush(heap, r << 32 | h)
        return tuple([t for t in ids if t >= 0])

    def _look_up(self, piece: str) -> tuple[int, ...]:
        """Tokens of a pre-token that isn't in the new generation."""
        found = self.old.get(piece)
        if found is None:
            data = piece.encode("utf-8")
            whole = self.whole.find(data)
            found = (whole,) if whole >= 0 else self.merge(data)
        if len(self.seen) >= REMEMBERED:
            self.old, self.seen = self.seen, {}
        if len(piece) <= 64:
            self.seen[piece] = found
        return found

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        for piece in self.split(text):
            ids += self.seen.get(piece) or self._look_up(piece)
        return ids

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=1)
def _coder(tokens: tuple[bytes, ...], pattern: str) -> ByteBpe:
    """The coder for ``tokens``; a Python worker builds it once."""
    return ByteBpe(tokens, pattern)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Small parts of ``batches``, so that long texts and their tokens don't pile up."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def encode_documents(
    docs: DataFrame,
    tokens: tuple[bytes, ...],
    id_col: str = "doc_id",
    text_col: str = "text",
    pattern: str = SPLIT_PATTERN,
    with_decoded: bool = False,
) -> DataFrame:
    """One row per document: its id and ``tokens``, the array of token numbers; with
    ``with_decoded`` also ``decoded``, the bytes decoded from these in the same pass.

    ``tokens`` are the vocabulary by rank (see ``read_ranks``). Every match of
    ``pattern`` is encoded by itself. A perfect hash finds those that are tokens as a
    whole; the others merge byte pairs by rank. Null and empty texts give an empty
    array; special tokens in a text are ordinary text. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokens)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared.value, pattern)
        for batch in _slices(batches):
            ids = [coder.encode(t or "") for t in batch["text"].to_pylist()]
            columns = {id_col: batch["id"], "tokens": pa.array(ids, pa.list_(pa.int32()))}
            if with_decoded:
                columns["decoded"] = pa.array(map(coder.decode, ids), pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    decoded = ", decoded binary" if with_decoded else ""
    return texts.mapInArrow(encode, f"`{id_col}` {kind}, tokens array<int>{decoded}")


def decode_documents(encoded: DataFrame, tokens: tuple[bytes, ...], id_col: str = "doc_id") -> DataFrame:
    """``encoded`` (an id and ``tokens``) with ``decoded``, the bytes that its tokens stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokens)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = shared.value.__getitem__
        for batch in _slices(batches):
            lists = batch["tokens"]
            ids, ends = lists.flatten().to_numpy(), pc.list_value_length(lists).fill_null(0).to_numpy().cumsum().tolist()
            data = [b"".join(map(part, ids[a:b].tolist())) for a, b in zip([0, *ends], ends)]
            columns = [batch["id"], batch["tokens"], pa.array(data, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, [id_col, "tokens", "decoded"])

    rows = encoded.select(F.col(id_col).alias("id"), "tokens")
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(decode, f"`{id_col}` {kind}, tokens array<int>, decoded binary")
