"""Near duplicates by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from privlayers.llm.corpus import ROW, numbered, smallest_id, without
from privlayers.operators.components import connected_components
from privlayers.storage import stored

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of UTF-8 ``text`` as a signed integer.

    A-Z count as a-z. A bit is set if it is set in over half of the hashes of
    all word shingles, repeats included. A shorter text is one shingle; a text
    without words has fingerprint 0.
    """
    parts = text.lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(w) + 1 for w in parts])
    starts = [0, *ends[:-1].tolist()]
    stops = (ends - 1).tolist()[min(shingle_words, len(parts)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, stops)], "<u8")
    votes = np.zeros(64, np.int64)
    for block in np.array_split(hashes, len(hashes) // 100_000 + 1):
        bits = np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Columns ``id``, the row's number and ``print`` (the fingerprint) for numbered ``docs``."""

    def of_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = [fingerprint(bytes(t or b""), shingle_words) for t in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], ROW: batch[ROW], "print": pd.Series(prints, dtype="int64")})

    texts = docs.select(F.col(id_col).alias("id"), ROW, F.col(text_col).cast("binary").alias("text"))
    return texts.mapInPandas(of_batch, f"id {texts.schema['id'].dataType.simpleString()}, `{ROW}` long, print long")


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """(first bit, width) of the fewest segments of which, in two fingerprints
    within ``max_bits``, at least one differs in at most one bit."""
    edges = np.linspace(0, 64, max_bits // 2 + 2).round().astype(int).tolist()
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _mask(first: int, width: int) -> int:
    """Bits ``first`` to ``first + width - 1`` as a signed 64-bit number."""
    mask = ((1 << width) - 1) << first
    return mask - (1 << 64) if mask >> 63 else mask


def close_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a`` < ``b`` of different fingerprints (column ``print``, each
    once) that differ in at most ``max_bits`` bits.

    Every fingerprint is indexed under each segment with one bit deleted. Two
    segments at most one bit apart agree on such a variant, so one equality join
    finds every pair. A pair meets at several variants; it is verified and kept
    only at the first of them. The index has 64 rows per fingerprint, which Spark's
    size estimate leaves out, so a merge join is asked for: no side is ever broadcast.
    """
    segments = _segments(max_bits)
    variants: list[Column] = []
    for first, width in segments:
        segment = F.shiftrightunsigned("print", first).bitwiseAND(F.lit((1 << width) - 1))
        variants += [
            F.struct(
                F.lit(first + bit).alias("bit"),
                segment.bitwiseAND(F.lit(((1 << width) - 1) ^ (1 << bit))).alias("rest"),
            )
            for bit in range(width)
        ]
    index = prints.select("print", F.explode(F.array(*variants)).alias("v")).select("print", "v.bit", "v.rest")
    a, b = index.alias("a"), index.alias("b")
    differ = F.col("a.print").bitwiseXOR(F.col("b.print"))
    here = F.lit(False)
    earlier = F.lit(True)
    for first, width in segments:
        apart = F.bit_count(differ.bitwiseAND(F.lit(_mask(first, width))))
        inside = F.col("a.bit").between(first, first + width - 1)
        here = here | (inside & earlier & ((apart == 1) | (F.col("a.bit") == first)))
        earlier = earlier & (apart > 1)
    same_variant = (F.col("a.bit") == F.col("b.bit")) & (F.col("a.rest") == F.col("b.rest"))
    close = (F.col("a.print") < F.col("b.print")) & (F.bit_count(differ) <= max_bits) & here
    return a.join(b.hint("merge"), same_variant & close).select(F.col("a.print").alias("a"), F.col("b.print").alias("b"))


def _groups(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_bits: int) -> DataFrame:
    """Number, id, ``print`` and ``keep`` (the least ``smallest_id`` of its group) for numbered ``docs``."""
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    classes = prints.groupBy("print").agg(F.min(smallest_id()).alias("first"))
    links = close_fingerprints(classes.select("print"), max_bits)
    roots = connected_components(links).withColumnRenamed("node", "print")
    classes = classes.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    smallest = classes.groupBy("root").agg(F.min("first").alias("keep"))
    return prints.join(classes.join(smallest, "root").select("print", "keep"), "print")


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id reachable over fingerprints that differ in
    at most ``max_bits`` bits.

    Null and empty texts have fingerprint 0 and link like any other. Equal
    fingerprints form one node, so copies never multiply pairs. Rows that repeat
    an id each get a row. A null id is never a component's id unless the
    component has no other. Other columns of ``docs`` are ignored.
    """
    groups = _groups(numbered(docs), id_col, text_col, shingle_words, max_bits)
    shown = F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint")
    return groups.select(F.col("id").alias(id_col), shown, F.col("keep.id").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """``docs`` with one row of each group of ``near_duplicate_groups``: that with the smallest
    id, of several with this id the first, and one without an id only if all lack it."""
    docs = stored(numbered(docs), "documents")
    groups = _groups(docs, id_col, text_col, shingle_words, max_bits)
    return without(docs, groups.where(F.col(ROW) != F.col("keep.row")))
