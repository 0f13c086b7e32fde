"""Passages repeated across documents, found by hashing sentences and runs of words."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from privlayers.llm.corpus import ROW, numbered
from privlayers.storage import stored

MIN_WORDS = 25
WORD = re.compile(r"\S+")
# An odd factor and its inverse modulo 2^64, for hashes of runs of words.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def _word_hashes(words: list[str]) -> np.ndarray:
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False)


def _slide(values: np.ndarray, width: int, least: np.ufunc) -> np.ndarray:
    """``least`` of every ``width`` neighbouring values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = least(values[:-step], values[step:])
        have += step
    return values


def text_units(text: str, powers: np.ndarray, inverses: np.ndarray, min_words: int) -> tuple[np.ndarray, ...]:
    """(first word, number of words, digest) of the units of ``text``: its lines, or
    the sentences of longer lines, and chosen runs of half of ``min_words`` words.

    Runs are chosen by their hash, the least among neighbours, so that equal passages
    of ``min_words`` words have an equal run chosen, whatever stands around them.
    Digests ignore case and white space."""
    words: list[str] = []
    ends = [0]
    for line in text.lower().split("\n"):
        words += line.split()
        ends.append(len(words))
    if not words:
        return (np.empty(0, np.int64),) * 3
    stops = [i for i, word in enumerate(words, 1) if word[-1] in ".!?"]
    bounds = np.unique(np.array(ends + stops))
    first, size = bounds[:-1], np.diff(bounds)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_word_hashes(words) * powers[: len(words)], dtype=np.uint64)])
    run = (min_words + 1) // 2
    near = min_words - run + 1
    if len(words) >= min_words:
        mixed = (total[run:] - total[:-run]) * inverses[: len(words) - run + 1]
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        least = _slide(mixed, near, np.minimum)
        edge = np.zeros(near - 1, np.uint64)
        chosen = np.flatnonzero(_slide(np.concatenate([edge, least, edge]), near, np.maximum) == mixed)
        chosen = chosen[~np.isin(chosen, first[size == run])]
        first, size = np.concatenate([first, chosen]), np.concatenate([size, np.full(len(chosen), run)])
    return first, size, ((total[first + size] - total[first]) * inverses[first]).view(np.int64)


def _units(texts: DataFrame, min_words: int) -> DataFrame:
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        powers = inverses = _powers(1, 0)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at : at + 1000]
                found = []
                for text in part["text"]:
                    if len(text or "") >= len(powers):
                        powers, inverses = _powers(FACTOR, 2 * len(text)), _powers(INVERSE, 2 * len(text))
                    found.append(text_units(text or "", powers, inverses, min_words))
                first, size, digest = map(np.concatenate, zip(*found))
                ids = part["id"].repeat([len(f[0]) for f in found]).array
                yield pd.DataFrame({"id": ids, "first": first, "words": size, "digest": digest})

    return texts.mapInPandas(cut, f"id {texts.schema['id'].dataType.simpleString()}, first int, words int, digest long")


def _surroundings(texts: DataFrame, places: DataFrame, reach: int) -> DataFrame:
    """For each of ``places`` (``id``, ``place``, a number of words, and ``side``, -1 for
    the words before it and 1 for those after): hashes of up to ``reach`` ``near`` words,
    nearest first, and ``edges``, where a passage that takes in 0, 1, ... of them starts
    or stops in the text."""

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text, asked in zip(batch["id"], batch["text"], batch["places"]):
                spans = [m.span() for m in WORD.finditer(text)]
                hashes = _word_hashes(text.lower().split()).astype(np.uint32).view(np.int32)
                for at in asked:
                    p, side = at["place"], at["side"]
                    if side < 0:
                        low = max(p - reach, 0)
                        rows.append((key, p, side, hashes[low:p][::-1], [a for a, _ in spans[low : p + 1]][::-1]))
                    else:
                        rows.append((key, p, side, hashes[p : p + reach], [b for _, b in spans[p - 1 : p + reach]]))
            yield pd.DataFrame(rows, columns=["id", "place", "side", "near", "edges"])

    asked = places.distinct().groupBy("id").agg(F.collect_list(F.struct("place", "side")).alias("places"))
    kind = texts.schema["id"].dataType.simpleString()
    found = texts.where("text is not null").join(asked, "id")
    found = found.mapInPandas(look, f"id {kind}, place int, side int, near array<int>, edges array<int>")
    return stored(found.dropDuplicates(["id", "place", "side"]), "surroundings")


def _joined(rows: DataFrame, keys: list[str], low: Column, high: Column) -> DataFrame:
    """``rows`` with ``run``, equal for rows of equal ``keys`` whose ranges of words touch."""
    order = Window.partitionBy(*keys).orderBy("low", "high")
    reached = F.max("high").over(order.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumns({"low": low, "high": high})
    rows = rows.withColumn("apart", F.coalesce((F.col("low") > reached).cast("int"), F.lit(0)))
    return rows.withColumn("run", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0))).drop("apart")


def _common(a: Column, b: Column) -> Column:
    """Number of equal elements at the start of two arrays."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: ~x.eqNullSafe(y)), True)
    return F.when(differs > 0, differs - 1).otherwise(F.size(a)).cast("int")


def repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS
) -> DataFrame:
    """Passages to remove: one row each, with the document's id, ``start`` and
    ``length`` in its text, ``n_words`` and ``kept_in``, the smallest id among the
    documents that keep a part of the passage.

    A run of words is repeated if an earlier one is equal but for case and white space;
    documents rank by id, runs by position. Every repeated run of ``min_words`` words is
    found to its first and last word, wherever in a sentence it starts or stops. Lines
    and sentences that are repeated join their repeated neighbours. Passages under
    ``min_words`` words stay: greetings, licence notes and other short lines repeat in
    sound documents. Null and empty texts have no passages; rows without an id are
    skipped; rows that repeat an id count as one document. Other columns of ``docs`` are
    ignored.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    units = stored(_units(texts, min_words), "units")
    shared = units.groupBy("digest").agg(F.min(F.struct("id", "first")).alias("kept"), F.count("*").alias("held"))
    # Stored, so that the join can split a frequent sentence over tasks.
    shared = shared.where("held > 1").selectExpr("digest", "kept.id as kept_in", "kept.first as kept_first")
    shared = stored(shared, "shared_units")
    repeats = units.join(shared, "digest").where("id > kept_in or (id = kept_in and first > kept_first)")
    repeats = repeats.select("id", "first", "words", "kept_in", (F.col("first") - F.col("kept_first")).alias("shift"))

    # Units that the same place repeats in a row are one run; runs that touch, an island.
    source = ["id", "kept_in", "shift"]
    runs = _joined(repeats, source, F.col("first"), F.col("first") + F.col("words")).groupBy(*source, "run")
    runs = runs.agg(F.min("low").alias("first"), F.max("high").alias("last"))
    runs = _joined(runs, ["id"], F.col("first"), F.col("last"))
    island = Window.partitionBy("id", "run")
    bounds = {"from": F.min("low").over(island), "to": F.max("high").over(island)}
    runs = runs.withColumns(bounds | {"least": F.min("kept_in").over(island)})
    # Short sentences that can't be part of a passage need no look at the text.
    half = (min_words + 1) // 2
    slack = F.when(F.col("to") - F.col("from") >= half, min_words).otherwise(0)
    runs = _joined(runs.drop("run"), ["id"], F.col("from") - slack, F.col("to") + slack)
    runs = runs.withColumn("most", F.max("high").over(island) - F.min("low").over(island))
    runs = runs.where(F.col("most") >= min_words)

    # An island goes on as far as the words around it are equal in both places. Its
    # outermost run can have a source that ends sooner than that of the next long one.
    both = F.expr("array(struct(first as place, -1 as side), struct(last as place, 1 as side))")
    long = (F.col("last") - F.col("first") >= half).alias("long")
    ends = runs.select(*source, "from", "to", "least", long, F.inline(both))
    inside = F.when(F.col("side") < 0, F.col("place") - F.col("from")).otherwise(F.col("to") - F.col("place"))
    ends = ends.where((inside == 0) | (F.col("long") & (inside < min_words)))
    ends = ends.withColumn("kept_place", F.col("place") - F.col("shift")).drop("shift", "long")
    ends = stored(ends, "ends")
    places = ends.select("id", "place", "side").union(ends.select("kept_in", "kept_place", "side"))
    around = _surroundings(texts, places, min_words)
    there = around.selectExpr("id as kept_in", "place as kept_place", "side", "near as kept_near")
    ends = ends.join(around, ["id", "place", "side"]).join(there, ["kept_in", "kept_place", "side"])
    ends = ends.withColumn("more", _common(F.col("near"), F.col("kept_near")))
    moved = F.col("place") + F.col("side") * F.col("more")
    ends = ends.withColumns({"place": moved, "edge": F.get("edges", F.col("more"))})
    before, after = F.col("side") < 0, F.col("side") > 0
    spans = ends.groupBy("id", "from", "to").agg(
        F.min(F.when(before, F.col("place"))).alias("first"),
        F.max(F.when(after, F.col("place"))).alias("last"),
        F.min(F.when(before, F.col("edge"))).alias("start"),
        F.max(F.when(after, F.col("edge"))).alias("stop"),
        F.min("least").alias("kept_in"),
    )
    passages = _joined(spans, ["id"], F.col("first"), F.col("last")).groupBy("id", "run").agg(
        F.min("start").alias("start"),
        F.max("stop").alias("stop"),
        (F.max("high") - F.min("low")).cast("long").alias("n_words"),
        F.min("kept_in").alias("kept_in"),
    )
    return passages.where(F.col("n_words") >= min_words).select(
        F.col("id").alias(id_col), "start", (F.col("stop") - F.col("start")).alias("length"), "n_words", "kept_in"
    )


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS
) -> DataFrame:
    """``docs`` with the passages of ``repeated_passages`` cut out of the text, and
    ``removed``: their original (start, length, kept_in), in order.

    Every row counts as a document of its own, also without an id or with another's; they rank
    by their place in the table. ``kept_in`` is the id of the first row that keeps a part. A
    column ``removed`` of ``docs`` is replaced."""
    docs = stored(numbered(docs.drop("removed")), "documents")
    spans = repeated_passages(docs, ROW, text_col, min_words)
    keeping = docs.select(F.col(ROW).alias("kept_in"), F.col(id_col).alias("kept_id"))
    spans = spans.join(keeping, "kept_in").groupBy(ROW)
    span = F.struct("start", "length", F.col("kept_id").alias("kept_in"))
    spans = spans.agg(F.sort_array(F.collect_list(span)).alias("removed"))
    text, end = F.col(text_col), F.length(text_col)
    starts = F.concat(F.array(F.lit(0)), F.transform("removed", lambda r: r.start + r.length))
    stops = F.concat(F.transform("removed", lambda r: r.start), F.array(end))
    pieces = F.zip_with(starts, stops, lambda a, b: F.substring(text, a + 1, b - a))
    cut = F.when(F.col("removed").isNull(), text).otherwise(F.array_join(pieces, ""))
    return docs.join(spans, ROW, "left").withColumn(text_col, cut).drop(ROW)
