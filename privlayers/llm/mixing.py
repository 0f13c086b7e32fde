"""Mix sources to target weights by fitting documents to each source's word budget."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from privlayers.llm.corpus import ROW, count_words, numbered
from privlayers.storage import stored

MAX_COPIES = 3
SEED = 42
# Documents of one source and length that are ranked together; larger groups are split.
RANKED_TOGETHER = 50_000
# The knapsack settles about this many times the longest length.
SETTLED_LENGTHS = 16


def _key(source: str):
    """``source`` as a join key that is never null."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))


def cycled_weights(docs: DataFrame, weights: tuple[float, ...], source_col: str = "source") -> DataFrame:
    """Sources in code point order, null last, with ``weights`` repeating: columns ``source``, ``weight``."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    listed = F.array(*[F.lit(float(w)) for w in weights])
    sources = docs.select(F.col(source_col).alias("source")).distinct()
    return sources.select("source", F.get(listed, turn).alias("weight"))


def source_targets(totals: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """``totals`` (``key``, ``source_size``, ``weight``; a row per source) with ``target``.

    The targets share the sum of all sizes by weight. None exceeds ``max_copies``
    times its source; the excess is shared among the others by weight. All sources
    below their cap thus get the same level per weight. Going through the sources
    by cap per weight, the first whose cap isn't reached at the level left for it
    and its successors sets that level.
    """
    cap, per_weight = F.col("source_size") * max_copies, F.col("cap") / F.col("weight")
    order = Window.orderBy("per_weight", "key")
    before = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    after = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = F.sum("source_size").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    rows = totals.withColumn("cap", cap.cast("double")).withColumn("per_weight", per_weight)
    rows = rows.withColumn("level", (everything - before) / after)
    first = F.when(F.col("level") <= F.col("per_weight"), F.col("level"))
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = F.first(first, ignorenulls=True).over(whole)
    share = F.coalesce(level * F.col("weight"), F.col("cap"))
    return rows.select("key", "source_size", F.least("cap", share).alias("target"))


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their lengths add up to
    ``budget`` or come as near as the last step can.

    Every length first gives its proportional share, rounded down, then one more
    document each, but not beyond the last ``SETTLED_LENGTHS`` longest lengths of the
    budget. A bounded knapsack over the documents left fills these.
    """
    take = np.zeros(len(lengths), np.int64)
    usable = lengths > 0
    total = int((lengths * counts).sum())
    if budget <= 0 or total == 0:
        return take
    if budget >= total:
        return np.where(usable, counts, 0)
    longest = int(lengths.max())
    settled = SETTLED_LENGTHS * longest
    exact = counts * (max(budget - settled, 0) / total)
    take[usable] = np.floor(exact[usable]).astype(np.int64)
    rest = budget - int((take * lengths).sum())
    for i in np.lexsort((lengths, take - exact)):
        if usable[i] and take[i] < counts[i] and rest - int(lengths[i]) >= settled:
            take[i] += 1
            rest -= int(lengths[i])
    # Sums are bits of a number. Counts are cut into powers of two; each sum notes
    # the piece that first reached it, so that following the notes uses a piece once.
    top = rest + longest
    reached, pieces, note = 1, [], np.full(top + 1, -1, np.int32)
    for i in np.argsort(-lengths, kind="stable"):
        left, power = (int(counts[i] - take[i]), 1) if usable[i] else (0, 1)
        left = min(left, top // int(lengths[i])) if left else 0
        while left:
            n = min(power, left)
            size = n * int(lengths[i])
            fresh = (reached << size) & ~reached & ((1 << top + 1) - 1)
            if fresh:
                bits = np.frombuffer(fresh.to_bytes(top // 8 + 1, "little"), np.uint8)
                note[np.flatnonzero(np.unpackbits(bits, bitorder="little"))] = len(pieces)
                reached |= fresh
            pieces.append((i, n, size))
            left, power = left - n, power * 2
        if reached >> rest & 1:
            break
    below = (reached & ((1 << rest + 1) - 1)).bit_length() - 1
    above = reached >> rest
    at = rest + (above & -above).bit_length() - 1 if above else below
    at = below if rest - below <= at - rest else at
    while at:
        i, n, size = pieces[note[at]]
        take[i] += n
        at -= size
    return take


def mixed_copies(
    docs: DataFrame,
    weights: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    max_copies: int = MAX_COPIES,
    seed: int = SEED,
) -> DataFrame:
    """One row per document: id, ``size`` (words), ``source_size``, ``target`` (both
    of its source), ``copies`` the mix takes of it and ``taken`` (their words).

    ``weights`` has a row per source (``source``, ``weight``); a source without one
    gets target 0, null is a source like any other. A target above its source's size
    takes whole copies of the source first; ``fit_budget`` then says how many more
    documents of each length to take, and those with the smallest seeded hash of
    their id are taken, or of their text if they have none. The choice depends only on ids,
    sizes, texts without an id and the seed. Documents without words are taken as often as
    whole copies are. Rows that repeat an id count as documents of their own.
    """
    return _copies(numbered(docs), weights, id_col, text_col, source_col, max_copies, seed).drop(ROW)


def _copies(
    docs: DataFrame, weights: DataFrame, id_col: str, text_col: str, source_col: str, max_copies: int, seed: int
) -> DataFrame:
    """The rows of ``mixed_copies`` with the numbers of numbered ``docs``."""
    unnamed = F.when(F.col(id_col).isNull(), F.xxhash64(text_col))
    draw = F.xxhash64(F.lit(seed), F.col(id_col), unnamed).alias("draw")
    sizes = docs.select(ROW, draw, F.col(id_col).alias("id"), _key(source_col).alias("key"), count_words(F.col(text_col)).alias("size"))
    sizes = stored(sizes, "sizes")
    lengths = stored(sizes.groupBy("key", "size").agg(F.count("*").alias("n")), "lengths")
    weighted = weights.select(_key("source").alias("key"), F.col("weight").cast("double"))
    totals = lengths.groupBy("key").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"))
    targets = source_targets(totals.join(weighted.where("weight > 0"), "key"), max_copies)

    def plan(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("size", ignore_index=True)
        source_size, target = int(group["source_size"][0]), float(group["target"][0])
        whole = min(int(target // source_size), max_copies) if source_size else 0
        budget = round(target - whole * source_size) if whole < max_copies else 0
        extra = fit_budget(group["size"].to_numpy(), group["n"].to_numpy(), budget)
        return group.assign(whole=whole, extra=extra)

    # A group has a row per length that occurs, however many documents the source has.
    chosen = lengths.join(targets, "key").groupBy("key").applyInPandas(
        plan, "key string, size long, n long, source_size long, target double, whole int, extra long"
    )
    chosen = stored(chosen, "mix")
    parts = F.ceil(F.col("n") / RANKED_TOGETHER)
    rows = sizes.join(chosen, ["key", "size"], "left").withColumns(
        {"part": F.pmod(F.shiftrightunsigned("draw", 40), F.lit(1 << 24)) * parts / (1 << 24)}
    )
    rows = rows.withColumn("part", F.coalesce(F.floor("part"), F.lit(0)))
    ordered = Window.partitionBy("key", "size", "part").orderBy("draw", "id", ROW)
    # Ranks run on from part to part: parts are ranges of the draw, low ones first.
    filled = rows.where(F.col("n") > RANKED_TOGETHER).groupBy("key", "size", "part").agg(F.count("*").alias("held"))
    so_far = Window.partitionBy("key", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    filled = filled.select("key", "size", "part", F.sum("held").over(so_far).alias("before"))
    rows = rows.join(filled, ["key", "size", "part"], "left")
    rank = F.row_number().over(ordered) + F.coalesce("before", F.lit(0))
    copies = F.coalesce(F.col("whole") + (rank <= F.col("extra")).cast("int"), F.lit(0))
    return rows.withColumn("copies", copies).select(
        ROW,
        F.col("id").alias(id_col),
        "size",
        F.coalesce("source_size", F.lit(0)).alias("source_size"),
        F.coalesce("target", F.lit(0.0)).alias("target"),
        "copies",
        (F.col("copies") * F.col("size")).alias("taken"),
    )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    max_copies: int = MAX_COPIES,
    seed: int = SEED,
) -> DataFrame:
    """``docs`` with every row as often as ``mixed_copies`` takes it."""
    docs = stored(numbered(docs), "documents")
    counted = _copies(docs, weights, id_col, text_col, source_col, max_copies, seed).where("copies > 0")
    times = counted.select(ROW, F.sequence(F.lit(1), "copies").alias("mix copies"))
    repeated = docs.join(times, ROW).withColumn("mix copies", F.explode("mix copies"))
    return repeated.drop(ROW, "mix copies")
