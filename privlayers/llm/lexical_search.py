"""Ranked lexical search: a set of query texts against all documents.

Terms belong to owners. The documents' scores for a bundle of queries start empty and go from
owner to owner; each adds what its terms contribute. They travel in blocks of documents, so no
task holds more than one block's scores, however many documents there are.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from privlayers.storage import stored
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


BEST = 20
# Queries per bundle: with a block, it bounds the scores that a task holds.
BUNDLE_QUERIES, BLOCK_DOCS = 1000, 2048
OWNERS = 3
# Bytes of a text that are cut into terms at once.
PIECE = 1 << 22

# Letters, digits and everything outside ASCII make terms; A-Z count as a-z.
_FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def text_terms(text: bytes | None) -> Iterator[list[bytes]]:
    """The terms of UTF-8 ``text`` in order, in lists of bounded length."""
    folded, start = (text or b"").translate(_FOLDED), 0
    while start < len(folded):
        stop = folded.find(b" ", start + PIECE)
        stop = len(folded) if stop < 0 else stop
        yield folded[start:stop].split()
        start = stop


def term_weight(docs: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * docs + 2) / (2 * holding + 1)))


class QueryBundle:
    """Queries with the terms they hold: ``holders[t]`` lists (query, repeats) of term t."""

    def __init__(self, rows: Iterable[Row]):
        self.ids, self.terms, self.holders = [], {}, []
        for query, row in enumerate(rows):
            self.ids.append(row.id)
            for term, repeats in Counter(t for part in text_terms(row.text) for t in part).items():
                at = self.terms.setdefault(term, len(self.terms))
                if at == len(self.holders):
                    self.holders.append([])
                self.holders[at].append((query, repeats))


def _numbers(values: np.ndarray, kind: str) -> bytes:
    return np.asarray(values, kind).tobytes()


def _column(table: pa.Table | pa.RecordBatch, name: str, kind: str, row: int = 0) -> np.ndarray:
    return np.frombuffer(table.column(name)[row].as_py(), kind)


def _postings(terms: dict[bytes, int], id_type: pa.DataType, block_docs: int) -> Callable:
    """Cuts documents into blocks: ids in ascending order, terms per document, and which
    documents hold which of ``terms`` how often, by term."""
    names = ["block", "ids", "lengths", "doc", "term", "times"]

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 33
        for batch in batches:
            batch = batch.take(pc.array_sort_indices(batch.column("id"), null_placement="at_start"))
            for first in range(0, batch.num_rows, block_docs):
                part = batch.slice(first, block_docs)
                lengths, doc, term, times = [], [], [], []
                for at, text in enumerate(part.column("text")):
                    counts, length = Counter(), 0
                    for found in text_terms(text.as_py()):
                        counts.update(found)
                        length += len(found)
                    lengths.append(length)
                    held = counts.keys() & terms.keys()
                    doc += [at] * len(held)
                    term += [terms[t] for t in held]
                    times += [counts[t] for t in held]
                order = np.argsort(np.asarray(term, "i4"), kind="stable")
                packed = [np.asarray(x, "i4")[order].tobytes() for x in (doc, term, times)]
                ids = pa.ListArray.from_arrays([0, part.num_rows], part.column("id").cast(id_type))
                values = [pa.array([block]), ids, pa.array([_numbers(lengths, "i8")]), *[pa.array([x]) for x in packed]]
                yield pa.RecordBatch.from_arrays(values, names)
                block += 1

    return of_batches


def _holding(n_terms: int) -> Callable:
    """Per partition: documents with each term; under -1 documents with any term, under -2 all terms."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, docs, total = np.zeros(n_terms, "i8"), 0, 0
        for batch in batches:
            for row in range(batch.num_rows):
                held += np.bincount(_column(batch, "term", "i4", row), minlength=n_terms)
                lengths = _column(batch, "lengths", "i8", row)
                docs, total = docs + int(np.count_nonzero(lengths)), total + int(lengths.sum())
        some = np.flatnonzero(held)
        columns = [np.append(some, [-1, -2]), np.append(held[some], [docs, total])]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["term", "n"])

    return of_batches


def _owned(owner_of: np.ndarray, owner: int) -> Callable:
    """The postings of one owner's terms."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                mine = owner_of[_column(batch, "term", "i4", row)] == owner
                packed = [_column(batch, c, "i4", row)[mine].tobytes() for c in ("doc", "term", "times")]
                values = [batch.column("block").slice(row, 1), *[pa.array([x]) for x in packed]]
                yield pa.RecordBatch.from_arrays(values, ["block", "doc", "term", "times"])

    return of_batches


def _best(scores: np.ndarray, best: int) -> np.ndarray:
    """Places of the ``best`` highest scores above 0, of equal ones the first."""
    some = np.flatnonzero(scores)
    if len(some) > best:
        least = np.partition(scores[some], -best)[-best]
        above, equal = some[scores[some] > least], some[scores[some] == least]
        some = np.append(above, equal[: best - len(above)])
    return some


def _search(docs: DataFrame, bundle: QueryBundle, query_type: DataType, best: int, owners: int, block_docs: int) -> DataFrame:
    """The best documents of each block for each query of ``bundle``: ``query``, ``query_id``, ``id``, ``score``."""
    id_type, id_name = to_arrow_type(docs.schema["id"].dataType), docs.schema["id"].dataType.simpleString()
    fields = "doc binary, term binary, times binary"
    blocks = docs.mapInArrow(
        _postings(bundle.terms, id_type, block_docs), f"block long, ids array<{id_name}>, lengths binary, {fields}"
    )
    blocks = stored(blocks, "postings")
    n_terms, holders = len(bundle.terms), bundle.holders
    # One row per term of the bundle, whatever the number of documents.
    sums = blocks.select("term", "lengths").mapInArrow(_holding(n_terms), "term long, n long")
    found = {r.term: r.n for r in sums.groupBy("term").agg(F.sum("n").alias("n")).collect()}
    n_docs, all_terms = found.pop(-1, 0), max(found.pop(-2, 0), 1)
    held = np.array([found.get(t, 0) for t in range(n_terms)], "i8")
    weight = np.array([term_weight(n_docs, int(n)) for n in held], "i8")
    # Rare terms come first: scores stay few until the last owner adds the frequent terms.
    order = np.argsort(held, kind="stable")
    work = np.cumsum((held * np.array([len(h) for h in holders], "i8"))[order])
    owner_of = np.zeros(n_terms, "i4")
    owner_of[order] = np.minimum(work * owners // max(int(work[-1]) if n_terms else 1, 1), owners - 1)
    queries = len(bundle.ids)
    query_ids = pa.array(bundle.ids, to_arrow_type(query_type))

    def added(carried: pa.Table, postings: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Terms per document, and the scores of a block with an owner's contributions."""
        lengths = _column(carried, "lengths", "i8")
        scores = np.zeros(queries * len(lengths), "i8")
        scores[_column(carried, "at", "i4")] = _column(carried, "score", "i8")
        scores = scores.reshape(queries, len(lengths))
        for row in range(postings.num_rows):
            doc, term, times = (_column(postings, c, "i4", row).astype("i8") for c in ("doc", "term", "times"))
            # 64-bit integers hold 25 * length * documents up to 3.6 * 10^17 for their product.
            damping = 75 + 25 * lengths[doc] * n_docs // all_terms
            value = weight[term] * (1_000_000_000 * times // (1000 * times + 12 * damping))
            edges = np.flatnonzero(np.diff(term, prepend=-1, append=-1))
            for a, b in zip(edges[:-1], edges[1:]):
                for query, repeats in holders[term[a]]:
                    scores[query, doc[a:b]] += repeats * value[a:b]
        return lengths, scores

    def carry(carried: pa.Table, postings: pa.Table) -> pa.Table:
        scores = added(carried, postings)[1].reshape(-1)
        at = np.flatnonzero(scores)
        kept = carried.select(["block", "ids", "lengths"])
        kept = kept.append_column("at", pa.array([_numbers(at, "i4")]))
        return kept.append_column("score", pa.array([_numbers(scores[at], "i8")]))

    def finish(carried: pa.Table, postings: pa.Table) -> pa.Table:
        scores = added(carried, postings)[1]
        ids = carried.column("ids").combine_chunks().flatten()
        chosen = [_best(row, best) for row in scores]
        query = np.repeat(np.arange(queries), [len(c) for c in chosen])
        place = np.concatenate([np.zeros(0, "i8"), *chosen]).astype("i8")
        columns = [pa.array(query, pa.int32()), query_ids.take(pa.array(query)), ids.take(pa.array(place))]
        return pa.table([*columns, pa.array(scores[query, place], pa.int64())], ["query", "query_id", "id", "score"])

    nothing = F.lit(b"")
    scores = blocks.select("block", "ids", "lengths", nothing.alias("at"), nothing.alias("score"))
    for owner in range(owners):
        postings = blocks.select("block", "doc", "term", "times").mapInArrow(_owned(owner_of, owner), f"block long, {fields}")
        last = owner == owners - 1
        result = f"query int, query_id {query_type.simpleString()}, id {id_name}, score long"
        scores = scores.groupBy("block").cogroup(postings.groupBy("block")).applyInArrow(
            finish if last else carry, result if last else scores.schema
        )
    return scores


def best_documents(
    docs: DataFrame,
    queries: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "item_id",
    query_text_col: str = "text",
    best: int = BEST,
    bundle_queries: int = BUNDLE_QUERIES,
    owners: int = OWNERS,
    block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """The ``best`` highest-scoring documents of every query: its id, ``rank`` from 1, the
    document's id and ``score``.

    A query's score of a document adds, for each of its terms with repeats, the term's weight
    times a share that grows with the term's occurrences in the document and falls with the
    document's length. Only scores above 0 count; of equal scores the smaller document id ranks
    higher, null first. Null and empty texts have no terms. Rows that repeat a document's or a
    query's id are documents or queries of their own. An empty table gives no rows. Other columns are ignored.

    Queries pass through the driver in bundles of ``bundle_queries``; each bundle reads the documents once.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    asked = queries.select(F.col(query_id_col).alias("id"), F.col(query_text_col).cast("binary").alias("text"))
    rows, query_type = asked.toLocalIterator(), asked.schema["id"].dataType
    found = None
    while (bundle := QueryBundle(islice(rows, bundle_queries))).ids or found is None:
        scores = _search(texts, bundle, query_type, best, owners, block_docs)
        # Spark keeps only the first ``best`` of each query before it shuffles them.
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_first("id"))
        ranked = scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
        ranked = ranked.select(F.col("query_id").alias(query_id_col), "rank", F.col("id").alias(id_col), "score")
        found = found.union(ranked) if found else ranked
    return found
