"""Ranked search against a plain scoring of every document, odd rows included."""

import math
import re
from collections import Counter

import pytest

from privlayers.llm import lexical_search
from privlayers.llm.lexical_search import best_documents, text_terms

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranks(docs, queries, best):
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs, length = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    out = []
    for query_id, text in queries:
        scored = []
        for doc_id, counts in counted:
            damping = 100 - 25 + (25 * counts.total() * n_docs) // max(length, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                * ((1000000000 * counts[t]) // (1000 * counts[t] + 12 * damping))
                for t in terms(text)
                if counts[t]
            )
            if score > 0:
                scored.append((-score, doc_id is not None, doc_id or 0))
        ranked = sorted(scored)[:best]
        out += [(query_id, i + 1, d if known else None, -s) for i, (s, known, d) in enumerate(ranked)]
    return sorted(out, key=str)


# Made-up texts: nulls, no terms, repeats, ties, other scripts, one long text.
DOCS = [
    (1, "The cat sat on the mat."), (2, "the dog; the CAT"), (3, None), (4, " ..."), (5, "Ünï čat 猫 猫 x"),
    (6, "cat " * 3000 + "dog"), (7, "the cat sat on the mat"), (7, "dog dog"), (None, "dog cat_mat"), (0, "dog dog"),
    *[(100 + i, f"word{i % 3} filler mat") for i in range(40)],
]
QUERIES = [(1, "cat"), (2, "the cat the DOG"), (3, "nothing here"), (4, None), (5, "猫 ünï"), (1, "mat word1"), (None, "dog")]


@pytest.mark.parametrize("blocks,bundles,owners", [(2048, 1000, 3), (3, 2, 1), (7, 3, 5)])
def test_ranks_match_plain_scoring(spark, blocks, bundles, owners):
    docs = spark.createDataFrame([(*d, "x", 1) for d in DOCS], "doc_id long, text string, score string, rank int")
    queries = spark.createDataFrame([(*q, "x") for q in QUERIES], "item_id long, text string, id string")
    got = best_documents(docs, queries, best=5, bundle_queries=bundles, owners=owners, block_docs=blocks)
    assert sorted([tuple(r) for r in got.collect()], key=str) == plain_ranks(DOCS, QUERIES, 5)


def test_empty_tables(spark):
    docs, queries = spark.createDataFrame(DOCS, "doc_id long, text string"), spark.createDataFrame(QUERIES, "item_id long, text string")
    assert best_documents(docs.limit(0), queries).collect() == []
    assert best_documents(docs, queries.limit(0)).collect() == []


def test_long_texts_are_cut_between_terms(monkeypatch):
    monkeypatch.setattr(lexical_search, "PIECE", 10)
    text = "Some longer-words, and one_that is 猫猫猫猫猫猫猫 " * 5
    assert [t.decode() for part in text_terms(text.encode()) for t in part] == terms(text)
