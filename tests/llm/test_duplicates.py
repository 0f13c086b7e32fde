"""Duplicate operators against plain versions on small rows, odd ones included."""

import hashlib
import re

import pytest
import xxhash
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from privlayers.operators.components import connected_components
from privlayers.llm.exact_duplicates import drop_exact_duplicates, exact_duplicate_groups
from privlayers.llm.near_duplicates import close_fingerprints, drop_near_duplicates, near_duplicate_groups
from privlayers.llm.repeated_passages import remove_repeated_passages, repeated_passages

SCHEMA = "doc_id long, text string, id string, print string, keep_id string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def docs(spark, texts):
    """Documents 0, 1, ... with columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "x", "x", "x") for i, t in enumerate(texts)], SCHEMA)


def plain_fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64)) if hashes else 0


def plain_groups(nodes, linked):
    """Smallest node reachable from each node."""
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and low[a] > low[b]:
                    low[a], changed = low[b], True
    return low


LONG = " ".join(f"word{i % 97}x{i}" for i in range(3000))
TEXTS = [None, "", " \n\t", "one", "One", "a b c d e f", "a b c d e f", "A  B\nc d e f", "é É ß", LONG, LONG + " tail", LONG[:-9] + "other"]


def test_near_duplicates_match_all_pairs(spark):
    got = {r.doc_id: r for r in near_duplicate_groups(docs(spark, TEXTS)).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(TEXTS)}
    low = plain_groups(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == low
    assert low[11] == low[10] == 9
    kept = drop_near_duplicates(docs(spark, TEXTS))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(low.values()))


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from([0, 2**64 - 1, 0x0123456789ABCDEF]), st.sets(st.integers(0, 63), max_size=5)), max_size=30))
def test_close_fingerprints_are_complete(spark, made):
    prints = {p ^ sum(1 << b for b in bits) for p, bits in made}
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    pairs = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 4}
    got = close_fingerprints(spark.createDataFrame([(p,) for p in signed], "print long")).collect()
    assert sorted(map(tuple, got)) == sorted(pairs)


def test_components_of_a_chain_a_hub_and_nothing(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 200)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(chain, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {200: 200}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_exact_duplicates(spark):
    texts = TEXTS + ["a b c d e f"] * 30
    groups = {}
    for i, t in enumerate(texts):
        digest = hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", t or "").encode()).hexdigest()
        groups.setdefault(digest, []).append(i)
    expected = {(i, g[0], len(g), i == g[0], d) for d, g in groups.items() for i in g}
    got = exact_duplicate_groups(docs(spark, texts).repartition(7)).collect()
    assert set(map(tuple, got)) == expected and len(got) == len(texts)
    kept = drop_exact_duplicates(docs(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(g[0] for g in groups.values())


@pytest.mark.parametrize("operator", [near_duplicate_groups, exact_duplicate_groups, repeated_passages])
def test_empty_table(spark, operator):
    assert operator(docs(spark, []).where("false")).count() == 0


def test_repeated_passages_are_cut_at_their_offsets(spark):
    sentence = lambda n, s: f"{s} " + " ".join(f"{s.lower()}{i}" for i in range(n)) + "."
    passage = " ".join([sentence(20, "Alpha"), sentence(25, "Beta"), sentence(15, "Gamma")])
    own = [sentence(30, f"Own{i}") for i in range(5)]
    texts = [f"{own[0]} {passage}\n{own[1]}", f"{own[2]}\n{passage.upper()} {own[3]}", own[4], "Short note.", "Short note.", None]
    found = repeated_passages(docs(spark, texts)).collect()
    assert [(r.doc_id, r.kept_in) for r in found] == [(1, 0)]
    assert texts[1][found[0].start : found[0].start + found[0].length] == passage.upper()
    cut = {r.doc_id: r for r in remove_repeated_passages(docs(spark, texts)).collect()}
    assert cut[1].text == f"{own[2]}\n {own[3]}" and cut[1].removed[0].start == len(own[2]) + 1
    assert all(cut[i].text == texts[i] for i in (0, 2, 3, 4, 5))


def test_passages_inside_sentences_are_found_whole(spark):
    words = lambda s, n: " ".join(f"{s}{i}" for i in range(n))
    passage = f"{words('a', 20)}. {words('b', 12)}. {words('c', 21)}"
    texts = [f"Own {words('d', 40)} {passage} {words('e', 9)}.", f"{words('f', 33)} {passage.upper()} {words('g', 30)}", words("h", 7) + " " + words("c", 25)]
    texts += [f"{words('i', 5)} {words('b', 12)}. {words('j', 30)}", f"{words('k', 50)} {words('a', 20)}. {words('b', 5)}"]
    found = {r.doc_id: r for r in repeated_passages(docs(spark, texts)).collect()}
    assert {i: (texts[i][r.start : r.start + r.length], r.n_words, r.kept_in) for i, r in found.items()} == {
        1: (passage.upper(), 53, 0),
        4: (f"{words('a', 20)}. {words('b', 5)}", 25, 0),
    }


def test_candidate_index_is_never_broadcast(spark, capsys):
    prints = spark.range(1000).selectExpr("xxhash64(id) AS print")
    close_fingerprints(prints).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
