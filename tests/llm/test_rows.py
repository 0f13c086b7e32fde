"""Documents whose ids are missing or repeated: no unique text is lost, one row of each equal text stays."""

from collections import Counter

import pytest

from privlayers.llm.exact_duplicates import drop_exact_duplicates, exact_duplicate_groups
from privlayers.llm.mixing import cycled_weights, mix_documents
from privlayers.llm.near_duplicates import drop_near_duplicates
from privlayers.llm.repeated_passages import remove_repeated_passages

# Made-up texts without a word in common.
TEXTS = [" ".join(f"{letter}{i}" for i in range(80)) for letter in "abcdef"]
ROWS = [(None, 0), (4, 0), (2, 0), (2, 0), (2, 1), (2, 2), (None, 3), (None, 3), (None, 4), (5, 1), (6, 5)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, TEXTS[t], "s", "x", 1) for i, t in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, removed string, `row` int")


@pytest.mark.parametrize("drop", [drop_exact_duplicates, drop_near_duplicates])
def test_one_row_of_each_text_stays(docs, drop):
    kept = drop(docs)
    assert kept.columns == [c for c in docs.columns]
    assert Counter((r.doc_id, TEXTS.index(r.text)) for r in kept.collect()) == Counter(
        [(2, 0), (2, 1), (2, 2), (None, 3), (None, 4), (6, 5)]
    )


def test_groups_name_the_row_that_stays(docs):
    groups = exact_duplicate_groups(docs).collect()
    assert len(groups) == len(ROWS) and sum(r.kept for r in groups) == 6
    assert {r.keep_id for r in groups if r.group_size == 4} == {2}


def test_mixing_takes_every_row_by_itself(docs):
    mixed = mix_documents(docs, cycled_weights(docs, (1,)))
    assert Counter(map(str, mixed.collect())) == Counter(map(str, docs.collect()))


def test_passages_are_cut_from_the_rows_that_hold_them(docs):
    left = remove_repeated_passages(docs).collect()
    assert len(left) == len(ROWS)
    assert Counter(r.text for r in left if r.text) == Counter(TEXTS)
    assert {len(r.removed) for r in left if not r.text} == {1}
