"""Consecutive rows per key and field change counts, against brute force."""

import datetime as dt
from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from privlayers.operators.changes import (
    billing_sequence_breaks, consecutive_pairs, field_changes, global_positions,
)


def _brute_pairs(rows):
    by_key = defaultdict(list)
    for r in rows:
        if r[0] is not None:
            by_key[r[0]].append(r)
    out = []
    for key, group in by_key.items():
        group.sort(key=lambda r: tuple((v is not None, v) for v in r[1:]))
        out += [cur + prev[1:] for prev, cur in zip(group, group[1:])]
    return Counter(out)


def _rows():
    # One hot key holds most rows, so a sort over 7 tasks must split it.
    rows = [("hot", i, f"v{i % 3}") for i in range(400)]
    rows += [("a", 1, "x"), ("a", 2, "x"), ("a", 3, None), ("a", 4, "y")]
    rows += [("b", 5, "only")]
    rows += [("c", 1, "x"), ("c", 1, "w"), ("c", 1, None)]  # ties on time, broken by value
    rows += [(None, 1, "n"), (None, 2, "m")]  # null keys have no pairs
    return rows


def test_positions_are_dense_and_sorted(spark):
    df = spark.createDataFrame([(i * 7 % 101, i) for i in range(101)], "k int, v int")
    got = sorted((r._pos, r.k) for r in global_positions(df, ["k"], partitions=5).collect())
    assert [p for p, _ in got] == list(range(101))
    assert [k for _, k in got] == sorted(k for _, k in got)


def test_consecutive_pairs_match_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, t int, v string").repartition(3)
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    try:
        out = consecutive_pairs(df, "k", ["t", "v"])
        got = Counter(tuple(r) for r in out.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert out.columns == ["k", "t", "v", "prev_t", "prev_v"]
    assert got == _brute_pairs(rows)
    assert sum(n for r, n in got.items() if r[0] == "hot") == 399


def test_field_changes_count_null_as_a_value_and_skip_copies(spark):
    d1, d2, d3 = dt.datetime(2025, 1, 5), dt.datetime(2025, 2, 5), dt.datetime(2025, 2, 20)
    rows = [
        ("a", d1, "x", 1), ("a", d1, "x", 1),  # exact copy, counted once
        ("a", d2, None, 1), ("a", d3, None, 2),
        ("b", d1, "y", 1), ("b", d2, "y", 1),
        (None, d2, "z", 3),
    ]
    df = spark.createDataFrame(rows, "id string, ts timestamp_ntz, e string, n int")
    got = {(r.month, r.field): (r.pairs, r.changes, r.customers)
           for r in field_changes(df, "id", "ts", ["e", "n"]).collect()}
    feb = dt.date(2025, 2, 1)
    assert got == {(feb, "e"): (3, 1, 1), (feb, "n"): (3, 1, 1)}


def test_billing_sequence_breaks_flag_falls_and_shared_extracts(spark):
    t = [dt.datetime(2025, m, 10) for m in (1, 2, 3)]
    late = dt.datetime(2025, 3, 30)
    schema = ("customer_id string, TotalCharges string, tenure int, "
              "extracted_at timestamp_ntz, landed_at timestamp_ntz")
    rows = [
        ("a", "10.00", 1, t[0], t[0]), ("a", "20.00", 2, t[1], t[1]), ("a", "30.00", 3, t[2], t[2]),
        ("a", "30.00", 3, t[2], t[2]),  # the same file landed twice
        ("w", "50.00", 5, t[0], t[0]), ("w", "7.00", 1, t[1], t[1]),  # shared key: both fall
        ("w", "abc", 4, t[1], late),  # same extract as the row before; amount does not parse
        ("n", "NaN", 2, t[0], t[0]), ("n", "1.00", 3, t[1], t[1]),  # NaN is never a fall
        (None, "1.00", 1, t[0], t[0]),
    ]
    df = spark.createDataFrame(rows, schema)
    got = {r.month: tuple(r)[1:] for r in billing_sequence_breaks(df).collect()}
    assert got == {
        dt.date(2025, 2, 1): (4, 1, 1, 1, 1),
        dt.date(2025, 3, 1): (1, 0, 0, 0, 0),
    }


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=st.lists(
        st.tuples(
            st.sampled_from(["hot", "hot", "hot", "a", "b", None]),
            st.one_of(st.none(), st.integers(0, 6)),
            st.one_of(st.none(), st.sampled_from(["x", "y", ""])),
        ),
        max_size=60,
    ),
    parts=st.integers(1, 9),
)
def test_consecutive_pairs_property(spark, rows, parts):
    df = spark.createDataFrame(rows, "k string, t int, v string").distinct()
    distinct_rows = list(set(rows))
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        got = Counter(tuple(r) for r in consecutive_pairs(df, "k", ["t", "v"]).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert got == _brute_pairs(distinct_rows)


# Amount texts with the values the lenient parser gives them (None: does not parse).
_AMOUNTS = {"1.00": 1.0, " 2.50 ": 2.5, "10": 10.0, "abc": None, "NaN": float("nan"), "": None, None: None}


def _brute_breaks(rows):
    distinct = sorted({r for r in rows if r[0] is not None},
                      key=lambda r: tuple((v is not None, v) for v in (r[0], r[3], r[4], r[1], r[2])))
    out = defaultdict(lambda: [0, 0, 0, 0, set()])
    for prev, cur in zip(distinct, distinct[1:]):
        if prev[0] != cur[0]:
            continue
        a, b = _AMOUNTS[cur[1]], _AMOUNTS[prev[1]]
        same = cur[3] == prev[3]
        tenure_down = cur[2] is not None and prev[2] is not None and cur[2] < prev[2]
        amount_down = a is not None and b is not None and a == a and b == b and a < b
        o = out[cur[3].date().replace(day=1)]
        o[0] += 1
        o[1] += same
        o[2] += tenure_down
        o[3] += amount_down
        if same or tenure_down or amount_down:
            o[4].add(cur[0])
    return {m: (v[0], v[1], v[2], v[3], len(v[4])) for m, v in out.items()}


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(
    st.tuples(
        st.sampled_from(["w", "w", "a", "b", None]),
        st.sampled_from(sorted(_AMOUNTS, key=str)),
        st.one_of(st.none(), st.integers(0, 3)),
        st.sampled_from([dt.datetime(2025, m, d) for m in (1, 2) for d in (3, 20)]),
        st.sampled_from([dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 2)]),
    ),
    max_size=40,
))
def test_billing_sequence_breaks_property(spark, rows):
    schema = ("customer_id string, TotalCharges string, tenure int, "
              "extracted_at timestamp_ntz, landed_at timestamp_ntz")
    got = {r.month: tuple(r)[1:] for r in billing_sequence_breaks(spark.createDataFrame(rows, schema)).collect()}
    assert got == _brute_breaks(rows)


def _brute_field_changes(rows, fields):
    states = sorted({r for r in rows if r[0] is not None},
                    key=lambda r: tuple((v is not None, v) for v in r))
    out = {}
    for prev, cur in zip(states, states[1:]):
        if prev[0] != cur[0]:
            continue
        month = cur[1].date().replace(day=1)
        for i, f in enumerate(fields, start=2):
            entry = out.setdefault((month, f), [0, 0, set()])
            entry[0] += 1
            if cur[i] != prev[i]:
                entry[1] += 1
                entry[2].add(cur[0])
    return {k: (v[0], v[1], len(v[2])) for k, v in out.items()}


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(
    st.sampled_from(["a", "b", "w", "w", None]),
    st.sampled_from([dt.datetime(2025, m, d) for m in (1, 2, 3) for d in (1, 15)]),
    st.sampled_from(["x", "y", "", None]),
    st.one_of(st.none(), st.integers(0, 1)),
), max_size=40))
def test_field_changes_property(spark, rows):
    df = spark.createDataFrame(rows, "id string, ts timestamp_ntz, e string, n int")
    got = {(r.month, r.field): (r.pairs, r.changes, r.customers)
           for r in field_changes(df, "id", "ts", ["e", "n"]).collect()}
    assert got == _brute_field_changes(rows, ["e", "n"])
