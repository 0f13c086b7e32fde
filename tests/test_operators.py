"""Table operators on small built rows, including odd ones."""

from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from privlayers.operators import tables
from privlayers.operators.audit import linkability
from privlayers.operators.features import binary_flags, one_hot
from privlayers.operators.joins import silo_join
from privlayers.operators.sampling import exact_size, mark_exact, sample_exact
from privlayers.operators.synthetic import dense_index, synthetic_contacts, synthetic_unique_ids


def test_drop_identifiers_refuses_unknown_names(spark):
    df = spark.createDataFrame([(1, "x")], "a int, Nome string")
    assert tables.drop_identifiers(df, ["Nome"]).columns == ["a"]
    with pytest.raises(ValueError):
        tables.drop_identifiers(df, ["nome"])


def test_drop_incomplete_and_fill_missing_treat_nan_as_missing(spark):
    df = spark.createDataFrame([(1, None), (2, float("nan")), (3, float("inf")), (4, -1.0)], "k int, v double")
    assert [r.k for r in tables.drop_incomplete(df, ["v"]).collect()] == [3, 4]
    filled = {r.k: r.v for r in tables.fill_missing(df, {"v": 0.0}).collect()}
    assert filled == {1: 0.0, 2: 0.0, 3: float("inf"), 4: -1.0}


def test_binary_flags_exact_match(spark):
    df = spark.createDataFrame([("Yes",), ("No",), ("yes",), ("Yes ",), (None,)], "c string")
    out = [r.f for r in binary_flags(df, [("c", "Yes", "f")]).collect()]
    assert out == [1, 0, 0, 0, 0]


def test_one_hot_names_nulls_and_limits(spark):
    df = spark.createDataFrame([("One year",), ("monthly",), (None,), ("Monthly",)], "Contract string")
    out = one_hot(df, "Contract", ["Monthly", "One year", "Two year"])
    assert out.columns == ["Contract", "contract_monthly", "contract_one_year", "contract_two_year"]
    assert [tuple(r)[1:] for r in out.collect()] == [(0, 1, 0), (0, 0, 0), (0, 0, 0), (1, 0, 0)]
    with pytest.raises(ValueError):
        one_hot(df, "Contract", ["a b", "a-b"])
    with pytest.raises(ValueError):
        one_hot(df, "Contract")  # 'monthly' and 'Monthly' would share a column name
    found = one_hot(df.filter(F.col("Contract") != "monthly"), "Contract")
    assert found.columns[1:] == ["contract_monthly", "contract_one_year"]


def test_silo_join_counts_and_nulls(spark):
    left = spark.createDataFrame([("a", 1), ("b", 2), ("b", 3), (None, 4)], "k string, l int")
    right = spark.createDataFrame([("b", 10), ("b", 20), ("c", 30), (None, 40)], "k string, r int")
    out = silo_join(left, right, "k")
    assert out.columns == ["k", "l", "r"]
    assert sorted(tuple(r) for r in out.collect()) == [("b", 2, 10), ("b", 2, 20), ("b", 3, 10), ("b", 3, 20)]


def test_silo_join_splits_hot_keys_without_changing_rows(spark):
    right = spark.range(4000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 97).cast("string")).alias("k"),
        F.col("id").alias("r"),
    )
    left = spark.createDataFrame([("hot", 1), ("hot", 2), ("5", 3), ("x", 4)], "k string, l int")
    salted = silo_join(left, right, "k")
    plain = silo_join(left, right, "k", split_hot_keys=False)
    assert Counter(map(tuple, salted.collect())) == Counter(map(tuple, plain.collect()))
    assert "_salt" in salted._jdf.queryExecution().toString()


def test_latest_per_key_ties_and_nulls(spark):
    rows = [("a", "2025-01-02 00:00:00", "z"), ("a", "2025-01-02 00:00:00", None), ("a", "2025-01-01 00:00:00", "a"),
            ("b", "2025-01-01 00:00:00", "q"), (None, "2026-01-01 00:00:00", "n")]
    df = spark.createDataFrame(rows, "k string, t string, v string").withColumn("t", F.to_timestamp_ntz("t"))
    out = {r.k: r.v for r in tables.latest_per_key(df, "k", ["t"]).collect()}
    assert out == {"a": None, "b": "q"}


def test_multiset_diff_and_repeat_rows(spark):
    old = spark.createDataFrame([(1, float("nan")), (1, float("nan")), (2, None), (3, 1.0)], "a int, b double")
    new = spark.createDataFrame([(1, float("nan")), (2, None), (2, None), (4, 2.0)], "a int, b double")
    got = Counter((r.change, r.a) for r in tables.multiset_diff(old, new).collect())
    assert got == Counter({("removed", 1): 1, ("added", 2): 1, ("removed", 3): 1, ("added", 4): 1})
    counts = spark.createDataFrame([("x", 5), ("y", 1)], "v string, n long")
    assert Counter(r.v for r in tables.repeat_rows(counts, "n", chunk=2).collect()) == Counter({"x": 5, "y": 1})


@pytest.mark.parametrize("n,expected", [(0, 0), (33, 0), (34, 1), (100, 3)])
def test_sample_exact_sizes(spark, n, expected):
    assert exact_size(n, 0.03) == expected
    df = spark.range(n).withColumnRenamed("id", "k")
    assert sample_exact(df, 0.03, 42).count() == expected


def test_sample_exact_ignores_partitioning_and_handles_copies(spark):
    # 50 copies of one row plus 150 distinct rows: the cut may fall inside the copies.
    base = spark.range(150).select(F.col("id").cast("string").alias("k")).unionByName(
        spark.range(50).select(F.lit("copy").alias("k"))
    )
    for fraction in (0.03, 0.2, 0.5, 0.9):
        a = Counter(r.k for r in sample_exact(base, fraction, 7).collect())
        b = Counter(r.k for r in sample_exact(base.repartition(5).orderBy(F.rand(1)), fraction, 7).collect())
        assert a == b and sum(a.values()) == exact_size(200, fraction)
    marked = mark_exact(base, 0.5, 7)
    assert marked.filter("_chosen").count() == 100 and marked.count() == 200


def test_dense_index_and_unique_ids(spark):
    df = spark.createDataFrame([(f"{i:04d}-ABCDE",) for i in range(300)] + [("0001-ABCDE",)], "customerID string")
    idx = [r._idx for r in dense_index(df, "customerID").collect()]
    assert sorted(idx) == list(range(300))
    ids = synthetic_unique_ids(df, "customerID", 42).collect()
    assert len(ids) == 301
    per_key = {}
    for r in ids:
        per_key.setdefault(r.customerID, set()).add((r.cpf, r.email_pessoal))
    assert all(len(v) == 1 for v in per_key.values())
    assert len({next(iter(v))[0] for v in per_key.values()}) == 300
    contacts = synthetic_contacts(df, "customerID", 42).collect()
    again = synthetic_contacts(df.repartition(4), "customerID", 42).collect()
    assert Counter(map(tuple, contacts)) == Counter(map(tuple, again))


def test_cpf_repair_kinds(spark):
    from privlayers.operators.validation import cpf_repair

    # Generated CPF-shaped test numbers, not real people's.
    rows = [("a", "529.982.247-25"), ("b", "52998224725"), ("c", " 529.982.247 25"), ("d", "52998224726"),
            ("e", "000.000.000-00"), ("f", "39053344705"), ("g", "3905334470-5"), ("h", "5334470-70"),
            ("i", None), ("j", ""), ("k", "abc")]
    df = spark.createDataFrame(rows, "customer_id string, cpf string")
    out = {r.customer_id: (r.repair, r.cpf_repaired) for r in cpf_repair(df).collect()}
    assert out["a"] == ("valid", "529.982.247-25")
    assert out["b"] == ("unpunctuated", "529.982.247-25")
    assert out["c"] == ("reformatted", "529.982.247-25")
    assert out["d"] == ("bad_check_digit", None)
    assert out["e"] == ("placeholder", None)
    assert out["f"][0] == "unpunctuated" and out["g"][0] == "reformatted"
    assert out["h"] == ("leading_zeros", "005.334.470-70")
    assert out["i"] == ("missing", None) and out["j"] == ("missing", None) and out["k"] == ("unrepairable", None)


def test_linkability_counts_values_per_customer(spark):
    rows = [
        ("a", "h1", "m1"), ("a", "h1", "m1"),  # one customer, two rows, same values
        ("b", "h2", "m1"), ("c", "h2", None),  # h2 and m1 are shared by two customers
        ("d", "h3", "m2"), (None, "h4", "m3"),  # a null key is not counted
    ]
    df = spark.createDataFrame(rows, "k string, h string, m string")
    got = {r.column_name: tuple(r)[1:] for r in linkability(df, "k", ["h", "m", "k"]).collect()}
    assert got["h"] == (5, 4, 3, 2, 2)
    assert got["m"] == (4, 3, 2, 1, 2)
    assert got["k"] == (5, 4, 4, 4, 1)
    empty = linkability(df.filter("k = 'none'"), "k", ["h"]).collect()
    assert [tuple(r) for r in empty] == [("h", 0, 0, 0, 0, 0)]


def _brute_linkability(rows, col):
    values = {}
    n_rows, keys = 0, set()
    for k, v in rows:
        if k is None or v is None:
            continue
        n_rows += 1
        keys.add(k)
        values.setdefault(v, set()).add(k)
    sizes = [len(s) for s in values.values()]
    return (col, n_rows, len(keys), len(values), sum(1 for n in sizes if n == 1), max(sizes, default=0))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b", "c", "w", "w", None]),
                               st.sampled_from(["m1", "m2", "m3", "", None])), max_size=50))
def test_linkability_property(spark, rows):
    df = spark.createDataFrame(rows, "k string, m string")
    assert [tuple(r) for r in linkability(df, "k", ["m"]).collect()] == [_brute_linkability(rows, "m")]
