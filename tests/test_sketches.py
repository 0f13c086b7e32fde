"""Hot keys from a sketch, the smallest shared keys, samples of skewed rows, stored categories."""

import random

import pytest
from pyspark.sql import functions as F

from privlayers.operators import joins, sampling
from privlayers.operators.features import OneHotEncoder


def keys(spark, values):
    return spark.createDataFrame([(v,) for v in values], "k string").repartition(4)


def test_hot_keys_come_from_a_sketch(spark):
    rows = keys(spark, ["hot"] * 3000 + ["warm"] * 900 + [str(i) for i in range(5000)] + [None] * 9000)
    left, right = joins.hot_keys_both(rows, rows.where("false"), "k", 16)
    assert set(left) == {"hot", "warm"} and right == {}
    n, total = left["hot"]
    assert total == 8900 and abs(n - 3000) < 30


@pytest.mark.parametrize("pages", [(1, 2), (3, 50), (1000,)])
def test_smallest_shared_keys_match_all_keys(spark, monkeypatch, pages):
    monkeypatch.setattr(joins, "PAGE_ROWS", pages)
    draw = random.Random(5)
    cases = [([], ["a"]), (["a"] * 9, ["b"] * 9), (["a"] * 9 + ["b", "é", "z"], ["b", None, "z", "é", "a"])]
    cases += [[[str(draw.randint(0, 60)) for _ in range(30)] for _ in range(2)] for _ in range(3)]
    for left, right in cases:
        want = sorted(set(left) & set(right) - {None})[:3]
        assert joins.smallest_shared_keys(keys(spark, left), keys(spark, right), "k", 3) == want


def test_sample_stays_exact_when_copies_fill_a_range(spark, monkeypatch):
    monkeypatch.setattr(sampling, "MAX_RANKED_ROWS", 5)
    rows = keys(spark, [str(i) for i in range(600)] + ["copy"] * 300)
    for fraction in (0.01, 0.3, 0.7):
        for seed in (1, 2, 3):
            assert sampling.sample_exact(rows, fraction, seed).count() == sampling.exact_size(900, fraction)


def test_encoder_gives_every_table_the_same_columns(spark, tmp_path):
    schema = "Plan string, `Pay` string"
    learnt = spark.createDataFrame([("One year", "Pix"), ("one year ", None), ("Monthly", "Card"), ("", "-")], schema)
    path = str(tmp_path / "categories")
    OneHotEncoder.fit(learnt, ["Plan", "Pay"]).save(spark, path)
    encoder = OneHotEncoder.load(spark, path)
    new = encoder.transform(spark.createDataFrame([("Weekly", "PIX"), (None, None), (" ONE-YEAR", "Cash")], schema))
    assert new.columns == ["Plan", "Pay", "plan_monthly", "plan_one_year", "pay_card", "pay_pix"]
    assert [tuple(r)[2:] for r in new.collect()] == [(0, 0, 0, 1), (0, 0, 0, 0), (0, 1, 0, 0)]
    with pytest.raises(ValueError):
        encoder.transform(learnt.withColumn("pay_pix", F.lit(1)))
    with pytest.raises(ValueError):
        OneHotEncoder.fit(learnt, ["Plan", "Pay"], max_categories=3)
