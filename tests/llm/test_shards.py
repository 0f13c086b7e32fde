"""Shards by permuted row numbers: distinct places, even shards, the same result however rows lie."""

import pytest
from pyspark.sql import functions as F

from privlayers.llm.shards import assign_shards, shuffled_places, write_shards


@pytest.mark.parametrize("rows", [1, 2, 3, 5, 16, 17, 1000, 4099])
def test_places_are_a_permutation(spark, rows):
    numbers = spark.range(rows).withColumnRenamed("id", "at")
    assert sorted(r.at for r in shuffled_places(numbers, "at", rows).collect()) == list(range(rows))


def test_another_seed_gives_another_order(spark):
    numbers = spark.range(1000).select("id", F.col("id").alias("at"))
    first, second = ({r.id: r.at for r in shuffled_places(numbers, "at", 1000, seed).collect()} for seed in (1, 2))
    assert sum(first[i] == second[i] for i in first) < 20
    assert sum(first[i] == i for i in first) < 20


@pytest.mark.parametrize("shards", [1, 16, 300])
def test_shards_are_even_and_repeatable(spark, shards):
    # Ids that are missing or repeated, and columns named like the result.
    ids = [None, None, 5, 5, 5, *range(10, 200)]
    rows = [(d, f"text {i}", "x", 7) for i, d in enumerate(ids)]
    df = spark.createDataFrame(rows, "doc_id long, text string, shard string, slot int")
    got = assign_shards(df, shards, ["doc_id"]).collect()
    again = assign_shards(df.repartition(7, "text"), shards, ["doc_id"]).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    assert sorted(r.text for r in got) == sorted(r[1] for r in rows)
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots.get(s, [])) for s in range(shards)]
    assert set(slots) <= set(range(shards)) and max(sizes) - min(sizes) <= 1


def test_empty_table_and_equal_rows(spark):
    df = spark.createDataFrame([(1, None)] * 40, "doc_id long, text string")
    assert assign_shards(df.limit(0), 4, ["doc_id"]).collect() == []
    places = [(r.shard, r.slot) for r in assign_shards(df, 4, ["doc_id"]).collect()]
    assert len(set(places)) == 40


def test_written_shards_hold_every_row_once(spark, tmp_path):
    df = spark.range(500).select(F.col("id").alias("doc_id"), F.repeat(F.lit("long text "), 50).alias("text"))
    write_shards(df, f"{tmp_path}/shards", 5, ["doc_id"])
    back = spark.read.parquet(f"{tmp_path}/shards")
    assert back.count() == 500 and back.select("shard").distinct().count() == 5
    assert sorted(r.doc_id for r in back.collect()) == list(range(500))
