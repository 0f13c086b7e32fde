"""One large CSV file with line breaks in quoted fields, read by many tasks."""

import random
from collections import Counter

import pytest

from privlayers import storage
from privlayers.sources.csv import csv_records, csv_scan, csv_sink

SCHEMA = "k int, s string, d double, t string"


@pytest.fixture
def small_share(spark):
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes", "spark.sql.files.minPartitionNum")
    before = {n: spark.conf.get(n, None) for n in names}
    spark.conf.set(names[0], "3000")
    spark.conf.set(names[1], "0")
    spark.conf.set(names[2], "64")
    yield
    for n, v in before.items():
        spark.conf.set(n, v) if v is not None else spark.conf.unset(n)


def test_blocks_give_the_rows_of_the_whole_file(spark, small_share):
    # Made-up values: quotes, commas, line breaks that look like records, and one longer than several blocks.
    draw = random.Random(5)
    odd = ["plain", "a,b", 'say ""', '"', "x\ny", "\n", "1,2,3,4\n5,6,7,8\n", 'q"\n"q', "", None, " ", "é\r\nß", "w" * 90]
    data = [(i, draw.choice(odd), i / 4, draw.choice(odd)) for i in range(1500)]
    data[700] = (700, "long\n," * 3000, 1.0, 'end"')
    df = spark.createDataFrame(data, SCHEMA).coalesce(1)
    path = f"{storage.new_run_root(spark, 'large_csv')}/out"
    csv_sink(df, path)
    rows = csv_scan(spark, path, SCHEMA)
    assert Counter(map(tuple, rows.collect())) == Counter(data)
    assert csv_records(spark, path).rdd.getNumPartitions() > 8
    inferred = csv_scan(spark, path)
    assert [(f.name, f.dataType.simpleString()) for f in inferred.schema] == [("k", "int"), ("s", "string"), ("d", "double"), ("t", "string")]
    assert Counter(map(tuple, inferred.collect())) == Counter(data)
