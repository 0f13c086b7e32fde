"""Numbers that keys keep as a table grows."""

from pyspark.sql import functions as F

from privlayers import storage
from privlayers.operators.synthetic import assigned_numbers, synthetic_unique_ids


def test_old_customers_keep_their_identities(spark):
    path = f"{storage.new_run_root(spark, 'test_numbers')}/numbers"
    customers = spark.range(1000).select(F.concat(F.lit("c"), "id").alias("k"))

    def identities(df):
        numbers = assigned_numbers(df, "k", path)
        return {r.k: (r.cpf, r.email_pessoal) for r in synthetic_unique_ids(df, "k", 42, numbers).collect()}

    assert assigned_numbers(customers.limit(0), "k", path).count() == 0
    first = identities(customers.union(customers.limit(5)))
    more = customers.union(spark.createDataFrame([("new",), ("another",), (None,)], "k string"))
    grown = identities(more.where("k <> 'c7' OR k IS NULL"))
    assert grown.pop(None) == (None, None)
    assert {k: v for k, v in grown.items() if k in first} == {k: v for k, v in first.items() if k != "c7"}
    assert identities(customers) == first
    everyone = first | grown
    assert len(everyone) == 1002 and all(len({v[i] for v in everyone.values()}) == 1002 for i in (0, 1))
