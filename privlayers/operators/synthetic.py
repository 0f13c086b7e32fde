"""Synthetic identities for test data: names, phones, CPFs and e-mails.

Each value depends only on the seed and the row key. CPFs and e-mails must be
distinct per key, which a hash cannot promise, so keys first get a dense
index 0..d-1 (``dense_index``) and CPFs come from a one-to-one map of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from privlayers import storage
from privlayers.functions.cpf import format_cpf
from privlayers.functions.synthetic import (
    EMAIL_DOMAINS, FIRST_NAMES, LAST_NAMES, digits, key_hash, pick,
)

# CPF base numbers: the 999,999,990 nine-digit numbers that are not one digit
# repeated (those give an invalid all-equal CPF). Index i maps one-to-one to
# y = (i * A + seed) mod M, since A shares no factor with M, and y maps in
# order onto the non-repeated numbers by skipping each repdigit below it.
_CPF_SPACE = 999_999_990
_CPF_MULTIPLIER = 282_475_249  # 7**10
_REPDIGIT_STEP = 111_111_111
# Fixed, so that a key's index never depends on how Spark is set up.
_INDEX_BUCKETS = 4096


def dense_index(df: DataFrame, key: str, buckets: int = _INDEX_BUCKETS) -> DataFrame:
    """Distinct non-null keys with an index 0..d-1, without a global sort.

    Keys are spread over hash buckets, numbered inside each bucket by a window
    per bucket, and shifted by the sizes of the buckets before them; only the
    bucket sizes (one row per bucket) are combined in a single place.
    """
    keys = df.select(key).filter(F.col(key).isNotNull()).distinct()
    keyed = keys.withColumn("_bucket", F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)))
    sizes = keyed.groupBy("_bucket").count()
    offsets = sizes.select(
        "_bucket",
        (F.sum("count").over(Window.orderBy("_bucket")) - F.col("count")).alias("_offset"),
    )
    numbered = keyed.withColumn(
        "_pos", F.row_number().over(Window.partitionBy("_bucket").orderBy(key)) - 1
    )
    # ``offsets`` has one row per bucket, a size fixed by ``buckets``.
    return numbered.join(F.broadcast(offsets), "_bucket").select(
        key, (F.col("_offset") + F.col("_pos")).alias("_idx")
    )


def assigned_numbers(df: DataFrame, key: str, path: str) -> DataFrame:
    """Lasting numbers of the keys of ``df``, kept in the Parquet table ``path``: columns ``key``
    and ``_idx``, for every key ever numbered.

    Keys that are new get the next free numbers and are added; the others keep theirs, also
    when keys disappear and return. Null keys have none. One writer at a time.
    """
    spark = df.sparkSession
    start = 0
    if storage.path_exists(spark, path):
        known = spark.read.parquet(path)
        start = known.agg(F.coalesce(F.max("_idx") + 1, F.lit(0))).first()[0]
        df = df.select(key).join(known, key, "left_anti")
    fresh = dense_index(df, key).withColumn("_idx", F.col("_idx") + F.lit(start).cast("long"))
    fresh.write.mode("append").parquet(path)
    return spark.read.schema(fresh.schema).parquet(path)


def _names(seed: int, key: str):
    first = pick(seed, "first", key, FIRST_NAMES)
    last = pick(seed, "last", key, LAST_NAMES)
    return first, last


def synthetic_contacts(df: DataFrame, key: str, seed: int) -> DataFrame:
    """Append ``nome_completo`` (first name, space, surname) and ``telefone``
    shaped ``+55 AA 9PPPP-LLLL`` with AA from 11 to 99. Values may repeat."""
    first, last = _names(seed, key)
    area = (F.pmod(key_hash(seed, "area", key), F.lit(89)) + 11).cast("string")
    phone = F.concat(
        F.lit("+55 "), area, F.lit(" 9"), digits(seed, "prefix", key, 4),
        F.lit("-"), digits(seed, "line", key, 4),
    )
    return df.select("*", F.concat(first, F.lit(" "), last).alias("nome_completo"), phone.alias("telefone"))


def synthetic_unique_ids(df: DataFrame, key: str, seed: int, numbers: DataFrame | None = None) -> DataFrame:
    """Append ``cpf`` (ddd.ddd.ddd-dd, valid check digits, never all digits
    equal) and ``email_pessoal`` (lower-case ASCII at a reserved example
    domain), each distinct across keys and repeatable per key. More keys than
    there are CPFs are an error.

    With ``numbers`` from ``assigned_numbers``, a key keeps its values when others are added
    or removed; without, they hold for one set of keys."""
    idx = dense_index(df, key) if numbers is None else numbers
    spent = F.raise_error(F.lit("more keys than distinct CPFs")).cast("long")
    idx = idx.withColumn("_idx", F.when(F.col("_idx") < _CPF_SPACE, F.col("_idx")).otherwise(spent))
    y = F.pmod(F.col("_idx") * F.lit(_CPF_MULTIPLIER) + F.lit(int(seed)), F.lit(_CPF_SPACE))
    base = y + F.floor(y / F.lit(_REPDIGIT_STEP - 1)) + 1
    first, last = _names(seed, key)
    email = F.concat(
        F.lower(first), F.lit("."), F.lower(last), F.col("_idx").cast("string"),
        F.lit("@"), pick(seed, "domain", key, EMAIL_DOMAINS),
    )
    ids = idx.select(key, format_cpf(base).alias("cpf"), email.alias("email_pessoal"))
    # A left join keeps every row; one id row per key, so only the left side
    # can be skewed, which adaptive execution splits at run time.
    out = [F.col(f"`{c}`") for c in df.columns] + [F.col("cpf"), F.col("email_pessoal")]
    return df.join(ids, key, "left").select(*out)
