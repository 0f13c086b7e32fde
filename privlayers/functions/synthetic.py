"""Seeded, repeatable building blocks for synthetic test identities.

Every value is a pure function of the seed, a tag and the row key, computed
with Spark's xxhash64, so it survives repartitioning and task retries.
Generated names, CPFs and phones are invented and may coincide with real ones
by chance; they are for test data only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common Brazilian first names and surnames used for synthetic full names.
FIRST_NAMES = [
    "Ana", "Bruno", "Carla", "Diego", "Elisa", "Fabio", "Gabriela", "Hugo",
    "Isabela", "Joao", "Karina", "Lucas", "Mariana", "Nuno", "Olivia", "Paulo",
    "Rafaela", "Sergio", "Tatiana", "Vitor",
]
LAST_NAMES = [
    "Almeida", "Barros", "Costa", "Dias", "Esteves", "Freitas", "Gomes", "Lima",
    "Martins", "Nunes", "Oliveira", "Pereira", "Ribeiro", "Santos", "Teixeira", "Vieira",
]
# Reserved example domains, so that no generated address names a real mailbox.
EMAIL_DOMAINS = ["example.com", "example.net", "example.org"]


def key_hash(seed: int, tag: str, *keys: str | Column) -> Column:
    """Signed 64-bit hash of (seed, tag, keys)."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.xxhash64(F.lit(int(seed)), F.lit(tag), *cols)


def pick(seed: int, tag: str, key: str | Column, values: list[str]) -> Column:
    """One item of ``values`` chosen by the hash of (seed, tag, key)."""
    arr = F.array(*[F.lit(v) for v in values])
    idx = F.pmod(key_hash(seed, tag, key), F.lit(len(values))) + 1
    return F.element_at(arr, idx.cast("int"))


def digits(seed: int, tag: str, key: str | Column, width: int) -> Column:
    """A zero-padded string of ``width`` pseudo-random digits."""
    n = F.pmod(key_hash(seed, tag, key), F.lit(10 ** width))
    return F.lpad(n.cast("string"), width, "0")
