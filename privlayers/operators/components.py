"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from privlayers.storage import stored


def _smallest_neighbour(pairs: DataFrame) -> DataFrame:
    """Every pair with ``low``, the smallest of its node and the node's neighbours."""
    low = pairs.groupBy("node").agg(F.min("other").alias("low"))
    low = low.select("node", F.least("node", "low").alias("low"))
    return pairs.join(low, "node")


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root`` for every node of ``links`` (columns ``a``, ``b``).

    ``root`` is the smallest node that can be reached. Each round links a node's
    larger neighbours to its smallest one, then its smaller neighbours likewise,
    until only stars are left; the number of rounds grows with the logarithm of
    the component size. A hub's neighbours are joined to its minimum, never
    gathered into one row. Self-links keep their node; an empty table gives none.
    """
    links = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    links = stored(links.distinct(), "links")
    edges, before = links, None
    while True:
        both = edges.union(edges.select(F.col("other"), F.col("node")))
        larger = _smallest_neighbour(both).where("other > node")
        edges = larger.select(F.col("other").alias("node"), F.col("low").alias("other")).distinct()
        smaller = _smallest_neighbour(edges)
        edges = smaller.select(F.col("other").alias("node"), F.col("low").alias("other"))
        edges = edges.union(smaller.select("node", F.col("low").alias("other")))
        edges = stored(edges.where("node > other").distinct(), "links")
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if mark == before:
            break
        before = mark
    roots = links.select("node").union(links.select("other")).distinct()
    stars = edges.withColumnRenamed("other", "root")
    return roots.join(stars, "node", "left").select("node", F.coalesce("root", "node").alias("root"))
