"""Replacing a leaked salt in stored layers."""

from __future__ import annotations

from pyspark.sql import Observation, Row, SparkSession
from pyspark.sql import functions as F

from privlayers.functions.privacy import SaltError, check_salt, salted_hash
from privlayers.operators.retention import remove_versions_with
from privlayers.plans.layers import BRONZE, GOLD, GOLD_TABLE, SILVER, SILVER_TABLE, layer_table
from privlayers.sources.snapshots import SnapshotError


def rotate_salt(spark: SparkSession, root: str, old_salt: str, new_salt: str) -> None:
    """Replace each CPF digest in stored Silver and Gold by one made with ``new_salt``, and
    remove every version that holds an old one, with its data.

    Nothing else in the tables changes. New digests come from the CPFs in stored Bronze; if one is
    no longer there, ``SnapshotError`` is raised before anything changes. Digests that are new
    already stay, so a run that stopped midway is completed by running it again.
    """
    if check_salt(old_salt) == check_salt(new_salt):
        raise SaltError("the new salt equals the old one")
    column = "cpf_anonimizado"
    cpfs = layer_table(spark, root, BRONZE, "erp_billing").all_versions(["cpf"]).select("cpf").where("cpf is not null").distinct()
    # Never stored: old digests would outlive the rotation. Digests are compared as bytes, half
    # as long as their text, and new ones are made only after the join.
    known = cpfs.select("cpf", F.explode(F.array(*[F.unhex(salted_hash("cpf", salt)) for salt in (old_salt, new_salt)])).alias("_digest"))
    tables = [layer_table(spark, root, *at) for at in ((SILVER, SILVER_TABLE), (GOLD, GOLD_TABLE))]
    staged: list[Row] = []
    for table in tables:
        rows = table.read()
        lacking = Observation()
        found = rows.withColumn(column, F.coalesce(F.unhex(column), F.encode(column, "utf-8"))).join(known, F.col(column) == F.col("_digest"), "left")
        found = found.observe(lacking, F.count_if(F.col(column).isNotNull() & F.col("cpf").isNull()).alias("rows"))
        new = salted_hash("cpf", new_salt, column)
        staged.append(table.stage(found.select(*[new if c == column else F.col(f"`{c}`") for c in rows.columns])))
        if lacking.get["rows"]:
            for of, load in zip(tables, staged):
                of.discard(load)
            raise SnapshotError(f"{table.path} holds digests of CPFs that stored Bronze lacks; nothing was changed")
    for table, load in zip(tables, staged):
        table.publish(load)
    remove_versions_with(tables, cpfs.select(salted_hash("cpf", old_salt, column)), column)
