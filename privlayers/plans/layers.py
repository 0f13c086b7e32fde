"""Layer jobs: Bronze ingest, Silver protection, Gold features, and the whole refresh.

The transforms (``silver_protect``, ``gold_features``) are lazy DataFrame
plans; ``bronze_ingest`` and ``medallion_refresh`` store layers as snapshot
tables under a root folder, each refresh a new version.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from privlayers.functions.amounts import parse_amount
from privlayers.functions.privacy import check_salt, mask_email, mask_phone, salted_hash
from privlayers.operators.audit import privacy_audit
from privlayers.operators.features import one_hot_columns
from privlayers.operators.joins import silo_join
from privlayers.operators.tables import drop_incomplete
from privlayers.plans.policy import (
    CHURN_FEATURES, CHURN_POLICY, HASH, MASK_EMAIL, FeatureSpec, ProtectionPolicy, ProtectionRule,
)
from privlayers.sources.snapshots import SnapshotTable

BRONZE, SILVER, GOLD, AUDIT = "01_bronze", "02_silver", "03_gold", "04_audit"
SILVER_TABLE, GOLD_TABLE, AUDIT_TABLE = "telco_churn_silver", "features_churn_model", "privacy_audit"
GOLD_ONE_HOT_TABLE = "features_churn_model_one_hot"


def layer_table(spark: SparkSession, root: str, layer: str, name: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{root.rstrip('/')}/{layer}/{name}")


def _protected(salt: str, rules: Iterable[ProtectionRule]) -> list[Column]:
    out = []
    for r in rules:
        if r.action == HASH:
            out.append(salted_hash(r.source, salt, r.output))
        elif r.action == MASK_EMAIL:
            out.append(mask_email(r.source).alias(r.output))
        else:
            out.append(mask_phone(r.source).alias(r.output))
    return out


def protect_columns(df: DataFrame, salt: str, policy: ProtectionPolicy = CHURN_POLICY) -> DataFrame:
    """Add the protected columns and remove every raw personal-data column."""
    check_salt(salt)
    raw = set(policy.raw_columns)
    missing_cols = [c for c in raw if c not in df.columns]
    if missing_cols:
        raise ValueError(f"columns to protect are missing: {sorted(missing_cols)}")
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in raw], *_protected(salt, policy.protected))


def protect_silo(df: DataFrame, salt: str, policy: ProtectionPolicy = CHURN_POLICY) -> DataFrame:
    """One silo's rows with the personal data that it holds protected, for use before they are
    joined: checkpoints and streaming state then hold no raw values."""
    check_salt(salt)
    kept = [F.col(f"`{c}`") for c in df.columns if c not in policy.raw_columns]
    return df.select(*kept, *_protected(salt, [r for r in policy.protected if r.source in df.columns]))


def silver_columns(policy: ProtectionPolicy = CHURN_POLICY) -> list[str]:
    """Silver's columns in order."""
    kept = [c for c in (*policy.crm_columns, *policy.erp_columns) if c not in policy.raw_columns]
    return [policy.key, *kept, *[r.output for r in policy.protected]]


def silver_protect(
    crm: DataFrame, erp: DataFrame, salt: str, policy: ProtectionPolicy = CHURN_POLICY, partitions: int | None = None
) -> DataFrame:
    """Billing rows with their required values, joined to CRM rows by key,
    with the CPF hashed, e-mail and phone masked and raw personal data removed.

    The salt is checked before any data is touched. Only the silo columns are
    selected, so timestamps and other columns are never read from storage.
    ``partitions`` deals the rows out for storing them by key, as in ``silo_join``.
    """
    check_salt(salt)
    key = policy.key
    crm_silo = crm.select(key, *policy.crm_columns)
    erp_silo = drop_incomplete(erp.select(key, *policy.erp_columns), policy.required)
    return protect_columns(silo_join(crm_silo, erp_silo, key, partitions=partitions), salt, policy)


def gold_features(silver: DataFrame, spec: FeatureSpec = CHURN_FEATURES) -> DataFrame:
    """The feature table, as one projection (no shuffle).

    Flags are 1 on exact equality; text amounts are parsed leniently, numeric
    ones cast; filled outputs replace null and NaN by their constant; the
    source columns in ``spec.drop`` are removed.
    """
    fills = dict(spec.fills)
    kept = [F.col(f"`{c}`") for c in silver.columns if c not in set(spec.drop)]
    flags = [F.col(s).eqNullSafe(F.lit(v)).cast("int").alias(o) for s, v, o in spec.flags]
    casts = []
    for src, out in spec.casts:
        if isinstance(silver.schema[src].dataType, T.StringType):
            value = parse_amount(src)
        else:
            value = F.col(src).cast("double")
        if out in fills:
            value = F.when(value.isNull() | F.isnan(value), F.lit(float(fills[out]))).otherwise(value)
        casts.append(value.alias(out))
    extra = [c for src, cats in spec.one_hot for c in one_hot_columns(src, cats)]
    return silver.select(*kept, *flags, *casts, *extra)


def bronze_ingest(
    spark: SparkSession, sources: Mapping[str, DataFrame], root: str
) -> dict[str, DataFrame]:
    """Store each source unchanged as a new version of its Bronze table and
    return the stored tables read back."""
    out = {}
    for name, df in sources.items():
        table = layer_table(spark, root, BRONZE, name)
        table.write(df)
        out[name] = table.read()
    return out


class AuditFailed(RuntimeError):
    """The privacy audit of new Silver found violations, so it was not published."""


def publish_layers(
    spark: SparkSession,
    silver: DataFrame,
    raw: Mapping[str, DataFrame],
    root: str,
    policy: ProtectionPolicy = CHURN_POLICY,
    spec: FeatureSpec = CHURN_FEATURES,
    refuse_leaks: bool = True,
) -> DataFrame:
    """Store new Silver and the Gold built from it, audit that Silver, and only then make both
    current. Returns the audit, which is stored in any case.

    ``raw`` maps each raw column to the table that holds it. If a check finds violations, the
    stored rows are deleted, readers keep what they had, and ``AuditFailed`` names the checks;
    without ``refuse_leaks``, the tables are published all the same.
    """
    silver_table = layer_table(spark, root, SILVER, SILVER_TABLE)
    gold_table = layer_table(spark, root, GOLD, GOLD_TABLE)
    new_silver = silver_table.stage(silver)
    stored_silver = silver_table.read_staged(new_silver)
    audit_table = layer_table(spark, root, SILVER, AUDIT_TABLE)
    audit_table.write(privacy_audit(stored_silver, raw, policy))
    audit = audit_table.read()
    failed = sorted(r.check_name for r in audit.where(~F.col("passed")).collect()) if refuse_leaks else []
    if failed:
        silver_table.discard(new_silver)
        raise AuditFailed(f"new Silver was not published; failed checks: {', '.join(failed)}")
    new_gold = gold_table.stage(gold_features(stored_silver, spec))
    silver_table.publish(new_silver)
    gold_table.publish(new_gold)
    return audit


def medallion_refresh(
    spark: SparkSession,
    crm: DataFrame,
    erp: DataFrame,
    root: str,
    salt: str,
    policy: ProtectionPolicy = CHURN_POLICY,
    spec: FeatureSpec = CHURN_FEATURES,
    refuse_leaks: bool = True,
) -> dict[str, DataFrame]:
    """One run from raw extracts to stored Bronze, Silver, Gold and the audit.

    Stages run in order and the first error ends the run; a stage that fails leaves the
    previous version of its table current. The salt is checked before anything is stored.
    See ``publish_layers`` for the audit. Returns the stored tables read back.
    """
    check_salt(salt)
    bronze = bronze_ingest(spark, {"crm_customers": crm, "erp_billing": erp}, root)
    crm, erp = bronze["crm_customers"], bronze["erp_billing"]
    raw = {"cpf": erp, "email_pessoal": crm, "telefone": crm}
    audit = publish_layers(spark, silver_protect(crm, erp, salt, policy), raw, root, policy, spec, refuse_leaks)
    silver, gold = (layer_table(spark, root, *at).read() for at in ((SILVER, SILVER_TABLE), (GOLD, GOLD_TABLE)))
    return {**bronze, "silver": silver, "gold": gold, "audit": audit}
