"""What to protect and which features to build, as frozen data.

The churn presets reproduce the telecom pipeline: CRM and billing silos joined
on ``customer_id``; CPF hashed, e-mail and phone masked, name dropped; five
flags and two amounts for the churn model. The salt is never part of a policy.
"""

from __future__ import annotations

from dataclasses import dataclass, field

HASH, MASK_EMAIL, MASK_PHONE, DROP = "hash", "mask_email", "mask_phone", "drop"


@dataclass(frozen=True)
class ProtectionRule:
    source: str
    action: str
    output: str | None = None

    def __post_init__(self):
        if self.action not in (HASH, MASK_EMAIL, MASK_PHONE, DROP):
            raise ValueError(f"unknown protection action {self.action!r}")
        if (self.action == DROP) != (self.output is None):
            raise ValueError("drop rules have no output; other rules need one")


@dataclass(frozen=True)
class ProtectionPolicy:
    key: str
    required: tuple[str, ...]
    crm_columns: tuple[str, ...]
    erp_columns: tuple[str, ...]
    rules: tuple[ProtectionRule, ...]

    @property
    def raw_columns(self) -> tuple[str, ...]:
        return tuple(r.source for r in self.rules)

    @property
    def protected(self) -> tuple[ProtectionRule, ...]:
        return tuple(r for r in self.rules if r.action != DROP)


@dataclass(frozen=True)
class FeatureSpec:
    flags: tuple[tuple[str, str, str], ...]
    casts: tuple[tuple[str, str], ...]
    fills: tuple[tuple[str, float], ...]
    drop: tuple[str, ...]
    one_hot: tuple[tuple[str, tuple[str, ...]], ...] = field(default=())


CHURN_POLICY = ProtectionPolicy(
    key="customer_id",
    required=("MonthlyCharges",),
    crm_columns=(
        "nome_completo", "email_pessoal", "telefone", "gender", "SeniorCitizen", "Partner",
        "Dependents", "InternetService", "TechSupport", "Contract", "Churn",
    ),
    erp_columns=("cpf", "PaymentMethod", "MonthlyCharges", "TotalCharges", "PaperlessBilling", "tenure"),
    rules=(
        ProtectionRule("cpf", HASH, "cpf_anonimizado"),
        ProtectionRule("email_pessoal", MASK_EMAIL, "email_mascarado"),
        ProtectionRule("telefone", MASK_PHONE, "telefone_mascarado"),
        ProtectionRule("nome_completo", DROP),
    ),
)

CHURN_FEATURES = FeatureSpec(
    flags=(
        ("Churn", "Yes", "churn_label"),
        ("gender", "Female", "is_female"),
        ("Partner", "Yes", "has_partner"),
        ("Dependents", "Yes", "has_dependents"),
        ("PaperlessBilling", "Yes", "paperless_billing"),
    ),
    casts=(("MonthlyCharges", "monthly_charges_num"), ("TotalCharges", "total_charges_num")),
    fills=(("total_charges_num", 0.0),),
    drop=("Churn", "gender", "Partner", "Dependents", "PaperlessBilling", "MonthlyCharges", "TotalCharges"),
)

# The walk-in account: one key for the purchases of many people.
WALK_IN_KEY = "00000-FINAL"

# Documented category values of the churn extracts.
DOCUMENTED_VALUES = {
    "gender": ("Female", "Male"),
    "Partner": ("Yes", "No"),
    "Dependents": ("Yes", "No"),
    "TechSupport": ("Yes", "No"),
    "Churn": ("Yes", "No"),
    "PaperlessBilling": ("Yes", "No"),
    "InternetService": ("DSL", "Fiber", "No"),
    "Contract": ("Monthly", "One year", "Two year"),
    "PaymentMethod": ("Card", "Transfer", "Invoice", "Cash", "Pix"),
}

# Gold extended with one 0/1 column per documented category.
CHURN_ONE_HOT = tuple(
    (c, DOCUMENTED_VALUES[c]) for c in ("InternetService", "TechSupport", "Contract", "PaymentMethod")
)
