"""Column expressions. Each function returns a ``pyspark.sql.Column``."""

from privlayers.functions.privacy import mask_email, mask_phone, salted_hash, check_salt
from privlayers.functions.amounts import parse_amount
from privlayers.functions.cpf import cpf_digits, cpf_valid

__all__ = [
    "check_salt",
    "cpf_digits",
    "cpf_valid",
    "mask_email",
    "mask_phone",
    "parse_amount",
    "salted_hash",
]
