"""CPF (Brazilian taxpayer number) expressions: normalising and check digits.

A CPF has nine base digits and two check digits. A check digit over the m
digits before it (9, then 10) is ``(weighted sum * 10) % 11 % 10`` with weights
from m+1 down to 2. Numbers whose eleven digits are all equal are not valid.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cpf_digits(c: str | Column) -> Column:
    """The CPF with every dot, hyphen and space removed, if exactly eleven ASCII
    digits remain; otherwise null. No zero padding, so a CPF that lost leading
    zeros gives null."""
    stripped = F.translate(_col(c), ".- ", "")
    return F.when(stripped.rlike(r"^[0-9]{11}\z"), stripped)


def _digit(s: Column, pos: int) -> Column:
    return F.substring(s, pos, 1).cast("int")


def check_digit(digits: list[Column]) -> Column:
    """Check digit over the given digit columns (weights len+1 down to 2)."""
    n = len(digits)
    total = reduce(lambda a, b: a + b, [d * (n + 1 - i) for i, d in enumerate(digits)])
    return F.pmod(F.pmod(total * 10, F.lit(11)), F.lit(10))


def cpf_valid(c: str | Column, digits: str | Column | None = None) -> Column:
    """Null for a null CPF; false when it does not normalise to eleven digits,
    when all digits are equal or when a check digit is wrong; else true.

    ``digits`` may name a column already holding ``cpf_digits(c)``. Either way
    the normalisation runs once per row, not for each digit checked, and the
    digits are taken from one number, which is cheaper than from text.
    """
    v = _col(c)
    number = (cpf_digits(v) if digits is None else _col(digits)).cast("long")
    ok = F.transform(F.array(number), _valid_number)[0]
    return F.when(v.isNull(), F.lit(None).cast("boolean")).otherwise(F.coalesce(ok, F.lit(False)))


def _valid_number(n: Column) -> Column:
    """Whether a number of up to eleven digits ends with its check digits and has unequal digits."""
    ds = [F.pmod(F.floor(n / F.lit(10 ** (11 - i))), F.lit(10)) for i in range(1, 11)]
    checks = check_digit(ds[:9]) * 10 + check_digit(ds)
    return (F.pmod(n, F.lit(100)) == checks) & (F.pmod(n, F.lit(11_111_111_111)) != 0)


def format_cpf(base: Column) -> Column:
    """Format a nine-digit base number (0 to 999,999,999) as ``ddd.ddd.ddd-dd``
    with both check digits, using integer arithmetic only."""
    ds = [F.pmod(F.floor(base / F.lit(10 ** (8 - i))), F.lit(10)).cast("int") for i in range(9)]
    c1 = check_digit(ds)
    c2 = check_digit(ds + [c1])
    s = F.lpad(base.cast("string"), 9, "0")
    return F.concat(
        F.substring(s, 1, 3), F.lit("."), F.substring(s, 4, 3), F.lit("."),
        F.substring(s, 7, 3), F.lit("-"), c1.cast("string"), c2.cast("string"),
    )


# Repair kinds of ``cpf_repair_kind``, in the order they are tested.
REPAIR_KINDS = (
    "missing",             # null or empty text
    "valid",               # ddd.ddd.ddd-dd with correct check digits
    "unpunctuated",        # eleven digits, no punctuation, valid
    "reformatted",         # valid once dots, hyphens and spaces are removed
    "leading_zeros",       # fewer than eleven digits; valid once zero-padded
    "placeholder",         # all eleven digits equal, such as 000.000.000-00
    "bad_check_digit",     # eleven digits, not all equal, check digit wrong
    "unrepairable",        # anything else
)


def _valid_digits(d: Column) -> Column:
    ds = [_digit(d, i) for i in range(1, 12)]
    return (~d.rlike(r"^([0-9])\1{10}\z")) & (check_digit(ds[:9]) == ds[9]) & (check_digit(ds[:10]) == ds[10])


def cpf_repair_kind(c: str | Column, stripped: str | Column, padded: str | Column) -> Column:
    """Which repair, if any, makes the CPF valid (see ``REPAIR_KINDS``).

    ``stripped`` is the CPF without dots, hyphens and spaces, and ``padded``
    is ``stripped`` left-padded with zeros to eleven digits when it holds 1 to
    10 digits only; operators compute both once and pass them in.
    """
    v, s, p = _col(c), _col(stripped), _col(padded)
    eleven = s.rlike(r"^[0-9]{11}\z")
    return (
        F.when(v.isNull() | (v == ""), "missing")
        .when(eleven & s.rlike(r"^([0-9])\1{10}\z"), "placeholder")
        .when(v.rlike(r"^[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}\z") & _valid_digits(s), "valid")
        .when(v.rlike(r"^[0-9]{11}\z") & _valid_digits(s), "unpunctuated")
        .when(eleven & _valid_digits(s), "reformatted")
        .when(eleven, "bad_check_digit")
        .when(p.isNotNull() & _valid_digits(p), "leading_zeros")
        .otherwise("unrepairable")
    )


def format_digits(d: str | Column) -> Column:
    """Eleven digits written as ddd.ddd.ddd-dd."""
    x = _col(d)
    return F.concat(F.substring(x, 1, 3), F.lit("."), F.substring(x, 4, 3), F.lit("."),
                    F.substring(x, 7, 3), F.lit("-"), F.substring(x, 10, 2))
