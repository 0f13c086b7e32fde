"""Shape checks for raw and protected personal data.

Raw checks decide whether the masks can protect a value; protected checks
decide whether a Silver value has the shape a mask or hash produces; leak
patterns look for raw-looking identifiers in any text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A character that is neither white space (Java \s or a Unicode separator),
# a control character, nor '@'.
_EMAIL_CHAR = r"[^@\s\p{Z}\p{Cc}]"
EMAIL_OK_PATTERN = rf"^{_EMAIL_CHAR}+@{_EMAIL_CHAR}+\.{_EMAIL_CHAR}+\z"
PHONE_CHARS_PATTERN = r"^[0-9 +()\-]*[0-9]\z"

# Shapes that the hash and the masks produce.
HASH_SHAPE = r"^[0-9a-f]{64}\z"
MASKED_EMAIL_SHAPE = r"(?s)^.\*\*\*@[^@]*\z"
MASKED_PHONE_SHAPE = r"\*\*\*\*\n?\z"

# Raw-looking identifiers inside any text, over ASCII digits.
LEAK_PATTERNS = {
    "cpf": r"[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}|(?<![0-9])[0-9]{11}(?![0-9])",
    "email": r"[^*@\s]@\S",
    "phone": r"[0-9]{8,}|[0-9]{4,5}-[0-9]{4}",
}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def email_ok(c: str | Column) -> Column:
    """Null for null; true for exactly one '@' with text before it and a dot
    inside the domain (not its first or last character), and no white space
    or control character anywhere; false otherwise, empty text included."""
    return _col(c).rlike(EMAIL_OK_PATTERN)


def phone_ok(c: str | Column) -> Column:
    """Null for null; true if only digits, spaces, '+', '(', ')' and hyphens,
    ending with a digit, with 10 to 13 digits; false otherwise."""
    v = _col(c)
    n_digits = F.length(F.regexp_replace(v, "[^0-9]", ""))
    return v.rlike(PHONE_CHARS_PATTERN) & n_digits.between(10, 13)
