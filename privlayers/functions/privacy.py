"""Pseudonymisation and masking expressions.

All three run inside the JVM (no Python UDF), so they stay in whole-stage
code generation.

This is pseudonymisation, not anonymisation: anyone holding the salt can hash
every candidate CPF and compare, and the customer key survives untouched.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Environment variable with the secret salt of jobs that are given none.
SALT_VARIABLE = "PRIVLAYERS_SALT"


class SaltError(ValueError):
    """Raised when the salt is missing or empty. The message never holds it."""


def check_salt(salt: object) -> str:
    """Return ``salt`` if it is a non-empty string, else raise ``SaltError``."""
    if not isinstance(salt, str) or salt == "":
        raise SaltError("a non-empty salt string is required for salted hashing")
    return salt


def job_salt(salt: str | None) -> str:
    """``salt``, or the one in the environment; ``SaltError`` if there is neither."""
    return check_salt(os.environ.get(SALT_VARIABLE) if salt is None else salt)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def salted_hash(c: str | Column, salt: str, alias: str = "salted_hash") -> Column:
    """Lower-case hex SHA-256 of the UTF-8 value immediately followed by ``salt``.

    No separator and no normalisation: punctuation, spaces and leading zeros
    change the digest. Null gives null (``concat`` keeps nulls, unlike
    ``concat_ws``). Equal values give equal digests, so they stay joinable.
    The salt is a one-row subquery, not a literal, so neither plans nor the errors
    that quote them show it.
    """
    secret = SparkSession.active().createDataFrame([(check_salt(salt),)], "salt string").scalar()
    return F.sha2(F.concat(_col(c), secret), 256).alias(alias)


def mask_email(c: str | Column) -> Column:
    """Keep the first character and the text from the last ``@``, with ``***`` between.

    Masks only when an ``@`` exists at the second character or later; line
    breaks anywhere do not stop it. Anything else (no ``@``, ``@`` only in
    first place, empty text) passes through unchanged; null stays null.
    """
    v = _col(c)
    masked = F.concat(F.substring(v, 1, 1), F.lit("***@"), F.substring_index(v, "@", -1))
    return F.when(F.locate("@", v, 2) > 0, masked).otherwise(v)


def mask_phone(c: str | Column) -> Column:
    """Replace the four ASCII digits that end the value with ``****``.

    One final line feed after the digits is allowed and kept. A trailing space,
    an extension or fewer than four final digits leave the value unchanged.
    ``\\z`` is the absolute end: Java's ``$`` would also accept other final line
    terminators.
    """
    return F.regexp_replace(_col(c), r"[0-9]{4}(\n?)\z", "****$1")
