"""Turning typed or transmitted ids into 32-bit user ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_USER_ID = 2147483647


def coerce_user_id(text: Column) -> Column:
    """A non-negative 32-bit integer from id text, else null.

    Accepts one or more ASCII digits only (leading zeros allowed): no sign,
    space, point or exponent, and a value of at most 2^31 - 1.
    """
    digits = F.regexp_replace(text, r"^0+(?=[0-9])", "")
    ok = text.rlike(r"\A[0-9]+\z") & (F.length(digits) <= 10)
    value = F.when(ok, digits.try_cast("bigint"))
    return F.when(value <= MAX_USER_ID, value.cast("int"))


def clean_user_key(text: Column) -> Column:
    """The user id typed in a lookup: surrounding white space removed, then
    1 to 10 ASCII digits worth at most 2^31 - 1; otherwise null. Returns bigint."""
    trimmed = F.regexp_replace(text, r"\A\s+|\s+\z", "")
    ok = trimmed.rlike(r"\A[0-9]{1,10}\z")
    value = F.when(ok, trimmed.try_cast("bigint"))
    return F.when(value <= MAX_USER_ID, value)
