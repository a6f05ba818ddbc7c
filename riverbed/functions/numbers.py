"""Numbers carried as text by upstream systems (gold amounts, epoch seconds, counts)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits; [0-9] never matches other scripts' digits.
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
# ASCII digits only, no sign.
PLAIN_DIGITS = r"^[0-9]+\z"


def int_from_text(col: Column | str, signed: bool = True) -> Column:
    """The integer a text holds, or NULL.

    The text is trimmed of spaces (only spaces, not tabs), must then be an
    optional sign (when ``signed``) and ASCII digits, and must fit a bigint:
    ``" 20"`` is 20, ``"+10"`` is 10, ``"0010"`` is 10; ``"20.0"``, ``"1e3"``,
    ``""`` and NULL give NULL.  ``try_cast`` turns an overflow into NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    t = F.trim(c)
    return F.when(t.rlike(SIGNED_DIGITS if signed else PLAIN_DIGITS), t.try_cast("bigint"))


def unix_day(seconds: Column) -> Column:
    """UTC calendar date of epoch seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def unix_day_ms(millis: Column) -> Column:
    """UTC calendar date of epoch milliseconds; NULL when it is out of range."""
    return F.date_from_unix_date(F.floor(millis / F.lit(86400000)).try_cast("int"))


def timestamp_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86400000000)).cast("int"))
