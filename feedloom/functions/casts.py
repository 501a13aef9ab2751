"""Guarded casts from raw text to typed values.

Raw fields land as text, so a bad value never blocks a load; the fact layer
types them.  A bare ``try_cast`` accepts more than a clean value (``'6.7d'``
as a double, ``'2024'`` as a date), so each cast first checks the text's
shape after trimming, then casts, and gives null for anything else.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes a trimmed text must have before it is cast.  They must match the
# whole text: \z (unlike $) does not also match before a final line end.
INT_SHAPE = r"^[+-]?[0-9]+\z"
DOUBLE_SHAPE = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
DATE_SHAPE = r"^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})( .*)?\z"
DAY_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c) -> Column:
    """Text with leading and trailing spaces removed."""
    return F.trim(_col(c))


def clean_int(c) -> Column:
    """Integer when the trimmed text is only digits (with a sign) and fits 32 bits."""
    t = trimmed(c)
    return F.when(t.rlike(INT_SHAPE), t.try_cast("int"))


def clean_double(c) -> Column:
    """Double when the trimmed text is digits with an optional decimal part."""
    t = trimmed(c)
    return F.when(t.rlike(DOUBLE_SHAPE), t.try_cast("double"))


def clean_date(c) -> Column:
    """Date when the trimmed text starts ``yyyy-m-d`` (optionally followed by a
    space and anything) and names a real day."""
    t = trimmed(c)
    day = F.regexp_extract(t, DATE_SHAPE, 1)
    return F.when(t.rlike(DATE_SHAPE), day.try_cast("date"))


def crawl_day(c) -> Column:
    """Snapshot day: the trimmed text must be exactly ``yyyy-m-d`` and a real day."""
    t = trimmed(c)
    return F.when(t.rlike(DAY_SHAPE), t.try_cast("date"))
