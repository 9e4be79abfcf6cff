"""Predicates and rewrites for blank and padded text values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as padding at either end of a text value.
_PADDED = r"^[ \t\r\n\f\x0B]|[ \t\r\n\f\x0B]$"


def is_blank(c: Column, include_null: bool = True) -> Column:
    """True for '' (and for NULL when ``include_null``)."""
    blank = c == F.lit("")
    return (c.isNull() | blank) if include_null else F.coalesce(blank, F.lit(False))


def none_if_blank(c: Column) -> Column:
    """NULL for '' and NULL, the value otherwise."""
    return F.when(c != F.lit(""), c)


def is_padded(c: Column) -> Column:
    """True for a non-empty value whose first or last character is whitespace."""
    return F.coalesce(c.rlike(_PADDED), F.lit(False))
