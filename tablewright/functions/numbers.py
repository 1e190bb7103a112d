"""Number parsing and NULL-safe arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def to_number(text: Column) -> Column:
    """Decimal text to double; empty text, words such as 'n/a', 'NaN' or 'inf', and NULL give NULL."""
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def without_commas(text: Column) -> Column:
    """Number text with thousands separators, such as '12,345', to double."""
    return to_number(F.regexp_replace(text, ",", ""))


def money(text: Column) -> Column:
    """Price text such as '$123,400' to double: '$' stripped from both ends, then commas removed."""
    return without_commas(F.btrim(text, F.lit("$")))


def percent(part: Column, whole: Column) -> Column:
    """part / whole * 100 as double; NULL when either is NULL or whole is 0."""
    return F.try_divide(part.cast("double"), whole.cast("double")) * 100.0
