"""Text-to-date parsing.

All parsers are built-in Spark expressions, so they stay inside whole-stage codegen. The lenient
parsers return NULL for text that does not have the expected layout; the strict parser raises an
error that names the offending value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, January to December, as written in long dates such as 'March 7, 2016'.
MONTH_NAMES = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
)

_LONG_DATE = r"(?i)^(" + "|".join(MONTH_NAMES) + r") [0-9]{1,2}, [0-9]{4}$"
_MDY_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def long_date(text: Column) -> Column:
    """'March 7, 2016' (month name in any case) to a date; any other text or an impossible date is NULL."""
    return F.when(text.rlike(_LONG_DATE), F.try_to_date(text, "MMMM d, yyyy"))


def month_day_year(text: Column) -> Column:
    """'3/7/21' (month/day/two-digit year, no padding needed) to 2021-03-07; anything else is NULL.

    Two-digit years are read as 2000 + yy.
    """
    return F.when(text.rlike(_MDY_DATE), F.try_to_date(text, "M/d/yy"))


def strict_iso_date(text: Column, what: str = "date") -> Column:
    """'yyyy-mm-dd' to a date; NULL stays NULL, and any other text fails the job naming the value."""
    parsed = F.when(text.rlike(_ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))
    return F.when(text.isNull(), F.lit(None).cast("date")).when(
        parsed.isNull(), F.raise_error(F.concat(F.lit(f"invalid {what} text: '"), text, F.lit("'")))
    ).otherwise(parsed)
