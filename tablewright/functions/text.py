"""Text splitting, recoding and extraction expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def before_first(text: Column, sep: str = ",") -> Column:
    """Text before the first separator; the whole text when there is none."""
    return F.substring_index(text, sep, 1)


def after_last(text: Column, sep: str = ",") -> Column:
    """Text after the last separator (leading spaces kept); the whole text when there is none."""
    return F.substring_index(text, sep, -1)


def between_last_two(text: Column, sep: str = ",") -> Column:
    """Text between the second-to-last and the last separator.

    With one separator this is the text before it; with none it is the whole text.
    """
    return F.substring_index(F.substring_index(text, sep, -2), sep, 1)


def recode_yes_no(flag: Column) -> Column:
    """'Y'/'y' to 'Yes' and 'N'/'n' to 'No'; every other value, NULL included, is kept as is."""
    upper = F.upper(flag)
    return F.when(upper == "Y", F.lit("Yes")).when(upper == "N", F.lit("No")).otherwise(flag)


def honorific(name: Column) -> Column:
    """First run of ASCII letters directly after a space and directly before a full stop; NULL if none."""
    return F.nullif(F.regexp_extract(name, r" ([A-Za-z]+)\.", 1), F.lit(""))


def map_values(value: Column, mapping: dict[str, str]) -> Column:
    """Exact lookup in a small constant mapping; unmapped values and NULL give NULL."""
    pairs = []
    for key, target in mapping.items():
        pairs += [F.lit(key), F.lit(target)]
    return F.when(value.isNotNull(), F.element_at(F.create_map(*pairs), value))
