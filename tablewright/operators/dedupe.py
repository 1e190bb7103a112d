"""Choosing one row per group, and numbering repeated rows.

``first_per_group`` and ``latest_per_key`` are written as aggregates (``min``/``max`` of a struct whose
first field is the ordering column) rather than as a ranked window: the aggregate combines partially
on the map side, so a key that holds a large share of all rows never lands in one task whole, and
NULL keys group together exactly as SQL GROUP BY does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.ranking import rank_within_group


def _pick(df: DataFrame, keys: list[str], order_col: str, use_max: bool) -> DataFrame:
    rest = [c for c in df.columns if c not in keys and c != order_col]
    packed = F.struct(F.col(order_col).alias(order_col), *[F.col(c).alias(c) for c in rest])
    chosen = (F.max if use_max else F.min)(packed).alias("_row")
    out = df.groupBy(*keys).agg(chosen)
    return out.select(*[F.col(c) if c in keys else F.col("_row")[c].alias(c) for c in df.columns])


def first_per_group(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """One row per group of ``keys`` (NULL equal to NULL): the row with the smallest ``order_col``."""
    return _pick(df, keys, order_col, use_max=False)


def latest_per_key(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``; rows tied on it must be copies."""
    return _pick(df, keys, order_col, use_max=True)


def numbered_repeats(df: DataFrame, keys: list[str], order_col: str, num_col: str = "row_num") -> DataFrame:
    """Rows that repeat an earlier row of the same group, numbered 2, 3, ... by ``order_col``.

    Numbering goes through :func:`rank_within_group`, so a group holding a large share of all rows is
    numbered by many tasks rather than sorted whole in one."""
    numbered = rank_within_group(df, keys, [order_col], num_col).filter(F.col(num_col) > 1)
    return numbered.withColumn(num_col, F.col(num_col).cast("int"))
