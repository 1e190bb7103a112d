"""Filling missing values from other rows: a sibling row of the same key, or the group's mode."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fill_blank_from_sibling(df: DataFrame, key: str, value: str, order_col: str,
                            flag_col: str | None = None) -> DataFrame:
    """Replace ``value == ''`` by the value of the row with the smallest ``order_col`` among rows of the
    same ``key`` whose value is neither '' nor NULL; without such a row the blank stays.

    Only the blank rows are joined: donors are first reduced to one row per key by an aggregate
    (partial on the map side, so a hot key is combined before the shuffle), then the blanks - a small
    share of the table - are joined to them. Rows that are not blank never move.
    """
    v = F.col(value)
    donors = (df.filter(v != "").groupBy(key)
              .agg(F.min_by(v, F.col(order_col)).alias("_donor")))
    blanks = df.filter(v == "").join(donors, key, "left")
    filled = blanks.withColumn(value, F.coalesce(F.col("_donor"), v))
    rest = df.filter((v != "") | v.isNull())
    if flag_col:
        filled = filled.withColumn(flag_col, F.col("_donor").isNotNull())
        rest = rest.withColumn(flag_col, F.lit(False))
    return filled.drop("_donor").unionByName(rest)


def sibling_value_counts(df: DataFrame, key: str, value: str, id_col: str) -> DataFrame:
    """For each row whose value is '', the values its sibling rows (same key, other id) hold, with the
    number of siblings per value; NULL is a value of its own.

    Siblings are counted per (key, value) first, so pairs of rows are never built: a blank row meets
    one pre-counted row per distinct sibling value, and itself is subtracted from the '' count.
    """
    targets = df.filter(F.col(value) == "").select(
        F.col(id_col).alias(f"a_{id_col}"), F.col(key).alias(f"a_{key}"))
    counts = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    joined = targets.join(counts, F.col(f"a_{key}") == F.col(key))
    n = F.col("_n") - F.when(F.col(value) == "", 1).otherwise(0)
    return joined.select(
        f"a_{id_col}", f"a_{key}", F.col(value).alias(f"b_{value}"), n.alias("n_siblings")
    ).filter(F.col("n_siblings") > 0)


def group_mode(df: DataFrame, group: str, value: str) -> DataFrame:
    """Per group, the non-null value in most rows; the smallest value (binary order) on ties.

    Counting is an aggregate on (group, value), so it combines partially before any shuffle.
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy(group).agg(
        F.min_by(F.col(value), F.struct(-F.col("_n"), F.col(value))).alias("_mode"))


def fill_null_by_group_mode(df: DataFrame, group: str, value: str) -> DataFrame:
    """Fill NULL ``value`` with the mode of its group; NULL groups and groups without values stay NULL."""
    modes = group_mode(df, group, value)
    return df.join(modes, group, "left").withColumn(
        value, F.coalesce(F.col(value), F.col("_mode"))).drop("_mode").select(*df.columns)
