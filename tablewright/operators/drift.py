"""How far the values of two groups of rows differ, column by column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.operators.stats import value_slice


def column_drift(df: DataFrame, is_first: Column, numeric: list[str], categorical: list[str]) -> DataFrame:
    """Compare the rows where ``is_first`` holds with the others: feature, kind, first_missing, second_missing, shift.

    The missing columns are each group's share of nulls, null for a group without rows. ``shift`` lies between 0
    (same values, equally often) and 1 (none in common) and is null if a group has no value: for numbers the
    greatest distance between both cumulative distributions, for categories half the summed differences of shares.

    Equal values are counted first, for both groups at once. Running counts of numbers go over slices of the
    value range and then within each slice, so no task orders all values of a column.
    """
    number, text = F.lit(None).cast("double"), F.lit(None).cast("string")
    cells = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("number"), text.alias("category")) for c in numeric]
    cells += [F.struct(F.lit(c).alias("feature"), number.alias("number"), F.col(c).cast("string").alias("category")) for c in categorical]
    long = df.select(is_first.alias("first"), F.inline(F.array(*cells)))
    # Counted once and read by the three steps below.
    counts = long.groupBy("feature", "number", "category").agg(
        F.count_if("first").alias("a"), F.count_if(~F.col("first")).alias("b")).checkpoint()

    known = F.col("number").isNotNull() | F.col("category").isNotNull()
    sizes = counts.groupBy("feature").agg(
        *[F.sum(n).alias(f"{n}_rows") for n in "ab"], *[F.coalesce(F.sum(F.when(known, F.col(n))), F.lit(0)).alias(f"{n}_known") for n in "ab"])
    gap = lambda a, b: F.abs(F.try_divide(F.col(a), F.col("a_known")) - F.try_divide(F.col(b), F.col("b_known")))

    shares = counts.where("category is not null").join(sizes, "feature").groupBy("feature").agg((F.sum(gap("a", "b")) / 2).alias("shift"))

    numbers = counts.where("number is not null").withColumn("slice", value_slice(F.col("number")))
    earlier = Window.partitionBy("feature").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = numbers.groupBy("feature", "slice").agg(F.sum("a").alias("a"), F.sum("b").alias("b")).select(
        "feature", "slice", *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"{n}_before") for n in "ab"])
    within = Window.partitionBy("feature", "slice").orderBy("number")
    running = numbers.join(slices, ["feature", "slice"]).select(
        "feature", *[(F.col(f"{n}_before") + F.sum(n).over(within)).alias(f"{n}_upto") for n in "ab"])
    distances = running.join(sizes, "feature").groupBy("feature").agg(F.max(gap("a_upto", "b_upto")).alias("shift"))

    kinds = df.sparkSession.createDataFrame([(c, "numeric") for c in numeric] + [(c, "categorical") for c in categorical], "feature string, kind string")
    missing = lambda n: F.try_divide(F.col(f"{n}_rows") - F.col(f"{n}_known"), F.col(f"{n}_rows"))
    return kinds.join(sizes, "feature", "left").join(shares.union(distances), "feature", "left").select(
        "feature", "kind", missing("a").alias("first_missing"), missing("b").alias("second_missing"), "shift")
