"""Distribution, correlation and regression summaries as single-pass aggregates.

Correlations and regressions are computed from co-moment aggregates (``regr_sxx``, ``regr_syy``,
``regr_sxy``, ``regr_count``) grouped by column pair, so the table is scanned once and partial
aggregates combine on the map side. Ratios go through ``try_divide`` so constant columns give
NULL instead of failing under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _rows(items: list[Column]) -> Column:
    return F.inline(F.array(*items))


def _pair_moments(df: DataFrame, pairs: list[tuple[Column, Column]], extra: bool = False) -> DataFrame:
    """Co-moments of each (x, y) pair over rows where both are non-null, one row per pair index ``p``.

    Each input row is turned into one (p, x, y) row per pair and grouped on ``p``: a handful of
    aggregates over a few groups, so partial aggregation on the map side leaves one row per pair per
    task and the generated code stays small however many pairs there are.
    """
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(p).alias("p"), x.cast("double").alias("x"), y.cast("double").alias("y"))
        for p, (x, y) in enumerate(pairs)])))
    aggs = [F.regr_count("y", "x").alias("n"), F.regr_sxx("y", "x").alias("sxx"),
            F.regr_syy("y", "x").alias("syy"), F.regr_sxy("y", "x").alias("sxy")]
    if extra:
        aggs += [F.regr_avgx("y", "x").alias("ax"), F.regr_avgy("y", "x").alias("ay")]
    return long.groupBy("p").agg(*aggs)


def _pick(values: list, index: Column) -> Column:
    """``values[index]`` for a 0-based index column."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), index + 1)


def abs_correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """|Pearson r| for every ordered pair of ``columns`` over rows where both are non-null.

    NULL when fewer than two such rows or either side is constant there; the diagonal is 1 where
    defined. Returns (col_a, col_b, abs_corr), len(columns)^2 rows. Only the pairs a <= b are
    aggregated; the mirror half is copied from them.
    """
    index = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    sums = _pair_moments(df, [(F.col(columns[i]), F.col(columns[j])) for i, j in index])
    first, second = _pick([i for i, _ in index], F.col("p")), _pick([j for _, j in index], F.col("p"))
    n, sxx, syy, sxy = F.col("n"), F.col("sxx"), F.col("syy"), F.col("sxy")
    defined = (n >= 2) & (sxx > 0) & (syy > 0)
    r = F.least(F.lit(1.0), F.abs(F.try_divide(sxy, F.sqrt(sxx * syy))))
    value = F.when(defined, F.when(first == second, F.lit(1.0)).otherwise(r))
    both = F.when(first == second, F.array(F.struct(first.alias("a"), second.alias("b")))).otherwise(
        F.array(F.struct(first.alias("a"), second.alias("b")), F.struct(second.alias("a"), first.alias("b"))))
    return (sums.select(value.alias("abs_corr"), F.explode(both).alias("ab"))
            .select(_pick(columns, F.col("ab.a")).alias("col_a"), _pick(columns, F.col("ab.b")).alias("col_b"),
                    "abs_corr"))


def simple_regressions(df: DataFrame, target: str, features: list[str]) -> DataFrame:
    """Least-squares line ``target = intercept + slope * feature`` for each feature separately, with the
    standard error of the slope and its 95 % band. One row per feature."""
    sums = _pair_moments(df, [(F.col(f), F.col(target)) for f in features], extra=True)
    n, sxx, syy, sxy, ax, ay = (F.col(c) for c in ("n", "sxx", "syy", "sxy", "ax", "ay"))
    fitted = (n >= 2) & (sxx > 0)
    slope = F.when(fitted, sxy / sxx)
    residual = F.greatest(F.lit(0.0), syy - slope * sxy)
    se = F.when(fitted & (n >= 3), F.sqrt(residual / (n - 2) / sxx))
    return sums.select(
        _pick(features, F.col("p")).alias("feature"), n.alias("n"), slope.alias("slope"),
        F.when(fitted, ay - slope * ax).alias("intercept"),
        F.when(fitted, F.try_divide(sxy * sxy, sxx * syy)).alias("r2"),
        se.alias("slope_se"),
        (slope - 1.96 * se).alias("ci_low"), (slope + 1.96 * se).alias("ci_high"),
    )


def _value_counts(df: DataFrame, group: str, value: str) -> DataFrame:
    """Rows per (group, value) as ``_g``, ``_v`` and ``_n``; ``_n`` is 0 for the null value.

    Callers that need the values more than once build on this same plan, so Spark shuffles them once.
    """
    v = F.col(value).cast("double")
    return df.groupBy(F.col(group).alias("_g"), v.alias("_v")).agg(F.count(v).alias("_n"))


SLICES = 256  # slices of the value range for each factor e


def value_slice(v: Column) -> Column:
    """The slice of the value range that a number lies in, in the order of the numbers; NaN comes last."""
    return F.when(F.isnan(v), F.lit(2**63 - 1)).otherwise(F.floor(F.signum(v) * F.log1p(F.abs(v)) * SLICES))


def exact_quantiles(df: DataFrame, group: str, value: str, fractions: list[float]) -> DataFrame:
    """Per group (null a group of its own): ``n`` non-null values, their least ``lo``, their largest ``hi``
    and their exact ``quantiles`` by linear interpolation (null entries without any value).

    Equal values are counted first. The counts add up over slices of the value range, and only slices that
    hold a wanted place are put in order, so no task holds or sorts all values of a large group.
    """
    v = F.col("_v")
    counts = _value_counts(df, group, value).withColumn("_slice", value_slice(v))
    whole = Window.partitionBy("_g")
    upto = F.sum("_in").over(whole.orderBy(F.col("_slice").asc_nulls_first()))
    slices = counts.groupBy("_g", "_slice").agg(F.sum("_n").alias("_in"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi")).select(
        F.col("_g").alias("_h"), F.col("_slice").alias("_s"), (upto - F.col("_in")).alias("_before"), upto.alias("_end"),
        F.sum("_in").over(whole).alias("n"), F.min("_lo").over(whole).alias("lo"), F.max("_hi").over(whole).alias("hi"))
    places = [(F.col("n") - 1) * F.lit(float(f)) for f in fractions]
    wanted = F.exists(F.array(*[end(p) for p in places for end in (F.floor, F.ceil)]),
                      lambda at: (at >= F.col("_before")) & (at < F.col("_end")))
    rows = slices.where(F.col("_s").isNull() | wanted).join(
        counts, F.col("_h").eqNullSafe(F.col("_g")) & F.col("_s").eqNullSafe(F.col("_slice")))
    ranked = rows.withColumn("_upto", F.col("_before") + F.sum("_n").over(Window.partitionBy("_g", "_slice").orderBy("_v")))

    def value_at(at: Column) -> Column:
        return F.max(F.when((F.col("_upto") - F.col("_n") <= at) & (at < F.col("_upto")), v))

    def quantile(place: Column) -> Column:
        below, above = value_at(F.floor(place)), value_at(F.ceil(place))
        between = (F.ceil(place) - place) * below + (place - F.floor(place)) * above
        return F.when(below == above, below).otherwise(between)

    found = ranked.groupBy("_g", "n", "lo", "hi").agg(F.array(*[quantile(p) for p in places]).alias("quantiles"))
    return found.withColumnRenamed("_g", group)


def exact_medians(df: DataFrame, group: str, value: str) -> DataFrame:
    """Per group, the number of non-null values and their exact median (null without any)."""
    return exact_quantiles(df, group, value, [0.5]).select(group, "n", F.col("quantiles")[0].alias("median"))


def auto_histogram(df: DataFrame, group: str, value: str) -> DataFrame:
    """Per group, an equal-width histogram of ``value`` over [min, max] with an automatic bin count.

    Width is the smaller of Sturges (range / (log2 n + 1)) and Freedman-Diaconis
    (2 IQR / n^(1/3), quartiles by linear interpolation), Sturges when the IQR is 0. Bins are
    left-closed, the last also right-closed; empty bins are listed.
    """
    spread, quartiles = F.col("hi") - F.col("lo"), F.col("quantiles")
    sturges = spread / (F.log2(F.col("n")) + 1)
    fd = 2 * (quartiles[1] - quartiles[0]) / F.pow(F.col("n"), 1.0 / 3)
    width = F.when(fd > 0, F.least(sturges, fd)).otherwise(sturges)
    bins = F.when(spread > 0, F.greatest(F.lit(1), F.ceil(spread / width).cast("int"))).otherwise(1)
    summary = exact_quantiles(df, group, value, [0.25, 0.75]).select(
        group, F.col("lo").alias("_lo"), F.col("hi").alias("_hi"), bins.alias("_bins"), (spread / bins).alias("_step"))

    def edge(b: Column) -> Column:
        return F.when(b >= F.col("_bins"), F.col("_hi")).otherwise(F.col("_lo") + b * F.col("_step"))

    spine = summary.select("*", F.explode(F.sequence(F.lit(1), F.col("_bins"))).alias("bin")).select(
        group, "bin", edge(F.col("bin") - 1).alias("lower"), edge(F.col("bin")).alias("upper"))

    rows = _value_counts(df, group, value).where(F.col("_n") > 0).join(summary, F.col("_g").eqNullSafe(F.col(group)))
    guess = F.when(F.col("_step") > 0,
                   F.least(F.col("_bins"), F.floor((F.col("_v") - F.col("_lo")) / F.col("_step")).cast("int") + 1)
                   ).otherwise(F.lit(1))
    rows = rows.withColumn("_b", guess)
    rows = rows.withColumn("_b", F.when((F.col("_b") > 1) & (F.col("_v") < edge(F.col("_b") - 1)), F.col("_b") - 1)
                           .when((F.col("_b") < F.col("_bins")) & (F.col("_v") >= edge(F.col("_b"))), F.col("_b") + 1)
                           .otherwise(F.col("_b")))
    counts = rows.groupBy("_g", "_b").agg(F.sum("_n").alias("_rows"))
    return spine.join(counts, F.col(group).eqNullSafe(F.col("_g")) & (F.col("bin") == F.col("_b")), "left").select(
        group, "bin", "lower", "upper", F.coalesce(F.col("_rows"), F.lit(0)).alias("n"))


def box_summary(df: DataFrame, group: str, value: str) -> DataFrame:
    """Per group (NULL a group of its own): n, quartiles by linear interpolation, whiskers at the most
    extreme values inside the 1.5 IQR fences, and the number of values outside them."""
    stats = exact_quantiles(df, group, value, [0.25, 0.5, 0.75]).where(F.col("n") > 0).select(
        F.col(group).alias("_s"), "n", *[F.col("quantiles")[i].alias(name) for i, name in enumerate(("q1", "median", "q3"))])
    fence = 1.5 * (F.col("q3") - F.col("q1"))
    low, high, x = F.col("q1") - fence, F.col("q3") + fence, F.col("_v")
    rows = _value_counts(df, group, value).where(F.col("_n") > 0).join(stats, F.col("_g").eqNullSafe(F.col("_s")))
    return rows.groupBy("_g", "n", "q1", "median", "q3").agg(
        F.min(F.when(x >= low, x)).alias("whisker_low"), F.max(F.when(x <= high, x)).alias("whisker_high"),
        F.sum(F.when((x < low) | (x > high), F.col("_n")).otherwise(0)).alias("n_outliers")).withColumnRenamed("_g", group)


def month_spine_counts(df: DataFrame, day_col: str, count_col: str) -> DataFrame:
    """Non-null ``count_col`` per calendar month of ``day_col``, every month from the first to the last
    included (0 for months without rows). Both sides are one row per month."""
    month = F.trunc(F.col(day_col), "month")
    dated = df.filter(F.col(day_col).isNotNull())
    counts = dated.groupBy(month.alias("month_start")).agg(F.count(count_col).alias("n_sales"))
    spine = dated.agg(F.min(month).alias("_a"), F.max(month).alias("_b")).select(
        F.explode(F.sequence(F.col("_a"), F.col("_b"), F.expr("interval 1 month"))).alias("month_start"))
    return spine.join(counts, "month_start", "left").select(
        "month_start", F.coalesce(F.col("n_sales"), F.lit(0)).cast("bigint").alias("n_sales"))


def share_of_total(df: DataFrame, count_col: str, out_col: str) -> DataFrame:
    """count * 100 / total over all rows, as double. Meant for already aggregated, small tables."""
    return df.withColumn(out_col, F.col(count_col) * 100.0 / F.sum(count_col).over(Window.partitionBy()))


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: 1-based position, name, Spark type, non-null count and row count, in one scan."""
    counts = df.agg(F.count(F.lit(1)).alias("_total"),
                    *[F.count(F.col(c)).alias(f"_c{i}") for i, c in enumerate(df.columns)])
    items = [F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                      F.lit(t).alias("data_type"), F.col(f"_c{i}").alias("non_null"),
                      F.col("_total").alias("total"))
             for i, (c, t) in enumerate(df.dtypes)]
    return counts.select(_rows(items))
