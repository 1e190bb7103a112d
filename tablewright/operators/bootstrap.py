"""A confidence band around a fitted line by resampling, which also holds where errors are uneven.

Drawing n rows with replacement gives each row a number of copies that follows the Poisson distribution with mean 1,
nearly independent of other rows. So each row draws its own copies for all resamples at once, and one pass over the
rows adds up what a line needs for every resample. No resample is ever stored.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.stats import simple_regressions

#: Up to how large a uniform number each count of copies goes: the distribution function for 0 to 15.
COPIES = np.cumsum([np.exp(-1) / factorial(k) for k in range(16)])


def poisson_copies(rows: np.ndarray, draws: int) -> np.ndarray:
    """How often each row (given by a 64-bit number) is in each resample, the same whenever it is asked."""
    x = rows.astype(np.uint64)[:, None] + np.arange(1, draws + 1, dtype=np.uint64)[None, :] * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    uniform = ((x ^ (x >> np.uint64(31))) >> np.uint64(11)).astype(np.float64) / 2**53
    return np.searchsorted(COPIES, uniform, "right").astype(np.float64)


def line_bands(df: DataFrame, target: str, features: list[str], *, points: int = 100, draws: int = 1000, low: float = 0.025, high: float = 0.975) -> DataFrame:
    """Per feature ``points`` places from its least to its largest value, with the least-squares line of ``target`` there
    and the band that holds the lines of resampled rows from the ``low`` to the ``high`` quantile.

    Returns feature, point (from 1), x, fitted_price, band_low and band_high. Rows without the feature or the target
    don't count for it; repeated rows count each. A constant feature gives no rows; resamples in which it is
    constant are left out.
    """
    rows = df.select(F.col(target).cast("double").alias("y"), *[F.col(f).cast("double").alias(f"x{i}") for i, f in enumerate(features)]).where("y is not null")
    ends = rows.select(F.inline(F.array(*[F.struct(F.lit(i).alias("place"), F.col(f"x{i}").alias("x"), "y") for i in range(len(features))]))).where("x is not null")
    ends = {r["place"]: r for r in ends.groupBy("place").agg(F.min("x").alias("a"), F.max("x").alias("b"), F.avg("x").alias("x"), F.avg("y").alias("y")).collect()}
    varied = [i for i, r in sorted(ends.items()) if r["a"] < r["b"]]
    numbered = rows.withColumn("row", F.xxhash64("*", F.monotonically_increasing_id()))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(varied), draws, 5))
        for batch in batches:
            for first in range(0, len(batch), 2048):
                part = batch.slice(first, 2048)
                copies = poisson_copies(part["row"].to_numpy().view(np.uint64), draws).T
                for at, i in enumerate(varied):
                    x, y = part[f"x{i}"].to_numpy(zero_copy_only=False) - ends[i]["x"], part["y"].to_numpy() - ends[i]["y"]
                    known = ~np.isnan(x)
                    terms = np.where(known[:, None], np.stack([known, x, y, x * x, x * y], axis=1), 0)
                    total[at] += copies @ terms
        for at, i in enumerate(varied):
            yield pa.record_batch([pa.array(np.full(draws, i)), pa.array(np.arange(draws)), *map(pa.array, total[at].T)], ["place", "draw", "n", "sx", "sy", "sxx", "sxy"])

    added = numbered.mapInArrow(sums, "place long, draw long, n double, sx double, sy double, sxx double, sxy double").groupBy("place", "draw").agg(
        *[F.sum(c).alias(c) for c in ("n", "sx", "sy", "sxx", "sxy")])
    spread = F.col("sxx") - F.col("sx") * F.col("sx") / F.col("n")
    slope = (F.col("sxy") - F.col("sx") * F.col("sy") / F.col("n")) / spread
    lines = added.where("n > 0").where(spread > 1e-12 * F.col("sxx")).select("place", slope.alias("slope"), ((F.col("sy") - slope * F.col("sx")) / F.col("n")).alias("level"))

    spark = df.sparkSession
    places = [(i, features[i], p + 1, float(x), ends[i]["x"], ends[i]["y"]) for i in varied for p, x in enumerate(np.linspace(ends[i]["a"], ends[i]["b"], points))]
    grid = spark.createDataFrame(places, "place long, feature string, point int, x double, mean_x double, mean_y double")
    value = F.col("mean_y") + F.col("level") + F.col("slope") * (F.col("x") - F.col("mean_x"))
    band = grid.join(lines, "place").groupBy("feature", "point", "x").agg(F.percentile(value, F.array(F.lit(low), F.lit(high))).alias("band"))
    fitted = simple_regressions(df, target, features).select("feature", "slope", "intercept")
    return band.join(fitted, "feature").select(
        "feature", "point", "x", (F.col("intercept") + F.col("slope") * F.col("x")).alias("fitted_price"),
        F.col("band")[0].alias("band_low"), F.col("band")[1].alias("band_high"))
