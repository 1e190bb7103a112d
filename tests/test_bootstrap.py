"""Bands from resampled lines, against the closed form and against drawing rows."""

import numpy as np
import pytest

from tablewright.operators.bootstrap import line_bands, poisson_copies


def bands(spark, x, y, **options):
    # Made-up rows; the second feature is constant and the third mostly missing.
    rows = [(float(b), float(a), 7.0, float(a) if i < 2 else None) for i, (a, b) in enumerate(zip(x, y))]
    table = spark.createDataFrame([*rows, (None, 1.0, 7.0, 2.0)], "price double, size double, same double, rare double").repartition(3)
    return line_bands(table, "price", ["size", "same", "rare"], **options).toPandas().sort_values(["feature", "point"])


def test_band_agrees_with_closed_form(spark):
    rng = np.random.default_rng(5)
    x = rng.uniform(0, 10, 1500)
    y = 4 + 3 * x + rng.normal(0, 2, 1500)
    found = bands(spark, x, y, points=11)
    line = found[found["feature"] == "size"]
    slope, level = np.polyfit(x, y, 1)
    error = np.sqrt(((y - level - slope * x) ** 2).sum() / 1498 * (1 / 1500 + (line["x"] - x.mean()) ** 2 / ((x - x.mean()) ** 2).sum()))
    assert np.allclose(line["fitted_price"], level + slope * line["x"])
    for bound, sign in (("band_low", -1), ("band_high", 1)):
        assert (np.abs(line[bound] - (line["fitted_price"] + sign * 1.96 * error)) < 0.2 * 2 * 1.96 * error).all()
    assert set(found["feature"]) == {"size", "rare"} and line["point"].tolist() == list(range(1, 12))
    assert line["x"].iloc[0] == x.min() and line["x"].iloc[-1] == x.max()


def test_band_widens_where_errors_are_uneven(spark):
    rng = np.random.default_rng(6)
    x = rng.uniform(0, 1, 2000)
    found = bands(spark, x, x + rng.normal(0, 0.05 + 2 * x), points=2)
    width = (found["band_high"] - found["band_low"])[found["feature"] == "size"].tolist()
    assert width[1] > 2 * width[0]


def test_copies_follow_the_poisson_distribution():
    copies = poisson_copies(np.arange(4000), 500)
    assert copies.mean() == pytest.approx(1, abs=0.01) and copies.var() == pytest.approx(1, abs=0.01)
    assert abs(np.corrcoef(copies[:, :2].T)[0, 1]) < 0.06 and (copies == poisson_copies(np.arange(4000), 500)).all()
