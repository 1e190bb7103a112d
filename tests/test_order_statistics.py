"""Exact quantiles per group, against brute force on made-up numbers."""

import numpy as np
import pytest

from tablewright.operators.stats import auto_histogram, box_summary, exact_quantiles

FRACTIONS = [0.0, 0.25, 0.5, 0.75, 1.0]


@pytest.fixture(scope="module")
def values():
    rng = np.random.default_rng(3)
    return {"many": [float(x) for x in rng.normal(0, 1e5, 500)] + [None] * 5, "ties": [2.0] * 40 + [3.0] * 3 + [-0.5],
            "one": [7.25], "none": [None, None], None: [float(x) for x in rng.integers(-3, 3, 30)]}


@pytest.fixture(scope="module")
def table(spark, values):
    return spark.createDataFrame([(g, v) for g, vs in values.items() for v in vs], "g string, v double")


def test_quantiles_equal_brute_force(table, values):
    found = {r["g"]: r for r in exact_quantiles(table, "g", "v", FRACTIONS).collect()}
    assert set(found) == set(values)
    for g, vs in values.items():
        there = [v for v in vs if v is not None]
        assert found[g]["n"] == len(there)
        assert found[g]["quantiles"] == (pytest.approx(np.quantile(there, FRACTIONS).tolist()) if there else [None] * 5)
        assert (found[g]["lo"], found[g]["hi"]) == ((min(there), max(there)) if there else (None, None))


def test_histogram_and_box_count_every_value(table, values):
    sizes = {g: sum(v is not None for v in vs) for g, vs in values.items()}
    bins = auto_histogram(table, "g", "v").collect()
    assert {g: sum(r["n"] for r in bins if r["g"] == g) for g in values} == sizes
    boxes = {r["g"]: r for r in box_summary(table, "g", "v").collect()}
    assert {g: r["n"] for g, r in boxes.items()} == {g: n for g, n in sizes.items() if n}
    assert boxes["ties"]["n_outliers"] == 4 and boxes["ties"]["whisker_high"] == 2.0
