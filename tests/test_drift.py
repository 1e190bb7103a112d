"""Drift between two groups of rows: its bounds, symmetry and odd inputs."""

import pytest
from pyspark.sql import functions as F

from tablewright.operators.drift import column_drift

SCHEMA = "first boolean, size double, colour string"


def drift(rows):
    found = column_drift(rows, F.col("first"), ["size"], ["colour"])
    return {r["feature"]: (r["first_missing"], r["second_missing"], r["shift"]) for r in found.collect()}


def test_known_shifts(spark):
    rows = [(True, 1.0, "red"), (True, 2.0, "red"), (True, None, "blue"), (False, 2.0, "red"), (False, -3.0, None), (False, float("nan"), "green")]
    found = drift(spark.createDataFrame(rows, SCHEMA))
    assert found["size"] == pytest.approx((1 / 3, 0, 1 / 3))
    assert found["colour"] == pytest.approx((0, 1 / 3, 0.5))


def test_same_values_equally_often(spark):
    rows = [(True, float(i), str(i % 3)) for i in range(9)] + [(False, float(i), str(i % 3)) for i in range(9)] * 2
    assert drift(spark.createDataFrame(rows, SCHEMA)) == {"size": (0, 0, 0), "colour": (0, 0, 0)}


def test_groups_without_values(spark):
    assert drift(spark.createDataFrame([(True, None, "a")], SCHEMA)) == {"size": (1, None, None), "colour": (0, None, None)}
    assert drift(spark.createDataFrame([], SCHEMA)) == {"size": (None, None, None), "colour": (None, None, None)}
