"""Feature preparation learned on training rows and applied to any rows.

:class:`FeaturePrep` is a Spark ML estimator, so it sits in a ``Pipeline`` in front of a classifier
and is saved and reloaded with it. ``fit`` runs a few aggregates on the cluster and keeps only their
small results (per column: median, mode, mean, population deviation, sorted categories);
``transform`` is then a single projection of built-in expressions, so scoring stays inside
whole-stage codegen:

* numeric columns: NULL replaced by the exact training median (mean of the two middle values for an
  even count), then scaled to mean 0 and population deviation 1 (only centred when the deviation is 0);
* categorical columns, read as text: NULL replaced by the most frequent training value (smallest text
  on ties), then one indicator per training category in binary text order; an unseen value gives all
  zeros.
"""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.stats import exact_medians


def numeric_medians(train: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """The exact median of each column's non-null values."""
    long = train.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns])))
    found = {r["feature"]: r["median"] for r in exact_medians(long, "feature", "value").collect()}
    return {c: found.get(c) for c in columns}


def filled_numeric(column: str, median: float | None) -> Column:
    value = F.col(column).cast("double")
    return value if median is None else F.coalesce(value, F.lit(float(median)))


def moments(train: DataFrame, exprs: dict[str, Column]) -> dict[str, tuple[float, float]]:
    aggs = []
    for c, e in exprs.items():
        aggs += [F.avg(e).alias(f"m_{c}"), F.stddev_pop(e).alias(f"s_{c}")]
    row = train.agg(*aggs).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in exprs}


def scaled(value: Column, mean: float | None, sd: float | None) -> Column:
    if mean is None:
        return value
    centred = value - F.lit(float(mean))
    return centred / F.lit(float(sd)) if sd else centred


def as_text(column: str) -> Column:
    return F.col(column).cast("string")


def category_counts(train: DataFrame, columns: list[str]) -> DataFrame:
    """Rows per non-null training value, as text: feature, category, n."""
    long = train.select(F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), as_text(c).alias("category")) for c in columns])))
    return long.where("category is not null").groupBy("feature", "category").agg(F.count(F.lit(1)).alias("n"))


def modes(counts: DataFrame, columns: list[str]) -> dict[str, str | None]:
    """The most frequent value of each column, the smallest text on ties. Only these values come to the driver."""
    most = counts.groupBy("feature").agg(F.min(F.struct((-F.col("n")).alias("n"), "category")).alias("first"))
    found = {r["feature"]: r["category"] for r in most.select("feature", "first.category").collect()}
    return {c: found.get(c) for c in columns}


def filled_category(column: str, mode: str | None) -> Column:
    return as_text(column) if mode is None else F.coalesce(as_text(column), F.lit(mode))


def fit_numeric(train: DataFrame, columns: list[str]) -> list[dict]:
    """Median, and mean and deviation after filling, of each numeric column."""
    medians = numeric_medians(train, columns)
    scale = moments(train, {c: filled_numeric(c, medians[c]) for c in columns})
    return [{"name": c, "median": medians[c], "mean": scale[c][0], "sd": scale[c][1]} for c in columns]


def fit_prep(train: DataFrame, numeric: list[str], categorical: list[str]) -> dict:
    """All statistics the preparation needs, learned from ``train`` only. The categories are part of the model."""
    categories: dict[str, list[tuple[str, int]]] = {c: [] for c in categorical}
    for r in category_counts(train, categorical).collect():
        categories[r["feature"]].append((r["category"], r["n"]))
    found = []
    for name, counts in categories.items():
        counts.sort(key=lambda vc: vc[0].encode("utf-8"))
        mode = max(counts, key=lambda vc: vc[1])[0] if counts else None  # the first of equally frequent ones
        found.append({"name": name, "mode": mode, "categories": [v for v, _ in counts]})
    return {"numeric": fit_numeric(train, numeric), "categorical": found}


def feature_names(stats: dict) -> list[str]:
    names = [n["name"] for n in stats["numeric"]]
    for c in stats["categorical"]:
        names += [f"{c['name']}_{v}" for v in c["categories"]]
    return names


def with_features(df: DataFrame, stats: dict, output: str) -> DataFrame:
    """Add the model input: scaled numeric values, then one-hot indicators, kept sparse where that is smaller."""
    numbers = {f"{output}_n{i}": scaled(filled_numeric(n["name"], n["median"]), n["mean"], n["sd"]) for i, n in enumerate(stats["numeric"])}
    named = {f"{output}_c{i}": c for i, c in enumerate(stats["categorical"]) if c["categories"]}
    texts = {name: filled_category(c["name"], c["mode"]) for name, c in named.items()}
    steps = df.withColumns(numbers | texts)
    index, hot = [f"{name}_i" for name in named], [f"{name}_v" for name in named]
    # Unseen values get the last index, which the encoder drops: all their indicators are zero.
    for name, c in named.items():
        steps = StringIndexerModel.from_labels(c["categories"], inputCol=name, outputCol=f"{name}_i", handleInvalid="keep").transform(steps)
    if named:
        steps = OneHotEncoder(inputCols=index, outputCols=hot, dropLast=True).fit(steps).transform(steps)
    joined = VectorAssembler(inputCols=[*numbers, *hot], outputCol=output, handleInvalid="keep").transform(steps)
    return joined.drop(*numbers, *named, *index, *hot)


class _PrepParams(Params):
    numericCols = Param(Params._dummy(), "numericCols", "numeric input columns",
                        typeConverter=TypeConverters.toListString)
    categoricalCols = Param(Params._dummy(), "categoricalCols", "categorical input columns",
                            typeConverter=TypeConverters.toListString)
    outputCol = Param(Params._dummy(), "outputCol", "output vector column", typeConverter=TypeConverters.toString)


class FeaturePrep(Estimator, _PrepParams, DefaultParamsReadable, DefaultParamsWritable):
    """Learns imputation, scaling and one-hot categories on the rows it is fitted on."""

    @keyword_only
    def __init__(self, *, numericCols=None, categoricalCols=None, outputCol="features"):
        super().__init__()
        self._setDefault(outputCol="features", numericCols=[], categoricalCols=[])
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "FeaturePrepModel":
        stats = fit_prep(dataset, self.getOrDefault("numericCols"), self.getOrDefault("categoricalCols"))
        return FeaturePrepModel(stats=json.dumps(stats), outputCol=self.getOrDefault("outputCol"))


class FeaturePrepModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Applies fitted preparation statistics as one projection; adds a vector column."""

    stats = Param(Params._dummy(), "stats", "fitted statistics as JSON", typeConverter=TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "output vector column", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, stats=None, outputCol="features"):
        super().__init__()
        self._setDefault(outputCol="features")
        self._set(**self._input_kwargs)

    def fitted(self) -> dict:
        return json.loads(self.getOrDefault("stats"))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_features(dataset, self.fitted(), self.getOrDefault("outputCol"))
