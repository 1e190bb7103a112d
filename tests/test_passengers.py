"""Passenger features against reference SQL, and properties of splits and folds."""

import pytest
from pyspark.sql import functions as F

from tablewright.operators.prep import FeaturePrep
from tablewright.plans import passengers
from tests.oracle import assert_same, duck

CASES = [
    ("title_extract", passengers.TITLE_EXTRACT_SQL),
    ("title_group_map", passengers.TITLE_GROUP_MAP_SQL),
    ("feature_table", passengers.FEATURE_TABLE_SQL),
    ("median_impute", passengers.MEDIAN_IMPUTE_SQL),
    ("mode_impute", passengers.MODE_IMPUTE_SQL),
    ("numeric_standardize", passengers.NUMERIC_STANDARDIZE_SQL),
    ("categorical_one_hot", passengers.CATEGORICAL_ONE_HOT_SQL),
    ("stratified_folds", passengers.STRATIFIED_FOLDS_SQL),
    ("survival_rate_by_title_group", passengers.SURVIVAL_RATE_BY_TITLE_GROUP_SQL),
    ("passenger_drift_report", passengers.PASSENGER_DRIFT_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, request, folder, name, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(getattr(passengers, name)(spark, data_dir), duck(data_dir), sql)


def test_age_bands_match_sql_and_labels(spark, odd):
    ours = passengers.age_band_bins(spark, odd)
    assert_same(ours.drop("band_label"), duck(odd), passengers.AGE_BAND_BINS_SQL)
    labels = {r["age_band"]: r["band_label"] for r in ours.select("age_band", "band_label").distinct().collect()}
    assert labels[None] is None and len(labels) == 6
    edges = passengers.fit_age_edges(passengers.passengers(spark, odd))
    assert labels[1] == f"({round(edges[0], 3)}, {round(edges[1], 3)}]"


def test_title_rules(spark):
    # Made-up names covering the title rule's edge cases.
    names = ["Doe, Mr. John", "Doe, the Countess. Ann", "Doe, John K.", "Doe, John", "Doé, Mme.Élodie",
             "Doe, Dr.John", "Doe,Mr. X"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    out = [r[0] for r in df.select(passengers.honorific(F.col("name"))).collect()]
    assert out == ["Mr", "Countess", "K", None, "Mme", "Dr", None]


def test_design_matrix_layout(spark, odd):
    design = passengers.design_matrix(spark, odd)
    scaled = passengers.numeric_standardize(spark, odd)
    hot = passengers.categorical_one_hot(spark, odd)
    n_categories = hot.select("feature", "category").distinct().count()
    row = design.orderBy("passenger_id").first()
    assert len(row["features"]) == 5 + n_categories
    first = scaled.filter(F.col("passenger_id") == row["passenger_id"]).first()
    assert row["features"][:5] == pytest.approx([first[c] for c in passengers.NUMERIC_FEATURES])
    ordered = (hot.filter(F.col("passenger_id") == row["passenger_id"]).collect())
    order = {c: i for i, c in enumerate(passengers.CATEGORICAL_FEATURES)}
    ordered.sort(key=lambda r: (order[r["feature"]], r["category"].encode()))
    assert row["features"][5:] == [float(r["indicator"]) for r in ordered]


def test_holdout_split_is_stable_and_sized(spark, data_root):
    sf = f"{data_root}/sf0.1"
    split = passengers.holdout_split(spark, sf)
    again = passengers.with_split(passengers.read_table(spark, sf, "passenger_train").repartition(7, "name")) \
        .select("passenger_id", "split")
    assert split.exceptAll(again).count() == 0
    share = split.agg(F.avg((F.col("split") == "holdout").cast("double"))).first()[0]
    assert abs(share - 0.2) <= 0.01


@pytest.mark.parametrize("shuffle", [False, True])
def test_fold_sizes_balanced(spark, odd, shuffle):
    folds = passengers.stratified_folds(spark, odd, shuffle=shuffle)
    sizes = folds.groupBy("survived", "fold").count().collect()
    for label in {r["survived"] for r in sizes}:
        counts = [r["count"] for r in sizes if r["survived"] == label]
        assert len(counts) == 5 and max(counts) - min(counts) <= 1
    if shuffle:
        other = passengers.with_folds(passengers.read_table(spark, odd, "passenger_train")
                                      .select("passenger_id", "survived").repartition(3), shuffle=True)
        assert folds.exceptAll(other.select("passenger_id", "survived", "fold")).count() == 0


def test_more_categories_than_fit_in_a_plan(spark):
    """A column with tens of thousands of values is encoded like any other."""
    rows = spark.range(70_000).selectExpr("double(id % 7) AS size", "concat('c', lpad(id, 6, '0')) AS kind")
    model = FeaturePrep(numericCols=["size"], categoricalCols=["kind"]).fit(rows)
    found = model.transform(rows.where("kind in ('c000000', 'c069999')")).orderBy("kind").collect()
    assert [(len(r["features"]), int(r["features"].toArray()[1:].argmax())) for r in found] == [(70_001, 0), (70_001, 69_999)]
