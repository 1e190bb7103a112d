"""Passenger features: from raw labelled and unlabelled passengers to model input vectors.

The feature table is built from both tables together (age bands span their combined range), tagged by
source, with the label on training rows. Imputation, scaling and one-hot categories are learned on
training rows only through :class:`tablewright.operators.prep.FeaturePrep`; the per-step queries below
expose each of its stages. Splits and folds are functions of the passenger id and a seed only, so
they do not change with partitioning, order or reruns.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.text import honorific, map_values
from tablewright.operators.drift import column_drift
from tablewright.operators.prep import (FeaturePrep, category_counts, filled_category, filled_numeric, fit_numeric,
                                        modes, numeric_medians, scaled)
from tablewright.operators.ranking import rank_within_group
from tablewright.sources.tables import read_table
from tablewright.sources.versioned import new_work_root

# Honorific titles and the five groups they map to; any other title maps to NULL.
TITLE_GROUPS = {
    "Mr": "Mr",
    "Miss": "Miss", "Mlle": "Miss", "Ms": "Miss",
    "Mrs": "Mrs", "Mme": "Mrs",
    "Master": "Master",
    "Dr": "Rare", "Rev": "Rare", "Col": "Rare", "Major": "Rare", "Don": "Rare", "Lady": "Rare",
    "Countess": "Rare", "Jonkheer": "Rare", "Sir": "Rare", "Capt": "Rare", "Dona": "Rare",
}

AGE_BANDS = 5
NUMERIC_FEATURES = ["age", "fare", "family_size", "fare_per_person", "age_class"]
CATEGORICAL_FEATURES = ["pclass", "sex", "embarked", "title_group", "cabin_bool", "is_alone", "age_band"]
LABEL = "survived"
SEED = 42
HOLDOUT_FRACTION = 0.2
FOLDS = 5

FEATURE_COLUMNS = [
    "passenger_id", "source", "survived", "pclass", "sex", "embarked", "age", "fare", "title_group",
    "family_size", "is_alone", "age_band", "cabin_bool", "fare_per_person", "age_class",
]


def passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and test passengers stacked by column name, tagged by source; survived NULL on test."""
    train = read_table(spark, data_dir, "passenger_train").withColumn("source", F.lit("train"))
    test = read_table(spark, data_dir, "passenger_test").withColumn("source", F.lit("test"))
    return train.unionByName(test, allowMissingColumns=True)


def with_titles(df: DataFrame) -> DataFrame:
    title = honorific(F.col("name"))
    return df.withColumns({"title": title, "title_group": map_values(title, TITLE_GROUPS)})


def title_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_titles(passengers(spark, data_dir)).select("passenger_id", "title")


def title_group_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_titles(passengers(spark, data_dir)).select("passenger_id", "title", "title_group")


def fit_age_edges(df: DataFrame, bands: int = AGE_BANDS) -> list[float] | None:
    """Band edges e0..e5: equally spaced from min to max age, e0 lowered by 0.1 % of the range."""
    row = df.agg(F.min("age").alias("lo"), F.max("age").alias("hi")).first()
    lo, hi = row["lo"], row["hi"]
    if lo is None:
        return None
    step = (hi - lo) / bands
    edges = [k * step + lo for k in range(bands)] + [hi]
    edges[0] -= (hi - lo) * 0.001
    return edges


def band_labels(edges: list[float]) -> list[str]:
    return [f"({round(edges[k - 1], 3)}, {round(edges[k], 3)}]" for k in range(1, len(edges))]


def age_band(edges: list[float] | None) -> tuple:
    """(band 1..5, label) columns: band k holds ages in (e(k-1), e(k)], right-closed."""
    age = F.col("age")
    if edges is None:
        return F.lit(None).cast("int"), F.lit(None).cast("string")
    band = F.lit(1)
    for e in edges[1:-1]:
        band = band + (age > F.lit(e)).cast("int")
    label = F.element_at(F.array(*[F.lit(s) for s in band_labels(edges)]), band)
    return F.when(age.isNotNull(), band), F.when(age.isNotNull(), label)


def age_band_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    everyone = passengers(spark, data_dir)
    band, label = age_band(fit_age_edges(everyone))
    return everyone.select("passenger_id", "age", band.alias("age_band"), label.alias("band_label"))


def feature_rows(everyone: DataFrame) -> DataFrame:
    """The feature table from stacked passengers; age-band edges from all of them."""
    band, _ = age_band(fit_age_edges(everyone))
    family = F.col("sibsp") + F.col("parch") + 1
    return with_titles(everyone).withColumns({
        "family_size": family,
        "is_alone": (family == 1).cast("int"),
        "age_band": band,
        "cabin_bool": F.col("cabin").isNotNull().cast("int"),
        "fare_per_person": F.try_divide(F.col("fare"), family.cast("double")),
        "age_class": F.col("age") * F.col("pclass"),
    }).select(*FEATURE_COLUMNS)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_rows(passengers(spark, data_dir))


def passenger_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table partitioned by source into the shared work folder and read it back."""
    path = new_work_root(spark, "passenger_features")
    feature_table(spark, data_dir).write.partitionBy("source").parquet(path)
    return spark.read.parquet(path).select(*FEATURE_COLUMNS)


def training_rows(df: DataFrame) -> DataFrame:
    return df.filter(F.col("source") == "train")


def survival_rate_by_title_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled passengers, survivors and survival rate per title group and class: the table behind
    the choice of title group and class as features. Rows without a label are not counted; a missing
    title group is a group of its own. Partial counts combine on the map side, so a group holding most
    passengers costs no more than any other."""
    labelled = training_rows(feature_table(spark, data_dir)).filter(F.col(LABEL).isNotNull())
    return labelled.groupBy("title_group", "pclass").agg(
        F.count(F.lit(1)).alias("passengers"), F.sum(LABEL).alias("survivors"),
        F.avg(LABEL).alias("survival_rate"))


def passenger_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model input, how far unlabelled passengers differ from labelled ones, to check before scoring them."""
    found = column_drift(feature_table(spark, data_dir), F.col("source") == "train", NUMERIC_FEATURES, CATEGORICAL_FEATURES)
    return found.withColumnsRenamed({"first_missing": "train_missing", "second_missing": "test_missing"})


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    features = feature_table(spark, data_dir)
    medians = numeric_medians(training_rows(features), NUMERIC_FEATURES)
    return features.select("passenger_id", *[filled_numeric(c, medians[c]).alias(c) for c in NUMERIC_FEATURES])


def _category_table(spark: SparkSession, features: DataFrame) -> DataFrame:
    """Training categories with their row counts, written once for all that is learned from them."""
    path = new_work_root(spark, "categories")
    category_counts(training_rows(features), CATEGORICAL_FEATURES).write.parquet(path)
    return spark.read.parquet(path)


def mode_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    features = feature_table(spark, data_dir)
    most = modes(category_counts(training_rows(features), CATEGORICAL_FEATURES), CATEGORICAL_FEATURES)
    return features.select("passenger_id", *[filled_category(c, most[c]).alias(c) for c in CATEGORICAL_FEATURES])


def numeric_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    features = feature_table(spark, data_dir)
    return features.select("passenger_id", *[scaled(filled_numeric(n["name"], n["median"]), n["mean"], n["sd"]).alias(n["name"])
                                             for n in fit_numeric(training_rows(features), NUMERIC_FEATURES)])


def categorical_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (passenger, feature, training category) with a 0/1 indicator.

    Each value meets the table of its feature's categories, so the plan stays small however many there are.
    """
    features = feature_table(spark, data_dir)
    table = _category_table(spark, features)
    most = modes(table, CATEGORICAL_FEATURES)
    cells = features.select("passenger_id", F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), filled_category(c, most[c]).alias("value")) for c in CATEGORICAL_FEATURES])))
    return cells.join(table, "feature").select(
        "passenger_id", "feature", "category", F.concat_ws("_", "feature", "category").alias("column_name"),
        F.coalesce((F.col("value") == F.col("category")).cast("int"), F.lit(0)).alias("indicator"))


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each passenger's model input as array<double>: scaled numeric values, then one-hot indicators."""
    features = feature_table(spark, data_dir)
    model = FeaturePrep(numericCols=NUMERIC_FEATURES, categoricalCols=CATEGORICAL_FEATURES).fit(
        training_rows(features))
    return model.transform(features).select(
        "passenger_id", "source", "survived", vector_to_array("features").alias("features"))


def holdout_flag(seed: int = SEED, fraction: float = HOLDOUT_FRACTION):
    """True for hold-out rows: a seeded hash of the passenger id mapped to [0, 1) below ``fraction``."""
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("passenger_id")), F.lit(1_000_000)) / 1_000_000.0
    return u < fraction


def with_split(df: DataFrame, seed: int = SEED, fraction: float = HOLDOUT_FRACTION) -> DataFrame:
    return df.withColumn("split", F.when(holdout_flag(seed, fraction), "holdout").otherwise("train"))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_split(read_table(spark, data_dir, "passenger_train")).select("passenger_id", "split")


def with_folds(df: DataFrame, k: int = FOLDS, shuffle: bool = False, seed: int = SEED) -> DataFrame:
    """Stratified folds: within each label, rows in passenger-id order (or seeded-hash order when
    shuffled) are dealt to folds 0..k-1 in turn."""
    ordered = df.withColumn("_order", F.xxhash64(F.lit(seed), F.col("passenger_id")) if shuffle
                            else F.lit(0).cast("long"))
    ranked = rank_within_group(ordered, [LABEL], ["_order", "passenger_id"], "_rank")
    return ranked.withColumn("fold", ((F.col("_rank") - 1) % k).cast("int")).drop("_order", "_rank")


def stratified_folds(spark: SparkSession, data_dir: str, shuffle: bool = False) -> DataFrame:
    train = read_table(spark, data_dir, "passenger_train").select("passenger_id", LABEL)
    return with_folds(train, shuffle=shuffle).select("passenger_id", LABEL, "fold")


# Reference SQL (DuckDB dialect, tables registered as views under their names) stating what the
# queries above return; the tests compare each query with its statement.
PASSENGERS_SQL = """
SELECT passenger_id, 'train' AS source, survived, pclass, name, sex, age, sibsp, parch, ticket, fare, cabin, embarked
FROM passenger_train
UNION ALL
SELECT passenger_id, 'test' AS source, NULL AS survived, pclass, name, sex, age, sibsp, parch, ticket, fare, cabin,
       embarked
FROM passenger_test"""

TITLE_SQL = r"nullif(regexp_extract(name, ' ([A-Za-z]+)\.', 1), '')"

TITLE_GROUP_SQL = "CASE " + " ".join(
    f"WHEN {TITLE_SQL} = '{title}' THEN '{group}'" for title, group in TITLE_GROUPS.items()) + " END"

TITLE_EXTRACT_SQL = f"SELECT passenger_id, {TITLE_SQL} AS title FROM ({PASSENGERS_SQL})"

TITLE_GROUP_MAP_SQL = f"SELECT passenger_id, {TITLE_SQL} AS title, {TITLE_GROUP_SQL} AS title_group FROM ({PASSENGERS_SQL})"

AGE_EDGES_SQL = f"""SELECT min(age) AS lo, max(age) AS hi, (max(age) - min(age)) / 5 AS step FROM ({PASSENGERS_SQL})"""

AGE_BAND_SQL = """CASE WHEN age IS NOT NULL THEN 1 + CAST(age > 1 * step + lo AS INTEGER)
    + CAST(age > 2 * step + lo AS INTEGER) + CAST(age > 3 * step + lo AS INTEGER)
    + CAST(age > 4 * step + lo AS INTEGER) END"""

FEATURE_TABLE_SQL = f"""
SELECT passenger_id, source, CAST(survived AS INTEGER) AS survived, pclass, sex, embarked, age, fare,
       {TITLE_GROUP_SQL} AS title_group, sibsp + parch + 1 AS family_size,
       CAST(sibsp + parch + 1 = 1 AS INTEGER) AS is_alone, {AGE_BAND_SQL} AS age_band,
       CAST(cabin IS NOT NULL AS INTEGER) AS cabin_bool, fare / (sibsp + parch + 1) AS fare_per_person,
       age * pclass AS age_class
FROM ({PASSENGERS_SQL}), ({AGE_EDGES_SQL})"""

AGE_BAND_BINS_SQL = f"""
SELECT passenger_id, age, {AGE_BAND_SQL} AS age_band FROM ({PASSENGERS_SQL}), ({AGE_EDGES_SQL})"""

MEDIAN_IMPUTE_SQL = f"""
WITH f AS ({FEATURE_TABLE_SQL}),
     m AS (SELECT {', '.join(f'median({c}) AS m_{c}' for c in NUMERIC_FEATURES)} FROM f WHERE source = 'train')
SELECT passenger_id, {', '.join(f'coalesce(CAST({c} AS DOUBLE), m_{c}) AS {c}' for c in NUMERIC_FEATURES)}
FROM f, m"""

NUMERIC_STANDARDIZE_SQL = f"""
WITH i AS (SELECT i.*, f.source FROM ({MEDIAN_IMPUTE_SQL}) i JOIN ({FEATURE_TABLE_SQL}) f USING (passenger_id)),
     s AS (SELECT {', '.join(f'avg({c}) AS a_{c}, stddev_pop({c}) AS s_{c}' for c in NUMERIC_FEATURES)}
           FROM i WHERE source = 'train')
SELECT passenger_id, {', '.join(
    f'CASE WHEN s_{c} > 0 THEN ({c} - a_{c}) / s_{c} ELSE {c} - a_{c} END AS {c}' for c in NUMERIC_FEATURES)}
FROM i, s"""

CATEGORY_COUNTS_SQL = f"""
WITH f AS ({FEATURE_TABLE_SQL}),
     long AS (SELECT feature, value FROM (
        SELECT {', '.join(f'CAST({c} AS VARCHAR) AS {c}' for c in CATEGORICAL_FEATURES)} FROM f WHERE source = 'train')
        UNPIVOT (value FOR feature IN ({', '.join(CATEGORICAL_FEATURES)})))
SELECT feature, value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY 1, 2"""

MODE_IMPUTE_SQL = f"""
WITH f AS ({FEATURE_TABLE_SQL}),
     c AS ({CATEGORY_COUNTS_SQL}),
     m AS (SELECT feature, value FROM (SELECT *, row_number() OVER (PARTITION BY feature
                                        ORDER BY n DESC, value COLLATE "binary") AS rn FROM c) WHERE rn = 1)
SELECT passenger_id, {', '.join(
    f"coalesce(CAST({c} AS VARCHAR), (SELECT value FROM m WHERE feature = '{c}')) AS {c}"
    for c in CATEGORICAL_FEATURES)}
FROM f"""

CATEGORICAL_ONE_HOT_SQL = f"""
WITH i AS ({MODE_IMPUTE_SQL}),
     long AS (SELECT passenger_id, feature, value FROM i
              UNPIVOT (value FOR feature IN ({', '.join(CATEGORICAL_FEATURES)}))),
     cats AS (SELECT DISTINCT feature, value AS category FROM ({CATEGORY_COUNTS_SQL}))
SELECT l.passenger_id, c.feature, c.category, c.feature || '_' || c.category AS column_name,
       CAST(l.value = c.category AS INTEGER) AS indicator
FROM long l JOIN cats c ON l.feature = c.feature"""

STRATIFIED_FOLDS_SQL = """
SELECT passenger_id, survived,
       CAST((row_number() OVER (PARTITION BY survived ORDER BY passenger_id) - 1) % 5 AS INTEGER) AS fold
FROM passenger_train"""

SURVIVAL_RATE_BY_TITLE_GROUP_SQL = f"""
SELECT title_group, pclass, count(*) AS passengers, CAST(sum(survived) AS BIGINT) AS survivors,
       avg(survived) AS survival_rate
FROM ({FEATURE_TABLE_SQL}) WHERE source = 'train' AND survived IS NOT NULL GROUP BY title_group, pclass"""


def _drift_sql(feature: str, kind: str) -> str:
    if kind == "numeric":
        shift, upto = "max(abs(a / nullif(all_a, 0) - b / nullif(all_b, 0)))", "ORDER BY v"
    else:
        shift, upto = "sum(abs(a / nullif(all_a, 0) - b / nullif(all_b, 0))) / 2", "PARTITION BY v"
    return f"""
SELECT '{feature}' AS feature, '{kind}' AS kind,
       (SELECT avg(CAST({feature} IS NULL AS INTEGER)) FROM f WHERE source = 'train') AS train_missing,
       (SELECT avg(CAST({feature} IS NULL AS INTEGER)) FROM f WHERE source = 'test') AS test_missing,
       (SELECT {shift} FROM (
          SELECT sum(a) OVER ({upto}) AS a, sum(b) OVER ({upto}) AS b, sum(a) OVER () AS all_a, sum(b) OVER () AS all_b
          FROM (SELECT {feature} AS v, count(*) FILTER (WHERE source = 'train') AS a, count(*) FILTER (WHERE source = 'test') AS b
                FROM f WHERE {feature} IS NOT NULL GROUP BY 1))) AS shift"""


PASSENGER_DRIFT_REPORT_SQL = f"WITH f AS ({FEATURE_TABLE_SQL})" + " UNION ALL ".join(
    [_drift_sql(c, "numeric") for c in NUMERIC_FEATURES] + [_drift_sql(c, "categorical") for c in CATEGORICAL_FEATURES])
