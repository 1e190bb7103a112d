"""Cleaning and analysing one year of assessor sales, read from text.

:func:`home_rows` turns raw ``assessor_sales`` into the typed home table in the order of its duties:
drop all-empty rows, parse number and date text, correct neighbourhoods by address, give every sale of
a vacant lot fixed defaults, fill exterior walls by property type, apply id-keyed corrections and
drops, and keep residential and condominium buildings with known room counts. The exploration queries
(means, counts, monthly shares, correlations, regressions, histograms, box figures, top sales,
quartiles) all read the home table.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.dates import strict_iso_date
from tablewright.functions.numbers import money, to_number, without_commas
from tablewright.operators.bootstrap import line_bands
from tablewright.operators.fill import fill_null_by_group_mode
from tablewright.operators.lookup import apply_overrides
from tablewright.operators.stats import (abs_correlation_matrix, auto_histogram, box_summary, exact_medians,
                                         column_profile as profile_columns, month_spine_counts,
                                         share_of_total, simple_regressions)
from tablewright.sources.tables import read_table
from tablewright.sources.versioned import VersionedTable, new_work_root

OVERRIDABLE = ["nbhd", "district", "stories"]

# Values written on every sale of a property that looks like a vacant lot.
VACANT_DEFAULTS = {"style": "vacant lot", "extwall": "none", "rooms": 0, "finished_sqft_num": 0.0,
                   "bdrms": 0, "stories": 0.0}

# Exterior wall filled by property type: Condominium always, the others only where missing.
CONDO_WALL = "Condominium"
MISSING_WALL_BY_TYPE = {"Commercial": "Brick", "Lg Apartment": "Brick", "Residential": "Aluminum/Vinyl"}

HOME_TYPES = ["Residential", "Condominium"]
NON_BUILDING_STYLES = ["OBY", "vacant lot"]

HOME_COLUMNS = [
    "property_id", "prop_type", "address", "district", "nbhd", "style", "extwall", "stories", "year_built",
    "rooms", "finished_sqft_num", "units", "bdrms", "fbath", "hbath", "lot_size", "sale_day", "sale_price_num",
]

CORRELATION_COLUMNS = ["stories", "year_built", "rooms", "finished_sqft_num", "units", "bdrms", "fbath",
                       "hbath", "lot_size", "sale_price_num"]
REGRESSION_FEATURES = CORRELATION_COLUMNS[:-1]

# Month labels by month number, January first.
MONTH_LABELS = ["Jan", "Feb", "Mar", "Apr", "May", "June", "July", "Aug", "Sep", "Oct", "Nov", "Dec"]


def raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "assessor_sales")


def overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "assessor_overrides")


def non_empty(df: DataFrame) -> DataFrame:
    return df.na.drop(how="all")


def with_numbers(df: DataFrame) -> DataFrame:
    """Number text read as doubles; the text columns are replaced by their parsed versions."""
    return df.withColumns({
        "district": to_number(F.col("district")), "nbhd": to_number(F.col("nbhd")),
        "finished_sqft_num": without_commas(F.col("finished_sqft")),
        "lot_size": without_commas(F.col("lotsize")), "sale_price_num": money(F.col("sale_price")),
    })


def with_sale_day(df: DataFrame) -> DataFrame:
    return df.withColumn("sale_day", strict_iso_date(F.col("sale_date"), "sale_date"))


def vacant_defaults(df: DataFrame) -> DataFrame:
    """Every sale of a property that has some row with both style and extwall missing gets the vacant
    defaults. The vacant ids are found by an aggregate and joined back, not by a window, so one
    property with many sales is never sorted in one task."""
    vacant = (df.filter(F.col("style").isNull() & F.col("extwall").isNull() & F.col("property_id").isNotNull())
              .groupBy("property_id").agg(F.lit(True).alias("_vacant")))
    flagged = df.join(vacant, "property_id", "left")
    is_vacant = F.coalesce(F.col("_vacant"), F.lit(False))
    return flagged.withColumns({
        c: F.when(is_vacant, F.lit(v).cast(df.schema[c].dataType)).otherwise(F.col(c))
        for c, v in VACANT_DEFAULTS.items()
    }).select(*df.columns)


def fill_wall_by_type(df: DataFrame) -> DataFrame:
    wall, kind = F.col("extwall"), F.col("prop_type")
    filled = F.when(kind == "Condominium", F.lit(CONDO_WALL))
    for prop_type, value in MISSING_WALL_BY_TYPE.items():
        filled = filled.when((kind == prop_type) & wall.isNull(), F.lit(value))
    return df.withColumn("extwall", filled.otherwise(wall))


def _home_filters(df: DataFrame) -> list[tuple[str, DataFrame]]:
    kept_type = df.filter(F.col("prop_type").isin(HOME_TYPES))
    building = kept_type.filter(F.col("style").isNull() | ~F.col("style").isin(NON_BUILDING_STYLES))
    with_rooms = building.filter(F.col("rooms").isNull() | (F.col("rooms") != 0))
    fixed = with_rooms.withColumn("hbath", F.when(F.col("hbath") == 10, 1).otherwise(F.col("hbath")))
    known = fixed.filter(F.col("rooms").isNotNull() & F.col("bdrms").isNotNull())
    return [("home_types", kept_type), ("buildings", building), ("rooms_not_zero", with_rooms),
            ("rooms_and_bedrooms_known", known)]


def home_subset_rows(df: DataFrame) -> DataFrame:
    return _home_filters(df)[-1][1]


def before_home_subset(raw: DataFrame, fixes: DataFrame) -> DataFrame:
    """All duties of the cleaning job up to, not including, the home subset."""
    parsed = with_sale_day(with_numbers(non_empty(raw)))
    by_address = apply_overrides(parsed, fixes, OVERRIDABLE, "address", "property_id",
                                 by_address=True, by_id=False, drops=False)
    walls = fill_wall_by_type(vacant_defaults(by_address))
    return apply_overrides(walls, fixes, OVERRIDABLE, "address", "property_id",
                           by_address=False, by_id=True, drops=True)


def home_rows(raw: DataFrame, fixes: DataFrame) -> DataFrame:
    """The typed home table from raw assessor rows and the override table."""
    return home_subset_rows(before_home_subset(raw, fixes)).select(*HOME_COLUMNS)


def home_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return home_rows(raw_sales(spark, data_dir), overrides(spark, data_dir))


def run_assessor_cleaning(spark: SparkSession, raw: DataFrame, fixes: DataFrame, out_root: str) -> dict:
    """Write the home table under ``out_root`` and report the rows dropped at each duty.

    Dropped rows are counted in one extra aggregate over the persisted intermediate stages rather
    than by re-running the whole chain per duty.
    """
    non_blank = non_empty(raw)
    staged = before_home_subset(raw, fixes).persist(StorageLevel.MEMORY_AND_DISK)
    table = VersionedTable(spark, out_root)
    table.commit({"data": home_subset_rows(staged).select(*HOME_COLUMNS)})
    report = {"input_rows": raw.count()}
    sizes = [("empty_rows", non_blank.count()), ("override_drops", staged.count())]
    sizes += [(name, stage.count()) for name, stage in _home_filters(staged)]
    before = report["input_rows"]
    for name, size in sizes:
        report[f"dropped_{name}"] = before - size
        before = size
    report["output_rows"] = before
    staged.unpersist()
    table.commit({}, meta={"report": report})
    return report


def assessor_cleaning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out_root = new_work_root(spark, "home_table")
    run_assessor_cleaning(spark, raw_sales(spark, data_dir), overrides(spark, data_dir), out_root)
    return VersionedTable(spark, out_root).read("data")


def drop_empty_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows minus those in which every column is NULL."""
    return non_empty(raw_sales(spark, data_dir))


def assessor_numeric_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_numbers(raw_sales(spark, data_dir)).select(
        "property_id", "district", "nbhd", "finished_sqft_num", "lot_size", "sale_price_num")


def assessor_sale_date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict parse of the yyyy-mm-dd sale date; other text fails the query naming the value."""
    return with_sale_day(raw_sales(spark, data_dir)).select("property_id", "sale_date", "sale_day")


def assessor_override_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = with_numbers(non_empty(raw_sales(spark, data_dir)))
    fixed = apply_overrides(parsed, overrides(spark, data_dir), OVERRIDABLE, "address", "property_id")
    return fixed.select("property_id", "address", "nbhd", "district", "stories")


def vacant_lot_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    out = vacant_defaults(with_numbers(non_empty(raw_sales(spark, data_dir))))
    return out.select("property_id", *VACANT_DEFAULTS)


def extwall_fill_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fill_wall_by_type(vacant_defaults(with_numbers(non_empty(raw_sales(spark, data_dir)))))
    return out.select("property_id", "prop_type", "extwall")


def fill_by_type_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing exterior wall filled with the most common wall of the same property type."""
    out = fill_null_by_group_mode(non_empty(raw_sales(spark, data_dir)), "prop_type", "extwall")
    return out.select("property_id", "prop_type", "extwall")


def home_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    return home_table(spark, data_dir).select("property_id", "prop_type", "style", "rooms", "bdrms", "hbath")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_columns(raw_sales(spark, data_dir))


def sales_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` raw rows by property id, ties by the other columns in file order, NULLs last."""
    raw = raw_sales(spark, data_dir)
    return raw.orderBy(*[F.col(c).asc_nulls_last() for c in raw.columns]).limit(n)


def _districts(spark: SparkSession, data_dir: str) -> DataFrame:
    return home_table(spark, data_dir).filter(F.col("district").isNotNull())


def mean_price_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return _districts(spark, data_dir).groupBy("district").agg(
        F.avg("sale_price_num").alias("mean_price")).orderBy("district")


def sales_count_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return _districts(spark, data_dir).groupBy("district").agg(
        F.count("sale_price_num").alias("n_sales")).orderBy("district")


def monthly_sales_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return month_spine_counts(home_table(spark, data_dir), "sale_day", "property_id").orderBy("month_start")


def monthly_sales_share(spark: SparkSession, data_dir: str) -> DataFrame:
    months = month_spine_counts(home_table(spark, data_dir), "sale_day", "property_id")
    shared = share_of_total(months, "n_sales", "share_pct")
    labels = F.element_at(F.array(*[F.lit(m) for m in MONTH_LABELS]), F.month("month_start"))
    return shared.select(
        "month_start", labels.alias("month_label"), "n_sales", "share_pct",
        F.concat(F.round("share_pct", 0).cast("bigint").cast("string"), F.lit("%")).alias("pct_label"),
    ).orderBy("month_start")


def price_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return abs_correlation_matrix(home_table(spark, data_dir), CORRELATION_COLUMNS)


def price_regression_each(spark: SparkSession, data_dir: str) -> DataFrame:
    return simple_regressions(home_table(spark, data_dir), "sale_price_num", REGRESSION_FEATURES).select(
        "feature", "n", "slope", "intercept", "r2")


def price_regression_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return simple_regressions(home_table(spark, data_dir), "sale_price_num", REGRESSION_FEATURES).select(
        "feature", "n", F.when(F.col("slope_se").isNotNull(), F.col("slope")).alias("slope"),
        "slope_se", "ci_low", "ci_high")


def price_line_bootstrap_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resampled 95 percent band around each single-feature price line, at 100 places per feature."""
    return line_bands(home_table(spark, data_dir), "sale_price_num", REGRESSION_FEATURES)


def price_histogram_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    homes = home_table(spark, data_dir).filter(F.col("district").isin([float(d) for d in range(1, 16)]))
    return auto_histogram(homes, "district", "sale_price_num").orderBy("district", "bin")


def price_box_by_style(spark: SparkSession, data_dir: str) -> DataFrame:
    return box_summary(home_table(spark, data_dir), "style", "sale_price_num").select(
        "style", "n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers")


def price_per_sqft_by_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median sale price per finished square foot of each neighbourhood, over priced homes of known size."""
    homes = home_table(spark, data_dir).filter(F.col("nbhd").isNotNull())
    ratio = F.when(F.col("finished_sqft_num") > 0, F.col("sale_price_num") / F.col("finished_sqft_num"))
    medians = exact_medians(homes.select("nbhd", ratio.alias("ratio")), "nbhd", "ratio")
    return medians.select("nbhd", F.col("n").alias("n_sales"), F.col("median").alias("median_price_per_sqft"))


def value_homes(spark: SparkSession, homes: DataFrame, out_root: str) -> DataFrame:
    """Estimate the price of every home whose attributes are all known, by a least-squares fit to the priced ones.

    Saves the fitted intercept and coefficients under ``out_root`` and writes the valuations beside them.
    """
    known = homes.dropna(subset=REGRESSION_FEATURES).select(
        "property_id", "address", "sale_day", "sale_price_num", *[F.col(c).cast("double").alias(c) for c in REGRESSION_FEATURES])
    known.write.parquet(f"{out_root}/homes")
    known = VectorAssembler(inputCols=REGRESSION_FEATURES, outputCol="attributes").transform(spark.read.parquet(f"{out_root}/homes"))
    fit = LinearRegression(featuresCol="attributes", labelCol="sale_price_num", predictionCol="estimated_price")
    model = fit.fit(known.filter(F.col("sale_price_num").isNotNull()))
    model.write().save(f"{out_root}/model")
    ratio = F.when(F.col("estimated_price") > 0, F.col("sale_price_num") / F.col("estimated_price"))
    model.transform(known).select(
        "property_id", "address", "sale_day", "sale_price_num", "estimated_price", ratio.alias("price_ratio")).write.parquet(f"{out_root}/valuations")
    return spark.read.parquet(f"{out_root}/valuations")


def home_valuation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated market price of every home, and how its sale price compares with that."""
    return value_homes(spark, home_table(spark, data_dir), new_work_root(spark, "home_valuation"))


def top_priced_sales(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """The ``k`` highest-priced home sales, ties by smaller property id, then earlier sale day."""
    order = [F.col("sale_price_num").desc(), F.col("property_id").asc_nulls_last(),
             F.col("sale_day").asc_nulls_last()]
    top = (home_table(spark, data_dir).filter(F.col("sale_price_num").isNotNull())
           .select("property_id", "address", "style", "sale_day", "sale_price_num").orderBy(*order).limit(k))
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "*")


def approx_price_quartiles_by_district(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate price quartiles per district; rank error at most n / ``accuracy``."""
    rows = _districts(spark, data_dir).filter(F.col("sale_price_num").isNotNull())
    q = F.percentile_approx("sale_price_num", [0.25, 0.5, 0.75], accuracy)
    return rows.groupBy("district").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "district", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3")).orderBy("district")


# Reference SQL (DuckDB dialect, tables registered as views under their names) stating what the
# queries above return; the tests compare each query with its statement.
_NUMBER = r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"


def _number_sql(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '{_NUMBER}') THEN try_cast(trim({text}) AS DOUBLE) END"


RAW_COLUMNS_SQL = ("property_id, prop_type, address, district, nbhd, style, extwall, stories, year_built, rooms, "
                   "finished_sqft, units, bdrms, fbath, hbath, lotsize, sale_date, sale_price")

NON_EMPTY_SQL = f"""SELECT * FROM assessor_sales WHERE coalesce({', '.join(
    f'CAST({c.strip()} AS VARCHAR)' for c in RAW_COLUMNS_SQL.split(','))}) IS NOT NULL"""

PARSED_SQL = f"""
SELECT property_id, prop_type, address, {_number_sql('district')} AS district, {_number_sql('nbhd')} AS nbhd,
       style, extwall, stories, year_built, rooms,
       {_number_sql("replace(finished_sqft, ',', '')")} AS finished_sqft_num, units, bdrms, fbath, hbath,
       {_number_sql("replace(lotsize, ',', '')")} AS lot_size, CAST(sale_date AS DATE) AS sale_day,
       {_number_sql("replace(trim(sale_price, '$'), ',', '')")} AS sale_price_num
FROM ({NON_EMPTY_SQL})"""


def _fix_sql(key: str, column: str, actions: str = "'set'") -> str:
    return (f"(SELECT {key} AS k, arg_max_null(new_value, fix_id) AS v FROM assessor_overrides "
            f"WHERE action IN ({actions}) AND target_column = '{column}' AND {key} IS NOT NULL GROUP BY 1)")


def _apply_fixes_sql(source: str, key: str, row_key: str, columns: list[str]) -> str:
    joins, sets = [], []
    for i, c in enumerate(columns):
        joins.append(f"LEFT JOIN {_fix_sql(key, c)} f{i} ON s.{row_key} = f{i}.k")
        sets.append(f"CASE WHEN f{i}.k IS NOT NULL THEN f{i}.v ELSE s.{c} END AS {c}")
    return (f"SELECT s.* REPLACE ({', '.join(sets)}) FROM ({source}) s " + " ".join(joins))


VACANT_SQL = f"""
WITH p AS ({_apply_fixes_sql(PARSED_SQL, 'match_address', 'address', OVERRIDABLE)}),
     v AS (SELECT DISTINCT property_id FROM p WHERE style IS NULL AND extwall IS NULL AND property_id IS NOT NULL)
SELECT p.* REPLACE (
    CASE WHEN v.property_id IS NOT NULL THEN 'vacant lot' ELSE p.style END AS style,
    CASE WHEN v.property_id IS NOT NULL THEN 'none' ELSE p.extwall END AS extwall,
    CASE WHEN v.property_id IS NOT NULL THEN 0 ELSE p.rooms END AS rooms,
    CASE WHEN v.property_id IS NOT NULL THEN 0.0 ELSE p.finished_sqft_num END AS finished_sqft_num,
    CASE WHEN v.property_id IS NOT NULL THEN 0 ELSE p.bdrms END AS bdrms,
    CASE WHEN v.property_id IS NOT NULL THEN 0.0 ELSE p.stories END AS stories)
FROM p LEFT JOIN v ON p.property_id = v.property_id"""

WALLS_SQL = f"""
SELECT * REPLACE (CASE WHEN prop_type = 'Condominium' THEN 'Condominium'
                       WHEN prop_type IN ('Commercial', 'Lg Apartment') AND extwall IS NULL THEN 'Brick'
                       WHEN prop_type = 'Residential' AND extwall IS NULL THEN 'Aluminum/Vinyl'
                       ELSE extwall END AS extwall)
FROM ({VACANT_SQL})"""

BY_ID_SQL = f"""
SELECT * FROM ({_apply_fixes_sql(WALLS_SQL, 'match_property_id', 'property_id', OVERRIDABLE)})
WHERE property_id IS NULL OR property_id NOT IN (
    SELECT match_property_id FROM assessor_overrides WHERE action = 'drop' AND match_property_id IS NOT NULL)"""

HOME_TABLE_SQL = f"""
SELECT {', '.join(c if c != 'hbath' else 'CASE WHEN hbath = 10 THEN 1 ELSE hbath END AS hbath'
                  for c in HOME_COLUMNS)}
FROM ({BY_ID_SQL})
WHERE prop_type IN ('Residential', 'Condominium') AND (style IS NULL OR style NOT IN ('OBY', 'vacant lot'))
  AND rooms IS NOT NULL AND rooms <> 0 AND bdrms IS NOT NULL"""

DROP_EMPTY_ROWS_SQL = NON_EMPTY_SQL

ASSESSOR_NUMERIC_PARSE_SQL = f"""
SELECT property_id, {_number_sql('district')} AS district, {_number_sql('nbhd')} AS nbhd,
       {_number_sql("replace(finished_sqft, ',', '')")} AS finished_sqft_num,
       {_number_sql("replace(lotsize, ',', '')")} AS lot_size,
       {_number_sql("replace(trim(sale_price, '$'), ',', '')")} AS sale_price_num
FROM assessor_sales"""

ASSESSOR_SALE_DATE_PARSE_SQL = "SELECT property_id, sale_date, CAST(sale_date AS DATE) AS sale_day FROM assessor_sales"

ASSESSOR_OVERRIDE_APPLY_SQL = f"""
WITH a AS ({_apply_fixes_sql(PARSED_SQL, 'match_address', 'address', OVERRIDABLE)}),
     b AS ({_apply_fixes_sql('SELECT * FROM a', 'match_property_id', 'property_id', OVERRIDABLE)})
SELECT property_id, address, nbhd, district, stories FROM b
WHERE property_id IS NULL OR property_id NOT IN (
    SELECT match_property_id FROM assessor_overrides WHERE action = 'drop' AND match_property_id IS NOT NULL)"""

VACANT_LOT_DEFAULTS_SQL = VACANT_SQL.replace(
    _apply_fixes_sql(PARSED_SQL, 'match_address', 'address', OVERRIDABLE), PARSED_SQL).replace(
    "SELECT p.* REPLACE", "SELECT property_id, style, extwall, rooms, finished_sqft_num, bdrms, stories FROM (SELECT p.* REPLACE"
) + ")"

EXTWALL_FILL_BY_TYPE_SQL = "SELECT property_id, prop_type, extwall FROM (" + WALLS_SQL.replace(
    _apply_fixes_sql(PARSED_SQL, 'match_address', 'address', OVERRIDABLE), PARSED_SQL) + ")"

FILL_BY_TYPE_MODE_SQL = f"""
WITH r AS ({NON_EMPTY_SQL}),
     m AS (SELECT prop_type, extwall AS mode_wall FROM (
             SELECT prop_type, extwall, row_number() OVER (PARTITION BY prop_type ORDER BY count(*) DESC,
                                                                  extwall COLLATE "binary") AS rn
             FROM r WHERE extwall IS NOT NULL GROUP BY prop_type, extwall) WHERE rn = 1)
SELECT r.property_id, r.prop_type, coalesce(r.extwall, m.mode_wall) AS extwall
FROM r LEFT JOIN m ON r.prop_type = m.prop_type"""

HOME_SUBSET_SQL = f"SELECT property_id, prop_type, style, rooms, bdrms, hbath FROM ({HOME_TABLE_SQL})"

ASSESSOR_CLEANING_JOB_SQL = HOME_TABLE_SQL

SALES_PREVIEW_SQL = f"""
SELECT * FROM assessor_sales ORDER BY {', '.join(c.strip() + ' NULLS LAST' for c in RAW_COLUMNS_SQL.split(','))}
LIMIT 5"""

MEAN_PRICE_BY_DISTRICT_SQL = f"""
SELECT district, avg(sale_price_num) AS mean_price FROM ({HOME_TABLE_SQL}) WHERE district IS NOT NULL
GROUP BY district ORDER BY district"""

SALES_COUNT_BY_DISTRICT_SQL = f"""
SELECT district, count(sale_price_num) AS n_sales FROM ({HOME_TABLE_SQL}) WHERE district IS NOT NULL
GROUP BY district ORDER BY district"""

MONTHLY_SALES_COUNTS_SQL = f"""
WITH h AS (SELECT * FROM ({HOME_TABLE_SQL}) WHERE sale_day IS NOT NULL),
     spine AS (SELECT CAST(unnest(generate_series(min(date_trunc('month', sale_day)),
                                                  max(date_trunc('month', sale_day)), INTERVAL 1 MONTH)) AS DATE)
                   AS month_start FROM h),
     c AS (SELECT CAST(date_trunc('month', sale_day) AS DATE) AS month_start, count(property_id) AS n FROM h
           GROUP BY 1)
SELECT spine.month_start, CAST(coalesce(c.n, 0) AS BIGINT) AS n_sales FROM spine LEFT JOIN c USING (month_start)
ORDER BY 1"""

MONTHLY_SALES_SHARE_SQL = f"""
WITH m AS ({MONTHLY_SALES_COUNTS_SQL}),
     s AS (SELECT *, n_sales * 100.0 / sum(n_sales) OVER () AS share_pct FROM m)
SELECT month_start,
       ['Jan', 'Feb', 'Mar', 'Apr', 'May', 'June', 'July', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'][month(month_start)]
           AS month_label,
       n_sales, CAST(share_pct AS DOUBLE) AS share_pct,
       CAST(CAST(round(share_pct) AS BIGINT) AS VARCHAR) || '%' AS pct_label
FROM s ORDER BY 1"""

PRICE_CORRELATION_MATRIX_SQL = f"""
WITH h AS ({HOME_TABLE_SQL}),
     pairs AS (SELECT a.c AS col_a, b.c AS col_b FROM (SELECT unnest({CORRELATION_COLUMNS!r}) AS c) a,
                                                     (SELECT unnest({CORRELATION_COLUMNS!r}) AS c) b),
     long AS (SELECT rn, unnest({CORRELATION_COLUMNS!r}) AS c,
                     unnest([{', '.join(f'CAST({c} AS DOUBLE)' for c in CORRELATION_COLUMNS)}]) AS v
              FROM (SELECT row_number() OVER () AS rn, * FROM h)),
     joined AS (SELECT x.c AS col_a, y.c AS col_b, x.v AS a, y.v AS b
                FROM long x JOIN long y ON x.rn = y.rn WHERE x.v IS NOT NULL AND y.v IS NOT NULL)
SELECT p.col_a, p.col_b,
       CASE WHEN count(j.a) >= 2 AND var_pop(j.a) > 0 AND var_pop(j.b) > 0
            THEN CASE WHEN p.col_a = p.col_b THEN 1.0 ELSE least(1.0, abs(corr(j.a, j.b))) END END AS abs_corr
FROM pairs p LEFT JOIN joined j ON p.col_a = j.col_a AND p.col_b = j.col_b
GROUP BY p.col_a, p.col_b"""

PRICE_REGRESSION_EACH_SQL = f"""
WITH h AS ({HOME_TABLE_SQL})
""" + "\nUNION ALL\n".join(
    f"""SELECT '{f}' AS feature, regr_count(sale_price_num, {f}) AS n,
       CASE WHEN regr_count(sale_price_num, {f}) >= 2 AND regr_sxx(sale_price_num, {f}) > 0
            THEN regr_slope(sale_price_num, {f}) END AS slope,
       CASE WHEN regr_count(sale_price_num, {f}) >= 2 AND regr_sxx(sale_price_num, {f}) > 0
            THEN regr_intercept(sale_price_num, {f}) END AS intercept,
       CASE WHEN regr_count(sale_price_num, {f}) >= 2 AND regr_sxx(sale_price_num, {f}) > 0
            AND regr_syy(sale_price_num, {f}) > 0 THEN regr_r2(sale_price_num, {f}) END AS r2
FROM h""" for f in REGRESSION_FEATURES)

PRICE_REGRESSION_BAND_SQL = f"""
WITH h AS ({HOME_TABLE_SQL}),
     s AS (""" + "\n UNION ALL\n".join(
    f"""SELECT '{f}' AS feature, regr_count(sale_price_num, {f}) AS n, regr_sxx(sale_price_num, {f}) AS sxx,
           regr_syy(sale_price_num, {f}) AS syy, regr_sxy(sale_price_num, {f}) AS sxy FROM h"""
    for f in REGRESSION_FEATURES) + """),
     e AS (SELECT feature, n, sxy / sxx AS slope,
                  sqrt(greatest(0, syy - sxy / sxx * sxy) / (n - 2) / sxx) AS se
           FROM s WHERE n >= 3 AND sxx > 0)
SELECT s.feature, s.n, e.slope, e.se AS slope_se, e.slope - 1.96 * e.se AS ci_low, e.slope + 1.96 * e.se AS ci_high
FROM s LEFT JOIN e USING (feature)"""

PRICE_BOX_BY_STYLE_SQL = f"""
WITH h AS (SELECT style, sale_price_num AS v FROM ({HOME_TABLE_SQL}) WHERE sale_price_num IS NOT NULL),
     q AS (SELECT style, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
                  quantile_cont(v, 0.75) AS q3 FROM h GROUP BY style)
SELECT q.style, q.n, q.q1, q.median, q.q3,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM q JOIN h ON q.style IS NOT DISTINCT FROM h.style
GROUP BY q.style, q.n, q.q1, q.median, q.q3"""

TOP_PRICED_SALES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY sale_price_num DESC, property_id NULLS LAST, sale_day NULLS LAST) AS INTEGER)
           AS rank, property_id, address, style, sale_day, sale_price_num
FROM ({HOME_TABLE_SQL}) WHERE sale_price_num IS NOT NULL
ORDER BY sale_price_num DESC, property_id NULLS LAST, sale_day NULLS LAST LIMIT 15"""

PRICE_HISTOGRAM_BY_DISTRICT_SQL = f"""
WITH h AS (SELECT district, sale_price_num AS v FROM ({HOME_TABLE_SQL})
           WHERE sale_price_num IS NOT NULL AND district IN (1,2,3,4,5,6,7,8,9,10,11,12,13,14,15)),
     s AS (SELECT district, count(*) AS n, min(v) AS lo, max(v) AS hi,
                  quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr FROM h GROUP BY district),
     w AS (SELECT *, (hi - lo) / (log2(n) + 1) AS sturges, 2 * iqr / pow(n, 1.0 / 3) AS fd FROM s),
     b AS (SELECT *, CASE WHEN hi > lo THEN greatest(1, CAST(ceil((hi - lo) /
                     CASE WHEN fd > 0 THEN least(sturges, fd) ELSE sturges END) AS INTEGER)) ELSE 1 END AS bins
           FROM w),
     spine AS (SELECT district, lo, hi, bins, unnest(range(1, bins + 1)) AS bin FROM b),
     edges AS (SELECT district, bin, bins,
                      CASE WHEN bin - 1 >= bins THEN hi ELSE lo + (bin - 1) * ((hi - lo) / bins) END AS lower,
                      CASE WHEN bin >= bins THEN hi ELSE lo + bin * ((hi - lo) / bins) END AS upper FROM spine)
SELECT e.district, CAST(e.bin AS INTEGER) AS bin, e.lower, e.upper,
       count(h.v) AS n
FROM edges e LEFT JOIN h ON h.district = e.district AND h.v >= e.lower
     AND (h.v < e.upper OR (e.bin = e.bins AND h.v <= e.upper))
GROUP BY e.district, e.bin, e.lower, e.upper"""

PRICE_PER_SQFT_BY_NEIGHBOURHOOD_SQL = f"""
SELECT nbhd, count(r) AS n_sales, median(r) AS median_price_per_sqft
FROM (SELECT nbhd, CASE WHEN finished_sqft_num > 0 THEN sale_price_num / finished_sqft_num END AS r FROM ({HOME_TABLE_SQL}))
WHERE nbhd IS NOT NULL GROUP BY nbhd"""
