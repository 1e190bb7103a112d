"""Cleaning a county property-sale register.

The cleaning job parses the long text sale date, fills blank property addresses from another sale
of the same parcel, splits property and owner addresses at commas, recodes the sold-as-vacant flag and
removes sales entered twice. Every step is parcel-local or row-local, which is what lets
``tablewright.streaming.incremental`` keep the cleaned table current batch by batch.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.dates import long_date
from tablewright.functions.text import after_last, before_first, between_last_two, recode_yes_no
from tablewright.operators.dedupe import first_per_group, numbered_repeats
from tablewright.operators.fill import fill_blank_from_sibling, sibling_value_counts
from tablewright.operators.ranking import rank_within_group
from tablewright.operators.stats import exact_medians
from tablewright.sources.tables import SCHEMAS, read_table
from tablewright.sources.versioned import VersionedTable, new_work_root

# Fields that identify one recorded sale; rows equal on all six (NULL equal to NULL) are one sale.
SALE_IDENTITY = ["parcel_id", "property_address", "sale_price", "sale_date", "owner_name", "legal_reference"]

CLEANED_COLUMNS = [
    "unique_id", "parcel_id", "land_use", "property_address", "sale_date", "sale_date_converted",
    "sale_price", "legal_reference", "sold_as_vacant", "owner_name", "owner_address",
    "owner_split_address", "owner_split_city", "owner_split_state", "property_split_address",
    "property_split_city", "acreage", "total_value", "year_built", "bedrooms", "full_bath", "half_bath",
]

SALE_COLUMNS = [f.name for f in SCHEMAS["property_sales"].fields]


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "property_sales")


def with_sale_date(df: DataFrame) -> DataFrame:
    return df.withColumn("sale_date_converted", long_date(F.col("sale_date")))


def fill_addresses(df: DataFrame, flag_col: str | None = None) -> DataFrame:
    return fill_blank_from_sibling(df, "parcel_id", "property_address", "unique_id", flag_col)


def with_property_split(df: DataFrame) -> DataFrame:
    address = F.col("property_address")
    return df.withColumns({
        "property_split_address": before_first(address), "property_split_city": after_last(address),
    })


def with_owner_split(df: DataFrame) -> DataFrame:
    address = F.col("owner_address")
    return df.withColumns({
        "owner_split_address": before_first(address), "owner_split_city": between_last_two(address),
        "owner_split_state": after_last(address),
    })


def recode_vacancy(df: DataFrame) -> DataFrame:
    return df.withColumn("sold_as_vacant", recode_yes_no(F.col("sold_as_vacant")))


def remove_repeated_sales(df: DataFrame) -> DataFrame:
    return first_per_group(df, SALE_IDENTITY, "unique_id")


def clean_sales(raw: DataFrame) -> DataFrame:
    """The cleaned sales table from raw register rows.

    Repeats are judged on the filled address. The dedupe aggregate runs before the row-local splits
    and recode, so only the raw columns cross the shuffle; the result is the same as splitting first.
    """
    filled = fill_addresses(with_sale_date(raw.select(*SALE_COLUMNS)))
    unique = remove_repeated_sales(filled)
    return recode_vacancy(with_owner_split(with_property_split(unique))).select(*CLEANED_COLUMNS)


def sale_date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long text sale date as a calendar date; other layouts give NULL."""
    return with_sale_date(sales(spark, data_dir)).select("unique_id", "sale_date", "sale_date_converted")


def blank_address_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales whose property address is the empty string, by parcel then id."""
    return (sales(spark, data_dir).filter(F.col("property_address") == "")
            .select("unique_id", "parcel_id", "property_address").orderBy("parcel_id", "unique_id"))


def address_fill_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each blank-address sale, the addresses its sibling sales could donate, with counts."""
    return sibling_value_counts(sales(spark, data_dir), "parcel_id", "property_address", "unique_id")


def address_fill_from_sibling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank property addresses filled from the smallest-id sale of the parcel that has one."""
    return fill_addresses(sales(spark, data_dir), "filled").select(
        "unique_id", "parcel_id", "property_address", "filled")


def property_address_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street part and city part of the property address."""
    return with_property_split(sales(spark, data_dir)).select(
        "unique_id", "property_address", "property_split_address", "property_split_city")


def owner_address_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street, city and state parts of the owner address."""
    return with_owner_split(sales(spark, data_dir)).select(
        "unique_id", "owner_address", "owner_split_address", "owner_split_city", "owner_split_state")


def vacancy_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per stored sold-as-vacant value; the NULL value counts 0 as NULLs are not counted."""
    return sales(spark, data_dir).groupBy("sold_as_vacant").agg(
        F.count("sold_as_vacant").alias("n")
    ).orderBy(F.col("n").asc(), F.col("sold_as_vacant").asc_nulls_first())


def vacancy_flag_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Y/N in any case recoded to Yes/No."""
    return recode_vacancy(sales(spark, data_dir)).select("unique_id", "sold_as_vacant")


def sale_duplicate_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales repeating an earlier sale on the six identifying fields, numbered from 2."""
    return numbered_repeats(sales(spark, data_dir), SALE_IDENTITY, "unique_id").select(
        "unique_id", *SALE_IDENTITY, "row_num")


def sale_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sale per identity group: the one with the smallest unique id, columns unchanged."""
    return remove_repeated_sales(sales(spark, data_dir))


def run_housing_cleaning(spark: SparkSession, raw: DataFrame, out_root: str) -> dict:
    """Clean ``raw`` into a versioned table under ``out_root``; returns the run report."""
    table = VersionedTable(spark, out_root)
    table.commit({"data": clean_sales(raw)})
    cleaned = table.read("data")
    counts = cleaned.agg(F.count(F.lit(1)).alias("rows"),
                         F.count(F.when(F.col("property_address") == "", 1)).alias("blank")).first()
    report = {
        "input_rows": raw.count(),
        "output_rows": counts["rows"],
        "addresses_left_blank": counts["blank"],
    }
    report["duplicates_removed"] = report["input_rows"] - report["output_rows"]
    table.commit({}, meta={"report": report})
    return report


def housing_cleaning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job into a fresh folder under the shared work folder; return the cleaned table."""
    out_root = new_work_root(spark, "cleaned_sales")
    run_housing_cleaning(spark, sales(spark, data_dir), out_root)
    return VersionedTable(spark, out_root).read("data")


def sale_history(cleaned: DataFrame) -> DataFrame:
    """Per parcel: sales, first and last dated sale with their prices, and the price change."""
    day, uid = F.col("sale_date_converted"), F.col("unique_id")
    dated = F.when(day.isNotNull(), F.struct(day, uid))
    history = cleaned.groupBy("parcel_id").agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.min(day).alias("first_sale"), F.max(day).alias("last_sale"),
        F.min_by(F.col("sale_price"), dated).alias("first_price"),
        F.max_by(F.col("sale_price"), dated).alias("last_price"),
    )
    return history.withColumn("price_change", F.col("last_price") - F.col("first_price"))


def parcel_sale_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return sale_history(clean_sales(sales(spark, data_dir)))


def sale_price_change_by_parcel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each dated sale of a parcel next to the sale before it, with the days between and the price change in percent.

    Sales are numbered by many tasks and each is joined to its forerunner's number, so a parcel that holds a
    large share of all sales isn't sorted in one task."""
    dated = clean_sales(sales(spark, data_dir)).filter(F.col("sale_date_converted").isNotNull()).select(
        "parcel_id", "unique_id", F.col("sale_date_converted").alias("sale_day"), "sale_price")
    numbered = rank_within_group(dated, ["parcel_id"], ["sale_day", "unique_id"], "number")
    before = numbered.select("parcel_id", (F.col("number") + 1).alias("number"),
        F.col("unique_id").alias("previous_unique_id"), F.col("sale_day").alias("previous_sale_day"), F.col("sale_price").alias("previous_price"))
    change = (F.col("sale_price") - F.col("previous_price")) / F.when(F.col("previous_price") != 0, F.col("previous_price")) * 100
    return numbered.join(before, ["parcel_id", "number"]).select(
        "parcel_id", "unique_id", "previous_unique_id", "previous_sale_day", "sale_day",
        F.datediff("sale_day", "previous_sale_day").alias("days_between"), "previous_price", "sale_price", change.alias("price_change_pct"))


def price_index(resales: DataFrame) -> DataFrame:
    """Yearly price index, 100 in the first year, from pairs of sales of one parcel.

    ``resales`` has previous_sale_day, sale_day, previous_price and sale_price. The yearly levels fit the log
    price ratios of all pairs with least squares. The pairs are summed up by their two years on the cluster;
    only those sums, as many as pairs of calendar years, are solved here. A year that no chain of pairs links
    to the first has no index.
    """
    priced = resales.filter((F.col("sale_price") > 0) & (F.col("previous_price") > 0))
    sums = priced.groupBy(F.year("previous_sale_day").alias("before"), F.year("sale_day").alias("after")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.log(F.col("sale_price") / F.col("previous_price"))).alias("growth")).collect()
    years = sorted({y for r in sums for y in (r["before"], r["after"])})
    linked = set(years[:1])
    while more := {y for r in sums for y in (r["before"], r["after"]) if {r["before"], r["after"]} & linked} - linked:
        linked |= more
    place = {y: i for i, y in enumerate(sorted(linked))}
    weights, growth = np.zeros((len(place), len(place))), np.zeros(len(place))
    for r in sums:
        if r["before"] in linked and r["before"] != r["after"]:
            a, b = place[r["before"]], place[r["after"]]
            weights[[a, b], [a, b]] += r["n"]
            weights[[a, b], [b, a]] -= r["n"]
            growth[[a, b]] += [-r["growth"], r["growth"]]
    levels = np.concatenate([[0.0], np.linalg.solve(weights[1:, 1:], growth[1:])]) if place else []
    rows = [(y, float(100 * np.exp(levels[place[y]])) if y in place else None, sum(r["n"] for r in sums if r["after"] == y)) for y in years]
    return resales.sparkSession.createDataFrame(rows, "sale_year int, price_index double, n_resales bigint")


def repeat_sale_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly house price index from parcels sold more than once, so that the mix of homes sold doesn't matter."""
    return price_index(sale_price_change_by_parcel(spark, data_dir))


def assessment_ratios(cleaned: DataFrame) -> DataFrame:
    """Per land use and sale year, how assessed values relate to prices; see :func:`assessment_ratio_job`."""
    ratio = F.col("total_value").cast("double") / F.col("sale_price")
    sold = cleaned.where("sale_date_converted is not null and sale_price > 0 and total_value > 0").select(
        F.struct("land_use", F.year("sale_date_converted").alias("sale_year")).alias("market"), "sale_price", "total_value", ratio.alias("ratio")).checkpoint()
    medians = exact_medians(sold, "market", "ratio").select(F.col("market").alias("of"), "median").checkpoint()
    level = F.sum("total_value").cast("double") / F.sum("sale_price")
    return sold.join(medians, F.col("market") == F.col("of")).groupBy("market", "median").agg(
        F.count(F.lit(1)).alias("n_sales"), F.avg(F.abs(F.col("ratio") - F.col("median"))).alias("spread"),
        (F.avg("ratio") / level).alias("price_related_differential"),
    ).select("market.land_use", "market.sale_year", "n_sales", F.col("median").alias("median_ratio"),
             (F.col("spread") / F.col("median") * 100).alias("dispersion_pct"), "price_related_differential")


def assessment_ratio_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assessed value over sale price per land use and year: the median, how far sales scatter around it, and whether
    expensive properties are assessed lower than cheap ones (price_related_differential above 1)."""
    return assessment_ratios(clean_sales(sales(spark, data_dir)))


def distinct_owner_estimate(df: DataFrame, group: str, value: str, lg_k: int = 14) -> DataFrame:
    """Exact row count and a mergeable HLL sketch estimate of distinct non-null values per group.

    With ``lg_k`` = 14 the relative standard error is under 1 %, and small groups are counted
    exactly because the sketch keeps individual hashes until it fills.
    """
    return df.groupBy(group).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(value), lg_k)).alias(f"approx_{value}s"),
    )


def approx_distinct_owners_by_land_use(spark: SparkSession, data_dir: str) -> DataFrame:
    out = distinct_owner_estimate(sales(spark, data_dir), "land_use", "owner_name")
    return out.withColumnRenamed("approx_owner_names", "approx_owners")


# Reference SQL (DuckDB dialect, tables registered as views under their names) stating what the
# queries above return; the tests compare each query with its statement.
LONG_DATE_SQL = """CASE WHEN regexp_full_match(sale_date, '(?i)(january|february|march|april|may|june|july|august|september|october|november|december) [0-9]{1,2}, [0-9]{4}')
    THEN CAST(try_strptime(sale_date, '%B %d, %Y') AS DATE) END"""

SALE_DATE_PARSE_SQL = f"SELECT unique_id, sale_date, {LONG_DATE_SQL} AS sale_date_converted FROM property_sales"

BLANK_ADDRESS_LISTING_SQL = """
SELECT unique_id, parcel_id, property_address FROM property_sales WHERE property_address = ''
ORDER BY parcel_id, unique_id"""

ADDRESS_FILL_PAIRS_SQL = """
SELECT a.unique_id AS a_unique_id, a.parcel_id AS a_parcel_id, b.property_address AS b_property_address,
       count(*) AS n_siblings
FROM property_sales a JOIN property_sales b ON a.parcel_id = b.parcel_id AND a.unique_id <> b.unique_id
WHERE a.property_address = ''
GROUP BY 1, 2, 3"""

FILLED_ADDRESS_SQL = """
SELECT s.*, coalesce(CASE WHEN s.property_address = '' THEN d.donor END, s.property_address) AS filled_address,
       s.property_address = '' AND d.donor IS NOT NULL AS filled
FROM property_sales s
LEFT JOIN (SELECT parcel_id, arg_min(property_address, unique_id) AS donor FROM property_sales
           WHERE property_address <> '' GROUP BY parcel_id) d ON s.parcel_id = d.parcel_id"""

ADDRESS_FILL_FROM_SIBLING_SQL = f"""
SELECT unique_id, parcel_id, filled_address AS property_address, filled FROM ({FILLED_ADDRESS_SQL})"""

PROPERTY_ADDRESS_SPLIT_SQL = """
SELECT unique_id, property_address, string_split(property_address, ',')[1] AS property_split_address,
       string_split(property_address, ',')[-1] AS property_split_city
FROM property_sales"""

OWNER_ADDRESS_SPLIT_SQL = """
SELECT unique_id, owner_address, string_split(owner_address, ',')[1] AS owner_split_address,
       CASE WHEN len(string_split(owner_address, ',')) >= 3 THEN string_split(owner_address, ',')[-2]
            ELSE string_split(owner_address, ',')[1] END AS owner_split_city,
       string_split(owner_address, ',')[-1] AS owner_split_state
FROM property_sales"""

VACANCY_FLAG_COUNTS_SQL = """
SELECT sold_as_vacant, count(sold_as_vacant) AS n FROM property_sales GROUP BY sold_as_vacant
ORDER BY n, sold_as_vacant NULLS FIRST"""

VACANCY_FLAG_RECODE_SQL = """
SELECT unique_id, CASE WHEN upper(sold_as_vacant) = 'Y' THEN 'Yes' WHEN upper(sold_as_vacant) = 'N' THEN 'No'
                       ELSE sold_as_vacant END AS sold_as_vacant
FROM property_sales"""

SALE_DUPLICATE_PREVIEW_SQL = """
SELECT * FROM (
  SELECT unique_id, parcel_id, property_address, sale_price, sale_date, owner_name, legal_reference,
         CAST(row_number() OVER (PARTITION BY parcel_id, property_address, sale_price, sale_date, owner_name,
                                 legal_reference ORDER BY unique_id) AS INTEGER) AS row_num
  FROM property_sales) WHERE row_num > 1"""

SALE_DEDUPE_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY parcel_id, property_address, sale_price, sale_date, owner_name,
                               legal_reference ORDER BY unique_id) AS rn
  FROM property_sales) WHERE rn = 1"""

HOUSING_CLEANING_JOB_SQL = f"""
WITH filled AS (SELECT * EXCLUDE (property_address, filled, filled_address),
                       filled_address AS property_address
                FROM ({FILLED_ADDRESS_SQL})),
     unique_sales AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY parcel_id, property_address, sale_price, sale_date, owner_name,
                                 legal_reference ORDER BY unique_id) AS rn FROM filled) WHERE rn = 1)
SELECT unique_id, parcel_id, land_use, property_address, sale_date, {LONG_DATE_SQL} AS sale_date_converted,
       sale_price, legal_reference,
       CASE WHEN upper(sold_as_vacant) = 'Y' THEN 'Yes' WHEN upper(sold_as_vacant) = 'N' THEN 'No'
            ELSE sold_as_vacant END AS sold_as_vacant,
       owner_name, owner_address, string_split(owner_address, ',')[1] AS owner_split_address,
       CASE WHEN len(string_split(owner_address, ',')) >= 3 THEN string_split(owner_address, ',')[-2]
            ELSE string_split(owner_address, ',')[1] END AS owner_split_city,
       string_split(owner_address, ',')[-1] AS owner_split_state,
       string_split(property_address, ',')[1] AS property_split_address,
       string_split(property_address, ',')[-1] AS property_split_city,
       acreage, total_value, year_built, bedrooms, full_bath, half_bath
FROM unique_sales"""

PARCEL_SALE_HISTORY_SQL = f"""
WITH c AS ({HOUSING_CLEANING_JOB_SQL})
SELECT parcel_id, count(*) AS n_sales, min(sale_date_converted) AS first_sale,
       max(sale_date_converted) AS last_sale,
       arg_min_null(sale_price, (sale_date_converted, unique_id)) FILTER (WHERE sale_date_converted IS NOT NULL)
           AS first_price,
       arg_max_null(sale_price, (sale_date_converted, unique_id)) FILTER (WHERE sale_date_converted IS NOT NULL)
           AS last_price,
       arg_max_null(sale_price, (sale_date_converted, unique_id)) FILTER (WHERE sale_date_converted IS NOT NULL)
         - arg_min_null(sale_price, (sale_date_converted, unique_id)) FILTER (WHERE sale_date_converted IS NOT NULL)
           AS price_change
FROM c GROUP BY parcel_id"""

SALE_PRICE_CHANGE_BY_PARCEL_SQL = f"""
SELECT parcel_id, unique_id, lag(unique_id) OVER w AS previous_unique_id, lag(sale_date_converted) OVER w AS previous_sale_day,
       sale_date_converted AS sale_day, CAST(sale_date_converted - lag(sale_date_converted) OVER w AS INTEGER) AS days_between,
       lag(sale_price) OVER w AS previous_price, sale_price,
       CAST(sale_price - lag(sale_price) OVER w AS DOUBLE) / nullif(lag(sale_price) OVER w, 0) * 100 AS price_change_pct
FROM ({HOUSING_CLEANING_JOB_SQL}) WHERE sale_date_converted IS NOT NULL
WINDOW w AS (PARTITION BY parcel_id ORDER BY sale_date_converted, unique_id)
QUALIFY lag(unique_id) OVER w IS NOT NULL"""

ASSESSMENT_RATIO_JOB_SQL = f"""
WITH s AS (SELECT land_use, CAST(year(sale_date_converted) AS INTEGER) AS sale_year, sale_price, total_value,
                  CAST(total_value AS DOUBLE) / sale_price AS ratio
           FROM ({HOUSING_CLEANING_JOB_SQL}) WHERE sale_date_converted IS NOT NULL AND sale_price > 0 AND total_value > 0),
     m AS (SELECT *, median(ratio) OVER (PARTITION BY land_use, sale_year) AS mid FROM s)
SELECT land_use, sale_year, count(*) AS n_sales, any_value(mid) AS median_ratio, avg(abs(ratio - mid)) / any_value(mid) * 100 AS dispersion_pct,
       avg(ratio) / (CAST(sum(total_value) AS DOUBLE) / CAST(sum(sale_price) AS DOUBLE)) AS price_related_differential
FROM m GROUP BY land_use, sale_year"""
