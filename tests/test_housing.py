"""Property-sale cleaning: reference SQL, hand-built edge rows, and properties of the job."""

import pytest
from pyspark.sql import functions as F

from tablewright.plans import housing
from tablewright.sources.tables import SCHEMAS
from tests.oracle import assert_same, duck

CASES = [
    ("sale_date_parse", housing.SALE_DATE_PARSE_SQL),
    ("blank_address_listing", housing.BLANK_ADDRESS_LISTING_SQL),
    ("address_fill_pairs", housing.ADDRESS_FILL_PAIRS_SQL),
    ("address_fill_from_sibling", housing.ADDRESS_FILL_FROM_SIBLING_SQL),
    ("property_address_split", housing.PROPERTY_ADDRESS_SPLIT_SQL),
    ("owner_address_split", housing.OWNER_ADDRESS_SPLIT_SQL),
    ("vacancy_flag_counts", housing.VACANCY_FLAG_COUNTS_SQL),
    ("vacancy_flag_recode", housing.VACANCY_FLAG_RECODE_SQL),
    ("sale_duplicate_preview", housing.SALE_DUPLICATE_PREVIEW_SQL),
    ("sale_dedupe", housing.SALE_DEDUPE_SQL),
    ("housing_cleaning_job", housing.HOUSING_CLEANING_JOB_SQL),
    ("parcel_sale_history", housing.PARCEL_SALE_HISTORY_SQL),
    ("sale_price_change_by_parcel", housing.SALE_PRICE_CHANGE_BY_PARCEL_SQL),
    ("assessment_ratio_job", housing.ASSESSMENT_RATIO_JOB_SQL),
]


@pytest.mark.parametrize("folder", ["sf", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, request, folder, name, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(getattr(housing, name)(spark, data_dir), duck(data_dir), sql)


def test_cleaning_is_idempotent(spark, odd):
    once = housing.clean_sales(housing.sales(spark, odd))
    twice = housing.clean_sales(once.select(*housing.SALE_COLUMNS))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_hand_built_edges(spark):
    # Made-up register rows: a blank with two donors, a null address, a blank without donor,
    # a repeated sale whose copy has a different flag, and both date layouts.
    rows = [
        (1, "P1", "LAND", "", "March 7, 2016", 100, "R1", "y", None, None, None, None, None, None, None, None),
        (2, "P1", "LAND", "9 B ST, TOWN", "march 8, 2016", 100, "R2", "N", None, None, None, None, None, None, None, None),
        (3, "P1", "LAND", "1 A ST, TOWN", "2016-03-09", 100, "R3", "Yes", None, None, None, None, None, None, None, None),
        (4, "P2", "LAND", None, "February 30, 2016", None, "R4", None, "X", "1 C ST, CITY, ST", None, None, None, None, None, None),
        (5, "P3", "LAND", "", "July 4, 2015", 5, "R5", "n", None, None, None, None, None, None, None, None),
        (6, "P1", "LAND", "9 B ST, TOWN", "march 8, 2016", 100, "R2", "Y", None, None, None, None, None, None, None, None),
    ]
    raw = spark.createDataFrame(rows, SCHEMAS["property_sales"])
    out = {r["unique_id"]: r for r in housing.clean_sales(raw).collect()}
    assert set(out) == {1, 2, 3, 4, 5}
    assert out[1]["property_address"] == "9 B ST, TOWN"
    assert out[1]["sold_as_vacant"] == "Yes" and out[5]["sold_as_vacant"] == "No"
    assert out[3]["sale_date_converted"] is None and out[4]["sale_date_converted"] is None
    assert str(out[2]["sale_date_converted"]) == "2016-03-08"
    assert out[4]["property_address"] is None and out[4]["owner_split_city"] == " CITY"
    assert out[5]["property_address"] == "" and out[1]["property_split_city"] == " TOWN"


def test_distinct_owner_estimate_is_close(spark, sf):
    approx = housing.approx_distinct_owners_by_land_use(spark, sf)
    exact = housing.sales(spark, sf).groupBy("land_use").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("owner_name").alias("exact"))
    for r in approx.join(exact, ["land_use", "n_rows"]).collect():
        if r["exact"] < 100:
            assert r["approx_owners"] == r["exact"]
        else:
            assert abs(r["approx_owners"] - r["exact"]) <= 0.05 * r["exact"]


def test_price_index_recovers_known_levels(spark):
    """Made-up resales that follow given yearly levels exactly; one year has no link to the first."""
    levels = {2013: 100, 2014: 110, 2016: 99, 2017: 130}
    pairs = [(2013, 2014), (2014, 2016), (2013, 2017), (2016, 2017), (2014, 2014)]
    rows = [(f"{a}-02-01", f"{b}-05-01", 5_000 * levels[a], 5_000 * levels[b]) for a, b in pairs] + [("2018-01-01", "2019-01-01", 7, 9), ("2013-01-01", "2014-01-01", 0, 5)]
    resales = spark.createDataFrame(rows, "p string, s string, previous_price long, sale_price long").selectExpr(
        "date(p) AS previous_sale_day", "date(s) AS sale_day", "previous_price", "sale_price")
    found = {r["sale_year"]: (r["price_index"], r["n_resales"]) for r in housing.price_index(resales).collect()}
    assert {y: i and round(i, 6) for y, (i, _) in found.items()} == {**levels, 2018: None, 2019: None}
    assert {y: n for y, (_, n) in found.items()} == {2013: 0, 2014: 2, 2016: 1, 2017: 2, 2018: 0, 2019: 1}
    assert housing.price_index(resales.limit(0)).count() == 0
