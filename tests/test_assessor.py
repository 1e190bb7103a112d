"""Assessor cleaning and price statistics against reference SQL, plus behaviour on bad text."""

import numpy as np
import pytest

from tablewright.plans import assessor
from tests.oracle import assert_same, duck

CASES = [
    ("drop_empty_rows", assessor.DROP_EMPTY_ROWS_SQL),
    ("assessor_numeric_parse", assessor.ASSESSOR_NUMERIC_PARSE_SQL),
    ("assessor_sale_date_parse", assessor.ASSESSOR_SALE_DATE_PARSE_SQL),
    ("assessor_override_apply", assessor.ASSESSOR_OVERRIDE_APPLY_SQL),
    ("vacant_lot_defaults", assessor.VACANT_LOT_DEFAULTS_SQL),
    ("extwall_fill_by_type", assessor.EXTWALL_FILL_BY_TYPE_SQL),
    ("fill_by_type_mode", assessor.FILL_BY_TYPE_MODE_SQL),
    ("home_subset", assessor.HOME_SUBSET_SQL),
    ("assessor_cleaning_job", assessor.ASSESSOR_CLEANING_JOB_SQL),
    ("sales_preview", assessor.SALES_PREVIEW_SQL),
    ("mean_price_by_district", assessor.MEAN_PRICE_BY_DISTRICT_SQL),
    ("sales_count_by_district", assessor.SALES_COUNT_BY_DISTRICT_SQL),
    ("monthly_sales_counts", assessor.MONTHLY_SALES_COUNTS_SQL),
    ("monthly_sales_share", assessor.MONTHLY_SALES_SHARE_SQL),
    ("price_correlation_matrix", assessor.PRICE_CORRELATION_MATRIX_SQL),
    ("price_regression_each", assessor.PRICE_REGRESSION_EACH_SQL),
    ("price_regression_band", assessor.PRICE_REGRESSION_BAND_SQL),
    ("price_box_by_style", assessor.PRICE_BOX_BY_STYLE_SQL),
    ("price_per_sqft_by_neighbourhood", assessor.PRICE_PER_SQFT_BY_NEIGHBOURHOOD_SQL),
    ("top_priced_sales", assessor.TOP_PRICED_SALES_SQL),
    ("price_histogram_by_district", assessor.PRICE_HISTOGRAM_BY_DISTRICT_SQL),
]


@pytest.mark.parametrize("folder", ["sf", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, request, folder, name, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(getattr(assessor, name)(spark, data_dir), duck(data_dir), sql, digits=7)


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_home_valuation_is_the_least_squares_fit(spark, request, folder):
    homes = assessor.home_table(spark, request.getfixturevalue(folder)).dropna(subset=assessor.REGRESSION_FEATURES).toPandas()
    found = assessor.home_valuation_job(spark, request.getfixturevalue(folder)).toPandas()
    assert len(found) == len(homes)
    values = np.column_stack([np.ones(len(homes)), homes[assessor.REGRESSION_FEATURES].astype(float)])
    priced = homes["sale_price_num"].notna().to_numpy()
    solved = np.linalg.lstsq(values[priced], homes["sale_price_num"].astype(float)[priced], rcond=None)[0]
    assert np.allclose(np.sort(values @ solved), np.sort(found["estimated_price"]), rtol=1e-5, atol=1)
    sold = found[found["sale_price_num"].notna()]
    assert sold["estimated_price"].mean() == pytest.approx(sold["sale_price_num"].mean())


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_column_profile_counts_each_column(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sales = duck(data_dir).table("assessor_sales")
    rows = assessor.column_profile(spark, data_dir).collect()
    assert [(r["position"], r["column_name"]) for r in sorted(rows)] == list(enumerate(sales.columns, 1))
    for r in rows:
        assert sales.aggregate(f'count("{r["column_name"]}"), count(*)').fetchall() == [(r["non_null"], r["total"])]


def test_approximate_quartiles_are_prices_near_the_exact_rank(spark, sf):
    homes = assessor.home_table(spark, sf).select("district", "sale_price_num").dropna().toPandas()
    rows = {r["district"]: r for r in assessor.approx_price_quartiles_by_district(spark, sf).collect()}
    assert set(rows) == set(homes["district"])
    for district, prices in homes.groupby("district")["sale_price_num"]:
        ordered, n = np.sort(prices.to_numpy(dtype=float)), len(prices)
        assert rows[district]["n"] == n
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            first, last = (np.searchsorted(ordered, rows[district][name], side) for side in ("left", "right"))
            assert first < last and first + 1 - max(1, n / 100) <= p * n <= last + max(1, n / 100)
