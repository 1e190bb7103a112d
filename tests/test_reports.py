"""Daily report queries against their reference SQL, on regular and on odd tables."""

import pytest

from tablewright.plans import reports
from tests.oracle import assert_same, duck

CASES = [
    ("daily_report_date_repair", reports.DAILY_REPORT_DATE_REPAIR_SQL),
    ("case_listing", reports.CASE_LISTING_SQL),
    ("mortality_rate_search", reports.MORTALITY_RATE_SEARCH_SQL),
    ("infection_rate_search", reports.INFECTION_RATE_SEARCH_SQL),
    ("peak_infection_by_location", reports.PEAK_INFECTION_BY_LOCATION_SQL),
    ("peak_deaths_by_location", reports.PEAK_DEATHS_BY_LOCATION_SQL),
    ("peak_deaths_by_continent", reports.PEAK_DEATHS_BY_CONTINENT_SQL),
    ("daily_global_death_pct", reports.DAILY_GLOBAL_DEATH_PCT_SQL),
    ("vaccination_rolling", reports.VACCINATION_ROLLING_SQL),
    ("vaccination_rolling_pct", reports.VACCINATION_ROLLING_PCT_SQL),
    ("mart_global_totals", reports.MART_GLOBAL_TOTALS_SQL),
    ("mart_deaths_by_location", reports.MART_DEATHS_BY_LOCATION_SQL),
    ("mart_peak_infection", reports.MART_PEAK_INFECTION_SQL),
    ("mart_peak_infection_daily", reports.MART_PEAK_INFECTION_DAILY_SQL),
    ("daily_report_upsert", reports.DAILY_REPORT_UPSERT_SQL),
    ("dose_report_upsert", reports.DOSE_REPORT_UPSERT_SQL),
    ("case_growth_7day", reports.CASE_GROWTH_7DAY_SQL),
    ("vaccination_vs_death_rate", reports.VACCINATION_VS_DEATH_RATE_SQL),
    ("vaccination_daily_smoothed", reports.VACCINATION_DAILY_SMOOTHED_SQL),
    ("case_report_audit_job", reports.CASE_REPORT_AUDIT_JOB_SQL),
    ("published_totals_replay_job", reports.PUBLISHED_TOTALS_REPLAY_JOB_SQL),
]


@pytest.mark.parametrize("folder", ["sf", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, request, folder, name, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(getattr(reports, name)(spark, data_dir), duck(data_dir), sql)
