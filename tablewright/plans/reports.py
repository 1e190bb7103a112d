"""Daily pandemic case and vaccination reports: date repair, exploration, running totals, marts.

Each public function of ``(spark, data_dir)`` is one query over the ``daily_cases`` and
``daily_doses`` tables of ``data_dir``. Text dates are repaired once in :func:`cases` and
:func:`doses`; everything after is plain grouping, joining and windowing, so filters on
``continent`` and ``location`` reach the parquet scan and Catalyst collapses the projections.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.dates import month_day_year
from tablewright.functions.numbers import percent
from tablewright.operators.dedupe import latest_per_key
from tablewright.sources.tables import read_table
from tablewright.sources.versioned import VersionedTable, new_work_root

# Aggregate regions and income groups that the dashboard extracts leave out, compared ignoring case.
AGGREGATE_LOCATIONS = (
    "World", "European Union", "International", "Upper middle income", "High income", "Europe",
    "North America", "South America", "Asia", "Lower middle income", "Low income", "Oceania",
)

DEFAULT_SEARCH_WORD = "states"


def with_report_date(df: DataFrame) -> DataFrame:
    return df.withColumn("report_date", month_day_year(F.col("date")))


def cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_report_date(read_table(spark, data_dir, "daily_cases"))


def doses(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_report_date(read_table(spark, data_dir, "daily_doses"))


def countries(df: DataFrame) -> DataFrame:
    """Rows of countries only: aggregate regions carry no continent."""
    return df.filter(F.col("continent").isNotNull())


def dashboard_rows(df: DataFrame) -> DataFrame:
    """Country rows minus the named aggregate regions (some of which do carry a continent)."""
    excluded = [name.lower() for name in AGGREGATE_LOCATIONS]
    return countries(df).filter(~F.lower(F.col("location")).isin(excluded))


def daily_report_date_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both report tables with their m/d/yy text date turned into a real date, tagged by source."""
    cols = ["iso_code", "location", "date", "report_date"]
    tagged_cases = cases(spark, data_dir).select(F.lit("cases").alias("source"), *cols)
    tagged_doses = doses(spark, data_dir).select(F.lit("doses").alias("source"), *cols)
    return tagged_cases.unionByName(tagged_doses)


def case_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Core case columns sorted by location and date."""
    return cases(spark, data_dir).select(
        "location", "report_date", "total_cases", "new_cases", "total_deaths", "population"
    ).orderBy(F.col("location").asc_nulls_first(), F.col("report_date").asc_nulls_first())


def _search(df: DataFrame, word: str) -> DataFrame:
    return df.filter(F.lower(F.col("location")).contains(word.lower()))


def mortality_rate_search(spark: SparkSession, data_dir: str, word: str = DEFAULT_SEARCH_WORD) -> DataFrame:
    """Deaths as a percent of cases per day, for locations whose name contains ``word`` (any case)."""
    return _search(cases(spark, data_dir), word).select(
        "location", "report_date", "total_cases", "total_deaths",
        percent(F.col("total_deaths"), F.col("total_cases")).alias("mortality_rate"),
    )


def infection_rate_search(spark: SparkSession, data_dir: str, word: str = DEFAULT_SEARCH_WORD) -> DataFrame:
    """Cases as a percent of population per day, for locations whose name contains ``word``."""
    return _search(cases(spark, data_dir), word).select(
        "location", "report_date", "total_cases", "population",
        percent(F.col("total_cases"), F.col("population")).alias("percent_population_infected"),
    )


def _peak_infection(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.max("total_cases").alias("highest_infection_count"),
        F.max(percent(F.col("total_cases"), F.col("population"))).alias("percent_population_infected"),
    ).orderBy(F.col("percent_population_infected").desc_nulls_last())


def peak_infection_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest case count and highest infected share per (location, population), every row included."""
    return _peak_infection(cases(spark, data_dir), ["location", "population"])


def peak_deaths_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest cumulative death count per country."""
    return countries(cases(spark, data_dir)).groupBy("location").agg(
        F.max("total_deaths").alias("total_death_count")
    ).orderBy(F.col("total_death_count").desc_nulls_last())


def peak_deaths_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per continent, the largest cumulative death count of any one country (a maximum, not a sum)."""
    return countries(cases(spark, data_dir)).groupBy("continent").agg(
        F.max("total_deaths").alias("peak_death_count")
    ).orderBy(F.col("peak_death_count").desc_nulls_last())


def _totals(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("new_cases").alias("total_cases"), F.sum("new_deaths").alias("total_deaths")
    ).withColumn("death_percentage", percent(F.col("total_deaths"), F.col("total_cases")))


def daily_global_death_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """World new cases, new deaths and death percent per day, over country rows only."""
    return _totals(countries(cases(spark, data_dir)), ["report_date"]).orderBy("report_date")


def rolling_vaccinations(case_rows: DataFrame, dose_rows: DataFrame) -> DataFrame:
    """Case rows of countries joined to dose rows on location (trailing spaces ignored) and day, with the
    running total of new vaccinations per location up to and including each day.

    The running total goes over one row per location and day, so a location that holds most rows costs no
    more than its days. A day counts each dose row once per case row it meets, as in the joined rows."""
    left = countries(case_rows).select(
        "continent", "location", "report_date", "population",
        F.rtrim(F.col("location")).alias("_location_key"),
    )
    right = dose_rows.select(
        F.rtrim(F.col("location")).alias("_location_key"), "report_date", "new_vaccinations"
    )
    day = ["_location_key", "report_date"]
    met = left.groupBy(*day).agg(F.count(F.lit(1)).alias("_cases")).join(right.groupBy(*day).agg(F.sum("new_vaccinations").alias("_doses")), day)
    by_day = Window.partitionBy("_location_key").orderBy("report_date")
    totals = met.select(*day, F.sum(F.col("_cases") * F.col("_doses")).over(by_day).alias("rolling_vaccination_count"))
    return left.join(right, day).join(totals, day).select(
        "continent", "location", "report_date", "population", "new_vaccinations", "rolling_vaccination_count")


def with_vaccinated_percent(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "percent_population_vaccinated", percent(F.col("rolling_vaccination_count"), F.col("population"))
    )


def vaccination_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running vaccinations per country by date, from case rows joined to dose rows."""
    return rolling_vaccinations(cases(spark, data_dir), doses(spark, data_dir))


VACCINATED_TABLE_TYPES = {
    "continent": "string", "location": "string", "report_date": "date", "population": "bigint",
    "new_vaccinations": "bigint", "rolling_vaccination_count": "bigint",
    "percent_population_vaccinated": "double",
}


def vaccination_rolling_pct(spark: SparkSession, data_dir: str,
                            table_name: str = "percent_population_vaccinated",
                            view_name: str = "percent_population_vaccinated_view") -> DataFrame:
    """Running vaccinations as a percent of population, saved both as a typed table and as a view.

    The table is materialised once in the shared work folder with declared column types and
    registered under ``table_name``; the lazy query is registered as ``view_name``.
    """
    query = with_vaccinated_percent(vaccination_rolling(spark, data_dir))
    typed = query.select(*[F.col(c).cast(t).alias(c) for c, t in VACCINATED_TABLE_TYPES.items()])
    path = new_work_root(spark, table_name)
    typed.write.parquet(path)
    table = spark.read.parquet(path)
    table.createOrReplaceTempView(table_name)
    query.createOrReplaceTempView(view_name)
    return table


def mart_global_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract 1: one-row world totals of cases and deaths with the death percent."""
    return _totals(countries(cases(spark, data_dir)), [])


def mart_deaths_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract 2: total deaths per location, aggregate regions excluded."""
    return dashboard_rows(cases(spark, data_dir)).groupBy("location").agg(
        F.sum("new_deaths").alias("total_deaths")
    ).orderBy(F.col("total_deaths").desc_nulls_last())


def mart_peak_infection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract 3: highest infection count and infected percent per country."""
    return _peak_infection(dashboard_rows(cases(spark, data_dir)), ["location", "population"])


def mart_peak_infection_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract 4: infection count and infected percent per country and day."""
    return _peak_infection(dashboard_rows(cases(spark, data_dir)), ["location", "population", "report_date"])


DASHBOARD_EXTRACTS = {
    "mart_global_totals": mart_global_totals,
    "mart_deaths_by_location": mart_deaths_by_location,
    "mart_peak_infection": mart_peak_infection,
    "mart_peak_infection_daily": mart_peak_infection_daily,
}


def write_dashboard_extracts(spark: SparkSession, data_dir: str, out_root: str) -> DataFrame:
    """Write the four extracts under ``out_root`` as Parquet and as CSV folders with header. Both change in one
    atomic commit per extract, so readers see either the old or the new version. Returns one row per extract
    with its row count."""
    counts = []
    for name, build in DASHBOARD_EXTRACTS.items():
        table = VersionedTable(spark, f"{out_root}/{name}")
        table.commit({"data": build(spark, data_dir)}, csv_copy=True)
        counts.append((name, table.read("data").count()))
    return spark.createDataFrame(counts, "extract string, row_count bigint")


def dashboard_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extract job writing into a fresh folder under the shared work folder."""
    return write_dashboard_extracts(spark, data_dir, new_work_root(spark, "dashboard_extracts"))


CASE_TABLE_COLUMNS = [
    "iso_code", "report_date", "continent", "location", "date", "population", "total_cases",
    "new_cases", "total_deaths", "new_deaths", "loaded_at",
]
DOSE_TABLE_COLUMNS = [
    "iso_code", "report_date", "continent", "location", "date", "new_vaccinations",
    "total_vaccinations", "people_vaccinated", "loaded_at",
]
REPORT_KEY = ["iso_code", "report_date"]


def prepare_case_reports(raw: DataFrame) -> DataFrame:
    return with_report_date(raw).select(*CASE_TABLE_COLUMNS)


def prepare_dose_reports(raw: DataFrame) -> DataFrame:
    return with_report_date(raw).withColumn("location", F.rtrim(F.col("location"))).select(*DOSE_TABLE_COLUMNS)


def merge_reports(table: VersionedTable, batch: DataFrame, batch_id: str,
                  derived: dict | None = None) -> bool:
    """Merge one delivery of prepared report rows into a keyed table.

    Per (iso_code, report_date) the row with the greatest ``loaded_at`` wins. Rows whose date did not
    parse go to the ``quarantine`` part. ``derived`` maps further part names to functions of
    (parts written so far, previous state, batch) that build tables kept in step with the keyed rows.
    The batch id is recorded in the same commit, so re-applying a batch, or restarting after a stop,
    changes nothing. Returns False when the batch was already applied.
    """
    meta = table.meta()
    applied = set(meta.get("batches", []))
    if batch_id in applied:
        return False
    good = batch.filter(F.col("report_date").isNotNull())
    bad = batch.filter(F.col("report_date").isNull())
    current = table.read("data")
    merged = latest_per_key(good if current is None else current.unionByName(good), REPORT_KEY, "loaded_at")
    old_bad = table.read("quarantine")
    quarantine = bad if old_bad is None else old_bad.unionByName(bad)
    parts = {"data": merged, "quarantine": quarantine}
    for name, build in (derived or {}).items():
        parts[name] = (lambda written, build=build: build(written, table, good))
    table.commit(parts, meta={**meta, "batches": sorted(applied | {batch_id})})
    return True


def keyed_case_rows(raw: DataFrame) -> DataFrame:
    """Case reports with a parsed day, reduced to the latest delivery per location code and day."""
    prepared = prepare_case_reports(raw).filter(F.col("report_date").isNotNull())
    return latest_per_key(prepared, REPORT_KEY, "loaded_at")


def keyed_dose_rows(raw: DataFrame) -> DataFrame:
    """Dose reports with a parsed day, reduced to the latest delivery per location code and day."""
    prepared = prepare_dose_reports(raw).filter(F.col("report_date").isNotNull())
    return latest_per_key(prepared, REPORT_KEY, "loaded_at")


def weekly_case_growth(keyed: DataFrame) -> DataFrame:
    """Per country and reported day: new cases of the seven days ending that day, of the seven days
    before those, and the percent change between the two weeks.

    The windows are calendar ranges over the day number, so a missing report day narrows the sum
    instead of pulling in an older day. Each window is partitioned by location code; after the keyed
    upsert a code has at most one row per day, so no partition outgrows the number of days.
    """
    day = F.unix_date(F.col("report_date"))
    by_code = Window.partitionBy("iso_code").orderBy(day)
    week = F.sum("new_cases").over(by_code.rangeBetween(-6, 0))
    before = F.sum("new_cases").over(by_code.rangeBetween(-13, -7))
    return countries(keyed).select(
        "iso_code", "location", "report_date", "new_cases",
        week.alias("cases_7day"), before.alias("cases_prev_7day"),
    ).withColumn("week_growth_pct", percent(F.col("cases_7day") - F.col("cases_prev_7day"),
                                            F.col("cases_prev_7day")))


def case_growth_7day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day new-case totals per country and day with their week-over-week growth."""
    return weekly_case_growth(keyed_case_rows(read_table(spark, data_dir, "daily_cases")))


def vaccination_vs_death_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, the vaccinated share of its population and the death percent of its cases, each on its
    last day with figures. Countries without such a dose report keep their row."""
    known = dashboard_rows(keyed_case_rows(read_table(spark, data_dir, "daily_cases"))).filter(
        F.col("total_cases").isNotNull() & F.col("total_deaths").isNotNull())
    last_cases = latest_per_key(known, ["iso_code"], "report_date")
    given = keyed_dose_rows(read_table(spark, data_dir, "daily_doses")).filter(F.col("people_vaccinated").isNotNull())
    last_doses = latest_per_key(given.select("iso_code", F.col("report_date").alias("dose_day"), "people_vaccinated"), ["iso_code"], "dose_day")
    return last_cases.join(last_doses, "iso_code", "left").select(
        "iso_code", "location", F.col("report_date").alias("case_day"), "dose_day",
        percent(F.col("people_vaccinated"), F.col("population")).alias("percent_vaccinated"),
        percent(F.col("total_deaths"), F.col("total_cases")).alias("death_percentage"))


def vaccination_daily_smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily doses of each location code without gaps, and their mean over seven days.

    Days between two reported totals lie on the line between them. Windows go over a code's days, of which
    the keyed reports have one row each."""
    known = keyed_dose_rows(read_table(spark, data_dir, "daily_doses")).filter(F.col("total_vaccinations").isNotNull())
    by_day = Window.partitionBy("iso_code").orderBy("report_date")
    spans = known.select(
        "iso_code", F.col("report_date").alias("from_day"), F.col("total_vaccinations").cast("double").alias("total"),
        F.lead("report_date").over(by_day).alias("next_day"), F.lead("total_vaccinations").over(by_day).alias("next_total"))
    last = F.coalesce(F.date_sub("next_day", 1), F.col("from_day"))
    days = spans.withColumn("report_date", F.explode(F.sequence("from_day", last)))
    passed = F.datediff("report_date", "from_day")
    slope = (F.col("next_total") - F.col("total")) / F.datediff("next_day", "from_day")
    filled = days.select(
        "iso_code", "report_date", F.when(passed == 0, F.col("total")).otherwise(F.col("total") + slope * passed).alias("total_filled"),
        (passed == 0).alias("is_reported"))
    daily = filled.withColumn("daily_doses", F.col("total_filled") - F.lag("total_filled").over(by_day))
    return daily.withColumn("doses_7day_avg", F.avg("daily_doses").over(by_day.rowsBetween(-6, 0)))


def case_report_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps, revisions and contradictions in the case reports of each location code, for cases and deaths."""
    raw = with_report_date(read_table(spark, data_dir, "daily_cases"))
    codes = raw.groupBy("iso_code").agg(F.count_if(F.col("report_date").isNull()).alias("bad_date_rows"))
    deliveries = raw.filter(F.col("report_date").isNotNull()).select(*REPORT_KEY, "loaded_at").distinct()
    revised = deliveries.groupBy(*REPORT_KEY).agg((F.count(F.lit(1)) > 1).alias("revised")).groupBy("iso_code").agg(F.count_if("revised").alias("revised_days"))
    measures = F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"total_{m}").alias("total"), F.col(f"new_{m}").alias("new")) for m in ("cases", "deaths")]))
    days = keyed_case_rows(read_table(spark, data_dir, "daily_cases")).select(*REPORT_KEY, measures)
    by_day = Window.partitionBy("iso_code", "measure").orderBy("report_date")  # one row for each day
    day_before = F.when(F.lag("report_date").over(by_day) == F.date_sub("report_date", 1), F.lag("total").over(by_day))
    judged = days.withColumns({
        "falling": F.col("total") < F.last("total", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1)),
        "mismatched": F.col("total") - day_before != F.col("new"), "negative": F.col("new") < 0})
    counted = judged.groupBy("iso_code", "measure").agg(
        F.count(F.lit(1)).alias("reported_days"), F.min("report_date").alias("first_day"), F.max("report_date").alias("last_day"),
        *[F.count_if(c).alias(f"{c}_days") for c in ("falling", "mismatched", "negative")])
    every = codes.withColumn("measure", F.explode(F.array(F.lit("cases"), F.lit("deaths"))))
    missing = F.datediff("last_day", "first_day") + 1 - F.col("reported_days")
    number = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return every.join(revised, "iso_code", "left").join(counted, ["iso_code", "measure"], "left").select(
        "iso_code", "measure", "bad_date_rows", number(F.col("reported_days")).alias("reported_days"), "first_day", "last_day",
        number(missing).alias("missing_days"), *[number(F.col(f"{c}_days")).alias(f"{c}_days") for c in ("revised", "falling", "mismatched", "negative")])


def published_totals_by_day(rows: DataFrame) -> DataFrame:
    """World totals as known at the end of each day of loading, beside those known in the end; see
    :func:`published_totals_replay_job`. ``rows`` are case reports with their report_date.

    Each version of a report counts from the day it was loaded until the next version's. So it adds its figures on
    one day and takes them back on another, and running sums over days give all past states in one pass.
    """
    rows = rows.withColumn("load_day", F.to_date("loaded_at"))
    key = ["iso_code", "report_date"]
    versions = latest_per_key(rows.where("report_date is not null and load_day is not null"), [*key, "load_day"], "loaded_at")
    by_key = Window.partitionBy(*key)
    placed = dashboard_rows(versions.withColumns({
        "until": F.lead("load_day").over(by_key.orderBy("load_day")), "first_day": F.min("load_day").over(by_key),
        "countable": F.date_add("report_date", 1)}))
    since, newest = F.greatest("load_day", "countable"), F.col("until").isNull()

    def event(holds: Column, day: Column, shown: int = 0, final: int = 0, late: int = 0) -> Column:
        return F.when(holds, F.struct(day.alias("day"), F.lit(shown).alias("shown"), F.lit(final).alias("final"), F.lit(late).alias("late")))

    was_late = newest & (F.col("first_day") > F.col("countable"))
    events = placed.select("new_cases", "new_deaths", F.inline(F.array(
        event(newest | (since < F.col("until")), since, shown=1), event(since < F.col("until"), F.col("until"), shown=-1),
        event(newest, F.col("countable"), final=1), event(was_late, F.col("countable"), late=1), event(was_late, F.col("first_day"), late=-1),
    ))).where("day is not null")
    # Counts of non-null figures tell a sum of 0 from one of nothing.
    sums = {f"{state}_{name}": (F.col(state), F.col(f"new_{name}")) for name in ("cases", "deaths") for state in ("shown", "final")}
    changes = events.groupBy("day").agg(
        *[F.sum(sign * value).alias(c) for c, (sign, value) in sums.items()],
        *[F.sum(F.when(value.isNotNull(), sign)).alias(f"{c}_n") for c, (sign, value) in sums.items()], F.sum("late").alias("late_reports"))
    span = rows.agg(F.min("load_day").alias("a"), F.max("load_day").alias("b")).where("a is not null")
    days = span.select(F.explode(F.sequence("a", "b")).alias("day"), F.lit(True).alias("listed"))
    # One row per day, so a single task can add them up.
    upto = Window.orderBy("day")
    total = lambda c: F.coalesce(F.sum(c).over(upto), F.lit(0))
    return changes.join(days, "day", "full").select(
        F.col("day").alias("as_of_day"), *[F.when(total(f"{c}_n") > 0, total(c)).alias(c) for c in sums], total("late_reports").alias("late_reports"), "listed",
    ).where("listed").drop("listed")


def published_totals_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each past day's dashboard could show as world totals, what is known now, and how many reports came later."""
    return published_totals_by_day(cases(spark, data_dir))


def daily_report_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all case reports into a fresh keyed table; a later delivery replaces an earlier one."""
    table = VersionedTable(spark, new_work_root(spark, "case_reports"))
    merge_reports(table, prepare_case_reports(read_table(spark, data_dir, "daily_cases")), "daily_cases")
    return table.read("data")


def dose_report_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all vaccination reports into a fresh keyed table, later deliveries replacing earlier ones."""
    table = VersionedTable(spark, new_work_root(spark, "dose_reports"))
    merge_reports(table, prepare_dose_reports(read_table(spark, data_dir, "daily_doses")), "daily_doses")
    return table.read("data")


# Reference SQL (DuckDB dialect, tables registered as views under their names) stating what the
# queries above return; the tests compare each query with its statement.
REPORT_DATE_SQL = """CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}')
    THEN CAST(try_strptime('20' || split_part(date, '/', 3) || '-' || split_part(date, '/', 1) || '-'
                           || split_part(date, '/', 2), '%Y-%m-%d') AS DATE) END"""

DASHBOARD_FILTER_SQL = """continent IS NOT NULL AND lower(location) NOT IN (""" + ", ".join(
    f"'{name.lower()}'" for name in AGGREGATE_LOCATIONS) + ")"

DAILY_REPORT_DATE_REPAIR_SQL = f"""
SELECT 'cases' AS source, iso_code, location, date, {REPORT_DATE_SQL} AS report_date FROM daily_cases
UNION ALL
SELECT 'doses' AS source, iso_code, location, date, {REPORT_DATE_SQL} AS report_date FROM daily_doses"""

CASE_LISTING_SQL = f"""
SELECT location, {REPORT_DATE_SQL} AS report_date, total_cases, new_cases, total_deaths, population
FROM daily_cases ORDER BY location NULLS FIRST, report_date NULLS FIRST"""

MORTALITY_RATE_SEARCH_SQL = f"""
SELECT location, {REPORT_DATE_SQL} AS report_date, total_cases, total_deaths,
       CASE WHEN total_cases <> 0 THEN total_deaths::DOUBLE / total_cases::DOUBLE * 100 END AS mortality_rate
FROM daily_cases WHERE contains(lower(location), 'states')"""

INFECTION_RATE_SEARCH_SQL = f"""
SELECT location, {REPORT_DATE_SQL} AS report_date, total_cases, population,
       CASE WHEN population <> 0 THEN total_cases::DOUBLE / population::DOUBLE * 100 END
           AS percent_population_infected
FROM daily_cases WHERE contains(lower(location), 'states')"""

PEAK_INFECTION_BY_LOCATION_SQL = """
SELECT location, population, max(total_cases) AS highest_infection_count,
       max(CASE WHEN population <> 0 THEN total_cases::DOUBLE / population::DOUBLE * 100 END)
           AS percent_population_infected
FROM daily_cases GROUP BY location, population"""

PEAK_DEATHS_BY_LOCATION_SQL = """
SELECT location, max(total_deaths) AS total_death_count FROM daily_cases
WHERE continent IS NOT NULL GROUP BY location"""

PEAK_DEATHS_BY_CONTINENT_SQL = """
SELECT continent, max(total_deaths) AS peak_death_count FROM daily_cases
WHERE continent IS NOT NULL GROUP BY continent"""

DAILY_GLOBAL_DEATH_PCT_SQL = f"""
SELECT report_date, total_cases, total_deaths,
       CASE WHEN total_cases <> 0 THEN total_deaths::DOUBLE / total_cases::DOUBLE * 100 END AS death_percentage
FROM (SELECT {REPORT_DATE_SQL} AS report_date, CAST(sum(new_cases) AS BIGINT) AS total_cases,
             CAST(sum(new_deaths) AS BIGINT) AS total_deaths
      FROM daily_cases WHERE continent IS NOT NULL GROUP BY 1)"""

VACCINATION_ROLLING_SQL = f"""
WITH c AS (SELECT continent, location, {REPORT_DATE_SQL} AS report_date, population FROM daily_cases
           WHERE continent IS NOT NULL),
     d AS (SELECT location, {REPORT_DATE_SQL} AS report_date, new_vaccinations FROM daily_doses)
SELECT c.continent, c.location, c.report_date, c.population, d.new_vaccinations,
       CAST(sum(d.new_vaccinations) OVER (PARTITION BY rtrim(c.location) ORDER BY c.report_date) AS BIGINT)
           AS rolling_vaccination_count
FROM c JOIN d ON rtrim(c.location) = rtrim(d.location) AND c.report_date = d.report_date"""

VACCINATION_ROLLING_PCT_SQL = f"""
SELECT *, CASE WHEN population <> 0 THEN rolling_vaccination_count::DOUBLE / population::DOUBLE * 100 END
           AS percent_population_vaccinated
FROM ({VACCINATION_ROLLING_SQL})"""

MART_GLOBAL_TOTALS_SQL = """
SELECT total_cases, total_deaths,
       CASE WHEN total_cases <> 0 THEN total_deaths::DOUBLE / total_cases::DOUBLE * 100 END AS death_percentage
FROM (SELECT CAST(sum(new_cases) AS BIGINT) AS total_cases, CAST(sum(new_deaths) AS BIGINT) AS total_deaths
      FROM daily_cases WHERE continent IS NOT NULL)"""

MART_DEATHS_BY_LOCATION_SQL = f"""
SELECT location, CAST(sum(new_deaths) AS BIGINT) AS total_deaths FROM daily_cases
WHERE {DASHBOARD_FILTER_SQL} GROUP BY location"""

MART_PEAK_INFECTION_SQL = f"""
SELECT location, population, max(total_cases) AS highest_infection_count,
       max(CASE WHEN population <> 0 THEN total_cases::DOUBLE / population::DOUBLE * 100 END)
           AS percent_population_infected
FROM daily_cases WHERE {DASHBOARD_FILTER_SQL} GROUP BY location, population"""

MART_PEAK_INFECTION_DAILY_SQL = f"""
SELECT location, population, {REPORT_DATE_SQL} AS report_date, max(total_cases) AS highest_infection_count,
       max(CASE WHEN population <> 0 THEN total_cases::DOUBLE / population::DOUBLE * 100 END)
           AS percent_population_infected
FROM daily_cases WHERE {DASHBOARD_FILTER_SQL} GROUP BY location, population, 3"""

DAILY_REPORT_UPSERT_SQL = f"""
SELECT iso_code, report_date, continent, location, date, population, total_cases, new_cases, total_deaths,
       new_deaths, loaded_at
FROM (SELECT *, {REPORT_DATE_SQL} AS report_date FROM daily_cases)
WHERE report_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY iso_code, report_date ORDER BY loaded_at DESC) = 1"""

DOSE_REPORT_UPSERT_SQL = f"""
SELECT iso_code, report_date, continent, rtrim(location) AS location, date, new_vaccinations,
       total_vaccinations, people_vaccinated, loaded_at
FROM (SELECT *, {REPORT_DATE_SQL} AS report_date FROM daily_doses)
WHERE report_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY iso_code, report_date ORDER BY loaded_at DESC) = 1"""

CASE_GROWTH_7DAY_SQL = f"""
WITH k AS ({DAILY_REPORT_UPSERT_SQL}),
w AS (
  SELECT iso_code, location, report_date, new_cases,
         CAST(sum(new_cases) OVER (PARTITION BY iso_code ORDER BY report_date
              RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS cases_7day,
         CAST(sum(new_cases) OVER (PARTITION BY iso_code ORDER BY report_date
              RANGE BETWEEN INTERVAL 13 DAYS PRECEDING AND INTERVAL 7 DAYS PRECEDING) AS BIGINT) AS cases_prev_7day
  FROM k WHERE continent IS NOT NULL)
SELECT *, CASE WHEN cases_prev_7day <> 0
               THEN (cases_7day - cases_prev_7day)::DOUBLE / cases_prev_7day::DOUBLE * 100 END AS week_growth_pct
FROM w"""

VACCINATION_VS_DEATH_RATE_SQL = f"""
WITH c AS (SELECT * FROM ({DAILY_REPORT_UPSERT_SQL}) WHERE {DASHBOARD_FILTER_SQL}
           AND total_cases IS NOT NULL AND total_deaths IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY iso_code ORDER BY report_date DESC) = 1),
     d AS (SELECT * FROM ({DOSE_REPORT_UPSERT_SQL}) WHERE people_vaccinated IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY iso_code ORDER BY report_date DESC) = 1)
SELECT c.iso_code, c.location, c.report_date AS case_day, d.report_date AS dose_day,
       CAST(people_vaccinated AS DOUBLE) / nullif(population, 0) * 100 AS percent_vaccinated,
       CAST(total_deaths AS DOUBLE) / nullif(total_cases, 0) * 100 AS death_percentage
FROM c LEFT JOIN d USING (iso_code)"""

VACCINATION_DAILY_SMOOTHED_SQL = f"""
WITH k AS (SELECT iso_code, report_date, total_vaccinations AS total FROM ({DOSE_REPORT_UPSERT_SQL}) WHERE total_vaccinations IS NOT NULL),
     g AS (SELECT iso_code, CAST(unnest(generate_series(min(report_date), max(report_date), INTERVAL 1 DAY)) AS DATE) AS report_date
           FROM k GROUP BY iso_code),
     f AS (SELECT g.iso_code, g.report_date, a.report_date = g.report_date AS is_reported,
                  CASE WHEN a.report_date = g.report_date THEN CAST(a.total AS DOUBLE)
                       ELSE a.total + (b.total - a.total) / CAST(b.report_date - a.report_date AS DOUBLE) * (g.report_date - a.report_date) END AS total_filled
           FROM g ASOF JOIN k a ON g.iso_code = a.iso_code AND g.report_date >= a.report_date
                  ASOF JOIN k b ON g.iso_code = b.iso_code AND g.report_date <= b.report_date),
     n AS (SELECT *, total_filled - lag(total_filled) OVER (PARTITION BY iso_code ORDER BY report_date) AS daily_doses FROM f)
SELECT iso_code, report_date, total_filled, is_reported, daily_doses,
       avg(daily_doses) OVER (PARTITION BY iso_code ORDER BY report_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS doses_7day_avg
FROM n"""

CASE_REPORT_AUDIT_JOB_SQL = f"""
WITH r AS (SELECT iso_code, loaded_at, {REPORT_DATE_SQL} AS report_date FROM daily_cases),
     b AS (SELECT iso_code, count(*) FILTER (report_date IS NULL) AS bad_date_rows FROM r GROUP BY iso_code),
     v AS (SELECT iso_code, count(*) FILTER (n > 1) AS revised_days FROM (SELECT iso_code, report_date, count(DISTINCT loaded_at) AS n
           FROM r WHERE report_date IS NOT NULL GROUP BY iso_code, report_date) GROUP BY iso_code),
     k AS (SELECT * FROM ({DAILY_REPORT_UPSERT_SQL})),
     m AS (SELECT iso_code, report_date, 'cases' AS measure, total_cases AS total, new_cases AS new FROM k
           UNION ALL SELECT iso_code, report_date, 'deaths', total_deaths, new_deaths FROM k),
     j AS (SELECT x.*, y.total AS before, last_value(x.total IGNORE NULLS) OVER (PARTITION BY x.iso_code, x.measure ORDER BY x.report_date
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
           FROM m x LEFT JOIN m y ON x.iso_code = y.iso_code AND x.measure = y.measure AND y.report_date = x.report_date - 1),
     s AS (SELECT iso_code, measure, count(*) AS reported_days, min(report_date) AS first_day, max(report_date) AS last_day,
                  count(*) FILTER (total < earlier) AS falling_days, count(*) FILTER (total - before <> new) AS mismatched_days,
                  count(*) FILTER (new < 0) AS negative_days FROM j GROUP BY iso_code, measure)
SELECT b.iso_code, t.measure, bad_date_rows, coalesce(reported_days, 0) AS reported_days, first_day, last_day,
       coalesce(last_day - first_day + 1 - reported_days, 0) AS missing_days, coalesce(revised_days, 0) AS revised_days,
       coalesce(falling_days, 0) AS falling_days, coalesce(mismatched_days, 0) AS mismatched_days, coalesce(negative_days, 0) AS negative_days
FROM b CROSS JOIN (VALUES ('cases'), ('deaths')) t(measure) LEFT JOIN v USING (iso_code) LEFT JOIN s ON s.iso_code = b.iso_code AND s.measure = t.measure"""

PUBLISHED_TOTALS_REPLAY_JOB_SQL = f"""
WITH r AS (SELECT *, CAST(loaded_at AS DATE) AS load_day, min(CAST(loaded_at AS DATE)) OVER (PARTITION BY iso_code, report_date) AS first_day
           FROM (SELECT DISTINCT *, {REPORT_DATE_SQL} AS report_date FROM daily_cases) WHERE report_date IS NOT NULL),
     days AS (SELECT CAST(unnest(generate_series(min(CAST(loaded_at AS DATE)), max(CAST(loaded_at AS DATE)), INTERVAL 1 DAY)) AS DATE) AS as_of_day
              FROM daily_cases),
     latest AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY iso_code, report_date ORDER BY loaded_at DESC) = 1),
     state AS (SELECT * FROM days JOIN r ON load_day <= as_of_day AND report_date < as_of_day
               QUALIFY row_number() OVER (PARTITION BY as_of_day, iso_code, report_date ORDER BY loaded_at DESC) = 1),
     shown AS (SELECT as_of_day, sum(new_cases) AS c, sum(new_deaths) AS d FROM state WHERE {DASHBOARD_FILTER_SQL} GROUP BY 1),
     final AS (SELECT as_of_day, sum(new_cases) AS c, sum(new_deaths) AS d, count(*) FILTER (WHERE first_day > as_of_day) AS late
               FROM days JOIN latest ON report_date < as_of_day WHERE {DASHBOARD_FILTER_SQL} GROUP BY 1)
SELECT as_of_day, shown.c AS shown_cases, final.c AS final_cases, shown.d AS shown_deaths, final.d AS final_deaths, coalesce(late, 0) AS late_reports
FROM days LEFT JOIN shown USING (as_of_day) LEFT JOIN final USING (as_of_day)"""
