"""The running vaccination state: what later deliveries and later case reports change."""

import datetime

from tablewright.plans.reports import keyed_case_rows, keyed_dose_rows, rolling_vaccinations, with_vaccinated_percent
from tablewright.sources.tables import SCHEMAS
from tablewright.sources.versioned import VersionedTable, new_work_root
from tablewright.streaming.reports import apply_dose_batch, merge_cases


def rows(spark, table, found):
    """Made-up reports; columns that aren't given are null."""
    names = [f.name for f in SCHEMAS[table].fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in found], SCHEMAS[table])


def report(code, location, day, loaded, **more):
    kind = {f.name: f.dataType for f in SCHEMAS["daily_cases"].fields}["loaded_at"]
    at = datetime.datetime(2021, 2, loaded)
    assert "timestamp" in kind.simpleString()
    return {"iso_code": code, "continent": "Made-up", "location": location, "date": f"1/{day}/21", "loaded_at": at, **more}


def same(table, cases, doses):
    expected = with_vaccinated_percent(rolling_vaccinations(keyed_case_rows(cases), keyed_dose_rows(doses)))
    found = table.read("result").select(*expected.columns)
    return found.count() and not found.exceptAll(expected).count() and not expected.exceptAll(found).count()


def test_changed_location_and_new_case_days(spark):
    table = VersionedTable(spark, new_work_root(spark, "stream_state"))
    case = lambda code, name, day: report(code, name, day, 1, population=1000, new_cases=1)
    cases = rows(spark, "daily_cases", [case("AAA", "Aland", 1), case("AAA", "Aland", 2), case("BBB", "Beland", 1), case("BBB", "Beland", 2)])
    merge_cases(table, cases)
    first = rows(spark, "daily_doses", [report(c, n, d, 1, new_vaccinations=10 * d) for c, n in (("AAA", "Aland"), ("BBB", "Beland")) for d in (1, 2, 3)])
    apply_dose_batch(table, first, "first")
    assert same(table, cases, first)
    moved = rows(spark, "daily_doses", [report("AAA", "Beland", 2, 5, new_vaccinations=7)])
    apply_dose_batch(table, moved, "moved")
    assert same(table, cases, first.union(moved))
    more = cases.union(rows(spark, "daily_cases", [case("AAA", "Aland", 3), case("BBB", "Beland", 3)]))
    merge_cases(table, more)
    assert same(table, more, first.union(moved))
