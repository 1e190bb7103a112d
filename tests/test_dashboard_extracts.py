"""The dashboard extracts hold the rows of their queries, in both formats, and a new run replaces the old one."""

from tablewright.plans import reports
from tablewright.sources.versioned import VersionedTable, new_work_root


def test_extracts_are_replaced_in_both_formats(spark, sf, odd):
    root = new_work_root(spark, "extracts_test")
    reports.write_dashboard_extracts(spark, odd, root)
    before = {name: VersionedTable(spark, f"{root}/{name}").path_of(kind="csv") for name in reports.DASHBOARD_EXTRACTS}
    counts = {r["extract"]: r["row_count"] for r in reports.write_dashboard_extracts(spark, sf, root).collect()}
    assert set(counts) == set(reports.DASHBOARD_EXTRACTS)
    for name, build in reports.DASHBOARD_EXTRACTS.items():
        table, expected = VersionedTable(spark, f"{root}/{name}"), build(spark, sf)
        found = table.read("data")
        assert counts[name] == expected.count() == found.count()
        assert not found.exceptAll(expected).count()
        assert table.path_of(kind="csv") != before[name]
        copy = spark.read.option("header", True).csv(table.path_of(kind="csv"))
        assert copy.columns == expected.columns and copy.count() == counts[name]
