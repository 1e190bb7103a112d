"""Batches of sales: what each one changes in the cleaned table, and what it leaves as it is."""

import pytest

from tablewright.plans.housing import clean_sales
from tablewright.sources import versioned
from tablewright.sources.tables import SCHEMAS
from tablewright.sources.versioned import VersionedTable, new_work_root
from tablewright.streaming.incremental import apply_sales_batch

COLUMNS = [f.name for f in SCHEMAS["property_sales"].fields]


def sales(spark, rows):
    """Made-up sales from (unique_id, parcel_id, property_address, legal_reference)."""
    given = [dict(zip(("unique_id", "parcel_id", "property_address", "legal_reference"), r), land_use="LAND", sale_date="March 7, 2016", sale_price=5) for r in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in COLUMNS) for r in given], SCHEMAS["property_sales"])


#: Each batch ties in with earlier ones in another way.
BATCHES = [
    [(5, "P1", "", "R1"), (6, "P2", "2 B ST, TOWN", "R2"), (7, "P3", "3 C ST, TOWN", "R3"), (8, None, "", "R4"), (9, "P5", "5 E ST, TOWN", "R5")],
    [(10, "P1", "1 A ST, TOWN", "R6"), (4, "P2", "2 B ST, TOWN", "R2"), (11, None, "", "R4"), (12, "P6", "6 F ST, TOWN", "R7")],  # a donor, repeats
    [(7, "P4", "4 D ST, TOWN", "R3"), (3, "P1", "9 I ST, TOWN", "R8"), (13, "P6", "", "R7")],  # a sale that moves, a better donor, a filled repeat
    [(4, "P7", "7 G ST, TOWN", "R9"), (14, "P6", None, "R7")],  # the sale that hid a repeat moves away
]


@pytest.mark.parametrize("most_pieces", [32, 2])
def test_each_batch_leaves_the_table_as_cleaned_whole(spark, monkeypatch, most_pieces):
    monkeypatch.setattr(versioned, "MOST_PIECES", most_pieces)
    table, latest = VersionedTable(spark, new_work_root(spark, "sales")), {}
    for i, batch in enumerate(BATCHES):
        assert apply_sales_batch(table, sales(spark, batch), f"b{i}")
        latest |= {r[0]: r for r in batch}
        expected, found = clean_sales(sales(spark, latest.values())), table.read("cleaned")
        assert not found.exceptAll(expected).count() and not expected.exceptAll(found).count()
        assert table.read("raw").count() == len(latest)


def test_a_batch_writes_only_what_it_changes(spark):
    table = VersionedTable(spark, new_work_root(spark, "sales"))
    apply_sales_batch(table, sales(spark, [(i, f"P{i}", "1 A ST, TOWN", "R") for i in range(200)]), "first")
    apply_sales_batch(table, sales(spark, [(200, "P7", "1 A ST, TOWN", "R2"), (201, "P8", "", "R3")]), "second")
    written = {part: spark.read.parquet(table.path_of(part)).count() for part in ("raw", "cleaned")}
    assert written == {"raw": 2, "cleaned": 3}
    assert table.read("cleaned").count() == 202
