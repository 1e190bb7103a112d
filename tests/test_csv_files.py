"""CSV files keep every character of their fields, and empty text apart from missing text."""

from tablewright.sources.csv_files import load_csv_folder, read_csv_checked, write_csv
from tablewright.sources.versioned import new_work_root


def test_round_trip_of_awkward_text(spark):
    # Made-up names with spaces, quotes, separators and line breaks.
    names = [" Doe, Mr. Jack ", "two\nlines", "", None, 'say ""hi""', "back\\slash", "\t", "a,b", "\"", "null"]
    table = spark.createDataFrame(list(enumerate(names)), "id int, name string")
    path = new_work_root(spark, "awkward_csv")
    write_csv(table, path)
    found, bad = read_csv_checked(spark, path, table.schema)
    assert bad == 0 and {r["id"]: r["name"] for r in found.collect()} == dict(enumerate(names))


def test_types_are_found_from_all_files(spark):
    # Made-up columns; the last file decides the type of the second and third.
    rows = [("1", "5", "-3", "007", "NaN", "", None, "9223372036854775807", "2e3"), ("-20", "", "4", "1", "2", None, "", "1", ".5"),
            ("0", None, "2.5", "2", "3", "x", None, "9223372036854775808", "-1.5"), (None, " 7", "1", "3", "4", "", None, None, "1")]
    names = ["whole", "late text", "late.fraction", "code", "nan", "text", "empty", "wide", "number"]
    root = new_work_root(spark, "untyped_csv")
    write_csv(spark.createDataFrame(rows, ", ".join(f"`{n}` string" for n in names)).repartitionByRange(4, "whole"), f"{root}/csv")
    found = load_csv_folder(spark, f"{root}/csv", f"{root}/table").collect()
    assert [tuple(r) for r in found] == [
        (1, "whole", "bigint", 1), (2, "late text", "string", 2), (3, "late.fraction", "double", 0), (4, "code", "string", 0),
        (5, "nan", "string", 0), (6, "text", "string", 3), (7, "empty", "string", 4), (8, "wide", "double", 1), (9, "number", "double", 0)]
    table = spark.read.parquet(f"{root}/table")
    assert [kind for _, kind in table.dtypes] == [r["data_type"] for r in found]
    texts = lambda rows: sorted((r[5] is None, r[5] or "") for r in rows)
    assert texts(table.collect()) == texts(rows)
    assert sorted(r["number"] for r in table.collect()) == [-1.5, 0.5, 1.0, 2000.0]
