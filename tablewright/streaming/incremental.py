"""Keeping the cleaned property-sale table current as batches of raw sales arrive.

Every cleaning duty is local to a parcel: blank addresses are filled from the same parcel, and repeated sales share
their parcel id. So a batch changes earlier cleaned rows only in parcels where it replaces a sale, brings a donor for
a blank address or repeats a sale. These parcels are cleaned again from all their raw rows - which fills blanks of
earlier batches once a later batch brings a donor, and removes a repeat whichever batch holds it. All other new sales
are cleaned for themselves and added, and earlier rows stay as they are written.

Raw rows, cleaned rows and the list of applied batches change in one atomic commit, so re-applying a
batch is a no-op and a stopped run can simply be restarted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.matching import with_keys_of
from tablewright.plans.housing import SALE_COLUMNS, SALE_IDENTITY, clean_sales
from tablewright.sources.versioned import VersionedTable


def marks(sales: DataFrame, gives_or_needs_address: Column) -> DataFrame:
    """Hashes of what may tie a sale to others: its id, its identity and, where the condition holds, its parcel."""
    found = F.array(F.xxhash64("unique_id"), F.xxhash64(*SALE_IDENTITY), F.when(gives_or_needs_address, F.xxhash64("parcel_id")))
    return sales.select("unique_id", "parcel_id", F.explode(found).alias("mark")).where(F.col("mark").isNotNull())


def batch_parts(old: DataFrame, batch: DataFrame) -> dict:
    """What a batch adds to a table with the ``old`` raw rows.

    Hashes that agree by chance only lead to more parcels being cleaned again."""
    blank, given = F.col("property_address") == "", F.col("property_address") != ""

    def changed(written: dict) -> DataFrame:
        return written["tied"].select("parcel_id").union(written["raw"].where(blank).select("parcel_id")).distinct()

    def again(written: dict) -> DataFrame:
        return with_keys_of(old, written["changed"], ["parcel_id"]).join(written["replaced"], "unique_id", "left_anti")

    return {
        "raw": batch,
        "tied": lambda written: with_keys_of(marks(old, blank), marks(written["raw"], given), ["mark"]).select("unique_id", "parcel_id"),
        "replaced": lambda written: written["tied"].join(written["raw"], "unique_id", "left_semi").select("unique_id").distinct(),
        "changed": changed,
        "again": again,
        "cleaned": lambda written: clean_sales(written["again"].select(*SALE_COLUMNS).unionByName(written["raw"])),
    }


def apply_sales_batch(table: VersionedTable, batch: DataFrame, batch_id: str) -> bool:
    """Merge one batch of raw sales; returns False when the batch was applied before."""
    meta = table.meta()
    applied = set(meta.get("batches", []))
    if batch_id in applied:
        return False
    old, batch = table.read("raw"), batch.select(*SALE_COLUMNS)
    meta = {**meta, "batches": sorted(applied | {batch_id})}
    if old is None:
        table.commit({"raw": batch, "cleaned": lambda written: clean_sales(written["raw"])}, meta=meta)
    else:
        table.commit(batch_parts(old, batch), meta=meta, adds={"raw": "replaced", "cleaned": "changed"})
    return True


def cleaned_sales(spark: SparkSession, state_root: str) -> DataFrame | None:
    return VersionedTable(spark, state_root).read("cleaned")
