"""Streaming case and vaccination reports.

Reports arrive as parquet files in a folder. A Structured Streaming query reads them with the
declared schema and hands each micro-batch to ``foreachBatch``, which merges it into a keyed state
table (latest delivery per location code and day) and updates the result table in the same atomic
commit of a :class:`VersionedTable`. Late rows are never dropped: a re-delivered day replaces its
old row, and only the result groups the batch touches are recomputed - (continent, day) groups for
the case totals, whole locations for the running vaccination totals, since a late dose changes every
later day of its location. The streaming checkpoint plus the batch ids recorded in each commit let
a stopped query resume without losing or double-counting a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.dedupe import latest_per_key
from tablewright.plans.reports import (REPORT_KEY, countries, keyed_case_rows, merge_reports, prepare_case_reports,
                                       prepare_dose_reports, rolling_vaccinations, with_vaccinated_percent)
from tablewright.sources.tables import SCHEMAS
from tablewright.sources.versioned import VersionedTable

GROUP = ["continent", "report_date"]


def continent_daily(keyed: DataFrame) -> DataFrame:
    """Daily new cases and deaths per continent over country rows."""
    return countries(keyed).groupBy(*GROUP).agg(
        F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths"))


def _touched_groups(previous: DataFrame | None, batch: DataFrame) -> DataFrame:
    """(continent, day) groups of the batch rows and of the rows they replace."""
    groups = batch.select(*GROUP)
    if previous is not None:
        replaced = previous.join(batch.select(*REPORT_KEY).distinct(), REPORT_KEY, "left_semi")
        groups = groups.unionByName(replaced.select(*GROUP))
    return groups.filter(F.col("continent").isNotNull()).distinct()


def _update_continent_daily(written: dict, table: VersionedTable, batch: DataFrame) -> DataFrame:
    touched = _touched_groups(table.read("data"), batch)
    fresh = continent_daily(written["data"].join(touched, GROUP, "left_semi"))
    old = table.read("result")
    return fresh if old is None else old.join(touched, GROUP, "left_anti").unionByName(fresh)


def apply_case_batch(table: VersionedTable, batch: DataFrame, batch_id: str) -> bool:
    """Merge raw case rows into the keyed state and the continent-day result."""
    return merge_reports(table, prepare_case_reports(batch), batch_id,
                         derived={"result": _update_continent_daily})


def run_case_stream(spark: SparkSession, source_dir: str, state_root: str, checkpoint_dir: str,
                    max_files_per_trigger: int | None = None) -> VersionedTable:
    """Process every report file now in ``source_dir`` and stop; run it again to pick up new files."""
    table = VersionedTable(spark, state_root)
    reader = spark.readStream.schema(SCHEMAS["daily_cases"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def each(batch: DataFrame, epoch: int) -> None:
        apply_case_batch(table, batch, f"epoch-{epoch}")

    query = (reader.parquet(source_dir).writeStream.foreachBatch(each)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()
    return table


def _location_key(df: DataFrame) -> DataFrame:
    return df.select(F.rtrim(F.col("location")).alias("_location_key")).distinct()


def _refreshed(cases: DataFrame, doses: DataFrame, old: DataFrame | None, touched: DataFrame) -> DataFrame:
    """The result table with the locations in ``touched`` computed anew."""
    def rows(df: DataFrame, how: str) -> DataFrame:
        keyed = df.withColumn("_location_key", F.rtrim(F.col("location")))
        return keyed.join(touched, "_location_key", how).drop("_location_key")

    fresh = with_vaccinated_percent(rolling_vaccinations(rows(cases, "left_semi"), rows(doses, "left_semi")))
    return fresh if old is None else rows(old, "left_anti").unionByName(fresh)


def _update_rolling(written: dict, table: VersionedTable, batch: DataFrame) -> DataFrame:
    """Refresh the locations of a delivery and those that its rows had before."""
    touched, before = _location_key(batch), table.read("data")
    if before is not None:
        touched = touched.union(_location_key(before.join(batch.select(*REPORT_KEY).distinct(), REPORT_KEY, "left_semi"))).distinct()
    return _refreshed(table.read("cases"), written["data"], table.read("result"), touched)


def apply_dose_batch(table: VersionedTable, batch: DataFrame, batch_id: str) -> bool:
    """Merge raw dose rows into the keyed state and refresh running totals of touched locations."""
    return merge_reports(table, prepare_dose_reports(batch), batch_id, derived={"result": _update_rolling})


def merge_cases(table: VersionedTable, raw_cases: DataFrame) -> None:
    """Merge case reports into the state; locations whose rows change get new running totals in the same commit."""
    new, old, doses = keyed_case_rows(raw_cases), table.read("cases"), table.read("data")
    merged = new if old is None else latest_per_key(old.unionByName(new), REPORT_KEY, "loaded_at")
    if old is None or doses is None:
        table.commit({"cases": merged})
        return
    changed = _location_key(merged.exceptAll(old).union(old.exceptAll(merged)))
    if not changed.isEmpty():
        table.commit({"cases": merged, "result": lambda written: _refreshed(written["cases"], doses, table.read("result"), changed)})


def run_vaccination_stream(spark: SparkSession, raw_cases: DataFrame, source_dir: str, state_root: str,
                           checkpoint_dir: str, max_files_per_trigger: int | None = None) -> VersionedTable:
    """Stream dose report files from ``source_dir`` against the case reports; stop when caught up.

    Each run first merges ``raw_cases`` into the state, so new case days count from then on.
    """
    table = VersionedTable(spark, state_root)
    merge_cases(table, raw_cases)
    reader = spark.readStream.schema(SCHEMAS["daily_doses"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def each(batch: DataFrame, epoch: int) -> None:
        apply_dose_batch(table, batch, f"epoch-{epoch}")

    query = (reader.parquet(source_dir).writeStream.foreachBatch(each)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()
    return table
