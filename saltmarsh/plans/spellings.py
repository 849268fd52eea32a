"""Bringing the waterbodies of a stored warehouse to one spelling each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import merging, reports, screening
from ..operators import warehouse as wh_ops
from ..operators.keys import pin
from ..sources.loads import counted_loads, loaded_table, publish_load
from . import exports, jobs, water

NOTE = "waterbody spellings merged"


def merge_stored_spellings(spark: SparkSession) -> DataFrame:
    """Merge the waterbodies of the stored warehouse that differ in spelling only; returns its all-readings view.

    All tables, the stored readings and alerts among them, change at once and then equal those of an export with
    standard names, but for generated keys. Members and facts that remain keep their keys; indicators and alerts are
    derived anew. A stored snapshot follows. Where every waterbody has one spelling, nothing is written.
    """
    loads, before = counted_loads(spark), jobs.stored_warehouse(spark)
    raw, combinations = (loaded_table(spark, name, loads.tables[name]) for name in (jobs.RAW_TABLE, jobs.COMBINATIONS_TABLE))
    spellings = pin(screening.spelling_map(combinations, rows="_rows"))
    if spellings.where("raw_name <> standard_name").isEmpty():
        return reports.all_readings(before)
    wh, raw = merging.merge_waterbodies(before, spellings), screening.with_standard_names(raw, spellings)
    tables = {jobs.RAW_TABLE: raw, jobs.CLEANSED_TABLE: wh_ops.cleanse_readings(raw),
              jobs.COMBINATIONS_TABLE: merging.merged_combinations(screening.with_standard_names(combinations, spellings))}
    tables |= {f"destination_layer.{name}": wh.table(name) for name in merging.MERGED_TABLES}
    if "destination_layer.indicant" in loads.tables:
        indicant, last = reports.low_oxygen_indicators(wh)
        tables |= {"destination_layer.indicant": indicant, "destination_layer.alert": reports.hypoxia_alerts(wh, after_id=last)[0]}
    publish_load(spark, tables, note=NOTE)
    after = jobs.stored_warehouse(spark)
    if spark.catalog.tableExists(jobs.SNAPSHOT_PARTITIONS):
        jobs.refresh_snapshot(spark, after, source=NOTE, root=loads.root)
    return reports.all_readings(after)


def merge_waterbody_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Load the folder's readings, merge the spellings of their waterbodies, and return all readings."""
    jobs.warehouse_of(spark, folder)
    return merge_stored_spellings(spark)


# What the merged warehouse shows (DuckDB dialect): the all-readings view of readings with standard names.
MERGE_WATERBODY_SPELLINGS_SQL = f"""
WITH water_readings AS (
  SELECT r.* REPLACE (m.standard_name AS waterbody)
  FROM water_readings r LEFT JOIN ({exports.WATERBODY_SPELLING_MAP_SQL}) m ON r.waterbody = m.raw_name)
SELECT * FROM ({water.ALL_READINGS_SQL})
"""
