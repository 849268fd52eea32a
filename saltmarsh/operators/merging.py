"""Merging waterbodies that a stored warehouse holds under several spellings.

Stations, locations and deployments are found by name or coordinates alone, so each spelling of a waterbody has its
own copy of them, and every reading is stored once per copy. Merging goes from parents to children: rows are
referred to the members that remain, and rows that are then alike become one. The facts of a deployment that
is merged into another repeat the other's, so they are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .increments import MEMBERS, with_rows
from .keys import lookup_join, pin
from .warehouse import COMBINATION_COLUMNS, Warehouse

MERGED_TABLES = ["waterbody", "station", "lease", "location", "deployment", "measurement"]


def _referred(rows: DataFrame, column: str, moved: DataFrame) -> DataFrame:
    """The rows with the keys in ``column`` that were merged (``old``) replaced by those that remain (``new``)."""
    found = lookup_join(rows, moved, rows[column] == moved["old"], "left")
    return found.withColumn(column, F.coalesce("new", column).cast(rows.schema[column].dataType)).select(*rows.columns)


def _alike(name: str, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Of members that are alike the one with the least key, and which keys (``old``) it replaces (``new``)."""
    key, columns = MEMBERS[name]
    grouped = pin(rows.withColumn("_stays", F.min(key).over(Window.partitionBy(*columns))))
    moved = grouped.where(F.col(key) != F.col("_stays")).select(F.col(key).alias("old"), F.col("_stays").alias("new"))
    return grouped.where(F.col(key) == F.col("_stays")).drop("_stays"), moved


def merge_waterbodies(stored: Warehouse, spellings: DataFrame) -> Warehouse:
    """Merge waterbodies into those of their standard names (``raw_name``, ``standard_name``), with all that depends on them.

    Rows that remain keep their keys. A waterbody whose standard name the warehouse lacks stays as it is.
    """
    ids = stored.waterbody.select(F.col("wb_id").alias("new"), F.col("wb_name").alias("standard_name"))
    moved = pin(stored.waterbody.join(spellings.where("raw_name <> standard_name"), F.col("wb_name") == F.col("raw_name"))
                .join(ids, "standard_name").select(F.col("wb_id").alias("old"), "new"))
    tables = {"waterbody": stored.waterbody.join(moved, F.col("wb_id") == F.col("old"), "left_anti")}
    tables["station"], moved = _alike("station", _referred(stored.station, "wb_id_fk", moved))
    tables["lease"] = _referred(stored.lease, "st_id_fk", moved).distinct()
    tables["location"], moved = _alike("location", _referred(stored.location, "st_id_fk", moved))
    tables["deployment"], moved = _alike("deployment", _referred(stored.deployment, "lc_id_fk", moved))
    facts = lookup_join(stored.measurement, moved, F.col("dpl_id_fk") == F.col("old"), "left_anti")
    return with_rows(stored, **tables, measurement_rows=facts.drop("mes_id"), _numbered=facts)


def merged_combinations(combinations: DataFrame) -> DataFrame:
    """Distinct combinations of dimension values again, after names in them were changed."""
    return combinations.groupBy(*COMBINATION_COLUMNS).agg(F.sum("_rows").alias("_rows"))
