"""Exports as they arrive: loading them from CSV and text files, and screening readings before a load.

Each job writes its result as a table; a load that fails leaves the table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import screening
from ..operators.keys import pin
from ..sources import readers, schemas
from ..sources.writers import TableWrite, ensure_layers, publish_tables

POSTS_SOURCE = {"posts_source": "Comment and post exports exactly as delivered"}
ROSTER_SOURCE = {"roster_source": "Staff lists exactly as delivered"}


def load_readings_files(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Load the sensor export from CSV files into the raw layer and return its rows."""
    ensure_layers(spark)
    publish_tables(spark, {"source_layer.readings_raw": TableWrite(readers.read_readings_csv(spark, path))}, root)
    return spark.table("source_layer.readings_raw")


def load_social_files(spark: SparkSession, comments_path: str, posts_path: str, root: str | None = None) -> DataFrame:
    """Load the comment and post exports from CSV files into a table each; returns the comments."""
    ensure_layers(spark, POSTS_SOURCE)
    publish_tables(spark, {
        "posts_source.comments": TableWrite(readers.read_posts_csv(spark, comments_path, schemas.COMMENTS)),
        "posts_source.posts": TableWrite(readers.read_posts_csv(spark, posts_path, schemas.POSTS)),
    }, root)
    return spark.table("posts_source.comments")


def load_roster_file(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Load a staff list from its text file into a table, its lines numbered in file order."""
    ensure_layers(spark, ROSTER_SOURCE)
    publish_tables(spark, {"roster_source.roster_lines": TableWrite(readers.read_roster_lines(spark, path))}, root)
    return spark.table("roster_source.roster_lines")


def readings_quarantine(spark: SparkSession, folder: str, limits=screening.VALUE_LIMITS) -> DataFrame:
    """Set bad readings apart with the rules they break, and store the others for the warehouse load."""
    marked = screening.with_reasons(readers.read_readings(spark, folder), limits)
    good = F.size("reasons") == 0
    ensure_layers(spark)
    publish_tables(spark, {"source_layer.readings_accepted": TableWrite(marked.where(good).drop("reasons")),
                           "source_layer.readings_quarantined": TableWrite(marked.where(~good))})
    return spark.table("source_layer.readings_quarantined")


def waterbody_spelling_map(spark: SparkSession, folder: str) -> DataFrame:
    """Map waterbody names to one standard spelling, and store the readings under those names."""
    raw = readers.read_readings(spark, folder)
    spellings = pin(screening.spelling_map(raw))
    ensure_layers(spark)
    publish_tables(spark, {"source_layer.readings_standard_names": TableWrite(screening.with_standard_names(raw, spellings))})
    return spellings


# ---------------------------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect).

READINGS_QUARANTINE_SQL = r"""
WITH parts AS (
  SELECT *, split_part(deployment_period, ' to ', 1) AS a, split_part(deployment_period, ' to ', 2) AS b FROM water_readings),
marked AS (
  SELECT * EXCLUDE (a, b), list_filter([
    CASE WHEN deployment_period IS NOT NULL AND NOT (regexp_full_match(a, '\d{4}-\d{2}-\d{2}') AND TRY_CAST(a AS DATE) IS NOT NULL
      AND regexp_full_match(b, '\d{4}-\d{2}-\d{2}') AND TRY_CAST(b AS DATE) IS NOT NULL) THEN 'period' END,
    CASE WHEN sensor IS NOT NULL AND TRY_CAST(split_part(sensor, '-', 2) AS BIGINT) IS NULL THEN 'serial' END,
    CASE WHEN lease <> 'NA' AND TRY_CAST(lease AS BIGINT) IS NULL THEN 'lease' END,
    CASE WHEN (units = 'degrees Celsius' AND value NOT BETWEEN -20 AND 50)
      OR (units = 'percent saturation' AND value NOT BETWEEN 0 AND 300) OR (units = 'mg/L' AND value NOT BETWEEN 0 AND 30)
      OR (units = 'PSU' AND value NOT BETWEEN 0 AND 45) OR (units = 'm' AND value NOT BETWEEN -5 AND 500) THEN 'value' END
  ], lambda x: x IS NOT NULL) AS reasons FROM parts)
SELECT * FROM marked WHERE len(reasons) > 0
"""
WATERBODY_SPELLING_MAP_SQL = r"""
WITH names AS (
  SELECT waterbody AS raw_name, count(*) AS n_readings,
         regexp_replace(lower(waterbody), '[^\p{L}\p{Nd}]', '', 'g') AS letters
  FROM water_readings WHERE waterbody IS NOT NULL GROUP BY waterbody)
SELECT raw_name, first_value(raw_name) OVER (PARTITION BY letters, CASE WHEN letters = '' THEN raw_name END
       ORDER BY n_readings DESC, raw_name) AS standard_name, n_readings
FROM names
"""
