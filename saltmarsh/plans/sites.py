"""Jobs on monitoring sites: readings brought to the official list, the list's audit, and daily features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import daily_features, sites
from ..operators import warehouse as wh_ops
from ..sources.readers import read_readings, read_table
from ..sources.writers import TableWrite, ensure_layers, publish_tables
from . import exports, water

CORRECTED_TABLE = "source_layer.readings_site_corrected"


def site_corrected_readings(spark: SparkSession, folder: str, reach: float = 0.01) -> DataFrame:
    """Give each reading the place and lease of its registered site, so that misspelled places reach the reports.

    Stores the readings, which the warehouse load takes as they are, and apart from them those without a site.
    """
    corrected = sites.with_sites(read_readings(spark, folder), read_table(spark, folder, "station_registry"), reach)
    ensure_layers(spark)
    publish_tables(spark, {CORRECTED_TABLE: TableWrite(corrected)})
    stored = spark.table(CORRECTED_TABLE)
    publish_tables(spark, {"source_layer.readings_without_site": TableWrite(stored.where("site_id is null").drop("site_id"))})
    return stored


def station_registry_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What the warehouse and the official station list say differently about stations."""
    wh = wh_ops.build_warehouse(read_readings(spark, folder))
    return sites.registry_differences(wh, read_table(spark, folder, "station_registry"))


def station_day_features(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return the training table for bloom forecasts: a row per station and day with oxygen readings."""
    name = "destination_layer.station_day_features"
    ensure_layers(spark)
    publish_tables(spark, {name: TableWrite(daily_features.station_day_features(read_readings(spark, folder)))})
    return spark.table(name)


# ---------------------------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect).

SITE_CORRECTED_READINGS_SQL = """
WITH near AS (
  SELECT r.latitude, r.longitude,
         min_by(s, (2 * (r.latitude - s.latitude) ** 2 + (r.longitude - s.longitude) ** 2, s.site_id)) AS site
  FROM (SELECT DISTINCT CAST(latitude AS DOUBLE) * 100000 AS y, CAST(longitude AS DOUBLE) * 100000 AS x, latitude, longitude
        FROM water_readings) r, station_registry s
  WHERE 2 * round(y - CAST(s.latitude AS DOUBLE) * 100000) ** 2 + round(x - CAST(s.longitude AS DOUBLE) * 100000) ** 2 <= 1000000
  GROUP BY r.latitude, r.longitude)
SELECT coalesce(site.waterbody, r.waterbody) AS waterbody, coalesce(site.station, r.station) AS station,
       CASE WHEN site IS NULL THEN lease ELSE coalesce(CAST(site.lease_number AS VARCHAR), 'NA') END AS lease,
       coalesce(site.latitude, r.latitude) AS latitude, coalesce(site.longitude, r.longitude) AS longitude,
       deployment_period, "timestamp", sensor, depth, variable, value, units, mooring, site.site_id AS site_id
FROM water_readings r LEFT JOIN near n ON r.latitude = n.latitude AND r.longitude = n.longitude
"""
STATION_REGISTRY_AUDIT_SQL = water._with(
    "SELECT station, attribute, value, min(source) AS source, station IN (SELECT st_name FROM station WHERE st_name IS NOT NULL) "
    "AND station IN (SELECT station FROM station_registry) AS station_in_both FROM facts "
    "WHERE station IS NOT NULL AND value IS NOT NULL GROUP BY station, attribute, value HAVING count(DISTINCT source) = 1",
    "facts AS (SELECT st_name AS station, 'waterbody' AS attribute, wb_name AS value, 'warehouse' AS source "
    "FROM station JOIN waterbody ON wb_id_fk = wb_id "
    "UNION ALL SELECT st_name, 'coordinates', lc_latitude || ',' || lc_longitude, 'warehouse' FROM location JOIN station ON st_id_fk = st_id "
    "UNION ALL SELECT st_name, 'lease', CAST(ls_id AS VARCHAR), 'warehouse' FROM lease JOIN station ON st_id_fk = st_id "
    "UNION ALL SELECT station, 'waterbody', waterbody, 'registry' FROM station_registry "
    "UNION ALL SELECT station, 'coordinates', latitude || ',' || longitude, 'registry' FROM station_registry "
    "UNION ALL SELECT station, 'lease', CAST(lease_number AS VARCHAR), 'registry' FROM station_registry)"
)


def _mean_sql(variable: str, unit: str, first: int, last: int) -> str:
    of = f"FILTER (g.variable = '{variable}' AND g.units = '{unit}' AND d.day - g.day BETWEEN {last} AND {first})"
    total, rows = f"sum(CAST(g.value * 1000 AS BIGINT)) {of}", f"count(g.value) {of}"
    return f"CASE WHEN {rows} > 0 THEN CAST(sign({total}) * ((2 * abs({total}) + {rows}) // (2 * {rows})) AS BIGINT) END"


STATION_DAY_FEATURES_SQL = f"""
WITH good AS (
  SELECT *, CAST("timestamp" AS DATE) AS day, variable = 'Dissolved Oxygen' AND units IN ('percent saturation', 'mg/L') AS oxygen,
         coalesce(variable = 'Dissolved Oxygen' AND (units = 'percent saturation' AND round(value, 2) <= 27
                  OR units = 'mg/L' AND round(value, 2) <= 3), false) AS alert
  FROM ({exports.READINGS_QUARANTINE_SQL.replace("len(reasons) > 0", "len(reasons) = 0")})
  WHERE "timestamp" IS NOT NULL AND value IS NOT NULL),
days AS (SELECT waterbody, station, day, bool_or(alert) AS is_alert FROM good GROUP BY ALL HAVING bool_or(oxygen)),
found AS (
  SELECT d.waterbody, d.station, d.day,
         min(g.value) FILTER (g.variable = 'Dissolved Oxygen' AND g.units = 'percent saturation' AND d.day - g.day <= 7) AS oxygen_min_7d,
         {_mean_sql('Temperature', 'degrees Celsius', 7, 1)} AS t, {_mean_sql('Salinity', 'PSU', 7, 1)} AS s,
         {_mean_sql('Temperature', 'degrees Celsius', 14, 8)} AS before, min(d.day - g.day) FILTER (g.alert) AS days_since_alert, d.is_alert
  FROM days d LEFT JOIN good g ON d.waterbody IS NOT DISTINCT FROM g.waterbody AND d.station IS NOT DISTINCT FROM g.station AND g.day < d.day
  GROUP BY d.waterbody, d.station, d.day, d.is_alert)
SELECT waterbody, station, day, oxygen_min_7d, CAST(t * 0.001 AS DECIMAL(8,3)) AS temperature_7d,
       CAST(s * 0.001 AS DECIMAL(8,3)) AS salinity_7d, CAST((t - before) * 0.001 AS DECIMAL(9,3)) AS temperature_change,
       CAST(days_since_alert AS INT) AS days_since_alert, is_alert
FROM found
"""
