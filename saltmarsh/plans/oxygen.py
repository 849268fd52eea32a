"""Oxygen episodes, their water temperatures and a forecast, each over a folder of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ..operators import episodes
from ..sources.readers import read_readings
from . import water


def oxygen_exceedance_durations(spark: SparkSession, folder: str, max_pct: float = 75) -> DataFrame:
    """Start, end, length and minimum of every low-oxygen run, to tell short dips from long episodes."""
    return episodes.low_oxygen_runs(water.all_readings(spark, folder), max_pct)


def bloom_alert_temperatures(spark: SparkSession, folder: str) -> DataFrame:
    """Alert readings with the water temperature at their place, to relate blooms to warm water."""
    return episodes.alert_temperatures(water.all_readings(spark, folder))


def bloom_alert_forecast(spark: SparkSession, folder: str, start: date = date(2022, 1, 1)) -> DataFrame:
    """Daily probability of an algae-bloom alert per station, learned from the days before ``start``."""
    return episodes.alert_forecast(read_readings(spark, folder), start)


# ---------------------------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect).

OXYGEN_EXCEEDANCE_DURATIONS_SQL = water._with(
    "SELECT wb_name, st_name, sns_id, dpl_start_date, dpl_end_date, min(t) AS run_start, max(t) AS run_end, "
    "count(*) AS n_points, min(v) AS min_value, CAST(epoch(max(t)) - epoch(min(t)) AS BIGINT) AS duration_seconds "
    "FROM marked WHERE v <= 75 GROUP BY wb_name, st_name, sns_id, dpl_start_date, dpl_end_date, higher",
    "points AS (SELECT wb_name, st_name, sns_id, dpl_start_date, dpl_end_date, mes_timestamp AS t, min(mes_value) AS v "
    "FROM readings WHERE var_name = 'Dissolved Oxygen' AND u_name = 'percent saturation' AND mes_value IS NOT NULL "
    "AND mes_timestamp IS NOT NULL GROUP BY ALL), "
    "marked AS (SELECT *, sum(CASE WHEN v > 75 THEN 1 ELSE 0 END) OVER (PARTITION BY wb_name, st_name, sns_id, "
    "dpl_start_date, dpl_end_date ORDER BY t) AS higher FROM points)"
)
BLOOM_ALERT_TEMPERATURES_SQL = water._with(
    "SELECT a.wb_name, a.st_name, a.dpt_value_mt, a.u_name, a.mes_value AS alert_value, a.mes_timestamp AS alert_time, "
    "t.at AS temperature_time, t.temperature FROM alerts a ASOF LEFT JOIN warm t ON a.wb_name = t.wb_name "
    "AND a.st_name = t.st_name AND a.dpt_value_mt = t.dpt_value_mt AND a.mes_timestamp >= t.at",
    "alerts AS (SELECT * FROM readings WHERE var_name = 'Dissolved Oxygen' AND "
    "((u_name = 'percent saturation' AND mes_value <= 27) OR (u_name = 'mg/L' AND mes_value <= 3))), "
    "warm AS (SELECT wb_name, st_name, dpt_value_mt, mes_timestamp AS at, max(mes_value) AS temperature FROM readings "
    "WHERE var_name = 'Temperature' AND u_name = 'degrees Celsius' AND mes_value IS NOT NULL "
    "AND mes_timestamp IS NOT NULL GROUP BY ALL)"
)
