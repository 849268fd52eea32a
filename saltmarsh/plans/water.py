"""Water-quality jobs over a folder of input tables, each ``(spark, folder) -> DataFrame``.

Every job reads ``water_readings`` from the folder, so its work grows with the export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import integrity, reports
from ..operators import warehouse as wh_ops
from ..sources.readers import read_readings


def _warehouse(spark: SparkSession, folder: str) -> wh_ops.Warehouse:
    return wh_ops.build_warehouse(read_readings(spark, folder))


def cleanse_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed layer: dates from the deployment period, model and serial from the sensor label."""
    return wh_ops.cleanse_readings(read_readings(spark, folder))


def readings_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that would fail cleansing, per rule, with the smallest offending value."""
    return wh_ops.readings_validation_report(read_readings(spark, folder))


def _sources(spark: SparkSession, folder: str, name: str) -> wh_ops.DimensionSources:
    return wh_ops.DimensionSources(read_readings(spark, folder), [name])


def waterbody_dim(spark: SparkSession, folder: str) -> DataFrame:
    return wh_ops.waterbody_dim(_sources(spark, folder, "waterbody"))[0]


def mooring_dim(spark: SparkSession, folder: str) -> DataFrame:
    return wh_ops.mooring_dim(_sources(spark, folder, "mooring"))[0]


def model_dim(spark: SparkSession, folder: str) -> DataFrame:
    return wh_ops.model_dim(_sources(spark, folder, "model"))[0]


def variable_dim(spark: SparkSession, folder: str) -> DataFrame:
    return wh_ops.variable_dim(_sources(spark, folder, "variable"))[0]


def unit_dim(spark: SparkSession, folder: str) -> DataFrame:
    return wh_ops.unit_dim(_sources(spark, folder, "unit"))[0]


def depth_dim(spark: SparkSession, folder: str) -> DataFrame:
    return wh_ops.depth_dim(_sources(spark, folder, "depth"))[0]


def station_dim(spark: SparkSession, folder: str) -> DataFrame:
    src = _sources(spark, folder, "station")
    wb, n_wb = wh_ops.waterbody_dim(src)
    return wh_ops.station_dim(src, wb, n_wb)[0]


def lease_dim(spark: SparkSession, folder: str) -> DataFrame:
    src = _sources(spark, folder, "lease")
    wb, n_wb = wh_ops.waterbody_dim(src)
    st, n_st = wh_ops.station_dim(src, wb, n_wb)
    return wh_ops.lease_dim(src, st, n_st)


def location_dim(spark: SparkSession, folder: str) -> DataFrame:
    src = _sources(spark, folder, "location")
    wb, n_wb = wh_ops.waterbody_dim(src)
    st, n_st = wh_ops.station_dim(src, wb, n_wb)
    return wh_ops.location_dim(src, st, n_st)[0]


def deployment_dim(spark: SparkSession, folder: str) -> DataFrame:
    src = _sources(spark, folder, "deployment")
    wb, n_wb = wh_ops.waterbody_dim(src)
    st, n_st = wh_ops.station_dim(src, wb, n_wb)
    loc, n_lc = wh_ops.location_dim(src, st, n_st)
    mo, n_mo = wh_ops.mooring_dim(src)
    return wh_ops.deployment_dim(src, loc, n_lc, mo, n_mo)[0]


def sensor_dim(spark: SparkSession, folder: str) -> DataFrame:
    src = _sources(spark, folder, "sensor")
    model, n_m = wh_ops.model_dim(src)
    return wh_ops.sensor_dim(src, model, n_m)


def measurement_fact(spark: SparkSession, folder: str) -> DataFrame:
    return _warehouse(spark, folder).measurement


def all_readings(spark: SparkSession, folder: str) -> DataFrame:
    return reports.all_readings(_warehouse(spark, folder))


def all_deployments(spark: SparkSession, folder: str) -> DataFrame:
    return reports.all_deployments(_warehouse(spark, folder))


def deployments_per_waterbody(spark: SparkSession, folder: str) -> DataFrame:
    return reports.deployments_per_waterbody(_warehouse(spark, folder))


def _readings_of(spark: SparkSession, folder: str, waterbodies: list[str], variable: str) -> DataFrame:
    """All readings, from a raw scan that skips what can't belong to the waterbodies and the variable."""
    wh = _warehouse(spark, folder)
    return reports.all_readings(wh_ops.narrowed(wh, waterbodies, variable))


def slice_readings(spark: SparkSession, folder: str, waterbody: str = "St. Margarets Bay",
                   variable: str = "Temperature", year: int = 2018) -> DataFrame:
    return reports.slice_readings(_readings_of(spark, folder, [waterbody], variable), waterbody, variable, year)


def avg_by_depth(spark: SparkSession, folder: str, waterbody: str = "St. Margarets Bay",
                 variable: str = "Temperature", year: int = 2018) -> DataFrame:
    return reports.avg_by_depth(_readings_of(spark, folder, [waterbody], variable), waterbody, variable, year)


def compare_by_depth(spark: SparkSession, folder: str, a: str = "St. Margarets Bay", b: str = "Shad Bay",
                     variable: str = "Temperature") -> DataFrame:
    return reports.compare_by_depth(_readings_of(spark, folder, [a, b], variable), a, b, variable)


def depth_profiles_all(spark: SparkSession, folder: str) -> DataFrame:
    return reports.depth_profiles_all(reports.all_readings(_warehouse(spark, folder)))


def reading_years_covered(spark: SparkSession, folder: str) -> DataFrame:
    return reports.reading_years_covered(reports.all_readings(_warehouse(spark, folder)))


def low_oxygen_indicators(spark: SparkSession, folder: str) -> DataFrame:
    return reports.low_oxygen_indicators(_warehouse(spark, folder))[0]


def hypoxia_alerts(spark: SparkSession, folder: str) -> DataFrame:
    wh = _warehouse(spark, folder)
    return reports.hypoxia_alerts(wh, after_id=reports.indicator_rows(wh).count())[0]


def indicators_with_alerts(spark: SparkSession, folder: str, only_indicators: bool = False) -> DataFrame:
    wh = _warehouse(spark, folder)
    indicant, n_ind = reports.low_oxygen_indicators(wh)
    return reports.indicators(indicant, reports.hypoxia_alerts(wh, after_id=n_ind)[0], only_indicators)


def bloom_locations(spark: SparkSession, folder: str) -> DataFrame:
    wh = _warehouse(spark, folder)
    return reports.bloom_locations(wh, reports.alert_rows(wh))


def alerts_per_waterbody(spark: SparkSession, folder: str) -> DataFrame:
    wh = _warehouse(spark, folder)
    return reports.alerts_per_waterbody(reports.bloom_locations(wh, reports.alert_rows(wh)))


def deployment_reading_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.deployment_reading_counts(_warehouse(spark, folder))


def monthly_oxygen_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly oxygen-saturation summary per waterbody: counts, extremes, exact mean, low and hypoxic."""
    return reports.monthly_oxygen_summary(reports.all_readings(_warehouse(spark, folder)))


def deployment_period_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per deployment, whether its period overlaps, follows or leaves a gap after earlier ones at its location."""
    return reports.deployment_period_overlaps(_warehouse(spark, folder))


def station_lease_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw (station, lease) pairs, to check the lease table against its source."""
    return integrity.distinct_values(read_readings(spark, folder), "station", "lease")


def station_coordinate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw (station, latitude, longitude), to check the location table against its source."""
    return integrity.distinct_values(read_readings(spark, folder), "station", "latitude", "longitude")


def approx_distinct_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct sensor labels per waterbody (HyperLogLog++, 1% relative standard error)."""
    return integrity.approx_distinct_per_group(read_readings(spark, folder), "waterbody", "sensor")


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    wh = _warehouse(spark, folder)
    return integrity.load_reconciliation(wh.cleansed, wh.measurement_rows)


def sensor_label_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_readings(spark, folder)
    wh = wh_ops.build_warehouse(raw)
    return integrity.sensor_label_roundtrip(wh, raw)


def primary_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.primary_key_violations(_warehouse(spark, folder))


def foreign_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    wh = _warehouse(spark, folder)
    indicant, _ = reports.low_oxygen_indicators(wh)
    return integrity.foreign_key_violations(wh, indicant)


def readings_preview(spark: SparkSession, folder: str, n: int = 5, offset: int = 0) -> DataFrame:
    """A page of raw readings ordered by all columns (NULL last)."""
    return integrity.preview(read_readings(spark, folder), n=n, offset=offset)


# ---------------------------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect) stating what the warehouse queries return, over the input tables
# registered as views under their own names. Every result is ordered only where the query promises
# an order; numbering follows the documented key order with NULLs last.

WAREHOUSE_SQL_TABLES = """
cleansed AS (
  SELECT waterbody, station,
    CASE WHEN lease IS NULL OR lease = 'NA' THEN NULL ELSE CAST(lease AS BIGINT) END AS lease,
    latitude, longitude,
    CAST(split_part(deployment_period, ' to ', 1) AS DATE) AS deployment_start,
    CAST(split_part(deployment_period, ' to ', 2) AS DATE) AS deployment_end,
    "timestamp",
    CAST(split_part(sensor, '-', 2) AS BIGINT) AS sns_id,
    split_part(sensor, '-', 1) AS sns_name,
    depth, variable, value, units, mooring
  FROM water_readings),
waterbody AS (
  SELECT CAST(row_number() OVER (ORDER BY wb_name NULLS LAST) AS BIGINT) AS wb_id, wb_name
  FROM (SELECT DISTINCT waterbody AS wb_name FROM water_readings)),
mooring AS (
  SELECT CAST(row_number() OVER (ORDER BY mo_type NULLS LAST) AS INT) AS mo_id, mo_type
  FROM (SELECT DISTINCT mooring AS mo_type FROM water_readings)),
model AS (
  SELECT CAST(row_number() OVER (ORDER BY m_name NULLS LAST) AS INT) AS m_id, m_name
  FROM (SELECT DISTINCT split_part(sensor, '-', 1) AS m_name FROM water_readings)),
variable AS (
  SELECT CAST(row_number() OVER (ORDER BY var_name NULLS LAST) AS INT) AS var_id, var_name
  FROM (SELECT DISTINCT variable AS var_name FROM water_readings)),
unit AS (
  SELECT CAST(row_number() OVER (ORDER BY u_name NULLS LAST) AS INT) AS u_id, u_name
  FROM (SELECT DISTINCT units AS u_name FROM water_readings)),
depth AS (
  SELECT CAST(row_number() OVER (ORDER BY depth NULLS LAST) AS INT) AS dpt_id,
         CAST(round(depth, 2) AS DECIMAL(8,2)) AS dpt_value_mt
  FROM (SELECT DISTINCT depth FROM water_readings)),
station AS (
  SELECT CAST(row_number() OVER (ORDER BY wb_id_fk NULLS LAST, st_name NULLS LAST) AS BIGINT) AS st_id, wb_id_fk, st_name
  FROM (SELECT DISTINCT w.wb_id AS wb_id_fk, r.station AS st_name
        FROM water_readings r JOIN waterbody w ON r.waterbody = w.wb_name)),
lease AS (
  SELECT DISTINCT CAST(r.lease AS BIGINT) AS ls_id, s.st_id AS st_id_fk
  FROM water_readings r JOIN station s ON r.station = s.st_name
  WHERE r.lease IS NOT NULL AND r.lease <> 'NA'),
location AS (
  SELECT CAST(row_number() OVER (ORDER BY st_id_fk NULLS LAST, lc_latitude NULLS LAST, lc_longitude NULLS LAST) AS BIGINT) AS lc_id,
         st_id_fk, lc_latitude, lc_longitude
  FROM (SELECT DISTINCT s.st_id AS st_id_fk, CAST(r.latitude AS DECIMAL(8,5)) AS lc_latitude,
               CAST(r.longitude AS DECIMAL(8,5)) AS lc_longitude
        FROM water_readings r JOIN station s ON r.station = s.st_name)),
deployment AS (
  SELECT CAST(row_number() OVER (ORDER BY lc_id_fk NULLS LAST, mo_id_fk NULLS LAST, dpl_start_date NULLS LAST,
                                 dpl_end_date NULLS LAST) AS BIGINT) AS dpl_id, lc_id_fk, mo_id_fk, dpl_start_date, dpl_end_date
  FROM (SELECT DISTINCT l.lc_id AS lc_id_fk, m.mo_id AS mo_id_fk, c.deployment_start AS dpl_start_date,
               c.deployment_end AS dpl_end_date
        FROM cleansed c
        JOIN location l ON c.latitude = l.lc_latitude AND c.longitude = l.lc_longitude
        JOIN mooring m ON c.mooring = m.mo_type)),
sensor AS (
  SELECT DISTINCT c.sns_id, CAST(m.m_id AS BIGINT) AS m_id_fk
  FROM (SELECT DISTINCT sns_id, sns_name FROM cleansed) c JOIN model m ON c.sns_name = m.m_name),
fact_rows AS (
  SELECT dl.dpl_id AS dpl_id_fk, c.sns_id AS sns_id_fk, v.var_id AS var_id_fk, u.u_id AS u_id_fk,
         CAST(dp.dpt_id AS BIGINT) AS dpt_id_fk, CAST(round(c.value, 2) AS DECIMAL(8,2)) AS mes_value,
         c."timestamp" AS mes_timestamp
  FROM cleansed c
  JOIN (SELECT d.dpl_id, l.lc_latitude, l.lc_longitude, d.dpl_start_date, d.dpl_end_date
        FROM deployment d JOIN location l ON d.lc_id_fk = l.lc_id) dl
    ON c.latitude = dl.lc_latitude AND c.longitude = dl.lc_longitude
   AND c.deployment_start = dl.dpl_start_date AND c.deployment_end = dl.dpl_end_date
  JOIN variable v ON c.variable = v.var_name
  JOIN unit u ON c.units = u.u_name
  JOIN depth dp ON c.depth = dp.dpt_value_mt),
readings AS (
  SELECT w.wb_name, st.st_name, l.lc_latitude, l.lc_longitude, mo.mo_type, d.dpl_start_date, d.dpl_end_date,
         f.sns_id_fk AS sns_id, md.m_name, dp.dpt_value_mt, v.var_name, u.u_name, f.mes_value, f.mes_timestamp,
         f.u_id_fk
  FROM fact_rows f
  JOIN depth dp ON f.dpt_id_fk = dp.dpt_id
  JOIN unit u ON f.u_id_fk = u.u_id
  JOIN variable v ON f.var_id_fk = v.var_id
  JOIN sensor s ON f.sns_id_fk = s.sns_id
  JOIN model md ON s.m_id_fk = md.m_id
  JOIN deployment d ON f.dpl_id_fk = d.dpl_id
  JOIN mooring mo ON d.mo_id_fk = mo.mo_id
  JOIN location l ON d.lc_id_fk = l.lc_id
  JOIN station st ON l.st_id_fk = st.st_id
  JOIN waterbody w ON st.wb_id_fk = w.wb_id),
indicant AS (
  SELECT CAST(row_number() OVER (ORDER BY ind_timestamp NULLS LAST, lc_id_fk NULLS LAST, u_id_fk NULLS LAST,
                                 ind_value_p NULLS LAST) AS BIGINT) AS ind_id, *
  FROM (SELECT l.lc_id AS lc_id_fk, r.u_id_fk, 'below avg DO' AS ind_type, r.mes_value AS ind_value_p,
               r.mes_timestamp AS ind_timestamp
        FROM readings r JOIN location l ON r.lc_latitude = l.lc_latitude AND r.lc_longitude = l.lc_longitude
        WHERE r.var_name = 'Dissolved Oxygen' AND r.u_name = 'percent saturation' AND r.mes_value <= 75)),
alert AS (
  SELECT CAST((SELECT count(*) FROM indicant) + row_number() OVER (ORDER BY ind_timestamp NULLS LAST, lc_id_fk NULLS LAST,
                                 u_id_fk NULLS LAST, ind_value_p NULLS LAST) AS BIGINT) AS ind_id, *
  FROM (SELECT l.lc_id AS lc_id_fk, r.u_id_fk, 'hypoxia' AS ind_type, r.mes_value AS ind_value_p,
               r.mes_timestamp AS ind_timestamp, 'algae bloom' AS al_type
        FROM readings r JOIN location l ON r.lc_latitude = l.lc_latitude AND r.lc_longitude = l.lc_longitude
        WHERE r.var_name = 'Dissolved Oxygen'
          AND ((r.u_name = 'percent saturation' AND r.mes_value <= 27) OR (r.u_name = 'mg/L' AND r.mes_value <= 3)))),
blooms AS (
  SELECT w.wb_name, st.st_name, l.lc_latitude, l.lc_longitude, a.al_type AS alert, a.ind_type AS indicant,
         a.ind_value_p AS value, a.ind_timestamp AS alert_time
  FROM alert a JOIN location l ON a.lc_id_fk = l.lc_id JOIN station st ON l.st_id_fk = st.st_id
  JOIN waterbody w ON st.wb_id_fk = w.wb_id
  WHERE a.u_id_fk IN (SELECT u_id FROM unit))
"""

READINGS_COLUMNS_SQL = ("wb_name, st_name, lc_latitude, lc_longitude, mo_type, dpl_start_date, dpl_end_date, sns_id, "
                        "m_name, dpt_value_mt, var_name, u_name, mes_value, mes_timestamp")


def _exact_mean_sql(col: str) -> str:
    """Exact mean of a two-decimal column, rounded half away from zero, in integer arithmetic."""
    s = f"sum(CAST({col} * 100 AS HUGEINT))"
    n = f"count({col})"
    return (f"CASE WHEN {n} = 0 THEN NULL ELSE CAST(sign({s}) * ((2 * abs({s}) + {n}) // (2 * {n})) AS DECIMAL(20,0)) "
            f"/ 100 END")


def _with(body: str, ctes: str = "") -> str:
    extra = f",\n{ctes}" if ctes else ""
    return f"WITH {WAREHOUSE_SQL_TABLES.strip()}{extra}\n{body}"


CLEANSE_READINGS_SQL = _with("SELECT * FROM cleansed")
WATERBODY_DIM_SQL = _with("SELECT * FROM waterbody")
MOORING_DIM_SQL = _with("SELECT * FROM mooring")
MODEL_DIM_SQL = _with("SELECT * FROM model")
VARIABLE_DIM_SQL = _with("SELECT * FROM variable")
UNIT_DIM_SQL = _with("SELECT * FROM unit")
DEPTH_DIM_SQL = _with("SELECT * FROM depth")
STATION_DIM_SQL = _with("SELECT * FROM station")
LEASE_DIM_SQL = _with("SELECT * FROM lease")
LOCATION_DIM_SQL = _with("SELECT * FROM location")
DEPLOYMENT_DIM_SQL = _with("SELECT * FROM deployment")
SENSOR_DIM_SQL = _with("SELECT * FROM sensor")
MEASUREMENT_FACT_SQL = _with(
    "SELECT CAST(row_number() OVER (ORDER BY mes_timestamp NULLS LAST, dpl_id_fk NULLS LAST, sns_id_fk NULLS LAST, "
    "var_id_fk NULLS LAST, u_id_fk NULLS LAST, dpt_id_fk NULLS LAST, mes_value NULLS LAST) AS BIGINT) AS mes_id, * FROM fact_rows"
)
ALL_READINGS_SQL = _with(f"SELECT {READINGS_COLUMNS_SQL} FROM readings")
ALL_DEPLOYMENTS_SQL = _with(
    "SELECT w.wb_name, s.st_name, l.lc_latitude, l.lc_longitude, d.dpl_id FROM deployment d "
    "JOIN location l ON d.lc_id_fk = l.lc_id JOIN station s ON l.st_id_fk = s.st_id JOIN waterbody w ON s.wb_id_fk = w.wb_id"
)
DEPLOYMENTS_PER_WATERBODY_SQL = _with(
    "SELECT w.wb_name, count(*) AS nr_deployments FROM deployment d JOIN location l ON d.lc_id_fk = l.lc_id "
    "JOIN station s ON l.st_id_fk = s.st_id JOIN waterbody w ON s.wb_id_fk = w.wb_id GROUP BY w.wb_name"
)
SLICE_READINGS_SQL = _with(
    f"SELECT {READINGS_COLUMNS_SQL} FROM readings WHERE wb_name = 'St. Margarets Bay' AND var_name = 'Temperature' "
    "AND mes_timestamp >= TIMESTAMP '2018-01-01' AND mes_timestamp < TIMESTAMP '2019-01-01'"
)
AVG_BY_DEPTH_SQL = _with(
    f"SELECT dpt_value_mt, CAST({_exact_mean_sql('mes_value')} AS DECIMAL(8,2)) AS avg_value FROM readings "
    "WHERE wb_name = 'St. Margarets Bay' AND var_name = 'Temperature' "
    "AND mes_timestamp >= TIMESTAMP '2018-01-01' AND mes_timestamp < TIMESTAMP '2019-01-01' GROUP BY dpt_value_mt"
)
COMPARE_BY_DEPTH_SQL = _with(
    "SELECT a.dpt_value_mt, a.v AS avg_temp_2018_st_margaret_bay, b.v AS avg_temp_2018_shad_bay, "
    "CAST(abs(a.v - b.v) AS DECIMAL(8,2)) AS temp_difference, "
    "CASE WHEN a.v < b.v THEN 'Shad Bay' WHEN a.v > b.v THEN 'St Margaret Bay' WHEN a.v = b.v THEN 'same temperature' END "
    "AS higher_temp_in FROM a JOIN b ON a.dpt_value_mt = b.dpt_value_mt ORDER BY a.dpt_value_mt DESC",
    "a AS (SELECT dpt_value_mt, CAST(" + _exact_mean_sql("mes_value") + " AS DECIMAL(8,2)) AS v FROM readings "
    "WHERE wb_name = 'St. Margarets Bay' AND var_name = 'Temperature' AND mes_timestamp >= TIMESTAMP '2018-01-01' "
    "AND mes_timestamp < TIMESTAMP '2019-01-01' GROUP BY dpt_value_mt), "
    "b AS (SELECT dpt_value_mt, CAST(" + _exact_mean_sql("mes_value") + " AS DECIMAL(8,2)) AS v FROM readings "
    "WHERE wb_name = 'Shad Bay' AND var_name = 'Temperature' AND mes_timestamp >= TIMESTAMP '2018-01-01' "
    "AND mes_timestamp < TIMESTAMP '2019-01-01' GROUP BY dpt_value_mt)"
)
DEPTH_PROFILES_ALL_SQL = _with(
    f"SELECT wb_name, var_name, CAST(year(mes_timestamp) AS INT) AS year, dpt_value_mt, count(*) AS n_readings, "
    f"CAST({_exact_mean_sql('mes_value')} AS DECIMAL(8,2)) AS avg_value FROM readings WHERE mes_timestamp IS NOT NULL "
    "GROUP BY ALL"
)
READING_YEARS_COVERED_SQL = _with("SELECT DISTINCT CAST(year(mes_timestamp) AS INT) AS year FROM readings")
LOW_OXYGEN_INDICATORS_SQL = _with("SELECT * FROM indicant")
HYPOXIA_ALERTS_SQL = _with("SELECT * FROM alert")
INDICATORS_WITH_ALERTS_SQL = _with(
    "SELECT * FROM indicant UNION ALL SELECT ind_id, lc_id_fk, u_id_fk, ind_type, ind_value_p, ind_timestamp FROM alert"
)
OXYGEN_ALERT_JOB_SQL = _with("SELECT *, CAST(NULL AS VARCHAR) AS al_type FROM indicant UNION ALL SELECT * FROM alert")
BLOOM_LOCATIONS_SQL = _with("SELECT * FROM blooms")
ALERTS_PER_WATERBODY_SQL = _with(
    "SELECT wb_name, st_name, count(*) AS n_alerts, min(alert_time) AS first_alert, max(alert_time) AS last_alert, "
    "min(value) AS min_value FROM blooms GROUP BY wb_name, st_name"
)
DEPLOYMENT_READING_COUNTS_SQL = _with(
    "SELECT d.dpl_id, w.wb_name, s.st_name, count(f.dpl_id_fk) AS n_readings, min(f.mes_timestamp) AS first_reading, "
    "max(f.mes_timestamp) AS last_reading, "
    "count(CASE WHEN CAST(f.mes_timestamp AS DATE) < d.dpl_start_date OR CAST(f.mes_timestamp AS DATE) > d.dpl_end_date "
    "THEN 1 END) AS n_outside "
    "FROM deployment d JOIN location l ON d.lc_id_fk = l.lc_id JOIN station s ON l.st_id_fk = s.st_id "
    "JOIN waterbody w ON s.wb_id_fk = w.wb_id LEFT JOIN fact_rows f ON f.dpl_id_fk = d.dpl_id "
    "GROUP BY d.dpl_id, w.wb_name, s.st_name"
)
LOAD_RECONCILIATION_SQL = _with(
    "SELECT (SELECT count(*) FROM cleansed) AS cleansed_rows, (SELECT count(*) FROM fact_rows) AS fact_rows, "
    "(SELECT count(*) FROM fact_rows) - (SELECT count(*) FROM cleansed) AS difference"
)
SENSOR_LABEL_ROUNDTRIP_SQL = _with(
    "SELECT coalesce(w.label, r.label) AS label, w.label IS NOT NULL AS in_warehouse, r.label IS NOT NULL AS in_raw "
    "FROM w FULL OUTER JOIN r ON w.label = r.label",
    "w AS (SELECT DISTINCT m.m_name || '-' || CAST(s.sns_id AS VARCHAR) AS label FROM sensor s JOIN model m ON s.m_id_fk = m.m_id), "
    "r AS (SELECT DISTINCT sensor AS label FROM water_readings WHERE sensor IS NOT NULL)",
)
PRIMARY_KEY_VIOLATIONS_SQL = _with(
    "SELECT 'lease' AS table_name, CAST(ls_id AS VARCHAR) AS key_value, count(*) AS n, "
    "CASE WHEN ls_id IS NULL THEN 'null' ELSE 'duplicate' END AS reason FROM lease GROUP BY ls_id "
    "HAVING ls_id IS NULL OR count(*) > 1 UNION ALL "
    "SELECT 'sensor', CAST(sns_id AS VARCHAR), count(*), CASE WHEN sns_id IS NULL THEN 'null' ELSE 'duplicate' END "
    "FROM sensor GROUP BY sns_id HAVING sns_id IS NULL OR count(*) > 1"
)

STATION_LEASE_PAIRS_SQL = "SELECT DISTINCT station, lease FROM water_readings"
STATION_COORDINATE_PAIRS_SQL = "SELECT DISTINCT station, latitude, longitude FROM water_readings"
READINGS_PREVIEW_SQL = (
    "SELECT * FROM water_readings ORDER BY waterbody NULLS LAST, station NULLS LAST, lease NULLS LAST, "
    "latitude NULLS LAST, longitude NULLS LAST, deployment_period NULLS LAST, \"timestamp\" NULLS LAST, "
    "sensor NULLS LAST, depth NULLS LAST, variable NULLS LAST, value NULLS LAST, units NULLS LAST, mooring NULLS LAST "
    "LIMIT 5"
)
READINGS_VALIDATION_REPORT_SQL = """
WITH flags AS (
  SELECT deployment_period, sensor, lease,
    deployment_period IS NOT NULL AND (
      position(' to ' IN deployment_period) = 0
      OR NOT regexp_matches(split_part(deployment_period, ' to ', 1), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
      OR NOT regexp_matches(split_part(deployment_period, ' to ', 2), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
      OR try_cast(split_part(deployment_period, ' to ', 1) AS DATE) IS NULL
      OR try_cast(split_part(deployment_period, ' to ', 2) AS DATE) IS NULL) AS bad_period,
    sensor IS NOT NULL AND try_cast(split_part(sensor, '-', 2) AS BIGINT) IS NULL AS bad_serial,
    lease IS NOT NULL AND lease <> 'NA' AND try_cast(lease AS BIGINT) IS NULL AS bad_lease
  FROM water_readings)
SELECT 'period' AS rule, count(*) FILTER (WHERE bad_period) AS n, min(deployment_period) FILTER (WHERE bad_period) AS first_example FROM flags
UNION ALL SELECT 'serial', count(*) FILTER (WHERE bad_serial), min(sensor) FILTER (WHERE bad_serial) FROM flags
UNION ALL SELECT 'lease', count(*) FILTER (WHERE bad_lease), min(lease) FILTER (WHERE bad_lease) FROM flags
"""
MONTHLY_OXYGEN_SUMMARY_SQL = _with(
    "SELECT wb_name, CAST(date_trunc('month', mes_timestamp) AS DATE) AS month, count(*) AS n_readings, "
    "min(mes_value) AS min_value, max(mes_value) AS max_value, "
    f"CAST({_exact_mean_sql('mes_value')} AS DECIMAL(8,2)) AS avg_value, "
    "count(CASE WHEN mes_value <= 75 THEN 1 END) AS n_low, count(CASE WHEN mes_value <= 27 THEN 1 END) AS n_hypoxic "
    "FROM readings WHERE var_name = 'Dissolved Oxygen' AND u_name = 'percent saturation' AND mes_timestamp IS NOT NULL "
    "GROUP BY ALL"
)
DEPLOYMENT_PERIOD_OVERLAPS_SQL = _with(
    "SELECT w.wb_name, s.st_name, l.lc_latitude, l.lc_longitude, d.dpl_id, d.dpl_start_date, d.dpl_end_date, "
    "d.prev_end AS latest_earlier_end, datediff('day', d.prev_end, d.dpl_start_date) AS days_after_earlier_end, "
    "CASE WHEN d.dpl_start_date IS NULL THEN NULL WHEN d.prev_end IS NULL THEN 'first' "
    "WHEN datediff('day', d.prev_end, d.dpl_start_date) <= 0 THEN 'overlap' "
    "WHEN datediff('day', d.prev_end, d.dpl_start_date) = 1 THEN 'contiguous' ELSE 'gap' END AS status "
    "FROM (SELECT *, max(dpl_end_date) OVER (PARTITION BY lc_id_fk ORDER BY dpl_start_date NULLS LAST, "
    "dpl_end_date NULLS LAST, dpl_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM deployment) d "
    "JOIN location l ON d.lc_id_fk = l.lc_id JOIN station s ON l.st_id_fk = s.st_id JOIN waterbody w ON s.wb_id_fk = w.wb_id"
)
