"""Views and reports over the warehouse: all readings, deployments, depth averages and oxygen alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import exact_mean
from ..sources.schemas import ALL_READINGS_COLUMNS
from .keys import dense_ids, lookup_join, pin
from .warehouse import Warehouse


def _deployment_context(wh: Warehouse) -> DataFrame:
    """Per deployment: its mooring, location, station and waterbody (at most one row per deployment).

    Built once per warehouse from size-checked lookups and pinned, so every report reads it flat.
    """
    if "deployment_context" in wh.derived:
        return wh.derived["deployment_context"]
    ctx = lookup_join(wh.deployment, wh.mooring, wh.deployment["mo_id_fk"] == wh.mooring["mo_id"], "inner",
                      wh.row_count("mooring"))
    ctx = lookup_join(ctx, wh.location, ctx["lc_id_fk"] == wh.location["lc_id"], "inner", wh.row_count("location"))
    ctx = lookup_join(ctx, wh.station, ctx["st_id_fk"] == wh.station["st_id"], "inner", wh.row_count("station"))
    ctx = lookup_join(ctx, wh.waterbody, ctx["wb_id_fk"] == wh.waterbody["wb_id"], "inner", wh.row_count("waterbody"))
    ctx = pin(ctx.select(
        "dpl_id", "wb_name", "st_name", "lc_latitude", "lc_longitude", "mo_type", "dpl_start_date", "dpl_end_date"
    ))
    wh.derived["deployment_context"] = ctx
    return ctx


def _sensor_models(wh: Warehouse) -> DataFrame:
    """Per sensor row: its serial and model name, pinned once per warehouse."""
    if "sensor_models" in wh.derived:
        return wh.derived["sensor_models"]
    sensors = lookup_join(wh.sensor, wh.model, wh.sensor["m_id_fk"] == wh.model["m_id"], "inner", wh.row_count("model"))
    sensors = pin(sensors.select(F.col("sns_id").alias("s_sns_id"), "m_name"))
    wh.derived["sensor_models"] = sensors
    return sensors


def readings_with_keys(wh: Warehouse) -> DataFrame:
    """The all-readings rows plus the unit key, which the oxygen reports need.

    The fact streams through five broadcast lookups. Deployment, mooring, location, station and
    waterbody are pre-joined into one lookup (bounded by the deployment count), sensor and model into
    another (bounded by the sensor count), so the large side passes one stage with no shuffle.
    """
    fact = wh.measurement_rows
    ctx = _deployment_context(wh)
    sensors = _sensor_models(wh)
    rows = lookup_join(fact, wh.depth, fact["dpt_id_fk"] == wh.depth["dpt_id"], "inner", wh.row_count("depth"))
    rows = lookup_join(rows, wh.unit, rows["u_id_fk"] == wh.unit["u_id"], "inner", wh.row_count("unit"))
    rows = lookup_join(rows, wh.variable, rows["var_id_fk"] == wh.variable["var_id"], "inner", wh.row_count("variable"))
    rows = lookup_join(rows, sensors, rows["sns_id_fk"] == sensors["s_sns_id"], "inner", wh.rows.get("sensor_sources") or wh.row_count("sensor"))
    rows = lookup_join(rows, ctx, rows["dpl_id_fk"] == ctx["dpl_id"], "inner", wh.row_count("deployment"))
    return rows.select(
        *[F.col("sns_id_fk").alias("sns_id") if c == "sns_id" else F.col(c) for c in ALL_READINGS_COLUMNS],
        F.col("u_id_fk").alias("u_id"),
    )


def all_readings(wh: Warehouse) -> DataFrame:
    """Every fact row with its waterbody, station, coordinates, mooring, deployment dates, sensor,
    model, depth, variable and unit. A serial stored under two models doubles its readings."""
    return readings_with_keys(wh).select(*ALL_READINGS_COLUMNS)


def all_deployments(wh: Warehouse) -> DataFrame:
    """Dashboard view: one row per deployment with waterbody, station and coordinates."""
    ctx = (
        wh.deployment.join(wh.location, wh.deployment["lc_id_fk"] == wh.location["lc_id"])
        .join(wh.station, F.col("st_id_fk") == wh.station["st_id"])
        .join(wh.waterbody, F.col("wb_id_fk") == wh.waterbody["wb_id"])
    )
    return ctx.select("wb_name", "st_name", "lc_latitude", "lc_longitude", "dpl_id")


def deployments_per_waterbody(wh: Warehouse) -> DataFrame:
    """Number of deployments per waterbody name, largest first."""
    return (
        all_deployments(wh)
        .groupBy("wb_name")
        .agg(F.count(F.lit(1)).alias("nr_deployments"))
        .orderBy(F.desc("nr_deployments"), F.asc_nulls_last("wb_name"))
    )


def _year_range(year: int):
    start = F.make_timestamp_ntz(F.lit(year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    end = F.make_timestamp_ntz(F.lit(year + 1), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return start, end


def slice_readings(readings: DataFrame, waterbody: str = "St. Margarets Bay", variable: str = "Temperature",
                   year: int = 2018) -> DataFrame:
    """Readings of one waterbody, one variable and one calendar year.

    The year is a half-open timestamp range rather than ``year(ts) = y`` so that it reaches the scan
    as a pushed filter (and, on the snapshot, the waterbody prunes partitions).
    """
    start, end = _year_range(year)
    ts = F.col("mes_timestamp")
    return readings.where(
        (F.col("wb_name") == waterbody) & (F.col("var_name") == variable) & (ts >= start) & (ts < end)
    )


def avg_by_depth(readings: DataFrame, waterbody: str = "St. Margarets Bay", variable: str = "Temperature",
                 year: int = 2018) -> DataFrame:
    """Exact mean value per stored depth of one slice, rounded half away from zero to two decimals."""
    return (
        slice_readings(readings, waterbody, variable, year)
        .groupBy("dpt_value_mt")
        .agg(exact_mean("mes_value", 2, 2, out_type="decimal(8,2)").alias("avg_value"))
    )


def compare_by_depth(
    readings: DataFrame,
    a: str = "St. Margarets Bay",
    b: str = "Shad Bay",
    variable: str = "Temperature",
    year: int = 2018,
    a_label: str = "St Margaret Bay",
    b_label: str = "Shad Bay",
    a_col: str = "avg_temp_2018_st_margaret_bay",
    b_col: str = "avg_temp_2018_shad_bay",
) -> DataFrame:
    """Mean per depth in two waterbodies side by side, their absolute difference and the warmer one.

    One scan with conditional aggregates replaces two scans and a join: a depth is kept when both
    waterbodies have rows there, even if one of the means is NULL. Sorted by depth, deepest first.
    """
    start, end = _year_range(year)
    ts = F.col("mes_timestamp")
    wb = F.col("wb_name")
    both = readings.where(wb.isin(a, b) & (F.col("var_name") == variable) & (ts >= start) & (ts < end))
    in_a = wb == a
    in_b = wb == b
    grouped = both.groupBy("dpt_value_mt").agg(
        F.max(in_a.cast("int")).alias("_has_a"),
        F.max(in_b.cast("int")).alias("_has_b"),
        exact_mean(F.when(in_a, F.col("mes_value")), 2, 2, out_type="decimal(8,2)").alias(a_col),
        exact_mean(F.when(in_b, F.col("mes_value")), 2, 2, out_type="decimal(8,2)").alias(b_col),
    )
    va, vb = F.col(a_col), F.col(b_col)
    return (
        grouped.where((F.col("_has_a") == 1) & (F.col("_has_b") == 1))
        .select(
            "dpt_value_mt",
            va,
            vb,
            F.abs(va - vb).cast("decimal(8,2)").alias("temp_difference"),
            F.when(va < vb, F.lit(b_label))
            .when(va > vb, F.lit(a_label))
            .when(va == vb, F.lit("same temperature"))
            .alias("higher_temp_in"),
        )
        .orderBy(F.desc("dpt_value_mt"))
    )


def depth_profiles_all(readings: DataFrame) -> DataFrame:
    """Mean value per waterbody, variable, year and stored depth, every combination in one pass."""
    return (
        readings.where(F.col("mes_timestamp").isNotNull())
        .groupBy("wb_name", "var_name", F.year("mes_timestamp").alias("year"), "dpt_value_mt")
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            exact_mean("mes_value", 2, 2, out_type="decimal(8,2)").alias("avg_value"),
        )
    )


def reading_years_covered(readings: DataFrame) -> DataFrame:
    """Distinct calendar years of the readings, NULL included when a timestamp is missing."""
    return readings.select(F.year("mes_timestamp").cast("int").alias("year")).distinct()


# ---------------------------------------------------------------------------------------------
# Oxygen indicators and alerts.

OXYGEN = "Dissolved Oxygen"
PERCENT = "percent saturation"
MG_L = "mg/L"
INDICATOR_ORDER = ["ind_timestamp", "lc_id_fk", "u_id_fk", "ind_value_p"]


def _flagged_readings(wh: Warehouse, condition, ind_type: str) -> DataFrame:
    """Oxygen readings meeting ``condition``, one row per location with the reading's coordinates."""
    readings = readings_with_keys(wh).where(condition)
    loc = wh.location.select(
        F.col("lc_id").alias("lc_id_fk"), F.col("lc_latitude").alias("_lat"), F.col("lc_longitude").alias("_lon")
    )
    keyed = lookup_join(
        readings,
        loc,
        (readings["lc_latitude"] == loc["_lat"]) & (readings["lc_longitude"] == loc["_lon"]),
        "inner",
        wh.row_count("location"),
    )
    return keyed.select(
        "lc_id_fk",
        F.col("u_id").alias("u_id_fk"),
        F.lit(ind_type).alias("ind_type"),
        F.col("mes_value").alias("ind_value_p"),
        F.col("mes_timestamp").alias("ind_timestamp"),
    )


def indicator_rows(wh: Warehouse, max_pct: float = 75) -> DataFrame:
    """Oxygen readings at or below ``max_pct`` percent saturation, keyed by location and unit, without ids."""
    cond = (F.col("var_name") == OXYGEN) & (F.col("u_name") == PERCENT) & (F.col("mes_value") <= F.lit(max_pct))
    return _flagged_readings(wh, cond, "below avg DO")


def low_oxygen_indicators(wh: Warehouse, max_pct: float = 75) -> tuple[DataFrame, int]:
    """:func:`indicator_rows` numbered, with their count (the largest id).

    Numbering sorts and stores the rows; where no ids are needed, use the rows themselves.
    """
    return dense_ids(indicator_rows(wh, max_pct), "ind_id", INDICATOR_ORDER)


def alert_rows(wh: Warehouse, max_pct: float = 27, max_mg_l: float = 3) -> DataFrame:
    """Algae-bloom alerts without ids: oxygen at or below ``max_pct`` percent or ``max_mg_l`` mg/L.

    The two conditions are disjoint, so one OR filter replaces the union of two scans.
    """
    value = F.col("mes_value")
    cond = (F.col("var_name") == OXYGEN) & (
        ((F.col("u_name") == PERCENT) & (value <= F.lit(max_pct))) | ((F.col("u_name") == MG_L) & (value <= F.lit(max_mg_l)))
    )
    return _flagged_readings(wh, cond, "hypoxia").withColumn("al_type", F.lit("algae bloom"))


def hypoxia_alerts(wh: Warehouse, after_id: int, max_pct: float = 27, max_mg_l: float = 3) -> tuple[DataFrame, int]:
    """:func:`alert_rows` numbered after ``after_id``, the largest indicator id, with their count."""
    return dense_ids(alert_rows(wh, max_pct, max_mg_l), "ind_id", INDICATOR_ORDER, start=after_id + 1)


def indicators(indicant: DataFrame, alert: DataFrame, only: bool = False) -> DataFrame:
    """Indicators together with alerts (parent columns only), or the indicators alone."""
    parent = indicant.select("ind_id", "lc_id_fk", "u_id_fk", "ind_type", "ind_value_p", "ind_timestamp")
    if only:
        return parent
    return parent.unionByName(alert.drop("al_type"))


def bloom_locations(wh: Warehouse, alert: DataFrame) -> DataFrame:
    """Every algae-bloom alert with waterbody, station and coordinates; the unit must exist."""
    places = (
        wh.location.join(wh.station, wh.location["st_id_fk"] == wh.station["st_id"])
        .join(wh.waterbody, F.col("wb_id_fk") == wh.waterbody["wb_id"])
        .select("lc_id", "wb_name", "st_name", "lc_latitude", "lc_longitude")
    )
    rows = lookup_join(alert, places, alert["lc_id_fk"] == places["lc_id"], "inner", wh.row_count("location"))
    rows = lookup_join(rows, wh.unit.select("u_id"), rows["u_id_fk"] == wh.unit["u_id"], "left_semi", wh.row_count("unit"))
    return rows.select(
        "wb_name",
        "st_name",
        "lc_latitude",
        "lc_longitude",
        F.col("al_type").alias("alert"),
        F.col("ind_type").alias("indicant"),
        F.col("ind_value_p").alias("value"),
        F.col("ind_timestamp").alias("alert_time"),
    )


def alerts_per_waterbody(blooms: DataFrame) -> DataFrame:
    """Per waterbody and station: number of alerts, first and last alert time, lowest value."""
    return blooms.groupBy("wb_name", "st_name").agg(
        F.count(F.lit(1)).alias("n_alerts"),
        F.min("alert_time").alias("first_alert"),
        F.max("alert_time").alias("last_alert"),
        F.min("value").alias("min_value"),
    )


def deployment_reading_counts(wh: Warehouse) -> DataFrame:
    """Per deployment: readings, their time span, and readings dated outside the declared period.

    The fact is aggregated per deployment first (partial aggregation before the shuffle, so a busy
    deployment does not pile up in one task), then joined to the small deployment view.
    """
    fact = wh.measurement_rows
    dpl = wh.deployment.select(
        F.col("dpl_id").alias("_dpl"), F.col("dpl_start_date").alias("_s"), F.col("dpl_end_date").alias("_e")
    )
    tagged = lookup_join(fact, dpl, fact["dpl_id_fk"] == dpl["_dpl"], "left", wh.row_count("deployment"))
    day = F.to_date("mes_timestamp")
    per = tagged.groupBy("dpl_id_fk").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.min("mes_timestamp").alias("first_reading"),
        F.max("mes_timestamp").alias("last_reading"),
        F.count(F.when((day < F.col("_s")) | (day > F.col("_e")), 1)).alias("n_outside"),
    )
    deps = all_deployments(wh).select("dpl_id", "wb_name", "st_name")
    joined = deps.join(per, deps["dpl_id"] == per["dpl_id_fk"], "left")
    return joined.select(
        "dpl_id",
        "wb_name",
        "st_name",
        F.coalesce("n_readings", F.lit(0)).cast("bigint").alias("n_readings"),
        "first_reading",
        "last_reading",
        F.coalesce("n_outside", F.lit(0)).cast("bigint").alias("n_outside"),
    )


def monthly_oxygen_summary(readings: DataFrame, low_pct: float = 75, hypoxic_pct: float = 27) -> DataFrame:
    """Per waterbody and calendar month: oxygen-saturation readings, their extremes, exact mean and how
    many fell at or below the indicator and alert limits.

    A partially aggregated ``groupBy``: a waterbody holding a third of the readings is reduced inside
    every task before anything is shuffled.
    """
    oxygen = readings.where(
        (F.col("var_name") == OXYGEN) & (F.col("u_name") == PERCENT) & F.col("mes_timestamp").isNotNull()
    )
    value = F.col("mes_value")
    return oxygen.groupBy("wb_name", F.trunc(F.to_date("mes_timestamp"), "month").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_readings"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        exact_mean(value, 2, 2, out_type="decimal(8,2)").alias("avg_value"),
        F.count(F.when(value <= F.lit(low_pct), 1)).cast("bigint").alias("n_low"),
        F.count(F.when(value <= F.lit(hypoxic_pct), 1)).cast("bigint").alias("n_hypoxic"),
    )


def deployment_period_overlaps(wh: Warehouse) -> DataFrame:
    """Per deployment: how its declared period follows the deployments that started before it at the
    same location.

    Deployments of a location are taken in order of start date, end date and key (NULLs last). Each
    is compared with the latest end date among all earlier ones (a running maximum, so an overlap with
    any earlier deployment is found without pairing rows): ``days_after_earlier_end`` is its start
    minus that end, and ``status`` is ``first`` (no earlier end), ``overlap`` (0 days or fewer),
    ``contiguous`` (1 day) or ``gap`` (more); NULL when the start date is missing. The window runs over
    the deployment dimension, whose size was checked when it was numbered, never over the readings.
    """
    order = [F.col("dpl_start_date").asc_nulls_last(), F.col("dpl_end_date").asc_nulls_last(), F.col("dpl_id")]
    earlier = Window.partitionBy("lc_id_fk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    latest = F.max("dpl_end_date").over(earlier)
    dated = wh.deployment.select("dpl_id", "lc_id_fk", "dpl_start_date", "dpl_end_date", latest.alias("latest_earlier_end"))
    days = F.datediff(F.col("dpl_start_date"), F.col("latest_earlier_end"))
    status = (
        F.when(F.col("dpl_start_date").isNull(), F.lit(None).cast("string"))
        .when(F.col("latest_earlier_end").isNull(), F.lit("first"))
        .when(days <= 0, F.lit("overlap"))
        .when(days == 1, F.lit("contiguous"))
        .otherwise(F.lit("gap"))
    )
    ctx = (
        dated.join(wh.location, dated["lc_id_fk"] == wh.location["lc_id"])
        .join(wh.station, F.col("st_id_fk") == wh.station["st_id"])
        .join(wh.waterbody, F.col("wb_id_fk") == wh.waterbody["wb_id"])
    )
    return ctx.select(
        "wb_name", "st_name", "lc_latitude", "lc_longitude", "dpl_id", "dpl_start_date", "dpl_end_date",
        "latest_earlier_end", days.alias("days_after_earlier_end"), status.alias("status"),
    )
