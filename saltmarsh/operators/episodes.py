"""Low oxygen over time: how long it lasts, how warm the water was, and whether it is likely tomorrow.

Readings are reduced to one point per series and time before any window runs over them. Times have
minute resolution, so the longest series grows with the years covered and not with repeated readings.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .reports import MG_L, OXYGEN, PERCENT

SERIES = ("wb_name", "st_name", "sns_id", "dpl_start_date", "dpl_end_date")
PLACE = ("wb_name", "st_name", "dpt_value_mt")


def alert_level(variable: str, units: str, value: Column, max_pct: float = 27, max_mg_l: float = 3) -> Column:
    """Whether a reading is low enough for an algae-bloom alert; false where anything is missing."""
    low = ((F.col(units) == PERCENT) & (value <= F.lit(max_pct))) | ((F.col(units) == MG_L) & (value <= F.lit(max_mg_l)))
    return F.coalesce((F.col(variable) == OXYGEN) & low, F.lit(False))


def _seconds_between(start: str, end: str) -> Column:
    """Whole seconds between two zoneless times, whatever the session's time zone."""
    span = F.col(end) - F.col(start)
    days, hours, minutes, seconds = (F.extract(F.lit(part), span) for part in ("DAY", "HOUR", "MINUTE", "SECOND"))
    return (days * 86400 + hours * 3600 + minutes * 60 + F.floor(seconds)).cast("bigint")


def low_oxygen_runs(readings: DataFrame, max_pct: float = 75) -> DataFrame:
    """Unbroken runs of oxygen saturation at or below ``max_pct``, per sensor and deployment.

    Readings of a series with the same time count as one point with their lowest value, so repeated rows
    change nothing. A run ends at a higher point or with the series; gaps in time don't end it.
    """
    oxygen = readings.where((F.col("var_name") == OXYGEN) & (F.col("u_name") == PERCENT)
                            & F.col("mes_value").isNotNull() & F.col("mes_timestamp").isNotNull())
    points = oxygen.groupBy(*SERIES, "mes_timestamp").agg(F.min("mes_value").alias("value"))
    low = F.col("value") <= F.lit(max_pct)
    # All points of a run have the same number of higher points before them.
    so_far = Window.partitionBy(*SERIES).orderBy("mes_timestamp").rowsBetween(Window.unboundedPreceding, 0)
    runs = points.withColumn("run", F.count(F.when(~low, 1)).over(so_far)).where(low).groupBy(*SERIES, "run").agg(
        F.min("mes_timestamp").alias("run_start"), F.max("mes_timestamp").alias("run_end"),
        F.count("*").alias("n_points"), F.min("value").alias("min_value"))
    return runs.select(*SERIES, "run_start", "run_end", "n_points", "min_value",
                       _seconds_between("run_start", "run_end").alias("duration_seconds"))


def alert_temperatures(readings: DataFrame) -> DataFrame:
    """Every alert reading with the latest water temperature at its station and depth up to that time.

    Alerts and temperatures are laid on one time line per place, and each alert takes the last temperature
    before it; of several at one time the highest. Without one, or without an alert time, it is NULL.
    Repeated alerts are counted first and given back at the end.
    """
    alerts = (readings.where(alert_level("var_name", "u_name", F.col("mes_value")))
              .groupBy(*PLACE, "u_name", F.col("mes_value").alias("alert_value"), F.col("mes_timestamp").alias("at"))
              .agg(F.count("*").cast("int").alias("repeats")))
    warm = (readings.where((F.col("var_name") == "Temperature") & (F.col("u_name") == "degrees Celsius")
                           & F.col("mes_value").isNotNull() & F.col("mes_timestamp").isNotNull())
            .groupBy(*PLACE, F.col("mes_timestamp").alias("at")).agg(F.max("mes_value").alias("temperature"))
            .withColumn("measured", F.struct("at", "temperature")).drop("temperature"))
    up_to_now = Window.partitionBy(*PLACE).orderBy(F.col("at").asc_nulls_first()).rangeBetween(Window.unboundedPreceding, 0)
    line = alerts.unionByName(warm, allowMissingColumns=True).withColumn(
        "latest", F.last("measured", ignorenulls=True).over(up_to_now))
    return line.where("repeats is not null").withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("repeats")))).select(
        *PLACE, "u_name", "alert_value", F.col("at").alias("alert_time"), F.col("latest.at").alias("temperature_time"),
        F.col("latest.temperature").alias("temperature"))


RECENT_DAYS = 7
PRIOR_DAYS = 20  # how many days the overall share of alert days counts for in each group


def alert_forecast(raw: DataFrame, start: date = date(2022, 1, 1)) -> DataFrame:
    """Probability, per station and day from ``start`` on, that oxygen falls to alert level.

    Days are grouped by what was known before them: whether the station's last measured day had an alert,
    and how many of its last ``RECENT_DAYS`` did. The share of alert days of each group before ``start``,
    drawn towards the share of all groups, is the forecast.
    """
    value = F.round("value", 2)
    days = (raw.where((F.col("variable") == OXYGEN) & F.col("units").isin(PERCENT, MG_L)
                      & F.col("value").isNotNull() & F.col("timestamp").isNotNull())
            .groupBy("waterbody", "station", F.to_date("timestamp").alias("day"))
            .agg(F.max(alert_level("variable", "units", value)).alias("is_alert")))
    by_day = Window.partitionBy("waterbody", "station").orderBy("day")
    known = days.select("*", F.lag(F.col("is_alert").cast("int"), 1, -1).over(by_day).alias("last_day"), F.coalesce(
        F.sum(F.col("is_alert").cast("int")).over(by_day.rowsBetween(-RECENT_DAYS, -1)), F.lit(0)).alias("recent"))
    past = known.where(F.col("day") < F.lit(start)).groupBy("last_day", "recent").agg(
        F.sum(F.col("is_alert").cast("int")).alias("alerts"), F.count("*").alias("days"))
    total = past.agg((F.sum("alerts") / F.sum("days")).alias("share"))  # one row; NULL without past days
    share = F.coalesce("share", F.lit(0.5))
    forecast = (known.where(F.col("day") >= F.lit(start)).join(F.broadcast(past), ["last_day", "recent"], "left")
                .join(F.broadcast(total)))
    probability = (F.coalesce("alerts", F.lit(0)) + share * PRIOR_DAYS) / (F.coalesce("days", F.lit(0)) + PRIOR_DAYS)
    return forecast.select("waterbody", "station", "day", probability.alias("probability"), "is_alert")
