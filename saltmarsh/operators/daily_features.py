"""The daily table from which bloom forecasts are trained: whether a station had an alert, and the days before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import round_ratio, scaled_sum
from .episodes import alert_level
from .reports import MG_L, OXYGEN, PERCENT
from .screening import with_reasons

PLACE = ("waterbody", "station")


def station_day_features(raw: DataFrame) -> DataFrame:
    """One row per station and day with oxygen readings: ``is_alert``, and what was measured before that day.

    Only readings that can be loaded count. All columns but ``is_alert`` describe earlier days, so a model trained on
    them sees nothing of the day that it has to forecast. Means are exact and rounded once, half away from zero.

    Readings are first reduced to one row per station and day, so the windows run over a few thousand days a
    station at most, however many readings it has.
    """
    rows = with_reasons(raw).where((F.size("reasons") == 0) & F.col("timestamp").isNotNull() & F.col("value").isNotNull())

    def value_of(variable: str, *units: str) -> Column:
        return F.when((F.col("variable") == variable) & F.col("units").isin(*units), F.col("value"))

    temperature, salinity = value_of("Temperature", "degrees Celsius"), value_of("Salinity", "PSU")
    alert = alert_level("variable", "units", F.round("value", 2))
    days = rows.groupBy(*PLACE, F.to_date("timestamp").alias("day")).agg(
        F.count(value_of(OXYGEN, PERCENT, MG_L)).alias("oxygen_rows"),
        F.max(alert).alias("is_alert"),
        F.min(value_of(OXYGEN, PERCENT)).alias("lowest"),
        scaled_sum(temperature, 3).alias("temperature_sum"), F.count(temperature).alias("temperature_rows"),
        scaled_sum(salinity, 3).alias("salinity_sum"), F.count(salinity).alias("salinity_rows"),
    ).withColumn("number", F.unix_date("day"))

    def before(first: int, last: int) -> Window:
        return Window.partitionBy(*PLACE).orderBy("number").rangeBetween(first, last)

    week, week_before, past = before(-7, -1), before(-14, -8), before(Window.unboundedPreceding, -1)
    known = days.select(
        *PLACE, "day", "number", "is_alert", "oxygen_rows", F.min("lowest").over(week).alias("oxygen_min_7d"),
        F.max(F.when(F.col("is_alert"), F.col("number"))).over(past).alias("last_alert"),
        *[F.sum(f"{name}_{part}").over(frame).alias(f"{name}_{part}_{when}")
          for name, frame, when in [("temperature", week, "7d"), ("salinity", week, "7d"), ("temperature", week_before, "14d")]
          for part in ("sum", "rows")])

    def mean(name: str, when: str) -> Column:
        thousandths = round_ratio(F.col(f"{name}_sum_{when}"), F.col(f"{name}_rows_{when}"))
        return (thousandths * F.lit(1).cast("decimal(1,0)") / 1000).cast("decimal(8,3)")

    return known.where("oxygen_rows > 0").select(
        *PLACE, "day", "oxygen_min_7d", mean("temperature", "7d").alias("temperature_7d"), mean("salinity", "7d").alias("salinity_7d"),
        (mean("temperature", "7d") - mean("temperature", "14d")).cast("decimal(9,3)").alias("temperature_change"),
        (F.col("number") - F.col("last_alert")).cast("int").alias("days_since_alert"), "is_alert")
