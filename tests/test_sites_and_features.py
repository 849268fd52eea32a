"""Readings corrected by the official station list, the list's audit, and daily features for forecasts."""

from __future__ import annotations
from datetime import datetime
from decimal import Decimal

import pytest

from saltmarsh.operators import daily_features
from saltmarsh.plans import jobs
from saltmarsh.plans import sites as site_jobs
from saltmarsh.sources.schemas import RAW_READINGS

from table_checks import assert_same_rows, folder

TABLES = ["water_readings", "station_registry"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (site_jobs.site_corrected_readings, site_jobs.SITE_CORRECTED_READINGS_SQL),
    (site_jobs.station_registry_audit, site_jobs.STATION_REGISTRY_AUDIT_SQL),
    (site_jobs.station_day_features, site_jobs.STATION_DAY_FEATURES_SQL)])
def test_jobs_agree_with_sql(spark, scale, job, sql):
    assert_same_rows(job(spark, folder(scale)), sql, folder(scale), TABLES)


def _sites(spark, *rows):
    return spark.createDataFrame([(i, f"S{i}", f"W{i}", Decimal(y), Decimal(x), lease) for i, y, x, lease in rows],
                                 "site_id long, station string, waterbody string, latitude decimal(10,5), longitude decimal(10,5), lease_number long")


def test_corrected_readings_can_be_loaded(spark):
    site_jobs.site_corrected_readings(spark, folder("sf0.001"))
    jobs.store_warehouse(spark, spark.table(site_jobs.CORRECTED_TABLE))
    assert spark.table("source_layer.readings_raw").columns == RAW_READINGS.fieldNames()
    apart = spark.table("source_layer.readings_without_site")
    assert apart.count() == spark.table(site_jobs.CORRECTED_TABLE).where("site_id is null").count()


def test_features_do_not_see_their_own_day(spark):
    def rows(last):
        oxygen = [("Dissolved Oxygen", "percent saturation", day, value) for day, value in ((1, 20), (5, 60), (9, last))]
        warmth = [("Temperature", "degrees Celsius", day, value) for day, value in ((1, 4), (8, 6), (9, last), (10, last))]
        return spark.createDataFrame([{"station": "S", "variable": v, "units": u, "timestamp": datetime(2020, 1, d), "value": Decimal(x)}
                                      for v, u, d, x in oxygen + warmth], RAW_READINGS)

    low, high = ({r["day"].day: r for r in daily_features.station_day_features(rows(last)).collect()} for last in (10, 40))
    assert set(low) == {1, 5, 9} and low[9]["is_alert"] and not high[9]["is_alert"]
    assert tuple(low[9])[:-1] == tuple(high[9])[:-1]
    assert (low[9]["oxygen_min_7d"], low[9]["temperature_7d"], low[9]["temperature_change"], low[9]["days_since_alert"]) == (60, 6, 2, 8)
    assert tuple(low[1])[3:] == (None, None, None, None, None, True)
    assert daily_features.station_day_features(rows(1).limit(0)).count() == 0
