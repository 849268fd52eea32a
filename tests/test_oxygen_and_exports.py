"""Oxygen episodes, screening, file loads and published views."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime

import pytest

from saltmarsh.operators import episodes
from saltmarsh.plans import exports, jobs, oxygen, social

from table_checks import assert_same_rows, folder

BY_SQL = [
    (oxygen.oxygen_exceedance_durations, oxygen.OXYGEN_EXCEEDANCE_DURATIONS_SQL),
    (oxygen.bloom_alert_temperatures, oxygen.BLOOM_ALERT_TEMPERATURES_SQL),
    (exports.readings_quarantine, exports.READINGS_QUARANTINE_SQL),
    (exports.waterbody_spelling_map, exports.WATERBODY_SPELLING_MAP_SQL),
    (jobs.publish_report_views, jobs.PUBLISH_REPORT_VIEWS_SQL),
]


@pytest.mark.parametrize("job, sql", BY_SQL, ids=lambda x: getattr(x, "__name__", ""))
def test_jobs_agree_with_sql(spark, job, sql):
    assert_same_rows(job(spark, folder("sf0.001")), sql, folder("sf0.001"), ["water_readings"])


RAW = ("waterbody string, station string, lease string, deployment_period string, timestamp timestamp_ntz, sensor string, "
       "variable string, value decimal(8,3), units string")


def _raw(spark, rows):
    from decimal import Decimal

    base = {"waterbody": "Bay", "station": "S", "lease": None, "deployment_period": "2020-01-01 to 2020-02-01",
            "timestamp": datetime(2020, 1, 1), "sensor": "m-1", "variable": "Dissolved Oxygen", "value": 50.0,
            "units": "percent saturation"}
    full = [base | r for r in rows]
    return spark.createDataFrame(
        [tuple(Decimal(str(v)) if k == "value" and v is not None else v for k, v in r.items()) for r in full], RAW)


def test_forecast_uses_earlier_days_only(spark):
    days = [(date(2021, 12, d), d % 3 == 0) for d in range(1, 31)] + [(date(2022, 1, d), d > 5) for d in range(1, 11)]

    def forecast(changed: bool):
        rows = [{"timestamp": datetime(d.year, d.month, d.day), "value": 10.0 if low != (changed and d >= date(2022, 1, 6)) else 90.0}
                for d, low in days]
        return {r["day"]: (r["probability"], r["is_alert"]) for r in episodes.alert_forecast(_raw(spark, rows)).collect()}

    plain, changed = forecast(False), forecast(True)
    assert len(plain) == 10 and all(0 <= p <= 1 for p, _ in plain.values())
    assert all(plain[d][0] == changed[d][0] for d in plain if d <= date(2022, 1, 6))
    assert plain[date(2022, 1, 6)][1] and not changed[date(2022, 1, 6)][1]
    assert episodes.alert_forecast(_raw(spark, [{}]).limit(0)).count() == 0


def test_failed_load_leaves_the_table(spark, tmp_path):
    header = ",".join("abcdefghijklm")
    good = 'Bay,S,NA,44.1,-63.1,p,2020-01-01 00:00:00,m-1,2,Temperature,1.5,"a ""b"",\r\nc",'
    (tmp_path / "good.csv").write_bytes(f"{header}\n{good}\n".encode())
    assert [r["units"] for r in exports.load_readings_files(spark, str(tmp_path / "good.csv")).collect()] == ['a "b",\r\nc']
    for n, bad in enumerate([good + ",more", "Bay,S", good.replace("1.5", "warm")]):  # made-up broken lines
        (tmp_path / f"bad{n}.csv").write_bytes(f"{header}\n{good}\n{bad}\n".encode())
        with pytest.raises(Exception):
            exports.load_readings_files(spark, str(tmp_path / f"bad{n}.csv"))
        assert spark.table("source_layer.readings_raw").count() == 1


def test_views_follow_the_stored_tables_in_other_sessions(spark):
    jobs.oxygen_alert_job(spark, folder("sf0.001"))
    assert spark.newSession().table("destination_layer.all_deployments").count() > 0
    empty = spark.table("destination_layer.deployment").limit(0)
    jobs.publish_tables(spark, {"destination_layer.deployment": jobs.TableWrite(empty)})
    assert spark.table("destination_layer.all_deployments").count() == 0
    assert spark.newSession().table("destination_layer.all_deployments").count() == 0


def test_stored_scores_belong_to_their_comments(spark):
    rows = jobs.attach_stored_scores(spark, folder("sf0.001")).collect()
    scored = social.scored_comments(spark, folder("sf0.001")).collect()
    assert Counter(r["id"] for r in rows) == Counter(r["id"] for r in scored)
    once = {i for i, n in Counter(r["id"] for r in scored).items() if n == 1}
    want = {r["id"]: r["compound"] for r in scored if r["id"] in once}
    assert {r["id"]: r["compound"] for r in rows if r["id"] in once} == want
    assert spark.table("posts_layer.comment_scores").count() == len({r["id"] for r in scored})
