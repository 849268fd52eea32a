"""Batches added to a stored warehouse, keys changed in it, and references that lose their parent."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from saltmarsh.operators import reports
from saltmarsh.operators import warehouse as wh_ops
from saltmarsh.operators.keys import dense_ids
from saltmarsh.plans import jobs
from saltmarsh.sources.readers import read_readings
from saltmarsh.sources.schemas import RAW_READINGS
from saltmarsh.sources.writers import ensure_layers, materialize_snapshot

from table_checks import assert_same_rows, folder, rows_of_duckdb

GOOD = {"waterbody": "Bay", "station": "One", "lease": "7", "latitude": Decimal("44.1"), "longitude": Decimal("-63.1"),
        "deployment_period": "2020-01-01 to 2020-06-01", "timestamp": datetime(2020, 2, 1), "sensor": "Probe-1",
        "depth": Decimal("2"), "variable": "Temperature", "value": Decimal("4.5"), "units": "degrees Celsius", "mooring": "fixed"}


def _raw(spark, *changes):
    return spark.createDataFrame([{**GOOD, **change} for change in changes], RAW_READINGS)


def _rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def _stored(spark) -> dict[str, Counter]:
    wh = jobs.stored_warehouse(spark)
    return {name: _rows(wh.table(name)) for name in ["cleansed", *wh_ops.WAREHOUSE_TABLES]}


def _content(wh) -> dict[str, Counter]:
    """Every table without its generated keys: references are replaced by what they refer to."""
    station = wh.station.join(wh.waterbody, F.col("wb_id_fk") == F.col("wb_id")).select("st_id", "wb_name", "st_name")
    location = wh.location.join(station, F.col("st_id_fk") == F.col("st_id")).drop("st_id_fk", "st_id")
    return {
        "cleansed": _rows(wh.cleansed), "readings": _rows(reports.all_readings(wh)), "location": _rows(location.drop("lc_id")),
        "deployment": _rows(wh.deployment.join(location, F.col("lc_id_fk") == F.col("lc_id"))
                            .join(wh.mooring, F.col("mo_id_fk") == F.col("mo_id")).drop("dpl_id", "lc_id_fk", "lc_id", "mo_id_fk", "mo_id")),
        "station": _rows(station.drop("st_id")),
        "lease": _rows(wh.lease.join(station, F.col("st_id_fk") == F.col("st_id")).drop("st_id_fk", "st_id")),
        "sensor": _rows(wh.sensor.join(wh.model, F.col("m_id_fk") == F.col("m_id")).select("sns_id", "m_name")),
        **{name: _rows(wh.table(name).drop(key)) for name, key in [
            ("waterbody", "wb_id"), ("mooring", "mo_id"), ("model", "m_id"), ("variable", "var_id"), ("unit", "u_id"), ("depth", "dpt_id")]},
        "facts": wh.measurement.count(),
    }


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_added_batch_equals_a_full_load(spark, scale):
    added = jobs.warehouse_append_readings(spark, folder(scale))
    assert_same_rows(added, jobs.WAREHOUSE_APPEND_READINGS_SQL, folder(scale), ["water_readings"])
    full = wh_ops.build_warehouse(read_readings(spark, folder(scale)))
    assert _content(jobs.stored_warehouse(spark)) == _content(full)
    counts = {name: n for name, n in rows_of_duckdb(jobs.SENSOR_WAREHOUSE_LOAD_SQL, folder(scale), ["water_readings"])}
    assert {n: spark.table(f"destination_layer.{n}").count() for n in wh_ops.WAREHOUSE_TABLES} == {n: counts[n] for n in wh_ops.WAREHOUSE_TABLES}


def test_batch_completes_older_readings(spark):
    old = [{}, {}, {"depth": Decimal("5"), "sensor": "Probe-2"}, {"waterbody": None, "station": "Two"}]
    batch = [{"mooring": "float"},  # a second deployment for the readings of the first place
             {"depth": Decimal("5.001"), "station": None},  # a second row for depth 5.00
             {"sensor": "Gauge-2", "latitude": None},  # a second model for serial 2
             {"waterbody": "Lake", "station": "One", "lease": "NA", "variable": None, "timestamp": None}]
    jobs.store_warehouse(spark, _raw(spark, *old))
    before, view = _stored(spark), _rows(reports.all_readings(jobs.stored_warehouse(spark)))
    added = _rows(jobs.append_readings(spark, _raw(spark, *batch)))
    after = _stored(spark)
    assert all(not before[name] - after[name] for name in before)  # stored rows and their keys stay
    assert _content(jobs.stored_warehouse(spark)) == _content(wh_ops.build_warehouse(_raw(spark, *old, *batch)))
    assert added == _rows(reports.all_readings(jobs.stored_warehouse(spark))) - view and sum(added.values()) > len(batch)
    keys = [row[0] for row in after["measurement"].elements()]
    assert sorted(keys) == list(range(1, len(keys) + 1))


def _counted(df, seen):
    """The same rows, each of which adds one to ``seen`` whenever it is computed."""
    def rows(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    return df.mapInPandas(rows, df.schema)


def test_revised_export_is_prepared_once(spark):
    jobs.store_warehouse(spark, _raw(spark, {}, {"station": "Two"}))
    seen = spark.sparkContext.accumulator(0)
    export = spark.createDataFrame([(n,) for n in range(3)], "n int")
    new = _counted(export, seen).select(*[F.lit(v).cast(RAW_READINGS[c].dataType).alias(c) for c, v in GOOD.items()])
    jobs.apply_revised_export(spark, new)
    assert seen.value == 3 and jobs.stored_warehouse(spark).measurement.count() == 3


def test_all_station_keys_move(spark):
    found = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.cascade_update_keys(spark, folder("sf0.001")).collect()}
    wh = jobs.stored_warehouse(spark)
    assert found == {("station", "st_id"): (wh.station.count(), 0), ("lease", "st_id_fk"): (wh.lease.count(), 0),
                     ("location", "st_id_fk"): (wh.location.count(), 0)}
    assert wh.station.agg(F.min("st_id")).first()[0] == wh.station.count() + 1


def test_numbered_rows_are_computed_once_and_cut_by_their_number(spark, monkeypatch):
    monkeypatch.setattr("saltmarsh.operators.keys.SORTED_TASK_ROWS", 10)
    seen = spark.sparkContext.accumulator(0)
    numbered, count = dense_ids(_counted(spark.range(400), seen), "key", [F.desc("id")], start=5)
    assert count == seen.value == 400 and all(r["key"] == 404 - r["id"] for r in numbered.collect())
    assert numbered.select(F.input_file_name()).distinct().count() > 30


def test_snapshot_rows_are_computed_once(spark):
    seen = spark.sparkContext.accumulator(0)
    rows = _counted(spark.range(400).withColumn("kind", F.lit("a")), seen)
    ensure_layers(spark)
    materialize_snapshot(spark, rows, "destination_layer.sorted_rows", ("kind",), ("id",))
    assert seen.value == 400


def test_snapshot_is_cut_by_its_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr("saltmarsh.operators.keys.SORTED_TASK_ROWS", 10)
    ensure_layers(spark)
    rows = spark.range(400).withColumn("kind", F.lit("a"))
    path = materialize_snapshot(spark, rows, "destination_layer.sorted_rows", ("kind",), ("id",))
    files = spark.read.parquet(path).groupBy(F.input_file_name()).count().collect()
    assert len(files) > 30 and sum(r["count"] for r in files) == 400
