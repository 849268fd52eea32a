"""Exact multiset comparison, and the stored snapshot proved equal to the live view."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from saltmarsh.plans import jobs

from table_checks import assert_same_rows, folder


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_snapshot_equals_view(spark, scale):
    df = jobs.snapshot_vs_view_equality(spark, folder(scale))
    assert_same_rows(df, jobs.SNAPSHOT_VS_VIEW_EQUALITY_SQL, folder(scale), ["water_readings"])


def test_lookup_follows_its_input_and_keeps_an_empty_name(spark, tmp_path):
    readings = spark.read.parquet(f"{folder('sf0.001')}/water_readings.parquet")
    named = readings.where("waterbody = 'Shad Bay'").limit(40)
    where = str(tmp_path / "water_readings.parquet")
    # Made up for the test: a waterbody whose name is the empty string.
    named.withColumn("waterbody", F.lit("")).write.parquet(where)
    before = jobs.snapshot_waterbody_lookup(spark, str(tmp_path), "").count()
    assert before > 0
    assert jobs.snapshot_waterbody_lookup(spark, str(tmp_path), "Shad Bay").count() == 0
    named.write.mode("append").parquet(where)
    live = jobs.water.all_readings(spark, str(tmp_path))
    for name in ("", "Shad Bay"):
        found = jobs.snapshot_waterbody_lookup(spark, str(tmp_path), name)
        assert found.count() == live.where(F.col("wb_name") == name).count() > 0
