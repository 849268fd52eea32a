"""Warehouse queries against DuckDB SQL stating their expected results, on the shared input tables."""

from __future__ import annotations

import pytest

from saltmarsh.plans import water

from table_checks import assert_same_rows, folder

CASES = [
    ("cleanse_readings", water.CLEANSE_READINGS_SQL),
    ("waterbody_dim", water.WATERBODY_DIM_SQL),
    ("mooring_dim", water.MOORING_DIM_SQL),
    ("model_dim", water.MODEL_DIM_SQL),
    ("variable_dim", water.VARIABLE_DIM_SQL),
    ("unit_dim", water.UNIT_DIM_SQL),
    ("depth_dim", water.DEPTH_DIM_SQL),
    ("station_dim", water.STATION_DIM_SQL),
    ("lease_dim", water.LEASE_DIM_SQL),
    ("location_dim", water.LOCATION_DIM_SQL),
    ("deployment_dim", water.DEPLOYMENT_DIM_SQL),
    ("sensor_dim", water.SENSOR_DIM_SQL),
    ("measurement_fact", water.MEASUREMENT_FACT_SQL),
    ("all_readings", water.ALL_READINGS_SQL),
    ("all_deployments", water.ALL_DEPLOYMENTS_SQL),
    ("deployments_per_waterbody", water.DEPLOYMENTS_PER_WATERBODY_SQL),
    ("slice_readings", water.SLICE_READINGS_SQL),
    ("avg_by_depth", water.AVG_BY_DEPTH_SQL),
    ("compare_by_depth", water.COMPARE_BY_DEPTH_SQL),
    ("depth_profiles_all", water.DEPTH_PROFILES_ALL_SQL),
    ("reading_years_covered", water.READING_YEARS_COVERED_SQL),
    ("low_oxygen_indicators", water.LOW_OXYGEN_INDICATORS_SQL),
    ("hypoxia_alerts", water.HYPOXIA_ALERTS_SQL),
    ("indicators_with_alerts", water.INDICATORS_WITH_ALERTS_SQL),
    ("bloom_locations", water.BLOOM_LOCATIONS_SQL),
    ("alerts_per_waterbody", water.ALERTS_PER_WATERBODY_SQL),
    ("deployment_reading_counts", water.DEPLOYMENT_READING_COUNTS_SQL),
    ("monthly_oxygen_summary", water.MONTHLY_OXYGEN_SUMMARY_SQL),
    ("deployment_period_overlaps", water.DEPLOYMENT_PERIOD_OVERLAPS_SQL),
    ("load_reconciliation", water.LOAD_RECONCILIATION_SQL),
    ("sensor_label_roundtrip", water.SENSOR_LABEL_ROUNDTRIP_SQL),
    ("primary_key_violations", water.PRIMARY_KEY_VIOLATIONS_SQL),
    ("station_lease_pairs", water.STATION_LEASE_PAIRS_SQL),
    ("station_coordinate_pairs", water.STATION_COORDINATE_PAIRS_SQL),
    ("readings_preview", water.READINGS_PREVIEW_SQL),
    ("readings_validation_report", water.READINGS_VALIDATION_REPORT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, scale, name, sql):
    df = getattr(water, name)(spark, folder(scale))
    assert_same_rows(df, sql, folder(scale), ["water_readings"])
