"""Each job with a SQL restatement returns exactly the rows DuckDB computes."""

from __future__ import annotations

import pytest

from hourlens.plans import frames, oracles, tides, weather
from tests.conftest import as_multiset, duckdb_rows

JOBS = {
    "clean_weather_exports": weather.clean_weather_exports,
    "sensor_features": weather.sensor_features,
    "keyed_split": weather.keyed_split,
    "weather_labels": weather.weather_labels,
    "weather_class_distribution": weather.weather_class_distribution,
    "observation_preview": weather.observation_preview,
    "station_export_columns": weather.station_export_columns,
    "upsert_weather_exports": weather.upsert_weather_exports,
    "station_monthly_summary": weather.station_monthly_summary,
    "weather_label_transitions": weather.weather_label_transitions,
    "duplicate_observations": weather.duplicate_observations,
    "clean_tide_exports": tides.clean_tide_exports,
    "label_index": tides.label_index,
    "tide_daily_extremes": tides.tide_daily_extremes,
    "tide_file_audit": tides.tide_file_audit,
    "frame_keys": frames.frame_keys,
    "late_frames": frames.late_frames,
    "duplicate_frames": frames.duplicate_frames,
    "unregistered_frames": frames.unregistered_frames,
    "station_data_rows": weather.station_data_rows,
    "station_export_metadata": weather.station_export_metadata,
    "station_export_audit": weather.station_export_audit,
    "weather_flag_summary": weather.weather_flag_summary,
    "station_hour_gaps": weather.station_hour_gaps,
    "tide_hour_gaps": tides.tide_hour_gaps,
    "tide_labels_json_roundtrip": tides.tide_labels_json_roundtrip,
    "weather_tide_cooccurrence": tides.weather_tide_cooccurrence,
    "frame_shape_anomalies": frames.frame_shape_anomalies,
    "camera_daily_frames": frames.camera_daily_frames,
    "frames_without_observation": frames.frames_without_observation,
}


def test_every_oracle_has_a_job():
    assert set(oracles.ORACLE_SQL) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, tables_dir, name):
    got = JOBS[name](spark, tables_dir)
    want = duckdb_rows(tables_dir, oracles.ORACLE_SQL[name])
    got_rows = [tuple(r) for r in got.collect()]
    assert len(got_rows) == len(want)
    assert as_multiset(got_rows) == as_multiset(want)
