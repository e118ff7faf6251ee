"""Quarantine, CSV text, weather spells, hourly tables, time-lapse frames and uses of the models."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from hourlens.operators import stations as st
from hourlens.plans import classify, frames, hours, tides, weather
from hourlens.session import work_dir
from hourlens.sources import files, tables


def test_quarantine_judges_every_file(spark):
    header = ",".join(f'"{name}"' for name in st.NORMAL_LAYOUT)
    full, short = ",".join(["x"] * 25), "x,y"
    rows = [("good", 17, "\ufeff" + header + "\r"), ("good", 18, full), ("good", 19, short),
            ("good", 20, ""), ("good", 21, '"open,' + full), ("other", 17, "a,b"), ("other", 18, short),
            ("tail", 40, full)]
    got = st.quarantine(spark.createDataFrame(rows, "file string, line_no int, line string")).collect()
    assert sorted(map(tuple, got)) == [("good", 19, "width"), ("good", 21, "width"),
                                       ("other", 17, "header"), ("tail", 17, "header")]


def test_csv_keeps_every_character(spark):
    texts = ["", None, " a ", "\u00a0x\u00a0", 'say "hi", ok', "C:\\", '\\"', '""', "\t", "°C, #", "a\rb", ","]
    rows = [(i, t, datetime(2016, 3, 27, 2, 0), 0.1 * i) for i, t in enumerate(texts)]
    schema = "n int, text string, at timestamp_ntz, value double"
    path = files.write_csv(spark.createDataFrame(rows, schema), work_dir(spark, "csv"))
    assert sorted(map(tuple, files.read_csv(spark, path, schema).collect())) == rows


def test_observations_survive_csv(spark, tables_dir):
    want = weather.observations(spark, tables_dir).collect()
    got = weather.observations_csv_roundtrip(spark, tables_dir).collect()
    assert want and Counter(map(repr, got)) == Counter(map(repr, want))


def test_spells(spark, tables_dir):
    current = st.labelled(st.current_observations(weather.observations(spark, tables_dir)))
    want, last = [], None
    for r in sorted(current.where("climate_id IS NOT NULL").collect(),
                    key=lambda r: (r["climate_id"], r["obs_time"])):
        now = (r["climate_id"], r["obs_time"] - timedelta(hours=1), r["label"])
        if now == last:
            want[-1][2:] = [r["obs_time"], r["label"], want[-1][4] + 1]
        else:
            want.append([r["climate_id"], r["obs_time"], r["obs_time"], r["label"], 1])
        last = (r["climate_id"], r["obs_time"], r["label"])
    assert sorted(map(list, weather.weather_spells(spark, tables_dir).collect())) == want


def test_frame_nearest_noon(spark, tables_dir):
    best = {}
    for r in frames.candidates(spark, tables_dir).select("camera_id", "capture_time", "path").collect():
        at = r["capture_time"]
        rank = (abs(at - at.replace(hour=12, minute=0, second=0)), at, r["path"])
        key = (r["camera_id"], at.date())
        best[key] = min(best.get(key, rank), rank)
    got = frames.daily_timelapse_frames(spark, tables_dir).collect()
    assert sorted((r["camera_id"], r["day"], r["path"]) for r in got) == sorted(
        (*key, rank[2]) for key, rank in best.items())
    assert all(len(r["data"]) == r["height"] * r["width"] * r["n_channels"] for r in got)


def test_hourly_table(spark, tables_dir):
    got = {(r["climate_id"], r["obs_time"]): r for r in hours.station_hour_dataset(spark, tables_dir).collect()}
    stations = defaultdict(set)
    for r in tables.cameras(spark, tables_dir).collect():
        stations[r["tide_gauge"]].add(r["climate_id"])
    tide = {}
    for r in tides.tide_labels(spark, tables_dir).where("label IS NOT NULL AND obs_time IS NOT NULL").collect():
        for station in stations.get(r["station_id"], set()) - {None}:
            if r["obs_time"].minute == r["obs_time"].second == 0:
                key = (station, r["obs_time"])
                tide[key] = max(tide.get(key, r["label"]), r["label"])
    assert {k: r["tide_label"] for k, r in got.items() if r["tide_label"] is not None} == tide
    seen = defaultdict(list)
    for r in frames.frame_brightness(spark, tables_dir).where("climate_id IS NOT NULL").collect():
        seen[r["climate_id"], r["obs_time"]].append(r["brightness"])
    assert {k: r["n_frames"] for k, r in got.items() if r["n_frames"]} == {k: len(v) for k, v in seen.items()}
    assert all(abs(got[k]["mean_brightness"] - sum(v) / len(v)) < 1e-9 for k, v in seen.items())
    current = st.current_observations(weather.observations(spark, tables_dir)).where(
        "climate_id IS NOT NULL AND minute(obs_time) = 0").collect()
    assert {k: r["weather"] for k, r in got.items() if r["weather"] is not None} == {
        (r["climate_id"], r["obs_time"]): r["weather"] for r in current}
    assert set(got) == set(tide) | set(seen) | {(r["climate_id"], r["obs_time"]) for r in current}


def test_estimates_cover_the_unobserved_hours(spark, sf001):
    got = classify.fill_unobserved_weather(spark, sf001).collect()
    small = frames.candidates(spark, sf001).where("width = 16 AND height = 12").select("path")
    want = Counter((r["climate_id"], r["obs_time"]) for r in frames.frames_without_observation(spark, sf001)
                   .join(small, "path").where("climate_id IS NOT NULL").collect())
    assert {(r["climate_id"], r["obs_time"]): r["n_frames"] for r in got} == want
    for r in got:
        p = r["probability"]
        assert len(p) == 10 and abs(sum(p) - 1) < 1e-9 and p.index(max(p)) == r["prediction"]


def test_level_model_beats_the_mean(spark, sf01):
    row = classify.regress_tide_level(spark, sf01).first()
    assert row["n_test"] > 0 and row["rmse"] < row["baseline_rmse"] / 2


def test_surest_errors(spark):
    # Made-up predictions: two labels, one of them with more errors than are asked for.
    sure = lambda label, guess, p: (label, guess, [p if i == guess else (1 - p) / 9 for i in range(10)])
    rows = [sure(1, 2, 0.5), sure(1, 2, 0.9), sure(1, 3, 0.9), sure(1, 1, 0.99), sure(4, 0, 0.3)]
    saved = spark.createDataFrame(
        [(f"p{i}", "f", i, "2016-01-01T05:00:00.000", *row) for i, row in enumerate(rows)],
        classify.SAVED_PREDICTION)
    path = files.write_json(saved, work_dir(spark, "saved"))
    got = classify.worst_errors(files.read_json_inferred(spark, path), 2).collect()
    assert sorted((r["label"], r["rank"], r["path"], r["confidence"]) for r in got) == [
        (1, 1, "p1", 0.9), (1, 2, "p2", 0.9), (4, 1, "p4", 0.3)]
    assert {r["obs_time"] for r in got} == {datetime(2016, 1, 1, 5)}
    none = files.write_json(saved.where(F.lit(False)), work_dir(spark, "saved"))
    assert classify.worst_errors(files.read_json_inferred(spark, none)).collect() == []
