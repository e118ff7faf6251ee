"""Gap-filling jobs against plain searches over all rows."""

from __future__ import annotations

import math
import statistics
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from hourlens.plans import frames, tides
from tests.conftest import as_multiset


def test_tide_estimates(spark, sf01):
    rows = tides.predict_tide_levels(spark, sf01).collect()
    assert len({(r["station_id"], r["obs_time"]) for r in rows}) == len(rows)
    assert all(math.isfinite(r["estimate"]) for r in rows)
    train = defaultdict(list)
    for r in rows:
        if r["side"] == "train" and r["level"] is not None:
            train[r["station_id"]].append(r["level"])
    test = [r for r in rows if r["side"] == "test" and r["level"] is not None]
    error = lambda guess: math.sqrt(statistics.fmean((guess(r) - r["level"]) ** 2 for r in test))
    own, mean = error(lambda r: r["estimate"]), error(lambda r: statistics.fmean(train[r["station_id"]]))
    print("error of the estimate and of the mean", own, mean)
    assert own < 0.8 * mean


def test_camera_faults(spark, tables_dir):
    bright = {r["path"]: r["mean_grey"] for r in frames.grey_pixels(spark, tables_dir).select("path", "mean_grey").collect()}
    images = {}
    for r in spark.read.parquet(f"{tables_dir}/camera_frames.parquet").orderBy("modified_at").collect():
        images[r["path"]] = tuple(bytes(v) if isinstance(v, bytearray) else v for v in r["image"][1:])
    cameras = defaultdict(list)
    for r in frames.candidates(spark, tables_dir).select("camera_id", "capture_time", "path", "obs_time").collect():
        cameras[r["camera_id"]].append((r["capture_time"], r["path"], r["obs_time"]))
    want = []
    for camera, shots in cameras.items():
        hours, last = defaultdict(list), None
        for _, path, hour in sorted(shots):
            shown = images[path][:3] + images[path][4:]
            hours[hour].append((bright[path], shown == last))
            last = shown
        level = {h: statistics.median(b for b, _ in v) for h, v in hours.items()}
        for hour, v in hours.items():
            past = [b for h, b in level.items() if h.hour == hour.hour and 1 <= (hour.date() - h.date()).days <= 14]
            usual = statistics.median(past) if len(past) >= 3 else None
            stuck, off = sum(s for _, s in v), level[hour] - usual if usual is not None else 0
            fault = "stuck" if stuck == len(v) else "dark" if off < -40 else "bright" if off > 40 else None
            want.append((camera, hour, len(v), level[hour], usual, stuck, fault))
    assert as_multiset(frames.camera_fault_watch(spark, tables_dir).collect()) == as_multiset(want)
