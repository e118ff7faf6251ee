"""Frame jobs against a plain restatement in Python over the raw tables."""

from __future__ import annotations

import hashlib
import math
from collections import Counter, defaultdict
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow.parquet as pq
import pytest

from hourlens.plans import classify, frames, oracles, weather
from tests.conftest import as_multiset, duckdb_rows

CONDITIONS = (("Clear", 1), ("Cloudy", 2), ("Fog", 3), ("Drizzle", 4), ("Moderate Rain", 5),
              ("Rain Showers", 7), ("Rain", 6), ("Snow Showers", 9), ("Snow", 8))


class Frame(NamedTuple):
    path: str
    camera_id: int | None
    obs_time: object
    height: int
    width: int
    channels: int
    data: bytes

    def colour(self) -> list[int]:
        return [v for v in self.data for _ in range(3 if self.channels == 1 else 1)]

    def grey(self) -> list[int]:
        if self.channels == 1:
            return list(self.data)
        b, g, r = (self.data[i::3] for i in range(3))
        return [(299 * x + 587 * y + 114 * z + 500) // 1000 for x, y, z in zip(r, g, b)]


class Tables(NamedTuple):
    deliveries: list[dict]
    cameras: dict[int, dict]
    valid: list[Frame]      # latest delivery of each path, where it holds an image
    usable: list[Frame]     # of a known camera, with a capture hour
    observed: dict          # (climate_id, hour) -> [(file, line_no, weather, measurements)]
    tides: dict             # (gauge, hour) -> [label]


@lru_cache
def tables(folder: str) -> Tables:
    deliveries = pq.read_table(f"{folder}/camera_frames.parquet").to_pylist()
    cameras = {c["camera_id"]: c for c in pq.read_table(f"{folder}/cameras.parquet").to_pylist()}
    hour = {row[0]: row[3] for row in duckdb_rows(folder, oracles.ORACLE_SQL["frame_keys"])}
    latest = {}
    for row in sorted(deliveries, key=lambda r: r["modified_at"]):
        latest[row["path"]] = row
    valid = []
    for path, row in latest.items():
        image = row["image"]
        h, w, c = image["height"] or 0, image["width"] or 0, image["nChannels"] or 0
        if h > 0 and w > 0 and len(image["data"] or b"") == h * w * c:
            valid.append(Frame(path, row["camera_id"], hour[path], h, w, c, image["data"]))
    observed, tides = defaultdict(list), defaultdict(list)
    for row in duckdb_rows(folder, oracles.ORACLE_SQL["clean_weather_exports"]):
        temp, dew, humid, direction, speed, sight = row[9:15]
        observed[row[2], row[3]].append((row[0], row[1], row[18], (humid, temp, direction, speed, sight, dew)))
    for gauge, time, label, _ in duckdb_rows(folder, oracles.ORACLE_SQL["clean_tide_exports"]):
        tides[gauge, time].append(label)
    usable = [f for f in valid if f.camera_id in cameras and f.obs_time is not None]
    return Tables(deliveries, cameras, valid, usable, observed, tides)


def weather_class(text: str) -> int:
    return next((label for name, label in CONDITIONS if name in text.replace("\u00a0", " ")), 0)


def side(hour) -> str:
    digest = hashlib.md5(f"1234:{hour:%Y-%m-%d %H:%M}".encode()).hexdigest()
    return "train" if int(digest[:8], 16) % 100 < 60 else "test"


def weather_pairs(t: Tables) -> list[tuple]:
    """Each usable frame with each observation of its station and hour."""
    return [(f, *o) for f in t.usable
            for o in t.observed[t.cameras[f.camera_id]["climate_id"], f.obs_time]]


def tide_pairs(t: Tables) -> list[tuple]:
    """Each frame of an observed hour with each label of its camera's gauge."""
    seen = {f.path: f for f, *_ in weather_pairs(t)}
    gauge = lambda f: t.cameras[f.camera_id]["tide_gauge"]
    return [(f, gauge(f), label) for f in seen.values() if gauge(f) is not None
            for label in t.tides[gauge(f), f.obs_time]]


def test_colour_and_grey_values(spark, tables_dir):
    t = tables(tables_dir)
    assert as_multiset(frames.color_pixels(spark, tables_dir).collect()) == as_multiset(
        (f.path, f.height, f.width, f.channels, f.colour()) for f in t.valid)
    assert as_multiset(frames.grey_pixels(spark, tables_dir).collect()) == as_multiset(
        (f.path, f.height, f.width, f.grey(), float(np.mean(f.grey()))) for f in t.valid)


def test_frames_meet_weather_and_tides(spark, tables_dir):
    t = tables(tables_dir)
    pairs = weather_pairs(t)
    assert as_multiset(frames.frames_weather_joined(spark, tables_dir).collect()) == as_multiset(
        (f.path, f.camera_id, f.obs_time, file, line, text, weather_class(text)) for f, file, line, text, _ in pairs)
    assert as_multiset(frames.frames_tide_joined(spark, tables_dir).collect()) == as_multiset(
        (f.path, f.camera_id, f.obs_time, gauge, label) for f, gauge, label in tide_pairs(t))
    assert pairs and tide_pairs(t)


def test_examples(spark, tables_dir):
    t = tables(tables_dir)
    small = lambda f: (f.width, f.height) == (16, 12)
    got = classify.weather_examples(spark, tables_dir).collect()
    assert as_multiset(got) == as_multiset(
        (f.path, file, line, f.obs_time, weather_class(text), f.colour(), side(f.obs_time))
        for f, file, line, text, _ in weather_pairs(t) if small(f))
    got = classify.build_weather_examples(spark, tables_dir, with_sensors=True).select("path", "file", "line_no", "features")
    assert as_multiset(got.collect()) == as_multiset(
        (f.path, file, line, [float(v) for v in f.colour()] + [m or 0.0 for m in measured])
        for f, file, line, _, measured in weather_pairs(t) if small(f))
    got = classify.tide_examples(spark, tables_dir).collect()
    assert as_multiset(got) == as_multiset(
        (f.path, gauge, f.obs_time, label, f.colour(), side(f.obs_time))
        for f, gauge, label in tide_pairs(t) if small(f) and label is not None)


def test_camera_coverage(spark, tables_dir):
    t = tables(tables_dir)
    known = [d for d in t.deliveries if d["camera_id"] in t.cameras]
    rows = Counter(d["camera_id"] for d in known)
    paths = Counter(camera for camera, _ in {(d["camera_id"], d["path"]) for d in known})
    usable = Counter(f.camera_id for f in t.usable)
    with_weather = Counter({f.path: f.camera_id for f, *_ in weather_pairs(t)}.values())
    labelled = lambda f: any(x is not None for x in t.tides.get((t.cameras[f.camera_id]["tide_gauge"], f.obs_time), ()))
    with_tide = Counter(f.camera_id for f in t.usable if labelled(f))
    assert as_multiset(frames.camera_pairing_coverage(spark, tables_dir).collect()) == as_multiset(
        (c, rows[c], paths[c], usable[c], with_weather[c], with_tide[c]) for c in rows)


def test_brightness(spark, tables_dir):
    t = tables(tables_dir)
    hourly, of_camera = defaultdict(list), defaultdict(list)
    for f in t.usable:
        hourly[f.camera_id, f.obs_time.hour].append(float(np.mean(f.grey())))
        of_camera[f.camera_id].append(float(np.mean(f.grey())))
    got = {(r[0], r[1]): r[2:] for r in frames.hourly_brightness(spark, tables_dir).collect()}
    assert got.keys() == hourly.keys()
    for key, v in hourly.items():
        assert got[key] == pytest.approx((len(v), np.mean(v), min(v), max(v)), rel=1e-12)
    got = {r["camera_id"]: r for r in frames.brightness_quantiles_approx(spark, tables_dir).collect()}
    assert got.keys() == of_camera.keys()
    for camera, values in of_camera.items():
        values.sort()
        n = len(values)
        assert got[camera]["n_frames"] == n
        for name, q in (("p50", 0.5), ("p90", 0.9)):
            rank, slack = math.ceil(q * n), math.ceil(n / 100)
            allowed = values[max(rank - slack, 1) - 1:rank + slack]
            assert any(math.isclose(got[camera][name], v, rel_tol=1e-12) for v in allowed)


def test_sensor_slots(spark, tables_dir):
    distinct = [set() for _ in range(6)]
    for rows in tables(tables_dir).observed.values():
        for *_, measured in rows:
            for slot, value in zip(distinct, measured):
                slot.add(value or 0.0)
    got = sorted(map(tuple, weather.feature_category_slots(spark, tables_dir).collect()))
    assert got == [(i, len(s), len(s) <= 20) for i, s in enumerate(distinct)]
