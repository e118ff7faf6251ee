"""Exports in other layouts, and forecasts of later hours."""

from __future__ import annotations

import csv
import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from hourlens.functions.timekeys import hour_side
from hourlens.operators import stations as st
from hourlens.plans import classify, frames, weather
from hourlens.session import work_dir
from tests.conftest import as_multiset


def export(file: str, names: list[str], rows: list[list[str]]) -> list[tuple]:
    """A made-up export file as numbered lines."""
    quoted = lambda fields: ",".join(f'"{f}"' for f in fields)
    return [(file, 5, quoted(["Climate Identifier", "1100"])), (file, 17, quoted(names) + "\r"),
            *((file, 18 + i, quoted(row)) for i, row in enumerate(rows))]


def test_order_of_columns_changes_nothing(spark):
    pick = random.Random(1)
    rows = []
    for hour in range(6):
        row = dict.fromkeys(st.NORMAL_LAYOUT, "")
        row |= {"Date/Time": f"2016-06-01 0{hour}:00", "Year": "2016", "Month": "06", "Day": "01",
                "Time": f"0{hour}:00", "Temp (°C)": str(hour + .5), "Hmdx": "x",
                "Weather": ["Rain, Fog", "NA", "", "Clear", "Snow", "Cloudy"][hour]}
        rows.append(row)
    normal = export("n.csv", st.NORMAL_LAYOUT, [list(r.values()) for r in rows])
    schema = "file string, line_no int, line string"
    want = as_multiset(st.clean_observations(spark.createDataFrame(normal, schema)).drop("file").collect())
    assert len(want) == 4
    for _ in range(3):
        names = pick.sample([*st.NORMAL_LAYOUT, "Precip. (mm)"], 26)
        other = export("o.csv", names, [[r.get(n, "7") for n in names] for r in rows])
        lines = spark.createDataFrame(other + normal, schema)
        got = st.recovered_observations(lines)
        assert {r["file"] for r in got.select("file").collect()} == {"o.csv"}
        assert as_multiset(got.drop("file").collect()) == want


def test_headers_that_cannot_be_used(spark):
    good = export("short.csv", ["Weather", "Date/Time"], [["Rain", "2016-06-01 01:00"], ["Rain"], ["Fog", "?", ""]])
    bad = (export("twice.csv", ["Weather", "Date/Time", "Weather"], [["Rain", "2016-06-01 01:00", "Fog"]])
           + export("nameless.csv", ["Date/Time", "weather"], [["2016-06-01 01:00", "Rain"]])
           + [("headless.csv", 18, '"2016-06-01 01:00","Rain"'), ("empty.csv", 17, ""), ("null.csv", 17, None)])
    lines = spark.createDataFrame(good + bad, "file string, line_no int, line string")
    (row,) = st.recovered_observations(lines).collect()
    assert (row["file"], row["line_no"], row["climate_id"], row["weather"]) == ("short.csv", 18, "1100", "Rain")
    assert row["obs_time"].hour == 1 and row["temp_c"] is None and row["time"] is None
    assert st.recovered_observations(lines.limit(0)).count() == 0


def test_recovered_rows_of_the_tables(spark, tables_dir):
    texts = {}
    for r in spark.read.parquet(f"{tables_dir}/station_lines.parquet").collect():
        texts.setdefault(r["file"], []).append((r["line_no"], (r["line"] or "").removeprefix("\ufeff").removesuffix("\r")))
    want = []
    for file, lines in texts.items():
        names = next((next(csv.reader([text]), []) for n, text in lines if n == 17), [])
        if names == st.NORMAL_LAYOUT or not {"Date/Time", "Weather"} <= set(names) or len(set(names)) < len(names):
            continue
        for n, text in lines:
            fields = next(csv.reader([text]), []) if n > 17 else []
            if len(fields) == len(names):
                row = dict(zip(names, fields))
                if row["Weather"] not in ("", "NA"):
                    want.append((file, n, row["Date/Time"], row["Weather"]))
    rows = weather.recover_quarantined_exports(spark, tables_dir)
    assert rows.schema == weather.observations(spark, tables_dir).schema
    got = [(r["file"], r["line_no"], r["obs_time"] and f"{r['obs_time']:%Y-%m-%d %H:%M}", r["weather"])
           for r in rows.collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_forecasts(spark, sf01):
    out = work_dir(spark, "forecasts")
    report = {r["horizon_hours"]: r for r in classify.forecast_weather(spark, sf01, out).collect()}
    stations = {r["camera_id"]: r["climate_id"] for r in spark.read.parquet(f"{sf01}/cameras.parquet").collect()}
    current = {(r["climate_id"], r["obs_time"]): r["label"]
               for r in st.labelled(st.current_observations(weather.observations(spark, sf01))).collect()}
    hours_seen = weather.observations(spark, sf01).select("obs_time", hour_side(F.col("obs_time")).alias("side"))
    sides = dict(map(tuple, hours_seen.distinct().collect()))
    pictures = frames.prepare_color_frames(spark, sf01).where("width = 16 AND height = 12").collect()
    saved = spark.read.parquet(f"{out}/forecasts").collect()
    assert sorted(report) == [1, 3, 6]
    for hours, row in report.items():
        train, test = Counter(), {}
        for p in pictures:
            station = stations[p["camera_id"]]
            label = current.get((station, p["obs_time"] + timedelta(hours=hours)))
            if label is not None and sides[p["obs_time"]] == "train":
                train[label] += 1
            elif label is not None:
                test[p["path"]] = label, current[station, p["obs_time"]]
        made = {r["path"]: (r["label"], r["prediction"]) for r in saved if r["horizon_hours"] == hours}
        assert {path: label for path, (label, _) in made.items()} == {path: label for path, (label, _) in test.items()}
        assert (row["n_train"], row["n_test"]) == (train.total(), len(test))
        share = lambda pairs: sum(a == b for a, b in pairs) / len(test)
        assert row["accuracy"] == pytest.approx(share(made.values()))
        assert row["persistence_accuracy"] == pytest.approx(share(test.values()))
        if hours == 1:
            assert row["accuracy"] > share((label, train.most_common(1)[0][0]) for label, _ in test.values())


def test_no_frames_to_forecast_from(spark, sf001, monkeypatch):
    examples = classify.forecast_examples(spark, sf001)
    for side, known in (("none", None), ("test", True)):
        monkeypatch.setattr(classify, "forecast_examples", lambda *_: examples.where(examples.side == side))
        for row in classify.forecast_weather(spark, "").collect():
            assert row["n_train"] == 0 and row["accuracy"] is None
            assert (row["persistence_accuracy"] is not None) == (row["n_test"] > 0) == bool(known)
