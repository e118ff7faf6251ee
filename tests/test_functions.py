"""Column functions on small hand-built rows, odd cases included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hourlens.functions.labels import tide_label, weather_label
from hourlens.functions.pixels import (array_mean, byte_values, byte_vector, color_bytes, color_values, grey_values,
                                       valid_image)
from hourlens.functions.text import field_values, strip_line
from hourlens.functions.timekeys import capture_time, frame_id, hour_floor, hour_side, minute_text


def test_weather_label_first_listed_condition_wins(spark):
    cases = {
        "Clear": 1, "Mainly Clear": 1, "Cloudy": 2, "Mostly Cloudy": 2, "Fog": 3,
        "Drizzle,Fog": 3, "Rain,Fog": 3, "Drizzle": 4, "Rain,Drizzle": 4, "Moderate Rain": 5,
        "Moderate Rain Showers": 5, "Rain": 6, "Rain,Snow": 6, "Heavy Rain": 6,
        "Rain Showers": 7, "Rain Showers,Snow Showers": 7, "Snow": 8, "Snow Showers": 9,
        "Thunderstorms": 0, "rain": 0, "NA": 0, " Mainly Clear ": 1, "Fog ": 3,
        "Rain\u00a0Showers\u00a0": 7, None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "w string")
    got = {r.w: r.label for r in df.select("w", weather_label(F.col("w")).alias("label")).collect()}
    assert got == cases


def test_tide_label_truncates_toward_zero(spark):
    rows = [("2.9", "3.0", 2), ("-0.9", "-0.8", 0), ("-1.5", "-1.1", -1), ("x", "1", None),
            (None, "1", None), ("NaN", "1", None), ("2.95", "2.95", 2)]
    df = spark.createDataFrame(rows, "a string, b string, want bigint")
    got = df.select("want", tide_label(F.col("a"), F.col("b")).alias("got")).collect()
    assert all(r.want == r.got for r in got)


def test_csv_fields_keep_quoted_commas_and_strip_bom_and_cr(spark):
    # Lines made up for the test.
    rows = [("\ufeff\"Station Name\",\"A, B\"\r", ["Station Name", "A, B"]),
            ('"x","","y"', ["x", "", "y"]),
            ('a,,b', ["a", "", "b"]),
            (',a', ["", "a"]),
            ('"say ""hi""",2', ['say "hi"', "2"]),
            ('"2017-05-03 08:00","', ["2017-05-03 08:00", ""]),
            ("", [])]
    df = spark.createDataFrame([(r[0],) for r in rows], "line string")
    got = [r.v for r in df.select(field_values(strip_line(F.col("line"))).alias("v")).collect()]
    assert got == [r[1] for r in rows]


def test_frame_keys_from_odd_names(spark):
    paths = ["/data/cams/c/c-20170501163059.jpg", "/data/cams/c/c-20170501163059.jpeg.part",
             "/data/cams/c/IMG_1234.jpg", "/data/cams/c/c-20170230120000.jpg", "notes.jpg",
             "/data/cams/c/c-20170501246000.jpg"]
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    fid = frame_id(F.col("path"))
    rows = df.select("path", fid.alias("fid"), capture_time(fid).alias("cap"),
                     hour_floor(capture_time(fid)).alias("hour")).collect()
    got = {r.path: (r.fid, r.cap, r.hour) for r in rows}
    t = dt.datetime(2017, 5, 1, 16, 30, 59)
    assert got[paths[0]] == ("c-20170501163059", t, dt.datetime(2017, 5, 1, 16))
    assert got[paths[1]] == ("c-20170501163059.jpeg", None, None)
    assert got[paths[2]][1] is None and got[paths[3]][1] is None
    assert got[paths[4]] == ("notes", None, None)
    assert got[paths[5]][1] is None


def test_hour_keys_ignore_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Vancouver")
    try:
        df = spark.createDataFrame([("c-20170312023000",)], "fid string")
        row = df.select(hour_floor(capture_time(F.col("fid"))).alias("h")).first()
        key = df.select(minute_text(hour_floor(capture_time(F.col("fid")))).alias("k")).first()
        assert row.h == dt.datetime(2017, 3, 12, 2, 0)
        assert key.k == "2017-03-12 02:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def _image(h, w, c, data):
    return {"origin": "file:x", "height": h, "width": w, "nChannels": c, "mode": 16, "data": data}


def test_pixels_colour_grey_and_validity(spark):
    schema = ("image struct<origin:string, height:int, width:int, nChannels:int, mode:int, "
              "data:binary>")
    rows = [(_image(1, 1, 3, bytes([50, 100, 200])),),   # B, G, R
            (_image(1, 2, 1, bytes([7, 255])),),
            (_image(-1, -1, -1, b""),),
            (_image(2, 2, 3, bytes([1, 2, 3])),)]
    df = spark.createDataFrame(rows, schema)
    out = df.select(valid_image(F.col("image")).alias("ok"),
                    F.when(valid_image(F.col("image")), color_values(F.col("image"))).alias("c"),
                    F.when(valid_image(F.col("image")), grey_values(F.col("image"))).alias("g")
                    ).collect()
    assert [r.ok for r in out] == [True, True, False, False]
    assert out[0].c == [50, 100, 200] and out[0].g == [124]
    assert out[1].c == [7, 7, 7, 255, 255, 255] and out[1].g == [7, 255]


def test_packed_pixels_become_the_same_vectors(spark):
    """Made-up pictures that hold every byte value, line ends among them."""
    schema = "image struct<origin:string, height:int, width:int, nChannels:int, mode:int, data:binary>"
    rows = [(_image(16, 16, 1, bytes(range(256))),), (_image(1, 86, 3, bytes(range(255, -1, -1)) + b"$1"),), (None,)]
    packed = color_bytes(F.col("image"))
    out = spark.createDataFrame(rows, schema).select(
        color_values(F.col("image")).alias("values"), packed.alias("packed"), byte_vector(packed).alias("vec")).collect()
    assert [r["values"] and len(r["values"]) for r in out] == [768, 258, None]
    for row in out[:2]:
        assert list(row["packed"]) == row["values"] == row["vec"].toArray().tolist()
    assert out[2]["packed"] is None and out[2]["vec"] is None


def test_split_side_depends_only_on_the_hour(spark):
    hours = [(dt.datetime(2016, 1, 1) + dt.timedelta(hours=i),) for i in range(500)]
    df = spark.createDataFrame(hours, "obs_time timestamp_ntz")
    one = {r.obs_time: r.side for r in
           df.coalesce(1).select("obs_time", hour_side(F.col("obs_time")).alias("side")).collect()}
    many = {r.obs_time: r.side for r in
            df.repartition(7).select("obs_time", hour_side(F.col("obs_time")).alias("side")).collect()}
    assert one == many
    share = sum(v == "train" for v in one.values()) / len(one)
    assert 0.5 < share < 0.7


def test_time_keys_name_their_input_once():
    """Spark evaluates an expression again for each mention of it."""
    assert str(hour_floor(capture_time(F.col("name_of_frame")))).count("name_of_frame") == 1


def test_every_byte_value_and_empty_data(spark):
    rows = [(bytes(range(256)),), (b"",), (None,)]
    got = spark.createDataFrame(rows, "data binary").select(byte_values(F.col("data"))).collect()
    assert [r[0] for r in got] == [list(range(256)), [], None]


def test_mean_unpacks_an_image_once(spark):
    rows = [((3, bytes([10, 10, 10, 20, 20, 20])),), ((1, bytes([1, 2])),), ((1, b""),), ((1, None),)]
    images = spark.createDataFrame(rows, "image struct<nChannels: int, data: binary>")
    means = images.select(array_mean(grey_values(F.col("image"))).alias("mean"))
    assert [r["mean"] for r in means.collect()] == [15.0, 1.5, None, None]
    assert means._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all") == 1
