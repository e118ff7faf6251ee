"""Tide-gauge jobs: hourly labels, label indexing, daily extremes and audits."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlens.functions.labels import tide_label, weather_label
from hourlens.functions.timekeys import hour_side, tide_time_text
from hourlens.operators import tides as td
from hourlens.operators.joins import join_small
from hourlens.plans import weather as wx
from hourlens.plans.weather import hour_gaps
from hourlens.session import work_dir
from hourlens.sources import files, tables

TIDE_JSON_SCHEMA = "`Date/Time` string, label bigint"


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.gauge_rows(spark, tables_dir)


def tide_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned tide labels (no write)."""
    return td.clean_tides(_rows(spark, tables_dir))


def clean_tide_exports(spark: SparkSession, tables_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """Raw gauge rows to whole-number hourly tide labels.

    Writes the label table (Parquet) and the labels as JSON lines with the
    hour text and label, the form the tide classifier reads.
    """
    out_dir = out_dir or work_dir(spark, "clean_tide_exports")
    labels = files.write_and_reload(spark, tide_labels(spark, tables_dir), f"{out_dir}/labels")
    files.write_json(as_tide_json(labels), f"{out_dir}/json")
    return labels


def as_tide_json(labels: DataFrame) -> DataFrame:
    """``Date/Time`` text and ``label``, the exchange form of tide labels."""
    return labels.select(tide_time_text(F.col("obs_time")).alias("Date/Time"), "label")


def tide_labels_json_roundtrip(spark: SparkSession, tables_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Write tide labels as JSON lines and read them back under a fixed schema."""
    out_dir = out_dir or work_dir(spark, "tide_labels_json")
    files.write_json(as_tide_json(tide_labels(spark, tables_dir)), out_dir)
    back = files.read_json(spark, out_dir, TIDE_JSON_SCHEMA)
    return back.select(F.col("`Date/Time`").alias("date_time"), "label")


def label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tide labels mapped to dense class indices, most frequent first.

    The order is MLlib's ``StringIndexer`` frequency order over the label's
    decimal text: descending count, ties by text.
    """
    labels = tide_labels(spark, tables_dir).where(F.col("label").isNotNull())
    counts = labels.groupBy("label").agg(F.count(F.lit(1)).alias("n")) \
        .withColumn("label_text", F.col("label").cast("string"))
    indexer = StringIndexer(inputCol="label_text", outputCol="index",
                            stringOrderType="frequencyDesc").fit(
        labels.select(F.col("label").cast("string").alias("label_text")))
    return indexer.transform(counts).select("label", "n", F.col("index").cast("int"))


def tide_daily_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each gauge's daily high and low water and when it was first reached."""
    readings = td.tide_readings(_rows(spark, tables_dir))
    far = F.lit("2999-01-01 00:00:00").cast("timestamp_ntz")
    later_is_smaller = F.timestamp_diff("MICROSECOND", F.col("obs_time"), far)
    daily = readings.groupBy("station_id", F.to_date("obs_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.max("level").alias("high_level"),
        F.max_by("obs_time", F.struct(F.col("level"), later_is_smaller)).alias("high_time"),
        F.min("level").alias("low_level"),
        F.min_by("obs_time", F.struct(F.col("level"), F.col("obs_time"))).alias("low_time"))
    return daily.select("station_id", "day", "n_readings", "high_level", "high_time",
                        "low_level", "low_time",
                        (F.col("high_level") - F.col("low_level")).alias("range_m"))


def tide_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tide file: headers, NULL stations, off-hour rows, kept rows, repeats."""
    rows = _rows(spark, tables_dir)
    station = F.col("station_id")
    header = F.coalesce(station == td.HEADER_TOKEN, F.lit(False))
    other = station.isNotNull() & ~header
    kept = other & td.on_the_hour(F.col("obs_time"))
    label = tide_label(F.col("level_a"), F.col("level_b"))
    per_file = rows.groupBy("file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(header, True)).alias("n_header"),
        F.count(F.when(station.isNull(), True)).alias("n_null_station"),
        F.count(F.when(other & ~td.on_the_hour(F.col("obs_time")), True)).alias("n_off_hour"),
        F.count(F.when(kept, True)).alias("n_kept"),
        F.count(F.when(kept & label.isNull(), True)).alias("n_null_label"))
    # Distinct rows per file: the grouping treats NULL as equal to NULL.
    distinct = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("c")) \
        .groupBy("file").agg(F.count(F.lit(1)).alias("n_distinct"))
    return per_file.join(distinct, "file", "left").select(
        "file", "n_rows", "n_header", "n_null_station", "n_off_hour", "n_kept", "n_null_label",
        (F.col("n_rows") - F.col("n_distinct")).alias("n_repeats"))


def tide_hour_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per gauge, hours between its first and last label without a usable reading."""
    labels = tide_labels(spark, tables_dir).where(F.col("obs_time").isNotNull())
    aligned = labels.where((F.minute("obs_time") == 0) & (F.second("obs_time") == 0))
    gaps = hour_gaps(aligned.select("station_id", F.col("obs_time").alias("hour")), "station_id")
    labelled = aligned.where(F.col("label").isNotNull()).groupBy("station_id") \
        .agg(F.count_distinct("obs_time").alias("n_labelled"))
    return gaps.join(labelled, "station_id", "left").select(
        "station_id", "first_time", "last_time", "n_expected", "n_present",
        F.coalesce("n_labelled", F.lit(0)).alias("n_labelled"), "n_missing")


def weather_tide_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather class against tide label over station-hours that have both."""
    cams = tables.cameras(spark, tables_dir)
    pairs = cams.where(F.col("tide_gauge").isNotNull()) \
        .select("climate_id", "tide_gauge").distinct()
    weather = wx.current_observations(spark, tables_dir).select(
        "climate_id", "obs_time", weather_label(F.col("weather")).alias("weather_label"))
    weather = join_small(weather, pairs, "climate_id", "inner")
    tides = tide_labels(spark, tables_dir).where(
        F.col("label").isNotNull() & F.col("obs_time").isNotNull()) \
        .select(F.col("station_id").alias("tide_gauge"), "obs_time",
                F.col("label").alias("tide_label")).distinct()
    joined = weather.join(tides, ["tide_gauge", "obs_time"], "inner")
    combos = joined.select("climate_id", "obs_time", "tide_label", "weather_label").distinct()
    return combos.groupBy("weather_label", "tide_label").agg(F.count(F.lit(1)).alias("n"))


# Hours that the main tides take: two a day by moon and sun, and one a day.
TIDE_PERIODS = (12.4206012, 12.0, 12.65834751, 11.96723606, 23.93447213, 25.81933871, 24.06588766)
PENALTY = 2.0


def harmonics(time: Column) -> list[Column]:
    """A constant, and a sine and cosine of each tide's phase at ``time``."""
    hours = F.timestamp_diff("HOUR", F.lit("2000-01-01 00:00:00").cast("timestamp_ntz"), time)
    waves = [wave(2 * math.pi / period * hours) for period in TIDE_PERIODS for wave in (F.cos, F.sin)]
    return [F.lit(1.0), *waves]


def _solved(sums: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Least squares from sums of products, one row per gauge; a small penalty keeps short records calm."""
    n = 1 + 2 * len(TIDE_PERIODS)
    penalty = np.diag([1e-9] + [PENALTY] * (n - 1))
    for rows in sums:
        weights = []
        for products in rows["products"]:
            whole = np.zeros((n + 1, n + 1))
            whole[np.triu_indices(n + 1)] = products
            whole += np.triu(whole, 1).T
            weights.append(np.linalg.solve(whole[:n, :n] + penalty, whole[:n, n]).tolist())
        yield pd.DataFrame({"station_id": rows["station_id"], "weights": weights})


def tide_models(levels: DataFrame) -> DataFrame:
    """``station_id, weights`` of the harmonics, fitted to ``station_id, obs_time, level``.

    Each gauge is reduced to sums of products, combined before the shuffle, so a
    long record is never gathered.
    """
    parts = [*harmonics(F.col("obs_time")), F.col("level")]
    named = levels.select("station_id", *(part.alias(f"x{i}") for i, part in enumerate(parts)))
    products = [F.sum(F.col(f"x{i}") * F.col(f"x{j}")) for i in range(len(parts)) for j in range(i, len(parts))]
    return (named.groupBy("station_id").agg(F.array(*products).alias("products"))
            .mapInPandas(_solved, "station_id string, weights array<double>"))


def predict_tide_levels(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Measured and estimated water level of every hour of each gauge's record.

    The estimate follows the regular tides as fitted to the gauge's training hours.
    """
    on_hour = (F.minute("obs_time") == 0) & (F.second("obs_time") == 0)
    hourly = (td.tide_readings(_rows(spark, tables_dir)).where(on_hour & ~F.isnan("level") & (F.abs("level") < float("inf")))
              .groupBy("station_id", "obs_time").agg(F.avg("level").alias("level")))
    hourly = files.write_and_reload(spark, hourly, work_dir(spark, "hourly_levels"))
    models = tide_models(hourly.where(hour_side(F.col("obs_time")) == "train"))
    spans = hourly.groupBy("station_id").agg(F.min("obs_time").alias("first"), F.max("obs_time").alias("last"))
    every = spans.select("station_id", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 HOUR"))).alias("obs_time"))
    waves = harmonics(F.col("obs_time"))
    estimate = sum(F.col("weights")[i] * wave for i, wave in enumerate(waves))
    return files.write_and_reload(spark, (
        every.join(hourly, ["station_id", "obs_time"], "left").join(models, "station_id")
        .select("station_id", "obs_time", hour_side(F.col("obs_time")).alias("side"), "level", estimate.alias("estimate"))),
        out_dir or work_dir(spark, "tide_levels"))
