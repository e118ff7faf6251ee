"""Tide-gauge cleaning: raw positional rows to whole-number hourly labels.

Gauge exports repeat their header row, some gauges report every 15 minutes
and a few times carry seconds.  A reading is kept when its time text contains
an on-the-hour pattern anywhere (so ``12:00:30`` passes and ``12:15`` fails)
and its station is neither NULL nor the header token.  Each row is cleaned on
its own, so the same function serves batch and streaming jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlens.functions.labels import reading, tide_label, tide_level
from hourlens.functions.timekeys import parse_minute_or_second_time

ON_THE_HOUR = r"\d\d\d\d-\d\d-\d\d \d\d:00"
HEADER_TOKEN = "STATION_ID"

TIDE_LABEL_COLUMNS = ["station_id", "obs_time", "label", "file"]


def on_the_hour(obs_time) -> "F.Column":
    return F.coalesce(obs_time.rlike(ON_THE_HOUR), F.lit(False))


def is_reading_row(station_id) -> "F.Column":
    return station_id.isNotNull() & (station_id != HEADER_TOKEN)


def kept_rows(rows: DataFrame) -> DataFrame:
    """Rows that carry an on-the-hour reading of a real station."""
    return rows.where(on_the_hour(F.col("obs_time")) & is_reading_row(F.col("station_id")))


def clean_tides(rows: DataFrame) -> DataFrame:
    """``station_id, obs_time, label, file``; one row per kept input row."""
    return kept_rows(rows).select(
        "station_id",
        parse_minute_or_second_time(F.col("obs_time")).alias("obs_time"),
        tide_label(F.col("level_a"), F.col("level_b")).alias("label"),
        "file")


def tide_readings(rows: DataFrame) -> DataFrame:
    """Kept rows with a parsed time and both levels numeric, level not truncated."""
    kept = kept_rows(rows).select(
        "station_id",
        parse_minute_or_second_time(F.col("obs_time")).alias("obs_time"),
        tide_level(F.col("level_a"), F.col("level_b")).alias("level"),
        reading(F.col("level_a")).alias("a"), reading(F.col("level_b")).alias("b"))
    return kept.where(F.col("obs_time").isNotNull() & F.col("level").isNotNull()) \
        .select("station_id", "obs_time", "level")
