"""One hourly table per station: weather, tide level and webcam brightness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlens.functions.labels import weather_label
from hourlens.operators import stations as st
from hourlens.operators.joins import join_small
from hourlens.plans import frames as frame_jobs
from hourlens.plans import tides as tide_jobs
from hourlens.plans import weather as wx
from hourlens.session import work_dir
from hourlens.sources import files, tables

HOUR = ["climate_id", "obs_time"]


def _whole_hours(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("climate_id").isNotNull()
                      & (F.date_trunc("HOUR", "obs_time").cast("timestamp_ntz") == F.col("obs_time")))


def station_hour_dataset(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every station hour that has weather, a tide label or usable frames.

    Each source is reduced to one row per station and hour before the joins, so
    repeated tide rows and several cameras never multiply rows.
    """
    out_dir = out_dir or work_dir(spark, "station_hour_dataset")
    weather = _whole_hours(st.current_observations(wx.observations(spark, tables_dir))).select(
        *HOUR, "weather", weather_label(F.col("weather")).alias("weather_label"), *st.MEASUREMENT_COLUMNS)

    gauges = (tables.cameras(spark, tables_dir).where("climate_id IS NOT NULL AND tide_gauge IS NOT NULL")
              .select("climate_id", F.col("tide_gauge").alias("station_id")).distinct())
    labels = tide_jobs.tide_labels(spark, tables_dir).where("label IS NOT NULL")
    levels = (labels.groupBy("station_id", "obs_time").agg(F.max("label").alias("label")))
    tides = (_whole_hours(join_small(levels, gauges, "station_id"))
             .groupBy(*HOUR).agg(F.max("label").alias("tide_label")))

    frames = (_whole_hours(frame_jobs.frame_brightness(spark, tables_dir)).groupBy(*HOUR)
              .agg(F.count(F.lit(1)).alias("n_frames"), F.avg("brightness").alias("mean_brightness")))
    hours = weather.join(tides, HOUR, "full").join(frames, HOUR, "full")
    return files.write_and_reload(
        spark, hours.withColumn("n_frames", F.coalesce("n_frames", F.lit(0).cast("bigint"))), out_dir)
