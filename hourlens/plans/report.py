"""The end-to-end analysis: clean exports, prepare frames, train both classifiers.

``analysis_report`` runs the stages in order and writes each stage's output
under one folder: cleaned observations, tide labels, the frame table,
per-task predictions and the accuracy report.  A caller that already has a
stage's output passes it in and the stage is skipped; reused tables give
exactly the rows a recomputation would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlens.functions.labels import weather_label
from hourlens.functions.timekeys import hour_side
from hourlens.operators.joins import join_small
from hourlens.plans import classify as cl
from hourlens.plans import frames as frame_jobs
from hourlens.plans import tides as tide_jobs
from hourlens.plans import weather as wx
from hourlens.session import work_dir
from hourlens.sources import files, tables


def examples_from_frames(frames: DataFrame, cameras: DataFrame, observations: DataFrame,
                         tide_labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Weather and tide examples from a prepared frame table."""
    small = frames.where((F.col("width") == cl.FRAME_WIDTH) & (F.col("height") == cl.FRAME_HEIGHT))
    reg = cameras.select("camera_id", "climate_id", "tide_gauge")
    keyed = join_small(small, reg, "camera_id", "inner")
    obs = observations.where(F.col("obs_time").isNotNull()).select(
        "climate_id", "obs_time", "file", "line_no", "weather")
    weather = keyed.join(obs, ["climate_id", "obs_time"], "inner").select(
        "path", "file", "line_no", "obs_time", weather_label(F.col("weather")).alias("label"),
        F.col("pixels").alias("features"), hour_side(F.col("obs_time")).alias("side"))
    tide = frame_jobs.frames_tide_pairs(keyed, tide_labels.where(F.col("label").isNotNull())) \
        .select("path", "station_id", "obs_time", "label", F.col("pixels").alias("features"),
                hour_side(F.col("obs_time")).alias("side"))
    return weather, tide


def analysis_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                    grey: bool = False, observations: DataFrame | None = None,
                    tide_labels: DataFrame | None = None,
                    frames: DataFrame | None = None) -> DataFrame:
    """Two accuracy rows (weather, tide) of the logistic classifiers.

    ``grey`` trains on grey frames (192 values) and reports ``logistic_grey``.
    """
    out_dir = out_dir or work_dir(spark, "analysis_report")
    if observations is None:
        observations = wx.clean_weather_exports(spark, tables_dir, f"{out_dir}/weather")
    if tide_labels is None:
        tide_labels = tide_jobs.clean_tide_exports(spark, tables_dir, f"{out_dir}/tides")
    kind = "grey" if grey else "color"
    if frames is None:
        frames = files.write_and_reload(
            spark, frame_jobs.frame_table(spark, tables_dir, kind, observations),
            f"{out_dir}/frames")
    weather_ex, tide_ex = examples_from_frames(frames, tables.cameras(spark, tables_dir),
                                               observations, tide_labels)
    weather_ex = cl.stored(spark, weather_ex, f"{out_dir}/weather_examples")
    tide_ex = cl.stored(spark, tide_ex, f"{out_dir}/tide_examples")
    model = "logistic_grey" if grey else "logistic"
    weather_row, weather_scored = cl.fit_task(weather_ex, "weather", "logistic",
                                              index_labels=False, scored_dir=f"{out_dir}/scored/weather")
    tide_row, tide_scored = cl.fit_task(tide_ex, "tide", "logistic", scored_dir=f"{out_dir}/scored/tide")
    files.write_json(weather_scored.select(*cl.WEATHER_KEYS, "label", "prediction",
                                           cl.padded_probability().alias("probability")),
                     f"{out_dir}/predictions/weather")
    files.write_json(tide_scored.select(*cl.TIDE_KEYS, "label", "prediction"),
                     f"{out_dir}/predictions/tide")
    rows = weather_row.unionByName(tide_row).withColumn("model", F.lit(model))
    report = files.write_and_reload(spark, rows, f"{out_dir}/report_table")
    files.write_accuracy(report, f"{out_dir}/report")
    return report


def analysis_report_grey(spark: SparkSession, tables_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """The analysis on grey frames, as the no-colour run does."""
    return analysis_report(spark, tables_dir, out_dir, grey=True)
