"""Readers for the raw tables the jobs start from.

Every reader takes the folder that holds the tables (one Parquet dataset per
table, ``<folder>/<name>.parquet``) and selects only the columns the jobs use,
so Parquet column pruning starts at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STATION_LINES = "station_lines"
GAUGE_ROWS = "gauge_rows"
CAMERA_FRAMES = "camera_frames"
CAMERAS = "cameras"
HISTOGRAM_LINES = "histogram_lines"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def station_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw station export text: ``file, line_no, line``, one row per line."""
    return read_table(spark, tables_dir, STATION_LINES).select("file", "line_no", "line")


def gauge_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw tide-gauge CSV rows, all strings, positional as read."""
    return read_table(spark, tables_dir, GAUGE_ROWS).select(
        "station_id", "obs_time", "qc", "level_a", "level_b", "file")


def camera_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered and decoded webcam images, one row per delivered file."""
    return read_table(spark, tables_dir, CAMERA_FRAMES).select(
        "path", "camera_id", "modified_at", "image")


def cameras(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Camera registry (the columns the jobs use)."""
    return read_table(spark, tables_dir, CAMERAS).select(
        "camera_id", "code", "climate_id", "tide_gauge", "width", "height", "channels")


def histogram_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """LIBSVM histogram text: ``file, line_no, line``, one row per line."""
    return read_table(spark, tables_dir, HISTOGRAM_LINES).select("file", "line_no", "line")
