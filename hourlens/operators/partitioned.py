"""Merge batches into a Parquet table that is partitioned by time.

A batch reads and replaces only the partitions of its own months or days; all
others stay as they are.  The merge rules used with it give the same rows however
often and in whatever batches the input arrives, so a batch that broke off, or that
a restarted stream delivers again, is simply merged once more.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PERIOD = "period"
NO_PERIOD = "none"
Merge = Callable[[DataFrame | None, DataFrame], DataFrame]


def month_of(time: Column) -> Column:
    """``yyyy-MM``."""
    return F.substring(time.cast("string"), 1, 7)


def day_of(time: Column) -> Column:
    """``yyyy-MM-dd``."""
    return F.substring(time.cast("string"), 1, 10)


def read_partitioned(spark: SparkSession, table_dir: str, periods: list[str] | None = None) -> DataFrame | None:
    """The table's rows, of all or some ``periods``; None if nothing was written there yet.

    Only the folders of those ``periods`` are listed, so a batch costs no more as the table grows.
    """
    folders = table_dir if periods is None else f"{table_dir}/{PERIOD}={{{','.join(periods)}}}"
    try:
        return spark.read.option("basePath", table_dir).parquet(folders).drop(PERIOD)
    except AnalysisException:
        return None


def merge_batch(spark: SparkSession, table_dir: str, batch: DataFrame, merge: Merge, period: Column) -> list[str]:
    """Merge ``batch`` into the table and return the periods it replaced.

    ``merge(current, batch)`` gets the table's rows of the batch's periods.
    ``period`` must follow from the columns that batch and merged rows share.
    """
    period = F.coalesce(period, F.lit(NO_PERIOD)).alias(PERIOD)
    batch = batch.persist()
    try:
        periods = sorted(row[0] for row in batch.select(period).distinct().collect())
        if periods:
            merged = merge(read_partitioned(spark, table_dir, periods), batch)
            (merged.withColumn(PERIOD, period).hint("rebalance", PERIOD)
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(PERIOD).parquet(table_dir))
        return periods
    finally:
        batch.unpersist()
