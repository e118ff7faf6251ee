"""File formats the jobs exchange: CSV, JSON lines, Parquet tables, text reports.

Writers always create a new folder (or overwrite one the caller names) and
write many rows per file; readers take an explicit schema, so no
inference pass runs over the data, except where a job must take types as they come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> str:
    """Write a Parquet table and return its path."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_and_reload(spark: SparkSession, df: DataFrame, path: str,
                     partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet and read it back, cutting the lineage."""
    write_table(df, path, partition_by=partition_by)
    return spark.read.schema(df.schema).parquet(path) if not partition_by \
        else spark.read.parquet(path)


# Headerless CSV that keeps spaces, backslashes and inner carriage returns, and
# tells NULL (nothing) from empty text (two quotes).
CSV_TEXT = {"header": "false", "escape": '"', "lineSep": "\n",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_csv(df: DataFrame, path: str) -> str:
    """Headerless CSV, overwriting the folder."""
    df.write.mode("overwrite").options(**CSV_TEXT).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Headerless CSV under the given column names and types."""
    # What nothing stands for must differ from empty text, which is a value.
    return spark.read.schema(schema).options(**CSV_TEXT, nullValue="\0").csv(path)


def write_json(df: DataFrame, path: str) -> str:
    """JSON lines, many objects per file, overwriting the folder."""
    df.write.mode("overwrite").option("ignoreNullFields", "true").json(path)
    return path


def read_json(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """JSON lines under a fixed schema (no inference pass)."""
    return spark.read.schema(schema).json(path)


def read_json_inferred(spark: SparkSession, path: str) -> DataFrame:
    """JSON lines with an inferred schema (an extra pass over the data)."""
    return spark.read.json(path)


def write_report(df: DataFrame, path: str, template: str, *columns: str) -> str:
    """One text line per row, formatted with ``format_string``."""
    df.select(F.format_string(template, *[F.col(c) for c in columns]).alias("value")) \
        .coalesce(1).write.mode("overwrite").text(path)
    return path


def write_accuracy(report: DataFrame, path: str) -> str:
    """One text line per row of an accuracy report."""
    return write_report(report, path, "%s, %s: %s of the test examples right (%d to train, %d to test)",
                        "task", "model", "accuracy", "n_train", "n_test")
