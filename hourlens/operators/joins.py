"""Joins whose broadcast side is measured before it is broadcast.

A broadcast join avoids shuffling the large side (frames with their pixels,
millions of observation lines), but it is only safe when the small side is
known to be small.  ``measured_size`` runs one aggregation that returns the
exact row count and byte size of a table; ``join_small`` broadcasts the side
only when both are under the limits and otherwise falls back to a shuffle
join, where adaptive execution can still split skewed partitions.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Upper bounds for a side that may be broadcast to every executor.
BROADCAST_MAX_ROWS = 5_000_000
BROADCAST_MAX_BYTES = 256 * 1024 * 1024


def _fixed_width(dtype: T.DataType) -> int:
    """Bytes of a fixed-width value as Spark's row format stores it."""
    if isinstance(dtype, (T.BooleanType, T.ByteType)):
        return 1
    if isinstance(dtype, T.ShortType):
        return 2
    if isinstance(dtype, (T.IntegerType, T.FloatType, T.DateType)):
        return 4
    if isinstance(dtype, T.StructType):
        return sum(_fixed_width(f.dataType) for f in dtype.fields) + 8
    return 8


def _value_bytes(field: T.StructField) -> Column:
    dtype = field.dataType
    col = F.col(f"`{field.name}`")
    if isinstance(dtype, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(col), F.lit(0)) + F.lit(8)
    if isinstance(dtype, T.ArrayType):
        return (F.coalesce(F.size(col), F.lit(0)) * F.lit(_fixed_width(dtype.elementType))
                + F.lit(16))
    return F.lit(_fixed_width(dtype))


def size_of(df: DataFrame) -> list[Column]:
    """Aggregates for the row count ``n`` and the approximate in-memory ``bytes`` of ``df``."""
    width = F.lit(0)
    for field in df.schema.fields:
        width = width + _value_bytes(field)
    return [F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(width), F.lit(0)).alias("bytes")]


def measured_size(df: DataFrame) -> tuple[int, int]:
    """Exact row count and approximate in-memory bytes of ``df`` (one job)."""
    row = df.agg(*size_of(df)).first()
    return int(row["n"]), int(row["bytes"])


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                   max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    rows, size = measured_size(df)
    return rows <= max_rows and size <= max_bytes


def join_small(large: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES,
               persist_small: bool = True) -> DataFrame:
    """Join ``large`` with ``small``, broadcasting ``small`` only when measured small.

    ``small`` is persisted first so the measuring job and the join read it
    once; when it is too large the join shuffles both sides instead.
    """
    if persist_small:
        small = small.persist(StorageLevel.MEMORY_AND_DISK)
    if fits_broadcast(small, max_rows, max_bytes):
        return large.join(F.broadcast(small), on, how)
    return large.join(small, on, how)
