"""Pixel columns computed from the image struct of Spark's image source.

``image.data`` holds row-major pixels with interleaved channels, one byte per
value, in B, G, R order for colour images.  The helpers unpack it into integer
arrays with built-in expressions (text of one character for each byte).  Jobs that
need model vectors keep pictures as bytes, an eighth of the size, and turn whole
Arrow batches of them into vectors, which takes about a quarter of the time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTES = "ISO-8859-1"  # one character for each byte, with the same number


def valid_image(image: Column) -> Column:
    """Decoded image whose byte count matches height x width x channels."""
    return F.coalesce(
        (image["height"] > 0) & (image["width"] > 0)
        & (F.length(image["data"]) == image["height"] * image["width"] * image["nChannels"]),
        F.lit(False))


def byte_values(data: Column) -> Column:
    """``array<int>`` of the bytes of a binary column, each 0-255."""
    # An empty text splits into one empty character, which the slice leaves out.
    characters = F.slice(F.split(F.decode(data, _BYTES), ""), F.lit(1), F.length(data))
    return F.transform(characters, F.ascii)


def luma_values(data: Column) -> Column:
    """Integer luma of B, G, R byte triples, read in one pass over the bytes."""
    def luma(triple: Column) -> Column:
        b, g, r = F.ascii(triple), F.ascii(F.substring(triple, 2, 1)), F.ascii(F.substring(triple, 3, 1))
        return F.floor((r * 299 + g * 587 + b * 114 + 500) / 1000).cast("int")
    return F.transform(F.regexp_extract_all(F.decode(data, _BYTES), F.lit("(?s)..."), F.lit(0)), luma)


def color_values(image: Column) -> Column:
    """Colour values: every byte for 3 channels; a grey byte repeated 3 times."""
    values = byte_values(image["data"])
    grey_as_color = F.flatten(F.transform(values, lambda v: F.array(v, v, v)))
    return F.when(image["nChannels"] == 1, grey_as_color).otherwise(values)


def grey_from_color(color: Column) -> Column:
    """Integer luma (299 R + 587 G + 114 B + 500) div 1000 from B, G, R triples."""
    n = F.size(color) / 3
    idx = F.when(n > 0, F.sequence(F.lit(0), (n - 1).cast("int"))).otherwise(
        F.array().cast("array<int>"))

    def luma(i: Column) -> Column:
        b = F.element_at(color, i * 3 + 1)
        g = F.element_at(color, i * 3 + 2)
        r = F.element_at(color, i * 3 + 3)
        return ((r * 299 + g * 587 + b * 114 + 500) / 1000).cast("int")
    return F.transform(idx, luma)


def color_bytes(image: Column) -> Column:
    """The values of ``color_values`` as a binary column, one byte each."""
    tripled = F.encode(F.regexp_replace(F.decode(image["data"], _BYTES), "(?s)(.)", "$1$1$1"), _BYTES)
    return F.when(image["nChannels"] == 1, tripled).otherwise(image["data"])


@F.arrow_udf(VectorUDT())
def byte_vector(data: pa.Array) -> pa.Array:
    """MLlib dense vectors of the bytes of a binary column, each 0-255."""
    pictures = [picture or b"" for picture in data.to_pylist()]
    ends = np.cumsum([0, *map(len, pictures)], dtype=np.int32)
    values = pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(pictures), np.uint8).astype(np.float64))
    dense = pa.array(np.ones(len(data), np.int8))
    # A dense vector has neither a size nor indices of its own.
    return pa.StructArray.from_arrays(
        [dense, pa.nulls(len(data), pa.int32()), pa.nulls(len(data), pa.list_(pa.int32())), values],
        ["type", "size", "indices", "values"], mask=data.is_null())


def grey_values(image: Column) -> Column:
    """One grey value per pixel; a one-channel image keeps its bytes."""
    return F.when(image["nChannels"] == 1, byte_values(image["data"])).otherwise(
        luma_values(image["data"]))


def array_mean(values: Column) -> Column:
    """Average of an integer array as a double; NULL for an empty array."""
    def mean(given: Column) -> Column:
        total = F.aggregate(given, F.lit(0).cast("bigint"), lambda acc, v: acc + v)
        return F.when(F.size(given) > 0, total / F.size(given))
    # ``values`` is named once: Spark would unpack an image again for every mention.
    return F.get(F.transform(F.array(values), mean), F.lit(0))


def as_doubles(values: Column) -> Column:
    return values.cast("array<double>")
