"""Station measurements as model features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Measurements appended to pixel features, in this order.
SENSOR_COLUMNS = ["rel_hum_pct", "temp_c", "wind_dir_10deg", "wind_speed_kmh",
                  "visibility_km", "dew_point_c"]


def sensor_or_zero(value: Column) -> Column:
    """A measurement as a double, 0.0 when missing."""
    return F.coalesce(value.cast("double"), F.lit(0.0))


def sensor_array(columns: list[str] | None = None) -> Column:
    """``array<double>`` of the six measurements, missing values as 0.0."""
    return F.array(*[sensor_or_zero(F.col(c)) for c in (columns or SENSOR_COLUMNS)])


def append_sensors(pixels: Column, sensors: Column) -> Column:
    """Pixel values as doubles followed by the sensor values."""
    return F.concat(pixels.cast("array<double>"), sensors)
