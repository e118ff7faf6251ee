"""``Column -> Column`` building blocks used by the operators and jobs."""

from hourlens.functions.labels import (N_WEATHER_CLASSES, WEATHER_CLASSES, is_wet,
                                       tide_label, tide_level, weather_label)
from hourlens.functions.pixels import (array_mean, byte_values, color_values,
                                       grey_values, valid_image)
from hourlens.functions.sensors import SENSOR_COLUMNS, sensor_array
from hourlens.functions.text import csv_fields, field_values, strip_line, unquote
from hourlens.functions.timekeys import (capture_time, frame_id, hash_bucket, hour_floor,
                                         hour_side, minute_text, split_bucket, split_side)

__all__ = [
    "N_WEATHER_CLASSES", "WEATHER_CLASSES", "SENSOR_COLUMNS",
    "array_mean", "byte_values", "capture_time", "color_values", "csv_fields",
    "field_values", "frame_id", "grey_values", "hash_bucket", "hour_floor", "hour_side",
    "is_wet", "minute_text", "sensor_array", "split_bucket", "split_side", "strip_line",
    "tide_label", "tide_level", "unquote", "valid_image", "weather_label",
]
