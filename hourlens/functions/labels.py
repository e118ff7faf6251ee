"""Class labels: the weather class of a description and the tide label.

Weather descriptions are free text such as ``Rain,Fog`` or ``Mostly Cloudy``.
The class is decided by the first listed condition the description contains
(case-sensitive); the order matters, because ``Rain Showers`` must be tested
before ``Rain`` and ``Snow Showers`` before ``Snow``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weather conditions in test order, with the class each one maps to.
# A description that contains none of them is class 0.
WEATHER_CLASSES = [
    ("Clear", 1),
    ("Cloudy", 2),
    ("Fog", 3),
    ("Drizzle", 4),
    ("Moderate Rain", 5),
    ("Rain Showers", 7),
    ("Rain", 6),
    ("Snow Showers", 9),
    ("Snow", 8),
]

# Number of weather classes (0 = none of the listed conditions).
N_WEATHER_CLASSES = 10

# Conditions that make an hour "wet" in monthly summaries (case-sensitive).
WET_CONDITIONS = ["Rain", "Drizzle", "Snow"]

NBSP = "\u00a0"


def normalise_spaces(text: Column) -> Column:
    """Non-breaking spaces count as ordinary spaces."""
    return F.translate(text, NBSP, " ")


def weather_label(description: Column) -> Column:
    """Weather class 0-9 of a description; NULL for a NULL description."""
    text = normalise_spaces(description)
    expr = None
    for condition, label in WEATHER_CLASSES:
        test = text.contains(condition)
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    return F.when(description.isNull(), F.lit(None).cast("bigint")).otherwise(
        expr.otherwise(F.lit(0)).cast("bigint"))


def is_wet(description: Column) -> Column:
    """True when the description mentions rain, drizzle or snow."""
    test = F.lit(False)
    for condition in WET_CONDITIONS:
        test = test | F.coalesce(description.contains(condition), F.lit(False))
    return test


def reading(text: Column) -> Column:
    """A numeric reading; NULL when missing, unparsable, NaN or infinite."""
    value = text.try_cast("double")
    finite = ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return F.when(finite, value)


def tide_level(level_a: Column, level_b: Column) -> Column:
    """Mean of the two readings as a double; NULL if either is not a number."""
    return (reading(level_a) + reading(level_b)) / F.lit(2.0)


def tide_label(level_a: Column, level_b: Column) -> Column:
    """Whole-number tide level: the mean of both readings truncated toward zero."""
    return tide_level(level_a, level_b).try_cast("bigint")
