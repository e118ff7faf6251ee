"""Time keys shared by frames, observations and tide labels.

All times are local standard time without daylight saving and are stored as
``timestamp_ntz``.  Keys are built from text with casts, never with
zone-aware functions, so the session time zone cannot move an hour.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seed text of the keyed train/test split and share of buckets that train.
SPLIT_SEED = "1234"
TRAIN_BUCKETS = 60
FOLD_SEED = "fold"


def parse_minute_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm`` as ``timestamp_ntz``; NULL when it is not one."""
    ok = text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}$")
    return F.when(ok, text.try_cast("timestamp_ntz"))


def parse_minute_or_second_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm`` or ``yyyy-MM-dd HH:mm:ss`` as ``timestamp_ntz``."""
    ok = text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:\d{2})?$")
    return F.when(ok, text.try_cast("timestamp_ntz"))


def file_name(path: Column) -> Column:
    """Last path segment."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def frame_id(path: Column) -> Column:
    """File name without its last extension (``x.jpeg.part`` gives ``x.jpeg``)."""
    return F.regexp_replace(file_name(path), r"\.[^.]*$", "")


def capture_time(frame: Column) -> Column:
    """Capture time from the last 14 characters ``yyyyMMddHHmmss`` of a frame id."""
    # Each step names the one before once: Spark would evaluate it again for every mention.
    text = F.regexp_replace(F.regexp_extract(frame, r"(\d{14})$", 1),
                            r"^(\d{4})(\d{2})(\d{2})(\d{2})(\d{2})(\d{2})$", "$1-$2-$3 $4:$5:$6")
    return text.try_cast("timestamp_ntz")


def hour_floor(ts: Column) -> Column:
    """Timestamp with minutes and seconds set to zero (zone independent)."""
    return F.concat(F.substring(ts.cast("string"), 1, 13), F.lit(":00:00")).try_cast("timestamp_ntz")


def minute_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm`` text of a timestamp."""
    return F.substring(ts.cast("string"), 1, 16)


def tide_time_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm``, with ``:ss`` only when the seconds are not zero."""
    full = ts.cast("string")
    seconds = F.substring(full, 18, 2)
    return F.when(seconds == "00", F.substring(full, 1, 16)).otherwise(F.substring(full, 1, 19))


def hash_bucket(text: Column, buckets: int = 100) -> Column:
    """First 8 hex digits of ``md5(text)`` as an unsigned integer, modulo ``buckets``."""
    return (F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") % buckets).cast("int")


def split_bucket(key: Column, seed: str = SPLIT_SEED) -> Column:
    return hash_bucket(F.concat(F.lit(seed + ":"), key))


def split_side(bucket: Column, train_buckets: int = TRAIN_BUCKETS) -> Column:
    return F.when(bucket < train_buckets, F.lit("train")).otherwise(F.lit("test"))


def hour_side(obs_time: Column, seed: str = SPLIT_SEED) -> Column:
    """Train or test side of an hour, from a hash of its text key only."""
    return split_side(split_bucket(minute_text(obs_time), seed))


def fold_of(obs_time: Column, folds: int = 3) -> Column:
    """Cross-validation fold of an hour, from a hash of its text key only."""
    return hash_bucket(F.concat(F.lit(FOLD_SEED + ":"), minute_text(obs_time)), folds)


def hours_between(start: Column, end: Column) -> Column:
    """Whole hours from ``start`` to ``end`` (both hour-aligned, zone free)."""
    return F.timestamp_diff("HOUR", start, end)


def fractional_hours_between(start: Column, end: Column) -> Column:
    """Hours from ``start`` to ``end`` as a double (zone free)."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(3_600_000_000.0)


def add_hours(ts: Column, hours) -> Column:
    """``ts`` plus a number of hours, without any time-zone shift."""
    n = hours if isinstance(hours, Column) else F.lit(hours)
    return F.timestamp_add("HOUR", n, ts)


def export_revision(file: Column) -> Column:
    """Revision ``n`` of a re-exported file ``..._rn.csv``; 0 for an original."""
    rev = F.regexp_extract(file, r"_r(\d+)\.csv$", 1)
    return F.when(rev == "", F.lit(0)).otherwise(rev.try_cast("int"))
