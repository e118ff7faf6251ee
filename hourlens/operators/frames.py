"""Frame preparation: delivered camera files to keyed pixel tables.

A path may be delivered several times (exact repeats and later re-sends);
the latest delivery is the frame.  The expensive column is ``image.data``, so
the operators work on keys first and touch the bytes once:

1. ``delivery_summary`` groups deliveries by path over small columns only
   (times, camera id, image shape, byte count) and remembers which physical
   row is the latest delivery (``src_file``, ``src_row``).
2. Filters and joins (valid image, registered camera, frame hour, an
   observation in that hour) run on those keys.
3. ``attach_pixels`` fetches the bytes of exactly the chosen rows by their
   identity and unpacks them with built-in expressions.  The chosen rows travel
   to the images, never the other way: where they are too many for one
   broadcast, the files are dealt with in groups, each with a broadcast of its own.

A hot camera holding a large share of all frames is harmless here: grouping
is by path, and every path has only a handful of deliveries.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlens.functions.pixels import array_mean, color_bytes, color_values, grey_values, valid_image
from hourlens.functions.timekeys import capture_time, frame_id, hour_floor
from hourlens.operators.joins import BROADCAST_MAX_BYTES, BROADCAST_MAX_ROWS, join_small, size_of

FRAME_TABLE_COLUMNS = ["frame_id", "path", "camera_id", "obs_time", "height", "width", "pixels"]


def with_row_ids(frames: DataFrame) -> DataFrame:
    """Add the physical identity of each delivery row (file and row index)."""
    return frames.select("*", F.col("_metadata.file_path").alias("src_file"),
                         F.col("_metadata.row_index").alias("src_row"))


def name_keys(path) -> list:
    """``frame_id``, ``capture_time`` and ``obs_time`` derived from a path."""
    fid = frame_id(path)
    cap = capture_time(fid)
    return [fid.alias("frame_id"), cap.alias("capture_time"), hour_floor(cap).alias("obs_time")]


def frame_names(frames: DataFrame) -> DataFrame:
    """One row per distinct path with its id, capture time and hour."""
    paths = frames.select("path").distinct()
    return paths.select("path", *name_keys(F.col("path")))


def delivery_summary(frames: DataFrame) -> DataFrame:
    """One row per path describing its deliveries and its latest image.

    ``frames`` must carry ``src_file`` and ``src_row`` (see ``with_row_ids``).
    """
    image = F.col("image")
    # One aggregate for each value: those that a job doesn't use are pruned, and
    # without ``valid`` the scan leaves the image bytes out.
    newest = lambda value: F.max_by(value, F.col("modified_at"))
    summary = frames.groupBy("path").agg(
        F.max("modified_at").alias("modified_at"),
        F.min("modified_at").alias("first_modified_at"),
        F.count(F.lit(1)).alias("n_rows"),
        newest(F.col("camera_id")).alias("camera_id"),
        newest(image["height"]).alias("height"), newest(image["width"]).alias("width"),
        newest(image["nChannels"]).alias("n_channels"), newest(image["mode"]).alias("mode"),
        newest(valid_image(image)).alias("valid"),
        newest(F.struct("src_file", "src_row")).alias("src"))
    return summary.select(
        "path", "modified_at", "first_modified_at", "n_rows",
        "camera_id", "height", "width", "n_channels", "mode", "valid", "src.src_file", "src.src_row",
        *name_keys(F.col("path")))


def registered(summary: DataFrame, cameras: DataFrame, how: str = "inner") -> DataFrame:
    """Attach the registry entry of each frame's camera (size-checked broadcast)."""
    reg = cameras.select(
        "camera_id", "climate_id", "tide_gauge",
        F.col("width").alias("reg_width"), F.col("height").alias("reg_height"),
        F.col("channels").alias("reg_channels"))
    return join_small(summary, reg, "camera_id", how)


def usable_frames(frames: DataFrame, cameras: DataFrame, check_bytes: bool = True) -> DataFrame:
    """Latest deliveries with a valid image, a registered camera and a frame hour.

    Without ``check_bytes`` the image bytes aren't read; ``attach_pixels``, which
    reads them anyway, then drops images whose byte count is wrong.
    """
    summary = delivery_summary(with_row_ids(frames)) if "src_file" not in frames.columns \
        else delivery_summary(frames)
    valid = F.col("valid") if check_bytes else (F.col("height") > 0) & (F.col("width") > 0)
    usable = summary.where(valid & F.col("obs_time").isNotNull())
    return registered(usable, cameras)


def observed_hours(observations: DataFrame) -> DataFrame:
    """Distinct (climate_id, obs_time) keys that have an observation."""
    return (observations.where(F.col("obs_time").isNotNull() & F.col("climate_id").isNotNull())
            .select("climate_id", "obs_time").distinct())


def with_observation(frames: DataFrame, observations: DataFrame, keep: bool = True) -> DataFrame:
    """Frames whose station observed their hour (``keep``) or did not."""
    how = "left_semi" if keep else "left_anti"
    return join_small(frames, observed_hours(observations), ["climate_id", "obs_time"], how)


def file_groups(keys: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                max_bytes: int = BROADCAST_MAX_BYTES) -> list[list[str]]:
    """The source files of ``keys``, in groups whose keys fit one broadcast.

    A file with more keys than that is a group of its own.
    """
    per_file = keys.groupBy("src_file").agg(*size_of(keys)).orderBy("src_file").collect()
    groups, rows, size = [], max_rows, max_bytes
    for row in per_file:
        rows, size = rows + row["n"], size + row["bytes"]
        if rows > max_rows or size > max_bytes:
            groups.append([])
            rows, size = row["n"], row["bytes"]
        groups[-1].append(row["src_file"])
    return groups


def fetch_rows(keys: DataFrame, frames: DataFrame, **limits: int) -> DataFrame:
    """``frames`` (with row ids) joined with the ``keys`` of their rows; no image is shuffled.

    Each file is read once, by the scan of its group.
    """
    keys = keys.persist()
    rows = ["src_file", "src_row"]
    groups = file_groups(keys, **limits)
    if len(groups) < 2:
        return frames.join(F.broadcast(keys), rows)
    of = lambda table, group: table.where(F.col("src_file").isin(group))
    parts = [of(frames, group).join(F.broadcast(of(keys, group)), rows) for group in groups]
    return reduce(DataFrame.unionByName, parts)


def attach_pixels(keys: DataFrame, frames: DataFrame, kind: str = "color") -> DataFrame:
    """Fetch the chosen rows' bytes and unpack them into ``pixels``.

    ``keys`` carries ``src_file, src_row`` of the delivery to read; ``frames``
    is the raw table with row ids.  ``kind`` is ``color`` (3 values per
    pixel, B, G, R), ``bytes`` (the same values, left packed) or ``grey`` (one
    luma value per pixel).
    """
    data = frames.where(valid_image(F.col("image"))) \
        .select("src_file", "src_row", F.col("image").alias("img"))
    joined = fetch_rows(keys, data)
    # Unpacking is the heavy per-row step.  A table stored in few large row
    # groups scans as fewer partitions than there are cores; spread the
    # fetched rows first then.  Scans of large tables already have enough
    # partitions and are left as they are.
    cores = frames.sparkSession.sparkContext.defaultParallelism
    if frames.rdd.getNumPartitions() < cores:
        joined = joined.repartition(cores)
    unpack = {"color": color_values, "bytes": color_bytes, "grey": grey_values}[kind]
    return joined.withColumn("pixels", unpack(F.col("img"))).drop("img")


def with_mean(df: DataFrame, column: str = "pixels", name: str = "mean_grey") -> DataFrame:
    return df.withColumn(name, array_mean(F.col(column)))
