"""Camera-frame jobs: keys, pixels, prepared frame tables, pairing and health.

Frames are prepared "keys first" (see ``hourlens.operators.frames``): the
per-path decisions run on small columns and the image bytes are read and
moved once, for the frames that survive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourlens.functions.labels import weather_label
from hourlens.functions.pixels import array_mean, grey_values, valid_image
from hourlens.functions.timekeys import fractional_hours_between, minute_text
from hourlens.operators import frames as fr
from hourlens.operators.joins import join_small
from hourlens.plans import tides as tide_jobs
from hourlens.plans import weather as wx
from hourlens.session import work_dir
from hourlens.sources import files, tables

FRAME_JSON_SCHEMA = "time string, image array<int>"
LATE_AFTER_HOURS = 24
CAMS_PREFIX = "/data/cams/"
FAULT_DAYS, FAULT_LEAST_DAYS, FAULT_BRIGHTNESS = 14, 3, 40


def frames_with_row_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivered frames with the physical identity of each row."""
    return fr.with_row_ids(tables.camera_frames(spark, tables_dir))


def _cameras(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.cameras(spark, tables_dir)


def summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per path: latest delivery, arrival times and frame keys."""
    return fr.delivery_summary(frames_with_row_ids(spark, tables_dir))


def candidates(spark: SparkSession, tables_dir: str, check_bytes: bool = True) -> DataFrame:
    """Usable frames: valid latest image, registered camera, a frame hour.

    Jobs that go on to ``attach_pixels`` leave the byte check to it.
    """
    return fr.usable_frames(frames_with_row_ids(spark, tables_dir), _cameras(spark, tables_dir),
                            check_bytes)


def paired_keys(spark: SparkSession, tables_dir: str, observations: DataFrame | None = None,
                check_bytes: bool = False) -> DataFrame:
    """Keys, by default for ``attach_pixels``, of usable frames whose station observed their hour."""
    obs = observations if observations is not None else wx.observations(spark, tables_dir)
    return fr.with_observation(candidates(spark, tables_dir, check_bytes), obs, keep=True)


def frame_table(spark: SparkSession, tables_dir: str, kind: str = "color",
                observations: DataFrame | None = None) -> DataFrame:
    """Prepared frames with pixels (no write)."""
    keys = paired_keys(spark, tables_dir, observations).select(
        "frame_id", "path", "camera_id", "obs_time", "height", "width", "src_file", "src_row")
    with_pixels = fr.attach_pixels(keys, frames_with_row_ids(spark, tables_dir), kind)
    return with_pixels.select(*fr.FRAME_TABLE_COLUMNS)


def frame_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivered path's frame id, capture time and hour key."""
    return fr.frame_names(tables.camera_frames(spark, tables_dir))


def _latest_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest deliveries that were decoded; ``attach_pixels`` checks their bytes."""
    return summary(spark, tables_dir).where("height > 0 AND width > 0")


def color_pixels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every latest valid image as a flat array of colour values."""
    keys = _latest_valid(spark, tables_dir).select(
        "path", "height", "width", "n_channels", "src_file", "src_row")
    out = fr.attach_pixels(keys, frames_with_row_ids(spark, tables_dir), "color")
    return out.select("path", "height", "width", "n_channels", "pixels")


def grey_pixels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every latest valid image as one grey value per pixel, with its mean."""
    keys = _latest_valid(spark, tables_dir).select("path", "height", "width", "src_file", "src_row")
    out = fr.with_mean(fr.attach_pixels(keys, frames_with_row_ids(spark, tables_dir), "grey"))
    return out.select("path", "height", "width", "pixels", "mean_grey")


def prepare_color_frames(spark: SparkSession, tables_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Colour frame table of frames whose station observed their hour (written)."""
    out_dir = out_dir or work_dir(spark, "prepare_color_frames")
    return files.write_and_reload(spark, frame_table(spark, tables_dir, "color"),
                                  f"{out_dir}/frames")


def prepare_grey_frames(spark: SparkSession, tables_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Grey frame table of frames whose station observed their hour (written)."""
    out_dir = out_dir or work_dir(spark, "prepare_grey_frames")
    return files.write_and_reload(spark, frame_table(spark, tables_dir, "grey"),
                                  f"{out_dir}/frames")


def frames_weather_pairs(keys: DataFrame, observations: DataFrame) -> DataFrame:
    """Frame keys joined to every observation of their station and hour."""
    obs = observations.where(F.col("obs_time").isNotNull()).select(
        "climate_id", "obs_time", "file", "line_no", "weather")
    return keys.join(obs, ["climate_id", "obs_time"], "inner")


def frames_weather_joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each prepared frame with every observation of its station in that hour."""
    keys = candidates(spark, tables_dir).select("path", "camera_id", "climate_id", "obs_time")
    pairs = frames_weather_pairs(keys, wx.observations(spark, tables_dir))
    return pairs.select("path", "camera_id", "obs_time", "file", "line_no", "weather",
                        weather_label(F.col("weather")).alias("label"))


def frames_tide_pairs(keys: DataFrame, labels: DataFrame) -> DataFrame:
    """Frame keys of coastal cameras joined to their gauge's labels of the hour."""
    tides = labels.where(F.col("obs_time").isNotNull()).select(
        F.col("station_id").alias("tide_gauge"), "obs_time", "label")
    coastal = keys.where(F.col("tide_gauge").isNotNull())
    return coastal.join(tides, ["tide_gauge", "obs_time"], "inner") \
        .withColumn("station_id", F.col("tide_gauge"))


def frames_tide_joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each prepared frame of a coastal camera with its gauge's labels of the hour."""
    keys = paired_keys(spark, tables_dir, check_bytes=True).select(
        "path", "camera_id", "obs_time", "tide_gauge")
    pairs = frames_tide_pairs(keys, tide_jobs.tide_labels(spark, tables_dir))
    return pairs.select("path", "camera_id", "obs_time", "station_id", "label")


def frames_without_observation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable frames whose station has no observation for their hour."""
    cands = candidates(spark, tables_dir)
    missing = fr.with_observation(cands, wx.observations(spark, tables_dir), keep=False)
    return missing.select("path", "camera_id", "climate_id", "obs_time")


def camera_pairing_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per camera: deliveries, paths, usable frames and weather or tide pairings."""
    cams = _cameras(spark, tables_dir)
    raw = tables.camera_frames(spark, tables_dir).select("camera_id", "path")
    deliveries = join_small(
        raw.groupBy("camera_id").agg(F.count(F.lit(1)).alias("n_rows"),
                                     F.count_distinct("path").alias("n_paths")),
        cams.select("camera_id"), "camera_id", "left_semi")
    usable = candidates(spark, tables_dir).persist()
    weather_ok = fr.with_observation(usable, wx.observations(spark, tables_dir), keep=True) \
        .select("path", F.lit(True).alias("w"))
    labels = tide_jobs.tide_labels(spark, tables_dir).where(
        F.col("label").isNotNull() & F.col("obs_time").isNotNull()) \
        .select(F.col("station_id").alias("tide_gauge"), "obs_time").distinct()
    tide_ok = usable.join(labels, ["tide_gauge", "obs_time"], "left_semi") \
        .select("path", F.lit(True).alias("t"))
    flags = usable.select("path", "camera_id").join(weather_ok, "path", "left") \
        .join(tide_ok, "path", "left")
    per_cam = flags.groupBy("camera_id").agg(
        F.count(F.lit(1)).alias("n_usable"),
        F.count(F.col("w")).alias("n_weather"),
        F.count(F.col("t")).alias("n_tide"))
    result = deliveries.join(per_cam, "camera_id", "left")
    return result.select("camera_id", "n_rows", "n_paths",
                         *[F.coalesce(F.col(c), F.lit(0)).alias(c)
                           for c in ("n_usable", "n_weather", "n_tide")])


def duplicate_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths delivered more than once and whether every delivery is the same image.

    Deliveries are compared by a fingerprint (camera, image fields and a
    SHA-256 of the bytes), so the bytes themselves are never shuffled.
    """
    raw = tables.camera_frames(spark, tables_dir)
    img = F.col("image")
    fingerprint = F.struct(F.col("camera_id"), img["origin"], img["height"], img["width"],
                           img["nChannels"], img["mode"], F.length(img["data"]),
                           F.sha2(img["data"], 256))
    per_path = raw.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("modified_at").alias("n_arrivals"),
        F.min("modified_at").alias("first_modified_at"),
        F.max("modified_at").alias("last_modified_at"),
        F.min(fingerprint).alias("lo"), F.max(fingerprint).alias("hi"))
    return per_path.where(F.col("n_rows") > 1).select(
        "path", "n_rows", "n_arrivals", "first_modified_at", "last_modified_at",
        (F.col("lo") == F.col("hi")).alias("same_image"))


def late_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames that first arrived more than a day after they were captured."""
    summ = summary(spark, tables_dir).where(F.col("capture_time").isNotNull())
    delay = fractional_hours_between(F.col("capture_time"), F.col("first_modified_at"))
    late = summ.where(F.timestamp_diff("MICROSECOND", F.col("capture_time"),
                                       F.col("first_modified_at"))
                      > F.lit(LATE_AFTER_HOURS * 3_600_000_000))
    return late.select("path", "camera_id", "capture_time", "first_modified_at",
                       delay.alias("delay_hours"))


def frame_shape_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undecodable, grey or off-shape frames of registered cameras."""
    reg = fr.registered(summary(spark, tables_dir), _cameras(spark, tables_dir))
    reason = (F.when(~F.col("valid"), F.lit("undecodable"))
              .when(F.col("n_channels") == 1, F.lit("grey"))
              .when((F.col("width") != F.col("reg_width")) | (F.col("height") != F.col("reg_height"))
                    | (F.col("n_channels") != F.col("reg_channels")), F.lit("shape")))
    return reg.select("path", "camera_id", reason.alias("reason"), "height", "width",
                      "n_channels").where(F.col("reason").isNotNull())


def unregistered_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames with a missing or unknown camera id and the camera their folder suggests."""
    summ = summary(spark, tables_dir).select("path", "camera_id")
    cams = _cameras(spark, tables_dir)
    known = cams.select("camera_id")
    unknown = join_small(summ, known, "camera_id", "left_anti")
    folder = F.when(F.col("path").startswith(CAMS_PREFIX),
                    F.regexp_extract(F.col("path"), r"^/data/cams/([^/]*)", 1))
    unknown = unknown.withColumn("folder", folder)
    codes = cams.select(F.col("code").alias("folder"),
                        F.col("camera_id").alias("suggested_camera_id"))
    return join_small(unknown, codes, "folder", "left").select(
        "path", "camera_id", "folder", "suggested_camera_id")


def camera_daily_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per camera and capture day: frames, undecodable, grey and late frames."""
    reg = fr.registered(summary(spark, tables_dir), _cameras(spark, tables_dir))
    reg = reg.where(F.col("capture_time").isNotNull())
    late = F.timestamp_diff("MICROSECOND", F.col("capture_time"), F.col("first_modified_at")) \
        > F.lit(LATE_AFTER_HOURS * 3_600_000_000)
    return reg.groupBy("camera_id", F.to_date("capture_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n_frames"),
        F.count(F.when(~F.col("valid"), True)).alias("n_undecodable"),
        F.count(F.when(F.col("valid") & (F.col("n_channels") == 1), True)).alias("n_grey"),
        F.count(F.when(late, True)).alias("n_late"))


def frame_brightness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable frames with the mean of their grey pixels."""
    keys = candidates(spark, tables_dir, check_bytes=False).select(
        "path", "camera_id", "climate_id", "obs_time", "src_file", "src_row")
    grey = fr.attach_pixels(keys, frames_with_row_ids(spark, tables_dir), "grey")
    return fr.with_mean(grey, "pixels", "brightness").drop("pixels")


def hourly_brightness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per camera and hour of day: frame count and mean, min and max brightness."""
    bright = frame_brightness(spark, tables_dir)
    return bright.groupBy("camera_id", F.hour("obs_time").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("n_frames"), F.avg("brightness").alias("mean_brightness"),
        F.min("brightness").alias("min_brightness"), F.max("brightness").alias("max_brightness"))


def brightness_quantiles_approx(spark: SparkSession, tables_dir: str,
                                accuracy: int = 10_000) -> DataFrame:
    """Per camera: approximate median and 90th percentile of frame brightness.

    ``percentile_approx`` merges per-partition sketches, so a hot camera is
    summarised map-side; its rank error is at most ``n / accuracy``.
    """
    bright = frame_brightness(spark, tables_dir)
    q = F.percentile_approx("brightness", [0.5, 0.9], accuracy)
    out = bright.groupBy("camera_id").agg(F.count(F.lit(1)).alias("n_frames"), q.alias("q"))
    return out.select("camera_id", "n_frames", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p90"))


def distinct_hours_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per camera id: approximate number of distinct frame hours delivered."""
    raw = tables.camera_frames(spark, tables_dir).select("camera_id", "path")
    hours = raw.select("camera_id", *fr.name_keys(F.col("path")))
    return hours.groupBy("camera_id").agg(
        F.approx_count_distinct("obs_time", rsd).alias("n_hours_approx"))


def frames_json_roundtrip(spark: SparkSession, tables_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Write prepared frames as ``{time, image}`` JSON lines and read them back."""
    out_dir = out_dir or work_dir(spark, "frames_json")
    frames = frame_table(spark, tables_dir, "color")
    files.write_json(frames.select(minute_text(F.col("obs_time")).alias("time"),
                                   F.col("pixels").alias("image")), out_dir)
    return files.read_json(spark, out_dir, FRAME_JSON_SCHEMA)


def similar_frames_approx(spark: SparkSession, tables_dir: str, radius: float = 60.0) -> DataFrame:
    """Pairs of near-identical 16 x 12 frames of one camera (grey distance <= radius)."""
    from hourlens.operators.similarity import near_duplicate_pairs
    keys = candidates(spark, tables_dir, check_bytes=False).where((F.col("width") == 16) & (F.col("height") == 12)) \
        .select("path", "camera_id", "src_file", "src_row")
    grey = fr.attach_pixels(keys, frames_with_row_ids(spark, tables_dir), "grey") \
        .select("path", "camera_id", "pixels")
    return near_duplicate_pairs(grey, radius)


def daily_timelapse_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each camera's usable frame nearest noon of every day, with its picture.

    Ties go to the earlier frame, then to the smaller path.
    """
    taken = F.col("capture_time")
    noon = F.date_trunc("DAY", taken).cast("timestamp_ntz") + F.expr("INTERVAL 12 HOURS")
    order = F.struct(F.abs(F.timestamp_diff("SECOND", noon, taken)), "capture_time", "path")
    # Whether an image has all its bytes is part of the choice, so they are read twice here.
    chosen = (candidates(spark, tables_dir).groupBy("camera_id", F.to_date(taken).alias("day"))
              .agg(F.min_by(F.struct("path", "capture_time", "src_file", "src_row"), order).alias("frame"))
              .select("camera_id", "day", "frame.*"))
    pictures = frames_with_row_ids(spark, tables_dir).select(
        "src_file", "src_row", "image.height", "image.width",
        F.col("image.nChannels").alias("n_channels"), "image.data")
    return fr.fetch_rows(chosen, pictures).select(
        "camera_id", "day", "path", "capture_time", "height", "width", "n_channels", "data")


def _median(values: Column) -> Column:
    """The middle value, or the mean of the middle two; NULL for none."""
    ordered, n = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def camera_fault_watch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hour of each camera judged by its own recent past: stuck, too dark or too bright.

    A frame is stuck if it shows exactly what the camera's frame before it showed.
    Brightness is compared with the same hour of the days before.  Pictures are
    reduced to a digest and their brightness before any window sees them.
    """
    keys = candidates(spark, tables_dir, check_bytes=False).select(
        "path", "camera_id", "capture_time", "obs_time", "src_file", "src_row")
    pictures = frames_with_row_ids(spark, tables_dir).where(valid_image(F.col("image"))).select("src_file", "src_row", "image")
    shown = F.sha2(F.concat_ws("x", "image.height", "image.width", "image.nChannels", F.sha2("image.data", 256)), 256)
    seen = fr.fetch_rows(keys, pictures).select(
        "camera_id", "path", "capture_time", "obs_time", shown.alias("shown"),
        array_mean(grey_values(F.col("image"))).alias("brightness"))
    before = F.lag("shown").over(Window.partitionBy("camera_id").orderBy("capture_time", "path"))
    hours = (seen.withColumn("stuck", F.coalesce(F.col("shown") == before, F.lit(False)))
             .groupBy("camera_id", "obs_time").agg(
                 F.count(F.lit(1)).alias("n_frames"), _median(F.collect_list("brightness")).alias("brightness"),
                 F.count_if("stuck").alias("n_stuck")))
    same_hour = (Window.partitionBy("camera_id", F.hour("obs_time"))
                 .orderBy(F.unix_date(F.to_date("obs_time"))).rangeBetween(-FAULT_DAYS, -1))
    past = F.collect_list("brightness").over(same_hour)
    usual = F.when(F.size("past") >= FAULT_LEAST_DAYS, _median(F.col("past")))
    off = F.col("brightness") - F.col("usual_brightness")
    fault = (F.when(F.col("n_stuck") == F.col("n_frames"), "stuck").when(off < -FAULT_BRIGHTNESS, "dark")
             .when(off > FAULT_BRIGHTNESS, "bright"))
    return (hours.withColumn("past", past).withColumn("usual_brightness", usual)
            .select("camera_id", "obs_time", "n_frames", "brightness", "usual_brightness", "n_stuck", fault.alias("fault")))
