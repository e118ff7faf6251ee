"""Structured Streaming jobs over delivered frames and gauge rows.

Each job reads its source folder with ``readStream`` (an explicit schema, one
file per trigger if asked) and keeps its result in a Parquet table partitioned by
capture day, through ``foreachBatch``: a micro-batch is reduced per key and merged
with an associative, idempotent rule into the days it brings.  A restarted stream
may deliver its last batch again, which then changes nothing, so it neither loses
nor repeats rows.
"""

from __future__ import annotations

from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlens.functions.pixels import byte_vector, color_bytes, color_values, valid_image
from hourlens.functions.timekeys import add_hours, capture_time, frame_id
from hourlens.operators import frames as fr
from hourlens.operators.joins import fits_broadcast
from hourlens.operators.tides import clean_tides
from hourlens.operators.partitioned import day_of, merge_batch, read_partitioned

FRAME_SCHEMA = ("path string, camera_id bigint, modified_at timestamp_ntz, "
                "image struct<origin:string, height:int, width:int, nChannels:int, mode:int, "
                "data:binary>")
GAUGE_SCHEMA = ("station_id string, obs_time string, qc string, level_a string, "
                "level_b string, file string")
LATE_AFTER_HOURS = 48


def capture_day() -> Column:
    """The day a frame was taken, by which the stores are partitioned; a path is always in one day."""
    return day_of(capture_time(frame_id(F.col("path"))))


def read_stream(spark: SparkSession, source_dir: str, schema: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def run_stream(stream: DataFrame, checkpoint_dir: str, handle_batch, available_now: bool = True,
               stop_after_batches: int | None = None):
    """Run ``handle_batch(df, batch_id)`` per micro-batch until the source is drained.

    ``stop_after_batches`` stops early (used to exercise restarts); the
    checkpoint lets the next run continue where this one stopped.
    """
    seen = []

    def on_batch(df: DataFrame, batch_id: int) -> None:
        handle_batch(df, batch_id)
        seen.append(batch_id)

    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if stop_after_batches is None:
        query.awaitTermination()
    else:
        while query.isActive and len(seen) < stop_after_batches:
            query.awaitTermination(0.2)
        query.stop()
    return query


# ------------------------------------------------------------ frame store

STORE_LATEST = ["camera_id", "height", "width", "n_channels", "mode", "data"]


def merge_store(batch_id: int):
    """Merge rule keeping, per path, the latest delivery's fields, the first arrival and the deliveries.

    ``deliveries`` says how many came in which batch, so a batch that comes again
    isn't counted again.
    """
    def merge(current: DataFrame | None, batch: DataFrame) -> DataFrame:
        img = F.col("image")
        latest = F.struct("camera_id", img["height"].alias("height"), img["width"].alias("width"),
                          img["nChannels"].alias("n_channels"), img["mode"].alias("mode"), img["data"].alias("data"))
        delivery = F.struct(F.lit(batch_id).cast("bigint").alias("batch"), F.count(F.lit(1)).alias("n"))
        rows = batch.groupBy("path").agg(
            F.max_by(latest, "modified_at").alias("latest"), F.max("modified_at").alias("modified_at"),
            F.min("modified_at").alias("first_modified_at"), F.array(delivery).alias("deliveries"))
        if current is not None:
            rows = rows.unionByName(current.select("path", "modified_at", "first_modified_at", "deliveries",
                                                   F.struct(*STORE_LATEST).alias("latest")))
        merged = rows.groupBy("path").agg(
            F.max_by("latest", "modified_at").alias("latest"), F.max("modified_at").alias("modified_at"),
            F.min("first_modified_at").alias("first_modified_at"),
            F.array_distinct(F.flatten(F.collect_list("deliveries"))).alias("deliveries"))
        return merged.select("path", "latest.*", "modified_at", "first_modified_at", "deliveries")
    return merge


def ingest_frame_stream(spark: SparkSession, source_dir: str, store_dir: str,
                        checkpoint_dir: str, max_files_per_trigger: int | None = None,
                        stop_after_batches: int | None = None) -> DataFrame | None:
    """Deduplicated frame store: one row per path, kept across restarts."""
    stream = read_stream(spark, source_dir, FRAME_SCHEMA, max_files_per_trigger)
    run_stream(stream, checkpoint_dir,
               lambda df, bid: merge_batch(spark, store_dir, df, merge_store(bid), capture_day()),
               stop_after_batches=stop_after_batches)
    store = read_partitioned(spark, store_dir)
    if store is None:
        return None
    count = F.aggregate("deliveries", F.lit(0).cast("bigint"), lambda n, d: n + d["n"])
    return store.select("path", "camera_id", "modified_at", "first_modified_at", count.alias("n_deliveries"),
                        *STORE_LATEST[1:])


# ------------------------------------------------------------ per-path latest state

def latest_state_merge(payload: list[str]):
    """Merge rule keeping, per path, the row of the latest delivery."""
    def merge(current: DataFrame | None, batch: DataFrame) -> DataFrame:
        rows = batch.select("path", "modified_at", F.struct(*payload).alias("s"))
        if current is not None:
            rows = current.select("path", "modified_at", F.struct(*payload).alias("s")) \
                .unionByName(rows)
        best = rows.groupBy("path").agg(F.max_by("s", F.col("modified_at")).alias("s"),
                                        F.max("modified_at").alias("modified_at"))
        return best.select("path", "modified_at", *[F.col(f"s.{c}").alias(c) for c in payload])
    return merge


def registry(cameras: DataFrame) -> tuple[DataFrame, bool]:
    """The registry columns the streams need, persisted, and whether it fits a broadcast.

    The size is measured once per stream, not once per micro-batch.
    """
    reg = cameras.select("camera_id", "climate_id", "tide_gauge").persist()
    return reg, fits_broadcast(reg)


def framed(batch: DataFrame, reg: DataFrame, small: bool) -> DataFrame:
    """Deliveries with frame keys, validity and their registry entry (left join)."""
    keyed = batch.select("path", "camera_id", "modified_at", "image",
                         *fr.name_keys(F.col("path")),
                         valid_image(F.col("image")).alias("valid"))
    side = F.broadcast(reg) if small else reg
    return keyed.join(side, "camera_id", "left") \
        .withColumn("registered", F.col("climate_id").isNotNull())


FRAME_PAYLOAD = ["keep", "frame_id", "camera_id", "obs_time", "height", "width", "pixels"]


def pair_frame_stream(spark: SparkSession, source_dir: str, observations: DataFrame,
                      cameras: DataFrame, store_dir: str, checkpoint_dir: str,
                      max_files_per_trigger: int | None = None,
                      stop_after_batches: int | None = None) -> DataFrame | None:
    """Frames paired with a station observation of their hour, upserted by path.

    The store keeps each path's latest delivery, including deliveries that
    do not qualify (``keep`` false), so a later bad re-send removes a frame.
    ``cameras`` and the observation keys are bounded lookup tables joined to
    every micro-batch.
    """
    hours = fr.observed_hours(observations).withColumn("observed", F.lit(True)).persist()
    hours_side = F.broadcast(hours) if fits_broadcast(hours) else hours
    reg, small = registry(cameras)

    def handle(df: DataFrame, batch_id: int) -> None:
        rows = framed(df, reg, small).join(hours_side, ["climate_id", "obs_time"], "left")
        keep = (F.col("valid") & F.col("registered") & F.col("obs_time").isNotNull()
                & F.coalesce(F.col("observed"), F.lit(False)))
        rows = rows.select(
            "path", "modified_at", keep.alias("keep"), "frame_id", "camera_id", "obs_time",
            F.col("image.height").alias("height"), F.col("image.width").alias("width"),
            F.when(keep, color_values(F.col("image"))).alias("pixels"))
        merge_batch(spark, store_dir, rows, latest_state_merge(FRAME_PAYLOAD), capture_day())

    stream = read_stream(spark, source_dir, FRAME_SCHEMA, max_files_per_trigger)
    run_stream(stream, checkpoint_dir, handle, stop_after_batches=stop_after_batches)
    table = read_partitioned(spark, store_dir)
    if table is None:
        return None
    return table.where(F.col("keep")).select(*fr.FRAME_TABLE_COLUMNS)


SCORE_PAYLOAD = ["keep", "frame_id", "camera_id", "obs_time", "prediction", "probability"]


def score_frame_stream(spark: SparkSession, source_dir: str, model: Model, cameras: DataFrame,
                       store_dir: str, checkpoint_dir: str, n_classes: int = 10,
                       width: int = 16, height: int = 12,
                       max_files_per_trigger: int | None = None,
                       stop_after_batches: int | None = None) -> DataFrame | None:
    """Score each path's latest delivery with a fitted weather model, once per path."""
    reg, small = registry(cameras)

    def handle(df: DataFrame, batch_id: int) -> None:
        rows = framed(df, reg, small)
        keep = (F.col("valid") & F.col("registered") & F.col("obs_time").isNotNull()
                & (F.col("image.width") == width) & (F.col("image.height") == height))
        packed = F.when(keep, color_bytes(F.col("image"))).otherwise(F.lit(bytes(width * height * 3)))
        scored = model.transform(rows.withColumn("keep", keep).withColumn("vec", byte_vector(packed)).drop("image"))
        prob = vector_to_array("probability")
        prob = F.concat(prob, F.array_repeat(F.lit(0.0), F.lit(n_classes) - F.size(prob)))
        out = scored.select("path", "modified_at", "keep", "frame_id", "camera_id", "obs_time",
                            F.when(F.col("keep"), F.col("prediction").cast("int")).alias("prediction"),
                            F.when(F.col("keep"), prob).alias("probability"))
        merge_batch(spark, store_dir, out, latest_state_merge(SCORE_PAYLOAD), capture_day())

    stream = read_stream(spark, source_dir, FRAME_SCHEMA, max_files_per_trigger)
    run_stream(stream, checkpoint_dir, handle, stop_after_batches=stop_after_batches)
    table = read_partitioned(spark, store_dir)
    if table is None:
        return None
    return table.where(F.col("keep")).select("path", "frame_id", "camera_id", "obs_time",
                                             "prediction", "probability")


def first_arrival_merge(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Per path: its camera and hour at first arrival and the first arrival time."""
    rows = batch.select("path", "first_modified_at", F.struct("camera_id", "obs_time").alias("k"))
    if current is not None:
        rows = current.select("path", "first_modified_at",
                              F.struct("camera_id", "obs_time").alias("k")).unionByName(rows)
    best = rows.groupBy("path").agg(F.min_by("k", F.col("first_modified_at")).alias("k"),
                                    F.min("first_modified_at").alias("first_modified_at"))
    return best.select("path", "first_modified_at", F.col("k.camera_id").alias("camera_id"),
                       F.col("k.obs_time").alias("obs_time"))


def frame_count_stream(spark: SparkSession, source_dir: str, store_dir: str, checkpoint_dir: str,
                       late_after_hours: int = LATE_AFTER_HOURS,
                       max_files_per_trigger: int | None = None,
                       stop_after_batches: int | None = None) -> DataFrame | None:
    """Frames per camera and capture hour, ignoring first arrivals that came too late.

    The state is each path's first arrival, so repeat deliveries are ignored
    and the counts do not depend on how the stream was cut into batches.
    Final counts per hour window are written next to the state.
    """
    def handle(df: DataFrame, batch_id: int) -> None:
        rows = df.select("path", "camera_id", F.col("modified_at").alias("first_modified_at"),
                         *fr.name_keys(F.col("path"))).where(F.col("obs_time").isNotNull())
        merge_batch(spark, store_dir, rows, first_arrival_merge, capture_day())

    stream = read_stream(spark, source_dir, FRAME_SCHEMA, max_files_per_trigger)
    run_stream(stream, checkpoint_dir, handle, stop_after_batches=stop_after_batches)
    state = read_partitioned(spark, store_dir)
    if state is None:
        return None
    deadline = add_hours(F.col("obs_time"), late_after_hours + 1)
    counts = state.where(F.col("first_modified_at") < deadline) \
        .groupBy("camera_id", "obs_time").agg(F.count(F.lit(1)).alias("n_frames"))
    counts.write.mode("overwrite").parquet(f"{store_dir}-counts")
    return spark.read.parquet(f"{store_dir}-counts")


def ingest_tide_stream(spark: SparkSession, source_dir: str, table_dir: str,
                       checkpoint_dir: str, max_files_per_trigger: int | None = None,
                       stop_after_batches: int | None = None) -> DataFrame:
    """Clean gauge rows as they arrive and append them to the tide label table.

    Each row is cleaned on its own; the file sink's commit log makes the
    append exactly-once across restarts.
    """
    stream = read_stream(spark, source_dir, GAUGE_SCHEMA, max_files_per_trigger)
    query = (clean_tides(stream).writeStream.format("parquet")
             .option("path", table_dir).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    if stop_after_batches is None:
        query.awaitTermination()
    else:
        while query.isActive and len(query.recentProgress) < stop_after_batches:
            query.awaitTermination(0.2)
        query.stop()
    return spark.read.schema("station_id string, obs_time timestamp_ntz, label bigint, "
                             "file string").parquet(table_dir)
