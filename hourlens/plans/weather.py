"""Weather-station jobs: cleaning, auditing and summarising hourly exports.

Each job takes the folder holding the raw tables and returns a DataFrame.
Jobs that produce a table for later stages write it (under ``out_dir``, or a
fresh folder below the session's shared checkpoint folder) and return the
table read back, so callers and later stages start from stored data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourlens.functions.labels import is_wet, weather_label
from hourlens.functions.sensors import SENSOR_COLUMNS, sensor_array
from hourlens.functions.text import strip_line
from hourlens.functions.timekeys import (hour_floor, hours_between, minute_text,
                                         parse_minute_time,
                                         split_bucket, split_side)
from hourlens.operators import stations as st
from hourlens.operators.partitioned import merge_batch, month_of, read_partitioned
from hourlens.session import work_dir
from hourlens.sources import files, tables

# Slots with at most this many distinct values count as categorical.
CATEGORICAL_MAX_VALUES = 20


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.station_lines(spark, tables_dir)


def observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned observations of all valid exports (no write)."""
    return st.clean_observations(_lines(spark, tables_dir))


def clean_weather_exports(spark: SparkSession, tables_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Raw station exports to one typed table of observed hours.

    Files whose header is not the normal layout and data lines with a wrong
    field count are written to ``quarantine``; kept rows are written as the
    ``observations`` Parquet table and as headerless CSV.
    """
    out_dir = out_dir or work_dir(spark, "clean_weather_exports")
    lines = _lines(spark, tables_dir)
    export = st.export_files(lines).persist()
    body = st.data_lines(lines, export).persist()
    files.write_table(st.quarantine(lines, export, body), f"{out_dir}/quarantine")
    obs = files.write_and_reload(spark, st.clean_observations(lines, export, body),
                                 f"{out_dir}/observations")
    files.write_csv(obs, f"{out_dir}/csv")
    body.unpersist()
    export.unpersist()
    return obs


def station_data_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data line of valid exports as named text fields, NA rows included."""
    return st.station_data_rows(_lines(spark, tables_dir))


def station_export_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each export's preamble as ``section, key, value`` rows per file."""
    return st.preamble(_lines(spark, tables_dir))


def station_export_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column names each export declares, and whether they match the layout."""
    return st.declared_columns(_lines(spark, tables_dir))


def station_export_audit(spark: SparkSession, tables_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Per export file: lines, quarantined and unobserved lines, kept rows."""
    out_dir = out_dir or work_dir(spark, "station_export_audit")
    lines = _lines(spark, tables_dir)
    export = st.export_files(lines)
    counts = (lines.select("file", strip_line(F.col("line")).alias("text"), "line_no")
              .groupBy("file").agg(
                  F.count(F.lit(1)).alias("n_lines"),
                  F.count(F.when((F.col("line_no") > st.HEADER_LINE) & (F.col("text") != ""),
                                 True)).alias("n_data")))
    body = st.data_lines(lines, export)
    weather = F.try_element_at(F.col("values"), F.lit(25))
    per_file = body.groupBy("file").agg(
        F.count(F.when(F.col("n_fields") != 25, True)).alias("n_bad_width"),
        F.count(F.when((F.col("n_fields") == 25) & ~st.observed(
            F.when(weather != "", weather)), True)).alias("n_unobserved"))
    kept = st.clean_observations(lines, export).groupBy("file").agg(
        F.count(F.lit(1)).alias("n_kept"),
        F.min("obs_time").alias("first_time"), F.max("obs_time").alias("last_time"))
    audit = (counts.join(export, "file", "left").join(per_file, "file", "left")
             .join(kept, "file", "left"))
    layout_ok = F.coalesce(F.col("layout_ok"), F.lit(False))
    result = audit.select(
        "file", "climate_id", "n_lines", "n_data", layout_ok.alias("layout_ok"),
        F.coalesce("n_bad_width", F.lit(0)).alias("n_bad_width"),
        F.coalesce("n_unobserved", F.lit(0)).alias("n_unobserved"),
        F.when(layout_ok, F.coalesce("n_kept", F.lit(0))).otherwise(F.lit(0)).cast("bigint")
         .alias("n_kept"),
        "first_time", "last_time")
    return files.write_and_reload(spark, result, f"{out_dir}/audit")


def weather_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct description with its weather class and line count."""
    rows = station_data_rows(spark, tables_dir)
    counts = rows.groupBy("weather").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select("weather", weather_label(F.col("weather")).alias("label"), "n_rows")


def sensor_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six measurements per observation as ``array<double>``, missing as 0.0."""
    obs = observations(spark, tables_dir)
    return obs.select("file", "line_no", sensor_array(SENSOR_COLUMNS).alias("sensors"))


def keyed_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train/test side of every observed hour from a hash of its time text."""
    hours = observations(spark, tables_dir).where(F.col("obs_time").isNotNull()) \
        .select(minute_text(F.col("obs_time")).alias("key")).distinct()
    bucket = split_bucket(F.col("key"))
    return hours.select("key", bucket.alias("bucket"), split_side(bucket).alias("side"))


def feature_category_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which sensor slots have few enough distinct values to be categorical."""
    sensors = sensor_features(spark, tables_dir)
    exploded = sensors.select(F.posexplode("sensors").alias("slot", "value"))
    # -0.0 and 0.0 are one value.
    exploded = exploded.withColumn("value", F.col("value") + F.lit(0.0))
    distinct = exploded.groupBy("slot").agg(F.count_distinct("value").alias("n_distinct"))
    return distinct.select(F.col("slot").cast("int").alias("slot"), "n_distinct",
                           (F.col("n_distinct") <= CATEGORICAL_MAX_VALUES).alias("categorical"))


def current_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per station and hour, re-exports replacing older values (no write)."""
    return st.current_observations(observations(spark, tables_dir))


def weather_class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed hours per station, month and weather class with their share."""
    obs = observations(spark, tables_dir).where(F.col("obs_time").isNotNull())
    obs = obs.select("climate_id", F.year("obs_time").alias("year"),
                     F.month("obs_time").alias("month"),
                     weather_label(F.col("weather")).alias("label"))
    counts = obs.groupBy("climate_id", "year", "month", "label").agg(
        F.count(F.lit(1)).alias("n"))
    month = Window.partitionBy("climate_id", "year", "month")
    return counts.withColumn("share", F.col("n") / F.sum("n").over(month))


def station_monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and month: hours, temperature range and mean, humidity, wet hours."""
    cur = current_observations(spark, tables_dir)
    return cur.groupBy("climate_id", F.year("obs_time").alias("year"),
                       F.month("obs_time").alias("month")).agg(
        F.count(F.lit(1)).alias("n_hours"),
        F.min("temp_c").alias("min_temp"), F.max("temp_c").alias("max_temp"),
        F.avg("temp_c").alias("mean_temp"), F.avg("rel_hum_pct").alias("mean_rel_hum"),
        F.count(F.when(is_wet(F.col("weather")), True)).alias("n_wet"),
        F.count(F.when(F.col("temp_c").isNull(), True)).alias("n_missing_temp"))


def weather_label_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of hour-to-next-hour weather class changes per station.

    The next hour is found with an equi-join on (station, hour + 1), so no
    window has to hold a station's whole history.
    """
    cur = current_observations(spark, tables_dir).select(
        "climate_id", "obs_time", weather_label(F.col("weather")).alias("label"))
    nxt = cur.select("climate_id",
                     F.timestamp_add("HOUR", F.lit(-1), F.col("obs_time")).alias("obs_time"),
                     F.col("label").alias("to_label"))
    pairs = cur.join(nxt, ["climate_id", "obs_time"], "inner")
    return pairs.groupBy("climate_id", F.col("label").alias("from_label"), "to_label") \
        .agg(F.count(F.lit(1)).alias("n"))


def duplicate_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station-hours observed more than once and whether the copies disagree."""
    obs = observations(spark, tables_dir).where(F.col("obs_time").isNotNull())
    payload = F.struct(*[F.col(c) for c in st.MEASUREMENT_COLUMNS],
                       F.col("data_quality"), F.col("weather"))
    # Distinct payloads per key: structs compare NULL equal to NULL.
    grouped = obs.groupBy("climate_id", "obs_time").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("file").alias("n_files"),
        F.min(payload).alias("lo"), F.max(payload).alias("hi"))
    return grouped.where(F.col("n_rows") > 1).select(
        "climate_id", "obs_time", "n_rows", "n_files",
        (F.col("lo") != F.col("hi")).alias("conflicting"))


def weather_flag_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of measurement quality flags per station and measurement."""
    rows = station_data_rows(spark, tables_dir)
    names = [raw for raw, _ in st.MEASUREMENTS]
    pairs = F.array(*[F.struct(F.lit(n).alias("measurement"), F.col(f"{n}_flag").alias("flag"),
                               F.col(n).isNull().alias("missing")) for n in names])
    exploded = rows.select("climate_id", F.inline(pairs))
    return exploded.groupBy("climate_id", "measurement", "flag").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("missing"), True)).alias("n_missing_value"))


def hour_gaps(hours: DataFrame, key: str) -> DataFrame:
    """Per key: first and last hour, expected, present and missing hour counts
    and the longest run of missing hours.

    ``hours`` holds ``key, hour``; duplicates are removed first, so each
    window partition holds at most one row per hour of the key's span.
    """
    distinct = hours.where(F.col("hour").isNotNull()).select(key, "hour").distinct()
    w = Window.partitionBy(key).orderBy("hour")
    stepped = distinct.withColumn("gap", hours_between(F.lag("hour").over(w), F.col("hour")) - 1)
    agg = stepped.groupBy(key).agg(
        F.min("hour").alias("first_time"), F.max("hour").alias("last_time"),
        F.count(F.lit(1)).alias("n_present"),
        F.coalesce(F.max("gap"), F.lit(0)).alias("longest_gap_hours"))
    expected = hours_between(F.col("first_time"), F.col("last_time")) + 1
    return agg.select(key, "first_time", "last_time", expected.alias("n_expected"),
                      "n_present", (expected - F.col("n_present")).alias("n_missing"),
                      F.greatest(F.col("longest_gap_hours"), F.lit(0)).cast("bigint")
                       .alias("longest_gap_hours"))


def station_hour_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station, hours between its first and last export hour with no data line."""
    rows = station_data_rows(spark, tables_dir)
    hours = rows.select("climate_id",
                        hour_floor(parse_minute_time(F.col("date_time"))).alias("hour"))
    gaps = hour_gaps(hours, "climate_id")
    return gaps.select("climate_id", "first_time", "last_time", "n_expected", "n_present",
                       "n_missing", "longest_gap_hours")


def observation_preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """A small, repeatable first page of the cleaned observations."""
    obs = observations(spark, tables_dir)
    ordered = obs.orderBy(F.col("climate_id").asc_nulls_last(), F.col("obs_time").asc_nulls_last(),
                          F.col("file").asc(), F.col("line_no").asc())
    return ordered.limit(n).select("climate_id", "obs_time", "file", "line_no", "temp_c", "weather")


def upsert_weather_exports(spark: SparkSession, tables_dir: str,
                           out_dir: str | None = None, n_batches: int = 4) -> DataFrame:
    """Merge export files batch by batch into the current observation table.

    The table is partitioned by month.  Files are dealt to ``n_batches`` batches by the
    month in their name, so each batch replaces its own months only.  A later call on the
    same ``out_dir`` adds new files and corrected lines; the same files change nothing.
    """
    out_dir = out_dir or work_dir(spark, "upsert_weather_exports")
    lines = _lines(spark, tables_dir)
    month = F.regexp_extract("file", r"_(\d{4}_\d{2})[^/]*$", 1)
    batch_of = F.pmod(F.xxhash64(month), F.lit(n_batches))
    for batch in range(n_batches):
        rows = st.clean_observations(lines.where(batch_of == batch)).where(F.col("obs_time").isNotNull())
        merge_batch(spark, out_dir, rows, st.merge_observations, month_of(F.col("obs_time")))
    table = read_partitioned(spark, out_dir)
    return table if table is not None else st.current_observations(st.clean_observations(lines))


def station_export_quarantine(spark: SparkSession, tables_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Export files and data lines that cleaning sets aside, to repair or request again."""
    out_dir = out_dir or work_dir(spark, "station_export_quarantine")
    return files.write_and_reload(spark, st.quarantine(_lines(spark, tables_dir)), out_dir)


def recover_quarantined_exports(spark: SparkSession, tables_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """Observations of exports in other layouts, read by the column names of each file.

    None of these files is in ``clean_weather_exports``, so the two tables can be appended.
    """
    out_dir = out_dir or work_dir(spark, "recover_quarantined_exports")
    return files.write_and_reload(spark, st.recovered_observations(_lines(spark, tables_dir)), out_dir)


def observations_csv_roundtrip(spark: SparkSession, tables_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Write the observations as headerless CSV and read them back, value for value."""
    out_dir = out_dir or work_dir(spark, "observations_csv")
    obs = observations(spark, tables_dir)
    return files.read_csv(spark, files.write_csv(obs, out_dir), obs.schema)


def weather_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's unbroken runs of hours with one weather class.

    A station has one row per hour, so its window stays below a million rows
    for a century of observations.
    """
    current = st.current_observations(observations(spark, tables_dir))
    by_time = Window.partitionBy("climate_id").orderBy("obs_time")
    follows = ((F.lag("obs_time").over(by_time) == F.col("obs_time") - F.expr("INTERVAL 1 HOUR"))
               & F.lag("label").over(by_time).eqNullSafe(F.col("label")))
    return (st.labelled(current.where("climate_id IS NOT NULL")).select("climate_id", "obs_time", "label")
            .withColumn("starts", (~F.coalesce(follows, F.lit(False))).cast("int"))
            .withColumn("spell", F.sum("starts").over(by_time))
            .groupBy("climate_id", "spell", "label")
            .agg(F.min("obs_time").alias("start_time"), F.max("obs_time").alias("end_time"),
                 F.count(F.lit(1)).alias("n_hours"))
            .select("climate_id", "start_time", "end_time", "label", "n_hours"))
