"""Station export parsing: from raw text lines to typed hourly observations.

An export file is a 16-line preamble (station facts, a time-zone note and a
legend of flag codes), the quoted column names on line 17 and one quoted CSV
line per hour.  The raw table holds one row per text line, so a file's facts
(its Climate Identifier, whether its header has the normal layout) live on
other rows than its data.  ``export_files`` aggregates those facts to one row
per file from the first 17 lines only, and data lines pick them up with a
size-checked broadcast join - the lines themselves are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlens.functions.labels import reading, weather_label
from hourlens.functions.text import empty_to_null, field_values, nth, strip_line
from hourlens.functions.timekeys import export_revision, parse_minute_time
from hourlens.operators.joins import join_small

PREAMBLE_LINES = 16
HEADER_LINE = 17

# Column names of the normal 25-column export layout, in file order.
NORMAL_LAYOUT = [
    "Date/Time", "Year", "Month", "Day", "Time", "Data Quality",
    "Temp (°C)", "Temp Flag", "Dew Point Temp (°C)", "Dew Point Temp Flag",
    "Rel Hum (%)", "Rel Hum Flag", "Wind Dir (10s deg)", "Wind Dir Flag",
    "Wind Spd (km/h)", "Wind Spd Flag", "Visibility (km)", "Visibility Flag",
    "Stn Press (kPa)", "Stn Press Flag", "Hmdx", "Hmdx Flag",
    "Wind Chill", "Wind Chill Flag", "Weather",
]

# Our names for the 25 raw fields, in the same order.
RAW_FIELDS = [
    "date_time", "year", "month", "day", "time", "data_quality",
    "temp", "temp_flag", "dew_point", "dew_point_flag", "rel_hum", "rel_hum_flag",
    "wind_dir", "wind_dir_flag", "wind_spd", "wind_spd_flag",
    "visibility", "visibility_flag", "stn_press", "stn_press_flag",
    "hmdx", "hmdx_flag", "wind_chill", "wind_chill_flag", "weather",
]

# The nine measurements: raw field name and typed column name.
MEASUREMENTS = [
    ("temp", "temp_c"), ("dew_point", "dew_point_c"), ("rel_hum", "rel_hum_pct"),
    ("wind_dir", "wind_dir_10deg"), ("wind_spd", "wind_speed_kmh"),
    ("visibility", "visibility_km"), ("stn_press", "pressure_kpa"),
    ("hmdx", "humidex"), ("wind_chill", "wind_chill"),
]

MEASUREMENT_COLUMNS = [typed for _, typed in MEASUREMENTS]

OBSERVATION_COLUMNS = [
    "file", "line_no", "climate_id", "obs_time", "year", "month", "day", "time",
    "data_quality", *MEASUREMENT_COLUMNS, "weather",
]

CLIMATE_KEY = "Climate Identifier"
UNOBSERVED = "NA"


def stripped_lines(lines: DataFrame) -> DataFrame:
    """``file, line_no, text``: lines without BOM and trailing CR."""
    return lines.select("file", "line_no", strip_line(F.col("line")).alias("text"))


def export_files(lines: DataFrame) -> DataFrame:
    """One row per file that has preamble or header lines.

    ``climate_id`` comes from the station facts, ``layout_ok`` says whether
    line 17 names exactly the normal 25 columns in order.
    """
    head = stripped_lines(lines).where(F.col("line_no") <= HEADER_LINE)
    values = field_values(F.col("text"))
    is_climate = (F.col("line_no") <= 8) & (nth(values, 1) == CLIMATE_KEY)
    header_ok = values == F.array(*[F.lit(n) for n in NORMAL_LAYOUT])
    return head.groupBy("file").agg(
        F.min(F.when(is_climate, nth(values, 2))).alias("climate_id"),
        F.max(F.col("line_no") == HEADER_LINE).alias("has_header"),
        F.coalesce(F.max(F.when(F.col("line_no") == HEADER_LINE, header_ok)),
                   F.lit(False)).alias("layout_ok"),
    )


def data_lines(lines: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Non-empty lines after the header with their file's facts and fields.

    Columns: ``file, line_no, climate_id, layout_ok, values, n_fields``.
    """
    if files is None:
        files = export_files(lines)
    body = (stripped_lines(lines)
            .where((F.col("line_no") > HEADER_LINE) & (F.col("text") != ""))
            .select("file", "line_no", field_values(F.col("text")).alias("values")))
    body = body.withColumn("n_fields", F.size("values"))
    return join_small(body, files.select("file", "climate_id", "layout_ok"), "file", "inner")


def station_data_rows(lines: DataFrame, files: DataFrame | None = None,
                      body: DataFrame | None = None) -> DataFrame:
    """Every 25-field data line of valid files as named text fields.

    Empty fields are NULL; unobserved (``NA``) hours are kept.  ``body`` is
    an already computed ``data_lines`` result to reuse.
    """
    body = body if body is not None else data_lines(lines, files)
    rows = body.where(F.col("layout_ok") & (F.col("n_fields") == 25))
    fields = [empty_to_null(nth(F.col("values"), i + 1)).alias(name)
              for i, name in enumerate(RAW_FIELDS)]
    return rows.select("file", "line_no", "climate_id", *fields)


def observed(weather) -> "F.Column":
    """Weather text present, non-empty and not the unobserved marker."""
    return weather.isNotNull() & (weather != "") & (weather != UNOBSERVED)


def typed_observations(rows: DataFrame) -> DataFrame:
    """Observed hours of ``station_data_rows`` as typed columns.

    Flag columns are dropped; measurements become doubles (NULL when empty
    or unparsable); Date/Time becomes ``timestamp_ntz``.
    """
    kept = rows.where(observed(F.col("weather")))
    return kept.select(
        "file", "line_no", "climate_id",
        parse_minute_time(F.col("date_time")).alias("obs_time"),
        F.col("year").try_cast("int").alias("year"),
        F.col("month").try_cast("int").alias("month"),
        F.col("day").try_cast("int").alias("day"),
        "time", "data_quality",
        *[reading(F.col(raw)).alias(typed) for raw, typed in MEASUREMENTS],
        "weather",
    )


def clean_observations(lines: DataFrame, files: DataFrame | None = None,
                       body: DataFrame | None = None) -> DataFrame:
    """Station lines to the cleaned observation table (one row per kept line)."""
    return typed_observations(station_data_rows(lines, files, body))


def quarantine(lines: DataFrame, files: DataFrame | None = None,
               body: DataFrame | None = None) -> DataFrame:
    """Files and lines that do not fit the export layout: ``file, line_no, reason``.

    A file without the normal header appears once, at its header line, even if
    none of its first lines arrived; its data lines are not listed.
    """
    if files is None:
        files = export_files(lines)
    body = body if body is not None else data_lines(lines, files)
    bad_files = (lines.select("file").distinct().join(files.where("layout_ok"), "file", "left_anti")
                 .select("file", F.lit(HEADER_LINE).alias("line_no"), F.lit("header").alias("reason")))
    bad_lines = (body.where(F.col("layout_ok") & (F.col("n_fields") != 25))
                 .select("file", "line_no", F.lit("width").alias("reason")))
    return bad_files.unionByName(bad_lines)


def renamed_layouts(lines: DataFrame) -> DataFrame:
    """Files with another header than the normal one that still names what a row needs.

    Columns: ``file, climate_id, width, places``; ``places`` says where the file has
    each column of the normal layout, counted from 0, and -1 for those that it lacks.
    """
    header = (stripped_lines(lines).where(F.col("line_no") == HEADER_LINE)
              .groupBy("file").agg(F.max(field_values(F.col("text"))).alias("names")))
    normal = F.array(*[F.lit(n) for n in NORMAL_LAYOUT])
    usable = (F.array_contains("names", "Date/Time") & F.array_contains("names", "Weather")
              & (F.size(F.array_distinct("names")) == F.size("names")))
    places = F.transform(normal, lambda name: (F.array_position("names", name) - 1).cast("int"))
    return (header.where(usable)
            .join(export_files(lines).where(~F.col("layout_ok")).select("file", "climate_id"), "file")
            .select("file", "climate_id", F.size("names").alias("width"), places.alias("places")))


def recovered_observations(lines: DataFrame) -> DataFrame:
    """Observations of the files that cleaning sets aside for their header.

    Fields are taken by the names in the file's own header, so the order of its columns
    doesn't matter.  Columns that it lacks are NULL; lines of another width are left out.
    """
    body = (stripped_lines(lines).where((F.col("line_no") > HEADER_LINE) & (F.col("text") != ""))
            .select("file", "line_no", "text"))
    known = join_small(body, renamed_layouts(lines), "file", "inner").withColumn("own", field_values(F.col("text")))
    ordered = F.transform("places", lambda place: F.get("own", place))
    rows = known.where(F.size("own") == F.col("width")).select(
        "file", "line_no", "climate_id", F.lit(True).alias("layout_ok"), ordered.alias("values"),
        F.lit(len(NORMAL_LAYOUT)).alias("n_fields"))
    return typed_observations(station_data_rows(lines, body=rows))


def preamble(lines: DataFrame) -> DataFrame:
    """Station facts, time-zone note and legend codes of every file."""
    head = stripped_lines(lines).where(F.col("line_no") <= PREAMBLE_LINES)
    values = field_values(F.col("text"))
    head = head.select("file", "line_no", values.alias("values"))
    head = head.where((F.size("values") > 0)
                      & ~((F.size("values") == 1) & (nth(F.col("values"), 1) == "Legend")))
    line_no = F.col("line_no")
    section = (F.when(line_no <= 8, F.lit("station"))
               .when(line_no == 9, F.lit("note"))
               .when((line_no >= 11) & (line_no <= 15), F.lit("legend")))
    first = nth(F.col("values"), 1)
    second = nth(F.col("values"), 2)
    return head.select(
        "file", "line_no", section.alias("section"),
        F.when(line_no == 9, F.lit(None).cast("string")).otherwise(first).alias("key"),
        F.when(line_no == 9, first).otherwise(second).alias("value"))


def declared_columns(lines: DataFrame) -> DataFrame:
    """Column names declared on line 17 of each file, with a layout check."""
    header = (stripped_lines(lines).where(F.col("line_no") == HEADER_LINE)
              .select("file", field_values(F.col("text")).alias("names")))
    matches = F.col("names") == F.array(*[F.lit(n) for n in NORMAL_LAYOUT])
    return header.select("file", matches.alias("matches_layout"),
                         F.posexplode("names").alias("pos", "name")).select(
        "file", (F.col("pos") + 1).cast("int").alias("position"), "name", "matches_layout")


def with_revision(obs: DataFrame) -> DataFrame:
    return obs.withColumn("revision", export_revision(F.col("file")))


CURRENT_COLUMNS = ["climate_id", "obs_time", "file", "line_no", "revision", *MEASUREMENT_COLUMNS, "weather"]


def current_observations(obs: DataFrame) -> DataFrame:
    """One row per station and hour: the latest revision wins.

    Among rows of one (climate_id, obs_time) the winner has the highest file
    revision, then the highest line number, then the greatest file name; the
    result does not depend on the order rows arrive in.  The aggregation runs
    map-side first, so a hot station never funnels its raw rows to one task.
    """
    return merge_observations(None, obs)


def merge_observations(current: DataFrame | None, obs: DataFrame) -> DataFrame:
    """The ``current`` observations with those of ``obs`` merged into them.

    A file that is delivered again with corrected lines replaces its old ones.
    """
    rows = with_revision(obs.where(F.col("obs_time").isNotNull())).select(*CURRENT_COLUMNS, F.lit(1).alias("delivery"))
    if current is not None:
        rows = rows.unionByName(current.withColumn("delivery", F.lit(0)))
    payload = F.struct(*CURRENT_COLUMNS[2:])
    best = rows.groupBy("climate_id", "obs_time").agg(
        F.max_by(payload, F.struct("revision", "line_no", "file", "delivery")).alias("w"))
    return best.select("climate_id", "obs_time", "w.*")


def labelled(obs: DataFrame) -> DataFrame:
    return obs.withColumn("label", weather_label(F.col("weather")))


def classes_ahead(current: DataFrame, hours: list[int]) -> DataFrame:
    """``climate_id, obs_time, now`` and, as ``ahead_<n>``, the weather class ``n`` hours later.

    ``current`` has one row per station and hour.  A class is NULL where the station
    has no row exactly that much later.
    """
    each = labelled(current).select("climate_id", "obs_time", "label",
                                    F.explode(F.array(*map(F.lit, [0, *hours]))).alias("after"))
    seen_from = F.col("obs_time") - F.make_dt_interval(hours=F.col("after"))
    at = lambda n: F.max(F.when(F.col("after") == n, F.col("label")))
    return (each.select("climate_id", seen_from.alias("obs_time"), "after", "label")
            .groupBy("climate_id", "obs_time")
            .agg(at(0).alias("now"), *[at(n).alias(f"ahead_{n}") for n in hours])
            .where("now IS NOT NULL"))
