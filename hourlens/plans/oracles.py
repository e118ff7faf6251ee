"""DuckDB restatements of job results, used to test the Spark jobs.

Each constant is SQL over the raw tables registered as views under their
names (``station_lines``, ``gauge_rows``, ``camera_frames``, ``cameras``,
``histogram_lines``).  The SQL says *what* a job returns in the plainest
form; the Spark jobs decide *how*.  Shared steps are common table
expressions that the constants below compose.
"""

from __future__ import annotations

_LAYOUT = ", ".join("'" + n + "'" for n in [
    "Date/Time", "Year", "Month", "Day", "Time", "Data Quality",
    "Temp (°C)", "Temp Flag", "Dew Point Temp (°C)", "Dew Point Temp Flag",
    "Rel Hum (%)", "Rel Hum Flag", "Wind Dir (10s deg)", "Wind Dir Flag",
    "Wind Spd (km/h)", "Wind Spd Flag", "Visibility (km)", "Visibility Flag",
    "Stn Press (kPa)", "Stn Press Flag", "Hmdx", "Hmdx Flag",
    "Wind Chill", "Wind Chill Flag", "Weather"])

# Parsed station lines, per-file facts and 25-field data rows of valid files.
STATION_ROWS_CTE = r"""
st_lines AS (
  SELECT file, line_no,
         regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS text
  FROM station_lines),
st_parsed AS (
  SELECT file, line_no, text,
         CASE WHEN text = '' THEN []::VARCHAR[] ELSE list_transform(
           regexp_extract_all(',' || text, ',("(?:[^"]|"")*"?|[^,]*)', 1),
           lambda f: CASE WHEN starts_with(f, '"')
                     THEN replace(regexp_replace(regexp_replace(f, '^"', ''), '"$', ''), '""', '"')
                     ELSE f END) END AS v
  FROM st_lines),
st_files AS (
  SELECT file,
         min(CASE WHEN line_no <= 8 AND v[1] = 'Climate Identifier' THEN v[2] END) AS climate_id,
         coalesce(bool_or(CASE WHEN line_no = 17 THEN v = [LAYOUT] END), false) AS layout_ok
  FROM st_parsed WHERE line_no <= 17 GROUP BY file),
st_rows AS (
  SELECT p.file, p.line_no, f.climate_id, p.v
  FROM st_parsed p JOIN st_files f USING (file)
  WHERE p.line_no > 17 AND p.text <> '' AND f.layout_ok AND len(p.v) = 25),
st_obs AS (
  SELECT file, line_no, climate_id,
         CASE WHEN regexp_full_match(v[1], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}')
              THEN try_cast(v[1] AS TIMESTAMP) END AS obs_time,
         try_cast(v[2] AS INTEGER) AS year, try_cast(v[3] AS INTEGER) AS month,
         try_cast(v[4] AS INTEGER) AS day, nullif(v[5], '') AS time,
         nullif(v[6], '') AS data_quality,
         NUM(v[7]) AS temp_c, NUM(v[9]) AS dew_point_c, NUM(v[11]) AS rel_hum_pct,
         NUM(v[13]) AS wind_dir_10deg, NUM(v[15]) AS wind_speed_kmh, NUM(v[17]) AS visibility_km,
         NUM(v[19]) AS pressure_kpa, NUM(v[21]) AS humidex, NUM(v[23]) AS wind_chill,
         nullif(v[25], '') AS weather
  FROM st_rows
  WHERE nullif(v[25], '') IS NOT NULL AND v[25] <> 'NA')
""".replace("LAYOUT", _LAYOUT)

# Macro-like expansions (DuckDB has macros, but plain text keeps each query standalone).
_NUM = "(CASE WHEN isfinite(try_cast({0} AS DOUBLE)) THEN try_cast({0} AS DOUBLE) END)"


def _expand(sql: str) -> str:
    import re
    return re.sub(r"NUM\((v\[\d+\])\)", lambda m: _NUM.format(m.group(1)), sql)


STATION_ROWS_CTE = _expand(STATION_ROWS_CTE)

WEATHER_LABEL_SQL = """(CASE WHEN {w} IS NULL THEN NULL
  WHEN contains(replace({w}, chr(160), ' '), 'Clear') THEN 1
  WHEN contains(replace({w}, chr(160), ' '), 'Cloudy') THEN 2
  WHEN contains(replace({w}, chr(160), ' '), 'Fog') THEN 3
  WHEN contains(replace({w}, chr(160), ' '), 'Drizzle') THEN 4
  WHEN contains(replace({w}, chr(160), ' '), 'Moderate Rain') THEN 5
  WHEN contains(replace({w}, chr(160), ' '), 'Rain Showers') THEN 7
  WHEN contains(replace({w}, chr(160), ' '), 'Rain') THEN 6
  WHEN contains(replace({w}, chr(160), ' '), 'Snow Showers') THEN 9
  WHEN contains(replace({w}, chr(160), ' '), 'Snow') THEN 8
  ELSE 0 END)::BIGINT"""

CLEAN_WEATHER_EXPORTS_SQL = f"WITH {STATION_ROWS_CTE} SELECT * FROM st_obs"

SENSOR_FEATURES_SQL = f"""WITH {STATION_ROWS_CTE}
SELECT file, line_no,
       [coalesce(rel_hum_pct, 0.0), coalesce(temp_c, 0.0), coalesce(wind_dir_10deg, 0.0),
        coalesce(wind_speed_kmh, 0.0), coalesce(visibility_km, 0.0),
        coalesce(dew_point_c, 0.0)] AS sensors
FROM st_obs"""

KEYED_SPLIT_SQL = f"""WITH {STATION_ROWS_CTE},
keys AS (SELECT DISTINCT strftime(obs_time, '%Y-%m-%d %H:%M') AS key FROM st_obs
         WHERE obs_time IS NOT NULL)
SELECT key, CAST(('0x' || substr(md5('1234:' || key), 1, 8))::BIGINT % 100 AS INTEGER) AS bucket,
       CASE WHEN ('0x' || substr(md5('1234:' || key), 1, 8))::BIGINT % 100 < 60
            THEN 'train' ELSE 'test' END AS side
FROM keys"""

WEATHER_LABELS_SQL = f"""WITH {STATION_ROWS_CTE},
d AS (SELECT nullif(v[25], '') AS weather FROM st_rows)
SELECT weather, {WEATHER_LABEL_SQL.format(w='weather')} AS label, count(*) AS n_rows
FROM d GROUP BY weather"""

WEATHER_CLASS_DISTRIBUTION_SQL = f"""WITH {STATION_ROWS_CTE},
c AS (SELECT climate_id, CAST(year(obs_time) AS INTEGER) AS year,
             CAST(month(obs_time) AS INTEGER) AS month,
             {WEATHER_LABEL_SQL.format(w='weather')} AS label, count(*) AS n
      FROM st_obs WHERE obs_time IS NOT NULL GROUP BY ALL)
SELECT climate_id, year, month, label, n,
       n / sum(n) OVER (PARTITION BY climate_id, year, month) AS share
FROM c"""

OBSERVATION_PREVIEW_SQL = f"""WITH {STATION_ROWS_CTE}
SELECT climate_id, obs_time, file, line_no, temp_c, weather FROM st_obs
ORDER BY climate_id NULLS LAST, obs_time NULLS LAST, file, line_no LIMIT 20"""

STATION_EXPORT_COLUMNS_SQL = f"""WITH {STATION_ROWS_CTE}
SELECT file, CAST(generate_subscripts(v, 1) AS INTEGER) AS position, unnest(v) AS name,
       v = [{_LAYOUT}] AS matches_layout
FROM st_parsed WHERE line_no = 17"""

# Current observation per station and hour: highest revision, line, file.
CURRENT_CTE = f"""{STATION_ROWS_CTE},
cur_ranked AS (
  SELECT *, CASE WHEN regexp_matches(file, '_r(\\d+)\\.csv$')
                 THEN CAST(regexp_extract(file, '_r(\\d+)\\.csv$', 1) AS INTEGER) ELSE 0 END
            AS revision
  FROM st_obs WHERE obs_time IS NOT NULL),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY climate_id, obs_time
                                 ORDER BY revision DESC, line_no DESC, file DESC) AS rn
    FROM cur_ranked) WHERE rn = 1)
"""

UPSERT_WEATHER_EXPORTS_SQL = f"""WITH {CURRENT_CTE}
SELECT climate_id, obs_time, file, line_no, revision, temp_c, dew_point_c, rel_hum_pct,
       wind_dir_10deg, wind_speed_kmh, visibility_km, pressure_kpa, humidex, wind_chill, weather
FROM cur"""

STATION_MONTHLY_SUMMARY_SQL = f"""WITH {CURRENT_CTE}
SELECT climate_id, CAST(year(obs_time) AS INTEGER) AS year, CAST(month(obs_time) AS INTEGER) AS month,
       count(*) AS n_hours, min(temp_c) AS min_temp, max(temp_c) AS max_temp,
       avg(temp_c) AS mean_temp, avg(rel_hum_pct) AS mean_rel_hum,
       count(*) FILTER (WHERE contains(weather, 'Rain') OR contains(weather, 'Drizzle')
                        OR contains(weather, 'Snow')) AS n_wet,
       count(*) FILTER (WHERE temp_c IS NULL) AS n_missing_temp
FROM cur GROUP BY ALL"""

WEATHER_LABEL_TRANSITIONS_SQL = f"""WITH {CURRENT_CTE},
lab AS (SELECT climate_id, obs_time, {WEATHER_LABEL_SQL.format(w='weather')} AS label FROM cur)
SELECT a.climate_id, a.label AS from_label, b.label AS to_label, count(*) AS n
FROM lab a JOIN lab b ON a.climate_id = b.climate_id
                     AND b.obs_time = a.obs_time + INTERVAL 1 HOUR
GROUP BY ALL"""

DUPLICATE_OBSERVATIONS_SQL = f"""WITH {STATION_ROWS_CTE}
SELECT climate_id, obs_time, count(*) AS n_rows, count(DISTINCT file) AS n_files,
       count(DISTINCT (temp_c, dew_point_c, rel_hum_pct, wind_dir_10deg, wind_speed_kmh,
                       visibility_km, pressure_kpa, humidex, wind_chill, data_quality,
                       weather)) > 1 AS conflicting
FROM st_obs WHERE obs_time IS NOT NULL
GROUP BY climate_id, obs_time HAVING count(*) > 1"""

# Tide labels: on-the-hour rows of real stations, mean level truncated toward zero.
TIDE_CTE = r"""
tide AS (
  SELECT station_id,
         CASE WHEN regexp_full_match(obs_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:\d{2})?')
              THEN try_cast(obs_time AS TIMESTAMP) END AS obs_time,
         CASE WHEN isfinite(try_cast(level_a AS DOUBLE)) AND isfinite(try_cast(level_b AS DOUBLE))
              THEN (try_cast(level_a AS DOUBLE) + try_cast(level_b AS DOUBLE)) / 2 END AS level,
         file
  FROM gauge_rows
  WHERE regexp_matches(obs_time, '\d\d\d\d-\d\d-\d\d \d\d:00')
    AND station_id IS NOT NULL AND station_id <> 'STATION_ID')
"""

CLEAN_TIDE_EXPORTS_SQL = f"""WITH {TIDE_CTE}
SELECT station_id, obs_time, CAST(trunc(level) AS BIGINT) AS label, file FROM tide"""

LABEL_INDEX_SQL = f"""WITH {TIDE_CTE},
c AS (SELECT CAST(trunc(level) AS BIGINT) AS label, count(*) AS n FROM tide
      WHERE level IS NOT NULL GROUP BY 1)
SELECT label, n, CAST(row_number() OVER (ORDER BY n DESC, CAST(label AS VARCHAR)) - 1 AS INTEGER)
       AS index
FROM c"""

TIDE_DAILY_EXTREMES_SQL = f"""WITH {TIDE_CTE},
r AS (SELECT station_id, obs_time, level FROM tide
      WHERE obs_time IS NOT NULL AND level IS NOT NULL),
g AS (SELECT station_id, CAST(obs_time AS DATE) AS day, count(*) AS n_readings,
             max(level) AS high_level, min(level) AS low_level FROM r GROUP BY 1, 2)
SELECT g.station_id, g.day, g.n_readings, g.high_level,
       (SELECT min(obs_time) FROM r WHERE r.station_id = g.station_id
          AND CAST(r.obs_time AS DATE) = g.day AND r.level = g.high_level) AS high_time,
       g.low_level,
       (SELECT min(obs_time) FROM r WHERE r.station_id = g.station_id
          AND CAST(r.obs_time AS DATE) = g.day AND r.level = g.low_level) AS low_time,
       g.high_level - g.low_level AS range_m
FROM g"""

TIDE_FILE_AUDIT_SQL = r"""
WITH per_file AS (
  SELECT file, count(*) AS n_rows,
         count(*) FILTER (WHERE station_id = 'STATION_ID') AS n_header,
         count(*) FILTER (WHERE station_id IS NULL) AS n_null_station,
         count(*) FILTER (WHERE station_id IS NOT NULL AND station_id <> 'STATION_ID'
             AND NOT coalesce(regexp_matches(obs_time, '\d\d\d\d-\d\d-\d\d \d\d:00'), false))
           AS n_off_hour,
         count(*) FILTER (WHERE station_id IS NOT NULL AND station_id <> 'STATION_ID'
             AND coalesce(regexp_matches(obs_time, '\d\d\d\d-\d\d-\d\d \d\d:00'), false))
           AS n_kept,
         count(*) FILTER (WHERE station_id IS NOT NULL AND station_id <> 'STATION_ID'
             AND coalesce(regexp_matches(obs_time, '\d\d\d\d-\d\d-\d\d \d\d:00'), false)
             AND (CASE WHEN isfinite(try_cast(level_a AS DOUBLE))
                            AND isfinite(try_cast(level_b AS DOUBLE)) THEN 1 END) IS NULL) AS n_null_label
  FROM gauge_rows GROUP BY file),
d AS (SELECT file, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM gauge_rows) GROUP BY file)
SELECT file, n_rows, n_header, n_null_station, n_off_hour, n_kept, n_null_label,
       n_rows - n_distinct AS n_repeats
FROM per_file JOIN d USING (file)"""

# Frame keys from file names.
FRAME_NAME_CTE = r"""
names AS (
  SELECT path, regexp_replace(regexp_extract(path, '([^/]*)$', 1), '\.[^.]*$', '') AS frame_id
  FROM (SELECT DISTINCT path FROM camera_frames)),
keyed AS (
  SELECT path, frame_id,
         try_strptime(regexp_extract(frame_id, '(\d{14})$', 1), '%Y%m%d%H%M%S') AS capture_time
  FROM names)
"""

FRAME_KEYS_SQL = f"""WITH {FRAME_NAME_CTE}
SELECT path, frame_id, capture_time, date_trunc('hour', capture_time) AS obs_time FROM keyed"""

LATE_FRAMES_SQL = f"""WITH {FRAME_NAME_CTE},
arr AS (SELECT path, min(modified_at) AS first_modified_at,
               arg_max(camera_id, modified_at) AS camera_id FROM camera_frames GROUP BY path)
SELECT k.path, a.camera_id, k.capture_time, a.first_modified_at,
       epoch_us(a.first_modified_at - k.capture_time) / 3600000000.0 AS delay_hours
FROM keyed k JOIN arr a USING (path)
WHERE k.capture_time IS NOT NULL AND a.first_modified_at > k.capture_time + INTERVAL 24 HOUR"""

DUPLICATE_FRAMES_SQL = r"""
SELECT path, count(*) AS n_rows, count(DISTINCT modified_at) AS n_arrivals,
       min(modified_at) AS first_modified_at, max(modified_at) AS last_modified_at,
       count(DISTINCT (camera_id, image.origin, image.height, image.width, image.nChannels,
                       image.mode, hex(image.data))) = 1 AS same_image
FROM camera_frames GROUP BY path HAVING count(*) > 1"""

UNREGISTERED_FRAMES_SQL = r"""
WITH latest AS (
  SELECT path, arg_max(camera_id, modified_at) AS camera_id FROM camera_frames GROUP BY path),
u AS (SELECT path, camera_id,
             CASE WHEN starts_with(path, '/data/cams/')
                  THEN regexp_extract(path, '^/data/cams/([^/]*)', 1) END AS folder
      FROM latest WHERE camera_id IS NULL OR camera_id NOT IN (SELECT camera_id FROM cameras))
SELECT u.path, u.camera_id, u.folder, c.camera_id AS suggested_camera_id
FROM u LEFT JOIN cameras c ON c.code = u.folder"""

_RAW_FIELDS = ["date_time", "year", "month", "day", "time", "data_quality",
               "temp", "temp_flag", "dew_point", "dew_point_flag", "rel_hum", "rel_hum_flag",
               "wind_dir", "wind_dir_flag", "wind_spd", "wind_spd_flag",
               "visibility", "visibility_flag", "stn_press", "stn_press_flag",
               "hmdx", "hmdx_flag", "wind_chill", "wind_chill_flag", "weather"]

STATION_DATA_ROWS_SQL = f"""WITH {STATION_ROWS_CTE}
SELECT file, line_no, climate_id,
       {", ".join(f"nullif(v[{i + 1}], '') AS {n}" for i, n in enumerate(_RAW_FIELDS))}
FROM st_rows"""

STATION_EXPORT_METADATA_SQL = f"""WITH {STATION_ROWS_CTE}
SELECT file, line_no,
       CASE WHEN line_no <= 8 THEN 'station' WHEN line_no = 9 THEN 'note'
            WHEN line_no BETWEEN 11 AND 15 THEN 'legend' END AS section,
       CASE WHEN line_no = 9 THEN NULL ELSE v[1] END AS key,
       CASE WHEN line_no = 9 THEN v[1] ELSE v[2] END AS value
FROM st_parsed
WHERE line_no <= 16 AND len(v) > 0 AND NOT (len(v) = 1 AND v[1] = 'Legend')"""

STATION_EXPORT_AUDIT_SQL = f"""WITH {STATION_ROWS_CTE},
cnt AS (SELECT file, count(*) AS n_lines,
               count(*) FILTER (WHERE line_no > 17 AND text <> '') AS n_data
        FROM st_parsed GROUP BY file),
w AS (SELECT file, count(*) FILTER (WHERE len(v) <> 25) AS n_bad_width,
             count(*) FILTER (WHERE len(v) = 25 AND (nullif(v[25], '') IS NULL OR v[25] = 'NA'))
               AS n_unobserved
      FROM st_parsed WHERE line_no > 17 AND text <> '' GROUP BY file),
k AS (SELECT file, count(*) AS n_kept, min(obs_time) AS first_time, max(obs_time) AS last_time
      FROM st_obs GROUP BY file)
SELECT cnt.file, f.climate_id, n_lines, n_data, coalesce(f.layout_ok, false) AS layout_ok,
       coalesce(n_bad_width, 0) AS n_bad_width, coalesce(n_unobserved, 0) AS n_unobserved,
       CASE WHEN coalesce(f.layout_ok, false) THEN coalesce(n_kept, 0) ELSE 0 END AS n_kept,
       first_time, last_time
FROM cnt LEFT JOIN st_files f USING (file) LEFT JOIN w USING (file) LEFT JOIN k USING (file)"""

_MEASURE_POS = [("temp", 7), ("dew_point", 9), ("rel_hum", 11), ("wind_dir", 13),
                ("wind_spd", 15), ("visibility", 17), ("stn_press", 19), ("hmdx", 21),
                ("wind_chill", 23)]

WEATHER_FLAG_SUMMARY_SQL = f"""WITH {STATION_ROWS_CTE},
m AS (SELECT climate_id, unnest([{", ".join(
    f"{{'m': '{n}', 'f': nullif(v[{i + 1}], ''), 'x': nullif(v[{i}], '')}}"
    for n, i in _MEASURE_POS)}]) AS s FROM st_rows)
SELECT climate_id, s.m AS measurement, s.f AS flag, count(*) AS n,
       count(*) FILTER (WHERE s.x IS NULL) AS n_missing_value
FROM m GROUP BY ALL"""

STATION_HOUR_GAPS_SQL = f"""WITH {STATION_ROWS_CTE},
h AS (SELECT DISTINCT climate_id,
             date_trunc('hour', CASE WHEN regexp_full_match(v[1], '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}')
                                     THEN try_cast(v[1] AS TIMESTAMP) END) AS hour
      FROM st_rows),
g AS (SELECT climate_id, hour,
             date_diff('hour', lag(hour) OVER (PARTITION BY climate_id ORDER BY hour), hour) - 1
               AS gap
      FROM h WHERE hour IS NOT NULL)
SELECT climate_id, min(hour) AS first_time, max(hour) AS last_time,
       date_diff('hour', min(hour), max(hour)) + 1 AS n_expected, count(*) AS n_present,
       date_diff('hour', min(hour), max(hour)) + 1 - count(*) AS n_missing,
       greatest(coalesce(max(gap), 0), 0) AS longest_gap_hours
FROM g GROUP BY climate_id"""

TIDE_HOUR_GAPS_SQL = f"""WITH {TIDE_CTE},
t AS (SELECT station_id, obs_time, CAST(trunc(level) AS BIGINT) AS label FROM tide
      WHERE obs_time IS NOT NULL AND minute(obs_time) = 0 AND second(obs_time) = 0)
SELECT station_id, min(obs_time) AS first_time, max(obs_time) AS last_time,
       date_diff('hour', min(obs_time), max(obs_time)) + 1 AS n_expected,
       count(DISTINCT obs_time) AS n_present,
       count(DISTINCT obs_time) FILTER (WHERE label IS NOT NULL) AS n_labelled,
       date_diff('hour', min(obs_time), max(obs_time)) + 1 - count(DISTINCT obs_time) AS n_missing
FROM t GROUP BY station_id"""

TIDE_LABELS_JSON_ROUNDTRIP_SQL = f"""WITH {TIDE_CTE}
SELECT CASE WHEN second(obs_time) = 0 THEN strftime(obs_time, '%Y-%m-%d %H:%M')
            ELSE strftime(obs_time, '%Y-%m-%d %H:%M:%S') END AS date_time,
       CAST(trunc(level) AS BIGINT) AS label
FROM tide"""

WEATHER_TIDE_COOCCURRENCE_SQL = f"""WITH {CURRENT_CTE}, {TIDE_CTE},
pairs AS (SELECT DISTINCT climate_id, tide_gauge FROM cameras WHERE tide_gauge IS NOT NULL),
w AS (SELECT c.climate_id, c.obs_time, {WEATHER_LABEL_SQL.format(w='c.weather')} AS wl,
             p.tide_gauge
      FROM cur c JOIN pairs p USING (climate_id)),
t AS (SELECT DISTINCT station_id, obs_time, CAST(trunc(level) AS BIGINT) AS tl FROM tide
      WHERE level IS NOT NULL AND obs_time IS NOT NULL),
j AS (SELECT DISTINCT w.climate_id, w.obs_time, t.tl, w.wl
      FROM w JOIN t ON t.station_id = w.tide_gauge AND t.obs_time = w.obs_time)
SELECT wl AS weather_label, tl AS tide_label, count(*) AS n FROM j GROUP BY ALL"""

# Latest delivery per path with its validity and frame times.
LATEST_FRAME_CTE = r"""
latest AS (
  SELECT path, arg_max({'c': camera_id, 'i': image}, modified_at) AS l,
         min(modified_at) AS first_modified_at
  FROM camera_frames GROUP BY path),
lf AS (
  SELECT path, l.c AS camera_id, l.i AS image, first_modified_at,
         coalesce(l.i.height > 0 AND l.i.width > 0
                  AND octet_length(l.i.data) = l.i.height * l.i.width * l.i.nChannels, false)
           AS valid,
         try_strptime(regexp_extract(regexp_replace(regexp_extract(path, '([^/]*)$', 1),
                                                    '\.[^.]*$', ''), '(\d{14})$', 1),
                      '%Y%m%d%H%M%S') AS capture_time
  FROM latest)
"""

FRAME_SHAPE_ANOMALIES_SQL = f"""WITH {LATEST_FRAME_CTE}
SELECT * FROM (
  SELECT lf.path, lf.camera_id,
         CASE WHEN NOT valid THEN 'undecodable'
              WHEN image.nChannels = 1 THEN 'grey'
              WHEN image.width <> c.width OR image.height <> c.height
                   OR image.nChannels <> c.channels THEN 'shape' END AS reason,
         image.height AS height, image.width AS width, image.nChannels AS n_channels
  FROM lf JOIN cameras c USING (camera_id))
WHERE reason IS NOT NULL"""

CAMERA_DAILY_FRAMES_SQL = f"""WITH {LATEST_FRAME_CTE}
SELECT camera_id, CAST(capture_time AS DATE) AS day, count(*) AS n_frames,
       count(*) FILTER (WHERE NOT valid) AS n_undecodable,
       count(*) FILTER (WHERE valid AND image.nChannels = 1) AS n_grey,
       count(*) FILTER (WHERE first_modified_at > capture_time + INTERVAL 24 HOUR) AS n_late
FROM lf
WHERE capture_time IS NOT NULL AND camera_id IN (SELECT camera_id FROM cameras)
GROUP BY ALL"""

FRAMES_WITHOUT_OBSERVATION_SQL = f"""WITH {STATION_ROWS_CTE}, {LATEST_FRAME_CTE}
SELECT lf.path, lf.camera_id, c.climate_id, date_trunc('hour', lf.capture_time) AS obs_time
FROM lf JOIN cameras c USING (camera_id)
WHERE lf.valid AND lf.capture_time IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM st_obs o WHERE o.climate_id = c.climate_id
                  AND o.obs_time = date_trunc('hour', lf.capture_time))"""

ORACLE_SQL = {
    "clean_weather_exports": CLEAN_WEATHER_EXPORTS_SQL,
    "sensor_features": SENSOR_FEATURES_SQL,
    "keyed_split": KEYED_SPLIT_SQL,
    "weather_labels": WEATHER_LABELS_SQL,
    "weather_class_distribution": WEATHER_CLASS_DISTRIBUTION_SQL,
    "observation_preview": OBSERVATION_PREVIEW_SQL,
    "station_export_columns": STATION_EXPORT_COLUMNS_SQL,
    "upsert_weather_exports": UPSERT_WEATHER_EXPORTS_SQL,
    "station_monthly_summary": STATION_MONTHLY_SUMMARY_SQL,
    "weather_label_transitions": WEATHER_LABEL_TRANSITIONS_SQL,
    "duplicate_observations": DUPLICATE_OBSERVATIONS_SQL,
    "clean_tide_exports": CLEAN_TIDE_EXPORTS_SQL,
    "label_index": LABEL_INDEX_SQL,
    "tide_daily_extremes": TIDE_DAILY_EXTREMES_SQL,
    "tide_file_audit": TIDE_FILE_AUDIT_SQL,
    "frame_keys": FRAME_KEYS_SQL,
    "late_frames": LATE_FRAMES_SQL,
    "duplicate_frames": DUPLICATE_FRAMES_SQL,
    "unregistered_frames": UNREGISTERED_FRAMES_SQL,
    "station_data_rows": STATION_DATA_ROWS_SQL,
    "station_export_metadata": STATION_EXPORT_METADATA_SQL,
    "station_export_audit": STATION_EXPORT_AUDIT_SQL,
    "weather_flag_summary": WEATHER_FLAG_SUMMARY_SQL,
    "station_hour_gaps": STATION_HOUR_GAPS_SQL,
    "tide_hour_gaps": TIDE_HOUR_GAPS_SQL,
    "tide_labels_json_roundtrip": TIDE_LABELS_JSON_ROUNDTRIP_SQL,
    "weather_tide_cooccurrence": WEATHER_TIDE_COOCCURRENCE_SQL,
    "frame_shape_anomalies": FRAME_SHAPE_ANOMALIES_SQL,
    "camera_daily_frames": CAMERA_DAILY_FRAMES_SQL,
    "frames_without_observation": FRAMES_WITHOUT_OBSERVATION_SQL,
}
