"""Reference SQL (DuckDB dialect) stating what the stage chain and the gold
table return, used by the tests to check the Spark plans row by row.

Each constant is one complete statement over the landed tables
(``departures_raw``, ``weather_raw``, ``airport_lines``, ``stations``),
registered as views under those names. The run instant is 2025-04-10 12:00
UTC and the local clock is Europe/Paris.
"""

from __future__ import annotations


def _trim(col: str) -> str:
    return rf"regexp_replace({col}, '^\s+|\s+$', '', 'g')"


def _ts(col: str) -> str:
    return (
        rf"CASE WHEN regexp_full_match({col}, '\d{{4}}-\d{{2}}-\d{{2}}[Tt]\d{{2}}:\d{{2}}(:\d{{2}}(\.\d+)?)?')"
        rf" THEN try_cast(upper({col}) AS TIMESTAMP) END"
    )


def _local(col: str) -> str:
    return f"timezone('Europe/Paris', {col} AT TIME ZONE 'UTC')"


def round2(num: str, den: str) -> str:
    """Exact round(num / den, 2), half away from zero, for integral num and den."""
    return (
        f"CASE WHEN ({den}) > 0 THEN CAST(sign(({num})::HUGEINT) * "
        f"((200 * abs(({num})::HUGEINT) + ({den})::HUGEINT) // (2 * ({den})::HUGEINT)) AS DOUBLE) / 100 END"
    )


def avg_delay(delay: str = "delay_us") -> str:
    return round2(f"sum({delay})", f"count({delay}) * 60000000")


def avg_reading(col: str) -> str:
    scaled = f"CAST(CAST({col} AS DECIMAL(38,9)) * 1000000000 AS HUGEINT)"
    return round2(f"sum({scaled})", f"count({col}) * 1000000000")


ON_TIME_PERCENT = round2(
    "100 * count(*) FILTER (WHERE delay_us <= 900000000)", "count(*)"
)

AS_OF = "TIMESTAMP '2025-04-10 12:00:00'"

# The stage chain: validated, cleaned, weather, airports and flight rows.
STAGE_CTES = f"""
WITH norm AS (
  SELECT
    CASE WHEN regexp_full_match(flight_date, '\\d{{4}}-\\d{{2}}-\\d{{2}}')
         THEN try_cast(flight_date AS DATE) END AS flight_date,
    upper({_trim('flight_number')}) AS flight_number,
    {_trim('icao24')} AS flight_icao,
    upper({_trim('est_departure_icao')}) AS departure_airport_icao,
    upper({_trim('est_arrival_icao')}) AS arrival_airport_icao,
    {_ts('scheduled_time')} AS scheduled_departure_time,
    {_ts('estimated_time')} AS estimated_departure_time,
    {_ts('actual_time')} AS actual_departure_time,
    {_trim('airline')} AS airline_name,
    {_trim('airline_icao')} AS airline_icao_code,
    {_trim('airline_iata')} AS airline_iata_code,
    departures_raw.*
  FROM departures_raw
),
tagged AS (
  SELECT *,
    CASE
      WHEN flight_date IS NULL
        OR flight_date > CAST({_local(AS_OF)} AS DATE) THEN 'bad_or_future_date'
      WHEN flight_number IS NULL OR scheduled_departure_time IS NULL
        OR departure_airport_icao IS NULL OR arrival_airport_icao IS NULL THEN 'missing_critical'
      WHEN actual_departure_time < scheduled_departure_time THEN 'early_departure'
    END AS reason
  FROM norm
),
validated AS (
  SELECT DISTINCT flight_number, flight_date, flight_icao, departure_airport_icao,
    arrival_airport_icao, scheduled_departure_time, estimated_departure_time,
    actual_departure_time, coalesce(airline_name, 'undefined') AS airline_name,
    airline_icao_code, coalesce(airline_iata_code, 'undefined') AS airline_iata_code
  FROM tagged WHERE reason IS NULL
),
medians AS (
  SELECT departure_airport_icao, arrival_airport_icao, count(*) AS observed,
    median(epoch_us(actual_departure_time) - epoch_us(scheduled_departure_time)) AS median_us
  FROM validated WHERE actual_departure_time IS NOT NULL
  GROUP BY 1, 2
),
imputed AS (
  SELECT v.* REPLACE (
      CASE WHEN v.actual_departure_time IS NULL AND m.median_us IS NOT NULL
        THEN make_timestamp(epoch_us(v.scheduled_departure_time) + CAST(trunc(m.median_us) AS BIGINT))
        ELSE v.actual_departure_time END AS actual_departure_time),
    v.actual_departure_time IS NULL AND m.median_us IS NOT NULL AS actual_imputed
  FROM validated v LEFT JOIN medians m USING (departure_airport_icao, arrival_airport_icao)
),
cleaned_marked AS (
  SELECT flight_number, flight_date, flight_icao, departure_airport_icao, arrival_airport_icao,
    scheduled_departure_time, estimated_departure_time, actual_departure_time, airline_name,
    airline_icao_code, airline_iata_code, {AS_OF} AS created_at, {AS_OF} AS updated_at,
    isodow({_local('scheduled_departure_time')}) >= 6 AS is_weekend,
    hour({_local('scheduled_departure_time')}) BETWEEN 0 AND 6 AS is_night_flight,
    hour({_local('scheduled_departure_time')}) BETWEEN 6 AND 11 AS is_morning_flight,
    make_timestamp(
      epoch_us(scheduled_departure_time) - epoch_us(scheduled_departure_time) % 3600000000
      + CASE WHEN epoch_us(scheduled_departure_time) % 3600000000 > 1800000000
               OR (epoch_us(scheduled_departure_time) % 3600000000 = 1800000000
                   AND hour({_local('scheduled_departure_time')}) % 2 = 1)
             THEN 3600000000 ELSE 0 END) AS rounded_scheduled_hour,
    actual_imputed
  FROM imputed
  WHERE NOT (actual_departure_time IS NULL
    AND epoch_us({AS_OF}) - epoch_us(scheduled_departure_time) > 86400000000)
),
cleaned AS (SELECT * EXCLUDE (actual_imputed) FROM cleaned_marked),
wr AS (
  SELECT iata, "timestamp",
    CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
    CASE WHEN isnan(wind_speed) THEN NULL ELSE wind_speed END AS wind_speed,
    CASE WHEN isnan(precipitation) THEN NULL ELSE precipitation END AS precipitation,
    lat, lon, created_at, source_timestamp
  FROM weather_raw
),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY iata, "timestamp" ORDER BY created_at DESC,
      temperature DESC NULLS LAST, wind_speed DESC NULLS LAST, precipitation DESC NULLS LAST,
      lat DESC NULLS LAST, lon DESC NULLS LAST, source_timestamp DESC NULLS LAST) AS rn
    FROM wr) WHERE rn = 1
),
weather AS (
  SELECT "timestamp" AS observation_time,
    last_value(temperature IGNORE NULLS) OVER w AS temperature_celsius,
    last_value(CASE WHEN wind_speed <= 50 THEN wind_speed END IGNORE NULLS) OVER w AS wind_speed_kph,
    last_value(precipitation IGNORE NULLS) OVER w AS precipitation_mm,
    lat AS latitude, lon AS longitude, {AS_OF} AS created_at, source_timestamp,
    iata AS airport_iata_code, {AS_OF} AS updated_at
  FROM latest
  WINDOW w AS (PARTITION BY iata ORDER BY "timestamp" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
fields AS (
  SELECT line_no,
    regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) AS f
  FROM airport_lines WHERE {_trim('line')} <> ''
),
unquoted AS (
  SELECT line_no, list_transform(f, lambda x: CASE WHEN starts_with(x, '"') AND length(x) >= 2
      THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) AS f
  FROM fields
),
tokens AS (
  SELECT line_no, list_transform(f, lambda x: CASE WHEN x IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null',
      'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE x END) AS f
  FROM unquoted
),
airports_raw AS (
  SELECT line_no, f[2] AS airport_name, f[3] AS city, f[4] AS country, f[5] AS iata_code,
    f[6] AS icao, try_cast(f[7] AS DOUBLE) AS latitude, try_cast(f[8] AS DOUBLE) AS longitude
  FROM tokens
),
airports AS (
  SELECT line_no, {_trim('airport_name')} AS airport_name, {_trim('city')} AS city,
    {_trim('country')} AS country, {_trim('iata_code')} AS iata_code, latitude, longitude,
    {AS_OF} AS created_at, {AS_OF} AS updated_at
  FROM airports_raw
),
flights AS (
  SELECT c.*, w.temperature_celsius, w.wind_speed_kph, w.precipitation_mm,
    w.airport_iata_code IS NOT NULL AS weather_matched, a.airport_name,
    epoch_us(c.actual_departure_time) - epoch_us(c.scheduled_departure_time) AS delay_us
  FROM cleaned_marked c
  LEFT JOIN weather w ON c.rounded_scheduled_hour = w.observation_time
    AND c.departure_airport_icao = w.airport_iata_code
  LEFT JOIN airports a ON c.departure_airport_icao = a.iata_code
)
"""

DEPARTURES_VALIDATED_SQL = STAGE_CTES + f"""
SELECT *, {AS_OF} AS created_at, {AS_OF} AS updated_at FROM validated
"""

DEPARTURES_QUARANTINE_SQL = STAGE_CTES + """
SELECT flight_number_1 AS flight_number, flight_date_1 AS flight_date, icao24,
  est_departure_icao, est_arrival_icao, scheduled_time, estimated_time, actual_time, airline,
  airline_icao, airline_iata, created_at, source_timestamp, reason
FROM tagged WHERE reason IS NOT NULL
"""

DEPARTURES_CLEANED_SQL = STAGE_CTES + "SELECT * FROM cleaned"

WEATHER_CLEANED_SQL = STAGE_CTES + "SELECT * FROM weather"

AIRPORTS_CSV_PARSE_SQL = STAGE_CTES + "SELECT * FROM airports_raw"

AIRPORTS_CLEANED_SQL = STAGE_CTES + "SELECT * FROM airports"

ROUTE_MEDIAN_DELAY_SQL = STAGE_CTES + """
SELECT departure_airport_icao, arrival_airport_icao, observed, median_us / 60000000.0 AS median_delay_min
FROM medians
"""

IMPUTED_DEPARTURES_SQL = STAGE_CTES + """
SELECT flight_number, flight_date, departure_airport_icao, arrival_airport_icao,
  scheduled_departure_time, actual_departure_time AS imputed_actual_time,
  (epoch_us(actual_departure_time) - epoch_us(scheduled_departure_time)) / 60000000.0 AS imputed_delay_min
FROM cleaned_marked WHERE actual_imputed
"""

CANCELLED_DEPARTURES_SQL = STAGE_CTES + f"""
SELECT flight_number, flight_date, departure_airport_icao, arrival_airport_icao,
  scheduled_departure_time, airline_iata_code,
  (epoch_us({AS_OF}) - epoch_us(scheduled_departure_time)) / 3600000000.0 AS hours_since
FROM imputed
WHERE actual_departure_time IS NULL
  AND epoch_us({AS_OF}) - epoch_us(scheduled_departure_time) > 86400000000
"""

DEPARTURES_WITH_WEATHER_SQL = STAGE_CTES + """
SELECT c.* EXCLUDE (created_at), w.temperature_celsius, w.wind_speed_kph, w.precipitation_mm,
  w.latitude, w.longitude, w.updated_at AS updated_at_weather
FROM cleaned c JOIN weather w
  ON c.rounded_scheduled_hour = w.observation_time
  AND upper(c.departure_airport_icao) = upper(w.airport_iata_code)
"""

DAILY_METRICS_SQL = STAGE_CTES + f"""
SELECT CAST(scheduled_departure_time AS DATE) AS flight_day, airport_name,
  departure_airport_icao AS departure_airport_icao_code, airline_name, airline_iata_code,
  count(*) AS total_flights,
  count(actual_departure_time) AS completed_flights,
  {avg_delay()} AS avg_delay_min,
  {ON_TIME_PERCENT} AS on_time_percent,
  count(*) FILTER (WHERE wind_speed_kph > 25 OR temperature_celsius < -10
    OR temperature_celsius > 40) AS extreme_weather_flights,
  {avg_reading('temperature_celsius')} AS avg_temperature_c,
  {avg_reading('wind_speed_kph')} AS avg_wind_speed_kph,
  {avg_reading('precipitation_mm')} AS avg_precipitation_mm,
  count(*) FILTER (WHERE is_night_flight) AS night_flight_count,
  count(*) FILTER (WHERE NOT is_night_flight) AS day_flight_count
FROM flights
GROUP BY 1, 2, 3, 4, 5
ORDER BY 1 NULLS LAST, 2 NULLS LAST, 3 NULLS LAST, 4 NULLS LAST, 5 NULLS LAST
"""
