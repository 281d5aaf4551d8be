"""Reference SQL (DuckDB dialect) for the checks and weather reports over the
raw tables; the tests compare the Spark jobs with it row by row."""

from __future__ import annotations

from tarmac.operators.stage_sql import STAGE_CTES, _trim, _ts


def _key_breaches(table: str, name: str, key: list[str]) -> str:
    label = ",".join(k.strip('"') for k in key)
    cols = ", ".join(key)
    any_null = " OR ".join(f"{c} IS NULL" for c in key)
    return f"""
SELECT '{name}' AS table_name, '{label}' AS key_columns,
  CAST(coalesce(sum(c) FILTER (WHERE any_null), 0) AS BIGINT) AS null_rows,
  count(*) FILTER (WHERE NOT any_null AND c > 1) AS duplicate_keys,
  CAST(coalesce(sum(c) FILTER (WHERE NOT any_null AND c > 1), 0) AS BIGINT) AS duplicate_rows,
  coalesce(sum(c) FILTER (WHERE any_null), 0) = 0
    AND count(*) FILTER (WHERE NOT any_null AND c > 1) = 0 AS passed
FROM (SELECT {cols}, count(*) AS c, ({any_null}) AS any_null FROM {table} GROUP BY {cols})
"""


CHECK_KEY_CONSTRAINTS_SQL = STAGE_CTES + "\nUNION ALL\n".join(
    [
        _key_breaches("airports_raw", "airports", ["iata_code"]),
        _key_breaches("airports_raw", "airports", ["icao"]),
        _key_breaches("departures_raw", "departures", ["flight_number", "flight_date"]),
        _key_breaches("weather_raw", "weather", ['"timestamp"', "lat", "lon"]),
    ]
)

AIRLINE_NAME_CONFLICTS_SQL = f"""
SELECT airline_iata, count(*) AS name_count, list_sort(list(name)) AS names,
  CAST(sum(c) AS BIGINT) AS rows
FROM (
  SELECT upper({_trim('airline_iata')}) AS airline_iata, {_trim('airline')} AS name, count(*) AS c
  FROM departures_raw WHERE airline_iata IS NOT NULL AND airline IS NOT NULL
  GROUP BY 1, 2)
GROUP BY 1 HAVING count(*) >= 2
"""

AIRLINE_DIRECTORY_SQL = f"""
WITH named AS (
  SELECT nullif(upper({_trim('airline_iata')}), '') AS iata, nullif(upper({_trim('airline_icao')}), '') AS icao,
    nullif({_trim('airline')}, '') AS name
  FROM departures_raw),
by_icao AS (
  SELECT icao, iata AS code FROM named WHERE icao IS NOT NULL AND iata IS NOT NULL GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY icao ORDER BY count(*) DESC, iata) = 1),
by_name AS (
  SELECT name, iata AS code FROM named WHERE name IS NOT NULL AND iata IS NOT NULL GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, iata) = 1),
icaos AS (
  SELECT iata, icao FROM named WHERE icao IS NOT NULL AND iata IS NOT NULL GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY iata ORDER BY count(*) DESC, icao) = 1),
names AS (
  SELECT iata, name FROM named WHERE name IS NOT NULL AND iata IS NOT NULL GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY iata ORDER BY count(*) DESC, name) = 1),
assigned AS (
  SELECT coalesce(n.iata, by_icao.code, by_name.code) AS code, count(*) AS departures, count(*) - count(n.iata) AS recovered
  FROM named n LEFT JOIN by_icao ON n.icao = by_icao.icao LEFT JOIN by_name ON n.name = by_name.name GROUP BY 1)
SELECT code AS airline_iata, icao AS airline_icao, name AS airline_name, departures, recovered
FROM assigned LEFT JOIN icaos ON code = icaos.iata LEFT JOIN names ON code = names.iata
"""

LATE_DEPARTURE_DAYS_SQL = f"""
SELECT flight_day, late_rows, total_rows, latest_landed FROM (
  SELECT CAST(s AS DATE) AS flight_day,
    count(*) FILTER (WHERE epoch_us(created_at) - epoch_us(s) > 259200000000) AS late_rows,
    count(*) AS total_rows,
    max(created_at) FILTER (WHERE epoch_us(created_at) - epoch_us(s) > 259200000000) AS latest_landed
  FROM (SELECT {_ts('scheduled_time')} AS s, created_at FROM departures_raw)
  WHERE s IS NOT NULL
  GROUP BY 1)
WHERE late_rows > 0
"""

WEATHER_LATEST_PER_HOUR_SQL = f"""
SELECT iata, "timestamp", temperature, wind_speed, precipitation, lat, lon, created_at, loads
FROM (
  SELECT upper({_trim('iata')}) AS iata, "timestamp",
    CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
    CASE WHEN isnan(wind_speed) THEN NULL ELSE wind_speed END AS wind_speed,
    CASE WHEN isnan(precipitation) THEN NULL ELSE precipitation END AS precipitation,
    lat, lon, created_at,
    count(*) OVER (PARTITION BY upper({_trim('iata')}), "timestamp") AS loads,
    row_number() OVER (PARTITION BY upper({_trim('iata')}), "timestamp" ORDER BY created_at DESC,
      CASE WHEN isnan(temperature) THEN NULL ELSE temperature END DESC NULLS LAST,
      CASE WHEN isnan(wind_speed) THEN NULL ELSE wind_speed END DESC NULLS LAST,
      CASE WHEN isnan(precipitation) THEN NULL ELSE precipitation END DESC NULLS LAST,
      lat DESC, lon DESC, source_timestamp DESC) AS rn
  FROM weather_raw)
WHERE rn = 1
"""

EXTREME_WEATHER_HOURS_SQL = STAGE_CTES + """
SELECT airport_iata_code, CAST(observation_time AS DATE) AS day, count(*) AS hours,
  count(*) FILTER (WHERE wind_speed_kph > 25 OR temperature_celsius < -10
    OR temperature_celsius > 40) AS extreme_hours,
  min(temperature_celsius) AS min_temperature_c, max(wind_speed_kph) AS max_wind_speed_kph
FROM weather GROUP BY 1, 2
"""

WEATHER_HOUR_GAPS_SQL = f"""
WITH st AS (SELECT DISTINCT upper({_trim('iata')}) AS iata FROM stations),
hours AS (
  SELECT iata, unnest(range(TIMESTAMP '2025-03-01 00:00:00', TIMESTAMP '2025-04-12 00:00:00',
    INTERVAL 1 HOUR)) AS hour
  FROM st
),
present AS (SELECT DISTINCT upper({_trim('iata')}) AS iata, "timestamp" AS hour FROM weather_raw),
missing AS (SELECT h.* FROM hours h ANTI JOIN present p ON h.iata = p.iata AND h.hour = p.hour),
islands AS (
  SELECT *, epoch(hour) / 3600 - row_number() OVER (PARTITION BY iata ORDER BY hour) AS island
  FROM missing
)
SELECT iata, hour, count(*) OVER (PARTITION BY iata, island) AS missing_run FROM islands
"""

CHECK_SCHEMA_SQL = """
SELECT false AS passed, CAST([] AS VARCHAR[]) AS missing,
  ['airline_icao_code', 'airline_name', 'created_at', 'estimated_departure_time',
   'flight_date', 'flight_icao', 'is_morning_flight', 'is_night_flight', 'is_weekend',
   'rounded_scheduled_hour', 'updated_at'] AS extra
"""

WEATHER_STATION_COVERAGE_SQL = f"""
SELECT iata, CAST("timestamp" AS DATE) AS day, count(*) AS hours_present,
  count(*) FILTER (WHERE temperature IS NOT NULL AND wind_speed IS NOT NULL
    AND precipitation IS NOT NULL) AS hours_complete,
  CAST(sum(loads) AS BIGINT) AS loads
FROM ({WEATHER_LATEST_PER_HOUR_SQL})
GROUP BY 1, 2
"""

DEPARTURES_VALIDATION_BY_DAY_SQL = STAGE_CTES + """
SELECT CAST(scheduled_departure_time AS DATE) AS flight_day,
  coalesce(reason, 'valid') AS outcome, count(*) AS rows
FROM tagged GROUP BY 1, 2
"""
