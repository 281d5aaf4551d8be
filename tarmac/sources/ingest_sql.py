"""Reference SQL (DuckDB dialect) for flattening landed responses; the tests
compare the Spark ingest jobs with it row by row. Run instant: 2025-04-10."""

from __future__ import annotations

_ARRAY_BODY = "json_valid(body) AND json_type(body) = 'ARRAY'"

_ELEMENTS = f"""
WITH elements AS (
  SELECT response_id, fetched_at,
    unnest(json_extract(body, '$[*]')) AS e,
    unnest(range(0, CAST(json_array_length(body) AS BIGINT))) AS element_index
  FROM departure_payloads
  WHERE {_ARRAY_BODY} AND json_array_length(body) > 0
)
"""

DEPARTURES_JSON_INGEST_SQL = _ELEMENTS + """
SELECT e->>'$.flight.number' AS flight_number,
  coalesce(left(e->>'$.departure.scheduledTime', 10), '') AS flight_date,
  e->>'$.flight.icaoNumber' AS icao24,
  e->>'$.departure.iataCode' AS est_departure_icao,
  e->>'$.arrival.iataCode' AS est_arrival_icao,
  e->>'$.departure.scheduledTime' AS scheduled_time,
  e->>'$.departure.estimatedTime' AS estimated_time,
  e->>'$.departure.actualTime' AS actual_time,
  e->>'$.airline.name' AS airline,
  e->>'$.airline.icaoCode' AS airline_icao,
  e->>'$.airline.iataCode' AS airline_iata,
  fetched_at AS created_at,
  e->>'$.departure.scheduledTime' AS source_timestamp
FROM elements
WHERE json_type(e, '$.flight') = 'OBJECT' AND json_type(e, '$.departure') = 'OBJECT'
"""

DEPARTURE_PAYLOAD_QUARANTINE_SQL = _ELEMENTS + f"""
SELECT response_id, CAST(NULL AS BIGINT) AS element_index,
  CASE WHEN NOT ({_ARRAY_BODY}) THEN 'not_array' ELSE 'empty' END AS reason
FROM departure_payloads
WHERE NOT ({_ARRAY_BODY}) OR json_array_length(body) = 0
UNION ALL
SELECT response_id, element_index, reason FROM (
  SELECT response_id, element_index,
    CASE WHEN coalesce(json_type(e, '$.flight'), 'NULL') <> 'OBJECT' THEN 'missing_flight'
         WHEN coalesce(json_type(e, '$.departure'), 'NULL') <> 'OBJECT' THEN 'missing_departure'
         WHEN e->>'$.departure.scheduledTime' IS NULL THEN 'missing_scheduled_time' END AS reason
  FROM elements)
WHERE reason IS NOT NULL
"""

_HOURLY = """
  CAST(json_extract(payload, '$.hourly.temperature_2m') AS DOUBLE[]) AS t,
  CAST(json_extract(payload, '$.hourly.windspeed_10m') AS DOUBLE[]) AS w,
  CAST(json_extract(payload, '$.hourly.precipitation') AS DOUBLE[]) AS p
"""


def _expand(source: str, extra: str, stamp: str) -> str:
    return f"""
hours AS (
  SELECT *, unnest(range(0, CAST(least(len(t), 24) AS BIGINT))) AS i FROM {source} WHERE t IS NOT NULL
)
SELECT {extra} CAST(day AS TIMESTAMP) + i * INTERVAL 1 HOUR AS "timestamp",
  t[i + 1] AS temperature, w[i + 1] AS wind_speed, p[i + 1] AS precipitation,
  lat, lon, fetched_at AS created_at, {stamp} AS source_timestamp
FROM hours
"""


WEATHER_JSON_INGEST_SQL = (
    f"""
WITH parsed AS (
  SELECT fetch_id, lat, lon, day, fetched_at, {_HOURLY}
  FROM weather_payloads WHERE json_valid(payload)
),"""
    + _expand(
        "parsed",
        "fetch_id,",
        "strftime(CAST(day AS TIMESTAMP) + i * INTERVAL 1 HOUR, '%Y-%m-%dT%H:%M:%S')",
    )
)

WEATHER_STATION_DAYS_SQL = (
    f"""
WITH candidates AS (
  SELECT s.iata, p.*
  FROM weather_payloads p JOIN stations s ON p.lat = s.lat AND p.lon = s.lon
  WHERE p.day BETWEEN DATE '2025-03-11' AND DATE '2025-04-10'
),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY iata, day ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM candidates) WHERE rn = 1
),
parsed AS (
  SELECT iata, lat, lon, day, fetched_at,
    CASE WHEN json_valid(payload) THEN CAST(json_extract(payload, '$.hourly.temperature_2m') AS DOUBLE[]) END AS t,
    CASE WHEN json_valid(payload) THEN CAST(json_extract(payload, '$.hourly.windspeed_10m') AS DOUBLE[]) END AS w,
    CASE WHEN json_valid(payload) THEN CAST(json_extract(payload, '$.hourly.precipitation') AS DOUBLE[]) END AS p
  FROM latest
),"""
    + _expand("parsed", "iata,", "strftime(day, '%Y-%m-%d')")
)

WEATHER_PAYLOAD_QUARANTINE_SQL = """
WITH parsed AS (
  SELECT fetch_id, lat, lon, day,
    coalesce(json_valid(payload) AND json_type(payload, '$.hourly') = 'OBJECT', false) AS has_hourly,
    CASE WHEN json_valid(payload)
      THEN CAST(json_extract(payload, '$.hourly.temperature_2m') AS DOUBLE[]) END AS t,
    CASE WHEN json_valid(payload)
      THEN CAST(json_extract(payload, '$.hourly.windspeed_10m') AS DOUBLE[]) END AS w,
    CASE WHEN json_valid(payload)
      THEN CAST(json_extract(payload, '$.hourly.precipitation') AS DOUBLE[]) END AS p
  FROM weather_payloads
),
faults AS (
  SELECT fetch_id, lat, lon, day,
    CASE WHEN NOT has_hourly THEN 'no_hourly'
         WHEN t IS NULL THEN 'no_temperature'
         WHEN w IS NULL OR p IS NULL OR len(t) < 24 OR len(w) < 24 OR len(p) < 24 THEN 'short_arrays'
         WHEN list_count(t) < len(t) OR list_count(w) < len(w) OR list_count(p) < len(p)
           THEN 'null_values'
    END AS reason
  FROM parsed
)
SELECT * FROM faults WHERE reason IS NOT NULL
"""

DEPARTURES_EXTRACT_WINDOW_SQL = r"""
SELECT * FROM departures_raw
WHERE est_departure_icao IN (SELECT iata FROM stations)
  AND regexp_full_match(flight_date, '\d{4}-\d{2}-\d{2}')
  AND try_cast(flight_date AS DATE) BETWEEN DATE '2025-03-11' AND DATE '2025-04-06'
"""
