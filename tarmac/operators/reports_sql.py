"""Reference SQL (DuckDB dialect) for the reports, built on the stage chain
of ``stage_sql``; the tests compare each report's Spark plan with it."""

from __future__ import annotations

from tarmac.operators.stage_sql import (
    AS_OF,
    ON_TIME_PERCENT,
    STAGE_CTES,
    _local,
    avg_delay,
    avg_reading,
    round2,
)

_PUNCTUALITY = f"""count(*) AS total_flights, {avg_delay()} AS avg_delay_min,
  {ON_TIME_PERCENT} AS on_time_percent"""
_EXTREME = "(wind_speed_kph > 25 OR temperature_celsius < -10 OR temperature_celsius > 40)"
_DAY = "CAST(scheduled_departure_time AS DATE)"

DELAY_BY_LOCAL_HOUR_SQL = STAGE_CTES + f"""
SELECT departure_airport_icao, CAST(hour({_local('scheduled_departure_time')}) AS BIGINT) AS hour,
  {_PUNCTUALITY}
FROM flights GROUP BY 1, 2
"""

WEEKEND_PERFORMANCE_SQL = STAGE_CTES + f"""
SELECT departure_airport_icao, is_weekend, {_PUNCTUALITY} FROM flights GROUP BY 1, 2
"""

DELAY_BY_WEEKDAY_SQL = STAGE_CTES + f"""
SELECT CAST(isodow({_local('scheduled_departure_time')}) AS BIGINT) AS weekday, airline_iata_code,
  {_PUNCTUALITY}
FROM flights GROUP BY 1, 2
"""

DAY_NIGHT_PERFORMANCE_SQL = STAGE_CTES + f"""
SELECT airline_iata_code, is_night_flight, count(*) AS total_flights,
  count(actual_departure_time) AS completed_flights, {avg_delay()} AS avg_delay_min,
  {ON_TIME_PERCENT} AS on_time_percent
FROM flights GROUP BY 1, 2
"""

WEATHER_DELAY_IMPACT_SQL = STAGE_CTES + f"""
SELECT CASE WHEN NOT weather_matched THEN 'no_weather'
            WHEN coalesce({_EXTREME}, false) THEN 'extreme' ELSE 'normal' END AS condition,
  count(*) AS total_flights, count(actual_departure_time) AS completed_flights,
  {avg_delay()} AS avg_delay_min, {ON_TIME_PERCENT} AS on_time_percent
FROM flights GROUP BY 1
"""

DAILY_WEATHER_SUMMARY_SQL = STAGE_CTES + f"""
SELECT {_DAY} AS flight_day,
  {avg_reading('temperature_celsius')} AS avg_temperature_c,
  {avg_reading('wind_speed_kph')} AS avg_wind_speed_kph,
  {avg_reading('precipitation_mm')} AS avg_precipitation_mm,
  count(*) FILTER (WHERE weather_matched) AS matched_flights
FROM flights GROUP BY 1
"""

WEATHER_IMPACT_SCORES_SQL = STAGE_CTES + f"""
SELECT airline_iata_code,
  {avg_reading('temperature_celsius')} AS avg_temp,
  {avg_reading('wind_speed_kph')} AS avg_wind,
  {avg_reading('precipitation_mm')} AS avg_precip,
  {avg_delay()} AS avg_delay
FROM flights GROUP BY 1
"""

AIRLINE_DELAY_RANK_SQL = STAGE_CTES + f"""
SELECT *, rank() OVER (PARTITION BY departure_airport_icao ORDER BY avg_delay_min DESC) AS rank
FROM (
  SELECT departure_airport_icao, airline_iata_code, count(*) AS total_flights,
    {avg_delay()} AS avg_delay_min
  FROM flights GROUP BY 1, 2)
WHERE avg_delay_min IS NOT NULL
"""

ON_TIME_ROLLING_7D_SQL = STAGE_CTES + f"""
SELECT a.departure_airport_icao, a.flight_day, sum(b.n) AS flights_7d, sum(b.on_time) AS on_time_7d,
  {round2('100 * sum(b.on_time)', 'sum(b.n)')} AS on_time_percent_7d
FROM (SELECT DISTINCT departure_airport_icao, {_DAY} AS flight_day FROM flights) a
JOIN (
  SELECT departure_airport_icao, {_DAY} AS flight_day, count(*) AS n,
    count(*) FILTER (WHERE delay_us <= 900000000) AS on_time
  FROM flights GROUP BY 1, 2) b
  ON a.departure_airport_icao = b.departure_airport_icao
  AND b.flight_day BETWEEN a.flight_day - 6 AND a.flight_day
GROUP BY 1, 2
"""

_BREAKDOWN_DIMS = {
    "airline_iata_code": "airline_iata_code",
    "departure_airport_icao": "departure_airport_icao",
    "flight_day": f"strftime({_DAY}, '%Y-%m-%d')",
    "weekday": f"CAST(isodow({_local('scheduled_departure_time')}) AS VARCHAR)",
    "part_of_day": "CASE WHEN is_night_flight THEN 'night' WHEN is_morning_flight THEN 'morning' ELSE 'later' END",
}

DELAY_BREAKDOWN_SQL = (
    STAGE_CTES
    + "\n UNION ALL \n".join(
        f"SELECT '{name}' AS grouping, {expr} AS value, {_PUNCTUALITY} FROM flights GROUP BY 1, 2"
        for name, expr in _BREAKDOWN_DIMS.items()
    )
    + f"\n UNION ALL \nSELECT 'all' AS grouping, NULL AS value, {_PUNCTUALITY} FROM flights\n"
)

ON_TIME_TREND_SQL = STAGE_CTES + f"""
SELECT CAST(date_trunc('week', {_DAY}) AS DATE) AS week_start, 'airline' AS dimension,
  airline_iata_code AS value, count(*) AS total_flights, {ON_TIME_PERCENT} AS on_time_percent
FROM flights GROUP BY 1, 2, 3
UNION ALL
SELECT CAST(date_trunc('week', {_DAY}) AS DATE), 'airport', departure_airport_icao, count(*),
  {ON_TIME_PERCENT}
FROM flights GROUP BY 1, 2, 3
"""

PEAK_DELAY_DAYS_SQL = STAGE_CTES + f"""
SELECT row_number() OVER (ORDER BY avg_delay_min DESC, flight_day) AS rank, flight_day,
  total_flights, avg_delay_min
FROM (SELECT {_DAY} AS flight_day, count(*) AS total_flights, {avg_delay()} AS avg_delay_min
      FROM flights GROUP BY 1)
WHERE avg_delay_min IS NOT NULL
ORDER BY avg_delay_min DESC, flight_day LIMIT 5
"""

_GOLD = STAGE_CTES.rstrip() + f""",
gold AS (
  SELECT {_DAY} AS flight_day, airport_name,
    departure_airport_icao AS departure_airport_icao_code, airline_name, airline_iata_code,
    count(*) AS total_flights, count(actual_departure_time) AS completed_flights,
    {avg_delay()} AS avg_delay_min, {ON_TIME_PERCENT} AS on_time_percent,
    count(*) FILTER (WHERE {_EXTREME}) AS extreme_weather_flights,
    {avg_reading('temperature_celsius')} AS avg_temperature_c,
    {avg_reading('wind_speed_kph')} AS avg_wind_speed_kph,
    {avg_reading('precipitation_mm')} AS avg_precipitation_mm,
    count(*) FILTER (WHERE is_night_flight) AS night_flight_count,
    count(*) FILTER (WHERE NOT is_night_flight) AS day_flight_count
  FROM flights GROUP BY 1, 2, 3, 4, 5
)
"""

METRICS_FILTERED_SQL = _GOLD + """
SELECT * FROM gold
WHERE flight_day BETWEEN DATE '2025-03-15' AND DATE '2025-03-21'
  AND airline_iata_code IN ('HV', 'QL')
  AND departure_airport_icao_code IN (SELECT iata FROM stations)
"""

METRICS_RECONCILIATION_SQL = _GOLD + """
SELECT flight_day, gold_total, flight_rows, cleaned_rows, night_plus_day_ok, completed_ok,
  gold_total = flight_rows AND night_plus_day_ok AND completed_ok AS passed
FROM (
  SELECT g.flight_day, CAST(g.gold_total AS BIGINT) AS gold_total,
    (SELECT count(*) FROM flights f WHERE CAST(f.scheduled_departure_time AS DATE) = g.flight_day) AS flight_rows,
    (SELECT count(*) FROM cleaned c WHERE CAST(c.scheduled_departure_time AS DATE) = g.flight_day) AS cleaned_rows,
    g.night_plus_day_ok, g.completed_ok
  FROM (SELECT flight_day, sum(total_flights) AS gold_total,
          bool_and(night_flight_count + day_flight_count = total_flights) AS night_plus_day_ok,
          bool_and(completed_flights <= total_flights) AS completed_ok
        FROM gold GROUP BY 1) g)
"""

WEATHER_DELAY_CORRELATION_SQL = STAGE_CTES + "\n UNION ALL \n".join(
    f"""SELECT '{m}' AS measure, count(*) AS n,
  CASE WHEN count(*) >= 2 AND var_pop(delay_us / 60000000.0) > 0 AND var_pop({m}) > 0
       THEN corr(delay_us / 60000000.0, {m}) END AS correlation
FROM flights WHERE delay_us IS NOT NULL AND {m} IS NOT NULL"""
    for m in ("temperature_celsius", "wind_speed_kph", "precipitation_mm")
)

EXTREME_WEATHER_DEPARTURES_SQL = STAGE_CTES + f"""
SELECT c.* EXCLUDE (created_at), w.temperature_celsius, w.wind_speed_kph, w.precipitation_mm,
  w.latitude, w.longitude, w.updated_at AS updated_at_weather
FROM cleaned c JOIN weather w
  ON c.rounded_scheduled_hour = w.observation_time
  AND upper(c.departure_airport_icao) = upper(w.airport_iata_code)
WHERE w.wind_speed_kph > 25 OR w.temperature_celsius < -10 OR w.temperature_celsius > 40
"""

# ----- over stage departures ---------------------------------------------

_CLEANED_DELAY = STAGE_CTES.rstrip() + """,
cd AS (
  SELECT *, epoch_us(actual_departure_time) - epoch_us(scheduled_departure_time) AS delay_us
  FROM cleaned_marked)
"""

DAILY_FLIGHT_COUNTS_SQL = _CLEANED_DELAY + f"SELECT {_DAY} AS flight_day, count(*) AS flight_count FROM cd GROUP BY 1"

DELAY_BY_AIRLINE_SQL = _CLEANED_DELAY + f"""
SELECT airline_iata_code, {avg_delay()} AS avg_delay_min FROM cd GROUP BY 1
"""

FLIGHTS_PER_AIRPORT_DAY_SQL = _CLEANED_DELAY + f"""
SELECT departure_airport_icao AS airport, {_DAY} AS day, count(*) AS total_flights FROM cd GROUP BY 1, 2
"""

TOP_DELAYED_ROUTES_SQL = _CLEANED_DELAY + f"""
SELECT * FROM (
  SELECT departure_airport_icao AS departure_airport_icao_code,
    arrival_airport_icao AS arrival_airport_icao_code, count(*) AS total_flights,
    {avg_delay()} AS avg_delay_min
  FROM cd GROUP BY 1, 2)
WHERE avg_delay_min IS NOT NULL
ORDER BY avg_delay_min DESC, departure_airport_icao_code, arrival_airport_icao_code LIMIT 10
"""

ROUTE_DELAY_STATS_SQL = _CLEANED_DELAY + """
SELECT departure_airport_icao, arrival_airport_icao, count(*) AS n,
  avg(delay_us / 60000000.0) AS mean_delay_min,
  median(delay_us / 60000000.0) AS median_delay_min,
  quantile_disc(delay_us / 60000000.0, 0.9) AS p90_delay_min
FROM cd WHERE delay_us IS NOT NULL GROUP BY 1, 2
"""

DELAY_HISTOGRAM_SQL = _CLEANED_DELAY + """
SELECT departure_airport_icao,
  CASE WHEN delay_us IS NULL THEN 'no_actual'
       WHEN delay_us <= 900000000 THEN '0-15'
       WHEN delay_us <= 1800000000 THEN '15-30'
       WHEN delay_us <= 3600000000 THEN '30-60'
       WHEN delay_us <= 10800000000 THEN '60-180'
       WHEN delay_us <= 86400000000 THEN '180-1440'
       ELSE 'over_1440' END AS band,
  count(*) AS flights
FROM cd GROUP BY 1, 2
"""

HOURLY_DEPARTURE_LOAD_SQL = _CLEANED_DELAY + """
SELECT *, rank() OVER (PARTITION BY departure_airport_icao ORDER BY departures DESC) AS rank
FROM (SELECT departure_airport_icao, date_trunc('hour', scheduled_departure_time) AS hour,
        count(*) AS departures, count(DISTINCT airline_iata_code) AS airlines
      FROM cd GROUP BY 1, 2)
"""

DEPARTURES_PER_AIRPORT_CAP_SQL = _CLEANED_DELAY + """
SELECT departure_airport_icao, rank, flight_number, scheduled_departure_time, airline_iata_code
FROM (SELECT *, row_number() OVER (PARTITION BY departure_airport_icao
        ORDER BY scheduled_departure_time, flight_number, flight_date) AS rank FROM cd)
WHERE rank <= 50
"""

UNKNOWN_AIRPORT_CODES_SQL = _CLEANED_DELAY + """
SELECT code, role, count(*) AS flights, min(ts) AS first_seen, max(ts) AS last_seen
FROM (SELECT departure_airport_icao AS code, 'origin' AS role, scheduled_departure_time AS ts FROM cd
      UNION ALL
      SELECT arrival_airport_icao, 'destination', scheduled_departure_time FROM cd)
WHERE code NOT IN (SELECT iata_code FROM airports WHERE iata_code IS NOT NULL)
GROUP BY 1, 2
"""

FLIGHT_STATUS_COMPARISON_SQL = _CLEANED_DELAY + f"""
SELECT v.flight_day, v.completed, v.cancelled, v.pending, coalesce(i.imputed, 0) AS imputed
FROM (SELECT {_DAY} AS flight_day,
        count(*) FILTER (WHERE actual_departure_time IS NOT NULL) AS completed,
        count(*) FILTER (WHERE actual_departure_time IS NULL
          AND epoch_us({AS_OF}) - epoch_us(scheduled_departure_time) > 86400000000) AS cancelled,
        count(*) FILTER (WHERE actual_departure_time IS NULL
          AND epoch_us({AS_OF}) - epoch_us(scheduled_departure_time) <= 86400000000) AS pending
      FROM validated GROUP BY 1) v
LEFT JOIN (SELECT {_DAY} AS flight_day, count(*) FILTER (WHERE actual_imputed) AS imputed
           FROM cd GROUP BY 1) i USING (flight_day)
"""

CHECK_AIRLINE_NOT_NULL_SQL = _CLEANED_DELAY + """
SELECT count(*) FILTER (WHERE airline_iata_code IS NULL) = 0 AS passed,
  count(*) FILTER (WHERE airline_iata_code IS NULL) AS null_count FROM cd
"""

CHECK_NOT_EMPTY_SQL = _CLEANED_DELAY + "SELECT count(*) > 0 AS passed, count(*) AS row_count FROM cd"

CHECK_EXCESSIVE_DELAYS_SQL = _CLEANED_DELAY + """
SELECT count(*) FILTER (WHERE delay_us > 86400000000) = 0 AS passed,
  count(*) FILTER (WHERE delay_us > 86400000000) AS delays_over_24h_count,
  count(delay_us) AS total_checked, max(delay_us) / 60000000.0 AS max_delay_minutes
FROM cd
"""

CHECK_FRESHNESS_SQL = _CLEANED_DELAY + f"""
SELECT coalesce(max(scheduled_departure_time) IS NOT NULL
    AND epoch_us({AS_OF}) - epoch_us(max(scheduled_departure_time)) <= 86400000000, false) AS passed,
  max(scheduled_departure_time) AS latest_date,
  CASE WHEN count(*) = 0 THEN 'no rows' WHEN max(scheduled_departure_time) IS NULL THEN 'all null' END AS error
FROM cd
"""

ROUTE_DELAY_TREND_SQL = _CLEANED_DELAY + f"""
SELECT CAST(date_trunc('week', {_DAY}) AS DATE) AS week_start, departure_airport_icao,
  arrival_airport_icao, count(*) AS flights, count(delay_us) AS delayed_rows,
  {avg_delay()} AS avg_delay_min, median(delay_us / 60000000.0) AS median_delay_min
FROM cd GROUP BY 1, 2, 3
"""

AIRLINE_PUNCTUALITY_RANKING_SQL = STAGE_CTES + f"""
SELECT *, rank() OVER (ORDER BY on_time_percent DESC) AS rank
FROM (SELECT airline_iata_code, {_PUNCTUALITY} FROM flights GROUP BY 1)
"""

REPORT_CUBE_SQL = STAGE_CTES + f"""
SELECT {_DAY} AS flight_day, departure_airport_icao, airline_iata_code,
  CAST(isodow({_local('scheduled_departure_time')}) AS BIGINT) AS weekday,
  CASE WHEN is_night_flight THEN 'night' WHEN is_morning_flight THEN 'morning' ELSE 'later' END AS part_of_day,
  CASE WHEN NOT weather_matched THEN 'no_weather'
       WHEN coalesce({_EXTREME}, false) THEN 'extreme' ELSE 'normal' END AS condition,
  count(*) AS total_flights, count(actual_departure_time) AS completed_flights,
  count(*) FILTER (WHERE actual_departure_time - scheduled_departure_time <= INTERVAL 15 MINUTE) AS on_time_flights,
  CAST(coalesce(sum(epoch_us(actual_departure_time) - epoch_us(scheduled_departure_time)), 0) AS BIGINT) AS delay_sum_us,
  count(temperature_celsius) AS temperature_count,
  CAST(coalesce(sum(CAST(temperature_celsius AS DECIMAL(38, 9))), 0) AS DOUBLE) AS temperature_sum,
  count(wind_speed_kph) AS wind_count,
  CAST(coalesce(sum(CAST(wind_speed_kph AS DECIMAL(38, 9))), 0) AS DOUBLE) AS wind_sum,
  count(precipitation_mm) AS precipitation_count,
  CAST(coalesce(sum(CAST(precipitation_mm AS DECIMAL(38, 9))), 0) AS DOUBLE) AS precipitation_sum
FROM flights GROUP BY ALL
"""
