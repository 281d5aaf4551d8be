"""Layered warehouse tables: raw, stage, gold and metrics.

Tables are Parquet tables registered in Spark's catalog under their layer
schema (``raw.flights_raw``, ``gold.flight_weather_airport_metrics``...),
each stored under ``<root>/<layer>/<table>``. The gold table is partitioned
by ``flight_day`` so a run replaces only the days it computed and readers
prune by day.

Each table has two folders, of which the one written last in full holds its
rows. A replacement goes to the other folder, so readers see the old rows until
all new ones are there, and keep them if the job fails on the way.

Writes follow three modes:

* ``replace``: overwrite the whole table; for landed data an empty result
  leaves the old table in place and the skip is reported;
* ``append``: add rows; tables of landed data keep each load in a partition of its
  own, so that repeating a load by its name replaces it instead of doubling it;
* ``replace_days``: dynamic partition overwrite of the days present in the
  result, optionally clearing days of a range that got no rows.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Column definitions of every layer table (Spark SQL DDL). Audit times
# default to the time of the insert when a writer leaves them out.
TABLE_DDL: dict[str, str] = {
    "raw.flights_raw": (
        "flight_number STRING, flight_date STRING, icao24 STRING, est_departure_icao STRING, "
        "est_arrival_icao STRING, scheduled_time STRING, estimated_time STRING, "
        "actual_time STRING, airline STRING, airline_icao STRING, airline_iata STRING, "
        "created_at TIMESTAMP, source_timestamp STRING"
    ),
    "raw.weather_raw": (
        "iata STRING, timestamp TIMESTAMP_NTZ, temperature DOUBLE, wind_speed DOUBLE, "
        "precipitation DOUBLE, lat DOUBLE, lon DOUBLE, created_at TIMESTAMP, "
        "source_timestamp STRING"
    ),
    "raw.airports": (
        "line_no BIGINT, airport_name STRING, city STRING, country STRING, iata_code STRING, "
        "icao STRING, latitude DOUBLE, longitude DOUBLE"
    ),
    "stage.flights_cleaned": (
        "flight_number STRING, flight_date DATE, flight_icao STRING, "
        "departure_airport_icao STRING, arrival_airport_icao STRING, "
        "scheduled_departure_time TIMESTAMP, estimated_departure_time TIMESTAMP, "
        "actual_departure_time TIMESTAMP, airline_name STRING, airline_icao_code STRING, "
        "airline_iata_code STRING, created_at TIMESTAMP DEFAULT current_timestamp(), "
        "updated_at TIMESTAMP DEFAULT current_timestamp(), "
        "is_weekend BOOLEAN, is_night_flight BOOLEAN, is_morning_flight BOOLEAN, "
        "rounded_scheduled_hour TIMESTAMP"
    ),
    "stage.weather_cleaned": (
        "observation_time TIMESTAMP, temperature_celsius DOUBLE, wind_speed_kph DOUBLE, "
        "precipitation_mm DOUBLE, latitude DOUBLE, longitude DOUBLE, "
        "created_at TIMESTAMP DEFAULT current_timestamp(), source_timestamp STRING, "
        "airport_iata_code STRING, updated_at TIMESTAMP DEFAULT current_timestamp()"
    ),
    "stage.airports_cleaned": (
        "line_no BIGINT, airport_name STRING, city STRING, country STRING, iata_code STRING, "
        "latitude DOUBLE, longitude DOUBLE, created_at TIMESTAMP DEFAULT current_timestamp(), "
        "updated_at TIMESTAMP DEFAULT current_timestamp()"
    ),
    "stage.flights_enriched": (
        "flight_number STRING, flight_date DATE, flight_icao STRING, "
        "departure_airport_icao STRING, arrival_airport_icao STRING, "
        "scheduled_departure_time TIMESTAMP, estimated_departure_time TIMESTAMP, "
        "actual_departure_time TIMESTAMP, airline_name STRING, airline_icao_code STRING, "
        "airline_iata_code STRING, updated_at TIMESTAMP, is_weekend BOOLEAN, "
        "is_night_flight BOOLEAN, is_morning_flight BOOLEAN, rounded_scheduled_hour TIMESTAMP, "
        "temperature_celsius DOUBLE, wind_speed_kph DOUBLE, precipitation_mm DOUBLE, "
        "latitude DOUBLE, longitude DOUBLE, updated_at_weather TIMESTAMP, airport_name STRING, "
        "city STRING, country STRING, icao STRING, latitude_departure_airport DOUBLE, "
        "longitude_departure_airport DOUBLE, airport_name_arrival_airport STRING, "
        "city_arrival_airport STRING, country_arrival_airport STRING, "
        "icao_arrival_airport STRING, latitude_arrival_airport DOUBLE, "
        "longitude_arrival_airport DOUBLE"
    ),
    "stage.flights_merged": (
        "flight_number STRING, icao24 STRING, est_departure_icao STRING, "
        "est_arrival_icao STRING, scheduled_time STRING, estimated_time STRING, "
        "actual_time STRING, airline STRING, airline_icao STRING, airline_iata STRING, "
        "created_at TIMESTAMP, source_timestamp STRING, flight_date STRING"
    ),
    "stage.flights_quarantine": (
        "flight_number STRING, flight_date STRING, icao24 STRING, est_departure_icao STRING, "
        "est_arrival_icao STRING, scheduled_time STRING, estimated_time STRING, "
        "actual_time STRING, airline STRING, airline_icao STRING, airline_iata STRING, "
        "created_at TIMESTAMP, source_timestamp STRING, reason STRING"
    ),
    "raw.departure_payload_quarantine": (
        "response_id BIGINT, element_index BIGINT, reason STRING, raw_text STRING"
    ),
    "raw.weather_payload_quarantine": (
        "fetch_id BIGINT, lat DOUBLE, lon DOUBLE, day DATE, reason STRING"
    ),
    "stage.weather_latest": (
        "iata STRING, timestamp TIMESTAMP_NTZ, temperature DOUBLE, wind_speed DOUBLE, "
        "precipitation DOUBLE, lat DOUBLE, lon DOUBLE, created_at TIMESTAMP, loads BIGINT"
    ),
    "stage.flights_validation_report": "outcome STRING, rows BIGINT",
    "gold.flight_weather_airport_metrics": (
        "airport_name STRING, departure_airport_icao_code STRING, airline_name STRING, "
        "airline_iata_code STRING, total_flights BIGINT, completed_flights BIGINT, "
        "avg_delay_min DOUBLE, on_time_percent DOUBLE, extreme_weather_flights BIGINT, "
        "avg_temperature_c DOUBLE, avg_wind_speed_kph DOUBLE, avg_precipitation_mm DOUBLE, "
        "night_flight_count BIGINT, day_flight_count BIGINT, flight_day DATE"
    ),
    "metrics.metrics_history": (
        "flight_day DATE, airport_name STRING, departure_airport_icao_code STRING, "
        "airline_name STRING, airline_iata_code STRING, total_flights BIGINT, "
        "completed_flights BIGINT, avg_delay_min DOUBLE, on_time_percent DOUBLE, "
        "extreme_weather_flights BIGINT, avg_temperature_c DOUBLE, avg_wind_speed_kph DOUBLE, "
        "avg_precipitation_mm DOUBLE, night_flight_count BIGINT, day_flight_count BIGINT, "
        "run_at TIMESTAMP"
    ),
    "metrics.daily_flight_counts": "flight_day DATE, flight_count BIGINT",
    "metrics.delay_by_airline": "airline_iata_code STRING, avg_delay_min DOUBLE",
    "metrics.flights_per_airport_day": "airport STRING, day DATE, total_flights BIGINT",
    "metrics.top_delayed_routes": (
        "departure_airport_icao_code STRING, arrival_airport_icao_code STRING, "
        "total_flights BIGINT, avg_delay_min DOUBLE"
    ),
    "metrics.weather_impact_scores": (
        "airline_iata_code STRING, avg_temp DOUBLE, avg_wind DOUBLE, avg_precip DOUBLE, "
        "avg_delay DOUBLE"
    ),
    "metrics.extreme_weather_flights": (
        "flight_number STRING, flight_date DATE, flight_icao STRING, "
        "departure_airport_icao STRING, arrival_airport_icao STRING, "
        "scheduled_departure_time TIMESTAMP, estimated_departure_time TIMESTAMP, "
        "actual_departure_time TIMESTAMP, airline_name STRING, airline_icao_code STRING, "
        "airline_iata_code STRING, updated_at TIMESTAMP, is_weekend BOOLEAN, "
        "is_night_flight BOOLEAN, is_morning_flight BOOLEAN, rounded_scheduled_hour TIMESTAMP, "
        "temperature_celsius DOUBLE, wind_speed_kph DOUBLE, precipitation_mm DOUBLE, "
        "latitude DOUBLE, longitude DOUBLE, updated_at_weather TIMESTAMP"
    ),
}
TABLE_DDL["stage.flights_with_weather"] = TABLE_DDL["metrics.extreme_weather_flights"]
TABLE_DDL["metrics.report_cube"] = (
    "flight_day DATE, departure_airport_icao STRING, airline_iata_code STRING, weekday BIGINT, part_of_day STRING, condition STRING, "
    "total_flights BIGINT, completed_flights BIGINT, on_time_flights BIGINT, delay_sum_us BIGINT, temperature_count BIGINT, "
    "temperature_sum DOUBLE, wind_count BIGINT, wind_sum DOUBLE, precipitation_count BIGINT, precipitation_sum DOUBLE"
)
_CONTENT = (
    "icao24 STRING, est_departure_icao STRING, est_arrival_icao STRING, scheduled_time STRING, estimated_time STRING, "
    "actual_time STRING, airline STRING, airline_icao STRING, airline_iata STRING, source_timestamp STRING"
)
TABLE_DDL["stage.departure_landings"] = f"flight_number STRING, flight_date STRING, created_at TIMESTAMP, landings BIGINT, {_CONTENT}"
TABLE_DDL["stage.departure_versions"] = (
    "flight_number STRING, version BIGINT, valid_from TIMESTAMP, valid_to TIMESTAMP, changed_columns ARRAY<STRING>, "
    f"landings BIGINT, {_CONTENT}, flight_date STRING"
)
TABLE_DDL["stage.flights_with_airline"] = f"flight_number STRING, flight_date STRING, {_CONTENT}, created_at TIMESTAMP"
TABLE_DDL["stage.airline_directory"] = (
    "airline_iata STRING, airline_icao STRING, airline_name STRING, departures BIGINT, recovered BIGINT"
)
TABLE_DDL["metrics.step_runs"] = "table_name STRING, rebuilt BOOLEAN, row_count BIGINT"
# Partition columns (always stored last in the table schema).
PARTITIONS: dict[str, str] = {
    "gold.flight_weather_airport_metrics": "flight_day",
    "stage.flights_merged": "flight_date",
    "metrics.metrics_history": "run_at",
    "stage.departure_versions": "flight_date",
}
# Tables that grow load by load. Their partition column names the load and isn't part
# of the rows that ``read`` returns.
LOAD = "load_batch"
BY_LOAD = (
    "raw.flights_raw",
    "raw.weather_raw",
    "raw.departure_payload_quarantine",
    "raw.weather_payload_quarantine",
    "stage.departure_landings",
)
PARTITIONS |= dict.fromkeys(BY_LOAD, LOAD)
FOLDERS = ("a", "b")
GOLD_TABLE = "gold.flight_weather_airport_metrics"
HISTORY_TABLE = "metrics.metrics_history"

log = logging.getLogger("tarmac.warehouse")
OWN_PROPERTY = "tarmac.layer_table"  # marks the catalog entries made here
LAYERS = ("raw", "stage", "gold", "metrics")


@dataclass(frozen=True)
class WriteResult:
    """Outcome of one table write."""

    table_name: str
    row_count: int
    replaced: bool


def default_root(spark: SparkSession, label: str) -> str:
    """``<spark.sql.warehouse.dir>/tarmac/<label>``: the session's shared warehouse."""
    base = spark.conf.get("spark.sql.warehouse.dir")
    return os.path.join(base, "tarmac", label)


def _strip_scheme(path: str) -> str:
    return path[len("file:") :] if path.startswith("file:") else path


class Warehouse:
    """Tables of the four layers under one root folder, read and written by path.

    The catalog entries let SQL users reach the tables by name; what is stored
    never depends on them, so a new session or a second warehouse sees all rows.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.last_metrics: dict = {}

    def _folders(self, table: str) -> list[str]:
        """The table's two folders, the one with its rows first."""
        layer, name = table.split(".", 1)

        def finished(folder: str) -> int:
            """When Spark last completed a write there; -1 if never, or if a write has begun to replace it."""
            mark = self.spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
            files = mark.getFileSystem(self.spark._jsc.hadoopConfiguration())
            return files.getFileStatus(mark).getModificationTime() if files.exists(mark) else -1

        return sorted((f"{self.root}/{layer}/{name}/{f}" for f in FOLDERS), key=finished, reverse=True)

    def path(self, table: str) -> str:
        """The folder that holds the table's rows now."""
        return self._folders(table)[0]

    def columns(self, table: str) -> list[str]:
        """Stored column order (partition column last)."""
        return self.schema(table).names

    def schema(self, table: str) -> StructType:
        return StructType.fromDDL(TABLE_DDL[table].replace(" DEFAULT current_timestamp()", ""))

    def _stored_ddl(self, table: str) -> str:
        return TABLE_DDL[table] + (f", {LOAD} STRING" if table in BY_LOAD else "")

    def _stored_schema(self, table: str) -> StructType:
        schema = self.schema(table)
        return schema.add(LOAD, "string") if table in BY_LOAD else schema

    # ----- creation ------------------------------------------------------

    def create_layers(self, tables: Iterable[str] | None = None) -> list[str]:
        """Create the layer schemas and empty typed tables if absent."""
        for layer in LAYERS:
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {layer} LOCATION '{self.root}/{layer}'")
        names = list(tables) if tables is not None else list(TABLE_DDL)
        for table in names:
            self._register(table)
        return names

    def _registered_here(self, table: str) -> bool:
        """Whether the catalog's ``table`` is the one stored here."""
        return self._catalog_folder(table) in map(_strip_scheme, self._folders(table))

    def _catalog_folder(self, table: str) -> str | None:
        if not self.spark.catalog.tableExists(table):
            return None
        described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where(F.col("col_name") == "Location").first()
        return _strip_scheme(described["data_type"]) if described else None

    def _register(self, table: str) -> None:
        """Name the stored table in the catalog.

        An entry that another warehouse made gives way: it is external, so its
        files stay. A table of anyone else's keeps the name.
        """
        if self.spark.catalog.tableExists(table) and not self._registered_here(table):
            properties = {r["key"] for r in self.spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
            if OWN_PROPERTY not in properties or self.spark.catalog.getTable(table).tableType != "EXTERNAL":
                log.warning("%s is another table's name; the rows under %s are read by path", table, self.path(table))
                return
            self.spark.sql(f"DROP TABLE {table}")
        self._create(table)
        partition = f"PARTITIONED BY ({PARTITIONS[table]})" if table in PARTITIONS else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({self._stored_ddl(table)}) USING parquet "
            f"{partition} LOCATION '{self.path(table)}' TBLPROPERTIES ('{OWN_PROPERTY}' = 'true')"
        )
        self._sync(table)

    def _sync(self, table: str) -> None:
        """Let the catalog entry, if it is ours, see newly written files and partitions."""
        if self._registered_here(table):
            path = self.path(table)
            if self._catalog_folder(table) != _strip_scheme(path):
                self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
            if table in PARTITIONS:
                self.spark.catalog.recoverPartitions(table)
            self.spark.catalog.refreshTable(table)

    def _create(self, table: str) -> None:
        """Write an empty table unless there is one."""
        parts = [PARTITIONS[table]] if table in PARTITIONS else []
        self.spark.createDataFrame([], self._stored_schema(table)).write.mode("ignore").partitionBy(*parts).parquet(self.path(table))

    def read(self, table: str) -> DataFrame:
        """The stored rows; a table never written is empty."""
        self._create(table)
        return self.spark.read.schema(self._stored_schema(table)).parquet(self.path(table)).select(*self.columns(table))

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(table)

    # ----- writes ---------------------------------------------------------

    def _write(
        self,
        df: DataFrame,
        table: str,
        mode: str,
        dynamic: bool = False,
        extra_metrics: dict | None = None,
        load: str = "all",
    ) -> WriteResult:
        """Write ``df`` once, counting its rows on the way."""
        typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema(table)])
        if table in BY_LOAD:
            typed = typed.withColumn(LOAD, F.lit(load))
        old, other = self._folders(table)
        whole = mode == "overwrite" and not dynamic
        observed = Observation(f"rows_{table.replace('.', '_')}")
        metrics = [F.count(F.lit(1)).alias("rows")]
        metrics += [m.alias(n) for n, m in (extra_metrics or {}).items()]
        writer = typed.observe(observed, *metrics).write.mode(mode)
        if table in PARTITIONS:
            writer = writer.partitionBy(PARTITIONS[table]).option("partitionOverwriteMode", "dynamic" if dynamic else "static")
        writer.parquet(other if whole else old)
        self._sync(table)
        values = observed.get
        self.last_metrics = values
        log.info("wrote %s: %s", table, values)
        rows = int(values["rows"])
        return WriteResult(table, rows, rows > 0 or (mode == "overwrite" and not dynamic))

    def replace(
        self,
        df: DataFrame,
        table: str,
        keep_if_empty: bool = True,
        extra_metrics: dict | None = None,
    ) -> WriteResult:
        """Overwrite ``table`` with ``df``.

        With ``keep_if_empty``, meant for landed data, an empty ``df`` leaves the
        old table in place; derived tables become empty with their input.
        ``extra_metrics`` are aggregates observed while writing (see
        ``last_metrics``).
        """
        if keep_if_empty and df.isEmpty():
            log.warning("kept %s as it was: the new result is empty", table)
            return WriteResult(table, 0, False)
        return self._write(df, table, "overwrite", extra_metrics=extra_metrics)

    def append(self, df: DataFrame, table: str, load: str | None = None) -> WriteResult:
        """Append ``df`` to ``table``.

        Tables of landed data remember ``load``, the name of what is being loaded:
        a second append under the same name takes the place of the first.
        """
        if table in BY_LOAD:
            return self._write(df, table, "overwrite", dynamic=True, load=load or uuid.uuid4().hex)
        if load is not None:
            raise ValueError(f"{table} doesn't keep loads apart")
        return self._write(df, table, "append")

    def replace_partitions(self, df: DataFrame, table: str, extra_metrics: dict | None = None) -> WriteResult:
        """Replace the partitions present in ``df``; other partitions stay."""
        return self._write(df, table, "overwrite", dynamic=True, extra_metrics=extra_metrics)

    def insert_select(self, table: str, select_sql: str) -> None:
        """Append the rows of a SELECT statement to ``table``, by position."""
        self.append(self.spark.sql(select_sql).toDF(*self.columns(table)), table)

    def clear_days(self, table: str, days: Iterable[dt.date]) -> None:
        """Empty the given day partitions of a day-partitioned table."""
        part = PARTITIONS[table]
        rest = StructType([f for f in self.schema(table) if f.name != part])
        for day in days:
            self.spark.createDataFrame([], rest).write.mode("overwrite").parquet(f"{self.path(table)}/{part}={day.isoformat()}")
        self._sync(table)

    def replace_days(
        self,
        df: DataFrame,
        table: str = GOLD_TABLE,
        first_day: dt.date | None = None,
        last_day: dt.date | None = None,
    ) -> WriteResult:
        """Replace the days present in ``df``; with a range, also empty the
        range days that got no rows. Days outside stay as they are."""
        if first_day is None or last_day is None:
            return self.replace_partitions(df, table)
        day = F.col(PARTITIONS[table])
        in_range = day.between(F.lit(first_day), F.lit(last_day))
        # Days written inside the range, gathered while writing (at most the
        # number of days in the range, whatever the row count).
        written = F.collect_set(F.when(in_range, day))
        result = self._write(df, table, "overwrite", dynamic=True, extra_metrics={"days": written})
        stored = {r[0] for r in self.read(table).where(in_range).select(day).distinct().collect()}
        self.clear_days(table, sorted(stored - set(self.last_metrics["days"] or [])))
        return result
