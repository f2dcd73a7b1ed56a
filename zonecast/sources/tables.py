"""Read the three raw inputs with declared schemas.

``data_dir`` is a folder holding ``taxi_trips.parquet``, ``zip_areas.parquet``
and ``station_obs.parquet`` (files or folders of part files).  Reading with the
declared schema keeps civil timestamps as ``timestamp_ntz`` and lets Catalyst
prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonecast import schemas

TRIPS_TABLE = "taxi_trips"
ZONES_TABLE = "zip_areas"
WEATHER_TABLE = "station_obs"
ARRIVALS_TABLE = "trip_arrivals"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.TRIPS).parquet(table_path(data_dir, TRIPS_TABLE))


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.ZONES).parquet(table_path(data_dir, ZONES_TABLE))


def read_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.WEATHER).parquet(table_path(data_dir, WEATHER_TABLE))


def register_inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Register the three inputs as temporary views under their table names."""
    frames = {
        TRIPS_TABLE: read_trips(spark, data_dir),
        ZONES_TABLE: read_zones(spark, data_dir),
        WEATHER_TABLE: read_weather(spark, data_dir),
    }
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return frames
