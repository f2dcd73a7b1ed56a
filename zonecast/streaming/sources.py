"""Streaming readers of the raw tables and small helpers shared by the jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from zonecast import schemas
from zonecast.sources import tables


def stream_path(data_dir: str, name: str) -> str:
    """Path a file stream can watch: the table folder, or a one-file glob for a single file.

    A file stream needs a folder or a glob; a glob whose last character is a
    class matches exactly the one file.
    """
    path = tables.table_path(data_dir, name)
    if path.startswith("file:") or "://" not in path:
        local = path[len("file:") :] if path.startswith("file:") else path
        if os.path.isfile(local):
            return f"{path[:-1]}[{path[-1]}]"
    return path


def read_trip_stream(spark: SparkSession, data_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.TRIPS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(stream_path(data_dir, tables.TRIPS_TABLE))


def read_arrival_stream(spark: SparkSession, data_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.ARRIVALS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(stream_path(data_dir, tables.ARRIVALS_TABLE))


def read_weather_stream(spark: SparkSession, data_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.WEATHER)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(stream_path(data_dir, tables.WEATHER_TABLE))


def drain(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name} failed: {error}")


# State store that keeps state on local disk of the executors (and in the
# checkpoint), not in memory: needed when the state grows with the data, as
# in exact de-duplication over every trip id.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def start_with_disk_state(spark: SparkSession, writer: DataStreamWriter, path: str | None = None) -> StreamingQuery:
    """Start ``writer`` with the RocksDB state store, leaving the session's setting as it was.

    A streaming query copies the session configuration when it starts (and
    records the provider in its checkpoint), so the setting is scoped to this
    query.
    """
    previous = spark.conf.get(_PROVIDER_KEY, None)
    spark.conf.set(_PROVIDER_KEY, ROCKSDB_PROVIDER)
    try:
        return writer.start(path) if path else writer.start()
    finally:
        if previous is None:
            spark.conf.unset(_PROVIDER_KEY)
        else:
            spark.conf.set(_PROVIDER_KEY, previous)
