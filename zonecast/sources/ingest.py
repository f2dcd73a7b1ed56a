"""Ingest raw deliveries into partitioned tables.

Both jobs read with a declared schema and replace the whole table, so a rerun
after a failure or on a smaller delivery leaves no partition of an earlier one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from zonecast import publication, schemas, settings, workspace
from zonecast.functions import civil_time
from zonecast.operators import trips, weather
from zonecast.sources import tables

DATE_PARTITION = "pickup_date"


def _write_partitioned(df: DataFrame, out_dir: str, partition_cols: Sequence[str]) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_cols)
        .parquet(out_dir)
    )


def split_trips(
    raw: DataFrame, periods: Sequence[tuple[dt.datetime, dt.datetime]]
) -> tuple[DataFrame, DataFrame]:
    """Usable trips (in a period, latitude within [-90, 90]) and the rest with a reason.

    'latitude' wins over 'period' when both rules fail.  Repeated records are
    kept: demand counts count every delivered row.
    """
    in_any = F.lit(False)
    for start, end in periods:
        in_any = in_any | F.coalesce(civil_time.in_period("pickup_datetime", start, end), F.lit(False))
    reason = F.when(~trips.valid_latitude(), F.lit("latitude")).when(~in_any, F.lit("period"))
    tagged = raw.withColumn("reason", reason)
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull())
    return good, bad


def ingest_trips(
    raw: DataFrame,
    out_dir: str,
    quarantine_dir: str,
    periods: Sequence[tuple[dt.datetime, dt.datetime]],
) -> None:
    """Write usable trips partitioned by civil pickup date, and failing rows to quarantine.

    Rows are rebalanced on the date before writing: each task then writes one
    date's files only, and adaptive execution splits a date larger than the
    advisory partition size over several tasks and merges small dates, so
    file sizes follow the data instead of a fixed writer count.
    """
    good, bad = split_trips(raw, periods)
    laid_out = good.withColumn(DATE_PARTITION, F.to_date("pickup_datetime")).hint("rebalance", DATE_PARTITION)
    _write_partitioned(laid_out, out_dir, [DATE_PARTITION])
    bad.write.mode("overwrite").parquet(quarantine_dir)


def modelled_periods() -> list[tuple[dt.datetime, dt.datetime]]:
    return [civil_time.period_bounds(year) for year in (settings.TRAIN_YEAR, settings.TEST_YEAR)]


def ingested_place(spark: SparkSession, data_dir: str) -> str:
    return workspace.path(spark, "trips", workspace.folder_id(data_dir))


def ingested_state(spark: SparkSession, data_dir: str) -> str:
    """The trip files and periods that an up-to-date ingested table is made from."""
    files = workspace.files_id(spark, [tables.table_path(data_dir, tables.TRIPS_TABLE)])
    return " ".join([files, *(f"{start:%Y-%m-%d}/{end:%Y-%m-%d}" for start, end in modelled_periods())])


def period_trips(spark: SparkSession, data_dir: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """The trips of [start, end) with a valid latitude.

    If the present trip files were ingested and a modelled period holds the whole
    span, only the span's dates are read, from the partitioned table; otherwise
    all raw files are.
    """
    held = any(first <= start and end <= after for first, after in modelled_periods())
    folder = publication.newest(spark, ingested_place(spark, data_dir), ingested_state(spark, data_dir)) if held else None
    if folder is None:
        return trips.valid_trips(tables.read_trips(spark, data_dir), start, end)
    last = (end - dt.timedelta(microseconds=1)).date()
    partitioned = spark.read.schema(StructType([*schemas.TRIPS, StructField(DATE_PARTITION, DateType())])).parquet(folder)
    return trips.valid_trips(partitioned.where(F.col(DATE_PARTITION).between(start.date(), last)).drop(DATE_PARTITION), start, end)


def ingest_weather(raw: DataFrame, out_dir: str) -> None:
    """Write distinct observations partitioned by year; copies of a row are identical."""
    rows = weather.distinct_observations(raw).withColumn("year", F.year("date").cast("int"))
    _write_partitioned(rows, out_dir, ["year"])
