"""Streaming trip jobs: zone assignment, hourly counts, de-duplication, late records, features.

The zone polygons are a static table joined to the stream; the grid cell
table is built once and broadcast.  Counting state is keyed by zone and hour,
so it is bounded by zones x hours of the modelled periods.  De-duplication
keeps every seen trip id in checkpointed state, held in the disk-backed
RocksDB state store.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast import schemas, settings, workspace
from zonecast.functions import civil_time
from zonecast.operators import panel, spatial, trips
from zonecast.plans import demand
from zonecast.sources import tables
from zonecast.streaming import sources

YEARS = (settings.TRAIN_YEAR, settings.TEST_YEAR)


def in_periods(years: Sequence[int]) -> Column:
    cond = F.lit(False)
    for y in years:
        start, end = demand.period(y)
        cond = cond | F.coalesce(civil_time.in_period("pickup_datetime", start, end), F.lit(False))
    return cond


def assign_stream(stream: DataFrame, zones: DataFrame, years: Sequence[int] = YEARS) -> DataFrame:
    """(trip_id, pickup_datetime, zip_code) for every valid record of the periods, as it arrives."""
    valid = stream.where(in_periods(years) & trips.valid_latitude()).select(
        "trip_id", "pickup_datetime", "pickup_longitude", "pickup_latitude"
    )
    return spatial.assign_to_polygons(valid, demand.state_polygons(zones)).select(
        "trip_id", "pickup_datetime", "zip_code"
    )


def _checkpoint(base: str, name: str) -> str:
    return f"{base}/_checkpoints/{name}"


def run_zone_assignment(spark: SparkSession, data_dir: str, years: Sequence[int] = YEARS) -> DataFrame:
    """Append zone matches to a sink table and latitude failures to a quarantine table."""
    base = workspace.path(spark, "streams", "zone_assignment", workspace.folder_id(data_dir))
    stream = sources.read_trip_stream(spark, data_dir)
    zones = tables.read_zones(spark, data_dir)
    matches = (
        assign_stream(stream, zones, years)
        .writeStream.format("parquet")
        .option("checkpointLocation", _checkpoint(base, "matches"))
        .trigger(availableNow=True)
        .start(f"{base}/matches")
    )
    failed = (
        stream.where(in_periods(years))
        .withColumn("reason", trips.latitude_reason())
        .where(F.col("reason").isNotNull())
        .writeStream.format("parquet")
        .option("checkpointLocation", _checkpoint(base, "quarantine"))
        .trigger(availableNow=True)
        .start(f"{base}/quarantine")
    )
    sources.drain(matches)
    sources.drain(failed)
    return spark.read.schema("trip_id bigint, pickup_datetime timestamp_ntz, zip_code string").parquet(
        f"{base}/matches"
    )


def hourly_counts_stream(stream: DataFrame, zones: DataFrame, years: Sequence[int] = YEARS) -> DataFrame:
    """Running counts per zone and clock hour; no record is dropped for lateness."""
    return panel.hourly_counts(assign_stream(stream, zones, years))


def run_hourly_demand(spark: SparkSession, data_dir: str, years: Sequence[int] = YEARS) -> DataFrame:
    """Maintain zone-hour counts; every micro-batch rewrites the target with the full counts."""
    base = workspace.path(spark, "streams", "hourly_demand", workspace.folder_id(data_dir))
    target = f"{base}/counts"
    counts = hourly_counts_stream(sources.read_trip_stream(spark, data_dir), tables.read_zones(spark, data_dir), years)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", _checkpoint(base, "counts"))
        .trigger(availableNow=True)
        .start()
    )
    sources.drain(query)
    return spark.read.parquet(target)


def run_demand_features(spark: SparkSession, data_dir: str, years: Sequence[int] = YEARS) -> DataFrame:
    """Keep the per-year feature table current: each batch rebuilds it from the running counts.

    A late record can add an hour to a year's spine or change a count, which
    moves lags and frames of every later row of that year, so the features of
    the bounded zone-hour panel are recomputed from the full counts.
    """
    base = workspace.path(spark, "streams", "demand_features", workspace.folder_id(data_dir))
    target = f"{base}/features"
    counts = hourly_counts_stream(sources.read_trip_stream(spark, data_dir), tables.read_zones(spark, data_dir), years)

    def publish(batch: DataFrame, batch_id: int) -> None:
        frames = []
        for y in years:
            start, end = demand.period(y)
            of_year = batch.where(civil_time.in_period(panel.HOUR, start, end))
            frames.append(demand.features_from(of_year, y).select(F.lit(y).alias("year"), "*"))
        result = frames[0]
        for f in frames[1:]:
            result = result.unionByName(f)
        result.write.mode("overwrite").parquet(target)

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", _checkpoint(base, "counts"))
        .trigger(availableNow=True)
        .start()
    )
    sources.drain(query)
    return spark.read.parquet(target).select("year", *schemas.DEMAND_FEATURE_COLUMNS)


def run_trip_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each trip id once; seen ids live in checkpointed state, so a restart re-emits none.

    The de-duplication is exact, so its state holds every trip id ever seen
    and grows with the data; it is kept in the disk-backed RocksDB state store.
    """
    base = workspace.path(spark, "streams", "trip_dedup", workspace.folder_id(data_dir))
    stream = sources.read_trip_stream(spark, data_dir)
    writer = (
        stream.dropDuplicates(["trip_id"])
        .select("trip_id", "pickup_datetime", "pickup_longitude", "pickup_latitude")
        .writeStream.format("parquet")
        .option("checkpointLocation", _checkpoint(base, "unique"))
        .trigger(availableNow=True)
    )
    query = sources.start_with_disk_state(spark, writer, f"{base}/unique")
    sources.drain(query)
    return spark.read.schema(
        "trip_id bigint, pickup_datetime timestamp_ntz, pickup_longitude double, pickup_latitude double"
    ).parquet(f"{base}/unique")


def run_late_records(spark: SparkSession, data_dir: str, allowed_lateness_hours: int = 2) -> DataFrame:
    """Set aside records whose pickup is older than the stream's high-water mark minus the allowance.

    The high-water mark is the latest pickup time seen in earlier micro-batches;
    it is written per batch, so a replayed batch sees the same mark and writes
    the same late rows.
    """
    base = workspace.path(spark, "streams", "late_records", workspace.folder_id(data_dir))
    marks_dir, late_dir = f"{base}/high_water", f"{base}/late"

    def handle(batch: DataFrame, batch_id: int) -> None:
        marks = workspace.read_if_written(spark, "high_water timestamp_ntz, batch_id int", marks_dir)
        mark = marks.where(F.col("batch_id") < batch_id).agg(F.max("high_water")).first()[0] if marks else None
        if mark is not None:
            cutoff = civil_time.ntz_literal(mark) - F.expr(f"INTERVAL {int(allowed_lateness_hours)} HOURS")
            late = batch.where(F.col("pickup_datetime") < cutoff).select(
                "trip_id",
                "pickup_datetime",
                "store_and_fwd_flag",
                F.lit(batch_id).cast("bigint").alias("arrival_batch"),
                civil_time.ntz_literal(mark).alias("high_water"),
            )
            late.write.mode("overwrite").parquet(f"{late_dir}/batch_id={batch_id}")
        newest = batch.agg(F.max("pickup_datetime").alias("high_water"))
        newest.write.mode("overwrite").parquet(f"{marks_dir}/batch_id={batch_id}")

    query = (
        sources.read_trip_stream(spark, data_dir)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", _checkpoint(base, "late"))
        .trigger(availableNow=True)
        .start()
    )
    sources.drain(query)
    schema = (
        "trip_id bigint, pickup_datetime timestamp_ntz, store_and_fwd_flag string, "
        "arrival_batch bigint, high_water timestamp_ntz, batch_id int"
    )
    late = workspace.read_if_written(spark, schema, late_dir)
    return (spark.createDataFrame([], schema) if late is None else late).drop("batch_id")
