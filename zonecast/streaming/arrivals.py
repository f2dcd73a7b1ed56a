"""Provisional zone-hour counts from the stream of trip deliveries.

A trip record counts when it is delivered, which can be long after the pickup.  An
hour's count is published once a grace time after the hour is over; deliveries that
come later are set aside.  Whether a delivery is on time depends on its own times
only, so neither the order nor the size of the batches changes a result.

Each batch writes its own folders and writes them anew if it is repeated after a stop.
A delivery that an earlier batch has seen is found among those received on the same
date, so the check reads no more than the dates of the batch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast import workspace
from zonecast.functions import civil_time
from zonecast.operators import spatial, trips
from zonecast.plans import zones as zone_plans
from zonecast.sources import tables
from zonecast.streaming import sources
from zonecast.streaming.trips import YEARS, in_periods

GRACE = dt.timedelta(hours=1)
_KEYS = ["zip_code", "pickup_hour"]
_SEEN = "trip_id bigint, received_at timestamp_ntz, batch_id bigint, received_on date"
_COUNTS = "zip_code string, pickup_hour timestamp_ntz, on_time_cnt bigint, late_cnt bigint, batch_id bigint"
_LATE = "trip_id bigint, received_at timestamp_ntz, zip_code string, pickup_hour timestamp_ntz, batch_id bigint"
_PUBLISHED = "zip_code string, pickup_hour timestamp_ntz, on_time_cnt bigint, batch_id bigint"
_MARKS = "latest timestamp_ntz, batch_id bigint"


def zones_of_trips(spark: SparkSession, data_dir: str, years: Sequence[int] = YEARS, ids: DataFrame | None = None) -> DataFrame:
    """(trip_id, zip_code, pickup_hour) of each trip record in a zone, copies counted once.

    With ``ids``, only the records with these values of ``trip_id`` are placed.
    """
    valid = tables.read_trips(spark, data_dir).where(in_periods(years) & trips.valid_latitude())
    if ids is not None:
        valid = valid.join(ids, "trip_id", "left_semi")
    polygons = zone_plans.state_polygons(tables.read_zones(spark, data_dir))
    matched = spatial.match_polygons(valid.select("trip_id", trips.TIME_COL, trips.LON_COL, trips.LAT_COL), polygons).where(F.size("matched") > 0)
    return matched.dropDuplicates(["trip_id"]).select("trip_id", F.explode("matched").alias("zip_code"), civil_time.truncate_hour(trips.TIME_COL).alias("pickup_hour"))


def _due(grace: dt.timedelta) -> F.Column:
    """When an hour's count is published."""
    return F.col("pickup_hour") + F.lit(dt.timedelta(hours=1) + grace)


class ProvisionalDemand:
    """The tables of one stream of deliveries, in a folder of their own."""

    def __init__(self, spark: SparkSession, base: str, trip_zones: DataFrame, grace: dt.timedelta = GRACE) -> None:
        self.spark, self.base, self.trip_zones, self.grace = spark, base, trip_zones, grace

    def _read(self, name: str, schema: str) -> DataFrame:
        written = workspace.read_if_written(self.spark, schema, f"{self.base}/{name}")
        return self.spark.createDataFrame([], schema) if written is None else written

    def _write(self, name: str, batch_id: int, rows: DataFrame, *partitions: str) -> None:
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
        (writer.partitionBy(*partitions) if partitions else writer).parquet(f"{self.base}/{name}/batch_id={batch_id}")

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Count a batch's new deliveries and publish the hours whose grace has ended."""
        earlier = F.col("batch_id") < batch_id
        dated = batch.select("trip_id", "received_at", F.to_date("received_at").alias("received_on")).distinct()
        dates = [row[0] for row in dated.select("received_on").distinct().collect()]
        seen = self._read("deliveries", _SEEN).where(earlier & F.col("received_on").isin(dates)).select("trip_id", "received_at")
        self._write("deliveries", batch_id, dated.join(seen, ["trip_id", "received_at"], "left_anti"), "received_on")

        new = self._read("deliveries", _SEEN).where(F.col("batch_id") == batch_id)
        on_time = F.col("received_at") <= _due(self.grace)
        placed = new.join(self.trip_zones, "trip_id").withColumn("on_time", on_time)
        self._write("counts", batch_id, placed.groupBy(*_KEYS).agg(F.count_if("on_time").alias("on_time_cnt"), F.count_if(~F.col("on_time")).alias("late_cnt")))
        self._write("late", batch_id, placed.where(~F.col("on_time")).select("trip_id", "received_at", *_KEYS))

        before = self._read("marks", _MARKS).where(earlier).agg(F.max("latest")).first()[0]
        latest = dated.agg(F.max("received_at")).first()[0]
        mark = max((time for time in (before, latest) if time is not None), default=None)
        self._write("marks", batch_id, self.spark.range(1).select(F.lit(mark).cast("timestamp_ntz").alias("latest")))
        if mark is not None:
            counts = self._read("counts", _COUNTS).where(F.col("batch_id") <= batch_id)
            # An hour is published when its grace ends, and again if the stream brings an on-time delivery out of order.
            newly_due = F.lit(True) if before is None else _due(self.grace) >= civil_time.ntz_literal(before)
            changed = F.max((F.col("batch_id") == batch_id) & (F.col("on_time_cnt") > 0))
            totals = counts.where(_due(self.grace) < civil_time.ntz_literal(mark)).groupBy(*_KEYS).agg(F.sum("on_time_cnt").alias("on_time_cnt"), changed.alias("changed"))
            self._write("published", batch_id, totals.where((F.col("on_time_cnt") > 0) & (newly_due | F.col("changed"))).drop("changed"))

    def counts(self) -> DataFrame:
        """On-time and late deliveries of each zone-hour so far."""
        return self._read("counts", _COUNTS).groupBy(*_KEYS).agg(F.sum("on_time_cnt").alias("on_time_cnt"), F.sum("late_cnt").alias("late_cnt"))

    def published(self) -> DataFrame:
        """The published count of each zone-hour whose grace has ended; hours without an on-time delivery have none."""
        return self._read("published", _PUBLISHED).groupBy(*_KEYS).agg(F.max_by("on_time_cnt", "batch_id").alias("on_time_cnt"))

    def late(self) -> DataFrame:
        """Deliveries that came after their hour's count was published."""
        return self._read("late", _LATE).drop("batch_id")


def provisional_demand(spark: SparkSession, data_dir: str, grace: dt.timedelta = GRACE) -> ProvisionalDemand:
    """The tables kept for a folder's deliveries; a trip's record must be there when its delivery is read."""
    base = workspace.path(spark, "streams", "provisional_demand", workspace.folder_id(data_dir), f"grace={int(grace.total_seconds())}")
    return ProvisionalDemand(spark, base, workspace.cut_lineage(zones_of_trips(spark, data_dir), "trip_zones"), grace)


def run_provisional_demand(spark: SparkSession, data_dir: str, grace: dt.timedelta = GRACE, files_per_trigger: int | None = None) -> DataFrame:
    """Read the deliveries that have come since the last run; all zone-hours with their on-time and late ones."""
    demand = provisional_demand(spark, data_dir, grace)
    query = (
        sources.read_arrival_stream(spark, data_dir, files_per_trigger)
        .writeStream.foreachBatch(demand.add)
        .option("checkpointLocation", f"{demand.base}/_checkpoints/arrivals")
        .trigger(availableNow=True)
        .start()
    )
    sources.drain(query)
    return demand.counts()
