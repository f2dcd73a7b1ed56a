"""Final counts of the latest hours, estimated while their records are still arriving."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonecast import schemas
from zonecast.functions import civil_time
from zonecast.sources import tables
from zonecast.streaming import arrivals

MOMENT = dt.datetime(2016, 3, 1)
#: Hours after which an hour's count is taken as complete.
COMPLETE_AFTER = 168
_HOUR = 3_600_000_000


def estimate_counts(delivered: DataFrame, moment: dt.datetime, complete_after: int = COMPLETE_AFTER) -> DataFrame:
    """Known and estimated final counts of each zone-hour that isn't complete at ``moment``.

    ``delivered`` has a row per delivery and zone: ``zip_code``, ``pickup_hour`` and
    ``received_at``.  How complete an hour of some age is comes from the hours that
    are complete: the share of their deliveries that had arrived at that age.
    """
    over = F.col("pickup_hour") + F.lit(dt.timedelta(hours=1))
    now = civil_time.ntz_literal(moment)
    known = delivered.where((F.col("received_at") <= now) & (over <= now)).select(
        "zip_code",
        "pickup_hour",
        F.floor(civil_time.micros_between(over, now) / _HOUR).cast("int").alias("age"),
        F.greatest(F.lit(0), F.ceil(civil_time.micros_between(over, F.col("received_at")) / _HOUR)).cast("int").alias("delay"),
    )
    # One small table of counts serves both sides; late hours of complete deliveries are added up map-side.
    complete = known.where(F.col("age") >= complete_after).groupBy(F.least("delay", F.lit(complete_after)).alias("age")).agg(F.count("*").alias("n"))
    ages = delivered.sparkSession.range(complete_after + 1).select(F.col("id").cast("int").alias("age"))
    by_age = Window.orderBy("age").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    arrived = ages.join(complete, "age", "left").select("age", F.sum("n").over(by_age).alias("arrived"), F.sum("n").over(Window.partitionBy()).alias("all"))
    shares = arrived.select("age", F.when(F.col("all") > 0, F.coalesce("arrived", F.lit(0)) / F.col("all")).alias("completeness"))
    counts = known.where(F.col("age") < complete_after).groupBy("zip_code", "pickup_hour", "age").agg(F.count("*").alias("known_cnt"))
    # One row per hour of age.
    return counts.join(F.broadcast(shares), "age").select(
        "zip_code", "pickup_hour", "known_cnt", "completeness", F.try_divide("known_cnt", "completeness").alias("est_cnt")
    )


def demand_nowcast(spark: SparkSession, data_dir: str, moment: dt.datetime = MOMENT) -> DataFrame:
    """Estimates for the week before ``moment`` from the trip deliveries received until then."""
    deliveries = spark.read.schema(schemas.ARRIVALS).parquet(tables.table_path(data_dir, tables.ARRIVALS_TABLE)).distinct()
    return estimate_counts(deliveries.join(arrivals.zones_of_trips(spark, data_dir), "trip_id"), moment)
