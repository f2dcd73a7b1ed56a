"""Approximate answers in one bounded pass, for exploration at full scale.

Each uses a mergeable sketch or a bounded aggregate: partial results are
built per task and merged, so memory does not grow with the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonecast import settings
from zonecast.operators import panel
from zonecast.plans import demand
from zonecast.sources import ingest, tables

# Rank accuracy of percentile_approx: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# HyperLogLog register count exponent; relative standard error is about 1.04 / sqrt(2^k).
HLL_LG_K = 16


def approx_zone_demand_quantiles(spark: SparkSession, data_dir: str, year: int = settings.TRAIN_YEAR) -> DataFrame:
    """Approximate median, 90th and 99th percentile of each zone's hourly demand, zeros included."""
    dense = demand.dense_demand(spark, data_dir, year)
    q = F.percentile_approx("cnt", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return dense.groupBy("zip_code").agg(q.alias("q")).select(
        "zip_code",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def approx_active_hours(spark: SparkSession, data_dir: str, year: int = settings.TRAIN_YEAR) -> DataFrame:
    """Estimated number of distinct active clock hours per zone (HyperLogLog sketch per zone).

    The trips are counted into zone-hours first, so the sketches see bounded input.
    """
    hours = F.col("pickup_hour").cast("string")
    return demand.hourly_demand(spark, data_dir, year).groupBy("zip_code").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(hours, HLL_LG_K)).cast("double").alias("active_hours_est")
    )


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact row count and estimated distinct trip ids of the whole trips table."""
    return tables.read_trips(spark, data_dir).agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("trip_id", HLL_LG_K)).cast("double").alias("distinct_trips_est"),
    )


def approx_heavy_zones(
    spark: SparkSession, data_dir: str, year: int = settings.TRAIN_YEAR, threshold: float = 0.045
) -> DataFrame:
    """Zones whose share of matched pickups reaches ``threshold``, in one pass over the trips.

    The counters are keyed by zone, a set bounded by the zone table, and
    combined map-side; the shares are exact, so any threshold between the
    reporting bounds separates heavy zones from the rest.
    """
    per_zone = demand.trip_zone_assignment(spark, data_dir, year).groupBy("zip_code").agg(
        F.count(F.lit(1)).alias("n")
    )
    # One row per zone: a bounded window for the total.
    share = F.col("n") / F.sum("n").over(Window.partitionBy())
    return per_zone.select("zip_code", share.alias("est_share")).where(F.col("est_share") >= threshold)


def sampled_hourly_demand(
    spark: SparkSession,
    data_dir: str,
    year: int = settings.TRAIN_YEAR,
    fraction: float = 0.1,
    seed: int = 7,
) -> DataFrame:
    """Zone-hour demand estimated from a Bernoulli sample of the valid trips, scaled by 1 / fraction."""
    start, end = demand.period(year)
    valid = ingest.period_trips(spark, data_dir, start, end)
    sample = valid.sample(withReplacement=False, fraction=fraction, seed=seed)
    assigned = demand.assign_points(sample, tables.read_zones(spark, data_dir))
    counts = panel.hourly_counts(assigned)
    return counts.select("zip_code", "pickup_hour", (F.col("cnt") / F.lit(fraction)).alias("est_cnt"))
