"""The zone-hour demand panel.

Counts are aggregated map-side first (partial aggregation), so a hot zone
holding a large share of all pickups costs no more shuffle than any other: only
one partial count per zone-hour and task crosses the network.  The panel that
follows is bounded by zones x hours of the period, not by the number of trips.

The counts feed the panel three times (observed zones, observed hours and the
counts themselves).  They are written to the shared checkpoint folder once,
so the trip scan and the spatial join behind them run once, not three times,
and a lost executor does not send the job back to the raw trips.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast import workspace
from zonecast.functions import civil_time

ZONE = "zip_code"
HOUR = "pickup_hour"


def hourly_counts(assigned: DataFrame, ts: str = "pickup_datetime", zone: str = ZONE) -> DataFrame:
    """Rows per (zone, civil clock hour): (zone, pickup_hour, cnt)."""
    return (
        assigned.select(zone, civil_time.truncate_hour(ts).alias(HOUR))
        .groupBy(zone, HOUR)
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def observed_hours(counts: DataFrame) -> DataFrame:
    """Hours with at least one count in any zone (the observed spine)."""
    return counts.select(HOUR).distinct()


def observed_zones(counts: DataFrame, zone: str = ZONE) -> DataFrame:
    """Zones with at least one count."""
    return counts.select(zone).distinct()


def period_hours(start: dt.datetime, end: dt.datetime) -> "F.Column":
    """Array of every civil clock hour in [start, end)."""
    last = end - dt.timedelta(hours=1)
    return F.sequence(
        civil_time.ntz_literal(start), civil_time.ntz_literal(last), F.expr("INTERVAL 1 HOUR")
    )


def zone_hour_grid(counts: DataFrame, start: dt.datetime, end: dt.datetime, zone: str = ZONE) -> DataFrame:
    """Every observed zone at every observed hour, with calendar parts.

    Each zone expands to the clock hours of the period (a bounded calendar,
    at most 24 x days rows per zone), and an equi-join on the hour keeps the
    observed ones.  The observed-hour table is bounded by the period length,
    so broadcasting it is safe at any data size.
    """
    counts = workspace.cut_lineage(counts.select(zone, HOUR))
    hours = observed_hours(counts)
    calendar = observed_zones(counts, zone).select(zone, F.explode(period_hours(start, end)).alias(HOUR))
    grid = calendar.join(F.broadcast(hours), HOUR)
    return grid.select(zone, HOUR, *[c.alias(n) for n, c in civil_time.calendar_parts(HOUR).items()])


def dense_counts(
    counts: DataFrame, start: dt.datetime, end: dt.datetime, zone: str = ZONE, every_hour: bool = False
) -> DataFrame:
    """Gap-filled panel: (zone, pickup_hour, month, day, weekday, hour, cnt) with 0 where no count.

    The grid and the counts are unioned and summed instead of left-joined: the
    counts' keys are a subset of the grid by construction, so this equals a
    left join with zero fill and costs one shuffle, hash-partitioned by zone so
    that the per-zone windows that follow need no further exchange.

    With ``every_hour``, hours without a count in any zone are kept too.
    """
    counts = workspace.cut_lineage(counts.select(zone, HOUR, "cnt"))
    grid = observed_zones(counts, zone).select(zone, F.explode(period_hours(start, end)).alias(HOUR))
    if not every_hour:
        grid = grid.join(F.broadcast(observed_hours(counts)), HOUR)
    grid = grid.select(zone, HOUR, F.lit(0).cast("bigint").alias("cnt"))
    filled = (
        grid.unionByName(counts)
        .repartition(zone)
        .groupBy(zone, HOUR)
        .agg(F.sum("cnt").cast("bigint").alias("cnt"))
    )
    parts = civil_time.calendar_parts(HOUR)
    return filled.select(zone, HOUR, *[c.alias(n) for n, c in parts.items()], "cnt")


def missing_hours(counts: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Clock hours of [start, end) absent from the observed spine."""
    spine = F.broadcast(observed_hours(counts))
    calendar = counts.sparkSession.range(1).select(F.explode(period_hours(start, end)).alias(HOUR))
    return calendar.join(spine, HOUR, "left_anti")
