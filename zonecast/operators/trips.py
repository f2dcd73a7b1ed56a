"""Input rules for trip records: the period, the latitude check and quarantine."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.functions import civil_time

TIME_COL = "pickup_datetime"
LAT_COL = "pickup_latitude"
LON_COL = "pickup_longitude"


def valid_latitude(lat: str = LAT_COL):
    """Latitude within [-90, 90] inclusive; NULL fails."""
    return F.coalesce(F.col(lat).between(-90.0, 90.0), F.lit(False))


def in_period(trips: DataFrame, start: dt.datetime, end: dt.datetime, ts: str = TIME_COL) -> DataFrame:
    """Trips whose civil pickup time lies in [start, end)."""
    return trips.where(civil_time.in_period(ts, start, end))


def valid_trips(trips: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Trips of the period that pass the latitude rule; longitude is not checked."""
    return in_period(trips, start, end).where(F.col(LAT_COL).between(-90.0, 90.0))


def latitude_reason():
    """'missing' for a NULL latitude, 'out_of_range' outside [-90, 90], else NULL."""
    lat = F.col(LAT_COL)
    return F.when(lat.isNull(), F.lit("missing")).when(~lat.between(-90.0, 90.0), F.lit("out_of_range"))


def quarantined_trips(trips: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Trips of the period whose latitude fails the input rule, with the reason."""
    return (
        in_period(trips, start, end)
        .withColumn("reason", latitude_reason())
        .where(F.col("reason").isNotNull())
        .select("trip_id", TIME_COL, LON_COL, LAT_COL, "reason")
    )
