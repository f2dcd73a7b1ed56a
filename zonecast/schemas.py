"""Declared schemas of the inputs and of the tables the library produces.

Reading with a declared schema keeps types stable across files and makes a
type drift in the delivered data fail loudly instead of silently.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TRIPS = StructType(
    [
        StructField("trip_id", LongType()),
        StructField("vendor_id", StringType()),
        StructField("pickup_datetime", TimestampNTZType()),
        StructField("dropoff_datetime", TimestampNTZType()),
        StructField("passenger_count", LongType()),
        StructField("trip_distance", DoubleType()),
        StructField("pickup_longitude", DoubleType()),
        StructField("pickup_latitude", DoubleType()),
        StructField("rate_code", StringType()),
        StructField("store_and_fwd_flag", StringType()),
        StructField("dropoff_longitude", DoubleType()),
        StructField("dropoff_latitude", DoubleType()),
        StructField("payment_type", StringType()),
        StructField("fare_amount", DoubleType()),
        StructField("tip_amount", DoubleType()),
        StructField("tolls_amount", DoubleType()),
        StructField("total_amount", DoubleType()),
    ]
)

ARRIVALS = StructType([StructField("trip_id", LongType()), StructField("received_at", TimestampNTZType())])

ZONES = StructType(
    [
        StructField("zip_code", StringType()),
        StructField("city", StringType()),
        StructField("county", StringType()),
        StructField("state_fips_code", StringType()),
        StructField("state_code", StringType()),
        StructField("state_name", StringType()),
        StructField("zip_code_geom", StringType()),
    ]
)

WEATHER = StructType(
    [
        StructField("id", StringType()),
        StructField("date", DateType()),
        StructField("element", StringType()),
        StructField("value", DoubleType()),
        StructField("mflag", StringType()),
        StructField("qflag", StringType()),
        StructField("sflag", StringType()),
        StructField("obs_time", StringType()),
    ]
)

# Columns of the zone-hour feature table, in output order.
DEMAND_FEATURE_COLUMNS = [
    "zip_code",
    "pickup_hour",
    "month",
    "day",
    "weekday",
    "hour",
    "cnt",
    "lag_1d_cnt",
    "lag_7d_cnt",
    "lag_14d_cnt",
    "avg_14d_cnt",
    "avg_21d_cnt",
    "std_14d_cnt",
    "std_21d_cnt",
]

# Daily weather columns appended to the feature table.
WEATHER_FEATURE_COLUMNS = ["index", "value", "TMAX", "TMIN", "PRCP", "SNOW", "SNWD"]

MODEL_TABLE_COLUMNS = DEMAND_FEATURE_COLUMNS + WEATHER_FEATURE_COLUMNS

MODEL_TABLE = StructType(
    [
        StructField("zip_code", StringType()),
        StructField("pickup_hour", TimestampNTZType()),
        StructField("month", LongType()),
        StructField("day", LongType()),
        StructField("weekday", LongType()),
        StructField("hour", LongType()),
        StructField("cnt", LongType()),
        StructField("lag_1d_cnt", LongType()),
        StructField("lag_7d_cnt", LongType()),
        StructField("lag_14d_cnt", LongType()),
        StructField("avg_14d_cnt", DoubleType()),
        StructField("avg_21d_cnt", DoubleType()),
        StructField("std_14d_cnt", LongType()),
        StructField("std_21d_cnt", LongType()),
        StructField("index", LongType()),
        StructField("value", DoubleType()),
        StructField("TMAX", DoubleType()),
        StructField("TMIN", DoubleType()),
        StructField("PRCP", DoubleType()),
        StructField("SNOW", DoubleType()),
        StructField("SNWD", DoubleType()),
    ]
)

# The 18 numeric model inputs: everything but the key and the label.
FEATURE_COLUMNS = [c for c in MODEL_TABLE_COLUMNS if c not in ("zip_code", "pickup_hour", "cnt")]

ZONE_CODES = StructType(
    [
        StructField("zip_code", StringType()),
        StructField("zip_code_le", LongType()),
        StructField("seen", BooleanType()),
    ]
)

# Trips set aside by the latitude rule, with the reason.
QUARANTINE = StructType(
    [
        StructField("trip_id", LongType()),
        StructField("pickup_datetime", TimestampNTZType()),
        StructField("pickup_longitude", DoubleType()),
        StructField("pickup_latitude", DoubleType()),
        StructField("reason", StringType()),
    ]
)
