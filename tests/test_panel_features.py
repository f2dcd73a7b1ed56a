"""Hour panel, calendar parts, lags and exact rolling statistics."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from zonecast.functions import civil_time
from zonecast.operators import features, panel


def _series(spark, values):
    base = dt.datetime(2015, 1, 1)
    rows = [("10001", base + dt.timedelta(hours=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "zip_code string, pickup_hour timestamp_ntz, cnt bigint")


def _col(df, name):
    return [r[name] for r in df.orderBy("pickup_hour").collect()]


def test_lag_and_trailing_frames(spark):
    df = _series(spark, [1, 5, 2, 8, 4])
    out = features.add_rolling(
        features.add_lags(df, {"lag2": 2}), {"m3": ("mean", 3), "s3": ("std", 3)}
    )
    assert _col(out, "lag2") == [None, None, 1, 5, 2]
    assert _col(out, "m3") == [None, 1.0, 3.0, 2.67, 5.0]
    assert _col(out, "s3") == [None, None, 3, 2, 3]


def test_rounding_ties_go_up(spark):
    df = _series(spark, [1] * 39 + [2, 0])
    out = features.add_rolling(df, {"m": ("mean", 40)})
    assert _col(out, "m")[-1] == 1.03
    df = _series(spark, [0, 0, 0, 1, 0])
    assert _col(features.add_rolling(df, {"s": ("std", 4)}), "s")[-1] == 1


def test_rolling_matches_direct_frames(spark):
    import random

    rng = random.Random(3)
    values = [rng.randint(0, 50) for _ in range(400)]
    out = features.add_rolling(_series(spark, values), {"m": ("mean", 168), "s": ("std", 168)})
    means, stds = _col(out, "m"), _col(out, "s")
    for i in range(len(values)):
        frame = values[max(0, i - 168) : i]
        n, s, q = len(frame), sum(frame), sum(v * v for v in frame)
        assert means[i] == (None if n == 0 else ((200 * s + n) // (2 * n)) / 100)
        if n < 2:
            assert stds[i] is None
        else:
            assert stds[i] == int(((n * q - s * s) / (n * (n - 1))) ** 0.5 + 0.5)


def test_observed_spine_and_zero_fill(spark):
    trips = spark.createDataFrame(
        [
            ("A", dt.datetime(2015, 1, 1, 0, 10)),
            ("A", dt.datetime(2015, 1, 1, 0, 50)),
            ("A", dt.datetime(2015, 1, 1, 3, 0)),
            ("B", dt.datetime(2015, 1, 1, 1, 5)),
        ],
        "zip_code string, pickup_datetime timestamp_ntz",
    )
    counts = panel.hourly_counts(trips)
    dense = panel.dense_counts(counts, dt.datetime(2015, 1, 1), dt.datetime(2015, 1, 2))
    got = sorted((r.zip_code, r.hour, r.cnt) for r in dense.collect())
    assert got == [("A", 0, 2), ("A", 1, 0), ("A", 3, 1), ("B", 0, 0), ("B", 1, 1), ("B", 3, 0)]
    gaps = panel.missing_hours(counts, dt.datetime(2015, 1, 1), dt.datetime(2015, 1, 2))
    assert gaps.count() == 21


def test_weekday_monday_zero(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2015, 1, 5),), (dt.datetime(2015, 3, 8),), (dt.datetime(2016, 2, 29),)], "t timestamp_ntz"
    )
    got = [r.weekday for r in df.select(civil_time.calendar_parts("t")["weekday"].alias("weekday")).collect()]
    assert got == [0, 6, 0]


@pytest.mark.parametrize("zone", ["America/New_York", "UTC"])
def test_truncation_ignores_the_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(dt.datetime(2015, 3, 8, 2, 30),)], "t timestamp_ntz")
        assert df.select(civil_time.truncate_hour("t").alias("h")).first().h == dt.datetime(2015, 3, 8, 2, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_later_counts_never_change_earlier_features(spark):
    a = _series(spark, [3, 1, 4, 1, 5, 9, 2, 6])
    b = _series(spark, [3, 1, 4, 1, 5, 9, 2, 60])
    f = {"m": ("mean", 3), "s": ("std", 3)}
    fa = features.add_rolling(features.add_lags(a, {"l": 2}), f).orderBy("pickup_hour").collect()
    fb = features.add_rolling(features.add_lags(b, {"l": 2}), f).orderBy("pickup_hour").collect()
    for ra, rb in zip(fa, fb):
        assert (ra.l, ra.m, ra.s) == (rb.l, rb.m, rb.s)
    assert F is not None
