"""Backfill, row positions and the two weather alignments."""

import datetime as dt

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from zonecast.operators import ordered, weather


def _table(spark):
    rows = [
        ("A", 1, None),
        ("A", 2, 1),
        ("A", 3, None),
        ("B", 1, None),
        ("B", 2, None),
        ("B", 3, None),
        ("C", 1, 7),
        ("C", 2, None),
        ("C", 3, None),
    ]
    return spark.createDataFrame(rows, "zone string, t int, v bigint")


def _values(df):
    return [r.v for r in df.orderBy("zone", "t").collect()]


def test_global_backfill_crosses_groups(spark):
    out = ordered.backfill_global(_table(spark), ["v"], ["zone", "t"])
    assert _values(out) == [1, 1, 7, 7, 7, 7, 7, None, None]


def test_backfill_within_groups(spark):
    out = ordered.backfill_within(_table(spark), ["v"], "zone", ["t"])
    assert _values(out) == [1, 1, None, None, None, None, 7, None, None]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("abc"), st.one_of(st.none(), st.integers(0, 9))), min_size=1, max_size=30))
def test_global_backfill_equals_pandas(spark, rows):
    data = [(z, i, v) for i, (z, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "zone string, t int, v bigint")
    got = [r.v for r in ordered.backfill_global(df, ["v"], ["zone", "t"]).orderBy("zone", "t").collect()]
    pdf = pd.DataFrame(data, columns=["zone", "t", "v"]).sort_values(["zone", "t"])
    expected = pdf["v"].astype("Float64").bfill().tolist()
    assert [None if pd.isna(x) else int(x) for x in expected] == got


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("xyz"), st.integers(0, 5)), min_size=1, max_size=25))
def test_row_ordinal_is_global_position(spark, rows):
    df = spark.createDataFrame(rows, "g string, k int")
    got = sorted((r.g, r.k, r.pos) for r in ordered.row_ordinal(df, ["g", "k"], "g").collect())
    assert [p for _, _, p in got] == list(range(len(rows)))


def _weather(spark):
    d = dt.date
    rows = [
        ("S", d(2015, 1, 1), "TMAX", 10.0),
        ("S", d(2015, 1, 2), "TMAX", 20.0),
        ("S", d(2015, 1, 3), "TMAX", 30.0),
        ("S", d(2015, 1, 1), "TMIN", 1.0),
        ("S", d(2015, 1, 3), "TMIN", 3.0),
        ("S", d(2015, 1, 3), "TMIN", 3.0),  # repeated delivery
        ("S", d(2015, 1, 2), "AWND", 9.0),
        ("T", d(2015, 1, 2), "TMIN", 5.0),
    ]
    df = spark.createDataFrame(rows, "id string, date date, element string, value double")
    return weather.station_long(df, d(2015, 1, 1), d(2015, 4, 1), "S", ["TMAX", "TMIN"])


def test_weather_by_date_and_by_position(spark):
    long = weather.with_position(_weather(spark))
    by_date = weather.wide_by_date(long, ["TMAX", "TMIN"]).orderBy("date").collect()
    assert [r.TMIN for r in by_date] == [1.0, None, 3.0]
    assert [r["index"] for r in by_date] == [0, 2, 3]
    assert [r.value for r in by_date] == [10.0, 20.0, 30.0]
    by_pos = weather.wide_by_position(long, ["TMAX", "TMIN"]).orderBy("date").collect()
    assert [r.TMIN for r in by_pos] == [1.0, 3.0, None]
    assert [r["index"] for r in by_pos] == [0, 2, 3]


def test_missing_elements(spark):
    d = dt.date
    df = spark.createDataFrame(
        [("S", d(2015, 1, 1), "TMAX", 1.0), ("S", d(2015, 1, 2), "TMAX", 1.0), ("S", d(2015, 1, 1), "tmin", 1.0)],
        "id string, date date, element string, value double",
    )
    got = {(r.date, r.element) for r in weather.missing_elements(df, d(2015, 1, 1), d(2015, 1, 3), "S", ["TMAX", "TMIN"]).collect()}
    assert got == {(d(2015, 1, 1), "TMIN"), (d(2015, 1, 2), "TMIN")}
