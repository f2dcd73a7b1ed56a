"""Daily station weather: selection, long-to-wide reshaping and gap reports.

Weather arrives in long form, one row per (station, day, element), in
publication order and with some rows delivered twice.  Repeated rows are
identical copies, so one row per (station, day, element) is kept.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonecast import settings
from zonecast.operators import ordered

KEY = ["id", "date", "element"]


def distinct_observations(weather: DataFrame) -> DataFrame:
    """One row per (id, date, element); copies of a row are identical."""
    return weather.dropDuplicates(KEY)


def station_long(
    weather: DataFrame,
    start: dt.date,
    end: dt.date,
    station: str = settings.STATION_ID,
    elements: Sequence[str] = settings.WEATHER_ELEMENTS,
) -> DataFrame:
    """The station's rows of the chosen elements with dates in [start, end), copies once."""
    picked = weather.where(
        (F.col("id") == station)
        & F.col("element").isin(list(elements))
        & (F.col("date") >= F.lit(start))
        & (F.col("date") < F.lit(end))
    )
    return distinct_observations(picked)


def with_position(long: DataFrame, name: str = "pos") -> DataFrame:
    """0-based position of each long row in (date, element) order."""
    return ordered.row_ordinal(long, ["date", "element"], "date", name)


def wide_by_date(long_with_pos: DataFrame, elements: Sequence[str] = settings.WEATHER_ELEMENTS, anchor: str = "TMAX") -> DataFrame:
    """One row per date that has an ``anchor`` row.

    ``index`` is the position of the anchor row, ``value`` repeats the anchor
    value, and each element column holds that date's value or NULL.
    """
    picks = [F.max(F.when(F.col("element") == e, F.col("value"))).alias(e) for e in elements]
    wide = long_with_pos.groupBy("date").agg(
        F.max(F.when(F.col("element") == anchor, F.col("pos"))).alias("index"),
        *picks,
    )
    return wide.where(F.col("index").isNotNull()).select(
        "date",
        F.col("index").cast("bigint").alias("index"),
        F.month("date").cast("bigint").alias("month"),
        F.dayofmonth("date").cast("bigint").alias("day"),
        F.col(anchor).alias("value"),
        *elements,
    )


def wide_by_position(long_with_pos: DataFrame, elements: Sequence[str] = settings.WEATHER_ELEMENTS, anchor: str = "TMAX") -> DataFrame:
    """The n-th row of every element beside the n-th ``anchor`` row, whatever its date.

    Rows of each element are numbered in date order; an element with fewer
    rows leaves NULLs at the end.
    """
    w = Window.partitionBy("element").orderBy("date")
    numbered = long_with_pos.withColumn("_n", F.row_number().over(w))
    base = numbered.where(F.col("element") == anchor).select(
        "_n",
        "date",
        F.col("pos").cast("bigint").alias("index"),
        F.month("date").cast("bigint").alias("month"),
        F.dayofmonth("date").cast("bigint").alias("day"),
        F.col("value").alias("value"),
        F.col("value").alias(anchor),
    )
    others = (
        numbered.where(F.col("element") != anchor)
        .groupBy("_n")
        .agg(*[F.max(F.when(F.col("element") == e, F.col("value"))).alias(e) for e in elements if e != anchor])
    )
    return base.join(others, "_n", "left").select("date", "index", "month", "day", "value", *elements)


def wide_by_station_day(weather: DataFrame, elements: Sequence[str] = settings.WEATHER_ELEMENTS) -> DataFrame:
    """One row per (id, date) with any chosen element; ``flagged`` counts its flagged elements.

    A maximum ignores repeated rows, so one shuffle does for both.
    """
    flagged = [F.coalesce(F.max(F.when(F.col("element") == e, F.col("qflag").isNotNull().cast("bigint"))), F.lit(0)) for e in elements]
    return weather.where(F.col("element").isin(list(elements))).groupBy("id", "date").agg(
        *[F.max(F.when(F.col("element") == e, F.col("value"))).alias(e) for e in elements],
        sum(flagged[1:], flagged[0]).cast("bigint").alias("flagged"),
    )


def with_fallback(
    weather: DataFrame,
    start: dt.date,
    end: dt.date,
    station: str = settings.STATION_ID,
    elements: Sequence[str] = settings.WEATHER_ELEMENTS,
) -> DataFrame:
    """One reading per date of [start, end) and element: the station's own, else another station's.

    Of the others that have a reading, the one with readings of that element on
    most dates stands in, and of equal ones the smallest id.  ``value`` and
    ``source_id`` are NULL when no station has a reading.
    """
    days = F.explode(F.sequence(F.lit(start), F.lit(end - dt.timedelta(days=1)))).alias("date")
    expected = weather.sparkSession.range(1).select(days).select("date", F.explode(F.array(*map(F.lit, elements))).alias("element"))
    readings = distinct_observations(
        weather.where(F.col("element").isin(list(elements)) & (F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end))).select(*KEY, "value")
    )
    coverage = readings.groupBy("id", "element").agg(F.count("*").alias("dates"))
    preference = F.struct(F.col("id") != station, -F.col("dates"), F.col("id"))
    chosen = readings.join(coverage, ["id", "element"]).groupBy("date", "element").agg(F.min_by(F.struct("value", "id"), preference).alias("best"))
    return expected.join(chosen, ["date", "element"], "left").select("date", "element", "best.value", F.col("best.id").alias("source_id"))


def missing_elements(
    weather: DataFrame,
    start: dt.date,
    end: dt.date,
    station: str = settings.STATION_ID,
    elements: Sequence[str] = settings.WEATHER_ELEMENTS,
) -> DataFrame:
    """(date, element) pairs of [start, end) for which the station has no row."""
    spark = weather.sparkSession
    last = end - dt.timedelta(days=1)
    expected = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(last))).alias("date"),
    ).select("date", F.explode(F.array(*[F.lit(e) for e in elements])).alias("element"))
    present = station_long(weather, start, end, station, elements).select("date", "element")
    return expected.join(present, ["date", "element"], "left_anti")
