"""Weather jobs: the station's long series, its wide daily table and quality reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast import settings
from zonecast.functions import civil_time
from zonecast.operators import weather
from zonecast.plans import demand
from zonecast.sources import tables


def _long(spark: SparkSession, data_dir: str, year: int, station: str) -> DataFrame:
    start, end = demand.period(year)
    return weather.station_long(tables.read_weather(spark, data_dir), start.date(), end.date(), station)


def weather_long(
    spark: SparkSession, data_dir: str, year: int = settings.TRAIN_YEAR, station: str = settings.STATION_ID
) -> DataFrame:
    """The station's five modelled elements of the period in (date, element) order, with position."""
    ordered = weather.with_position(_long(spark, data_dir, year, station))
    return ordered.select(
        "pos",
        F.month("date").cast("bigint").alias("month"),
        F.dayofmonth("date").cast("bigint").alias("day"),
        "element",
        "value",
    )


def daily_weather_wide(
    spark: SparkSession, data_dir: str, year: int = settings.TRAIN_YEAR, station: str = settings.STATION_ID
) -> DataFrame:
    """One row per day with a TMAX reading, elements aligned by date."""
    wide = weather.wide_by_date(weather.with_position(_long(spark, data_dir, year, station)))
    return wide.drop("date")


def weather_by_position(
    spark: SparkSession, data_dir: str, year: int = settings.TRAIN_YEAR, station: str = settings.STATION_ID
) -> DataFrame:
    """The n-th reading of each element beside the n-th TMAX reading, whatever its date."""
    wide = weather.wide_by_position(weather.with_position(_long(spark, data_dir, year, station)))
    return wide.drop("date")


def station_daily_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station and day with the five modelled elements as columns and a count of flagged rows."""
    return weather.wide_by_station_day(tables.read_weather(spark, data_dir))


def weather_gaps(
    spark: SparkSession, data_dir: str, year: int = settings.TRAIN_YEAR, station: str = settings.STATION_ID
) -> DataFrame:
    """(date, element) pairs of the period for which the station has no reading."""
    start, end = demand.period(year)
    return weather.missing_elements(tables.read_weather(spark, data_dir), start.date(), end.date(), station)


def weather_with_fallback(
    spark: SparkSession, data_dir: str, year: int = settings.TRAIN_YEAR, station: str = settings.STATION_ID
) -> DataFrame:
    """The station's readings of the period, its gaps filled from the best-covered other station."""
    start, end = demand.period(year)
    return weather.with_fallback(tables.read_weather(spark, data_dir), start.date(), end.date(), station)


def weather_flagged_values(
    spark: SparkSession, data_dir: str, year: int = settings.TRAIN_YEAR, station: str = settings.STATION_ID
) -> DataFrame:
    """The station's modelled readings of the period that carry a quality flag."""
    return _long(spark, data_dir, year, station).where(F.col("qflag").isNotNull()).select(
        "date", "element", "value", "qflag"
    )


# Reference SQL (DuckDB) for the default year 2015 and the city-centre station,
# over the raw table registered as ``station_obs``.  Written independently of
# the plans above; tests compare the two.

_STATION_LONG_SQL = """
SELECT DISTINCT * FROM station_obs
WHERE id = 'USW00077001'
  AND element IN ('TMAX', 'TMIN', 'PRCP', 'SNOW', 'SNWD')
  AND date >= DATE '2015-01-01' AND date < DATE '2015-04-01'
"""

WEATHER_LONG_SQL = f"""
WITH long AS ({_STATION_LONG_SQL})
SELECT CAST(row_number() OVER (ORDER BY date, element) - 1 AS BIGINT) AS pos,
       CAST(month(date) AS BIGINT) AS month,
       CAST(day(date) AS BIGINT) AS day,
       element,
       value
FROM long
"""

DAILY_WEATHER_WIDE_SQL = f"""
WITH long AS ({_STATION_LONG_SQL}),
numbered AS (SELECT *, row_number() OVER (ORDER BY date, element) - 1 AS pos FROM long)
SELECT CAST(max(CASE WHEN element = 'TMAX' THEN pos END) AS BIGINT) AS "index",
       CAST(month(date) AS BIGINT) AS month,
       CAST(day(date) AS BIGINT) AS day,
       max(CASE WHEN element = 'TMAX' THEN value END) AS value,
       max(CASE WHEN element = 'TMAX' THEN value END) AS TMAX,
       max(CASE WHEN element = 'TMIN' THEN value END) AS TMIN,
       max(CASE WHEN element = 'PRCP' THEN value END) AS PRCP,
       max(CASE WHEN element = 'SNOW' THEN value END) AS SNOW,
       max(CASE WHEN element = 'SNWD' THEN value END) AS SNWD
FROM numbered
GROUP BY date
HAVING count(CASE WHEN element = 'TMAX' THEN 1 END) > 0
"""

WEATHER_BY_POSITION_SQL = f"""
WITH long AS ({_STATION_LONG_SQL}),
numbered AS (
  SELECT *,
         row_number() OVER (ORDER BY date, element) - 1 AS pos,
         row_number() OVER (PARTITION BY element ORDER BY date) AS n
  FROM long
)
SELECT CAST(t.pos AS BIGINT) AS "index",
       CAST(month(t.date) AS BIGINT) AS month,
       CAST(day(t.date) AS BIGINT) AS day,
       t.value AS value,
       t.value AS TMAX,
       tmin.value AS TMIN,
       prcp.value AS PRCP,
       snow.value AS SNOW,
       snwd.value AS SNWD
FROM numbered t
LEFT JOIN numbered tmin ON tmin.element = 'TMIN' AND tmin.n = t.n
LEFT JOIN numbered prcp ON prcp.element = 'PRCP' AND prcp.n = t.n
LEFT JOIN numbered snow ON snow.element = 'SNOW' AND snow.n = t.n
LEFT JOIN numbered snwd ON snwd.element = 'SNWD' AND snwd.n = t.n
WHERE t.element = 'TMAX'
"""

STATION_DAILY_WIDE_SQL = """
WITH rows AS (
  SELECT DISTINCT * FROM station_obs WHERE element IN ('TMAX', 'TMIN', 'PRCP', 'SNOW', 'SNWD')
)
SELECT id, date,
       max(CASE WHEN element = 'TMAX' THEN value END) AS TMAX,
       max(CASE WHEN element = 'TMIN' THEN value END) AS TMIN,
       max(CASE WHEN element = 'PRCP' THEN value END) AS PRCP,
       max(CASE WHEN element = 'SNOW' THEN value END) AS SNOW,
       max(CASE WHEN element = 'SNWD' THEN value END) AS SNWD,
       CAST(count(qflag) AS BIGINT) AS flagged
FROM rows
GROUP BY id, date
"""

WEATHER_GAPS_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS date
  FROM generate_series(TIMESTAMP '2015-01-01', TIMESTAMP '2015-03-31', INTERVAL 1 DAY) AS g(d)
),
elements AS (SELECT * FROM (VALUES ('TMAX'), ('TMIN'), ('PRCP'), ('SNOW'), ('SNWD')) AS v(element))
SELECT days.date, elements.element
FROM days, elements
WHERE NOT EXISTS (
  SELECT 1 FROM station_obs s
  WHERE s.id = 'USW00077001' AND s.date = days.date AND s.element = elements.element
)
"""

WEATHER_FLAGGED_VALUES_SQL = f"""
WITH long AS ({_STATION_LONG_SQL})
SELECT date, element, value, qflag FROM long WHERE qflag IS NOT NULL
"""


def station_coverage(spark: SparkSession, data_dir: str, years: Sequence[int] = (settings.TRAIN_YEAR, settings.TEST_YEAR)) -> DataFrame:
    """Share of each period's days on which a station reported an element, for every station and element.

    Stations and elements come from the whole table; repeated rows count once.
    """
    rows = tables.read_weather(spark, data_dir).select("id", "element", "date")
    periods = []
    for year in years:
        start, end = (moment.date() for moment in civil_time.period_bounds(year))
        periods.append(F.struct(F.lit(year).alias("year"), F.lit(start).alias("start"), F.lit(end).alias("end")))
    every = rows.select("id").distinct().crossJoin(rows.select("element").distinct()).select("id", "element", F.explode(F.array(*periods)).alias("period"))
    days = rows.distinct().select("id", "element", "date", F.explode(F.array(*periods)).alias("period")).where("date >= period.start AND date < period.end")
    observed = days.groupBy("id", "element", F.col("period.year").alias("year")).agg(F.count("*").alias("days_observed"))
    found = F.coalesce("days_observed", F.lit(0))
    return every.select("id", "element", "period", "period.year").join(observed, ["id", "element", "year"], "left").select(
        "id", "element", "year", found.alias("days_observed"), (found / F.datediff("period.end", "period.start")).alias("share")
    )
