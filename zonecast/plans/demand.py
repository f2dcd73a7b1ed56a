"""From raw trips and zone polygons to the zone-hour model table.

The chain, for one year's January to March:

    trips -> period and latitude rules -> point-in-polygon join (NY zones)
          -> counts per zone and clock hour -> gap-filled panel over the
          observed zones and hours -> calendar parts, row lags and trailing
          statistics -> inner join with the station's daily weather

Counts are kept for all trip files and only extended by new ones.  Every table
takes only its own year's counts, so the training and test tables are built
independently and no history leaks from one into the other.

Functions taking DataFrames (``assign``, ``features_from`` ...) are the
composable operators; functions taking ``(spark, data_dir, ...)`` are jobs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonecast import publication, schemas, settings, workspace
from zonecast.functions import civil_time
from zonecast.operators import features, ordered, panel, spatial, trips, weather
from zonecast.plans import stored_counts
from zonecast.plans.zones import state_polygons
from zonecast.sources import ingest, tables


def period(year: int) -> tuple[dt.datetime, dt.datetime]:
    return civil_time.period_bounds(year)


def assign_points(
    points: DataFrame,
    zones: DataFrame,
    state: str = settings.STATE_CODE,
    cell_size: float = settings.CELL_SIZE,
) -> DataFrame:
    """Trip rows paired with every zone of ``state`` strictly containing the pickup."""
    picked = points.select("trip_id", "pickup_datetime", "pickup_longitude", "pickup_latitude")
    return spatial.assign_to_polygons(picked, state_polygons(zones, state), cell_size=cell_size)


def assign(
    trip_rows: DataFrame,
    zones: DataFrame,
    year: int,
    state: str = settings.STATE_CODE,
    cell_size: float = settings.CELL_SIZE,
) -> DataFrame:
    """Valid trips of the year paired with every zone of ``state`` strictly containing the pickup."""
    start, end = period(year)
    return assign_points(trips.valid_trips(trip_rows, start, end), zones, state, cell_size)


def features_from(counts: DataFrame, year: int) -> DataFrame:
    """The features of one year's period."""
    return features_between(counts, *period(year))


def features_between(counts: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Dense panel with lags and rolling statistics, in the model table's column order."""
    dense = panel.dense_counts(counts, start, end)
    return features.add_rolling(features.add_lags(dense)).select(*schemas.DEMAND_FEATURE_COLUMNS)


def daily_weather(weather_rows: DataFrame, year: int, station: str = settings.STATION_ID) -> DataFrame:
    """The station's weather for one year's period."""
    return weather_between(weather_rows, *period(year), station)


def weather_between(
    weather_rows: DataFrame, start: dt.datetime, end: dt.datetime, station: str = settings.STATION_ID
) -> DataFrame:
    """The station's weather, one row per day with a TMAX reading."""
    long = weather.station_long(weather_rows, start.date(), end.date(), station)
    return weather.wide_by_date(weather.with_position(long))


def join_weather(feature_rows: DataFrame, daily: DataFrame, on: Sequence[str] = ("month", "day"), how: str = "inner") -> DataFrame:
    """Join the day's weather; by default, a day without TMAX loses its rows.

    (month, day) is enough within a year; longer spans need ``on=["date"]``.
    The daily table holds at most one row per day of the period, so it is
    broadcast without measuring.
    """
    unused = [c for c in ("date", "month", "day") if c not in on]
    return feature_rows.join(F.broadcast(daily.drop(*unused)), list(on), how).select(*schemas.MODEL_TABLE_COLUMNS)


# Jobs ---------------------------------------------------------------------


def trip_zone_assignment(spark: SparkSession, data_dir: str, year: int = settings.TRAIN_YEAR) -> DataFrame:
    """Each valid pickup of the year with every NY zone strictly containing it."""
    points = ingest.period_trips(spark, data_dir, *period(year))
    assigned = assign_points(points, tables.read_zones(spark, data_dir))
    return assigned.select("trip_id", "pickup_datetime", "zip_code")


def counts_between(spark: SparkSession, data_dir: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Matched pickups per NY zone and clock hour of [start, end), from the counts kept for all trip files."""
    return stored_counts.zone_hour_counts(spark, data_dir).where(civil_time.in_period(panel.HOUR, start, end))


def hourly_demand(spark: SparkSession, data_dir: str, year: int = settings.TRAIN_YEAR) -> DataFrame:
    """Matched pickups per NY zone and civil clock hour."""
    return counts_between(spark, data_dir, *period(year))


def observed_hours(spark: SparkSession, data_dir: str, year: int = settings.TRAIN_YEAR) -> DataFrame:
    """Clock hours with at least one matched pickup in any zone."""
    return panel.observed_hours(hourly_demand(spark, data_dir, year))


def observed_zones(spark: SparkSession, data_dir: str, year: int = settings.TRAIN_YEAR) -> DataFrame:
    """Zones with at least one matched pickup."""
    return panel.observed_zones(hourly_demand(spark, data_dir, year))


def zone_hour_grid(spark: SparkSession, data_dir: str, year: int = settings.TRAIN_YEAR) -> DataFrame:
    """Every observed zone at every observed hour, with calendar parts."""
    start, end = period(year)
    return panel.zone_hour_grid(hourly_demand(spark, data_dir, year), start, end)


def dense_demand(spark: SparkSession, data_dir: str, year: int = settings.TRAIN_YEAR) -> DataFrame:
    """Gap-filled zone-hour panel with zero where no pickup matched."""
    start, end = period(year)
    return panel.dense_counts(hourly_demand(spark, data_dir, year), start, end)


def hour_spine_gaps(spark: SparkSession, data_dir: str, year: int = settings.TRAIN_YEAR) -> DataFrame:
    """Clock hours of the period with no matched pickup anywhere."""
    start, end = period(year)
    return panel.missing_hours(hourly_demand(spark, data_dir, year), start, end)


def demand_features(spark: SparkSession, data_dir: str, year: int = settings.TRAIN_YEAR) -> DataFrame:
    """Dense zone-hour counts with calendar parts, row lags and trailing statistics."""
    return features_from(hourly_demand(spark, data_dir, year), year)


def model_table_frame(
    spark: SparkSession, data_dir: str, year: int = settings.TRAIN_YEAR, station: str = settings.STATION_ID
) -> DataFrame:
    """The 21-column model table as a plan."""
    feats = demand_features(spark, data_dir, year)
    daily = daily_weather(tables.read_weather(spark, data_dir), year, station)
    return join_weather(feats, daily)


def write_model_table(df: DataFrame, out_dir: str) -> DataFrame:
    """Write a model table in (zip_code, pickup_hour) order, replacing ``out_dir``; return it re-read."""
    df.orderBy("zip_code", "pickup_hour").write.mode("overwrite").parquet(out_dir)
    return df.sparkSession.read.schema(schemas.MODEL_TABLE).parquet(out_dir)


def _input_state(spark: SparkSession, data_dir: str) -> str:
    return workspace.files_id(spark, [tables.table_path(data_dir, name) for name in (tables.TRIPS_TABLE, tables.ZONES_TABLE, tables.WEATHER_TABLE)])


def _table_place(spark: SparkSession, data_dir: str, station: str, span: str) -> str:
    return workspace.path(spark, "model_tables", workspace.folder_id(data_dir), station, span)


def _publish_model_table(spark: SparkSession, table: DataFrame, place: str, state: str) -> DataFrame:
    """Replace the table at ``place``; frames that read the one before stay readable for a while."""
    folder = publication.publish(spark, place, state, lambda out_dir: write_model_table(table, out_dir))
    return spark.read.schema(schemas.MODEL_TABLE).parquet(folder)


def model_table(
    spark: SparkSession, data_dir: str, year: int = settings.TRAIN_YEAR, station: str = settings.STATION_ID
) -> DataFrame:
    """Build the model table of one year and publish it in its fixed place, replacing the one before."""
    state = _input_state(spark, data_dir)
    table = model_table_frame(spark, data_dir, year, station)
    return _publish_model_table(spark, table, _table_place(spark, data_dir, station, str(year)), state)


def span_model_table(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = settings.SPAN_START,
    end: dt.date = settings.SPAN_END,
    station: str = settings.STATION_ID,
) -> DataFrame:
    """Build and publish the model table of any span of dates, ``end`` excluded, replacing the one before.

    The span is one panel: lags and frames count rows across months without
    trips and across the turn of the year.
    """
    state = _input_state(spark, data_dir)
    first, after = (dt.datetime.combine(day, dt.time()) for day in (start, end))
    dated = features_between(counts_between(spark, data_dir, first, after), first, after).withColumn("date", F.to_date("pickup_hour"))
    daily = weather_between(tables.read_weather(spark, data_dir), first, after, station)
    table = join_weather(dated, daily, on=["date"])
    return _publish_model_table(spark, table, _table_place(spark, data_dir, station, f"{start}_{end}"), state)


def shared_model_table(
    spark: SparkSession, data_dir: str, year: int = settings.TRAIN_YEAR, station: str = settings.STATION_ID
) -> DataFrame:
    """The published model table of one year, built anew only if the input files have changed since.

    Forecasting, encoding and hand-off jobs all start from the same two
    tables, also in later sessions.
    """
    place = _table_place(spark, data_dir, station, str(year))
    published = publication.read_newest(spark, place, schemas.MODEL_TABLE, _input_state(spark, data_dir))
    return model_table(spark, data_dir, year, station) if published is None else published


def shared_holdout(
    spark: SparkSession,
    data_dir: str,
    train_year: int = settings.TRAIN_YEAR,
    test_year: int = settings.TEST_YEAR,
    station: str = settings.STATION_ID,
) -> DataFrame:
    """Like :func:`period_holdout`, reusing tables already written in this session."""
    train = shared_model_table(spark, data_dir, train_year, station)
    test = shared_model_table(spark, data_dir, test_year, station)
    return train.select(F.lit("train").alias("split"), "*").unionByName(
        test.select(F.lit("test").alias("split"), "*")
    )


def period_holdout(
    spark: SparkSession,
    data_dir: str,
    train_year: int = settings.TRAIN_YEAR,
    test_year: int = settings.TEST_YEAR,
    station: str = settings.STATION_ID,
) -> DataFrame:
    """Training and test model tables, each built from its own year only and written separately."""
    train = model_table(spark, data_dir, train_year, station)
    test = model_table(spark, data_dir, test_year, station)
    return train.select(F.lit("train").alias("split"), "*").unionByName(
        test.select(F.lit("test").alias("split"), "*")
    )


def panel_preview(spark: SparkSession, data_dir: str, year: int = settings.TRAIN_YEAR, rows: int = 5) -> DataFrame:
    """The first rows of the model table in key order, with their position."""
    top = model_table_frame(spark, data_dir, year).orderBy("zip_code", "pickup_hour").limit(rows)
    in_order = Window.orderBy("zip_code", "pickup_hour")
    return top.select(
        (F.row_number().over(in_order) - 1).cast("int").alias("pos"), *schemas.MODEL_TABLE_COLUMNS
    )


# Reference SQL (DuckDB) for the default year 2015 over the raw tables
# registered as ``taxi_trips`` and ``zip_areas``.  It tests every edge of every
# NY polygon whose bounding box holds the point, with no grid, and is written
# independently of the plans above; tests compare the two.  Containment is the
# library's rule: inside some part by an eastward ray (half-open in latitude,
# sign of the cross product), and on no edge.

NY_ZONE_EDGES_SQL = """
WITH zones AS (
  SELECT zip_code, regexp_replace(zip_code_geom, '^\\s*[A-Za-z]+\\s*', '') AS body
  FROM zip_areas WHERE state_code = 'NY'
),
parts AS (
  SELECT zip_code, p.part, p.text
  FROM zones,
       LATERAL (SELECT generate_subscripts(s, 1) AS part, unnest(s) AS text
                FROM (SELECT regexp_split_to_array(body, '\\)\\s*\\)\\s*,\\s*\\(\\s*\\(') AS s)) AS p
),
rings AS (
  SELECT zip_code, part, unnest(list_filter(regexp_extract_all(text, '[^()]+'), lambda r: regexp_matches(r, '[0-9]'))) AS ring
  FROM parts
),
points AS (
  SELECT zip_code, part, ring_id,
         list_transform(string_split(trim(ring), ','), lambda p: regexp_split_to_array(trim(p), '\\s+')) AS pts
  FROM (SELECT *, row_number() OVER () AS ring_id FROM rings)
)
SELECT zip_code, part,
       CAST(pts[i][1] AS DOUBLE) AS x1, CAST(pts[i][2] AS DOUBLE) AS y1,
       CAST(pts[i + 1][1] AS DOUBLE) AS x2, CAST(pts[i + 1][2] AS DOUBLE) AS y2
FROM points, LATERAL (SELECT unnest(range(1, len(pts))) AS i)
"""

NY_MATCHES_CTES_SQL = f"""
edges AS ({NY_ZONE_EDGES_SQL}),
boxes AS (
  SELECT zip_code, least(min(x1), min(x2)) AS xmin, greatest(max(x1), max(x2)) AS xmax,
         least(min(y1), min(y2)) AS ymin, greatest(max(y1), max(y2)) AS ymax
  FROM edges GROUP BY zip_code
),
trips AS (
  SELECT trip_id, pickup_datetime, pickup_longitude, pickup_latitude,
         pickup_longitude AS px, pickup_latitude AS py, year(pickup_datetime) AS yr,
         row_number() OVER () AS row_id
  FROM taxi_trips
  WHERE ((pickup_datetime >= TIMESTAMP '2015-01-01 00:00:00' AND pickup_datetime < TIMESTAMP '2015-04-01 00:00:00')
      OR (pickup_datetime >= TIMESTAMP '2016-01-01 00:00:00' AND pickup_datetime < TIMESTAMP '2016-04-01 00:00:00'))
    AND pickup_latitude BETWEEN -90 AND 90
),
candidates AS (
  SELECT t.*, b.zip_code FROM trips t JOIN boxes b
    ON t.px BETWEEN b.xmin AND b.xmax AND t.py BETWEEN b.ymin AND b.ymax
),
tested AS (
  SELECT c.row_id, c.yr, c.trip_id, c.pickup_datetime, c.zip_code, e.part,
         sum(CASE WHEN (e.y1 > c.py) <> (e.y2 > c.py)
                   AND ((e.x2 - e.x1) * (c.py - e.y1) - (e.y2 - e.y1) * (c.px - e.x1))
                       * (CASE WHEN e.y2 > e.y1 THEN 1 ELSE -1 END) > 0
                  THEN 1 ELSE 0 END) AS crossings,
         max(CASE WHEN (e.x2 - e.x1) * (c.py - e.y1) - (e.y2 - e.y1) * (c.px - e.x1) = 0
                   AND c.px BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                   AND c.py BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)
                  THEN 1 ELSE 0 END) AS on_edge
  FROM candidates c JOIN edges e ON c.zip_code = e.zip_code
  GROUP BY c.row_id, c.yr, c.trip_id, c.pickup_datetime, c.zip_code, e.part
),
matches AS (
  SELECT row_id, yr, trip_id, pickup_datetime, zip_code
  FROM tested
  GROUP BY row_id, yr, trip_id, pickup_datetime, zip_code
  HAVING max(crossings % 2) = 1 AND max(on_edge) = 0
),
hourly AS (
  SELECT zip_code, date_trunc('hour', pickup_datetime) AS pickup_hour, CAST(count(*) AS BIGINT) AS cnt
  FROM matches WHERE yr = 2015 GROUP BY 1, 2
)
"""

TRIP_ZONE_ASSIGNMENT_SQL = f"""
WITH {NY_MATCHES_CTES_SQL}
SELECT trip_id, pickup_datetime, zip_code FROM matches WHERE yr = 2015
"""

HOURLY_DEMAND_SQL = f"WITH {NY_MATCHES_CTES_SQL} SELECT zip_code, pickup_hour, cnt FROM hourly"

OBSERVED_HOURS_SQL = f"WITH {NY_MATCHES_CTES_SQL} SELECT DISTINCT pickup_hour FROM hourly"

OBSERVED_ZONES_SQL = f"WITH {NY_MATCHES_CTES_SQL} SELECT DISTINCT zip_code FROM hourly"
