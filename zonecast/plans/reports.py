"""Demand and data-quality reports over the assigned trips and the panel.

Reports on counts start from the kept zone-hour counts, those on single trips from
one pass over the trips of a period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonecast import schemas, settings, workspace
from zonecast.functions import civil_time
from zonecast.operators import features, panel, spatial, trips, weather
from zonecast.plans import demand, stored_counts
from zonecast.sources import ingest, tables


def matched_points(spark: SparkSession, data_dir: str, year: int = settings.TRAIN_YEAR) -> DataFrame:
    """Every valid trip row of the year, once, with ``matched``: the sorted NY zones containing it."""
    start, end = demand.period(year)
    points = ingest.period_trips(spark, data_dir, start, end).select(
        "trip_id", "pickup_datetime", "pickup_longitude", "pickup_latitude"
    )
    return spatial.match_polygons(points, demand.state_polygons(tables.read_zones(spark, data_dir)))


def daily_zone_demand(spark: SparkSession, data_dir: str, year: int = settings.TRAIN_YEAR) -> DataFrame:
    """Matched pickups per zone and civil date."""
    hourly = demand.hourly_demand(spark, data_dir, year)
    return hourly.groupBy("zip_code", F.to_date("pickup_hour").alias("date")).agg(F.sum("cnt").alias("trips"))


def weekday_hour_profile(spark: SparkSession, data_dir: str, year: int = settings.TRAIN_YEAR) -> DataFrame:
    """Mean hourly demand per zone, weekday (Monday = 0) and hour, zeros of the panel included."""
    dense = demand.dense_demand(spark, data_dir, year)
    return dense.groupBy("zip_code", "weekday", "hour").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("cnt").alias("mean_cnt")
    )


def top_zone_hours(spark: SparkSession, data_dir: str, year: int = settings.TRAIN_YEAR, k: int = 10) -> DataFrame:
    """The ``k`` busiest zone-hours: cnt descending, then zip_code and hour ascending."""
    order = [F.col("cnt").desc(), F.col("zip_code").asc(), F.col("pickup_hour").asc()]
    top = demand.hourly_demand(spark, data_dir, year).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "zip_code", "pickup_hour", "cnt"
    )


def zone_share(spark: SparkSession, data_dir: str, year: int = settings.TRAIN_YEAR) -> DataFrame:
    """Each zone's matched pickups and share of all matched pickups."""
    per_zone = demand.hourly_demand(spark, data_dir, year).groupBy("zip_code").agg(F.sum("cnt").alias("trips"))
    # One row per zone: the total over this small table is a bounded window.
    total = F.sum("trips").over(Window.partitionBy())
    return per_zone.select("zip_code", "trips", (F.col("trips") / total).alias("share"))


def peak_hour_per_zone(spark: SparkSession, data_dir: str, year: int = settings.TRAIN_YEAR) -> DataFrame:
    """Per zone, the hour with the most pickups; ties go to the earliest hour."""
    hourly = demand.hourly_demand(spark, data_dir, year)
    best = F.min_by(F.struct("pickup_hour", "cnt"), F.struct((-F.col("cnt")).alias("neg"), "pickup_hour"))
    return hourly.groupBy("zip_code").agg(best.alias("b")).select("zip_code", "b.pickup_hour", "b.cnt")


def year_over_year_zone_demand(
    spark: SparkSession, data_dir: str, first: int = settings.TRAIN_YEAR, second: int = settings.TEST_YEAR
) -> DataFrame:
    """Matched pickups per zone in two years' January to March, and their ratio."""
    hourly = stored_counts.zone_hour_counts(spark, data_dir)
    within = {year: civil_time.in_period(panel.HOUR, *demand.period(year)) for year in (first, second)}
    counts = hourly.where(within[first] | within[second]).groupBy("zip_code").agg(
        *(F.coalesce(F.sum(F.when(chosen, F.col("cnt"))), F.lit(0)).alias(f"trips_{year}") for year, chosen in within.items())
    )
    ratio = F.when(F.col(f"trips_{first}") > 0, F.col(f"trips_{second}") / F.col(f"trips_{first}"))
    return counts.withColumn("ratio", ratio.cast("double"))


def zone_activity_summary(spark: SparkSession, data_dir: str, year: int = settings.TRAIN_YEAR) -> DataFrame:
    """Per zone: matched pickups, active hours, and first and last active hour."""
    hourly = demand.hourly_demand(spark, data_dir, year)
    return hourly.groupBy("zip_code").agg(
        F.sum("cnt").cast("bigint").alias("trips"),
        F.count(F.lit(1)).alias("active_hours"),
        F.min("pickup_hour").alias("first_hour"),
        F.max("pickup_hour").alias("last_hour"),
    )


def trip_quarantine(spark: SparkSession, data_dir: str, year: int = settings.TRAIN_YEAR) -> DataFrame:
    """Trips of the period whose pickup latitude fails the input rule, with the reason.

    The rows are written to their own table (one folder per year) and read
    back; the valid rows are the ones the zone assignment keeps.
    """
    start, end = demand.period(year)
    out_dir = workspace.path(spark, "trip_quarantine", workspace.folder_id(data_dir), f"year={year}")
    trips.quarantined_trips(tables.read_trips(spark, data_dir), start, end).write.mode("overwrite").parquet(out_dir)
    return spark.read.schema(schemas.QUARANTINE).parquet(out_dir)


def unmatched_trips(spark: SparkSession, data_dir: str, year: int = settings.TRAIN_YEAR) -> DataFrame:
    """Valid trips of the period inside no NY zone (outside, in a hole, on an edge, or no longitude)."""
    return (
        matched_points(spark, data_dir, year)
        .where(F.size("matched") == 0)
        .select("trip_id", "pickup_datetime", "pickup_longitude", "pickup_latitude")
    )


def multi_zone_trips(spark: SparkSession, data_dir: str, year: int = settings.TRAIN_YEAR) -> DataFrame:
    """Distinct trips whose pickup lies inside two or more NY zones.

    Only the rare multi-zone rows reach the de-duplicating shuffle.
    """
    multi = matched_points(spark, data_dir, year).where(F.size("matched") >= 2)
    return multi.select("trip_id", F.size("matched").cast("bigint").alias("n_zones"), F.col("matched").alias("zip_codes")).dropDuplicates(["trip_id"])


def repeated_trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """trip_ids delivered more than once over the whole table, with the number of copies."""
    return (
        tables.read_trips(spark, data_dir)
        .groupBy("trip_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def demand_weather_daily(
    spark: SparkSession, data_dir: str, year: int = settings.TRAIN_YEAR, station: str = settings.STATION_ID
) -> DataFrame:
    """Matched pickups per civil date of the period beside the station's weather of that date."""
    start, end = demand.period(year)
    per_day = demand.hourly_demand(spark, data_dir, year).groupBy(F.to_date("pickup_hour").alias("date")).agg(F.sum("cnt").alias("trips"))
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start.date()), F.date_sub(F.lit(end.date()), 1))).alias("date")
    )
    long = weather.station_long(tables.read_weather(spark, data_dir), start.date(), end.date(), station)
    wide = long.groupBy("date").agg(
        *[F.max(F.when(F.col("element") == e, F.col("value"))).alias(e) for e in settings.WEATHER_ELEMENTS]
    )
    # Both sides hold at most one row per day of the period.
    return (
        days.join(F.broadcast(per_day), "date", "left")
        .join(F.broadcast(wide), "date", "left")
        .select("date", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"), *settings.WEATHER_ELEMENTS)
    )


def weather_dropped_hours(
    spark: SparkSession, data_dir: str, year: int = settings.TRAIN_YEAR, station: str = settings.STATION_ID
) -> DataFrame:
    """Panel rows lost by the model table's inner weather join (days without TMAX)."""
    dense = demand.dense_demand(spark, data_dir, year)
    daily = demand.daily_weather(tables.read_weather(spark, data_dir), year, station)
    return dense.join(F.broadcast(daily.select("month", "day")), ["month", "day"], "left_anti").select(
        "zip_code", "pickup_hour", "cnt"
    )


def anomalous_hours(dense: DataFrame, rows: int = 168, deviations: int = 3) -> DataFrame:
    """Rows of an every-hour panel that depart from the zone's trailing mean, with the reason.

    ``outage``: no zone has a pickup in the hour.  ``high`` and ``low``: the count is
    more than ``deviations`` sample deviations from the mean of the previous
    ``rows`` rows.  The comparison is made on whole numbers, so ties are exact.
    """
    in_order = Window.partitionBy("zip_code").orderBy("pickup_hour")
    with_total = dense.withColumn("total", F.sum("cnt").over(Window.partitionBy("pickup_hour")))
    n, s, q = features.frame_sums(in_order, rows)
    framed = features.with_running_sums(with_total, in_order).select("zip_code", "pickup_hour", "cnt", "total", n.alias("n"), s.alias("s"), q.alias("q"))

    wide = lambda value: value.cast("decimal(38,0)")
    n, s, q = F.col("n"), F.col("s"), F.col("q")
    gap = n * F.col("cnt") - s
    spread = wide(n) * wide(q) - wide(s) * wide(s)
    departs = (n > 1) & (wide(gap) * wide(gap) * wide(n - 1) > spread * wide(n) * wide(F.lit(deviations**2)))
    reason = F.when(F.col("total") == 0, "outage").when(departs & (gap > 0), "high").when(departs, "low")
    return framed.select(
        "zip_code",
        "pickup_hour",
        "cnt",
        F.when(n > 0, s / n).alias(f"mean_{rows}h"),
        F.when(n > 1, F.sqrt(spread.cast("double") / (n * (n - 1)))).alias(f"dev_{rows}h"),
        reason.alias("reason"),
    ).where("reason IS NOT NULL")


def demand_anomaly_hours(spark: SparkSession, data_dir: str, year: int = settings.TRAIN_YEAR) -> DataFrame:
    """Zone-hours far from the zone's past week, and hours in which pickups stopped everywhere."""
    start, end = demand.period(year)
    return anomalous_hours(panel.dense_counts(demand.hourly_demand(spark, data_dir, year), start, end, every_hour=True))


def adjoining_zones(polygons: DataFrame) -> DataFrame:
    """(zip_code, neighbour) for every two polygons whose boundaries have an edge in common."""
    one, other = (F.struct(F.col(x).alias("x"), F.col(y).alias("y")) for x, y in (("x1", "y1"), ("x2", "y2")))
    edges = spatial.polygon_edges(polygons, "zip_code").where(one != other).select("zip_code", F.least(one, other).alias("a"), F.greatest(one, other).alias("b")).distinct()
    facing = edges.withColumnRenamed("zip_code", "neighbour")
    return edges.join(facing, ["a", "b"]).where("zip_code != neighbour").select("zip_code", "neighbour").distinct()


def neighbour_demand_features(spark: SparkSession, data_dir: str, year: int = settings.TRAIN_YEAR) -> DataFrame:
    """Each zone-hour of the panel with the adjoining zones' total demand 1 and 24 rows earlier."""
    dense = workspace.cut_lineage(demand.dense_demand(spark, data_dir, year).select("zip_code", "pickup_hour", "cnt"))
    pairs = adjoining_zones(demand.state_polygons(tables.read_zones(spark, data_dir)))
    # Every zone of the panel has every hour, so the rows of an hour are the neighbours.
    around = dense.join(pairs, "zip_code").groupBy(F.col("neighbour").alias("zip_code"), "pickup_hour").agg(F.count("*").alias("neighbours"), F.sum("cnt").alias("around"))
    joined = dense.join(around, ["zip_code", "pickup_hour"], "left").fillna(0, ["neighbours", "around"])
    in_order = Window.partitionBy("zip_code").orderBy("pickup_hour")
    return joined.select(
        "zip_code",
        "pickup_hour",
        "cnt",
        "neighbours",
        F.lag("around", 1).over(in_order).alias("nbr_lag_1h_cnt"),
        F.lag("around", 24).over(in_order).alias("nbr_lag_1d_cnt"),
    )


# Reference SQL (DuckDB) for the default year 2015 over the raw table
# registered as ``taxi_trips``.  Written independently of the plans above;
# tests compare the two.

REPEATED_TRIP_RECORDS_SQL = """
SELECT trip_id, CAST(count(*) AS BIGINT) AS copies
FROM taxi_trips
GROUP BY trip_id
HAVING count(*) >= 2
"""

TRIP_QUARANTINE_SQL = """
SELECT trip_id, pickup_datetime, pickup_longitude, pickup_latitude,
       CASE WHEN pickup_latitude IS NULL THEN 'missing' ELSE 'out_of_range' END AS reason
FROM taxi_trips
WHERE pickup_datetime >= TIMESTAMP '2015-01-01 00:00:00'
  AND pickup_datetime < TIMESTAMP '2015-04-01 00:00:00'
  AND (pickup_latitude IS NULL OR NOT (pickup_latitude BETWEEN -90 AND 90))
"""

_M = demand.NY_MATCHES_CTES_SQL  # the shared CTE chain: edges, trips, matches, hourly

DAILY_ZONE_DEMAND_SQL = f"""
WITH {_M}
SELECT zip_code, CAST(pickup_datetime AS DATE) AS date, CAST(count(*) AS BIGINT) AS trips
FROM matches WHERE yr = 2015 GROUP BY 1, 2
"""

ZONE_SHARE_SQL = f"""
WITH {_M},
per_zone AS (SELECT zip_code, CAST(count(*) AS BIGINT) AS trips FROM matches WHERE yr = 2015 GROUP BY 1)
SELECT zip_code, trips, trips / sum(trips) OVER () AS share FROM per_zone
"""

ZONE_ACTIVITY_SUMMARY_SQL = f"""
WITH {_M}
SELECT zip_code, CAST(sum(cnt) AS BIGINT) AS trips, CAST(count(*) AS BIGINT) AS active_hours,
       min(pickup_hour) AS first_hour, max(pickup_hour) AS last_hour
FROM hourly GROUP BY zip_code
"""

PEAK_HOUR_PER_ZONE_SQL = f"""
WITH {_M},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY zip_code ORDER BY cnt DESC, pickup_hour) AS rk FROM hourly
)
SELECT zip_code, pickup_hour, cnt FROM ranked WHERE rk = 1
"""

MULTI_ZONE_TRIPS_SQL = f"""
WITH {_M},
pairs AS (SELECT DISTINCT trip_id, zip_code FROM matches WHERE yr = 2015)
SELECT trip_id, CAST(count(*) AS BIGINT) AS n_zones, list_sort(list(zip_code)) AS zip_codes
FROM pairs GROUP BY trip_id HAVING count(*) >= 2
"""

UNMATCHED_TRIPS_SQL = f"""
WITH {_M}
SELECT trip_id, pickup_datetime, pickup_longitude, pickup_latitude
FROM trips
WHERE yr = 2015 AND row_id NOT IN (SELECT row_id FROM matches)
"""

YEAR_OVER_YEAR_ZONE_DEMAND_SQL = f"""
WITH {_M},
per_zone AS (
  SELECT zip_code,
         CAST(count(CASE WHEN yr = 2015 THEN 1 END) AS BIGINT) AS trips_2015,
         CAST(count(CASE WHEN yr = 2016 THEN 1 END) AS BIGINT) AS trips_2016
  FROM matches GROUP BY zip_code
)
SELECT zip_code, trips_2015, trips_2016,
       CASE WHEN trips_2015 > 0 THEN CAST(trips_2016 AS DOUBLE) / trips_2015 END AS ratio
FROM per_zone
"""


def zone_hour_balance(spark: SparkSession, data_dir: str, year: int = settings.TRAIN_YEAR) -> DataFrame:
    """Pickups and drop-offs per NY zone and clock hour; each end of a trip counts by its own time and place."""
    arrivals = tables.read_trips(spark, data_dir).select("trip_id", *(F.col(f"dropoff_{name}").alias(f"pickup_{name}") for name in ("datetime", "longitude", "latitude")))
    dropped_off = panel.hourly_counts(demand.assign(arrivals, tables.read_zones(spark, data_dir), year))
    counts = [side.select("zip_code", F.col("pickup_hour").alias("hour_start"), "cnt") for side in (demand.hourly_demand(spark, data_dir, year), dropped_off)]
    both = counts[0].select("*", F.lit(0).cast("bigint").alias("other")).union(counts[1].select("zip_code", "hour_start", F.lit(0).cast("bigint"), "cnt"))
    return both.groupBy("zip_code", "hour_start").agg(F.sum("cnt").alias("pickups"), F.sum("other").alias("dropoffs")).withColumn("net", F.col("dropoffs") - F.col("pickups"))


def zone_flows(spark: SparkSession, data_dir: str, year: int = settings.TRAIN_YEAR) -> DataFrame:
    """Trips from each pickup zone to each drop-off zone, NULL if there is none, with their exact median minutes.

    Both ends of a trip are placed on its own row, so only groups are shuffled.
    Trips that end before they start count, but have no duration.  Copies of a
    record count each time.
    """
    zones = demand.state_polygons(tables.read_zones(spark, data_dir))
    points = ingest.period_trips(spark, data_dir, *demand.period(year)).select(
        "pickup_datetime", "pickup_longitude", "pickup_latitude", "dropoff_datetime", "dropoff_longitude", "dropoff_latitude"
    )
    left = spatial.match_polygons(points, zones, out="left")
    both = spatial.match_polygons(left, zones, "dropoff_longitude", "dropoff_latitude", out="reached")
    micros = civil_time.micros_between("pickup_datetime", "dropoff_datetime")
    # Equal durations are added up first, so that a hot pair of zones is no larger than its distinct durations.
    routes = both.groupBy("left", "reached", F.when(micros >= 0, micros).alias("micros")).agg(F.count("*").alias("n"))
    pairs = routes.select("*", F.explode("left").alias("pickup_zip")).select("pickup_zip", F.explode_outer("reached").alias("dropoff_zip"), "micros", "n")
    return pairs.groupBy("pickup_zip", "dropoff_zip").agg(
        F.sum("n").alias("trips"), (F.percentile("micros", 0.5, F.col("n")) / 60_000_000).alias("median_minutes")
    )


ZONE_FLOWS_SQL = f"""
WITH {demand.NY_MATCHES_CTES_SQL},
trip_rows AS (
  SELECT row_number() OVER () AS row_id, pickup_datetime, dropoff_datetime, dropoff_longitude AS dx, dropoff_latitude AS dy
  FROM taxi_trips
  WHERE ((pickup_datetime >= TIMESTAMP '2015-01-01 00:00:00' AND pickup_datetime < TIMESTAMP '2015-04-01 00:00:00')
      OR (pickup_datetime >= TIMESTAMP '2016-01-01 00:00:00' AND pickup_datetime < TIMESTAMP '2016-04-01 00:00:00'))
    AND pickup_latitude BETWEEN -90 AND 90
),
starts AS (
  SELECT m.zip_code AS pickup_zip, t.* FROM matches m JOIN trip_rows t ON m.row_id = t.row_id WHERE m.yr = 2015
),
end_tests AS (
  SELECT t.row_id, b.zip_code, e.part,
         sum(CASE WHEN (e.y1 > t.dy) <> (e.y2 > t.dy)
                   AND ((e.x2 - e.x1) * (t.dy - e.y1) - (e.y2 - e.y1) * (t.dx - e.x1))
                       * (CASE WHEN e.y2 > e.y1 THEN 1 ELSE -1 END) > 0
                  THEN 1 ELSE 0 END) AS crossings,
         max(CASE WHEN (e.x2 - e.x1) * (t.dy - e.y1) - (e.y2 - e.y1) * (t.dx - e.x1) = 0
                   AND t.dx BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                   AND t.dy BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)
                  THEN 1 ELSE 0 END) AS on_edge
  FROM (SELECT DISTINCT row_id, dx, dy FROM starts) t
  JOIN boxes b ON t.dx BETWEEN b.xmin AND b.xmax AND t.dy BETWEEN b.ymin AND b.ymax
  JOIN edges e ON b.zip_code = e.zip_code
  GROUP BY t.row_id, b.zip_code, e.part
),
ends AS (
  SELECT row_id, zip_code FROM end_tests GROUP BY row_id, zip_code HAVING max(crossings % 2) = 1 AND max(on_edge) = 0
)
SELECT s.pickup_zip, d.zip_code AS dropoff_zip, CAST(count(*) AS BIGINT) AS trips,
       median(CASE WHEN dropoff_datetime >= pickup_datetime
                   THEN date_diff('microsecond', pickup_datetime, dropoff_datetime) END) / 60000000 AS median_minutes
FROM starts s LEFT JOIN ends d ON s.row_id = d.row_id
GROUP BY 1, 2
"""
