-- Zone-hour demand features for one period, in Spark SQL.
-- Parameters: :start and :end (civil period bounds, end exclusive) and
-- :last_hour (the period's final clock hour).  Reads the catalog table
-- taxi_trips, and finds the zones of a point with the view zone_cells and the
-- functions grid_cell and zones_at.
WITH points AS (
  SELECT pickup_datetime, pickup_longitude AS lon, pickup_latitude AS lat,
         CASE WHEN pickup_longitude BETWEEN -180 AND 180 THEN grid_cell(pickup_longitude) END AS cx,
         grid_cell(pickup_latitude) AS cy
  FROM taxi_trips
  WHERE pickup_datetime >= CAST(:start AS TIMESTAMP_NTZ)
    AND pickup_datetime < CAST(:end AS TIMESTAMP_NTZ)
    AND pickup_latitude BETWEEN -90 AND 90
),
placed AS (
  SELECT p.pickup_datetime, zones_at(c.zones, p.lon, p.lat) AS inside
  FROM points p JOIN zone_cells c ON p.cx = c.cx AND p.cy = c.cy
),
-- OUTER keeps Spark from testing each point a second time to drop empty lists early.
matched AS (
  SELECT pickup_datetime, zip_code
  FROM placed
  LATERAL VIEW OUTER explode(inside) z AS zip_code
),
hourly AS (
  SELECT zip_code,
         make_timestamp_ntz(year(pickup_datetime), month(pickup_datetime), day(pickup_datetime),
                            hour(pickup_datetime), 0, 0) AS pickup_hour,
         COUNT(*) AS cnt
  FROM matched
  GROUP BY 1, 2
  HAVING zip_code IS NOT NULL AND pickup_hour IS NOT NULL
),
-- Both need the counts as well, so that Spark runs the aggregate above once for all its readers.
hours AS (SELECT pickup_hour FROM hourly GROUP BY pickup_hour HAVING MAX(cnt) > 0),
seen_zones AS (SELECT zip_code FROM hourly GROUP BY zip_code HAVING MAX(cnt) > 0),
grid AS (
  SELECT /*+ BROADCAST(h) */ z.zip_code, h.pickup_hour
  FROM (SELECT zip_code, hr AS pickup_hour
        FROM seen_zones
        LATERAL VIEW explode(sequence(CAST(:start AS TIMESTAMP_NTZ), CAST(:last_hour AS TIMESTAMP_NTZ),
                                      INTERVAL 1 HOUR)) s AS hr) z
  JOIN hours h ON z.pickup_hour = h.pickup_hour
),
dense AS (
  SELECT g.zip_code, g.pickup_hour, coalesce(c.cnt, 0) AS cnt
  FROM grid g LEFT JOIN hourly c ON g.zip_code = c.zip_code AND g.pickup_hour = c.pickup_hour
),
running AS (
  SELECT *,
         ROW_NUMBER() OVER w - 1 AS pos,
         SUM(cnt) OVER (PARTITION BY zip_code ORDER BY pickup_hour ROWS UNBOUNDED PRECEDING) AS s,
         SUM(cnt * cnt) OVER (PARTITION BY zip_code ORDER BY pickup_hour ROWS UNBOUNDED PRECEDING) AS q
  FROM dense
  WINDOW w AS (PARTITION BY zip_code ORDER BY pickup_hour)
),
-- A frame's sums are differences of the running ones.
framed AS (
  SELECT zip_code, pickup_hour, cnt,
         LAG(cnt, 24) OVER w AS lag_1d_cnt,
         LAG(cnt, 168) OVER w AS lag_7d_cnt,
         LAG(cnt, 336) OVER w AS lag_14d_cnt,
         CAST(least(pos, 168) AS BIGINT) AS n7,
         coalesce(LAG(s, 1) OVER w, 0) - coalesce(LAG(s, 169) OVER w, 0) AS s7,
         coalesce(LAG(q, 1) OVER w, 0) - coalesce(LAG(q, 169) OVER w, 0) AS q7,
         CAST(least(pos, 336) AS BIGINT) AS n14,
         coalesce(LAG(s, 1) OVER w, 0) - coalesce(LAG(s, 337) OVER w, 0) AS s14,
         coalesce(LAG(q, 1) OVER w, 0) - coalesce(LAG(q, 337) OVER w, 0) AS q14
  FROM running
  WINDOW w AS (PARTITION BY zip_code ORDER BY pickup_hour)
)
SELECT zip_code, pickup_hour,
       CAST(month(pickup_hour) AS BIGINT) AS month,
       CAST(day(pickup_hour) AS BIGINT) AS day,
       CAST(weekday(pickup_hour) AS BIGINT) AS weekday,
       CAST(hour(pickup_hour) AS BIGINT) AS hour,
       CAST(cnt AS BIGINT) AS cnt,
       lag_1d_cnt, lag_7d_cnt, lag_14d_cnt,
       CASE WHEN n7 > 0 THEN CAST(floor((200 * s7 + n7) / (2 * n7)) AS DOUBLE) / 100 END AS avg_14d_cnt,
       CASE WHEN n14 > 0 THEN CAST(floor((200 * s14 + n14) / (2 * n14)) AS DOUBLE) / 100 END AS avg_21d_cnt,
       CASE WHEN n7 > 1 THEN CAST(floor(sqrt(CAST(CAST(n7 AS DECIMAL(38, 0)) * CAST(q7 AS DECIMAL(38, 0)) - CAST(s7 AS DECIMAL(38, 0)) * CAST(s7 AS DECIMAL(38, 0)) AS DOUBLE) / CAST(n7 * (n7 - 1) AS DOUBLE)) + 0.5) AS BIGINT) END AS std_14d_cnt,
       CASE WHEN n14 > 1 THEN CAST(floor(sqrt(CAST(CAST(n14 AS DECIMAL(38, 0)) * CAST(q14 AS DECIMAL(38, 0)) - CAST(s14 AS DECIMAL(38, 0)) * CAST(s14 AS DECIMAL(38, 0)) AS DOUBLE) / CAST(n14 * (n14 - 1) AS DOUBLE)) + 0.5) AS BIGINT) END AS std_21d_cnt
FROM framed
