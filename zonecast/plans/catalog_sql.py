"""The zone-hour feature build as one parameterised Spark SQL statement.

The statement addresses the inputs by catalog name and takes the period as named
parameters, so the same text serves every year.  It finds the zones of a point with
SQL functions and a view of the cell table that the DataFrame plans use, which any
other SQL text can call as well:

    SELECT t.trip_id, zones_at(c.zones, t.pickup_longitude, t.pickup_latitude)
    FROM taxi_trips t JOIN zone_cells c
      ON c.cx = grid_cell(t.pickup_longitude) AND c.cy = grid_cell(t.pickup_latitude)
"""

from __future__ import annotations

import datetime as dt
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast import settings
from zonecast.operators import spatial
from zonecast.plans import demand, zones
from zonecast.sources import tables


# The rule of ``spatial.contains``: an odd number of crossed edges in some part (bit 1), and no edge through the point (bit 2).
_ZONES_AT = """
CREATE OR REPLACE TEMPORARY FUNCTION zones_at(zones {cell_type}, lon DOUBLE, lat DOUBLE)
RETURNS ARRAY<STRING>
COMMENT 'The zones of a grid cell that strictly contain a point of it'
RETURN transform(filter(zones, z -> z.inside OR aggregate(z.edges, 0, (parts, part) -> parts | aggregate(part, 0, (state, e) ->
  CASE WHEN e.ymin <= lat AND lat < e.ymax AND (e.dx * (lat - e.y1) - e.dy * (lon - e.x1)) * e.sgn > 0 THEN state ^ 1
       WHEN e.dx * (lat - e.y1) - e.dy * (lon - e.x1) = 0 AND lon BETWEEN e.xmin AND e.xmax AND lat BETWEEN e.ymin AND e.ymax THEN state | 2
       ELSE state END)) = 1), z -> z.zip_code)
"""
_GRID_CELL = """
CREATE OR REPLACE TEMPORARY FUNCTION grid_cell(degrees DOUBLE) RETURNS BIGINT
COMMENT 'Column or row of the grid that a longitude or latitude falls in'
RETURN CAST(floor(degrees / {cell_size!r}D) AS BIGINT)
"""


def register_containment(spark: SparkSession, zone_rows: DataFrame, state: str = settings.STATE_CODE, cell_size: float = settings.CELL_SIZE) -> None:
    """Make the view ``zone_cells`` and the functions ``grid_cell`` and ``zones_at`` known to this session's SQL.

    The view shares the stored cell table of the DataFrame plans.  It asks to be
    broadcast only if its measured size allows.
    """
    cells, size = spatial.indexed_cells(zones.state_polygons(zone_rows, state), cell_size)
    (F.broadcast(cells) if size <= spatial.BROADCAST_LIMIT_BYTES else cells).createOrReplaceTempView("zone_cells")
    spark.sql(_ZONES_AT.format(cell_type=cells.schema["zones"].dataType.simpleString()))
    spark.sql(_GRID_CELL.format(cell_size=float(cell_size)))


def statement() -> str:
    return resources.files("zonecast.plans").joinpath("sql/demand_features.sql").read_text()


def run_demand_features_sql(
    spark: SparkSession,
    year: int,
    state: str = settings.STATE_CODE,
    cell_size: float = settings.CELL_SIZE,
) -> DataFrame:
    """Run the statement against the catalog tables ``taxi_trips`` and ``zip_areas``."""
    register_containment(spark, spark.table(tables.ZONES_TABLE), state, cell_size)
    start, end = demand.period(year)
    fmt = "%Y-%m-%d %H:%M:%S"
    args = {
        "start": start.strftime(fmt),
        "end": end.strftime(fmt),
        "last_hour": (end - dt.timedelta(hours=1)).strftime(fmt),
    }
    return spark.sql(statement(), args=args)


def demand_features_sql(spark: SparkSession, data_dir: str, year: int = settings.TRAIN_YEAR) -> DataFrame:
    """Register the inputs by name, then run the parameterised feature statement."""
    tables.register_inputs(spark, data_dir)
    return run_demand_features_sql(spark, year)
