"""Zone boundaries along great circles, and containment called from SQL."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from zonecast.operators import great_circle, spatial
from zonecast.plans import boundaries, catalog_sql, demand
from zonecast.sources import tables

# Made up for the test: a zone with edges of ten degrees, its southern neighbour, and one in the southern hemisphere.
ZONES = [
    ("00001", "POLYGON((-80 42, -70 42, -70 45, -80 45, -80 42))"),
    ("00002", "POLYGON((-80 40, -70 41, -70 42, -80 42, -80 40))"),
    ("00003", "POLYGON((10 -42, 20 -41, 20 -40, 10 -40, 10 -42))"),
]


def _arc_latitude(lon, a, b):
    """Latitude at a longitude of the great circle through two points, from the plane that holds them."""
    vectors = [np.array([math.cos(math.radians(y)) * math.cos(math.radians(x)), math.cos(math.radians(y)) * math.sin(math.radians(x)), math.sin(math.radians(y))]) for x, y in (a, b)]
    nx, ny, nz = np.cross(*vectors)
    return math.degrees(math.atan(-(nx * math.cos(math.radians(lon)) + ny * math.sin(math.radians(lon))) / nz))


@pytest.fixture(scope="module")
def zones(spark):
    return spatial.valid_polygons(spark.createDataFrame(ZONES, "zip_code string, zip_code_geom string")).select("zip_code", "parts")


def test_long_edges_bend_only_if_asked(spark, zones):
    top, shared = _arc_latitude(-75, (-80, 45), (-70, 45)), _arc_latitude(-75, (-80, 42), (-70, 42))
    assert top > 45.1
    # A metre is about 0.00001 degrees.
    lats = {"under the arc": top - 1e-5, "over the arc": top + 1e-5, "straight": 44.999, "south": shared - 1e-5, "north": shared + 1e-5}
    points = spark.createDataFrame([(name, -75.0, lat) for name, lat in lats.items()] + [("vertex", -80.0, 42.0)], "name string, pickup_longitude double, pickup_latitude double")

    def found(polygons):
        return {row["name"]: row["matched"] for row in spatial.match_polygons(points, polygons, cell_size=0.5).collect()}

    curved = found(great_circle.follow_great_circles(zones, tolerance_m=0.1))
    assert curved == {"under the arc": ["00001"], "over the arc": [], "straight": ["00001"], "south": ["00002"], "north": ["00001"], "vertex": []}
    assert found(zones) == {"under the arc": [], "over the arc": [], "straight": ["00001"], "south": ["00001"], "north": ["00001"], "vertex": []}


def test_pieces_stay_within_the_tolerance_and_keep_vertices(zones):
    split = {row.zip_code: row.parts[0][0] for row in great_circle.follow_great_circles(zones, tolerance_m=0.1).collect()}
    for zip_code, wkt in ZONES:
        corners = [tuple(map(float, pair.split())) for pair in wkt[9:-2].split(", ")]
        ring = [(point.lon, point.lat) for point in split[zip_code]]
        at = [ring.index(corner) for corner in corners[:-1]] + [len(ring) - 1]
        assert at == sorted(at) and ring[-1] == corners[-1]
        for a, b, first, last in zip(corners, corners[1:], at, at[1:]):
            if a[0] == b[0]:
                assert last == first + 1
                continue
            for (x1, y1), (x2, y2) in zip(ring[first:last], ring[first + 1 : last + 1]):
                gap = abs(_arc_latitude((x1 + x2) / 2, a, b) - (y1 + y2) / 2)
                assert math.radians(gap) * great_circle.EARTH_RADIUS_M < 0.11
    # Neighbours get the same points on a shared edge.
    on_border = [{(p.lon, p.lat) for p in split[code] if 42 <= p.lat < 42.2} for code in ("00001", "00002")]
    assert len(on_border[0]) > 100 and on_border[0] == on_border[1]


def test_widest_gap(zones):
    got = {row.zip_code: row.max_gap_m for row in great_circle.widest_gaps(zones).collect()}
    for zip_code, wkt in ZONES:
        corners = [tuple(map(float, pair.split())) for pair in wkt[9:-2].split(", ")]
        widest = max(
            abs(_arc_latitude(x, a, b) - (a[1] + (b[1] - a[1]) * (x - a[0]) / (b[0] - a[0])))
            for a, b in zip(corners, corners[1:]) if a[0] != b[0]
            for x in np.linspace(a[0], b[0], 2001)
        )
        assert got[zip_code] == pytest.approx(math.radians(widest) * great_circle.EARTH_RADIUS_M, rel=1e-6)


def test_effect_adds_up(spark, small_dir):
    rows = boundaries.curved_boundary_effect(spark, small_dir).collect()
    straight = demand.trip_zone_assignment(spark, small_dir).groupBy("zip_code").count().collect()
    assert {row.zip_code: row.straight_cnt for row in rows if row.straight_cnt} == {row.zip_code: row["count"] for row in straight}
    assert all(row.curved_cnt == row.straight_cnt + row.gained - row.lost and row.max_gap_m > 0 for row in rows)
    assert len(rows) == tables.read_zones(spark, small_dir).where("state_code = 'NY'").count()


def test_sql_finds_the_zones_of_points(spark, small_dir):
    tables.register_inputs(spark, small_dir)
    want = demand.trip_zone_assignment(spark, small_dir).select("trip_id", "zip_code")
    want.count()
    built = len(spatial._BUILT)
    catalog_sql.register_containment(spark, spark.table("zip_areas"))
    assert len(spatial._BUILT) == built
    got = spark.sql("""
        SELECT t.trip_id, zones_at(c.zones, t.pickup_longitude, t.pickup_latitude) AS zones
        FROM taxi_trips t JOIN zone_cells c ON c.cx = grid_cell(t.pickup_longitude) AND c.cy = grid_cell(t.pickup_latitude)
        WHERE t.pickup_datetime >= TIMESTAMP_NTZ '2015-01-01' AND t.pickup_datetime < TIMESTAMP_NTZ '2015-04-01'
    """).select("trip_id", F.explode("zones").alias("zip_code"))
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()

