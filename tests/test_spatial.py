"""Point-in-polygon join: hand-written boundary cases and a brute-force comparison."""

import random
import re

import duckdb
from pyspark.sql import functions as F

from zonecast.operators import panel, spatial
from zonecast.plans import demand

ZONES = [
    ("A", "POLYGON((0 0,4 0,4 4,0 4,0 0),(1 1,1 2,2 2,2 1,1 1))"),
    ("B", "POLYGON ((4 0, 4 4, 8 4, 8 0, 4 0))"),
    ("C", "MULTIPOLYGON(((3 3,5 3,5 5,3 5,3 3)),((10 10,11 10,11 11,10 11,10 10)))"),
]

POINTS = [
    (1, 0.5, 0.5, ["A"]),  # interior
    (2, 0.5, 1.0, ["A"]),  # ray runs along a hole edge
    (3, 1.5, 1.5, []),  # in the hole
    (4, 1.0, 1.5, []),  # on the hole's edge
    (5, 4.0, 2.0, []),  # on the edge A and B share
    (6, 0.0, 0.0, []),  # on a vertex
    (7, 3.5, 3.5, ["A", "C"]),  # overlap
    (8, 10.5, 10.5, ["C"]),  # second part of a multipolygon
    (9, None, 1.0, []),  # missing longitude
    (10, 6.0, 2.0, ["B"]),
    (11, 12.0, 2.0, []),  # outside everything
]


def _points(spark):
    return spark.createDataFrame(
        [(i, x, y) for i, x, y, _ in POINTS], "trip_id bigint, pickup_longitude double, pickup_latitude double"
    )


def _zones(spark):
    return spark.createDataFrame(ZONES, "zip_code string, zip_code_geom string")


def test_boundary_cases(spark):
    polys = spatial.valid_polygons(_zones(spark))
    for cell in (0.5, 1.0, 3.0):
        got = spatial.match_polygons(_points(spark), polys, cell_size=cell).collect()
        assert {r.trip_id: list(r.matched) for r in got} == {i: z for i, _, _, z in POINTS}


def test_inner_assignment_repeats_overlaps(spark):
    polys = spatial.valid_polygons(_zones(spark))
    rows = spatial.assign_to_polygons(_points(spark), polys, cell_size=1.0).collect()
    assert sorted((r.trip_id, r.zip_code) for r in rows) == sorted(
        (i, z) for i, _, _, zs in POINTS for z in zs
    )


def _parse(wkt):
    body = re.sub(r"^\s*[A-Za-z]+\s*", "", wkt)
    parts = []
    for part in re.findall(r"\(\s*\([^()]*\)(?:\s*,\s*\([^()]*\))*\s*\)", body):
        parts.append(
            [[tuple(map(float, p.split())) for p in ring.split(",")] for ring in re.findall(r"\(([^()]*)\)", part)]
        )
    return parts


def _inside(parts, x, y):
    hit = False
    for rings in parts:
        parity = 0
        for ring in rings:
            for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
                c = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
                if c == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
                    return False
                if (y1 > y) != (y2 > y) and ((c > 0) if y2 > y1 else (c < 0)):
                    parity ^= 1
        hit = hit or parity == 1
    return hit


def test_matches_brute_force_on_the_small_tables(spark, small_dir):
    got = sorted(
        (r.trip_id, r.pickup_datetime, r.zip_code)
        for r in demand.trip_zone_assignment(spark, small_dir, 2015).collect()
    )
    con = duckdb.connect()
    trips = con.sql(
        f"""select trip_id, pickup_datetime, pickup_longitude, pickup_latitude
            from '{small_dir}/taxi_trips.parquet'
            where pickup_datetime >= '2015-01-01' and pickup_datetime < '2015-04-01'
              and pickup_latitude between -90 and 90 and pickup_longitude is not null"""
    ).fetchall()
    zones = con.sql(f"select zip_code, zip_code_geom from '{small_dir}/zip_areas.parquet' where state_code='NY'").fetchall()
    parsed = [(z, _parse(g)) for z, g in zones]
    expected = sorted((t, ts, z) for t, ts, x, y in trips for z, p in parsed if _inside(p, x, y))
    assert got == expected


def test_result_does_not_depend_on_cell_size(spark, small_dir):
    from zonecast.sources import tables

    trips = tables.read_trips(spark, small_dir)
    zones = tables.read_zones(spark, small_dir)
    a = demand.assign(trips, zones, 2016, cell_size=0.01).select("trip_id", "zip_code")
    b = demand.assign(trips, zones, 2016, cell_size=0.037).select("trip_id", "zip_code")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_plan_broadcasts_cells_and_keeps_trips_unshuffled(spark, small_dir):
    plan = panel.hourly_counts(demand.trip_zone_assignment(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_geometry_problems_are_reported(spark):
    # Made-up broken boundaries for the validator.
    bad = spark.createDataFrame(
        [
            ("00001", "POLYGON((0 0,1 0,1 1,0 0))"),
            ("00002", "POLYGON((0 0,1 0,1 1,0 1))"),
            ("00003", "POLYGON((0 0,1 0,0 0))"),
            ("00004", "POLYGON((0 0,200 0,1 1,0 0))"),
            ("00005", "LINESTRING(0 0,1 1)"),
            ("00006", "POLYGON((0 0,1 x,1 1,0 0))"),
            ("00007", "POLYGON((0 0, 1 0, 1 1, 0 0))"),
        ],
        "zip_code string, zip_code_geom string",
    )
    got = {(r.zip_code, r.problem) for r in spatial.geometry_problems(bad).collect()}
    assert got == {
        ("00002", "open_ring"),
        ("00003", "short_ring"),
        ("00004", "bad_coordinate"),
        ("00005", "unparsable"),
        ("00006", "unparsable"),
    }
    assert {r.zip_code for r in spatial.valid_polygons(bad).collect()} == {"00001", "00007"}


def test_wkt_round_trip(spark, small_dir):
    from zonecast.functions import geometry
    from zonecast.sources import tables

    parsed = spatial.parse_polygons(tables.read_zones(spark, small_dir))
    again = parsed.select("zip_code", "parts", geometry.parse_parts(geometry.parts_to_wkt(F.col("parts"))).alias("p2"))
    assert again.where(~F.col("parts").eqNullSafe(F.col("p2"))).count() == 0


def test_points_and_centres_on_edges_and_vertices(spark):
    # Made-up polygons on a coarse lattice: their vertices fall on cell borders and cell centres, and many points on edges.
    draw = random.Random(17)
    zones = []
    for i in range(40):
        parts = []
        for _ in range(draw.randint(1, 2)):
            ring = [(draw.randint(0, 12) / 2, draw.randint(0, 12) / 2) for _ in range(draw.randint(3, 9))]
            parts.append("((" + ", ".join(f"{x} {y}" for x, y in [*ring, ring[0]]) + "))")
        zones.append((f"{i:05}", f"MULTIPOLYGON({', '.join(parts)})"))
    places = [(x / 4, y / 4) for x in range(-1, 26) for y in range(-1, 26)] + [(draw.uniform(0, 6), draw.uniform(0, 6)) for _ in range(500)]
    points = spark.createDataFrame([(i, *place) for i, place in enumerate(places)], "trip_id bigint, pickup_longitude double, pickup_latitude double")
    polygons = spatial.valid_polygons(spark.createDataFrame(zones, "zip_code string, zip_code_geom string"))
    parsed = [(zip_code, _parse(wkt)) for zip_code, wkt in zones]
    want = {i: [zip_code for zip_code, parts in parsed if _inside(parts, *place)] for i, place in enumerate(places)}
    for cell_size in (0.5, 1.0, 0.3):
        got = spatial.match_polygons(points, polygons, cell_size=cell_size).collect()
        assert {row.trip_id: list(row.matched) for row in got} == want
    edges_held = spatial.indexed_cells(polygons, 0.3)[0].select(F.max(F.size(F.flatten(F.col("zones")[0]["edges"])))).first()[0]
    assert edges_held < max(sum(len(ring) for part in parts for ring in part) for _, parts in parsed)
