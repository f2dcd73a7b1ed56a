"""Point-in-polygon join of pickups to zone polygons.

Spark has no containment predicate and a bare theta join would be a nested
loop, so the join is indexed with a uniform grid:

1. Each polygon is split into straight edges tagged with their part number.
2. Every grid cell inside a polygon's bounding box becomes one row of a cell
   table.  A cell that no edge reaches lies inside or outside as a whole, so
   its centre decides for all its points; outside cells are left out.
3. Any other cell keeps the edges that reach it.  What lies further east
   matters to an eastward ray only by its parity, which changes at few
   latitudes within the cell: one vertical step each stands for all of it.
4. A point gets exactly one cell, so the join is an equi-join on the cell and
   produces no duplicate pairs.  The cell table depends only on the polygons,
   not on the trips, and is broadcast when its measured size allows; points
   are never shuffled.
5. The surviving pairs are tested with an eastward ray: per part, the parity
   of crossed edges says inside or outside, and the point counts as contained
   when it is inside some part and lies on no edge.  The test uses the sign of
   a cross product, so there is no division, and runs as JVM higher-order
   functions, not Python.

Edges are straight lines on the plane.  A point on an edge or vertex is not
contained; a point inside two polygons matches both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast import settings, workspace
from zonecast.functions import geometry

# Upper bound, in bytes, on the cell table before it is shipped to every executor.
BROADCAST_LIMIT_BYTES = 256 * 1024 * 1024
# Estimated bytes per cell row and per edge inside it (unsafe-row sizes, rounded up).
_CELL_ROW_BYTES = 64
_EDGE_BYTES = 96
#: Tasks that parse a zone table, which often is a single small file.
ZONE_TASKS = 32


def parse_polygons(zones: DataFrame, geom_col: str = "zip_code_geom") -> DataFrame:
    """Add ``parts`` (parts -> rings -> points) parsed from the WKT column.

    Exploding a one-element array keeps the optimizer from copying the costly
    expressions to each place that uses their result.
    """
    once = lambda column: F.explode(F.array(column))
    zones = zones.drop("parts")
    tokens = zones.select("*", once(geometry.parse_tokens(F.col(geom_col))).alias("_tokens"))
    return tokens.select(*zones.columns, once(geometry.parse_parts(F.col(geom_col), F.col("_tokens"))).alias("parts"))


def problem_list(parts: Column) -> Column:
    """Array of the geometry problems of one parsed polygon (empty when usable)."""
    rings = F.flatten(parts)
    points = F.flatten(rings)
    checks = F.array(
        F.when(parts.isNull(), F.lit("unparsable")),
        F.when(
            F.exists(
                rings,
                lambda r: (F.get(r, 0)["lon"] != F.get(r, F.size(r) - 1)["lon"])
                | (F.get(r, 0)["lat"] != F.get(r, F.size(r) - 1)["lat"]),
            ),
            F.lit("open_ring"),
        ),
        F.when(F.exists(rings, lambda r: F.size(r) < 4), F.lit("short_ring")),
        F.when(
            F.exists(
                points,
                lambda p: p["lon"].isNull()
                | p["lat"].isNull()
                | ~p["lon"].between(-180.0, 180.0)
                | ~p["lat"].between(-90.0, 90.0),
            ),
            F.lit("bad_coordinate"),
        ),
    )
    return F.filter(checks, lambda c: c.isNotNull())


def geometry_problems(zones: DataFrame, key: str = "zip_code", geom_col: str = "zip_code_geom") -> DataFrame:
    """One row per (key, problem) for polygons that cannot serve containment tests.

    Problems: ``unparsable`` (not POLYGON/MULTIPOLYGON with numeric pairs),
    ``open_ring`` (last point differs from the first), ``short_ring`` (fewer
    than 4 points) and ``bad_coordinate`` (longitude outside [-180, 180] or
    latitude outside [-90, 90]).
    """
    parsed = parse_polygons(zones.select(key, geom_col), geom_col)
    return parsed.select(key, F.explode(problem_list(F.col("parts"))).alias("problem"))


def valid_polygons(zones: DataFrame, key: str = "zip_code", geom_col: str = "zip_code_geom") -> DataFrame:
    """Zones whose geometry passes every check, with ``parts`` parsed (checked row by row).

    A zone table is small but parsing is costly per row, so it is spread
    over the cluster's cores first.
    """
    parsed = parse_polygons(zones.repartition(ZONE_TASKS), geom_col)
    return parsed.where(F.size(problem_list(F.col("parts"))) == 0)


def polygon_edges(polygons: DataFrame, *keys: str) -> DataFrame:
    """One row per polygon edge: (the keys, part, x1, y1, x2, y2); rings are closed if needed."""
    by_part = polygons.select(*keys, F.posexplode("parts").alias("part", "rings"))
    by_ring = by_part.select(*keys, "part", F.explode("rings").alias("ring"))
    closed = F.when(
        (F.col("ring")[0]["lon"] != F.element_at("ring", -1)["lon"])
        | (F.col("ring")[0]["lat"] != F.element_at("ring", -1)["lat"]),
        F.concat(F.col("ring"), F.array(F.col("ring")[0])),
    ).otherwise(F.col("ring"))
    edges = F.transform(
        F.sequence(F.lit(0), F.size(closed) - 2),
        lambda i: F.struct(
            closed[i]["lon"].alias("x1"),
            closed[i]["lat"].alias("y1"),
            closed[i + 1]["lon"].alias("x2"),
            closed[i + 1]["lat"].alias("y2"),
        ),
    )
    return (
        by_ring.where(F.size("ring") >= 2)
        .select(*keys, "part", F.explode(edges).alias("e"))
        .select(*keys, "part", "e.x1", "e.y1", "e.x2", "e.y2")
    )


def _cell(value: Column, cell_size: float) -> Column:
    return F.floor(value / F.lit(cell_size)).cast("bigint")


def _odd_ones(values: Column) -> Column:
    """The values that a sorted array holds an odd number of times."""

    def pair_off(kept: Column, value: Column) -> Column:
        last = F.size(kept) - 1
        return F.when(F.get(kept, last) == value, F.slice(kept, F.lit(1), last)).otherwise(F.concat(kept, F.array(value)))

    return F.aggregate(values, F.array().cast("array<double>"), pair_off)


def cell_index(polygons: DataFrame, cell_size: float = settings.CELL_SIZE, key: str = "zip_code") -> DataFrame:
    """Grid cell table: one row per cell that can hold an inside point.

    Columns: ``cx``, ``cy`` and ``zones``, an array of ``struct<key, inside,
    edges>`` for the polygons that the cell meets.  ``inside`` cells lie inside as
    a whole and have no edges.  The others have, per part, the edges whose
    bounding box reaches the cell, and steps for the edges further east.

    An edge matters to the cells of its latitude rows from the polygon's western
    bound to the edge's eastern end, so it is expanded straight to those; one
    shuffle then groups them.  The table's size depends only on the polygons and
    the cell size.
    """
    west = _cell(F.array_min(F.transform(F.flatten(F.flatten("parts")), lambda p: p["lon"])), cell_size)
    edges = polygon_edges(polygons.select(key, "parts", west.alias("cx0")), key, "cx0")
    rows = F.sequence(_cell(F.least("y1", "y2"), cell_size), _cell(F.greatest("y1", "y2"), cell_size))
    reach = [_cell(end("x1", "x2"), cell_size).alias(name) for name, end in (("near_cx", F.least), ("east_cx", F.greatest))]
    banded = edges.select(key, "part", "cx0", F.explode(rows).alias("cy"), *reach, edge_terms().alias("edge"))
    # Latitudes a little beyond the cell's own, so that rounding leaves no point of the cell out.
    bottom, top = ((F.col("cy") + F.lit(part)) * F.lit(cell_size) for part in (-0.001, 1.001))
    ends = F.array(F.greatest("edge.ymin", bottom), F.least("edge.ymax", top)).alias("ends")
    expanded = banded.select(key, "part", "cy", "near_cx", "edge", ends, F.explode(F.sequence("cx0", "east_cx")).alias("cx"))
    near = F.col("cx") >= F.col("near_cx")
    per_part = (
        expanded.repartition("cx", "cy")
        .groupBy("cx", "cy", key, "part")
        .agg(F.collect_list(F.when(near, F.col("edge"))).alias("near"), F.array_sort(F.flatten(F.collect_list(F.when(~near, F.col("ends"))))).alias("ends"))
        .withColumn("steps", F.filter(_odd_ones(F.col("ends")), lambda latitude: latitude < top))
        .select("cx", "cy", key, (F.size("near") > 0).alias("reached"), F.concat("near", F.transform("steps", _step_at)).alias("edges"))
    )
    per_zone = per_part.groupBy("cx", "cy", key).agg(F.max("reached").alias("reached"), F.collect_list("edges").alias("edges"))
    centre = [(F.col(axis) + F.lit(0.5)) * F.lit(cell_size) for axis in ("cx", "cy")]
    met = per_zone.where(F.col("reached") | contains(F.col("edges"), *centre))
    entry = F.struct(key, (~F.col("reached")).alias("inside"), F.when(F.col("reached"), F.col("edges")).otherwise(F.slice("edges", 1, 0)).alias("edges"))
    return met.groupBy("cx", "cy").agg(F.sort_array(F.collect_list(entry)).alias("zones"))


def cell_table_bytes(cells: DataFrame) -> int:
    """Estimated in-memory size of a cell table, measured with one small aggregate."""
    row = cells.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.aggregate("zones", F.lit(0), lambda acc, z: acc + F.size(F.flatten(z["edges"])) + 1)).alias("e"),
    ).first()
    return int(row["n"] or 0) * _CELL_ROW_BYTES + int(row["e"] or 0) * _EDGE_BYTES


# Bits of a part's containment state: whether an odd number of edges was crossed, and whether the point is on an edge.
_ODD = 1
_ON_EDGE = 2


def edge_terms() -> Column:
    """Per-edge terms precomputed once, so the per-point test is a handful of operations.

    ``sgn`` is +1 for an edge going north and -1 otherwise: a point lies west
    of a northbound edge (the eastward ray crosses it) when the cross product
    is positive, and west of a southbound one when it is negative.
    """
    x1, y1, x2, y2 = F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")
    return F.struct(
        x1.alias("x1"),
        y1.alias("y1"),
        (x2 - x1).alias("dx"),
        (y2 - y1).alias("dy"),
        F.when(y2 > y1, F.lit(1.0)).otherwise(F.lit(-1.0)).alias("sgn"),
        F.least(x1, x2).alias("xmin"),
        F.greatest(x1, x2).alias("xmax"),
        F.least(y1, y2).alias("ymin"),
        F.greatest(y1, y2).alias("ymax"),
    )


#: A longitude east of every point.
_FAR_EAST = 400.0


def _step_at(latitude: Column) -> Column:
    """A vertical edge in the far east, crossed by the rays of all points from a latitude on."""
    terms = {"x1": _FAR_EAST, "y1": latitude, "dx": 0.0, "dy": 1.0, "sgn": 1.0, "xmin": _FAR_EAST, "xmax": _FAR_EAST, "ymin": latitude, "ymax": _FAR_EAST}
    return F.struct(*((F.lit(value) if isinstance(value, float) else value).alias(name) for name, value in terms.items()))


def contains(edges: Column, lon: Column, lat: Column) -> Column:
    """True when the point lies strictly inside some part described by ``edges``, an array per part.

    One pass over the edges: a crossed edge flips its part's parity, and an
    edge through the point sets the on-edge flag.  The point is contained when
    some part's parity is odd and no flag is set.
    """

    def step(acc: Column, e: Column) -> Column:
        cross = e["dx"] * (lat - e["y1"]) - e["dy"] * (lon - e["x1"])
        crossed = (e["ymin"] <= lat) & (lat < e["ymax"]) & (cross * e["sgn"] > 0.0)
        on_edge = (
            (cross == 0.0) & (lon >= e["xmin"]) & (lon <= e["xmax"]) & (lat >= e["ymin"]) & (lat <= e["ymax"])
        )
        return F.when(crossed, acc.bitwiseXOR(F.lit(_ODD))).when(on_edge, acc.bitwiseOR(F.lit(_ON_EDGE))).otherwise(acc)

    state = F.aggregate(edges, F.lit(0), lambda acc, part: acc.bitwiseOR(F.aggregate(part, F.lit(0), step)))
    return state == _ODD


# Cell tables already built in this process: (polygon plan, (cell size, key, input files), cells, bytes).
_BUILT: list[tuple[DataFrame, tuple[float, str, str], DataFrame, int]] = []


def indexed_cells(polygons: DataFrame, cell_size: float, key: str = "zip_code") -> tuple[DataFrame, int]:
    """The checkpointed cell table of ``polygons`` and its estimated size in bytes.

    The table depends only on the polygons, so it is built once per session
    and polygon plan (compared with ``sameSemantics``) and then reused by
    every job that joins points to the same polygons, until their files change.
    """
    source = polygons.select(key, "parts")
    files = source.inputFiles()
    made_of = (cell_size, key, workspace.files_id(source.sparkSession, files) if files else "")
    for plan, own, cells, nbytes in _BUILT:
        if (
            own == made_of
            and plan.sparkSession is source.sparkSession
            and plan.sameSemantics(source)
        ):
            return cells, nbytes
    cells = workspace.cut_lineage(cell_index(source, cell_size, key))
    nbytes = cell_table_bytes(cells)
    _BUILT.append((source, made_of, cells, nbytes))
    return cells, nbytes


def match_polygons(
    points: DataFrame,
    polygons: DataFrame,
    lon: str = "pickup_longitude",
    lat: str = "pickup_latitude",
    cell_size: float = settings.CELL_SIZE,
    key: str = "zip_code",
    out: str = "matched",
    broadcast_limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Every point, once, with ``out``: the sorted keys of all polygons strictly containing it.

    ``polygons`` needs ``key`` and parsed ``parts`` (see :func:`valid_polygons`).
    Points keep one row each, so unmatched points (empty array) and points in
    several polygons are found without a shuffle.  The cell table is broadcast
    when its measured size is within ``broadcast_limit_bytes``; otherwise the
    join shuffles on the cell, and adaptive execution splits hot cells.
    """
    cells, cells_bytes = indexed_cells(polygons, cell_size, key)
    x, y = F.col(lon), F.col(lat)
    usable = x.between(-180.0, 180.0) & y.between(-90.0, 90.0)
    located = points.withColumns(
        {"_cx": F.when(usable, _cell(x, cell_size)), "_cy": F.when(usable, _cell(y, cell_size))}
    )
    right = cells.withColumnsRenamed({"cx": "_cx", "cy": "_cy"})
    if cells_bytes <= broadcast_limit_bytes:
        right = F.broadcast(right)
    joined = located.join(right, ["_cx", "_cy"], "left")
    inside = F.filter(F.col("zones"), lambda z: z["inside"] | contains(z["edges"], x, y))
    matched = F.coalesce(F.transform(inside, lambda z: z[key]), F.array().cast("array<string>"))
    return joined.withColumn(out, matched).drop("_cx", "_cy", "zones")


def assign_to_polygons(
    points: DataFrame,
    polygons: DataFrame,
    lon: str = "pickup_longitude",
    lat: str = "pickup_latitude",
    cell_size: float = settings.CELL_SIZE,
    key: str = "zip_code",
    broadcast_limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Pair every point with every polygon that strictly contains it (inner join semantics).

    The result keeps all point columns and adds ``key``.  A point in no
    polygon disappears; a point in two polygons appears twice.
    """
    matched = match_polygons(points, polygons, lon, lat, cell_size, key, "_matched", broadcast_limit_bytes)
    # A plain explode makes the optimizer add a non-empty check on the match
    # array below the projection, which would run the containment test twice;
    # exploding with outer semantics and filtering the generated column does not.
    return (
        matched.withColumn(key, F.explode_outer("_matched"))
        .where(F.col(key).isNotNull())
        .drop("_matched")
    )
