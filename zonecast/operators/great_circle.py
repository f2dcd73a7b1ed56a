"""Boundaries whose edges follow great circles instead of straight lines on the map.

The containment test knows straight edges only.  An edge along a great circle is
therefore split into straight pieces, so short that none leaves the arc by more than a
tolerance.  Neighbouring zones share their edges in opposite directions; pieces are
always laid out from the western end, so both get the same ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.operators import spatial

EARTH_RADIUS_M = 6_371_000.0
#: How far a piece may lie from its arc.
TOLERANCE_M = 0.0005


def _arc(west: Column, east: Column, span: Column, along: Column) -> tuple[Column, Column]:
    """Tangent of the arc's latitude ``along`` radians of longitude from its western end, and its slope.

    ``west`` and ``east`` are the tangents of the end latitudes, ``span`` is the
    longitude between them.
    """
    rest, whole = span - along, F.sin(span)
    return (west * F.sin(rest) + east * F.sin(along)) / whole, (east * F.cos(along) - west * F.cos(rest)) / whole


def _split_edge(start: Column, end: Column, tolerance_m: float) -> Column:
    """The points of an edge from its start up to, but excluding, its end."""
    span = F.radians(F.abs(end["lon"] - start["lon"]))
    rise = F.radians(F.abs(end["lat"] - start["lat"]))
    steepest = F.tan(F.radians(F.greatest(F.abs(start["lat"]), F.abs(end["lat"]))))
    # An eighth of the squared length times the arc's greatest curvature bounds the gap of a single piece.
    gap = (span * span / 2 + 2 * steepest * rise * rise) * (EARTH_RADIUS_M / 8)
    pieces = F.when((span > 0) & (F.abs(start["lat"]) < 90) & (F.abs(end["lat"]) < 90), F.greatest(F.lit(1), F.ceil(F.sqrt(gap / tolerance_m)).cast("int"))).otherwise(F.lit(1))
    eastward = start["lon"] < end["lon"]
    west, east = (F.when(eastward, a).otherwise(b) for a, b in ((start, end), (end, start)))

    def point(step: Column) -> Column:
        part = F.when(eastward, step).otherwise(pieces - step) / pieces
        tangent, _ = _arc(F.tan(F.radians(west["lat"])), F.tan(F.radians(east["lat"])), span, span * part)
        between = F.struct((west["lon"] + (east["lon"] - west["lon"]) * part).alias("lon"), F.degrees(F.atan(tangent)).alias("lat"))
        return F.when(step == 0, start).otherwise(between)

    return F.transform(F.sequence(F.lit(0), pieces - 1), point)


def follow_great_circles(polygons: DataFrame, tolerance_m: float = TOLERANCE_M) -> DataFrame:
    """The polygons with the edges of their ``parts`` drawn as the shorter great-circle arcs.

    Vertices stay where they are.  Polygons that reach a pole or cross longitude
    180 aren't supported.
    """

    def ring(points: Column) -> Column:
        last = F.size(points) - 1
        edges = F.transform(F.sequence(F.lit(0), last - 1), lambda i: _split_edge(F.get(points, i), F.get(points, i + 1), tolerance_m))
        return F.when(last > 0, F.concat(F.flatten(edges), F.array(F.get(points, last)))).otherwise(points)

    return polygons.withColumn("parts", F.transform("parts", lambda rings: F.transform(rings, ring)))


def _gap_m(start: float) -> Column:
    """Greatest north-south distance between an edge's arc and its straight line, searched from a share of its length.

    The distance is greatest where both have the same slope, which Newton's method finds.
    """
    eastward = F.col("x1") < F.col("x2")
    first, last = (F.radians(F.when(eastward, F.col(a)).otherwise(F.col(b))) for a, b in (("y1", "y2"), ("y2", "y1")))
    west, east = F.tan(first), F.tan(last)
    # NULL for edges along a meridian, which are arcs themselves.
    span = F.when(F.col("x1") != F.col("x2"), F.radians(F.abs(F.col("x2") - F.col("x1"))))
    slope = (last - first) / span

    def closer(along: Column, _: Column) -> Column:
        tangent, rise = _arc(west, east, span, along)
        steep = rise / (1 + tangent * tangent)
        bend = -tangent / (1 + tangent * tangent) - 2 * tangent * steep * steep
        return F.least(span, F.greatest(F.lit(0.0), along - F.coalesce(F.try_divide(steep - slope, bend), F.lit(0.0))))

    widest = F.aggregate(F.sequence(F.lit(1), F.lit(6)), span * start, closer)
    gap = F.transform(F.array(widest), lambda along: F.abs(F.atan(_arc(west, east, span, along)[0]) - first - slope * along))
    return F.coalesce(gap[0], F.lit(0.0)) * EARTH_RADIUS_M


def widest_gaps(polygons: DataFrame, key: str = "zip_code") -> DataFrame:
    """``key`` and ``max_gap_m``: how far the great-circle edges of each polygon leave its straight ones, in metres."""
    # An edge across the equator bends both ways, so the search starts on both sides of its middle.
    gaps = spatial.polygon_edges(polygons, key).select(key, F.greatest(_gap_m(0.25), _gap_m(0.75)).alias("gap"))
    return gaps.groupBy(key).agg(F.max("gap").alias("max_gap_m"))
