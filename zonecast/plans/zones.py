"""Zone boundary jobs: parse once, describe, validate and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast import settings, workspace
from zonecast.operators import spatial
from zonecast.sources import tables

PARTS_TYPE = "array<array<array<struct<lon:double,lat:double>>>>"


def state_polygons(zones: DataFrame, state: str = settings.STATE_CODE) -> DataFrame:
    """Zones of one state whose boundaries pass validation, parsed for the spatial join."""
    return spatial.valid_polygons(zones.where(F.col("state_code") == state).select("zip_code", "zip_code_geom"))


def zone_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every boundary into typed coordinate arrays and write the parsed zone table.

    Fails, naming the zip codes, when a boundary is not a POLYGON or
    MULTIPOLYGON.  The zone table is small and fixed in size, so listing the
    offending codes on the driver is bounded.
    """
    parsed = spatial.parse_polygons(tables.read_zones(spark, data_dir)).select(
        "zip_code", "state_code", F.col("parts").cast(PARTS_TYPE).alias("parts")
    )
    bad = [r.zip_code for r in parsed.where(F.col("parts").isNull()).select("zip_code").collect()]
    if bad:
        raise ValueError(f"zone boundaries that are not POLYGON or MULTIPOLYGON: {', '.join(map(str, bad))}")
    out_dir = workspace.path(spark, "zone_polygons", workspace.folder_id(data_dir))
    parsed.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def zone_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parts, holes, vertices (closing repeats left out) and bounding box of every boundary."""
    parsed = spatial.parse_polygons(tables.read_zones(spark, data_dir))
    rings = F.flatten("parts")
    points = F.flatten(rings)

    def distinct_vertices(r):
        closed = (F.get(r, 0)["lon"] == F.element_at(r, -1)["lon"]) & (F.get(r, 0)["lat"] == F.element_at(r, -1)["lat"])
        return F.size(r) - F.when((F.size(r) > 1) & closed, 1).otherwise(0)

    return parsed.select(
        "zip_code",
        "state_code",
        F.size("parts").cast("bigint").alias("n_parts"),
        F.aggregate("parts", F.lit(0).cast("bigint"), lambda acc, p: acc + F.size(p) - 1).alias("n_holes"),
        F.aggregate(rings, F.lit(0).cast("bigint"), lambda acc, r: acc + distinct_vertices(r)).alias("n_vertices"),
        F.array_min(F.transform(points, lambda p: p["lon"])).alias("min_lon"),
        F.array_max(F.transform(points, lambda p: p["lon"])).alias("max_lon"),
        F.array_min(F.transform(points, lambda p: p["lat"])).alias("min_lat"),
        F.array_max(F.transform(points, lambda p: p["lat"])).alias("max_lat"),
    )


def zone_geometry_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List (zip_code, problem) for unusable boundaries and quarantine them from the join table.

    Writes two tables: the clean zones that joins use, and the quarantined
    zones with their problems.
    """
    zones = tables.read_zones(spark, data_dir)
    problems = spatial.geometry_problems(zones)
    problems.write.mode("overwrite").parquet(workspace.path(spark, "zone_quarantine", workspace.folder_id(data_dir)))
    written = spark.read.parquet(workspace.path(spark, "zone_quarantine", workspace.folder_id(data_dir)))
    clean = zones.join(F.broadcast(written.select("zip_code").distinct()), "zip_code", "left_anti")
    clean.write.mode("overwrite").parquet(workspace.path(spark, "zones_clean", workspace.folder_id(data_dir)))
    return written
