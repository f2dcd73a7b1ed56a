"""What it changes to draw zone boundaries along great circles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast import settings, workspace
from zonecast.operators import great_circle, spatial
from zonecast.plans import demand, zones
from zonecast.sources import ingest, tables


def curved_boundary_effect(spark: SparkSession, data_dir: str, year: int = settings.TRAIN_YEAR) -> DataFrame:
    """Per zone: pickups inside by straight and by great-circle edges, those gained and lost, and the widest gap.

    Both tests run in one pass over the year's trips, and only counts are shuffled.
    """
    straight = workspace.cut_lineage(zones.state_polygons(tables.read_zones(spark, data_dir)).select("zip_code", "parts"), "zones")
    curved = workspace.cut_lineage(great_circle.follow_great_circles(straight), "curved_zones")
    points = ingest.period_trips(spark, data_dir, *demand.period(year)).select("pickup_longitude", "pickup_latitude")
    tested = spatial.match_polygons(spatial.match_polygons(points, straight, out="straight"), curved, out="curved")
    # Most pickups lie in the same zones by both rules, so these are counted together.
    sides = tested.groupBy("straight", "curved").agg(F.count("*").alias("n"))
    inside = [F.array_contains(rule, F.col("zip_code")) for rule in ("straight", "curved")]
    per_zone = sides.select("*", F.explode(F.array_union("straight", "curved")).alias("zip_code")).groupBy("zip_code").agg(
        *(F.sum(F.when(held, F.col("n")).otherwise(0)).alias(name) for name, held in {
            "straight_cnt": inside[0], "curved_cnt": inside[1], "gained": ~inside[0], "lost": ~inside[1],
        }.items())
    )
    counts = ["straight_cnt", "curved_cnt", "gained", "lost"]
    return great_circle.widest_gaps(straight).join(per_zone, "zip_code", "left").select(
        "zip_code", *(F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in counts), "max_gap_m"
    )
