"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast import workspace


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or smaller) neighbours of each node to its smallest neighbour.

    The smallest neighbour is aggregated before the shuffle, so a node with
    very many neighbours costs one row per task.
    """
    near = _both_ways(edges)
    if not larger:
        near = near.where("b < a")
    least = near.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    linked = near.join(least, "a")
    if larger:
        return linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").distinct()
    moved = linked.select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge.

    ``edges`` has integer columns ``a`` and ``b``; the result has ``id`` and
    ``component_id``.  Alternates large-star and small-star steps, which end in
    one star per component after a number of steps that is logarithmic in the
    graph's size.  Each step is written to the shared folder.
    """
    links = workspace.cut_lineage(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
        links = workspace.cut_lineage(_to_smallest(_to_smallest(links, larger=True), larger=False), "links")
    own = links.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(own)
