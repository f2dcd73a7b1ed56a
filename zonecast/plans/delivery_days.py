"""Which published counts each day's deliveries revised.

Trip records can arrive days after the pickup, so a day's deliveries change the counts
of earlier hours.  What each delivery date added is stored by itself.  A run compares
the deliveries of each date with a stored mark of them and counts only dates that are
new or have changed, each replacing its own folder, so a repeated run adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonecast import schemas, workspace
from zonecast.sources import tables
from zonecast.streaming import arrivals

_ADDED = "zip_code string, pickup_hour timestamp_ntz, added long, delivery_date date"
_MARKS = "deliveries long, content decimal(38,0), delivery_date date"


def _replace_dates(rows: DataFrame, location: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("delivery_date").parquet(location)


def count_new_dates(spark: SparkSession, data_dir: str, place: str) -> list:
    """Store what each new or changed delivery date adds to the zone-hours; returns these dates."""
    received = spark.read.schema(schemas.ARRIVALS).parquet(tables.table_path(data_dir, tables.ARRIVALS_TABLE))
    dated = received.withColumn("delivery_date", F.to_date("received_at"))
    content = F.sum(F.xxhash64("trip_id", F.col("received_at").cast("string")).cast("decimal(38,0)"))
    marks = workspace.cut_lineage(dated.groupBy("delivery_date").agg(F.count("*").alias("deliveries"), content.alias("content")), "delivery_marks")
    known = workspace.read_if_written(spark, _MARKS, f"{place}/marks")
    new = marks if known is None else marks.join(known, marks.columns, "left_anti")
    # One value per day of deliveries.
    dates = sorted(row.delivery_date for row in new.select("delivery_date").collect())
    if dates:
        fresh = dated.where(F.col("delivery_date").isin(dates)).distinct()
        placed = fresh.join(arrivals.zones_of_trips(spark, data_dir, ids=fresh.select("trip_id")), "trip_id")
        added = placed.groupBy("delivery_date", "zip_code", "pickup_hour").agg(F.count("*").alias("added"))
        # A date without matches gets a row without a zone, so that it replaces what was stored before.
        none = marks.where(F.col("delivery_date").isin(dates)).select("delivery_date", F.lit(None).cast("string"), F.lit(None).cast("timestamp_ntz"), F.lit(0).cast("long"))
        _replace_dates(added.union(none), f"{place}/added")
        # Written last: a run that stops before counts its dates again.
        _replace_dates(marks.where(F.col("delivery_date").isin(dates)), f"{place}/marks")
    return dates


def delivery_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery date and zone-hour: the deliveries that the date added and the count after it."""
    zones = workspace.files_id(spark, [tables.table_path(data_dir, tables.ZONES_TABLE)])
    place = workspace.path(spark, "delivery_days", workspace.folder_id(data_dir), zones)
    count_new_dates(spark, data_dir, place)
    stored = workspace.read_if_written(spark, _ADDED, f"{place}/added")
    added = spark.createDataFrame([], _ADDED) if stored is None else stored.where(F.col("zip_code").isNotNull())
    so_far = Window.partitionBy("zip_code", "pickup_hour").orderBy("delivery_date")
    return added.select("delivery_date", "zip_code", "pickup_hour", "added", F.sum("added").over(so_far).alias("cnt_after"))
