"""Zone-hour counts that are kept between runs and only extended by new trip files.

The counts of each delivery, the files that one run found new, are stored by
themselves, together with the list of its files.  A run compares the trip folder with
these lists.  Files that no list has are scanned and become a new delivery; the counts
of all deliveries are then added up.  If a file was changed or removed, its delivery no
longer counts, and the delivery's other files are scanned again.

The counts depend on the zones as well, so other boundaries start anew.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast import schemas, settings, workspace
from zonecast.operators import panel, spatial, trips
from zonecast.plans import zones as zone_plans
from zonecast.sources import tables

_FILES = "path string, size long, modified timestamp, delivery string"
_COUNTS = "zip_code string, pickup_hour timestamp_ntz, cnt long, delivery string"
_FILE = ["path", "size", "modified"]


def present_files(spark: SparkSession, location: str) -> DataFrame:
    """``path``, ``size`` and ``modified`` of each file of a table."""
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(location)
    return listed.select("path", F.col("length").alias("size"), F.col("modificationTime").alias("modified"))


def _add_delivery(trip_rows: DataFrame, files: DataFrame, zones: DataFrame, place: str) -> None:
    """Count the trips of some files and store the counts, then the list of files that makes them valid."""
    delivery = uuid.uuid4().hex[:12]
    valid = trip_rows.where(F.col("pickup_latitude").between(-90.0, 90.0)).select(trips.TIME_COL, trips.LON_COL, trips.LAT_COL)
    counts = panel.hourly_counts(spatial.assign_to_polygons(valid, zones))
    counts.write.parquet(f"{place}/counts/delivery={delivery}")
    files.write.parquet(f"{place}/files/delivery={delivery}")


def zone_hour_counts(spark: SparkSession, data_dir: str, state: str = settings.STATE_CODE) -> DataFrame:
    """(zip_code, pickup_hour, cnt) over all trips with a valid latitude, whatever their year.

    Scans only files that no earlier run has counted.  The first run reads the
    folder as a whole; later ones name the new files.
    """
    boundaries = workspace.files_id(spark, [tables.table_path(data_dir, tables.ZONES_TABLE)])
    place = workspace.path(spark, "zone_hour_counts", workspace.folder_id(data_dir), f"{state}-{boundaries}")
    location = tables.table_path(data_dir, tables.TRIPS_TABLE)
    present = workspace.cut_lineage(present_files(spark, location), "trip_files")
    zones = zone_plans.state_polygons(tables.read_zones(spark, data_dir), state)

    known = workspace.read_if_written(spark, _FILES, f"{place}/files")
    if known is None:
        _add_delivery(tables.read_trips(spark, data_dir), present, zones, place)
    else:
        new = present.join(_intact(known, present), _FILE, "left_anti")
        paths = [row.path for row in new.select("path").collect()]
        if paths:
            _add_delivery(spark.read.schema(schemas.TRIPS).parquet(*paths), new, zones, place)
    deliveries = _intact(spark.read.schema(_FILES).parquet(f"{place}/files"), present).select("delivery").distinct()
    counts = spark.read.schema(_COUNTS).parquet(f"{place}/counts").join(F.broadcast(deliveries), "delivery")
    return counts.groupBy("zip_code", "pickup_hour").agg(F.sum("cnt").alias("cnt"))


def _intact(known: DataFrame, present: DataFrame) -> DataFrame:
    """Known files of the deliveries whose files are all still there, unchanged."""
    broken = known.join(present, _FILE, "left_anti").select("delivery").distinct()
    return known.join(broken, "delivery", "left_anti")
