"""Provisional counts against a plain count, however the deliveries are split."""

import datetime as dt
import os
import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from zonecast.plans import demand
from zonecast.sources import tables
from zonecast.streaming import arrivals


def _expected(spark, data_dir, grace):
    """(zip_code, pickup_hour): on-time and late deliveries, counted one by one."""
    zones = {}
    for year in (2015, 2016):
        for trip_id, pickup, zip_code in set(map(tuple, demand.trip_zone_assignment(spark, data_dir, year).collect())):
            zones.setdefault(trip_id, set()).add((zip_code, pickup.replace(minute=0, second=0, microsecond=0)))
    on_time, late = Counter(), Counter()
    for trip_id, received_at in set(map(tuple, spark.read.parquet(tables.table_path(data_dir, "trip_arrivals")).collect())):
        for zip_code, hour in zones.get(trip_id, ()):
            (on_time if received_at <= hour + dt.timedelta(hours=1) + grace else late)[zip_code, hour] += 1
    return {key: (on_time[key], late[key]) for key in on_time.keys() | late.keys()}


def _counts(frame):
    return {(row.zip_code, row.pickup_hour): (row.on_time_cnt, row.late_cnt) for row in frame.collect()}


@pytest.mark.parametrize("in_order", [True, False])
def test_batches_and_restarts_change_nothing(spark, small_dir, tmp_path, in_order):
    data = tmp_path / "data"
    data.mkdir()
    for name in ("taxi_trips", "zip_areas"):
        shutil.copy(os.path.join(small_dir, f"{name}.parquet"), data)
    rows = spark.read.parquet(os.path.join(small_dir, "trip_arrivals.parquet"))
    # Some rows come again in another file.
    rows = rows.union(rows.where("trip_id % 7 = 0"))
    split = rows.repartitionByRange(4, "received_at") if in_order else rows.repartition(4, F.rand(1))
    split.write.parquet(str(tmp_path / "split"))
    parts = sorted(name for name in os.listdir(tmp_path / "split") if name.endswith(".parquet"))
    (data / "trip_arrivals.parquet").mkdir()
    grace = dt.timedelta(minutes=30)
    for some in (parts[:1], parts[1:]):
        for name in some:
            shutil.copy(tmp_path / "split" / name, data / "trip_arrivals.parquet")
        got = arrivals.run_provisional_demand(spark, str(data), grace, files_per_trigger=2)
    want = _expected(spark, str(data), grace)
    assert _counts(got) == want
    assert _counts(arrivals.run_provisional_demand(spark, str(data), grace)) == want

    kept = arrivals.provisional_demand(spark, str(data), grace)
    latest = rows.agg(F.max("received_at")).first()[0]
    due = {key: counts[0] for key, counts in want.items() if counts[0] and key[1] + dt.timedelta(hours=1) + grace < latest}
    assert {(row.zip_code, row.pickup_hour): row.on_time_cnt for row in kept.published().collect()} == due
    assert kept.late().count() == sum(late for _, late in want.values()) > 0


def test_deliveries_add_up_to_the_hourly_counts(spark, small_dir):
    got = _counts(arrivals.run_provisional_demand(spark, small_dir))
    hourly = {(row.zip_code, row.pickup_hour): row.cnt for year in (2015, 2016) for row in demand.hourly_demand(spark, small_dir, year).collect()}
    assert {key: sum(counts) for key, counts in got.items()} == hourly
