"""Revisions by delivery day and estimates of incomplete hours, against plain counts."""

import datetime as dt
import os
import random
import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from zonecast.plans import delivery_days, nowcast
from zonecast.streaming import arrivals

HOUR = dt.timedelta(hours=1)


def test_only_new_delivery_dates_are_counted(spark, small_dir, tmp_path):
    data, place = tmp_path / "data", str(tmp_path / "kept")
    (data / "trip_arrivals.parquet").mkdir(parents=True)
    for name in ("taxi_trips", "zip_areas"):
        shutil.copy(os.path.join(small_dir, f"{name}.parquet"), data)
    rows = spark.read.parquet(os.path.join(small_dir, "trip_arrivals.parquet"))
    half = F.col("received_at") < F.lit("2015-02-10 12:00:00").cast("timestamp_ntz")
    for part, chosen in enumerate((half, ~half)):
        rows.where(chosen).coalesce(1).write.parquet(str(tmp_path / f"part{part}"))
        for name in os.listdir(tmp_path / f"part{part}"):
            if name.endswith(".parquet"):
                shutil.copy(tmp_path / f"part{part}" / name, data / "trip_arrivals.parquet")
        dates = delivery_days.count_new_dates(spark, str(data), place)
        assert dates and (part == 0 or min(day for day in dates) == dt.date(2015, 2, 10))
    assert delivery_days.count_new_dates(spark, str(data), place) == []

    zones = {}
    for row in arrivals.zones_of_trips(spark, small_dir).collect():
        zones.setdefault(row.trip_id, []).append((row.zip_code, row.pickup_hour))
    added = Counter((received.date(), *key) for trip, received in set(map(tuple, rows.collect())) for key in zones.get(trip, ()))
    totals, want = Counter(), set()
    for (day, *key), n in sorted(added.items()):
        totals[tuple(key)] += n
        want.add((day, *key, n, totals[tuple(key)]))
    for _ in range(2):
        assert set(map(tuple, delivery_days.delivery_revisions(spark, str(data)).collect())) == want


@pytest.mark.parametrize("complete_after", [6, 168])
def test_estimates_follow_the_share_of_complete_hours(spark, complete_after):
    moment, draw = dt.datetime(2016, 3, 1), random.Random(5)
    # Made up for the test: deliveries up to twelve hours after their pickup hour, some exactly on the hour or stamped too early.
    rows = []
    for _ in range(3000):
        hour = moment - draw.randrange(-1, 20) * HOUR
        delay = draw.choice([dt.timedelta(0), draw.randrange(12) * HOUR, dt.timedelta(microseconds=draw.randrange(12 * 3600 * 10**6)), dt.timedelta(days=-draw.randrange(400))])
        rows.append((draw.choice("ab"), hour, hour + HOUR + delay))
    known = [(zone, hour, received) for zone, hour, received in rows if received <= moment and hour + HOUR <= moment]
    age = lambda hour: (moment - hour - HOUR) // HOUR
    complete = [(hour, received) for _, hour, received in known if age(hour) >= complete_after]
    want = {}
    for (zone, hour), n in Counter((zone, hour) for zone, hour, _ in known if age(hour) < complete_after).items():
        share = sum(received <= h + HOUR + age(hour) * HOUR for h, received in complete) / len(complete) if complete else None
        want[zone, hour] = (n, share and pytest.approx(share), n / share if share else None)
    delivered = spark.createDataFrame(rows, "zip_code string, pickup_hour timestamp_ntz, received_at timestamp_ntz")
    got = {(row.zip_code, row.pickup_hour): (row.known_cnt, row.completeness, row.est_cnt) for row in nowcast.estimate_counts(delivered, moment, complete_after).collect()}
    assert got.keys() == want.keys() and got
    for key, (n, share, estimate) in want.items():
        assert got[key][:2] == (n, share)
        assert got[key][2] == (None if estimate is None else pytest.approx(estimate))
