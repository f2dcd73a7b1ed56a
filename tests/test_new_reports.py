"""Station coverage and zone balance against pandas and the hourly counts."""

from pyspark.sql import functions as F

from zonecast.plans import demand, reports, weather


def test_station_coverage(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/station_obs.parquet").toPandas()
    got = {(r.id, r.element, r.year): r for r in weather.station_coverage(spark, small_dir).collect()}
    assert len(got) == rows.id.nunique() * rows.element.nunique() * 2
    for (station, element, year), row in got.items():
        days = {d for d in rows[(rows.id == station) & (rows.element == element)].date if d.year == year and d.month <= 3}
        assert row.days_observed == len(days) and row.share == len(days) / (90 if year == 2015 else 91)


def test_zone_hour_balance(spark, small_dir):
    rows = reports.zone_hour_balance(spark, small_dir)
    pickups = {(r.zip_code, r.hour_start): r.pickups for r in rows.where("pickups > 0").collect()}
    assert pickups == {(r.zip_code, r.pickup_hour): r.cnt for r in demand.hourly_demand(spark, small_dir).collect()}
    assert rows.where("dropoffs > 0").count() and not rows.where(F.col("net") != F.col("dropoffs") - F.col("pickups")).count()
