"""Outputs follow their inputs, and sizes have no hidden limits."""

import datetime as dt
import os
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from zonecast import schemas
from zonecast.functions import rolling
from zonecast.operators import spatial
from zonecast.plans import demand, forecast, loading, zones
from zonecast.streaming import trips as trip_streams
from zonecast.streaming import weather as weather_streams


@pytest.fixture
def two_deliveries(spark, small_dir, tmp_path):
    """A folder with the first half of the trips and weather, and a function that delivers the rest."""
    data = tmp_path / "data"
    data.mkdir()
    shutil.copy(os.path.join(small_dir, "zip_areas.parquet"), data)
    halves = {}
    for name, key in (("taxi_trips", "trip_id"), ("station_obs", "element")):
        rows = spark.read.parquet(os.path.join(small_dir, f"{name}.parquet"))
        first = F.pmod(F.xxhash64(key), F.lit(2)) == 0
        rows.where(first).coalesce(1).write.parquet(str(data / f"{name}.parquet"))
        halves[name] = rows.where(~first)

    def deliver():
        for name, rows in halves.items():
            rows.coalesce(1).write.mode("append").parquet(str(data / f"{name}.parquet"))

    return str(data), deliver


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_new_files_change_the_shared_table_and_old_frames_stay(spark, small_dir, two_deliveries):
    data, deliver = two_deliveries
    trips = spark.read.parquet(f"{data}/taxi_trips.parquet").count()
    before = demand.shared_model_table(spark, data)
    pickups = before.agg(F.sum("cnt")).first()[0]
    deliver()
    assert spark.read.parquet(f"{data}/taxi_trips.parquet").count() > trips
    after = demand.shared_model_table(spark, data)
    assert _rows(after) == _rows(demand.model_table_frame(spark, small_dir))
    assert before.agg(F.sum("cnt")).first()[0] == pickups


def test_reingest_of_a_smaller_delivery_leaves_nothing_behind(spark, small_dir, tmp_path):
    data = str(tmp_path)
    rows = spark.read.parquet(f"{small_dir}/taxi_trips.parquet")
    rows.write.parquet(f"{data}/taxi_trips.parquet")
    loading.ingest_trips(spark, data).count()
    rows.where("pickup_datetime < '2015-02-01'").write.mode("overwrite").parquet(f"{data}/taxi_trips.parquet")
    usable = rows.where("pickup_datetime >= '2015-01-01' AND pickup_datetime < '2015-02-01' AND pickup_latitude BETWEEN -90 AND 90")
    assert loading.ingest_trips(spark, data).count() == usable.count()


def test_streams_add_a_second_delivery_and_keep_inputs_apart(spark, small_dir, two_deliveries):
    data, deliver = two_deliveries
    trip_streams.run_hourly_demand(spark, data)
    weather_streams.run_weather_upsert(spark, data)
    trip_streams.run_trip_dedup(spark, data)
    deliver()
    assert _rows(trip_streams.run_hourly_demand(spark, data)) == _rows(trip_streams.run_hourly_demand(spark, small_dir))
    assert _rows(weather_streams.run_weather_upsert(spark, data)) == _rows(weather_streams.run_weather_upsert(spark, small_dir))
    distinct = spark.read.parquet(f"{small_dir}/taxi_trips.parquet").select("trip_id").distinct().count()
    assert trip_streams.run_trip_dedup(spark, data).count() == distinct


def test_polygon_with_many_parts(spark):
    squares = ",".join(f"(({2 * i} 0,{2 * i + 1} 0,{2 * i + 1} 1,{2 * i} 1,{2 * i} 0))" for i in range(70))
    areas = spark.createDataFrame([("islands", f"MULTIPOLYGON({squares})")], "zip_code string, zip_code_geom string")
    points = spark.createDataFrame([(i, i + 0.5, 0.5) for i in range(140)], "trip_id long, pickup_longitude double, pickup_latitude double")
    matched = spatial.assign_to_polygons(points, spatial.valid_polygons(areas), cell_size=3.0)
    assert sorted(r.trip_id for r in matched.collect()) == list(range(0, 140, 2))


def test_deviation_of_very_large_counts(spark):
    counts = [50_000_000 + (i % 2) * 1000 for i in range(336)]
    row = spark.createDataFrame([(336, sum(counts), sum(c * c for c in counts))], "n long, s long, q long")
    assert row.select(rolling.rounded_stddev(F.col("n"), F.col("s"), F.col("q"))).first()[0] == round(np.std(counts, ddof=1))


def test_every_bad_boundary_is_named(spark, tmp_path):
    rows = [(f"{i:05d}", None, None, "36", "NY", "New York", "POINT (0 0)") for i in range(60)]
    names = "zip_code string, city string, county string, state_fips_code string, state_code string, state_name string, zip_code_geom string"
    spark.createDataFrame(rows, names).write.parquet(f"{tmp_path}/zip_areas.parquet")
    with pytest.raises(ValueError, match="00000") as raised:
        zones.zone_polygons(spark, str(tmp_path))
    assert all(row[0] in str(raised.value) for row in rows)


def test_linear_fit_reaches_least_squares(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    train, test = (t.toPandas() for t in forecast.holdout(spark, data))
    known = sorted(train.zip_code.unique())
    design = lambda t: np.column_stack([t[schemas.FEATURE_COLUMNS].astype(float), *((t.zip_code == z).astype(float) for z in known), np.ones(len(t))])
    best = np.linalg.lstsq(design(train), train.cnt.astype(float), rcond=None)[0]
    want = dict(zip(zip(test.zip_code, test.pickup_hour, strict=True), design(test) @ best, strict=True))
    got = [r for r in forecast.linear_predictions(spark, data).collect() if r.zip_code in known]
    assert got and max(abs(r.prediction - want[r.zip_code, r.pickup_hour]) for r in got) < 1e-6
    names = {r.feature for r in forecast.linear_coefficients(spark, data).collect()}
    assert names >= {"intercept", *schemas.FEATURE_COLUMNS} and len(names) == 1 + len(schemas.FEATURE_COLUMNS) + len(known)


def test_naive_scores_and_period_tables(spark, small_dir):
    table = demand.shared_model_table(spark, small_dir, 2016).toPandas()
    scores = {r.predictor: r for r in forecast.naive_lag_score(spark, small_dir).collect()}
    for name, row in scores.items():
        error = (table.cnt - table[name].astype(float)).dropna()
        assert row.rows_scored == len(error)
        assert not len(error) or row.mae == pytest.approx(error.abs().mean())
    both = demand.shared_holdout(spark, small_dir).groupBy("split").agg(F.min("pickup_hour"), F.max("pickup_hour")).collect()
    for split, first, last in both:
        year = 2015 if split == "train" else 2016
        assert dt.datetime(year, 1, 1) <= first <= last < dt.datetime(year, 4, 1)
