"""Panel, approximate and encoding queries against plain computations on their collected inputs."""

import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from zonecast import schemas, settings
from zonecast.plans import approx, demand, forecast, reports
from zonecast.sources import tables


@pytest.fixture(scope="module")
def hourly(spark, small_dir):
    return demand.hourly_demand(spark, small_dir).collect()


@pytest.fixture(scope="module")
def dense(spark, small_dir):
    return demand.dense_demand(spark, small_dir).collect()


def test_grid_pairs_every_zone_with_every_hour(spark, small_dir, hourly):
    rows = demand.zone_hour_grid(spark, small_dir).collect()
    want = {(zone, hour) for zone in {row.zip_code for row in hourly} for hour in {row.pickup_hour for row in hourly}}
    assert len(rows) == len(want) and {(row.zip_code, row.pickup_hour) for row in rows} == want
    assert all((row.month, row.day, row.weekday, row.hour) == (at.month, at.day, at.weekday(), at.hour) for row in rows for at in [row.pickup_hour])


def test_preview_starts_the_model_table(spark, small_dir):
    first = sorted(demand.model_table_frame(spark, small_dir).collect(), key=lambda row: (row.zip_code, row.pickup_hour))[:5]
    assert [tuple(row) for row in demand.panel_preview(spark, small_dir).collect()] == [(pos, *row) for pos, row in enumerate(first)]


def test_profile_and_busiest_hours(spark, small_dir, hourly, dense):
    counts = defaultdict(list)
    for row in dense:
        counts[row.zip_code, row.pickup_hour.weekday(), row.pickup_hour.hour].append(row.cnt)
    got = {(row.zip_code, row.weekday, row.hour): (row["rows"], row.mean_cnt) for row in reports.weekday_hour_profile(spark, small_dir).collect()}
    assert got == {key: (len(own), pytest.approx(sum(own) / len(own))) for key, own in counts.items()}
    busiest = sorted((-row.cnt, row.zip_code, row.pickup_hour) for row in hourly)[:10]
    top = sorted(reports.top_zone_hours(spark, small_dir).collect(), key=lambda row: row["rank"])
    assert [(row["rank"], -row.cnt, row.zip_code, row.pickup_hour) for row in top] == [(i, *key) for i, key in enumerate(busiest, 1)]


def test_quantiles_are_values_of_about_the_right_rank(spark, small_dir, dense):
    counts = defaultdict(list)
    for row in dense:
        counts[row.zip_code].append(row.cnt)
    rows = approx.approx_zone_demand_quantiles(spark, small_dir).collect()
    assert {row.zip_code for row in rows} == counts.keys()
    for row in rows:
        own = sorted(counts[row.zip_code])
        for value, share in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            ranks = [rank for rank, cnt in enumerate(own, 1) if cnt == value]
            assert ranks and ranks[0] - 0.01 * len(own) - 1 <= share * len(own) <= ranks[-1] + 0.01 * len(own) + 1


def test_estimates_keep_their_bounds(spark, small_dir, hourly):
    active = Counter(row.zip_code for row in hourly)
    estimates = {row.zip_code: row.active_hours_est for row in approx.approx_active_hours(spark, small_dir).collect()}
    assert estimates == {zone: pytest.approx(hours, rel=0.05) for zone, hours in active.items()}

    ids = [row.trip_id for row in tables.read_trips(spark, small_dir).select("trip_id").collect()]
    distinct = approx.approx_distinct_trips(spark, small_dir).first()
    assert distinct["rows"] == len(ids) and distinct.distinct_trips_est == pytest.approx(len(set(ids)), rel=0.02)

    trips = Counter()
    for row in hourly:
        trips[row.zip_code] += row.cnt
    shares = {zone: n / trips.total() for zone, n in trips.items()}
    heavy = {row.zip_code: row.est_share for row in approx.approx_heavy_zones(spark, small_dir).collect()}
    assert heavy and {zone for zone, share in shares.items() if share >= 0.05} <= heavy.keys()
    assert all(shares[zone] >= 0.04 and abs(shares[zone] - share) <= 0.01 for zone, share in heavy.items())


def test_samples_are_scaled_up(spark, small_dir, data_root, hourly):
    whole = {(row.zip_code, row.pickup_hour): row.est_cnt for row in approx.sampled_hourly_demand(spark, small_dir, fraction=1.0).collect()}
    assert whole == {(row.zip_code, row.pickup_hour): row.cnt for row in hourly}
    large = os.path.join(data_root, "sf0.1")
    sampled = approx.sampled_hourly_demand(spark, large)
    assert sampled.where((F.col("est_cnt") < 9.99) | (F.abs(F.col("est_cnt") / 10 - F.round(F.col("est_cnt") / 10)) > 1e-9)).isEmpty()
    total = demand.hourly_demand(spark, large).agg(F.sum("cnt")).first()[0]
    assert sampled.agg(F.sum("est_cnt")).first()[0] == pytest.approx(total, rel=0.05)


def test_feature_matrix_and_missing_features(spark, small_dir):
    filled = dict(zip(("train", "test"), forecast.holdout(spark, small_dir)))
    rows = {(split, row.zip_code, row.pickup_hour): row for split, table in filled.items() for row in table.collect()}
    zones = sorted({key[1] for key in rows if key[0] == "train"})
    matrix = forecast.feature_matrix(spark, small_dir).collect()
    assert len(matrix) == len(rows)
    size = len(schemas.FEATURE_COLUMNS)
    slots = {}
    for got in matrix:
        row = rows[got.split, got.zip_code, got.pickup_hour]
        assert got.label == row.cnt and got.features[:size] == [row[name] for name in schemas.FEATURE_COLUMNS]
        indicators = got.features[size:]
        assert len(indicators) == len(zones) and sum(indicators) == (got.zip_code in zones)
        if got.zip_code in zones:
            assert slots.setdefault(got.zip_code, indicators.index(1.0)) == indicators.index(1.0)
    assert len(set(slots.values())) == len(zones)
    missing = Counter((key[0], name) for key, row in rows.items() for name in schemas.FEATURE_COLUMNS if row[name] is None)
    assert {(row.split, row.column_name): row.null_rows for row in forecast.missing_feature_report(spark, small_dir).collect()} == missing


def test_forest_beats_the_training_mean(spark, data_root):
    large = os.path.join(data_root, "sf0.1")
    scores = forecast.forest_forecast(spark, large).first()
    mean = demand.shared_model_table(spark, large, settings.TRAIN_YEAR).agg(F.avg("cnt")).first()[0]
    by_mean = demand.shared_model_table(spark, large, settings.TEST_YEAR).agg(F.avg((F.col("cnt") - mean) ** 2)).first()[0]
    assert math.isfinite(scores.mse) and scores.mse < by_mean
