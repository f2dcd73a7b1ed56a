"""Forecast jobs, anomaly and neighbour reports against pandas, numpy and their own laws."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from zonecast import schemas, settings
from zonecast.plans import catalog_sql, demand, forecast, reports, weather


def same(one, other):
    return one.exceptAll(other).count() == 0 and other.exceptAll(one).count() == 0


def test_anomalies_equal_a_plain_computation(spark, small_dir):
    counts = demand.hourly_demand(spark, small_dir).toPandas().pivot(index="pickup_hour", columns="zip_code", values="cnt")
    hours = [dt.datetime(2015, 1, 1) + dt.timedelta(hours=h) for h in range(90 * 24)]
    dense = counts.reindex(hours).fillna(0)
    past = dense.shift(1).rolling(168, min_periods=1)
    mean, dev = past.mean(), past.std()
    got = {(r.zip_code, r.pickup_hour): r for r in reports.demand_anomaly_hours(spark, small_dir).collect()}
    for zone in dense.columns:
        for hour, cnt, m, d in zip(hours, dense[zone], mean[zone], dev[zone]):
            row = got.get((zone, hour))
            if dense.loc[hour].sum() == 0:
                assert row.reason == "outage"
            elif abs(abs(cnt - m) - 3 * d) > 1e-6:
                assert (row is not None) == (abs(cnt - m) > 3 * d)
                assert row is None or row.reason == ("high" if cnt > m else "low")
            if row is not None and not np.isnan(d):
                assert row.mean_168h == pytest.approx(m, abs=1e-7) and row.dev_168h == pytest.approx(d, abs=1e-6)


def test_a_steady_count_makes_any_change_an_anomaly(spark):
    start = dt.datetime(2015, 1, 1)
    rows = [(zone, start + dt.timedelta(hours=h), 5 if h != 6 or zone == "b" else 4) for zone in "ab" for h in range(8)]
    found = reports.anomalous_hours(spark.createDataFrame(rows, "zip_code string, pickup_hour timestamp_ntz, cnt bigint")).collect()
    assert [(r.zip_code, r.pickup_hour.hour, r.reason, r.dev_168h) for r in found] == [("a", 6, "low", 0.0)]


def test_neighbours_share_an_edge_and_not_just_a_point(spark):
    # "b" borders "a" in the opposite direction; "c" touches "a" and "b" at one point each.
    rows = [
        ("a", "POLYGON((0 0, 1 0, 1 1, 0 1, 0 0))"),
        ("b", "POLYGON ((1.0 1,1 0,2 0,2 1,1 1))"),
        ("c", "POLYGON ((1 1, 1.5 2, 0.5 2, 1 1))"),
    ]
    zones = spark.createDataFrame([(z, w, "NY") for z, w in rows], "zip_code string, zip_code_geom string, state_code string")
    pairs = reports.adjoining_zones(demand.state_polygons(zones)).collect()
    assert {tuple(p) for p in pairs} == {("a", "b"), ("b", "a")} and len(pairs) == 2


def test_neighbour_demand(spark, small_dir):
    dense = demand.dense_demand(spark, small_dir).toPandas().pivot(index="pickup_hour", columns="zip_code", values="cnt").sort_index()
    pairs = reports.adjoining_zones(demand.state_polygons(spark.read.parquet(f"{small_dir}/zip_areas.parquet"))).collect()
    got = reports.neighbour_demand_features(spark, small_dir).toPandas()
    assert len(got) == dense.size
    for zone, rows in got.groupby("zip_code"):
        near = [p.neighbour for p in pairs if p.zip_code == zone and p.neighbour in dense.columns]
        total = dense[near].sum(axis=1)
        rows = rows.set_index("pickup_hour").sort_index()
        assert (rows.neighbours == len(near)).all()
        assert rows.nbr_lag_1h_cnt.equals(total.shift(1).rename("nbr_lag_1h_cnt")) and rows.nbr_lag_1d_cnt.equals(total.shift(24).rename("nbr_lag_1d_cnt"))


def test_weather_fallback(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/station_obs.parquet").toPandas().drop_duplicates(["id", "date", "element"])
    rows = rows[rows.element.isin(settings.WEATHER_ELEMENTS) & (rows.date >= dt.date(2016, 1, 1)) & (rows.date < dt.date(2016, 4, 1))]
    dates = rows.groupby(["element", "id"]).size()
    got = weather.weather_with_fallback(spark, small_dir, 2016).collect()
    assert len(got) == 5 * 91
    for row in got:
        there = rows[(rows.date == row.date) & (rows.element == row.element)]
        best = min(there.id, key=lambda i: (i != settings.STATION_ID, -dates[row.element, i], i), default=None)
        assert row.source_id == best and (best is None or row.value == there[there.id == best].value.iloc[0])


def test_a_span_of_one_period_is_its_model_table(spark, small_dir):
    span = demand.span_model_table(spark, small_dir, dt.date(2016, 1, 1), dt.date(2016, 4, 1))
    assert same(span, demand.shared_model_table(spark, small_dir, 2016))
    whole = demand.span_model_table(spark, small_dir)
    assert whole.count() == whole.select("zip_code", "pickup_hour").distinct().count()
    assert {r[0] for r in whole.select(F.year("pickup_hour")).distinct().collect()} == {2015, 2016}


def test_least_squares_equal_numpy(spark, small_dir):
    train, test = forecast.holdout(spark, small_dir)
    predicted = forecast.predict_linear(train, test).toPandas().set_index(["zip_code", "pickup_hour"]).prediction
    train, test = train.toPandas(), test.toPandas()
    zones = sorted(train.zip_code.unique())
    test = test[test.zip_code.isin(zones)]
    design = lambda df: np.column_stack([df[schemas.FEATURE_COLUMNS].astype(float), *((df.zip_code == z).astype(float) for z in zones), np.ones(len(df))])
    scale = np.abs(design(train)).max(axis=0)
    scale[scale == 0] = 1
    weights = np.linalg.lstsq(design(train) / scale, train.cnt.astype(float), rcond=None)[0]
    expected = (design(test) / scale) @ weights
    assert np.abs(predicted.loc[list(zip(test.zip_code, test.pickup_hour))].to_numpy() - expected).max() < 1e-5


def test_next_day_forecast(spark, small_dir):
    got = forecast.next_day_forecast(spark, small_dir).toPandas()
    zones = demand.shared_model_table(spark, small_dir, 2016).select("zip_code").distinct().count()
    assert len(got) == 24 * zones == len(got.drop_duplicates(["zip_code", "pickup_hour"]))
    assert set(got.pickup_hour.dt.date) == {dt.date(2016, 4, 1)} and got.prediction.notna().all()


def test_forecast_errors_by_county_and_as_first_made(spark, small_dir):
    groups = forecast.zone_group_forecast_error(spark, small_dir).toPandas()
    assert (groups.mae**2 <= groups.mse * (1 + 1e-9)).all()
    linear, forest = (groups[groups.model == m].fillna({"county": ""}).set_index("county").sort_index() for m in ("linear", "forest"))
    assert linear[["zones", "rows"]].equals(forest[["zones", "rows"]])
    overall = forecast.linear_forecast(spark, small_dir).first()
    assert np.average(linear.mae, weights=linear.rows) == pytest.approx(overall.mae)

    first = {r.model: r for r in forecast.original_forecast_scores(spark, small_dir).collect()}
    assert set(first) == {"linear", "forest"} and first["linear"][1:3] == first["forest"][1:3]
    assert all(0 <= r.mae and r.mae**2 <= r.mse for r in first.values())


def test_forest_stays_in_the_training_range(spark, small_dir):
    train, test = forecast.holdout(spark, small_dir)
    train_rows, test_rows = forecast.forest_inputs(train, test)
    model = forecast.fit_forest(train_rows)
    low, high = model.transform(test_rows).agg(F.min("prediction"), F.max("prediction")).first()
    assert model.getNumTrees == 20 and 0 <= low <= high <= train.agg(F.max("cnt")).first()[0]


def test_the_sql_statement_scans_the_trips_once(spark, small_dir, capsys):
    rows = catalog_sql.demand_features_sql(spark, small_dir)
    rows.collect()
    rows.explain()
    assert capsys.readouterr().out.split("== Initial Plan ==")[0].count("taxi_trips") == 1
