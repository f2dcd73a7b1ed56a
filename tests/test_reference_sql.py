"""Each query with reference SQL gives the same rows as that SQL run in DuckDB."""

import math
import os

import duckdb
import pytest

from zonecast.plans import demand, reference_sql, reports, weather

PLANS = {
    "trip_zone_assignment": demand.trip_zone_assignment,
    "hourly_demand": demand.hourly_demand,
    "observed_hours": demand.observed_hours,
    "observed_zones": demand.observed_zones,
    "daily_zone_demand": reports.daily_zone_demand,
    "zone_share": reports.zone_share,
    "zone_activity_summary": reports.zone_activity_summary,
    "peak_hour_per_zone": reports.peak_hour_per_zone,
    "multi_zone_trips": reports.multi_zone_trips,
    "unmatched_trips": reports.unmatched_trips,
    "year_over_year_zone_demand": reports.year_over_year_zone_demand,
    "weather_long": weather.weather_long,
    "daily_weather_wide": weather.daily_weather_wide,
    "weather_by_position": weather.weather_by_position,
    "station_daily_wide": weather.station_daily_wide,
    "weather_gaps": weather.weather_gaps,
    "weather_flagged_values": weather.weather_flagged_values,
    "repeated_trip_records": reports.repeated_trip_records,
    "zone_flows": reports.zone_flows,
    "trip_quarantine": reports.trip_quarantine,
}


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    return value


def _sorted_rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def _duckdb_rows(data_dir, sql):
    con = duckdb.connect()
    for name in ("taxi_trips", "zip_areas", "station_obs"):
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    result = con.execute(sql)
    cols = [d[0] for d in result.description]
    return cols, result.fetchall()


def test_every_statement_has_a_plan():
    assert set(reference_sql.QUERIES) == set(PLANS)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PLANS))
def test_query_matches_reference_sql(spark, data_root, scale, name):
    data_dir = os.path.join(data_root, scale)
    if not os.path.exists(os.path.join(data_dir, "station_obs.parquet")):
        pytest.skip(f"no project tables in {scale}")
    got = PLANS[name](spark, data_dir)
    cols, expected = _duckdb_rows(data_dir, reference_sql.QUERIES[name])
    assert [c.lower() for c in got.columns] == [c.lower() for c in cols]
    assert _sorted_rows(got.collect()) == _sorted_rows(expected)
