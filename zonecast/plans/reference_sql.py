"""Reference SQL (DuckDB dialect) stating what several queries return.

Each statement reads the raw tables as views named ``taxi_trips``,
``zip_areas`` and ``station_obs`` and computes a query's result for the
default year and station with plain SQL, written independently of the Spark
plans; the tests compare the two.  The statements live beside each query's
code; this module only collects them by query name.
"""

from __future__ import annotations

from zonecast.plans import demand, reports, weather

QUERIES: dict[str, str] = {
    "trip_zone_assignment": demand.TRIP_ZONE_ASSIGNMENT_SQL,
    "hourly_demand": demand.HOURLY_DEMAND_SQL,
    "observed_hours": demand.OBSERVED_HOURS_SQL,
    "observed_zones": demand.OBSERVED_ZONES_SQL,
    "daily_zone_demand": reports.DAILY_ZONE_DEMAND_SQL,
    "zone_share": reports.ZONE_SHARE_SQL,
    "zone_activity_summary": reports.ZONE_ACTIVITY_SUMMARY_SQL,
    "peak_hour_per_zone": reports.PEAK_HOUR_PER_ZONE_SQL,
    "multi_zone_trips": reports.MULTI_ZONE_TRIPS_SQL,
    "unmatched_trips": reports.UNMATCHED_TRIPS_SQL,
    "year_over_year_zone_demand": reports.YEAR_OVER_YEAR_ZONE_DEMAND_SQL,
    "weather_long": weather.WEATHER_LONG_SQL,
    "daily_weather_wide": weather.DAILY_WEATHER_WIDE_SQL,
    "weather_by_position": weather.WEATHER_BY_POSITION_SQL,
    "station_daily_wide": weather.STATION_DAILY_WIDE_SQL,
    "weather_gaps": weather.WEATHER_GAPS_SQL,
    "weather_flagged_values": weather.WEATHER_FLAGGED_VALUES_SQL,
    "repeated_trip_records": reports.REPEATED_TRIP_RECORDS_SQL,
    "zone_flows": reports.ZONE_FLOWS_SQL,
    "trip_quarantine": reports.TRIP_QUARANTINE_SQL,
}
