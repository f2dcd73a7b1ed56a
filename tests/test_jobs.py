"""End-to-end jobs on the smallest tables: invariants, round trips, SQL and streaming parity."""

from pyspark.sql import functions as F

from zonecast import schemas
from zonecast.plans import catalog_sql, demand, loading, reports
from zonecast.streaming import trips as trip_streams
from zonecast.streaming import weather as weather_streams
from zonecast.plans import weather as weather_jobs


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_feature_panel_invariants(spark, small_dir):
    feats = demand.demand_features(spark, small_dir)
    assert feats.columns == schemas.DEMAND_FEATURE_COLUMNS
    n = feats.count()
    assert feats.select("zip_code", "pickup_hour").distinct().count() == n
    zones = feats.select("zip_code").distinct().count()
    hours = feats.select("pickup_hour").distinct().count()
    assert n == zones * hours
    matched = demand.trip_zone_assignment(spark, small_dir).count()
    assert feats.agg(F.sum("cnt")).first()[0] == matched


def test_model_table_schema_and_weather_join(spark, small_dir):
    table = demand.model_table(spark, small_dir)
    assert table.schema == schemas.MODEL_TABLE
    assert table.where(F.col("value") != F.col("TMAX")).count() == 0
    assert table.select("zip_code", "pickup_hour").distinct().count() == table.count()
    dropped = reports.weather_dropped_hours(spark, small_dir).count()
    assert table.count() + dropped == demand.dense_demand(spark, small_dir).count()


def test_sql_statement_equals_dataframe_plan(spark, small_dir):
    assert _same(catalog_sql.demand_features_sql(spark, small_dir), demand.demand_features(spark, small_dir))


def _written_model_table(spark, small_dir, year=2015):
    return demand.shared_model_table(spark, small_dir, year)


def test_csv_round_trip_is_lossless(spark, small_dir):
    back = loading.model_table_csv_import(spark, small_dir)
    table = _written_model_table(spark, small_dir)
    assert back.schema == table.schema
    assert _same(back, table)
    exported = loading.model_table_csv_export(spark, small_dir)
    table = _written_model_table(spark, small_dir)
    assert exported.select(F.min("row_number"), F.max("row_number")).first() == (0, table.count() - 1)
    assert _same(exported.drop("row_number"), table)


def test_quarantine_and_valid_rows_partition_the_period(spark, small_dir):
    from zonecast.operators import trips
    from zonecast.sources import tables

    start, end = demand.period(2015)
    period_rows = trips.in_period(tables.read_trips(spark, small_dir), start, end).count()
    valid = trips.valid_trips(tables.read_trips(spark, small_dir), start, end).count()
    assert reports.trip_quarantine(spark, small_dir).count() + valid == period_rows


def test_ingest_keeps_every_row(spark, small_dir):
    from zonecast import workspace
    from zonecast.sources import tables

    kept = loading.ingest_trips(spark, small_dir).count()
    quarantined = spark.read.parquet(workspace.path(spark, "trips_quarantine", workspace.folder_id(small_dir))).count()
    assert kept + quarantined == tables.read_trips(spark, small_dir).count()
    again = loading.ingest_trips(spark, small_dir).count()
    assert again == kept


def test_streams_equal_batch_and_restart_adds_nothing(spark, small_dir):
    batch = demand.hourly_demand(spark, small_dir, 2015).unionByName(demand.hourly_demand(spark, small_dir, 2016))
    first = trip_streams.run_hourly_demand(spark, small_dir)
    assert _same(first, batch)
    assert _same(trip_streams.run_hourly_demand(spark, small_dir), batch)
    assign = demand.trip_zone_assignment(spark, small_dir, 2015).unionByName(
        demand.trip_zone_assignment(spark, small_dir, 2016)
    )
    assert _same(trip_streams.run_zone_assignment(spark, small_dir), assign)
    assert _same(trip_streams.run_zone_assignment(spark, small_dir), assign)
    dedup = trip_streams.run_trip_dedup(spark, small_dir)
    ids = spark.read.parquet(f"{small_dir}/taxi_trips.parquet").select("trip_id").distinct().count()
    assert dedup.count() == dedup.select("trip_id").distinct().count() == ids
    # A restart from the checkpoint emits nothing new.
    assert trip_streams.run_trip_dedup(spark, small_dir).count() == ids
    key = "spark.sql.streaming.stateStore.providerClass"
    assert "RocksDB" not in (spark.conf.get(key, "") or "")


def test_weather_upsert_equals_batch_pivot(spark, small_dir):
    assert _same(weather_streams.run_weather_upsert(spark, small_dir), weather_jobs.station_daily_wide(spark, small_dir))
