"""Tables kept between runs: stored counts, published model tables and the ingested trips."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from zonecast import publication, workspace
from zonecast.operators import panel
from zonecast.plans import demand, loading
from zonecast.sources import ingest, tables


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture
def data(spark, small_dir, tmp_path):
    """A folder whose trips came in three files."""
    folder = tmp_path / "data"
    folder.mkdir()
    for name in ("zip_areas", "station_obs"):
        shutil.copy(os.path.join(small_dir, f"{name}.parquet"), folder)
    spark.read.parquet(os.path.join(small_dir, "taxi_trips.parquet")).repartition(3, "trip_id").write.parquet(str(folder / "taxi_trips.parquet"))
    return str(folder)


def _full_count(spark, data):
    return _rows(panel.hourly_counts(demand.trip_zone_assignment(spark, data)))


def _deliveries(spark, data):
    (folder,) = [os.path.join(root, "files") for root, folders, _ in os.walk(workspace.path(spark, "zone_hour_counts", workspace.folder_id(data)).removeprefix("file:")) if "files" in folders]
    return dict(spark.read.parquet(folder).groupBy("delivery").count().collect())


def test_only_new_files_are_counted(spark, data, tmp_path):
    trips = tables.table_path(data, "taxi_trips")
    parts = sorted(name for name in os.listdir(trips) if name.endswith(".parquet"))
    assert len(parts) == 3
    shutil.move(f"{trips}/{parts[0]}", tmp_path)
    assert _rows(demand.hourly_demand(spark, data)) == _full_count(spark, data)
    first = _deliveries(spark, data)
    assert list(first.values()) == [2]

    shutil.move(str(tmp_path / parts[0]), trips)
    assert _rows(demand.hourly_demand(spark, data)) == _full_count(spark, data)
    second = _deliveries(spark, data)
    assert second.items() > first.items() and sorted(second.values()) == [1, 2]
    demand.hourly_demand(spark, data).count()
    assert _deliveries(spark, data) == second

    # Without one file of the first delivery, its other one is counted again.
    shutil.move(f"{trips}/{parts[1]}", tmp_path)
    assert _rows(demand.hourly_demand(spark, data)) == _full_count(spark, data)
    assert sorted(_deliveries(spark, data).values()) == [1, 1, 2]


def test_ingested_trips_are_read_by_date(spark, data):
    start, end = demand.period(2015)
    raw = ingest.period_trips(spark, data, start, end)
    assert any("taxi_trips.parquet" in name for name in raw.inputFiles())
    matched = _rows(demand.trip_zone_assignment(spark, data))
    loading.ingest_trips(spark, data)
    pruned = ingest.period_trips(spark, data, start, end)
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pickup_date" in plan and "pickup_date" in plan
    assert _rows(pruned.select(F.input_file_name().substr(-200, 200).contains("pickup_date=2015").alias("in_year")).distinct()) == [(True,)]
    assert _rows(pruned) == _rows(raw)
    assert _rows(demand.trip_zone_assignment(spark, data)) == matched
    # Other spans and changed files need the raw trips.
    assert any("taxi_trips.parquet" in name for name in ingest.period_trips(spark, data, start, dt.datetime(2015, 6, 1)).inputFiles())
    spark.read.parquet(tables.table_path(data, "taxi_trips")).limit(5).write.mode("append").parquet(tables.table_path(data, "taxi_trips"))
    assert any("taxi_trips.parquet" in name for name in ingest.period_trips(spark, data, start, end).inputFiles())


def test_published_versions(spark, tmp_path, monkeypatch):
    place = str(tmp_path / "place")
    publish = lambda n, state: spark.read.parquet(publication.publish(spark, place, state, lambda folder: spark.range(n).write.mode("overwrite").parquet(folder)))
    assert publication.newest(spark, place) is None
    first = publish(1, "one")
    second = publish(2, "two")
    assert publication.newest(spark, place, "one") is None
    assert spark.read.parquet(publication.newest(spark.newSession(), place, "two")).count() == 2
    assert (first.count(), second.count()) == (1, 2)

    def fail(folder):
        spark.range(9).write.mode("overwrite").parquet(folder)
        raise OSError("stopped half-way")

    with pytest.raises(OSError):
        publication.publish(spark, place, "three", fail)
    assert spark.read.parquet(publication.newest(spark, place)).count() == 2
    # Once the grace time is over, new versions overwrite superseded ones.
    monkeypatch.setattr(publication, "GRACE", -1)
    versions = len(os.listdir(place))
    for n in range(3, 7):
        assert publish(n, str(n)).count() == n
        assert spark.read.parquet(publication.newest(spark, place)).count() == n
    assert len(os.listdir(place)) == versions


def test_model_table_is_replaced_and_found_again(spark, data):
    built = demand.model_table(spark, data)
    again = demand.shared_model_table(spark.newSession(), data)
    assert again.inputFiles() == built.inputFiles()
    rebuilt = demand.model_table(spark, data)
    assert rebuilt.inputFiles() != built.inputFiles()
    assert demand.shared_model_table(spark, data).inputFiles() == rebuilt.inputFiles()
    assert _rows(built) == _rows(rebuilt)
