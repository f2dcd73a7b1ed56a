"""Loading and hand-off jobs: ingest raw deliveries, export and import model-table CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonecast import publication, settings, workspace
from zonecast.plans import demand
from zonecast.sources import handoff, ingest, tables


def ingest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable trips of both modelled periods, written partitioned by pickup date; the rest quarantined.

    Later jobs read this table instead of the raw files as long as it matches them.
    """
    quarantine_dir = workspace.path(spark, "trips_quarantine", workspace.folder_id(data_dir))
    raw = tables.read_trips(spark, data_dir)
    write = lambda folder: ingest.ingest_trips(raw, folder, quarantine_dir, ingest.modelled_periods())
    out_dir = publication.replace(spark, ingest.ingested_place(spark, data_dir), ingest.ingested_state(spark, data_dir), write)
    return spark.read.parquet(out_dir).drop(ingest.DATE_PARTITION)


def ingest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stations' observations, copies dropped, written partitioned by year."""
    out_dir = workspace.path(spark, "weather", workspace.folder_id(data_dir))
    ingest.ingest_weather(tables.read_weather(spark, data_dir), out_dir)
    return spark.read.parquet(out_dir)


def model_table_csv_export(spark: SparkSession, data_dir: str, year: int = settings.TRAIN_YEAR) -> DataFrame:
    """Write the year's model table as the CSV hand-off and return the file read back."""
    out_dir = workspace.path(spark, "model_table_csv", workspace.folder_id(data_dir), f"year={year}")
    handoff.write_model_csv(demand.shared_model_table(spark, data_dir, year), out_dir)
    return handoff.read_model_csv(spark, out_dir, keep_row_number=True)


def model_table_csv_import(spark: SparkSession, data_dir: str, year: int = settings.TRAIN_YEAR) -> DataFrame:
    """Round trip: write the CSV to a fresh folder and read it back with declared types."""
    out_dir = workspace.fresh(spark, f"model_table_csv_{year}")
    handoff.write_model_csv(demand.shared_model_table(spark, data_dir, year), out_dir)
    return handoff.read_model_csv(spark, out_dir)
