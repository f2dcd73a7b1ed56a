"""Streaming upsert of daily observations into a wide per-station-day table.

Each micro-batch turns its rows into per-(id, date) changes: the batch's
values merged over the latest stored version of the same keys.  Changes are
appended as one folder per batch (rewritten if the batch is replayed), split by
month, so that a batch reads earlier changes of its own months only.  The table is
the latest change of every key.  A re-delivered row produces the same
values and flags, so it leaves the table unchanged; a later element fills its
own column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast import settings, workspace
from zonecast.operators import weather
from zonecast.streaming import sources

ELEMENTS = settings.WEATHER_ELEMENTS
KEY = ["id", "date"]
_FLAG = "{}_flagged"
CHANGE_SCHEMA = (
    "id string, date date, "
    + ", ".join(f"{e} double" for e in ELEMENTS)
    + ", "
    + ", ".join(f"{_FLAG.format(e)} boolean" for e in ELEMENTS)
    + ", batch_id bigint, month int"
)


def _month() -> Column:
    """A date's year and month as one number, such as 201502."""
    return (F.year("date") * 100 + F.month("date")).cast("int")


def batch_changes(batch: DataFrame) -> DataFrame:
    """Per (id, date) of the batch: each element's value and whether that row is flagged."""
    rows = weather.distinct_observations(batch.where(F.col("element").isin(ELEMENTS)))
    return rows.groupBy(*KEY).agg(
        *[F.max(F.when(F.col("element") == e, F.col("value"))).alias(e) for e in ELEMENTS],
        *[
            F.max(F.when(F.col("element") == e, F.col("qflag").isNotNull())).alias(_FLAG.format(e))
            for e in ELEMENTS
        ],
    )


def latest(changes: DataFrame) -> DataFrame:
    """The newest change of every key."""
    cols = ELEMENTS + [_FLAG.format(e) for e in ELEMENTS]
    newest = F.max_by(F.struct(*cols), F.col("batch_id"))
    return changes.groupBy(*KEY).agg(newest.alias("v")).select(*KEY, *[F.col(f"v.{c}").alias(c) for c in cols])


def as_table(state: DataFrame) -> DataFrame:
    """Public form: the five values and the number of flagged rows."""
    flagged = sum(F.coalesce(F.col(_FLAG.format(e)).cast("bigint"), F.lit(0)) for e in ELEMENTS)
    return state.select(*KEY, *ELEMENTS, flagged.cast("bigint").alias("flagged"))


def run_weather_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    base = workspace.path(spark, "streams", "weather_upsert", workspace.folder_id(data_dir))
    changes_dir = f"{base}/changes"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        incoming = batch_changes(batch)
        written = workspace.read_if_written(spark, CHANGE_SCHEMA, changes_dir)
        if written is not None:
            # One value per month of observations.
            months = [row[0] for row in batch.select(_month()).distinct().collect()]
            earlier = written.where((F.col("batch_id") < batch_id) & F.col("month").isin(months))
            previous = latest(earlier.join(incoming.select(*KEY), KEY, "left_semi"))
            merged = incoming.alias("n").join(previous.alias("o"), KEY, "left").select(
                *KEY,
                *[F.coalesce(F.col(f"n.{e}"), F.col(f"o.{e}")).alias(e) for e in ELEMENTS],
                *[
                    F.coalesce(F.col(f"n.{_FLAG.format(e)}"), F.col(f"o.{_FLAG.format(e)}")).alias(_FLAG.format(e))
                    for e in ELEMENTS
                ],
            )
        else:
            merged = incoming
        merged.withColumn("month", _month()).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("month").parquet(f"{changes_dir}/batch_id={batch_id}")

    query = (
        sources.read_weather_stream(spark, data_dir)
        .writeStream.foreachBatch(upsert)
        .option("checkpointLocation", f"{base}/_checkpoints/upsert")
        .trigger(availableNow=True)
        .start()
    )
    sources.drain(query)
    return as_table(latest(spark.read.schema(CHANGE_SCHEMA).parquet(changes_dir)))
