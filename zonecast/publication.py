"""Tables in fixed places, which reruns replace and later sessions find.

A place holds versions of a table, each in a folder of its own with a note of the
input that it was made from.  The note is written last, so a version without one is
not complete.  Readers take the newest complete version.  A version that has been
superseded for a while is overwritten by a new one: frames that still read it have time
to finish, and the place doesn't grow with every run.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zonecast import workspace

#: Seconds for which a superseded version stays readable at least.
GRACE = 24 * 3600

_NOTE = "version string, state string, noted_at double"


def _write_note(spark: SparkSession, folder: str, version: str, state: str | None) -> None:
    note = spark.range(1).select(F.lit(version).alias("version"), F.lit(state).cast("string").alias("state"), F.lit(time.time()).alias("noted_at"))
    note.coalesce(1).write.mode("overwrite").parquet(f"{folder}/note")


def _notes(spark: SparkSession, place: str) -> list[Row]:
    """The notes of a place's few versions, newest first."""
    notes = workspace.read_if_written(spark, _NOTE, f"{place}/*/note")
    return sorted(notes.collect(), key=lambda note: note.noted_at, reverse=True) if notes is not None else []


def publish(spark: SparkSession, place: str, state: str, write: Callable[[str], None]) -> str:
    """Write a new version of the table at ``place`` and return its folder.

    ``write`` gets the folder to write to, with mode "overwrite".  ``state`` names
    the input.  If the job stops half-way, the version before stays the newest one.
    """
    notes = _notes(spark, place)
    current = next((note.version for note in notes if note.state is not None), None)
    # A superseded version is in nobody's way once its successor is old enough; an unfinished one, once it was abandoned.
    freed = [note.version for later, note in zip([None, *notes], notes) if note.version != current and (later or note).noted_at < time.time() - GRACE]
    version = freed[-1] if freed else uuid.uuid4().hex[:12]
    folder = f"{place}/{version}"
    if freed:
        _write_note(spark, folder, version, None)
    write(f"{folder}/data")
    _write_note(spark, folder, version, state)
    return f"{folder}/data"


def newest(spark: SparkSession, place: str, state: str | None = None) -> str | None:
    """The folder of the newest complete version, if there is one and it was made from ``state`` (None: any)."""
    for note in _notes(spark, place):
        if note.state is not None:
            return f"{place}/{note.version}/data" if state in (None, note.state) else None
    return None


def replace(spark: SparkSession, place: str, state: str, write: Callable[[str], None]) -> str:
    """Overwrite the only version at ``place``, for tables too large to keep twice; return its folder."""
    folder = f"{place}/only"
    _write_note(spark, folder, "only", None)
    write(f"{folder}/data")
    _write_note(spark, folder, "only", state)
    return f"{folder}/data"


def read_newest(spark: SparkSession, place: str, schema: StructType, state: str | None = None) -> DataFrame | None:
    folder = newest(spark, place, state)
    return None if folder is None else spark.read.schema(schema).parquet(folder)
