"""Where the library writes its tables, checkpoints and hand-off files.

All output goes under the shared folder named by ``spark.checkpoint.dir``, so
that a lost executor or a restarted job finds what was written before.  A
local session with no such setting (tests, a laptop) gets a fresh folder of
its own; a cluster session without it is refused, because a machine-local
folder would not be visible to the other executors.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CONF_KEY = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    master = spark.conf.get("spark.master", "") or ""
    return master.startswith("local")


def root(spark: SparkSession) -> str:
    """Shared base folder for everything the library writes."""
    base = spark.conf.get(_CONF_KEY, None)
    if not base:
        try:
            base = spark.sparkContext.getCheckpointDir()
        except Exception:
            base = None
    if not base:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {_CONF_KEY} to a folder every executor can reach before running zonecast jobs"
            )
        base = tempfile.mkdtemp(prefix="zonecast-")
        spark.conf.set(_CONF_KEY, base)
    try:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(os.path.join(base, "rdd-checkpoints"))
    except Exception:
        pass
    return base.rstrip("/")


def path(spark: SparkSession, *parts: str) -> str:
    """A fixed location under the shared folder, e.g. ``path(spark, 'model_table')``."""
    return "/".join([root(spark), *parts])


def fresh(spark: SparkSession, name: str) -> str:
    """A new, never used location under the shared folder."""
    return path(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def folder_id(data_dir: str) -> str:
    """A short name for an input folder, which keeps the outputs of different inputs apart."""
    return hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:12]


def files_id(spark: SparkSession, paths: Sequence[str]) -> str:
    """A short name for the present state of some files or folders: it changes with any name, size or time.

    Spark lists the files and adds up their hashes, so only two numbers reach the driver.
    """
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    file = F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)")
    return hashlib.sha256(repr(listed.agg(F.count("*"), F.sum(file)).first()).encode()).hexdigest()[:12]


def read_if_written(spark: SparkSession, schema: str, location: str) -> DataFrame | None:
    """The Parquet table at ``location``, or None if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(location)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _delete_on_exit(spark: SparkSession, folder: str) -> None:
    """Have the file system remove a folder that this run has just written when the JVM ends in order."""
    written = spark._jvm.org.apache.hadoop.fs.Path(folder)
    written.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(written)


def cut_lineage(df: DataFrame, name: str = "table", codec: str = "snappy") -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the shared folder and return it re-read.

    A written table survives executor loss, unlike cached blocks, and the
    plan runs once (an eager RDD checkpoint of an unpersisted plan would run
    it twice: once to count, once to save).  The re-read frame has a short
    lineage and column statistics for the optimizer.  The folder serves this
    session only and goes when its JVM ends.  For large tables, ``codec`` "zstd"
    saves disk.
    """
    out = fresh(df.sparkSession, name)
    df.write.option("compression", codec).parquet(out)
    _delete_on_exit(df.sparkSession, out)
    return df.sparkSession.read.schema(df.schema).parquet(out)
