"""CSV hand-off of model tables between the build step and the forecasting step.

Layout: a header line; the first column has an empty header and holds the
0-based row number in (zip_code, pickup_hour) order; NULL is an empty field;
timestamps are ``yyyy-MM-dd HH:mm:ss``; zip codes stay text, leading zeros
included.  Reading declares every type and fails on a field that does not
parse, instead of guessing types from text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from zonecast import schemas
from zonecast.operators import ordered

ROW_NUMBER = "row_number"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

CSV_SCHEMA = StructType([StructField(ROW_NUMBER, LongType())] + list(schemas.MODEL_TABLE.fields))

_OPTIONS = {
    "header": "true",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "nullValue": "",
    "emptyValue": '""',
}


def write_model_csv(table: DataFrame, out_dir: str) -> None:
    """Write a model table as CSV under ``out_dir``, replacing what was there."""
    numbered = ordered.row_ordinal(table, ["zip_code", "pickup_hour"], "zip_code", ROW_NUMBER)
    cols = [F.col(ROW_NUMBER).alias("")] + [F.col(c) for c in schemas.MODEL_TABLE_COLUMNS]
    (
        numbered.select(*cols)
        .orderBy(F.col("``"))
        .write.mode("overwrite")
        .options(**_OPTIONS)
        .csv(out_dir)
    )


def read_model_csv(spark: SparkSession, in_dir: str, keep_row_number: bool = False) -> DataFrame:
    """Read a model-table CSV with declared types; any unparsable field fails the read."""
    df = spark.read.schema(CSV_SCHEMA).options(**_OPTIONS).option("mode", "FAILFAST").csv(in_dir)
    return df if keep_row_number else df.drop(ROW_NUMBER)
