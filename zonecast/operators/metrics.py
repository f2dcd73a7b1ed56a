"""Forecast error as one distributed aggregate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def error_columns(label: str = "cnt", prediction: str = "prediction") -> list[Column]:
    diff = F.col(label).cast("double") - F.col(prediction).cast("double")
    return [F.avg(F.abs(diff)).alias("mae"), F.avg(diff * diff).alias("mse")]


def score(df: DataFrame, label: str = "cnt", prediction: str = "prediction", by: Sequence[str] = ()) -> DataFrame:
    """Mean absolute and mean squared error, overall or per group."""
    if by:
        return df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), *error_columns(label, prediction))
    return df.agg(*error_columns(label, prediction))
