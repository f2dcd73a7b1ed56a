"""How far the forecasts and their training data can be trusted.

All tables here hold a row per zone and hour at most, whatever the number of trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonecast import schemas, settings
from zonecast.operators import metrics
from zonecast.plans import demand, forecast

#: The range leaves out one in this many past errors at either end.
TAIL = 20


def with_ranges(train: DataFrame, test: DataFrame, tail: int = TAIL) -> DataFrame:
    """Least-squares predictions of the test rows with ``lower`` and ``upper``.

    The range spans the training errors of the same zone and hour of day, except
    for the outermost ones.  It is NULL where training has no such row.
    """
    hour = F.hour("pickup_hour").alias("hour")
    fit, intercept = forecast.fit_linear(train, test)
    known, coming = (forecast.apply_linear(fit, intercept, rows).select("*", hour) for rows in (train, test))
    errors = known.groupBy("zip_code", "hour").agg(F.array_sort(F.collect_list(F.col("cnt") - F.col("prediction"))).alias("errors"))
    n = F.size("errors")
    ends = [F.get("errors", F.ceil(n * part / tail).cast("int") - 1) for part in (1, tail - 1)]
    ranges = errors.select("zip_code", "hour", *(end.alias(name) for name, end in zip(("below", "above"), ends)))
    return coming.join(ranges, ["zip_code", "hour"], "left").select(
        "zip_code", "pickup_hour", "cnt", "prediction", (F.col("prediction") + F.col("below")).alias("lower"), (F.col("prediction") + F.col("above")).alias("upper")
    )


def forecast_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts of the test year with the range that held nine in ten training counts."""
    return with_ranges(*forecast.holdout(spark, data_dir))


def column_drift(holdout: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: NULLs and means of both splits, and the largest gap between their cumulative shares.

    ``holdout`` has a ``split``, train or test.  Equal values are counted together first.
    """
    named = F.explode(F.array(*(F.struct(F.lit(name).alias("column_name"), F.col(name).cast("double").alias("x")) for name in columns)))
    splits = ("train", "test")
    counts = holdout.select("split", named.alias("c")).groupBy("c.column_name", "c.x").agg(*(F.count_if(F.col("split") == split).alias(split) for split in splits))
    column = Window.partitionBy("column_name")
    up_to = column.orderBy("x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = {split: F.when(F.col("x").isNotNull(), F.col(split)).otherwise(0) for split in splits}
    # try_divide: a split without values has no shares.
    shares = [F.try_divide(F.sum(n).over(up_to), F.sum(n).over(column)) for n in held.values()]
    measured = counts.withColumn("gap", F.abs(shares[0] - shares[1])).groupBy("column_name").agg(
        *(F.coalesce(F.sum(F.when(F.col("x").isNull(), F.col(split))), F.lit(0)).alias(f"{split}_nulls") for split in splits),
        *(F.try_divide(F.sum(F.col("x") * F.col(split)), F.sum(held[split])).alias(f"{split}_mean") for split in splits),
        F.max("gap").alias("gap"),
    )
    names = holdout.sparkSession.createDataFrame([(name,) for name in columns], "column_name string")
    none = [F.coalesce(f"{split}_nulls", F.lit(0)).cast("bigint").alias(f"{split}_nulls") for split in splits]
    return names.join(measured, "column_name", "left").select("column_name", *none, "train_mean", "test_mean", "gap")


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each model column's distribution differs between the training and the test year."""
    return column_drift(demand.shared_holdout(spark, data_dir), ["cnt", *schemas.FEATURE_COLUMNS])


#: What the forecasters predict from, by group; the zone stands for the pickup's location.
FEATURE_GROUPS = {
    "none": [],
    "past_demand": [*settings.LAGS, *settings.ROLLING],
    "location": ["zip_code_le"],
    "weather": ["value", *settings.WEATHER_ELEMENTS],
}


def ablation(train: DataFrame, test: DataFrame, trees: int = settings.FOREST_TREES) -> DataFrame:
    """Errors of both forecasters on the training and the test rows, with all features and without one group each.

    Without the location, the linear model has one constant for all zones.
    """
    scored = []
    for left_out, columns in FEATURE_GROUPS.items():
        kept = [name for name in forecast.FOREST_COLUMNS if name not in columns]
        everywhere = [rows.withColumn("everywhere", F.lit("")) for rows in (train, test)]
        group = "zip_code" if "zip_code_le" in kept else "everywhere"
        fit = forecast.fit_linear(*everywhere, [name for name in kept if name != "zip_code_le"], group)
        inputs = forecast.forest_inputs(train, test, columns=kept)
        forest = forecast.fit_forest(inputs[0], trees=trees)
        for model, (known, coming) in {
            "linear": [forecast.apply_linear(*fit, rows) for rows in everywhere],
            "forest": [forest.transform(rows) for rows in inputs],
        }.items():
            errors = metrics.score(coming).first()
            scored.append((model, left_out, metrics.score(known).first().mse, errors.mae, errors.mse))
    return train.sparkSession.createDataFrame(scored, "model string, left_out string, train_mse double, mae double, mse double")


def feature_group_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """What past demand, location and weather each contribute to both forecasters."""
    return ablation(*forecast.holdout(spark, data_dir))
