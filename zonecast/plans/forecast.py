"""Forecasting jobs: fill gaps, encode zones, fit on 2015, score on 2016.

The training and test model tables are written first, once per session (see
``demand.shared_holdout``), so model fitting reads short-lineage Parquet.
Least squares needs one aggregate over the rows, whatever the number of zones; the
20-tree random forest is MLlib's, grown from distributed histograms.  Only model
parameters and category lists reach the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonecast import schemas, settings, workspace
from zonecast.functions import civil_time
from zonecast.operators import deep_forest, encoding, features, group_effects, metrics, ordered, panel
from zonecast.plans import demand, weather
from zonecast.sources import tables

KEY = ["zip_code", "pickup_hour"]
# Columns that can hold NULLs in a model table; the others never do.
NULLABLE = [c for c in schemas.MODEL_TABLE_COLUMNS if c not in KEY + ["month", "day", "weekday", "hour", "cnt"]]


class MissingFeatures(ValueError):
    """Raised when features are still NULL after backfill; names the columns."""


# Gap filling ---------------------------------------------------------------


def fill_global(table: DataFrame) -> DataFrame:
    """Backfill every column over the whole table in (zip_code, pickup_hour) order."""
    return ordered.backfill_global(table, NULLABLE, KEY)


def fill_by_zone(table: DataFrame) -> DataFrame:
    """Backfill every column from later rows of the same zone only."""
    return ordered.backfill_within(table, NULLABLE, "zip_code", ["pickup_hour"]).select(*table.columns)


def backfill_global(spark: SparkSession, data_dir: str, year: int = settings.TRAIN_YEAR) -> DataFrame:
    """The model table with each NULL taken from the next row below, crossing zones."""
    return fill_global(demand.shared_model_table(spark, data_dir, year))


def backfill_by_zone(spark: SparkSession, data_dir: str, year: int = settings.TRAIN_YEAR) -> DataFrame:
    """The model table with each NULL taken from the next row of the same zone."""
    return fill_by_zone(demand.shared_model_table(spark, data_dir, year))


def holdout(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Written training and test model tables, each backfilled on its own."""
    both = demand.shared_holdout(spark, data_dir)
    train = both.where(F.col("split") == "train").drop("split")
    test = both.where(F.col("split") == "test").drop("split")
    # Both tables are bounded by zones x hours; fitting reads them several
    # times, so the backfilled rows are checkpointed once instead of refilled.
    return workspace.cut_lineage(fill_global(train)), workspace.cut_lineage(fill_global(test))


# Encodings -----------------------------------------------------------------


def zone_label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone codes fitted on training zones; zones seen only in the test year get the next codes."""
    both = demand.shared_holdout(spark, data_dir)
    return encoding.label_codes(both.where(F.col("split") == "train"), both.where(F.col("split") == "test"))


def zone_label_codes_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone codes refitted on each split's own zones, as the original forecaster did."""
    return encoding.refit_label_codes(demand.shared_holdout(spark, data_dir))


def indicator_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of the one-hot zone columns fitted on training zones, with their slot."""
    train = demand.shared_model_table(spark, data_dir, settings.TRAIN_YEAR).select("zip_code")
    model = encoding.one_hot_pipeline().fit(train)
    names = [(i, n) for i, n in enumerate(encoding.indicator_names(model))]
    return spark.createDataFrame(names, "pos bigint, name string")


def zone_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 indicators over training zones for every holdout row; unseen zones get all zeros."""
    both = demand.shared_holdout(spark, data_dir)
    model = encoding.one_hot_pipeline().fit(both.where(F.col("split") == "train").select("zip_code"))
    return encoding.with_indicators(model, both).select(
        "split", "zip_code", "pickup_hour", encoding.indicator_array().alias("indicators")
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The linear forecaster's inputs: label and feature array (18 numeric + zone indicators)."""
    train, test = holdout(spark, data_dir)
    model = encoding.one_hot_pipeline().fit(train.select("zip_code"))
    both = train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test")))
    return encoding.with_indicators(model, both).select(
        "split",
        "zip_code",
        "pickup_hour",
        F.col("cnt").cast("double").alias("label"),
        encoding.feature_array(schemas.FEATURE_COLUMNS, "zone_vec").alias("features"),
    )


def null_counts(table: DataFrame, cols=schemas.FEATURE_COLUMNS) -> dict[str, int]:
    row = table.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols]).first()
    return {c: int(row[c]) for c in cols if row[c]}


def missing_feature_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """(split, column, NULL rows) for features still missing after backfill; empty when all filled."""
    train, test = holdout(spark, data_dir)

    def report(df: DataFrame, split: str) -> DataFrame:
        counts = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in schemas.FEATURE_COLUMNS])
        pairs = ", ".join(f"'{c}', `{c}`" for c in schemas.FEATURE_COLUMNS)
        return counts.selectExpr(f"stack({len(schemas.FEATURE_COLUMNS)}, {pairs}) as (column_name, null_rows)").select(
            F.lit(split).alias("split"), "column_name", F.col("null_rows").cast("bigint")
        )

    return report(train, "train").unionByName(report(test, "test")).where(F.col("null_rows") > 0)


def require_filled(train: DataFrame, test: DataFrame, cols=schemas.FEATURE_COLUMNS) -> None:
    """Stop with the names of features that are still NULL in either table."""
    missing = sorted(set(null_counts(train, cols)) | set(null_counts(test, cols)))
    if missing:
        raise MissingFeatures(f"features still NULL after backfill: {', '.join(missing)}")


# Baselines -----------------------------------------------------------------

NAIVE_PREDICTORS = ["lag_1d_cnt", "lag_7d_cnt", "lag_14d_cnt", "avg_14d_cnt", "avg_21d_cnt"]


def naive_lag_score(spark: SparkSession, data_dir: str, year: int = settings.TEST_YEAR) -> DataFrame:
    """Error of using each lag or trailing mean as the forecast, over rows where it exists."""
    table = demand.shared_model_table(spark, data_dir, year)
    pairs = ", ".join(f"'{p}', cast(`{p}` as double)" for p in NAIVE_PREDICTORS)
    long = table.selectExpr("cnt", f"stack({len(NAIVE_PREDICTORS)}, {pairs}) as (predictor, p)")
    diff = F.col("cnt") - F.col("p")
    scored = long.groupBy("predictor").agg(
        F.count("p").alias("rows_scored"),
        F.avg(F.when(F.col("p").isNotNull(), F.abs(diff))).alias("mae"),
        F.avg(F.when(F.col("p").isNotNull(), diff * diff)).alias("mse"),
    )
    names = spark.createDataFrame([(p,) for p in NAIVE_PREDICTORS], "predictor string")
    return names.join(F.broadcast(scored), "predictor", "left").select(
        "predictor", F.coalesce("rows_scored", F.lit(0)).cast("bigint").alias("rows_scored"), "mae", "mse"
    )


# Linear forecaster ---------------------------------------------------------


def fit_linear(
    train: DataFrame, test: DataFrame, columns: Sequence[str] = schemas.FEATURE_COLUMNS, group: str = "zip_code"
) -> tuple[group_effects.GroupedFit, float]:
    """Least squares without a penalty on the numeric features and one effect per training zone, or other ``group``.

    Returns the fit and the intercept, which is the effect of the last training zone
    and stands in for zones unseen in training.  ``value`` repeats TMAX and is left
    out, so its coefficient is 0.
    """
    require_filled(train, test)
    fit = group_effects.fit_group_effects(train, [name for name in columns if name != "value"], "cnt", group)
    return fit, fit.effects.agg(F.max_by("effect", group)).first()[0]


def apply_linear(fit: group_effects.GroupedFit, intercept: float, rows: DataFrame) -> DataFrame:
    """The rows with their unclipped, unrounded prediction by a fitted model."""
    # One row per zone, as for the zone codes.
    placed = rows.join(F.broadcast(fit.effects), fit.group, "left")
    prediction = F.coalesce("effect", F.lit(intercept)) + fit.shared_part()
    return placed.select("zip_code", "pickup_hour", "cnt", prediction.alias("prediction"))


def predict_linear(train: DataFrame, test: DataFrame) -> DataFrame:
    """Fit least squares on ``train`` and predict the test rows."""
    return apply_linear(*fit_linear(train, test), test)


def linear_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test row: the true count and the least-squares prediction."""
    return predict_linear(*holdout(spark, data_dir))


def next_day_forecast(
    spark: SparkSession, data_dir: str, year: int = settings.TEST_YEAR, station: str = settings.STATION_ID
) -> DataFrame:
    """Forecast and write each zone's pickups for the 24 hours after the year's period.

    The coming hours are appended to the panel for their lags.  Their trailing
    statistics are those of the first of them, which sees known counts only.
    """
    start, day = demand.period(year)
    after = day + dt.timedelta(days=1)
    train = workspace.cut_lineage(fill_global(demand.shared_model_table(spark, data_dir, year, station)))
    known = workspace.cut_lineage(demand.dense_demand(spark, data_dir, year).select(*KEY, "cnt"))
    coming = train.select("zip_code").distinct().select(
        "zip_code", F.explode(panel.period_hours(day, after)).alias("pickup_hour"), F.lit(None).cast("bigint").alias("cnt")
    )
    rows = features.add_rolling(features.add_lags(known.unionByName(coming))).where(F.col("pickup_hour") >= civil_time.ntz_literal(day))
    in_order = Window.partitionBy("zip_code").orderBy("pickup_hour")
    rows = rows.withColumns({name: F.first(name).over(in_order) for name in settings.ROLLING} | civil_time.calendar_parts("pickup_hour"))
    daily = demand.weather_between(tables.read_weather(spark, data_dir), start, after, station).where(F.col("date") == F.lit(day.date()))
    dated = rows.withColumn("date", F.to_date("pickup_hour"))
    future = workspace.cut_lineage(demand.join_weather(dated, daily, on=["date"], how="left"))
    return workspace.cut_lineage(predict_linear(train, future).select(*KEY, "prediction"), f"forecast_{day.date()}")


def linear_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute and squared error of the least-squares forecaster on the test year."""
    return metrics.score(linear_predictions(spark, data_dir))


def linear_zone_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-zone test error of the least-squares forecaster."""
    return metrics.score(linear_predictions(spark, data_dir), by=["zip_code"])


def linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and one coefficient per feature and per training-zone indicator."""
    fit, intercept = fit_linear(*holdout(spark, data_dir))
    rows = [("intercept", intercept), *((name, fit.coefficients.get(name, 0.0)) for name in schemas.FEATURE_COLUMNS)]
    zones = fit.effects.select(F.concat(F.lit(encoding.INDICATOR_PREFIX), "zip_code"), F.col("effect") - intercept)
    return spark.createDataFrame(rows, "feature string, coefficient double").union(zones)


# Forest forecaster ---------------------------------------------------------


#: The forest's inputs: the numeric features and the zone code.
FOREST_COLUMNS = [*schemas.FEATURE_COLUMNS, "zip_code_le"]


def forest_inputs(train: DataFrame, test: DataFrame, refit_codes: bool = False, columns: Sequence[str] = FOREST_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """Add the zone code and the feature vector.

    Codes are fitted on train, with the next free ones for unseen zones.
    ``refit_codes`` numbers each table's zones on their own instead, so one code
    can mean two zones.
    """
    if refit_codes:
        both = train.select(F.lit("train").alias("split"), "zip_code").union(test.select(F.lit("test").alias("split"), "zip_code"))
        refitted = encoding.refit_label_codes(both)
        train_codes, test_codes = (refitted.where(F.col("split") == split).drop("split") for split in ("train", "test"))
    else:
        train_codes = test_codes = encoding.label_codes(train, test).drop("seen")
    assembler = VectorAssembler(inputCols=list(columns), outputCol="features")
    # One row per zone: broadcasting the code table is bounded by the zone count.
    def prep(df: DataFrame, codes: DataFrame) -> DataFrame:
        return assembler.transform(df.join(F.broadcast(codes), "zip_code")).withColumn(
            "label", F.col("cnt").cast("double")
        )

    return prep(train, train_codes), prep(test, test_codes)


def fit_forest(
    train_rows: DataFrame,
    max_depth: int = settings.FOREST_MAX_DEPTH,
    max_bins: int = settings.FOREST_MAX_BINS,
    seed: int = settings.FOREST_SEED,
    trees: int = settings.FOREST_TREES,
) -> RandomForestRegressionModel:
    """Bootstrap forest with every feature considered at each split; a prediction is the tree mean.

    Node ids are cached with the training rows (checkpointed to the shared
    folder every 10 levels) and each pass may split up to 1 GiB of nodes at
    once, which keeps deep trees from re-deriving every row's node on every
    level.
    """
    rf = RandomForestRegressor(
        featuresCol="features",
        labelCol="label",
        numTrees=trees,
        featureSubsetStrategy="all",
        maxDepth=max_depth,
        maxBins=max_bins,
        seed=seed,
        bootstrap=True,
        cacheNodeIds=True,
        checkpointInterval=10,
        maxMemoryInMB=1024,
    )
    return rf.fit(train_rows)


def predict_forest(train: DataFrame, test: DataFrame, refit_codes: bool = False) -> DataFrame:
    """Fit the forest on ``train``; the test rows with their prediction."""
    require_filled(train, test)
    train_rows, test_rows = forest_inputs(train, test, refit_codes)
    return fit_forest(train_rows).transform(test_rows).select("zip_code", "pickup_hour", "cnt", "prediction")


def forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test row: the true count and the forest's prediction."""
    return predict_forest(*holdout(spark, data_dir))


def forest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute and squared error of the forest on the test year."""
    return metrics.score(forest_predictions(spark, data_dir))


def forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the forest, save it under the workspace, and report its feature importances."""
    train, test = holdout(spark, data_dir)
    require_filled(train, test)
    train_rows, _ = forest_inputs(train, test)
    model = fit_forest(train_rows)
    out = workspace.path(spark, "models", "forest", workspace.folder_id(data_dir))
    model.write().overwrite().save(out)
    names = schemas.FEATURE_COLUMNS + ["zip_code_le"]
    rows = [(n, float(v), model.getNumTrees, out) for n, v in zip(names, model.featureImportances.toArray())]
    return spark.createDataFrame(rows, "feature string, importance double, trees int, model_path string")


def forest_depth_parity(spark: SparkSession, data_dir: str, depths=(5, 12, 30)) -> DataFrame:
    """Test error of forests of increasing depth; the deepest stands in for an unlimited forest.

    Trees of 30 levels with fine bins are near to exact, unlimited trees.
    ``ratio_to_deepest`` shows how much a shallower, cheaper forest gives up.
    Trees deeper than the forecaster's own are grown region by region.
    """
    train, test = holdout(spark, data_dir)
    require_filled(train, test)
    train_rows, test_rows = forest_inputs(train, test)
    train_rows = workspace.cut_lineage(train_rows)
    test_rows = workspace.cut_lineage(test_rows)
    scores = []
    for depth in depths:
        if depth > settings.FOREST_MAX_DEPTH:
            predicted = deep_forest.predict_deep(train_rows, test_rows, depth, settings.FOREST_MAX_BINS, settings.FOREST_TREES, settings.FOREST_SEED)
        else:
            predicted = fit_forest(train_rows, max_depth=depth).transform(test_rows)
        row = metrics.score(predicted).first()
        scores.append((int(depth), settings.FOREST_MAX_BINS, float(row["mae"]), float(row["mse"])))
    deepest_mae = scores[-1][2]
    rows = [(d, b, mae, mse, mae / deepest_mae if deepest_mae else None) for d, b, mae, mse in scores]
    return spark.createDataFrame(rows, "max_depth int, max_bins int, mae double, mse double, ratio_to_deepest double")


def predict_both(train: DataFrame, test: DataFrame, refit_codes: bool = False) -> DataFrame:
    """The test rows once per forecaster, named in ``model``."""
    return predict_linear(train, test).withColumn("model", F.lit("linear")).unionByName(
        predict_forest(train, test, refit_codes).withColumn("model", F.lit("forest"))
    )


def zone_group_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error of both forecasters pooled by county; zones without a county form one group."""
    counties = tables.read_zones(spark, data_dir).select("zip_code", "county")
    placed = predict_both(*holdout(spark, data_dir)).join(F.broadcast(counties), "zip_code", "left")
    return placed.groupBy("model", "county").agg(
        F.count_distinct("zip_code").alias("zones"), F.count("*").alias("rows"), F.avg("cnt").alias("mean_cnt"), *metrics.error_columns()
    )


def original_forecast_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both forecasters on weather aligned by position and zone codes refitted per table.

    That is how the forecast was first made; beside :func:`forecast_evaluation`
    the scores show what it costs.  Rows that stay incomplete are left out.
    """

    def prepared(year: int) -> DataFrame:
        table = demand.shared_model_table(spark, data_dir, year).drop("index", "value", *settings.WEATHER_ELEMENTS)
        aligned = demand.join_weather(table, weather.weather_by_position(spark, data_dir, year))
        return workspace.cut_lineage(fill_global(workspace.cut_lineage(aligned)).dropna(subset=schemas.FEATURE_COLUMNS))

    train, test = prepared(settings.TRAIN_YEAR), prepared(settings.TEST_YEAR)
    scores = metrics.score(predict_both(train, test, refit_codes=True), by=["model"])
    return scores.select("model", F.lit(train.count()).cast("bigint").alias("train_rows"), F.col("rows").alias("test_rows"), "mae", "mse")


def forecast_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both holdout tables, fit both forecasters on 2015, score on 2016, write the scores."""
    for year in (settings.TRAIN_YEAR, settings.TEST_YEAR):
        demand.model_table(spark, data_dir, year)
    scores = metrics.score(predict_both(*holdout(spark, data_dir)), by=["model"]).drop("rows")
    out = workspace.path(spark, "scores", workspace.folder_id(data_dir))
    scores.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
