"""Ranges around forecasts and drift between the years, against plain computations."""

import math
from collections import defaultdict

import numpy as np
import pytest

from zonecast import schemas
from zonecast.plans import demand, diagnostics, forecast


def test_ranges_hold_nine_in_ten_training_counts(spark, small_dir):
    train, test = forecast.holdout(spark, small_dir)
    errors = defaultdict(list)
    for row in forecast.predict_linear(train, train).collect():
        errors[row.zip_code, row.pickup_hour.hour].append(row.cnt - row.prediction)
    rows = diagnostics.with_ranges(train, test).collect()
    assert len(rows) == test.count()
    for row in rows:
        own = sorted(errors[row.zip_code, row.pickup_hour.hour])
        if own:
            low, high = (own[math.ceil(len(own) * part / 20) - 1] for part in (1, 19))
            assert (row.lower, row.upper) == (pytest.approx(row.prediction + low, abs=1e-7), pytest.approx(row.prediction + high, abs=1e-7))
        else:
            assert row.lower is None and row.upper is None
    held = [row for row in diagnostics.with_ranges(train, train).collect() if row.lower - 1e-7 <= row.cnt <= row.upper + 1e-7]
    assert len(held) >= 0.9 * train.count()


def test_drift_is_the_widest_gap_of_cumulative_shares(spark):
    rows = [("train", 1.0, None), ("train", 2.0, None), ("train", 2.0, 4.0), ("train", None, None), ("test", 2.0, None), ("test", 5.0, None)]
    got = {row.column_name: tuple(row)[1:] for row in diagnostics.column_drift(spark.createDataFrame(rows, "split string, a double, b double"), ["a", "b"]).collect()}
    # Up to 2 lie all of the training values and half of the test values.
    assert got == {"a": (1, 0, pytest.approx(5 / 3), 3.5, 0.5), "b": (3, 2, 4.0, None, None)}
    empty = diagnostics.column_drift(spark.createDataFrame([], "split string, a double"), ["a"]).collect()
    assert [tuple(row) for row in empty] == [("a", 0, 0, None, None, None)]


def test_every_model_column_has_its_drift(spark, small_dir):
    rows = {row.column_name: row for row in diagnostics.feature_drift(spark, small_dir).collect()}
    assert len(rows) == 19 and all(0 <= row.gap <= 1 for row in rows.values() if row.gap is not None)
    assert tuple(rows["value"])[1:] == tuple(rows["TMAX"])[1:]
    holdout = demand.shared_holdout(spark, small_dir).select("split", "cnt").collect()
    train, test = ([row.cnt for row in holdout if row.split == split] for split in ("train", "test"))
    share = lambda values, x: sum(value <= x for value in values) / len(values)
    assert rows["cnt"].gap == pytest.approx(max(abs(share(train, x) - share(test, x)) for x in {*train, *test}))


def test_leaving_features_out_never_improves_the_linear_fit(spark, small_dir):
    train, test = forecast.holdout(spark, small_dir)
    rows = {(row.model, row.left_out): row for row in diagnostics.ablation(train, test, trees=2).collect()}
    assert len(rows) == 8 and all(row.mae**2 <= row.mse for row in rows.values())
    full = rows["linear", "none"]
    assert all(rows["linear", group].train_mse >= full.train_mse * (1 - 1e-9) for group in diagnostics.FEATURE_GROUPS)
    scores = forecast.linear_forecast(spark, small_dir).first()
    assert (full.mae, full.mse) == (pytest.approx(scores.mae), pytest.approx(scores.mse))

    # Without the location: ordinary least squares with one constant.
    columns = [name for name in schemas.FEATURE_COLUMNS if name != "value"]
    known, coming = (rows.select(*columns, "cnt").toPandas().to_numpy(float) for rows in (train, test))
    mean, scale = known[:, :-1].mean(0), known[:, :-1].std(0)
    scale[scale == 0] = 1
    design = lambda data: np.column_stack([np.ones(len(data)), (data[:, :-1] - mean) / scale])
    solved = np.linalg.lstsq(design(known), known[:, -1])[0]
    assert rows["linear", "location"].mse == pytest.approx(np.mean((coming[:, -1] - design(coming) @ solved) ** 2), rel=1e-6)
