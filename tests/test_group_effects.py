"""Least squares with group effects against numpy on the full design, and with many groups."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from zonecast.operators import group_effects


def test_fit_equals_the_full_design(spark):
    draw = np.random.default_rng(5)
    n = 600
    group = draw.integers(0, 9, n)
    x = np.column_stack([draw.normal(5000, 3, n), draw.normal(size=n), group * 2.0, np.ones(n)])
    x = np.column_stack([x, x[:, 0] * 2 - 7])  # repeats the first feature
    y = x[:, 0] * 0.3 - x[:, 1] * 4 + group**2 + draw.normal(size=n)
    names = [f"f{i}" for i in range(x.shape[1])]
    rows = spark.createDataFrame([(int(g), *map(float, values), float(label)) for g, values, label in zip(group, x, y)], ["g", *names, "y"])
    fit = group_effects.fit_group_effects(rows, names, "y", "g")
    design = np.column_stack([x - x.mean(axis=0), *(group == g for g in range(9))]).astype(float)
    want = design @ np.linalg.lstsq(design, y, rcond=None)[0]
    got = rows.join(fit.effects, "g").select("y", (F.col("effect") + fit.shared_part()).alias("p")).collect()
    assert np.allclose(sorted(row.p for row in got), sorted(want), atol=1e-6)
    assert fit.coefficients["f2"] == fit.coefficients["f3"] == 0.0


def test_ten_thousand_groups(spark):
    # Made-up rows without noise: 3 x + 1000 - g.
    rows = spark.range(50000).select((F.col("id") % 10000).alias("g"), F.xxhash64("id").cast("double").alias("h")).select("g", (F.col("h") / 2.0**63).alias("x"))
    fit = group_effects.fit_group_effects(rows.withColumn("y", 3 * F.col("x") + 1000 - F.col("g")), ["x"], "y", "g")
    assert fit.coefficients["x"] == pytest.approx(3)
    assert fit.effects.count() == 10000
    assert fit.effects.agg(F.max(F.abs(F.col("effect") - (1000 - F.col("g"))))).first()[0] < 1e-6
