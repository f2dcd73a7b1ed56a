"""Deep trees against a plain search for the best split, and against their own laws."""

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from zonecast.operators import deep_forest


def plain_tree(x, y, w, cuts, asked, depth):
    """The prediction for one row by trying every cut of every feature; the first of equally good ones is taken."""
    share = lambda part: np.sum((w * y)[part]) ** 2 / np.sum(w[part])
    sides = [(f, cut, x[f] <= cut) for f in range(len(x)) for cut in cuts[f]]
    splits = [(-share(left) - share(~left), f, cut) for f, cut, left in sides if left.any() and not left.all()]
    if not depth or not splits or -min(splits)[0] <= share(w > 0) * (1 + 1e-12):
        return np.average(y, weights=w)
    _, f, cut = min(splits)
    side = (x[f] <= cut) == (asked[f] <= cut)
    return plain_tree(x[:, side], y[side], w[side], cuts, asked, depth - 1)


def test_a_branch_equals_a_plain_search():
    rng = np.random.default_rng(7)
    x, y, w = rng.random((3, 90)), rng.integers(0, 50, 90), rng.poisson(1, 90)
    known = w > 0
    values = np.sort(x[:, known])
    cuts = (values[:, 1:] + values[:, :-1]) / 2
    for depth in (0, 1, 4, 30):
        found = deep_forest.grow_branch(x, w, np.where(known, y, np.nan), depth, 256)
        assert np.allclose(found, [plain_tree(x[:, known], y[known], w[known], cuts, row, depth) for row in x.T])


def test_deep_trees_continue_below_their_first_levels(spark, monkeypatch):
    """Each row has a label of its own, which five levels can't tell apart."""
    monkeypatch.setattr(deep_forest, "REGION_ROWS", 100)
    rows = spark.range(800).select("id", F.col("id").cast("double").alias("label"), array_to_vector(F.array(F.col("id") % 20, F.floor(F.col("id") / 20)).cast("array<double>")).alias("features"))
    found = deep_forest.predict_deep(rows, rows, max_depth=30, max_bins=64, trees=4, seed=1).toPandas()
    assert sorted(found.id) == list(range(800))
    assert found.prediction.between(0, 799).all() and (found.prediction - found.label).abs().mean() < 3


def test_samples_draw_rows_as_often_as_a_bootstrap(spark):
    drawn = spark.range(100_000).select(deep_forest.times_drawn(3).alias("n")).toPandas().n
    assert abs(drawn.mean() - 1) < 0.02 and abs(drawn.var() - 1) < 0.03 and abs((drawn == 0).mean() - np.exp(-1)) < 0.01
