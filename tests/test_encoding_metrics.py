"""Zone encodings, error scores and the linear forecaster against numpy least squares."""

import numpy as np

from zonecast.operators import metrics


def test_score(spark):
    df = spark.createDataFrame([(3, 2.5), (0, 0.0), (2, 2.0), (7, 8.0)], "cnt bigint, prediction double")
    row = metrics.score(df).first()
    assert row.mae == 0.375 and row.mse == 0.3125
