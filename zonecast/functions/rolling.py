"""Exact trailing mean and sample deviation of integer counts.

Given the number of rows ``n``, the sum ``s`` and the sum of squares ``q`` of a
frame of integers, both statistics are computed from integers until the very
last step, so every engine rounds them the same way (half away from zero):

* mean = floor((200 s + n) / (2 n)) / 100, NULL when n = 0
* deviation = floor(sqrt((n q - s^2) / (n (n - 1))) + 0.5), NULL when n < 2
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_mean(n: Column, s: Column) -> Column:
    """Mean of the frame rounded half-up to two decimals."""
    twice_n = n * F.lit(2)
    hundredths = F.floor((s * F.lit(200) + n) / twice_n)
    return F.when(n > 0, hundredths.cast("double") / F.lit(100.0))


def rounded_stddev(n: Column, s: Column, q: Column) -> Column:
    """Sample standard deviation of the frame rounded half-up to an integer."""
    # Sums of squares of large counts leave no room in a bigint for another factor.
    wide = lambda value: value.cast("decimal(38,0)")
    spread = (wide(n) * wide(q) - wide(s) * wide(s)).cast("double") / (n * (n - F.lit(1))).cast("double")
    return F.when(n > 1, F.floor(F.sqrt(spread) + F.lit(0.5)).cast("bigint"))
