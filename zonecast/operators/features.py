"""Per-zone row lags and trailing rolling statistics over the hour panel.

Offsets and frames count rows, not hours.  All features share one window
ordering, so Spark sorts each zone once.  Trailing sums come from differences
of running sums (exact for integers, linear in the number of rows) instead of
re-aggregating a sliding frame for every row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from zonecast import settings
from zonecast.functions import rolling


def add_lags(
    panel: DataFrame,
    lags: Mapping[str, int] = settings.LAGS,
    value: str = "cnt",
    partition_by: str = "zip_code",
    order_by: str = "pickup_hour",
) -> DataFrame:
    """Add ``name = value`` taken ``offset`` rows earlier in the same partition."""
    w = Window.partitionBy(partition_by).orderBy(order_by)
    return panel.withColumns({name: F.lag(value, offset).over(w) for name, offset in lags.items()})


def with_running_sums(panel: DataFrame, window: WindowSpec, value: str = "cnt") -> DataFrame:
    """Add each row's position in ``window`` and the running sums that :func:`frame_sums` reads."""
    running = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return panel.withColumns(
        {
            "_pos": F.row_number().over(window) - 1,
            "_run_s": F.sum(F.col(value)).over(running),
            "_run_q": F.sum(F.col(value) * F.col(value)).over(running),
        }
    )


def frame_sums(window: WindowSpec, rows: int) -> tuple[Column, Column, Column]:
    """Count, sum and sum of squares over the previous ``rows`` rows, current row excluded."""

    def trailing(name: str) -> Column:
        zero = F.lit(0).cast("bigint")
        return F.coalesce(F.lag(name, 1).over(window), zero) - F.coalesce(F.lag(name, rows + 1).over(window), zero)

    return F.least(F.col("_pos"), F.lit(rows)).cast("bigint"), trailing("_run_s"), trailing("_run_q")


def add_rolling(
    panel: DataFrame,
    frames: Mapping[str, tuple[str, int]] = settings.ROLLING,
    value: str = "cnt",
    partition_by: str = "zip_code",
    order_by: str = "pickup_hour",
) -> DataFrame:
    """Add trailing statistics over the previous ``rows`` rows, current row excluded.

    ``frames`` maps an output name to ``("mean", rows)`` or ``("std", rows)``;
    the value column must hold integers.
    """
    w = Window.partitionBy(partition_by).orderBy(order_by)
    staged = with_running_sums(panel, w, value)
    cols = {}
    for name, (kind, rows) in frames.items():
        n, s, q = frame_sums(w, rows)
        if kind == "mean":
            cols[name] = rolling.rounded_mean(n, s)
        elif kind == "std":
            cols[name] = rolling.rounded_stddev(n, s, q)
        else:
            raise ValueError(f"unknown rolling statistic {kind!r}")
    return staged.withColumns(cols).drop("_pos", "_run_s", "_run_q")
