"""Order-dependent operators without a single-partition window.

A global order is split on a leading grouping key: windows run inside each
group in parallel, and only a one-row-per-group summary (group sizes, or each
group's first non-NULL values) is combined across groups.  That summary is
bounded by the number of groups, so it is broadcast back safely.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def row_ordinal(
    df: DataFrame,
    order_by: Sequence[str],
    group_col: str,
    name: str = "pos",
) -> DataFrame:
    """0-based position of each row in ``order_by`` order over the whole frame.

    ``group_col`` must be the first ``order_by`` column (or ordered like it):
    rows are numbered inside each group and shifted by the sizes of all
    earlier groups.
    """
    if order_by[0] != group_col:
        raise ValueError("group_col must lead the ordering")
    inner = Window.partitionBy(group_col).orderBy(*order_by)
    numbered = df.withColumn("_inner_pos", F.row_number().over(inner) - 1)
    sizes = df.groupBy(group_col).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy(group_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        group_col, F.coalesce(F.sum("_size").over(before), F.lit(0)).cast("bigint").alias("_offset")
    )
    return (
        numbered.join(F.broadcast(offsets), group_col)
        .withColumn(name, (F.col("_offset") + F.col("_inner_pos")).cast("bigint"))
        .drop("_offset", "_inner_pos")
    )


def _next_non_null(col: str, w: Window) -> Column:
    return F.last(F.col(col), ignorenulls=True).over(w)


def backfill_within(df: DataFrame, cols: Sequence[str], partition_by: str, order_by: Sequence[str]) -> DataFrame:
    """Each NULL takes the nearest later non-NULL value of its column in the same partition.

    ``last(ignorenulls)`` over a running frame in descending order is linear
    in the partition size.
    """
    desc = Window.partitionBy(partition_by).orderBy(*[F.col(c).desc() for c in order_by]).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return df.withColumns({c: _next_non_null(c, desc) for c in cols})


def backfill_global(df: DataFrame, cols: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Backfill over the whole frame in ``order_by`` order, crossing group boundaries.

    Groups are the values of the first ``order_by`` column.  Inside a group the
    fill is a window; a group's trailing NULLs then take the first non-NULL
    value of the nearest later group, read from a one-row-per-group summary.
    """
    group = order_by[0]
    inside = backfill_within(df, cols, group, order_by)
    first_row = F.struct(*order_by)
    heads = inside.groupBy(group).agg(*[F.min_by(F.col(c), first_row).alias(c) for c in cols])
    later = Window.orderBy(F.col(group).desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry = heads.select(group, *[_next_non_null(c, later).alias(f"_carry_{c}") for c in cols])
    return (
        inside.join(F.broadcast(carry), group, "left")
        .withColumns({c: F.coalesce(F.col(c), F.col(f"_carry_{c}")) for c in cols})
        .drop(*[f"_carry_{c}" for c in cols])
        .select(*df.columns)
    )
