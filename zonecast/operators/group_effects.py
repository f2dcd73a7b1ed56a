"""Least squares with an effect of its own for every group, in one pass over the rows.

Groups as indicator columns would make the design as wide as there are groups.  Instead,
each group's means and covariances are summed up in one aggregate.  The covariances
within groups hold all that the shared coefficients depend on, so these come from one
small system; a group's effect is then what its means leave over.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast import workspace

#: Share of the largest singular value below which a direction counts as undetermined.
SINGULAR = 1e-12


@dataclass
class GroupedFit:
    """Shared coefficients by feature, and a table with the ``effect`` of each group."""

    coefficients: dict[str, float]
    effects: DataFrame
    group: str

    def shared_part(self) -> Column:
        """What the features add to a row's group effect."""
        return sum((F.lit(value) * F.col(name) for name, value in self.coefficients.items()), F.lit(0.0))


def fit_group_effects(rows: DataFrame, features: Sequence[str], label: str, group: str) -> GroupedFit:
    """Fit ``label`` to ``features`` and a constant for each value of ``group``; no value may be NULL.

    Of several equally good solutions, the one with the smallest coefficients is
    taken, in units of each feature's deviation within groups.  A feature that is
    constant within every group has the coefficient 0.
    """
    columns = [*features, label]
    numbers = rows.select(group, *(F.col(name).cast("double").alias(f"x{i}") for i, name in enumerate(columns)))
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    moments = numbers.groupBy(group).agg(
        F.count("*").alias("n"),
        *(F.avg(f"x{i}").alias(f"m{i}") for i in range(len(columns))),
        *(F.covar_pop(f"x{i}", f"x{j}").alias(f"c{i}_{j}") for i, j in pairs),
    )
    moments = workspace.cut_lineage(moments, "moments")
    summed = moments.agg(*(F.coalesce(F.sum(F.col("n") * F.col(f"c{i}_{j}")), F.lit(0.0)) for i, j in pairs)).first()
    spread = np.zeros((len(columns), len(columns)))
    for (i, j), value in zip(pairs, summed, strict=True):
        spread[i, j] = spread[j, i] = value

    size = len(features)
    scale = np.sqrt(np.diag(spread)[:size])
    varies = scale > 0
    scaled = spread[:size, :size][np.ix_(varies, varies)] / np.outer(scale[varies], scale[varies])
    solved = np.zeros(size)
    solved[varies] = np.linalg.lstsq(scaled, spread[:size, size][varies] / scale[varies], rcond=SINGULAR)[0] / scale[varies]
    explained = sum((F.lit(float(value)) * F.col(f"m{i}") for i, value in enumerate(solved)), F.lit(0.0))
    return GroupedFit(dict(zip(features, map(float, solved), strict=True)), moments.select(group, (F.col(f"m{size}") - explained).alias("effect")), group)
