"""Forests of deep trees: the first levels over all rows, the others within the regions that these leave.

A deep tree has nearly as many nodes as rows.  Histograms of every feature for every
node then outweigh the rows many times over.  Here MLlib grows each tree only until its
leaves hold few rows.  The rows of such a region go to one task, which grows the rest of
the branch and sends the rows to predict down with them, so no task holds a whole tree.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from multiprocessing.pool import ThreadPool

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast import workspace

#: Trees branch over all rows until a region holds about this many.
REGION_ROWS = 1 << 14

#: Trees whose first levels grow at the same time.
AT_ONCE = 6

#: How likely a row is drawn at most 0, 1, 2, ... times into a bootstrap sample.
DRAWN = np.cumsum(np.exp(-1) / np.cumprod([1.0, *range(1, 12)]))

#: A split must lower the squared error by more than rounding does.
ROUNDING = 1e-12


def times_drawn(seed: int) -> Column:
    """How often each row is in a bootstrap sample."""
    return F.aggregate(F.transform(F.array(F.rand(seed)), lambda u: sum((u > F.lit(float(p))).cast("int") for p in DRAWN)), F.lit(0), lambda a, b: a + b)


def bins(values: np.ndarray, known: np.ndarray, max_bins: int) -> np.ndarray:
    """The bin of each value; cuts lie midway between known values, or between their quantiles if there are too many."""
    seen = np.unique(values[known])
    if len(seen) > max_bins:
        seen = np.unique(np.quantile(values[known], np.linspace(0, 1, max_bins), method="nearest"))
    return np.searchsorted((seen[1:] + seen[:-1]) / 2, values)


def best_splits(node: np.ndarray, binned: np.ndarray, weight: np.ndarray, total: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For each node the feature, or -1, and the last bin on its left that lower the squared error most.

    ``total`` is a row's label times its weight.
    """
    w, s = np.bincount(node, weight), np.bincount(node, total)
    w_before, s_before = np.cumsum(w) - w, np.cumsum(s) - s
    best, feature, last = s * s / w * (1 + ROUNDING), np.full(len(w), -1), np.zeros(len(w), "int64")
    start, position = node * width, np.arange(len(node))
    for f, column in enumerate(binned):
        cell = start + column
        if len(w) * width <= 4 * len(node):
            w_cell = np.bincount(cell, weight)
            cells = np.flatnonzero(w_cell)
            w_up_to, s_up_to = np.cumsum(w_cell[cells]), np.cumsum(np.bincount(cell, total)[cells])
        else:  # most cells are empty: sort the rows instead
            packed = np.sort(cell << 32 | position)
            order, key = packed & 0xFFFFFFFF, packed >> 32
            ends = np.append(np.flatnonzero(key[1:] != key[:-1]), len(key) - 1)
            cells, w_up_to, s_up_to = key[ends], np.cumsum(weight[order])[ends], np.cumsum(total[order])[ends]
        of = cells // width
        inner = np.flatnonzero(of[1:] == of[:-1])
        if not len(inner):
            continue
        of, left = of[inner], cells[inner] % width
        w_left, s_left = w_up_to[inner] - w_before[of], s_up_to[inner] - s_before[of]
        score = s_left**2 / w_left + (s[of] - s_left) ** 2 / (w[of] - w_left)
        first = np.flatnonzero(np.diff(of, prepend=-1))
        most = np.maximum.reduceat(score, first)
        top = np.flatnonzero((score == np.repeat(most, np.diff(first, append=len(of)))) & (score > best[of]))[::-1]
        best[of[top]], feature[of[top]], last[of[top]] = score[top], f, left[top]
    return feature, last


def grow_branch(features: np.ndarray, weight: np.ndarray, label: np.ndarray, depth: int, max_bins: int) -> np.ndarray:
    """Grow a regression tree from the rows with a weight and return its prediction for every row.

    ``features`` has a line for each feature.  Labels of rows without a weight are not read.
    """
    total = np.where(weight > 0, weight * label, 0.0)
    binned = np.stack([bins(values, weight > 0, max_bins).astype(np.min_scalar_type(max_bins)) for values in features])
    prediction, rows, node = np.empty(len(weight)), np.arange(len(weight)), np.zeros(len(weight), "int64")
    for level in range(depth + 1):
        prediction[rows] = (np.bincount(node, total) / np.bincount(node, weight))[node]
        if level == depth:
            break
        known = weight > 0
        feature, last = best_splits(node[known], binned[:, known], weight[known], total[known], max_bins)
        split = feature >= 0
        kept = split[node]
        if not kept.any():
            break
        rows, node, weight, total, binned = rows[kept], node[kept], weight[kept], total[kept], binned[:, kept]
        right = binned[feature[node], np.arange(len(node))] > last[node]
        node = 2 * (np.cumsum(split) - 1)[node] + right
    return prediction


def predict_deep(train: DataFrame, test: DataFrame, max_depth: int, max_bins: int, trees: int, seed: int) -> DataFrame:
    """The test rows with the mean ``prediction`` of deep trees, each grown on a bootstrap sample of ``train``.

    Both have ``features``, a vector without NULLs, and ``train`` has a ``label``.  Every
    feature is considered at each split.  A region below the first levels has bins of its own.
    """
    drawn = [f"drawn_{tree}" for tree in range(trees)]
    train = workspace.cut_lineage(train.select("features", "label", *(times_drawn(seed + tree).alias(name) for tree, name in enumerate(drawn))), "bags")
    test = workspace.cut_lineage(test.withColumn("row", F.monotonically_increasing_id()), "numbered")
    top = min(max_depth, max(0, int(np.ceil(np.log2(max(1, train.count()) / REGION_ROWS)))))

    def first_levels(tree: int):
        grower = DecisionTreeRegressor(maxDepth=top, maxBins=max_bins, seed=seed, weightCol=drawn[tree], leafCol=f"leaf_{tree}", predictionCol="")
        return grower.fit(train.where(F.col(drawn[tree]) > 0))

    with ThreadPool(AT_ONCE) as pool:
        tops = pool.map(inheritable_thread_target(train.sparkSession)(first_levels), range(trees))

    # Rows to predict are in no sample.
    rows = train.withColumn("row", F.lit(-1).cast("bigint")).unionByName(
        test.select("features", "row", F.lit(0.0).alias("label"), *(F.lit(0).alias(name) for name in drawn))
    )
    for model in tops:
        rows = model.transform(rows)
    placed = rows.select(
        "row", "label", F.array(*drawn).alias("drawn"), F.array(*(F.col(f"leaf_{tree}").cast("int") for tree in range(trees))).alias("leaves"), vector_to_array("features").alias("features")
    )

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            row, label = (batch[name].to_numpy(zero_copy_only=False) for name in ("row", "label"))
            weights, leaves, features = (batch[name].flatten().to_numpy(zero_copy_only=False).reshape(len(row), -1).T for name in ("drawn", "leaves", "features"))
            dealt = []
            for tree in range(trees):
                used = np.flatnonzero((row >= 0) | (weights[tree] > 0))
                used = used[np.argsort(leaves[tree][used], kind="stable")]
                for part in np.split(used, np.flatnonzero(np.diff(leaves[tree][used])) + 1):
                    if len(part):
                        block = np.vstack([row[part], weights[tree][part], label[part], features[:, part]]).astype("float64")
                        dealt.append((tree, int(leaves[tree][part[0]]), len(part), zlib.compress(block.tobytes(), 1)))
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*dealt), (pa.int32(), pa.int32(), pa.int32(), pa.binary()))], ["tree", "leaf", "n", "block"])

    def grow(region: pa.Table) -> pa.Table:
        blocks = [np.frombuffer(zlib.decompress(block)).reshape(-1, n) for n, block in zip(region["n"].to_pylist(), region["block"].to_pylist())]
        row, weight, label, *features = np.hstack(blocks)
        asked = row >= 0
        prediction = grow_branch(np.stack(features), weight, label, max_depth - top, max_bins)
        return pa.table({"row": row[asked].astype("int64"), "prediction": prediction[asked]})

    # The blocks are small for the work that they mean, so their number of partitions follows the regions.
    regions = placed.mapInArrow(deal, "tree int, leaf int, n int, block binary").repartition(max(1, (trees << top) // 8), "tree", "leaf")
    predicted = regions.groupBy("tree", "leaf").applyInArrow(grow, "row bigint, prediction double")
    return test.join(predicted.groupBy("row").agg(F.avg("prediction").alias("prediction")), "row").drop("row")
