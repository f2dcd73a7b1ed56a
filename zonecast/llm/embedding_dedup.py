"""Near-duplicate embeddings by a subspace pigeonhole join, within each label.

Unit vectors with cosine >= c lie at squared distance <= 2 - 2c.  A fixed random
rotation spreads that distance evenly, and the rotated vector is split into
blocks.  If every block differed by more than its proportional part of the
squared distance, the whole would too: so each close pair is within budget in
at least one block.

Each block is range-joined on its first coordinate: cells as wide as the
block's radius, each compared with itself and the next cell.  Cells are cut
into tiles of bounded size, and one task compares two tiles.  Candidates of a
block are verified on the full vectors in double precision.  A pair counts only
in the first block that finds it, so pairs are never written or shuffled: a
task returns the number of links of each vector and a spanning set of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast import workspace
from zonecast.llm.components import connected_components

#: Blocks of a vector; one with fewer components has a block for each.
BLOCKS = 4
TILE_ROWS = 1000
_KEY = ["label", "block", "cell", "first_tile", "next_cell", "second_tile"]


def rotation(size: int, seed: int = 5) -> np.ndarray:
    """A random orthogonal matrix, the same for every task."""
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]


def block_budget(size: int, cosine: float) -> tuple[int, float]:
    """Number of blocks of a vector and the squared distance that each may have."""
    blocks = min(BLOCKS, size)
    return blocks, (2 - 2 * cosine) / blocks


def _block_distances(a: np.ndarray, b: np.ndarray, blocks: int) -> np.ndarray:
    """Squared distance of rows of two rotated arrays in each block."""
    square = (a - b) ** 2
    return np.stack([part.sum(axis=1) for part in np.array_split(square, blocks, axis=1)])


def matching_pairs(left: np.ndarray, right: np.ndarray | None, block: int, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of two tiles, or of one with itself, that are close enough and that ``block`` is the first to find."""
    turn = rotation(left.shape[1])
    norm = lambda values: values / np.linalg.norm(values, axis=1, keepdims=True)
    one = norm(left) @ turn
    other = one if right is None else norm(right) @ turn
    blocks, budget = block_budget(left.shape[1], cosine)
    budget = budget * (1 + 1e-9) + 1e-12
    a, b = (np.array_split(values, blocks, axis=1)[block] for values in (one, other))
    square = (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T
    i, j = np.nonzero(square <= budget + 1e-9)
    if right is None:
        i, j = i[i < j], j[i < j]
    found = []
    for start in range(0, len(i), 100_000):
        x, y = i[start : start + 100_000], j[start : start + 100_000]
        within = _block_distances(one[x], other[y], blocks) <= budget
        own = within[block] & (within.argmax(axis=0) == block)
        x, y = x[own], y[own]
        u, v = left[x], (left if right is None else right)[y]
        exact = (u * v).sum(axis=1) / (np.linalg.norm(u, axis=1) * np.linalg.norm(v, axis=1))
        found.append((x[exact >= cosine], y[exact >= cosine]))
    return tuple(np.concatenate([own[k] for own in found]) if found else np.zeros(0, np.int64) for k in range(2))


def _compare(cosine: float):
    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, second = table["vec_id"].to_numpy(), table["second"].to_numpy(zero_copy_only=False)
        values = pa.compute.list_flatten(table["embedding"]).to_numpy().astype(np.float64).reshape(len(ids), -1)
        at = [np.flatnonzero(~second), np.flatnonzero(second)]
        same = table["same"][0].as_py()
        i, j = matching_pairs(values if same else values[at[0]], None if same else values[at[1]], table["block"][0].as_py(), cosine)
        if not same:
            i, j = at[0][i], at[1][j]
        links = np.bincount(np.concatenate([i, j]), minlength=len(ids))
        # Each row's smallest id among those it reaches here: enough to connect what is linked.
        least = ids.copy()
        before = None
        while before is None or (before != least).any():
            before = least.copy()
            np.minimum.at(least, i, before[j])
            np.minimum.at(least, j, before[i])
        linked = links > 0
        return pa.table({"vec_id": ids[linked], "links": links[linked], "least": least[linked]})

    return compare


def near_duplicates(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Group vectors of the same label whose cosine is at least ``cosine``.

    Uses ``vec_id``, ``embedding`` and ``label``.  Returns per row ``vec_id``,
    ``n_links`` (other rows linked directly), ``component_id`` (smallest vec_id
    reachable) and ``kept`` (true for that one).  A row links with nothing if
    its label or vector is NULL, or the vector is zero, or holds NULL or a
    non-finite number.  Vectors of different length never link.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<float>").alias("embedding"), F.struct("label", F.size("embedding").alias("size")).alias("label"))
    broken = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label.label").isNotNull() & (F.col("label.size") > 0) & ~broken & F.exists("embedding", lambda x: x != 0))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = []
            for value in batch.column("embedding").to_pylist():
                own = np.array(value, np.float64)
                blocks, budget = block_budget(len(own), cosine)
                first = [part[0] for part in np.array_split(np.arange(len(own)), blocks)]
                radius = budget**0.5 * (1 + 1e-6)
                cells.append(np.floor(own / np.linalg.norm(own) @ rotation_of(len(own))[:, first] / radius).astype(np.int32).tolist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.list_(pa.int32()))], [*batch.schema.names, "cells"])

    known: dict[int, np.ndarray] = {}

    def rotation_of(size: int) -> np.ndarray:
        if size not in known:
            known[size] = rotation(size)
        return known[size]

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in usable.schema)
    placed = workspace.cut_lineage(usable.mapInArrow(place, f"{kinds}, cells array<int>"), "placed")
    in_cells = placed.select("vec_id", "embedding", "label", F.posexplode("cells").alias("block", "cell"))
    tiles = in_cells.groupBy("label", "block", "cell").agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("tiles"))
    tiles = workspace.cut_lineage(tiles, "tiles")
    near = [tiles.select("label", "block", (F.col("cell") + step).alias("cell"), F.col("tiles").alias(name)) for step, name in ((1, "before"), (-1, "after"))]
    around = tiles.join(near[0], ["label", "block", "cell"], "left").join(near[1], ["label", "block", "cell"], "left").fillna(0, ["before", "after"])

    tile = F.pmod(F.xxhash64("vec_id"), F.col("tiles")).cast("int")
    numbers = lambda count: F.filter(F.sequence(F.lit(0), F.greatest(count, F.lit(1)) - 1), lambda k: k < count)
    task = lambda cell, first, next_cell, second, is_second: F.struct(cell.alias("cell"), first.alias("first_tile"), next_cell.alias("next_cell"), second.alias("second_tile"), is_second.alias("second"))
    cell = F.col("cell")
    tasks = F.concat(
        F.transform(numbers(F.col("tiles")), lambda k: task(cell, F.least(k, tile), cell, F.greatest(k, tile), k < tile)),
        F.transform(numbers(F.col("after")), lambda k: task(cell, tile, cell + 1, k, F.lit(False))),
        F.transform(numbers(F.col("before")), lambda k: task(cell - 1, k, cell, tile, F.lit(True))),
    )
    dealt = in_cells.join(around, ["label", "block", "cell"]).select("vec_id", "embedding", "label", "block", F.explode(tasks).alias("task")).select("vec_id", "embedding", "label", "block", "task.*")
    same = (F.col("cell") == F.col("next_cell")) & (F.col("first_tile") == F.col("second_tile"))
    found = dealt.withColumn("same", same).groupBy(*_KEY).applyInArrow(_compare(cosine), "vec_id long, links long, least long")
    found = workspace.cut_lineage(found, "links")
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    components = connected_components(found.select(F.col("vec_id").alias("a"), F.col("least").alias("b")))
    component = F.coalesce("component_id", "vec_id")
    return (
        vectors.select("vec_id").join(counts, "vec_id", "left").join(components.withColumnRenamed("id", "vec_id"), "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at cosine 0.93."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
