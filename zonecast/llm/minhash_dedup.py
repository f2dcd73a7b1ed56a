"""Near-duplicate documents by an all-pairs Hamming join of b-bit MinHash signatures.

A document's signature has 64 positions of 8 bits, each the hash of the
smallest of its shingles under one permutation.  Two documents with Jaccard
similarity J differ in about 64 * (1 - J) positions.

The positions are split into c chunks.  If two signatures differ in at most
2c - 1 positions, some chunk differs in at most one, so leaving out each
position of each chunk in turn gives 64 keys of which the two share at least
one: the join finds every pair within that distance.  c is chosen so that a pair
at the least similarity is further apart with a probability below 0.0001; it is
11 for 0.85.  Every pair found is confirmed on the full shingle sets.

Documents with equal sets form one class before anything is joined.  In each
bucket of a key, members are first compared with one leader only; what the
links found so far already connect is not compared again.

An odd sketch spares most other comparisons: 1024 bits, each telling whether an
odd number of shingles fell on it.  Two sketches differ in at most as many bits as
their sets differ in shingles, so a pair whose sketches differ in more than the
similarity allows is left out without any risk.

Joins of keys, signatures and texts ask for a merge.  Spark would broadcast them
by the compressed size of the sets, which misses that each has 64 keys, and they
would fill the driver's memory.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast import workspace
from zonecast.llm import text
from zonecast.llm.components import connected_components

POSITIONS = 64
BITS = 8
#: Accepted chance that a pair at the least similarity lies beyond the signature distance.
MISS_CHANCE = 1e-4
SKETCH_WORDS = 16
#: Rounds in which bucket members are compared with one leader, before all that is still apart is compared.
LEADER_ROUNDS = 2

_PERMUTATIONS = np.random.default_rng(20240229).integers(0, 2**63, POSITIONS, np.uint64) * np.uint64(2) + np.uint64(1)
_PLANES = [f"p{i}" for i in range(BITS)]
_SKETCH = [f"o{i}" for i in range(SKETCH_WORDS)]
_PROFILE = "doc_id long, text_hash long, n_shingles long, set_hash binary, " + ", ".join(f"{name} long" for name in _PLANES + _SKETCH)


def chunks_for(percent: int) -> int:
    """The fewest chunks that miss a pair with that similarity with a chance below MISS_CHANCE."""
    differ = 1 - percent / 100
    chances = [math.comb(POSITIONS, k) * differ**k * (1 - differ) ** (POSITIONS - k) for k in range(POSITIONS + 1)]
    return next(chunks for chunks in range(1, POSITIONS // 2 + 1) if chunks == POSITIONS // 2 or sum(chances[2 * chunks :]) < MISS_CHANCE)


def signature_planes(shingles: np.ndarray) -> np.ndarray:
    """The signature as one 64-bit word per bit: bit i of word k is bit k of position i."""
    least = np.full(POSITIONS, np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[start : start + 4096, None] * _PERMUTATIONS).min(axis=0), out=least)
    values = (least * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)
    at = np.arange(POSITIONS, dtype=np.uint64)
    return np.array([(((values >> np.uint64(k)) & np.uint64(1)) << at).sum(dtype=np.uint64) for k in range(BITS)]).view(np.int64)


def odd_sketch(shingles: np.ndarray) -> np.ndarray:
    """Bit i tells whether an odd number of shingles has the hash i."""
    odd = np.bincount((shingles >> np.uint64(40)).astype(np.int64) % (64 * SKETCH_WORDS), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def may_be_similar(percent: int, one: str, other: str) -> Column:
    """False only for pairs whose sizes or sketches rule out the similarity."""
    at = lambda side, name: F.col(f"{side}.{name}")
    differing = sum((F.bit_count(at(one, name).bitwiseXOR(at(other, name))) for name in _SKETCH[1:]), F.bit_count(at(one, _SKETCH[0]).bitwiseXOR(at(other, _SKETCH[0]))))
    sizes = [at(one, "n_shingles"), at(other, "n_shingles")]
    return (100 * F.least(*sizes) >= percent * F.greatest(*sizes)) & (differing * (100 + percent) <= (100 - percent) * (sizes[0] + sizes[1]))


def _profiler(width: int):
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.slices(batches):
            sizes, hashes, bits = [], [], []
            for value in text.utf8_values(batch.column(1)):
                shingles = text.shingle_set(value, width)
                sizes.append(len(shingles))
                hashes.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                bits.append(np.concatenate([signature_planes(shingles), odd_sketch(shingles)]))
            columns = np.array(bits).reshape(-1, BITS + SKETCH_WORDS).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(hashes, pa.binary()), *map(pa.array, columns)],
                ["doc_id", "text_hash", "n_shingles", "set_hash", *_PLANES, *_SKETCH],
            )

    return profile


def key_masks(chunks: int) -> list[int]:
    """The positions that each key is made of, as signed 64-bit numbers: each chunk without each of its positions."""
    masks = []
    for chunk in np.array_split(np.arange(POSITIONS), chunks):
        for left_out in chunk:
            kept = sum(1 << int(i) for i in chunk if i != left_out)
            masks.append(kept - (1 << 64) if kept >= 1 << 63 else kept)
    return masks


def _mask_array(chunks: int) -> Column:
    return F.array(*(F.lit(mask).cast("long") for mask in key_masks(chunks)))


def with_bucket_keys(sets: DataFrame, chunks: int) -> DataFrame:
    """``id``, ``place`` and ``key``: for each set its 64 keys, numbered from 0."""
    masked = sets.select("id", *_PLANES, F.posexplode(_mask_array(chunks)).alias("place", "mask"))
    return masked.select("id", "place", F.xxhash64("mask", *(F.col(p).bitwiseAND(F.col("mask")) for p in _PLANES)).alias("key"))


def _differing(one: str, other: str) -> Column:
    """The positions in which two signatures differ, as the bits of a number."""
    planes = [F.col(f"{one}.{name}").bitwiseXOR(F.col(f"{other}.{name}")) for name in _PLANES]
    return functools.reduce(Column.bitwiseOR, planes)


def _first_shared(chunks: int, one: str, other: str) -> Column:
    """Whether two sets of a bucket share no key before the bucket's own."""
    earlier = F.slice(_mask_array(chunks), F.lit(1), F.col(f"{one}.place"))
    return ~F.exists(earlier, lambda mask: _differing(one, other).bitwiseAND(mask) == 0)


def _confirm(pairs: DataFrame, sets: DataFrame, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose full shingle sets are similar enough."""
    near = (
        pairs.join(sets.alias("x").hint("merge"), F.col("a") == F.col("x.id")).join(sets.alias("y").hint("merge"), F.col("b") == F.col("y.id"))
        .where((F.bit_count(_differing("x", "y")) <= 2 * chunks_for(percent) - 1) & may_be_similar(percent, "x", "y"))
        .select("a", "b")
    )
    near = workspace.cut_lineage(near, "near")
    needed = sets.join(near.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "id", "left_semi").select("id", "first.*")
    texts = workspace.cut_lineage(documents.join(needed, ["doc_id", "text_hash"]).groupBy("id").agg(F.max("text").alias("text")), "texts")

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, last_set = None, None
        for batch in text.slices(batches):
            keep = []
            for one, other in zip(text.utf8_values(batch.column(2)), text.utf8_values(batch.column(3)), strict=True):
                if other != last:  # the join leaves equal texts of b together
                    last, last_set = other, text.shingle_set(other, width)
                one_set = text.shingle_set(one, width)
                both = len(np.intersect1d(last_set, one_set, assume_unique=True))
                keep.append(100 * both >= percent * (len(last_set) + len(one_set) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    with_texts = near.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")).hint("merge"), "a").join(
        texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")).hint("merge"), "b"
    )
    return with_texts.select("a", "b", "text_a", "text_b").mapInArrow(similar, "a long, b long")


def near_duplicates(documents: DataFrame, width: int = 3, percent: int = 85) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Uses the columns ``doc_id`` (integer) and ``text``; others are ignored.
    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest doc_id reachable over links) and ``kept`` (true for that
    smallest one).  NULL, empty and blank texts have no shingles and link with
    nothing.  If a doc_id occurs with several texts, they count as one node,
    which has the links of either.  A NULL doc_id gets a NULL component and is kept.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))
    profiles = workspace.cut_lineage(documents.mapInArrow(_profiler(width), _PROFILE), "profiles")
    known = profiles.where("n_shingles > 0 AND doc_id IS NOT NULL")
    # A set has a number of its own, since one doc_id can be the first of several sets.
    classes = known.groupBy("set_hash").agg(F.min(F.struct("doc_id", "text_hash")).alias("first"), F.max("n_shingles").alias("n_shingles"), *(F.max(p).alias(p) for p in _PLANES + _SKETCH))
    sets = workspace.cut_lineage(classes.withColumn("id", F.monotonically_increasing_id()), "sets")

    keys = with_bucket_keys(sets, chunks_for(percent))
    buckets = keys.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").select("key")
    shared = workspace.cut_lineage(keys.join(buckets.hint("merge"), "key"), "shared_keys")

    links = known.join(sets.select("set_hash", F.col("first.doc_id").alias("b")), "set_hash").where("doc_id != b").select(F.col("doc_id").alias("a"), "b")
    near = compared = None
    for round_number in range(LEADER_ROUNDS + 1):
        if near is None:
            placed = shared.withColumn("component_id", F.col("id"))
        else:
            placed = shared.join(connected_components(near), "id", "left").withColumn("component_id", F.coalesce("component_id", "id"))
        apart = placed.groupBy("key").agg(F.min("component_id").alias("first"), F.max("component_id").alias("last")).where("first < last")
        if round_number < LEADER_ROUNDS:
            # The leader is the smallest member of the smallest, then of the largest component.
            leading = "first" if round_number % 2 == 0 else "last"
            pairs = placed.join(apart.select("key", F.col(leading).alias("leader")), "key").where("component_id != leader").select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b"))
        else:
            open_keys = placed.join(apart.select("key"), "key").join(sets.select("id", "n_shingles", *_PLANES, *_SKETCH), "id")
            open_pairs = open_keys.alias("x").join(open_keys.alias("y"), "key").where(F.col("x.component_id") < F.col("y.component_id"))
            # Alike sets share many keys, so a pair counts in the first of their buckets only.
            pairs = open_pairs.where(may_be_similar(percent, "x", "y") & _first_shared(chunks_for(percent), "x", "y")).select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))
        pairs = workspace.cut_lineage(pairs.distinct() if compared is None else pairs.distinct().join(compared, ["a", "b"], "left_anti"), "pairs")
        compared = pairs if compared is None else compared.union(pairs)
        found = workspace.cut_lineage(_confirm(pairs, sets, documents, width, percent), "confirmed")
        near = found if near is None else near.union(found)

    for side in ("a", "b"):
        near = near.join(sets.select(F.col("id").alias(side), F.col("first.doc_id").alias(f"doc_{side}")), side)
    components = connected_components(links.union(near.where("doc_a != doc_b").select("doc_a", "doc_b")))
    component = F.coalesce("component_id", "doc_id")
    return profiles.join(components, profiles["doc_id"] == components["id"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents: three-word shingles, similarity 0.85 or more."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
