"""Mix sources to target weights: a word budget shared out over a tree of domains, languages and sources.

The budget flows from the root down; each node gets its weight's share of its
parent's budget.  A leaf can use at most ``max_epochs`` times its own words.
What a node can't use goes to its siblings, by their weights; only what all of
them can't use is left to the siblings of their parent.

A leaf's budget is filled from seeded epochs: each epoch orders the leaf's
documents anew by a hash.  Whole epochs are taken entirely, the last one up to
the document that reaches the budget.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonecast import workspace
from zonecast.llm import text as texts

SEED = 17
MAX_EPOCHS = 2
#: Hash ranges of a leaf's documents in an epoch; running totals cross ranges by their sums, so no task orders a whole leaf.
RANGES = 2048


def count_words(text: Column) -> Column:
    """Words between ASCII white space; 0 for NULL."""
    # Each word has one first character: one that follows white space or the start.
    return F.coalesce(F.regexp_count(text, F.lit("(?<![^\\x20\\x09-\\x0D])[^\\x20\\x09-\\x0D]")), F.lit(0)).cast("long")


def _weight_of(level: str, weights: Mapping[str, float]) -> Column:
    """The weight of a node by its name; 1 if it has none."""
    found = F.lit(1.0)
    for name, weight in weights.items():
        found = F.when(F.col(level) == name, float(weight)).otherwise(found)
    return found


def leaf_budgets(leaves: DataFrame, weights: Mapping[str, Mapping[str, float]], budget: float | Column, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``leaves`` with a ``budget`` of words each.

    ``leaves`` has one row per leaf: a column for each level and ``words``.
    ``weights`` maps each level, from the root down, to the weights of its nodes
    by name; other nodes weigh 1.  A NULL name is a node of its own.  Nodes that
    weigh 0 get nothing.
    """
    levels = list(weights)
    live = F.lit(True)
    for level in levels:
        leaves = leaves.withColumn(f"_w_{level}", _weight_of(level, weights[level]))
        live = live & (F.col(f"_w_{level}") > 0)
    leaves = leaves.withColumn("_usable", F.when(live, F.col("words") * float(max_epochs)).otherwise(0.0)).withColumn("budget", F.lit(budget).cast("double"))
    for depth, level in enumerate(levels):
        nodes = leaves.groupBy(*levels[: depth + 1]).agg(F.sum("_usable").alias("_room"), F.first(f"_w_{level}").alias("_weight"), F.first("budget").alias("_above"))
        nodes = nodes.where("_room > 0")
        # Fill siblings in the order in which they run out.  The budget left per
        # weight rises while nodes are filled and falls afterwards: its highest
        # value is what every node that isn't full gets.
        siblings = Window.partitionBy(*(levels[:depth] or [F.lit(0)]))
        order = siblings.orderBy(F.col("_room") / F.col("_weight"), level)
        filled = F.coalesce(F.sum("_room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        still = F.sum("_weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        nodes = nodes.withColumn("_level", (F.col("_above") - filled) / still).withColumn("_level", F.max("_level").over(siblings))
        nodes = nodes.select(*(F.col(name).alias(f"_{name}") for name in levels[: depth + 1]), F.least("_room", F.col("_level") * F.col("_weight")).alias("_budget"))
        same = F.lit(True)
        for name in levels[: depth + 1]:
            same = same & F.col(name).eqNullSafe(F.col(f"_{name}"))
        leaves = leaves.join(nodes, same, "left").withColumn("budget", F.coalesce("_budget", F.lit(0.0))).drop("_budget", *(f"_{name}" for name in levels[: depth + 1]))
    return leaves.drop("_usable", *(f"_w_{level}" for level in levels))


def _same_leaf(levels: Sequence[str]) -> Column:
    """Equality of a row's levels with those of a leaf table whose columns start with ``_``."""
    same = F.lit(True)
    for name in levels:
        same = same & F.col(name).eqNullSafe(F.col(f"_{name}"))
    return same


def mix(
    documents: DataFrame,
    weights: Mapping[str, Mapping[str, float]],
    share: float = 0.5,
    max_epochs: int = MAX_EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """Draw documents so that their words follow the tree's weights.

    ``documents`` has ``doc_id``, ``n_words`` and a column for each level; all
    its columns are returned, with ``epoch`` (from 0; it replaces a column of
    that name).  A document drawn in two epochs has two rows.  The budget is
    ``share`` of all words.  Rows that repeat a doc_id within a leaf are drawn
    together, and those without words come with their place in the order.
    """
    levels = list(weights)
    documents, names = texts.set_aside(documents.drop("epoch"), (*levels, "doc_id", "n_words"))
    # A document's place in the last, partial epoch of its leaf.
    place = F.xxhash64("doc_id", F.lit(seed), "_epochs")
    part = F.pmod(F.shiftrightunsigned(place, 32), F.lit(RANGES))
    sizes = workspace.cut_lineage(documents.select(*levels, "doc_id", "n_words"), "sizes")
    leaves = sizes.groupBy(*levels).agg(F.sum("n_words").alias("words"))
    total = leaves.agg(F.coalesce(F.sum("words"), F.lit(0))).first()[0]
    budgets = leaf_budgets(leaves, weights, share * float(total), max_epochs).where("budget > 0")
    epochs = F.floor(F.col("budget") / F.col("words") + 1e-9).cast("int")
    plan = budgets.select(*(F.col(name).alias(f"_{name}") for name in levels), epochs.alias("_epochs"), (F.col("budget") - epochs * F.col("words")).alias("_rest"))
    plan = workspace.cut_lineage(plan, "leaf_plan")

    # The last epoch's documents up to the budget: first whole hash ranges, then places within one range.
    leaf = [f"_{name}" for name in levels]
    open_rows = sizes.join(plan.where("_rest > 0.5"), _same_leaf(levels)).select(*leaf, "_rest", "n_words", place.alias("_place"), part.alias("_part"))
    along = Window.partitionBy(*leaf).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = open_rows.groupBy(*leaf, "_part").agg(F.sum("n_words").alias("_words"), F.first("_rest").alias("_rest"))
    ranges = ranges.withColumn("_left", F.col("_rest") - F.coalesce(F.sum("_words").over(along), F.lit(0))).where("_left > 0")
    last = workspace.cut_lineage(ranges.groupBy(*leaf).agg(F.max("_part").alias("_last"), F.min("_left").alias("_left")), "last_ranges")
    edge = last.select(*(F.col(name).alias(f"_{name}") for name in leaf), "_last", "_left")
    within = Window.partitionBy(*leaf).orderBy("_place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    edge_rows = open_rows.join(edge, _same_leaf(leaf) & (F.col("_part") == F.col("_last"))).withColumn("_until", F.sum("n_words").over(within) - F.col("n_words"))
    bounds = edge_rows.where("_until < _left").groupBy(*leaf).agg(F.max("_last").alias("_last"), F.max("_place").alias("_bound"))
    bounds = bounds.select(*(F.col(name).alias(f"_{name}") for name in leaf), "_last", "_bound")
    plan = workspace.cut_lineage(plan.join(bounds, _same_leaf(leaf), "left").select(*leaf, "_epochs", "_last", "_bound"), "leaf_plan")

    drawn = documents.join(plan, _same_leaf(levels))
    in_last = F.coalesce((part < F.col("_last")) | ((part == F.col("_last")) & (place <= F.col("_bound"))), F.lit(False))
    times = F.col("_epochs") + in_last.cast("int")
    return drawn.withColumn("_times", times).where("_times > 0").withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("_times") - 1))).select(*documents.columns, "epoch").toDF(*names, "epoch")


#: Kinds of text that the sources hold, and the weights of the tree's nodes.
DOMAINS = {
    "books": ("src1", "src2", "src3", "src4"),
    "reference": ("src5", "src6", "src7", "src8", "src9"),
}
WEIGHTS = {
    "domain": {"web": 5, "books": 3, "reference": 2},
    "lang": {"en": 4, "de": 2, "es": 2, "fr": 2},
    "source": {"src0": 0.5},
}


def with_domain(documents: DataFrame) -> DataFrame:
    """Add ``domain`` by source; sources that DOMAINS doesn't name are web text."""
    domain = F.lit("web")
    for name, sources in DOMAINS.items():
        domain = F.when(F.col("source").isin(*sources), name).otherwise(domain)
    return documents.withColumn("domain", domain)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half of the corpus by words, drawn by domain, language and source weights."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "lang", "source", count_words(F.col("text")).alias("n_words"))
    return mix(with_domain(workspace.cut_lineage(documents, "word_counts")), WEIGHTS)
