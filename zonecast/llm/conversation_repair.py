"""Repair the structure of conversations with the cheapest edits.

A repaired conversation is empty, or has an optional system turn and then pairs of a
user turn and an answer.  Turns can be kept, deleted or given another role, and empty
ones inserted, each at a price.

The edits are found by a shortest path over the turns and what was said last.  A
path's weight is one integer: its high digits are the cost, its low ones the letters
of the edits, the first one highest and zeros after the last one.  The smaller integer
is therefore the lower cost or, at equal cost, the edits that come first in the
alphabet; nothing else breaks ties.

Long conversations are split.  Each run of at most about a thousand turns is solved
for every state that it can begin and end in, wherever Spark places it.  Only the
letters of the edits are then put together by conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast import workspace

#: Binary digits of a turn's number within its run.
RUN_BITS = 10
WHITE_SPACE = " \t\n\x0b\x0c\r"

#: What each edit costs, and a turn whose text breaks off, unless it is deleted.
KEEP, RENAME, DELETE, INSERT, BROKEN_OFF = 0, 1, 2, 5, 5

# What was said last: nothing, a system turn, a user turn, an answer.
_STATES = range(4)
_FOLLOWS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_COMPLETE = (0, 3)
_DUE = ("u", "u", "a", "u")
_ROLES = {"u": "user", "a": "assistant"}

_SOLVED = "conv_id long, run long, first long, initials string, faults string, paths array<struct<begin:int,end:int,cost:long,edits:string>>"
_CHOSEN = "conv_id long, run long, blank long, duplicate long, truncated long, illegal long, cost long, edits string, turns array<struct<number:long,place:int,role:string>>"


class Weights:
    """Integers that order edits by cost, then alphabet."""

    def __init__(self, width: int) -> None:
        self.bits = 8 * width

    def of(self, cost: int, edits: str) -> int:
        return (cost << self.bits) + int.from_bytes(edits.encode().ljust(self.bits // 8, b"\0"))

    def read(self, weight: int) -> tuple[int, str]:
        cost = weight >> self.bits
        return cost, (weight - (cost << self.bits)).to_bytes(self.bits // 8).rstrip(b"\0").decode()

    def after(self, edit: str, cost: int, weight: int) -> int:
        """The weight of an edit followed by those of ``weight``, whose letters move down by one digit."""
        later = weight >> self.bits
        edits = (weight - (later << self.bits)) >> 8
        return (cost + later << self.bits) + (ord(edit) << self.bits - 8) + edits


def _with_inserts(weights: Weights, best: dict[int, int]) -> dict[int, int]:
    """Lighter paths that insert turns first; more than two in one place never pay."""
    for _ in range(2):
        for state in _STATES:
            onward = best.get(_FOLLOWS[state, _DUE[state]])
            if onward is not None:
                inserted = weights.after("I", INSERT, onward)
                best[state] = min(best.get(state, inserted), inserted)
    return best


def solve(initials: str, faults: str) -> list[tuple[int, int, int, str]]:
    """The cheapest edits of a run of turns for each state before and after it: (begin, end, cost, edits).

    ``initials`` has the first letter of each role.  ``faults`` has ``b`` for a
    blank turn, ``d`` for a duplicate, ``t`` for one that breaks off, else a space.
    """
    weights = Weights(3 * len(initials) + 3)
    paths = []
    for end in _STATES:
        best = _with_inserts(weights, {end: 0})
        for initial, fault in zip(reversed(initials), reversed(faults), strict=True):
            before = {state: weights.after("D", DELETE, weight) for state, weight in best.items()}
            if fault not in "bd":
                extra = BROKEN_OFF if fault == "t" else 0
                for state in _STATES:
                    options = [before.get(state)]
                    for edit, cost, said in (("K", KEEP, initial), ("R", RENAME, _DUE[state])):
                        onward = best.get(_FOLLOWS.get((state, said), -1))
                        options.append(None if onward is None else weights.after(edit, cost + extra, onward))
                    reachable = [weight for weight in options if weight is not None]
                    if reachable:
                        before[state] = min(reachable)
            best = _with_inserts(weights, before)
        paths += [(begin, end, *weights.read(weight)) for begin, weight in best.items()]
    return paths


def choose(runs: list[list[tuple[int, int, int, str]]]) -> list[tuple[int, int, str]]:
    """One path through each of a conversation's runs, the lightest in all: (begin, cost, edits)."""
    weights = Weights(sum(max(len(edits) for *_, edits in paths) for paths in runs))
    best = {end: (0, None) for end in _COMPLETE}
    for paths in reversed(runs):
        before: dict[int, tuple] = {}
        for begin, end, cost, edits in paths:
            if end in best:
                later, rest = best[end]
                later_cost = later >> weights.bits
                letters = (later - (later_cost << weights.bits)) >> 8 * len(edits)
                weight = weights.of(cost + later_cost, edits) + letters
                if begin not in before or weight < before[begin][0]:
                    before[begin] = (weight, ((begin, cost, edits), rest))
        best = before
    chosen, rest = [], best[0][1]
    while rest:
        path, rest = rest
        chosen.append(path)
    return chosen


def repaired_roles(initials: str, begin: int, edits: str) -> list[tuple[int | None, str | None]]:
    """For each turn left by the edits: its place in the run, None if inserted, and its new role, None if kept."""
    at, state, turns = 0, begin, []
    for edit in edits:
        if edit != "D":
            said = initials[at] if edit == "K" else _DUE[state]
            turns.append((None if edit == "I" else at, None if edit == "K" else _ROLES[said]))
            state = _FOLLOWS[state, said]
        at += edit != "I"
    return turns


def in_order(turns: DataFrame) -> DataFrame:
    """Turns numbered by conversation, turn (NULL first), role and text, written to the shared folder.

    Ranges of the order are dealt to the tasks, so a very long conversation is
    spread over several.  A NULL role or text becomes one space.
    """
    spaced = [F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name) for name in ("role", "text")]
    keys = ["conv_id", "turn", "role", "text"]
    sorted_turns = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), *spaced).repartitionByRange(*keys).sortWithinPartitions(*keys)
    return workspace.cut_lineage(sorted_turns.withColumn("number", F.monotonically_increasing_id()), "turns")


def with_faults(ordered: DataFrame) -> DataFrame:
    """``conv_id``, ``number``, ``initial`` of the role and the first ``fault`` of each ordered turn."""
    firsts = ordered.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("number").alias("number")).select("number", F.lit(True).alias("is_first"))
    trimmed = F.rtrim("text", F.lit(WHITE_SPACE))
    initial = F.when(F.col("role") == "", "?").otherwise(F.substring("role", 1, 1))
    turns = ordered.select("conv_id", "number", initial.alias("initial"), F.right(trimmed, F.lit(1)).alias("last"))
    fault = F.when(F.col("last") == "", "b").when(F.col("is_first").isNull(), "d").when(~F.col("last").isin(".", "!", "?"), "t").otherwise(" ")
    return turns.join(firsts, "number", "left").select("conv_id", "number", "initial", fault.alias("fault"))


def _solve_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = [[dict(zip(("begin", "end", "cost", "edits"), path)) for path in solve(*turns)] for turns in zip(batch.column(3).to_pylist(), batch.column(4).to_pylist())]
        kind = pa.list_(pa.struct({"begin": pa.int32(), "end": pa.int32(), "cost": pa.int64(), "edits": pa.string()}))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(paths, kind)], [*batch.schema.names, "paths"])


def _choose_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the runs of each conversation together; they come sorted by conversation and run."""
    kind = pa.list_(pa.struct({"number": pa.int64(), "place": pa.int32(), "role": pa.string()}))
    names = [part.split()[0] for part in _CHOSEN.split(", ")[:8]] + ["turns"]
    solved = (row for batch in batches for start in range(0, batch.num_rows, 1000) for row in batch.slice(start, 1000).to_pylist())
    rows: list[tuple] = []

    def flush() -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True))
        rows.clear()
        kinds = [pa.int64()] * 7 + [pa.string(), kind]
        return pa.RecordBatch.from_arrays([pa.array(column, own) for column, own in zip(columns, kinds, strict=True)], names)

    for conv_id, group in groupby(solved, key=lambda row: row["conv_id"]):
        runs = list(group)
        chosen = choose([[(p["begin"], p["end"], p["cost"], p["edits"]) for p in run["paths"]] for run in runs])
        last = ""
        for run, (begin, cost, edits) in zip(runs, chosen, strict=True):
            initials, faults = run["initials"], run["faults"]
            illegal = sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(last + initials, (last + initials)[1:])))
            last = initials[-1]
            turns = [{"number": None if at is None else run["first"] + at, "place": place, "role": role} for place, (at, role) in enumerate(repaired_roles(initials, begin, edits))]
            rows.append((conv_id, run["run"], *(faults.count(fault) for fault in "bdt"), illegal, cost, edits, turns))
        if len(rows) >= 1000:
            yield flush()
    if rows:
        yield flush()


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Figures of each conversation, and its turns after the repair.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  They are taken by turn, NULL first, and among equal ones by role and
    text.  A NULL role or text counts as one space, and rows with a NULL conv_id are
    one conversation.

    The figures are ``gaps`` (turn numbers missing between the least and the
    greatest), ``blank``, ``duplicate`` and ``truncated`` turns (each turn's first
    fault counts), ``illegal`` neighbouring roles, the ``cost`` of the repair and
    ``audit``, a letter for each edit: K(eep), R(ename), D(elete), I(nsert).  The
    repaired turns have ``conv_id``, ``run`` and ``place`` (their order), ``role``
    and ``text``.
    """
    ordered = in_order(turns)
    sequence = F.array_sort(F.collect_list(F.struct("number", "initial", "fault")))
    runs = with_faults(ordered).groupBy("conv_id", F.shiftright("number", RUN_BITS).alias("run")).agg(F.min("number").alias("first"), sequence.alias("turns"))
    joined = lambda name: F.array_join(F.transform("turns", lambda turn: turn[name]), "").alias(name + "s")
    solved = runs.select("conv_id", "run", "first", joined("initial"), joined("fault")).mapInArrow(_solve_runs, _SOLVED)
    together = solved.repartition("conv_id").sortWithinPartitions("conv_id", "run")
    chosen = workspace.cut_lineage(together.mapInArrow(_choose_paths, _CHOSEN), "edits")

    added = ("blank", "duplicate", "truncated", "illegal", "cost")
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0))
    spans = ordered.groupBy("conv_id").agg(gaps.alias("gaps")).select("conv_id", "gaps", *(F.lit(0).cast("long").alias(name) for name in added), F.lit(None).alias("piece"))
    pieces = chosen.select("conv_id", F.lit(0).cast("long").alias("gaps"), *added, F.struct("run", "edits").alias("piece"))
    audit = F.array_join(F.transform(F.array_sort(F.collect_list("piece")), lambda piece: piece["edits"]), "")
    figures = spans.unionByName(pieces).groupBy("conv_id").agg(*(F.sum(name).alias(name) for name in ("gaps", *added)), audit.alias("audit"))

    left = chosen.select("conv_id", "run", F.inline("turns")).withColumnRenamed("role", "new_role")
    said = left.join(ordered.select("number", "role", "text"), "number", "left")
    repaired = said.select("conv_id", "run", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return figures, repaired


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and the SHA-256 digest of its turns as ``role:text`` lines.

    A digest needs its conversation in order, so each is read by one task, a
    batch at a time.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running, found = None, None, []
        for batch in batches:
            for conv_id, line in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary()).to_pylist(), strict=True):
                if running is not None and conv_id == current:
                    running.update(b"\n" + line)
                    continue
                if running is not None:
                    found.append((current, running.hexdigest()))
                current, running = conv_id, hashlib.sha256(line)
            if len(found) >= 10000:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*found, strict=True)], ["conv_id", "repaired_sha256"])
                found = []
        if running is not None:
            found.append((current, running.hexdigest()))
            ids, digests = zip(*found, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(digests)], ["conv_id", "repaired_sha256"])

    lines = repaired.select("conv_id", F.concat("role", F.lit(":"), "text").alias("line"), "run", "place")
    in_turn = lines.repartition("conv_id").sortWithinPartitions("conv_id", "run", "place")
    return in_turn.mapInArrow(digest, "conv_id long, repaired_sha256 string")


def repair_figures(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``conversations``: the figures, the audit and the digest of the repaired turns.

    A conversation without turns has zeros, an empty audit and the digest of an
    empty text, as has one whose turns are all deleted, apart from its figures.
    """
    figures, repaired = repair_conversations(turns)
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    digests = conversation_digests(repaired)
    ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id"))
    known = ids.unionByName(figures, allowMissingColumns=True).unionByName(digests, allowMissingColumns=True)
    empty = hashlib.sha256().hexdigest()
    return known.groupBy("conv_id").agg(
        *(F.coalesce(F.max(name), F.lit(0)).cast("long").alias(name) for name in names),
        F.coalesce(F.max("audit"), F.lit("")).alias("audit"),
        F.coalesce(F.max("repaired_sha256"), F.lit(empty)).alias("repaired_sha256"),
    )
