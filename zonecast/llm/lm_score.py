"""Score texts with a probabilistic suffix tree over bytes.

The tree's states are contexts of up to 6 bytes.  A context is a state if it is
frequent enough and its next-byte distribution diverges from that of the
context one byte shorter.  A state's distribution is smoothed with that of the
shorter context, down to the uniform one.  The longest state that ends the text
so far predicts the next byte, so unseen words get a probability too.

A text is written as its words, each followed by a space, and an end mark.
Next to the tree's score stands that of a smoothed word-frequency model as a
plain baseline.

Both models learn from all training texts and grow with them, so neither is held
in one place.  Texts are dealt into chunks, and each chunk lists its distinct
words and grams (a byte after its context) with their counts.  The lists are
shuffled by context, where counts are added up, states are chosen and every
listed gram gets the chance that its longest state gives it.  Each chunk is then
joined with its own answers and scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast import workspace
from zonecast.llm import text as texts

DEPTH = 6
#: Times that a state was seen at least, whatever the corpus: more text gives more states.
MIN_COUNT = 50
#: Bits of divergence from the shorter context that keep a context.
MIN_DIVERGENCE = 0.02
#: Weight of the shorter context's distribution, in observations.
PRIOR = 20.0
#: Longest contexts that every task knows; longer ones are dealt by their last HEAD + 1 bytes.
HEAD = 2
#: Bytes of text that share one list of words and grams.
CHUNK_BYTES = 32 << 20
#: Buckets of contexts and words for each chunk: what one task sorts at once is that much smaller than a chunk's lists.
BUCKETS_PER_CHUNK = 4
_END = b"\n"
_END_HASH = 0
_WORD, _GRAM, _SHORT = 0, 1, 2
#: Counts of words, and log10 chances of grams.
_ANSWER_TYPES = {_WORD: np.int64, _GRAM: np.float32}
_SHORT_MASK = (1 << 8 * (HEAD + 1)) - 1
_LISTED = "chunk long, kind int, bucket int, keys binary, counts binary"
_ANSWERED = "chunk long, kind int, keys binary, answers binary"
_SCORED = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def written(value: bytes | None) -> bytes:
    """A text as the model reads it, after as many end marks as a context is long."""
    return _END * DEPTH + b"".join(word + b" " for word in (value or b"").lower().split()) + _END


def _joined(values: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Written texts in one array, where each begins, which bytes are predicted, and the grams of these."""
    rows = [written(value) for value in values]
    data = np.frombuffer(b"".join(rows), np.uint8)
    begins = np.cumsum([0, *map(len, rows)])
    predicted = np.ones(len(data), bool)
    predicted[(begins[:-1, None] + np.arange(DEPTH)).ravel()] = False
    grams = np.zeros(max(len(data) - DEPTH, 0), np.uint64)
    for k in range(DEPTH + 1):
        grams |= data[k : k + len(grams)].astype(np.uint64) << np.uint64(8 * (DEPTH - k))
    return data, begins, predicted, grams[predicted[DEPTH:]]


def _columns(names: str, *columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], [part.split()[0] for part in names.split(", ")])


def _packed(values: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """Runs of numbers as bytes: first the lowest byte of each number, then the next, which compresses well if the numbers are alike."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T
    return [planes[:, a:b].tobytes() for a, b in zip([0, *ends[:-1]], ends)]


def _unpacked(runs: pa.ChunkedArray | pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of packed runs in one array, and where each run ends."""
    parts = [np.frombuffer(run, np.uint8).reshape(np.dtype(kind).itemsize, -1) for run in runs.to_pylist()]
    ends = np.cumsum([part.shape[1] for part in parts], dtype=np.int64)
    planes = np.concatenate(parts, axis=1) if parts else np.empty((np.dtype(kind).itemsize, 0), np.uint8)
    return np.ascontiguousarray(planes.T).view(kind).ravel(), ends


def _numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each listed key and its count."""
    for batch in texts.slices(batches):
        yield _columns("keys long, counts long", *(_unpacked(column, np.int64)[0] for column in batch.columns))


def _deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the chunks of a task's texts."""
    chunk, size = TaskContext.get().partitionId() << 32, 0
    for batch in texts.slices(batches, 1 << 20):
        yield pa.RecordBatch.from_arrays([pa.array(np.full(batch.num_rows, chunk)), *batch.columns], ["chunk", *batch.schema.names])
        size += batch.nbytes
        if size >= CHUNK_BYTES:
            chunk, size = chunk + 1, 0


def _added(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and their summed counts."""
    keys, at = np.unique(np.concatenate([keys for keys, _ in parts]), return_inverse=True)
    return keys, np.bincount(at, np.concatenate([counts for _, counts in parts]), len(keys)).astype(np.int64)


def _lister(buckets: int):
    def listed(chunk: int, found: dict) -> Iterator[pa.RecordBatch]:
        """A chunk's keys and counts, one row for each bucket that it has contexts or words for."""
        if not found[_GRAM]:
            return
        sums = {kind: _added(parts) for kind, parts in found.items()}
        keys, counts = sums[_GRAM]
        sums[_SHORT] = _added([(keys & np.uint64(_SHORT_MASK), counts)])
        for kind, (keys, counts) in sums.items():
            place = (keys >> np.uint64(8)) & np.uint64(_SHORT_MASK) if kind == _GRAM else keys
            mixed = (place * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
            # Grams of one context stay together, so that a bucket's keys are alike.
            order = np.argsort(mixed, kind="stable")
            bucket = ((mixed[order] * np.uint64(buckets)) >> np.uint64(31)).astype(np.int32)
            ends = np.append(np.flatnonzero(np.diff(bucket)) + 1, len(bucket))
            lists = (_packed(values[order], ends) for values in (keys, counts))
            yield _columns(_LISTED, np.full(len(ends), chunk), np.full(len(ends), kind, np.int32), bucket[ends - 1], *lists)

    def list_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The distinct words and grams of each chunk, with their counts in training texts: 0 if only others hold them."""
        current, found = None, {_WORD: [], _GRAM: []}
        for batch in texts.slices(batches, 1 << 20):
            chunks, held_out = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            values = texts.utf8_values(batch.column(2))
            for chunk in np.unique(chunks):
                if chunk != current:
                    yield from listed(current, found)
                    current, found = chunk, {_WORD: [], _GRAM: []}
                for trains in (True, False):
                    own = [values[i] for i in np.flatnonzero((chunks == chunk) & (held_out != trains))]
                    if own:
                        data, _, _, grams = _joined(own)
                        keys, counts = np.unique(texts.hash_all_words(data)[1], return_counts=True)
                        found[_WORD].append((np.append(keys, np.uint64(_END_HASH)), np.append(counts, len(own)) * trains))
                        keys, counts = np.unique(grams, return_counts=True)
                        found[_GRAM].append((keys, counts * trains))
                if len(found[_GRAM]) >= 16:
                    found = {kind: [_added(parts)] for kind, parts in found.items()}
        yield from listed(current, found)

    return list_chunks


@dataclass
class Grams:
    """Sorted grams of one length: the chance of the last byte by their own context, and by its longest state."""

    keys: np.ndarray
    own: np.ndarray
    chance: np.ndarray


def grow(keys: np.ndarray, counts: np.ndarray, shortest: int, longest: int, shorter: Grams | None = None) -> Grams:
    """Choose the states among contexts of ``shortest`` to ``longest`` bytes.

    ``keys`` hold a context and the byte after it, and all that was counted after
    each of their contexts.  ``shorter`` has the grams one byte below ``shortest``.
    """
    lengths = {}
    for length in range(longest, shortest - 1, -1):
        keys, at = np.unique(keys & np.uint64((1 << 8 * (length + 1)) - 1), return_inverse=True)
        counts = np.bincount(at, counts, len(keys))
        lengths[length] = keys, counts
    for length in range(shortest, longest + 1):
        grams, n = lengths[length]
        contexts = grams >> np.uint64(8)
        context = np.cumsum(np.diff(contexts, prepend=contexts[:1]) != 0)
        total = np.bincount(context, n)
        if shorter is None:
            below = Grams(grams, np.full(len(grams), 1 / 256), np.full(len(grams), 1 / 256))
        else:
            at = np.searchsorted(shorter.keys, grams & np.uint64((1 << 8 * length) - 1))
            below = Grams(grams, shorter.own[at], shorter.chance[at])
        own = (n + PRIOR * below.own) / (total[context] + PRIOR)
        share = n / np.maximum(total[context], 1)
        divergence = np.bincount(context, share * np.log2(np.where(n > 0, share / below.own, 1.0)))
        state = (total >= MIN_COUNT) & (divergence >= MIN_DIVERGENCE) | (length == 0)
        shorter = Grams(grams, own, np.where(state[context], own, below.chance))
    return shorter


def _answerer(head: Grams):
    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What each chunk asks for: the count of a word, the log10 chance of a gram."""
        rows = [batch for batch in batches if batch.num_rows]
        if not rows:
            return
        table = pa.Table.from_batches(rows)
        for kind in (_WORD, _GRAM):
            own = table.filter(pc.field("kind") == kind).combine_chunks()
            if not own.num_rows:
                continue
            keys, ends = _unpacked(own["keys"], np.uint64)
            distinct, at = np.unique(keys, return_inverse=True)
            values = np.bincount(at, _unpacked(own["counts"], np.int64)[0], len(distinct)).astype(_ANSWER_TYPES[_WORD])
            if kind == _GRAM:
                values = np.log10(grow(distinct, values, HEAD + 1, DEPTH, head).chance).astype(_ANSWER_TYPES[_GRAM])
            yield _columns(_ANSWERED, own["chunk"].to_numpy(), own["kind"].to_numpy(), own["keys"].combine_chunks(), _packed(values[at], ends))

    return answer


def _scorer(below: float):
    def score(documents: pa.Table, answers: pa.Table) -> pa.Table:
        """Scores of a chunk's texts, whose words and grams are all among the answers."""
        known = {}
        for kind in (_WORD, _GRAM):
            own = answers.filter(pc.field("kind") == kind)
            keys = _unpacked(own["keys"], np.uint64)[0]
            order = np.argsort(keys)
            known[kind] = keys[order], _unpacked(own["answers"], _ANSWER_TYPES[kind])[0][order]
        look_up = lambda kind, wanted: known[kind][1][np.searchsorted(known[kind][0], wanted)]
        end = look_up(_WORD, np.uint64(_END_HASH))
        scored = []
        for batch in texts.slices(documents.select(["doc_id", "held_out", "text"]).to_batches(), 1 << 20):
            data, begins, predicted, grams = _joined(texts.utf8_values(batch.column(2)))
            chances = np.zeros(len(data))
            # Sorted keys are looked up several times faster.
            distinct, at = np.unique(grams, return_inverse=True)
            chances[predicted] = look_up(_GRAM, distinct)[at]
            starts, words = texts.hash_all_words(data)
            counts = look_up(_WORD, words)
            first = np.searchsorted(starts, begins)
            total = lambda values, at: np.diff(np.concatenate([[0], np.cumsum(values)])[at])
            n_tokens = np.diff(first) + 1
            base = total(np.log10(counts + 0.1), first) + np.log10(end + 0.1) - n_tokens * below
            scored.append(_columns(_SCORED, batch.column(0), batch.column(1), n_tokens, total(counts > 0, first) + int(end > 0), base, total(chances, begins)))
        return pa.Table.from_batches(scored)

    return score


def score_texts(documents: DataFrame, held_out: Column) -> DataFrame:
    """Score the ``text`` of every row; rows where ``held_out`` isn't true train the models.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens that training texts hold), ``train_tokens``,
    ``base_score`` (log10, word frequencies) and ``score`` (log10, suffix tree)
    per row.  A NULL text is empty: an end alone.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    dealt = workspace.cut_lineage(documents.mapInArrow(_deal, "chunk long, doc_id long, held_out boolean, text string"), "dealt", codec="zstd")
    buckets = BUCKETS_PER_CHUNK * max(1, dealt.select("chunk").distinct().count())
    listed = workspace.cut_lineage(dealt.select("chunk", "held_out", "text").mapInArrow(_lister(buckets), _LISTED), "listed", codec="zstd")
    counts = lambda kind: listed.where(F.col("kind") == kind).select("keys", "counts").mapInArrow(_numbers, "keys long, counts long")
    tokens, distinct = counts(_WORD).where("counts > 0").agg(F.coalesce(F.sum("counts"), F.lit(0)), F.count_distinct("keys")).first()
    rows = counts(_SHORT).groupBy("keys").agg(F.sum("counts").alias("n")).toArrow()
    head = grow(rows["keys"].to_numpy().view(np.uint64), rows["n"].to_numpy(), 0, HEAD)
    answers = listed.where(F.col("kind") != _SHORT).repartition(buckets, "bucket").mapInArrow(_answerer(head), _ANSWERED)
    below = float(np.log10(tokens + 0.1 * (distinct + 1)))
    scored = dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(_scorer(below), _SCORED)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents, learned from nine tenths of them, drawn by the checksum of doc_id."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_texts(documents, F.crc32(F.col("doc_id").cast("string")) % 10 == 0)
