"""Pack tokenized documents into fixed-length training sequences with almost no padding.

Packing works on blocks of a few million tokens inside each task, so nothing is
shuffled and memory stays bounded:

1. A document first fills whole windows by itself; what remains is its tail.
2. Combinations of at most three tail lengths (in units of 8 tokens) that fill
   a window are enumerated.  Non-negative least squares finds how often to use
   each, so that the block's histogram of tail lengths is matched.  The counts
   are rounded down and the windows filled.
3. Residual tails are laid end to end, longest first, and cut at the windows'
   ends.  The last, incomplete window is cut into power-of-two sequences,
   which need no padding.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from zonecast.llm import text as texts

WINDOW = 2048
UNIT = 8
END_ID = 1
BLOCK_TOKENS = 2_000_000
#: Bytes of text whose distinct words are tokenized together.
_TEXT_BYTES = 8 << 20

_PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids_crc32 long, tokens binary"


def tokenizer_json(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The tokenizer's definition; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class WordTokenizer:
    """Token ids of texts, for tokenizers that lower-case, drop white space and mark the ends of words.

    Such a tokenizer never merges across white space, so each distinct word of a
    block is tokenized once.  Ids are little-endian unsigned 32-bit numbers.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _ids(self, values: list[str]) -> list[np.ndarray]:
        return [np.array(found.ids, "<u4") for found in self.tokenizer.encode_batch_fast(values, add_special_tokens=False)]

    def _distinct_ids(self, words: pa.Array) -> texts.Runs:
        """All ids of distinct words in one array, with each word's first place and length there.

        Words of letters only are tokenized together, which is faster; each ends in one marked token.
        """
        plain = pc.and_(pc.utf8_is_alpha(words), pc.equal(pc.utf8_lower(words), words)).to_numpy(zero_copy_only=False)
        order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
        (together,) = self._ids([" ".join(words.filter(pa.array(plain)).to_pylist())])
        ends = np.flatnonzero(self.ends[together]) + 1
        if len(ends) != plain.sum():
            order, together, ends = np.arange(len(words)), np.zeros(0, "<u4"), np.zeros(0, np.int64)
        others = self._ids(words.take(pa.array(order[len(ends) :])).to_pylist())
        sizes = np.zeros(len(words), np.int64)
        sizes[order] = np.concatenate([np.diff(ends, prepend=0), np.array([len(ids) for ids in others], np.int64)])
        starts = np.zeros(len(words), np.int64)
        starts[order] = np.cumsum(sizes[order]) - sizes[order]
        return np.concatenate([together, *others]), starts, sizes

    def encode(self, values: pa.Array) -> list[bytes]:
        """The ids of each text; NULL has none."""
        encoded = texts.join_word_ids(values, self._distinct_ids)
        # A special token counts wherever it stands, so texts that may hold one are tokenized whole.
        rows = np.flatnonzero(pc.fill_null(pc.match_substring(values, "<|"), False).to_numpy(zero_copy_only=False))
        for row, own in zip(rows.tolist(), self._ids(values.take(pa.array(rows)).to_pylist()), strict=True):
            encoded[row] = own.tobytes()
        return encoded


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The process's tokenizer, kept from task to task."""
    return WordTokenizer(definition)


def window_combinations(units: int, present: np.ndarray) -> np.ndarray:
    """Rows of up to three lengths, of those present, that add up to ``units``; 0 stands for none."""
    one = np.arange(units + 1)
    first, second = np.meshgrid(one, one, indexing="ij")
    third = units - first - second
    usable = (first >= second) & (second >= third) & (third >= 0)
    rows = np.stack([first[usable], second[usable], third[usable]], axis=1)
    have = np.append(present, False)
    have[0] = True
    return rows[have[rows].all(axis=1)]


def repeat_counts(combinations: np.ndarray, histogram: np.ndarray, steps: int = 300) -> np.ndarray:
    """Non-negative least squares by multiplicative updates: how often to use each combination.

    Minimizes the squared difference between the histogram and the lengths that
    the combinations use.
    """
    weight = np.full(len(combinations), histogram.sum() / max(len(combinations), 1) / 3)
    target = histogram[combinations] * (combinations > 0)
    wanted = target.sum(axis=1)
    for _ in range(steps):
        used = np.bincount(combinations.ravel(), np.repeat(weight, 3), len(histogram))
        used[0] = 0
        weight *= wanted / np.maximum(used[combinations].sum(axis=1), 1e-12)
    return weight


def _round_down(combinations: np.ndarray, weights: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Whole counts that never use more tails than there are: rounded down, then one more while tails last."""
    counts = np.floor(weights).astype(np.int64)
    left = histogram - np.bincount(combinations.ravel(), np.repeat(counts, 3), len(histogram)).astype(np.int64)
    for i in np.flatnonzero((left < 0)[combinations].any(axis=1) & (counts > 0)):
        while counts[i] and any(left[u] < 0 for u in combinations[i] if u):
            counts[i] -= 1
            np.add.at(left, combinations[i], 1)
    for i in np.argsort(np.floor(weights) - weights, kind="stable"):
        row = [u for u in combinations[i] if u]
        while all(left[u] >= row.count(u) for u in row):
            counts[i] += 1
            np.subtract.at(left, row, 1)
    return counts


def pack_lengths(lengths: np.ndarray, window: int = WINDOW) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that hold each token of each document once."""
    pieces = []
    sequence = 0
    for document in np.flatnonzero(lengths >= window):
        for start in range(0, int(lengths[document]) // window * window, window):
            pieces.append((int(document), start, window, sequence, 0))
            sequence += 1
    tails = lengths % window
    units = -(-tails // UNIT)
    histogram = np.bincount(units, minlength=window // UNIT + 1)
    histogram[0] = 0
    by_length = [np.flatnonzero(units == u).tolist() if histogram[u] else [] for u in range(len(histogram))]
    begin = lambda document: int(lengths[document] - tails[document])
    combinations = window_combinations(window // UNIT, histogram > 0)
    if len(combinations):
        counts = _round_down(combinations, repeat_counts(combinations, histogram.astype(float)), histogram)
        for i in np.flatnonzero(counts):
            for _ in range(counts[i]):
                offset = 0
                for u in combinations[i]:
                    if u:
                        document = by_length[u].pop()
                        pieces.append((document, begin(document), int(tails[document]), sequence, offset))
                        offset += int(tails[document])
                sequence += 1
    rest = [document for own in reversed(by_length) for document in own]
    total = int(tails[rest].sum()) if rest else 0
    sizes = [window] * (total // window) + [1 << bit for bit in reversed(range(window.bit_length())) if total % window >> bit & 1]
    offset = 0
    for document in rest:
        start, left = begin(document), int(tails[document])
        while left:
            taken = min(left, sizes[0] - offset)
            pieces.append((document, start, taken, sequence, offset))
            start, left, offset = start + taken, left - taken, offset + taken
            if offset == sizes[0]:
                sizes.pop(0)
                sequence, offset = sequence + 1, 0
    return pieces


def pack_documents(
    documents: DataFrame, definition: str, window: int = WINDOW, block_tokens: int = BLOCK_TOKENS, with_tokens: bool = True
) -> DataFrame:
    """Pieces of the tokenized ``text`` of each row, placed in sequences of at most ``window`` tokens.

    Returns per piece ``doc_id``, ``start`` (tokens of the document before it),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence,
    ``ids_crc32`` and, unless ``with_tokens`` is false, ``tokens`` (little-endian
    unsigned 32-bit ids, of which the checksum is taken).  Each document ends with
    END_ID; a NULL or empty text is that token alone.  Rows with the same
    doc_id are packed separately.  ``window`` is a power of two.
    """

    schema = _PIECES if with_tokens else _PIECES.removesuffix(", tokens binary")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(definition)
        end = np.array([END_ID], "<u4").tobytes()
        first = TaskContext.get().partitionId() << 40
        ids, tokens, size = [], [], 0

        def packed() -> pa.RecordBatch:
            nonlocal first
            lengths = np.array([len(own) // 4 for own in tokens], np.int64)
            document, start, length, sequence, offset = map(np.array, zip(*pack_lengths(lengths, window), strict=True))
            held = [tokens[d][4 * s : 4 * (s + n)] for d, s, n in zip(document, start, length, strict=True)]
            columns = [pa.array(ids, pa.int64()).take(pa.array(document)), start, length, lengths[document], sequence + first, offset, pa.array([zlib.crc32(own) for own in held], pa.int64())]
            if with_tokens:
                columns.append(pa.array(held, pa.binary()))
            first += int(sequence.max()) + 1
            return pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], [c.split()[0] for c in schema.split(", ")])

        for batch in texts.slices(batches, _TEXT_BYTES):
            encoded = [own + end for own in tokenizer.encode(batch.column(1))]
            ids += batch.column(0).to_pylist()
            tokens += encoded
            size += sum(map(len, encoded)) // 4
            if size >= block_tokens:
                yield packed()
                ids, tokens, size = [], [], 0
        if ids:
            yield packed()

    return documents.selectExpr("CAST(doc_id AS long) doc_id", "text").mapInArrow(pack, schema)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens, each piece with a checksum of its ids."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    pieces = pack_documents(documents, tokenizer_json(tokenizer_dir), with_tokens=False)
    return pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
