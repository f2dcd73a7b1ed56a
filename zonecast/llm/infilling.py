"""Fill-in-the-middle training texts, cut from a store of compressed frames.

A text is stored as independent zstandard frames that end at the ends of words, each
with the number of units and characters up to its end.  To cut a text after some
unit, only the frame that holds the place is decompressed; the others are moved as
they are.  Digests and restored texts read one frame after another, so that no whole
text needs to be in memory uncompressed.

A stored text serves any number of draws with other seeds.

A unit is a word with the white space before it, or the white space at a text's end.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm import text as texts

#: Bytes of text after which a frame ends, at the next end of a word.
FRAME_BYTES = 1 << 16
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
_MARKER = re.compile(b"<[PSM]>")
_STORED = "doc_id long, n long, marked boolean, frames array<binary>, units array<long>, chars array<long>"
_ARRANGED = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output array<binary>"


def _bytes(value: bytes) -> np.ndarray:
    return np.frombuffer(value, np.uint8)


def unit_ends(value: bytes) -> np.ndarray:
    """Where each unit of a text ends, in bytes."""
    data = _bytes(value)
    space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    return np.append(ends, len(data)) if len(data) else ends


def _count_chars(value: bytes) -> int:
    return int((_bytes(value) & 0xC0 != 0x80).sum())


@dataclass
class Frames:
    """A text as compressed frames, with the units and characters up to the end of each."""

    data: list[bytes]
    units: list[int]
    chars: list[int]

    @classmethod
    def of(cls, value: bytes, compressor: zstandard.ZstdCompressor, frame_bytes: int = FRAME_BYTES) -> Frames:
        ends = unit_ends(value)
        last = np.unique(np.searchsorted(ends, np.arange(frame_bytes, len(value) + frame_bytes, frame_bytes)).clip(max=len(ends) - 1)) if value else ends
        places = [0, *ends[last].tolist()]
        pieces = [value[a:b] for a, b in zip(places, places[1:])]
        chars = np.cumsum([_count_chars(piece) for piece in pieces], dtype=np.int64)
        return cls([compressor.compress(piece) for piece in pieces], (last + 1).tolist(), chars.tolist())

    def split(self, units: int, compressor: zstandard.ZstdCompressor) -> tuple[Frames, Frames]:
        """The text up to the end of a unit, and the rest."""
        if not units:
            return Frames([], [], []), self
        at = bisect_left(self.units, units)
        if self.units[at] == units:
            left = Frames(self.data[: at + 1], self.units[: at + 1], self.chars[: at + 1])
            rest, at = [], at + 1
        else:
            value = zstandard.ZstdDecompressor().decompress(self.data[at])
            cut = int(unit_ends(value)[units - (self.units[at - 1] if at else 0) - 1])
            chars = (self.chars[at - 1] if at else 0) + _count_chars(value[:cut])
            left = Frames([*self.data[:at], compressor.compress(value[:cut])], [*self.units[:at], units], [*self.chars[:at], chars])
            rest, at = [compressor.compress(value[cut:])], at
        after = at + len(rest)
        right = Frames([*rest, *self.data[after:]], [n - units for n in self.units[at:]], [n - left.n_chars for n in self.chars[at:]])
        return left, right

    @property
    def n_chars(self) -> int:
        return self.chars[-1] if self.chars else 0


def read_frames(frames: list[bytes], start: int = 0, end: int | None = None) -> Iterator[bytes]:
    """The text between two places, in bytes, frame by frame; others aren't decompressed."""
    at, decompressor = 0, zstandard.ZstdDecompressor()
    for frame in frames:
        size = zstandard.frame_content_size(frame)
        if at + size > start and (end is None or at < end):
            yield decompressor.decompress(frame)[max(start - at, 0) : None if end is None else end - at]
        at += size


def restored(frames: list[bytes], form: str) -> Iterator[bytes]:
    """The original text of an arranged one, piece by piece."""
    if form == "plain":
        yield from read_frames(frames)
        return
    places, at, carried = [], 0, b""
    for piece in read_frames(frames):
        held = carried + piece
        places += [(found[0], at - len(carried) + found.start()) for found in _MARKER.finditer(held)]
        at, carried = at + len(piece), held[-2:]
    starts = sorted(start for _, start in places)
    for marker in (PREFIX, MIDDLE, SUFFIX):
        start = dict(places)[marker]
        after = starts.index(start) + 1
        yield from read_frames(frames, start + len(marker), starts[after] if after < len(starts) else None)


def _digest(pieces: Iterator[bytes]) -> str:
    digest = hashlib.sha256()
    for piece in pieces:
        digest.update(piece)
    return digest.hexdigest()


def _batch(schema: str, rows: list[tuple], kinds: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)], [part.split()[0] for part in schema.split(", ")])


def store_texts(documents: DataFrame, frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """Every row's ``text`` as frames: ``doc_id``, ``n`` units, ``marked``, ``frames``, ``units`` and ``chars``.

    ``units`` and ``chars`` count up to the end of each frame.  ``marked`` texts
    hold a marker already.  Other columns are ignored.  A NULL text is empty: no
    units and no frames.  A NULL doc_id stays NULL.
    """

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=1)
        numbers = pa.list_(pa.int64())
        for batch in texts.slices(batches, 4 << 20):
            rows = []
            for doc_id, value in zip(batch.column(0).to_pylist(), texts.utf8_values(batch.column(1)), strict=True):
                own = Frames.of(value or b"", compressor, frame_bytes)
                rows.append((doc_id, own.units[-1] if own.units else 0, bool(_MARKER.search(value or b"")), own.data, own.units, own.chars))
            yield _batch(_STORED, rows, [pa.int64(), pa.int64(), pa.bool_(), pa.list_(pa.binary()), numbers, numbers])

    return documents.selectExpr("CAST(doc_id AS long) doc_id", "text").mapInArrow(store, _STORED)


def draws(seed: int, doc_id: Column) -> list[Column]:
    """Four numbers below 2 ** 32 that depend on the seed and the document only; a NULL doc_id counts as empty."""
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digits, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(stored: DataFrame, seed: int = 42, infilled_percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """Cut stored texts in three at random units and put the middle last, behind markers.

    Returns ``doc_id``, ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and
    ``output``, the new text as frames (see :func:`read_frames`).  Of the texts,
    ``infilled_percent`` are cut; of these, ``suffix_first_percent`` begin with the
    suffix (``spm``) and the others with the prefix (``psm``).  Empty and marked
    texts and those not drawn stay as they are: ``plain``, with NULL sizes.
    """
    one, other, infilled, ordered = draws(seed, F.col("doc_id"))
    places = [one % (F.col("n") + 1), other % (F.col("n") + 1)]
    plain = (F.col("n") == 0) | F.col("marked") | (infilled % 100 >= infilled_percent)
    form = F.when(plain, "plain").when(ordered % 100 < suffix_first_percent, "spm").otherwise("psm")
    planned = stored.select("doc_id", "n", form.alias("form"), F.least(*places).alias("first"), F.greatest(*places).alias("second"), "frames", "units", "chars")

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=1)
        p, s, m = ([compressor.compress(marker)] for marker in (PREFIX, SUFFIX, MIDDLE))
        for batch in texts.slices(batches, 4 << 20):
            rows = []
            for doc_id, n, form, first, second, *frames in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                whole = Frames(*frames)
                if form == "plain":
                    rows.append((doc_id, n, form, None, None, whole.data))
                    continue
                prefix, rest = whole.split(first, compressor)
                middle, suffix = rest.split(second - first, compressor)
                begin = [*s, *suffix.data, *p, *prefix.data] if form == "spm" else [*p, *prefix.data, *s, *suffix.data]
                rows.append((doc_id, n, form, prefix.n_chars, middle.n_chars, [*begin, *m, *middle.data]))
            yield _batch(_ARRANGED, rows, [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.list_(pa.binary())])

    return planned.mapInArrow(arrange, _ARRANGED)


def with_digests(arranged: DataFrame) -> DataFrame:
    """The figures of arranged texts with SHA-256 digests of the new text and of the one restored from it."""
    schema = _ARRANGED.removesuffix(", output array<binary>") + ", output_sha256 string, restored_sha256 string"

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches, 4 << 20):
            forms, outputs = batch.column(2).to_pylist(), batch.column(5).to_pylist()
            new = pa.array([_digest(read_frames(frames)) for frames in outputs], pa.string())
            old = pa.array([_digest(restored(frames, form)) for frames, form in zip(outputs, forms, strict=True)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], new, old], [part.split()[0] for part in schema.split(", ")])

    return arranged.mapInArrow(digest, schema)


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is cut for infilling, with digests of the new and of the restored text."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return with_digests(fill_in_middle(store_texts(documents)))
