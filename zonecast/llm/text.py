"""Word and shingle hashing shared by the corpus operators, over whole UTF-8 texts.

``bytes.split`` and ``bytes.lower`` treat exactly the ASCII white space
(0x20, 0x09-0x0D) and A-Z, so a word is a maximal run of other characters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

# Odd multipliers that give the words of a shingle their places.
_PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def utf8_values(column: pa.Array) -> list[bytes | None]:
    """The values of a string column as UTF-8 bytes, NULL as None."""
    return column.cast(pa.large_binary()).to_pylist()


def set_aside(rows: DataFrame, needed: Iterable[str]) -> tuple[DataFrame, list[str]]:
    """The rows with all but the needed columns renamed, so that they can't clash with new ones, and the old names."""
    needed = set(needed)
    return rows.toDF(*(name if name in needed else f"aside_{i}" for i, name in enumerate(rows.columns))), rows.columns


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the ``width``-word shingles of a text, A-Z lower-cased.

    A text with fewer words is one shingle; a text without words has none.
    """
    words = hash_words((text or b"").lower().split())
    if not len(words):
        return words
    span = min(width, len(words))
    count = len(words) - span + 1
    mixed = np.full(count, span, np.uint64)
    for place in range(span):
        mixed += words[place : place + count] * _PLACES[place]
    return np.unique(mixed)


def slices(batches: Iterator[pa.RecordBatch], max_bytes: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Arrow batches cut so that each holds about ``max_bytes`` at most, or a single row."""
    for batch in batches:
        step = max(1, int(batch.num_rows * max_bytes / max(batch.nbytes, 1)))
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


_BYTE_VALUES = np.random.default_rng(64).integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def hash_all_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and 64-bit hash of each word in an array of bytes, all at once.

    A word's hash is a polynomial over its bytes, taken as a difference of
    running totals over the whole array.
    """
    space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    edges = np.flatnonzero(np.diff(np.concatenate([[True], space, [True]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    one = np.ones(1, np.uint64)
    powers = np.cumprod(np.concatenate([one, np.full(len(data), _BASE, np.uint64)]))
    back = np.cumprod(np.concatenate([one, np.full(len(data), _INVERSE, np.uint64)]))
    totals = np.concatenate([one, np.cumsum(_BYTE_VALUES[data] * powers[:-1]) + one])
    hashes = (totals[ends] - totals[starts]) * back[starts]
    hashes ^= hashes >> np.uint64(32)
    return starts, hashes * np.uint64(0xD6E8FEB86659FD93)


#: Values, and where each run of them starts and how long it is.
Runs = tuple[np.ndarray, np.ndarray, np.ndarray]


def join_runs(parts: list[Runs], chosen: np.ndarray) -> Runs:
    """For each chosen number, the runs with that number of all parts, one after another."""
    sizes = np.stack([size[chosen] for _, _, size in parts], axis=1)
    places = (np.cumsum(sizes) - sizes.ravel()).reshape(sizes.shape)
    values = np.empty(int(sizes.sum()), "<u4")
    for i, (own, starts, _) in enumerate(parts):
        inside = np.arange(int(sizes[:, i].sum())) - np.repeat(np.cumsum(sizes[:, i]) - sizes[:, i], sizes[:, i])
        values[np.repeat(places[:, i], sizes[:, i]) + inside] = own[np.repeat(starts[chosen], sizes[:, i]) + inside]
    return values, places[:, 0], sizes.sum(axis=1)


def _stem_ids(words: pa.Array, word_ids: Callable[[pa.Array], Runs]) -> Runs:
    """The ids of distinct words, from those of fewer ones.

    Upper-case words are those in lower case, and a full stop or comma after a letter
    is a word of its own.
    """
    words = pc.if_else(pc.string_is_ascii(words), pc.ascii_lower(words), words)
    marked = pc.match_substring_regex(words, "[a-z][.,]$")
    stems = pc.replace_substring_regex(words, "([a-z])[.,]$", r"\1").dictionary_encode()
    marks = pc.if_else(marked, pc.if_else(pc.ends_with(words, "."), ".", ","), "").dictionary_encode()
    parts = []
    for part in (stems, marks):
        ids, starts, sizes = word_ids(part.dictionary)
        at = part.indices.to_numpy()
        parts.append((ids, starts[at], sizes[at]))
    return join_runs(parts, np.arange(len(words)))


def join_word_ids(values: pa.Array, word_ids: Callable[[pa.Array], Runs]) -> list[bytes]:
    """The token ids of each text's words, as 32-bit numbers, for tokenizers that lower-case and split off punctuation.

    ``word_ids`` gives the ids of distinct words.
    """
    split = pc.ascii_split_whitespace(values)
    words = split.flatten().dictionary_encode()
    stream, _, sizes = join_runs([_stem_ids(words.dictionary, word_ids)], words.indices.to_numpy())
    lengths = np.concatenate([[0], np.cumsum(sizes)])
    ends = 4 * lengths[np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(split), 0).to_numpy())])]
    data = stream.tobytes()
    return [data[a:b] for a, b in zip(ends.tolist(), ends[1:].tolist())]
