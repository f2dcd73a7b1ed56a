"""Byte-pair encoding of texts, and decoding, by walking a trie of their distinct words.

The last token of a word's encoding depends only on the encodings of the word's
prefixes.  Of the tokens that end at a place, exactly one stays apart from the last
token of what comes before it; the others would have merged across the border.  So a
block's distinct words go into a trie, and one depth-first walk hands each node the
last token of its prefix.  A prefix that many words share is encoded once.

This holds for vocabularies in which each token comes from one merge of earlier ones,
which is checked.
"""

from __future__ import annotations

import json
import math
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from zonecast.llm import text as texts
from zonecast.llm.packing import tokenizer_json

#: Distance from a character to the one that stands for it at the end of a word.
_LAST = 0x1000
#: Bytes of text whose distinct words share a trie.
_TEXT_BYTES = 2 << 20
#: Places in words that a worker process remembers.
_KNOWN_PLACES = 300_000
#: Distinct runs without white space that a worker process remembers.
_KNOWN_RUNS = 400_000

Trie = dict[str, "Trie | str"]
#: The longest beginning of a token, and size, id and known neighbours of the tokens that it ends with.
Place = tuple[str, list[tuple[int, int, dict[int, bool]]]]


def with_marked_end(word: str) -> str:
    """The word with its last character told apart, as merges tell it apart."""
    return word[:-1] + chr(ord(word[-1]) + _LAST)


def word_trie(words: Iterable[str]) -> Trie:
    """Distinct words as nested dictionaries by character; what only one word holds is kept as one string."""
    root: Trie = {}
    for word in words:
        node, at = root, 0
        while (branch := node.get(word[at])) is not None:
            if isinstance(branch, str):
                branch = node[word[at]] = {branch[0]: branch[1:]}
            node, at = branch, at + 1
        node[word[at]] = word[at + 1 :]
    return root


class Merges:
    """The merges of a vocabulary, and what they make of words."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], end_mark: str) -> None:
        self.ranks: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, (first, second) in enumerate(merges):
            made, pair = vocabulary[first + second], (vocabulary[first], vocabulary[second])
            if made in self.parts:
                raise ValueError(f"two merges make the token {first + second!r}")
            self.ranks[pair] = rank
            self.parts[made] = (rank, *pair)
        if any(self.parts[part][0] > rank for rank, *pair in self.parts.values() for part in pair if part in self.parts):
            raise ValueError("a merge comes before one that makes its parts")
        # Each beginning of a token, and the token's id if it is a whole one.
        self.pieces: dict[str, int | None] = {}
        for token, number in vocabulary.items():
            spelled = with_marked_end(token.removesuffix(end_mark)) if token.endswith(end_mark) else token
            if len(spelled) == 1 or number in self.parts:
                for size in range(1, len(spelled)):
                    self.pieces.setdefault(spelled[:size])
                self.pieces[spelled] = number
        self.sizes = {number: len(piece) for piece, number in self.pieces.items() if number is not None}
        # For each token, whether it stays apart from the tokens that came before it so far.
        self.apart: dict[int, dict[int, bool]] = {number: {} for number in self.sizes}
        self.places: dict[str, Place] = {}

    def place(self, characters: str) -> Place:
        """The longest beginning of a token that characters end with, and the tokens that it ends with, longest first."""
        piece = characters
        while piece not in self.pieces:
            piece = piece[1:]
            if not piece:
                raise ValueError(f"the vocabulary has no token for {characters[-1]!r}")
        found = (self.pieces.get(piece[at:]) for at in range(len(piece)))
        place = self.places[characters] = (piece, [(self.sizes[token], token, self.apart[token]) for token in found if token is not None])
        return place

    def forget(self) -> None:
        """Empty the tables that grow with the texts."""
        self.places.clear()
        for known in self.apart.values():
            known.clear()

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether no merge crosses the border between two neighbouring tokens.

        Merges run by rank.  Going back in time, the token that was made later is
        taken apart first; at each moment, the two pieces at the border must not
        have a merge that comes before the ones that used them up.
        """
        left_until = right_until = math.inf
        while True:
            rank = self.ranks.get((left, right), math.inf)
            # Among equal merges the left one runs first.
            if rank < left_until and rank <= right_until:
                return False
            made_left, made_right = self.parts.get(left, (-1,)), self.parts.get(right, (-1,))
            if made_left[0] > made_right[0]:
                left_until, left = made_left[0], made_left[2]
            elif made_right[0] >= 0:
                right_until, right = made_right[0], made_right[1]
            else:
                return True

    def encode(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """Each of the distinct words, their ends marked, with its token ids."""
        # By depth on the way to the current node: the last token, and the longest beginning of a token.
        tokens, begun = [-1], [""]
        path: list[str] = []
        places, token_sizes = self.places, self.sizes
        stack = [(0, symbol, branch) for symbol, branch in word_trie(words).items()]
        while stack:
            depth, symbol, branch = stack.pop()
            is_word = isinstance(branch, str)
            del tokens[depth + 1 :], begun[depth + 1 :], path[depth:]
            path.append(symbol + branch if is_word else symbol)
            piece = begun[depth]
            for at, character in enumerate(path[-1], depth + 1):
                piece += character
                piece, endings = places.get(piece) or self.place(piece)
                for size, token, apart in endings:
                    if size == at:
                        break
                    before = tokens[at - size]
                    separate = apart.get(before)
                    if separate is None:
                        separate = apart[before] = self.stay_apart(before, token)
                    if separate:
                        break
                tokens.append(token)
            if is_word:
                at, found = len(tokens) - 1, []
                while at:
                    found.append(tokens[at])
                    at -= token_sizes[tokens[at]]
                yield "".join(path), found[::-1]
            else:
                begun.append(piece)
                stack += [(depth + 1, symbol, below) for symbol, below in branch.items()]


class TrieTokenizer:
    """Encodes texts for tokenizers that drop white space and mark the ends of words.

    The definition's own normalizer and splitter make the words, which don't reach
    across white space.  Special tokens are found in the text as it is.
    """

    def __init__(self, definition: str) -> None:
        model = json.loads(definition)["model"]
        self.tokenizer = Tokenizer.from_str(definition)
        merges = [tuple(merge.split(" ") if isinstance(merge, str) else merge) for merge in model["merges"]]
        self.merges = Merges(model["vocab"], merges, model["end_of_word_suffix"])
        special = {token.content.encode(): number for number, token in self.tokenizer.get_added_tokens_decoder().items()}
        self.special = {token: array("i", [number]).tobytes() for token, number in special.items()}
        self.special_pattern = re.compile(b"(" + b"|".join(map(re.escape, sorted(special, key=len, reverse=True))) + b")") if special else None
        self.known: dict[str, bytes] = {}
    def _words(self, value: str) -> list[str]:
        """The words that the definition makes of a run, their ends marked."""
        if not value:
            return []
        if value.isascii() and value.isalpha():
            return [with_marked_end(value.lower())]
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(value))
        return [with_marked_end(word) for word, _ in split]

    def _run_ids(self, runs: pa.Array) -> texts.Runs:
        """The ids of distinct runs without white space."""
        if len(self.merges.places) > _KNOWN_PLACES:
            self.merges.forget()
        if len(self.known) > _KNOWN_RUNS:
            self.known.clear()
        wanted = runs.to_pylist()
        new = {run: self._words(run) for run in wanted if run not in self.known}
        ids = dict(self.merges.encode({word for words in new.values() for word in words}))
        for run, words in new.items():
            own = ids[words[0]] if len(words) == 1 else [number for word in words for number in ids[word]]
            self.known[run] = array("i", own).tobytes()
        found = [self.known[run] for run in wanted]
        sizes = np.array([len(own) for own in found], np.int64) // 4
        return np.frombuffer(b"".join(found), np.int32), np.cumsum(sizes) - sizes, sizes

    def encode(self, values: pa.Array) -> list[bytes]:
        """Token ids of each text, as 32-bit numbers; NULL has none."""
        encoded = texts.join_word_ids(values, self._run_ids)
        if self.special_pattern is not None:
            for row, value in enumerate(texts.utf8_values(values)):
                if value and self.special_pattern.search(value):
                    parts = self.special_pattern.split(value)
                    plain = texts.join_word_ids(pa.array(parts[::2], pa.binary()).cast(pa.string()), self._run_ids)
                    encoded[row] = b"".join(ids + self.special.get(special, b"") for ids, special in zip_longest(plain, parts[1::2]))
        return encoded


@lru_cache(maxsize=1)
def trie_tokenizer(definition: str) -> TrieTokenizer:
    """The process's tokenizer, kept from task to task."""
    return TrieTokenizer(definition)


def encode_texts(documents: DataFrame, definition: str) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of the whole ``text``, for every row.

    Other columns are ignored.  A NULL, empty or blank text has no ids.  A NULL
    doc_id stays NULL, and repeated rows are encoded each time.  No special tokens
    are added; those in a text keep their ids.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = trie_tokenizer(definition)
        for batch in texts.slices(batches, _TEXT_BYTES):
            found = tokenizer.encode(batch.column(1))
            ends = np.cumsum([0, *(len(ids) // 4 for ids in found)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["doc_id", "ids"])

    return documents.selectExpr("CAST(doc_id AS long) doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, definition: str) -> DataFrame:
    """Add ``decoded`` to rows with ``doc_id`` and ``ids``: the tokens' own spellings, joined by spaces.

    That is how texts read for a definition without a decoder.  NULL ids count as none,
    and an id outside the vocabulary is an error.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = Tokenizer.from_str(definition).get_vocab(with_added_tokens=True)
        tokens: list[str | None] = [None] * (max(spelled.values()) + 1)
        for token, number in spelled.items():
            tokens[number] = token
        names = pa.array(tokens)
        for batch in texts.slices(batches, 1 << 20):
            ids = batch.column(1).fill_null([])
            ends = np.cumsum(np.concatenate([[0], pc.list_value_length(ids).to_numpy(zero_copy_only=False)])).astype(np.int32)
            joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), names.take(ids.flatten())), " ")
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), joined], ["doc_id", "ids", "decoded"])

    if json.loads(definition)["decoder"] is not None:
        raise ValueError("only definitions without a decoder are supported")
    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, decoded string")


def document_encodings(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text that they decode to."""
    definition = tokenizer_json(tokenizer_dir)
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    decoded = decode_ids(encode_texts(documents, definition), definition)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
