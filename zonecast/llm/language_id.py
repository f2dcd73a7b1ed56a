"""Language identification with a small convolutional network over bytes.

Filters two, three and four bytes wide run over fixed windows of a text, each
filter keeps its highest response in the window, and a softmax layer turns
these into language probabilities.  The network is trained here, in numpy, on a
bounded sample of labelled text.  A whole text gets the mean log probability of
its windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm import text as texts

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 12
#: Labelled documents per language that training may use, and windows taken from each.
SAMPLE_PER_LANGUAGE = 400
WINDOWS_PER_DOCUMENT = 4
UNDETERMINED = "und"

_LETTER = regex.compile(r"\p{L}")


@dataclass
class Network:
    """Filter weights by width, (width, 256, FILTERS); softmax weights; languages."""

    filters: dict[int, np.ndarray]
    weights: np.ndarray
    bias: np.ndarray
    languages: list[str]


def windows_of(value: bytes) -> np.ndarray:
    """All of a text, A-Z lower-cased, as rows of WINDOW bytes; the last row ends with the text, a short text is repeated."""
    data = np.frombuffer(value.lower(), np.uint8)
    if len(data) < WINDOW:
        return np.resize(data, (1, WINDOW))
    full = data[: len(data) // WINDOW * WINDOW].reshape(-1, WINDOW)
    return full if len(full) * WINDOW == len(data) else np.vstack([full, data[-WINDOW:]])


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 12, seed: int = 7) -> Network:
    """Fit the network by Adam on mini-batches; the same input gives the same network."""
    random = np.random.default_rng(seed)
    parameters = [random.normal(0, 0.3, (width, 256, FILTERS)).astype(np.float32) for width in WIDTHS]
    parameters += [random.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    steps = 0
    for _ in range(epochs):
        order = random.permutation(len(windows))
        for start in range(0, len(order), 64):
            rows = order[start : start + 64]
            batch, target = windows[rows], labels[rows]
            pooled, places = [], []
            for width, filters in zip(WIDTHS, parameters, strict=False):
                span = WINDOW - width + 1
                response = sum(filters[k][batch[:, k : k + span]] for k in range(width))
                places.append(response.argmax(axis=1))
                pooled.append(response.max(axis=1))
            hidden = np.tanh(np.hstack(pooled))
            scores = hidden @ parameters[-2] + parameters[-1]
            error = np.exp(scores - scores.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(rows)), target] -= 1
            error /= len(rows)
            back = (error @ parameters[-2].T) * (1 - hidden**2)
            gradients = []
            for i, width in enumerate(WIDTHS):
                gradient = np.zeros_like(parameters[i])
                own = back[:, i * FILTERS : (i + 1) * FILTERS]
                for k in range(width):
                    best = np.take_along_axis(batch, places[i] + k, axis=1)
                    np.add.at(gradient[k], (best, np.arange(FILTERS)[None, :]), own)
                gradients.append(gradient)
            gradients += [hidden.T @ error, error.sum(axis=0)]
            steps += 1
            for value, gradient, (mean, square) in zip(parameters, gradients, moments, strict=True):
                mean += 0.1 * (gradient - mean)
                square += 0.001 * (gradient**2 - square)
                value -= 0.01 * (mean / (1 - 0.9**steps)) / (np.sqrt(square / (1 - 0.999**steps)) + 1e-8)
    return Network(dict(zip(WIDTHS, parameters, strict=False)), parameters[-2], parameters[-1], languages)


class Predictor:
    """Applies a network; the responses to each pair of bytes are tabulated once per task."""

    def __init__(self, network: Network) -> None:
        self.network = network
        pair = lambda a, b: (a[:, None, :] + b[None, :, :]).reshape(-1, FILTERS)
        two, three, four = (network.filters[width] for width in WIDTHS)
        # Columns of a pair's table: width 2; the first two bytes of width 3; those of width 4.
        self.first = np.hstack([pair(two[0], two[1]), pair(three[0], three[1]), pair(four[0], four[1])])
        self.last_three, self.last_four = three[2], pair(four[2], four[3])

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        pairs = windows[:, :-1].astype(np.int32) * 256 + windows[:, 1:]
        pooled = np.empty((len(windows), len(WIDTHS) * FILTERS), np.float32)
        for start in range(0, len(windows), 16):  # keeps the responses in the processor's cache
            own, third = pairs[start : start + 16].T, windows[start : start + 16, 2:].T
            response = self.first[own]
            response[:-1, :, FILTERS : 2 * FILTERS] += self.last_three[third]
            response[:-2, :, 2 * FILTERS :] += self.last_four[own[2:]]
            # Near the window's end the wider filters have no full place.
            response[-1, :, FILTERS:] = response[-2, :, 2 * FILTERS :] = -np.inf
            response.max(axis=0, out=pooled[start : start + 16])
        scores = np.tanh(pooled) @ self.network.weights + self.network.bias
        scores -= scores.max(axis=1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))

    def predict(self, values: list[bytes | None]) -> tuple[list[str], list[float]]:
        """Language and its probability for each text; ``und`` with 0 for a text without letters."""
        named, scores = [UNDETERMINED] * len(values), [0.0] * len(values)
        spoken = [i for i, value in enumerate(values) if value and _LETTER.search(value.decode())]
        if not spoken or not self.network.languages:
            return named, scores
        windows = [windows_of(values[i]) for i in spoken]
        starts = np.cumsum([0, *map(len, windows)])[:-1]
        sums = np.add.reduceat(self.log_probabilities(np.vstack(windows)), starts, axis=0)
        means = sums / np.array([len(w) for w in windows])[:, None]
        chances = np.exp(means - means.max(axis=1, keepdims=True))
        chances /= chances.sum(axis=1, keepdims=True)
        for i, best, chance in zip(spoken, chances.argmax(axis=1), chances.max(axis=1), strict=True):
            named[i], scores[i] = self.network.languages[best], float(chance)
        return named, scores


def fit(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> Network:
    """Train on about ``per_language`` rows of each ``lang``, drawn by the hash of ``doc_id``.

    Rows without text or language are left out.  Without any row the network
    knows no language, and every text is ``und``.
    """
    usable = labelled.where("lang IS NOT NULL AND length(text) > 0")
    sizes = {row["lang"]: row["count"] for row in usable.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return Network({}, np.zeros((0, 0)), np.zeros(0), [])
    share = F.lit(0.0)
    for language in languages:
        share = F.when(F.col("lang") == language, min(1.0, 1.2 * per_language / sizes[language])).otherwise(share)
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 20)) / (1 << 20)
    # Each sampled text gives WINDOWS_PER_DOCUMENT windows from places that its hash picks.
    places = [F.pmod(F.xxhash64("doc_id", F.lit(k)), F.greatest(F.length("text") - WINDOW, F.lit(0)) + 1) + 1 for k in range(WINDOWS_PER_DOCUMENT)]
    pieces = F.array(*(F.substr("text", place.cast("int"), F.lit(WINDOW)) for place in places))
    rows = usable.where(drawn < share).select("lang", pieces.alias("pieces")).limit(2 * per_language * len(languages)).collect()
    windows, labels = [], []
    for row in sorted(rows):
        for piece in row["pieces"]:
            windows.append(windows_of(piece.encode())[:1])
            labels.append(languages.index(row["lang"]))
    return train(np.vstack(windows), np.array(labels), languages)


def predict_languages(documents: DataFrame, network: Network) -> DataFrame:
    """All columns of ``documents`` with ``lang_pred`` and ``score`` (0 to 1) from ``text`` alone.

    The two columns replace columns of the same name.  A text that is NULL or
    has no letter is ``und`` with score 0.
    """
    carried = documents.drop("lang_pred", "score")
    at = carried.columns.index("text")

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predictor = Predictor(network) if network.languages else None
        for batch in texts.slices(batches, 4 << 20):
            values = texts.utf8_values(batch.column(at))
            named, scores = predictor.predict(values) if predictor else ([UNDETERMINED] * len(values), [0.0] * len(values))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(named, pa.string()), pa.array(scores, pa.float64())], [*batch.schema.names, "lang_pred", "score"]
            )

    names = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in carried.schema)
    return carried.mapInArrow(predicted, f"{names}, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang").withColumn("held_out", held_out)
    network = fit(documents.where("NOT held_out"))
    return predict_languages(documents.drop("lang"), network).select("doc_id", "held_out", "lang_pred", "score")
