"""Document quality rules that look at lines first.

Each line is judged by itself: symbol-laden or shouted punctuation, navigation
bars, and boilerplate.  Failing lines are removed.  A document is rejected when
the removed lines held more than half of its word characters, or when the whole
text is too short or too repetitive.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from zonecast.llm import text as texts

SYMBOLS = b"#*$%&|<>"

#: Phrases of lines that sites repeat under every text, in lower case: English, German, French and Spanish.
BOILERPLATE = (
    "accept cookies",
    "all rights reserved",
    "click here",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "sign up for our newsletter",
    "skip to content",
    "terms of service",
    "terms of use",
    "use of cookies",
    "alle rechte vorbehalten",
    "allgemeine geschäftsbedingungen",
    "cookies akzeptieren",
    "datenschutzerklärung",
    "hier klicken",
    "newsletter abonnieren",
    "zum inhalt springen",
    "accepter les cookies",
    "aller au contenu",
    "cliquez ici",
    "conditions d'utilisation",
    "inscrivez-vous à notre newsletter",
    "politique de confidentialité",
    "tous droits réservés",
    "aceptar cookies",
    "haga clic aquí",
    "política de privacidad",
    "saltar al contenido",
    "suscríbete a nuestro boletín",
    "todos los derechos reservados",
    "términos de uso",
)

_BOILERPLATE = re.compile("|".join(map(re.escape, BOILERPLATE)).encode())
_SEPARATOR = re.compile("(?:^|\\s)(?:[|»›>•·]|::)(?=\\s|$)".encode())
_SHOUT = re.compile(rb"[!?]{2,}(?=\s|$)")


@dataclass(frozen=True)
class Rules:
    """Limits of the rules; shares are of a line's words, or of a document's word characters."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbol_share: float = 0.3
    max_shout_share: float = 0.3
    max_separator_share: float = 0.2
    max_boilerplate_share: float = 0.25
    max_removed_share: float = 0.5


_RESULT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, removed_share double, kept boolean, clean_text string"
)


def line_fails(line: bytes, rules: Rules = Rules()) -> bool:
    """Whether a line with a word is broken punctuation, navigation or boilerplate."""
    n_words = len(line.split())
    if len(line.translate(None, SYMBOLS)) < len(line):
        laden = sum(len(word.translate(None, SYMBOLS)) + 2 <= len(word) for word in line.split())
        if laden > rules.max_symbol_share * n_words:
            return True
    if len(_SHOUT.findall(line)) > rules.max_shout_share * n_words:
        return True
    if len(_SEPARATOR.findall(line)) > rules.max_separator_share * n_words:
        return True
    # A sentence may mention such a phrase; a line made of them goes.
    return sum(map(len, _BOILERPLATE.findall(line.lower()))) > rules.max_boilerplate_share * len(line.strip())


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a three-word window that occurs at least twice, the first included."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(word, len(numbers)) for word in words])
    _, pairs = np.unique(ids[:-1] * len(numbers) + ids[1:], return_inverse=True)
    _, windows, counts = np.unique(pairs[:-1] * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
    twice = counts[windows] > 1
    inside = np.zeros(len(words), bool)
    for place in range(3):
        inside[place : place + len(twice)] |= twice
    return int(inside.sum())


def _code_points(value: bytes) -> int:
    """Bytes that start a UTF-8 character."""
    return int((np.frombuffer(value, np.uint8) & 0xC0 != 0x80).sum())


def judge(value: bytes | None, rules: Rules = Rules()) -> tuple:
    """Figures and verdict of one text, in the order of the result's columns."""
    value = value or b""
    words = value.split()
    lines = value.split(b"\n")
    seen = Counter(line for line in lines if line.split())
    failing = {line for line in seen if line_fails(line, rules)}
    chars = _code_points(b"".join(words))
    removed = sum(_code_points(b"".join(line.split())) * seen[line] for line in failing)
    share = removed / chars if chars else 0.0
    repeated = repeated_words(words)
    failed = len(words) < rules.min_words or 100 * repeated > rules.max_repeat_percent * len(words)
    kept = not failed and share <= rules.max_removed_share
    clean = b"\n".join(line for line in lines if line not in failing) if failing else value
    symbols = len(value) - len(value.translate(None, SYMBOLS))
    return len(words), chars, symbols, sum(seen.values()) - len(seen), repeated, failed, share, kept, clean.decode()


def judge_documents(documents: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """All columns of ``documents`` and the figures, verdict and cleaned text of each row.

    Only ``text`` is read; the added columns replace columns of the same name.
    A NULL text counts as empty: no words, failed, not kept, cleaned text empty.
    """
    added = [part.split()[0] for part in _RESULT.split(", ")]
    carried = documents.drop(*added)
    at = carried.columns.index("text")

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64()] * 5 + [pa.bool_(), pa.float64(), pa.bool_(), pa.string()]
        for batch in texts.slices(batches):
            rows = [judge(value, rules) for value in texts.utf8_values(batch.column(at))]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *added])

    names = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in carried.schema)
    return carried.mapInArrow(judged, f"{names}, {_RESULT}")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality figures and verdict of every document."""
    judged = judge_documents(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "removed_share")
