"""Infilling texts against a plain version on whole strings, with small frames."""

import hashlib
import random
import re

from zonecast.llm import infilling

ODD_TEXTS = [None, "", " ", "\n\t ", "one", " one ", "one  two\n", "a <P> b c", "<S>", "é ü x ß " * 50, "x" * 500]
UNIT = re.compile("[\x20\x09-\x0d]*[^\x20\x09-\x0d]+|[\x20\x09-\x0d]+")


def _plain_version(doc_id, text, seed):
    """Form, sizes of prefix and middle, and the new text."""
    digits = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    one, other, infilled, ordered = (int(digits[8 * i : 8 * i + 8], 16) for i in range(4))
    units = UNIT.findall(text or "")
    if not text or re.search("<[PSM]>", text) or infilled % 100 >= 50:
        return len(units), "plain", None, None, text or ""
    first, second = sorted((one % (len(units) + 1), other % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:first], units[first:second], units[second:]))
    if ordered % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infilled_texts_equal_a_plain_version(spark):
    draw = random.Random(11)
    texts = ODD_TEXTS + ["".join(draw.choices(["word", "é", " ", "\n", "  ", "ab"], k=draw.randint(1, 200))) for _ in range(300)]
    frame = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, frames string")
    arranged = infilling.fill_in_middle(infilling.store_texts(frame, frame_bytes=64), seed=7)
    outputs = {row.doc_id: b"".join(infilling.read_frames(row.output)).decode() for row in arranged.collect()}
    rows = {row.doc_id: row for row in infilling.with_digests(arranged).collect()}
    seen = set()
    for i, text in enumerate(texts):
        *figures, output = _plain_version(i, text, 7)
        row = rows[i]
        assert [row.n, row.form, row.prefix_chars, row.middle_chars] == figures
        assert outputs[i] == output and row.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert row.restored_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
        seen.add(row.form)
    assert seen == {"plain", "spm", "psm"}
    assert infilling.with_digests(infilling.fill_in_middle(infilling.store_texts(frame.where("false")))).count() == 0


def test_places_are_read_from_their_frames_only():
    import zstandard

    compressor = zstandard.ZstdCompressor()
    frames = [compressor.compress(b"abc"), b"", compressor.compress(b"ghi")]
    frames[1] = compressor.compress(b"def")[:-1]  # damaged for the test, so reading it fails
    assert b"".join(infilling.read_frames(frames, 7)) == b"hi"
    assert b"".join(infilling.read_frames(frames, 1, 3)) == b"bc"
