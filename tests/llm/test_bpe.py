"""Trie-based encoding against the tokenizers library, on made-up and odd texts."""

import random

from tokenizers import Tokenizer

from zonecast.llm import bpe, packing

DOCUMENTS = "doc_id long, text string, ids string, decoded int"
ODD_TEXTS = [None, "", " \n\t", "one", "ONE one", "a\x00b", "é" * 3000, "a" * 3000, "x<|endoftext|>y <|EndOfText|>", "It's 3,14!!", "İx J̌ ΑΣ ΑΣΑ", " ́a a b", "日本語\U0001f600"]


def _texts():
    draw = random.Random(7)
    mixed = ["".join(draw.choices("abcdeioüß .'s1!?<|>", k=draw.randint(1, 300))) for _ in range(300)]
    return [*ODD_TEXTS, *mixed, *("".join(chr(draw.randint(1, 0x2FFF)) for _ in range(40)) for _ in range(100))]


def test_ids_and_decoded_texts_equal_the_library(spark):
    definition = packing.tokenizer_json()
    library = Tokenizer.from_str(definition)
    texts = _texts()
    # Two more columns have the names of results.
    frame = spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(texts)] + [(None, "one", "x", 1)], DOCUMENTS)
    rows = {row.doc_id: row for row in bpe.decode_ids(bpe.encode_texts(frame, definition), definition).collect()}
    assert len(rows) == len(texts) + 1
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert rows[i].ids == ids
        assert rows[i].decoded == library.decode(ids, skip_special_tokens=False)
    assert rows[None].ids == rows[3].ids
    assert bpe.decode_ids(bpe.encode_texts(frame.where("false"), definition), definition).count() == 0


def test_trie_shares_prefixes():
    words = {bpe.with_marked_end(word) for word in ("a", "ab", "abc", "abd", "x")}
    trie = bpe.word_trie(words)
    mark = bpe.with_marked_end
    assert trie == {mark("a"): "", "a": {mark("b"): "", "b": {mark("c"): "", mark("d"): ""}}, mark("x"): ""}


def test_equal_merges_run_from_the_left():
    vocabulary = {"a": 0, "a</w>": 1, "aa": 2, "aa</w>": 3, "aaaa": 4}
    merges = bpe.Merges(vocabulary, [("a", "a"), ("a", "a</w>"), ("aa", "aa")], "</w>")
    found = dict(merges.encode({bpe.with_marked_end("a" * n) for n in range(1, 7)}))
    assert [found[bpe.with_marked_end("a" * n)] for n in range(1, 7)] == [[1], [3], [2, 1], [2, 3], [4, 1], [4, 3]]
