"""Corpus operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

import functools
import itertools
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from zonecast import workspace
from zonecast.llm import embedding_dedup, language_id, lm_score, minhash_dedup, mixing, packing, preference_format, quality, text, token_rollup, url_filter

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, p0 string, key string"
ODD_TEXTS = [None, "", " \n\t", "one", "one two", "ONE two", " ", "a\x00b c d", "<|endoftext|> x", "<|EndOfText|> It's 3,14!!", "é" * 3000]


def _documents(spark, texts):
    """Texts as documents, with two columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "en", "s", 1, "x", "y") for i, t in enumerate(texts)], DOCUMENTS)


@pytest.fixture(scope="module")
def varied():
    """Made-up texts: random words, near copies of a few of them, exact copies and odd ones."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefgh", k=draw.randint(1, 6))) for _ in range(400)]
    texts = [" ".join(draw.choices(words, k=draw.randint(30, 200))) for _ in range(40)]
    for base in texts[:10]:
        for changes in (0, 1, 2, 3, 5, 8):
            own = base.split()
            for _ in range(changes):
                own[draw.randrange(len(own))] = draw.choice(words)
            texts.append(" ".join(own))
    return texts + ODD_TEXTS


def _groups(n, linked):
    """Smallest reachable number of each, by repeated passes."""
    least = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


@pytest.mark.parametrize("width,percent", [(3, 85), (5, 80)])
def test_near_duplicates_equal_all_pairs(spark, varied, width, percent):
    sets = []
    for value in varied:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), value or ""))
        sets.append({tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    linked = [(a, b) for a, b in itertools.combinations(range(len(sets)), 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    want = _groups(len(sets), linked)
    got = {r.doc_id: r for r in minhash_dedup.near_duplicates(_documents(spark, varied), width, percent).collect()}
    assert [got[i].component_id for i in range(len(sets))] == want
    assert [got[i].n_shingles for i in range(len(sets))] == [len(s) for s in sets]
    assert all(r.kept == (r.component_id == r.doc_id) for r in got.values())


def test_near_duplicates_of_each_text_of_an_id(spark):
    draw = random.Random(8)
    one, two = ([f"{name}{draw.randrange(10**6)}" for _ in range(100)] for name in "az")
    rows = [(5, one), (5, two), (6, [*one, "more"]), (7, [*two, "more"]), (8, one[:50])]
    frame = spark.createDataFrame([(i, " ".join(words)) for i, words in rows], "doc_id long, text string")
    assert sorted((r.doc_id, r.component_id) for r in minhash_dedup.near_duplicates(frame).collect()) == [(5, 5), (5, 5), (6, 5), (7, 5), (8, 8)]


def test_packing_holds_each_token_once(spark, varied):
    definition = packing.tokenizer_json()
    plain = Tokenizer.from_str(definition)
    pieces = packing.pack_documents(_documents(spark, varied).coalesce(1), definition, window=256).toPandas()
    for i, value in enumerate(varied):
        own = pieces[pieces.doc_id == i].sort_values("start")
        ids = np.array([*plain.encode(value or "", add_special_tokens=False).ids, packing.END_ID], "<u4")
        assert b"".join(own.tokens) == ids.tobytes()
        assert (own.start == own.length.cumsum() - own.length).all() and (own.doc_tokens == len(ids)).all()
    assert all(zlib.crc32(t) == c for t, c in zip(pieces.tokens, pieces.ids_crc32, strict=True))
    padding = 0
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert (own.offset == own.length.cumsum() - own.length).all() and own.length.sum() <= 256
        padding += 0 if int(own.length.sum()).bit_count() == 1 else 256 - own.length.sum()
    assert padding < 0.03 * pieces.length.sum()


def test_quality_figures_and_verdicts(spark, varied):
    clean = "\n".join(" ".join(line) + "." for line in np.array(varied[0].split()[:30] + varied[1].split()[:30]).reshape(6, 10))
    navigation = "\n".join("home | news | shop | about | help | more" for _ in range(12))
    rows = {r.doc_id: r for r in quality.judge_documents(_documents(spark, [*ODD_TEXTS, clean, navigation, clean + "\n" + navigation[:40]])).collect()}
    n = len(ODD_TEXTS)
    assert rows[n].kept and rows[n].clean_text == clean
    assert not rows[n + 1].kept and rows[n + 1].n_dup_lines == 11
    assert rows[n + 2].kept and rows[n + 2].clean_text == clean
    assert rows[0].n_words == 0 and rows[0].base_failed and not rows[0].kept
    assert quality.repeated_words("a b c x a b c a".encode().split()) == 6


def test_language_of_held_out_documents(spark, data_root):
    documents = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    held_out = F.pmod("doc_id", F.lit(3)) == 0
    predicted = language_id.predict_languages(documents.where(held_out), language_id.fit(documents.where(~held_out), 100))
    assert predicted.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    odd = language_id.predict_languages(_documents(spark, [None, "", "12 !"]), language_id.fit(documents.limit(0)))
    assert {(r.lang_pred, r.score) for r in odd.collect()} == {("und", 0.0)}


def test_text_scores(spark, varied):
    documents = _documents(spark, varied)
    rows = {r.doc_id: r for r in lm_score.score_texts(documents, F.col("doc_id") % 4 == 0).collect()}
    tokens = [[*(value or "").encode().lower().split(), None] for value in varied]
    counts = Counter(token for i, own in enumerate(tokens) if i % 4 for token in own)
    total = sum(counts.values())
    for i, own in enumerate(tokens):
        base = sum(np.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in own)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert rows[i].base_score == pytest.approx(base)
    following = {}
    grams = lambda value: [(data[i - 6 : i], data[i]) for data in [lm_score.written((value or "").encode())] for i in range(6, len(data))]
    for context, symbol in (gram for i, value in enumerate(varied) if i % 4 for gram in grams(value)):
        for k in range(7):
            following.setdefault(context[6 - k :], Counter())[symbol] += 1

    @functools.cache
    def smoothed(context, symbol):
        shorter = smoothed(context[1:], symbol) if context else 1 / 256
        return (following[context][symbol] + lm_score.PRIOR * shorter) / (following[context].total() + lm_score.PRIOR)

    @functools.cache
    def is_state(context):
        seen = following.get(context, Counter())
        shares = [(n / seen.total(), symbol) for symbol, n in seen.items()]
        return not context or seen.total() >= lm_score.MIN_COUNT and sum(p * np.log2(p / smoothed(context[1:], symbol)) for p, symbol in shares) >= lm_score.MIN_DIVERGENCE

    for i, value in enumerate(varied):
        want = sum(np.log10(smoothed(next(c[k:] for k in range(7) if is_state(c[k:])), symbol)) for c, symbol in grams(value))
        assert rows[i].score == pytest.approx(want)


def test_rare_contexts_count_in_a_large_corpus(spark):
    # Made-up texts: 4 MB of filler, in which a word that comes 60 times is a very small share.
    draw = random.Random(5)
    filler = [" ".join("".join(draw.choices("abcdefgh", k=7)) for _ in range(12500)) for _ in range(40)]
    documents = _documents(spark, [*filler, *["qzxwvkj"] * 61])
    last = F.col("doc_id") == len(filler) + 60
    assert lm_score.score_texts(documents, last).where("held_out").first().score > -10


def test_suffix_tree_probabilities_add_up():
    counts = {b"xyzaba": {97: 60, 98: 40}, b"xyzabb": {98: 70, 97: 1}, b"xyyabb": {97: 500}}
    grams = {int.from_bytes(context + bytes([symbol])): counts[context].get(symbol, 0) for context in counts for symbol in range(256)}
    keys = np.array(sorted(grams), np.uint64)
    tree = lm_score.grow(keys, np.array([grams[int(key)] for key in keys]), 0, 6)
    assert np.allclose(tree.chance.reshape(len(counts), 256).sum(axis=1), 1)


def test_embedding_links_equal_all_pairs(spark):
    random_numbers = np.random.default_rng(2)
    centres = random_numbers.normal(size=(12, 64))
    vectors = [(c + random_numbers.normal(size=64) * s).astype(np.float32).tolist() for c in centres for s in (0, 0.05, 0.2, 0.25, 0.3, 0.35)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(100, None, 1), (101, [0.0] * 64, 1), (102, [float("nan")] * 64, 1), (103, vectors[0], None)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    unit = np.array(vectors, np.float64) / np.linalg.norm(vectors, axis=1)[:, None]
    linked = [(a, b) for a, b in itertools.combinations(range(len(vectors)), 2) if a % 2 == b % 2 and unit[a] @ unit[b] >= 0.93]
    degree = Counter(x for pair in linked for x in pair)
    want = {i: (degree[i], own) for i, own in enumerate(_groups(len(vectors), linked))} | {i: (0, i) for i in range(100, 104)}
    assert linked and {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.near_duplicates(frame).collect()} == want


def test_short_embeddings_equal_all_pairs(spark):
    random_numbers = np.random.default_rng(4)
    vectors = [random_numbers.normal(size=size).astype(np.float32).tolist() for size in (1, 2, 3) for _ in range(40)]
    unit = [np.array(v, np.float64) / np.linalg.norm(v) for v in vectors]
    degree = Counter(x for a, b in itertools.combinations(range(len(unit)), 2) if len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= 0.93 for x in (a, b))
    frame = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, label int")
    assert {r.vec_id: r.n_links for r in embedding_dedup.near_duplicates(frame).collect()} == {i: degree[i] for i in range(len(vectors))}


def test_url_rules_and_classifier(spark):
    urls = ["https://a.example.com/en/1", "http://WWW.example.com/en/2?x", "https://x.net/es/3", "https://x.net/de/3", "https://new.org/es/9", None, "no scheme", "https://notexample.com/en/"]
    parsed = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id int, url string").select("page_id", url_filter.url_host(F.col("url")).alias("host"), url_filter.url_path(F.col("url")).alias("path"))
    labelled = [(f"h{i}.org", f"/{'es' if i % 2 else 'en'}/{i}", "block" if i % 2 else "allow") for i in range(60)]
    model = url_filter.fit(spark.createDataFrame(labelled, "host string, path string, verdict string"))
    rows = {r.page_id: r for r in url_filter.judge(url_filter.with_rule(parsed), model).collect()}
    assert [(rows[i].rule, rows[i].verdict) for i in (0, 1, 2, 7)] == [("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("com/", "allow")]
    assert rows[3].rule is None and rows[4].verdict == "block" and (rows[5].host, rows[6].path) == ("", "")


def test_token_totals_follow_changes(spark, tmp_path):
    names = "source string, lang string, tokenizer string, n_tokens long, sign int"
    totals = token_rollup.TokenTotals(spark, str(tmp_path))
    added = spark.createDataFrame([("s", None, "v1", 5, 1), ("s", None, "v1", 7, 1), ("t", "en", "v1", 2, 1)], names)
    totals.commit("one", added)
    totals.commit("two", spark.createDataFrame([("s", None, "v1", 7, -1), ("s", None, "v1", 9, 1), ("t", "en", "v1", 2, -1)], names))
    totals.commit("one", added)
    assert [tuple(r) for r in totals.totals().collect()] == [("s", None, "v1", 2, 14)]


def test_token_totals_cover_every_document(spark, tmp_path):
    rows = [(i, "one two" if i % 3 else "one", None if i % 5 == 0 else "en", "st"[i % 2]) for i in range(60)] + [(60, None, "en", "s"), (61, "", "en", "s"), (None, "one", "en", "u")]
    assert {zlib.crc32(str(i).encode()) % 10 for i in range(60)} >= {token_rollup.REVISED, token_rollup.REMOVED}
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    tokenizer = Tokenizer.from_str(packing.tokenizer_json())
    want = {}
    for _, value, lang, source in rows:
        documents, tokens = want.get((source, lang), (0, 0))
        want[source, lang] = documents + 1, tokens + len(tokenizer.encode(value or "", add_special_tokens=False).ids)
    got = token_rollup.document_token_totals(spark, str(tmp_path)).collect()
    assert len(got) == len(want) and {(r.source, r.lang): (r.documents, r.tokens) for r in got} == want


def test_preferences_share_a_prompt(spark):
    # Made-up conversations.
    turns = [(1, c, i, role, said) for c, last in ((True, "yes"), (False, "no")) for i, (role, said) in enumerate([("user", "hi"), ("assistant", "hello"), ("user", "ok?"), ("assistant", last)])]
    turns += [(2, True, 0, "user", "alone"), (3, True, 0, None, None), (3, False, 0, None, None)]
    rows = {r.pair_id: r for r in preference_format.format_preferences(spark.createDataFrame(turns, "pair_id int, is_chosen boolean, turn int, role string, text string")).collect()}
    assert rows[1].prompt_turns == 3 and rows[1].prompt.count("<|end|>") == 3
    span = rows[1].chosen_trained[0]
    assert rows[1].chosen[span.start : span.end] == "yes<|end|>"
    assert rows[2].prompt == "" and "alone" in rows[2].chosen and rows[2].rejected == ""
    assert rows[3].prompt_turns == 1 and rows[3].chosen == ""


def test_mixing_fills_siblings_before_ancestors(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "z", 1000)], "domain string, lang string, words long")
    budgets = mixing.leaf_budgets(leaves, {"domain": {}, "lang": {}}, 400.0, max_epochs=1)
    assert {r.lang: round(r.budget) for r in budgets.collect()} == {"x": 10, "y": 190, "z": 200}
    rows = spark.createDataFrame([(i, "a" if i % 3 else None, 10) for i in range(3000)], "doc_id long, domain string, n_words long")
    drawn = mixing.mix(rows, {"domain": {"a": 3}}, share=0.5)
    assert drawn.where("domain = 'a'").count() == pytest.approx(1125, abs=1)
    assert drawn.where("domain IS NULL").count() == pytest.approx(375, abs=1)


def test_empty_tables(spark):
    empty = _documents(spark, ["x"]).where("false")
    assert minhash_dedup.near_duplicates(empty).count() == 0
    assert packing.pack_documents(empty, packing.tokenizer_json()).count() == 0
    assert lm_score.score_texts(empty, F.lit(False)).count() == 0
    assert mixing.mix(empty.withColumn("n_words", F.lit(1)), {"lang": {}}).count() == 0


def test_word_hashes_tell_words_apart():
    data = np.frombuffer(b" ab ba\tab\n\xc3\xa9 b", np.uint8)
    starts, hashes = text.hash_all_words(data)
    assert starts.tolist() == [1, 4, 7, 10, 13] and hashes[0] == hashes[2] and len(set(hashes.tolist())) == 4


def test_pipeline_returns_packed_pieces(spark, small_dir):
    import corpus_pipeline

    pieces = workspace.cut_lineage(corpus_pipeline.run(spark, small_dir))
    assert pieces.count() and pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0


def test_pipeline_keeps_clean_documents(spark, data_root):
    import corpus_pipeline

    folder = os.path.join(data_root, "sf0.1")
    documents = spark.read.parquet(f"{folder}/documents.parquet").join(spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality"), "doc_id")
    total = dict(documents.groupBy("quality").count().collect())
    kept = dict(corpus_pipeline.cleaned(spark, documents, folder).groupBy("quality").count().collect())
    assert kept[1] == total[1] and kept.get(0, 0) < 0.02 * total[0]
