"""What the corpus operators keep, and how they take odd tables; all texts and URLs are made up."""

import pytest
from pyspark.sql import functions as F

from zonecast import workspace
from zonecast.llm import embedding_dedup, language_id, minhash_dedup, mixing, preference_format, quality, token_rollup, url_filter
from zonecast.llm.packing import tokenizer_json


def test_a_long_line_may_mention_a_stock_phrase():
    article = " ".join(f"word{i}" for i in range(900)) + " while the privacy policy was changed."
    *_, kept, clean = quality.judge(article.encode())
    assert kept and clean == article


@pytest.mark.parametrize("line", ["© 2020 Example. All rights reserved.", "Datenschutzerklärung", "Tous droits réservés.", "Política de privacidad | Contacto"])
def test_boilerplate_lines_go_in_each_language(line):
    assert quality.line_fails(line.encode())


def test_urls_without_any_rule_or_row(spark):
    names = "page_id long, host string, path string, _grams string, verdict string"
    urls = url_filter.with_rule(spark.createDataFrame([(1, "a.org", "/x", "own", "old"), (2, "", "", None, None)], names))
    model = url_filter.fit(urls.where("rule IS NOT NULL").select("host", "path", "verdict"))
    assert model is None
    assert {(row.verdict, row.block_score, row._grams) for row in url_filter.judge(urls, model).collect()} == {("allow", 0.0, "own"), ("allow", 0.0, None)}
    labelled = spark.createDataFrame([("b.org", "/en", "allow"), ("c.org", "/es", "block")], "host string, path string, verdict string")
    judged = url_filter.judge(urls, url_filter.fit(labelled))
    assert {row._grams for row in judged.collect()} == {"own", None} and judged.columns.count("verdict") == 1
    assert url_filter.judge(urls.where("false"), model).count() == 0


def test_mixing_keeps_columns_with_the_names_that_it_uses(spark):
    rows = spark.createDataFrame([(i, "en", 10, i, "x", i) for i in range(100)], "doc_id long, lang string, n_words long, _epochs long, _last string, _times long")
    drawn = mixing.mix(rows, {"lang": {}}, share=0.5)
    assert drawn.columns == [*rows.columns, "epoch"]
    assert drawn.count() == pytest.approx(50, abs=1) and drawn.where("_epochs != doc_id OR _last != 'x' OR _times != doc_id").count() == 0


def test_empty_tables_give_empty_results(spark):
    documents = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert quality.judge_documents(documents).count() == 0
    assert language_id.predict_languages(documents, language_id.fit(documents)).count() == 0
    assert token_rollup.with_token_counts(documents, tokenizer_json(), "v1").count() == 0
    assert embedding_dedup.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
    assert preference_format.format_preferences(spark.createDataFrame([], "pair_id int, is_chosen boolean, turn int, role string, text string")).count() == 0


def test_unlabelled_documents_pass_the_language_stage(spark):
    import corpus_pipeline

    documents = spark.createDataFrame([(1, "some words", None), (2, None, "en")], "doc_id long, text string, lang string")
    assert corpus_pipeline.identified(spark, documents, "").count() == 2
    labelled = documents.withColumn("lang", F.lit("en"))
    assert corpus_pipeline.identified(spark, labelled, "").count() == 1


def _unmerged_joins(df):
    """Joins that Spark may broadcast, and the number of all."""
    joins = [line for line in df._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join " in line]
    return [line for line in joins if "strategy=merge" not in line], len(joins)


WORDS = [f"word{i}" for i in range(200)]
SHORTENED = [(i, " ".join(WORDS[: 200 - i])) for i in range(6)] + [(9, "another text of its own")]


def test_keys_signatures_and_texts_are_not_broadcast(spark, monkeypatch):
    """Sizes are estimated before a step, and the 64 keys of each set are far more than the sets."""
    found, cut = {}, workspace.cut_lineage

    def recorded(df, name="table", *args, **kwargs):
        found.setdefault(name, _unmerged_joins(df))
        return cut(df, name, *args, **kwargs)

    monkeypatch.setattr(workspace, "cut_lineage", recorded)
    groups = minhash_dedup.near_duplicates(spark.createDataFrame(SHORTENED, "doc_id long, text string"))
    assert {row.doc_id: row.component_id for row in groups.collect()} == {**dict.fromkeys(range(6), 0), 9: 9}
    assert [found[name] for name in ("shared_keys", "near", "confirmed")] == [([], 1), ([], 2), ([], 2)]


def test_dropping_near_duplicates_broadcasts_nothing(spark, monkeypatch):
    import corpus_pipeline

    groups = spark.createDataFrame([(1, True), (2, False)], "doc_id long, kept boolean")
    monkeypatch.setattr(minhash_dedup, "near_duplicates", lambda *args, **kwargs: groups)
    kept = corpus_pipeline.distinct(spark, spark.createDataFrame([(1, "a"), (2, "a"), (None, "b")], "doc_id long, text string"), "")
    assert {row.doc_id for row in kept.collect()} == {1, None}
    assert _unmerged_joins(kept) == ([], 1)
