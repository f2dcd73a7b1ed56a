"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept and is written as
Parquet, so that a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast import workspace
from zonecast.llm import language_id, minhash_dedup, mixing, packing, quality

#: Least probability of the predicted language for a document to stay.
MIN_LANGUAGE_SCORE = 0.5
#: Short texts can be clean, also with a line that comes twice, so no text is too short and only near-total repetition goes.
RULES = quality.Rules(min_words=1, max_repeat_percent=80)
#: Share of the remaining words to train on.
MIXED_SHARE = 0.6


def identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; those without letters or a clear language go.

    If no document is labelled, nothing can be taught and all stay.
    """
    if docs.where("lang IS NOT NULL AND length(text) > 0").isEmpty():
        return docs
    predicted = language_id.predict_languages(docs, language_id.fit(docs))
    known = predicted.where((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE))
    return known.select(*docs.columns)


def cleaned(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that fail them."""
    judged = quality.judge_documents(docs, RULES).where("kept").withColumn("text", F.col("clean_text")).withColumn("n_chars", F.length("text").cast("long"))
    return judged.select(*docs.columns)


def distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: five-word shingles, similarity 0.8 or more.

    Rows that repeat a doc_id are one document and stay or go together.
    """
    groups = minhash_dedup.near_duplicates(docs, width=5, percent=80)
    dropped = groups.where("NOT kept").select("doc_id").distinct()
    return docs.join(dropped.hint("merge"), "doc_id", "left_anti").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents drawn by domain, language and source weights; one drawn in two epochs comes twice."""
    sized = mixing.with_domain(docs.withColumn("n_words", mixing.count_words(F.col("text"))))
    return mixing.mix(sized, mixing.WEIGHTS, share=MIXED_SHARE).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of tokenized documents in sequences of 2048 tokens."""
    return packing.pack_documents(docs, packing.tokenizer_json())


STAGES = [
    ("language_id", identified),
    ("quality", cleaned),
    ("near_duplicates", distinct),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = workspace.cut_lineage(stage(spark, docs, data_dir), name)
    return docs
