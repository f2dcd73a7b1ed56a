"""Token totals by source, language and tokenizer version, kept current by signed deltas.

A change is a row with a sign: +1 for a document that is added, -1 for one that
is removed; a revised document or count is both.  Each batch of changes is
summed and written under its batch id, so a batch that is committed again
replaces itself.  Totals are the sum of all batches: nothing is recounted.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast import workspace
from zonecast.llm import text as texts
from zonecast.llm.packing import tokenizer_json, word_tokenizer

KEYS = ("source", "lang", "tokenizer")
#: Tenths of the documents, by the checksum of doc_id, that are revised, and removed for a while.
REVISED, REMOVED = 0, 1
_SCHEMA = "source string, lang string, tokenizer string, documents long, tokens long"


def with_token_counts(documents: DataFrame, definition: str, version: str) -> DataFrame:
    """Add ``n_tokens`` of ``text`` (0 for NULL) and ``tokenizer``, the version's name; ``text`` is dropped."""
    carried = documents.drop("n_tokens", "tokenizer")
    at = carried.columns.index("text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(definition)
        for batch in texts.slices(batches, 8 << 20):
            counts = [len(ids) // 4 for ids in tokenizer.encode(batch.column(at))]
            kept = [i for i in range(batch.num_columns) if i != at]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), pa.array(counts, pa.int64())], [*(batch.schema.names[i] for i in kept), "n_tokens"])

    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in carried.schema if f.name != "text")
    return carried.mapInArrow(count, f"{names}, n_tokens long").withColumn("tokenizer", F.lit(version))


class TokenTotals:
    """The rollup's table in a folder that all executors share."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder.rstrip("/")

    def commit(self, batch_id: str, changes: DataFrame) -> None:
        """Add a batch of changes: KEYS, ``n_tokens`` and ``sign``; committing a batch id again replaces it.

        NULL keys are keys of their own.  A batch whose changes cancel out is
        written too, so that it counts as committed.
        """
        sums = changes.groupBy(*KEYS).agg(F.sum("sign").cast("long").alias("documents"), F.sum(F.col("sign") * F.col("n_tokens")).cast("long").alias("tokens"))
        sums.write.mode("overwrite").parquet(f"{self.folder}/batch={batch_id}")

    def totals(self) -> DataFrame:
        """Documents and tokens by key; keys without documents or tokens are left out."""
        batches = self.spark.read.schema(_SCHEMA).option("basePath", self.folder).parquet(f"{self.folder}/batch=*")
        return batches.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents != 0 OR tokens != 0")


def document_token_totals(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of all documents by source, language and tokenizer.

    The batches are those of a table that changes: a tenth of the documents
    arrives without its language and is revised, another tenth is removed and
    comes back.  Together they add up to every document once.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "lang", "text")
    counted = workspace.cut_lineage(with_token_counts(documents, tokenizer_json(tokenizer_dir), "word_bpe_49k"), "counted")
    tenth = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10, F.lit(-1))
    added, removed = F.lit(1).alias("sign"), F.lit(-1).alias("sign")
    unlabelled = counted.withColumn("lang", F.when(tenth != REVISED, F.col("lang")))
    rollup = TokenTotals(spark, workspace.fresh(spark, "token_totals"))
    rollup.commit("added", unlabelled.select("*", added))
    rollup.commit("revised", unlabelled.where(tenth == REVISED).select("*", removed).union(counted.where(tenth == REVISED).select("*", added)))
    rollup.commit("removed", counted.where(tenth == REMOVED).select("*", removed))
    rollup.commit("restored", counted.where(tenth == REMOVED).select("*", added))
    return rollup.totals()
