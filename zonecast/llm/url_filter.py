"""URL filter: domain and path rules first, a logistic regression on character n-grams for the rest.

The classifier learns from a small table of labelled URLs.  Each URL becomes
the character n-grams of its host and of its path, hashed to a fixed number of
features, so it can judge hosts and paths that it has never seen.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast import workspace
from zonecast.llm import text as texts

FEATURES = 1 << 14
GRAM_SIZES = (3, 4, 5)
#: Labelled URLs that training uses at most, drawn by their hash.
MAX_LABELLED = 5000


@dataclass(frozen=True)
class Rule:
    """A verdict for a host, all its subdomains, and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(url, "^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, "^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def with_rule(urls: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``rule`` and ``rule_verdict`` of the longest rule that fits ``host`` and ``path``, else NULL."""
    rule = verdict = F.lit(None).cast("string")
    for own in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = F.concat(F.lit("."), "host").endswith(f".{own.host}") & F.col("path").startswith(own.path)
        rule = F.when(fits, own.name).otherwise(rule)
        verdict = F.when(fits, own.verdict).otherwise(verdict)
    return urls.withColumn("rule", rule).withColumn("rule_verdict", verdict)


def _grams(text: Column, mark: str) -> Column:
    """Character n-grams of a text between boundary marks, digits as 0; ``mark`` tells host from path."""
    bounded = F.concat(F.lit("^"), F.regexp_replace(text, "[0-9]+", "0"), F.lit("$"))
    parts = []
    for size in GRAM_SIZES:
        starts = F.sequence(F.lit(1), F.greatest(F.length(bounded) - size + 1, F.lit(1)))
        parts.append(F.transform(starts, lambda start, size=size: F.concat(F.lit(mark), F.substring(bounded, start, F.lit(size)))))
    return F.concat(*parts)


def _featured(urls: DataFrame) -> DataFrame:
    hashing = HashingTF(numFeatures=FEATURES, binary=True, inputCol="_grams", outputCol="_features")
    return hashing.transform(urls.withColumn("_grams", F.concat(_grams(F.col("host"), "h"), _grams(F.col("path"), "p"))))


def fit(labelled: DataFrame) -> LogisticRegressionModel | None:
    """Train on ``host``, ``path`` and ``verdict`` (allow or block) of at most MAX_LABELLED URLs; None without any."""
    rows = labelled.select("host", "path", (F.col("verdict") == "block").cast("double").alias("_label")).distinct()
    drawn = workspace.cut_lineage(rows.orderBy(F.xxhash64("host", "path"), "host", "path").limit(MAX_LABELLED), "labelled_urls")
    if drawn.isEmpty():
        return None
    return LogisticRegression(featuresCol="_features", labelCol="_label", regParam=0.001, maxIter=50).fit(_featured(drawn))


def judge(urls: DataFrame, model: LogisticRegressionModel | None, threshold: float = 0.5) -> DataFrame:
    """Add ``block_score`` (0 to 1) and ``verdict``: the rule's where there is one, else the classifier's.

    They replace columns of the same name.  Without a classifier the score is 0 and
    URLs without a rule are allowed.
    """
    if model is None:
        return urls.withColumns({"block_score": F.lit(0.0), "verdict": F.coalesce("rule_verdict", F.lit("allow"))})
    urls, names = texts.set_aside(urls.drop("block_score", "verdict"), ("host", "path", "rule_verdict"))
    weights = model.copy()
    weights.setPredictionCol("").setRawPredictionCol("").setProbabilityCol("_chances")
    scored = weights.transform(_featured(urls)).withColumn("block_score", vector_to_array("_chances")[1])
    guessed = F.when(F.col("block_score") > threshold, "block").otherwise("allow")
    return scored.select(*urls.columns, "block_score", F.coalesce("rule_verdict", guessed)).toDF(*names, "block_score", "verdict")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every page.

    The labelled URLs are those that a rule decides, so the classifier carries
    the rules' taste over to the hosts that no rule names.
    """
    urls = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    ruled = with_rule(urls)
    model = fit(ruled.where("rule IS NOT NULL").withColumnRenamed("rule_verdict", "verdict"))
    return judge(ruled, model).select("page_id", "host", "path", "rule", "verdict", "block_score")
