"""Judge URLs by a host and path list, and by boosted trees where the list is silent.

The list (allow and block rules) settles every URL it covers. Those URLs are also
the labelled examples: gradient-boosted trees learn from their lexical features
(length, depth, digit ratio, entropy, parameter counts, suffix statistics) how the
list judges, and carry that judgement over to the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.tables import corpus_table

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for ``host``, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


DEFAULT_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)

FEATURES = ("url_length", "host_length", "path_depth", "host_labels", "digit_ratio",
            "entropy", "parameters", "suffix_share", "suffix_blocked")


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?``, ``#`` or the end; A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
                      F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules=DEFAULT_RULES) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.text)):  # the longest is tested first
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.text).alias("rule"),
                                      F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Shannon entropy, in bits, of the characters of ``text``."""
    size = F.length(text)
    share = lambda c: (size - F.length(F.replace(text, c, F.lit("")))) / size
    return F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0),
                       lambda total, c: total - F.when(F.length(c) > 0, share(c) * F.log2(share(c)))
                       .otherwise(0.0))


def lexical_features(urls: DataFrame) -> DataFrame:
    """Add the lexical features of ``url``, ``host`` and ``path``, and the host's ``suffix``."""
    text = F.coalesce("url", F.lit(""))
    size = F.length(text)
    return urls.withColumns({
        "url_length": size.cast("double"),
        "host_length": F.length("host").cast("double"),
        "path_depth": F.size(F.filter(F.split("path", "/"), lambda x: x != "")).cast("double"),
        "host_labels": F.size(F.split("host", r"\.")).cast("double"),
        "digit_ratio": F.regexp_count(text, F.lit("[0-9]")) / F.greatest(size, F.lit(1)),
        "entropy": F.when(size > 0, _entropy(text)).otherwise(0.0),
        "parameters": F.regexp_count(text, F.lit("[?&][^=&#]*=")).cast("double"),
        "suffix": F.substring_index("host", ".", -1),
    })


def judge_urls(pages: DataFrame, rules=DEFAULT_RULES, max_training_rows: int = 10_000,
               trees: int = 20, depth: int = 4) -> DataFrame:
    """Return page_id, host, path, rule, verdict and spam_score for every row of ``pages``.

    ``pages`` needs ``page_id`` and ``url``; other columns are ignored. A null URL, or
    one without ``://``, has an empty host and path and is judged by the trees.
    ``spam_score`` is the trees' probability of ``block`` (null where a rule decided).
    Repeated rows get equal results; an empty table gives an empty result.

    The trees learn from at most ``max_training_rows`` distinct URLs that a rule
    covers, taken in the order of their hash. Suffix statistics count every URL. If the
    rules' verdicts are all alike, that verdict holds everywhere; without any covered
    URL, everything is allowed.
    """
    urls = pages.select("page_id", "url").withColumns({"host": url_host(F.col("url")),
                                                       "path": url_path(F.col("url"))})
    urls = urls.withColumn("hit", matching_rule(F.col("host"), F.col("path"), rules))
    urls = lexical_features(urls)
    blocked = (F.col("hit.verdict") == BLOCK).cast("double")
    suffixes = urls.groupBy("suffix").agg(
        F.count("*").alias("urls"),
        # one allowed and one blocked URL more keep rare suffixes near a half
        ((F.sum(F.coalesce(blocked, F.lit(0.0))) + 1) / (F.count("hit") + 2)).alias("suffix_blocked"))
    total = urls.agg(F.count("*").alias("all_urls"))
    suffixes = (suffixes.join(F.broadcast(total))  # one row
                .select("suffix", "suffix_blocked", (F.col("urls") / F.col("all_urls")).alias("suffix_share")))
    urls = urls.join(suffixes, "suffix", "left")

    labelled = (urls.where(F.col("hit").isNotNull())
                .select(blocked.alias("label"), *FEATURES, F.xxhash64("url").alias("place"), "url")
                .dropDuplicates(["url"]).orderBy("place", "url").limit(max_training_rows)
                .select("label", *FEATURES))
    sample = labelled.sparkSession.createDataFrame(labelled.toPandas(), labelled.schema).coalesce(1)
    labels = {row.label for row in sample.select("label").distinct().collect()}
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    if len(labels) == 2:
        model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=17).fit(assembler.transform(sample))
        from pyspark.ml.functions import vector_to_array
        judged = model.transform(assembler.transform(urls))
        score = vector_to_array("probability")[1]
    else:
        judged, score = urls, F.lit(max(labels, default=0.0))
    return judged.select(
        "page_id", "host", "path", F.col("hit.rule").alias("rule"),
        F.coalesce("hit.verdict", F.when(score >= 0.5, BLOCK).otherwise(ALLOW)).alias("verdict"),
        F.when(F.col("hit").isNull(), score).alias("spam_score"))


def judged_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The verdict on the URL of every page."""
    return judge_urls(corpus_table(spark, base_dir, "pages"))
