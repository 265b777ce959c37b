"""URL filters: a short list of rules, and gradient-boosted trees for the URLs that no rule covers.

The trees see lexical features only: length, depth, share of digits, entropy, number of
parameters, and how often labelled URLs with the same ending of the host were blocked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled URLs used for fitting, about.
MAX_LABELLED = 20_000
# A host ending needs this many of them for a statistic of its own, which bounds their number.
LEAST_OF_SUFFIX = 20
FEATURES = ["length", "host_length", "depth", "digits", "entropy", "parameters", "suffix_blocked"]


@dataclass(frozen=True)
class Rule:
    """Allow or block ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for null and for a URL without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    known = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(known, parts, 1), upper, lower), F.regexp_extract(known, parts, 2)


def by_rules(rules: list[Rule], host: Column, path: Column) -> tuple[Column, Column]:
    """The longest fitting rule as text, and its verdict; both null if none fits."""
    longest_first = sorted(rules, key=lambda rule: len(rule.host + rule.path), reverse=True)
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in reversed(longest_first):
        fits = rule.fits(host, path)
        text = F.when(fits, F.lit(rule.host + rule.path)).otherwise(text)
        verdict = F.when(fits, F.lit(rule.verdict)).otherwise(verdict)
    return text, verdict


def lexical(urls: DataFrame) -> DataFrame:
    """``urls`` (url, host, path) with the features that need no statistics, and ``suffix``."""
    url = F.coalesce("url", F.lit(""))
    length = F.greatest(F.length(url), F.lit(1))
    count = lambda char: F.length(url) - F.length(F.replace(url, char, F.lit("")))
    share = lambda char: count(char) / length
    entropy = F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0), lambda total, char: F.when(
        char == "", total).otherwise(total - share(char) * F.log2(share(char))))
    return urls.withColumns({
        "length": F.length(url).cast("double"), "host_length": F.length("host").cast("double"),
        "depth": F.regexp_count("path", F.lit("/[^/]")).cast("double"),
        "digits": F.regexp_count(url, F.lit("[0-9]")) / length, "entropy": entropy,
        "parameters": F.regexp_count(url, F.lit("[?&][^=&#]+=")).cast("double"),
        "suffix": F.substring_index("host", ".", -1)})


class UrlModel:
    """Trees fitted to labelled URLs.

    Without labels of both kinds there is nothing to tell apart: every URL gets the one label
    seen, or ``allow`` if there is none.
    """

    def __init__(self, labelled: DataFrame):
        """``labelled`` holds (url, host, path, verdict); about ``MAX_LABELLED`` of them, chosen by a
        hash of the URL, take part."""
        seen = {r["verdict"]: r["count"] for r in labelled.groupBy("verdict").count().collect()}
        self.only = None if len(seen) == 2 else next(iter(seen), "allow")
        if self.only:
            return
        limit = int(min(1.0, MAX_LABELLED / sum(seen.values())) * 1_000_003)
        sample = lexical(labelled.where(F.pmod(F.xxhash64("url"), F.lit(1_000_003)) < limit)) \
            .withColumn("label", (F.col("verdict") == "block").cast("double")).checkpoint()
        self.suffixes = sample.groupBy("suffix").agg(F.avg("label").alias("suffix_blocked"), F.count("*").alias("n")) \
            .where(F.col("n") >= LEAST_OF_SUFFIX).drop("n").checkpoint()
        self.usual = sample.agg(F.avg("label")).first()[0]
        assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
        trees = GBTClassifier(maxIter=20, maxDepth=4, seed=1)
        training = assembler.transform(self.with_suffix(sample))
        self.model = PipelineModel([assembler, trees.fit(training)])

    def with_suffix(self, urls: DataFrame) -> DataFrame:
        """Add the statistic of the host's ending; at most MAX_LABELLED / LEAST_OF_SUFFIX are broadcast."""
        return urls.join(F.broadcast(self.suffixes), "suffix", "left").fillna({"suffix_blocked": self.usual})

    def judge(self, urls: DataFrame) -> DataFrame:
        """``urls`` (url, host, path and others) with ``judged``: allow or block."""
        if self.only:
            return urls.withColumn("judged", F.lit(self.only))
        kept = [*urls.columns, F.when(F.col("prediction") == 1, "block").otherwise("allow").alias("judged")]
        return self.model.transform(self.with_suffix(lexical(urls))).select(*kept)


def filter_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    URLs that a rule covers are the labelled ones; the trees learn from them and judge the
    rest.  Repeated rows give a row each.  A null URL and one without ``://`` have no host and
    no path, so no rule fits them, and the trees judge what text there is.
    """
    host, path = host_and_path(F.col("url"))
    split = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    rule, verdict = by_rules(rules, F.col("host"), F.col("path"))
    urls = split.select("*", rule.alias("rule"), verdict.alias("verdict"))
    model = UrlModel(urls.where("verdict IS NOT NULL").select("url", "host", "path", "verdict").distinct())
    return model.judge(urls).select("page_id", "host", "path", "rule",
                                    F.coalesce("verdict", "judged").alias("verdict"))
