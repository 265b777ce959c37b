"""The text operators applied to the tables of a folder.

Every function takes a session and the folder that holds ``documents.parquet`` and the other
tables, reads whole tables and returns one row for each document (or page).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysight.llm.columns import fold
from staysight.llm.decontamination import with_hits
from staysight.llm.language import identify_language, learn_languages
from staysight.llm.line_dedup import with_repeated
from staysight.llm.mixing import mixture
from staysight.llm.personal_data import personal_data
from staysight.llm.quality import Ranking, learn_quality, score_quality
from staysight.llm.secrets import find_secrets, labelled_findings, learn_secrets
from staysight.llm.simhash import near_duplicates
from staysight.llm.spot_signatures import compare_neighbours
from staysight.llm.token_count import count_tokens
from staysight.llm.url_filter import Rule, filter_urls

TOKEN_LIMIT = 1024
SHINGLE_WORDS, MAX_BITS = 3, 2
BENCHMARK_WORDS = 10
LINE_EDITS = 1  # for every 20 characters
SOURCE_WEIGHTS, MIX_SHARE, MAX_REPEATS = [5, 2, 1], 1.5, 2


def read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{table}.parquet")


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of ``TOKEN_LIMIT``.

    The vocabulary lies in the folder that the environment variable TOKENIZER_DIR names.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read(spark, base_dir, "documents"), vocabulary, TOKEN_LIMIT)


def quality_ranking(docs: DataFrame, labels: DataFrame) -> Ranking:
    """Ranking learned from the labelled documents, without the third of the ids that is held out."""
    return learn_quality(docs, labels, fold("doc_id", 3) != 1)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document; a third of the ids is held out from learning."""
    docs = read(spark, base_dir, "documents")
    held_out = fold("doc_id", 3) == 1
    ranking = quality_ranking(docs, read(spark, base_dir, "labels"))
    return docs.select("doc_id", held_out.alias("held_out"), score_quality(docs, ranking).alias("score")) \
        .withColumn("predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0))


def document_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document; a quarter of the ids is held out from learning."""
    docs = read(spark, base_dir, "documents")
    held_out = fold("doc_id", 4) == 2
    trees = learn_languages(docs, ~held_out)
    return docs.select("doc_id", held_out.alias("held_out"), identify_language(docs, trees).alias("found")) \
        .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of personal data in every document.

    ``base_sha256`` digests the places of the four kinds that need no context words.
    """
    docs = read(spark, base_dir, "documents")
    return span_digest(docs.select("doc_id", personal_data(docs).alias("found")), ["email", "ip", "card", "phone"])


def span_digest(found: DataFrame, kinds: list[str]) -> DataFrame:
    """Counts of ``kinds``, a digest of their places and all places, for ``found`` (doc_id, found) with arrays of spans."""
    place = lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    places = lambda spans: F.array_join(F.transform(spans, place), ",")
    base = F.filter("found", lambda span: span["kind"].isin(*kinds))
    count = lambda kind: F.size(F.filter("found", lambda span: span["kind"] == kind)).cast("long")
    counts = [count(kind).alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(places(base), 256).alias("base_sha256"), places("found").alias("spans"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of secrets in every document.

    ``base_sha256`` digests the places of the three kinds found by pattern.  These also label the
    findings from which the network learns what further secrets look like.
    """
    docs = read(spark, base_dir, "documents")
    network = learn_secrets(labelled_findings(docs))
    return span_digest(docs.select("doc_id", find_secrets(docs, network).alias("found")), ["assign", "access", "hex"])


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and its group of near duplicates."""
    found = near_duplicates(read(spark, base_dir, "documents"), SHINGLE_WORDS, MAX_BITS)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    rules = [Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
             Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/")]
    return filter_urls(read(spark, base_dir, "pages"), rules)


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of all sources takes of every document, repeats counted."""
    docs = read(spark, base_dir, "documents").select("doc_id", "source", "text")
    mixed, plan = mixture(docs, SOURCE_WEIGHTS, MIX_SHARE, MAX_REPEATS)
    return mixed.select("doc_id", plan["size"].alias("size"), plan["source_size"].alias("source_size"),
                        plan["target"].alias("target"), (plan["size"] * plan["copies"]).alias("taken"))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spot-signature fingerprints, compared with an edited copy and with the next document."""
    return compare_neighbours(read(spark, base_dir, "documents"))


def document_benchmark_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document inside benchmark passages of ``BENCHMARK_WORDS`` words or more."""
    docs, hits = with_hits(read(spark, base_dir, "documents").select("doc_id", "text"),
                           read(spark, base_dir, "benchmark"), BENCHMARK_WORDS)
    return docs.select(
        "doc_id", hits["n_words"].alias("n_words"), hits["n_hit"].alias("n_hit"), F.size(hits["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(hits["items"], ","), 256).alias("items_sha256"), (hits["n_hit"] > 0).alias("contaminated"))


def document_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of every document that repeat an earlier line of the corpus, up to ``LINE_EDITS`` edits for every 20 characters."""
    docs, repeated = with_repeated(read(spark, base_dir, "documents").select("doc_id", "text"), LINE_EDITS)
    return docs.select("doc_id", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("long").alias("n_lines"),
                       F.size(repeated).cast("long").alias("n_repeated"), repeated.alias("repeated"))
