"""The operators applied to whole tables of a data folder, one function each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_ingest.llm.byte_bpe import decode_ids, encode_texts
from catalog_ingest.llm.collocations import mine_collocations
from catalog_ingest.llm.decontaminate import find_benchmark_items
from catalog_ingest.llm.language import identify_language
from catalog_ingest.llm.line_dedup import remove_repeated_lines
from catalog_ingest.llm.main_text import extract_main_text
from catalog_ingest.llm.near_duplicates import near_duplicate_groups
from catalog_ingest.llm.quality_rules import judge_quality
from catalog_ingest.llm.repeated_passages import remove_repeated_passages
from catalog_ingest.llm.secret_scan import scan_secrets
from catalog_ingest.llm.source_divergence import audit_sources
from catalog_ingest.llm.url_filter import filter_urls, labelled_urls, train_url_model
from catalog_ingest.llm.vector_search import search_vectors

LANGUAGES = ("en", "fr", "de", "es")
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
             ("org", "/fr/", "allow")]


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def page_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's URL judged by the rules or else the trained model."""
    pages = _table(spark, sf_dir, "pages").select("page_id", "url")
    return filter_urls(pages, train_url_model(labelled_urls(spark)), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "block_probability")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts of known forms, their digest, and all spans."""
    found = scan_secrets(_table(spark, sf_dir, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("secrets", lambda s: s["kind"] != "entropy")
    return found.select("doc_id", *map(number, ("assign", "access", "hex")),
                        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_quality(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))


def documents_without_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without byte strings of 400 that occur again."""
    return remove_repeated_passages(_table(spark, sf_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(_table(spark, sf_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of what they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    coded = encode_texts(docs, ranks).select("doc_id", "token_ids")
    return decode_ids(coded, ranks).select(
        "doc_id", F.expr("octet_length(token_ids) div 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items found in documents, one row per document and item."""
    return find_benchmark_items(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with later occurrences of repeated three-line passages cut out."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs).select("doc_id", "n_lines", "n_removed_lines", "text")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, with its probability and whether it is kept."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text", "lang", "source")
    return identify_language(docs, LANGUAGES, declared_col="lang", host_col="source").select(
        "doc_id", F.col("lang").alias("declared"), "language", "probability", F.col("accepted").alias("kept"))


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate component of every document, on shingles of two words."""
    return near_duplicate_groups(_table(spark, sf_dir, "documents"), words=2)


def source_differences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the sources of each language differ in their words, and by which terms."""
    return audit_sources(_table(spark, sf_dir, "documents"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best matches among all embeddings for every hundredth one."""
    vectors = _table(spark, sf_dir, "embeddings")
    return search_vectors(vectors, vectors.where("vec_id % 100 = 0"))


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The collocations of each language, best first."""
    return mine_collocations(_table(spark, sf_dir, "documents"))
