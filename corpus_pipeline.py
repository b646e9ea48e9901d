"""Cleaning pipeline: from raw documents to a token-checked training corpus.

Each stage takes the documents that the stage before it kept and returns a
DataFrame, which is written as Parquet and read again, so a lost executor
never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_ingest.llm.byte_bpe import decode_ids, encode_texts
from catalog_ingest.llm.decontaminate import remove_contaminated
from catalog_ingest.llm.language import identify_language
from catalog_ingest.llm.line_dedup import remove_repeated_lines
from catalog_ingest.llm.near_duplicates import remove_near_duplicates
from catalog_ingest.llm.queries import LANGUAGES, RANKS_FILE
from catalog_ingest.llm.staging import staged


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the wanted languages."""
    found = identify_language(docs, LANGUAGES, declared_col="lang", host_col="source")
    return found.where("accepted").select(docs.columns)


def unique_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages seen earlier; those with nothing left go."""
    cut = remove_repeated_lines(docs)
    left = F.col("text").rlike(r"[^\x20\x09-\x0D]") | (F.col("n_removed_lines") == 0)
    return cut.where(left).withColumn("n_chars", F.when(
        F.col("n_removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return remove_near_duplicates(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their token ids, and whether these decode to the very text."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    coded = decode_ids(encode_texts(docs, ranks), ranks)
    return (coded.withColumn("n_tokens", F.expr("octet_length(token_ids) div 4"))
            .withColumn("round_trip", F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary"))
            .drop("decoded"))


STAGES = [
    ("language", known_language),
    ("line_dedup", unique_passages),
    ("near_dedup", one_of_each_group),
    ("decontamination", without_benchmark_items),
    ("tokens", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
