"""Benchmark items found inside long documents.

An item is found in a document when at least ``containment`` of its distinct
word shingles occur there. Items are short and documents long, so Jaccard
sketches of whole documents would say nothing; the search sketches only the
item: its k smallest shingle hashes, k growing with the item's size class. As
k exceeds the number of shingles that an item of its class may miss, each true
match shares at least one sketch value. Matches are then verified on all
shingles of the candidate documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_ingest.llm.staging import staged

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_hashes(text: Column) -> Column:
    """Hashes of the words in text order."""
    plain = F.translate(text, UPPER, LOWER)
    return F.transform(F.filter(F.split(plain, r"[\x20\x09-\x0D]+"), lambda w: w != ""), lambda w: F.xxhash64(w))


def shingle_hashes(text: Column, words: int, shorter: Sequence[int] = ()) -> Column:
    """Distinct hashes of ``words`` consecutive words; of a shorter text, of all its words at once.

    Each length in ``shorter`` adds the hashes of so many consecutive words.
    """
    nothing = F.array().cast("array<bigint>")

    def windows(h: Column, n: int) -> Column:
        return F.when(F.size(h) >= n, F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(h) - n, F.lit(0))),
            lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(n)])))

    def every(h: Column) -> Column:
        usual = windows(h, words).when(F.size(h) > 0, F.array(F.xxhash64(h))).otherwise(nothing)
        return F.concat(usual, *[windows(h, n).otherwise(nothing) for n in shorter]) if shorter else usual

    # Bound through a one-element array, so that the words are split once a row.
    return F.array_distinct(F.element_at(F.transform(F.array(word_hashes(text)), every), 1))


def size_partitioned_sketches(items: DataFrame, containment: float) -> DataFrame:
    """``item, shingles, sketch``: the smallest hashes, as many as the size class needs."""
    largest = F.pow(F.lit(2.0), F.floor(F.log2(F.size("shingles"))) + 1) - 1
    return items.withColumn("sketch", F.slice(F.array_sort("shingles"), F.lit(1),
                                              (F.floor(largest * (1 - containment) + 1e-9) + 1).cast("int")))


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         item_col: str = "item_id", item_text_col: str = "text", words: int = 5,
                         containment: float = 0.8) -> DataFrame:
    """One row per document and item found in it: ``id_col, item_col, containment``.

    Null and empty texts on either side, and rows without an id, match nothing.
    Rows that repeat an id or an item count once, with their highest containment.
    An item with fewer than ``words`` words is found wherever all its words follow
    each other in the same order.
    """
    items = staged(size_partitioned_sketches(
        benchmark.where(F.col(item_col).isNotNull() & F.col(item_text_col).isNotNull())
        .select(F.col(item_col).alias("_item"), shingle_hashes(F.col(item_text_col), words).alias("shingles"),
                F.size(word_hashes(F.col(item_text_col))).alias("_length"))
        .where(F.size("shingles") > 0), containment), "benchmark-sketches")
    shorter = sorted(r["_length"] for r in items.where(F.col("_length") < words).select("_length").distinct().collect())
    texts = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("_doc"), F.col(text_col).alias("_text"))
    sketches = items.select("_item", F.explode("sketch").alias("_hash"))
    found = (texts.select("_doc", F.explode(shingle_hashes(F.col("_text"), words, shorter)).alias("_hash"))
             .join(sketches, "_hash").select("_doc", "_item").distinct())
    candidates = staged(found, "benchmark-candidates")
    share = F.size(F.array_intersect("shingles", "_all")) / F.size("shingles")
    whole = texts.join(candidates.select("_doc").distinct(), "_doc", "left_semi").select(
        "_doc", shingle_hashes(F.col("_text"), words, shorter).alias("_all"))
    return (candidates.join(whole, "_doc").join(items.select("_item", "shingles"), "_item")
            .groupBy(F.col("_doc").alias(id_col), F.col("_item").alias(item_col))
            .agg(F.max(share).alias("containment")).where(F.col("containment") >= containment - 1e-12))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; rows without an id stay."""
    found = find_benchmark_items(docs, benchmark, id_col, **options).select(F.col(id_col).alias("_leaked")).distinct()
    return docs.join(found, docs[id_col] == found["_leaked"], "left_anti")
