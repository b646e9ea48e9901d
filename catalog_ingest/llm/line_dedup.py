"""Removal of passages that repeat as three consecutive lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_ingest.llm.staging import free_name


def _hash_of(lines: Column, start: Column, size: int) -> Column:
    """128 bits, as two seeds of the same 64-bit hash, so that chance matches don't occur."""
    window = [F.get(lines, start + i) for i in range(size)]
    return F.struct(F.xxhash64(*window).alias("a"), F.xxhash64(F.lit(7), *reversed(window)).alias("b"))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 3) -> DataFrame:
    """Positions (from 0) of lines to remove, one row per document: ``_id, _covered``.

    Every run of ``window`` consecutive lines is hashed; of each run that occurs
    more than once anywhere, the occurrence with the smallest (id, position)
    stays and the lines of all others are covered. Counting and the smallest
    occurrence are partial aggregates, so a run found in a third of all
    documents costs one row per task.
    """
    lines = F.split(text_col, "\n", -1)
    runs = (docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull())
            .select(F.col(id_col).alias("_id"), lines.alias("_lines"))
            .where(F.size("_lines") >= window)
            .select("_id", F.posexplode(F.transform(
                F.sequence(F.lit(0), F.size("_lines") - window),
                lambda i: _hash_of(F.col("_lines"), i, window))).alias("_at", "_run")))
    first = (runs.groupBy("_run").agg(F.min(F.struct("_id", "_at")).alias("_first"), F.count("*").alias("_n"))
             .where("_n > 1"))
    return (runs.join(first, "_run").where(F.struct("_id", "_at") > F.col("_first"))
            .groupBy("_id").agg(F.collect_set("_at").alias("_starts"))
            .select("_id", F.array_distinct(F.flatten(F.transform(
                "_starts", lambda s: F.sequence(s, s + window - 1)))).alias("_covered")))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          window: int = 3) -> DataFrame:
    """``docs`` with later occurrences of repeated lines cut out of ``text_col``.

    Adds ``n_lines`` and ``n_removed_lines``, in place of columns of these names. Every row
    comes back with all other columns. Null and
    empty texts, texts with fewer than ``window`` lines and rows without an id
    are unchanged. Rows that repeat an id with the same text count as one
    document, so neither loses lines to the other. Ties can't occur, as an id
    and a position name one occurrence.
    """
    key, covered, lines = (free_name(name, docs.columns) for name in ("_id", "_covered", "_lines"))
    cut = repeated_lines(docs, id_col, text_col, window).toDF(key, covered)
    # Texts are split below the join, so that lines are looked up and not split again.
    split = docs.withColumn(lines, F.split(text_col, "\n", -1)).drop(text_col)
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), covered)
    text = F.array_join(F.when(F.col(covered).isNull(), F.col(lines)).otherwise(
        F.transform(left, lambda i: F.get(lines, i))), "\n")
    counts = {"n_lines": F.coalesce(F.size(lines), F.lit(0)).cast("long"),
              "n_removed_lines": F.coalesce(F.size(covered), F.lit(0)).cast("long")}
    return (split.join(cut, F.col(id_col) == F.col(key), "left").withColumns(counts | {text_col: text})
            .select(*dict.fromkeys([*docs.columns, *counts])))
