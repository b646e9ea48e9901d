"""How the sources of a language differ in their words.

Terms are counted by source, and each count becomes a smoothed share of the
source's words. Two sources differ by the sum over all terms of
``(p - q)^2 / (p + q)``; a source's own terms are those with the largest part in
its difference from the whole language.

That part rises with the count in the source and falls with the count in the
language. So a term can only rank among the first k if fewer than k others have
at least its count in the source, at most its count in the language, and an
earlier name. Tasks keep just these terms, the skyband; the skybands are merged
by source, and only what is left is ranked.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_ingest.llm.staging import staged

HELD_TERMS = 500_000  # terms a task counts before it hands them on
MATRIX_CELLS = 1 << 21  # shares compared at a time
UNIT = 1_000_000_000
_UPPER, _LOWER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
# Small letters and all bytes of characters beyond ASCII stay; the rest separates terms.
_TERM_BYTES = bytes(c + 32 if c in _UPPER else c if c in _LOWER or c > 127 else 32 for c in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: occurrences of each term and documents with it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            while held:
                (lang, source), (times, within) = held.popitem()
                table = pa.table({"lang": pa.repeat(lang, len(times)), "source": pa.repeat(source, len(times)),
                                  "term": pa.array(list(times), pa.binary()),
                                  "n": pa.array(list(times.values()), pa.int64()),
                                  "docs": pa.array([within[term] for term in times], pa.int64())})
                yield from table.to_batches(max_chunksize=50_000)

        for batch in batches:
            for start in range(0, len(batch), 200):
                for lang, source, text in zip(*(c.to_pylist() for c in batch.slice(start, 200).columns)):
                    terms = text.translate(_TERM_BYTES).split()
                    times, within = held.setdefault((lang, source), (Counter(), Counter()))
                    times.update(terms)
                    within.update(set(terms))
                if sum(len(times) for times, _ in held.values()) > HELD_TERMS:
                    yield from flush()
        yield from flush()

    counted = docs.select("lang", "source", F.col("text").cast("binary")).mapInArrow(
        count, "lang string, source string, term binary, n long, docs long")
    return (counted.withColumn("term", F.col("term").cast("string"))
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def skyband(high: np.ndarray, low: np.ndarray, place: np.ndarray, k: int) -> np.ndarray:
    """Positions of entries that fewer than ``k`` others dominate.

    One entry dominates another if its ``high`` isn't lower, its ``low`` isn't
    higher and its ``place``, which no two share, is earlier.
    """
    order = np.lexsort((place, low, -high))  # whatever dominates an entry comes before it
    kept = np.empty(0, np.int64)
    for start in range(0, len(order), 256):
        new = order[start:start + 256]

        def above(others: np.ndarray) -> np.ndarray:
            return (low[others, None] <= low[None, new]) & (place[others, None] < place[None, new])

        # An entry with k dominators also has k in the skyband.
        among = above(new) & np.triu(np.ones((len(new), len(new)), bool), 1)
        kept = np.concatenate([kept, new[above(kept).sum(axis=0) + among.sum(axis=0) < k]])
    return kept


def _skybands(terms: DataFrame, k: int) -> DataFrame:
    """Skyband of every source in each partition of ``terms``, which come in the order of their names."""
    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bands: dict[tuple[str, str], pd.DataFrame] = {}
        seen = 0
        for batch in batches:
            batch["place"] = np.arange(seen, seen := seen + len(batch))
            for key, rows in batch.groupby(["lang", "source"], sort=False):
                rows = pd.concat([bands[key], rows]) if key in bands else rows
                bands[key] = rows.iloc[skyband(*(rows[c].to_numpy() for c in ("n", "lang_n", "place")), k)]
        for band in bands.values():
            yield band.drop(columns="place")

    return terms.sortWithinPartitions("lang", "term").mapInPandas(keep, terms.schema)


def _share(count: Column | str, words: str, terms: str) -> Column:
    """Smoothed share in billionths, rounded down, and 1 more."""
    wide = [F.col(c).cast("decimal(19,0)") if isinstance(c, str) else c.cast("decimal(19,0)") for c in (count, words, terms)]
    above = F.lit(UNIT).cast("decimal(10,0)") * (wide[0] + 2)
    return F.call_function("div", above, wide[1] + 2 * wide[2]) + 1


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _pair_sums(terms: DataFrame, sources: dict[str, list[tuple[str, int]]]) -> DataFrame:
    """``lang, a, b, value``: differences of two sources, summed over the terms of a chunk.

    ``sources`` has the sources of each language, in order, with their share of a term they lack.
    """
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []

        def chunk(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
            for lang, some in rows.groupby("lang", sort=False):
                names, absent = zip(*sources[lang])
                term = (some["term"] != some["term"].shift()).cumsum().to_numpy() - 1
                number = some["source"].map({name: i for i, name in enumerate(names)}).to_numpy()
                width = max(1, MATRIX_CELLS // len(names))
                for start in range(0, term[-1] + 1, width):
                    inside = (term >= start) & (term < start + width)
                    shares = np.repeat(np.array(absent, np.int64)[:, None], min(width, term[-1] + 1 - start), axis=1)
                    shares[number[inside], term[inside] - start] = some["p"].to_numpy()[inside]
                    for a in range(len(names) - 1):
                        yield pd.DataFrame({"lang": lang, "a": names[a], "b": names[a + 1:],
                                            "value": difference(shares[a], shares[a + 1:]).sum(axis=1)})

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) > MATRIX_CELLS:
                rows = pd.concat(held)
                last = (rows["lang"] == rows["lang"].iloc[-1]) & (rows["term"] == rows["term"].iloc[-1])
                held = [rows[last]]  # the rest of this term may follow
                if not last.all():
                    yield from chunk(rows[~last])
        if held:
            yield from chunk(pd.concat(held))

    return (terms.select("lang", "source", "term", "p").sortWithinPartitions("lang", "term")
            .mapInPandas(compare, "lang string, a string, b string, value long")
            .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))


def audit_sources(docs: DataFrame, min_docs: int = 10, top: int = 10, text_col: str = "text",
                  lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``lang, source, part, item, value, rank``: how each source of a language differs.

    Part ``pair`` ranks all other sources of the language by their difference;
    part ``term`` names the ``top`` terms that the source uses more than its
    language. Terms are runs of letters and non-ASCII characters, A-Z lower-cased,
    that stand in at least ``min_docs`` documents of the language. Shares are
    ``p = 1 + floor(10^9 * (count + 2) / (N + 2 * V))`` with N words and V terms, and a
    term's part is ``floor((p - q)^2 / (p + q))``. Equal values rank by name in UTF-8 order.

    Null texts, languages and sources count as empty. Repeated rows count each
    time; other columns are not looked at. A language without terms has differences of 0.
    An empty table gives no rows.
    """
    rows = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in (
        (lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    counts = staged(term_counts(rows), "term-counts")
    kept = staged(counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
                  .where(F.col("docs") >= min_docs).drop("docs"), "kept-terms")
    used = staged(counts.join(kept, ["lang", "term"]).select("lang", "source", "term", "n", "lang_n"), "used-terms")
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_words"))
    words = used.groupBy("lang", "source").agg(F.sum("n").alias("words"))
    groups = staged(rows.select("lang", "source").distinct().join(langs, "lang", "left")
                    .join(words, ["lang", "source"], "left").fillna(0, ["words", "terms", "lang_words"]), "sources")

    # The result has a row for every two sources of a language, so their list is small against it.
    sources: dict[str, list[tuple[str, int]]] = {}
    absent = groups.where("terms > 0").select("lang", "source", _share(F.lit(0), "words", "terms").alias("p"))
    for row in absent.orderBy("lang", "source").collect():
        sources.setdefault(row["lang"], []).append((row["source"], row["p"]))
    shares = used.join(groups, ["lang", "source"]).withColumn("p", _share("n", "words", "terms"))
    sums = _pair_sums(shares.repartition("lang", "term"), sources)
    both = sums.union(sums.select("lang", "b", "a", "value")).toDF("lang", "source", "item", "value")
    pairs = (groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang")
             .where("source <> item").join(both, ["lang", "source", "item"], "left").fillna(0, ["value"])
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))

    band = _skybands(_skybands(used.repartition("lang", "term"), top).repartition("lang", "source"), top)
    p_q = (band.join(groups, ["lang", "source"]).withColumns(
        {"p": _share("n", "words", "terms"), "q": _share("lang_n", "lang_words", "terms")}).where("p > q"))
    terms = p_q.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                       F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(order).alias("rank")
    return pairs.select("*", rank).union(terms.select("*", rank).where(F.col("rank") <= top))
