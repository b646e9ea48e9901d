"""Collocations: phrases whose words stand together more often than their parts let expect.

Each task turns the texts it reads into shards of word numbers and builds an
FM-index over each: the suffixes in order, and for each of them the word before
it (the Burrows-Wheeler transform). Extending all intervals of phrases by the
words before them gives the intervals of the phrases that are one word longer;
their widths are the counts of the shard, which Spark adds up.

A phrase can only be frequent if it is so without its first and without its last word.
So phrases are counted by length, and an interval is extended only if the phrases on both
sides of the extension are frequent in the whole corpus. Tasks know these from a
table of bits of fixed size, which may let a rare phrase through but stops no frequent one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from catalog_ingest.llm.fingerprints import _mixed
from catalog_ingest.llm.staging import staged

SHARD_WORDS = 2_000_000  # words indexed at a time, which bounds a task's memory
TABLE_BITS = 1 << 25  # 4 MB, whatever the corpus
_PIECE_END = b"."
# A-Z in lower case; characters that end a piece of text become line ends.
_BYTES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9)


class WordNumbers(dict):
    """Numbers of words in the order they come up; 0 ends a piece."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def numbered(texts: list[bytes | None], numbers: WordNumbers) -> np.ndarray:
    """Word numbers of the texts, with 0 after every piece."""
    data = b"\n".join([text or b"" for text in texts] + [b""])
    words = data.translate(_BYTES).replace(b"\n", b" . ").split()
    return np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))


def phrase_intervals(words: np.ndarray, size: int, frequent: Callable[[np.ndarray, int], np.ndarray]
                     ) -> tuple[np.ndarray, np.ndarray]:
    """Where the distinct phrases of ``size`` words first stand in the order of suffixes, and their counts.

    ``words`` ends with 0. ``frequent`` tells for positions in ``words`` whether the
    phrase of so many words that starts there is worth extending.
    """
    suffix = np.arange(len(words))  # in the order of as many first words as the phrases have
    interval = np.zeros(len(words), np.int64)
    extended = np.ones(len(words), bool)  # positions whose phrase is frequent
    for length in range(1, size + 1):
        before = words[suffix - 1]
        inside = np.flatnonzero((before > 0) & extended[suffix - 1])  # no phrase reaches over the end of a piece
        first_column = inside[np.argsort(before[inside], kind="stable")]  # steps from last to first column
        first, rest, suffix = before[first_column], interval[first_column], suffix[first_column] - 1
        new = np.ones(len(first), bool)
        new[1:] = (first[1:] != first[:-1]) | (rest[1:] != rest[:-1])
        start, interval = np.flatnonzero(new), np.cumsum(new) - 1
        if length < size:
            kept = frequent(suffix[start], length)[interval]
            suffix, interval = suffix[kept], interval[kept]
            extended = np.zeros(len(words), bool)
            extended[suffix] = True
    return suffix[start], np.diff(start, append=len(first))


def word_codes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def table_places(lang: str, codes: list[np.ndarray]) -> np.ndarray:
    """Bit of each phrase in the table, from the codes of its first, second, ... words."""
    return reduce(lambda code, word: _mixed(code * np.uint64(31) + word), codes,
                  word_codes([lang.encode()])) % np.uint64(TABLE_BITS)


def frequent_table(phrases: DataFrame, size: int) -> np.ndarray:
    """Bytes with a bit set for each of the ``phrases``, which have ``size`` words."""
    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                codes = word_codes(" ".join(rows["phrase"]).encode("utf-8", "surrogatepass").split(b" "))
                bit = table_places(lang, list(codes.reshape(-1, size).T)).astype(np.int64)
                yield pd.DataFrame({"byte": bit >> 3, "bits": 1 << (bit & 7)})

    found = (phrases.select("lang", "phrase").mapInPandas(places, "byte int, bits int")
             .groupBy("byte").agg(F.bit_or("bits").alias("bits")).toArrow())  # a row for each byte at most
    table = np.zeros(TABLE_BITS >> 3, np.uint8)
    table[found["byte"].to_numpy()] = found["bits"].to_numpy()
    return table


def phrase_counts(docs: DataFrame, size: int, tables: list[np.ndarray], text_col: str = "text",
                  lang_col: str = "lang") -> DataFrame:
    """``lang, phrase, words, a``: how often phrases of ``size`` words occur.

    ``tables`` name the frequent phrases of 1, 2, ... words; a phrase with a rare part
    may be missing. With single words, the empty phrase of 0 words counts them all.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tables)

    def index(lang: str, words: np.ndarray, numbers: WordNumbers) -> Iterator[pa.RecordBatch]:
        codes = word_codes(list(numbers))

        def frequent(at: np.ndarray, length: int) -> np.ndarray:
            place = table_places(lang, [codes[words[at + i]] for i in range(length)])
            return shared.value[length - 1][place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 > 0

        at, counts = phrase_intervals(words, size, frequent)
        spelled = pa.array(list(numbers), pa.binary())
        phrases = pc.binary_join_element_wise(*(spelled.take(pa.array(words[at + i])) for i in range(size)),
                                              pa.scalar(b" ", pa.binary()))
        found = [(phrases, size, counts)]
        if size == 1:
            found.append((pa.array([b""], pa.binary()), 0, np.array([np.count_nonzero(words)])))
        for phrases, length, counts in found:
            yield from pa.table({"lang": pa.repeat(lang, len(counts)), "phrase": phrases,
                                 "words": pa.repeat(pa.scalar(length, pa.int32()), len(counts)),
                                 "n": pa.array(counts, pa.int64())}).to_batches(max_chunksize=50_000)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, tuple[WordNumbers, list[np.ndarray]]] = {}
        total = 0

        def flush() -> Iterator[pa.RecordBatch]:
            while held:
                lang, (numbers, parts) = held.popitem()
                yield from index(lang, np.concatenate(parts), numbers)

        for batch in batches:
            for start in range(0, len(batch), 200):
                by_lang: dict[str, list] = {}
                for lang, text in zip(*(column.to_pylist() for column in batch.slice(start, 200).columns)):
                    by_lang.setdefault(lang, []).append(text)
                for lang, some in by_lang.items():
                    numbers, parts = held.setdefault(lang, (WordNumbers({_PIECE_END: 0}), []))
                    parts.append(numbered(some, numbers))
                    total += len(parts[-1])
                if total > SHARD_WORDS:
                    yield from flush()
                    total = 0
        yield from flush()

    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")), F.col(text_col).cast("binary"))
    by_shard = texts.mapInArrow(shards, "lang string, phrase binary, words int, n long")
    # A shard has a phrase once, so that adding up before the shuffle would gain nothing.
    return (by_shard.withColumn("phrase", F.col("phrase").cast("string")).repartition("lang", "phrase")
            .groupBy("lang", "phrase", "words").agg(F.sum("n").alias("a")))


def frequent_phrases(docs: DataFrame, longest: int, min_count: int, text_col: str, lang_col: str) -> DataFrame:
    """``lang, phrase, words, a``: phrases of up to ``longest`` words, and the number of all words at 0 words."""
    found, tables = [], []
    for size in range(1, longest + 1):
        counts = phrase_counts(docs, size, tables, text_col, lang_col)
        found.append(staged(counts.where((F.col("a") >= min_count) | (F.col("words") == 0)), f"phrases-{size}"))
        if size < longest:
            tables.append(frequent_table(found[-1].where(F.col("words") == size), size))
    return reduce(DataFrame.union, found)


def _big(name: str) -> Column:
    return F.col(name).cast("decimal(19,0)")


def mine_collocations(docs: DataFrame, longest: int = 3, min_count: int = 10, contained_percent: int = 50,
                      top: int = 2000, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` collocations of every language: ``lang, rank, phrase, a, l, r, n, score``.

    Words are split by spaces and tabs, pieces of text by ``.,;:!?`` and line
    ends; A-Z count as small letters. A phrase of 2 to ``longest`` words that
    occurs ``a >= min_count`` times is cut where the score
    ``floor(10^6 * a * a / (l * r))`` is lowest, ``l`` and ``r`` being the counts
    of both sides; of equal cuts, the first counts. A phrase is left out if a
    longer one that holds it has ``contained_percent`` of its count. ``n`` is the
    number of words of the language.

    A null language is ``und``; null and empty texts hold no words; repeated rows
    count each time. Other columns are not looked at. An empty table gives no rows.
    """
    often = frequent_phrases(docs, longest, min_count, text_col, lang_col)
    counts = often.where("words > 0").select("lang", "phrase", "a")
    phrases = often.where("words > 1").withColumn("_w", F.split("phrase", " "))

    cut = (phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
           .withColumn("left", F.array_join(F.slice("_w", F.lit(1), F.col("k")), " "))
           .withColumn("right", F.array_join(F.slice("_w", F.col("k") + 1, F.col("words") - F.col("k")), " "))
           .join(counts.toDF("lang", "left", "l"), ["lang", "left"])
           .join(counts.toDF("lang", "right", "r"), ["lang", "right"])
           .withColumns({"_top": F.lit(1_000_000).cast("decimal(7,0)") * _big("a") * _big("a"),
                         "_below": _big("l") * _big("r")})
           .withColumn("score", F.expr("_top div _below"))
           .groupBy("lang", "phrase", "words", "a")
           .agg(F.min_by(F.struct("l", "r", "score"), F.struct("score", "k")).alias("_cut")))
    # A phrase in a longer one is also in one that has a word more, which is at least as frequent.
    around = (phrases.where("words > 2")
              .select("lang", F.explode(F.array(F.array_join(F.slice("_w", F.lit(1), F.col("words") - 1), " "),
                                                F.array_join(F.slice("_w", F.lit(2), F.col("words") - 1), " ")))
                      .alias("phrase"), F.col("a").alias("_longer"))
              .groupBy("lang", "phrase").agg(F.max("_longer").alias("_longer")))
    free = (cut.join(around, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("_longer") < contained_percent * F.col("a"), F.lit(True))))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = (free.select("lang", "phrase", "a", "_cut.*").withColumn("rank", F.row_number().over(order))
              .where(F.col("rank") <= top))
    sizes = often.where("words = 0").select("lang", F.col("a").alias("n"))
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase",
                                             "a", "l", "r", "n", "score")
