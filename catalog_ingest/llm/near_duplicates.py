"""Groups of near-duplicate documents: MinHash banding, full verification, connected components.

Documents with the same shingle set form one class and take part once, so that
thousands of copies cost one row. Classes that share a band of hash minima are
candidates. Within a band each class is compared with one pivot first, the
class that shares bands with the most others. It lies in the middle of its
group, so this joins nearly all members without forming their pairs. Classes
whose bands still hold several components are then matched on their rarest
shingles: similar sets always share one of these, while texts that have no more
than a template in common don't. So no link between candidates is lost, and a
large family of texts just below the threshold doesn't cost its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_ingest.llm.components import connected_components
from catalog_ingest.llm.fingerprints import _mixed, shingles
from catalog_ingest.llm.staging import staged

BANDS, ROWS = 30, 5  # a pair at similarity 0.8 shares no band with probability 7e-6
_draws = _mixed(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64))
FACTORS, SHIFTS = (_draws[:BANDS * ROWS, None] | np.uint64(1)), _draws[BANDS * ROWS:, None]
RARITY_BUCKETS = 1 << 18  # counters that tell common shingles from rare ones; their number bounds the broadcast
AT_ONCE = 1024  # shingles hashed at once


def hash_minima(found: np.ndarray) -> np.ndarray:
    """Minimum of each universal hash function over a non-empty set."""
    least = np.full(BANDS * ROWS, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(found), AT_ONCE):
        least = np.minimum(least, (found[None, i:i + AT_ONCE] * FACTORS + SHIFTS).min(axis=1))
    return least >> np.uint64(16)


def band_keys(found: np.ndarray) -> np.ndarray:
    """One 64-bit key per band; two sets are candidates when they share one."""
    rows = hash_minima(found).reshape(BANDS, ROWS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for i in range(ROWS):
        keys = _mixed(keys * np.uint64(31) + rows[:, i])
    return keys.astype(np.int64)


def _set_key(found: np.ndarray) -> int:
    return int(_mixed(np.array([_mixed(found + np.uint64(len(found))).sum()], np.uint64)).astype(np.int64)[0])


def _sketch(words: int):
    @F.pandas_udf("n_shingles long, set_key long, bands array<long>")
    def sketch(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            sizes, keys, bands = [], [], []
            for text in batch:
                found = shingles(text, words)
                sizes.append(len(found))
                keys.append(_set_key(found) if len(found) else None)
                bands.append(band_keys(found) if len(found) else None)
            # Int64 holds nulls and all 64 bits; pandas would choose a float otherwise.
            yield pd.DataFrame({"n_shingles": sizes, "set_key": pd.array(keys, "Int64"), "bands": bands})
    return sketch


def _packed_set(words: int):
    @F.pandas_udf("set_key long, shingles binary")
    def packed(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            found = [shingles(text, words) for text in batch]
            yield pd.DataFrame({"set_key": [_set_key(s) for s in found], "shingles": [s.tobytes() for s in found]})
    return packed


def _confirmed(percent: int):
    @F.pandas_udf("boolean")
    def confirmed(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for a, b in zip(left, right):
            a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            common = len(np.intersect1d(a, b, assume_unique=True))
            out.append(100 * common >= percent * (len(a) + len(b) - common))
        return pd.Series(out, dtype=bool)
    return confirmed


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``u, v`` and more) whose full shingle sets are similar enough."""
    left = sets.select(F.col("set_key").alias("v"), F.col("shingles").alias("_right"))
    right = sets.select(F.col("set_key").alias("u"), F.col("shingles").alias("_left"))
    return (pairs.join(left, "v").join(right, "u").where(_confirmed(percent)("_left", "_right"))
            .select(pairs.columns))


def _similar_size(a: str, b: str, percent: int) -> Column:
    """Sets whose sizes differ more than this can't be similar enough."""
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def _pivot_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Each class with the pivots of its bands (``u, v``); bands of one group mostly agree on theirs."""
    meetings = members.groupBy("set_key").agg(F.sum("in_band").alias("_met"))
    pivots = (members.join(meetings, "set_key").groupBy("band")
              .agg(F.max(F.struct("_met", "set_key", "size")).alias("_pivot")))
    return (members.join(pivots, "band")
            .where((F.col("set_key") != F.col("_pivot.set_key")) & _similar_size("size", "_pivot.size", percent))
            .select(F.greatest("set_key", "_pivot.set_key").alias("u"), F.least("set_key", "_pivot.set_key").alias("v"))
            .distinct())


def _bucket(found: np.ndarray) -> np.ndarray:
    return (found >> np.uint64(46)).astype(np.int64)


def _shingle_counts(sets: DataFrame) -> np.ndarray:
    """How often the shingles of each of RARITY_BUCKETS buckets occur in ``sets``."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(RARITY_BUCKETS, np.int64)
        for batch in batches:
            total += np.bincount(_bucket(np.frombuffer(b"".join(batch["shingles"]), np.uint64)), minlength=RARITY_BUCKETS)
        at = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": at, "n": total[at]})

    rows = (sets.select("shingles").mapInPandas(counted, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(RARITY_BUCKETS, np.int64)
    counts[rows["bucket"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return counts


def rarest_shingles(found: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """So many of the rarest shingles that a set which is similar enough shares one of them, rarest first."""
    needed = -(-percent * len(found) // 100)
    return found[np.lexsort((found, counts[_bucket(found)]))][:len(found) - needed + 1]


def _rare_rows(sets: DataFrame, percent: int) -> DataFrame:
    """``set_key, size, root, shingle, rest``: the rarest shingles, and how many the set has from each one on."""
    counts = sets.sparkSession.sparkContext.broadcast(_shingle_counts(sets))

    @F.pandas_udf("array<long>")
    def rarest(packed: pd.Series) -> pd.Series:
        return pd.Series([rarest_shingles(np.frombuffer(s, np.uint64), counts.value, percent).astype(np.int64)
                          for s in packed], dtype=object)

    return (sets.withColumn("_rare", rarest("shingles"))
            .select("set_key", "size", "root", F.posexplode("_rare").alias("_at", "shingle"))
            .withColumn("rest", F.col("size") - F.col("_at")).drop("_at"))


def _pairs_between(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Classes of different components that may be similar: ``u, v`` and their components ``_a, _b``.

    ``members`` has ``set_key, size, root`` by ``band``. Two sets have at most as
    many shingles in common as the shorter rest has from their first common one
    on. Classes meet the other components of a shingle first and their members
    then, so a large component is never compared with itself.
    """
    split = members.groupBy("band").agg(F.min("root").alias("_a"), F.max("root").alias("_b")).where("_a < _b")
    apart = members.join(split.select("band"), "band").select("set_key", "size", "root").distinct()
    rare = staged(_rare_rows(staged(apart.join(sets, "set_key"), "near-apart"), percent), "near-rare")
    several = (rare.groupBy("shingle").agg(F.min("root").alias("_a"), F.max("root").alias("_b")).where("_a < _b")
               .select("shingle"))
    left = staged(rare.join(several, "shingle"), "near-split")
    # The smaller set of a pair has its first common shingle among even fewer.
    right = (left.where((100 + percent) * F.col("rest") >= 2 * percent * F.col("size"))
             .select("shingle", F.col("root").alias("_b"), F.col("set_key").alias("v"), F.col("size").alias("_size"),
                     F.col("rest").alias("_rest")))
    others = right.select("shingle", "_b").distinct()
    enough = (100 + percent) * F.least("rest", "_rest") >= percent * (F.col("size") + F.col("_size"))
    return (left.join(others, "shingle").where("root <> _b").join(right, ["shingle", "_b"])
            .where((F.col("_size") <= F.col("size")) & _similar_size("size", "_size", percent) & enough)
            .select(F.col("set_key").alias("u"), "v", F.col("root").alias("_a"), "_b").distinct())


def _with_roots(members: DataFrame, links: DataFrame, col: str = "set_key") -> DataFrame:
    """``members`` with the ``root`` that ``links`` give to ``col``; without links, ``col`` itself."""
    roots = connected_components(links).select(F.col("node").alias(col), F.col("root").alias("_found"))
    return members.join(roots, col, "left").withColumn("root", F.coalesce("_found", col)).drop("_found")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 2,
                          percent: int = 80) -> DataFrame:
    """``id_col, n_shingles, component_id, kept`` for every row of ``docs``.

    Two documents are linked when ``100 * common >= percent * all`` of their
    distinct shingles of ``words`` words. ``component_id`` is the smallest id
    reachable over links, and ``kept`` says that the row is that document. Texts
    without words, null texts among them, are linked with nothing. Rows without
    an id have no component, link nothing and are kept. Rows that repeat an id
    share one verdict if their texts are the same.
    """
    known = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    sketched = staged(known.withColumn("_s", _sketch(words)("_text")).select("_id", "_s.*"), "near-sketches")
    classes = (sketched.where("_id is not null and set_key is not null").groupBy("set_key")
               .agg(F.min("_id").alias("_least"), F.any_value("n_shingles").alias("size"),
                    F.any_value("bands").alias("bands")))
    banded = classes.select("set_key", "size", "_least", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("in_band")).where("in_band > 1")
    members = staged(banded.join(shared, "band"), "near-members")
    texts = known.join(members.select(F.col("_least").alias("_id")).distinct(), "_id", "left_semi")
    sets = staged(texts.select(_packed_set(words)("_text").alias("_s")).select("_s.*")
                  .groupBy("set_key").agg(F.any_value("shingles").alias("shingles")), "near-sets")
    links = staged(_links(staged(_pivot_pairs(members, percent), "near-pairs"), sets, percent), "near-links")
    rooted = staged(_with_roots(classes.select("set_key", "_least"), links), "near-roots")
    between = staged(_pairs_between(members.drop("_least").join(rooted.drop("_least"), "set_key"), sets, percent), "near-pairs")
    bridges = staged(_links(between, sets, percent), "near-links").select(F.col("_a").alias("u"), F.col("_b").alias("v"))
    roots = _with_roots(rooted.withColumnRenamed("root", "_first"), bridges, "_first")
    least = roots.groupBy("root").agg(F.min("_least").alias("component_id"))
    labels = roots.join(least, "root").select(F.col("set_key").alias("_key"), "component_id")
    component = F.when(F.col("_id").isNotNull(), F.coalesce("component_id", "_id"))
    return (sketched.drop("bands").join(labels, F.col("set_key") == F.col("_key"), "left")
            .select(F.col("_id").alias(id_col), "n_shingles", component.alias("component_id"),
                    F.col("_id").eqNullSafe(component).alias("kept")))


def remove_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                           percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates; see :func:`near_duplicate_groups`."""
    gone = (near_duplicate_groups(docs, id_col, text_col, words, percent).where("not kept")
            .select(F.col(id_col).alias("_gone")).distinct())
    return docs.join(gone, docs[id_col] == gone["_gone"], "left_anti")
