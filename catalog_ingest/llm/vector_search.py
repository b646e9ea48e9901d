"""Exact search for the vectors with the highest inner products.

Vectors are dealt out as stripes of neighbouring ids, and every part of the
queries meets every stripe. In a stripe, vectors lie in blocks of consecutive
ids, each with the largest and smallest value of every component. These give an
upper bound of a query's scores in a block. Blocks are scored in the order of
their bounds, until the next bound lies below the query's k-th best score.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCALE = 1024
BLOCK = 256  # vectors of consecutive ids that share a bound
STRIPE = 1 << 17  # vectors that a task holds at most, about
PART = 1 << 14  # queries that a task holds at most, about
_NONE = -2 ** 62  # below any score


def top_scores(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int,
               block: int = BLOCK) -> tuple[np.ndarray, np.ndarray, int]:
    """Scores and ids of the ``k`` best vectors for each query, and how many (query, block) pairs were scored.

    A query's own id is no candidate. Places left over hold a score of ``_NONE``.
    """
    by_id = np.argsort(ids, kind="stable")
    vectors, ids = vectors[by_id], ids[by_id]
    starts = np.arange(0, len(ids), block)
    bounds = (np.maximum(queries, 0) @ np.maximum.reduceat(vectors, starts).T
              + np.minimum(queries, 0) @ np.minimum.reduceat(vectors, starts).T)
    order = np.argsort(-bounds, axis=1)
    score = np.full((len(queries), k), _NONE, bounds.dtype)
    found = np.zeros((len(queries), k), np.int64)
    scored = 0
    for turn in order.T:
        # A block whose bound equals the k-th score may still hold a smaller id.
        todo = np.flatnonzero(bounds[np.arange(len(turn)), turn] >= score[:, -1])
        if not len(todo):
            break
        scored += len(todo)
        for number in np.unique(turn[todo]):
            who = todo[turn[todo] == number]
            here = slice(starts[number], starts[number] + block)
            new = queries[who] @ vectors[here].T
            new[query_ids[who, None] == ids[None, here]] = _NONE
            scores = np.concatenate([score[who], new], axis=1)
            names = np.concatenate([found[who], np.broadcast_to(ids[here], new.shape)], axis=1)
            best = np.lexsort((names, -scores), axis=1)[:, :k]
            score[who] = np.take_along_axis(scores, best, axis=1)
            found[who] = np.take_along_axis(names, best, axis=1)
    return score, found, scored


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.floor(np.stack(vectors.to_list()).astype(np.float64) * SCALE)


def search_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id",
                   vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors with the highest scores for each query.

    Components count as ``floor(1024 * x)``; the score is their inner product,
    which must fit 64 bits. Equal scores are ranked by smaller id. Vectors
    (on either side) that are null or hold a null or non-finite component take no part.
    A query meets only vectors of its own length, and none of its own id; with
    fewer than ``k`` of them it gets all. Repeated rows are candidates each, and
    a repeated query is answered once. Empty tables give no rows.
    """
    def usable(df: DataFrame) -> DataFrame:
        finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        return df.where(F.col(id_col).isNotNull() & finite).select(
            F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.size(vector_col).alias("size"))

    def copies(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    spark = vectors.sparkSession
    stripes = max(math.ceil(vectors.count() / STRIPE), spark.sparkContext.defaultParallelism)
    parts = math.ceil(queries.count() / PART) or 1
    stripe = F.pmod(F.xxhash64(F.floor(F.col("id") / BLOCK)), F.lit(stripes)).cast("int")
    candidates = usable(vectors).withColumns({"stripe": stripe, "part": copies(parts)})
    asked = (usable(queries).dropDuplicates(["id"])
             .withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")).withColumn("stripe", copies(stripes)))

    def search(asked: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or there.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        q, v = _matrix(asked["vector"]), _matrix(there["vector"])
        if np.abs(q).max(initial=0) * np.abs(v).max(initial=0) * q.shape[1] >= 2 ** 53:  # beyond exact floats
            q, v = q.astype(np.int64), v.astype(np.int64)
        score, found, _ = top_scores(q, asked["id"].to_numpy(), v, there["id"].to_numpy(), k)
        row, place = np.nonzero(score > _NONE)
        return pd.DataFrame({"query_id": asked["id"].to_numpy()[row], "vec_id": found[row, place],
                             "score": score[row, place].astype(np.int64)})

    cell = ["stripe", "part", "size"]
    best = (asked.groupBy(cell).cogroup(candidates.groupBy(cell))
            .applyInPandas(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
