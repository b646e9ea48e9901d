"""Order-dependent operators that stay balanced when one key is huge.

A window partitioned by product id (or by topic partition) sends every row
of a key to one task; one product can hold a third of all records, so that
task would do a third of the work. These operators instead range-partition
the rows on (keys, order): a hot key is spread over many contiguous ranges,
each range is processed on its own, and the rows at range boundaries are
stitched together from a table of one row per range, whose size is bounded
by the number of ranges and is therefore safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_ingest.session import checkpoint_root

SEG = "_range_id"


def default_ranges(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ranged(df: DataFrame, keys: list, order: list, n: int) -> DataFrame:
    """Range-partition on (keys, order), tag rows with their range, and
    materialise the result with a reliable checkpoint.

    The range of a row depends on sampled boundaries, so the tagged rows
    must be read back rather than recomputed when they are used twice (for
    the rows and for the per-range edge table), or after a lost executor.
    """
    checkpoint_root(df.sparkSession)
    tagged = df.repartitionByRange(n, *keys, *order).withColumn(SEG, F.spark_partition_id())
    return tagged.checkpoint(eager=True)


_ranged = ranged


def _same(keys: list[str], left: str) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(f"{left}.{k}").eqNullSafe(F.col(k))
    return F.coalesce(cond, F.lit(False))


def with_neighbors(df: DataFrame, keys: list[str], order: list[str], cols: list[str],
                   previous: bool = True, following: bool = False,
                   n_ranges: int | None = None) -> DataFrame:
    """Add ``prev_<c>`` / ``next_<c>`` for each ``c`` in ``cols`` and the flags
    ``has_prev`` / ``has_next``: the neighbouring row of the same ``keys`` in
    ``order`` (which must make rows of a key unique)."""
    n = n_ranges or default_ranges(df)
    r = _ranged(df, keys, order, n)
    w = Window.partitionBy(SEG).orderBy(*keys, *order)
    by_pos = F.struct(*keys, *order)
    carried = F.struct(*[F.col(k) for k in keys], *[F.col(c) for c in cols])
    edges = r.groupBy(SEG).agg(F.min_by(carried, by_pos).alias("_first"),
                               F.max_by(carried, by_pos).alias("_last"))
    over_ranges = Window.orderBy(SEG)  # one row per range: bounded by n
    edges = edges.select(SEG, F.lag("_last").over(over_ranges).alias("_before"),
                         F.lead("_first").over(over_ranges).alias("_after"))
    out = r
    if previous:
        out = out.withColumns({"_lag_keys": F.lag(F.struct(*keys)).over(w),
                               **{f"_lag_{c}": F.lag(c).over(w) for c in cols}})
    if following:
        out = out.withColumns({"_lead_keys": F.lead(F.struct(*keys)).over(w),
                               **{f"_lead_{c}": F.lead(c).over(w) for c in cols}})
    out = out.join(F.broadcast(edges), SEG, "left")
    adds = {}
    if previous:
        first = F.col("_lag_keys").isNull()
        inner = _same(keys, "_lag_keys")
        outer = F.col("_before").isNotNull() & _same(keys, "_before")
        adds["has_prev"] = F.when(first, outer).otherwise(inner)
        for c in cols:
            adds[f"prev_{c}"] = F.when(first, F.when(outer, F.col(f"_before.{c}"))).otherwise(
                F.when(inner, F.col(f"_lag_{c}")))
    if following:
        last = F.col("_lead_keys").isNull()
        inner = _same(keys, "_lead_keys")
        outer = F.col("_after").isNotNull() & _same(keys, "_after")
        adds["has_next"] = F.when(last, outer).otherwise(inner)
        for c in cols:
            adds[f"next_{c}"] = F.when(last, F.when(outer, F.col(f"_after.{c}"))).otherwise(
                F.when(inner, F.col(f"_lead_{c}")))
    out = out.withColumns(adds)
    drop = [c for c in out.columns if c.startswith("_lag_") or c.startswith("_lead_")]
    return out.drop(*drop, "_before", "_after", SEG)


def running_max_before(df: DataFrame, keys: list[str], order: list[str],
                       cols: dict[str, str], n_ranges: int | None = None) -> DataFrame:
    """For each ``alias: col`` add ``alias`` = the greatest ``col`` among
    earlier rows (in ``order``) of the same ``keys``; NULL when there is none."""
    n = n_ranges or default_ranges(df)
    r = _ranged(df, keys, order, n)
    w = Window.partitionBy(SEG, *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    r = r.withColumns({f"_local_{a}": F.max(c).over(w) for a, c in cols.items()})
    # Per (range, key): the key's maximum inside the range. A key spans several
    # ranges only at range edges, so this has at most (ranges + keys) rows.
    per_range = r.groupBy(SEG, *keys).agg(*[F.max(c).alias(f"_range_{a}") for a, c in cols.items()])
    earlier = Window.partitionBy(*keys).orderBy(SEG).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_range.select(SEG, *keys, *[F.max(f"_range_{a}").over(earlier).alias(f"_carry_{a}")
                                           for a in cols])
    out = r.join(carry, [SEG, *keys], "left")
    out = out.withColumns({a: F.greatest(f"_local_{a}", f"_carry_{a}") for a in cols})
    return out.drop(*[f"_local_{a}" for a in cols], *[f"_carry_{a}" for a in cols], SEG)


def dense_offsets(df: DataFrame, partition_col: str, order: list[Column | str],
                  base: DataFrame | None = None) -> DataFrame:
    """Add ``offset``: 0, 1, 2, ... within each partition in ``order``
    (plus the partition's existing end offset from ``base``, if given).

    Rows are range-partitioned on (partition, order), numbered within each
    range, and shifted by the number of rows of the same partition in
    earlier ranges; that shift table has one row per (range, partition) and
    is bounded by ranges plus partitions, so a busy partition never lands in
    one task.
    """
    r = ranged(df, [F.col(partition_col)], order, default_ranges(df)).withColumnRenamed(SEG, "_rng")
    w = Window.partitionBy("_rng", partition_col).orderBy(*order)
    r = r.withColumn("_pos", F.row_number().over(w) - 1)
    counts = r.groupBy("_rng", partition_col).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(partition_col).orderBy("_rng").rowsBetween(Window.unboundedPreceding, -1)
    shift = counts.select("_rng", partition_col, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift"))
    r = r.join(F.broadcast(shift), ["_rng", partition_col])
    offset = F.col("_pos") + F.col("_shift")
    if base is not None:
        r = r.join(base.withColumnRenamed("end_offset", "_base"), partition_col, "left")
        offset = offset + F.coalesce(F.col("_base"), F.lit(0))
    return r.withColumn("offset", offset.cast("bigint")).drop("_rng", "_pos", "_shift", "_n", "_base")
