"""Product versions: the accepted, identified records of the topic.

A version is a distinct topic record that strict decoding (unknown keys
ignored, as the table sync reads) accepts and that carries a product id.
The newest version of a product is the one with the highest offset, ties
broken by the higher partition; this is the order the table sync applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalog_ingest.schema import PRODUCT_FIELDS

HISTORY_ORDER = ["timestamp", "partition", "offset"]


def latest_versions(versions: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """One row per id: its newest version and ``versions`` = how many it has.

    ``max_by`` aggregates partially on each map task, so a product with a
    huge number of versions costs one row per task in the shuffle.
    """
    fields = fields or PRODUCT_FIELDS
    carry = ["topic", "partition", "offset", "timestamp", "value"] + [f for f in fields if f != "id"]
    carry = [c for c in carry if c in versions.columns]
    latest = (versions.groupBy("id")
              .agg(F.max_by(F.struct(*carry), F.struct("offset", "partition")).alias("_w"),
                   F.count(F.lit(1)).alias("versions")))
    return latest.select("id", *[F.col(f"_w.{c}").alias(c) for c in carry], "versions")


def version_numbers(versions: DataFrame) -> DataFrame:
    """``version_no`` per version (1-based in history order), skew-safe.

    Rows are range-partitioned on (id, timestamp, partition, offset) and
    numbered within (range, id). Only the first id of a range can have
    versions in earlier ranges; their number comes from a table with one row
    per range (first id, last id, rows of the last id), which is bounded by
    the number of ranges and broadcast. No join or window ever groups all
    versions of one id.
    """
    from catalog_ingest.operators.ordered import SEG, default_ranges, ranged
    r = ranged(versions, ["id"], HISTORY_ORDER, default_ranges(versions))
    w = Window.partitionBy(SEG, "id").orderBy(*HISTORY_ORDER)
    r = r.withColumn("_n_in_range", F.row_number().over(w))
    per_id = r.groupBy(SEG, "id").agg(F.count(F.lit(1)).alias("_cnt"))
    edges = per_id.groupBy(SEG).agg(F.min("id").alias("_first_id"),
                                    F.max_by(F.struct("id", "_cnt"), "id").alias("_last"))
    by_last = Window.partitionBy("_last.id").orderBy(SEG)  # rows: one per range
    edges = edges.withColumn("_cum", F.sum("_last._cnt").over(by_last))
    ordered = Window.orderBy(SEG)
    edges = edges.select(
        SEG, "_first_id",
        F.when(F.lag("_last.id").over(ordered) == F.col("_first_id"),
               F.lag("_cum").over(ordered)).otherwise(F.lit(0)).alias("_carry"))
    r = r.join(F.broadcast(edges), SEG)
    number = F.col("_n_in_range") + F.when(F.col("id") == F.col("_first_id"), F.col("_carry")).otherwise(0)
    return r.withColumn("version_no", number.cast("int")).drop("_n_in_range", "_first_id", "_carry", SEG)
