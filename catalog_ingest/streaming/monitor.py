"""Windowed stream monitors over topic records.

Each batch adds its own counts per event-time window, and the totals are summed when they are
read. A restart neither loses nor double-counts records, and a late record still lands in its own
window, however late; the stream keeps no window open for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_ingest.operators.decode import ACCEPTED, DROPPED, REJECTED, decode_strict
from catalog_ingest.streaming.once import each_record_once


def _count(stream: DataFrame, out: str, checkpoint: str, keys: list[Column | str], counts: list[Column]) -> None:
    each_record_once(stream, out, checkpoint, lambda records, folder: decode_strict(records).groupBy(
        *keys).agg(*counts).write.mode("append").parquet(folder))


def _totals(spark: SparkSession, out: str, keys: list[str], counts: list[str]) -> DataFrame:
    return spark.read.parquet(out).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in counts])


def _with_status(status: str) -> Column:
    return F.count(F.when(F.col("status") == status, 1))


def records_per_minute(stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Records, bytes and accepted records per minute of record time, over all that ``out`` has counted."""
    _count(stream, out, checkpoint, [F.window("timestamp", "1 minute").alias("w")], [
        F.count("*").alias("records"), F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).alias("bytes"),
        _with_status(ACCEPTED).alias("accepted")])
    return _totals(stream.sparkSession, out, ["w"], ["records", "bytes", "accepted"]).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "records", "bytes", "accepted")


def reject_rate_per_window(stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Share of rejected payloads per five minutes and topic partition, over all that ``out`` has counted."""
    _count(stream, out, checkpoint, [F.window("timestamp", "5 minutes").alias("w"), "topic", "partition"], [
        F.count("*").alias("records"), _with_status(REJECTED).alias("rejected"), _with_status(DROPPED).alias("dropped")])
    return _totals(stream.sparkSession, out, ["w", "topic", "partition"], ["records", "rejected", "dropped"]).select(
        F.col("w.start").alias("window_start"), "topic", "partition", "records", "rejected", "dropped",
        (F.col("rejected") / F.col("records")).alias("reject_rate"))
