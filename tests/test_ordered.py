"""Skew-safe ordered operators against per-key windows on a skewed input."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from catalog_ingest.operators.ordered import running_max_before, with_neighbors


def _skewed(spark):
    # One hot key holding most rows, a few small keys, and a NULL value.
    rows = [(1, i, (i * 7919) % 1000) for i in range(400)]
    rows += [(k, i, (k * 31 + i) % 50) for k in range(2, 30) for i in range(k % 5 + 1)]
    rows += [(99, 0, None)]
    return spark.createDataFrame(rows, "k int, o int, v int")


def test_neighbors_match_windows(spark):
    df = _skewed(spark)
    got = with_neighbors(df, ["k"], ["o"], ["v"], previous=True, following=True, n_ranges=7)
    w = Window.partitionBy("k").orderBy("o")
    exp = df.select("k", "o", F.lag("v").over(w).alias("prev_v"), F.lead("v").over(w).alias("next_v"),
                    F.lag("o").over(w).isNotNull().alias("has_prev"),
                    F.lead("o").over(w).isNotNull().alias("has_next"))
    cols = ["k", "o", "prev_v", "next_v", "has_prev", "has_next"]
    assert sorted(got.select(*cols).collect()) == sorted(exp.select(*cols).collect())


def test_running_max_matches_windows(spark):
    df = _skewed(spark)
    got = running_max_before(df, ["k"], ["o"], {"m": "v"}, n_ranges=5)
    w = Window.partitionBy("k").orderBy("o").rowsBetween(Window.unboundedPreceding, -1)
    exp = df.select("k", "o", F.max("v").over(w).alias("m"))
    assert sorted(got.select("k", "o", "m").collect()) == sorted(exp.collect())


def test_hot_key_spreads_over_ranges(spark):
    df = _skewed(spark)
    ranged = df.repartitionByRange(7, "k", "o").withColumn("r", F.spark_partition_id())
    assert ranged.where("k = 1").select("r").distinct().count() > 1


def test_version_numbers_with_hot_id(spark):
    from catalog_ingest.operators.versions import version_numbers
    rows = [(1, i // 3, i % 3, i) for i in range(300)]
    rows += [(k, i, 0, 1000 + k * 10 + i) for k in range(2, 40) for i in range(k % 4 + 1)]
    df = spark.createDataFrame(rows, "id long, ts long, partition int, offset long").withColumn(
        "timestamp", F.timestamp_seconds("ts"))
    got = version_numbers(df).select("id", "offset", "version_no")
    w = Window.partitionBy("id").orderBy("timestamp", "partition", "offset")
    exp = df.select("id", "offset", F.row_number().over(w).alias("version_no"))
    assert sorted(got.collect()) == sorted(exp.collect())
