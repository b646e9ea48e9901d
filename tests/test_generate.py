"""Generated products keep their value domains and do not depend on partitioning."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

import plain_decoder as rd
from catalog_ingest.plans.jobs import load_topic


def test_load_topic_offsets(spark):
    out = tempfile.mkdtemp(prefix="load-") + "/topic"
    milestones = load_topic(spark, 1000, out, partitions=3, step=250)
    assert sorted(r["id"] for r in milestones.collect()) == [0, 250, 500, 750, 999]
    written = spark.read.parquet(out)
    per_part = written.groupBy("partition").agg(F.count(F.lit(1)).alias("n"), F.max("offset").alias("mx"),
                                                F.count_distinct("offset").alias("d"))
    assert all(r["mx"] + 1 == r["n"] == r["d"] for r in per_part.collect())
