"""Reports on topic partitions, offsets and consumer-group commits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_ingest.operators.ordered import dense_offsets, running_max_before, with_neighbors
from catalog_ingest.schema import RECORD_KEY
from catalog_ingest.sources.topic import distinct_records

# Expected results in SQL (DuckDB dialect) over the tables as views; the
# tests compare the Spark operators with them.
PARTITION_THROUGHPUT_SQL = """
WITH d AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp",
         octet_length(value) AS b
  FROM product_topic)
SELECT topic, "partition", count(*) AS records, coalesce(sum(b), 0) AS bytes,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts,
       count(*) / greatest(1.0, (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 1e6)
         AS records_per_second,
       count(*) / sum(count(*)) OVER (PARTITION BY topic) AS share
FROM d GROUP BY topic, "partition"
"""

OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM product_topic),
l AS (SELECT topic, "partition", "offset",
             lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM o)
SELECT topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing
FROM l WHERE prev IS NOT NULL AND "offset" > prev + 1
UNION ALL
SELECT topic, "partition", 0 AS gap_start, min("offset") - 1 AS gap_end, min("offset") AS missing
FROM o GROUP BY topic, "partition" HAVING min("offset") > 0
"""

_LATEST_COMMITS_SQL = """
ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM product_topic GROUP BY ALL),
latest AS (SELECT group_id, topic, "partition", arg_max(committed_offset, (commit_time, committed_offset))
                  AS committed_offset FROM offset_commits GROUP BY ALL),
rows AS (SELECT g.group_id, e.topic, e."partition", e.end_offset, l.committed_offset
         FROM (SELECT DISTINCT group_id, topic FROM offset_commits) g JOIN ends e USING (topic)
         LEFT JOIN latest l ON l.group_id = g.group_id AND l.topic = e.topic AND l."partition" = e."partition")
"""

CONSUMER_LAG_SQL = "WITH " + _LATEST_COMMITS_SQL + """
SELECT group_id, topic, "partition", end_offset, committed_offset,
       CASE WHEN committed_offset BETWEEN 0 AND end_offset THEN end_offset - committed_offset
            ELSE end_offset END AS lag
FROM rows
"""

RESTART_POSITIONS_SQL = "WITH " + _LATEST_COMMITS_SQL + """
SELECT group_id, topic, "partition",
       CASE WHEN committed_offset BETWEEN 0 AND end_offset THEN committed_offset ELSE 0 END AS start_offset,
       CASE WHEN committed_offset BETWEEN 0 AND end_offset THEN 'committed' ELSE 'earliest' END AS source,
       end_offset - CASE WHEN committed_offset BETWEEN 0 AND end_offset THEN committed_offset ELSE 0 END
         AS pending
FROM rows
"""

COMMITTED_POSITIONS_SQL = """
SELECT 'catalog-sync' AS group_id, topic, "partition", max("offset") + 1 AS next_offset,
       count(DISTINCT "offset") AS records
FROM product_topic GROUP BY topic, "partition"
"""


def partition_ends(records: DataFrame) -> DataFrame:
    """end_offset = greatest offset + 1 per (topic, partition)."""
    return records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))


def partition_throughput(records: DataFrame) -> DataFrame:
    d = distinct_records(records.select(*RECORD_KEY, "timestamp", F.octet_length("value").alias("_b")))
    g = d.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"), F.coalesce(F.sum("_b"), F.lit(0)).cast("bigint").alias("bytes"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
    span = F.unix_micros("last_ts") - F.unix_micros("first_ts")
    per_topic = Window.partitionBy("topic")  # one row per partition of the topic
    return g.select("topic", "partition", "records", "bytes", "first_ts", "last_ts",
                    (F.col("records") / F.greatest(F.lit(1.0), span / 1e6)).alias("records_per_second"),
                    (F.col("records") / F.sum("records").over(per_topic)).alias("share"))


def offset_gaps(records: DataFrame) -> DataFrame:
    offsets = records.select("topic", "partition", "offset").distinct()
    linked = with_neighbors(offsets, ["topic", "partition"], ["offset"], ["offset"])
    inner = linked.where(F.col("has_prev") & (F.col("offset") > F.col("prev_offset") + 1)).select(
        "topic", "partition", (F.col("prev_offset") + 1).alias("gap_start"),
        (F.col("offset") - 1).alias("gap_end"))
    lead = (offsets.groupBy("topic", "partition").agg(F.min("offset").alias("_lo"))
            .where(F.col("_lo") > 0)
            .select("topic", "partition", F.lit(0).cast("bigint").alias("gap_start"),
                    (F.col("_lo") - 1).alias("gap_end")))
    gaps = inner.unionByName(lead)
    return gaps.withColumn("missing", F.col("gap_end") - F.col("gap_start") + 1)


def late_records(records: DataFrame, lateness_seconds: float = 600.0) -> DataFrame:
    d = distinct_records(records.select(*RECORD_KEY, "timestamp"))
    m = running_max_before(d, ["topic", "partition"], ["offset"], {"max_earlier": "timestamp"})
    lag = (F.unix_micros("max_earlier") - F.unix_micros("timestamp")) / 1e6
    return (m.where(F.col("max_earlier").isNotNull() & (lag > lateness_seconds))
            .select(*RECORD_KEY, "timestamp", "max_earlier", lag.alias("lateness_seconds")))


def latest_commits(commits: DataFrame) -> DataFrame:
    """Latest commit per (group, topic, partition): greatest time, ties to the larger offset."""
    return (commits.groupBy("group_id", "topic", "partition")
            .agg(F.max_by("committed_offset", F.struct("commit_time", "committed_offset"))
                 .alias("committed_offset")))


def _group_partitions(commits: DataFrame, ends: DataFrame) -> DataFrame:
    """Every (group, topic, partition) where the group committed to the topic."""
    groups = commits.select("group_id", "topic").distinct()
    return groups.join(ends, "topic")


def consumer_lag(commits: DataFrame, records: DataFrame) -> DataFrame:
    ends = partition_ends(records)
    rows = _group_partitions(commits, ends).join(latest_commits(commits),
                                                 ["group_id", "topic", "partition"], "left")
    in_range = (F.col("committed_offset") >= 0) & (F.col("committed_offset") <= F.col("end_offset"))
    lag = F.when(F.coalesce(in_range, F.lit(False)), F.col("end_offset") - F.col("committed_offset")) \
        .otherwise(F.col("end_offset"))
    return rows.select("group_id", "topic", "partition", "end_offset", "committed_offset", lag.alias("lag"))


def restart_positions(commits: DataFrame, records: DataFrame) -> DataFrame:
    lag = consumer_lag(commits, records)
    ok = F.coalesce((F.col("committed_offset") >= 0) & (F.col("committed_offset") <= F.col("end_offset")),
                    F.lit(False))
    start = F.when(ok, F.col("committed_offset")).otherwise(F.lit(0).cast("bigint"))
    return lag.select("group_id", "topic", "partition", start.alias("start_offset"),
                      F.when(ok, "committed").otherwise("earliest").alias("source"),
                      (F.col("end_offset") - start).alias("pending"))


def commit_anomalies(commits: DataFrame, records: DataFrame) -> DataFrame:
    c = commits.select("group_id", "topic", "partition", "commit_time", "committed_offset",
                       "metadata").distinct()
    # The commit log of one group and partition is small next to the topic;
    # ordering it per (group, topic, partition) is a bounded window.
    w = Window.partitionBy("group_id", "topic", "partition").orderBy("commit_time", "committed_offset")
    c = c.withColumn("previous_offset", F.lag("committed_offset").over(w))
    c = c.join(partition_ends(records), ["topic", "partition"], "left")
    end = F.coalesce(F.col("end_offset"), F.lit(0))
    flags = F.array(F.when(F.col("committed_offset") < F.col("previous_offset"), F.lit("rewind")),
                    F.when(F.col("committed_offset") > end, F.lit("past_end")))
    return (c.select("group_id", "topic", "partition", "commit_time", "committed_offset", "previous_offset",
                     F.explode(F.filter(flags, lambda x: x.isNotNull())).alias("anomaly"))
            .select("group_id", "topic", "partition", "commit_time", "committed_offset", "anomaly",
                    "previous_offset"))


def positions_after_drain(records: DataFrame, group: str) -> DataFrame:
    d = records.select("topic", "partition", "offset")
    return d.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("next_offset"), F.count_distinct("offset").alias("records")
    ).select(F.lit(group).alias("group_id"), "topic", "partition", "next_offset", "records")


def delivery_delay(commits: DataFrame, records: DataFrame, block: int = 10_000) -> DataFrame:
    """How long records waited until each group had processed them, by partition.

    A record reaches a group with the earliest commit beyond its offset; later rewinds don't undo
    that. Commits outside the partition don't count. Quantiles are exact: delays are numbered in order over ranges,
    so no task holds all those of a partition. ``block`` is the number of offsets that one join key covers.
    """
    of = ["group_id", "topic", "partition"]
    seen = distinct_records(records.select(*RECORD_KEY, "timestamp"))
    ends = partition_ends(records)
    earlier = Window.partitionBy(*of).orderBy("commit_time", "committed_offset").rowsBetween(Window.unboundedPreceding, -1)
    steps = (commits.join(ends, ["topic", "partition"]).where(F.col("committed_offset").between(0, F.col("end_offset")))
             .withColumn("_from", F.coalesce(F.max("committed_offset").over(earlier), F.lit(0)))
             .where("committed_offset > _from")
             .select(*of, "commit_time", "_from", F.col("committed_offset").alias("_to"), F.explode(F.expr(
                 f"sequence(_from div {block}, (committed_offset - 1) div {block})")).alias("_block")))
    waited = F.greatest(F.unix_micros("commit_time") - F.unix_micros("timestamp"), F.lit(0))
    delays = (seen.withColumn("_block", F.expr(f"offset div {block}")).join(steps, ["topic", "partition", "_block"])
              .where("offset >= _from AND offset < _to").select(F.struct(*of).alias("_of"), waited.alias("_delay")))
    numbered = dense_offsets(delays, "_of", ["_delay"])
    totals = numbered.groupBy("_of").agg(F.count("*").alias("delivered"), F.max("_delay").alias("_max"))

    def quantile(percent: int) -> Column:
        place = F.expr(f"(delivered * {percent} + 99) div 100 - 1")
        return F.max(F.when(F.col("offset") == place, F.col("_delay"))) / 1e6

    found = numbered.join(totals, "_of").groupBy("_of", "delivered", "_max").agg(
        quantile(50).alias("median_seconds"), quantile(95).alias("p95_seconds"))
    sizes = seen.groupBy("topic", "partition").agg(F.count("*").alias("_records"))
    delivered = F.coalesce("delivered", F.lit(0))
    return (_group_partitions(commits, ends).join(sizes, ["topic", "partition"])
            .join(found.select("_of.*", "delivered", "_max", "median_seconds", "p95_seconds"), of, "left")
            .select(*of, delivered.alias("delivered"), (F.col("_records") - delivered).alias("waiting"),
                    "median_seconds", "p95_seconds", (F.col("_max") / 1e6).alias("max_seconds")))
