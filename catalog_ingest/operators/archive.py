"""Operators on raw archive lines: multi-line repair, replay duplication,
reconciliation with the topic, strict reload and topic restore."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_ingest.functions.text import payload_text, sha256_hex
from catalog_ingest.operators.decode import ACCEPTED, REJECTED, decode_strict
from catalog_ingest.operators.ordered import running_max_before
from catalog_ingest.schema import RECORD_KEY
from catalog_ingest.sources.topic import distinct_records

# Expected result in SQL (DuckDB dialect), used by the tests.
REPLAY_DUPLICATES_SQL = """
SELECT lower(sha256(line)) AS line_sha256, count(DISTINCT file_path) AS files, count(*) AS copies
FROM archive_lines GROUP BY line HAVING count(DISTINCT file_path) >= 2
"""


def repair_multiline(lines: DataFrame) -> DataFrame:
    """Rejoin pretty-printed payloads split over several archive lines.

    Within a file, a line that is exactly ``{`` opens a block that ends at the
    next line that is exactly ``}``; the block's lines joined with line feeds
    are one payload. An opener with no closing line is not a block; every
    other line is a payload by itself.

    Line i is inside a block exactly when an opener lies after the last
    ``}`` before i (and at or before i) and a ``}`` lies at or after i. Those
    three positions come from skew-safe running maxima, so no file is ever
    gathered into one task; only the lines of one block are grouped.
    """
    d = lines.select("file_path", "line_number", "line",
                     F.when(F.col("line") == "{", F.col("line_number")).alias("_open"),
                     F.when(F.col("line") == "}", F.col("line_number")).alias("_close"),
                     (-F.col("line_number")).alias("_rev"),
                     F.when(F.col("line") == "}", -F.col("line_number")).alias("_rclose"))
    d = running_max_before(d, ["file_path"], ["line_number"],
                           {"_close_before": "_close", "_open_before": "_open"})
    d = running_max_before(d, ["file_path"], ["_rev"], {"_close_after_neg": "_rclose"})
    last_open = F.greatest("_open", "_open_before")
    next_close = F.coalesce(F.col("_close"), -F.col("_close_after_neg"))
    in_block = (last_open.isNotNull() & next_close.isNotNull()
                & (last_open > F.coalesce(F.col("_close_before"), F.lit(-1))))
    d = d.withColumn("_in_block", F.coalesce(in_block, F.lit(False)))
    single = d.where(~F.col("_in_block")).select(
        "file_path", F.col("line_number").alias("first_line"), F.col("line_number").alias("last_line"),
        F.col("line").alias("payload"))
    blocks = (d.where("_in_block")
              .groupBy("file_path", F.coalesce(F.col("_close_before"), F.lit(-1)).alias("_segment"))
              .agg(F.min("line_number").alias("first_line"), F.max("line_number").alias("last_line"),
                   F.array_sort(F.collect_list(F.struct("line_number", "line"))).alias("_lines"))
              .select("file_path", "first_line", "last_line",
                      F.array_join(F.col("_lines.line"), "\n").alias("payload")))
    return single.unionByName(blocks)


def replay_duplicates(lines: DataFrame) -> DataFrame:
    g = (lines.groupBy(sha256_hex(F.col("line")).alias("line_sha256"))
         .agg(F.count_distinct("file_path").alias("files"), F.count(F.lit(1)).alias("copies")))
    return g.where(F.col("files") >= 2)


def topic_lines(records: DataFrame) -> DataFrame:
    """Payload lines the topic holds: each distinct record's text split at line feeds."""
    d = distinct_records(records.where(F.col("value").isNotNull())
                         .select(*RECORD_KEY, payload_text(F.col("value")).alias("_text")))
    return d.select(F.explode(F.split("_text", "\n", -1)).alias("line"))


def reconcile_with_topic(lines: DataFrame, records: DataFrame) -> DataFrame:
    t = topic_lines(records).groupBy(sha256_hex(F.col("line")).alias("line_sha256")).agg(
        F.count(F.lit(1)).alias("topic_lines"))
    a = lines.groupBy(sha256_hex(F.col("line")).alias("line_sha256")).agg(
        F.count(F.lit(1)).alias("archive_lines"))
    j = t.join(a, "line_sha256", "full_outer").fillna(0, ["topic_lines", "archive_lines"])
    return (j.where(F.col("topic_lines") != F.col("archive_lines"))
            .select("line_sha256", "topic_lines", "archive_lines",
                    F.when(F.col("archive_lines") < F.col("topic_lines"), "missing")
                    .otherwise("extra").alias("status")))


def decode_lines(lines: DataFrame) -> DataFrame:
    """Strictly decode each archive line as a payload."""
    return decode_strict(lines, unknown_keys="reject", value_col="line")


def reload_records(lines: DataFrame, fields: list[str], decoded: DataFrame | None = None) -> DataFrame:
    """Distinct accepted line texts with a non-NULL id, their copy count and fields."""
    d = decoded if decoded is not None else decode_lines(lines)
    ok = d.where((F.col("status") == ACCEPTED) & F.col("id").isNotNull())
    g = ok.groupBy(sha256_hex(F.col("line")).alias("line_sha256")).agg(
        F.count(F.lit(1)).alias("copies"), F.any_value(F.struct(*fields)).alias("_r"))
    return g.select("line_sha256", "copies", *[F.col(f"_r.{f}").alias(f) for f in fields])


def rejected_lines(lines: DataFrame, decoded: DataFrame | None = None) -> DataFrame:
    d = decoded if decoded is not None else decode_lines(lines)
    return d.where(F.col("status") == REJECTED).select("file_path", "line_number", "reason", "line")


def restorable_payloads(lines: DataFrame) -> DataFrame:
    """Distinct non-empty repaired payloads with how often they occur."""
    p = repair_multiline(lines).where(F.col("payload") != "")
    g = p.groupBy(sha256_hex(F.col("payload")).alias("_h")).agg(
        F.any_value("payload").alias("payload"), F.count(F.lit(1)).alias("copies"))
    return g.select(F.encode("payload", "UTF-8").alias("value"), "copies")
