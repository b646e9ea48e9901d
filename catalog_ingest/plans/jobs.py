"""Ingestion jobs: each runs end to end, writes its output, and returns what
it wrote (read back), so a caller can check the delivered data.

Output and checkpoints go to a fresh folder under ``spark.checkpoint.dir``
per run unless the caller passes its own.
"""

from __future__ import annotations

import secrets
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_ingest.functions.text import payload_text
from catalog_ingest.operators import archive as A
from catalog_ingest.operators import offsets as O
from catalog_ingest.operators import records as R
from catalog_ingest.operators.catalog import search_index
from catalog_ingest.operators.decode import ACCEPTED, REJECTED, decode_strict
from catalog_ingest.operators.encode import encode_messages, mask_contacts, to_relational, unpack_struct_columns
from catalog_ingest.operators.generate import generate_products
from catalog_ingest.operators.versions import latest_versions
from catalog_ingest.schema import DEFAULT_TOPIC, PRODUCT, PRODUCT_FIELDS, RECORD_KEY, RELATIONAL
from catalog_ingest.plans.reports import latest, rejected_records, versions
from catalog_ingest.session import new_work_dir
from catalog_ingest.sinks.files import discard, write_text_archive
from catalog_ingest.sinks.quarantine import Quarantine
from catalog_ingest.sinks.table import Positions, ProductTable, kept_columns
from catalog_ingest.sinks.topic import publish_to_dump
from catalog_ingest.sources.tables import read_archive_lines, read_offset_commits, read_product_rows
from catalog_ingest.sources.topic import distinct_payloads, distinct_records, read_topic_stream, topic_path, topic_snapshot
from catalog_ingest.streaming import jobs as S
from catalog_ingest.streaming import monitor as M


def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic_stream(spark, topic_path(data_dir))


# ------------------------------------------------------------------- exports

def topic_to_json(spark: SparkSession, data_dir: str, cap: int | None = 1_000_000,
                  out: str | None = None) -> DataFrame:
    """Incremental, capped, leniently typed JSON-lines export of the topic."""
    work = out or new_work_dir(spark, "topic-to-json")
    S.export_json(_stream(spark, data_dir), f"{work}/files", f"{work}/checkpoint", cap=cap)
    return spark.read.schema(PRODUCT).json(f"{work}/files").select(*PRODUCT_FIELDS)


def catalog_search_index(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Keyword index over the current catalog, stored in the order of terms, so that a look-up reads few files."""
    work = out or new_work_dir(spark, "search-index")
    index = search_index(latest(spark, data_dir, ["name", "description", "category", "tags"]))
    index.repartitionByRange("term", "id").sortWithinPartitions("term", "id").write.parquet(f"{work}/index")
    return spark.read.parquet(f"{work}/index")


def topic_to_archive(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Raw copy of every payload as text part files (bounded snapshot read)."""
    work = out or new_work_dir(spark, "topic-to-archive")
    records = distinct_payloads(topic_snapshot(spark, data_dir).select(*RECORD_KEY, "value"))
    texts = records.where(F.col("value").isNotNull()).select(payload_text(F.col("value")).alias("value"))
    write_text_archive(texts, f"{work}/archive")
    return spark.read.text(f"{work}/archive").withColumnRenamed("value", "line")


def topic_to_table(spark: SparkSession, data_dir: str, quarantine_mode: bool = False,
                   out: str | None = None) -> DataFrame:
    """Strictly decode the whole topic and append it to the product table.

    Accepted records with an id are appended (one row per record). With
    ``quarantine_mode`` rejected and id-less records go to a quarantine table
    with their reason; otherwise the first such record fails the job.
    """
    work = out or new_work_dir(spark, "topic-to-table")
    decoded = distinct_records(decode_strict(topic_snapshot(spark, data_dir)))
    if not quarantine_mode:
        usable = (F.col("status") != REJECTED) & ((F.col("status") != ACCEPTED) | F.col("id").isNotNull())
        decoded = decoded.where(F.assert_true(usable, "rejected record or record without id in topic").isNull())
    decoded = decoded.persist()
    try:
        load = decoded.where((F.col("status") == ACCEPTED) & F.col("id").isNotNull())
        table = ProductTable(spark, f"{work}/table")
        table.append(to_relational(load), "snapshot-load")
        if quarantine_mode:
            q = decoded.where((F.col("status") == REJECTED)
                              | ((F.col("status") == ACCEPTED) & F.col("id").isNull()))
            Quarantine(spark, f"{work}/quarantine").add(
                q.withColumn("reason", F.coalesce("reason", F.lit("null_id"))))
    finally:
        decoded.unpersist()
    return table.read()


def topic_to_table_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`topic_to_table` that sets unusable records aside instead of failing."""
    return topic_to_table(spark, data_dir, quarantine_mode=True)


def quarantine_rejected(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Put every record that strict decoding rejects into a quarantine table and list the table."""
    quarantine = Quarantine(spark, f"{out or new_work_dir(spark, 'quarantine')}/quarantine")
    quarantine.add(rejected_records(spark, data_dir))
    return quarantine.read().select(*RECORD_KEY, "reason", payload_text(F.col("value")).alias("value_text"))


def replay_quarantine(quarantine: Quarantine, out: str) -> DataFrame:
    """Decode quarantined records again with unknown keys ignored.

    Those that are now accepted are written to ``out`` first, with their old
    reason and their id, and leave the quarantine then.
    """
    again = decode_strict(quarantine.read().withColumnRenamed("reason", "_was"), unknown_keys="ignore")
    again.where(F.col("status") == ACCEPTED).select(*RECORD_KEY, F.col("_was").alias("reason"), "id").write.parquet(out)
    replayed = quarantine.spark.read.parquet(out)
    quarantine.release(replayed)
    return replayed


def quarantine_replay(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Quarantine the topic's rejected records, then replay them; returns those that became loadable."""
    work = out or new_work_dir(spark, "quarantine-replay")
    quarantine_rejected(spark, data_dir, work)
    return replay_quarantine(Quarantine(spark, f"{work}/quarantine"), f"{work}/replayed")


def topic_validate(spark: SparkSession, data_dir: str, report: bool = False) -> DataFrame:
    """Decode every record strictly and store nothing.

    ``report`` returns the counts (the status of a record depends on every
    field, so counting it decodes each record in full); without it the job
    runs through the discarding sink and fails on the first rejected record.
    """
    records = topic_snapshot(spark, data_dir)
    if not report:
        d = decode_strict(records)
        discard(d.where(F.assert_true(F.col("status") != REJECTED, "rejected record").isNull()))
    return R.validation_counts(records)


def topic_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`topic_validate` that counts rejected records instead of failing on them."""
    return topic_validate(spark, data_dir, report=True)


# ---------------------------------------------------------------- table sync

def _seeded_table(spark: SparkSession, data_dir: str, work: str, positions: Positions | None = None) -> ProductTable:
    table = ProductTable(spark, f"{work}/table")
    table.write_snapshot(read_product_rows(spark, data_dir), "snapshot-seed", positions)
    return table


def topic_sync_table(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Upsert the topic into a table seeded with the stored rows; newest version per id wins."""
    work = out or new_work_dir(spark, "topic-sync")
    table = _seeded_table(spark, data_dir, work)
    S.sync_table(_stream(spark, data_dir), table, f"{work}/checkpoint")
    return table.read()


def sync_partial_updates(spark: SparkSession, data_dir: str, max_records: int = 10_000_000,
                         out: str | None = None) -> DataFrame:
    """Sync the table with producers that send only some fields; others keep their value.

    Returns the table with structs restored; ``kept`` names the columns that an id's newest record left out.
    """
    work = out or new_work_dir(spark, "partial-sync")
    table = _seeded_table(spark, data_dir, work)
    S.sync_table(_stream(spark, data_dir), table, f"{work}/checkpoint", max_records=max_records, partial=True)
    rows = table.read_with_source().withColumn("kept", kept_columns())
    return unpack_struct_columns(rows.select(*RELATIONAL.fieldNames(), "kept"))


def continuous_ingest(spark: SparkSession, data_dir: str, runs: int = 3, max_records: int = 10_000_000,
                      out: str | None = None) -> DataFrame:
    """Sync the table with a growing topic in several runs, each going on where the last one stopped.

    Of each partition's offsets, every run sees an equal share more than the
    one before. Returns the table's rows with the number of ``versions`` applied to each and the
    ``last_run`` that changed it (both 0 for rows that the topic doesn't touch).
    """
    work = out or new_work_dir(spark, "continuous-ingest")
    table = _seeded_table(spark, data_dir, work)
    ends = O.partition_ends(topic_snapshot(spark, data_dir)).collect()  # one row per topic partition
    for run in range(1, runs + 1):
        there = {(r["topic"], r["partition"]): -(-r["end_offset"] * run // runs) for r in ends}
        S.sync_table(_stream(spark, data_dir).where(~S.unread(there)), table, f"{work}/checkpoint-{run}",
                     max_records=max_records)
    return table.read_with_source().select("id", "name", "category", "stock", "available", "updated_date", "discount",
                                           F.col("_versions").alias("versions"), F.col("_run").alias("last_run"))


def start_positions(commits: DataFrame, records: DataFrame, group: str, topic: str) -> DataFrame:
    """Where a group resumes per partition: its latest commit when within the
    partition, else the earliest offset (0)."""
    ends = O.partition_ends(records.where(F.col("topic") == topic))
    latest = O.latest_commits(commits.where((F.col("group_id") == group) & (F.col("topic") == topic)))
    j = ends.join(latest.drop("group_id"), ["topic", "partition"], "left")
    ok = F.coalesce((F.col("committed_offset") >= 0) & (F.col("committed_offset") <= F.col("end_offset")),
                    F.lit(False))
    return j.select("topic", "partition", F.when(ok, F.col("committed_offset")).otherwise(F.lit(0))
                    .cast("bigint").alias("start_offset"))


def topic_sync_restart(spark: SparkSession, data_dir: str, group: str = "catalog-sync",
                       topic: str = DEFAULT_TOPIC, out: str | None = None) -> DataFrame:
    """Resume the sync from the group's committed positions and apply only later records."""
    work = out or new_work_dir(spark, "topic-sync-restart")
    starts = start_positions(read_offset_commits(spark, data_dir), topic_snapshot(spark, data_dir), group, topic)
    positions = {(r["topic"], r["partition"]): r["start_offset"] for r in starts.collect()}  # one row per partition
    table = _seeded_table(spark, data_dir, work, positions)
    S.sync_table(_stream(spark, data_dir).where(F.col("topic") == topic), table, f"{work}/checkpoint")
    return table.read().select("id", "name", "category", "price_info", "stock", "updated_date",
                               "available", "discount")


def undo_bad_load(spark: SparkSession, data_dir: str, start: str = "2026-03-05 00:00:00Z",
                  end: str = "2026-03-05 12:00:00Z", out: str | None = None) -> DataFrame:
    """Take the records from ``start`` until ``end`` back out of a synced table.

    Each id whose row came from such a record gets its newest other version, else the row stored before the
    sync, else is deleted. Returns these ids with what was done and the restored row; no other row is changed.
    """
    work = out or new_work_dir(spark, "undo-load")
    table = _seeded_table(spark, data_dir, work)
    S.sync_table(_stream(spark, data_dir), table, f"{work}/checkpoint")
    records = topic_snapshot(spark, data_dir)
    faulty = (F.col("timestamp") >= F.lit(start).cast("timestamp")) & (F.col("timestamp") < F.lit(end).cast("timestamp"))
    places = records.where(faulty).select(F.col("partition").alias("_src_partition"), F.col("offset").alias("_src_offset"))
    (table.read_with_source().join(places, ["_src_partition", "_src_offset"], "left_semi").select("id")
     .write.parquet(f"{work}/affected"))
    affected = spark.read.parquet(f"{work}/affected")
    good = distinct_records(decode_strict(records.where(~faulty), unknown_keys="ignore").where(
        F.col("status") == ACCEPTED).join(affected, "id", "left_semi").select(*RECORD_KEY, *PRODUCT_FIELDS))
    before = read_product_rows(spark, data_dir)
    row = [c for c in before.columns if c != "id"]
    source = ["_src_offset", "_src_partition", "_versions"]
    both = (affected.join(S.newest_rows(good).select("id", F.struct(*row, *source).alias("_version")), "id", "left")
            .join(before.select("id", F.struct(*row).alias("_stored")), "id", "left"))
    version = F.col("_version").isNotNull()
    both.select("id", *[F.when(version, F.col(f"_version.{c}")).otherwise(F.col(f"_stored.{c}")).alias(c) for c in row],
                "_version._src_offset", "_version._src_partition", F.coalesce("_version._versions", F.lit(0)).alias("_versions"),
                F.lit(0).alias("_run"), (~version & F.col("_stored").isNull()).alias("_gone"),
                F.when(version, "version").when(F.col("_stored").isNotNull(), "stored_row").otherwise("deleted").alias("action")
                ).write.parquet(f"{work}/restored")
    restored = spark.read.parquet(f"{work}/restored")
    table.put(restored, "undo")
    return restored.select("id", "action", F.col("_src_partition").alias("partition"), F.col("_src_offset").alias("offset"),
                           "name", "category", "stock", "available", "updated_date", "discount")


def committed_positions_after_drain(spark: SparkSession, data_dir: str, group: str = "catalog-sync",
                                    out: str | None = None) -> DataFrame:
    """Positions to commit after draining the topic, recorded durably."""
    work = out or new_work_dir(spark, "positions")
    pos = O.positions_after_drain(topic_snapshot(spark, data_dir), group)
    pos.write.mode("overwrite").parquet(f"{work}/commits")
    return spark.read.parquet(f"{work}/commits")


# ----------------------------------------------------------------- publishing

def load_topic(spark: SparkSession, n: int, out: str, topic: str = DEFAULT_TOPIC, partitions: int = 6,
               seed: int = 42, as_of: str = "2026-03-01", step: int = 100_000) -> DataFrame:
    """Generate ``n`` products and publish them as JSON messages (no key).

    Returns the milestone records (``id % step == 0`` or the last id).
    """
    products = encode_messages(generate_products(spark, n, seed, as_of))
    messages = products.select(F.lit(None).cast("binary").alias("key"),
                               F.encode("message", "UTF-8").alias("value"), "id")
    written = publish_to_dump(messages, out, topic, partitions, order=[F.col("id")])
    return written.where((F.col("id") % step == 0) | (F.col("id") == n - 1)).select(
        "topic", "partition", "offset", "id")


def loaded_messages(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Load as many generated products as the stored table has rows; returns the published messages, read back.

    ``milestone`` marks the records that report the progress of the load.
    """
    path = f"{out or new_work_dir(spark, 'load-topic')}/topic"
    step = 100_000
    load_topic(spark, read_product_rows(spark, data_dir).count(), path, step=step)
    value = F.col("value").cast("string")
    id = F.get_json_object(value, "$.id").cast("bigint")
    return spark.read.parquet(path).select(id.alias("id"), "key", value.alias("value"), (id % step == 0).alias("milestone"))


def normalize_topic(spark: SparkSession, data_dir: str, out: str | None = None, topic: str = DEFAULT_TOPIC,
                    partitions: int = 6) -> DataFrame:
    """Publish a clean copy of the topic, with one form for all payloads, and a dead-letter topic.

    Clean messages hold exactly the typed fields, dates as ``[y,m,d]`` and nulls written out. Records
    that can't be loaded keep their bytes and have their reason as key; JSON ``null`` is left out.
    Returns each record with its ``target`` (``clean`` or ``dead_letter``), ``reason``, ``id`` and published ``value``.
    """
    work = out or new_work_dir(spark, "normalize-topic")
    decoded = encode_messages(decode_strict(topic_snapshot(spark, data_dir), unknown_keys="ignore"))
    clean = (F.col("status") == ACCEPTED) & F.col("id").isNotNull()
    records = decoded.where(F.col("status").isin(ACCEPTED, REJECTED)).select(
        *RECORD_KEY, F.when(clean, "clean").otherwise("dead_letter").alias("target"),
        F.when(~clean, F.coalesce("reason", F.lit("null_id"))).alias("reason"), F.when(clean, F.col("id")).alias("id"),
        F.when(clean, F.encode("message", "UTF-8")).otherwise(F.col("value")).alias("value"))
    distinct_records(records).write.parquet(f"{work}/normalized")  # decoded once for both topics
    normalized = spark.read.parquet(f"{work}/normalized")
    for target in ("clean", "dead_letter"):
        # Records stay in their partition and their order.
        messages = normalized.where(F.col("target") == target).select(
            F.encode("reason", "UTF-8").alias("key"), "value", "partition", F.col("offset").alias("source_offset"))
        publish_to_dump(messages, f"{work}/{target}", f"{topic}.{target}", partitions, order=["source_offset"])
    return normalized


def migrate_topic(spark: SparkSession, data_dir: str, out: str | None = None, partitions: int = 6) -> DataFrame:
    """Copy the usable records to a new topic, and set each consumer group to where it stopped.

    Records keep their bytes, time, partition and order; their offsets are counted anew. Returns each group's old
    and new position by partition, and how many records it still has to read.
    """
    work = out or new_work_dir(spark, "migrate-topic")
    records = topic_snapshot(spark, data_dir)
    usable = decode_strict(records, unknown_keys="ignore").where((F.col("status") == ACCEPTED) & F.col("id").isNotNull())
    distinct_records(usable.select(*RECORD_KEY, "key", "value", "timestamp")).write.parquet(f"{work}/usable")
    carried = spark.read.parquet(f"{work}/usable").withColumnsRenamed({"offset": "_old", "timestamp": "_time"})
    for (topic,) in carried.select("topic").distinct().collect():  # a dump holds few topics
        publish_to_dump(carried.where(F.col("topic") == topic).drop("topic"), f"{work}/topic", f"{topic}.migrated",
                        partitions, order=["_old"], create_time=F.col("_time"))
    starts = O.restart_positions(read_offset_commits(spark, data_dir), records).select(
        "group_id", "topic", "partition", F.col("start_offset").alias("old_start"))
    moved = (starts.join(carried.select("topic", "partition", "_old"), ["topic", "partition"], "left")
             .groupBy("group_id", "topic", "partition", "old_start")
             .agg(F.count_if(F.col("_old") < F.col("old_start")).alias("new_start"),
                  F.count_if(F.col("_old") >= F.col("old_start")).alias("pending")))
    moved.write.parquet(f"{work}/moved")
    moved = spark.read.parquet(f"{work}/moved")
    moved.select("group_id", F.concat("topic", F.lit(".migrated")).alias("topic"), "partition",
                 F.col("new_start").alias("committed_offset"), F.current_timestamp().alias("commit_time"),
                 F.lit(None).cast("string").alias("metadata")).write.parquet(f"{work}/commits")
    return moved


def masked_topic_copy(spark: SparkSession, data_dir: str, secret: str | None = None, out: str | None = None,
                      topic: str = DEFAULT_TOPIC, partitions: int = 6) -> DataFrame:
    """Publish the accepted records with stand-ins for the manufacturers' addresses, numbers and e-mails.

    A stand-in depends only on the field, its text and ``secret``; a new secret is drawn if none is given.
    """
    work = out or new_work_dir(spark, "masked-topic")
    decoded = decode_strict(topic_snapshot(spark, data_dir), unknown_keys="ignore").where(F.col("status") == ACCEPTED)
    masked = encode_messages(mask_contacts(decoded, secret or secrets.token_hex(32)))
    contact = F.col("manufacturer")
    distinct_records(masked.select(
        *RECORD_KEY, "id", contact["address"].alias("address"), contact["contactNumber"].alias("contact_number"),
        contact["email"].alias("email"), F.col("message").alias("value"))).write.parquet(f"{work}/masked")
    copy = spark.read.parquet(f"{work}/masked")
    publish_to_dump(copy.select(F.lit(None).cast("binary").alias("key"), F.encode("value", "UTF-8").alias("value"),
                                "partition", F.col("offset").alias("_old")),
                    f"{work}/topic", f"{topic}.masked", partitions, order=["_old"])
    return copy


def table_to_topic(spark: SparkSession, data_dir: str, out: str | None = None,
                   topic: str = DEFAULT_TOPIC, partitions: int = 6) -> DataFrame:
    """Republish the stored table as product messages (dates as [y,m,d], nulls written)."""
    work = out or new_work_dir(spark, "table-to-topic")
    rows = unpack_struct_columns(read_product_rows(spark, data_dir))
    typed = rows.select(*[F.col(c).alias(f.name) if f.name != "attributes"
                          else F.lit(None).cast(f.dataType).alias(f.name)
                          for c, f in _relational_to_product()])
    msgs = encode_messages(typed).select("id", F.lit(None).cast("binary").alias("key"),
                                         F.encode("message", "UTF-8").alias("value"))
    written = publish_to_dump(msgs, f"{work}/topic", topic, partitions, order=[F.col("id")])
    return written.select("id", "key", F.col("value").cast("string").alias("value"))


def _relational_to_product():
    from catalog_ingest.schema import snake_case
    return [(snake_case(f.name) if f.name != "attributes" else None, f) for f in PRODUCT.fields]


def rekey_topic(spark: SparkSession, data_dir: str, partitions: int = 12, out: str | None = None,
                topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Republish accepted versions keyed by id so all versions of a product share a partition."""
    work = out or new_work_dir(spark, "rekey")
    v = versions(spark, data_dir, ["timestamp", "value", "id"])
    msgs = v.select(F.col("id").cast("string").alias("key"), "value",
                    F.pmod(F.xxhash64(F.col("id").cast("string")), F.lit(partitions)).cast("int").alias("partition"),
                    F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"))
    written = publish_to_dump(msgs, f"{work}/topic", topic, partitions,
                              order=[F.col("source_offset"), F.col("source_partition")])
    return written.select(F.col("key").cast("string").alias("key"), "value", "partition",
                          "source_partition", "source_offset")


def compact_topic(spark: SparkSession, data_dir: str, out: str | None = None, topic: str = DEFAULT_TOPIC,
                  partitions: int = 6) -> DataFrame:
    """Newest raw payload per product id, keyed by id, published to an output topic."""
    work = out or new_work_dir(spark, "compact")
    v = versions(spark, data_dir, ["timestamp", "value", "id"])
    lt = latest_versions(v, fields=["id"])
    msgs = lt.select(F.col("id").cast("string").alias("key"), "value",
                     F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"))
    written = publish_to_dump(msgs, f"{work}/topic", topic, partitions, order=[F.col("key")])
    return written.select(F.col("key").cast("string").alias("key"), "value", "source_partition", "source_offset")


def restore_topic_from_archive(spark: SparkSession, data_dir: str, out: str | None = None,
                               topic: str = DEFAULT_TOPIC, partitions: int = 6) -> DataFrame:
    """Publish each distinct repaired archive payload once to a topic."""
    work = out or new_work_dir(spark, "restore")
    payloads = A.restorable_payloads(read_archive_lines(spark, data_dir))
    msgs = payloads.select(F.lit(None).cast("binary").alias("key"), "value", "copies")
    written = publish_to_dump(msgs, f"{work}/topic", topic, partitions)
    return written.select("value", "copies")


def archive_reload(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Strictly decode archive lines; quarantine rejects, append accepted records to a table."""
    work = out or new_work_dir(spark, "archive-reload")
    lines = read_archive_lines(spark, data_dir)
    # Decode every line once; the quarantine and the reload both read it.
    decoded = A.decode_lines(lines).select("file_path", "line_number", "line", "status", "reason",
                                           *PRODUCT_FIELDS).persist()
    fields = ["id", "name", "category", "priceInfo", "stock", "available", "createdDate", "updatedDate",
              "expiryDate"]
    try:
        A.rejected_lines(lines, decoded).write.mode("overwrite").parquet(f"{work}/quarantine")
        everything = A.reload_records(lines, PRODUCT_FIELDS, decoded).persist()
        ProductTable(spark, f"{work}/table").append(to_relational(everything), "snapshot-reload")
        everything.select("line_sha256", "copies", *fields).write.mode("overwrite").parquet(f"{work}/reloaded")
        everything.unpersist()
    finally:
        decoded.unpersist()
    return spark.read.parquet(f"{work}/reloaded")


# ------------------------------------------------------------------ monitors

def records_per_minute(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    work = out or new_work_dir(spark, "records-per-minute")
    return M.records_per_minute(_stream(spark, data_dir), f"{work}/result", f"{work}/checkpoint")


def reject_rate_per_window(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    work = out or new_work_dir(spark, "reject-rate")
    return M.reject_rate_per_window(_stream(spark, data_dir), f"{work}/result", f"{work}/checkpoint")


# --------------------------------------------------------------- entry point

JOBS = ("load", "export_json", "archive", "load_table", "validate", "sync")


def run_job(spark: SparkSession, data_dir: str, job: str = "validate") -> DataFrame:
    """Run one named ingestion job end to end and report a one-row summary."""
    if job not in JOBS:
        raise ValueError(f"unknown job {job!r}; expected one of {', '.join(JOBS)}")
    started = time.monotonic()
    records = topic_snapshot(spark, data_dir)
    records_in = distinct_records(records.select(*RECORD_KEY)).count()
    rejected = 0
    if job == "load":
        n = records_in
        written = load_topic(spark, n, new_work_dir(spark, "load") + "/topic")
        rows_out, records_in = n, n
        written.count()
    elif job == "export_json":
        rows_out = topic_to_json(spark, data_dir).count()
    elif job == "archive":
        rows_out = topic_to_archive(spark, data_dir).count()
    elif job == "load_table":
        rows_out = topic_to_table_with_quarantine(spark, data_dir).count()
        rejected = R.validation_counts(records).first()["rejected"]
    elif job == "validate":
        counts = topic_validation_report(spark, data_dir).first()
        rows_out, rejected = 0, counts["rejected"]
    else:
        work = new_work_dir(spark, "sync")
        table = _seeded_table(spark, data_dir, work)
        S.sync_table(_stream(spark, data_dir), table, f"{work}/checkpoint")
        rows_out = table.read_with_source().where(F.col("_src_offset").isNotNull()).count()
        rejected = R.validation_counts(records).first()["rejected"]
    seconds = time.monotonic() - started
    print(f"job {job} finished in {seconds:.2f}s")
    return spark.createDataFrame([(job, int(records_in), int(rows_out), int(rejected), float(seconds))],
                                 "job string, records_in bigint, rows_out bigint, rejected bigint, seconds double")
