"""Reports over the topic, the stored table, the commit log and the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_ingest.operators import archive as A
from catalog_ingest.operators import catalog as C
from catalog_ingest.operators import offsets as O
from catalog_ingest.operators import records as R
from catalog_ingest.operators.encode import flatten_products as _flatten
from catalog_ingest.operators.encode import pack_struct_columns as _pack
from catalog_ingest.operators.encode import to_relational as _to_relational
from catalog_ingest.operators.encode import unpack_struct_columns as _unpack
from catalog_ingest.operators.inference import infer_schema
from catalog_ingest.operators.versions import latest_versions
from catalog_ingest.operators.decode import ACCEPTED, REJECTED, decode_strict
from catalog_ingest.schema import PRODUCT_FIELDS, RECORD_KEY, RELATIONAL
from catalog_ingest.session import checkpoint_root
from catalog_ingest.sources.tables import (read_archive_lines, read_offset_commits, read_product_rows,
                                           scan_id_ranges)
from catalog_ingest.sources.topic import distinct_records, read_topic_snapshot, topic_snapshot


def _topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic_snapshot(spark, data_dir)


def versions(spark: SparkSession, data_dir: str, cols: list[str] | None = None) -> DataFrame:
    """Distinct accepted versions with an id (unknown keys ignored)."""
    decoded = decode_strict(_topic(spark, data_dir), unknown_keys="ignore")
    keep = dict.fromkeys([*RECORD_KEY, *(cols or ["timestamp", "value", *PRODUCT_FIELDS])])
    return distinct_records(decoded.where((F.col("status") == ACCEPTED) & F.col("id").isNotNull()).select(*keep))


def latest(spark: SparkSession, data_dir: str, cols: list[str] | None = None) -> DataFrame:
    """Newest version of every product, with only the fields ``cols`` if given."""
    cols = cols or PRODUCT_FIELDS
    return latest_versions(versions(spark, data_dir, ["timestamp", "id", *cols]), cols)


# ------------------------------------------------------------ decoding views

def payload_text(spark, data_dir):
    return R.payload_texts(_topic(spark, data_dir))


def parse_lenient(spark, data_dir):
    return R.lenient_records(_topic(spark, data_dir))


def parse_strict(spark, data_dir):
    accepted = decode_strict(_topic(spark, data_dir)).where(F.col("status") == ACCEPTED)
    return distinct_records(accepted.select(*RECORD_KEY, *PRODUCT_FIELDS))


def parse_strict_ignore_unknown(spark, data_dir):
    accepted = decode_strict(_topic(spark, data_dir), unknown_keys="ignore").where(F.col("status") == ACCEPTED)
    return distinct_records(accepted.select(
        *RECORD_KEY, "id", "name", "category", "tags", "createdDate", "updatedDate", "priceInfo", "available", "stock",
        "weight", "discount", "expiryDate"))


def rejected_records(spark, data_dir):
    """Distinct records that strict decoding rejects, with reason and payload bytes."""
    rejected = decode_strict(_topic(spark, data_dir)).where(F.col("status") == REJECTED)
    return distinct_records(rejected.select(*RECORD_KEY, "reason", "value"))


def reject_reason_summary(spark, data_dir):
    return R.reject_reason_summary(rejected_records(spark, data_dir).drop("value"))


def lenient_strict_diff(spark, data_dir):
    return R.lenient_strict_diff(_topic(spark, data_dir))


def to_relational(spark, data_dir):
    return _to_relational(parse_strict(spark, data_dir), keep=RECORD_KEY)


def pack_struct_columns(spark, data_dir):
    s = parse_strict(spark, data_dir)
    return _pack(s).select(*RECORD_KEY, "id", "priceInfo", "manufacturer", "details", "dimensions")


def unpack_struct_columns(spark, data_dir):
    rows = _unpack(read_product_rows(spark, data_dir))
    return rows.select("id", "price_info", "manufacturer", "details", "dimensions", "name", "stock",
                       "updated_date")


def product_table_scan(spark, data_dir, ranges: int | None = None, lower: int | None = None,
                       upper: int | None = None, id_filter=None):
    """The stored table, unchanged, in parallel ``ranges`` of id if so many are asked for.

    The bounds only place the ranges; ``id_filter`` selects rows and is pushed to the scan.
    """
    rows = read_product_rows(spark, data_dir).select(*RELATIONAL.fieldNames())
    if id_filter is not None:
        rows = rows.where(id_filter)
    return scan_id_ranges(rows, ranges, lower, upper) if ranges else rows


def ingest_milestones(spark, data_dir, step: int = 1_000_000, last: int = 9_999_999):
    v = versions(spark, data_dir, ["timestamp", "id"])
    return v.where((F.col("id") % step == 0) | (F.col("id") == last)).select(*RECORD_KEY, "id", "timestamp")


def distinct_topic_records(spark, data_dir):
    return distinct_records(_topic(spark, data_dir))


def retry_duplicates(spark, data_dir):
    return R.retry_duplicates(_topic(spark, data_dir))


def schema_drift_keys(spark, data_dir):
    return R.schema_drift_keys(_topic(spark, data_dir))


def date_form_census(spark, data_dir):
    return R.date_form_census(_topic(spark, data_dir))


def oversized_payloads(spark, data_dir, max_bytes: int = 4096):
    return R.oversized_payloads(_topic(spark, data_dir), max_bytes)


# --------------------------------------------------------- versions, catalog

def latest_product_versions(spark, data_dir):
    fields = ["name", "category", "priceInfo", "stock", "available", "updatedDate", "barcode", "sku"]
    return latest(spark, data_dir, fields).select(
        "id", "topic", "partition", "offset", "timestamp", "versions", *fields)


def version_counts(spark, data_dir):
    return C.version_counts(versions(spark, data_dir, ["timestamp", "value", "id"]))


def hot_products_topk(spark, data_dir, k: int = 10):
    return C.hot_products(versions(spark, data_dir, ["id"]), k)


def product_version_history(spark, data_dir):
    return C.version_history(versions(spark, data_dir, ["timestamp", "id", "priceInfo", "stock", "available"]))


def product_snapshot_as_of(spark, data_dir, as_of: str = "2026-03-05 00:00:00"):
    return C.snapshot_as_of(versions(spark, data_dir), as_of)


def price_change_log(spark, data_dir):
    return C.price_changes(versions(spark, data_dir, ["timestamp", "id", "priceInfo"]))


def field_change_log(spark, data_dir):
    return C.field_changes(versions(spark, data_dir))


def category_stock_summary(spark, data_dir):
    return C.category_stock_summary(latest(spark, data_dir, ["category", "available", "stock", "priceInfo"]))


def daily_stock_history(spark, data_dir):
    checkpoint_root(spark)
    return C.daily_stock_history(versions(spark, data_dir, ["timestamp", "id", "category", "available", "stock"]))


def manufacturer_directory(spark, data_dir):
    return C.manufacturer_directory(latest(spark, data_dir, ["manufacturer", "details"]))


def flatten_products(spark, data_dir):
    return _flatten(latest(spark, data_dir))


def tags_exploded(spark, data_dir):
    return C.tags_exploded(latest(spark, data_dir, ["tags"]).where(F.col("tags").isNotNull()))


def category_variants(spark, data_dir):
    return C.category_variants(versions(spark, data_dir, ["id", "category"]))


def duplicate_barcode_groups(spark, data_dir):
    return C.duplicate_barcodes(latest(spark, data_dir, ["barcode"]))


def barcode_validation(spark, data_dir):
    return C.barcode_validation(latest(spark, data_dir, ["barcode"]))


def field_domain_violations(spark, data_dir):
    return C.field_domain_violations(versions(spark, data_dir))


def upsert_order_conflicts(spark, data_dir):
    return C.upsert_order_conflicts(versions(spark, data_dir, ["timestamp", "value", "id"]))


def id_gap_ranges(spark, data_dir):
    return C.id_gap_ranges(versions(spark, data_dir, ["id"]))


def sync_changelog(spark, data_dir):
    """What the table sync does per id: insert or update, with both dates."""
    lt = latest(spark, data_dir, ["updatedDate"])
    stored = read_product_rows(spark, data_dir).select(
        "id", F.col("updated_date").alias("old_updated_date"), F.lit(True).alias("_stored"))
    j = lt.join(stored, "id", "left")
    return j.select("id", F.when(F.col("_stored"), "update").otherwise("insert").alias("action"),
                    "old_updated_date", F.col("updatedDate").alias("new_updated_date"), "versions")


def table_topic_reconcile(spark, data_dir):
    from catalog_ingest.operators.encode import unpack_struct_columns as unpack
    topic_side = _to_relational(latest(spark, data_dir), keep=["partition", "offset"])
    topic_side = unpack(topic_side)
    table_side = unpack(read_product_rows(spark, data_dir).select(*RELATIONAL.fieldNames()))
    cols = RELATIONAL.fieldNames()[1:]
    t = topic_side.select("id", F.struct(*cols).alias("_tp"), F.col("partition").alias("topic_partition"),
                          F.col("offset").alias("topic_offset"))
    s = table_side.select("id", F.struct(*cols).alias("_tb"), F.col("updated_date").alias("table_updated_date"))
    j = t.join(s, "id", "full_outer")
    changed = F.filter(F.array(*[F.when(~F.col(f"_tp.{c}").eqNullSafe(F.col(f"_tb.{c}")), F.lit(c))
                                 for c in cols]), lambda x: x.isNotNull())
    status = (F.when(F.col("_tp").isNull(), "table_only").when(F.col("_tb").isNull(), "topic_only")
              .when(F.size(changed) == 0, "same").otherwise("differs"))
    return j.select("id", status.alias("status"),
                    F.when(status == "differs", changed).otherwise(F.array().cast("array<string>")).alias("changed"),
                    "topic_partition", "topic_offset", "table_updated_date")


# ------------------------------------------------------- partitions, commits

def partition_throughput(spark, data_dir):
    return O.partition_throughput(_topic(spark, data_dir))


def offset_gaps(spark, data_dir):
    return O.offset_gaps(_topic(spark, data_dir))


def late_records(spark, data_dir, lateness_seconds: float = 600.0):
    return O.late_records(_topic(spark, data_dir), lateness_seconds)


def consumer_lag(spark, data_dir):
    return O.consumer_lag(read_offset_commits(spark, data_dir), _topic(spark, data_dir))


def restart_positions(spark, data_dir):
    return O.restart_positions(read_offset_commits(spark, data_dir), _topic(spark, data_dir))


def commit_anomalies(spark, data_dir):
    return O.commit_anomalies(read_offset_commits(spark, data_dir), _topic(spark, data_dir))


# ------------------------------------------------------------------ archive

def archive_multiline_repair(spark, data_dir):
    return A.repair_multiline(read_archive_lines(spark, data_dir))


def archive_replay_duplicates(spark, data_dir):
    return A.replay_duplicates(read_archive_lines(spark, data_dir))


def archive_topic_reconcile(spark, data_dir):
    return A.reconcile_with_topic(read_archive_lines(spark, data_dir), _topic(spark, data_dir))


def null_profile(spark, data_dir):
    """Missing values per column of the stored table, in one pass over it."""
    from catalog_ingest.operators.quality import null_profile as profile
    return profile(read_product_rows(spark, data_dir).select(*RELATIONAL.fieldNames()))


def delivery_delay(spark, data_dir):
    return O.delivery_delay(read_offset_commits(spark, data_dir), _topic(spark, data_dir))


def infer_topic_schema(spark, data_dir, table: str = "supplier_topic"):
    """Paths and kinds of value in the payloads of a topic whose schema isn't known."""
    return infer_schema(read_topic_snapshot(spark, f"{data_dir.rstrip('/')}/{table}.parquet"))
