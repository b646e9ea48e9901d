"""Readers for the stored product table, the offset commit log and archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_ingest.schema import RELATIONAL


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_product_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(_path(data_dir, "product_rows"))


def scan_id_ranges(rows: DataFrame, ranges: int, lower: int | None = None, upper: int | None = None) -> DataFrame:
    """``rows`` in ``ranges`` partitions by ``id``.

    With both bounds, the ids from ``lower`` to ``upper`` are cut into ranges of
    equal width; rows outside them come with the first or last range, those
    without an id with the first. Else ranges of about equally many rows.
    """
    if lower is None or upper is None:
        return rows.repartitionByRange(ranges, "id")
    bucket = F.width_bucket("id", F.lit(lower), F.lit(upper + 1), F.lit(ranges))
    at = F.least(F.greatest(bucket, F.lit(1)), F.lit(ranges)) - 1
    return rows.repartitionById(ranges, at.cast("int"))


def read_offset_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(_path(data_dir, "offset_commits"))


def read_archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(_path(data_dir, "archive_lines"))


def read_product_table_jdbc(spark: SparkSession, url: str, table: str, num_partitions: int,
                            lower_bound: int, upper_bound: int,
                            properties: dict | None = None) -> DataFrame:
    """Parallel JDBC scan split into ``num_partitions`` ranges of ``id``.

    Bounds only decide the split: rows outside them land in the first or
    last range and are still returned.
    """
    return spark.read.jdbc(url, table, column="id", lowerBound=lower_bound,
                           upperBound=upper_bound, numPartitions=num_partitions,
                           properties=properties or {})


__all__ = ["RELATIONAL", "read_product_rows", "read_offset_commits", "read_archive_lines",
           "read_product_table_jdbc", "scan_id_ranges"]
