"""Topic readers.

A topic is read either from Kafka or from a Parquet dump of a topic with the
columns of Spark's Kafka source (key, value, topic, partition, offset,
timestamp, timestampType). Snapshots are bounded batch reads; streams start at
the earliest offset. Dumps may overlap, so a record (topic, partition, offset)
can appear more than once; :func:`distinct_records` keeps it once.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from catalog_ingest.schema import RECORD_KEY, TOPIC
from catalog_ingest.session import new_work_dir


def topic_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/product_topic.parquet"


def read_topic_snapshot(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """All records of a topic dump as they are (copies included).

    Decoding is CPU-bound, and a dump of few row groups is scanned by as few
    tasks. ``partitions`` deals its rows out to so many; this shuffles every
    payload, so leave it unset for dumps of many files.
    """
    df = spark.read.schema(TOPIC).parquet(path)
    return df.repartition(partitions) if partitions else df


def read_kafka_snapshot(spark: SparkSession, bootstrap_servers: str, topic: str,
                        min_partitions: int | None = None) -> DataFrame:
    """Bounded read from the earliest offsets to the offsets current at start.

    Needs the Kafka connector on the classpath; untested offline.
    """
    reader = (spark.read.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest")
              .option("endingOffsets", "latest"))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    return reader.load()


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def read_topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                      ) -> DataFrame:
    """A topic dump as a stream; new files in the folder are new records.

    ``path`` is a folder of Parquet files, or a single Parquet file, which
    is then watched inside its folder by name.
    """
    reader = spark.readStream.schema(TOPIC)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                      max_offsets_per_trigger: int | None = None,
                      positions: dict[tuple[str, int], int] | None = None) -> DataFrame:
    """Kafka topic as a stream from ``positions`` (next offset by topic and partition, as a product
    table holds them) or else the earliest offset. Connector needed; untested offline."""
    starts: dict[str, dict[str, int]] = {}
    for (name, partition), offset in (positions or {}).items():
        starts.setdefault(name, {})[str(partition)] = offset
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", json.dumps(starts) if starts else "earliest"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def distinct_records(df: DataFrame) -> DataFrame:
    """Keep each (topic, partition, offset) once.

    Rows sharing the key are copies, so whichever survives is right. Spark
    turns this into a partial (map-side) aggregation and prunes columns the
    caller does not use, so only the needed columns are shuffled.
    """
    return df.dropDuplicates(RECORD_KEY)


def distinct_payloads(df: DataFrame) -> DataFrame:
    """:func:`distinct_records` for rows that carry whole payloads.

    Keys that occur more than once are looked for first; only their rows are
    shuffled with all they hold. The others stay where they were read.
    """
    keys = f"{new_work_dir(df.sparkSession, 'repeated-keys')}/keys"
    df.groupBy(RECORD_KEY).count().where("count > 1").select(RECORD_KEY).write.parquet(keys)
    repeated = df.sparkSession.read.parquet(keys)  # of known size, so Spark can choose to broadcast it
    return df.join(repeated, RECORD_KEY, "left_anti").unionByName(
        distinct_records(df.join(repeated, RECORD_KEY, "left_semi")))


def topic_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the product topic dump in ``data_dir``, copies included.

    Callers decode first and remove copies afterwards on the columns they
    keep: copies decode identically, and deduplicating the narrow projection
    shuffles far less than deduplicating raw payloads.
    """
    return read_topic_snapshot(spark, topic_path(data_dir))
