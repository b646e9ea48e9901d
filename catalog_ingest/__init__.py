"""Spark jobs for ingesting nested product catalog records.

The package reads product messages from a topic (Kafka, or a Parquet dump of a
topic with the same columns), decodes their JSON payloads leniently or
strictly, maps them to a relational product table, and delivers them to JSON
files, raw text archives or tables as snapshots, incremental runs or upserts.
It also carries the monitoring and catalog reports built on those records.

Layout:
    schema      the product record, its relational form and the topic envelope
    sources     topic, product table, offset commit log and archive readers
    functions   column expressions (payload text, JSON leaves, dates, codes)
    operators   DataFrame -> DataFrame transforms and reports
    sinks       writers for topics, files and tables
    streaming   incremental and continuous jobs and windowed monitors
    plans       named jobs and queries over a data folder
"""

__all__ = ["schema"]
