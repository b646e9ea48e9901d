"""The quarantine table, jobs that fail on unusable records, and scans in ranges of id."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from catalog_ingest.plans import jobs
from catalog_ingest.schema import TOPIC
from catalog_ingest.sources.tables import scan_id_ranges


def _topic(spark, payloads):
    """A data folder whose topic holds ``payloads``, made up for the test."""
    folder = tempfile.mkdtemp(prefix="topic-")
    rows = [Row(key=None, value=v, topic="t", partition=0, offset=i, timestamp=None, timestampType=0)
            for i, v in enumerate(payloads)]
    spark.createDataFrame(rows, TOPIC).write.parquet(f"{folder}/product_topic.parquet")
    return folder


@pytest.mark.parametrize("bad", [b'{"id":2,"extra":1}', b'{"name":"no id"}'])
def test_loading_fails_on_an_unusable_record_unless_there_is_a_quarantine(spark, bad):
    folder = _topic(spark, [b'{"id":1}', bad])
    with pytest.raises(Exception, match="rejected record or record without id"):
        jobs.topic_to_table(spark, folder)
    assert [r.id for r in jobs.topic_to_table_with_quarantine(spark, folder).collect()] == [1]


def test_validation_fails_on_a_rejected_record_unless_it_reports(spark):
    folder = _topic(spark, [b'{"id":1}', b'null', b'[1]'])
    with pytest.raises(Exception, match="rejected record"):
        jobs.topic_validate(spark, folder)
    assert tuple(jobs.topic_validation_report(spark, folder).first()) == (3, 1, 1, 1)


def test_bounds_place_ranges_and_drop_no_row(spark):
    rows = spark.createDataFrame([(i,) for i in [None, -50, *range(100), 1000]], "id long")
    parts = scan_id_ranges(rows, 4, 0, 99).groupBy(F.spark_partition_id().alias("part")).agg(
        F.min("id"), F.max("id"), F.count("*")).collect()
    assert sorted(map(tuple, parts)) == [(0, -50, 24, 27), (1, 25, 49, 25), (2, 50, 74, 25), (3, 75, 1000, 26)]
    assert scan_id_ranges(rows, 4).count() == 103
