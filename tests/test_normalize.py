"""Loading a topic with generated products, and publishing a clean copy of a topic."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import plain_decoder
from catalog_ingest.plans import jobs
from catalog_ingest.schema import PRODUCT_FIELDS
from catalog_ingest.session import new_work_dir


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_clean_copy_reads_like_the_topic(spark, sf001, odd_dir, name):
    folder = {"sf0.001": sf001, "odd": odd_dir}[name]
    source = {(r["topic"], r["partition"], r["offset"]): r["value"]
              for r in pq.read_table(f"{folder}/product_topic.parquet").to_pylist()}
    expected = {}
    for key, value in source.items():
        status, found = plain_decoder.decode_strict(value, unknown_keys="ignore")
        if status == "accepted" and found["id"] is not None:
            expected[key] = ("clean", None, found["id"], found)
        elif status != "dropped":
            expected[key] = ("dead_letter", found if status == "rejected" else "null_id", None, value)
    work = new_work_dir(spark, "normalize-test")
    rows = jobs.normalize_topic(spark, folder, work).collect()
    assert len(rows) == len(expected)
    for row in rows:
        target, reason, id, content = expected[row["topic"], row["partition"], row["offset"]]
        value = row["value"] if row["value"] is None else bytes(row["value"])
        assert (row["target"], row["reason"], row["id"]) == (target, reason, id)
        if target == "clean":
            assert list(json.loads(value)) == PRODUCT_FIELDS
            assert plain_decoder.decode_strict(value) == ("accepted", content)
        else:
            assert value == content
    for target in ("clean", "dead_letter"):
        published = spark.read.parquet(f"{work}/{target}")
        assert published.count() == sum(e[0] == target for e in expected.values())
    assert {bytes(r.key).decode() for r in published.select("key").distinct().collect()} == {
        e[1] for e in expected.values() if e[1]}


def test_normalizing_again_changes_nothing(spark, sf001):
    work = new_work_dir(spark, "normalize-test")
    jobs.normalize_topic(spark, sf001, f"{work}/first")
    spark.read.parquet(f"{work}/first/clean").write.parquet(f"{work}/data/product_topic.parquet")
    again = jobs.normalize_topic(spark, f"{work}/data", f"{work}/second")
    assert again.where("target <> 'clean'").count() == 0
    first, second = (sorted(bytes(r.value) for r in spark.read.parquet(f"{work}/{run}/clean").collect())
                     for run in ("first", "second"))
    assert first == second


def test_loading_twice_appends_the_same_ids(spark, sf001):
    work = new_work_dir(spark, "load-test")
    n = pq.read_table(f"{sf001}/product_rows.parquet").num_rows
    rows = jobs.loaded_messages(spark, sf001, work).collect()
    assert sorted(r["id"] for r in rows) == list(range(n))
    assert all(r["milestone"] == (r["id"] % 100_000 == 0) and r["key"] is None for r in rows)
    for row in rows:
        status, product = plain_decoder.decode_strict(row["value"].encode())
        assert status == "accepted" and list(json.loads(row["value"])) == PRODUCT_FIELDS
        assert [name for name in PRODUCT_FIELDS if product[name] is None] == ["attributes"]
    again = jobs.loaded_messages(spark, sf001, work)
    assert again.groupBy("id").count().where(F.col("count") != 2).count() == 0 and again.count() == 2 * n
