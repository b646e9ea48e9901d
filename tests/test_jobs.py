"""Jobs that write: exports, archives, table loads and syncs, publishing."""

from __future__ import annotations

import collections
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

import plain_decoder as rd
from catalog_ingest.operators import encode
from catalog_ingest.operators.encode import pack_struct_columns, to_relational, unpack_struct_columns
from catalog_ingest.plans import jobs
from catalog_ingest.schema import PRICE_INFO, PRODUCT, TOPIC


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def _distinct_topic(folder):
    seen = {}
    for r in pq.read_table(f"{folder}/product_topic.parquet").to_pylist():
        seen[(r["topic"], r["partition"], r["offset"])] = r
    return seen


def _write_arrival(spark, path, payloads, start):
    rows = [Row(key=None, value=v, topic="t", partition=0, offset=start + i, timestamp=None, timestampType=0)
            for i, v in enumerate(payloads)]
    spark.createDataFrame(rows, TOPIC).coalesce(1).write.mode("append").parquet(path)


def _text_key(row):
    return tuple(str(v) for v in row)


def test_export_matches_lenient_multiset(spark, folder):
    got = jobs.topic_to_json(spark, folder, cap=None).select("id", "name", "stock", "createdDate").collect()
    exp = [rd.decode_lenient(r["value"]) for r in _distinct_topic(folder).values()]
    assert sorted((tuple(r) for r in got), key=_text_key) == sorted(
        ((e["id"], e["name"], e["stock"], e["createdDate"]) for e in exp), key=_text_key)


def test_archive_lines(spark, folder):
    exp = collections.Counter()
    for r in _distinct_topic(folder).values():
        if r["value"] is not None:
            for line in r["value"].decode("utf-8", errors="replace").split("\n"):
                exp[line] += 1
    got = collections.Counter(r["line"] for r in jobs.topic_to_archive(spark, folder).collect())
    assert got == exp


def test_pack_unpack_round_trip(spark):
    df = spark.createDataFrame(
        [Row(id=1, priceInfo=Row(price=19.99, currency="USD", tax=None, shippingCost=4.25),
             manufacturer=None, details=Row(material="Wood", color=None, size="M", usage="x", originCountry="É"),
             dimensions=Row(length=1e7, width=0.1, height=-0.0, unit="cm"))],
        "id bigint, priceInfo struct<price:double,currency:string,tax:double,shippingCost:double>, "
        "manufacturer struct<name:string,address:string,contactNumber:string,email:string>, "
        "details struct<material:string,color:string,size:string,usage:string,originCountry:string>, "
        "dimensions struct<length:double,width:double,height:double,unit:string>")
    packed = pack_struct_columns(df)
    row = packed.first()
    assert row["manufacturer"] is None and '"tax":null' in row["priceInfo"]
    renamed = packed.select("id", F.col("priceInfo").alias("price_info"), "manufacturer", "details", "dimensions")
    back = unpack_struct_columns(renamed).first()
    assert back["price_info"]["price"] == 19.99 and back["price_info"]["tax"] == 0.0
    assert back["dimensions"]["length"] == 1e7 and back["manufacturer"] is None


def test_unpack_dirty_text(spark):
    # Made-up stored text: NULL, the word null, truncated JSON, an extra key, quoted number.
    texts = [None, "null", '{"price":1.0,"curr', '{"price":1,"extra":2}', ' {"price":"2.5"} ', "[1]"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id bigint, price_info string")
    out = {r["id"]: r["price_info"] for r in unpack_struct_columns(
        df, {"price_info": PRODUCT["priceInfo"].dataType}).collect()}
    assert out[0] is None and out[1] is None and out[2] is None and out[3] is None and out[5] is None
    assert out[4]["price"] == 2.5 and out[4]["currency"] is None and out[4]["tax"] == 0.0


def test_plain_struct_texts_are_read_in_one_step(spark, monkeypatch):
    fields = "array<struct<text:string,error:string>>"
    monkeypatch.setattr(encode, "read_each", lambda *_: F.raise_error(F.lit("read field by field")).cast(fields))
    texts = ['{"price":1.5,"currency":"EUR","tax":null}', '{"price":2}', "{}", "null", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, price_info string")
    found = unpack_struct_columns(rows, {"price_info": PRICE_INFO}).orderBy("id").collect()
    assert [r["price_info"] and tuple(r["price_info"]) for r in found] == [
        (1.5, "EUR", 0.0, 0.0), (2.0, None, 0.0, 0.0), (0.0, None, 0.0, 0.0), None, None]
    quoted = spark.createDataFrame([(1, '{"price":"1.5"}')], "id long, price_info string")
    with pytest.raises(Exception, match="read field by field"):
        unpack_struct_columns(quoted, {"price_info": PRICE_INFO}).collect()


def test_table_to_topic_law(spark, folder):
    msgs = jobs.table_to_topic(spark, folder)
    values = [r["value"].encode("utf-8") for r in msgs.collect()]
    assert values and all(rd.decode_strict(v)[0] == "accepted" for v in values)


def test_rekey_keeps_versions_together(spark, folder):
    out = jobs.rekey_topic(spark, folder, partitions=5).collect()
    parts = collections.defaultdict(set)
    for r in out:
        parts[r["key"]].add(r["partition"])
    assert all(len(p) == 1 for p in parts.values())


def test_relational_columns(spark, folder):
    rel = to_relational(spark.createDataFrame([], PRODUCT))
    assert [f.name for f in rel.schema.fields][:4] == ["id", "name", "description", "category"]


def test_records_per_minute(spark, folder):
    topic = _distinct_topic(folder)
    exp = collections.defaultdict(lambda: [0, 0, 0])
    for r in topic.values():
        start = r["timestamp"].replace(second=0, microsecond=0, tzinfo=None)
        exp[start][0] += 1
        exp[start][1] += len(r["value"]) if r["value"] is not None else 0
        exp[start][2] += rd.decode_strict(r["value"])[0] == "accepted"
    got = {r["window_start"]: [r["records"], r["bytes"], r["accepted"]]
           for r in jobs.records_per_minute(spark, folder).collect()}
    assert got == dict(exp)


def test_reject_rate_per_window(spark, folder):
    topic = _distinct_topic(folder)
    exp = collections.defaultdict(lambda: [0, 0, 0])
    for (t, p, o), r in topic.items():
        ts = r["timestamp"].replace(tzinfo=None)
        start = ts.replace(minute=ts.minute - ts.minute % 5, second=0, microsecond=0)
        status = rd.decode_strict(r["value"])[0]
        e = exp[(start, t, p)]
        e[0] += 1
        e[1] += status == "rejected"
        e[2] += status == "dropped"
    got = {(r["window_start"], r["topic"], r["partition"]): [r["records"], r["rejected"], r["dropped"]]
           for r in jobs.reject_rate_per_window(spark, folder).collect()}
    assert got == dict(exp)


def test_sync_restart_from_commits(spark, folder):
    topic = _distinct_topic(folder)
    ends = collections.defaultdict(int)
    for (t, p, o) in topic:
        ends[(t, p)] = max(ends[(t, p)], o + 1)
    latest = {}
    for c in pq.read_table(f"{folder}/offset_commits.parquet").to_pylist():
        if c["group_id"] == "catalog-sync" and c["topic"] == "catalog.products":
            k = (c["topic"], c["partition"])
            if k not in latest or (c["commit_time"], c["committed_offset"]) > latest[k]:
                latest[k] = (c["commit_time"], c["committed_offset"])
    start = {}
    for k, end in ends.items():
        off = latest.get(k, (None, None))[1]
        start[k] = off if off is not None and 0 <= off <= end else 0
    winners = {}
    for (t, p, o), r in topic.items():
        if o < start[(t, p)]:
            continue
        s, x = rd.decode_strict(r["value"], unknown_keys="ignore")
        if s == "accepted" and x["id"] is not None and (x["id"] not in winners or (o, p) > winners[x["id"]][0]):
            winners[x["id"]] = ((o, p), x)
    exp = {r["id"]: (r["name"], r["stock"], r["updated_date"])
           for r in pq.read_table(f"{folder}/product_rows.parquet").to_pylist()}
    for i, (_, x) in winners.items():
        exp[i] = (x["name"], x["stock"], x["updatedDate"])
    got = {r["id"]: (r["name"], r["stock"], r["updated_date"]) for r in jobs.topic_sync_restart(spark, folder).collect()}
    assert got == exp
