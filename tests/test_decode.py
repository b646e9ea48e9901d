"""Strict and lenient decoding against the plain-Python decoder."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row

import plain_decoder as rd
from catalog_ingest.operators.decode import decode_lenient, decode_strict
from catalog_ingest.schema import TOPIC
from catalog_ingest.sources.topic import read_topic_snapshot, topic_path

# Worked payloads: the golden message, its ISO-date twin, and dirty cases.
GOLDEN = (b'{"id":7,"name":"Oak Desk","description":"A plain desk.","category":"Home",'
          b'"tags":["Wood","teal","SAVE10"],"createdDate":[2024,12,25],"updatedDate":[2025,1,1],'
          b'"priceInfo":{"price":19.99,"currency":"USD","tax":1.5,"shippingCost":4.25},'
          b'"manufacturer":{"name":"Example Co","address":"1 Main St","contactNumber":"555-0107",'
          b'"email":"m7@example.com"},"details":{"material":"Wood","color":"teal","size":"M",'
          b'"usage":"office","originCountry":"Chile"},"available":true,"stock":259,"weight":12.5,'
          b'"dimensions":{"length":90.0,"width":45.0,"height":72.5,"unit":"cm"},"ratings":[4.5,3.25],'
          b'"attributes":null,"images":["https://example.com/7/a.png","https://example.com/7/b.png"],'
          b'"barcode":"0000000000079","sku":"B000000007","expiryDate":[2025,2,19],"discount":10.0}')
CASES = [
    GOLDEN,
    GOLDEN.replace(b'"createdDate":[2024,12,25]', b'"createdDate":"2024-12-25"'),
    b'{}', b'{"id":1,"stock":null}', b'{"id":1,"priceInfo":{}}', b'{"id":1,"extra":1}',
    b'{"id":1,"priceInfo":{"extra":1}}', b'{"ID":1}', b'{"id":"7","stock":1}', b'{"id":1,"stock":1.9}',
    b'{"id":1,"stock":-2.7}', b'{"id":1,"stock":3000000000}', b'{"id":1,"createdDate":"2025-01-02"}',
    b'{"id":1,"createdDate":[2025,1,2],"stock":3}', b'{"id":1,"createdDate":20090}',
    b'{"id":1,"createdDate":[2025,2,30]}', b'{"id":1,"createdDate":"2025-02-30"}',
    b'{"id":1,"createdDate":"2025/01/02"}', b'{"id":1,"tags":"a"}',
    b'{"id":1,"tags":[],"ratings":[null]}', b'{"id":1,"id":2}', b'{"id":1} x', b'{"id":1,"stock":',
    b'[{"id":1}]', b'null', b'', None, b'\xef\xbb\xbf{"id":3}', b'{"id":4,"name":"bad \xff byte"}',
    b'{\n  "id": 5,\n  "stock": 2\n}', b'  {"id":9}', b'{"id":1,"name":"tab\tinside"}', b'"just text"',
    b'{"id":1,"available":"true"}', b'{"id":1,"weight":"2.5","discount":"x"}',
    b'{"id":1,"attributes":{"k":"v","n":null}}', b'{"id":1,"attributes":{"k":1}}',
    b'{"id":1,"priceInfo":{"price":"3","currency":null}}', b'{"id":null,"name":"no id"}',
    b'{"id":1,"ratings":[1,"2.5",null]}', b'{"id":1,"dimensions":"flat"}',
]


def _frame(spark, payloads):
    rows = [Row(key=None, value=v, topic="t", partition=0, offset=i, timestamp=None, timestampType=0)
            for i, v in enumerate(payloads)]
    return spark.createDataFrame(rows, TOPIC)


def _compare_strict(spark, payloads, unknown_keys="reject"):
    got = {r["offset"]: r for r in decode_strict(_frame(spark, payloads), unknown_keys=unknown_keys).collect()}
    for i, v in enumerate(payloads):
        status, x = rd.decode_strict(v, unknown_keys=unknown_keys)
        g = got[i]
        assert g["status"] == status, (v, g["status"], g["reason"], status, x)
        if status == "rejected":
            assert g["reason"] == x, (v, g["reason"], x)
        if status == "accepted":
            d = g.asDict(recursive=True)
            for f in rd.TOP_FIELDS:
                assert d[f] == x[f], (v, f, d[f], x[f])


def test_strict_worked_cases(spark):
    _compare_strict(spark, CASES)


def test_strict_ignore_unknown_worked_cases(spark):
    _compare_strict(spark, CASES, unknown_keys="ignore")


def test_lenient_worked_cases(spark):
    got = {r["offset"]: r.asDict(recursive=True) for r in decode_lenient(_frame(spark, CASES)).collect()}
    for i, v in enumerate(CASES):
        exp = rd.decode_lenient(v)
        for f in rd.TOP_FIELDS:
            assert got[i][f] == exp[f], (v, f, got[i][f], exp[f])


def test_golden_and_iso_twin_decode_alike(spark):
    rows = decode_strict(_frame(spark, CASES[:2])).orderBy("offset").collect()
    a, b = (r.asDict(recursive=True) for r in rows)
    for k in ("offset",):
        a.pop(k), b.pop(k)
    a.pop("value"), b.pop("value")
    assert a == b


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_table_matches_brute_force(spark, folder):
    path = topic_path(os.path.join(os.environ["TEST_DATA_DIR"], folder))
    raw = pq.read_table(path).to_pylist()
    values = {(r["partition"], r["offset"]): r["value"] for r in raw}
    strict = decode_strict(read_topic_snapshot(spark, path)).collect()
    for r in strict:
        status, x = rd.decode_strict(values[(r["partition"], r["offset"])])
        assert r["status"] == status
        if status == "rejected":
            assert r["reason"] == x
        if status == "accepted":
            d = r.asDict(recursive=True)
            assert all(d[f] == x[f] for f in rd.TOP_FIELDS)
    lenient = decode_lenient(read_topic_snapshot(spark, path)).collect()
    for r in lenient:
        exp = rd.decode_lenient(values[(r["partition"], r["offset"])])
        d = r.asDict(recursive=True)
        assert all(d[f] == exp[f] for f in rd.TOP_FIELDS)


def test_filter_does_not_parse_twice(spark):
    df = decode_strict(_frame(spark, CASES)).where("status = 'accepted' AND id > 0")
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1
