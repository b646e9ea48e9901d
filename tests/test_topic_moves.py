"""Migrated and masked topics, undone loads, delivery delays and inferred schemas, against plain Python."""

from __future__ import annotations

import collections
import datetime as dt
import hashlib
import hmac
import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import plain_decoder
from catalog_ingest.functions.text import hmac_sha256_hex
from catalog_ingest.operators.inference import infer_schema
from catalog_ingest.plans import jobs, reports
from catalog_ingest.schema import TOPIC
from catalog_ingest.session import new_work_dir


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, sf001, odd_dir):
    return {"sf0.001": sf001, "odd": odd_dir}[request.param]


def _records(folder, table="product_topic"):
    return {(r["topic"], r["partition"], r["offset"]): r for r in pq.read_table(f"{folder}/{table}.parquet").to_pylist()}


def _accepted(records):
    found = {key: plain_decoder.decode_strict(r["value"], unknown_keys="ignore") for key, r in records.items()}
    return {key: product for key, (status, product) in found.items() if status == "accepted"}


def test_groups_go_on_where_they_stopped(spark, folder):
    source = _records(folder)
    usable = {key for key, product in _accepted(source).items() if product["id"] is not None}
    work = new_work_dir(spark, "migrate-test")
    rows = jobs.migrate_topic(spark, folder, work).collect()
    starts = {(r["group_id"], r["topic"], r["partition"]): r["start_offset"]
              for r in reports.restart_positions(spark, folder).collect()}
    new = collections.defaultdict(dict)
    for r in spark.read.parquet(f"{work}/topic").collect():
        new[r["topic"], r["partition"]][r["offset"]] = bytes(r["value"])
    assert len(rows) == len(starts)
    for r in rows:
        key = (r["topic"], r["partition"])
        old = starts[r["group_id"], *key]
        left = [source[k]["value"] for k in sorted(usable) if k[:2] == key and k[2] >= old]
        moved = new[f"{key[0]}.migrated", key[1]]
        assert r["old_start"] == old and r["pending"] == len(left)
        assert [moved[o] for o in range(r["new_start"], len(moved))] == left
    assert spark.read.parquet(f"{work}/commits").count() == len(rows)


def test_masked_contacts(spark, folder):
    source = _accepted(_records(folder))
    work = new_work_dir(spark, "masked-test")
    rows = jobs.masked_topic_copy(spark, folder, "made-up secret", work).collect()
    assert {(r["topic"], r["partition"], r["offset"]) for r in rows} == set(source) and len(rows) == len(source)
    pairs = collections.defaultdict(set)
    for r in rows:
        want = dict(source[r["topic"], r["partition"], r["offset"]])
        status, got = plain_decoder.decode_strict(r["value"].encode())
        assert status == "accepted"
        for field, column in (("address", "address"), ("contactNumber", "contact_number"), ("email", "email")):
            old, stand_in = ((p["manufacturer"] or {}).get(field) for p in (want, got))
            assert stand_in == r[column] and (old is None) == (stand_in is None)
            pairs[field].add((old, stand_in))
        hide = {"address": None, "contactNumber": None, "email": None}
        assert {**got, "manufacturer": got["manufacturer"] and {**got["manufacturer"], **hide}} == {
            **want, "manufacturer": want["manufacturer"] and {**want["manufacturer"], **hide}}
    for found in pairs.values():
        old, new = zip(*found)
        assert len(set(old)) == len(set(new)) == len(found) and not (set(old) & set(new)) - {None}
    assert spark.read.parquet(f"{work}/topic").count() == len(rows)


def test_keyed_hash(spark):
    for secret in ("s", "é" * 50):
        row = spark.createDataFrame([("täxt",)], "t string").select(hmac_sha256_hex(F.col("t"), secret)).first()
        assert row[0] == hmac.new(secret.encode(), "täxt".encode(), hashlib.sha256).hexdigest()


def test_undone_load_equals_a_sync_without_it(spark, folder):
    work = new_work_dir(spark, "undo-test")
    utc = dt.timezone.utc
    times = sorted(r["timestamp"].astimezone(utc) for r in _records(folder).values())
    start, end = times[len(times) // 3], times[-1] + dt.timedelta(seconds=1)
    rows = jobs.undo_bad_load(spark, folder, start.isoformat(), end.isoformat(), f"{work}/undo").collect()
    good = spark.read.schema(TOPIC).parquet(f"{folder}/product_topic.parquet").where(
        F.col("timestamp") < F.lit(start.isoformat()).cast("timestamp"))
    good.write.parquet(f"{work}/data/product_topic.parquet")
    spark.read.parquet(f"{folder}/product_rows.parquet").write.parquet(f"{work}/data/product_rows.parquet")
    want = {str(r) for r in jobs.topic_sync_table(spark, f"{work}/data").collect()}
    assert {str(r) for r in jobs.ProductTable(spark, f"{work}/undo/table").read().collect()} == want
    assert len({r["id"] for r in rows}) == len(rows) > 0
    assert all((r["offset"] is not None) == (r["action"] == "version") for r in rows)
    assert all(r["stock"] is None for r in rows if r["action"] == "deleted")


def test_delays_equal_plain_computation(spark, folder):
    records = _records(folder)
    commits = pq.read_table(f"{folder}/offset_commits.parquet").to_pylist()
    got = {(r["group_id"], r["topic"], r["partition"]): r for r in reports.delivery_delay(spark, folder).collect()}
    lags = reports.consumer_lag(spark, folder).collect()
    assert len(got) == len(lags)
    for lag in lags:
        of = (lag["group_id"], lag["topic"], lag["partition"])
        valid = sorted((c["commit_time"], c["committed_offset"]) for c in commits
                       if (c["group_id"], c["topic"], c["partition"]) == of and 0 <= c["committed_offset"] <= lag["end_offset"])
        delays, waiting = [], 0
        for (topic, partition, offset), r in records.items():
            if (topic, partition) == of[1:]:
                time = next((t for t, committed in valid if committed > offset), None)
                if time is None:
                    waiting += 1
                else:
                    delays.append(max(0.0, (time - r["timestamp"]).total_seconds()))
        delays.sort()
        row, n = got[of], len(delays)
        assert (row["delivered"], row["waiting"]) == (n, waiting)
        want = [delays[-(-n * 50 // 100) - 1], delays[-(-n * 95 // 100) - 1], delays[-1]] if n else [None] * 3
        assert [row["median_seconds"], row["p95_seconds"], row["max_seconds"]] == pytest.approx(want)


def test_paths_of_unknown_payloads(spark, sf001):
    payloads = ['{"a":1,"b":{"c":[1,2.0,null]},"b.c":"x","a ":1e2}', '﻿{"a":null,"a":[{"d":true},{"d":{}}]}', "[1]", "null",
                "", None, '{"a":1} x', '{"\\ud800":' + "9" * 30 + "}", "{}"]
    rows = [(None, None if p is None else p.encode(), "t", 0, i, None, 0) for i, p in enumerate(payloads)]
    got = {r["path"]: (r["records"], r["kinds"]) for r in infer_schema(spark.createDataFrame(rows * 2, TOPIC)).collect()}
    assert got == {"a": (3, ["array", "integer"]), "b": (1, ["object"]), "b.c": (1, ["array", "string"]),
                   "b.c[]": (1, ["integer", "null", "number"]), "a ": (1, ["number"]), "a[]": (1, ["object"]),
                   "a[].d": (1, ["boolean", "object"]), "?": (1, ["integer"])}
    paths = {r["path"]: r["records"] for r in reports.infer_topic_schema(spark, sf001).collect()}
    readable = [json.loads(r["value"]) for r in _records(sf001, "supplier_topic").values()
                if plain_decoder.decode_strict(r["value"], unknown_keys="ignore")[0] == "accepted"]
    assert all(paths[key] >= sum(key in p for p in readable) for key in ("id", "name", "tags"))
