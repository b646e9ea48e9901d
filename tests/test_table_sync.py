"""The table sync: runs that stop and go on, interruptions, and merges that leave other parts alone."""

from __future__ import annotations

import collections
import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row

import plain_decoder
from catalog_ingest.operators.encode import unpack_struct_columns
from catalog_ingest.plans import jobs
from catalog_ingest.schema import PRIMITIVE_DEFAULTS, PRODUCT_FIELDS, TOPIC, snake_case


def _expected(folder, runs):
    """Table rows, versions and last run after applying the topic in so many shares, in plain Python."""
    topic = {(r["topic"], r["partition"], r["offset"]): r["value"]
             for r in pq.read_table(f"{folder}/product_topic.parquet").to_pylist()}
    ends = collections.Counter()
    for t, p, o in topic:
        ends[t, p] = max(ends[t, p], o + 1)
    winners, versions = {}, collections.Counter()
    for (t, p, o), value in topic.items():
        status, product = plain_decoder.decode_strict(value, unknown_keys="ignore")
        if status == "accepted" and product["id"] is not None:
            versions[product["id"]] += 1
            run = next(run for run in range(1, runs + 1) if o * runs < ends[t, p] * run)
            winners[product["id"]] = max(winners.get(product["id"], ((-1, -1),)), ((o, p), run, product), key=lambda w: w[0])
    out = {r["id"]: (r["name"], r["stock"], r["updated_date"], 0, 0)
           for r in pq.read_table(f"{folder}/product_rows.parquet").to_pylist()}
    for i, (_, run, product) in winners.items():
        out[i] = (product["name"], product["stock"], product["updatedDate"], versions[i], run)
    return out


def _state(rows):
    found = rows.select("id", "name", "stock", "updated_date", "versions", "last_run").collect()
    state = {r["id"]: tuple(r)[1:] for r in found}
    assert len(state) == len(found)
    return state


def _messages(spark, path, first, ids):
    rows = [Row(key=None, value=json.dumps({"id": i, "name": f"{first}"}).encode(), topic="t", partition=0,
                offset=first + n, timestamp=None, timestampType=0) for n, i in enumerate(ids)]
    spark.createDataFrame(rows, TOPIC).coalesce(1).write.mode("append").parquet(path)


@pytest.mark.parametrize("name, max_records", [("sf0.001", 100), ("odd", 10_000_000)])
def test_fields_left_out_keep_their_value(spark, sf001, odd_dir, name, max_records):
    folder = {"sf0.001": sf001, "odd": odd_dir}[name]
    columns = {snake_case(field): field for field in PRODUCT_FIELDS if field not in ("id", "attributes")}
    topic = {(r["offset"], r["partition"]): r["value"] for r in pq.read_table(f"{folder}/product_topic.parquet").to_pylist()}
    stored = {r["id"]: r for r in unpack_struct_columns(spark.read.parquet(f"{folder}/product_rows.parquet")).collect()}
    want = {i: ({c: r[c] for c in columns}, []) for i, r in stored.items()}
    blank = {c: PRIMITIVE_DEFAULTS.get(c) for c in columns}
    for place in sorted(topic):
        status, product = plain_decoder.decode_strict(topic[place], unknown_keys="ignore")
        if status == "accepted" and product["id"] is not None:
            keys, _ = json.JSONDecoder().raw_decode(topic[place].decode("utf-8-sig").lstrip())
            row = dict(want.get(product["id"], (blank, []))[0])
            row |= {c: product[field] for c, field in columns.items() if field in keys}
            want[product["id"]] = (row, [c for c, field in columns.items() if field not in keys])
    rows = jobs.sync_partial_updates(spark, folder, max_records).collect()
    assert len(rows) == len(want) and any(kept for _, kept in want.values())
    for r in rows:
        row, kept = want[r["id"]]
        plain = r.asDict(recursive=True)
        assert r["kept"] == kept
        assert {c: plain[c] for c in columns} == {c: v.asDict() if isinstance(v, Row) else v for c, v in row.items()}
