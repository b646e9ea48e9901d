"""Content of catalog reports, against plain Python over the decoded topic."""

from __future__ import annotations

import collections
import math
import os

import pyarrow.parquet as pq
import pytest
import regex

import plain_decoder
from catalog_ingest.plans import jobs, reports


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def topic(folder):
    return {(r["topic"], r["partition"], r["offset"]): r
            for r in pq.read_table(f"{folder}/product_topic.parquet").to_pylist()}


@pytest.fixture(scope="module")
def versions(topic):
    out = []
    for (_, partition, offset), record in topic.items():
        status, product = plain_decoder.decode_strict(record["value"], unknown_keys="ignore")
        if status == "accepted" and product["id"] is not None:
            out.append(((record["timestamp"], partition, offset), product))
    return sorted(out, key=lambda v: v[0])


def _latest(versions):
    newest = {}
    for (_, partition, offset), product in versions:
        newest[product["id"]] = max(newest.get(product["id"], ((-1, -1), None)), ((offset, partition), product),
                                    key=lambda v: v[0])
    return {id: product for id, (_, product) in newest.items()}


def test_daily_stock_history(spark, folder, versions):
    expected = {}
    for day in {time.date() for (time, *_), _ in versions}:
        state = {product["id"]: product for (time, *_), product in versions if time.date() <= day}
        for product in state.values():
            if product["category"] is not None:
                sums = expected.setdefault((day, product["category"].strip().lower()), [0, 0, 0])
                sums[0] += 1
                sums[1] += product["available"]
                sums[2] += product["stock"]
    rows = reports.daily_stock_history(spark, folder).collect()
    assert len(rows) == len(expected) > 0
    assert {(r[0], r[1]): list(r[2:]) for r in rows} == expected


def test_search_index(spark, folder, versions):
    current = _latest(versions)
    counts = {id: collections.Counter(
        term.lower() for text in [p["name"], p["description"], p["category"], *(p["tags"] or [])] if text is not None
        for term in regex.findall(r"[\p{L}\p{M}\p{Nd}]+", text)) for id, p in current.items()}
    having = collections.Counter(term for found in counts.values() for term in found)
    rows = jobs.catalog_search_index(spark, folder).collect()
    assert {(r.term, r.id): (r.occurrences, r.products) for r in rows} == {
        (term, id): (n, having[term]) for id, found in counts.items() for term, n in found.items()}
    assert len(rows) == sum(map(len, counts.values()))
    assert all(math.isclose(r.weight, r.occurrences * math.log(len(current) / r.products), abs_tol=1e-9) for r in rows)


def test_payload_texts(spark, folder, topic):
    rows = reports.payload_text(spark, folder).collect()
    expected = {key: r["value"] if r["value"] is None else r["value"].decode("utf-8", "replace") for key, r in topic.items()}
    assert len(rows) == len(expected) and {tuple(r[:3]): r.value_text for r in rows} == expected


def test_version_counts(spark, folder, versions):
    seen = collections.defaultdict(list)
    for (time, partition, _), product in versions:
        seen[product["id"]].append((time, partition))
    got = {r.id: (r.versions, r.partitions) for r in reports.version_counts(spark, folder).collect()}
    assert got == {id: (len(all_), len({p for _, p in all_})) for id, all_ in seen.items()}


def test_category_stock_summary(spark, folder, versions):
    expected = collections.Counter(p["category"].strip().lower() for p in _latest(versions).values() if p["category"] is not None)
    assert {r.category: r.products for r in reports.category_stock_summary(spark, folder).collect()} == expected


def test_tags_exploded(spark, folder, versions):
    expected = sum(len(p["tags"]) for p in _latest(versions).values() if p["tags"])
    assert reports.tags_exploded(spark, folder).count() == expected
