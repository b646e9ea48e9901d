"""Reports checked against DuckDB SQL or brute-force Python on whole small tables."""

from __future__ import annotations

import collections
import math
import os

import duckdb
import pyarrow.parquet as pq
import pytest

import plain_decoder as rd
from catalog_ingest.operators.archive import REPLAY_DUPLICATES_SQL
from catalog_ingest.operators.offsets import (COMMITTED_POSITIONS_SQL, CONSUMER_LAG_SQL, OFFSET_GAPS_SQL,
                                              PARTITION_THROUGHPUT_SQL, RESTART_POSITIONS_SQL)
from catalog_ingest.operators.quality import null_profile_sql
from catalog_ingest.plans import jobs, reports
from catalog_ingest.schema import RELATIONAL

TABLES = ["product_topic", "product_rows", "offset_commits", "archive_lines"]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted(tuple(_norm(x) for x in r) for r in rows)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name,sql", [
    ("partition_throughput", PARTITION_THROUGHPUT_SQL), ("offset_gaps", OFFSET_GAPS_SQL),
    ("consumer_lag", CONSUMER_LAG_SQL), ("restart_positions", RESTART_POSITIONS_SQL),
    ("archive_replay_duplicates", REPLAY_DUPLICATES_SQL), ("null_profile", null_profile_sql(RELATIONAL)),
])
def test_against_sql(spark, folder, duck, name, sql):
    got = getattr(reports, name)(spark, folder).collect()
    assert _rows(got) == _rows(duck.execute(sql).fetchall())


def test_committed_positions_against_sql(spark, folder, duck):
    got = jobs.committed_positions_after_drain(spark, folder).collect()
    assert _rows(got) == _rows(duck.execute(COMMITTED_POSITIONS_SQL).fetchall())


def _versions(folder):
    """Brute force: distinct accepted versions with an id (unknown keys ignored)."""
    seen = {}
    for r in pq.read_table(f"{folder}/product_topic.parquet").to_pylist():
        seen[(r["topic"], r["partition"], r["offset"])] = r
    out = []
    for key, r in seen.items():
        status, rec = rd.decode_strict(r["value"], unknown_keys="ignore")
        if status == "accepted" and rec["id"] is not None:
            out.append((key, r, rec))
    return out


def test_latest_versions_and_counts(spark, folder):
    vs = _versions(folder)
    best, counts = {}, collections.Counter()
    for (t, p, o), r, rec in vs:
        counts[rec["id"]] += 1
        if rec["id"] not in best or (o, p) > best[rec["id"]]:
            best[rec["id"]] = (o, p)
    got = {r["id"]: r for r in reports.latest_product_versions(spark, folder).collect()}
    assert set(got) == set(best)
    for i, (o, p) in best.items():
        assert (got[i]["offset"], got[i]["partition"], got[i]["versions"]) == (o, p, counts[i])
    top = reports.hot_products_topk(spark, folder, 3).collect()
    exp = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
    assert [(r["rank"], r["id"], r["versions"]) for r in top] == [(i + 1, k, v) for i, (k, v) in enumerate(exp)]


def test_version_history_and_price_changes(spark, folder):
    vs = _versions(folder)
    by_id = collections.defaultdict(list)
    for (t, p, o), r, rec in vs:
        by_id[rec["id"]].append((r["timestamp"], p, o, rec))
    hist, changes = set(), set()
    for i, items in by_id.items():
        items.sort(key=lambda x: x[:3])
        for n, (ts, p, o, rec) in enumerate(items):
            nxt = items[n + 1][0] if n + 1 < len(items) else None
            hist.add((i, n + 1, p, o, _norm(ts), _norm(nxt), nxt is None))
            if n:
                prev = items[n - 1][3]
                pp = (prev["priceInfo"] or {}).get("price"), (prev["priceInfo"] or {}).get("currency")
                cp = (rec["priceInfo"] or {}).get("price"), (rec["priceInfo"] or {}).get("currency")
                if pp != cp:
                    changes.add((i, p, o, pp[0], cp[0]))
    got = {(r["id"], r["version_no"], r["partition"], r["offset"], _norm(r["valid_from"]),
            _norm(r["valid_to"]), r["is_current"]) for r in reports.product_version_history(spark, folder).collect()}
    assert got == hist
    got_changes = {(r["id"], r["partition"], r["offset"], r["old_price"], r["new_price"])
                   for r in reports.price_change_log(spark, folder).collect()}
    assert got_changes == changes


def test_id_gaps(spark, folder):
    ids = sorted({rec["id"] for _, _, rec in _versions(folder)})
    exp = {(a + 1, b - 1, b - a - 1) for a, b in zip(ids, ids[1:]) if b > a + 1}
    got = {tuple(r) for r in reports.id_gap_ranges(spark, folder).collect()}
    assert got == exp


def test_late_records(spark, folder):
    seen = {}
    for r in pq.read_table(f"{folder}/product_topic.parquet").to_pylist():
        seen[(r["topic"], r["partition"], r["offset"])] = r["timestamp"]
    exp = set()
    by_part = collections.defaultdict(list)
    for (t, p, o), ts in seen.items():
        by_part[(t, p)].append((o, ts))
    for (t, p), items in by_part.items():
        items.sort()
        mx = None
        for o, ts in items:
            if mx is not None and (mx - ts).total_seconds() > 600:
                exp.add((p, o))
            mx = ts if mx is None else max(mx, ts)
    got = {(r["partition"], r["offset"]) for r in reports.late_records(spark, folder).collect()}
    assert got == exp


def test_multiline_repair(spark, folder):
    lines = pq.read_table(f"{folder}/archive_lines.parquet").to_pylist()
    files = collections.defaultdict(list)
    for r in lines:
        files[r["file_path"]].append((r["line_number"], r["line"]))
    exp = set()
    for f, items in files.items():
        items.sort()
        i = 0
        while i < len(items):
            n, text = items[i]
            if text == "{":
                close = next((j for j in range(i + 1, len(items)) if items[j][1] == "}"), None)
                if close is not None:
                    exp.add((f, n, items[close][0], "\n".join(t for _, t in items[i:close + 1])))
                    i = close + 1
                    continue
            exp.add((f, n, n, text))
            i += 1
    got = {tuple(r) for r in reports.archive_multiline_repair(spark, folder).collect()}
    assert got == exp


def test_validate_counts(spark, folder):
    c = collections.Counter()
    seen = {}
    for r in pq.read_table(f"{folder}/product_topic.parquet").to_pylist():
        seen[(r["topic"], r["partition"], r["offset"])] = r["value"]
    for v in seen.values():
        c[rd.decode_strict(v)[0]] += 1
    row = jobs.topic_validation_report(spark, folder).first()
    assert (row["records"], row["accepted"], row["dropped"], row["rejected"]) == (
        len(seen), c["accepted"], c["dropped"], c["rejected"])


def test_shared_decoding_policies(spark, folder):
    seen = {}
    for r in pq.read_table(f"{folder}/product_topic.parquet").to_pylist():
        seen[(r["topic"], r["partition"], r["offset"])] = r["value"]
    reject = {k: rd.decode_strict(v) for k, v in seen.items()}
    ignore = {k: rd.decode_strict(v, unknown_keys="ignore") for k, v in seen.items()}
    strict = {(r["topic"], r["partition"], r["offset"]): r.asDict(recursive=True)
              for r in reports.parse_strict(spark, folder).collect()}
    assert set(strict) == {k for k, (s, _) in reject.items() if s == "accepted"}
    for k, row in strict.items():
        assert all(row[f] == reject[k][1][f] for f in rd.TOP_FIELDS)
    quarantined = {(r["topic"], r["partition"], r["offset"]): r["reason"]
                   for r in jobs.quarantine_rejected(spark, folder).collect()}
    assert quarantined == {k: x for k, (s, x) in reject.items() if s == "rejected"}
    replay = {(r["topic"], r["partition"], r["offset"]) for r in jobs.quarantine_replay(spark, folder).collect()}
    assert replay == {k for k in seen if reject[k][0] == "rejected" and ignore[k][0] == "accepted"}
    ids = {(r["topic"], r["partition"], r["offset"]) for r in reports.parse_strict_ignore_unknown(spark, folder).collect()}
    assert ids == {k for k, (s, _) in ignore.items() if s == "accepted"}


def test_reconcile_sides(spark, folder):
    topic_ids = {rec["id"] for _, _, rec in _versions(folder)}
    table_ids = {r["id"] for r in pq.read_table(f"{folder}/product_rows.parquet").to_pylist()}
    got = collections.defaultdict(set)
    for r in reports.table_topic_reconcile(spark, folder).collect():
        got[r["status"]].add(r["id"])
        assert (r["status"] == "differs") == (len(r["changed"]) > 0)
    assert got["table_only"] == table_ids - topic_ids
    assert got["topic_only"] == topic_ids - table_ids
    assert got["same"] | got["differs"] == table_ids & topic_ids
    log = {r["id"]: r["action"] for r in reports.sync_changelog(spark, folder).collect()}
    assert log == {i: ("update" if i in table_ids else "insert") for i in topic_ids}
