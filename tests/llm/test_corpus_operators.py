"""Operators that compare documents, against brute-force versions on small made-up rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from catalog_ingest.llm.components import connected_components
from catalog_ingest.llm.decontaminate import find_benchmark_items, remove_contaminated
from catalog_ingest.llm.line_dedup import remove_repeated_lines
from catalog_ingest.llm.near_duplicates import (RARITY_BUCKETS, _pivot_pairs, near_duplicate_groups,
                                                 rarest_shingles)
from catalog_ingest.llm.repeated_passages import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _shingles(text, n):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def _roots(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def _copies(draw, base, edits):
    words = list(base)
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"w{draw.randrange(10 ** 6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: groups of copies with more and less edits, among them a large one, and odd texts."""
    draw = random.Random(5)
    out = []
    for size in (120, 9, 2, 1, 1, 1):
        base = [f"w{draw.randrange(3000)}" for _ in range(150)]
        out += [_copies(draw, base, draw.randrange(0, 14)) for _ in range(size)]
    out += [out[0]] * 5 + [out[0].upper(), None, "", " \n", "one", "ONE", "one two", "É é", "é É"]
    return out


def test_near_duplicates_equal_brute_force(spark, texts):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts, 3)], "doc_id long, text string, u string, band int")
    rows = {r.doc_id: r for r in near_duplicate_groups(docs, words=2).collect()}
    sets = {i: _shingles(t, 2) for i, t in enumerate(texts, 3)}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and
             100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and sets[b]]
    roots = _roots(sets, links)
    assert {i: r.component_id for i, r in rows.items()} == roots
    assert {i: r.n_shingles for i, r in rows.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows.values())


def test_near_duplicates_of_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (4, "a b c"), (4, "a b c"), (7, "a b c")],
                                 "doc_id long, text string")
    rows = sorted(map(tuple, near_duplicate_groups(docs).select("doc_id", "component_id", "kept").collect()), key=str)
    assert rows == [(4, 4, True), (4, 4, True), (7, 4, False), (None, None, True), (None, None, True)]
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 100), (200, 199), (199, 200), (201, 199), (None, 3)]
    rows = connected_components(spark.createDataFrame(links, "u long, v long")).collect()
    assert {r.node: r.root for r in rows} == {**{i: 0 for i in range(61)}, 199: 199, 200: 199, 201: 199}
    assert len(rows) == 64


def test_repeated_lines_equal_brute_force(spark):
    draw = random.Random(6)
    texts = ["\n".join(draw.choices("abcd", k=draw.randrange(0, 9))) for _ in range(120)] + [None, "", "\n\n\n\n\n"]
    seen, want = set(), []
    for text in texts:
        lines = (text or "").split("\n")
        gone = set()
        for i in range(len(lines) - 2):
            run = tuple(lines[i:i + 3])
            if text is not None and run in seen:
                gone |= {i, i + 1, i + 2}
            seen.add(run) if text is not None else None
        want.append(text if not gone else "\n".join(x for i, x in enumerate(lines) if i not in gone))
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    rows = remove_repeated_lines(docs).orderBy("doc_id").collect()
    assert [r.text for r in rows] == want
    assert remove_repeated_lines(docs.limit(0)).count() == 0


def test_repeated_lines_of_rows_without_or_with_the_same_id(spark):
    docs = spark.createDataFrame([(None, "a\nb\nc"), (1, "a\nb\nc"), (1, "a\nb\nc"), (2, "x\na\nb\nc")], "doc_id long, text string")
    rows = sorted((str(r.doc_id), r.text) for r in remove_repeated_lines(docs).collect())
    assert rows == [("1", "a\nb\nc"), ("1", "a\nb\nc"), ("2", "x"), ("None", "a\nb\nc")]


def test_very_long_text_of_repeated_lines(spark):
    long = "\n".join(f"line {i % 50_000}" for i in range(100_000))
    docs = spark.createDataFrame([(1, long, "own", 5), (2, long + "\nend", "own", 6)], "doc_id long, text string, _id string, _lines int")
    rows = remove_repeated_lines(docs).orderBy("doc_id").collect()
    assert [r.text for r in rows] == ["\n".join(long.split("\n")[:50_000]), "end"]
    assert [(r["_id"], r["_lines"], r.n_removed_lines) for r in rows] == [("own", 5, 50_000), ("own", 6, 100_000)]


def test_benchmark_items_equal_brute_force(spark):
    draw = random.Random(7)

    def words(n):
        return [f"w{draw.randrange(400)}" for _ in range(n)]

    items = [" ".join(words(n)) for n in (5, 6, 9, 17, 30, 33, 64, 80)] + ["two words", "", None]
    docs = []
    for i in range(200):
        item = (items[i % 8]).split()
        for _ in range(i % 4):
            item[draw.randrange(len(item))] = "changed"
        docs.append(" ".join(words(draw.randrange(200)) + (item if i % 3 else []) + words(draw.randrange(200))).upper())
    docs += ["Two  Words", "two words more", None, ""]
    sizes = [min(5, len((t or "").split())) for t in items]  # a short item is looked for as a whole
    sets = [_shingles(t, 5) for t in items]
    want = {(d, i) for d, t in enumerate(docs) for i, s in enumerate(sets)
            if s and 100 * len(s & _shingles(t, sizes[i])) >= 80 * len(s)}
    table = spark.createDataFrame(list(enumerate(docs)) + [(None, docs[1])], "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)) + [(0, items[0]), (None, "x")], "item_id long, text string")
    rows = find_benchmark_items(table, bench).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == want and len(rows) == len(want)
    left = {r.doc_id for r in remove_contaminated(table, bench).collect()}
    assert left == {None, *range(len(docs))} - {d for d, _ in want}
    assert find_benchmark_items(table, bench.limit(0)).count() == find_benchmark_items(table.limit(0), bench).count() == 0


def test_short_benchmark_items_inside_longer_documents(spark):
    items = spark.createDataFrame([(1, "Why?"), (2, "who  wrote it"), (3, "name the largest lake")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "one day they asked who wrote IT and why? nobody knew"), (2, "it wrote who"),
                                  (3, "please name the largest lake"), (4, "name the lake")], "doc_id long, text string")
    rows = find_benchmark_items(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.containment) for r in rows) == [(1, 1, 1.0), (1, 2, 1.0), (3, 3, 1.0)]


def test_repeated_passages_equal_brute_force(spark):
    draw, length = random.Random(8), 400
    passages = ["".join(draw.choices("abcdeé ", k=n)) for n in (390, 399, 401, 450, 900, 2000)] + ["a" * 700, "ab" * 300]

    def text():
        parts = ["".join(draw.choices("ABCD ", k=draw.randrange(300)))]
        for p in draw.sample(passages, draw.randrange(4)):
            cut = draw.randrange(60)
            parts += [p[cut:] if draw.random() < 0.3 else p, "".join(draw.choices("ABCD ", k=draw.randrange(200)))]
        return "".join(parts)

    texts = [text() for _ in range(60)]
    texts += [texts[0]] * 3 + [None, "", "short", passages[4] + "x" + passages[4]]
    raw = [(t or "").encode() for t in texts]
    seen = {}
    for b in raw:
        for i in range(len(b) - length + 1):
            seen[b[i:i + length]] = seen.get(b[i:i + length], 0) + 1
    want = []
    for b in raw:
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if seen[b[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        spans = sum(x and not y for x, y in zip(gone, b"\0" + gone))
        want.append((bytes(x for x, g in zip(b, gone) if not g), len(b), sum(gone), spans))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, first int")
    rows = remove_repeated_passages(docs, length=length).orderBy("doc_id").collect()
    assert [(bytes(r.kept_bytes), r.n_bytes, r.n_removed, r.n_spans) for r in rows] == want
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_similar_sets_share_one_of_their_rarest_shingles():
    draw = np.random.default_rng(3)
    counts = draw.integers(0, 9, RARITY_BUCKETS)
    for size in (1, 4, 5, 9, 40, 333):
        everything = draw.integers(0, 1 << 63, 2 * size).astype(np.uint64)
        for missing in range(size // 5 + 1):  # still 80 in 100 in common
            a, b = everything[:size], everything[missing:size]
            assert 100 * len(b) >= 80 * len(a)
            assert np.intersect1d(rarest_shingles(a, counts, 80), rarest_shingles(b, counts, 80)).size


def test_links_beyond_the_pivots_are_found(spark):
    """A made-up chain of texts, each similar to its neighbours only, and a family that shares just a template."""
    words = [f"w{i}" for i in range(400)]
    chain = [(i, " ".join(words[6 * i:6 * i + 100])) for i in range(50)]
    template = " ".join(f"t{i}" for i in range(70))
    family = [(100 + i, " ".join(f"u{i}-{k}" for k in range(30)) + " " + template) for i in range(40)]
    rows = near_duplicate_groups(spark.createDataFrame(chain + family, "doc_id long, text string")).collect()
    found = {r["doc_id"]: r["component_id"] for r in rows}
    assert found == {i: 0 for i, _ in chain} | {i: i for i, _ in family}


def test_bands_are_compared_with_the_class_that_meets_most_others(spark):
    bands = {10: [9, 3, 4], 11: [9, 5, 6], 12: [9, 7], 13: [3, 4]}
    members = spark.createDataFrame([(band, key, 50, len(keys)) for band, keys in bands.items() for key in keys],
                                    "band long, set_key long, size int, in_band long")
    assert {tuple(r) for r in _pivot_pairs(members, 80).collect()} == {(9, 3), (9, 4), (9, 5), (9, 6), (9, 7), (4, 3)}
