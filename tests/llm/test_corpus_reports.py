"""Searches and reports over whole corpora, against brute-force versions on small made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from catalog_ingest.llm import collocations
from catalog_ingest.llm.collocations import mine_collocations
from catalog_ingest.llm.source_divergence import audit_sources, skyband
from catalog_ingest.llm.vector_search import search_vectors, top_scores


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    """Made-up documents with ties, odd characters and missing values; one source has most of them."""
    draw = random.Random(11)
    words = [f"{a}{b}" for a in ("al", "Be", "gé", "日", "dÉ", "x") for b in ("", "ta", "ma", "k'o", "n1")]
    out = []
    for i in range(260):
        some = draw.choices(words, [1 / (j + 1) for j in range(len(words))], k=draw.randrange(0, 60))
        text = "".join(w + draw.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\x0b"]) for w in some)
        out.append((i, text, draw.choice(["en", "en", "fr"]), draw.choice(["big", "big", "big", "a", "b", "É"])))
    out += [(900, None, None, None), (901, "", "xx", "lone"), (902, "rare words only", "xx", "other"), out[3], out[3],
            (903, "Al al. " * 3000, "en", "a"), (904, "very long " * 20_000, None, "b")]
    return out


def _collocations(rows, longest=3, least=10, share=50, top=2000):
    f, n = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, longest + 1):
                f[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, count in f.items():
        found = []
        for phrase, a in count.items():
            if len(phrase) < 2 or a < least:
                continue
            inside = any(b >= least and 100 * b >= share * a and len(other) > len(phrase)
                         and any(other[i:i + len(phrase)] == phrase for i in range(len(other)))
                         for other, b in count.items())
            if not inside:
                cuts = [(10 ** 6 * a * a // (count[phrase[:k]] * count[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                found.append((-score, -a, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, n[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("shard, longest, top", [(2_000_000, 3, 2000), (300, 4, 7)])
def test_collocations_equal_brute_force(spark, rows, monkeypatch, shard, longest, top):
    monkeypatch.setattr(collocations, "SHARD_WORDS", shard)
    docs = spark.createDataFrame(rows, "doc_id long, phrase string, lang string, words string")
    found = mine_collocations(docs, longest=longest, top=top, text_col="phrase")
    expected = _collocations(rows, longest=longest, top=top)
    assert expected and sorted(map(tuple, found.collect())) == expected


def test_large_counts_stay_exact(spark, monkeypatch):
    # Made-up counts whose products pass 64 bits.
    a, l, r = 3_000_000_019, 4_000_000_007, 5_000_000_029
    counts = [("en", "", 0, 10 ** 12), ("en", "x", 1, l), ("en", "y", 1, r), ("en", "x y", 2, a)]
    table = spark.createDataFrame(counts, "lang string, phrase string, words int, a long")
    monkeypatch.setattr(collocations, "frequent_phrases", lambda *_: table)
    found = mine_collocations(spark.createDataFrame([], "text string, lang string")).first()
    assert found["score"] == 10 ** 6 * a * a // (l * r)


def _differences(rows, least, top):
    rows = [(text or "", lang or "", source or "") for _, text, lang, source in rows]
    out = []
    for lang in {row[1] for row in rows}:
        times, within = defaultdict(Counter), Counter()
        for text, _, source in (row for row in rows if row[1] == lang):
            terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
            times[source].update(terms)
            within.update(set(terms))
        kept = sorted(t for t, n in within.items() if n >= least)
        whole = sum(times.values(), Counter())

        def shares(count):
            below = sum(count[t] for t in kept) + 2 * len(kept)
            return [1 + 10 ** 9 * (count[t] + 2) // below for t in kept]

        def f(p, q):
            return (p - q) ** 2 // (p + q)

        for source, count in times.items():
            p, q = shares(count), shares(whole)
            pairs = [(-sum(map(f, p, shares(other))), name.encode()) for name, other in times.items() if name != source]
            terms = [(-f(a, b), t.encode()) for t, a, b in zip(kept, p, q) if count[t] and a > b]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(out)


@pytest.mark.parametrize("least, top", [(10, 10), (2, 3)])
def test_source_differences_equal_brute_force(spark, rows, least, top):
    docs = spark.createDataFrame([(*row, "made up") for row in rows],
                                 "doc_id long, text string, lang string, source string, term string").repartition(7)
    expected = _differences(rows, least, top)
    assert expected and sorted(map(tuple, audit_sources(docs, least, top).collect())) == expected


def test_skyband_keeps_what_few_dominate():
    draw = np.random.default_rng(3)
    high, low, place = draw.integers(0, 30, 900), draw.integers(0, 30, 900), draw.permutation(900)
    dominators = [((high >= high[i]) & (low <= low[i]) & (place < place[i])).sum() for i in range(900)]
    assert sorted(skyband(high, low, place, 4)) == [i for i in range(900) if dominators[i] < 4]


def _best(vectors, k):
    usable = {i: [math.floor(1024 * x) for x in v] for i, v in vectors
              if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for i, q in usable.items():
        if i % 100 == 0:
            scores = sorted((-sum(map(int.__mul__, q, v)), j) for j, v in usable.items() if j != i and len(v) == len(q))
            out += [(i, rank, j, -score) for rank, (score, j) in enumerate(scores[:k], 1)]
    return sorted(out)


def test_vector_search_equals_brute_force(spark):
    draw = random.Random(4)
    # Made-up vectors: many equal ones, odd values, other lengths and components too large for exact floats.
    vectors = [(i, [draw.uniform(-1, 1) for _ in range(8)] if i % 3 else [0.5] * 8) for i in range(1500)]
    vectors += [(1600, None), (1700, [None] + [1.0] * 7), (1800, [float("nan")] + [1.0] * 7),
                (1900, [float("inf")] * 8), (2000, [1.0, 2.0]), (2001, [-1.0, 0.1]), (2100, []),
                (2200, [3e5 + 0.25, 7.0, -2e5]), (2201, [2.5e5, -1 / 3, 1.0]), (2202, [2.5e5, -1 / 3, 1.0])]
    table = spark.createDataFrame([(*v, 1) for v in vectors], "vec_id long, embedding array<double>, part int")
    found = search_vectors(table, table.where("vec_id % 100 = 0"))
    assert sorted(map(tuple, found.collect())) == _best(vectors, 10)


def test_blocks_below_the_best_scores_are_passed_over():
    draw = np.random.default_rng(8)
    groups = np.repeat(np.eye(16) * 1000, 64, axis=0) + draw.integers(-20, 20, (1024, 16))
    ids = np.arange(1024)
    score, found, scored = top_scores(groups[::100], ids[::100], groups, ids, 10, block=64)
    whole = groups[::100] @ groups.T
    whole[np.arange(11), ids[::100]] = -np.inf
    assert (score == -np.sort(-whole, axis=1)[:, :10]).all()
    assert scored == 11  # one block for each query


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert not mine_collocations(docs).collect()
    assert not audit_sources(docs).collect()
    assert not search_vectors(vectors, vectors).collect()
