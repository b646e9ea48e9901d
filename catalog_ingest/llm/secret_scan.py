"""Secrets in text: known forms, and runs of characters that look random."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Span = tuple[str, int, int]

ASSIGNED = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
# (kind, pattern) in the order in which equal starts are listed
KNOWN_FORMS = [("access", re.compile(r"AKIA[A-Z0-9]{12,}")), ("hex", re.compile(r"[0-9a-f]{32,}"))]
KINDS = ["assign", "access", "hex", "entropy"]

WINDOW = 20  # characters judged at once
# Character classes, narrowest first, with the entropy in bits from which a window of the class looks random.
CLASSES = [("hex", re.compile(r"[0-9a-fA-F]+"), 3.2), ("letters and digits", re.compile(r"[A-Za-z0-9]+"), 3.9),
           ("base64", re.compile(r"[A-Za-z0-9+/_=-]+"), 4.0)]
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# Candidates that are no secrets: words, plain numbers, UUIDs, paths of words and plain numbers, rulers and placeholders.
ALLOWED = re.compile(r"""[A-Za-z]+|[0-9]+|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|"""
                     r"""[/_=-]*(?:(?:[A-Za-z]{1,15}|[0-9]{1,15})[/_=-]+)*(?:[A-Za-z]{1,15}|[0-9]{1,15})?|"""
                     r"""(?i:.*(?:example|placeholder|xxxx).*)""")
GROUPED = re.compile(r"[A-Za-z0-9]+(?:-[A-Za-z0-9]+)+")
_PART = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]


def random_windows(text: str, least_bits: float) -> Iterator[tuple[int, int]]:
    """Merged windows of ``text`` whose Shannon entropy is at least ``least_bits``.

    Moving the window by one character changes two counts, so each step costs
    the same whatever the window's length.
    """
    counts: dict[str, int] = {}
    total, begin, end = 0.0, -1, -1
    for i, c in enumerate(text):
        n = counts.get(c, 0)
        counts[c] = n + 1
        total += _PART[n + 1] - _PART[n] if n < WINDOW else 0.0
        if i < WINDOW - 1:
            continue
        if _PART[WINDOW] - total >= least_bits * WINDOW:
            if end < i - WINDOW + 1:
                if begin >= 0:
                    yield begin, end
                begin = i - WINDOW + 1
            end = i + 1
        old = text[i - WINDOW + 1]
        n = counts[old]
        counts[old] = n - 1
        total -= _PART[n] - _PART[n - 1]
    if begin >= 0:
        yield begin, end


def random_groups(text: str) -> Iterator[tuple[int, int]]:
    """Random windows of a key written in equal groups (``A7fK9-Qm2Xz-...``), judged without its hyphens."""
    groups = text.split("-")
    if GROUPED.fullmatch(text) and len(set(map(len, groups))) == 1:
        size = len(groups[0])
        for a, b in random_windows("".join(groups), CLASSES[1][2]):
            yield a + a // size, b + (b - 1) // size


def find_secrets(text: str | None) -> list[Span]:
    """``(kind, start, end)`` in code points, by start and then kind."""
    text = text or ""
    spans = [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 8]
    spans += [(kind, *m.span()) for kind, form in KNOWN_FORMS for m in form.finditer(text)]
    for found in CANDIDATE.finditer(text):
        if ALLOWED.fullmatch(found[0]):
            continue
        random = {(found.start() + a, found.start() + b) for a, b in random_groups(found[0])}
        for _, members, least_bits in CLASSES:
            for run in members.finditer(found[0]):
                at = found.start() + run.start()
                random.update((at + a, at + b) for a, b in random_windows(run[0], least_bits))
        last = -1
        for a, b in sorted(random, key=lambda s: (s[0], -s[1])):
            if b > last:  # not inside a span of another class
                spans.append(("entropy", a, b))
                last = b
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def scan_secrets(docs: DataFrame, text_col: str = "text", spans_col: str = "secrets") -> DataFrame:
    """``docs`` with an array of ``kind, start, end`` over the whole text; null and empty texts have none.

    The known forms always count; the allow-list only silences the entropy test.
    """
    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(text)] for text in batch],
                            dtype=object)

    return docs.withColumn(spans_col, scan(text_col))
