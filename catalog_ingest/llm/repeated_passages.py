"""Removal of long byte strings that occur more than once, inside or across documents.

Every string of ``length`` bytes is anchored at the smallest hash of 16 bytes in it, so
equal strings have equal anchors at equal distances, wherever they stand. The
string starts before an anchor fall into blocks by their distance to it. All
strings of a block share a core. A core that occurs once rules out its whole
block, and a block whose full text occurs again is repeated as a whole. Only
blocks that share a core but differ around it, at the edges of repeats, are
resolved string by string. All comparisons are counts of hashes, which Spark
adds up before it shuffles, so no group of copies ever meets in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_ingest.llm.fingerprints import BASE, BYTE_CODES, _mixed
from catalog_ingest.llm.staging import staged

ANCHOR = 16  # bytes hashed to choose an anchor
BLOCK = 64  # string starts judged together
_CODES = BYTE_CODES.copy()
_CODES[65:91] = _mixed(np.arange(65, 91, dtype=np.uint64))  # here capital letters differ from small ones
_INVERSE = pow(BASE, -1, 1 << 64)
_BLOCKS = "core long, whole long, first long, last long"


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class ByteHashes:
    """64-bit hashes of any substrings of one text, from sums over its prefixes."""

    known = 0

    def __init__(self, data: bytes):
        n = len(data)
        if ByteHashes.known < n:
            ByteHashes.known = max(n, 1 << 17)
            ByteHashes.up, ByteHashes.down = _powers(BASE, ByteHashes.known), _powers(_INVERSE, ByteHashes.known)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_CODES[np.frombuffer(data, np.uint8)] * ByteHashes.up[:n], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * ByteHashes.down[start] + (end - start).astype(np.uint64))

    def every(self, size: int) -> np.ndarray:
        """Hashes of all substrings of ``size`` bytes."""
        return _mixed((self.sums[size:] - self.sums[:-size]) * ByteHashes.down[:len(self.sums) - size])


def anchors(hashes: ByteHashes, n: int, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts with one anchor: first start, last start, anchor position."""
    # Half of the hash, then the position: the smallest value names the leftmost of equal hashes.
    h = hashes.every(ANCHOR) >> np.uint64(32) << np.uint64(32) | np.arange(n - ANCHOR + 1, dtype=np.uint64)
    width = length - ANCHOR + 1
    rows = np.concatenate([h, np.full(-len(h) % width, np.iinfo(np.uint64).max, np.uint64)]).reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = n - length + 1
    least = np.minimum(behind[:starts], ahead[width - 1:width - 1 + starts])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(anchor, prepend=-1) != 0)
    return first, np.append(first[1:], starts) - 1, anchor[first]


def text_blocks(data: bytes, length: int) -> pd.DataFrame:
    """Hashes of core and whole text of each block of string starts."""
    if len(data) < length:
        return pd.DataFrame({name: np.empty(0, np.int64) for name in ("core", "whole", "first", "last")})
    hashes = ByteHashes(data)
    first, last, anchor = anchors(hashes, len(data), length)
    near, far = (anchor - last) // BLOCK, (anchor - first) // BLOCK
    count = far - near + 1
    run = np.repeat(np.arange(len(first)), count)
    block = near[run] + np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
    latest = anchor[run] - block * BLOCK  # the start nearest to the anchor that the block can hold
    a, b = np.maximum(first[run], latest - BLOCK + 1), np.minimum(last[run], latest)
    core = hashes.of(latest, latest - BLOCK + 1 + length) + block.astype(np.uint64)
    whole = hashes.of(a, b + length) + _mixed((latest - a).astype(np.uint64))
    return pd.DataFrame({"core": core.astype(np.int64), "whole": whole.astype(np.int64), "first": a, "last": b})


def _blocks(texts: DataFrame, length: int) -> DataFrame:
    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 200):
                part = batch[i:i + 200]
                tables = [text_blocks(text.encode("utf-8", "surrogatepass"), length) for text in part["_text"]]
                yield pd.concat(tables).assign(_key=np.repeat(part["_key"].to_numpy(), [len(t) for t in tables]))

    return texts.mapInPandas(found, f"{_BLOCKS}, _key long")


def _strings(texts: DataFrame, length: int) -> DataFrame:
    """Hash of every string in the blocks ``_todo`` of each text."""
    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, text, todo in zip(batch["_key"], batch["_text"], batch["_todo"]):
                hashes = ByteHashes(text.encode("utf-8", "surrogatepass"))
                at = np.unique(np.concatenate([np.arange(r["first"], r["last"] + 1) for r in todo]))
                yield pd.DataFrame({"string": hashes.of(at, at + length).astype(np.int64), "first": at, "_key": key})

    return texts.mapInPandas(found, "string long, first long, _key long")


def repeated_ranges(texts: DataFrame, length: int) -> DataFrame:
    """``_key, _ranges``: byte ranges (start, end) of repeated strings, by text."""
    rows = _blocks(texts, length)
    often = rows.groupBy("core").count().where("count > 1").select("core")
    shared = staged(rows.join(often, "core"), "passage-blocks")
    variants = staged(shared.groupBy("core", "whole").agg(
        F.count("*").alias("n"), F.min(F.struct("_key", "first", "last")).alias("one")), "passage-variants")
    whole = shared.join(variants.where("n > 1").select("core", "whole"), ["core", "whole"]).select("_key", "first", "last")
    mixed = variants.groupBy("core").count().where("count > 1").select("core")
    todo = (variants.join(mixed, "core").groupBy("one._key")
            .agg(F.collect_list(F.struct("one.first", "one.last")).alias("_todo")))
    # One copy of each text is enough to look its strings up.
    single = texts.join(todo, "_key").groupBy("_key").agg(F.any_value("_text").alias("_text"),
                                                           F.any_value("_todo").alias("_todo"))
    strings = staged(_strings(single, length), "passage-strings")
    again = strings.groupBy("string").count().where("count > 1").select("string")
    edges = strings.join(again, "string").select("_key", "first", F.col("first").alias("last"))
    return (whole.union(edges).groupBy("_key")
            .agg(F.collect_set(F.struct("first", (F.col("last") + length).alias("end"))).alias("_ranges")))


def merged(ranges) -> list[tuple[int, int]]:
    """Overlapping and touching ranges as one."""
    out: list[tuple[int, int]] = []
    for a, b in sorted((r["first"], r["end"]) for r in ranges):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def remove_repeated_passages(docs: DataFrame, text_col: str = "text", length: int = 400) -> DataFrame:
    """``docs`` with ``kept_bytes``, ``n_bytes``, ``n_removed`` and ``n_spans`` of the UTF-8 text.

    Each byte that lies in a string of ``length`` bytes which also starts anywhere
    else goes, the first occurrence included. Null and short texts lose nothing;
    repeated rows are copies of each other. Every row and column comes back.
    """
    keyed = docs.withColumn("_key", F.xxhash64(text_col))
    texts = (keyed.where(F.octet_length(text_col) >= length).select("_key", F.col(text_col).alias("_text")))
    ranges = repeated_ranges(texts, length).withColumnRenamed("_key", "_cut")

    @F.pandas_udf("kept_bytes binary, n_removed long, n_spans long")
    def cut(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, ranges):
            data, spans = (text or "").encode("utf-8", "surrogatepass"), merged(found) if found is not None else []
            ends = [0, *(x for span in spans for x in span), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(ends[::2], ends[1::2]))
            rows.append((kept, len(data) - len(kept), len(spans)))
        return pd.DataFrame(rows, columns=["kept_bytes", "n_removed", "n_spans"])

    return (keyed.join(ranges, F.col("_key") == F.col("_cut"), "left").withColumn("_done", cut(text_col, "_ranges"))
            .withColumns({"n_bytes": F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long"),
                          "kept_bytes": F.col("_done.kept_bytes"), "n_removed": F.col("_done.n_removed"),
                          "n_spans": F.col("_done.n_spans")}).drop("_key", "_cut", "_ranges", "_done"))
