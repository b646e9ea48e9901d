"""What the payloads of an unknown topic hold: every path, how often it occurs and its kinds of value."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_ingest.functions.text import strip_bom
from catalog_ingest.operators.decode import parse_payload
from catalog_ingest.schema import RECORD_KEY
from catalog_ingest.sources.topic import distinct_payloads

KINDS = {bool: "boolean", int: "integer", float: "number", str: "string", type(None): "null", list: "array", dict: "object"}


def payload_paths(payload: str) -> dict[str, set[str]]:
    """Path of every value in a JSON object, with the kinds found there."""
    found: dict[str, set[str]] = {}
    # Numbers are only told apart, so their digits don't matter.
    decoder = json.JSONDecoder(strict=False, parse_int=lambda _: 0, parse_float=lambda _: 0.0)
    whole, _ = decoder.raw_decode(payload.lstrip(" \t\n\r"))  # whatever follows the object is passed over, as in decoding
    todo = list(whole.items())
    while todo:
        path, value = todo.pop()
        found.setdefault(path, set()).add(KINDS[type(value)])
        if isinstance(value, dict):
            todo += [(f"{path}.{key}", inner) for key, inner in value.items()]
        elif isinstance(value, list):
            todo += [(f"{path}[]", inner) for inner in value]
    # Half of a surrogate pair is no text; Spark writes a question mark for it.
    return {path.encode("utf-8", "replace").decode(): kinds for path, kinds in found.items()}


def infer_schema(records: DataFrame) -> DataFrame:
    """``path, records, kinds`` over the distinct records whose payload is a JSON object.

    A path joins keys with ``.`` and marks elements of arrays with ``[]``. Each batch of payloads is
    summed up before anything is shuffled.
    """
    parsed = parse_payload(distinct_payloads(records.select(*RECORD_KEY, "value")))
    readable = F.col("_payload_json").isNotNull() & F.col("_payload_utf8_ok") & (F.col("_payload_start") == "{")
    objects = parsed.where(readable).select(strip_bom(F.col("value").cast("string")).alias("payload"))

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts: Counter = Counter()
            for payload in batch["payload"]:
                for path, kinds in payload_paths(payload).items():
                    counts[path, tuple(sorted(kinds))] += 1
            yield pd.DataFrame([(path, list(kinds), n) for (path, kinds), n in counts.items()],
                               columns=["path", "kinds", "records"])

    return (objects.mapInPandas(summed, "path string, kinds array<string>, records long").groupBy("path")
            .agg(F.sum("records").alias("records"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("kinds")))).alias("kinds")))
