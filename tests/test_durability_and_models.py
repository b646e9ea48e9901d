"""The product table survives interrupted commits; clusters and models leave no row out."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalog_ingest.functions import json_leaves as J
from catalog_ingest.schema import RELATIONAL


def _rows(spark, ids):
    nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in RELATIONAL.fields if f.name != "id"]
    return spark.createDataFrame([(i,) for i in ids], "id long").select("id", *nulls)


def _versions(spark, rows):
    """Made-up product versions: id, name, category, material, price."""
    return spark.createDataFrame(rows, "id long, name string, category string, material string, price double").select(
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"), "id", "name", "category",
        F.lit(None).cast("string").alias("description"), F.array(F.lit("tag")).alias("tags"),
        F.struct("material", F.lit(None).cast("string").alias("color"), F.lit(None).cast("string").alias("size"),
                 F.lit(None).cast("string").alias("usage"), F.lit(None).cast("string").alias("originCountry"))
        .alias("details"), F.struct("price").alias("priceInfo"))


def _grams(text: str) -> set[tuple[str, ...]]:
    words = text.split()
    return {tuple(words[i:i + 3]) for i in range(len(words) - 2)}


def test_integer_parts_and_type_suffixes(spark):
    texts = ["2.9999999999", "-2.99999999999999999", "1e3", '"7.5"', '"1d"', '"1.0F"', "3"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", F.try_parse_json("t").alias("v"))
    kind = J.kind_from_schema(J.token_schema(F.col("v")))
    value, error = J.strict_scalar(F.col("v"), kind, T.IntegerType())
    got = [(r.v if r.e is None else r.e) for r in rows.select(value.cast("string").alias("v"), error.alias("e")).collect()]
    assert got == ["2", "-2", "1000", "7", "bad_type", "bad_type", "3"]
