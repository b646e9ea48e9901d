"""Decoding topic payloads into typed product records.

``parse_payload`` parses each payload once into a VARIANT. ``decode_strict``
and ``decode_lenient`` then read the 21 product fields from it under the two
rules the catalog uses:

* lenient (typed JSON export): no record is dropped; a field that cannot be
  read is NULL, and a payload that is not one JSON object gives all NULLs.
* strict (table loads and validation): the schema is enforced; a record is
  ``accepted``, ``dropped`` (the JSON literal null) or ``rejected`` with the
  first reason that applies, in this order: null_value, empty, unreadable,
  not_object, unknown_key, bad_type, out_of_range, bad_date.

Most records have a clean shape: every value is of the kind its field wants. Spark
describes a record's shape in one step, and clean ones are read as one struct. Only
the others are read field by field.

The parse sits below an ``explode`` of a one-element array, which filters
cannot be pushed through; without it, a filter on any decoded column would be
rewritten onto the raw payload and parse it a second time.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalog_ingest.functions import json_leaves as J
from catalog_ingest.functions.text import BOM, strip_bom
from catalog_ingest.schema import PRIMITIVE_DEFAULTS, PRODUCT
from catalog_ingest.session import ensure_decoding_conf

# Building the expressions takes thousands of calls into the JVM. They depend only on the
# schema and the rules, so each set is built once per process.
_memo = functools.lru_cache(maxsize=64)

ACCEPTED, DROPPED, REJECTED = "accepted", "dropped", "rejected"
REASONS = ["null_value", "empty", "unreadable", "not_object", "unknown_key",
           "bad_type", "out_of_range", "bad_date"]
FIELD_ERRORS = ["bad_type", "out_of_range", "bad_date"]

_JSON = "_payload_json"
_UTF8 = "_payload_utf8_ok"
_BOM = "_payload_bom"
_SIZE = "_payload_size"
_START = "_payload_start"
INTERNAL = [_JSON, _UTF8, _BOM, _SIZE, _START]


def parse_payload(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the parsed payload (VARIANT) and its byte-level facts.

    ``value_col`` may be binary (topic records) or string (archive lines).
    """
    ensure_decoding_conf(df.sparkSession)
    raw = F.col(value_col)
    text = raw.cast("string")
    parsed = (df
              .withColumn(_SIZE, F.octet_length(raw))
              .withColumn(_UTF8, F.is_valid_utf8(text))
              .withColumn(_BOM, text.startswith(BOM))
              .withColumn(_START, F.substring(F.ltrim(strip_bom(text), F.lit(" \t\n\r")), 1, 1))
              .withColumn("_payload_json0", F.when(
                  F.octet_length(raw) > 0, F.try_parse_json(F.make_valid_utf8(strip_bom(text))))))
    return (parsed
            .select("*", F.explode(F.array("_payload_json0")).alias(_JSON))
            .drop("_payload_json0"))


def stage(df: DataFrame) -> DataFrame:
    """Materialise the columns computed so far before building on them.

    Catalyst merges adjacent projections and inlines each column into every
    expression that uses it. The decoder reuses intermediate columns many
    times (a record's status gates all 21 fields), so inlining multiplies the
    expression size. Passing the row through ``inline`` of a one-element array
    keeps each stage evaluated once per row, at the cost of one struct copy.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))


def _shape_pattern(dtype: T.DataType) -> str:
    """Pattern of Spark's description of a JSON value that reads as ``dtype`` without any conversion rule."""
    number = r"BIGINT|DOUBLE|DECIMAL\(\d+,\d+\)"
    if isinstance(dtype, T.StructType):  # described in the order of names; any field may be missing
        fields = (f"(?:{f.name}: (?:{_shape_pattern(f.dataType)})(?:, |(?=>)))?"
                  for f in sorted(dtype.fields, key=lambda f: f.name))
        kind = f"OBJECT<{''.join(fields)}>"
    elif isinstance(dtype, T.ArrayType):
        kind = f"ARRAY<(?:{_shape_pattern(dtype.elementType)})>"
    elif isinstance(dtype, T.MapType):
        kind = r"OBJECT<(?:[^:,<>`]+: (?:STRING|VOID)(?:, |(?=>)))*>"
    else:
        kind = {T.LongType: "BIGINT", T.IntegerType: "BIGINT", T.DoubleType: number, T.StringType: "STRING",
                T.BooleanType: "BOOLEAN", T.DateType: "BIGINT|STRING|ARRAY<BIGINT>"}[type(dtype)]
    return f"{kind}|VOID"


def has_plain_shape(shape: Column, dtype: T.DataType) -> Column:
    """Whether a JSON value reads as ``dtype`` without any conversion rule, by Spark's description of it."""
    return shape.rlike(f"^(?:{_shape_pattern(dtype)})$")


def _read_as(dtype: T.DataType) -> str:
    """SQL type to read at once: dates as their text, integers in full width."""
    if isinstance(dtype, T.StructType):
        return f"struct<{','.join(f'{f.name}:{_read_as(f.dataType)}' for f in dtype.fields)}>"
    return {"int": "bigint", "date": "string"}.get(dtype.simpleString(), dtype.simpleString())


def _read_clean(df: DataFrame, product: T.StructType, strict: bool) -> DataFrame:
    """Read records of a clean shape in one step.

    ``_clean`` tells whether ``_read``, with the date columns ``_date:...``, holds the whole record.
    """
    shape = F.when(F.col(_START) == "{", F.schema_of_variant(_JSON))
    df = stage(df.withColumn("_shape", shape))
    plain = has_plain_shape(F.col("_shape"), product)
    df = stage(df.withColumn("_read", F.when(plain, F.try_variant_get(_JSON, "$", _read_as(product)))))
    dates, fits = {}, F.col("_read").isNotNull()
    for f in product.fields:
        value = F.col(f"_read.{f.name}")
        if isinstance(f.dataType, T.IntegerType):
            fits = fits & (value.isNull() | value.between(-2 ** 31, 2 ** 31 - 1))
        elif isinstance(f.dataType, T.DateType):
            iso, array = value.rlike(J.ISO_DATE), value.rlike(r"^\[[0-9]{4},[0-9]{1,2},[0-9]{1,2}\]$")
            day = F.when(iso, value.try_cast("date")).when(array, F.translate(value, ",[]", "-").try_cast("date"))
            if strict:
                day = day.otherwise(F.date_from_unix_date(F.when(value.rlike("^[0-9]{1,6}$"), value.cast("int"))))
            dates[f"_date:{f.name}"] = day
            # The text of an array or number could also stand in quotes.
            quoted = F.contains("_shape", F.lit(f"{f.name}: STRING"))
            fits = fits & (value.isNull() | (F.col(f"`_date:{f.name}`").isNotNull() & (iso == quoted)))
    return stage(stage(df.withColumns(dates)).withColumn("_clean", F.coalesce(fits, F.lit(False))))


def _leaves(product: T.StructType) -> list[tuple[str, T.DataType]]:
    """Path and type of every field, those inside structs included."""
    out = []
    for f in product.fields:
        out.append((f.name, f.dataType))
        if isinstance(f.dataType, T.StructType):
            out += [(f"{f.name}.{sub.name}", sub.dataType) for sub in f.dataType.fields]
    return out


def _read_leaf(x: Column, kind: Column, dtype: T.DataType, strict: bool) -> tuple[Column, Column]:
    """(text of the value, error) of one field."""
    if isinstance(dtype, T.StructType):
        return F.when(kind == J.OBJECT, "object"), F.when(~J._absent(kind) & (kind != J.OBJECT), "bad_type")
    if isinstance(dtype, T.ArrayType):
        return F.lit("array"), J.read_array(x, kind, dtype, strict)[1]
    if isinstance(dtype, T.MapType):
        return F.lit("map"), J.read_string_map(x, kind)[1]
    if strict:
        value, error = J.strict_scalar(x, kind, dtype)
        return value.cast("string"), error
    return J.lenient_scalar(x, kind, dtype).cast("string"), F.lit(None).cast("string")


@_memo
def read_each(product: T.StructType, strict: bool, json: str = _JSON) -> Column:
    """``array<struct<text, error>>``: every field of the VARIANT ``json`` by the full rules, in the order of `_leaves`.

    One expression serves all fields of a type, so that the plan stays small.
    """
    leaves = _leaves(product)
    types = {dtype.simpleString(): dtype for _, dtype in leaves}
    paths = ",".join(f"struct('$.{path}' AS path, '{dtype.simpleString()}' AS type)" for path, dtype in leaves)
    found = F.transform(F.expr(f"array({paths})"), lambda leaf: F.struct(
        leaf["type"].alias("type"), F.variant_get(F.col(json), leaf["path"], "variant").alias("x")))
    kinds = F.transform(found, lambda leaf: F.struct(
        leaf["type"].alias("type"), leaf["x"].alias("x"), J.kind_from_schema(J.token_schema(leaf["x"])).alias("kind")))

    def read(leaf: Column) -> Column:
        text, error = F.lit(None).cast("string"), F.lit(None).cast("string")
        for name, dtype in types.items():
            one, wrong = _read_leaf(leaf["x"], leaf["kind"], dtype, strict)
            text = F.when(leaf["type"] == name, one).otherwise(text)
            error = F.when(leaf["type"] == name, wrong).otherwise(error)
        return F.struct(F.when(~J._absent(leaf["kind"]), text).alias("text"), error.alias("error"))

    return F.transform(kinds, read)


@_memo
def _fields(product: T.StructType, strict: bool) -> dict[str, Column]:
    """Typed fields, from ``_read`` where the record is clean, else from ``_each``."""
    number = {path: i for i, (path, _) in enumerate(_leaves(product))}

    def value(path: str, dtype: T.DataType, default=None) -> Column:
        at = F.col("_each")[number[path]]
        if isinstance(dtype, T.StructType):
            subs = [value(f"{path}.{sub.name}", sub.dataType, 0.0 if isinstance(sub.dataType, T.DoubleType) else None)
                    .alias(sub.name) for sub in dtype.fields]
            return F.when(F.when(F.col("_clean"), F.col(f"_read.{path}").isNotNull()).otherwise(at["text"].isNotNull()),
                          F.struct(*subs))
        if isinstance(dtype, (T.ArrayType, T.MapType)):
            slow = F.when(at["text"].isNotNull() & at["error"].isNull(),
                          F.try_variant_get(_JSON, f"$.{path}", dtype.simpleString()))
        else:
            slow = F.when(at["error"].isNull(), at["text"]).try_cast(dtype)
        fast = F.col(f"`_date:{path}`") if isinstance(dtype, T.DateType) else F.col(f"_read.{path}").cast(dtype)
        both = F.when(F.col("_clean"), fast).otherwise(slow)
        return both if default is None or not strict else F.coalesce(both, F.lit(default).cast(dtype))

    return {f.name: value(f.name, f.dataType, PRIMITIVE_DEFAULTS.get(f.name)) for f in product.fields}


@_memo
def _has_unknown_keys(product: T.StructType) -> Column:
    def beyond(x: Column, known: T.StructType) -> Column:
        return F.coalesce(F.size(J.unknown_keys(x, known.fieldNames())) > 0, F.lit(False))

    flag = beyond(F.col(_JSON), product)
    for f in product.fields:
        if isinstance(f.dataType, T.StructType):
            flag = flag | beyond(F.variant_get(_JSON, f"$.{f.name}", "variant"), f.dataType)
    return flag


def decode_strict(df: DataFrame, unknown_keys: str = "reject", product: T.StructType = PRODUCT,
                  value_col: str = "value", keep_parse: bool = False) -> DataFrame:
    """Add ``status``, ``reason`` and the typed product fields.

    ``unknown_keys``: ``reject`` (a key outside the schema rejects the record)
    or ``ignore`` (such keys are skipped, as the continuous table sync reads).
    Fields are NULL unless the record is accepted.
    """
    if unknown_keys not in ("reject", "ignore"):
        raise ValueError("unknown_keys must be 'reject' or 'ignore'")
    if _JSON not in df.columns:
        df = parse_payload(df, value_col)
    root = F.col(_JSON)
    before = [c for c in df.columns if keep_parse or c not in INTERNAL]
    known = _read_clean(df, product, strict=True)
    other_object = (F.col(_START) == "{") & root.isNotNull() & ~F.col("_clean")
    unknown = other_object & _has_unknown_keys(product) if unknown_keys == "reject" else F.lit(False)
    known = stage(known.withColumns({"_each": F.when(other_object, read_each(product, strict=True)),
                                     "_unknown": unknown}))
    reason = (F.when(F.col(value_col).isNull(), "null_value").when(F.col(_SIZE) == 0, "empty")
              .when(~F.col(_UTF8) | root.isNull(), "unreadable")
              .when(F.col(_START) == "n", F.lit(None))
              .when(F.col(_START) != "{", "not_object")
              .when(F.col("_unknown"), "unknown_key"))
    for error in FIELD_ERRORS:
        reason = reason.when(F.array_contains("_each.error", error), error)
    judged = stage(known.withColumn("reason", reason.cast("string")).withColumn(
        "status", F.when(F.col("reason").isNotNull(), REJECTED).when(F.col(_START) == "n", DROPPED).otherwise(ACCEPTED)))
    ok = F.col("status") == ACCEPTED
    fields = [F.when(ok, c).alias(name) for name, c in _fields(product, strict=True).items()]
    return judged.select(*[F.col(f"`{c}`") for c in before], "reason", "status", *fields)


def decode_lenient(df: DataFrame, product: T.StructType = PRODUCT, value_col: str = "value",
                   prefix: str = "", keep_parse: bool = False) -> DataFrame:
    """Add the 21 product fields typed leniently (``prefix`` is prepended to names)."""
    if _JSON not in df.columns:
        df = parse_payload(df, value_col)
    root = F.col(_JSON)
    before = [c for c in df.columns if keep_parse or c not in INTERNAL]
    # A byte-order mark means the text does not start with an object.
    is_object = (F.col(_START) == "{") & root.isNotNull() & ~F.col(_BOM)
    known = _read_clean(df, product, strict=False)
    known = stage(known.withColumn("_each", F.when(is_object & ~F.col("_clean"), read_each(product, strict=False))))
    fields = [F.when(is_object, c).alias(prefix + name) for name, c in _fields(product, strict=False).items()]
    return known.select(*[F.col(f"`{c}`") for c in before], *fields)


def accepted(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("status") == ACCEPTED)


def rejected(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("status") == REJECTED)
