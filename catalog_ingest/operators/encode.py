"""Encoding typed records: JSON messages, packed struct columns, the
relational product row and a flat analytics row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalog_ingest.functions import json_leaves as J
from catalog_ingest.functions.text import hmac_sha256_hex
from catalog_ingest.operators.decode import has_plain_shape, read_each, stage
from catalog_ingest.schema import PRODUCT, snake_case
from catalog_ingest.session import ensure_decoding_conf

NULLS_WRITTEN = {"ignoreNullFields": "false"}


def struct_text(c: Column) -> Column:
    """JSON text of a struct with every field in order and nulls written out;
    a NULL struct stays SQL NULL (never the text ``null``)."""
    return F.when(c.isNotNull(), F.to_json(c, NULLS_WRITTEN))


def pack_struct_columns(df: DataFrame, product: T.StructType = PRODUCT) -> DataFrame:
    """Replace each struct column of the product schema by its JSON text."""
    structs = [f.name for f in product.fields if isinstance(f.dataType, T.StructType)]
    return df.withColumns({c: struct_text(F.col(c)) for c in structs if c in df.columns})


def to_relational(df: DataFrame, product: T.StructType = PRODUCT, keep: list[str] = ()) -> DataFrame:
    """Map typed records to the relational product row.

    Columns follow the schema order with snake_case names; ``attributes`` is
    dropped; arrays and dates stay typed; structs become JSON text. ``keep``
    names extra columns (such as topic, partition, offset) to carry in front.
    """
    cols = [F.col(c) for c in keep]
    for f in product.fields:
        if f.name == "attributes":
            continue
        c = F.col(f.name)
        if isinstance(f.dataType, T.StructType):
            c = struct_text(c)
        cols.append(c.alias(snake_case(f.name)))
    return df.select(*cols)


def unpack_struct_columns(df: DataFrame, columns: dict[str, T.StructType] | None = None) -> DataFrame:
    """Restore JSON-text struct columns (relational names) to typed structs.

    Texts whose values are all of the kind their field wants are read in one step, the others field by field.
    """
    if columns is None:
        columns = {snake_case(f.name): f.dataType for f in PRODUCT.fields
                   if isinstance(f.dataType, T.StructType)}
    ensure_decoding_conf(df.sparkSession)
    added = {c: (f"_json_{c}", f"_plain_{c}", f"_each_{c}") for c in columns}
    parsed = stage(df.withColumns({json: F.try_parse_json(F.col(c)) for c, (json, _, _) in added.items()}))
    plain, each, structs = {}, {}, {}
    for c, dtype in columns.items():
        json, plain_c, each_c = added[c]
        unconverted = all(isinstance(sub.dataType, (T.DoubleType, T.StringType)) for sub in dtype.fields)
        plain[plain_c] = F.when(F.lit(unconverted) & has_plain_shape(J.token_schema(F.col(json)), dtype),
                                F.try_variant_get(F.col(json), "$", dtype.simpleString()))
        is_object = F.ltrim(F.col(c), F.lit(" \t\n\r")).startswith("{") & F.col(json).isNotNull()
        unknown = F.size(J.unknown_keys(F.col(json), dtype.fieldNames())) > 0
        each[each_c] = F.when(F.col(plain_c).isNull() & is_object,
                              F.when(~F.coalesce(unknown, F.lit(True)), read_each(dtype, True, json)))
        read, leaves = [], []
        for i, sub in enumerate(dtype.fields):
            values = F.col(plain_c)[sub.name], F.col(each_c)[i]["text"].try_cast(sub.dataType)
            if isinstance(sub.dataType, T.DoubleType):
                values = [F.coalesce(value, F.lit(0.0)) for value in values]
            read.append(values[0].cast(sub.dataType).alias(sub.name))
            leaves.append(values[1].alias(sub.name))
        structs[c] = (F.when(F.col(plain_c).isNotNull(), F.struct(*read))
                      .when(F.forall(each_c, lambda leaf: leaf["error"].isNull()), F.struct(*leaves)))
    read_all = stage(stage(parsed.withColumns(plain)).withColumns(each))
    return read_all.withColumns(structs).drop(*[name for names in added.values() for name in names])


def encode_messages(df: DataFrame, product: T.StructType = PRODUCT,
                    date_form: str = "array") -> DataFrame:
    """Add ``message``: the product as JSON text with nulls written out.

    ``date_form`` is ``array`` (``[y,m,d]``, as a typed producer writes dates)
    or ``iso`` (``yyyy-mm-dd``).
    """
    fields = []
    for f in product.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.DateType) and date_form == "array":
            c = F.when(c.isNotNull(), F.array(F.year(c), F.month(c), F.dayofmonth(c)))
        elif isinstance(f.dataType, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        fields.append(c.alias(f.name))
    return df.withColumn("message", F.to_json(F.struct(*fields), NULLS_WRITTEN))


def mask_contacts(products: DataFrame, secret: str) -> DataFrame:
    """``products`` with stand-ins for the contact data in ``manufacturer``; equal texts get equal ones."""
    maker = F.col("manufacturer")

    def code(field: str) -> Column:
        return hmac_sha256_hex(F.concat(F.lit(f"{field}:"), maker[field]), secret)

    digits = [F.lpad(F.conv(F.substring(code("contactNumber"), at, 15), 16, 10), 19, "0") for at in (1, 16)]
    return products.withColumn("manufacturer", F.when(maker.isNotNull(), maker
        .withField("address", F.concat(F.substring(code("address"), 1, 32), F.lit(" Example Street")))
        .withField("contactNumber", F.concat(F.lit("000-"), *digits))
        .withField("email", F.concat(F.substring(code("email"), 1, 32), F.lit("@example.invalid")))))


def flatten_products(df: DataFrame, product: T.StructType = PRODUCT) -> DataFrame:
    """One column per struct leaf (``struct_leaf`` in snake_case); ``attributes`` dropped."""
    cols = []
    for f in product.fields:
        if f.name == "attributes":
            continue
        if isinstance(f.dataType, T.StructType):
            for sub in f.dataType.fields:
                cols.append(F.col(f.name)[sub.name].alias(f"{snake_case(f.name)}_{snake_case(sub.name)}"))
        else:
            cols.append(F.col(f.name).alias(snake_case(f.name)))
    return df.select(*cols)
