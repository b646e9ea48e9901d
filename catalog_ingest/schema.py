"""The product record, its relational form and the topic envelope.

One ``StructType`` describes the product; the relational column names, the
four struct columns stored as JSON text and the primitive defaults are derived
from it so every operator can take the schema as an argument.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

PRICE_INFO = T.StructType([
    T.StructField("price", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("tax", T.DoubleType()),
    T.StructField("shippingCost", T.DoubleType()),
])
MANUFACTURER = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("contactNumber", T.StringType()),
    T.StructField("email", T.StringType()),
])
DETAILS = T.StructType([
    T.StructField("material", T.StringType()),
    T.StructField("color", T.StringType()),
    T.StructField("size", T.StringType()),
    T.StructField("usage", T.StringType()),
    T.StructField("originCountry", T.StringType()),
])
DIMENSIONS = T.StructType([
    T.StructField("length", T.DoubleType()),
    T.StructField("width", T.DoubleType()),
    T.StructField("height", T.DoubleType()),
    T.StructField("unit", T.StringType()),
])

# The 21 payload fields in message order.
PRODUCT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("createdDate", T.DateType()),
    T.StructField("updatedDate", T.DateType()),
    T.StructField("priceInfo", PRICE_INFO),
    T.StructField("manufacturer", MANUFACTURER),
    T.StructField("details", DETAILS),
    T.StructField("available", T.BooleanType()),
    T.StructField("stock", T.IntegerType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("dimensions", DIMENSIONS),
    T.StructField("ratings", T.ArrayType(T.DoubleType())),
    T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
    T.StructField("images", T.ArrayType(T.StringType())),
    T.StructField("barcode", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("expiryDate", T.DateType()),
    T.StructField("discount", T.DoubleType()),
])

PRODUCT_FIELDS = [f.name for f in PRODUCT.fields]
STRUCT_FIELDS = [f.name for f in PRODUCT.fields if isinstance(f.dataType, T.StructType)]
DATE_FIELDS = [f.name for f in PRODUCT.fields if isinstance(f.dataType, T.DateType)]

# Missing or null primitives take these values under strict decoding, as a
# typed object with non-nullable primitive members would.
PRIMITIVE_DEFAULTS = {"available": False, "stock": 0, "weight": 0.0, "discount": 0.0}

# Columns of a topic record, as a Kafka source or a Parquet dump of a topic gives them.
TOPIC = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])
RECORD_KEY = ["topic", "partition", "offset"]

DEFAULT_TOPIC = "catalog.products"


def snake_case(name: str) -> str:
    """``shippingCost`` -> ``shipping_cost``."""
    return re.sub(r"(?<!^)(?=[A-Z])", "_", name).lower()


# The relational product table: the payload fields minus ``attributes``, in
# message order with snake_case names; struct columns are stored as JSON text.
RELATIONAL_SOURCE_FIELDS = [n for n in PRODUCT_FIELDS if n != "attributes"]
RELATIONAL_COLUMNS = [snake_case(n) for n in RELATIONAL_SOURCE_FIELDS]
RELATIONAL_STRUCT_COLUMNS = [snake_case(n) for n in STRUCT_FIELDS]


def relational_schema(product: T.StructType = PRODUCT) -> T.StructType:
    """Schema of the relational table derived from a product schema."""
    fields = []
    for f in product.fields:
        if f.name == "attributes":
            continue
        dtype = T.StringType() if isinstance(f.dataType, T.StructType) else f.dataType
        fields.append(T.StructField(snake_case(f.name), dtype))
    return T.StructType(fields)


RELATIONAL = relational_schema()
