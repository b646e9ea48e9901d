"""Typed reads of JSON leaves held in a VARIANT value.

The payload is parsed once into a VARIANT, which keeps each token's kind
(string, integer, fraction, boolean, object, array, null). The readers below
turn one leaf into a typed column under two sets of rules:

* strict: quoted numbers read as numbers, fractions truncate in integer
  fields, dates as ``[y,m,d]``, ``yyyy-mm-dd`` or an epoch-day integer; every
  problem is reported as an error code (``bad_type``, ``out_of_range``,
  ``bad_date``) so the record can be rejected with a reason.
* lenient: a token of the wrong kind or value gives NULL and nothing else.

All of this is built from Spark SQL expressions, so it stays in the JVM and
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

MISSING, NULL, STRING, INTEGER, FRACTION, BOOLEAN, OBJECT, ARRAY = (
    "missing", "null", "string", "integer", "fraction", "boolean", "object", "array")


def token_schema(x: Column) -> Column:
    """Spark's type name of a VARIANT value (NULL for an absent key)."""
    return F.schema_of_variant(x)


def kind_from_schema(s: Column) -> Column:
    """Token kind from a :func:`token_schema` result; NULL (absent key) is ``missing``.

    Compute the schema once into its own column and classify that column:
    inside CASE branches Spark does not share repeated sub-expressions.
    """
    return (F.when(s.isNull(), F.lit(MISSING))
            .when(s == "VOID", F.lit(NULL))
            .when(s == "STRING", F.lit(STRING))
            .when(s.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit(INTEGER))
            .when(s.startswith("DECIMAL") | s.isin("DOUBLE", "FLOAT"), F.lit(FRACTION))
            .when(s == "BOOLEAN", F.lit(BOOLEAN))
            .when(s.startswith("OBJECT"), F.lit(OBJECT))
            .when(s.startswith("ARRAY"), F.lit(ARRAY))
            .otherwise(F.lit("other")))


def get(x: Column, path: str = "$") -> Column:
    return F.variant_get(x, path, "variant") if path != "$" else x


def as_type(x: Column, sql_type: str) -> Column:
    return F.try_variant_get(x, "$", sql_type)


def _absent(kind: Column) -> Column:
    return kind.isin(MISSING, NULL)


def _err(cond: Column, code: str) -> tuple[Column, str]:
    return cond, code


def _first_error(pairs: list[tuple[Column, str]]) -> Column:
    out = None
    for cond, code in pairs:
        out = F.when(cond, F.lit(code)) if out is None else out.when(cond, F.lit(code))
    return out.otherwise(F.lit(None).cast("string"))


# ---------------------------------------------------------------- scalars

def _java_suffix(x: Column, kind: Column) -> Column:
    """A quoted number with a type suffix (``1d``): a cast reads it, JSON readers don't."""
    return (kind == STRING) & as_type(x, "string").rlike(r"[0-9.]\s*[dDfF]\s*$")


def _whole_number(x: Column, target: str) -> Column:
    """The integer part of a number, however many decimals it has."""
    digits = F.regexp_extract(as_type(x, "string"), r"^\s*([+-]?\d+)(?:\.\d*)?\s*$", 1)
    # Numbers in exponent form come as decimals; these truncate toward zero.
    return F.when(digits != "", digits.try_cast(target)).otherwise(as_type(x, "decimal(38,9)").try_cast(target))


def strict_scalar(x: Column, kind: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(value, error) for one scalar leaf under the strict rules.

    The value is only meaningful when the error is NULL and the token is
    present; callers gate it (after materialising both) and apply defaults,
    which depend on where the leaf sits.
    """
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        target = "bigint" if isinstance(dtype, T.LongType) else "int"
        value = _whole_number(x, target)
        err = _first_error([
            _err(_absent(kind), "__none__"),
            _err(~kind.isin(INTEGER, FRACTION, STRING), "bad_type"),
            _err((kind == STRING) & as_type(x, "double").isNull(), "bad_type"),
            _err(_java_suffix(x, kind), "bad_type"),
            _err(value.isNull(), "out_of_range"),
        ])
    elif isinstance(dtype, T.DoubleType):
        value = as_type(x, "double")
        err = _first_error([
            _err(_absent(kind), "__none__"),
            _err(~kind.isin(INTEGER, FRACTION, STRING), "bad_type"),
            _err(value.isNull() | _java_suffix(x, kind), "bad_type"),
        ])
    elif isinstance(dtype, T.StringType):
        value = as_type(x, "string")
        err = _first_error([_err(_absent(kind), "__none__"), _err(kind != STRING, "bad_type")])
    elif isinstance(dtype, T.BooleanType):
        value = as_type(x, "boolean")
        err = _first_error([_err(_absent(kind), "__none__"), _err(kind != BOOLEAN, "bad_type")])
    elif isinstance(dtype, T.DateType):
        return strict_date(x, kind)
    else:
        raise TypeError(f"no strict reader for {dtype}")
    err = F.when(err == "__none__", F.lit(None).cast("string")).otherwise(err)
    return value, err


def lenient_scalar(x: Column, kind: Column, dtype: T.DataType) -> Column:
    """Value of one scalar leaf under the lenient rules (NULL when unfit)."""
    if isinstance(dtype, T.LongType):
        return F.when(kind == INTEGER, as_type(x, "bigint"))
    if isinstance(dtype, T.IntegerType):
        return F.when(kind == INTEGER, as_type(x, "int"))
    if isinstance(dtype, T.DoubleType):
        return F.when(kind.isin(INTEGER, FRACTION), as_type(x, "double"))
    if isinstance(dtype, T.StringType):
        return F.when(kind == STRING, as_type(x, "string"))
    if isinstance(dtype, T.BooleanType):
        return F.when(kind == BOOLEAN, as_type(x, "boolean"))
    if isinstance(dtype, T.DateType):
        value, err = _date_parts(x, kind)
        return F.when(err.isNull() & kind.isin(ARRAY, STRING), value)
    raise TypeError(f"no lenient reader for {dtype}")


# ------------------------------------------------------------------ dates

def _ymd_date(y: Column, m: Column, d: Column) -> Column:
    text = F.format_string("%04d-%02d-%02d", y, m, d)
    return F.when((y >= 1) & (y <= 9999), text.try_cast("date"))


def _date_parts(x: Column, kind: Column) -> tuple[Column, Column]:
    """(date, error) for the array and ISO string forms; other kinds give bad_type."""
    elems = as_type(x, "array<variant>")
    three_ints = (F.size(elems) == 3) & F.forall(
        elems, lambda e: F.schema_of_variant(e).isin("BIGINT", "INT", "SMALLINT", "TINYINT"))
    y = F.try_variant_get(x, "$[0]", "int")
    m = F.try_variant_get(x, "$[1]", "int")
    d = F.try_variant_get(x, "$[2]", "int")
    from_array = _ymd_date(y, m, d)
    text = as_type(x, "string")
    iso_shape = text.rlike(ISO_DATE)
    from_text = F.when(iso_shape, text.try_cast("date"))
    value = F.when(kind == ARRAY, from_array).when(kind == STRING, from_text)
    err = _first_error([
        _err((kind == ARRAY) & ~F.coalesce(three_ints, F.lit(False)), "bad_type"),
        _err((kind == ARRAY) & from_array.isNull(), "bad_date"),
        _err((kind == STRING) & ~iso_shape, "bad_type"),
        _err((kind == STRING) & from_text.isNull(), "bad_date"),
    ])
    return value, err


def strict_date(x: Column, kind: Column) -> tuple[Column, Column]:
    value, err = _date_parts(x, kind)
    days = as_type(x, "int")
    epoch = F.when(days.isNotNull(), F.date_from_unix_date(days))
    epoch_ok = epoch.isNotNull() & (F.year(epoch) >= 1) & (F.year(epoch) <= 9999)
    value = F.when(kind == INTEGER, epoch).otherwise(value)
    err = (F.when(_absent(kind), F.lit(None).cast("string"))
           .when(kind == INTEGER, F.when(~epoch_ok, F.lit("bad_date")))
           .when(kind.isin(ARRAY, STRING), err)
           .otherwise(F.lit("bad_type")))
    return value, err


# ----------------------------------------------------------------- arrays

def _element_ok(e: Column, dtype: T.DataType, strict: bool) -> Column:
    s = F.schema_of_variant(e)
    is_null = F.is_variant_null(e)
    if isinstance(dtype, T.StringType):
        return is_null | (s == "STRING")
    if isinstance(dtype, T.DoubleType):
        numeric = s.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | s.startswith("DECIMAL")
        if strict:
            return is_null | numeric | ((s == "STRING") & F.try_variant_get(e, "$", "double").isNotNull())
        return is_null | numeric
    raise TypeError(f"no element reader for {dtype}")


def read_array(x: Column, kind: Column, dtype: T.ArrayType, strict: bool) -> tuple[Column, Column]:
    """(value, error) for a list leaf; null elements are kept."""
    elems = as_type(x, "array<variant>")
    ok = F.forall(elems, lambda e: _element_ok(e, dtype.elementType, strict))
    sql_type = "array<string>" if isinstance(dtype.elementType, T.StringType) else "array<double>"
    value = as_type(x, sql_type)
    err = (F.when(_absent(kind), F.lit(None).cast("string"))
           .when((kind != ARRAY) | ~F.coalesce(ok, F.lit(False)), F.lit("bad_type")))
    return value, err


# ------------------------------------------------------------------- maps

def read_string_map(x: Column, kind: Column) -> tuple[Column, Column]:
    """(value, error) for a map of string values; any key is allowed."""
    entries = as_type(x, "map<string,variant>")
    ok = F.forall(F.map_values(entries),
                  lambda e: F.is_variant_null(e) | (F.schema_of_variant(e) == "STRING"))
    value = as_type(x, "map<string,string>")
    err = (F.when(_absent(kind), F.lit(None).cast("string"))
           .when((kind != OBJECT) | ~F.coalesce(ok, F.lit(False)), F.lit("bad_type")))
    return value, err


def object_keys(x: Column) -> Column:
    """Keys of a JSON object held in a VARIANT (NULL when not an object)."""
    return F.map_keys(as_type(x, "map<string,variant>"))


def unknown_keys(x: Column, known: list[str]) -> Column:
    """Keys of an object that are not in ``known`` (case-sensitive)."""
    return F.array_except(object_keys(x), F.array(*[F.lit(k) for k in known]))
