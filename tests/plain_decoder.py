"""Plain-Python decoder used by the tests as an independent check.

It restates the decoding rules record by record with the standard ``json``
module so that the Spark implementation (which never leaves the JVM) can be
checked against a brute-force version on small tables.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

TOP_FIELDS = [
    "id", "name", "description", "category", "tags", "createdDate", "updatedDate",
    "priceInfo", "manufacturer", "details", "available", "stock", "weight",
    "dimensions", "ratings", "attributes", "images", "barcode", "sku",
    "expiryDate", "discount",
]
STRUCTS = {
    "priceInfo": [("price", "double"), ("currency", "string"), ("tax", "double"), ("shippingCost", "double")],
    "manufacturer": [("name", "string"), ("address", "string"), ("contactNumber", "string"), ("email", "string")],
    "details": [("material", "string"), ("color", "string"), ("size", "string"), ("usage", "string"), ("originCountry", "string")],
    "dimensions": [("length", "double"), ("width", "double"), ("height", "double"), ("unit", "string")],
}
KINDS = {
    "id": "bigint", "name": "string", "description": "string", "category": "string",
    "tags": "array<string>", "createdDate": "date", "updatedDate": "date",
    "available": "boolean", "stock": "int", "weight": "double", "ratings": "array<double>",
    "attributes": "map", "images": "array<string>", "barcode": "string", "sku": "string",
    "expiryDate": "date", "discount": "double",
}
KINDS.update({k: "struct" for k in STRUCTS})
PRIMITIVE_DEFAULTS = {"available": False, "stock": 0, "weight": 0.0, "discount": 0.0}
WS = " \t\n\r"
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}$")
EPOCH = dt.date(1970, 1, 1)


class Reject(Exception):
    def __init__(self, reason):
        super().__init__(reason)
        self.reason = reason


def _no_constants(name):
    raise ValueError(name)


def load_first_object(text):
    """Parse the first JSON value of ``text``; trailing content is ignored."""
    s = text.lstrip(WS)
    dec = json.JSONDecoder(parse_constant=_no_constants)
    value, _ = dec.raw_decode(s)
    return value


def _is_num(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def _num_from(x, strict):
    """Number for a numeric field; strict mode also reads quoted numbers."""
    if _is_num(x):
        return x
    if strict and isinstance(x, str):
        try:
            f = float(x.strip()) if not re.fullmatch(r"\s*[-+]?\d+\s*", x) else int(x)
        except ValueError:
            raise Reject("bad_type")
        if isinstance(f, float) and (math.isnan(f) or math.isinf(f)):
            raise Reject("bad_type")
        return f
    raise Reject("bad_type")


def _integer(x, strict, lo, hi):
    n = _num_from(x, strict)
    if isinstance(n, float):
        if not strict:
            raise Reject("bad_type")
        n = int(n)  # truncates toward zero
    if n < lo or n > hi:
        raise Reject("out_of_range")
    return n


def _double(x, strict):
    return float(_num_from(x, strict))


def _string(x, strict):
    if isinstance(x, str):
        return x
    raise Reject("bad_type")


def _boolean(x, strict):
    if isinstance(x, bool):
        return x
    raise Reject("bad_type")


def _date(x, strict):
    if isinstance(x, list):
        if len(x) == 3 and all(isinstance(e, int) and not isinstance(e, bool) for e in x):
            try:
                return dt.date(x[0], x[1], x[2])
            except (ValueError, OverflowError):
                raise Reject("bad_date")
        raise Reject("bad_type")
    if isinstance(x, str):
        if ISO.match(x):
            try:
                return dt.date(int(x[0:4]), int(x[5:7]), int(x[8:10]))
            except ValueError:
                raise Reject("bad_date")
        raise Reject("bad_type")
    if strict and isinstance(x, int) and not isinstance(x, bool):
        try:
            return EPOCH + dt.timedelta(days=x)
        except OverflowError:
            raise Reject("bad_date")
    raise Reject("bad_type")


def _scalar(kind, x, strict):
    if kind == "bigint":
        return _integer(x, strict, -(2**63), 2**63 - 1)
    if kind == "int":
        return _integer(x, strict, -(2**31), 2**31 - 1)
    if kind == "double":
        return _double(x, strict)
    if kind == "string":
        return _string(x, strict)
    if kind == "boolean":
        return _boolean(x, strict)
    if kind == "date":
        return _date(x, strict)
    raise AssertionError(kind)


def _array(elem_kind, x, strict):
    if not isinstance(x, list):
        raise Reject("bad_type")
    return [None if e is None else _scalar(elem_kind, e, strict) for e in x]


def _struct(name, x, strict, unknown_keys):
    if not isinstance(x, dict):
        raise Reject("bad_type")
    fields = STRUCTS[name]
    names = [f for f, _ in fields]
    if unknown_keys == "reject" and any(k not in names for k in x):
        raise Reject("unknown_key")
    out = {}
    for f, kind in fields:
        v = x.get(f)
        if v is None:
            out[f] = 0.0 if (strict and kind == "double") else None
        else:
            out[f] = _scalar(kind, v, strict)
    return out


def _map(x, strict):
    if not isinstance(x, dict):
        raise Reject("bad_type")
    out = {}
    for k, v in x.items():
        if v is None:
            out[k] = None
        elif isinstance(v, str):
            out[k] = v
        else:
            raise Reject("bad_type")
    return out


def _field(name, x, strict, unknown_keys):
    kind = KINDS[name]
    if kind == "struct":
        return _struct(name, x, strict, unknown_keys)
    if kind == "map":
        return _map(x, strict)
    if kind.startswith("array<"):
        return _array(kind[6:-1], x, strict)
    return _scalar(kind, x, strict)


def decode_strict(value, unknown_keys="reject"):
    """Return ("accepted", record), ("dropped", None) or ("rejected", reason)."""
    if value is None:
        return "rejected", "null_value"
    if len(value) == 0:
        return "rejected", "empty"
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "rejected", "unreadable"
    if text.startswith("﻿"):
        text = text[1:]
    try:
        root = load_first_object(text)
    except ValueError:
        return "rejected", "unreadable"
    if root is None:
        return "dropped", None
    if not isinstance(root, dict):
        return "rejected", "not_object"
    reasons = []
    if unknown_keys == "reject":
        if any(k not in KINDS for k in root):
            reasons.append("unknown_key")
        for s in STRUCTS:
            if isinstance(root.get(s), dict) and any(k not in dict(STRUCTS[s]) for k in root[s]):
                reasons.append("unknown_key")
    record = {}
    for name in TOP_FIELDS:
        raw = root.get(name)
        if raw is None:
            record[name] = PRIMITIVE_DEFAULTS.get(name)
            continue
        try:
            record[name] = _field(name, raw, True, "ignore")
        except Reject as r:
            reasons.append(r.reason)
    if reasons:
        order = ["unknown_key", "bad_type", "out_of_range", "bad_date"]
        return "rejected", min(reasons, key=order.index)
    return "accepted", record


def decode_lenient(value):
    """Row of the 21 fields as the lenient decoder types it."""
    empty = {name: None for name in TOP_FIELDS}
    if value is None or len(value) == 0:
        return empty
    text = value.decode("utf-8", errors="replace")
    if not text.lstrip(WS).startswith("{"):
        return empty
    try:
        root = load_first_object(text)
    except ValueError:
        return empty
    if not isinstance(root, dict):
        return empty
    record = {}
    for name in TOP_FIELDS:
        raw = root.get(name)
        if raw is None:
            record[name] = None
            continue
        kind = KINDS[name]
        try:
            if kind == "struct":
                if not isinstance(raw, dict):
                    raise Reject("bad_type")
                out = {}
                for f, k in STRUCTS[name]:
                    v = raw.get(f)
                    try:
                        out[f] = None if v is None else _scalar(k, v, False)
                    except Reject:
                        out[f] = None
                record[name] = out
            else:
                record[name] = _field(name, raw, False, "ignore")
        except Reject:
            record[name] = None
    return record
