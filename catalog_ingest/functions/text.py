"""Payload text and hashing expressions."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "﻿"


def payload_text(value: Column) -> Column:
    """Bytes as UTF-8 text; invalid sequences become U+FFFD, a BOM is kept."""
    return F.make_valid_utf8(value.cast("string"))


def strip_bom(text: Column) -> Column:
    """Drop one leading byte-order mark."""
    return F.when(text.startswith(BOM), F.substring(text, 2, 1 << 30)).otherwise(text)


def sha256_hex(col: Column) -> Column:
    """Lower-case hex SHA-256 of bytes (strings are hashed as UTF-8)."""
    return F.sha2(col, 256)


def hmac_sha256_hex(text: Column, secret: str) -> Column:
    """Keyed hash (HMAC) of a text, so that it can't be guessed without ``secret``; NULL for NULL."""
    key = secret.encode("utf-8")
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)
