"""Expressions that split framed topic values; they run inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Strict base64: the standard alphabet, whole 4-character groups, '=' padding only at the end.
STRICT_BASE64 = r"\A([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"


def strict_base64_ok(text: str = "value_b64") -> Column:
    return F.col(text).rlike(STRICT_BASE64)


def value_bytes(raw: str = "value_bytes", text: str = "value_b64") -> Column:
    """Raw bytes, or the strictly decoded base64 text when no raw bytes came."""
    decoded = F.when(strict_base64_ok(text), F.unbase64(F.col(text)))
    return F.coalesce(F.col(raw), decoded)


def byte_at(b: str | Column, pos: int) -> Column:
    col = F.col(b) if isinstance(b, str) else b
    return F.conv(F.hex(F.substring(col, pos, 1)), 16, 10).cast("int")


def big_endian_u32(b: str | Column, pos: int) -> Column:
    col = F.col(b) if isinstance(b, str) else b
    return F.conv(F.hex(F.substring(col, pos, 4)), 16, 10).cast("long")


def wire_status(raw: str = "value_bytes", text: str = "value_b64", data: str = "_bytes") -> Column:
    """First matching problem of a framed value, or 'ok'."""
    return (F.when(F.col(raw).isNull() & F.col(text).isNull(), F.lit("null_value"))
            .when(F.col(raw).isNull() & ~strict_base64_ok(text), F.lit("invalid_base64"))
            .when(F.length(data) < 5, F.lit("too_short"))
            .when(byte_at(data, 1) != 0, F.lit("bad_magic"))
            .otherwise(F.lit("ok")))
