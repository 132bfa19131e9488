"""Avro binary encoding of flat records, the per-row helper used inside Arrow batches.

Covers the shapes the captured topics use: long, int, string, enum, timestamps
held as long, and unions of null with one of those. Ints and longs are zig-zag
varints; strings and bytes are a varint length then the bytes; a union is a
varint branch index then the value.
"""

from __future__ import annotations

import json
from dataclasses import dataclass


class TruncatedBody(ValueError):
    """The body ended before the record did."""


@dataclass(frozen=True)
class Field:
    name: str
    kind: str            # long, int, string, enum
    nullable: bool       # union of null and the value type
    null_first: bool     # branch 0 is null
    unit_micros: int     # 1000 for timestamp-millis, 1 otherwise
    symbols: tuple = ()


def _field(spec: dict) -> Field:
    t = spec["type"]
    nullable = False
    null_first = True
    if isinstance(t, list):
        nullable = True
        null_first = t[0] == "null"
        t = next(x for x in t if x != "null")
    logical = None
    symbols: tuple = ()
    if isinstance(t, dict):
        logical = t.get("logicalType")
        if t.get("type") == "enum":
            symbols = tuple(t["symbols"])
            t = "enum"
        else:
            t = t["type"]
    if t not in ("long", "int", "string", "enum"):
        raise ValueError(f"unsupported Avro type {t!r} for field {spec['name']}")
    return Field(spec["name"], t, nullable, null_first, 1000 if logical == "timestamp-millis" else 1, symbols)


def parse_schema(schema_json: str) -> list[Field]:
    """Fields of a flat Avro record schema, in order."""
    doc = json.loads(schema_json)
    if doc.get("type") != "record":
        raise ValueError("only record schemas are supported")
    return [_field(f) for f in doc["fields"]]


def _read_long(buf: bytes, pos: int) -> tuple[int, int]:
    shift = 0
    acc = 0
    while True:
        if pos >= len(buf):
            raise TruncatedBody("varint")
        b = buf[pos]
        pos += 1
        acc |= (b & 0x7F) << shift
        if not b & 0x80:
            break
        shift += 7
        if shift > 63:
            raise ValueError("varint too long")
    return (acc >> 1) ^ -(acc & 1), pos


def _read_value(field: Field, buf: bytes, pos: int):
    if field.kind in ("long", "int"):
        v, pos = _read_long(buf, pos)
        v *= field.unit_micros
        bits = 31 if field.kind == "int" and field.unit_micros == 1 else 63
        if not -(1 << bits) <= v < 1 << bits:
            raise ValueError(f"field {field.name} out of range")
        return v, pos
    if field.kind == "enum":
        idx, pos = _read_long(buf, pos)
        if not 0 <= idx < len(field.symbols):
            raise ValueError("enum index out of range")
        return field.symbols[idx], pos
    n, pos = _read_long(buf, pos)
    if n < 0:
        raise ValueError("negative length")
    if pos + n > len(buf):
        raise TruncatedBody("string")
    return buf[pos:pos + n].decode("utf-8"), pos + n


def decode(body: bytes, fields: list[Field]) -> list:
    """Decode one record; bytes after it are ignored. Timestamps come back in microseconds."""
    pos = 0
    out = []
    for f in fields:
        if f.nullable:
            branch, pos = _read_long(body, pos)
            if branch not in (0, 1):
                raise ValueError("union branch out of range")
            if (branch == 0) == f.null_first:
                out.append(None)
                continue
        v, pos = _read_value(f, body, pos)
        out.append(v)
    return out


def _zigzag(v: int) -> bytes:
    z = (v << 1) ^ (v >> 63)
    z &= (1 << 64) - 1
    out = bytearray()
    while True:
        b = z & 0x7F
        z >>= 7
        if z:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def encode(values: list, fields: list[Field]) -> bytes:
    """Encode one record; timestamps are given in microseconds and cut down to the field's unit."""
    out = bytearray()
    for f, v in zip(fields, values):
        if f.nullable:
            if v is None:
                out += _zigzag(0 if f.null_first else 1)
                continue
            out += _zigzag(1 if f.null_first else 0)
        elif v is None:
            raise ValueError(f"field {f.name} is required")
        if f.kind in ("long", "int"):
            iv = int(v)
            if f.unit_micros != 1:
                iv = iv // f.unit_micros
            if f.kind == "int" and not -(1 << 31) <= iv < (1 << 31):
                raise ValueError(f"field {f.name} outside 32-bit range")
            out += _zigzag(iv)
        elif f.kind == "enum":
            out += _zigzag(f.symbols.index(v))
        else:
            data = v.encode("utf-8")
            out += _zigzag(len(data)) + data
    return bytes(out)


def frame(schema_id: int, body: bytes) -> bytes:
    """Wire framing: a zero byte, the schema id as 4 big-endian bytes, then the body."""
    return b"\x00" + int(schema_id).to_bytes(4, "big") + body
