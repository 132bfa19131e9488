"""Avro codec and wire-header checks on small records built here."""

import datetime

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from stockpulse.functions import avro
from stockpulse.operators import wire as W

SITE_SCHEMA = ('{"type":"record","name":"Value","fields":[{"name":"id","type":"long"},{"name":"code","type":"string"},'
               '{"name":"name","type":"string"},{"name":"created_at","type":["null",{"type":"long",'
               '"logicalType":"timestamp-micros"}],"default":null},{"name":"__op","type":["null","string"],"default":null}]}')
ENUM_SCHEMA = ('{"type":"record","name":"V","fields":[{"name":"type","type":{"type":"enum","name":"K",'
               '"symbols":["in","out","adjust"]}},{"name":"qty","type":"int"},{"name":"t","type":["null",'
               '{"type":"long","logicalType":"timestamp-millis"}]}]}')


def test_published_site_prefix_decodes_header_and_first_fields():
    # Start of a captured site record: magic byte, schema id 100008, id 6, code SPMTW, then the name.
    name = "Service Point Muara Teweh".encode()
    raw = bytes.fromhex("00000186A8") + bytes.fromhex("0C") + b"\x0aSPMTW" + bytes([len(name) * 2]) + name
    assert raw[0] == 0 and int.from_bytes(raw[1:5], "big") == 100008
    fields = avro.parse_schema(SITE_SCHEMA)
    try:
        avro.decode(raw[5:], fields)
        raise AssertionError("the prefix alone must not decode")
    except avro.TruncatedBody:
        pass
    full = raw[5:] + b"\x02" + avro._zigzag(1790072606903000) + b"\x02\x02r"
    assert avro.decode(full, fields) == [6, "SPMTW", "Service Point Muara Teweh", 1790072606903000, "r"]


@settings(max_examples=200, deadline=None)
@given(st.integers(-(1 << 63), (1 << 63) - 1), st.text(), st.none() | st.integers(-(1 << 60), 1 << 60),
       st.none() | st.text())
def test_round_trip_long_string_union(i, s, ts, op):
    fields = avro.parse_schema(SITE_SCHEMA)
    values = [i, s, s + "x", ts, op]
    assert avro.decode(avro.encode(values, fields), fields) == values


def test_enum_and_millisecond_union():
    fields = avro.parse_schema(ENUM_SCHEMA)
    body = avro.encode(["adjust", -10, 1_700_000_000_123_456], fields)
    assert avro.decode(body, fields) == ["adjust", -10, 1_700_000_000_123_000]
    assert avro.decode(body + b"trailing", fields)[0] == "adjust"


def test_int_outside_32_bits_is_refused():
    fields = avro.parse_schema(ENUM_SCHEMA)
    try:
        avro.encode(["in", 1 << 31, None], fields)
        raise AssertionError("expected a range error")
    except ValueError:
        pass


def test_inspect_classifies_bad_inputs(spark):
    # Made-up records for the test, most of them deliberately broken.
    rows = [("t", 0, 1, None, "a!b?"), ("t", 0, 2, None, "AAAB"), ("t", 0, 3, None, "AQAAAAE="),
            ("t", 0, 4, None, None), ("t", 0, 5, None, " AAAAAAE= "), ("t", 0, 6, None, "AAAAAAE"),
            ("t", 0, 7, bytes.fromhex("0000000007AB"), None), ("t", 0, 7, bytes.fromhex("0000000007AB"), None),
            ("t", 0, 8, None, "AAAAAAc=")]
    df = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset bigint, value_bytes binary, "
                                     "value_b64 string")
    got = {r.kafka_offset: r for r in W.inspect_wire_records(df).collect()}
    assert len(got) == 8
    assert got[1].status == "invalid_base64" and got[1].byte_length is None
    assert got[2].status == "too_short" and got[2].byte_length == 3 and got[2].schema_id is None
    assert got[3].status == "bad_magic" and got[3].magic_byte == 1
    assert got[4].status == "null_value"
    assert got[5].status == "invalid_base64" and got[6].status == "invalid_base64"
    assert got[7].status == "ok" and got[7].schema_id == 7 and bytes(got[7].payload) == b"\xab"
    assert got[8].status == "ok" and got[8].schema_id == 7 and bytes(got[8].payload) == b""


def test_spark_encode_then_decode_is_exact(spark):
    fields = avro.parse_schema(SITE_SCHEMA)
    ts = datetime.datetime(2026, 9, 22, 9, 43, 15, 87126)
    # Made-up site rows for the test, with Unicode, nulls and extreme ids.
    rows = [(6, "SPMTW", "Service Point Muara Teweh", ts, "r"), (-(1 << 62), "", "ñ日本", None, None),
            ((1 << 62), "X" * 300, "y", ts, "d")]
    df = spark.createDataFrame(rows, "id long, code string, name string, created_at timestamp, __op string")
    enc = W.encode_records(df, fields, 42, ["id", "code", "name", "created_at", "__op"], ["created_at"], keep=[])
    framed = enc.select(F.lit(42).cast("long").alias("schema_id"), F.expr("substring(value_bytes, 6)").alias("payload"),
                        F.expr("substring(value_bytes, 1, 5)").alias("head"))
    back = W.decode_records(framed, {42: fields}, ["id", "code", "name", "created_at", "__op"], ["created_at"])
    got = sorted((r["id"], r["code"], r["name"], r["created_at"], r["__op"]) for r in back.collect())
    assert all(bytes(r.head) == b"\x00\x00\x00\x00\x2a" for r in back.collect())
    assert [g[:3] for g in got] == sorted(r[:3] for r in rows)
    assert {g[0]: g[3] for g in got} == {r[0]: r[3] for r in rows}
