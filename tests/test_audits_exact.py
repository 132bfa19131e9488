"""Checks for jobs whose result SQL cannot state exactly: approximate percentiles and Avro bodies."""

import math

import pandas as pd
from pyspark.sql import functions as F

from stockpulse.functions import avro
from stockpulse.operators import wire as W
from stockpulse.plans import inventory as inv
from stockpulse.plans import wire as wire_jobs
from stockpulse.sources.tables import read_table


def test_capture_lag_percentiles_within_rank_bounds(spark, small_dir):
    got = inv.capture_lag_percentiles(spark, small_dir).toPandas()
    rows = read_table(spark, small_dir, "movement_changes").dropDuplicates(["_offset"]).toPandas()
    rows = rows[(rows["__op"] == "c") & rows["created_at"].notna() & rows["__source_ts_ms"].notna()]
    micros = rows["created_at"].astype("int64") // 1000
    rows = rows.assign(lag=(rows["__source_ts_ms"] - micros // 1000).astype("int64"),
                       day=pd.to_datetime(rows["created_at"]).dt.date)
    assert len(got) == rows["day"].nunique()
    for rec in got.itertuples():
        lags = sorted(rows.loc[rows["day"] == rec.day, "lag"])
        n = len(lags)
        assert rec.changes == n and rec.max_lag_ms == lags[-1]
        for q, value in ((0.5, rec.p50_lag_ms), (0.95, rec.p95_lag_ms)):
            exact = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(lags) if v == value]
            assert ranks and min(abs(r - exact) for r in ranks) <= max(1, 0.01 * n)


def test_decoded_movement_records_re_encode_to_the_same_bytes(spark, odd_dir):
    records = read_table(spark, odd_dir, "wire_records")
    registry = read_table(spark, odd_dir, "schema_registry")
    layouts = W.registry_fields(registry, [310024, 310032])
    decoded = wire_jobs.decode_movement_records(spark, odd_dir).toPandas()
    inspected = W.inspect_wire_records(records).select("kafka_partition", "kafka_offset", "topic", "payload")
    payloads = {(r.kafka_partition, r.kafka_offset): bytes(r.payload)
                for r in inspected.filter((F.col("topic") == "depot.public.stock_movements")
                                          & F.col("payload").isNotNull()).collect()}
    assert len(decoded) > 0
    fields_in_order = {sid: [f.name for f in fs] for sid, fs in layouts.items()}
    for rec in decoded.to_dict("records"):
        sid = rec["schema_id"]
        values = []
        for name in fields_in_order[sid]:
            v = rec[name]
            if isinstance(v, pd.Timestamp):
                v = v.value // 1000
            elif v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT:
                v = None
            elif hasattr(v, "item"):
                v = v.item()
            values.append(v)
        body = avro.encode(values, layouts[sid])
        original = payloads[(rec["kafka_partition"], rec["kafka_offset"])]
        assert original[:len(body)] == body


def test_roundtrip_audit_counts_only_sub_millisecond_times(spark, small_dir):
    got = {r.field: (r.rows, r.mismatches) for r in wire_jobs.roundtrip_audit(spark, small_dir).collect()}
    assert set(got) == {"id", "sku", "name", "unit", "barcode", "min_stock", "created_at", "updated_at"}
    for field in ("id", "sku", "name", "unit", "barcode", "min_stock"):
        assert got[field][1] == 0
    products = inv.current_products(spark, small_dir)
    for field in ("created_at", "updated_at"):
        expected = products.filter(F.col(field).isNotNull() & (F.unix_micros(field) % 1000 != 0)).count()
        assert got[field][1] == expected
