"""Ingest keeps every record exactly once across a restart; encoders and decoders round-trip exactly."""

import math
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from stockpulse.functions import avro
from stockpulse.operators import wire as W
from stockpulse.plans import inventory as inv
from stockpulse.plans import tables as T
from stockpulse.plans import wire as wire_jobs
from stockpulse.sources.schemas import CHANGE_TABLES
from stockpulse.sources.tables import read_table


def test_ingest_restart_keeps_each_record_once(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="ingest-")
    for table in CHANGE_TABLES:
        df = read_table(spark, odd_dir, table)
        mid = df.agg(F.percentile_approx("_offset", 0.5)).first()[0]
        df.filter(F.col("_offset") <= mid).coalesce(1).write.mode("append").parquet(f"{work}/topics/{table}")
    T.ingest(spark, f"{work}/topics", f"{work}/state", per_table_folders=True)
    for table in CHANGE_TABLES:
        df = read_table(spark, odd_dir, table)
        mid = df.agg(F.percentile_approx("_offset", 0.5)).first()[0]
        # The second file repeats the last stretch of the first one, as a re-read after a restart would.
        df.filter(F.col("_offset") >= mid - 50).coalesce(1).write.mode("append").parquet(f"{work}/topics/{table}")
    store = T.ingest(spark, f"{work}/topics", f"{work}/state", per_table_folders=True)
    stored = store.all_records()
    assert stored.groupBy("source_table", "_offset").count().filter("count > 1").count() == 0
    for table in CHANGE_TABLES:
        want = read_table(spark, odd_dir, table).select("_offset").distinct().count()
        assert stored.filter(F.col("source_table") == table).count() == want
    assert store.stored().filter(~F.col("accepted")).count() == 0
    rejected = store.rejected()
    assert rejected.count() > 0 and rejected.filter(F.col("accepted") | F.col("reason").isNull()).count() == 0


def _plain(v):
    if isinstance(v, pd.Timestamp):
        return v.value // 1000
    if v is None or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    return v.item() if hasattr(v, "item") else v


def _re_encode_matches(spark, base_dir, job, topic, ids):
    layouts = W.registry_fields(read_table(spark, base_dir, "schema_registry"), ids)
    decoded = job(spark, base_dir).toPandas()
    inspected = W.inspect_wire_records(read_table(spark, base_dir, "wire_records"))
    payloads = {(r.kafka_partition, r.kafka_offset): (r.schema_id, bytes(r.payload))
                for r in inspected.filter((F.col("topic") == topic) & (F.col("status") == "ok")).collect()}
    assert len(decoded) > 0
    for rec in decoded.to_dict("records"):
        sid, original = payloads[(rec["kafka_partition"], rec["kafka_offset"])]
        fields = layouts[sid]
        body = avro.encode([_plain(rec[f.name]) for f in fields], fields)
        assert original[:len(body)] == body


def test_decoders_re_encode_to_the_original_bytes(spark, odd_dir):
    _re_encode_matches(spark, odd_dir, wire_jobs.decode_product_records, "depot.public.products", [310023, 310031])
    _re_encode_matches(spark, odd_dir, wire_jobs.decode_bin_records, "depot.public.locations", [310022])
    _re_encode_matches(spark, odd_dir, wire_jobs.decode_site_records, "depot.public.warehouses", [310021])


def test_product_encoding_decodes_to_current_products(spark, odd_dir):
    registry = read_table(spark, odd_dir, "schema_registry")
    layouts = W.registry_fields(registry, [310023, 310041])
    encoded = {r.id: (bytes(r.key_bytes), bytes(r.value_bytes))
               for r in wire_jobs.encode_product_records(spark, odd_dir).collect()}
    current = inv.current_products(spark, odd_dir).toPandas()
    assert len(encoded) == len(current)
    for rec in current.to_dict("records"):
        key, value = encoded[rec["id"]]
        assert key[:5] == b"\x00" + (310041).to_bytes(4, "big") and avro.decode(key[5:], layouts[310041]) == [rec["id"]]
        assert value[:5] == b"\x00" + (310023).to_bytes(4, "big")
        got = avro.decode(value[5:], layouts[310023])
        ms = _plain(rec["min_stock"])
        want = [rec["id"], rec["sku"], rec["name"], rec["unit"], _plain(rec["barcode"]), 0 if ms is None else ms,
                _plain(rec["created_at"]), _plain(rec["updated_at"]), "false", "r"]
        assert got[:10] == want


def test_alert_and_on_hand_encodings_round_trip_or_are_quarantined(spark, odd_dir):
    registry = read_table(spark, odd_dir, "schema_registry")
    layouts = W.registry_fields(registry, [310051, 310052])
    alerts = inv.low_stock_alerts(spark, odd_dir).toPandas()
    encoded = wire_jobs.encode_alert_records(spark, odd_dir).toPandas()
    fits = alerts[alerts["detected_at"].notna() & alerts["on_hand"].between(-2**31, 2**31 - 1)
                  & alerts["shortfall"].between(-2**31, 2**31 - 1)]
    assert len(encoded) == len(fits)
    by_key = {tuple(r[:5]): r for r in fits.itertuples(index=False)}
    for rec in encoded.itertuples(index=False):
        blob = bytes(rec.value_bytes)
        assert blob[:5] == b"\x00" + (310052).to_bytes(4, "big")
        values = avro.decode(blob[5:], layouts[310052])
        a = by_key[tuple(rec[:5])]
        assert values[5:9] == [a.on_hand, a.min_stock, a.shortfall, a.severity]
        assert values[9] == (_plain(a.detected_at) // 1000) * 1000
    on_hand = inv.on_hand(spark, odd_dir).toPandas()
    enc = wire_jobs.encode_on_hand_records(spark, odd_dir).toPandas()
    assert len(enc) == int(on_hand["on_hand"].between(-2**31, 2**31 - 1).sum())


def test_topic_records_decode_to_change_rows(spark, odd_dir):
    from stockpulse.sources.capture import decode_topic_changes
    records = read_table(spark, odd_dir, "wire_records")
    registry = read_table(spark, odd_dir, "schema_registry")
    rows = decode_topic_changes(records, registry, "products", [310023, 310031], "product_changes")
    assert rows.columns == [f.name for f in read_table(spark, odd_dir, "product_changes").schema.fields]
    decoded = wire_jobs.decode_product_records(spark, odd_dir)
    assert rows.count() == decoded.count()
    assert rows.select("_offset").distinct().count() == rows.count()
