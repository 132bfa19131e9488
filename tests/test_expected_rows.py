"""Jobs over the seed warehouse and small made-up rows, compared with results worked out by hand."""

import datetime
import tempfile

import pytest
from pyspark.sql import functions as F

from stockpulse.functions import avro, wire
from stockpulse.functions.time import utc_date
from stockpulse.operators import changes as C
from stockpulse.operators import delivery as D
from stockpulse.operators import stock as S
from stockpulse.plans import inventory, tables
from stockpulse.sources.capture import snapshot_offset
from stockpulse.sources.schemas import SCHEMAS
from tests import golden as G

DAY = datetime.date(2026, 1, 1)
FILTER, BELT, OIL = "FLT-OIL-1045", "BLT-V-A55", "LUB-HD40-20L"

EXPECTED = {
    "on_hand": (["warehouse_code", "sku", "on_hand"],
                [("BPN", FILTER, 12), ("JKT", BELT, 380), ("KDI", OIL, 0), ("SFF", FILTER, 25)]),
    "low_stock_alerts": (["warehouse_code", "sku", "shortfall", "severity"],
                         [("BPN", FILTER, 48, "CRITICAL"), ("KDI", OIL, 15, "STOCKOUT"), ("SFF", FILTER, 35, "CRITICAL")]),
    "outbound_velocity": (["warehouse_code", "sku", "qty_shipped", "movement_count"],
                          [("BPN", FILTER, 88, 2), ("JKT", BELT, 120, 1), ("KDI", OIL, 20, 1)]),
    "daily_outbound": (["day", "warehouse_code", "qty_shipped"], [(DAY, "BPN", 88), (DAY, "JKT", 120), (DAY, "KDI", 20)]),
    "enriched_movements": (["id", "warehouse_name", "sku", "min_stock", "qty"], [
        (1, "Balikpapan", FILTER, 60, 100), (2, "Balikpapan", FILTER, 60, -60), (3, "Balikpapan", FILTER, 60, -28),
        (4, "Jakarta", BELT, 40, 500), (5, "Jakarta", BELT, 40, -120), (6, "Kendari", OIL, 15, 20),
        (7, "Kendari", OIL, 15, -20), (8, "Sofifi", FILTER, 60, 30), (9, "Sofifi", FILTER, 60, -5)]),
    "site_stock_summary": (["warehouse_code", "total_on_hand", "stockouts", "criticals", "warnings"],
                           [("BPN", 12, 0, 1, 0), ("JKT", 380, 0, 0, 0), ("KDI", 0, 1, 0, 0), ("SFF", 25, 0, 1, 0)]),
    "adjustment_summary": (["warehouse_code", "month", "adjustments", "net_qty", "gross_qty"], [("SFF", "2026-01", 1, -5, 5)]),
    "daily_closing_stock": (["warehouse_code", "day", "net_change", "closing_on_hand"],
                            [("BPN", DAY, 12, 12), ("JKT", DAY, 380, 380), ("KDI", DAY, 0, 0), ("SFF", DAY, 25, 25)]),
    "stockout_episodes": (["warehouse_code", "sku", "start_movement_id", "ended_at", "lowest_balance"], [("KDI", OIL, 7, None, 0)]),
    "top_outbound_skus": (["warehouse_code", "rank", "sku"], [("BPN", 1, FILTER), ("JKT", 1, BELT), ("KDI", 1, OIL)]),
    "alert_changelog_daily": (["batch_date", "change", "warehouse_code", "on_hand"],
                              [(DAY, "upsert", "BPN", 12), (DAY, "upsert", "KDI", 0), (DAY, "upsert", "SFF", 25)]),
    "negative_balances": (["warehouse_code"], []),
    "unplaced_movements": (["id"], []),
    "reconcile_on_hand": (["sku"], []),
    "dimension_restatement": (["sku"], []),
}


@pytest.fixture(scope="module")
def seed_dir(spark):
    folder = tempfile.mkdtemp(prefix="seed-")
    for table, df in G.seed_logs(spark).by_table().items():
        df.coalesce(1).write.parquet(f"{folder}/{table}.parquet")
    return folder


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_seed_results(spark, seed_dir, name):
    columns, rows = EXPECTED[name]
    assert sorted(map(tuple, getattr(inventory, name)(spark, seed_dir).select(*columns).collect())) == rows


def test_snapshot_then_later_changes_give_the_current_table(spark, seed_dir):
    snapshot = tables.snapshot_current_tables(spark, seed_dir).withColumn("_offset", snapshot_offset())
    sku, name, stamp = "NEW", "n", G.STAMP
    later = spark.createDataFrame([
        (1, FILTER, "Renamed", "PCS", None, 60, stamp, stamp, "false", "u", G.STAMP_MS, 0),
        (2, BELT, name, "PCS", None, 40, stamp, stamp, "true", "d", G.STAMP_MS, 1),
        (4, sku, name, "PCS", None, 5, stamp, stamp, "false", "c", G.STAMP_MS, 2)], SCHEMAS["product_changes"])
    log = C.distinct_changes(snapshot.unionByName(later))
    assert log.count() == 6
    assert sorted((r.id, r.name) for r in C.current_rows(log).collect()) == [
        (1, "Renamed"), (3, "Hydraulic Oil HD40 20L"), (4, "n")]


def test_booked_lines_change_stock_once(spark, seed_dir):
    folder = tempfile.mkdtemp(prefix="booking-")
    for table, df in G.seed_logs(spark).by_table().items():
        df.coalesce(1).write.parquet(f"{folder}/{table}.parquet")
    # Made-up lines: a shipment that resolves, and one of an unknown product.
    line = {"batch_ref": "B", "site_code": "BPN", "bin_code": None, "type": "out", "qty": -7, "reference_no": "R",
            "requested_by": 1, "requested_at": G.STAMP}
    lines = [{**line, "request_id": 0, "sku": FILTER}, {**line, "request_id": 1, "sku": "NONE"}]
    schema = SCHEMAS["movement_requests"]
    spark.createDataFrame([tuple(x.get(c) for c in schema.names) for x in lines], schema).write.parquet(
        f"{folder}/movement_requests.parquet")
    for _ in range(2):
        assert [r.request_id for r in inventory.resolve_movements(spark, folder, f"{folder}/ledger").collect()] == [0]
        stock = inventory.on_hand(spark, folder, f"{folder}/ledger")
        assert {r.warehouse_code: r.on_hand for r in stock.collect()} == {"BPN": 5, "JKT": 380, "KDI": 0, "SFF": 25}


def test_a_donors_surplus_is_shared_and_ends_alerts(spark):
    rows = [("A", 100, 40), ("B", 10, 40), ("C", 0, 20), ("D", 39, 40)]
    on_hand = spark.createDataFrame([(w, "X", h, m) for w, h, m in rows], "warehouse_code string, sku string, on_hand long, min_stock int")
    got = [(r.to_warehouse_code, r.transfer_qty) for r in S.transfer_candidates(on_hand).collect()]
    assert sorted(got) == [("B", 31), ("C", 21), ("D", 2)]
    less = on_hand.withColumn("on_hand", F.when(F.col("warehouse_code") == "A", 81).otherwise(F.col("on_hand")))
    assert sorted((r.to_warehouse_code, r.transfer_qty) for r in S.transfer_candidates(less).collect()) == [("B", 31), ("C", 9)]


def test_every_donor_of_a_sku_gives_what_is_needed(spark):
    rows = [("A", "X", 81, 40), ("B", "X", 10, 40), ("C", "X", 0, 20), ("E", "X", 50, 10), ("F", "X", 60, 59),
            ("A", "Y", 5, 1), ("B", "Y", 0, 2), ("C", "Y", 0, 9), ("A", None, 90, 1), ("B", None, 0, 9)]
    on_hand = spark.createDataFrame(rows, "warehouse_code string, sku string, on_hand long, min_stock int")
    # X: 40 and 39 units to spare for needs of 31 and 21. Y: 3 units for needs of 10 and 3.
    assert sorted(tuple(r) for r in S.transfer_candidates(on_hand).collect()) == [
        ("X", "B", 30, "A", 40, 31), ("X", "C", 20, "A", 40, 9), ("X", "C", 20, "E", 39, 12), ("Y", "C", 9, "A", 3, 3)]


def test_base64_with_a_line_feed_is_invalid(spark):
    rows = spark.createDataFrame([("AAAA",), ("AAAA\n",), (" AAAA",), ("AAA=",)], "value_b64 string")
    assert [r[0] for r in rows.select(wire.strict_base64_ok()).collect()] == [True, False, False, True]


@pytest.mark.parametrize("kind,value,unit", [("int", 1 << 31, 1), ("long", 1 << 62, 1000)])
def test_numbers_out_of_range_are_rejected(kind, value, unit):
    field = avro.Field("x", kind, False, False, unit)
    with pytest.raises(ValueError):
        avro.decode(avro._zigzag(value), [field])


def test_the_last_microsecond_belongs_to_its_day(spark):
    # 2400-01-01 23:59:59.999999 and one microsecond before 1970.
    rows = spark.createDataFrame([(13569551999999999,), (-1,)], "us long").select(utc_date(F.timestamp_micros("us")))
    assert [r[0] for r in rows.collect()] == [datetime.date(2400, 1, 1), datetime.date(1969, 12, 31)]


def test_delivery_report(spark):
    at = datetime.datetime(2026, 1, 1, 23, 59, 59, 999999)
    posts = spark.createDataFrame([(i, "A", "X", at) for i in range(1, 6)], SCHEMAS["alert_posts"])
    codes = [(1, 200), (2, None), (2, 503), (2, 204), (3, 404), *[(4, 500)] * 6, (99, 200)]
    tried = spark.createDataFrame([(i, p, at, c, None) for i, (p, c) in enumerate(codes)], SCHEMAS["delivery_attempts"])
    assert [tuple(r) for r in D.delivery_report(posts, tried.union(tried)).collect()] == [(DAY, 5, 2, 2, 2, 1)]
