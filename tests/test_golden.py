"""The seed warehouse's published results, the grading boundaries and the edge cases of the stock jobs."""

import datetime

from pyspark.sql import functions as F

from stockpulse.operators import requests as R
from stockpulse.operators import stock as S
from stockpulse.sources.schemas import SCHEMAS
from tests import golden as G


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_seed_balances_and_alerts(spark):
    logs = G.seed_logs(spark)
    on_hand = S.on_hand(logs)
    assert _rows(on_hand, "warehouse_code", "sku", "on_hand") == [
        ("BPN", "FLT-OIL-1045", 12), ("JKT", "BLT-V-A55", 380), ("KDI", "LUB-HD40-20L", 0),
        ("SFF", "FLT-OIL-1045", 25)]
    alerts = S.low_stock_alerts(on_hand)
    assert _rows(alerts, "warehouse_code", "sku", "shortfall", "severity") == [
        ("BPN", "FLT-OIL-1045", 48, "CRITICAL"), ("KDI", "LUB-HD40-20L", 15, "STOCKOUT"),
        ("SFF", "FLT-OIL-1045", 35, "CRITICAL")]
    assert {r.detected_at for r in alerts.collect()} == {G.STAMP}


def test_seed_what_if_adds_one_warning(spark):
    logs = G.seed_logs(spark)
    lines = spark.createDataFrame(
        [(1, "DRY-1", "BLT-V-A55", "JKT", None, "out", -350, "SO-DRY", 1, G.STAMP)], SCHEMAS["movement_requests"])
    alerts = R.what_if_alerts(lines, logs, "DRY-1")
    assert _rows(alerts, "warehouse_code", "on_hand", "severity") == [
        ("BPN", 12, "CRITICAL"), ("JKT", 30, "WARNING"), ("KDI", 0, "STOCKOUT"), ("SFF", 25, "CRITICAL")]
    diff = R.what_if_alert_diff(lines, logs)
    assert _rows(diff, "warehouse_code", "change", "on_hand_before", "on_hand_after", "severity_after") == [
        ("JKT", "raised", 380, 30, "WARNING")]
    assert S.on_hand(logs).filter(F.col("warehouse_code") == "JKT").first().on_hand == 380


def test_seed_velocity_and_adjustment_watch(spark):
    logs = G.seed_logs(spark)
    velocity = S.outbound_velocity(logs)
    assert _rows(velocity, "warehouse_code", "qty_shipped", "movement_count") == [
        ("BPN", 88, 2), ("JKT", 120, 1), ("KDI", 20, 1)]
    assert {(r.window_start, r.window_end) for r in velocity.collect()} == {
        (datetime.datetime(2026, 1, 1, 10), datetime.datetime(2026, 1, 1, 11))}
    assert S.adjustment_watch(logs).count() == 0


def test_grading_boundaries(spark):
    cases = [(60, 61, None, None), (60, 60, "WARNING", 0), (60, 31, "WARNING", 29), (60, 30, "CRITICAL", 30),
             (15, 8, "WARNING", 7), (15, 7, "CRITICAL", 8), (60, 0, "STOCKOUT", 60), (60, -5, "STOCKOUT", 65),
             (0, -5, None, None), (2_000_000_000, 1_500_000_000, "WARNING", 500_000_000)]
    rows = [(f"S{i}", "K", "n", "p", "u", ms, oh, None) for i, (ms, oh, _, _) in enumerate(cases)]
    on_hand = spark.createDataFrame(rows, "warehouse_code string, sku string, warehouse_name string, "
                                          "product_name string, unit string, min_stock int, on_hand long, "
                                          "last_movement_at timestamp")
    got = {r.warehouse_code: (r.severity, r.shortfall) for r in S.low_stock_alerts(on_hand).collect()}
    for i, (_, _, sev, short) in enumerate(cases):
        assert got.get(f"S{i}", (None, None)) == (sev, short)


def test_ledger_edge_cases(spark):
    at = datetime.datetime(2026, 1, 2, 10, 59, 59, 999999)
    # Made-up movements for the test: a second bin at one site, unknown bin and product, boundary times.
    moves = [G.movement_row(1, "JKT", "BLT-V-A55", "in", 10, 1),
             (2, 2, 99, "in", 15, "R2", None, 1, G.STAMP, None, "false", "c", G.STAMP_MS, 2),
             (3, 999, 1, "in", 7, "R3", None, 1, G.STAMP, None, "false", "c", G.STAMP_MS, 3),
             G.movement_row(4, "BPN", "FLT-OIL-1045", "adjust", -10, 4),
             G.movement_row(5, "BPN", "FLT-OIL-1045", "adjust", -9, 5),
             G.movement_row(6, "BPN", "FLT-OIL-1045", "adjust", 9, 6),
             G.movement_row(7, "BPN", "FLT-OIL-1045", "adjust", 10, 7),
             G.movement_row(8, "BPN", "FLT-OIL-1045", "out", -50, 8),
             G.movement_row(9, "KDI", "LUB-HD40-20L", "out", -20, 9, at=at),
             G.movement_row(10, "KDI", "LUB-HD40-20L", "out", 5, 10, at=at),
             G.movement_row(11, "KDI", "LUB-HD40-20L", "out", -3, 11, at=datetime.datetime(2026, 1, 2, 11)),
             G.movement_row(12, "SFF", "FLT-OIL-1045", "in", 4, 12, at=None)]
    logs = G.seed_logs(spark, moves)
    # A second bin (id 99) at site JKT holding 15.
    logs = logs.__class__(sites=logs.sites, products=logs.products, movements=logs.movements,
                          bins=logs.bins.unionByName(spark.createDataFrame(
                              [(99, 1, "JKT-B-02", "JKT B-02", G.STAMP, G.STAMP, "false", "r", G.STAMP_MS, 99)],
                              SCHEMAS["bin_changes"])))
    on_hand = {(r.warehouse_code, r.sku): r for r in S.on_hand(logs).collect()}
    assert on_hand[("JKT", "BLT-V-A55")].on_hand == 25
    assert on_hand[("KDI", "LUB-HD40-20L")].last_movement_at == datetime.datetime(2026, 1, 2, 11)
    assert on_hand[("SFF", "FLT-OIL-1045")].on_hand == 4
    assert {r.movement_id for r in S.adjustment_watch(logs).collect()} == {4, 7}
    velocity = {(r.window_start.hour, r.warehouse_code): (r.qty_shipped, r.movement_count)
                for r in S.outbound_velocity(logs).collect()}
    assert velocity[(10, "KDI")] == (15, 2) and velocity[(11, "KDI")] == (3, 1)
    assert 3 not in {r.id for r in S.enriched_movements(logs).collect()}
    newest = [r.id for r in S.latest_movements(logs, 20).collect()]
    assert newest[-1] == 12
    cut = S.on_hand(G.seed_logs(spark, [G.movement_row(1, "KDI", "LUB-HD40-20L", "in", 1, 1, at=at)]))
    assert cut.first().last_movement_at == datetime.datetime(2026, 1, 2, 10, 59, 59, 999000)


def test_velocity_on_capture_time_and_report_order(spark):
    # Made-up movements for the test: shipped at 10:15 but captured an hour later.
    moves = [G.movement_row(1, "BPN", "FLT-OIL-1045", "out", -5, 1, ts_ms=G.STAMP_MS + 3_600_000),
             G.movement_row(2, "JKT", "BLT-V-A55", "out", -7, 2)]
    logs = G.seed_logs(spark, moves)
    by_event = {r.warehouse_code: r.window_start.hour for r in S.outbound_velocity(logs).collect()}
    by_capture = {r.warehouse_code: r.window_start.hour
                  for r in S.outbound_velocity(logs, time_col="captured_at").collect()}
    assert by_event == {"BPN": 10, "JKT": 10} and by_capture == {"BPN": 11, "JKT": 10}
    seed = G.seed_logs(spark)
    report = [(r.severity, r.warehouse_code) for r in S.alert_report(S.low_stock_alerts(S.on_hand(seed))).collect()]
    assert report == [("CRITICAL", "BPN"), ("CRITICAL", "SFF"), ("STOCKOUT", "KDI")]
    assert [r.warehouse_code for r in S.on_hand_report(S.on_hand(seed)).collect()] == ["BPN", "JKT", "KDI", "SFF"]
