"""The small seed warehouse used by the golden tests, as flat change records.

Sites, bins, products and the nine movements of the seed, all stamped
2026-01-01 10:15:00 UTC. Values are the published seed's.
"""

from __future__ import annotations

import datetime

from stockpulse.sources.schemas import SCHEMAS
from stockpulse.sources.tables import ChangeLogs

STAMP = datetime.datetime(2026, 1, 1, 10, 15, 0)
STAMP_MS = 1767262500000

# Site codes and names of the seed; the first four have movements.
SITES = [("JKT", "Jakarta"), ("BPN", "Balikpapan"), ("KDI", "Kendari"), ("SFF", "Sofifi"), ("AGS", "AGS"),
         ("SPMTW", "SPMTW"), ("SPQFM", "SPQFM"), ("VHSHTE", "VHSHTE"), ("VHSJTG", "VHSJTG"), ("VHSKIM", "VHSKIM"),
         ("VHSKTM", "VHSKTM"), ("VHSMTL", "VHSMTL"), ("VHSTID1", "VHSTID1"), ("VHSTMS1", "VHSTMS1"),
         ("VHSTMS2", "VHSTMS2")]

# Products of the seed: id, sku, name, unit, reorder point.
PRODUCTS = [(1, "FLT-OIL-1045", "Oil Filter Komatsu PC200", "PCS", 60),
            (2, "BLT-V-A55", "V-Belt A55", "PCS", 40),
            (3, "LUB-HD40-20L", "Hydraulic Oil HD40 20L", "DRM", 15)]

# The nine seed movements: site code, sku, type, signed quantity.
MOVEMENTS = [("BPN", "FLT-OIL-1045", "in", 100), ("BPN", "FLT-OIL-1045", "out", -60),
             ("BPN", "FLT-OIL-1045", "out", -28), ("JKT", "BLT-V-A55", "in", 500),
             ("JKT", "BLT-V-A55", "out", -120), ("KDI", "LUB-HD40-20L", "in", 20),
             ("KDI", "LUB-HD40-20L", "out", -20), ("SFF", "FLT-OIL-1045", "in", 30),
             ("SFF", "FLT-OIL-1045", "adjust", -5)]


def site_rows(op="r", offset0=1):
    return [(i + 1, code, name, STAMP, STAMP, "false", op, STAMP_MS, offset0 + i) for i, (code, name) in enumerate(SITES)]


def bin_rows(op="r", offset0=1):
    return [(i + 1, i + 1, f"{code}-A-01", f"{code} A-01", STAMP, STAMP, "false", op, STAMP_MS, offset0 + i)
            for i, (code, _) in enumerate(SITES)]


def product_rows(op="r", offset0=1):
    return [(pid, sku, name, unit, None, ms, STAMP, STAMP, "false", op, STAMP_MS, offset0 + i)
            for i, (pid, sku, name, unit, ms) in enumerate(PRODUCTS)]


def movement_row(mid, site, sku, kind, qty, offset, at=STAMP, op="c", ts_ms=STAMP_MS):
    site_id = [c for c, _ in SITES].index(site) + 1
    product_id = next(p[0] for p in PRODUCTS if p[1] == sku) if isinstance(sku, str) else sku
    return (mid, product_id, site_id, kind, qty, f"REF-{mid}", None, 1, at, None, "false", op, ts_ms, offset)


def movement_rows():
    return [movement_row(i + 1, *m, offset=i + 1) for i, m in enumerate(MOVEMENTS)]


def seed_logs(spark, movements=None) -> ChangeLogs:
    return ChangeLogs(
        sites=spark.createDataFrame(site_rows(), SCHEMAS["warehouse_changes"]),
        bins=spark.createDataFrame(bin_rows(), SCHEMAS["bin_changes"]),
        products=spark.createDataFrame(product_rows(), SCHEMAS["product_changes"]),
        movements=spark.createDataFrame(movements if movements is not None else movement_rows(),
                                        SCHEMAS["movement_changes"]))
