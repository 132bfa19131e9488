"""The alert changelog over nine micro-batches of the seed warehouse: raise, keep, withdraw, regrade,
late product arrival and product delete."""

import tempfile

from pyspark.sql import functions as F

from stockpulse.sources.schemas import SCHEMAS
from stockpulse.streaming.inventory import InventoryStateJob
from stockpulse.streaming.topics import to_shared_layout
from tests import golden as G


def _batch(spark, sites=(), bins=(), products=(), movements=()):
    parts = [to_shared_layout(spark.createDataFrame(list(rows), SCHEMAS[table]), table)
             for table, rows in (("warehouse_changes", sites), ("bin_changes", bins),
                                 ("product_changes", products), ("movement_changes", movements))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def test_alert_changelog_scenario(spark):
    job = InventoryStateJob(spark, tempfile.mkdtemp(prefix="scenario-"))
    filter_v2 = (1, "FLT-OIL-1045", "Oil Filter Komatsu PC200", "PCS", None, 25, G.STAMP, G.STAMP, "false", "u",
                 G.STAMP_MS + 5, 10)
    product_4 = (4, "NEW-0004", "New Part", "PCS", None, 10, G.STAMP, G.STAMP, "false", "c", G.STAMP_MS + 7, 11)
    product_3_gone = (3, None, None, None, None, None, None, None, "true", "d", G.STAMP_MS + 8, 12)
    jkt_out = G.movement_row(10, "JKT", "BLT-V-A55", "out", -350, 10)
    batches = [
        dict(sites=G.site_rows(), bins=G.bin_rows(), products=G.product_rows(), movements=G.movement_rows()),
        dict(movements=[jkt_out]),
        dict(movements=[jkt_out, jkt_out[:-1] + (11,)]),
        dict(movements=[G.movement_row(11, "JKT", "BLT-V-A55", "out", -1, 12)]),
        dict(movements=[G.movement_row(12, "BPN", "FLT-OIL-1045", "in", 100, 13)]),
        dict(products=[filter_v2]),
        dict(movements=[G.movement_row(13, "JKT", 4, "in", 5, 14)]),
        dict(products=[product_4]),
        dict(products=[product_3_gone]),
    ]
    posts, changes = [], []
    for n, b in enumerate(batches):
        job.process(_batch(spark, **b), n)
        log = job.versions.read("low_stock_changes", n)
        rows = {(r.change, r.warehouse_code, r.sku, r.on_hand, r.severity, r.shortfall) for r in log.collect()}
        changes.append(rows)
        posts.append(sum(1 for r in rows if r[0] == "upsert"))
    assert changes[0] == {("upsert", "BPN", "FLT-OIL-1045", 12, "CRITICAL", 48),
                          ("upsert", "KDI", "LUB-HD40-20L", 0, "STOCKOUT", 15),
                          ("upsert", "SFF", "FLT-OIL-1045", 25, "CRITICAL", 35)}
    assert changes[1] == {("upsert", "JKT", "BLT-V-A55", 30, "WARNING", 10)}
    assert changes[2] == set()
    assert changes[3] == {("upsert", "JKT", "BLT-V-A55", 29, "WARNING", 11)}
    assert changes[4] == {("delete", "BPN", "FLT-OIL-1045", None, None, None)}
    assert changes[5] == {("upsert", "SFF", "FLT-OIL-1045", 25, "WARNING", 0)}
    assert changes[6] == set()
    assert changes[7] == {("upsert", "JKT", "NEW-0004", 5, "CRITICAL", 5)}
    assert changes[8] == {("delete", "KDI", "LUB-HD40-20L", None, None, None)}
    assert posts == [3, 1, 0, 1, 0, 1, 0, 1, 0]
    final = {(r.warehouse_code, r.sku): r.on_hand for r in job.current("on_hand").collect()}
    assert ("KDI", "LUB-HD40-20L") not in final and final[("BPN", "FLT-OIL-1045")] == 112
    assert job.current("low_stock").filter(F.col("warehouse_code") == "BPN").count() == 0


def test_delivery_follows_committed_changes(spark):
    import json

    from stockpulse.operators.delivery import Sender
    from stockpulse.streaming.delivery import AlertDeliveryJob

    work = tempfile.mkdtemp(prefix="deliver-")
    job = InventoryStateJob(spark, f"{work}/inventory")
    job.process(_batch(spark, sites=G.site_rows(), bins=G.bin_rows(), products=G.product_rows(),
                       movements=G.movement_rows()), 0)

    def transport(method, path, content_type, body, timeout, idempotency_key):
        return 500 if json.loads(body)["warehouse_code"] == "KDI" else 200

    sender = Sender(transport, sleep=lambda s: None)
    delivery = AlertDeliveryJob(spark, f"{work}/inventory", f"{work}/delivery", sender, parallelism=2)
    first = {r.warehouse_code: r for r in delivery.run().collect()}
    assert set(first) == {"BPN", "KDI", "SFF"} and not first["KDI"].delivered and first["KDI"].attempts == 6
    assert delivery.run() is None
    job.process(_batch(spark, movements=[G.movement_row(10, "JKT", "BLT-V-A55", "out", -350, 10)]), 1)
    job.process(_batch(spark, movements=[G.movement_row(11, "JKT", "BLT-V-A55", "out", -1, 11)]), 2)
    second = delivery.run().collect()
    assert [(r.warehouse_code, r.batch_id) for r in second] == [("JKT", 1), ("JKT", 2)]
    assert delivery.failures().count() == 1 and delivery.outcomes().count() == 5
