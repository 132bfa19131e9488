"""Alert requests and delivery with an injected transport and clock; no server is started."""

import json

from pyspark.sql import functions as F

from stockpulse.operators import delivery as D

KEY = ["warehouse_code", "sku", "warehouse_name", "product_name", "unit"]


def _changelog(spark):
    # Made-up alert changes for the test, including Unicode text and a null detection time.
    rows = [("2026-01-02", "upsert", "BPN", "FLT-OIL-1045", "Balikpapan", "Oil Filter é", "PCS", 12, 60, 48, "CRITICAL",
             "2026-01-02 10:15:00.123"),
            ("2026-01-02", "upsert", "KDI", "LUB-HD40-20L", "Kendari", 'Hydraulic "HD40"', "DRM", 0, 15, 15, "STOCKOUT", None),
            ("2026-01-03", "delete", "SFF", "FLT-OIL-1045", "Sofifi", None, None, None, None, None, None, None),
            ("2026-01-03", "upsert", "JKT", "BLT-V-A55", "Jakarta", "V-Belt A55", "PCS", 30, 40, 10, "WARNING",
             "2026-01-03 08:00:00")]
    df = spark.createDataFrame(rows, "batch_date string, change string, warehouse_code string, sku string, "
                                     "warehouse_name string, product_name string, unit string, on_hand long, "
                                     "min_stock int, shortfall long, severity string, detected_at string")
    return (df.withColumn("batch_date", F.to_date("batch_date"))
            .withColumn("detected_at", F.to_timestamp("detected_at")))


def test_requests_are_json_objects_without_credentials(spark):
    req = D.alert_requests(_changelog(spark)).collect()
    assert len(req) == 3
    bpn = next(r for r in req if r.warehouse_code == "BPN")
    body = json.loads(bpn.body)
    assert set(body) == set(D.ALERT_FIELDS)
    assert body["detected_at"] == 1767348900123 and body["on_hand"] == 12 and body["product_name"] == "Oil Filter é"
    kdi = json.loads(next(r for r in req if r.warehouse_code == "KDI").body)
    assert kdi["detected_at"] is None and kdi["product_name"] == 'Hydraulic "HD40"'
    assert all(r.method == "POST" and r.path == "/alerts/low-stock" and r.content_type == "application/json"
               for r in req)
    assert all("Bearer" not in str(v) for r in req for v in r)


def _scripted(script):
    """A transport answering each key with its scripted statuses in turn, the last one repeating."""
    calls = {}

    def transport(method, path, content_type, body, timeout, idempotency_key):
        key = json.loads(body)["warehouse_code"]
        n = calls.get(key, 0)
        calls[key] = n + 1
        seq = script[key]
        return seq[min(n, len(seq) - 1)]

    return transport


def test_retry_rules(spark):
    script = {"BPN": [200], "KDI": [503, 503, 200], "JKT": [500]}
    sender = D.Sender(_scripted(script), sleep=lambda s: None)
    out = {r.warehouse_code: r for r in D.deliver(D.alert_requests(_changelog(spark)), sender, 2).collect()}
    assert out["BPN"].attempts == 1 and out["BPN"].delivered
    assert out["KDI"].attempts == 3 and out["KDI"].delivered and out["KDI"].backoff_s > 0
    assert out["JKT"].attempts == 6 and not out["JKT"].delivered and "500" in out["JKT"].error


def test_client_error_is_logged_once_and_later_alerts_still_go(spark):
    sender = D.Sender(_scripted({"BPN": [400], "KDI": [200], "JKT": [200]}), sleep=lambda s: None)
    out = {r.warehouse_code: r for r in D.deliver(D.alert_requests(_changelog(spark)), sender, 1).collect()}
    assert out["BPN"].attempts == 1 and not out["BPN"].delivered and out["BPN"].error
    assert out["KDI"].delivered and out["JKT"].delivered


def test_per_key_order(spark):
    seen = []

    def transport(method, path, content_type, body, timeout, idempotency_key):
        seen.append(idempotency_key)
        return 200

    rows = [("2026-01-0%d" % d, "upsert", "S", "K", "n", "p", "u", d, 10, 10 - d, "WARNING", None) for d in (3, 1, 2)]
    df = (spark.createDataFrame(rows, "batch_date string, change string, warehouse_code string, sku string, "
                                      "warehouse_name string, product_name string, unit string, on_hand long, "
                                      "min_stock int, shortfall long, severity string, detected_at timestamp")
          .withColumn("batch_date", F.to_date("batch_date")))
    out = D.deliver(D.alert_requests(df), D.Sender(transport, sleep=lambda s: None), 3).collect()
    assert [str(r.batch_date) for r in out] == ["2026-01-01", "2026-01-02", "2026-01-03"]


def test_sending_tasks_have_nothing_to_sort(spark, capsys):
    D.deliver(D.alert_requests(_changelog(spark)), D.Sender(_scripted({})), 2).explain()
    sending = capsys.readouterr().out.split("REPARTITION_BY_NUM")[0]
    assert "MapInPandas" in sending and "Sort" not in sending
