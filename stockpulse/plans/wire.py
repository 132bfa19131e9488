"""Jobs over the raw framed topic records and the Avro encodings of the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from stockpulse.functions.changes import is_delete
from stockpulse.operators import stock as S
from stockpulse.operators import wire as W
from stockpulse.operators.changes import current_rows, latest_per_key
from stockpulse.session import new_work_dir
from stockpulse.sources.tables import ChangeLogs, read_table

# Registered schema ids of the captured topics, keys and derived tables.
SITE_VALUE, BIN_VALUE, PRODUCT_VALUE, MOVEMENT_VALUE = 310021, 310022, 310023, 310024
PRODUCT_VALUE_MS, MOVEMENT_VALUE_ENUM = 310031, 310032
PRODUCT_KEY = 310041
ON_HAND_VALUE, ALERT_VALUE = 310051, 310052

MOVEMENT_FIELDS = ["id", "product_id", "location_id", "type", "qty", "reference_no", "note", "user_id",
                   "created_at", "updated_at", "__deleted", "__op", "__source_ts_ms"]
PRODUCT_FIELDS = ["id", "sku", "name", "unit", "barcode", "min_stock", "created_at", "updated_at",
                  "__deleted", "__op", "__source_ts_ms"]
BIN_FIELDS = ["id", "warehouse_id", "code", "name", "created_at", "updated_at", "__deleted", "__op", "__source_ts_ms"]
SITE_FIELDS = ["id", "code", "name", "created_at", "updated_at", "__deleted", "__op", "__source_ts_ms"]
TIMES = ["created_at", "updated_at"]


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "wire_records")


def _registry(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "schema_registry")


def _persist(spark: SparkSession, df: DataFrame, purpose: str, partition_by: str | None = None) -> DataFrame:
    """Write a result once under the shared folder and read it back, so its parts are not recomputed."""
    path = new_work_dir(spark, purpose)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


def inspect_wire_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split raw or base64 values into magic byte, schema id and payload, and classify malformed ones."""
    return W.inspect_wire_records(_records(spark, base_dir))


def wire_reject_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per topic and wire status."""
    return W.wire_reject_counts(_records(spark, base_dir))


def route_wire_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records of the four inventory topics, written partitioned by table and read back."""
    routed = W.route_wire_records(_records(spark, base_dir))
    stored = _persist(spark, routed, "routed-records", partition_by="table_name")
    return stored.select("topic", "table_name", "kafka_partition", "kafka_offset", "record_ts")


def schema_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Schema ids of sound records resolved against the catalog, and missing expected subjects."""
    return W.schema_coverage(_records(spark, base_dir), _registry(spark, base_dir))


def _decode(spark: SparkSession, base_dir: str, table: str, ids: list[int], fields: list[str]) -> DataFrame:
    decoded = W.decode_topic(_records(spark, base_dir), _registry(spark, base_dir), table, ids, fields, TIMES)
    stored = _persist(spark, decoded, f"decoded-{table}")
    # Rejected records stay in the stored result with their reason (see W.quarantined).
    return W.accepted(stored)


def decode_movement_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movement records of both registered layouts decoded into typed ledger changes."""
    rows = _decode(spark, base_dir, "stock_movements", [MOVEMENT_VALUE, MOVEMENT_VALUE_ENUM], MOVEMENT_FIELDS)
    return rows.select("kafka_partition", "kafka_offset", "schema_id", *MOVEMENT_FIELDS)


def decode_product_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product records of both layouts decoded, millisecond and microsecond times normalised."""
    rows = _decode(spark, base_dir, "products", [PRODUCT_VALUE, PRODUCT_VALUE_MS], PRODUCT_FIELDS)
    return rows.select("kafka_partition", "kafka_offset", "schema_id", *PRODUCT_FIELDS)


def decode_bin_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bin records decoded into typed bin changes."""
    rows = _decode(spark, base_dir, "locations", [BIN_VALUE], BIN_FIELDS)
    return rows.select("kafka_partition", "kafka_offset", *BIN_FIELDS)


def decode_site_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Site records decoded into typed site changes."""
    rows = _decode(spark, base_dir, "warehouses", [SITE_VALUE], SITE_FIELDS)
    return rows.select("kafka_partition", "kafka_offset", *SITE_FIELDS)


def on_hand_from_wire(spark: SparkSession, base_dir: str) -> DataFrame:
    """On-hand from raw framed movement records joined to current sites, bins and products."""
    decoded = W.accepted(W.decode_topic(_records(spark, base_dir), _registry(spark, base_dir), "stock_movements",
                                        [MOVEMENT_VALUE, MOVEMENT_VALUE_ENUM], MOVEMENT_FIELDS, TIMES))
    latest = latest_per_key(decoded.select("id", "product_id", "location_id", "qty", "created_at", "__op",
                                           "__deleted", "kafka_offset"), ["id"], "kafka_offset")
    moves = latest.filter(~is_delete())
    logs = ChangeLogs.load(spark, base_dir)
    return S.on_hand_from_balance(S.bin_balance(moves), logs)


def _current_products(spark: SparkSession, base_dir: str) -> DataFrame:
    logs = ChangeLogs.load(spark, base_dir)
    cols = ["sku", "name", "unit", "barcode", "min_stock", "created_at", "updated_at", "__source_ts_ms"]
    return (current_rows(logs.products.withColumn("_ts", F.col("__source_ts_ms")), [*cols[:-1], "_ts"])
            .withColumnRenamed("_ts", "__source_ts_ms")
            .withColumn("min_stock", F.coalesce(F.col("min_stock"), F.lit(0)))
            .withColumn("__deleted", F.lit("false")).withColumn("__op", F.lit("r")))


def encode_product_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current products as framed Avro keys and values, as the capture connector publishes them."""
    registry = _registry(spark, base_dir)
    layouts = W.registry_fields(registry, [PRODUCT_VALUE, PRODUCT_KEY])
    rows = _current_products(spark, base_dir)
    keyed = W.encode_records(rows, layouts[PRODUCT_KEY], PRODUCT_KEY, ["id"], out="key_bytes",
                             keep=rows.columns).drop("encode_error")
    valued = W.encode_records(keyed, layouts[PRODUCT_VALUE], PRODUCT_VALUE, PRODUCT_FIELDS, TIMES,
                              keep=["id", "key_bytes"])
    return valued.filter(F.col("encode_error").isNull()).select("id", "key_bytes", "value_bytes")


def roundtrip_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode current products with the millisecond layout, decode them back and count mismatches per field."""
    registry = _registry(spark, base_dir)
    layouts = W.registry_fields(registry, [PRODUCT_VALUE_MS])
    rows = _current_products(spark, base_dir)
    audited = ["id", "sku", "name", "unit", "barcode", "min_stock", "created_at", "updated_at"]
    originals = rows.select(*PRODUCT_FIELDS, *[F.col(c).alias(f"o_{c}") for c in audited])
    encoded = W.encode_records(originals, layouts[PRODUCT_VALUE_MS], PRODUCT_VALUE_MS, PRODUCT_FIELDS, TIMES,
                               keep=[f"o_{c}" for c in audited])
    framed = encoded.select(*[f"o_{c}" for c in audited], F.lit(PRODUCT_VALUE_MS).cast("long").alias("schema_id"),
                            F.expr("substring(value_bytes, 6)").alias("payload"))
    back = W.decode_records(framed, layouts, audited, TIMES)
    sums = back.agg(F.count(F.lit(1)).alias("rows"),
                    *[F.count(F.when(~F.col(c).eqNullSafe(F.col(f"o_{c}")), F.lit(1))).alias(c) for c in audited])
    stack = ", ".join(f"'{c}', `{c}`" for c in audited)
    return sums.selectExpr(f"stack({len(audited)}, {stack}) AS (field, mismatches)", "rows").select(
        "field", F.col("rows").cast("long").alias("rows"), F.col("mismatches").cast("long").alias("mismatches"))


def encode_alert_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Low-stock alerts as framed Avro values; alerts the layout cannot hold are quarantined."""
    layouts = W.registry_fields(_registry(spark, base_dir), [ALERT_VALUE])
    alerts = S.low_stock_alerts(S.on_hand(ChangeLogs.load(spark, base_dir)))
    fields = [*S.ON_HAND_KEY, "on_hand", "min_stock", "shortfall", "severity", "detected_at"]
    encoded = W.encode_records(alerts, layouts[ALERT_VALUE], ALERT_VALUE, fields, ["detected_at"],
                               keep=S.ON_HAND_KEY)
    stored = _persist(spark, encoded, "encoded-alerts")
    return stored.filter(F.col("encode_error").isNull()).select(*S.ON_HAND_KEY, "value_bytes")


def encode_on_hand_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The on-hand table as framed Avro values; rows the layout cannot hold are quarantined."""
    layouts = W.registry_fields(_registry(spark, base_dir), [ON_HAND_VALUE])
    rows = S.on_hand(ChangeLogs.load(spark, base_dir))
    encoded = W.encode_records(rows, layouts[ON_HAND_VALUE], ON_HAND_VALUE, S.ON_HAND_COLUMNS, ["last_movement_at"],
                               keep=S.ON_HAND_KEY)
    stored = _persist(spark, encoded, "encoded-on-hand")
    return stored.filter(F.col("encode_error").isNull()).select(*S.ON_HAND_KEY, "value_bytes")
