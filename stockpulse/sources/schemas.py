"""One explicit schema per captured table; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _S, _TS, _B = T.LongType(), T.IntegerType(), T.StringType(), T.TimestampType(), T.BinaryType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Metadata every flat change record carries after the table's own columns.
CHANGE_META = [("__deleted", _S), ("__op", _S), ("__source_ts_ms", _L), ("_offset", _L)]

SITE_COLUMNS = [("id", _L), ("code", _S), ("name", _S), ("created_at", _TS), ("updated_at", _TS)]
BIN_COLUMNS = [("id", _L), ("warehouse_id", _L), ("code", _S), ("name", _S),
               ("created_at", _TS), ("updated_at", _TS)]
PRODUCT_COLUMNS = [("id", _L), ("sku", _S), ("name", _S), ("unit", _S), ("barcode", _S),
                   ("min_stock", _I), ("created_at", _TS), ("updated_at", _TS)]
MOVEMENT_COLUMNS = [("id", _L), ("product_id", _L), ("location_id", _L), ("type", _S), ("qty", _I),
                    ("reference_no", _S), ("note", _S), ("user_id", _L), ("created_at", _TS),
                    ("updated_at", _TS)]

# Row columns per change table, in source order.
ROW_COLUMNS = {
    "warehouse_changes": SITE_COLUMNS,
    "bin_changes": BIN_COLUMNS,
    "product_changes": PRODUCT_COLUMNS,
    "movement_changes": MOVEMENT_COLUMNS,
}

CHANGE_TABLES = tuple(ROW_COLUMNS)

SCHEMAS = {name: _struct(*cols, *CHANGE_META) for name, cols in ROW_COLUMNS.items()}

SCHEMAS["movement_requests"] = _struct(
    ("request_id", _L), ("batch_ref", _S), ("sku", _S), ("site_code", _S), ("bin_code", _S),
    ("type", _S), ("qty", _I), ("reference_no", _S), ("requested_by", _L), ("requested_at", _TS))

SCHEMAS["wire_records"] = _struct(
    ("topic", _S), ("kafka_partition", _I), ("kafka_offset", _L), ("record_ts", _TS),
    ("key_bytes", _B), ("value_bytes", _B), ("value_b64", _S))

SCHEMAS["schema_registry"] = _struct(
    ("schema_id", _L), ("subject", _S), ("version", _I), ("schema_json", _S), ("registered_at", _TS))

SCHEMAS["alert_posts"] = _struct(("post_id", _L), ("warehouse_code", _S), ("sku", _S), ("posted_at", _TS))

SCHEMAS["delivery_attempts"] = _struct(
    ("attempt_id", _L), ("post_id", _L), ("attempted_at", _TS), ("status_code", _I), ("error", _S))

# Columns the source declares NOT NULL, per change table (besides the id).
REQUIRED_COLUMNS = {
    "warehouse_changes": ["code", "name"],
    "bin_changes": ["warehouse_id", "code", "name"],
    "product_changes": ["sku", "name", "unit"],
    "movement_changes": ["product_id", "location_id", "type", "qty", "user_id"],
}

# Short entity names used in reports.
ENTITY_NAMES = {
    "warehouse_changes": "warehouses",
    "bin_changes": "locations",
    "product_changes": "products",
    "movement_changes": "stock_movements",
}
