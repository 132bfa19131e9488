-- ingest change topics
SELECT source_table, _offset, id, op, make_timestamptz(__source_ts_ms * 1000) AS source_ts, CASE WHEN op = 'unknown' THEN false WHEN op <> 'd' AND missing THEN false ELSE true END AS accepted, CASE WHEN op = 'unknown' THEN 'unknown_op' WHEN op <> 'd' AND missing THEN 'missing_column' END AS reason FROM (SELECT *, CASE WHEN __op IN ('r', 'c', 'u', 'd') THEN __op ELSE 'unknown' END AS op, CASE WHEN source_table = 'warehouse_changes' THEN code IS NULL OR name IS NULL WHEN source_table = 'bin_changes' THEN warehouse_id IS NULL OR code IS NULL OR name IS NULL WHEN source_table = 'product_changes' THEN sku IS NULL OR name IS NULL OR unit IS NULL ELSE product_id IS NULL OR location_id IS NULL OR type IS NULL OR qty IS NULL OR user_id IS NULL END AS missing FROM (SELECT DISTINCT ON (source_table, _offset) * FROM (
SELECT 'warehouse_changes' AS source_table, id, code, name, NULL::BIGINT AS warehouse_id, NULL AS sku, NULL AS unit, NULL::BIGINT AS product_id, NULL::BIGINT AS location_id, NULL AS type, NULL::INT AS qty, NULL::BIGINT AS user_id, __op, __source_ts_ms, _offset FROM warehouse_changes
UNION ALL SELECT 'bin_changes', id, code, name, warehouse_id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, __op, __source_ts_ms, _offset FROM bin_changes
UNION ALL SELECT 'product_changes', id, NULL, name, NULL, sku, unit, NULL, NULL, NULL, NULL, NULL, __op, __source_ts_ms, _offset FROM product_changes
UNION ALL SELECT 'movement_changes', id, NULL, NULL, NULL, NULL, NULL, product_id, location_id, type, qty, user_id, __op, __source_ts_ms, _offset FROM movement_changes)));
