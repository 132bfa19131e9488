-- label change ops
SELECT DISTINCT ON (table_name, _offset) * FROM (
SELECT 'warehouse_changes' AS table_name, _offset, id, CASE __op WHEN 'r' THEN 'snapshot' WHEN 'c' THEN 'insert' WHEN 'u' THEN 'update' WHEN 'd' THEN 'delete' ELSE 'unknown' END AS op_label, (coalesce(__op = 'd', false) OR coalesce(__deleted = 'true', false)) AS is_delete, make_timestamptz(__source_ts_ms * 1000) AS source_ts FROM warehouse_changes
UNION ALL
SELECT 'bin_changes' AS table_name, _offset, id, CASE __op WHEN 'r' THEN 'snapshot' WHEN 'c' THEN 'insert' WHEN 'u' THEN 'update' WHEN 'd' THEN 'delete' ELSE 'unknown' END AS op_label, (coalesce(__op = 'd', false) OR coalesce(__deleted = 'true', false)) AS is_delete, make_timestamptz(__source_ts_ms * 1000) AS source_ts FROM bin_changes
UNION ALL
SELECT 'product_changes' AS table_name, _offset, id, CASE __op WHEN 'r' THEN 'snapshot' WHEN 'c' THEN 'insert' WHEN 'u' THEN 'update' WHEN 'd' THEN 'delete' ELSE 'unknown' END AS op_label, (coalesce(__op = 'd', false) OR coalesce(__deleted = 'true', false)) AS is_delete, make_timestamptz(__source_ts_ms * 1000) AS source_ts FROM product_changes
UNION ALL
SELECT 'movement_changes' AS table_name, _offset, id, CASE __op WHEN 'r' THEN 'snapshot' WHEN 'c' THEN 'insert' WHEN 'u' THEN 'update' WHEN 'd' THEN 'delete' ELSE 'unknown' END AS op_label, (coalesce(__op = 'd', false) OR coalesce(__deleted = 'true', false)) AS is_delete, make_timestamptz(__source_ts_ms * 1000) AS source_ts FROM movement_changes
);
