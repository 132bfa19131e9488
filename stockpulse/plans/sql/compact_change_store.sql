-- compact change store
SELECT source_table, id, _offset, CASE WHEN __op IN ('r', 'c', 'u', 'd') THEN __op ELSE 'unknown' END AS op, (coalesce(__op = 'd', false) OR coalesce(__deleted = 'true', false)) AS deleted FROM (
SELECT 'warehouse_changes' AS source_table, id, _offset, __op, __deleted FROM warehouse_changes
UNION ALL
SELECT 'bin_changes' AS source_table, id, _offset, __op, __deleted FROM bin_changes
UNION ALL
SELECT 'product_changes' AS source_table, id, _offset, __op, __deleted FROM product_changes
UNION ALL
SELECT 'movement_changes' AS source_table, id, _offset, __op, __deleted FROM movement_changes
) QUALIFY row_number() OVER (PARTITION BY source_table, id ORDER BY _offset DESC) = 1;
